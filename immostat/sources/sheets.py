"""Positional and header-based access to worksheet cell grids.

A workbook sheet arrives as rows of text cells ``c00 .. cNN`` tagged with the
source file, sheet name and zero-based row position. Spark has no implicit row
order, so ``row_index`` carries the position that spreadsheet readers rely on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def cell(position: int) -> Column:
    """The cell at a zero-based column position."""
    return F.col(f"c{position:02d}")


def sheet_body(cells: DataFrame, sheet: str, skip_rows: int) -> DataFrame:
    """Rows of worksheet ``sheet`` below its ``skip_rows`` header rows, in every file.

    Both predicates are plain column comparisons, so they reach the Parquet
    scan as pushed filters.
    """
    return cells.where((F.col("sheet_name") == F.lit(sheet)) & (F.col("row_index") >= F.lit(skip_rows)))
