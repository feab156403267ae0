"""Staging: wide quarterly sales sheets and the code list into typed tables.

Both stages are a single projection/filter chain over the scan, so they run
without a shuffle and scale with the number of input files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immostat import schemas
from immostat.functions.exprs import parse_double, parse_long, strip_blank_to_null, strip_text
from immostat.sources.sheets import cell, sheet_body


def _measure_cells(start: int, measures: Sequence[str]) -> list:
    """The four measures of one property-type block of a sheet row, parsed if named in ``measures``, else NULL."""
    parsed = [parse_long(cell(start)), *(parse_double(cell(start + k)) for k in (1, 2, 3))]
    types = ("bigint", "double", "double", "double")
    return [c if name in measures else F.lit(None).cast(kind) for name, c, kind in zip(schemas.BLOCK_MEASURES, parsed, types)]


def sales_rows(
    cells: DataFrame,
    strict: bool = False,
    kept: Sequence[str] = (),
    sheet: str = schemas.DATA_SHEET,
    skip_rows: int = schemas.HEADER_ROWS,
    blocks=schemas.PROPERTY_BLOCKS,
    measures: Sequence[str] = schemas.BLOCK_MEASURES,
) -> DataFrame:
    """The sheet's data rows with typed cells: who and when, the measures of every block side by side, and the columns ``kept``."""
    keyed = sheet_body(cells, sheet, skip_rows).select(
        parse_long(cell(0)).alias("refnis"),
        strip_blank_to_null(cell(1)).alias("municipality"),
        parse_long(cell(2)).alias("year"),
        (strip_blank_to_null(cell(3)) if strict else cell(3)).alias("quarter"),
        *[c.alias(f"{label}_{name}") for label, start in blocks for name, c in zip(schemas.BLOCK_MEASURES, _measure_cells(start, measures))],
        *kept,
    ).where(F.col("refnis").isNotNull())
    return keyed.where(F.col("year").isNotNull() & F.col("quarter").isNotNull()) if strict else keyed


def unpivot_blocks(
    rows: DataFrame, kept: Sequence[str] = (), blocks=schemas.PROPERTY_BLOCKS, keys: Sequence[str] = schemas.STG_TRANSACTION_COLUMNS[:4]
) -> DataFrame:
    """One row per block of every row that ``sales_rows`` gives, empty blocks included; ``keys`` come first, ``kept`` last."""
    facts = [c for label, _ in blocks for c in (F.lit(label), *(F.col(f"{label}_{name}") for name in schemas.BLOCK_MEASURES))]
    names = schemas.STG_TRANSACTION_COLUMNS[4:]
    # One block gives one row per sheet row, so only the cells that are used are read.
    long = [c.alias(name) for name, c in zip(names, facts)] if len(blocks) == 1 else [F.stack(F.lit(len(blocks)), *facts).alias(*names)]
    return rows.select(*keys, *long, *kept)


def stage_sales(
    cells: DataFrame,
    strict: bool = False,
    keep_source: bool = False,
    keep: str | None = None,
    sheet: str = schemas.DATA_SHEET,
    skip_rows: int = schemas.HEADER_ROWS,
    blocks=schemas.PROPERTY_BLOCKS,
    measures: Sequence[str] = schemas.BLOCK_MEASURES,
) -> DataFrame:
    """Unpivot the wide sales sheet into one row per municipality, quarter and property type.

    Every data row yields exactly one row per block, empty blocks included, in
    one pass (a ``stack`` generator inside the scan's code-generated stage)
    rather than a union of one scan per block. Rows whose code does not parse
    are dropped: that removes header and footnote rows. With ``strict`` the
    quarter is stripped and rows without a year or quarter are dropped too.
    Only the cells of ``blocks`` and ``measures`` are read; other measures are NULL.
    ``keep_source`` appends ``source_file``, ``keep`` any other column of the sheet.
    """
    kept = ["source_file"] if keep_source else [keep] if keep else []
    return unpivot_blocks(sales_rows(cells, strict, kept, sheet, skip_rows, blocks, measures), kept, blocks)


def stage_area_codes(raw: DataFrame) -> DataFrame:
    """Clean the code list into typed hierarchy nodes, keeping every level and row.

    A NULL code or level, or a parent code that is neither ``-`` nor a whole
    number, makes the job fail rather than silently losing nodes.
    """
    level_label = F.create_map(*[x for k, v in schemas.LEVEL_LABELS.items() for x in (F.lit(k), F.lit(v))])
    sup_text = F.nullif(F.col("cd_sup_refnis"), F.lit("-"))
    sup = parse_long(sup_text)
    return raw.select(
        F.when(F.col("cd_refnis").isNull(), F.raise_error(F.lit("code list row without a code")))
        .otherwise(F.col("cd_refnis").cast("bigint"))
        .alias("refnis"),
        strip_text("tx_refnis_fr").alias("name_fr"),
        strip_text("tx_refnis_nl").alias("name_nl"),
        strip_text("tx_refnis_de").alias("name_de"),
        F.when(
            sup_text.isNotNull() & sup.isNull(),
            F.raise_error(F.concat(F.lit("unparsable parent code: "), sup_text)),
        )
        .otherwise(sup)
        .alias("sup_refnis"),
        F.when(F.col("lvl_refnis").isNull(), F.raise_error(F.lit("code list row without a level")))
        .otherwise(F.col("lvl_refnis").cast("bigint"))
        .alias("lvl_refnis"),
        F.try_element_at(level_label, F.col("lvl_refnis").cast("int")).alias("lvl_type"),
    )


# Reference SQL (DuckDB dialect) over the raw tables, stating what the staging
# steps return; tests compare the Spark plans with it.

# Surrounding white space as Python's str.strip() sees it, in RE2 syntax.
_SQL_EDGE_SPACE = r"^[\s\p{Z}\x{85}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{1c}-\x{1f}]+$"
_SQL_PLAIN_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def sql_strip(x: str) -> str:
    """SQL text removing surrounding white space from ``x``."""
    return f"regexp_replace({x}, '{_SQL_EDGE_SPACE}', '', 'g')"


def sql_double(x: str) -> str:
    """SQL text parsing ``x`` as a double when it is a plain decimal number."""
    s = sql_strip(x)
    return f"(CASE WHEN regexp_full_match({s}, '{_SQL_PLAIN_NUMBER}') THEN TRY_CAST({s} AS DOUBLE) END)"


def sql_long(x: str) -> str:
    """SQL text parsing ``x`` as a whole number, truncating any fraction."""
    return f"TRY_CAST(trunc({sql_double(x)}) AS BIGINT)"


def _sql_block(label: str, start: int, more: str = "") -> str:
    return (
        f"SELECT refnis, municipality, year, quarter, '{label}' AS property_type, "
        f"{sql_long(f'c{start:02d}')} AS n_transactions, {sql_double(f'c{start + 1:02d}')} AS median_price, "
        f"{sql_double(f'c{start + 2:02d}')} AS price_q1, {sql_double(f'c{start + 3:02d}')} AS price_q3{more} FROM _body"
    )


def _staged_sales_cte(name: str, strict: bool, more: str = "") -> str:
    quarter = f"NULLIF({sql_strip('c03')}, '')" if strict else "c03"
    keep = " AND year IS NOT NULL AND quarter IS NOT NULL" if strict else ""
    blocks = " UNION ALL ".join(_sql_block(label, start, more) for label, start in schemas.PROPERTY_BLOCKS)
    return f"""_body AS (
  SELECT * FROM (
    SELECT {sql_long('c00')} AS refnis, NULLIF({sql_strip('c01')}, '') AS municipality,
           {sql_long('c02')} AS year, {quarter} AS quarter, *
    FROM sales_sheet
    WHERE sheet_name = '{schemas.DATA_SHEET}' AND row_index >= {schemas.HEADER_ROWS}
  ) WHERE refnis IS NOT NULL{keep}
),
{name} AS ({blocks})"""


# CTE chains defining ``stg_transaction`` (and its strict variant) and ``stg_refnis``.
STAGED_SALES_CTE = _staged_sales_cte("stg_transaction", strict=False)
STAGED_SALES_STRICT_CTE = _staged_sales_cte("stg_transaction_strict", strict=True)
STAGED_SALES_SOURCE_CTE = _staged_sales_cte("staged_with_source", strict=False, more=", source_file")
STAGED_SALES_STRICT_SOURCE_CTE = _staged_sales_cte("staged_strict_with_source", strict=True, more=", source_file")
STAGED_CODES_CTE = f"""stg_refnis AS (
  SELECT CAST(cd_refnis AS BIGINT) AS refnis,
         {sql_strip('tx_refnis_fr')} AS name_fr,
         {sql_strip('tx_refnis_nl')} AS name_nl,
         {sql_strip('tx_refnis_de')} AS name_de,
         CASE WHEN cd_sup_refnis = '-' THEN NULL ELSE {sql_long('cd_sup_refnis')} END AS sup_refnis,
         CAST(lvl_refnis AS BIGINT) AS lvl_refnis,
         CASE CAST(lvl_refnis AS BIGINT)
           {' '.join(f"WHEN {k} THEN '{v}'" for k, v in schemas.LEVEL_LABELS.items())}
         END AS lvl_type
  FROM area_codes
)"""

STG_TRANSACTION_SQL = f"WITH {STAGED_SALES_CTE} SELECT {', '.join(schemas.STG_TRANSACTION_COLUMNS)} FROM stg_transaction"
STG_TRANSACTION_STRICT_SQL = (
    f"WITH {STAGED_SALES_STRICT_CTE} SELECT {', '.join(schemas.STG_TRANSACTION_COLUMNS)} FROM stg_transaction_strict"
)
STG_REFNIS_SQL = f"WITH {STAGED_CODES_CTE} SELECT * FROM stg_refnis"
