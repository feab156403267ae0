"""Checks of delivered sales workbooks, and how far later deliveries restate earlier figures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from immostat import schemas
from immostat.functions.exprs import parse_double, parse_long, percentage, strip_text
from immostat.plans.staging import STAGED_SALES_STRICT_SOURCE_CTE, sql_double, sql_long, sql_strip
from immostat.sources.sheets import cell, sheet_body

# Texts that stand for a value which is deliberately not published.
UNPUBLISHED = ("-", "n/a")

_COUNTS = [f"c{start:02d}" for _, start in schemas.PROPERTY_BLOCKS]
_PRICES = [f"c{start + k:02d}" for _, start in schemas.PROPERTY_BLOCKS for k in (1, 2, 3)]
_STAGED = sorted(["c00", "c01", "c02", "c03", *_COUNTS, *_PRICES])
_NUMBERS = sorted(["c02", *_COUNTS, *_PRICES])


def _is_data() -> Column:
    return parse_long(cell(0)).isNotNull()


def lost_cells(cells: DataFrame) -> DataFrame:
    """Every cell whose text staging would lose, as ``sheet_row_id``, ``column_name``, the unchanged ``text`` and ``source_file``.

    These are unparsable numbers of data rows, and the code cell of rows that are dropped
    for it: those without a code that have text in another cell, which a footnote has not.
    Cells become rows before they are parsed, so that one short piece of code parses them all.
    """
    named = {c: F.struct(F.lit(c).alias("column_name"), F.col(c).alias("text")) for c in ("c00", *_NUMBERS)}
    has_text = F.exists(F.array(*schemas.SHEET_CELLS[1:]), lambda text: F.coalesce(strip_text(text) != "", F.lit(False)))
    looked_at = F.when(_is_data(), F.array(*(named[c] for c in _NUMBERS))).when(has_text, F.array(named["c00"]))
    found = sheet_body(cells, schemas.DATA_SHEET, schemas.HEADER_ROWS).select("sheet_row_id", "source_file", F.inline(looked_at))
    parsed = F.when(F.col("column_name").isin(_PRICES), parse_double("text").isNotNull()).otherwise(parse_long("text").isNotNull())
    lost = (F.col("column_name") == "c00") | (~parsed & ~strip_text("text").isin("", *UNPUBLISHED))
    return found.where(lost).select("sheet_row_id", "column_name", "text", "source_file")


def check_deliveries(cells: DataFrame, lost: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One row per workbook file that was announced or arrived: what it holds and what staging would lose.

    ``lost`` is what ``lost_cells`` found, which tells the cells and rows that each file
    loses. Data rows with the same staged cells are counted together, which gives the repeated ones.
    """
    arrived = cells.groupBy("source_file").agg(F.bool_or(F.col("sheet_name") == schemas.DATA_SHEET).alias("sheet_found"))
    alike = sheet_body(cells, schemas.DATA_SHEET, schemas.HEADER_ROWS).where(_is_data()).groupBy("source_file", *_STAGED).agg(F.count(F.lit(1)).alias("n"))
    held = alike.groupBy("source_file").agg(F.sum("n").alias("n_data_rows"), F.sum(F.col("n") - 1).alias("n_repeated_rows"))
    code = F.col("column_name") == "c00"
    losses = lost.groupBy("source_file").agg(F.count_if(code).alias("n_dropped_rows"), F.count_if(~code).alias("n_lost_cells"))
    listed = deliveries.select(F.col("file_path").alias("source_file"), F.lit(True).alias("listed")).distinct()
    both = arrived.join(held, "source_file", "left").join(losses, "source_file", "left").join(listed, "source_file", "full")
    return both.select(
        "source_file",
        *[F.coalesce(c, F.lit(False)).alias(c) for c in ("listed", "sheet_found")],
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_data_rows", "n_dropped_rows", "n_repeated_rows", "n_lost_cells")],
    )


_MEASURES = schemas.BLOCK_MEASURES
_POINT = ["refnis", "municipality", "year", "quarter", "property_type"]
# Delivery time, in microseconds, of files that nobody announced: older than any other.
_UNANNOUNCED = -(1 << 62)


def revision_impact(facts: DataFrame, deliveries: DataFrame, n_tasks: int) -> DataFrame:
    """How many figures later deliveries restate and change, and by how many sales, per quarter and property type.

    ``facts`` are strictly staged and carry their ``source_file``. Files delivered
    at the same time are one delivery. A restated figure is compared if its oldest
    and its newest delivery each give one set of measures. Four minima and maxima
    per figure decide that: the smallest and largest measures of either delivery.

    Few figures repeat within one input file, so the facts are dealt to ``n_tasks`` as they are
    and only then sorted by figure. Those of a municipality and quarter stay together.
    """
    times = deliveries.groupBy(F.col("file_path").alias("source_file")).agg(F.max(F.unix_micros(F.col("modified_at").cast("timestamp"))).alias("at"))
    dated = facts.join(times, "source_file", "left").withColumn("at", F.coalesce("at", F.lit(_UNANNOUNCED)))
    forward, backward = F.struct("at", *_MEASURES), F.struct((-F.col("at")).alias("at"), *_MEASURES)
    points = dated.drop("source_file").repartition(n_tasks, *_POINT[:4]).groupBy(*_POINT).agg(
        F.min(forward).alias("old_low"), F.max(backward).alias("old_high"), F.min(backward).alias("new_low"), F.max(forward).alias("new_high")
    )

    def equal(a: str, b: str) -> Column:
        return F.struct(*[f"{a}.{m}" for m in _MEASURES]).eqNullSafe(F.struct(*[f"{b}.{m}" for m in _MEASURES]))

    first, latest = F.col("old_low.n_transactions"), F.col("new_high.n_transactions")
    restated = F.col("old_low.at") != F.col("new_high.at")
    compared = restated & equal("old_low", "old_high") & equal("new_low", "new_high") & first.isNotNull() & latest.isNotNull()
    impact = points.groupBy("year", "quarter", "property_type").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.count_if(restated).alias("n_restated"),
        F.count_if(compared & ~equal("old_low", "new_high")).alias("n_changed"),
        F.coalesce(F.sum(F.when(compared, first)), F.lit(0)).alias("first_transactions"),
        F.coalesce(F.sum(F.when(compared, latest)), F.lit(0)).alias("latest_transactions"),
    )
    return impact.withColumn("change_pct", percentage(F.col("latest_transactions") - F.col("first_transactions"), "first_transactions"))


# Reference SQL (DuckDB dialect) over the raw tables; tests compare the Spark plans with it.
def _sql_is_lost(name: str) -> str:
    parsed = sql_double(name) if name in _PRICES else sql_long(name)
    return f"coalesce({parsed} IS NULL AND {sql_strip(name)} NOT IN ('', '-', 'n/a'), false)"


_SQL_OTHER_TEXT = " OR ".join(f"coalesce({sql_strip(c)}, '') <> ''" for c in schemas.SHEET_CELLS[1:])
_SQL_BODY = f"""body AS (
  SELECT *, {sql_long('c00')} IS NOT NULL AS is_data, {_SQL_OTHER_TEXT} AS has_text
  FROM sales_sheet WHERE sheet_name = '{schemas.DATA_SHEET}' AND row_index >= {schemas.HEADER_ROWS}
)"""
CHECK_DELIVERIES_SQL = f"""WITH {_SQL_BODY},
counted AS (
  SELECT source_file, count(*) FILTER (WHERE is_data) AS n_data, count(*) FILTER (WHERE NOT is_data AND has_text) AS n_dropped,
         count(DISTINCT row({', '.join(_STAGED)})) FILTER (WHERE is_data) AS n_different,
         coalesce(sum({' + '.join(f'CAST({_sql_is_lost(c)} AS INT)' for c in _NUMBERS)}) FILTER (WHERE is_data), 0) AS n_lost
  FROM body GROUP BY source_file
)
SELECT f AS source_file, f IN (SELECT file_path FROM publications) AS listed,
       f IN (SELECT source_file FROM sales_sheet WHERE sheet_name = '{schemas.DATA_SHEET}') AS sheet_found,
       coalesce(n_data, 0) AS n_data_rows, coalesce(n_dropped, 0) AS n_dropped_rows,
       coalesce(n_data - n_different, 0) AS n_repeated_rows, coalesce(n_lost, 0) AS n_lost_cells
FROM (SELECT file_path AS f FROM publications UNION SELECT source_file FROM sales_sheet) LEFT JOIN counted ON source_file = f"""
LOST_CELLS_SQL = f"WITH {_SQL_BODY} SELECT sheet_row_id, 'c00' AS column_name, c00 AS text FROM body WHERE NOT is_data AND has_text" + "".join(
    f" UNION ALL SELECT sheet_row_id, '{c}', {c} FROM body WHERE is_data AND {_sql_is_lost(c)}" for c in _NUMBERS
)

REVISION_IMPACT_SQL = f"""WITH {STAGED_SALES_STRICT_SOURCE_CTE},
per_delivery AS (
  SELECT {', '.join(_POINT)}, coalesce(modified_at, TIMESTAMP '0001-01-01') AS delivered,
         count(DISTINCT row({', '.join(_MEASURES)})) AS n_sets, min(row({', '.join(_MEASURES)})) AS measures, min(n_transactions) AS sales
  FROM staged_strict_with_source
  LEFT JOIN (SELECT file_path, max(modified_at) AS modified_at FROM publications GROUP BY 1) ON file_path = source_file
  GROUP BY ALL
),
ends AS (
  SELECT *, row_number() OVER (PARTITION BY {', '.join(_POINT)} ORDER BY delivered) AS place, count(*) OVER (PARTITION BY {', '.join(_POINT)}) AS n_deliveries
  FROM per_delivery
),
points AS (
  SELECT o.year, o.quarter, o.property_type, o.n_deliveries > 1 AS restated, o.measures IS DISTINCT FROM n.measures AS changed,
         o.sales AS old_sales, n.sales AS new_sales,
         o.n_deliveries > 1 AND o.n_sets = 1 AND n.n_sets = 1 AND o.sales IS NOT NULL AND n.sales IS NOT NULL AS compared
  FROM ends o JOIN ends n ON {' AND '.join(f'o.{c} IS NOT DISTINCT FROM n.{c}' for c in _POINT)}
  WHERE o.place = 1 AND n.place = n.n_deliveries
)
SELECT year, quarter, property_type, count(*) AS n_points, count(*) FILTER (WHERE restated) AS n_restated,
       count(*) FILTER (WHERE compared AND changed) AS n_changed,
       coalesce(sum(old_sales) FILTER (WHERE compared), 0) AS first_transactions,
       coalesce(sum(new_sales) FILTER (WHERE compared), 0) AS latest_transactions,
       CASE WHEN first_transactions <> 0 THEN 100 * (latest_transactions - first_transactions) / first_transactions END AS change_pct
FROM points GROUP BY year, quarter, property_type"""
