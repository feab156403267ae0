"""Data-quality profiles of the staged facts and the code list.

Each profile is one aggregation pass (partial aggregation before the shuffle),
so a code that carries a large share of the facts reduces to one partial row
per input partition instead of one oversized group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immostat import schemas
from immostat.operators.joins import DEFAULT_BROADCAST_ROWS, fits_broadcast
from immostat.operators.stats import column_completeness, nullity_patterns, value_counts
from immostat.functions.exprs import percentage, round_half_away
from immostat.plans.staging import STAGED_CODES_CTE, STAGED_SALES_CTE, STAGED_SALES_STRICT_CTE

MUNICIPALITY_LEVEL = 4

# Staged fact columns whose joint missingness is profiled.
PATTERN_COLUMNS = ("municipality", "year", "quarter", "n_transactions", "median_price", "price_q1", "price_q3")


def fact_completeness(staged: DataFrame) -> DataFrame:
    """Non-NULL count and fraction for every staged fact column."""
    return column_completeness(staged)


def fact_nullity_patterns(staged: DataFrame) -> DataFrame:
    """Row counts per combination of missing staged columns."""
    return nullity_patterns(staged, list(PATTERN_COLUMNS))


def code_list_completeness(nodes: DataFrame) -> DataFrame:
    """Non-NULL count and fraction for every column of the cleaned code list."""
    return column_completeness(nodes)


def level_value_counts(nodes: DataFrame) -> DataFrame:
    """Number of code-list rows per level label; unlabelled levels are left out."""
    return value_counts(nodes, "lvl_type", "n_nodes").select("lvl_type", F.col("n_nodes").cast("bigint"))


def unmatched_fact_codes(
    staged: DataFrame, nodes: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Fact codes without a municipality node, with their fact count, sales and year span.

    Facts are first reduced to one row per code (partial aggregation), and only
    that summary meets the node codes, in an anti join.
    """
    per_code = staged.groupBy("refnis").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_facts"),
        F.coalesce(F.sum("n_transactions"), F.lit(0)).cast("bigint").alias("total_transactions"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    municipal = nodes.where(F.col("lvl_refnis") == F.lit(MUNICIPALITY_LEVEL)).select(
        F.col("refnis").alias("_node")
    ).distinct()
    if fits_broadcast(municipal, max_broadcast_rows):
        municipal = F.broadcast(municipal)
    unmatched = per_code.join(municipal, per_code["refnis"] == municipal["_node"], "left_anti")
    return unmatched.select("refnis", "n_facts", "total_transactions", "first_year", "last_year")


def duplicate_area_codes(nodes: DataFrame) -> DataFrame:
    """Code and level pairs listed more than once, with how many distinct variants they have.

    A variant is a distinct (French, Dutch, German name, parent) combination,
    NULL counting as a value.
    """
    variant = F.struct("name_fr", "name_nl", "name_de", "sup_refnis")
    return (
        nodes.groupBy("refnis", "lvl_refnis")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_rows"),
            F.count_distinct(variant).cast("bigint").alias("n_variants"),
        )
        .where(F.col("n_rows") >= 2)
    )


# Quarters numbered through the years.
QUARTER_NUMBER = "4 * year + try_cast(substr(quarter, 2) AS bigint)"


def quarter_coverage(strict_staged: DataFrame) -> DataFrame:
    """Per municipality code and property type: year span and quarters carrying a sales count.

    ``quarters_expected`` counts from the first to the last quarter with a row; ``quarters_with_sales`` counts distinct (year, quarter) pairs whose
    sales count is not NULL. Absent quarters have no row at all, so this shows
    gaps that a share of rows cannot. Distinct pairs are found by grouping on
    them first, so a code holding many rows reduces map-side before the shuffle.
    """
    pairs = strict_staged.groupBy("refnis", "property_type", "year", "quarter").agg(
        F.max(F.col("n_transactions").isNotNull()).alias("_has_sales")
    )
    span = pairs.groupBy("refnis", "property_type").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        (F.max(F.expr(QUARTER_NUMBER)) - F.min(F.expr(QUARTER_NUMBER)) + 1).cast("bigint").alias("quarters_expected"),
        F.count_if("_has_sales").cast("bigint").alias("quarters_with_sales"),
    )
    expected = F.col("quarters_expected")
    return span.select(
        "refnis",
        "property_type",
        "first_year",
        "last_year",
        "quarters_expected",
        "quarters_with_sales",
        round_half_away(percentage("quarters_with_sales", expected), 2).alias("coverage_pct"),
    )


def area_level_gaps(nodes: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """District, province and municipality nodes whose parent is not a node one level up.

    Enrichment follows parents one level at a time, so such a node leaves
    NULL ancestors on every fact below it. One row per distinct (code, level,
    parent) with ``n_rows`` listings, the sorted distinct levels listed under
    the parent code, and ``issue``: ``no_parent_code`` (no parent given),
    ``parent_not_listed`` (the parent code is no node) or ``level_skip``.
    Parents reduce to one row per code before the join, and that side is
    broadcast only after a bounded count proves it small.
    """
    parents = nodes.groupBy(F.col("refnis").alias("_parent")).agg(
        F.sort_array(F.collect_set("lvl_refnis")).alias("parent_levels")
    )
    if fits_broadcast(parents, max_broadcast_rows):
        parents = F.broadcast(parents)
    children = nodes.where(F.col("lvl_refnis").between(2, MUNICIPALITY_LEVEL)).groupBy("refnis", "lvl_refnis", "sup_refnis").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows")
    )
    joined = children.join(parents, children["sup_refnis"] == parents["_parent"], "left")
    levels = F.coalesce(F.col("parent_levels"), F.array().cast("array<bigint>"))
    issue = (
        F.when(F.col("sup_refnis").isNull(), F.lit("no_parent_code"))
        .when(F.col("_parent").isNull(), F.lit("parent_not_listed"))
        .otherwise(F.lit("level_skip"))
    )
    return joined.where(~F.array_contains(levels, F.col("lvl_refnis") - 1)).select(
        "refnis", "lvl_refnis", "sup_refnis", levels.alias("parent_levels"), issue.alias("issue"), "n_rows"
    )


# Reference SQL (DuckDB dialect) over the raw tables, stating what each profile
# returns; tests compare the Spark plans with it.


def _completeness_sql(table: str, columns: tuple[str, ...]) -> str:
    parts = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(*) AS total_rows, count({c}) AS non_null FROM {table}" for c in columns
    )
    return (
        "SELECT column_name, total_rows, non_null, "
        "CASE WHEN total_rows > 0 THEN non_null / total_rows END AS fraction "
        f"FROM ({parts})"
    )


COLUMN_COMPLETENESS_SQL = (
    f"WITH {STAGED_SALES_CTE} {_completeness_sql('stg_transaction', schemas.STG_TRANSACTION_COLUMNS)}"
)
NULLITY_PATTERNS_SQL = f"""WITH {STAGED_SALES_CTE}
SELECT {', '.join(f'{c} IS NULL AS {c}_null' for c in PATTERN_COLUMNS)}, count(*) AS row_count
FROM stg_transaction GROUP BY ALL"""
CODE_LIST_COMPLETENESS_SQL = (
    f"WITH {STAGED_CODES_CTE} {_completeness_sql('stg_refnis', schemas.STG_REFNIS_COLUMNS)}"
)
LEVEL_VALUE_COUNTS_SQL = f"""WITH {STAGED_CODES_CTE}
SELECT lvl_type, count(*) AS n_nodes FROM stg_refnis WHERE lvl_type IS NOT NULL GROUP BY lvl_type"""
UNMATCHED_FACT_CODES_SQL = f"""WITH {STAGED_SALES_CTE}, {STAGED_CODES_CTE}
SELECT refnis, count(*) AS n_facts, coalesce(sum(n_transactions), 0) AS total_transactions,
       min(year) AS first_year, max(year) AS last_year
FROM stg_transaction s
WHERE NOT EXISTS (SELECT 1 FROM stg_refnis r WHERE r.refnis = s.refnis AND r.lvl_refnis = {MUNICIPALITY_LEVEL})
GROUP BY refnis"""
DUPLICATE_AREA_CODES_SQL = f"""WITH {STAGED_CODES_CTE}
SELECT refnis, lvl_refnis, count(*) AS n_rows,
       count(DISTINCT (name_fr, name_nl, name_de, sup_refnis)) AS n_variants
FROM stg_refnis GROUP BY refnis, lvl_refnis HAVING count(*) >= 2"""
QUARTER_COVERAGE_SQL = f"""WITH {STAGED_SALES_STRICT_CTE}
SELECT refnis, property_type, min(year) AS first_year, max(year) AS last_year,
       (max(4 * year + TRY_CAST(substr(quarter, 2) AS BIGINT)) - min(4 * year + TRY_CAST(substr(quarter, 2) AS BIGINT)) + 1) AS quarters_expected,
       count(DISTINCT CASE WHEN n_transactions IS NOT NULL THEN (year, quarter) END) AS quarters_with_sales,
       CAST(round(TRY_CAST(printf('%.14e', 100.0 * count(DISTINCT CASE WHEN n_transactions IS NOT NULL
                                                   THEN (year, quarter) END)
                                     / (max(4 * year + TRY_CAST(substr(quarter, 2) AS BIGINT)) - min(4 * year + TRY_CAST(substr(quarter, 2) AS BIGINT)) + 1)) AS DECIMAL(38,12)), 2) AS DOUBLE)
         AS coverage_pct
FROM stg_transaction_strict GROUP BY refnis, property_type"""
AREA_LEVEL_GAPS_SQL = f"""WITH {STAGED_CODES_CTE},
parents AS (
  SELECT refnis AS parent, list_sort(list_distinct(list(lvl_refnis))) AS parent_levels
  FROM stg_refnis GROUP BY refnis
),
children AS (
  SELECT refnis, lvl_refnis, sup_refnis, count(*) AS n_rows FROM stg_refnis WHERE lvl_refnis BETWEEN 2 AND 4 GROUP BY ALL
)
SELECT c.refnis, c.lvl_refnis, c.sup_refnis, coalesce(p.parent_levels, []::BIGINT[]) AS parent_levels,
       CASE WHEN c.sup_refnis IS NULL THEN 'no_parent_code'
            WHEN p.parent IS NULL THEN 'parent_not_listed'
            ELSE 'level_skip' END AS issue,
       c.n_rows
FROM children c LEFT JOIN parents p ON p.parent = c.sup_refnis
WHERE NOT list_contains(coalesce(p.parent_levels, []::BIGINT[]), c.lvl_refnis - 1)"""
