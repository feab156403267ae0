"""Administrative hierarchy: flatten parent links into one row per municipality.

Each hop matches only nodes of the expected level, with the level test inside
the join condition, so a missing or skipped level leaves the lower row intact:
the ancestor code taken from the child's parent pointer stays, its names and
everything above are NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immostat import schemas
from immostat.operators.joins import DEFAULT_BROADCAST_ROWS, fits_broadcast, skew_safe_join

_LEVEL_NUMBER = {label: number for number, label in schemas.LEVEL_LABELS.items()}


def level_nodes(nodes: DataFrame, level: str, prefix: str) -> DataFrame:
    """Nodes of one level, renamed ``{prefix}_key``, ``{prefix}_name_*`` and ``{prefix}_sup``."""
    return nodes.where(F.col("lvl_refnis") == F.lit(_LEVEL_NUMBER[level])).select(
        F.col("refnis").alias(f"{prefix}_key"),
        *[F.col(f"name_{lang}").alias(f"{prefix}_name_{lang}") for lang in schemas.LANGS],
        F.col("sup_refnis").alias(f"{prefix}_sup"),
    )


def _climb(child: DataFrame, nodes: DataFrame, level: str, code_col: str, small: bool) -> DataFrame:
    """Left-join the ``level`` node whose code is ``code_col`` of ``child``."""
    parent = level_nodes(nodes, level, level)
    if small:
        joined = child.join(F.broadcast(parent), child[code_col] == parent[f"{level}_key"], "left")
    else:
        joined = skew_safe_join(child, parent, code_col, f"{level}_key", "left")
    return joined.drop(f"{level}_key")


def flatten_hierarchy(nodes: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """One row per municipality node with its district, province and region.

    ``nodes`` is the staged code list. A repeated ancestor node repeats the row,
    as a chain of left joins does. The dimension is small relative to the facts
    and is flattened once, before the facts are joined to it. One bounded count
    of the code list decides whether the ancestor levels are broadcast; a code
    list beyond that bound takes shuffle joins.
    """
    small = fits_broadcast(nodes, max_broadcast_rows)
    municipalities = level_nodes(nodes, "municipality", "municipality").select(
        F.col("municipality_key").alias("municipality_code"),
        *[F.col(f"municipality_name_{lang}") for lang in schemas.LANGS],
        F.col("municipality_sup").alias("district_code"),
    )
    with_district = _climb(municipalities, nodes, "district", "district_code", small).withColumnRenamed(
        "district_sup", "province_code"
    )
    with_province = _climb(with_district, nodes, "province", "province_code", small).withColumnRenamed(
        "province_sup", "region_code"
    )
    with_region = _climb(with_province, nodes, "region", "region_code", small).drop("region_sup")
    return with_region.select(*schemas.HIERARCHY_COLUMNS)


def attach_hierarchy(rows: DataFrame, flat: DataFrame, code: str = "refnis", heavy_rows: int | None = None) -> DataFrame:
    """Add the flattened hierarchy to rows that carry a municipality's code, from then on ``municipality_code``.

    A row without a municipality node stays once, with NULL hierarchy columns; a node
    listed twice doubles its rows. ``heavy_rows`` is that of ``skew_safe_join``.
    """
    nodes = flat.withColumnRenamed("municipality_code", "_node_code")
    coded = rows.withColumnRenamed(code, "municipality_code")
    return skew_safe_join(coded, nodes, "municipality_code", "_node_code", "left", heavy_rows=heavy_rows).drop("_node_code")


def enrich_facts(facts: DataFrame, flat: DataFrame) -> DataFrame:
    """Attach the flattened hierarchy to every staged fact."""
    return attach_hierarchy(facts.withColumnRenamed("municipality", "municipality_name_local"), flat).select(*schemas.INT_TRANSACTION_COLUMNS)


# Reference SQL (DuckDB dialect): the flattened hierarchy and the enriched
# facts over the staged tables, as CTEs that follow the staging CTEs.
_LANG_COLS = "{a}.name_fr AS {p}_name_fr, {a}.name_nl AS {p}_name_nl, {a}.name_de AS {p}_name_de"

FLAT_HIERARCHY_CTE = f"""flat_hierarchy AS (
  SELECT m.refnis AS municipality_code, {_LANG_COLS.format(a='m', p='municipality')},
         m.sup_refnis AS district_code, {_LANG_COLS.format(a='d', p='district')},
         d.sup_refnis AS province_code, {_LANG_COLS.format(a='p', p='province')},
         p.sup_refnis AS region_code, {_LANG_COLS.format(a='r', p='region')}
  FROM stg_refnis m
  LEFT JOIN stg_refnis d ON d.refnis = m.sup_refnis AND d.lvl_refnis = 3
  LEFT JOIN stg_refnis p ON p.refnis = d.sup_refnis AND p.lvl_refnis = 2
  LEFT JOIN stg_refnis r ON r.refnis = p.sup_refnis AND r.lvl_refnis = 1
  WHERE m.lvl_refnis = 4
)"""

ENRICHED_FACTS_CTE = f"""int_transaction AS (
  SELECT s.refnis AS municipality_code, s.municipality AS municipality_name_local,
         s.year, s.quarter, s.property_type, s.n_transactions, s.median_price, s.price_q1, s.price_q3,
         {', '.join('f.' + c for c in schemas.HIERARCHY_COLUMNS[1:])}
  FROM stg_transaction s LEFT JOIN flat_hierarchy f ON f.municipality_code = s.refnis
)"""
