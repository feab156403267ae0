"""Ranking, top-k, sampling and preview operators.

Ordering follows two explicit rules instead of engine defaults: in a
descending ranking NULL comes first, and tie-breaking names sort ascending
with NULL last. Per-group top-n uses ``row_number`` with a rank filter, which
Spark plans as a WindowGroupLimit that trims each group before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from immostat.sources.catalog import kept


def desc_nulls_first(c: str) -> Column:
    return F.col(c).desc_nulls_first()


def asc_nulls_last(c: str) -> Column:
    return F.col(c).asc_nulls_last()


def top_n_per_group(
    df: DataFrame,
    group: list[str],
    metric: str,
    tiebreak: list[str],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the first ``n`` rows of each group by ``metric`` descending (NULL first).

    Ranks are 1, 2, 3... with no shared values; ``tiebreak`` columns decide ties,
    ascending with NULL last.
    """
    w = Window.partitionBy(*group).orderBy(desc_nulls_first(metric), *[asc_nulls_last(c) for c in tiebreak])
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n).withColumn(
        rank_col, F.col(rank_col).cast("bigint")
    )


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """First ``k`` rows of a sort; planned as a distributed TakeOrderedAndProject."""
    return df.orderBy(*order).limit(k)


def position_in_order(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Number rows 1, 2, 3... in a total order over the whole frame.

    Rows are dealt to ranges of the order and numbered within each range; a range
    starts where the counts of those before it end, so only one row per range ever
    meets in one task.
    """
    ranged = kept(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n")).select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    numbered = ranged.withColumn("_place", F.row_number().over(Window.partitionBy("_range").orderBy(*order)))
    return numbered.join(starts, "_range").select(*df.columns, (F.col("_start") + F.col("_place")).alias(name))


def random_rows(df: DataFrame, n: int = 5, seed: int = 42) -> DataFrame:
    """Exactly ``n`` rows drawn without replacement (all rows if fewer).

    Rows are ordered by a seeded hash of their content, then by the content
    itself, and the first ``n`` kept: a distributed top-k, independent of how
    the input is partitioned, so a fixed seed draws the same rows again.
    """
    cols = df.columns
    return df.orderBy(F.xxhash64(F.lit(seed), *cols), *[F.col(c).asc_nulls_last() for c in cols]).limit(n)


def preview_rows(df: DataFrame, order: list[str], n: int = 5) -> DataFrame:
    """First ``n`` rows in source order, columns unchanged."""
    return df.orderBy(*[F.col(c).asc() for c in order]).limit(n)
