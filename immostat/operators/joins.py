"""Joins that broadcast a dimension only after a bounded look at its rows proves it small.

A larger dimension takes a shuffled hash join: a task holds its part of the dimension and
lets the facts pass by unsorted, so a code with very many facts needs no more memory than
others. Adaptive execution splits skewed partitions, though never what one task wrote; codes
known to have too many facts for that can be dealt to several tasks from the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from immostat.sources.catalog import kept

# What we accept to broadcast whole: rows, and bytes of text in them.
DEFAULT_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 64 << 20
# Up to so many partitions (``spark.shuffle.sort.bypassMergeThreshold``), a shuffle writes rows as
# they come. With more, a task holds all its rows in memory until it has sorted them by partition.
STREAMED_PARTITIONS = 200


def fits_broadcast(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows with little text; reading stops after max_rows + 1."""
    texts = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in df.schema.fields if f.dataType == T.StringType()]
    rows, size = df.limit(max_rows + 1).agg(F.count(F.lit(1)), F.sum(sum(texts, F.lit(0)))).first()
    return rows <= max_rows and (size or 0) <= MAX_BROADCAST_BYTES


def skew_safe_join(
    facts: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, how: str = "left", max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    heavy_rows: int | None = None,
) -> DataFrame:
    """Join ``facts`` to ``dim`` on ``facts[fact_key] == dim[dim_key]``, fact columns first.

    ``how`` is ``"left"`` or ``"inner"``. With a large ``dim``, a key is dealt to one more task for
    every ``heavy_rows`` facts it has, if given; this counts the facts of each key beforehand.
    Both sides are then dealt to so few partitions that no task holds the rows it deals.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"unsupported join type: {how}")
    if fits_broadcast(dim, max_broadcast_rows):
        return facts.join(F.broadcast(dim), facts[fact_key] == dim[dim_key], how)
    if heavy_rows is None:
        return facts.join(dim.hint("shuffle_hash"), facts[fact_key] == dim[dim_key], how)
    parts = F.ceil(F.count(F.lit(1)) / heavy_rows).cast("int").alias("_parts")
    heavy = F.broadcast(kept(facts.groupBy(F.col(fact_key).alias("_heavy")).agg(parts).where("_heavy IS NOT NULL AND _parts > 1"), "heavy-keys"))
    part = F.coalesce(F.pmod(F.xxhash64(*facts.columns), F.col("_parts")).cast("int"), F.lit(0)).alias("_part")
    parted = facts.join(heavy, facts[fact_key] == heavy["_heavy"], "left").select(facts["*"], part)
    parts_of_key = F.explode(F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1)).alias("_part")
    copied = dim.join(heavy, dim[dim_key] == heavy["_heavy"], "left").select(dim["*"], parts_of_key)
    # A join raises the number of partitions to the session's, unless something follows the dealing, as the renaming does.
    partitions = min(int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions")), STREAMED_PARTITIONS)
    dealt = parted.repartition(partitions, fact_key, "_part").withColumnRenamed("_part", "_fact_part")
    dims = copied.repartition(partitions, dim_key, "_part").withColumnRenamed("_part", "_dim_part").hint("shuffle_hash")
    return dealt.join(dims, (dealt[fact_key] == dims[dim_key]) & (dealt["_fact_part"] == dims["_dim_part"]), how).drop("_fact_part", "_dim_part")
