"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immostat.llm.text import stored


def connected_components(links: DataFrame, left: str = "left", right: str = "right") -> DataFrame:
    """Rows (id, component) for every id in a link; the component is its smallest id.

    Every round ties each node's larger neighbours, then its smaller ones, to its smallest
    neighbour. Links only ever move towards smaller ids, and their number doesn't grow, so
    a graph of stars is left after few rounds. NULL ends and links of an id to itself are
    ignored.
    """
    spark = links.sparkSession
    ends = F.least(left, right).alias("low"), F.greatest(left, right).alias("high")
    edges = links.where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col(left) != F.col(right))).select(*ends).distinct()
    before = None
    while True:
        both = edges.union(edges.select("high", "low")).toDF("node", "other")
        lowest = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
        edges = both.join(lowest, "node").where("other > node").select(F.col("least").alias("low"), F.col("other").alias("high"))
        lowest = edges.groupBy("high").agg(F.min("low").alias("least"))
        tied = edges.join(lowest, "high")
        edges = tied.select("least", "high").union(tied.where("low <> least").select("least", "low")).toDF("low", "high").distinct()
        edges = stored(spark, edges, "components")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("high").alias("id"), F.col("low").alias("component")).union(edges.select("low", "low").distinct())
        before = now
