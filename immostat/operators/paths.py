"""Ancestor paths in a parent-pointer tree of any depth.

Paths grow one hop per round: every still-open path looks up the parent of
its last code with one join against the node table, and closes when the chain
reaches a root, a code that is no node, or a code already on the path (a
cycle). Only open paths take part in the next round, so the work shrinks as
chains end; the number of rounds is the longest chain. Every round is kept in the
shared folder, so none is computed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immostat.sources.catalog import kept


def ancestor_paths(nodes: DataFrame, code: str = "refnis", parent: str = "sup_refnis") -> DataFrame:
    """One row per distinct code: ``depth``, ``root_refnis``, ``path`` and ``dangling``.

    A code listed several times takes its smallest non-NULL parent. ``path``
    lists the codes from the parent upward while the parent exists as a node and
    is not already on the path; ``root_refnis`` is its last code (the code itself
    when the path is empty); ``dangling`` is true when the chain stops at a
    parent code that is no node.
    """
    links = kept(nodes.groupBy(F.col(code).alias("_node")).agg(F.min(parent).alias("_up")), "links")

    # State per code: the path so far and the next parent to look at (NULL: stop).
    state = links.select(
        F.col("_node").alias("refnis"),
        F.array().cast("array<bigint>").alias("path"),
        F.col("_up").alias("_next"),
        F.lit(False).alias("dangling"),
    )
    done = state.where(F.col("_next").isNull()).select("refnis", "path", "dangling")
    open_ = state.where(F.col("_next").isNotNull())

    while True:  # a path never repeats a code, so every chain ends
        step = open_.join(links, open_["_next"] == links["_node"], "left")
        # Parent is a node not yet on the path: extend the path and go on.
        extend = F.col("_node").isNotNull() & ~F.array_contains("path", F.col("_next"))
        advanced = kept(step.select(
            "refnis",
            F.when(extend, F.array_append("path", F.col("_next"))).otherwise(F.col("path")).alias("path"),
            F.when(extend, F.col("_up")).alias("_next"),
            F.col("_node").isNull().alias("dangling"),
        ), "paths")
        done = done.unionByName(advanced.where(F.col("_next").isNull()).select("refnis", "path", "dangling"))
        open_ = advanced.where(F.col("_next").isNotNull())
        if open_.isEmpty():
            break

    return done.select(
        F.col("refnis").cast("bigint").alias("refnis"),
        F.size("path").cast("bigint").alias("depth"),
        F.coalesce(F.try_element_at("path", F.lit(-1)), F.col("refnis")).cast("bigint").alias("root_refnis"),
        "path",
        "dangling",
    )
