"""Merge restated quarters: per fact key, keep only the latest delivered file's rows.

Revision workbooks arrive weeks after the originals and restate recent
quarters. Files are numbered in delivery order; the winner per key is the
maximum of that number over a window partitioned by the key, and only rows of
the winning file are kept. The window and the final duplicate removal share one
partitioning on the key, so the facts are read once and shuffled once; the
window's row buffer spills to disk, so a key holding many rows does not have
to fit in memory. Facts that lie side by side in one row share a key, so such rows
are merged as they are and spread into facts afterwards.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from immostat.operators.joins import DEFAULT_BROADCAST_ROWS, fits_broadcast
from immostat.sources.catalog import replace_table

# Delivery time given to files missing from the delivery list: older than any listed file.
_NEVER_DELIVERED = "0001-01-01 00:00:00"


def latest_revision(
    facts: DataFrame,
    deliveries: DataFrame,
    key: list[str],
    file_col: str = "source_file",
    delivered_file_col: str = "file_path",
    delivered_at_col: str = "modified_at",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    together: Sequence[str] | None = None,
    spread: Callable[[DataFrame], DataFrame] | None = None,
    n_tasks: int | None = None,
) -> DataFrame:
    """Rows of ``facts`` from the latest delivered file among those holding each key.

    ``key`` columns compare NULL-safely (a NULL is a value), exactly as text.
    Files not in ``deliveries`` rank below every listed file; equal delivery
    times are decided by the greater file name. Rows equal in every column
    collapse into one; distinct rows of the winning file for one key are all kept.

    The winner is a maximum over a window partitioned by the key, so the input
    is read and staged once and nothing that grows with it is broadcast. Rows that agree
    in ``together``, a part of the key, come out in one partition, which saves
    later steps on them a shuffle. ``spread`` turns the rows that are kept into facts
    before equal ones collapse; it has to keep the columns of ``together``. ``n_tasks`` deals
    the rows to so many tasks; without it Spark goes by their compressed size, and a task
    may get many times that in memory.
    """
    delivered = deliveries.groupBy(F.col(delivered_file_col).alias("_file")).agg(
        F.max(F.col(delivered_at_col).cast("timestamp")).alias("_at")
    )
    if fits_broadcast(delivered, max_broadcast_rows):
        delivered = F.broadcast(delivered)
    at = F.coalesce(F.col("_at"), F.lit(_NEVER_DELIVERED).cast("timestamp"))
    dated = facts.join(delivered, facts[file_col] == delivered["_file"], "left").select(*facts.columns, at.alias("_at"))
    # Dealt out first, so that the structs that compare files are made after the shuffle.
    parts = [n_tasks] if n_tasks else []
    revised = dated.repartition(*parts, *(together or key)).withColumn("_revision", F.struct("_at", file_col))
    latest = F.max("_revision").over(Window.partitionBy(*key))
    kept = revised.withColumn("_latest", latest).where("_revision = _latest").select(*facts.columns)
    return (spread(kept) if spread else kept).dropDuplicates()


def upsert_current_facts(
    staged: DataFrame, deliveries: DataFrame, key: list[str], name: str = "current_facts", root: str | None = None,
    row_key: list[str] | None = None, spread: Callable[[DataFrame], DataFrame] | None = None, n_tasks: int | None = None,
) -> DataFrame:
    """Merge newly staged rows into the stored table of current facts and return it.

    The stored rows keep their ``source_file``, so they compete with the new
    rows by the same rule: per key the latest delivered file wins and restated
    keys are replaced. A file that is staged again replaces what the table has
    of it. The new version is written beside the old one and the table is
    switched to it in one step, so readers never see a partial merge. ``staged`` may
    hold several facts in a row, which ``row_key`` and ``spread`` then tell apart; ``n_tasks``
    merge them.
    """
    spark = staged.sparkSession
    merged = latest_revision(staged, deliveries, row_key or key, spread=spread, n_tasks=n_tasks)
    if spark.catalog.tableExists(name):
        others = spark.table(name).join(staged.select("source_file").distinct(), "source_file", "left_anti").select(*merged.columns)
        if not others.isEmpty():
            merged = latest_revision(others.unionByName(merged), deliveries, key)
    replace_table(merged, name, root)
    return spark.table(name)
