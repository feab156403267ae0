"""Append sales sheet rows to the staged table as they arrive.

A stream reads the files that are new or changed since the last run and stages them in
batches of bounded size. Staging is row-local (each sheet row unpivots on its own, and a
file's header rows are recognised by their position), so it needs no state. The staged files
carry the id of every sheet row. That makes appending safe to repeat: a batch leaves out rows
that the table has, whether they come from a batch that was stopped half way, a file that
grew, or a full refresh. The facts of one sheet row lie in one file, so it has all or none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from immostat.plans.staging import stage_sales
from immostat.sources.catalog import is_made_from, location_of, replace_table, source_root

# Input files taken per micro-batch; bounds the size of one batch.
FILES_PER_BATCH = 64
ROW_ID = "sheet_row_id"


def append_rows(cells: DataFrame, location: str) -> None:
    """Stage the sheet rows that the files in ``location`` don't have yet, and add them.

    Only staged rows in the range of the new ids are looked at, which file statistics
    find: rows that arrive in order meet none.
    """
    low, high = cells.agg(F.min(ROW_ID), F.max(ROW_ID)).first()
    if low is None:
        return
    staged = cells.sparkSession.read.schema(f"{ROW_ID} {cells.schema[ROW_ID].dataType.simpleString()}").parquet(location)
    done = staged.where(F.col(ROW_ID).between(low, high))
    if not done.isEmpty():
        cells = cells.join(done.distinct(), ROW_ID, "left_anti")
    stage_sales(cells, keep=ROW_ID).write.mode("append").parquet(location)


def start_incremental_staging(
    spark: SparkSession, files: str, source: str, name: str = "stg_transaction", available_now: bool = True, files_per_batch: int = FILES_PER_BATCH
) -> StreamingQuery:
    """Start the stream of sheet ``files``, which are part of ``source``, into table ``name``.

    A table that was made from another source is replaced first. With
    ``available_now`` the query processes what is there and stops; otherwise it keeps
    looking for new files. Its progress is kept beside the table's files, and after a refresh
    of the table all input files are read once more.
    """
    cells = spark.read.parquet(files)
    if not is_made_from(spark, name, source):
        replace_table(stage_sales(cells.limit(0), keep=ROW_ID), name, source_root(spark, source), unlisted=ROW_ID)
    location = location_of(spark, name)

    def append_batch(batch: DataFrame, _: int) -> None:
        append_rows(batch, location)

    # A stream takes a single file only by a pattern, so the path is written as one that matches nothing else.
    pattern = f"{files.rstrip('/')[:-1]}[{files.rstrip('/')[-1]}]"
    arriving = spark.readStream.schema(cells.schema).option("maxFilesPerTrigger", files_per_batch).parquet(pattern)
    writer = arriving.writeStream.foreachBatch(append_batch).option("checkpointLocation", f"{location}-progress/stream")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def _listed(spark: SparkSession, files: str) -> DataFrame:
    """The input files and when they last changed; their content is not read."""
    return spark.read.format("binaryFile").load(files).select("path", "modificationTime")


def append_new_rows(spark: SparkSession, files: str, source: str, name: str = "stg_transaction") -> DataFrame:
    """Append what has arrived since the last run to table ``name`` and return the table.

    The stream takes new files. Those that it has read before and that changed since are
    found by their time and read again; one that changes during the run is taken by the next.
    """
    found = _listed(spark, files).collect()
    start_incremental_staging(spark, files, source, name).awaitTermination()
    location = location_of(spark, name)
    log = f"{location}-progress/files"
    seen = spark.createDataFrame(found, "path string, modificationTime timestamp")
    seen.limit(0).write.mode("append").parquet(log)
    before = spark.read.schema(seen.schema).parquet(log).groupBy("path").agg(F.max("modificationTime").alias("read"))
    changed = [row["path"] for row in seen.join(before, "path").where("modificationTime > read").select("path").collect()]
    for start in range(0, len(changed), FILES_PER_BATCH):
        append_rows(spark.read.parquet(*changed[start : start + FILES_PER_BATCH]), location)
    seen.write.mode("append").parquet(log)
    spark.catalog.refreshTable(name)
    return spark.table(name)
