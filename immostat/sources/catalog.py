"""Catalog tables: atomic replacement, ad hoc SQL and JDBC publishing.

A table is replaced by writing the new rows to a fresh versioned folder and
then pointing the catalog entry at it with one metadata statement. Readers see
either the old or the new version, never a half-written one, and a run that
stops part way leaves the previous version in place; rerunning repairs it.
Superseded version folders are left for a retention job to remove, as table
formats with time travel do.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def storage_root(spark: SparkSession) -> str:
    """Folder for versioned tables and stream progress: the session's warehouse."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def state_root(spark: SparkSession) -> str:
    """Shared folder for progress logs and lineage cuts.

    The cluster's checkpoint directory when set, else the session warehouse.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    return (configured or f"{storage_root(spark)}/_state").rstrip("/")


def source_tag(source: str) -> str:
    """A short name for a source location, so that what is stored for one source never mixes with another's."""
    return hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:16]


def source_root(spark: SparkSession, source: str) -> str:
    """Folder for the tables made from one source, so that a table's location tells where its rows came from."""
    return f"{storage_root(spark)}/sources/{source_tag(source)}"


def location_of(spark: SparkSession, name: str) -> str | None:
    """Where the files of a stored table are, or None if there is no such table."""
    if name not in {t.name for t in spark.catalog.listTables() if not t.isTemporary}:
        return None
    found = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(f'{spark.catalog.currentDatabase()}.{name}')}").where("col_name = 'Location'").first()
    return found["data_type"] if found else None


def is_made_from(spark: SparkSession, name: str, source: str) -> bool:
    """Whether table ``name`` is stored and holds what was made from ``source``."""
    return f"/sources/{source_tag(source)}/" in (location_of(spark, name) or "")


def kept(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate result to the shared folder and read it back.

    What reads it several times then does not compute it again, and a lost
    executor costs the tasks it ran and no more.
    """
    path = f"{state_root(df.sparkSession)}/steps/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def replace_table(
    df: DataFrame, name: str, root: str | None = None, partition_by: list[str] | None = None, file_format: str = "parquet", unlisted: str | None = None
) -> int:
    """Write ``df`` as a new version of table ``name`` and switch the table to it in one step.

    Rows are counted while they are written (no second pass). The column ``unlisted`` is
    in the files, but not in the table. Returns the count.
    """
    spark = df.sparkSession
    base = (root or storage_root(spark)).rstrip("/")
    location = f"{base}/_versions/{name}/{uuid.uuid4().hex}"
    counter = Observation(f"rows_{uuid.uuid4().hex}")
    writer = df.observe(counter, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.format(file_format).save(location)
    rows = int(counter.get["rows"])

    point_table(spark, name, location, df.drop(unlisted).schema if unlisted else df.schema, partition_by, file_format)
    return rows


def point_table(
    spark: SparkSession, name: str, location: str, schema: T.StructType, partition_by: list[str] | None = None, file_format: str = "parquet"
) -> None:
    """Let table ``name`` read the files in ``location``.

    With the same columns as before this is one metadata change. Other columns
    or partitions need a new catalog entry; the old version's files stay.
    """
    quoted, types = _quote(name), [(f.name, f.dataType) for f in schema.fields]
    if spark.catalog.tableExists(name):
        if not partition_by and [(f.name, f.dataType) for f in spark.table(name).schema.fields] == types:
            spark.sql(f"ALTER TABLE {quoted} SET LOCATION '{location}'")
            spark.catalog.refreshTable(name)
            return
        spark.sql(f"DROP TABLE {quoted}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = f"PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE {quoted} ({columns}) USING {file_format} {parts} LOCATION '{location}'")
    if partition_by:
        spark.catalog.recoverPartitions(name)


def sql_query(spark: SparkSession, text: str, tables: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Run a stored or ad hoc query in Spark SQL.

    ``tables`` names DataFrames to expose to the query; catalog tables are
    visible as they are. The names exist only while the query is analysed
    (the returned plan keeps what they stood for), so they never shadow
    stored tables of the same name afterwards; temporary views that the caller
    has under such a name are put back.
    """
    views = dict(tables or {})
    taken = {t.name for t in spark.catalog.listTables() if t.isTemporary}
    own = {view: spark.table(view) for view in views if view in taken}
    try:
        for view, df in views.items():
            df.createOrReplaceTempView(view)
        return spark.sql(text)
    finally:
        for view in views:
            spark.catalog.dropTempView(view)
        for view, df in own.items():
            df.createOrReplaceTempView(view)


def materialize_query(
    spark: SparkSession, text: str, name: str, tables: Mapping[str, DataFrame] | None = None, root: str | None = None
) -> int:
    """Run a query as ``sql_query`` does and store its result as table ``name``, replacing any earlier version."""
    return replace_table(sql_query(spark, text, tables), name, root)


def publish_jdbc(
    tables: Mapping[str, DataFrame],
    url: str,
    properties: Mapping[str, str] | None = None,
    num_partitions: int | None = None,
) -> dict[str, int]:
    """Copy each DataFrame to the relational database at ``url`` under its name, replacing it.

    Executors write in parallel over ``num_partitions`` connections at most
    (coalesced, no shuffle). Returns the row count written per table.
    """
    counts = {}
    for name, df in tables.items():
        out = df.coalesce(num_partitions) if num_partitions else df
        counter = Observation(f"jdbc_{uuid.uuid4().hex}")
        out.observe(counter, F.count(F.lit(1)).alias("rows")).write.jdbc(
            url, name, mode="overwrite", properties=dict(properties or {})
        )
        counts[name] = int(counter.get["rows"])
    return counts
