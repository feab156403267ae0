"""Readers for the raw input tables.

Each input is a Parquet table named after its content. Readers select only the
columns a job needs, so Spark prunes the scan and pushes filters to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(base_dir: str, name: str) -> str:
    """Location of input table ``name`` under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table from ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def sales_sheet(spark: SparkSession, base_dir: str) -> DataFrame:
    """Worksheet cells of the sales workbooks: one row per sheet row, cells as text."""
    return read_table(spark, base_dir, "sales_sheet")


def area_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Administrative code list as read with its header row."""
    return read_table(spark, base_dir, "area_codes")


def boundary_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Municipal boundary features, one GeoJSON feature per row."""
    return read_table(spark, base_dir, "boundary_features")


def publications(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered workbook files with their delivery time."""
    return read_table(spark, base_dir, "publications")


def feature_collections(spark: SparkSession, folder: str) -> DataFrame:
    """Features of all GeoJSON FeatureCollection files under ``folder``: rows (feature_id, properties, geometry), the latter as JSON text.

    Files may break lines anywhere and spread features in any way; a file is read by one
    task, each feature on its own. Members other than ``features`` are passed over. A file
    that is not valid JSON makes the job fail rather than losing its features.
    """
    schema = "features array<struct<id: bigint, properties: variant, geometry: variant>>"
    files = spark.read.schema(schema).options(multiLine=True, mode="FAILFAST", recursiveFileLookup=True).json(folder)
    features = files.select(F.inline("features"))
    return features.select(F.col("id").alias("feature_id"), F.to_json("properties").alias("properties"), F.to_json("geometry").alias("geometry"))
