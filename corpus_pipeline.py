"""From raw documents to training tokens: filter, deduplicate, decontaminate and encode, one stage after another.

``STAGES`` lists the stages in order. Each takes (spark, docs, base_dir) and returns a
table; all but the last return the columns of ``documents``. ``run`` writes every stage's
result as Parquet before the next reads it, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immostat.llm import bpe, chosen_path, cotraining, jobs, line_runs, tiling
from immostat.llm.text import stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that the co-trained classifiers find bad or toxic."""
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    quality, harmless = cotraining.train_both(docs, labels)
    scored = cotraining.score(docs, quality, harmless=harmless)
    rejected = scored.where(~F.col("accepted") | F.col("toxic")).select("doc_id")
    return docs.join(rejected.distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Delete later copies of repeated line runs; documents of which nothing is left go."""
    cleaned = line_runs.drop_repeated_runs(docs)
    emptied = (F.col("n_lines_removed") > 0) & (F.trim(F.translate("text", "\n\t\r", "   ")) == "")
    n_chars = F.when(F.col("n_lines_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cleaned.where(~F.coalesce(emptied, F.lit(False))).withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return chosen_path.keep_one(docs, chosen_path.near_duplicates(docs))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return tiling.drop_leaked(docs, tiling.find_leaks(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet")))


def encode_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every remaining document, with their number."""
    return bpe.encode(docs, jobs.vocabulary()).withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level tokens", encode_texts),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``base_dir``; returns the last stage's table."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
