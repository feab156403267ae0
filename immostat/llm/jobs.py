"""One function per corpus job: ``job(spark, base_dir) -> DataFrame`` over the tables in a folder."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immostat.llm import bpe, chosen_path, collection_bwt, cotraining, cover_codes, disclosure, hilbert, html_crf, license_scan, line_runs, tiling, url_templates
from immostat.llm.text import stored
from immostat.operators.joins import DEFAULT_BROADCAST_ROWS, fits_broadcast

VOCABULARY = "byte_bpe_50k.tiktoken"

#: Verdicts for parts of the web: a host with its subdomains, and the start of the path.
ADDRESS_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/")]


def _read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{table}.parquet")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how much of it they cover."""
    return tiling.find_leaks(_read(spark, base_dir, "documents"), _read(spark, base_dir, "benchmark"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores and verdicts of quality and toxicity for every document, from few labelled ones."""
    docs, labels = _read(spark, base_dir, "documents"), _read(spark, base_dir, "labels")
    quality, harmless = cotraining.train_both(docs, labels)
    return cotraining.score(docs, quality, harmless=harmless)


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to, and which one of them is kept."""
    return chosen_path.near_duplicates(_read(spark, base_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its text after later copies of repeated line runs are gone."""
    return line_runs.drop_repeated_runs(_read(spark, base_dir, "documents"))


def vocabulary(folder: str | None = None) -> bpe.BytePairCodec:
    """The byte-level vocabulary in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return bpe.BytePairCodec.from_file(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY))


def token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode every document, decode it again, and give digests of the token ids and of the decoded bytes."""
    codec = vocabulary()
    tokens = bpe.decode(bpe.encode(_read(spark, base_dir, "documents"), codec), codec)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return tokens.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    return hilbert.nearest_neighbours(_read(spark, base_dir, "embeddings"), "id % 50 = 0")


def address_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether to allow or block each page by its address."""
    return url_templates.judge(_read(spark, base_dir, "pages"), ADDRESS_RULES)


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which licences every document mentions, and where."""
    docs = _read(spark, base_dir, "documents")
    return license_scan.summary(docs, license_scan.notices(docs))


def main_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The article text of every page."""
    pages = _read(spark, base_dir, "pages").select("page_id", "url", "html")
    return html_crf.extract(pages, html_crf.train(pages))


def documents_without_repeated_bytes(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document stood in an earlier one, and a digest of what is left."""
    kept = collection_bwt.remove_repeats(_read(spark, base_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return kept.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def vector_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding as eight codebook entries, with the squared error of each row and of all rows of its label."""
    coded, codebooks = cover_codes.compress(_read(spark, base_dir, "embeddings"))
    coded = stored(spark, coded, "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    by_label = F.broadcast(by_label) if fits_broadcast(by_label, DEFAULT_BROADCAST_ROWS) else by_label
    digits = F.transform("codes", lambda entry: F.lpad(F.lower(F.hex(entry)), 2, "0"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label")), "left").select(
        "vec_id", F.array_join(digits, "").alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every document holds personal data, or words that give it away."""
    docs = _read(spark, base_dir, "documents")
    return disclosure.span_summary(docs, disclosure.personal_spans(docs))
