"""Find benchmark items inside documents by greedy string tiling, whatever order their parts come in.

Rolling (Karp-Rabin) hashes of ``seed_words`` neighbouring words seed the search: a Spark
join brings together the places where a document and an item have the same hash. Places
in a row on one diagonal are a match; the longest match whose words are still free is
marked as a tile, again and again, until none of ``seed_words`` words is left. An item
leaks into a document when tiles cover enough of its words, so a passage whose sentences
were reordered is found as well as a plain copy.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from immostat.llm.text import hash_marks, marked, ranges, shingles, slices, utf8, word_table, words

SEED_WORDS = 5
MIN_COVERAGE = 0.5

#: ASCII letters and digits and all characters beyond ASCII make words; the rest separates them.
LETTERS = word_table(bytes(b for b in range(128) if not chr(b).isalnum()))


def _seeds(frame: DataFrame, id_column: str, text_column: str, seed_words: int, marks=None) -> DataFrame:
    """Rows (id, at, times, seed, n_words): the hash of every run of ``seed_words`` words; with ``marks`` only hashes it has.

    A word that is repeated many times gives the same hash at neighbouring places. They are
    one row with their number, so that two such stretches make one pair and not one for
    every two places.
    """

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = marks.value if marks is not None else None
        for batch in slices(batches, text_column):
            hashes, first, _ = words(*utf8(batch.column(text_column)), LETTERS)
            seeds = shingles(hashes, seed_words)
            counts = np.diff(first)
            row = np.repeat(np.arange(batch.num_rows), counts)[: len(seeds)]
            at = np.arange(len(seeds)) - first[row]
            keep = at + seed_words <= counts[row]
            if wanted is not None:
                keep &= marked(wanted, seeds)
            place = np.flatnonzero(keep)
            first = np.flatnonzero((np.diff(place, prepend=-2) != 1) | np.concatenate([[True], seeds[place[1:]] != seeds[place[1:] - 1]])[: len(place)] | (at[place] == 0))
            times, place = np.diff(np.append(first, len(place))), place[first]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row[place])), pa.array(at[place], pa.int32()), pa.array(times, pa.int32()), pa.array(seeds[place].view(np.int64)), pa.array(counts[row[place]], pa.int32())],
                ["id", "at", "times", "seed", "n_words"],
            )

    schema = T.StructType([
        T.StructField("id", frame.schema[id_column].dataType), T.StructField("at", T.IntegerType()), T.StructField("times", T.IntegerType()),
        T.StructField("seed", T.LongType()), T.StructField("n_words", T.IntegerType()),
    ])
    lower = F.lower(text_column).alias(text_column)
    return frame.where(F.col(id_column).isNotNull()).select(id_column, lower).mapInArrow(hash_batches, schema)


def _places(stretches: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    """Places in the document and in the item where seeds agree: where two stretches begin together, and where they end together."""
    at, times, item_at, item_times = (stretches.field(k).to_numpy().astype(np.int64) for k in range(4))
    shorter = np.minimum(times, item_times)
    starts = ranges(at, shorter), ranges(item_at, shorter)
    ends = ranges(at + times - shorter, shorter), ranges(item_at + item_times - shorter, shorter)
    both = np.unique(np.concatenate([starts, ends], axis=1), axis=1)
    return both[0], both[1]


def tiles(doc_at: np.ndarray, item_at: np.ndarray, seed_words: int) -> list[tuple[int, int, int]]:
    """Greedy tiles (place in document, place in item, words) from the places where seeds agree."""
    order = np.lexsort((doc_at, doc_at - item_at))
    doc_at, item_at = doc_at[order].astype(np.int64), item_at[order].astype(np.int64)
    breaks = np.flatnonzero((np.diff(doc_at) != 1) | (np.diff(item_at) != 1)) + 1
    begin, end = np.concatenate([[0], breaks]), np.concatenate([breaks, [len(doc_at)]])
    matches = [(-(int(e - b) + seed_words - 1), int(doc_at[b]), int(item_at[b])) for b, e in zip(begin, end)]
    heapq.heapify(matches)
    doc_marked, item_marked, found = set(), set(), []
    while matches:
        length, doc, item = heapq.heappop(matches)
        free = [k for k in range(-length) if doc + k not in doc_marked and item + k not in item_marked]
        if len(free) == -length:
            found.append((doc, item, -length))
            doc_marked.update(range(doc, doc - length))
            item_marked.update(range(item, item - length))
            continue
        start = 0
        for k in range(1, len(free) + 1):
            if k == len(free) or free[k] != free[k - 1] + 1:
                if k - start >= seed_words:
                    heapq.heappush(matches, (start - k, doc + free[start], item + free[start]))
                start = k
    return sorted(found)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id",
    item_text_column: str = "text", seed_words: int = SEED_WORDS, min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """One row for each document and benchmark item whose words the document's tiles cover to ``min_coverage``.

    Columns: the two ids, ``n_tiles``, ``n_matched`` and ``n_words`` of the item, and
    ``coverage``. Words are compared without case and punctuation. Rows with a NULL id and
    texts that are NULL or have fewer than ``seed_words`` words match nothing; a repeated
    row counts once. Only the named columns are read.
    """
    spark = docs.sparkSession
    items = _seeds(benchmark, item_column, item_text_column, seed_words)
    found = _seeds(docs, id_column, text_column, seed_words, spark.sparkContext.broadcast(hash_marks(items, "seed")))
    items = items.select(F.col("id").alias("item"), F.col("at").alias("item_at"), F.col("times").alias("item_times"), "seed", F.col("n_words").alias("item_words"))
    pairs = (
        found.join(items, "seed")
        .groupBy("id", "item", "item_words")
        .agg(F.collect_set(F.struct("at", "times", "item_at", "item_times")).alias("places"))
    )

    def tile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = [tiles(*_places(s.values), seed_words) for s in batch.column("places")]
            matched = np.array([sum(length for *_, length in found) for found in places], np.int32)
            n_words = batch.column("item_words").to_numpy()
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("item"), pa.array([len(p) for p in places], pa.int32()), pa.array(matched), batch.column("item_words"), pa.array(matched / n_words)],
                [id_column, item_column, "n_tiles", "n_matched", "n_words", "coverage"],
            )

    schema = T.StructType([
        T.StructField(id_column, docs.schema[id_column].dataType), T.StructField(item_column, benchmark.schema[item_column].dataType),
        T.StructField("n_tiles", T.IntegerType()), T.StructField("n_matched", T.IntegerType()),
        T.StructField("n_words", T.IntegerType()), T.StructField("coverage", T.DoubleType()),
    ])
    return pairs.mapInArrow(tile_batches, schema).where(F.col("coverage") >= min_coverage)


def drop_leaked(docs: DataFrame, leaks: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The documents without those that hold a benchmark item; all columns stay."""
    return docs.join(leaks.select(id_column).distinct(), id_column, "left_anti").select(docs.columns)
