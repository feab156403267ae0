"""Delete runs of lines that occurred before, in the same or in an earlier document.

The corpus is a set of sequences of line ids. Prefix doubling names ever longer runs: the
name of 2n lines joins the names of its two halves, so equal runs get equal names, inside
each document and without a shuffle. The shortest runs of ``min_words`` words at every line are
then grouped by name across the corpus. That takes the place of sorting all suffixes: of their
order and common prefixes only this is needed, which runs are equal for so many words. The first run of
a group in document order is the original and all others are later copies. Neighbouring
runs overlap, so together they cover maximal runs from their first line to their last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from immostat.llm.text import mix, ranges, seeded, slices, stored, utf8, words

MIN_WORDS = 50
NEWLINE = 10


def _lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of every line, and the first line of each text (total last); an empty text is one empty line."""
    starts = np.sort(np.concatenate([offsets[:-1], np.flatnonzero(data == NEWLINE) + 1]), kind="stable")
    newlines = np.concatenate([[0], np.cumsum(data == NEWLINE)])
    return starts, newlines[offsets] + np.arange(len(offsets))


def _runs(data: np.ndarray, offsets: np.ndarray, min_words: int) -> tuple[np.ndarray, ...]:
    """For each text's lines, all shortest runs of ``min_words`` words: text, first line, last line, name.

    A run is the shortest that starts, or the shortest that ends, at a line. Blank lines
    don't count: runs may differ in them.
    """
    starts, first_line = _lines(data, offsets)
    hashes, _, word_starts = words(data, offsets)
    line_words = np.searchsorted(word_starts, np.append(starts, len(data)))
    counts = np.diff(line_words)
    place = np.arange(len(hashes)) - np.repeat(line_words[:-1], counts)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes + place.astype(np.uint64) * seeded(1, 3)[0]))])
    line_ids = mix(sums[line_words[1:]] - sums[line_words[:-1]])

    text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(first_line))
    full = np.flatnonzero(counts)
    number, text_of, n_words = full - first_line[text_of[full]], text_of[full], counts[full]
    names = [line_ids[full]]
    total = np.concatenate([[0], np.cumsum(n_words)])
    text_ends = np.searchsorted(text_of, text_of, side="right")
    text_begins = np.searchsorted(text_of, text_of, side="left")
    last = np.searchsorted(total, total[:-1] + min_words) - 1
    first = np.searchsorted(total, total[1:] - min_words, side="right") - 1
    ahead, behind = np.flatnonzero(last < text_ends), np.flatnonzero((first >= text_begins) & (total[1:] >= min_words))
    begin, end = np.concatenate([ahead, first[behind]]), np.concatenate([last[ahead], behind])
    begin, end = np.unique(np.stack([begin, end]), axis=1) if len(begin) else (begin, end)

    length = end - begin + 1
    left, right = seeded(2, 11)
    for level in range(int(length.max(initial=1)).bit_length() - 1):
        half = 1 << level
        name = names[-1].copy()
        name[:-half] = mix(names[-1][:-half] * left + names[-1][half:] * right)
        names.append(name)
    level = np.array([int(n).bit_length() - 1 for n in range(int(length.max(initial=0)) + 1)])[length]
    table = np.stack(names)
    run = mix(table[level, begin] * left + table[level, end + 1 - (1 << level)] * right + length.astype(np.uint64))
    return text_of[begin], number[begin], number[end], run


def repeated_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Rows (id, first_line, last_line): runs of whole lines that are later copies, possibly overlapping.

    Lines are equal if their words are, without regard to case and spacing. Line numbers
    count from 0. Documents are ordered by id; rows with a NULL id and NULL or empty texts
    have no runs.
    """

    def name_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column):
            text, first, last, run = _runs(*utf8(batch.column(text_column)), min_words)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(text)), pa.array(first, pa.int32()), pa.array(last, pa.int32()), pa.array(run.view(np.int64))],
                ["id", "first_line", "last_line", "run"],
            )

    schema = T.StructType([
        T.StructField("id", docs.schema[id_column].dataType), T.StructField("first_line", T.IntegerType()),
        T.StructField("last_line", T.IntegerType()), T.StructField("run", T.LongType()),
    ])
    suffixes = stored(docs.sparkSession, docs.where(F.col(id_column).isNotNull()).select(id_column, text_column).mapInArrow(name_batches, schema), "line-runs")
    intervals = (
        suffixes.groupBy("run")
        .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("id", "first_line", "last_line")).alias("original"))
        .where("n > 1")
        .select("run", "original")
    )
    original = F.col("original")
    later = (F.col("id") != original["id"]) | (F.col("first_line") > original["last_line"])
    return suffixes.join(intervals, "run").where(later).select("id", "first_line", "last_line")


def drop_repeated_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """All documents, their texts without the lines of later copies, and ``n_lines_removed``.

    Blank lines between two deleted lines go with them; every other line stays as it is,
    and so does a text in which nothing repeats. A document that is a copy as a whole is
    left with an empty text. Repeated rows share an id, so they keep their text and lose
    what an earlier document has. Other columns are passed on, but for one of that name.
    """
    docs = docs.drop("n_lines_removed")
    runs = repeated_runs(docs, id_column, text_column, min_words).groupBy("id").agg(F.collect_set(F.struct("first_line", "last_line")).alias("_runs"))
    joined = docs.join(runs.withColumnRenamed("id", "_run_id"), F.col("_run_id") == docs[id_column], "left").drop("_run_id")
    names = docs.columns

    def delete(batch: pa.RecordBatch) -> tuple[pa.Array, pa.Array]:
        """The texts of a slice without their runs, and how many lines went."""
        texts, removed = batch.column(text_column).to_pylist(), np.zeros(batch.num_rows, np.int32)
        runs = batch.column("_runs")
        for row in np.flatnonzero(runs.is_valid().to_numpy(zero_copy_only=False)):
            spans = runs[int(row)].values
            first, last = spans.field(0).to_numpy(), spans.field(1).to_numpy()
            lines = texts[row].split("\n")
            gone = np.zeros(len(lines), bool)
            gone[ranges(first.astype(np.int64), (last - first + 1).astype(np.int64))] = True
            for k, line in enumerate(lines):
                gone[k] |= k > 0 and gone[k - 1] and not line.strip()
            texts[row] = "\n".join(line for line, dead in zip(lines, gone) if not dead)
            removed[row] = gone.sum()
        return pa.array(texts, pa.string()), pa.array(removed)

    def delete_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                texts, removed = (pa.concat_arrays(parts) for parts in zip(*(delete(part) for part in slices([batch], text_column))))
                yield pa.RecordBatch.from_arrays([*(texts if name == text_column else batch.column(name) for name in names), removed], [*names, "n_lines_removed"])

    schema = T.StructType([*docs.schema.fields, T.StructField("n_lines_removed", T.IntegerType())])
    return joined.mapInArrow(delete_batches, schema)
