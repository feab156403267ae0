"""Vectorised helpers over Arrow text columns, shared by the corpus operators.

The helpers work on the UTF-8 bytes of many texts at once, so a task spends its time in
numpy rather than in a loop over words. Texts are taken in slices of a few megabytes,
which bounds a task's memory whatever the size of an Arrow batch; a longer text is a
slice of its own and is still taken whole.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20
ASCII_SPACE = b" \t\n\v\f\r"


def slices(batches, column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of the batches whose texts add up to about ``max_bytes``, one row at least."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        ends = utf8(batch.column(column))[1][1:]
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column, and where each text starts, with the total length last; NULL is empty."""
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) else b"")
    offsets = np.frombuffer(column.buffers()[1], np.int32, len(column) + 1, column.offset * 4).astype(np.int64)
    data = column.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit (a bijection)."""
    x = values.astype(np.uint64, copy=True)
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    x ^= x >> np.uint64(33)
    return x


def seeded(count: int, seed: int) -> np.ndarray:
    """``count`` odd 64-bit multipliers, the same in every task."""
    start = np.uint64((int(seed) * 0x9E3779B97F4A7C15) & 0xFFFFFFFFFFFFFFFF)
    return mix(np.arange(1, count + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + start) | np.uint64(1)


_BYTE_CODES = seeded(256, 7)
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _powers_of(base: int, count: int) -> np.ndarray:
    """base**0 .. base**(count-1) modulo 2**64, grown by doubling and kept for the next slice."""
    known = _powers[base]
    while len(known) < count:
        known = np.concatenate([known, known * np.uint64(pow(base, len(known), 1 << 64))])
        _powers[base] = known if len(known) <= 8 * SLICE_BYTES else _powers[base]
    return known[:count]


def word_table(separators: bytes) -> np.ndarray:
    """For each byte, its code in a word after lower-casing A-Z, or 0 where it separates words."""
    lower = np.arange(256)
    lower[65:91] += 32
    table = _BYTE_CODES[lower]
    table[list(separators)] = 0
    return table


SPACE_WORDS = word_table(ASCII_SPACE)


def words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray = SPACE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash every word of the texts: 64-bit hashes, the first word of each text (total last), each word's first byte.

    Rolling sums of byte codes times powers of a base give the hash of any span from two
    sums, so all words are hashed at once.
    """
    codes = table[data]
    inside = codes != 0
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:] & before[1:]
    ends = np.flatnonzero(inside & ~after) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes * _powers_of(_BASE, len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _powers_of(_INVERSE, len(data) + 1)[starts])
    return hashes, np.searchsorted(starts, offsets), starts


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` neighbouring words, whichever text it lies in."""
    count = max(0, len(hashes) - size + 1)
    total = np.zeros(count, np.uint64)
    for k, factor in enumerate(seeded(size, size)):
        total += hashes[k : k + count] * factor
    return mix(total)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of every range, one range after another."""
    if not len(lengths) or not lengths.sum():
        return np.zeros(0, np.int64)
    ends = np.cumsum(lengths)
    return np.arange(ends[-1]) + np.repeat(starts - (ends - lengths), lengths)


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder in ``spark.checkpoint.dir`` and read it back.

    Later steps then start from files that every executor can read, so a lost executor
    costs the tasks it ran and no more. Without that setting (as in tests) the session's
    own checkpoint folder serves.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder is None:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    path = f"{folder.rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


FILTER_BITS = 20
MOST_FILTER_BITS = 25


def hash_marks(df: DataFrame, column: str) -> np.ndarray:
    """A table of flags, set for the hashes in ``column``, with eight or more for each of them.

    A flag says that a hash may be there, so it only saves rows that a join would drop. With
    too few flags nearly all would be set and nothing saved. There are 2**FILTER_BITS at
    least, and 2**MOST_FILTER_BITS at most.
    """
    count = df.agg(F.approx_count_distinct(column)).first()[0]
    bits = min(max(FILTER_BITS, (8 * count).bit_length()), MOST_FILTER_BITS)
    slot = F.col(column).bitwiseAND((1 << bits) - 1).cast("int").alias("slot")
    return slot_table(df.select(slot).distinct().withColumn("value", F.lit(1).cast("byte")), bits) > 0


def slot_table(rows: DataFrame, bits: int = FILTER_BITS) -> np.ndarray:
    """Fetch rows (slot, value) with one byte each as a table of 2**bits values, 0 where there is no row.

    The rows are packed into a few blocks of bytes first: a million rows would each cost
    Spark's driver a Python object.
    """
    block = 1 << 16

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed: dict[int, np.ndarray] = {}
        for batch in batches:
            slots, values = batch.column("slot").to_numpy(), batch.column("value").to_numpy()
            for part in np.unique(slots // block):
                own = slots // block == part
                packed.setdefault(int(part), np.zeros(block, np.int8))[slots[own] % block] = values[own]
        parts = [values.tobytes() for values in packed.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(packed), pa.int32()), pa.array(parts, pa.binary())], ["part", "bytes"])

    table = np.zeros(1 << bits, np.int8)
    for part, values in rows.repartition(F.floor(F.col("slot") / block)).mapInArrow(pack_batches, "part int, bytes binary").collect():
        table[part * block : (part + 1) * block] = np.frombuffer(values, np.int8)
    return table


def marked(marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which 64-bit hashes ``hash_marks`` may have seen."""
    return marks[(hashes.view(np.uint64) & np.uint64(len(marks) - 1)).astype(np.int64)]


def groups(batches, key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Whole groups of batches sorted by ``key``: a table of some groups, and where each starts, with the length last."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cut = int(np.searchsorted(keys, keys[-1]))
        if held and keys[0] != held[-1].column(key)[-1].as_py():
            yield _grouped(held, key)
            held = []
        if cut:
            yield _grouped([*held, batch.slice(0, cut)], key)
            held = []
        held.append(batch.slice(cut))
    if held:
        yield _grouped(held, key)


def _grouped(held: list[pa.RecordBatch], key: str) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches(held).combine_chunks()
    keys = table.column(key).to_numpy()
    return table, np.concatenate([[0], np.flatnonzero(np.diff(keys)) + 1, [len(keys)]])
