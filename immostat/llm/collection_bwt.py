"""Remove byte strings that already stand in an earlier document, by sorting suffixes of many texts at once.

Texts are cut into short overlapping pieces at places that depend on the bytes around
them, so that equal strings of ``length`` bytes lie in equal places of pieces with the same
anchor, wherever they stand. Spark brings pieces with the same anchor together. Their
suffixes are then sorted column by column: each round puts one more symbol in front of a
suffix of every piece and inserts it into the collection's Burrows-Wheeler transform,
whose symbols say where. Neighbours in the final order that agree in ``length`` bytes are
copies of one string, and the smallest document among them keeps it.

Most anchors stand in one document only. A first pass over the anchors alone marks the
others in a table of bits of fixed size, and only pieces with a marked anchor travel.
They do so in compressed blocks, which are the sequential files of the construction: a
task reads one bucket of them, of bounded size, and nothing but Spark's own files.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from immostat.llm.text import mix, ranges, seeded, slices, utf8

LENGTH = 50
GRAM = 16
BUCKET_BYTES = 4 << 20
MARK_BITS = 27


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the 16 bytes from every place of a text."""
    eights = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    first, second = seeded(2, 23)
    value = eights[:-8] * first + eights[8:] * second
    value ^= value >> np.uint64(32)
    value *= second
    return value


def pieces(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Cut texts into pieces: anchor hash, text, first byte, how many strings of ``length`` bytes begin in it, and the anchor's place.

    A string's anchor is the first of its 16-byte grams with the smallest hash. The
    strings that share one, next to each other, make a piece.
    """
    data = np.ascontiguousarray(data)
    if len(data) < length:
        return np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(4))
    hashes, window = _gram_hashes(data), length - GRAM + 1
    lowest = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while 2 * width <= window:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    lowest = np.minimum(lowest[: len(hashes) - window + 1], lowest[window - width :][: len(hashes) - window + 1])
    anchor = (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)
    valid = np.ones(len(anchor) + length, bool)
    for k in offsets[1:]:
        valid[max(0, k - length + 1) : k] = False
    valid = valid[: len(anchor)]
    begins = valid.copy()
    begins[1:] &= ~valid[:-1] | (anchor[1:] != anchor[:-1])
    text_starts = offsets[:-1][offsets[:-1] < len(anchor)]
    begins[text_starts] = valid[text_starts]
    starts = np.flatnonzero(begins)
    totals = np.concatenate([[0], np.cumsum(valid)])
    counts = totals[np.append(starts[1:], len(anchor))] - totals[starts]
    return hashes[anchor[starts]], np.searchsorted(offsets, starts, side="right") - 1, starts, counts, anchor[starts] - starts


def sorted_suffixes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Places in ``data`` in the order of the suffixes that begin there, for pieces with a gap of one byte between them.

    A round puts the symbol before it in front of every piece's latest suffix. The
    transform holds the symbol before each suffix so far, so its stable order by symbol is
    the order of all suffixes that are one symbol longer, the new ones among them.
    """
    first = np.zeros(len(data) + 1, bool)
    first[starts] = True
    order = ends
    for _ in range(int((ends - starts).max(initial=0))):
        going_on = order[~first[order]]
        transform = data[going_on - 1]
        order = np.concatenate([ends, going_on[np.argsort(transform, kind="stable")] - 1])
    return order


def _alike(texts: np.ndarray, anchor: np.ndarray, begins: np.ndarray, ends: np.ndarray, grams: np.ndarray, length: int) -> np.ndarray:
    """Which of some different pieces may share a string with another.

    A string reaches beyond its anchor gram by half of the rest at least on one side, so
    pieces that agree with no other on either side have nothing in common.
    """
    half, found = (length - GRAM) // 2, np.zeros(len(anchor), bool)
    for side in (grams - half, grams + GRAM):
        inside = np.flatnonzero((side >= begins) & (side + half <= ends))
        around = np.zeros(len(inside), np.uint64)
        for k, factor in enumerate(seeded(half, 29)):
            around += texts[side[inside] + k] * factor
        _, which, counts = np.unique(mix(around) ^ anchor[inside], return_inverse=True, return_counts=True)
        found[inside] |= counts[which] > 1
    return found


def _covered(texts: np.ndarray, starts: np.ndarray, counts: np.ndarray, docs: np.ndarray, length: int) -> np.ndarray:
    """For each string of ``length`` bytes, piece by piece, whether a piece of a smaller document has it too."""
    if not len(starts):
        return np.zeros(0, bool)
    order = sorted_suffixes(texts, starts, starts + counts + length - 1)
    places = ranges(starts, counts)
    number = np.full(len(texts) + 1, -1)
    number[places] = np.arange(len(places))
    order = order[number[order] >= 0]
    strings, fresh = np.lib.stride_tricks.sliding_window_view(texts, length), np.ones(len(order), bool)
    for at in range(1, len(order), 1 << 16):
        end = min(at + (1 << 16), len(order))
        fresh[at:end] = (strings[order[at:end]] != strings[order[at - 1 : end - 1]]).any(axis=1)
    doc = np.repeat(docs, counts)[number[order]]
    interval = np.flatnonzero(fresh)
    smallest = np.minimum.reduceat(doc, interval)
    found = np.zeros(len(places), bool)
    found[number[order]] = doc > np.repeat(smallest, np.diff(np.append(interval, len(order))))
    return found


def _runs(flags: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of set flags that stay within a piece: piece, first flag in it, length."""
    begins = np.cumsum(counts) - counts
    edge = np.zeros(len(flags) + 1, bool)
    edge[begins] = True
    start = np.flatnonzero(flags & (edge[:-1] | ~np.concatenate([[False], flags[:-1]])))
    end = np.flatnonzero(flags & (edge[1:] | ~np.concatenate([flags[1:], [False]]))) + 1
    piece = np.searchsorted(begins, start, side="right") - 1
    return piece, start - begins[piece], end - start


def _shared_anchors(docs: DataFrame, text_column: str, length: int, total: int) -> np.ndarray:
    """A table of 2**MARK_BITS bits, set for the anchors of more than one document, and by chance for a few others."""
    n_buckets = 1 + total // (16 * BUCKET_BYTES)

    def anchor_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column):
            anchor, text, *_ = pieces(*utf8(batch.column(text_column)), length)
            order = np.lexsort((text, anchor))
            anchor, text = anchor[order], text[order]
            same = np.concatenate([[False], anchor[1:] == anchor[:-1]])
            again = same & np.concatenate([[False], text[1:] != text[:-1]])
            anchor = anchor[~same | again]
            bucket = (mix(anchor) % np.uint64(n_buckets)).astype(np.int64)
            anchor, counts = anchor[np.argsort(bucket, kind="stable")], np.bincount(bucket, minlength=n_buckets)
            filled = np.flatnonzero(counts)
            parts = [part.tobytes() for part in np.split(anchor, np.cumsum(counts[filled])[:-1])] if len(filled) else []
            yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(parts, pa.binary())], ["bucket", "anchors"])

    def mark(parts: list[bytes]) -> pa.RecordBatch:
        found, counts = np.unique(np.frombuffer(b"".join(parts), np.uint64), return_counts=True)
        places = found[counts > 1] & np.uint64((1 << MARK_BITS) - 1)
        return pa.RecordBatch.from_arrays([pa.array(places.astype(np.int64) + 1)], ["place"])

    def mark_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(batch.column("bucket").to_pylist(), batch.column("anchors").to_pylist()))
        for _, own in itertools.groupby(rows, key=lambda row: row[0]):
            yield mark([part for _, part in own])

    anchors = docs.select(text_column).mapInArrow(anchor_batches, "bucket long, anchors binary").repartition("bucket").sortWithinPartitions("bucket")
    places = anchors.mapInArrow(mark_batches, "place long")
    part = F.bitmap_bucket_number("place").alias("part")
    rows = places.groupBy(part).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).toPandas()
    marks = np.zeros((max(1, (1 << MARK_BITS) // 32768), 4096), np.uint8)
    for number, bits in zip(rows["part"], rows["bits"]):
        marks[number - 1] = np.frombuffer(bits, np.uint8)
    return marks.ravel()


def _marked(marks: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    place = (anchor & np.uint64((1 << MARK_BITS) - 1)).astype(np.int64)
    return (marks[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1


class _Bucket:
    """Pieces on their way to one bucket."""

    FIELDS = (("anchor", np.uint64), ("id", np.int64), ("start", np.int64), ("count", np.uint8), ("place", np.uint8))

    def __init__(self):
        self.parts: list[tuple[bytes, ...]] = []

    def row(self) -> list[bytes]:
        *fields, text = (b"".join(column) for column in zip(*self.parts))
        return [*fields, zstandard.compress(text, 3)]


def _bucketed(docs: DataFrame, id_column: str, text_column: str, length: int) -> DataFrame:
    """Blocks of pieces, by a bucket of their anchors; buckets hold about ``BUCKET_BYTES`` of text each."""
    total = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    n_buckets = 1 + total // BUCKET_BYTES
    names = [name for name, _ in _Bucket.FIELDS] + ["text"]
    marks = docs.sparkSession.sparkContext.broadcast(_shared_anchors(docs, text_column, length, total))

    def send(held: dict[int, _Bucket]) -> pa.RecordBatch:
        columns = zip(*(held[b].row() for b in held))
        return pa.RecordBatch.from_arrays([pa.array(list(held), pa.int64()), *(pa.array(c, pa.binary()) for c in columns)], ["bucket", *names])

    def cut_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = {}, 0
        for batch in slices(batches, text_column):
            data, offsets = utf8(batch.column(text_column))
            found = pieces(data, offsets, length)
            shared = _marked(marks.value, found[0])
            if not shared.any():
                continue
            anchor, text, start, count, place = (v[shared] for v in found)
            bucket = (mix(anchor) % np.uint64(n_buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            sizes = count[order] + length - 1
            texts, ends = data[ranges(start[order], sizes)].tobytes(), np.cumsum(sizes)
            ids = batch.column(0).cast(pa.int64()).to_numpy()[text]
            fields = [v[order].astype(kind) for v, (_, kind) in zip((anchor, ids, start - offsets[text], count, place), _Bucket.FIELDS)]
            cuts = np.append(np.flatnonzero(np.diff(bucket[order], prepend=-1)), len(order))
            for a, b in zip(cuts[:-1], cuts[1:]):
                own = texts[ends[a] - sizes[a] : ends[b - 1]]
                held.setdefault(int(bucket[order[a]]), _Bucket()).parts.append((*(f[a:b].tobytes() for f in fields), own))
            size += len(texts)
            if size > 8 * BUCKET_BYTES:
                yield send(held)
                held, size = {}, 0
        if held:
            yield send(held)

    schema = "bucket long, " + ", ".join(f"{name} binary" for name in names)
    return docs.where(F.col(id_column).isNotNull()).select(id_column, text_column).mapInArrow(cut_batches, schema)


def repeated_strings(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = LENGTH) -> DataFrame:
    """Rows (id, start, n): ``n`` strings from byte ``start`` on that also begin in a document with a smaller id."""

    def compare(rows: list[dict]) -> pa.RecordBatch:
        anchor, ids, start, count, place = (np.frombuffer(b"".join(r[name] for r in rows), kind) for name, kind in _Bucket.FIELDS)
        count = count.astype(np.int64)
        order = np.lexsort((ids, anchor))
        group = np.concatenate([[0], np.cumsum(np.diff(anchor[order]) != 0)])
        first = np.flatnonzero(np.diff(group, prepend=-1))
        shared = np.zeros(len(order), bool)
        shared[order] = (np.maximum.reduceat(ids[order], first) > np.minimum.reduceat(ids[order], first))[group]
        sizes, kept, at = count + length - 1, [], 0
        for row in rows:
            n = len(row["count"])
            own = np.frombuffer(zstandard.decompress(row["text"]), np.uint8)
            begins = np.cumsum(sizes[at : at + n]) - sizes[at : at + n]
            mine = shared[at : at + n]
            kept.append(own[ranges(begins[mine], sizes[at : at + n][mine])])
            at += n
        anchor, ids, start, count, place, sizes = (v[shared] for v in (anchor, ids, start, count, place.astype(np.int64), sizes))
        texts, begins = np.concatenate(kept), np.cumsum(sizes) - sizes

        whole = [texts[a : a + n].tobytes() for a, n in zip(begins, sizes)]
        smallest: dict[bytes, int] = {}
        for k in np.argsort(ids, kind="stable"):
            smallest.setdefault(whole[k], k)
        copy_of = np.array([smallest[text] for text in whole], np.int64)
        full = ids > ids[copy_of]
        distinct = np.unique(copy_of)
        distinct = distinct[_alike(texts, anchor[distinct], begins[distinct], begins[distinct] + sizes[distinct], begins[distinct] + place[distinct], length)]

        spaced = np.cumsum(sizes[distinct] + 1) - sizes[distinct] - 1
        collection = np.zeros(int((sizes[distinct] + 1).sum()), np.uint8)
        collection[ranges(spaced, sizes[distinct])] = texts[ranges(begins[distinct], sizes[distinct])]
        piece, offset, n = _runs(_covered(collection, spaced, count[distinct], ids[distinct], length), count[distinct])
        partly = np.flatnonzero(~full & np.isin(copy_of, distinct))
        number = np.searchsorted(distinct, copy_of[partly])
        first_run, last_run = np.searchsorted(piece, number), np.searchsorted(piece, number, side="right")
        run, owner = ranges(first_run, last_run - first_run), np.repeat(partly, last_run - first_run)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([ids[full], ids[owner]])), pa.array(np.concatenate([start[full], start[owner] + offset[run]])), pa.array(np.concatenate([count[full], n[run]]))],
            ["id", "start", "n"],
        )

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, own in itertools.groupby(rows, key=lambda row: row["bucket"]):
            yield compare(list(own))

    blocks = _bucketed(docs, id_column, text_column, length).repartition("bucket").sortWithinPartitions("bucket")
    return blocks.mapInArrow(compare_batches, "id long, start long, n long")


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = LENGTH) -> DataFrame:
    """One row per document: id, ``n_bytes``, ``spans`` (start, end) of the removed bytes, and ``kept``, the rest.

    Every byte goes that is part of a string of ``length`` bytes which also begins in a
    document with a smaller id. Strings are judged on the input and never cross texts.
    A NULL text is empty. Ids are whole numbers; rows with a NULL id lose nothing, and
    rows that share an id have the strings removed that either shares with smaller ids.
    """
    found = repeated_strings(docs, id_column, text_column, length).groupBy(F.col("id").alias("_of")).agg(F.collect_list(F.struct("start", "n")).alias("_found"))
    joined = docs.select(id_column, text_column).join(found, F.col(id_column) == F.col("_of"), "left").drop("_of")

    def remove_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column):
            data, offsets = utf8(batch.column(text_column))
            lists = batch.column("_found")
            row = np.repeat(np.arange(batch.num_rows), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            places = lists.flatten()
            begin = places.field(0).to_numpy(zero_copy_only=False) + offsets[row]
            end = np.minimum(begin + places.field(1).to_numpy(zero_copy_only=False) + length - 1, offsets[row + 1])
            begin = np.minimum(begin, end)
            gone = np.cumsum(np.bincount(begin, minlength=len(data) + 1) - np.bincount(end, minlength=len(data) + 1))[: len(data)] > 0
            text, first, n = _runs(gone, np.diff(offsets))
            kept = np.concatenate([[0], np.cumsum(~gone)])[offsets]
            spans = pa.StructArray.from_arrays([pa.array(first), pa.array(first + n)], ["start", "end"])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), pa.array(np.diff(offsets)),
                    pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(batch.num_rows + 1)), pa.int32()), spans),
                    pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, pa.py_buffer(kept.astype(np.int32)), pa.py_buffer(data[~gone])]),
                ],
                [id_column, "n_bytes", "spans", "kept"],
            )

    schema = T.StructType([
        docs.schema[id_column], T.StructField("n_bytes", T.LongType()),
        T.StructField("spans", T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))), T.StructField("kept", T.BinaryType()),
    ])
    return joined.mapInArrow(remove_batches, schema)
