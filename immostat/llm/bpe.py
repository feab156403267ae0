"""Byte-level byte-pair encoding of whole texts, and its inverse.

A text is split by the vocabulary's pattern; every distinct piece is encoded once per
task, in numpy matrices that hold pieces of similar length, one per row. Each round merges
every row's leftmost pair of lowest rank, found through a hash table of pairs, and closes
the gap, so the matrix gets one column narrower until no row has a pair left to merge.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from immostat.llm.text import ranges, slices

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Letters and digits that the regex module knows, but that are unassigned, and so neither, in the
# Unicode tables behind the vocabularies' usual encoder. Pairs of first and last code point.
UNASSIGNED = (
    (0x558, 0x558), (0x58B, 0x58C), (0x88F, 0x88F), (0xC5C, 0xC5C), (0xCDC, 0xCDC), (0x208F, 0x208F), (0x209D, 0x209F),
    (0xA7CE, 0xA7CF), (0xA7D2, 0xA7D2), (0xA7D4, 0xA7D4), (0xA7DD, 0xA7DD), (0xA7E2, 0xA7E2), (0xA7F1, 0xA7F1),
    (0xAB6C, 0xAB6D), (0x107BB, 0x107BF), (0x10940, 0x10959), (0x10EC5, 0x10EC7), (0x10ED9, 0x10EEE), (0x11B0A, 0x11B0A),
    (0x11DB0, 0x11DDB), (0x11DE0, 0x11DE9), (0x11DF1, 0x11DF1), (0x1246F, 0x1246F), (0x12475, 0x1247F), (0x12550, 0x12686),
    (0x16EA0, 0x16EB8), (0x16EBB, 0x16ED3), (0x16FF2, 0x16FF6), (0x187F8, 0x187FF), (0x18CD6, 0x18CDA), (0x18D09, 0x18D20),
    (0x18D80, 0x18DF2), (0x18E00, 0x19191), (0x191A0, 0x191D2), (0x1B123, 0x1B128), (0x1B168, 0x1B168), (0x1D6A6, 0x1D6A6),
    (0x1DF1F, 0x1DF24), (0x1DF2B, 0x1DF81), (0x1DF90, 0x1DF96), (0x1DFCD, 0x1DFFF), (0x1E6C0, 0x1E6DE), (0x1E6E0, 0x1E6E2),
    (0x1E6E4, 0x1E6E5), (0x1E6E7, 0x1E6ED), (0x1E6F0, 0x1E6F4), (0x1E6FE, 0x1E6FF), (0x2B73A, 0x2B73F), (0x2B81E, 0x2B81E),
    (0x2CEA2, 0x2CEAD), (0x323B0, 0x33479), (0x3D000, 0x3FC3F),
)

NO_MERGE = np.int32(2**31 - 1)
PADDING = -1
WIDEST_MATRIX = 512
KEPT_PIECES = 200_000


def _splitters() -> tuple:
    """The pattern as it is, the characters it would class wrongly, and the pattern without them."""
    newer = "".join(f"{chr(a)}-{chr(b)}" for a, b in UNASSIGNED)
    letter, digit = rf"(?:(?![{newer}])\p{{L}})", rf"(?:(?![{newer}])\p{{N}})"
    careful = rf"'s|'t|'re|'ve|'m|'ll|'d| ?{letter}+| ?{digit}+| ?(?:[^\s\p{{L}}\p{{N}}]|[{newer}])+|\s+(?!\S)|\s+"
    return regex.compile(SPLIT_PATTERN), regex.compile(f"[{newer}]"), regex.compile(careful)


PLAIN, NEWER, CAREFUL = _splitters()


def split(text: str) -> list[str]:
    """The pieces of a text that are encoded separately; together they are the text."""
    return (PLAIN if text.isascii() or not NEWER.search(text) else CAREFUL).findall(text)


class BytePairCodec:
    """A vocabulary as arrays: bytes of each token, and a hash table from pairs of tokens to the merged one."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        lengths = np.array([len(t) for t in tokens])
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.token_starts = np.concatenate([[0], np.cumsum(lengths)])
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = [
            (left << 32 | right, rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if (left := ranks.get(token[:cut])) is not None and (right := ranks.get(token[cut:])) is not None
        ]
        self._fill_table(np.array([k for k, _ in pairs], np.int64), np.array([r for _, r in pairs], np.int32))

    @classmethod
    def from_file(cls, path: str) -> BytePairCodec:
        """Read a rank file: one token in base64 and its rank per line."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def _fill_table(self, keys: np.ndarray, merged: np.ndarray) -> None:
        self.bits = max(4, int(np.ceil(np.log2(max(1, len(keys)) * 4))))
        self.keys, self.merged = np.full(1 << self.bits, -1, np.int64), np.full(1 << self.bits, NO_MERGE, np.int32)
        slot = self._slots(keys)
        while len(keys):
            taken = self.keys[slot] != -1
            first = np.zeros(len(keys), bool)
            first[np.unique(slot, return_index=True)[1]] = True
            put = first & ~taken
            self.keys[slot[put]], self.merged[slot[put]] = keys[put], merged[put]
            keys, merged, slot = keys[~put], merged[~put], (slot[~put] + 1) % len(self.keys)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair's merged token, ``NO_MERGE`` where there is none."""
        keys = (left.astype(np.int64) << 32) | right
        keys[(left < 0) | (right < 0)] = -2
        slot = self._slots(keys)
        found = self.keys[slot]
        ranks = np.where(found == keys, self.merged[slot], NO_MERGE)
        open_ = np.nonzero((found != keys) & (found != -1))
        keys, slot = keys[open_], slot[open_]
        while len(keys):
            slot = (slot + 1) % len(self.keys)
            found = self.keys[slot]
            hit = found == keys
            ranks[tuple(i[hit] for i in open_)] = self.merged[slot[hit]]
            go_on = ~hit & (found != -1)
            open_, keys, slot = tuple(i[go_on] for i in open_), keys[go_on], slot[go_on]
        return ranks

    def merge_matrix(self, tokens: np.ndarray) -> np.ndarray:
        """Merge every row of a matrix padded on the right with ``PADDING``, until none has a pair to merge."""
        result = np.full_like(tokens, PADDING)
        rows, ranks = np.arange(len(tokens)), self.pair_ranks(tokens[:, :-1], tokens[:, 1:])
        while True:
            width = tokens.shape[1]
            best = ranks.argmin(axis=1) if width > 1 else np.zeros(len(rows), np.int64)
            lowest = ranks[np.arange(len(rows)), best] if width > 1 else np.full(len(rows), NO_MERGE)
            live = lowest != NO_MERGE
            result[rows[~live], :width] = tokens[~live]
            rows, best, lowest = rows[live], best[live], lowest[live]
            if not len(rows):
                return result
            tokens, ranks, here = tokens[live], ranks[live], np.arange(len(rows))
            tokens[here, best] = lowest
            tokens = tokens[np.arange(width) != best[:, None] + 1].reshape(len(rows), width - 1)
            ranks = ranks[np.arange(width - 1) != best[:, None]].reshape(len(rows), width - 2)
            for at in (best - 1, best):
                ok = (at >= 0) & (at < width - 2)
                ranks[here[ok], at[ok]] = self.pair_ranks(tokens[here[ok], at[ok]], tokens[here[ok], at[ok] + 1])

    def merge_long(self, tokens: np.ndarray) -> np.ndarray:
        """Merge one very long piece; equal pairs of the lowest rank go in one round where the order can't matter."""
        while len(tokens) > 1:
            ranks = self.pair_ranks(tokens[:-1], tokens[1:])
            lowest = ranks.min()
            if lowest == NO_MERGE:
                break
            hits = np.flatnonzero(ranks == lowest)
            run = np.maximum.accumulate(np.where(np.diff(hits, prepend=-2) > 1, hits, 0))
            hits = hits[(hits - run) % 2 == 0]
            merged = self._merge_at(tokens, hits, lowest)
            if self.pair_ranks(merged[:-1], merged[1:]).min(initial=NO_MERGE) < lowest:
                merged = self._merge_at(tokens, hits[:1], lowest)
            tokens = merged
        return tokens

    @staticmethod
    def _merge_at(tokens: np.ndarray, hits: np.ndarray, merged: int) -> np.ndarray:
        tokens = tokens.copy()
        tokens[hits] = merged
        return np.delete(tokens, hits + 1)

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces one after another, and how many each piece has."""
        lengths = np.array([len(p) for p in pieces], np.int64)
        data, starts = self.single[np.frombuffer(b"".join(pieces), np.uint8)], np.cumsum(lengths) - lengths
        widths = np.where(lengths > WIDEST_MATRIX, 0, 1 << np.ceil(np.log2(np.maximum(lengths, 2))).astype(np.int64))
        counts, parts = np.zeros(len(pieces), np.int64), []
        for width in np.unique(widths[widths > 0]):
            members = np.flatnonzero(widths == width)
            for rows in np.array_split(members, 1 + len(members) * int(width) // (1 << 20)):
                cells = np.arange(width)
                filled = cells < lengths[rows][:, None]
                matrix = np.where(filled, data[np.minimum(starts[rows][:, None] + cells, len(data) - 1)], PADDING)
                merged = self.merge_matrix(matrix)
                kept = merged != PADDING
                counts[rows] = kept.sum(axis=1)
                parts.append((rows, merged[kept]))
        for row in np.flatnonzero(widths == 0):
            merged = self.merge_long(data[starts[row] : starts[row] + lengths[row]])
            counts[row] = len(merged)
            parts.append((np.array([row]), merged))
        ids, begin = np.zeros(counts.sum(), np.int32), np.cumsum(counts) - counts
        for rows, merged in parts:
            ids[ranges(begin[rows], counts[rows])] = merged
        return ids, counts

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all tokens one after another, and how many each token has."""
        lengths = self.token_starts[ids + 1] - self.token_starts[ids]
        return self.token_bytes[ranges(self.token_starts[ids], lengths)], lengths


class _Pieces(dict):
    """Numbers pieces as they come up."""

    def __missing__(self, piece: str) -> int:
        self[piece] = number = len(self)
        return number


def encode(docs: DataFrame, codec: BytePairCodec, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids of every whole text: the id column and ``token_ids``.

    A NULL or empty text has an empty list; repeated rows and NULL ids are kept as they
    are. No special tokens are added or recognised. Other columns of ``docs`` are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(codec)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, known = shared.value, _Pieces()
        ids, counts = np.zeros(0, np.int32), np.zeros(0, np.int64)
        for batch in slices(batches, text_column):
            if len(known) > KEPT_PIECES:
                known, ids, counts = _Pieces(), ids[:0], counts[:0]
            old = len(known)
            found = [np.fromiter(map(known.__getitem__, split(t or "")), np.int64) for t in batch.column(text_column).to_pylist()]
            if len(known) > old:
                new_ids, new_counts = codec.encode_pieces([p.encode() for p in list(known)[old:]])
                ids, counts = np.concatenate([ids, new_ids]), np.concatenate([counts, new_counts])
            starts, pieces = np.cumsum(counts) - counts, np.concatenate(found)
            sizes = np.array([counts[f].sum() for f in found], np.int64)
            tokens = ids[ranges(starts[pieces], counts[pieces])]
            lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), pa.array(tokens, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(id_column), lists], [id_column, "token_ids"])

    schema = T.StructType([docs.schema[id_column], T.StructField("token_ids", T.ArrayType(T.IntegerType()))])
    return docs.select(id_column, text_column).mapInArrow(encode_batches, schema)


def decode(tokens: DataFrame, codec: BytePairCodec, column: str = "token_ids") -> DataFrame:
    """Add ``decoded``: the bytes that a list of token ids stands for; a NULL list gives no bytes. A column of that name is replaced."""
    tokens = tokens.drop("decoded")
    shared = tokens.sparkSession.sparkContext.broadcast(codec)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared.value
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                lists = batch.column(column)
                counts = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
                data, lengths = codec.decode(lists.flatten().to_numpy(zero_copy_only=False))
                ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(counts)])]
                texts = pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "decoded"])

    return tokens.mapInArrow(decode_batches, T.StructType([*tokens.schema.fields, T.StructField("decoded", T.BinaryType())]))
