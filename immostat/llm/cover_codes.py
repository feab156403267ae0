"""Short codes for vectors: one byte-sized codebook entry for each part of a vector, fitted with cover trees.

Vectors are cut into equal parts, and each part position has a codebook that Lloyd's method
fits: every part goes to its nearest entry, and every entry moves to the mean of its parts.
Each block of vectors has a cover tree for every part position: nets of centres, each finer
than the one above, that know how many parts lie below them, how far, and their sum. By the
triangle inequality a centre that is clearly nearest to one entry takes everything below it
along. Only the others descend, and what is still open at the last net is compared exactly.

The trees are written once. A round reads them, and returns one sum for each entry and
component, so nothing that leaves a task grows with the table.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from immostat.llm.text import stored

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6
BLOCK_ROWS = 1024
#: How many centres the nets of a tree have, from the top down.
NETS = (8, 32, 128)
#: Scaled components beyond this are cut to it, so that squared distances fit 64 bits.
LARGEST = 1 << 27


class Net(NamedTuple):
    """Centres of one level for all part positions: arrays of (part, centre), with the width of a part as last axis of two."""

    centres: np.ndarray
    above: np.ndarray
    radius: np.ndarray
    count: np.ndarray
    total: np.ndarray


class Tree(NamedTuple):
    """Cover trees of one block: whole-numbered parts (part, row, width), the nets, and the last net's centre above each row."""

    points: np.ndarray
    nets: list[Net]
    above: np.ndarray


def whole_parts(vectors: np.ndarray, parts: int = PARTS) -> np.ndarray:
    """Scale vectors to whole numbers and cut them into (part, row, width); a shorter last part is filled with zeros."""
    width = -(-vectors.shape[1] // parts)
    scaled = np.clip(np.floor(vectors * float(SCALE)), -LARGEST, LARGEST).astype(np.int64)
    padded = np.zeros((len(vectors), parts * width), np.int64)
    padded[:, : vectors.shape[1]] = scaled
    return np.ascontiguousarray(padded.reshape(len(vectors), parts, width).transpose(1, 0, 2))


def plant(points: np.ndarray) -> Tree:
    """Build the trees of a block.

    Centres are chosen farthest first, so the first ones of any number are a net: no point
    is farther from it than its centres are from each other. A centre belongs to the
    nearest one of the net above.
    """
    parts, rows, width = points.shape
    part = np.arange(parts)
    chosen = np.zeros((parts, NETS[-1]), np.int64)
    nearest = np.zeros((parts, rows), np.int64)
    distance = ((points - points[:, :1]) ** 2).sum(axis=2)
    owners = []
    for k in range(1, NETS[-1] + 1):
        if k in NETS:
            owners.append(nearest.copy())
        if k < NETS[-1] and distance.any():
            chosen[:, k] = distance.argmax(axis=1)
            own = ((points - points[part, chosen[:, k]][:, None]) ** 2).sum(axis=2)
            closer = own < distance
            nearest[closer] = k
            distance[closer] = own[closer]
    nets, above = [], owners[-1]
    for level in reversed(range(len(NETS))):
        size = NETS[level]
        centres = points[part[:, None], chosen[:, :size]]
        slot = (part[:, None] * size + above).ravel()
        far = np.sqrt(((points - centres[part[:, None], above]) ** 2).sum(axis=2))
        radius = np.zeros(parts * size)
        np.maximum.at(radius, slot, far.ravel())
        sums = np.bincount((slot[:, None] * width + np.arange(width)).ravel(), points.ravel(), parts * size * width)
        parent = owners[level - 1][part[:, None], chosen[:, :size]] if level else np.zeros((parts, size), np.int64)
        nets.append(Net(centres, parent, radius.reshape(parts, size), np.bincount(slot, minlength=parts * size).reshape(parts, size), sums.astype(np.int64).reshape(parts, size, width)))
        above = parent[part[:, None], above]
    return Tree(points, nets[::-1], owners[-1])


def assign(tree: Tree, codebooks: np.ndarray, totals: np.ndarray | None = None) -> np.ndarray:
    """The nearest entry (the lower of equals) for every part of every row, as an array of (part, row).

    ``totals`` (part, entry, width + 1), if given, gains the sum of each entry's parts, and their number last.
    """
    usable = np.array([[k == 0 or not (book[:k] == book[k]).all(axis=1).any() for k in range(len(book))] for book in codebooks])

    def distances(points: np.ndarray, part: np.ndarray) -> np.ndarray:
        found = ((points[:, None] - codebooks[part]) ** 2).sum(axis=2)
        return np.where(usable[part], found, np.iinfo(np.int64).max)

    def add(part, entry, total, count) -> None:
        if totals is not None:
            np.add.at(totals, (part, entry), np.column_stack([total, count]))

    parts = np.arange(len(codebooks))[:, None]
    entries = np.full((len(codebooks), 1), -1)
    for net in tree.nets:
        entries = entries[parts, net.above]
        part, centre = np.nonzero((entries < 0) & (net.count > 0))
        found = distances(net.centres[part, centre], part)
        best = found.argmin(axis=1)
        lengths = np.sqrt(found)
        nearest = lengths[np.arange(len(best)), best]
        lengths[np.arange(len(best)), best] = np.inf
        second = lengths.min(axis=1)
        sure = second - nearest > 2 * net.radius[part, centre] + 1e-9 * nearest + 1e-6
        part, centre, best = part[sure], centre[sure], best[sure]
        entries[part, centre] = best
        add(part, best, net.total[part, centre], net.count[part, centre])
    entries = entries[parts, tree.above]
    part, row = np.nonzero(entries < 0)
    for k in range(0, len(part), 1 << 14):
        some, which = part[k : k + (1 << 14)], row[k : k + (1 << 14)]
        entries[some, which] = distances(tree.points[some, which], some).argmin(axis=1)
    add(part, entries[part, row], tree.points[part, row], np.ones(len(part), np.int64))
    return entries


def _grown(rows: DataFrame, dimensions: int, parts: int) -> DataFrame:
    """Blocks (rows, tree) of up to ``BLOCK_ROWS`` of the given rows (row, vector): all ``row`` values as a list, and the trees."""

    def plant_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                block = batch.slice(start, BLOCK_ROWS)
                vectors = block.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)
                tree = pickle.dumps(plant(whole_parts(vectors, parts)))
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(block)], pa.int32()), block.column("row")), pa.array([tree], pa.binary())], ["rows", "tree"])

    schema = T.StructType([T.StructField("rows", T.ArrayType(rows.schema["row"].dataType)), T.StructField("tree", T.BinaryType())])
    return rows.select("row", "vector").mapInArrow(plant_batches, schema)


def _moved(trees: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """One round: assign all parts, and move every entry to the mean of its own, rounded down; unused entries stay."""
    parts, entries, width = codebooks.shape

    def total_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for tree in batch.column("tree"):
                assign(pickle.loads(tree.as_py()), codebooks, totals)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(totals.size)), pa.array(totals.ravel())], ["slot", "total"])

    totals = np.zeros(parts * entries * (width + 1), np.int64)
    for slot, total in trees.select("tree").mapInArrow(total_batches, "slot long, total long").groupBy("slot").agg(F.sum("total")).collect():
        totals[slot] = total
    totals = totals.reshape(parts, entries, width + 1)
    count = totals[..., width:]
    return np.where(count > 0, totals[..., :width] // np.maximum(count, 1), codebooks)


def compress(
    rows: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", keep: tuple[str, ...] = ("label",),
    parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
) -> tuple[DataFrame, np.ndarray]:
    """Code every vector; returns rows (id, kept columns, ``codes``, ``error``) and the codebooks as (part, entry, width).

    ``codes`` has the number of an entry for each part, and ``error`` is the squared distance
    to the coded vector in units of 1/``SCALE``. Codebooks start with the parts of the rows
    with the smallest ids (by vector where ids repeat, NULL ids last); a table with fewer rows
    has fewer entries. Vectors that are NULL, empty or hold NULL or non-finite components have no
    row, nor have those of another length than most (the longer of two equally frequent ones).
    Components beyond 32,768 count as that. Repeated rows each have their row.
    """
    spark = rows.sparkSession
    vector = F.col(vector_column).cast("array<double>")
    finite = F.forall("vector", lambda x: F.abs(x) < float("inf"))
    usable = rows.select(F.struct(id_column, *keep).alias("row"), vector.alias("vector")).where(finite & (F.size("vector") > 0))
    lengths = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    schema = T.StructType([*usable.schema["row"].dataType, T.StructField("codes", T.ArrayType(T.IntegerType())), T.StructField("error", T.LongType())])
    if lengths is None:
        return spark.createDataFrame([], schema), np.zeros((parts, 0, 0), np.int64)
    usable = usable.where(F.size("vector") == lengths["n"])
    trees = stored(spark, _grown(usable, lengths["n"], parts), "cover-trees")
    first = usable.orderBy(F.asc_nulls_last(F.col("row")[id_column]), "vector").select("vector").limit(entries).collect()
    codebooks = whole_parts(np.array([row["vector"] for row in first]), parts)
    for _ in range(rounds):
        codebooks = _moved(trees, codebooks)

    def code_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                tree, own = pickle.loads(batch.column("tree")[k].as_py()), batch.column("rows").slice(k, 1).flatten()
                found = assign(tree, codebooks)
                errors = ((tree.points - codebooks[np.arange(parts)[:, None], found]) ** 2).sum(axis=(0, 2))
                codes = pa.ListArray.from_arrays(pa.array(np.arange(len(own) + 1) * parts, pa.int32()), pa.array(found.T.ravel().astype(np.int32)))
                yield pa.RecordBatch.from_arrays([*own.flatten(), codes, pa.array(errors)], schema.names)

    return trees.mapInArrow(code_batches, schema), codebooks


def restore(codes: np.ndarray, codebooks: np.ndarray) -> np.ndarray:
    """The vectors that rows of codes stand for, each component in the middle of its step."""
    found = codebooks[np.arange(codebooks.shape[0]), np.asarray(codes)]
    return (found.reshape(len(codes), -1) + 0.5) / SCALE
