"""Nearest neighbours by cosine along several shifted Hilbert curves.

Every vector is projected to a few dimensions and numbered along a Hilbert curve, once for
each of several projections and shifts, since neighbours that one curve parts lie together
on another. Spark sorts each curve by range partitions, and a query is ranked against the
stretches of the curve around it. That gives every query close vectors, and with them a
bound on what can still improve its result: the first curve is also cut into blocks, and
the blocks that the bound can't exclude are searched too, so no neighbour is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from immostat.llm.text import groups, stored

CURVES = 4
PROJECTED, BITS = 7, 9
STRETCH = 1024
BLOCK_ROWS = 5000
MAX_BLOCKS = 1024


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places on the Hilbert curve of points with integer coordinates below 2**bits, one point a row."""
    x = cells.T.astype(np.int64).copy()
    for level in range(bits - 1, 0, -1):
        bit, low = 1 << level, (1 << level) - 1
        for axis in range(len(x)):
            on = (x[axis] & bit) != 0
            swap = np.where(on, 0, (x[0] ^ x[axis]) & low)
            x[0] = np.where(on, x[0] ^ low, x[0] ^ swap)
            x[axis] ^= swap
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    flip = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= flip
    key = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in range(len(x)):
            key = key << 1 | (x[axis] >> level & 1)
    return key


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors stored as bytes, one a row."""
    data = np.frombuffer(column.buffers()[2], np.uint8) if len(column) else np.zeros(0, np.uint8)
    ends = np.frombuffer(column.buffers()[1], np.int32, len(column) + 1, column.offset * 4)
    return data[ends[0] : ends[-1]].copy().view(np.float64).reshape(-1, width)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _valid(vectors: DataFrame, id_column: str, vector_column: str, width: int) -> DataFrame:
    """Rows (id, vector) for the vectors that can be compared, as bytes of doubles, with a key on each curve."""
    random = np.random.default_rng(1)
    axes = [np.linalg.qr(random.normal(size=(width, width)))[0][:, :PROJECTED] for _ in range(CURVES)]

    def key_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 2000):
                batch = whole.slice(at, 2000)
                values = batch.column(1).flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False).reshape(-1, width)
                usable = np.isfinite(values).all(axis=1) & (values != 0).any(axis=1)
                largest = np.abs(values[usable]).max(axis=1, keepdims=True, initial=0)
                values = values[usable] / np.exp2(np.floor(np.log2(largest)))
                unit, keys = _unit(values), []
                for k, axis in enumerate(axes):
                    cells = (unit @ axis * width**0.5 / 8 + 0.5 + k / (3 * CURVES) - 1 / 8) * (1 << BITS)
                    keys.append(hilbert_keys(np.clip(cells, 0, (1 << BITS) - 1), BITS))
                keys = pa.ListArray.from_arrays(pa.array(np.arange(len(unit) + 1) * CURVES, pa.int32()), pa.array(np.stack(keys, axis=1).ravel()))
                yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array(usable)), pa.array([v.tobytes() for v in values], pa.binary()), keys], ["id", "vector", "keys"])

    schema = T.StructType([T.StructField("id", vectors.schema[id_column].dataType), T.StructField("vector", T.BinaryType()), T.StructField("keys", T.ArrayType(T.LongType()))])
    rows = vectors.where(F.col(id_column).isNotNull() & (F.size(vector_column) == width)).select(id_column, vector_column)
    return rows.mapInArrow(key_batches, schema)


def _best(queries, query_ids, rows, row_ids, top: int, least=None) -> Iterator[tuple[np.ndarray, ...]]:
    """(query id, row id, cosine) of each query's ``top`` rows, ties included; with ``least`` only what reaches it."""
    for at in range(0, len(queries), 512):
        part = slice(at, at + 512)
        scores = (queries[part] @ rows.T) / np.linalg.norm(queries[part], axis=1)[:, None] / np.linalg.norm(rows, axis=1)
        scores[query_ids[part][:, None] == row_ids] = -np.inf
        bound = np.partition(scores, -top, axis=1)[:, -top] if scores.shape[1] > top else np.full(len(scores), -2.0)
        if least is not None:
            bound = np.maximum(bound, least[part])
        query, row = np.nonzero(scores >= np.maximum(bound, -2.0)[:, None] - 1e-12)
        yield query_ids[part][query], row_ids[row], scores[query, row]


def _batch(found: list[tuple[np.ndarray, ...]], top: int) -> pa.RecordBatch:
    """Candidates as a batch; among equal scores only the ``top`` smallest ids can matter."""
    query, row, score = (np.concatenate(c) for c in zip(*found))
    order = np.lexsort((row, -score, query))
    query, row, score = query[order], row[order], score[order]
    new = np.ones(len(query), bool)
    new[1:] = (query[1:] != query[:-1]) | (score[1:] < score[:-1] - 1e-12)
    begin = np.maximum.accumulate(np.where(new, np.arange(len(query)), 0))
    keep = np.arange(len(query)) - begin <= top
    return pa.RecordBatch.from_arrays([pa.array(query[keep]), pa.array(row[keep]), pa.array(score[keep])], ["query_id", "vec_id", "score"])


CANDIDATE = "query_id long, vec_id long, score double"


def _along_curves(vectors: DataFrame, query: str, width: int, top: int) -> DataFrame:
    """Rank every query against the stretches of each curve around it."""
    placed = vectors.select(F.posexplode("keys").alias("curve", "key"), "id", "vector", F.expr(query).alias("query"))
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = placed.repartitionByRange(parts, "curve", "key", "id").sortWithinPartitions("curve", "key", "id")

    def rank_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for whole in batches:
            for at in range(0, whole.num_rows, STRETCH):
                batch = whole.slice(at, STRETCH)
                ids, rows = batch.column("id").to_numpy(), _matrix(batch.column("vector"), width)
                asks = batch.column("query").to_numpy(zero_copy_only=False)
                found = list(_best(rows[asks], ids[asks], rows, ids, top))
                if before is not None:
                    found += [*_best(rows[asks], ids[asks], before[1], before[0], top), *_best(before[1][before[2]], before[0][before[2]], rows, ids, top)]
                before = ids, rows, asks
                if found:
                    yield _batch(found, top)

    return ordered.mapInArrow(rank_batches, CANDIDATE)


def _nearest(candidates: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = candidates.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _rest(vectors: DataFrame, query: str, found: DataFrame, width: int, top: int) -> DataFrame:
    """Search the blocks of the first curve that may hold something better than a query has found."""
    spark, count = vectors.sparkSession, vectors.count()
    n_blocks = min(MAX_BLOCKS, max(1, count // BLOCK_ROWS))
    keyed = vectors.withColumn("key", F.element_at("keys", 1))
    cuts = keyed.select(F.percentile_approx("key", [k / n_blocks for k in range(1, n_blocks)] or [0.5], 10_000)).first()[0] or []
    cuts = np.unique(cuts[: n_blocks - 1])
    block = F.lit(0)
    if len(cuts):
        block = F.size(F.filter(F.array(*[F.lit(int(c)) for c in cuts]), lambda cut: cut <= F.col("key")))
    blocks = keyed.select("id", "vector", block.alias("block"))

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((len(cuts) + 1, width)), np.zeros(len(cuts) + 1, np.int64)
        for batch in batches:
            own = batch.column("block").to_numpy()
            np.add.at(sums, own, _unit(_matrix(batch.column("vector"), width)))
            counts += np.bincount(own, minlength=len(counts))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(counts))), pa.array(counts), pa.array(list(sums), pa.list_(pa.float64()))], ["block", "n", "total"])

    totals = [F.sum(F.get("total", F.lit(k))).alias(f"t{k}") for k in range(width)]
    rows = blocks.mapInArrow(sum_batches, "block long, n long, total array<double>").groupBy("block").agg(F.sum("n").alias("n"), *totals).orderBy("block").toPandas()
    sizes, centres = np.zeros(len(cuts) + 1, np.int64), np.zeros((len(cuts) + 1, width))
    sizes[rows["block"]], centres[rows["block"]] = rows["n"], rows.iloc[:, 2:]
    centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-300)

    def angle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        widest = np.zeros(len(sizes))
        for batch in batches:
            own = batch.column("block").to_numpy()
            cosine = (_unit(_matrix(batch.column("vector"), width)) * centres[own]).sum(axis=1)
            np.maximum.at(widest, own, np.arccos(np.clip(cosine, -1, 1)))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sizes))), pa.array(widest)], ["block", "widest"])

    angles = blocks.mapInArrow(angle_batches, "block long, widest double").groupBy("block").agg(F.max("widest").alias("widest")).orderBy("block").toPandas()
    widest = np.zeros(len(sizes))
    widest[angles["block"]] = angles["widest"]
    pieces = np.maximum(1, -(-sizes // (2 * BLOCK_ROWS)))
    first_cell = np.cumsum(pieces) - pieces

    bounds = found.groupBy("query_id").agg(F.when(F.count("score") >= top, F.min("score")).otherwise(-2.0).alias("least"))
    queries = vectors.where(query).join(bounds, F.col("id") == F.col("query_id"), "left").select("id", "vector", F.coalesce("least", F.lit(-2.0)).alias("least"))

    def visit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                apart = np.arccos(np.clip(_unit(_matrix(batch.column("vector"), width)) @ centres.T, -1, 1)) - widest
                reach = np.cos(np.clip(apart, 0, np.pi)) + 1e-9 >= batch.column("least").to_numpy()[:, None]
                row, block = np.nonzero(reach & (sizes > 0))
                row, cell = np.repeat(row, pieces[block]), np.concatenate([np.arange(first_cell[b], first_cell[b] + pieces[b]) for b in block] or [block])
                taken = batch.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([pa.array(cell.astype(np.int64)), *taken.columns], ["cell", "id", "vector", "least"])

    visits = queries.mapInArrow(visit_batches, "cell long, id long, vector binary, least double")
    starts, counts = (F.array(*[F.lit(int(v)) for v in values]) for values in (first_cell, pieces))
    cell = (F.get(starts, F.col("block")) + F.pmod(F.xxhash64("id"), F.get(counts, F.col("block")))).cast("long")
    targets = blocks.select(cell.alias("cell"), "id", "vector", F.lit(None).cast("double").alias("least"))
    together = targets.union(visits).repartition("cell").sortWithinPartitions("cell", F.col("least").isNotNull())

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, ids, rows = None, [], []
        for table, starts in groups(batches, "cell"):
            for begin, end in zip(starts[:-1], starts[1:]):
                part = table.slice(begin, end - begin).combine_chunks().to_batches()[0]
                asks = part.column("least").is_valid().to_numpy(zero_copy_only=False)
                own, values = part.column("id").to_numpy(), _matrix(part.column("vector"), width)
                if asks.any() and not asks.all():
                    least = part.column("least").fill_null(0).to_numpy(zero_copy_only=False)
                    yield _batch(list(_best(values[asks], own[asks], values[~asks], own[~asks], top, least[asks])), top)

    return together.mapInArrow(search_batches, CANDIDATE)


def nearest_neighbours(
    vectors: DataFrame, query: str, top: int = 5, id_column: str = "vec_id", vector_column: str = "embedding", exact: bool = True,
) -> DataFrame:
    """Each query's ``top`` nearest other rows by cosine: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    ``query`` is a SQL condition on ``id`` that says which rows ask; all rows answer.
    Equal scores rank by id. Vectors that are NULL, all zero, hold a NULL or non-finite
    component, or differ in length from the longest take no part, nor do rows with a NULL
    id; rows that share an id count once. ``exact=False`` stops after the curves, which
    costs far less where vectors have no clusters, but may miss neighbours.
    """
    width = vectors.agg(F.max(F.size(vector_column))).first()[0] or 0
    if width < 1:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    valid = stored(vectors.sparkSession, _valid(vectors, id_column, vector_column, width), "vectors")
    found = _nearest(_along_curves(valid, query, width, top), top)
    if exact:
        found = stored(vectors.sparkSession, found, "neighbours")
        found = _nearest(found.drop("rank").unionByName(_rest(valid, query, found, width, top)), top)
    return found.select("query_id", "rank", "vec_id", "score")
