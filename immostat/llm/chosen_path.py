"""Near-duplicate documents by chosen-path set similarity join.

A document is the set of its five-word shingles. Each of several independent trees sends
a document to the child that its minwise shingle under the node's hash function chooses,
so similar documents tend to stay together and others part. Nodes that are still large
branch again; small nodes are compared exhaustively, first by minwise sketches and then,
once for each different group that the sketches suggest, by the full shingle sets.

Where very many documents share a passage, branching parts similar ones too. Documents of
large nodes therefore also meet at their rarest shingles, of which two similar documents
always have one in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from immostat.llm.components import connected_components
from immostat.llm.text import FILTER_BITS, groups, hash_marks, marked, mix, seeded, shingles, slices, slot_table, stored, utf8, words
from immostat.operators.joins import DEFAULT_BROADCAST_ROWS, fits_broadcast

SHINGLE_WORDS = 5
SIMILARITY = 0.75
SKETCH = 64
TREES = 12
SMALL_NODE = 4000
MAX_DEPTH = 12


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingle hashes of every text, and how many each has.

    A text of fewer than ``size`` words has its whole sequence as one shingle, one without
    words has none.
    """
    hashes, first, _ = words(data, offsets)
    runs = shingles(hashes, size)
    sets = [
        np.unique(runs[a : b - size + 1]) if b - a >= size else shingles(hashes[a:b], b - a) if b > a else runs[:0]
        for a, b in zip(first[:-1], first[1:])
    ]
    return np.concatenate([*sets, runs[:0]]), np.array([len(s) for s in sets], np.int64)


def _sketches(docs: DataFrame, id_column: str, text_column: str, size: int) -> DataFrame:
    """Rows (id, n_shingles, content, content_2, sketch): two hashes of the whole set, and its minwise hashes.

    A sketch holds the lowest bytes of all its 32-bit hashes first, then the next ones, so that a part of it can stand for it.
    """
    factors = seeded(SKETCH, 5)

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column):
            sets, counts = shingle_sets(*utf8(batch.column(text_column)), size)
            full = np.flatnonzero(counts)
            starts = (np.cumsum(counts) - counts)[full]
            least = np.zeros((batch.num_rows, SKETCH), np.uint32)
            content = np.zeros((2, batch.num_rows), np.uint64)
            if len(full):
                for k, factor in enumerate(factors):
                    least[full, k] = np.minimum.reduceat(sets * factor, starts) >> np.uint64(32)
                content[0, full] = np.add.reduceat(mix(sets), starts)
                content[1, full] = np.add.reduceat(mix(sets ^ factors[0]), starts)
            planes = np.ascontiguousarray(least.view(np.uint8).reshape(-1, SKETCH, 4).transpose(0, 2, 1))
            sketch = pa.FixedSizeBinaryArray.from_buffers(pa.binary(4 * SKETCH), batch.num_rows, [None, pa.py_buffer(planes)]).cast(pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts), pa.array(content[0].view(np.int64)), pa.array(content[1].view(np.int64)), sketch],
                ["id", "n_shingles", "content", "content_2", "sketch"],
            )

    schema = T.StructType([
        T.StructField("id", docs.schema[id_column].dataType), T.StructField("n_shingles", T.LongType()),
        T.StructField("content", T.LongType()), T.StructField("content_2", T.LongType()), T.StructField("sketch", T.BinaryType()),
    ])
    return docs.where(F.col(id_column).isNotNull()).select(id_column, text_column).mapInArrow(sketch_batches, schema)


def _sent_whole(rows: DataFrame) -> DataFrame:
    """``rows``, broadcast when joined if they are few: what they look up, which is far wider, then stays where it is."""
    return F.broadcast(rows) if fits_broadcast(rows, DEFAULT_BROADCAST_ROWS) else rows


def _branch(tree, depth: int):
    """The minwise hash that chooses a document's child in a tree at some depth."""
    place = (tree + F.lit(depth * (TREES + 1))) % SKETCH
    return F.concat(*[F.substr("sketch", place + (plane * SKETCH + 1), F.lit(1)) for plane in range(4)])


def _small_nodes(sets: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Rows (node, id): the members of every small node of two documents or more; and the ids in large nodes, if any.

    Large nodes are dealt into blocks, and branch as well, so that most documents which
    their block has parted meet again further down.
    """
    spark = sets.sparkSession
    tree = F.col("tree")
    members = sets.select("id", "sketch", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"))
    members = members.select("id", "tree", F.xxhash64("tree", _branch(tree, 0)).alias("node"))
    nodes = crowded = None
    for depth in range(1, MAX_DEPTH + 1):
        sizes = members.groupBy("node").agg(F.count(F.lit(1)).alias("size"), F.min("id").alias("first")).where("size > 1")
        members = stored(spark, members.join(sizes, "node"), "nodes")
        small = members.where(F.col("size") <= SMALL_NODE).select("node", "id")
        nodes = small if nodes is None else nodes.union(small)
        large = members.where(F.col("size") > SMALL_NODE)
        if large.isEmpty():
            break
        crowded = large.select("id").distinct() if crowded is None else crowded
        nodes = nodes.union(_blocks(large))
        deeper = F.xxhash64("node", _branch(tree, depth)).alias("node")
        members = _sent_whole(large).join(sets.select("id", "sketch"), "id").select("id", "tree", deeper)
    return nodes, crowded


def _blocks(members: DataFrame) -> DataFrame:
    """Deal the members of large nodes into small blocks; a node's first document is in all of its blocks."""
    n_blocks = F.ceil(F.col("size") / SMALL_NODE).cast("int")
    firsts = members.where("id = first").select("node", "id", F.explode(F.sequence(F.lit(0), n_blocks - 1)).alias("block"))
    dealt = members.where("id <> first").select("node", "id", F.pmod(F.xxhash64("id", "node"), n_blocks).cast("int").alias("block"))
    return dealt.union(firsts).select(F.xxhash64("node", "block").alias("node"), "id")


def _shingle_levels(full: DataFrame) -> np.ndarray:
    """How common shingles are, in a table of 2**FILTER_BITS bytes: three steps for each doubling, 0 for those that occur once."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << FILTER_BITS, np.int64)
        for batch in batches:
            counts += np.bincount(_slots(utf8(batch.column("shingles"))[0].view(np.uint64)), minlength=len(counts))
        slots = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int32)), pa.array(counts[slots])], ["slot", "n"])

    sums = full.select("shingles").mapInArrow(count_batches, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).where("n > 1")
    return slot_table(sums.select("slot", (3 * F.log2("n")).cast("byte").alias("value")))


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)


def _rare_nodes(full: DataFrame, percent: int) -> DataFrame:
    """Rows (node, id) of small nodes in which any two similar documents of ``full`` (id, component, shingles) meet.

    All documents order their shingles alike, rare ones first. The first one that two
    similar documents share comes early in both, and earlier still in the smaller one: so
    many must follow that are shared too. A node is a shingle with the documents that have
    it early. Those in which all belong to one component already have nothing to add.
    """
    levels = full.sparkSession.sparkContext.broadcast(_shingle_levels(full))

    def early_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "shingles"):
            data, ends = utf8(batch.column("shingles"))
            shingle, sizes = data.view(np.uint64), np.diff(ends) // 8
            owner, level = np.repeat(np.arange(len(sizes)), sizes), levels.value[_slots(shingle)]
            order = np.lexsort((shingle, level, owner))
            follow = sizes[owner] - np.arange(len(order)) + ends[owner] // 8
            early = np.flatnonzero((100 * follow >= percent * sizes[owner]) & (level[order] > 0))
            earlier = (100 + percent) * follow[early] >= 2 * percent * sizes[owner[early]]
            rows = pa.array(owner[early])
            yield pa.RecordBatch.from_arrays(
                [pa.array(shingle[order[early]].view(np.int64)), batch.column("id").take(rows), batch.column("component").take(rows), pa.array(earlier.astype(np.int64))],
                ["node", "id", "component", "earlier"],
            )

    schema = T.StructType([T.StructField("node", T.LongType()), full.schema["id"], full.schema["component"], T.StructField("earlier", T.LongType())])
    early = stored(full.sparkSession, full.select("id", "component", "shingles").mapInArrow(early_batches, schema), "early")
    sizes = early.groupBy("node").agg(
        F.count(F.lit(1)).alias("size"), F.sum("earlier").alias("n_earlier"), F.min("component").alias("least"), F.max("component").alias("most")
    )
    sizes = sizes.where("n_earlier > 0 and least <> most").drop("least", "most")
    members = stored(full.sparkSession, early.drop("component").join(sizes, "node"), "rare-nodes")
    return members.where(F.col("size") <= SMALL_NODE).select("node", "id").union(_block_pairs(members.where(F.col("size") > SMALL_NODE)))


def _block_pairs(members: DataFrame) -> DataFrame:
    """Small nodes for large ones: each block of the members that have the shingle earlier meets each block of all members."""
    n_all, n_earlier = (F.ceil(2 * F.col(size) / SMALL_NODE).cast("int") for size in ("size", "n_earlier"))
    own, own_earlier = (F.pmod(F.xxhash64("id", "node"), n).cast("int") for n in (n_all, n_earlier))
    as_any = F.transform(F.sequence(F.lit(0), n_earlier - 1), lambda block: F.xxhash64("node", block, own))
    as_earlier = F.transform(F.sequence(F.lit(0), n_all - 1), lambda block: F.xxhash64("node", own_earlier, block))
    return members.select(F.explode(F.when(F.col("earlier") > 0, F.array_union(as_any, as_earlier)).otherwise(as_any)).alias("node"), "id")


def _linked(rows: np.ndarray, compare) -> Iterator[tuple[int, int]]:
    """Search a group breadth first: (root, member) for everything ``compare(row, others)`` links to a root, directly or not."""
    left = rows
    while len(left) > 1:
        root, left = left[0], left[1:]
        queue = [root]
        while queue and len(left):
            hit = compare(queue.pop(), left)
            for row in left[hit]:
                yield root, row
            queue.extend(left[hit])
            left = left[~hit]


def _links(rows: DataFrame, id_type: T.DataType, payload: str, comparer) -> DataFrame:
    """Rows (node, root, id): the members of each group of ``rows`` (node, id, payload) that its comparer links to a root.

    ``node`` tells groups apart by their members, so the same group found twice looks the same.
    """

    def link_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in groups(batches, "node"):
            data, ends = utf8(table.column(payload).chunk(0))
            pairs = [p for a, b in zip(starts[:-1], starts[1:]) if b - a > 1 for p in _linked(np.arange(a, b), comparer(data, ends, a, b))]
            if pairs:
                root, member = np.array(sorted(pairs)).T
                first = np.flatnonzero(np.diff(root, prepend=-1))
                keys = mix(table.column("key").to_numpy().view(np.uint64))
                group = mix(np.add.reduceat(keys[member], first) + keys[root[first]])
                group = np.repeat(group, np.diff(np.append(first, len(root)))).view(np.int64)
                ids = table.column("id").combine_chunks()
                yield pa.RecordBatch.from_arrays([pa.array(group), ids.take(pa.array(root)), ids.take(pa.array(member))], ["node", "root", "id"])

    schema = T.StructType([T.StructField("node", T.LongType()), T.StructField("root", id_type), T.StructField("id", id_type)])
    sorted_rows = rows.select("node", "id", payload, F.xxhash64("id").alias("key")).repartition("node").sortWithinPartitions("node", "id")
    return sorted_rows.mapInArrow(link_batches, schema)


def _merged_groups(links: DataFrame) -> DataFrame:
    """Rows (node, id) of the groups in ``links`` (node, root, id); those with one root become one group unless it is large.

    Trees suggest the same documents again and again, a few more or less each time. Their
    whole sets then travel once for most, not once for each tree.
    """
    sizes = links.groupBy("root").agg(F.count(F.lit(1)).alias("size"))
    node = F.when(F.col("size") < SMALL_NODE, F.xxhash64("root")).otherwise(F.col("node")).alias("node")
    return links.join(sizes, "root").select(node, F.explode(F.array("root", "id")).alias("id")).distinct()


def _sketch_comparer(similarity: float):
    """Compare the lowest bytes of sketches, with a margin of over four standard deviations so that a true link is not lost."""
    least = int(SKETCH * similarity - 4.6 * (SKETCH * similarity * (1 - similarity)) ** 0.5)

    def comparer(data, ends, a, b):
        sketches = data.reshape(-1, SKETCH)
        return lambda row, others: (sketches[others] == sketches[row]).sum(axis=1) >= least

    return comparer


def _set_comparer(percent: int):
    """Compare full sets: 100 times the shingles in common reach ``percent`` times those in either."""

    def comparer(data, ends, a, b):
        shingle_of, number = np.unique(data[ends[a] : ends[b]].view(np.uint64), return_inverse=True)
        starts = (ends[a : b + 1] - ends[a]) // 8
        sizes, held = np.diff(starts), np.zeros(len(shingle_of), bool)

        def compare(row, others):
            held[:] = False
            held[number[starts[row - a] : starts[row - a + 1]]] = True
            if len(others) * 4 > b - a:
                sums = np.concatenate([[0], np.cumsum(held[number])])
                common = (sums[starts[1:]] - sums[starts[:-1]])[others - a]
            else:
                common = np.array([held[number[starts[o - a] : starts[o - a + 1]]].sum() for o in others])
            return 100 * common >= percent * (sizes[row - a] + sizes[others - a] - common)

        return compare

    return comparer


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", similarity: float = SIMILARITY, shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if their shingle sets' Jaccard similarity reaches
    ``similarity``; ``component_id`` is the smallest id that a chain of links reaches, and
    the document with that id is kept. Words are what white space separates, without
    regard to the case of A-Z. Documents without words, NULL texts among them, link with
    nothing. Rows with a NULL id are left out; repeated rows each have their row, and rows
    that share an id share its links. Equal sets count as one from the start, so copies
    cost nothing. Only the two named columns are read.
    """
    spark, id_type = docs.sparkSession, docs.schema[id_column].dataType
    sketches = stored(spark, _sketches(docs, id_column, text_column, shingle_words), "sketches")
    content = ["n_shingles", "content", "content_2"]
    classes = sketches.where("n_shingles > 0").groupBy(*content).agg(F.min("id").alias("first"), F.first("sketch").alias("sketch"))
    classes = stored(spark, classes, "classes")
    sets = classes.select(F.col("first").alias("id"), "sketch")

    percent = round(100 * similarity)

    def links_within(nodes: DataFrame) -> DataFrame:
        lowest = sets.select("id", F.substring("sketch", 1, SKETCH).alias("sketch"))
        suggested = _links(nodes.join(lowest, "id"), id_type, "sketch", _sketch_comparer(similarity))
        suggested = stored(spark, _merged_groups(stored(spark, suggested, "likely")), "suggested")
        full = _full_sets(docs, suggested, id_column, text_column, shingle_words)
        links = _links(_sent_whole(suggested).join(full, "id"), id_type, "shingles", _set_comparer(percent))
        return stored(spark, links.select("root", "id").distinct(), "links")

    nodes, crowded = _small_nodes(sets)
    found = connected_components(links_within(nodes), "root", "id")
    if crowded is not None:
        full = _full_sets(docs, crowded, id_column, text_column, shingle_words).join(_sent_whole(crowded), "id", "left_semi")
        full = stored(spark, full.join(_sent_whole(found), "id", "left").withColumn("component", F.coalesce("component", "id")), "crowded")
        more = links_within(_rare_nodes(full, percent))
        if not more.isEmpty():
            found = connected_components(found.select(F.col("component").alias("root"), "id").union(more), "root", "id")
    found = found.withColumnRenamed("id", "first")

    merged = classes.drop("sketch").join(found, "first", "left").select(*content, F.coalesce("component", "first").alias("component_id"))
    return sketches.select("id", *content).join(merged, content, "left").select(
        F.col("id").alias(id_column), "n_shingles", F.coalesce("component_id", "id").alias("component_id"),
        (F.coalesce("component_id", "id") == F.col("id")).alias("kept"),
    )


def _full_sets(docs: DataFrame, wanted: DataFrame, id_column: str, text_column: str, size: int) -> DataFrame:
    """Rows (id, shingles) with the sorted hashes of the whole set, for at least the wanted ids."""
    marks = docs.sparkSession.sparkContext.broadcast(hash_marks(wanted.select(F.xxhash64("id").alias("key")), "key"))

    def set_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column):
            batch = batch.filter(pa.array(marked(marks.value, batch.column("key").to_numpy())))
            sets, counts = shingle_sets(*utf8(batch.column(text_column)), size)
            ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32) * 8
            shingled = pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, pa.py_buffer(ends), pa.py_buffer(sets)])
            yield pa.RecordBatch.from_arrays([batch.column(0), shingled], ["id", "shingles"])

    schema = T.StructType([T.StructField("id", docs.schema[id_column].dataType), T.StructField("shingles", T.BinaryType())])
    keyed = docs.where(F.col(id_column).isNotNull()).select(id_column, text_column, F.xxhash64(id_column).alias("key"))
    return keyed.mapInArrow(set_batches, schema)


def keep_one(docs: DataFrame, duplicates: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The documents without those that a kept document stands for; all columns stay."""
    return docs.join(duplicates.where(~F.col("kept")).select(id_column).distinct(), id_column, "left_anti").select(docs.columns)
