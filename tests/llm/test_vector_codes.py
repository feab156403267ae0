"""Vector codes against Lloyd's method done row by row, on small and odd tables."""

from __future__ import annotations

import math

import numpy as np
import pytest

from immostat.llm import cover_codes


def _plain(vectors: list[list[float]], first: list[list[float]], rounds: int):
    """Codes, errors and codebooks by comparing every part with every entry, in whole numbers."""
    def cut(vector):
        whole = [math.floor(4096 * x) for x in vector]
        return [whole[k : k + len(whole) // 8] for k in range(0, len(whole), len(whole) // 8)]

    def distance(a, b):
        return sum((x - y) ** 2 for x, y in zip(a, b))

    rows, books = [cut(v) for v in vectors], [list(entries) for entries in zip(*(cut(v) for v in first))]
    for left in range(rounds, -1, -1):
        codes = [[min(range(len(book)), key=lambda e: (distance(part, book[e]), e)) for part, book in zip(row, books)] for row in rows]
        if left:
            for at, book in enumerate(books):
                for entry in range(len(book)):
                    own = [row[at] for row, code in zip(rows, codes) if code[at] == entry]
                    book[entry] = [sum(column) // len(own) for column in zip(*own)] if own else book[entry]
    errors = [sum(distance(part, book[e]) for part, book, e in zip(row, books, code)) for row, code in zip(rows, codes)]
    return codes, errors, books


@pytest.mark.parametrize("spread", [0.02, 1.0], ids=["clusters", "no clusters"])
def test_codes_equal_plain_lloyd(spark, monkeypatch, spread):
    monkeypatch.setattr(cover_codes, "BLOCK_ROWS", 300)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(5, 32))
    vectors = (centres[rng.integers(5, size=700)] + spread * rng.normal(size=(700, 32))).tolist()
    vectors += [vectors[0]] * 200 + [[0.0] * 32] * 3
    table = spark.createDataFrame([(k, v, k % 3) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int").repartition(3)
    coded, books = cover_codes.compress(table)
    codes, errors, plain_books = _plain(vectors, vectors[:16], 6)
    found = {r.vec_id: r for r in coded.collect()}
    assert books.tolist() == plain_books
    assert [found[k].codes for k in range(len(vectors))] == codes
    assert [found[k].error for k in range(len(vectors))] == errors and found[4].label == 1


def test_most_rows_follow_their_centre():
    """Where vectors lie in clusters, few parts are compared one by one."""
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(16, 32))
    points = cover_codes.whole_parts(centres[rng.integers(16, size=1000)] + 0.001 * rng.normal(size=(1000, 32)))
    tree = cover_codes.plant(points)
    no_rows = tree._replace(points=np.full_like(points, 1 << 20))
    books = cover_codes.whole_parts(centres)
    assert (cover_codes.assign(no_rows, books) == cover_codes.assign(tree, books)).all()


def test_odd_vectors(spark):
    schema = "id string, vector array<float>, label int, row int, codes int"
    nan, inf = float("nan"), float("inf")
    rows = [("a", [1.0] * 8), ("a", [1.0] * 8), (None, [2.0] * 8), ("n", None), ("e", []), ("x", [nan] * 8), ("y", [1.0] * 7 + [inf]), ("z", [None] + [1.0] * 7), ("s", [1.0] * 4), ("big", [3e38] * 8)]
    table = spark.createDataFrame([(k, v, None, 1, 2) for k, v in rows], schema)
    coded, books = cover_codes.compress(table, "id", "vector")
    assert sorted((r.id or "", r.error) for r in coded.collect()) == [("", 0), ("a", 0), ("a", 0), ("big", 0)]
    assert books.shape == (8, 4, 1)
    empty, books = cover_codes.compress(table.limit(0), "id", "vector")
    assert empty.count() == 0 and empty.columns == ["id", "label", "codes", "error"] and books.size == 0


def test_restored_vectors_are_near(spark):
    vectors = np.repeat(np.random.default_rng(2).normal(size=(10, 20)), 5, axis=0)
    coded, books = cover_codes.compress(spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>"), keep=(), entries=50)
    rows = coded.orderBy("vec_id").collect()
    assert abs(cover_codes.restore([r.codes for r in rows], books)[:, :20] - vectors).max() <= 1 / 4096
