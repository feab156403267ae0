"""Near-duplicate groups, repeated lines and repeated bytes against brute force."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from immostat.llm import chosen_path, collection_bwt, line_runs
from immostat.llm.components import connected_components


def _shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()


def _components(texts: list[str | None]) -> list[int]:
    sets = [_shingles(t) for t in texts]
    root = list(range(len(texts)))

    def find(k: int) -> int:
        while root[k] != k:
            k = root[k]
        return k

    for a in range(len(texts)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return [find(k) for k in range(len(texts))]


def _edited(text: str, share: float, choose: random.Random) -> str:
    return " ".join(w if choose.random() > share else f"x{choose.randint(0, 999)}" for w in text.split())


@pytest.mark.parametrize("small_node", [1000, 3])
def test_near_duplicates_equal_brute_force(documents, prose, monkeypatch, small_node):
    monkeypatch.setattr(chosen_path, "SMALL_NODE", small_node)
    choose = random.Random(3)
    base = [prose(150) for _ in range(12)]
    texts = base + [_edited(choose.choice(base), choose.choice((0, 0.01, 0.02, 0.03, 0.05)), choose) for _ in range(60)]
    texts += [None, "", " \n", "one", "ONE", "one two", "Two one", " ", base[0].upper(), base[0] * 40, prose(20_000)]
    got = {r.doc_id: r for r in chosen_path.near_duplicates(documents(texts)).collect()}
    assert [got[k].n_shingles for k in range(len(texts))] == [len(_shingles(t)) for t in texts]
    assert [got[k].component_id for k in range(len(texts))] == _components(texts)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_near_duplicates_among_many_that_share_a_passage(documents, prose, monkeypatch):
    """Pairs are found though all documents have four fifths in common, and no block or branch holds them all."""
    monkeypatch.setattr(chosen_path, "SMALL_NODE", 6)
    shared, texts = prose(120), []
    for _ in range(90):
        own = prose(30).split()
        texts += [" ".join([shared, *own]), " ".join([shared, *own[:16], *prose(14).split()])]
    expected = _components(texts)
    assert 60 < len(set(expected)) < 120
    assert {r.doc_id: r.component_id for r in chosen_path.near_duplicates(documents(texts)).collect()} == dict(enumerate(expected))


def test_groups_with_one_root_are_checked_once(spark, monkeypatch):
    """Three trees suggest nearly the same documents; only a group that would get large stays as it was found."""
    monkeypatch.setattr(chosen_path, "SMALL_NODE", 6)
    links = [(1, 10, 11), (1, 10, 12), (2, 10, 11), (3, 10, 12), (3, 10, 13), *((node, 20, 20 + k) for node in (4, 5) for k in (1, 2, 3))]
    rows = chosen_path._merged_groups(spark.createDataFrame(links, "node long, root long, id long")).collect()
    assert sorted(r.id for r in rows) == [10, 11, 12, 13, *sorted([20, 21, 22, 23] * 2)]
    assert len({r.node for r in rows if r.id < 20}) == 1
    assert {r.node for r in rows if r.id >= 20} == {4, 5}


def test_near_duplicates_of_odd_tables(documents, prose):
    assert chosen_path.near_duplicates(documents([])).count() == 0
    text = prose(30)
    rows = chosen_path.near_duplicates(documents([text, text, text, text], [4, 4, 9, None])).collect()
    assert sorted((r.doc_id, r.component_id) for r in rows) == [(4, 4), (4, 4), (9, 4)]
    docs = documents([text, text, "else"])
    assert [r.doc_id for r in chosen_path.keep_one(docs, chosen_path.near_duplicates(docs)).orderBy("doc_id").collect()] == [0, 2]


def test_components_of_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 99), (5, 5), (None, 3)], "left long, right long")
    found = {r.id: r.component for r in connected_components(links).collect()}
    assert found == {**{k: 0 for k in range(41)}, 99: 99, 100: 99}


def test_later_copies_of_long_runs_go(documents, prose):
    shared, short, own = prose(72), prose(20), [prose(60) for _ in range(5)]
    texts = [
        f"{own[0]}\n{shared}\n{short}", f"{own[1]}\n{shared}", f"{short}\n{own[2]}\n{short}", f"{shared}\n\n{own[3]}", shared, None, "", "\n\n", f"{own[4]}\n{own[4]}",
        "\n".join(["lu ba ko " * 10] * 5),
    ]
    rows = {r.doc_id: r for r in line_runs.drop_repeated_runs(documents(texts)).collect()}
    assert [rows[k].text for k in (0, 2, 5, 6, 7)] == [texts[0], texts[2], None, "", "\n\n"]
    assert rows[1].text == own[1] and rows[3].text == own[3] and rows[4].text == "" and rows[8].text == own[4]
    assert rows[9].text.count("\n") == 1
    assert rows[0].n_lines_removed == 0 and rows[4].n_lines_removed == 6 and rows[0].node == 1


def test_later_copies_equal_plain_search(documents, prose):
    """Against comparing all pairs of line runs, on documents made of few different lines."""
    choose = random.Random(5)
    lines = [prose(n) for n in (9, 12, 17, 30, 55)] + [""]
    texts = ["\n".join(choose.choices(lines[:-1] if k % 2 else lines, k=choose.randint(1, 9))) for k in range(40)]
    seen, expected = {}, {}
    for k, text in enumerate(texts):
        full = [(at, line) for at, line in enumerate(text.split("\n")) if line]
        gone = set()
        for a in range(len(full)):
            for b in range(a, len(full)):
                n = [len(line.split()) for _, line in full[a : b + 1]]
                if sum(n) >= 50 and (sum(n[1:]) < 50 or sum(n[:-1]) < 50):
                    first = seen.setdefault(tuple(line for _, line in full[a : b + 1]), (k, a, b))
                    if first[0] < k or a > first[2]:
                        gone |= {at for at, _ in full[a : b + 1]}
        expected[k] = [line for at, line in full if at not in gone]
    docs = documents(texts).withColumn("n_lines_removed", F.lit("x"))
    rows = line_runs.drop_repeated_runs(docs).collect()
    assert {r.doc_id: [line for line in r.text.split("\n") if line] for r in rows} == expected


def test_line_runs_of_odd_tables(documents, prose):
    assert line_runs.drop_repeated_runs(documents([])).count() == 0
    text = prose(80)
    rows = line_runs.drop_repeated_runs(documents([text, text, text], [1, 1, None])).collect()
    assert [r.text for r in rows] == [text] * 3


def _without_repeats(texts: dict[int, str | None]) -> dict[int, bytes]:
    seen, kept = set(), {}
    for key in sorted(texts):
        data = (texts[key] or "").encode()
        strings = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = {k + j for k, string in enumerate(strings) if string in seen for j in range(50)}
        seen.update(strings)
        kept[key] = bytes(b for k, b in enumerate(data) if k not in gone)
    return kept


def test_repeated_bytes_equal_brute_force(documents, prose):
    choose = random.Random(8)
    base = "".join(prose(300))
    texts = [prose(100), None, "", "x" * 49, "x" * 50, "x" * 400, "y" + "x" * 60, "é" * 100, "a" + "é" * 40, base, base]
    for _ in range(40):
        a, b = choose.randrange(len(base)), choose.randint(20, 160)
        texts.append(prose(choose.randint(1, 30)) + base[a : a + b] + prose(choose.randint(1, 30)))
    expected = _without_repeats(dict(enumerate(texts)))
    rows = collection_bwt.remove_repeats(documents(texts)).collect()
    assert {r.doc_id: bytes(r.kept) for r in rows} == expected
    named = documents(texts).drop("id").withColumnRenamed("doc_id", "id")
    assert {r.id: bytes(r.kept) for r in collection_bwt.remove_repeats(named, "id").collect()} == expected
    for r in rows:
        assert r.n_bytes == len((texts[r.doc_id] or "").encode()) and r.n_bytes - len(r.kept) == sum(s.end - s.start for s in r.spans)


def test_passage_in_every_document_goes_from_all_but_one(documents, prose):
    passage = prose(400)
    rows = collection_bwt.remove_repeats(documents([f"{prose(5)} {passage} {prose(5)}" for _ in range(200)])).collect()
    assert all((r.n_bytes - len(r.kept) >= len(passage)) == (r.doc_id > 0) for r in rows)


def test_repeated_bytes_of_odd_tables(documents, prose):
    assert collection_bwt.remove_repeats(documents([])).count() == 0
    text = prose(40)
    rows = collection_bwt.remove_repeats(documents([text, text, text], [2, 2, None])).collect()
    assert [bytes(r.kept).decode() for r in rows] == [text] * 3


def test_flags_stay_sparse(spark):
    """Most flags set would mean that most documents are taken for wanted ones."""
    from immostat.llm.text import hash_marks

    assert hash_marks(spark.range(400_000).selectExpr("xxhash64(id) AS key"), "key").mean() < 0.2


def test_few_rows_go_to_the_wide_ones_that_they_look_up(spark):
    """Whole shingle sets are far wider than the ids that are looked up in them, so they stay where they are."""
    few, wide = spark.range(3), spark.range(1000).selectExpr("id", "repeat('x', 1000) AS shingles")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = chosen_path._sent_whole(few).join(wide, "id")
        assert "hashpartitioning" not in joined._jdf.queryExecution().executedPlan().toString()
        assert joined.count() == 3
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
