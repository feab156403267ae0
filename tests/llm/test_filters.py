"""Benchmark leaks, quality, page addresses and licence notices on small made-up rows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from immostat.llm import cotraining, license_scan, tiling, url_templates


def test_leaks_are_found_in_any_order(spark, documents, prose):
    item, other = prose(40), prose(30)
    parts = [" ".join(item.split()[k : k + 10]) for k in range(0, 40, 10)]
    texts = [
        prose(200), f"{prose(50)} {item} {prose(50)}", f"{parts[2]}. {parts[0]}! {parts[3]} {parts[1]}", " ".join(item.split()[:12]) + prose(90),
        item.upper().replace(" ", ", "), None, "", f"{item}\n{item}\n{other}",
    ]
    items = spark.createDataFrame([(1, item, 0), (2, other, 0), (3, None, 0), (4, "too short", 0), (None, item, 0), (1, item, 0)], "item_id long, text string, id int")
    docs = documents(texts)
    leaks = tiling.find_leaks(docs, items)
    assert sorted((r.doc_id, r.item_id, r.n_matched) for r in leaks.collect()) == [(1, 1, 40), (2, 1, 40), (4, 1, 40), (7, 1, 40), (7, 2, 30)]
    assert {r.n_tiles for r in leaks.where("doc_id = 2").collect()} == {4}
    assert [r.doc_id for r in tiling.drop_leaked(docs, leaks).orderBy("doc_id").collect()] == [0, 3, 5, 6]
    assert tiling.find_leaks(documents([]), items).count() == tiling.find_leaks(docs, items.limit(0)).count() == 0


def test_leaks_with_words_repeated_many_times(spark, documents, prose):
    """A stretch of one word makes a pair with another, not one for every two places, and tiles go on beyond it."""
    stretch, before, after = " ".join(["lu"] * 60), prose(12), prose(12)
    items = spark.createDataFrame([(1, f"{before} {stretch} {after}"), (2, stretch)], "item_id long, text string")
    docs = documents([f"{prose(9)} {before} {stretch} {after}", "lu " * 20_000, f"{before} {'lu ' * 300} {after}", prose(50)])
    found = {(r.doc_id, r.item_id): r.n_matched for r in tiling.find_leaks(docs, items).collect()}
    assert found == {(0, 1): 84, (0, 2): 60, (1, 1): 60, (1, 2): 60, (2, 1): 84, (2, 2): 60}


def test_tiles_equal_plain_greedy_search():
    """Against marking the longest common run of free words again and again, on texts of few different words."""
    choose = random.Random(8)
    for _ in range(60):
        doc, item = choose.choices("abcde", k=40), choose.choices("abcde", k=25)
        doc[10:20] = item[5:15]
        pairs = [(a, b) for a in range(38) for b in range(23) if doc[a : a + 3] == item[b : b + 3]]
        used, free, total = set(), set(range(25)), 0
        while True:
            runs = []
            for a in range(40):
                for b in range(25):
                    n = 0
                    while a + n < 40 and b + n < 25 and doc[a + n] == item[b + n] and a + n not in used and b + n in free:
                        n += 1
                    runs.append((-n, a, b))
            n, a, b = min(runs)
            if -n < 3:
                break
            total -= n
            used |= set(range(a, a - n))
            free -= set(range(b, b - n))
        found = tiling.tiles(*(np.array(v) for v in zip(*pairs)), 3)
        assert sum(length for *_, length in found) == total


def test_leaks_are_found_in_capitals_with_accents(documents, spark):
    item = "l'été où naît l'âme ôtée à Çà et là déjà élevé"
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert [r.coverage for r in tiling.find_leaks(documents([item.upper(), "ÉTÉ"]), items).collect()] == [1.0]


def test_quality_on_held_out_labels(spark, documents, prose):
    choose = random.Random(2)

    def text(good: bool) -> str:
        plain = prose(choose.choice((4, 8, 80, 80)))
        if not good and choose.random() < 0.3:
            return " ".join(f"{word} " * 12 for word in plain.split())
        return plain if good else re.sub(r" ", choose.choice((" | ", "%% ", "!! ")), plain)

    truth = [choose.random() < 0.7 for _ in range(400)]
    docs = documents([*(text(good) for good in truth), None, ""])
    labels = spark.createDataFrame([(k, int(truth[k])) for k in range(150)] + [(150, None), (None, 1)], "doc_id long, quality int")
    rows = {r.doc_id: r for r in cotraining.score(docs, cotraining.train(docs, labels)).collect()}
    right = sum(rows[k].accepted == truth[k] for k in range(150, 400))
    assert len(rows) == 402 and right >= 0.95 * 250
    assert all(0 <= r.quality_score <= 1 for r in rows.values())


def _both(docs, labels):
    quality, harmless = cotraining.train_both(docs, labels)
    return cotraining.score(docs, quality, harmless=harmless)


def test_toxic_words_are_found_in_long_texts(spark, documents, prose):
    """One insult among 200 words decides; texts and labels are made up for the test."""
    choose = random.Random(4)
    truth = [choose.random() < 0.2 for _ in range(400)]
    docs = documents([f"{prose(100)} {choose.choice(('Idiot,', 'clown')) if toxic else 'lu'} {prose(100)}" for toxic in truth])
    labels = spark.createDataFrame([(k, k % 2, int(truth[k])) for k in range(200)], "doc_id long, quality int, toxic int")
    rows = {r.doc_id: r for r in _both(docs, labels).collect()}
    assert sum(rows[k].toxic == truth[k] for k in range(200, 400)) >= 0.97 * 200
    assert all(0 <= r.toxic_score <= 1 for r in rows.values())


def test_quality_without_labels_accepts_all(spark, documents):
    docs = documents(["a b c", None])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    model = cotraining.train(docs, labels)
    rows = _both(docs, labels).collect()
    assert [(r.accepted, r.toxic) for r in rows] == [(True, False)] * 2
    assert cotraining.score(documents([]), model).count() == 0


RULES = [("allow", "com/"), ("block", "bad.com/x/"), ("allow", "www.bad.com/x/")]


@pytest.mark.parametrize(
    "url, host, path, rule, verdict",
    [
        ("http://A.bad.COM/x/1?q=/y#z", "a.bad.com", "/x/1", "bad.com/x/", "block"),
        ("https://www.bad.com/x/1", "www.bad.com", "/x/1", "www.bad.com/x/", "allow"),
        ("http://notbad.com/x/", "notbad.com", "/x/", "com/", "allow"),
        ("http://bad.com", "bad.com", "", None, "allow"),
        ("http://a.org?x=http://bad.com/x/", "a.org", "", None, "allow"),
        ("bad.com/x/1", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ],
)
def test_address_rules(spark, url, host, path, rule, verdict):
    row = url_templates.judge(spark.createDataFrame([(1, url, "h")], "page_id long, url string, host string"), RULES).first()
    assert (row.host, row.path, row.rule, row.verdict) == (host, path, rule, verdict)


def test_templates_learn_from_labels(spark):
    """Labels on a third of a host's addresses decide the rest, branch by branch."""
    urls = [f"http://site.org/{branch}/{k}" for branch in ("offers", "news") for k in range(60)]
    pages = spark.createDataFrame([(k, u) for k, u in enumerate(urls)] + [(0, urls[0])], "page_id long, url string")
    labels = spark.createDataFrame([(u, int("offers" in u)) for u in urls[::3]], "url string, blocked int")
    rows = url_templates.judge(pages, [], labels=labels).collect()
    assert len(rows) == 121 and {(r.template, r.verdict) for r in rows} == {("/offers/*", "block"), ("/news/*", "allow")}
    assert url_templates.judge(pages.limit(0), RULES).count() == 0


def test_labels_of_one_branch_decide_its_siblings(spark):
    """What is known of two users holds for a third; a host where little is known stays allowed."""
    urls = [f"http://site.org/user/{name}/{kind}/{k}" for name in ("anna", "ben", "eve") for kind in ("photos", "texts") for k in range(20)]
    urls += [f"http://big.org/{part}/{k}" for part in ("a", "b", "c", "d") for k in range(20)] + ["http://site.org" + "/x" * 500, "http://site.org", None]
    pages = spark.createDataFrame([(k, u) for k, u in enumerate(urls)], "page_id long, url string")
    labels = [(u, int("photos" in u)) for u in urls[:-3] if "/ben/" not in u and "big" not in u]
    labels += [(u, 1) for u in urls if u and "big.org/a/" in u] + [(None, 1), (urls[0], None), ("http://nowhere.org/1", 1)]
    rows = url_templates.judge(pages, [], labels=spark.createDataFrame(labels, "url string, blocked int")).orderBy("page_id").collect()
    assert [r.page_id for r in rows] == list(range(len(urls)))
    blocked = {u for r, u in zip(rows, urls) if r.verdict == "block"}
    assert blocked == {u for u in urls if u and ("photos" in u or "big.org/a/" in u)}


PHRASES = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}


def test_license_notices_equal_plain_search(documents, prose):
    texts = [
        "Released under the MIT License.", "UNDER THE MIT-LICENSE under the mit license", "Apache License, Version 2.0", "CC BY-NC 4.0, cc by nc cc by nc", "under the mit",
        "under the the mit license", None, "", "éunder the mit license", f"{prose(3000)} cc by-nc", "gnu general public license version 3",
        "permission is hereby granted free of charge to every person obtaining a copy of this software and its associated documentation files",
    ]
    docs = documents(texts)
    rows = {r.doc_id: r for r in license_scan.summary(docs, license_scan.notices(docs)).collect()}
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
        places = [(at, label) for label, phrase in PHRASES.items() for at in range(len(words)) if words[at : at + len(phrase.split())] == phrase.split()]
        assert (rows[k].n_words, rows[k].n_base) == (len(words), len(places))
        assert (rows[k].first_word, rows[k].last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert rows[k].base_labels == ",".join(sorted({label for _, label in places}))
        assert set(rows[k].base_labels.split(",")) <= {*rows[k].labels.split(","), ""} and 0 <= rows[k].score <= 1
    assert rows[10].labels == "gpl-3" and rows[11].labels == "mit"
    changed = "Permission to use, copy, modify and distribute our software for all purposes with or without fee is hereby granted, provided that the copyright notice and this permission notice appear in all copies."
    docs = documents([changed, "Creative Commons Attribution 3.0 Unported"])
    assert [r.labels for r in license_scan.summary(docs, license_scan.notices(docs)).orderBy("doc_id").collect()] == ["isc", "cc-by"]
    assert license_scan.summary(documents([]), license_scan.notices(documents([]))).count() == 0
