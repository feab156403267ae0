"""Nearest neighbours against brute force, and article extraction on pages of unseen layouts."""

from __future__ import annotations

import numpy as np
import pytest

from immostat.llm import hilbert, html_crf


@pytest.mark.parametrize("block_rows", [5000, 40])
def test_neighbours_equal_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(hilbert, "BLOCK_ROWS", block_rows)
    random = np.random.default_rng(4)
    centres = random.normal(size=(6, 16))
    vectors = centres[random.integers(0, 6, 600)] + 0.3 * random.normal(size=(600, 16))
    vectors[100:160] = vectors[100]
    rows = [(k, [float(x) for x in v], "x") for k, v in enumerate(vectors)]
    rows += [(1000, None, ""), (1001, [0.0] * 16, ""), (1002, [float("nan")] * 16, ""), (1003, [None] * 16, ""), (1004, [1.0], ""), (None, rows[0][1], ""), (5, rows[5][1], "")]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, id string")
    got: dict[int, list] = {}
    for r in hilbert.nearest_neighbours(frame, "id % 50 = 0").orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert sorted(got) == list(range(0, 600, 50))
    for query, found in got.items():
        scores = unit @ unit[query]
        scores[query] = -9
        assert np.allclose([s for _, s in found], np.sort(scores)[::-1][:5], atol=1e-12)
        assert all(abs(scores[k] - s) < 1e-12 for k, s in found) and len({k for k, _ in found}) == 5
    assert [k for k, _ in got[100]] == [101, 102, 103, 104, 105]


def test_neighbours_of_few_vectors(spark):
    frame = spark.createDataFrame([(0, [1.0, 0.0]), (3, [1.0, 1.0]), (4, [-1.0, 0.0])], "vec_id long, embedding array<float>")
    rows = hilbert.nearest_neighbours(frame, "id = 0").orderBy("rank").collect()
    assert [(r.rank, r.vec_id) for r in rows] == [(1, 3), (2, 4)] and abs(rows[0].score - 0.5**0.5) < 1e-12
    assert hilbert.nearest_neighbours(frame.limit(0), "id = 0").count() == 0


PAGE = """<html><head><title>No</title><style>p{}</style></head><body><nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies.</div>
<div class="content"><h1>Of  boats</h1><p>Boats &amp; ships sail
on the sea, and they have done so for a very long time.<p>Yes.</p><script>var x = "</p>";</script><p>Ships are <b>large</b>, boats are small, and both are made for water.</p></div>
<section class="comments"><p>I like boats, said a reader.</p></section><form><p>Subscribe</p></form><footer>&copy; 2020 Boats</footer>"""


def test_article_text_of_pages(spark, prose):
    filler = spark.createDataFrame([(k, f"<p>{prose(40, 40)}.</p><p>{prose(4)}</p>") for k in range(60)], "page_id long, html string")
    model = html_crf.train(filler, max_pages=200)
    pages = spark.createDataFrame([(1, "u", PAGE, "old"), (2, None, None, ""), (3, "u", "", ""), (4, "u", "<<p", ""), (1, "u", PAGE, "old")], "page_id long, url string, html string, text string")
    rows = html_crf.extract(pages, model).orderBy("page_id").collect()
    article = "Of boats\nBoats & ships sail on the sea, and they have done so for a very long time.\nYes.\nShips are large, boats are small, and both are made for water."
    assert [r.text for r in rows[:4]] == [article, article, "", ""] and rows[0].n_chars == len(article) and len(rows) == 5
    assert html_crf.extract(pages.limit(0), model).count() == 0
