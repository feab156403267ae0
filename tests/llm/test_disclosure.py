"""Personal data against regular expressions in plain Python, and terms that give it away. All of it is made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from immostat.llm import disclosure

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _plain(text: str | None) -> list[tuple[str, int, int]]:
    found = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                "card": 13 <= len(digits) <= 19 and _luhn(digits), "phone": 9 <= len(digits) <= 15,
            }[kind]
            found += [(kind, *m.span())] if good else []
    return found


def _report(docs):
    return disclosure.span_summary(docs, disclosure.personal_spans(docs)).collect()


def test_entities_equal_plain_patterns(documents):
    choose = random.Random(9)
    texts = [
        None, "", "a@b.c_d@e.f", "a@b.c.@d.e", "x@y a.b@c-d.e.f@g.h", "1.2.3.4.5.6.7.8 256.1.1.1 0001.02.3.255", "4111 1111 1111 1111-5", "4111-1111 1111-1111", "\u00e9\U0001f600 +1 (555) 010-7788) +12",
        "9" * 5000, "a" * 50_000 + "@", "1 " * 20_000, "+1" + " " * 9000, "a@b.c " * 3000,
    ]
    texts += ["".join(choose.choices("a1234. -@+()\u00e9", k=choose.randint(5, 60))) for _ in range(400)]
    texts += [f"{choose.choice('x+ ')}{choose.randrange(10**15, 10**16)}" for _ in range(100)]
    rows = {r.doc_id: r for r in _report(documents(texts))}
    for k, text in enumerate(texts):
        expected = ",".join(f"{kind}:{a}:{b}" for kind, a, b in _plain(text))
        assert rows[k].base_sha256 == hashlib.sha256(expected.encode()).hexdigest(), (text[:80], rows[k].spans[:200], expected[:200])
        assert [rows[k][f"n_{kind}"] for kind in PLAIN] == [sum(f[0] == kind for f in _plain(text)) for kind in PLAIN]


@pytest.fixture
def corpus(prose):
    """A name that always stands beside one number, a word that stands beside all, and many copies of one page."""
    texts = [f"{prose(30)} call {prose(1)} Zorblat {prose(1)} +1 (555) 010-7788 {prose(30)}" for _ in range(8)]
    texts += [f"{prose(30)} call {prose(1)} +1 (555) 010-{k} {prose(30)}" for k in range(1000, 1040)]
    texts += [f"{prose(20)} meets ZORBLAT, at {prose(20)}"] + [f"{prose(20)} quizzical bob@mail.example {prose(20)}"] * 20
    page = f"{prose(20)} bizarre {{}} bob@mail.example {prose(20)}"
    return texts + [prose(40) for _ in range(40)] + [page.format(word) for word in ["so"] * 10 + ["ba", "ko", "lu"]]


def test_terms_that_reveal(documents, corpus):
    docs = documents(corpus)
    terms = disclosure.revealing_terms(docs, disclosure.entities(docs))
    assert [r.term for r in terms.collect()] == ["zorblat"]
    rows = {r.doc_id: r.spans for r in _report(docs)}
    start = corpus[48].index("ZORBLAT")
    assert rows[48] == f"term:{start}:{start + 7}" and "term" in rows[0] and "term" not in "".join(rows[k] for k in range(49, len(corpus)))
    clean = {r.doc_id: r.text for r in disclosure.sanitised(docs, terms).collect()}
    assert clean[48] in (corpus[48].replace("ZORBLAT", "[word]"), corpus[48].replace("ZORBLAT", ""))
    assert "[phone]" in clean[0] and "7788" not in clean[0] and clean[60] == corpus[60].replace("bob@mail.example", "[email]") and clean[100] == corpus[100]


def test_odd_tables(documents):
    assert _report(documents([])) == []
    rows = _report(documents(["a@b.c", "a@b.c", "b", None], [1, 1, 1, None]))
    assert sorted((r.doc_id or 0, r.spans) for r in rows) == [(0, ""), (1, ""), (1, "email:0:5"), (1, "email:0:5")]
