"""Extract the main text of web pages with a linear-chain conditional random field.

A page is the sequence of its leaf blocks: stretches of text that no block element
interrupts. Features of a block are the tags and class names around it and how its text
looks. The field scores each block as article or not, together with how likely one follows
the other, and the Viterbi path gives the best labelling of the whole page, so a short
paragraph inside an article stays in it.
"""

from __future__ import annotations

import random
import re
import zlib
from collections.abc import Iterator
from html import escape
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from immostat.llm.text import slices

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
SKIPPED = frozenset("script style template noscript head title svg iframe object canvas".split())
SLOTS = 1 << 12
MAX_PAGES = 400


class _Blocks(HTMLParser):
    """Collects the leaf blocks of a page: text, features from what surrounds it, letters inside links."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.parts: list[str] = []
        self.linked = self.skipping = self.links = 0
        self.blocks: list[tuple[str, tuple[str, ...], int]] = []

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((text, tuple(hint for _, hints in self.open for hint in hints), self.linked))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.parts.append(" ")
        if tag not in INLINE:
            self.flush()
            if tag in ("p", "li", "tr", "td", "th", "dt", "dd", "option"):
                self._close_open(tag)
        if tag in VOID:
            return
        names = " ".join(value for key, value in attrs if key in ("class", "id", "role", "aria-label") and value).lower()
        hints = () if tag in INLINE else (f"<{tag}", *(f".{name}" for name in re.findall(r"[a-z]+", names)))
        self.open.append((tag, hints))
        self.skipping += tag in SKIPPED
        self.links += tag == "a"

    def _close_open(self, tag: str) -> None:
        """A new paragraph or cell ends an open one, unless a larger element began in between."""
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                return self._cut(at)
            if self.open[at][0] not in INLINE and self.open[at][0] != "p":
                return None

    def _cut(self, at: int) -> None:
        for tag, _ in self.open[at:]:
            self.skipping -= tag in SKIPPED
            self.links -= tag == "a"
        del self.open[at:]

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.flush()
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                return self._cut(at)

    def handle_data(self, data: str) -> None:
        if not self.skipping:
            self.parts.append(data)
            self.linked += len(data) if self.links else 0


def leaf_blocks(html: str | None) -> list[tuple[str, tuple[str, ...], int]]:
    """(text, surrounding hints, letters inside links) of every block with text, in page order."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    return parser.blocks


def features(blocks: list[tuple[str, tuple[str, ...], int]]) -> list[list[int]]:
    """Hashed feature slots of each block."""
    found = []
    for text, hints, linked in blocks:
        words = text.count(" ") + 1
        looks = (
            f"words {min(words, 64).bit_length()}", f"links {4 * linked // len(text)}", f"ends {text[-1] if text[-1] in '.!?:,;' else ''}",
            f"first {text[0] if not text[0].isalnum() else text[0].isupper()}", f"sign {'©' in text or '|' in text}",
        )
        found.append(sorted({zlib.crc32(name.encode()) % SLOTS for name in (*set(hints), *looks, "any")}))
    return found


#: Usual names of page parts, as (kind of element, class names); an empty name stands for none.
ARTICLE_SHELLS = (
    ("article", ""), ("main", ""), ("article", "post"), ("div", "content"), ("div", "article body"), ("div", "entry content"), ("section", "story"),
    ("div", "main"), ("div", "post text"), ("div", ""),
)
OTHER_SHELLS = (
    ("nav", ""), ("nav", "menu"), ("div", "nav"), ("ul", "menu"), ("div", "breadcrumb"), ("header", ""), ("div", "header"), ("header", "site header"), ("footer", ""),
    ("div", "footer"), ("footer", "site footer"), ("aside", ""), ("aside", "sidebar"), ("div", "sidebar"), ("div", "ad"), ("div", "ads"), ("div", "advert"), ("div", "advertisement"), ("div", "banner"), ("div", "promo"),
    ("div", "sponsored"), ("div", "cookie notice"), ("div", "cookie consent"), ("div", "notice"), ("div", "alert"), ("div", "popup modal"), ("div", "newsletter"), ("form", ""), ("form", "search"), ("form", "subscribe"), ("div", "login"),
    ("div", "related"), ("div", "share social"), ("div", "widget"), ("div", "tags"), ("section", "comments"), ("div", "comments"), ("div", "comment"), ("ol", "comment list"), ("div", "reader comments"), ("section", "responses"), ("div", "copyright"), ("div", "legal disclaimer"),
)


def labelled_page(texts: list[str], choose: random.Random) -> tuple[str, list[bool]]:
    """A page in a random usual layout, filled with ``texts``, and whether each of its blocks is article text."""
    labels: list[bool] = []

    def part(shell: tuple[str, str], article: bool) -> str:
        tag, name = shell
        inner, long = [], article or "comment" in name or choose.random() < 0.3
        for k in range(choose.randint(2, 12) if article else choose.randint(1, 4)):
            text = choose.choice(texts)
            text = text if long else " ".join(text.split()[: choose.randint(1, 9)])
            if not text.strip():
                continue
            labels.append(article)
            if k == 0 and ("footer" in tag + name or "copyright" in name):
                text = f"© {text}"
            if article:
                kind = "h1" if k == 0 and choose.random() < 0.6 else choose.choice(("p", "p", "p", "p", "h2", "li", "blockquote"))
                inner.append(f"<{kind}>{escape(text)}</{kind}>")
            elif not long and choose.random() < 0.6:
                inner.append(f'<li><a href="/">{escape(text)}</a></li>')
            else:
                inner.append(f"<p>{escape(text)}</p>" if choose.random() < 0.5 else f"<div>{escape(text)}</div>")
        return f'<{tag} class="{name}">{"".join(inner)}</{tag}>' if name else f"<{tag}>{''.join(inner)}</{tag}>"

    others = lambda most: "".join(part(choose.choice(OTHER_SHELLS), False) for _ in range(choose.randint(0, most)))
    html = others(4)
    shell = choose.choice(ARTICLE_SHELLS)
    html += part(shell, True)
    if choose.random() < 0.4:
        inside = others(1) + part(shell[:1] + ("",), True)
        html = html.removesuffix(f"</{shell[0]}>") + inside + f"</{shell[0]}>"
    return f"<html><body>{html}{others(5)}</body></html>", labels


class ChainModel:
    """Weights of the features for article text, and of each label following each."""

    def __init__(self, weights: np.ndarray, moves: np.ndarray):
        self.weights, self.moves = weights, moves

    def scores(self, pages: list[list[list[int]]]) -> tuple[np.ndarray, np.ndarray]:
        """Block scores of all pages in one padded matrix, and the pages' lengths."""
        lengths = np.array([len(page) for page in pages], np.int64)
        matrix = np.zeros((len(pages), max(lengths, default=0)))
        for row, page in enumerate(pages):
            if page:
                matrix[row, : len(page)] = [self.weights[block].sum() for block in page]
        return matrix, lengths

    def label(self, pages: list[list[list[int]]]) -> list[np.ndarray]:
        """The Viterbi path of every page: which blocks are article text."""
        scores, lengths = self.scores(pages)
        if not scores.size:
            return [np.zeros(0, bool) for _ in pages]
        best = np.stack([np.zeros(len(pages)), scores[:, 0]], axis=1)
        back = np.zeros((len(pages), scores.shape[1], 2), np.int8)
        for at in range(1, scores.shape[1]):
            ways = best[:, :, None] + self.moves
            live = (at < lengths)[:, None]
            back[:, at] = np.where(live, ways.argmax(axis=1), (0, 1))
            best = np.where(live, ways.max(axis=1) + np.stack([np.zeros(len(pages)), scores[:, at]], axis=1), best)
        path = np.zeros(scores.shape, np.int8)
        state = best.argmax(axis=1)
        for at in range(scores.shape[1] - 1, -1, -1):
            path[:, at] = state
            state = back[np.arange(len(pages)), at, state]
        return [path[row, :n].astype(bool) for row, n in enumerate(lengths)]


def fit(pages: list[list[list[int]]], labels: list[list[bool]], steps: int = 400, penalty: float = 1e-5) -> ChainModel:
    """Maximise the likelihood of labelled pages by gradient steps over forward and backward sums."""
    n, longest = len(pages), max(len(p) for p in pages)
    truth, live = np.zeros((n, longest), np.int64), np.zeros((n, longest), bool)
    for row, own in enumerate(labels):
        truth[row, : len(own)], live[row, : len(own)] = own, True
    where = [(row, at, slot) for row, page in enumerate(pages) for at, block in enumerate(page) for slot in block]
    rows, places, slots = np.array(where).T
    model = ChainModel(np.zeros(SLOTS), np.zeros((2, 2)))
    squares_w, squares_m, total = np.full(SLOTS, 1e-8), np.full((2, 2), 1e-8), live.sum()
    for _ in range(steps):
        scores = np.zeros((n, longest))
        np.add.at(scores, (rows, places), model.weights[slots])
        own = np.stack([np.zeros_like(scores), scores], axis=2)
        ahead, behind = np.zeros((n, longest, 2)), np.zeros((n, longest, 2))
        ahead[:, 0] = own[:, 0]
        for at in range(1, longest):
            ahead[:, at] = own[:, at] + np.logaddexp.reduce(ahead[:, at - 1, :, None] + model.moves, axis=1)
        for at in range(longest - 2, -1, -1):
            following = np.logaddexp.reduce(model.moves + (own[:, at + 1] + behind[:, at + 1])[:, None, :], axis=2)
            behind[:, at] = np.where(live[:, at + 1, None], following, 0)
        both = ahead + behind
        likely = np.exp(both - np.logaddexp.reduce(both, axis=2, keepdims=True))[:, :, 1]
        error = np.where(live, truth - likely, 0)
        slope_w = np.bincount(slots, error[rows, places], SLOTS) / total - penalty * model.weights
        pairs = ahead[:, :-1, :, None] + model.moves + (own + behind)[:, 1:, None, :]
        pairs = np.exp(pairs - np.logaddexp.reduce(pairs.reshape(n, longest - 1, 4), axis=2)[:, :, None, None]) * live[:, 1:, None, None]
        seen = np.zeros((2, 2))
        np.add.at(seen, (truth[:, :-1][live[:, 1:]], truth[:, 1:][live[:, 1:]]), 1)
        slope_m = (seen - pairs.sum(axis=(0, 1))) / total
        squares_w, squares_m = squares_w + slope_w**2, squares_m + slope_m**2
        model.weights += 0.8 * slope_w / np.sqrt(squares_w)
        model.moves += 0.5 * slope_m / np.sqrt(squares_m)
    return model


def train(pages: DataFrame, html_column: str = "html", id_column: str = "page_id", max_pages: int = MAX_PAGES, seed: int = 1) -> ChainModel:
    """Train on twice ``max_pages`` labelled pages in usual layouts, whose texts come from at most ``max_pages`` of ``pages``.

    The pages to take texts from are chosen by a hash of their id.
    """
    sample = pages.where(F.col(html_column).isNotNull()).select(id_column).orderBy(F.xxhash64(id_column), id_column).limit(max_pages)
    own = pages.join(F.broadcast(sample.distinct()), id_column).select(html_column)

    def block_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for html in batch.column(0).to_pylist():
                yield pa.RecordBatch.from_arrays([pa.array([text for text, *_ in leaf_blocks(html)], pa.string())], ["text"])

    texts = sorted(own.mapInArrow(block_texts, "text string").toPandas()["text"]) or ["A page without words."]
    choose = random.Random(seed)
    made = [labelled_page(texts, choose) for _ in range(2 * max_pages)]
    return fit([features(leaf_blocks(html)) for html, _ in made], [labels for _, labels in made])


def extract(pages: DataFrame, model: ChainModel, html_column: str = "html") -> DataFrame:
    """Replace ``html`` by ``text``, the page's main text, and add ``n_chars``, its length in code points.

    Character references are decoded, white space inside a block is one space, and blocks
    are joined by line ends in page order. Pages without html or without an article have
    an empty text. All other columns and repeated rows are kept.
    """
    shared, names = pages.sparkSession.sparkContext.broadcast(model), [c for c in pages.columns if c not in (html_column, "text", "n_chars")]

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, html_column):
            blocks = [leaf_blocks(html) for html in batch.column(html_column).to_pylist()]
            chosen = shared.value.label([features(page) for page in blocks])
            texts = ["\n".join(text for (text, *_), main in zip(page, keep) if main) for page, keep in zip(blocks, chosen)]
            lengths = pa.array([len(text) for text in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in names), pa.array(texts, pa.string()), lengths], [*names, "text", "n_chars"])

    schema = T.StructType([*(pages.schema[name] for name in names), T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())])
    return pages.select(*names, html_column).mapInArrow(extract_batches, schema)
