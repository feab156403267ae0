"""Helpers for the corpus operators' tests: small tables that the tests build themselves."""

from __future__ import annotations

import random

import pytest

SYLLABLES = ("ba", "ko", "lu", "mi", "ne", "ra", "so", "ti", "vu", "ze")


@pytest.fixture
def prose():
    """A function for made-up sentences: ``prose(n_words)``, always the same in one test."""
    choose = random.Random(5)

    def write(n_words: int, line_words: int = 12) -> str:
        words = ["".join(choose.choices(SYLLABLES, k=choose.randint(1, 4))) for _ in range(n_words)]
        return "\n".join(" ".join(words[k : k + line_words]) for k in range(0, n_words, line_words))

    return write


@pytest.fixture
def documents(spark):
    """A function that makes a documents table of texts, numbered in order, with extra columns of clashing names."""

    def make(texts: list[str | None], ids: list[int | None] | None = None):
        rows = [(i, t, "en", "web", len(t or ""), "x", 1) for i, t in zip(ids or range(len(texts)), texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, id string, node int")

    return make
