"""Token ids equal the usual encoder's, and decoding gives the text back."""

from __future__ import annotations

import base64
import os

import pytest
import tiktoken

from immostat.llm import bpe

ODD = [
    None, "", " ", "a", "don't  stop\n\n now", "a" * 3000, " " * 700 + "x", "=-" * 900, "abc" * 500, "中文字符" * 300, "é́ ٣ ½    x",
    "\x00\x1c\x85", "<|endoftext|>", "՘\U0003d000 1\U00012550",
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_matches_usual_encoder_and_decodes(spark, documents, prose, path):
    texts = [*ODD, prose(400), prose(400), prose(3)]
    ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, open(path, "rb"))}
    usual = tiktoken.Encoding("usual", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    codec = bpe.BytePairCodec.from_file(path)
    rows = {r.doc_id: r for r in bpe.decode(bpe.encode(documents(texts), codec), codec).collect()}
    assert len(rows) == len(texts)
    for k, text in enumerate(texts):
        assert rows[k].token_ids == usual.encode_ordinary(text or "")
        assert bytes(rows[k].decoded) == (text or "").encode()


def test_empty_table_and_repeated_rows(documents, path):
    codec = bpe.BytePairCodec.from_file(path)
    assert bpe.encode(documents([]), codec).count() == 0
    assert [len(r.token_ids) for r in bpe.encode(documents(["one two", "one two"], [7, 7]), codec).collect()] == [2, 2]
