"""Byte pair ids against the tiktoken library, on made-up texts."""

import os
import random

import pytest
import tiktoken

from tessera.llm import byte_pairs

FILE = "byte_bpe_multi_50k.tiktoken"


@pytest.fixture(scope="module")
def coder():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], FILE), "rb") as file:
        return byte_pairs.BytePairs(file.read())


@pytest.fixture(scope="module")
def library(coder):
    return tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=coder.ranks, special_tokens={})


def _texts():
    rng = random.Random(4)
    letters = "abcdeorstn ABC'sдежи中文字ßñ\t\n\r  \x1c\x85\xa0 !?#1290é🙂"
    words = ["the", " don't", " we'll", " Straße", " привет", "中文", "  \n\n ", " <|endoftext|>", " 2024", " naïve"]
    yield from ("".join(rng.choice(letters) for _ in range(rng.randint(0, 60))) for _ in range(3000))
    yield from ("".join(rng.choice(words) for _ in range(rng.randint(0, 80))) for _ in range(500))
    yield "".join(rng.choice("abcdefghij") for _ in range(20_000))
    yield "a" * 30_001
    yield " " * 5000 + "x"


def test_ids_equal_the_library(coder, library):
    for text in _texts():
        ids = coder.encode(text)
        assert ids.tolist() == library.encode_ordinary(text), text[:80]
        assert coder.decode(ids) == text.encode()


def test_ties_go_left_and_later_ranks_may_be_lower():
    ranks = {bytes([b]): b for b in range(256)} | {b"aa": 300, b"ab": 299, b"aab": 256, b"bc": 700, b"abc": 260}
    plain = tiktoken.Encoding("plain", pat_str=".+", mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(1)
    for _ in range(2000):
        text = "".join(rng.choice("aabc") for _ in range(rng.randint(2, 20)))
        if text.encode() not in ranks:
            assert byte_pairs.merge(text.encode(), ranks) == plain.encode_ordinary(text), text


def test_long_texts_are_cut_between_parts(coder, library, monkeypatch):
    monkeypatch.setattr(byte_pairs, "_STRETCH", 50)
    for text in _texts():
        assert coder.encode(text[:3000]).tolist() == library.encode_ordinary(text[:3000])


def test_documents_with_odd_rows(spark, coder, library):
    rows = [(1, "one two  three\n", 5), (1, "one two  three\n", 6), (2, None, 7), (3, "", 8), (None, "null id", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids long")
    source = byte_pairs.rank_file(spark, FILE)
    got = byte_pairs.decode_ids(byte_pairs.encode_texts(docs, source), source).collect()
    assert sorted((str(r.doc_id), r.ids, bytes(r.decoded)) for r in got) == sorted(
        (str(i), library.encode_ordinary(t or ""), (t or "").encode()) for i, t, _ in rows)
    assert byte_pairs.encode_texts(docs.limit(0), source).count() == 0
