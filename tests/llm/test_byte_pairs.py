"""Tokens against the public tokenizer library; all texts are made up."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from revtide.llm import byte_pairs

FILE = os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.VOCABULARY)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(FILE)


@pytest.fixture(scope="module")
def own():
    with open(FILE, encoding="utf-8") as file:
        return byte_pairs.BytePairs(file.read())


def ids(own, text):
    return memoryview(own.encode([text])[0]).cast("i").tolist()


def texts():
    rng = random.Random(3)
    parts = ["the", "ing", "don't", "I'LL", "\u00e9", "\u65e5\u672c", "\U0001f600", "12", "\u00bd", "_", "!!", "<|endoftext|>", "<|endof", "\x1c", "\u00a0", "\u2003"]
    parts += [" ", " ", "  ", "\n", "\t", "   ", "\r\n", " \n ", "\x85", "Q"]
    mixed = ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(4000)]
    letters = ["".join(rng.choices("etaoin shrdlu", k=rng.randint(1, 300))) for _ in range(300)]
    long_words = ["ab" * 3000, "a" * 5001, "".join(rng.choices("etaoinshrdlu", k=20_000)), " " * 700 + "x", "\u00e9" * 400]
    return [*mixed, *letters, *long_words, "", " ", "\n"]


def test_same_tokens_and_texts_as_the_library(own, library):
    for text in texts():
        expected = library.encode(text, add_special_tokens=False).ids
        assert ids(own, text) == expected
        assert own.decode(expected) == library.decode(expected, skip_special_tokens=False) == text


def test_every_character_in_use(own, library):
    rows = [f"a{chr(c)}1{chr(c)}!" for c in range(0x40000) if not 0xD800 <= c < 0xE000]
    joined = ["\n".join(rows[k : k + 2000]) for k in range(0, len(rows), 2000)]
    assert all(ids(own, t) == e.ids for t, e in zip(joined, library.encode_batch(joined, add_special_tokens=False)))


def test_both_ways_of_merging(own):
    rng = random.Random(5)
    words = ["".join(rng.choices("aeinrst", k=rng.randint(1, 100))).encode() for _ in range(1000)]
    tokens, ends = own.merge(words)
    assert [t.tolist() for t in np.split(tokens, ends[:-1])] == [own.merge_long(w).tolist() for w in words]


def test_pieces_are_found_anew_when_too_many(own, monkeypatch):
    monkeypatch.setattr(byte_pairs, "KEPT_PIECES", 3)
    text = " ".join(f"word{k % 7}" for k in range(50))
    assert own.decode(ids(own, text)) == text


def test_odd_rows(spark, monkeypatch):
    rows = [(1, "one two", 5), (1, "one two", 5), (None, "x", 6), (2, None, 7), (3, "", 8), (4, "word " * 50_000, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    encoded = byte_pairs.encode_texts(spark, docs, FILE)
    out = byte_pairs.decode_texts(spark, encoded, FILE).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in out) == sorted((d or 0, t or "") for d, t, _ in rows)
    assert {len(r["ids"]) for r in out if r["doc_id"] in (2, 3)} == {0}
    assert byte_pairs.encode_texts(spark, docs.limit(0), FILE).count() == 0
