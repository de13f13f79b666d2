"""Counts of the quality rules against plain Python, and verdicts on made-up texts."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from revtide.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    found, seen, dup = WORD.findall(text), set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            dup += line in seen
            seen.add(line)
    windows = Counter(zip(found, found[1:], found[2:]))
    inside = set()
    for k, window in enumerate(zip(found, found[1:], found[2:])):
        if windows[window] > 1:
            inside |= {k, k + 1, k + 2}
    return len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text), dup, len(inside)


def prose(rng, n):
    common = quality.COMMON_WORDS["en"].split()
    return " ".join(rng.choice(common) if rng.random() < 0.5 else "".join(rng.choices("etaoinshrdlu", k=6)) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def judged(spark):
    rng = random.Random(1)
    texts = [prose(rng, 200) for _ in range(200)]
    texts += ["", None, "\n\n", " a\x0b\x1ca é b \n a\x0b\x1ca é b \r", "x", "a b a b a b a b", "one\ntwo\none\n\none", "ß" * 3_000_000]
    texts += [re.sub(r" ", "### $$ ", prose(rng, 100)), prose(rng, 100).upper(), "so it is\n" * 60]
    rows = [(k, t, "en" if k % 7 else None, 1) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, kept int").repartition(3)
    return texts, {r["doc_id"]: r for r in quality.distribution_quality(spark, docs).collect()}


def test_counts_match_plain_python(judged):
    texts, rows = judged
    for k, text in enumerate(texts):
        assert tuple(rows[k][c] for c in quality.COUNTS) == plain_counts(text or ""), k


def test_verdicts(judged):
    texts, rows = judged
    assert all(rows[k]["kept"] for k in range(200))
    assert not any(rows[k]["kept"] for k in range(200, len(texts)))
    noise, shouting, repeats = (rows[len(texts) - k] for k in (3, 2, 1))
    assert not noise["base_failed"] and not shouting["base_failed"] and repeats["base_failed"]


def test_distance_is_a_metric_on_shares():
    a, b = np.array([[1, 3, 0]]), np.array([0.0, 0.0, 5.0])
    assert quality.distance(a, np.array([2.0, 6.0, 0.0]))[0] == pytest.approx(0, abs=1e-7)
    assert quality.distance(a, b)[0] == pytest.approx(1)


def test_empty_table(spark):
    assert quality.distribution_quality(spark, spark.createDataFrame([], "doc_id long, text string, lang string")).count() == 0


def test_only_base_rules_judge_other_languages(spark):
    rng = random.Random(3)
    letters = "абвгдежзиклмнопрстуфхцчшщыэюя"
    text = " ".join("".join(rng.choices(letters, k=5)) for _ in range(80))
    rows = [(k, prose(rng, 200), "en") for k in range(20)] + [(20, text, "ru"), (21, text, "en"), (22, text, None), (23, "да " * 80, "ru")]
    out = quality.distribution_quality(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert [r["kept"] for r in out.where("doc_id >= 20").orderBy("doc_id").collect()] == [True, False, False, False]
