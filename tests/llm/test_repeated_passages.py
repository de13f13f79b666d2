"""Repeated passages against a dictionary of all substrings; all texts are made up."""

import random
from collections import defaultdict

import numpy as np
import pytest

from revtide.llm import repeated_passages as passages


def expected(docs, length, keep_first):
    places = defaultdict(list)
    for k, (_, text) in enumerate(docs):
        data = (text or "").encode()
        for at in range(len(data) - length + 1):
            places[data[at : at + length]].append((docs[k][0], at, k))
    gone = [np.zeros(len((text or "").encode()), bool) for _, text in docs]
    for found in places.values():
        for _, at, k in sorted(found)[1 if keep_first else 0 :] if len(found) > 1 else ():
            gone[k][at : at + length] = True
    return [(doc, bytes(np.frombuffer((text or "").encode(), np.uint8)[~g]), int(g.sum())) for (doc, text), g in zip(docs, gone)]


def corpus(rng):
    def noise(n):
        return "".join(rng.choices("abcdé \n", k=n))

    shared = [noise(rng.randint(40, 200)) for _ in range(6)]
    docs = []
    for k in range(120):
        parts = [rng.choice(shared) if rng.random() < 0.4 else noise(rng.randint(1, 90)) for _ in range(rng.randint(1, 5))]
        docs.append((k, "".join(parts)))
    near = noise(300)
    docs += [(200 + k, near[:k] + "X" + near[k:]) for k in range(0, 300, 20)]
    return docs + [(900, None), (901, ""), (902, "a" * 500), (903, near), (904, near), (905, "é" * 40)]


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("most", [4096, 3])
def test_matches_all_substrings(spark, monkeypatch, keep_first, most):
    monkeypatch.setattr(passages, "MAX_STRETCHES", most)
    docs = corpus(random.Random(4))
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, start string").repartition(4)
    out = passages.remove_passages(spark, table, 50, keep_first).collect()
    assert sorted((r["doc_id"], bytes(r["kept"]), r["n_removed"]) for r in out) == expected(docs, 50, keep_first)


def test_odd_rows(spark):
    text = "".join(random.Random(1).choices("abcdefgh", k=90))
    rows = [(1, text), (1, text), (None, text), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r["n_removed"] for r in passages.remove_passages(spark, docs, 50, False).collect()) == [0, 90, 90, 90]
    assert passages.remove_passages(spark, docs.limit(0), 50).count() == 0
