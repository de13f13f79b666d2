"""The recurrent network learns made-up rude words, and its gradients are right."""

import random

import numpy as np
import pytest

from revtide.llm import gru, toxicity

RUDE = ["blorkish", "blorkly", "blorker", "blorkest"]


def text(rng, toxic):
    own = ["".join(rng.choices("aeioubdlmnrst", k=rng.randint(2, 8))) for _ in range(rng.randint(30, 90))]
    for _ in range(8 if toxic else 0):
        own.insert(rng.randrange(len(own)), rng.choice(RUDE))
    return " ".join(own)


def test_gradients_match_differences():
    data = np.frombuffer(b"  one two three two six  ", np.uint8)
    start, end = np.array([2, 6, 10, 16, 20]), np.array([5, 9, 15, 19, 23])
    known = gru.vocabulary(data, start, end)
    pad = len(known.edges) - 1
    ids = np.append(known.ids, pad).reshape(2, 3).T.copy()
    net = gru.Network(width=3, hidden=2)
    net.weights = {k: v.astype(float) + 0.1 for k, v in net.weights.items()}
    labels, weight = np.array([1.0, 0.0]), np.array([1.0, 2.0])

    def loss():
        p = gru.sigmoid(net.scores(known, ids).astype(float))
        return -(weight * (labels * np.log(p) + (1 - labels) * np.log(1 - p))).sum() / weight.sum()

    for name, grad in net.gradients(known, ids, labels, weight).items():
        at, array = np.unravel_index(np.abs(grad).argmax(), grad.shape), net.weights[name]
        value, both = array[at], []
        for shift in (0.01, -0.01):
            array[at] = value + shift
            both.append(loss())
        array[at] = value
        assert grad[at] == pytest.approx((both[0] - both[1]) / 0.02, rel=0.02, abs=1e-5), name


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(2)
    rows = [(k, text(rng, k % 4 == 0), k % 4 == 0) for k in range(600)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(y)) for k, _, y in rows if k < 400] + [(None, 1), (900, 1), (5, None)], "doc_id long, toxic int")
    model = toxicity.train_toxicity(docs, labels)
    odd = spark.createDataFrame([(700, None, 1.0), (701, "", 1.0), (702, "?!", 1.0), (None, "a", 1.0), (None, "a", 1.0)], "doc_id long, text string, score double")
    found = toxicity.score_toxicity(docs.unionByName(odd.drop("score")), model).collect()
    right = [(r["score"] >= 0.3) == rows[r["doc_id"]][2] for r in found if r["doc_id"] is not None and 400 <= r["doc_id"] < 600]
    assert len(found) == 605 and np.mean(right) > 0.9
    assert all(r["score"] == 0 for r in found if r["doc_id"] is not None and r["doc_id"] >= 700)
    assert toxicity.score_toxicity(odd, model).count() == 5


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, none)).first()["score"] < 0.01
    assert toxicity.score_toxicity(docs.limit(0), toxicity.train_toxicity(docs, none)).count() == 0
