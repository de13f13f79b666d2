"""Hard negatives against scores of all pairs; all vectors are made up."""

import math

import numpy as np
import pytest

from revtide.llm import hard_negatives as mining


def brute_force(rows, every, positives=5, negatives=10):
    x = {k: np.floor(256 * np.array(v, np.float32).astype(float)).astype(np.int64) for k, v, _ in rows}
    label, out = {k: own for k, _, own in rows}, []
    for a in (k for k in x if k % every == 0):
        scored = sorted(((-int(x[a] @ x[k]), k) for k in x if k != a and len(x[k]) == len(x[a])))
        for score, p in [s for s in scored if label[s[1]] == label[a]][:positives]:
            fits = [(s, k) for s, k in scored if label[k] != label[a] and -30 * score <= -100 * s <= -90 * score]
            out += [(a, p, n, k, -score, -s) for n, (s, k) in enumerate(fits[:negatives], 1)]
    return sorted(out)


def vectors(n, seed):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, 12))
    made = centres[rng.integers(0, 6, n)] + rng.normal(scale=0.2, size=(n, 12))
    made[: n // 5] = made[0]  # many copies of one vector, so many ties
    return [(k, v.tolist(), int(rng.integers(0, 3))) for k, v in enumerate(made)]


@pytest.mark.parametrize("block, part", [(4096, 8192), (7, 90)])
def test_matches_all_pairs(spark, monkeypatch, block, part):
    monkeypatch.setattr(mining, "BLOCK", block)
    monkeypatch.setattr(mining, "SLICE", part)
    rows = vectors(600, 3)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(4)
    out = mining.mine_hard_negatives(spark, table, every=20).collect()
    assert sorted(map(tuple, out)) == brute_force(rows, 20)


@pytest.mark.parametrize("scale", [1, 10**8])
def test_bounds_skip_no_score(scale):
    rng = np.random.default_rng(4)
    centres = rng.integers(-200, 200, (5, 8)) * 4
    x = (centres[rng.integers(0, 5, 400)] + rng.integers(-9, 9, (400, 8))) * scale
    order, parent, distance = mining.spanning_tree(x[:60].astype(float))
    place = np.argsort(order)
    parents = np.where(parent[order] >= 0, place[parent[order]], -1)
    assert (parents < np.arange(60)).all()
    exact = x[:60][order] @ x.T
    low, high = np.quantile(exact, 0.8, axis=1), np.quantile(exact, 0.9, axis=1)
    for k, at, scores in mining.scores_in_windows(x[:60][order], parents, distance[order], low, high, x):
        wanted = np.flatnonzero((exact[k] >= low[k]) & (exact[k] <= high[k]))
        assert at.tolist() == wanted.tolist() and scores.tolist() == exact[k, wanted].tolist()


def test_odd_rows(spark):
    rows = [(0, [1.0, 0.0], 1), (0, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [0.5, 0.5], 2), (3, [0.5, 0.5], None)]
    rows += [(4, None, 2), (5, [math.nan, 1.0], 2), (6, [0.5, None], 2), (7, [], 2), (8, [0.5], 2), (None, [0.5, 0.0], 2)]
    table = spark.createDataFrame([(*r, 9) for r in rows], "vec_id long, embedding array<float>, label int, x int")
    assert [tuple(r) for r in mining.mine_hard_negatives(spark, table).collect()] == [(0, 1, 1, 2, 65536, 32768)]
    assert mining.mine_hard_negatives(spark, table.limit(0)).count() == 0
