"""Source targets and hash thresholds on made-up sizes."""

import random
from collections import defaultdict

import pytest

from revtide.llm.source_mix import source_targets, source_thresholds, with_copies, word_sizes


def shares(sizes):
    """Targets by handing the excess of full sources on until none is left."""
    weight = {s: 1 + k % 3 for k, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    full, total = set(), sum(sizes.values())
    while True:
        rest = total - sum(3 * sizes[s] for s in full)
        open_ = sum(w for s, w in weight.items() if s not in full) or 1
        target = {s: 3.0 * sizes[s] if s in full else rest * weight[s] / open_ for s in sizes}
        above = {s for s in sizes if target[s] > 3 * sizes[s] * (1 + 1e-12)}
        if not above:
            return target
        full |= above


@pytest.mark.parametrize("seed", range(3))
def test_targets_and_mix(spark, seed):
    rng = random.Random(seed)
    rows, sizes = [], defaultdict(int)
    for k, source in enumerate(["a", "b", "Z", "é", None, "tiny", "none"]):
        for _ in range(1 if source == "tiny" else 4000 if k == 1 else rng.randint(100, 900)):
            size = 0 if source == "none" else rng.randint(0, 300)
            rows.append((len(rows), source, size))
            sizes[source] += size
    table = spark.createDataFrame(rows, "doc_id long, source string, size int")
    targets = {r["source"]: r["target"] for r in source_targets(table).collect()}
    assert targets == pytest.approx(shares(dict(sizes)))
    mixed = with_copies(table, source_thresholds(spark, table)).collect()
    taken = defaultdict(int)
    for row in mixed:
        assert 0 <= row["copies"] <= 3
        taken[row["source"]] += row["copies"] * row["size"]
    assert len(mixed) == len(rows)
    assert all(abs(taken[s] - targets[s]) <= 300 for s in targets)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None), (None, " a\tb\x1cc \n", "s"), (None, "", "s")], "doc_id long, text string, source string")
    sizes = word_sizes(docs)
    assert sorted(r["size"] for r in sizes.collect()) == [0, 0, 2]
    assert with_copies(sizes, source_thresholds(spark, sizes)).count() == 3
    assert with_copies(sizes.limit(0), source_thresholds(spark, sizes.limit(0))).count() == 0


def test_columns_of_the_same_names(spark):
    docs = spark.createDataFrame([(1, "s", 5, "own", "own", 0)], "doc_id long, source string, size long, whole string, below string, copies int")
    mixed = with_copies(docs, source_thresholds(spark, docs))
    assert mixed.columns == ["doc_id", "source", "size", "whole", "below", "source_size", "target", "copies"]
    assert tuple(mixed.first()) == (1, "s", 5, "own", "own", 5, 5.0, 1)
