"""Near-duplicate groups against all pairs of made-up texts."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from revtide.llm import near_duplicates as near
from revtide.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingle_set(text):
    own = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(own[k : k + 5]) for k in range(max(1, len(own) - 4))} if own else set()


def groups(docs, percent):
    sets = [shingle_set(text) for _, text in docs]
    root = list(range(len(docs)))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in range(len(docs)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                x, y = sorted((find(a), find(b)), key=lambda k: docs[k][0])
                root[y] = x
    return {docs[k][0]: (len(sets[k]), docs[find(k)][0]) for k in range(len(docs))}


@pytest.mark.parametrize("block", [1500, 7])
def test_matches_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near, "BLOCK_CLASSES", block)
    rng, docs = random.Random(6), []
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(3000)]
    for _ in range(60):
        base = rng.choices(words, k=rng.choice([3, 8, 60, 150, 150]))
        for _ in range(rng.choice([1, 1, 2, 12])):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 2, 3, 5])):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            docs.append(" ".join(copy))
    rng.shuffle(docs)
    docs = list(enumerate(docs + [None, "", " \n", None, "One two", "one\x0bTWO"]))
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, root int").repartition(6)
    out = near.near_duplicate_groups(spark, table, 0.85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in out} == groups(docs, 85)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "c d"), (2, "c d"), (None, "a b"), (None, "z")], "doc_id long, text string")
    out = near.near_duplicate_groups(spark, docs).collect()
    assert len(out) == 5 and {r["component_id"] for r in out if r["doc_id"] is not None} == {1}
    assert near.near_duplicate_groups(spark, docs.limit(0)).count() == 0


def test_components_of_long_paths(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 140)] + [(139, 200), (7, 7)]
    found = connected_components(spark, spark.createDataFrame(edges, "a long, b long"))
    assert {r["node"]: r["root"] for r in found.collect()} == {k: 0 for k in range(1, 41)} | {k: 100 for k in [*range(101, 140), 200]}


def test_neighbours_whose_sketches_differ_in_the_sign_bit():
    columns = [[7, 7], [1, 2], [0, -(2**63) + 1], [0, 0], [10, 11]]  # two bits differ
    batch = pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], near.FOREST)
    found = [(r["a"], r["b"]) for out in near._neighbours(0.75, False)(iter([batch])) for r in out.to_pylist()]
    assert found == [(10, 11)]


@pytest.mark.parametrize("shared", [140, 160, 180])
def test_candidates_in_a_crowded_region(shared):
    """Pairs 0.86 alike stay connected among 2,000 texts that share most of one template but are less alike."""
    rng = np.random.default_rng(1)

    def fresh(n):
        return rng.integers(0, 1 << 63, n, dtype=np.uint64)

    template, n, pairs = fresh(200), 2000, 200
    sets = [np.concatenate([rng.permutation(template)[:shared], fresh(200 - shared)]) for _ in range(n)]
    sets += [np.concatenate([rng.permutation(s)[15:], fresh(15)]) for s in sets[:pairs]]
    least = [((s[:, None] * near._MULTIPLIERS) >> np.uint64(32)).min(axis=0).astype(">u4").tobytes() for s in sets]
    classes = pa.RecordBatch.from_arrays([pa.array(range(len(sets)), pa.int64()), pa.array(least)], ["doc_id", "signature"])
    forest = pa.Table.from_batches(near._forest(iter([classes]))).sort_by([(c, "ascending") for c in ("prefix", "deeper", "a")])
    root = list(range(len(sets)))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for batch in near._neighbours(0.79, False)(iter(forest.combine_chunks().to_batches())):
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            a, b = sorted((find(a), find(b)))
            root[b] = a
    assert all(find(k) == find(n + k) for k in range(pairs))
