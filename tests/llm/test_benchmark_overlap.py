"""Benchmark overlap against a plain search; all texts are made up."""

import random
import re

from revtide.llm.benchmark_overlap import benchmark_overlap

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items):
    windows = {}
    for item, text in items:
        own = split(text)
        for k in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[k : k + 10]), set()).add(item)
    sizes, out = {len(w) for w in windows}, []
    for doc, text in docs:
        own, hit, named = split(text), set(), set()
        for size in sizes:
            for k in range(len(own) - size + 1):
                if tuple(own[k : k + size]) in windows:
                    hit |= set(range(k, k + size))
                    named |= windows[tuple(own[k : k + size])]
        out.append((doc, len(own), len(hit), sorted(i for i in named if i is not None)))
    return sorted(out, key=str)


def test_matches_plain_search(spark):
    rng = random.Random(5)
    names = ["alpha", "béta", "GAMMA", "d4", "the", "of"]
    items = [(str(k), " ".join(rng.choices(names, k=rng.choice([1, 3, 9, 10, 14])))) for k in range(12)]
    items += [("a", items[3][1]), ("b", ""), ("c", None), (None, "no name for this one"), ("10", "Zeta! eta, theta")]
    docs = []
    for k in range(80):
        parts = [rng.choice(items)[1] or "" if rng.random() < 0.3 else " ".join(rng.choices(names, k=6)) for _ in range(4)]
        docs.append((k // 2, rng.choice([" ", "-", "\n"]).join(parts).swapcase()))
    docs += [(None, docs[0][1]), (None, "zeta eta theta"), (98, None), (99, ""), (100, "no name for this one " * 3), (5, docs[1][1])]
    table = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, item_id string, size int").repartition(5)
    out = benchmark_overlap(spark, table, spark.createDataFrame(items, "item_id string, text string"))
    assert sorted([(r[0], r[2], r[3], r[4]) for r in out.collect()], key=str) == plain(docs, items)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([("1", "a b c")], "item_id string, text string")
    assert benchmark_overlap(spark, docs.limit(0), items).count() == 0
    assert [tuple(r)[2:] for r in benchmark_overlap(spark, docs, items.limit(0)).collect()] == [(3, 0, [])]
