"""Line dedup against plain Python, and the levels of the runs; all texts are made up."""

import random
from collections import defaultdict

from revtide.llm.line_dedup import KEY, LineRuns, drop_common_lines

WHITE = " \t\n\x0b\x0c\r"
LOWER = {k: k + 32 for k in range(65, 91)}


def key(line):
    return line.strip(WHITE).translate(LOWER)


def test_matches_plain_python(spark):
    rng = random.Random(8)
    common = ["x" * 40 + str(k) for k in range(9)] + ["É" * 40, "y" * 39, "  " + "Z" * 40 + "\x0b", "\x1c" + "w" * 39]
    docs = [(k, "\n".join(rng.choice(common) if rng.random() < 0.3 else str(rng.random()) for _ in range(6))) for k in range(60)]
    docs += [(70, None), (71, ""), (72, "\n\n"), (73, "\n".join(common[:3] * 2000)), (74, "\n".join(c.upper() for c in common))]
    held = defaultdict(set)
    for doc, text in docs:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 40:
                held[key(line)].add(doc)
    last = {k: max(d) for k, d in held.items() if len(d) >= 5}
    want = {}
    for doc, text in docs:
        lines = (text or "").split("\n")
        kept = [line for line in lines if last.get(key(line), doc) == doc]
        want[doc] = (text if text is None else "\n".join(kept), len(lines), len(lines) - len(kept))
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, pos int").repartition(3)
    out = drop_common_lines(spark, table).collect()
    assert {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in out} == want


def test_odd_rows(spark):
    line = "a line of more than forty characters, for sure"
    docs = [(1, line), (1, line), (1, line + "\nx"), (2, line), (3, line), (4, line), (None, line), (None, None)]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    assert sum(r["n_dropped"] for r in drop_common_lines(spark, table, min_docs=5).collect()) == 0
    assert sum(r["n_dropped"] for r in drop_common_lines(spark, table, min_docs=4).collect()) == 5
    assert drop_common_lines(spark, table.limit(0)).count() == 0


def test_runs_are_merged_by_level(spark):
    runs, seen = LineRuns(spark, settled=2, fan_in=3), defaultdict(list)
    rng = random.Random(1)
    for batch in range(10):
        rows = [(rng.randrange(20), 0, batch * 10 + k) for k in range(8)]
        for a, _, doc in rows:
            seen[a].append(doc)
        runs.add(spark.createDataFrame(rows, "line_a long, line_b long, doc_id long"))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    found = {r["line_a"]: r["last_doc"] for r in runs.common().select(*KEY, "last_doc").collect()}
    assert found == {a: max(d) for a, d in seen.items() if len(d) >= 2}
