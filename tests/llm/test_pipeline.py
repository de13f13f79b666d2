"""The corpus pipeline on small made-up documents."""

import random

from pyspark.sql import functions as F

import corpus_pipeline as pipeline


def text(rng, n=80):
    return " ".join("".join(rng.choices("aeiobdlmnrst", k=rng.randint(2, 8))) for _ in range(n))


def test_stages_take_effect(spark, scratch):
    rng = random.Random(9)
    rows = [(k, text(rng), "en", f"s{k % 2}", k) for k in range(300)]
    passage, line = text(rng, 12), text(rng, 20)
    rows += [(300 + k, rows[k][1] + " and", "en", "s0", 0) for k in range(5)]
    rows += [(400 + k, text(rng) + "\n" + line, "en", "s1", 0) for k in range(6)]
    rows += [(500, text(rng) + " " + passage, "en", "s0", 0), (501, None, None, None, None), (502, "", "en", None, 0), (5, rows[5][1], "en", "s1", 5)]
    columns = "doc_id long, text string, lang string, source string, score long"
    # Columns named like those that the stages work with.
    docs = spark.createDataFrame(rows, columns).withColumns({"text_key": F.lit("own"), "target": F.lit("own"), "copies": F.lit(0)})
    spark.createDataFrame([("1", passage)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([(k, 0, 1) for k in range(50)], "doc_id long, toxic int, quality int").write.parquet(f"{scratch}/labels.parquet")
    kept = {}
    for k, (name, stage) in enumerate(pipeline.STAGES):
        docs.write.parquet(f"{scratch}/{k}")
        docs = stage(spark, spark.read.parquet(f"{scratch}/{k}"), scratch)
        assert docs.columns == ["doc_id", "text", "lang", "source", "score", "text_key", "target", "copies"]
        kept[name] = {}
        for row in docs.collect():
            kept[name].setdefault(row["doc_id"], []).append(row)
    assert len(kept["toxicity"]) == 314 and len(kept["toxicity"][5]) == 2
    assert [d for d in kept["line dedup"] if line in (kept["line dedup"][d][0]["text"] or "")] == [405]
    near = kept["near-duplicates"]
    assert not {300, 301, 302, 303, 304} & set(near) and len(near) == 309 and len(near[5]) == 1
    assert set(near) - set(kept["benchmark decontamination"]) == {500}
    assert all(1 <= r[0]["copies"] <= 3 for r in kept["source mix"].values())
    assert {(row["text_key"], row["target"]) for rows in kept["source mix"].values() for row in rows} == {("own", "own")}
