"""Hand-computed budget splits, totals, rounding and upserts on rows built here."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from revtide.functions.columns import micros, wrap_int32
from revtide.operators.allocation import allocate, compat_rev
from revtide.operators.tags import tag_totals
from revtide.schema import CAMPAIGNS, URL_STATS
from revtide.sources.upsert import upsert_columns
from revtide.sources.url_stats import load_url_stats

D = dt.date(2015, 10, 8)


def _rows(spark, rows):
    return load_url_stats(spark.createDataFrame(rows, URL_STATS)).rows


def _camps(spark, camps):
    return spark.createDataFrame(camps, CAMPAIGNS)


DEFAULT = [(0, "androidN", "channel:android", 100.0), (1, "kaspersky", "channel:software", 150.0)]


def _golden_rows(spark):
    return _rows(
        spark,
        [
            ("a", D, ["channel:android"], {}, None, -1.0, 1.0, 10, {}),
            ("b", D, ["channel:android", "channel:software"], {"direct": 2.5}, None, -1.0, 1.5, 20, {}),
            ("c", D, ["channel:news", "channel:software"], {"cp_kaspersky": 999.0}, None, -1.0, 2.0, 5, {}),
            ("d", D, [], {}, None, -1.0, 3.0, 7, {}),
            ("e", D, ["channel:news"], {"cp_androidN": 1.0}, None, -1.0, 0.5, 4, {}),
            ("a", dt.date(2015, 10, 1), ["channel:android"], {}, None, -1.0, 1.0, 1, {}),
        ],
    )


def test_golden_split(spark):
    out = allocate(spark, _golden_rows(spark), _camps(spark, DEFAULT), by=("date",))
    got = {(r["url"], r["date"]): (r["revs"], r["rev"]) for r in out.collect()}
    assert got[("a", D)] == ({"cp_androidN": 25.0}, 25.0)
    assert got[("b", D)] == ({"direct": 2.5, "cp_androidN": 75.0, "cp_kaspersky": 112.5}, 190.0)
    assert got[("c", D)] == ({"cp_kaspersky": 37.5}, 37.5)
    assert got[("d", D)] == ({}, 0.0)
    assert got[("e", D)] == ({"cp_androidN": 1.0}, 1.0)
    assert got[("a", dt.date(2015, 10, 1))] == ({"cp_androidN": 100.0}, 100.0)


def test_golden_totals(spark):
    t = {(r["date"], r["tag"]): r["pi"] for r in tag_totals(_golden_rows(spark)).collect()}
    assert t[(D, "channel:android")] == 40.0
    assert t[(D, "channel:software")] == 40.0
    assert t[(D, "channel:news")] == 12.0
    assert t[(D, "invalid")] == 1.0


def test_untagged_rows_share_the_invalid_bucket(spark):
    rows = _rows(
        spark,
        [
            ("u1", D, None, None, None, None, 2.0, 3, None),
            ("u2", D, [], None, None, None, 2.0, 3, None),
            ("t", D, ["invalid"], None, None, None, 1.0, 5, None),
        ],
    )
    t = {r["tag"]: r["pi"] for r in tag_totals(rows).collect()}
    assert t == {"invalid": 7.0}


def test_float_budgets_only_in_compat(spark):
    rows = _rows(spark, [("a", D, ["t"], {}, None, None, 1.0, 10, {})])
    camps = _camps(spark, [(0, "x", "t", 0.1)])
    plain = allocate(spark, rows, camps).first()
    compat = allocate(spark, rows, camps, compat=True).first()
    assert plain["revs"]["cp_x"] == 0.1
    assert compat["revs"]["cp_x"] == 0.10000000149011612


def test_repeated_campaign_name_greatest_ord_wins(spark):
    rows = _rows(spark, [("a", D, ["t", "u"], {}, None, None, 1.0, 10, {})])
    camps = _camps(spark, [(0, "x", "t", 10.0), (1, "x", "u", 20.0)])
    r = allocate(spark, rows, camps).first()
    assert r["revs"] == {"cp_x": 20.0} and r["rev"] == 20.0


def test_zero_total_keeps_other_revenue(spark):
    rows = _rows(spark, [("a", D, ["t"], {"direct": 2.5}, None, None, 1.0, 0, {})])
    camps = _camps(spark, DEFAULT[:1] + [(2, "z", "t", 50.0)])
    plain = allocate(spark, rows, camps).first()
    assert plain["revs"] == {"direct": 2.5, "cp_z": 0.0} and plain["rev"] == 2.5
    compat = allocate(spark, rows, camps, compat=True).select("revs", compat_rev("rev").alias("m")).first()
    assert math.isnan(compat["revs"]["cp_z"]) and compat["m"] == 0


def test_micros_rounding_and_wrap(spark):
    df = spark.createDataFrame([(2.5e-6,), (-2.5e-6,), (3000.0,), (2147.483647,)], "x double")
    got = df.select(micros("x").alias("m"), wrap_int32(micros("x")).alias("w")).collect()
    assert [r["m"] for r in got] == [3, -2, 3_000_000_000, 2_147_483_647]
    assert [r["w"] for r in got] == [3, -2, -1_294_967_296, 2_147_483_647]


def test_supplied_totals_missing_raises(spark):
    rows = _rows(spark, [("a", D, ["channel:android"], {}, None, None, 1.0, 10, {})])
    supplied = spark.createDataFrame([("channel:software", D, 5.0)], "tag string, date date, pi double")
    from revtide.operators.allocation import campaign_table, campaign_tag_totals

    needed = campaign_tag_totals(rows, campaign_table(_camps(spark, DEFAULT)), ("date",))
    missing = needed.join(supplied.select("date", "tag"), ["date", "tag"], "left_anti").collect()
    assert [(r["date"], r["tag"]) for r in missing] == [(D, "channel:android")]


def test_null_collections_duplicate_tags_and_null_pi(spark):
    rows = _rows(
        spark,
        [
            ("a", D, ["x", "x", "channel:android"], None, None, None, 1.0, 10, None),
            ("b", D, ["channel:android"], {"direct": None}, None, None, 1.0, None, None),
        ],
    )
    got = {r["url"]: r for r in allocate(spark, rows, _camps(spark, DEFAULT)).collect()}
    assert got["a"]["tags"] == ["channel:android", "x"]
    assert got["a"]["revs"] == {"cp_androidN": 100.0}
    assert got["b"]["revs"] == {"direct": None, "cp_androidN": 0.0} and got["b"]["rev"] == 0.0


def test_keyed_upsert_truth_table(spark):
    target = spark.createDataFrame(
        [("a", D, 10, 1.0), ("b", D, 20, 2.0), ("c", D, 5, 3.0)], "url string, date date, pi int, rev double"
    )
    updates = spark.createDataFrame([("a", D, 25.0), ("c", D, None), ("d", D, 4.0)], "url string, date date, rev double")
    out = {r["url"]: (r["pi"], r["rev"]) for r in upsert_columns(target, updates, ["url", "date"], ["rev"]).collect()}
    assert out == {"a": (10, 25.0), "b": (20, 2.0), "c": (5, None), "d": (None, 4.0)}
    scoped = upsert_columns(target, updates, ["url", "date"], ["rev"], scope=F.col("date") == D)
    assert {r["url"]: (r["pi"], r["rev"]) for r in scoped.collect()} == out


@pytest.mark.parametrize("n", [0, 1])
def test_load_sets_conflicting_keys_aside(spark, n):
    rows = [("k", D, ["t"], {"a": 1.0}, 1.0, None, 1.0, 1, None)] * 3
    rows.append(("k", D, ["t"], {"a": 1.0}, 1.0 + n, None, 1.0, 1, {}))
    loaded = load_url_stats(spark.createDataFrame(rows, URL_STATS))
    assert loaded.rows.count() == (1 - n)
    assert loaded.conflict_keys.count() == n


def test_loader_reads_any_spark_source(spark, tmp_path):
    from revtide.sources.tables import read_source

    # made-up statistics rows for the test, written as JSON lines
    src = spark.createDataFrame(
        [("a", D, ["t", "t"], {"direct": 1.0}, 1.0, None, 1.0, 3, {"events": 3}), ("a", D, ["t"], {"direct": 1.0}, 1.0, None, 1.0, 3, {"events": 3})],
        URL_STATS,
    )
    path = str(tmp_path / "stats_json")
    src.write.json(path)
    raw = read_source(spark, "json", path)
    assert raw.count() == 2 and set(raw.columns) >= {"url", "date", "tags", "revs"}
    # JSON carries no types; the loader casts to the declared schema
    typed = read_source(spark, "json", path, schema=URL_STATS)
    rows = load_url_stats(typed).rows.collect()
    assert len(rows) == 1 and rows[0]["tags"] == ["t"] and rows[0]["revs"] == {"direct": 1.0}
