"""Copies and restored days over small stores: no row is lost, none is changed that should stay."""

import datetime as dt

import pytest

from revtide.plans import copy, gaps, history, jobs
from revtide.schema import STAT_UPDATES, URL_STATS
from revtide.sources.tables import TableStore
from tests.conftest import data_dir
from tests.oracle import spark_rows

D = [dt.date(2025, 10, 1) + dt.timedelta(days=k) for k in range(12)]


def stat(url, day, pi=10, revs=None):
    return (url, D[day], ["a"], revs, 1.0, None, 1.0, pi, None)


def stored(df):
    return sorted(spark_rows(df.select(*sorted(df.columns))), key=repr)


@pytest.fixture()
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


def test_copying_any_table_loses_no_row(spark, store):
    store.write("a", spark.createDataFrame([(1, "x"), (1, "x"), (4, "p"), (4, "q"), (5, "new")], "k int, v string"))
    store.write("b", spark.createDataFrame([(2, "m"), (2, "n"), (3, "o"), (3, "o"), (5, "r"), (5, "s"), (4, "t")], "k int, v string"))
    done = jobs.run_copy_any_table(spark, store, "a", "b", ["k"])
    assert stored(store.read("b")) == stored(
        spark.createDataFrame([(1, "x"), (2, "m"), (2, "n"), (3, "o"), (3, "o"), (4, "t"), (5, "new")], "k int, v string")
    )
    assert sorted(map(tuple, store.read("a_quarantine").collect())) == [(4, "p"), (4, "q")]
    assert sorted(map(tuple, store.read("b_quarantine").collect())) == [(5, "r"), (5, "s")]
    assert done["quarantined"] == 4


def test_accounting_of_a_keyed_table(spark, store):
    schema = "k int, m map<string,int>, v string"
    same = [(1, {"a": 1, "b": 2}, None), (1, {"b": 2, "a": 1}, None)]
    store.write("t", spark.createDataFrame([*same, (2, None, "x"), (2, {}, "x"), (2, {}, "x"), (None, None, "y")], schema))
    store.write("log", spark.createDataFrame([*same], schema))
    target = TableStore(spark, f"{store.root}-copy")
    tables = {"t": ("k",), "log": None}
    found = [tuple(r) for r in copy.copy_all_tables(spark, store, target, tables).collect()]
    assert found == [("t", 6, 2, 2, 2), ("log", 2, 0, 0, 2)]
    assert target.read("t_quarantine").count() == 2
    again = copy.copy_all_tables(spark, target, TableStore(spark, f"{store.root}-again"), tables).collect()
    assert [tuple(r)[1:] for r in again] == [(2, 0, 0, 2), (2, 0, 0, 2)]


def test_restored_days_close_gaps_once(spark, store):
    live = [stat("u", 0), stat("u", 4), stat("u", 4), stat("u", 5, 1), stat("u", 5, 2), stat("u", 9), stat("v", 3), stat("v", 5)]
    held = [stat("u", 1, 71), stat("u", 3, 73), stat("u", 4, 74), stat("u", 11, 75), stat("v", 4, 1), stat("v", 4, 2), stat("w", 2)]
    store.write("url_stats", spark.createDataFrame(live, URL_STATS))
    store.write("stats_archive", spark.createDataFrame(held, URL_STATS))
    before = stored(store.read("url_stats"))
    found = sorted(tuple(r) for r in gaps.restore_missing_days_job(spark, store.root).collect())
    assert found == [("u", D[1], D[3], 3, 2), ("u", D[6], D[8], 3, 0), ("v", D[4], D[4], 1, 0)]
    assert jobs.run_restore_missing_days(spark, store)["restored"] == 2
    after = stored(store.read("url_stats"))
    assert len(after) == len(before) + 2 and sorted(store.read("url_stats").where("pi > 70").toPandas()["pi"]) == [71, 73]
    assert [r for r in after if r in before] == before
    again = gaps.restore_missing_days_job(spark, store.root).toPandas()
    assert again["restored_days"].sum() == 0 and again["missing_days"].sum() == 7 - 2
    assert jobs.run_restore_missing_days(spark, store)["restored"] == 0 and stored(store.read("url_stats")) == after


def test_stored_history_and_compacted_feed(spark, store):
    base = data_dir("odd")
    for name in ("url_stats", "stat_updates"):
        store.write(name, spark.read.parquet(f"{base}/{name}.parquet"))
    done = jobs.run_stat_history(spark, store)
    states = store.read("stat_history")
    assert stored(states) == stored(history.stat_history_job(spark, base))
    assert done["quarantined"] > 0
    jobs.run_compact_feed(spark, store)
    feed = store.read("stat_updates")
    assert feed.columns == STAT_UPDATES.names and stored(feed) == stored(history.compact_feed_job(spark, base))
