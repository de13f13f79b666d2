"""Dated states and the compacted feed: reference SQL, hand-worked rows and the laws that tie them to the merge."""

import datetime as dt

import pytest

from revtide.plans import feed, history
from revtide.schema import KEY, STAT_UPDATES, URL_STATS
from tests.conftest import data_dir
from tests.oracle import assert_same, duck, spark_rows

DAY = dt.date(2025, 10, 1)


def at(hour):
    return dt.datetime(2025, 10, 1, hour)


def write(url, hour, columns, tags=None, pif=None, pi=None, revs=None, rev=None):
    return (url, DAY, tags, revs, rev, None, pif, pi, None, at(hour), columns)


def tables(spark, folder, stored, writes):
    spark.createDataFrame(stored, URL_STATS).write.parquet(f"{folder}/url_stats.parquet")
    spark.createDataFrame(writes, STAT_UPDATES).write.parquet(f"{folder}/stat_updates.parquet")
    return str(folder)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "query,sql", [(history.stat_history_job, history.STAT_HISTORY_SQL), (history.compact_feed_job, history.COMPACT_FEED_SQL)]
)
def test_matches_reference_sql(spark, sf, query, sql):
    assert_same(query(spark, data_dir(sf)), duck(data_dir(sf)), sql, query.__name__)


def test_each_column_is_carried_forward_on_its_own(spark, tmp_path):
    stored = [("u", DAY, ["b", "a"], None, 1.0, None, 1.0, 10, None), ("two", DAY, None, None, 1.0, None, 1.0, 1, None)]
    stored.append(("two", DAY, None, None, 1.0, None, 1.0, 2, None))
    writes = [
        write("u", 3, ["pi"], pi=None),  # a listed null is a value
        write("u", 1, ["pi", "rev"], pi=20),
        write("u", 2, ["tags"], tags=["c"]),
        write("u", 2, ["pif"], pif=0.5),
        write("u", 4, ["rev"], rev=9.0),  # no tracked column: no state
        write("new", 1, ["pif"], pif=2.0),
        write("tie", 1, ["pi"], pi=1),
        write("tie", 1, ["pi"], pi=2),
        write("tie", 2, ["pi"], pi=3),
        write("two", 1, ["pi"], pi=3),
    ]
    out = history.stat_history_job(spark, tables(spark, tmp_path, stored, writes)).drop("date").collect()
    rows = sorted((tuple(r) for r in out), key=lambda r: (r[0], r[1] or at(0)))
    assert rows == [
        ("new", at(1), None, [], 2.0, None),
        ("u", None, at(1), ["a", "b"], 1.0, 10),
        ("u", at(1), at(2), ["a", "b"], 1.0, 20),
        ("u", at(2), at(3), ["c"], 0.5, 20),
        ("u", at(3), None, ["c"], 0.5, None),
    ]


def test_last_state_is_the_merged_row(spark):
    base = data_dir("odd")
    last = history.stat_history_job(spark, base).where("valid_to is null").select(*KEY, "tags", "pif", "pi")
    merged = feed.merge_stat_updates(spark, base).select(*KEY, "tags", "pif", "pi")
    tied = feed.merged_stats(spark, base)[1]  # keys whose latest writes tie keep their stored row in the merge
    assert last.join(tied, KEY, "left_anti").exceptAll(merged).count() == 0


def merged_rows(spark, folder, writes):
    folder.mkdir()
    base = tables(spark, folder, [("u", DAY, ["a"], {"x": 1.0}, 1.0, None, 1.0, 10, None)], [])
    writes.write.mode("overwrite").parquet(f"{base}/stat_updates.parquet")
    return sorted(spark_rows(feed.merge_stat_updates(spark, base)), key=repr)


def test_compacting_changes_no_merge(spark, tmp_path):
    writes = [
        write("u", 1, ["pi", "tags", "other"], tags=["old"], pi=1),
        write("u", 2, ["pi"], pi=2),
        write("u", 2, ["pi"], pi=3),  # tied: both decide
        write("u", 2, ["pi"], pi=3),
        write("v", 1, ["revs", "rev"], revs={"b": 1.0, "a": 2.0}, rev=3.0),
        write("v", 3, ["revs", "rev"], revs={"b": 1.0, "a": 2.0}),
    ]
    later = spark.createDataFrame([write("u", 5, ["pi"], pi=9), write("v", 5, ["rev"], rev=4.0)], STAT_UPDATES)
    whole = spark.createDataFrame(writes, STAT_UPDATES)
    compacted = history.deciding_writes(spark, whole)
    found = sorted((r["url"], r["written_at"].hour, r["written_columns"], r["pi"], r["tags"]) for r in compacted.collect())
    assert found == [("u", 1, ["tags"], None, ["old"]), ("u", 2, ["pi"], 2, None), ("u", 2, ["pi"], 3, None), ("v", 3, ["rev", "revs"], None, None)]
    again = history.deciding_writes(spark, compacted)
    assert sorted(spark_rows(again), key=repr) == sorted(spark_rows(compacted), key=repr)
    for k, more in enumerate((later.limit(0), later)):
        assert merged_rows(spark, tmp_path / f"a{k}", whole.unionByName(more)) == merged_rows(spark, tmp_path / f"b{k}", compacted.unionByName(more))
