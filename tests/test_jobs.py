"""Stored jobs: keyed upserts, untouched rows, failure safety and reruns."""

import datetime as dt
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from revtide.plans import jobs, revenue
from revtide.plans.revenue import MissingTotalsError
from revtide.sources.tables import TableStore
from tests.conftest import data_dir

TABLES = ("url_stats", "campaigns", "tag_totals", "stat_updates", "stats_archive", "share_responses")


@pytest.fixture()
def store(spark, tmp_path):
    root = tmp_path / "store"
    root.mkdir()
    for t in TABLES:
        shutil.copy(f"{data_dir('odd')}/{t}.parquet", root / f"{t}.parquet")
    return TableStore(spark, str(root))


def _snapshot(df, cols=None):
    from tests.oracle import spark_rows

    cols = cols or sorted(df.columns)
    return sorted(spark_rows(df.select(*cols)), key=repr)


def test_daily_job_changes_only_its_day_and_columns(spark, store):
    before = store.read("url_stats")
    day = before.agg(F.max("date")).first()[0]
    other_before = _snapshot(before.where(F.col("date") != day))
    kept_cols = ["url", "date", "tags", "pic", "pif", "pi", "counts"]
    day_before = _snapshot(before.where(F.col("date") == day), kept_cols)
    expected = {(r["url"], r["rev"]) for r in revenue.daily_revenue_job(spark, store.root, day).collect()}

    result = jobs.run_daily_revenue(spark, store, day)
    after = store.read("url_stats")
    assert _snapshot(after.where(F.col("date") != day)) == other_before
    assert _snapshot(after.where(F.col("date") == day), kept_cols) == day_before
    got = {(r["url"], r["rev"]) for r in after.where(F.col("date") == day).collect()}
    assert expected <= got
    # rerunning gives the same table
    jobs.run_daily_revenue(spark, store, day)
    assert _snapshot(store.read("url_stats")) == _snapshot(after)
    assert result["version"].startswith(store.root)


def test_supplied_totals_failure_writes_nothing(spark, store):
    missing = revenue.missing_supplied_totals(spark, store.root).first()
    assert missing is not None
    location = store.location("url_stats")
    with pytest.raises(MissingTotalsError):
        jobs.run_supplied_totals_revenue(spark, store, missing["date"])
    assert store.location("url_stats") == location
    assert store.read("url_stats").count() > 0


def test_range_job_adds_micros_column(spark, store):
    s, e = dt.date(2025, 10, 1), dt.date(2025, 10, 8)
    jobs.run_range_revenue(spark, store, s, e)
    after = store.read("url_stats")
    assert "rev_micros" in after.columns
    inside = after.where((F.col("date") >= s) & (F.col("date") < e))
    assert inside.where(F.col("rev_micros").isNotNull()).count() > 0
    assert after.where((F.col("date") < s) & F.col("rev_micros").isNotNull()).count() == 0


def test_merge_and_backfill_rerun_is_stable(spark, store):
    cutoff = dt.datetime(2025, 11, 20)
    jobs.run_backfill_late_days(spark, store, cutoff)
    first = _snapshot(store.read("url_stats"))
    jobs.run_backfill_late_days(spark, store, cutoff)
    assert _snapshot(store.read("url_stats")) == first


def test_copy_table_then_enrich_reuses_lookups(spark, store):
    jobs.run_copy_table(spark, store)
    arch = store.read("stats_archive")
    assert arch.count() == arch.select("url", "date").distinct().count()
    day = store.read("url_stats").agg(F.max("date")).first()[0]
    r1 = jobs.run_enrich_shares(spark, store, day)
    n1 = store.read("share_lookups").count()
    r2 = jobs.run_enrich_shares(spark, store, day)
    assert store.read("share_lookups").count() == n1
    assert r1["enriched"] == r2["enriched"] > 0
    tagged = store.read("url_stats").where(F.array_contains("tags", "gpenriched:v3") & (F.col("date") == day))
    assert tagged.count() >= r1["enriched"]


def test_load_invalid_and_compat_jobs(spark, store):
    r = jobs.run_load_url_stats(spark, store)
    clean = store.read("url_stats_clean")
    assert clean.count() == clean.select("url", "date").distinct().count()
    assert r["quarantined"] == store.read("url_stats_quarantine").count() > 0
    jobs.run_invalid_update_writes(spark, store)
    assert store.exists("stat_updates_invalid")
    s, e = dt.date(2025, 10, 1), dt.date(2025, 10, 3)
    jobs.run_range_revenue_compat(spark, store, s, e)
    inside = store.read("url_stats").where((F.col("date") >= s) & (F.col("date") < e))
    set_aside = store.read("url_stats_quarantine").select("url", "date").distinct()
    split = inside.join(set_aside, ["url", "date"], "left_anti")
    assert split.count() > 0
    assert split.where(F.col("rev") != F.floor("rev")).count() == 0


def test_jobs_remove_their_scratch_folders(spark, store):
    from revtide.session import scratch_root

    root = f"{scratch_root(spark)}/revtide"
    import os

    before = set(os.listdir(root)) if os.path.isdir(root) else set()
    jobs.run_daily_revenue(spark, store, dt.date(2025, 10, 5))
    after = set(os.listdir(root)) if os.path.isdir(root) else set()
    assert after <= before


def test_one_day_run_writes_one_day(spark, store):
    import os
    from glob import glob

    src = store.read("url_stats")
    first = store.replace_days("live", src)
    day = dt.date(2025, 10, 5)
    other = f"{first}/date=2025-10-06"
    stamp = {f: os.path.getmtime(os.path.join(other, f)) for f in os.listdir(other)}
    before = _snapshot(store.read("live").where(F.col("date") != day))
    written = jobs.run_daily_revenue(spark, store, day, table="live")["version"]
    assert [os.path.basename(d) for d in glob(f"{written}/date=*")] == ["date=2025-10-05"]
    assert store.is_by_day("live")
    assert {f: os.path.getmtime(os.path.join(other, f)) for f in os.listdir(other)} == stamp
    assert _snapshot(store.read("live").where(F.col("date") != day)) == before
    expected = {(r["url"], r["rev"]) for r in revenue.daily_revenue_job(spark, store.root, day).collect()}
    got = {(r["url"], r["rev"]) for r in store.read("live").where(F.col("date") == day).collect()}
    assert expected <= got
    assert store.read("live").where(F.col("date") == day).count() == src.where(F.col("date") == day).count()


def test_merge_and_backfill_match_by_day_and_whole(spark, store):
    store.replace_days("live", store.read("url_stats"))
    cutoff = dt.datetime(2025, 11, 20)
    jobs.run_backfill_late_days(spark, store, cutoff, table="live")
    jobs.run_backfill_late_days(spark, store, cutoff)
    cols = ["url", "date", "tags", "revs", "rev", "pic", "pif", "pi", "counts"]
    assert _snapshot(store.read("live").select(*cols)) == _snapshot(store.read("url_stats").select(*cols))


def test_scratch_scope_removes_query_intermediates(spark):
    import os

    from revtide.session import scratch_root, scratch_scope

    root = f"{scratch_root(spark)}/revtide"
    before = set(os.listdir(root)) if os.path.isdir(root) else set()
    with scratch_scope(spark) as made:
        n = revenue.range_revenue_job(spark, data_dir("sf0.001")).count()
    assert n > 0 and made
    after = set(os.listdir(root)) if os.path.isdir(root) else set()
    assert after <= before


STAT_COLUMNS = "url string, date date, tags array<string>, revs map<string,double>, rev double, pic int, pif double, pi int, counts map<string,int>"
D1, D2 = dt.date(2025, 1, 1), dt.date(2025, 1, 2)


def _stat(url, date, pi=10, tags=("a",)):
    return (url, date, list(tags), {}, 0.0, 1, 1.0, pi, {})


def _small_store(spark, tmp_path, rows):
    """A made-up store for the test: some statistics and one campaign that pays 100 on tag ``a``."""
    store = TableStore(spark, str(tmp_path / "small"))
    spark.createDataFrame(rows, STAT_COLUMNS).write.parquet(f"{store.root}/url_stats.parquet")
    spark.createDataFrame([(1, "c", "a", 100.0)], "ord bigint, name string, tag string, budget double").write.parquet(
        f"{store.root}/campaigns.parquet"
    )
    return store


def _by_key(df, column):
    return {(r["url"], r["date"]): r[column] for r in df.collect()}


def test_restoring_a_day_keeps_added_columns(spark, tmp_path):
    store = _small_store(spark, tmp_path, [_stat("u", D1), _stat("v", D1, 30), _stat("u", D2)])
    store.write("stats_archive", spark.createDataFrame([_stat("u", D1, 77)], STAT_COLUMNS))
    jobs.run_range_revenue(spark, store, D1, dt.date(2025, 1, 3))
    assert _by_key(store.read("url_stats"), "rev_micros") == {("u", D1): 25_000_000, ("v", D1): 75_000_000, ("u", D2): 100_000_000}
    jobs.run_copy_range(spark, store, D1, D2)
    after = store.read("url_stats")
    assert _by_key(after, "pi") == {("u", D1): 77, ("v", D1): 30, ("u", D2): 10}
    assert _by_key(after, "rev_micros") == {("u", D1): 25_000_000, ("v", D1): 75_000_000, ("u", D2): 100_000_000}


def test_quarantine_keeps_other_days_and_clears_mended_ones(spark, tmp_path):
    broken = [_stat("u", D1, 1), _stat("u", D1, 2), _stat("u", D2, 1), _stat("u", D2, 2), _stat("v", D2)]
    store = _small_store(spark, tmp_path, broken)
    jobs.run_daily_revenue(spark, store, D1)
    jobs.run_daily_revenue(spark, store, D2)
    held = store.read("url_stats_quarantine")
    assert sorted((r["date"], r["pi"]) for r in held.collect()) == [(D1, 1), (D1, 2), (D2, 1), (D2, 2)]
    store.replace_days("url_stats", spark.createDataFrame([_stat("u", D2, 2)], STAT_COLUMNS))
    jobs.run_daily_revenue(spark, store, D2)
    assert {r["date"] for r in store.read("url_stats_quarantine").collect()} == {D1}
    # only the day of the run was written
    assert [p.name for p in Path(store.location("url_stats_quarantine")).glob("date=*")] == [f"date={D2}"]


def test_totals_of_other_days_are_not_written_again(spark, tmp_path):
    store = _small_store(spark, tmp_path, [_stat("u", D1), _stat("u", D2)])
    jobs.run_save_tag_totals(spark, store, D1, dt.date(2025, 1, 3))
    store.replace_days("url_stats", spark.createDataFrame([_stat("u", D1, 7), _stat("u", D2, 7)], STAT_COLUMNS))
    version = jobs.run_save_tag_totals(spark, store, D2, dt.date(2025, 1, 3))["version"]
    assert {r["date"]: r["pi"] for r in store.read("computed_tag_totals").collect()} == {D1: 10.0, D2: 7.0}
    assert [r["date"] for r in spark.read.parquet(version).collect()] == [D2]


def test_unfinished_version_is_not_read(spark, tmp_path):
    store = _small_store(spark, tmp_path, [_stat("u", D1), _stat("u", D2)])
    store.replace_days("url_stats", store.read("url_stats"))
    version = store.replace_days("url_stats", spark.createDataFrame([_stat("u", D1, 99)], STAT_COLUMNS))
    assert _by_key(store.read("url_stats"), "pi") == {("u", D1): 99, ("u", D2): 10}
    # what a run stopped just before its end leaves
    (tmp_path / "small" / "url_stats" / version.rsplit("/", 1)[1] / "_TABLE_SCHEMA").unlink()
    assert _by_key(store.read("url_stats"), "pi") == {("u", D1): 10, ("u", D2): 10}


def test_output_table_leaves_the_input_unchanged(spark, tmp_path):
    store = _small_store(spark, tmp_path, [_stat("u", D1), _stat("v", D1, 30), _stat("u", D2)])
    place = store.location("url_stats")
    jobs.run_undated_revenue(spark, store, D1, D2, output="payouts")
    jobs.run_daily_revenue(spark, store, D2, output="payouts")
    assert store.location("url_stats") == place
    assert _by_key(store.read("payouts"), "rev") == {("u", D1): 25.0, ("v", D1): 75.0, ("u", D2): 100.0}


def test_sample_totals_and_any_table_copies(spark, tmp_path):
    store = _small_store(spark, tmp_path, [_stat("b", D1), _stat("a", D1, 5), _stat("c", D1), _stat("c", D1), _stat("a", D2)])
    assert jobs.run_copy_sample(spark, store, D1, n=2, target="sample")["rows"] == 2
    assert sorted(r["url"] for r in store.read("sample").collect()) == ["a", "b"]
    jobs.run_save_tag_totals(spark, store, D1, D2)
    assert [tuple(r) for r in store.read("computed_tag_totals").collect()] == [("a", D1, 25.0)]
    jobs.run_copy_any_table(spark, store, "url_stats", "copy", ["url", "date"])
    assert sorted(_by_key(store.read("copy"), "pi").items()) == [(("a", D1), 5), (("a", D2), 10), (("b", D1), 10), (("c", D1), 10)]
    assert store.read("copy").count() == 4


def _reply(count):
    """A made-up reply of the share-count service."""
    return '[{"result": {"metadata": {"globalCounts": {"count": %d}}}}]' % count


def test_newer_replies_are_taken_and_answered_urls_not_asked_again(spark, tmp_path):
    from revtide.schema import SHARE_RESPONSES

    store = _small_store(spark, tmp_path, [_stat("u", D1), _stat("v", D1)])
    early, later = dt.datetime(2025, 1, 1, 8), dt.datetime(2025, 1, 1, 9)
    failed = [("u", early, 500, None, None), ("v", early, 200, _reply(4), None)]
    store.write("share_responses", spark.createDataFrame(failed, SHARE_RESPONSES))
    assert jobs.run_enrich_shares(spark, store, D1)["enriched"] == 1
    store.write("share_responses", spark.createDataFrame([("u", later, 200, _reply(7), None)], SHARE_RESPONSES))
    assert jobs.run_enrich_shares(spark, store, D1)["enriched"] == 2
    assert {u: c["gp_shares"] for (u, _), c in _by_key(store.read("url_stats"), "counts").items()} == {"u": 7, "v": 4}


def test_service_is_asked_only_for_urls_without_a_usable_reply(spark, tmp_path):
    from revtide.schema import SHARE_RESPONSES

    store = _small_store(spark, tmp_path, [_stat("u", D1), _stat("v", D1)])
    store.write("share_responses", spark.createDataFrame([("v", dt.datetime(2025, 1, 1), 200, _reply(4), None)], SHARE_RESPONSES))

    def transport(url, _request):
        return 200, '[{"result": {"metadata": {"globalCounts": {"count": 9}}}}]', None

    for _ in range(2):
        assert jobs.run_enrich_shares(spark, store, D1, transport=transport)["enriched"] == 2
    assert [r["url"] for r in store.read("share_responses_fetched").collect()] == ["u"]
