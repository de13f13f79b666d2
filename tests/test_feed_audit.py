"""Feed, monitoring and copy queries against reference SQL and hand-built cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from revtide.plans import audit, copy, feed
from revtide.schema import STAT_UPDATES, URL_STATS
from revtide.sources.url_stats import load_url_stats
from tests.conftest import data_dir
from tests.oracle import assert_same, duck

CASES = [
    (feed.tied_update_writes, feed.TIED_UPDATE_WRITES_SQL),
    (feed.update_lag_by_day, feed.UPDATE_LAG_BY_DAY_SQL),
    (feed.late_days_to_rerun, feed.LATE_DAYS_TO_RERUN_SQL),
    (feed.invalid_update_writes, feed.INVALID_UPDATE_WRITES_SQL),
    (audit.conflicting_keys, audit.CONFLICTING_KEYS_SQL),
    (audit.rows_per_day, audit.ROWS_PER_DAY_SQL),
    (audit.counter_totals, audit.COUNTER_TOTALS_SQL),
    (audit.share_count_coverage, audit.SHARE_COUNT_COVERAGE_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf, query, sql):
    base = data_dir(sf)
    assert_same(query(spark, base), duck(base), sql, query.__name__)


D = dt.date(2025, 10, 1)


def _ts(h, m=0):
    return dt.datetime(2025, 10, 2, h, m)


def _stats(spark, rows):
    return spark.createDataFrame(rows, URL_STATS)


def _writes(spark, rows):
    return spark.createDataFrame(rows, STAT_UPDATES)


def test_conflicting_keys_are_exactly_those_left_out(spark):
    base = data_dir("odd")
    raw = spark.read.parquet(f"{base}/url_stats.parquet")
    conflicts = {(r["url"], r["date"]) for r in audit.conflicting_keys(spark, base).collect()}
    kept = {(r["url"], r["date"]) for r in load_url_stats(raw).rows.select("url", "date").collect()}
    stored = {(r["url"], r["date"]) for r in raw.select("url", "date").distinct().collect()}
    assert conflicts and kept.isdisjoint(conflicts) and kept | conflicts == stored


def test_copy_table_keeps_archive_only_keys_and_is_rerunnable(spark):
    base = data_dir("sf0.001")
    out = copy.copy_table_job(spark, base)
    from revtide.plans.common import stats

    live = {(r["url"], r["date"]) for r in stats(spark, base).rows.select("url", "date").collect()}
    arch = {(r["url"], r["date"]) for r in stats(spark, base, "stats_archive").rows.select("url", "date").collect()}
    keys = [(r["url"], r["date"]) for r in out.select("url", "date").collect()]
    assert len(keys) == len(set(keys)) == len(live | arch)
    again = copy.copy_any_table(out, out, ["url", "date"])
    assert again.count() == out.count()


def test_archive_diff_statuses(spark):
    base = data_dir("odd")
    d = audit.archive_diff(spark, base)
    counts = {r["status"]: r["count"] for r in d.groupBy("status").count().collect()}
    assert set(counts) <= {"only_live", "only_archive", "same", "changed"}
    assert d.where((F.col("status") != "changed") & (F.size("changed_columns") > 0)).count() == 0
    assert d.where((F.col("status") == "changed") & (F.size("changed_columns") == 0)).count() == 0


MORE = [
    (feed.merge_stat_updates, feed.MERGE_STAT_UPDATES_SQL),
    (feed.late_write_total_changes, feed.LATE_WRITE_TOTAL_CHANGES_SQL),
    (feed.backfill_late_days_job, feed.BACKFILL_LATE_DAYS_SQL),
    (feed.quarantine_report, feed.QUARANTINE_REPORT_SQL),
    (audit.archive_diff, audit.ARCHIVE_DIFF_SQL),
    (copy.copy_table_job, copy.COPY_TABLE_SQL),
    (copy.copy_range_job, copy.COPY_RANGE_SQL),
    (copy.copy_sample_job, copy.COPY_SAMPLE_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", MORE, ids=[c[0].__name__ for c in MORE])
def test_more_match_reference_sql(spark, sf, query, sql):
    base = data_dir(sf)
    assert_same(query(spark, base), duck(base), sql, query.__name__)


def test_url_variants_against_python(spark):
    import re

    # made-up addresses for the test, several spellings of the same pages
    urls = [
        "https://www.example.test/news/a", "http://www.example.test/news/a/", "https://WWW.EXAMPLE.TEST/news/a?ref=x",
        "https://www.example.test/news/A", "https://www.example.test/", "http://www.example.test",
        "https://other.test/p#frag", "https://other.test/p", "https://solo.test/only", "weird-no-scheme/x/",
        "weird-no-scheme/x",
    ]
    rows = [(u, D + dt.timedelta(days=i % 3), None, None, None, None, 1.0, (i * 7) % 5 or None, None) for i, u in enumerate(urls * 2)]
    df = _stats(spark, rows)

    def canon(u):
        u = re.sub(r"^[A-Za-z][A-Za-z0-9+.\-]*://", "", u)
        u = re.sub(r"[?#].*$", "", u, flags=re.S)
        host, sep, rest = u.partition("/")
        return host.lower() + re.sub(r"/+$", "", sep + rest)

    per_url = {}
    for u, _d, *_rest in rows:
        pi = _rest[5] or 0
        c, n, t = per_url.get(u, (canon(u), 0, 0))
        per_url[u] = (c, n + 1, t + pi)
    counts = {}
    for c, _n, _t in per_url.values():
        counts[c] = counts.get(c, 0) + 1
    want = {(c, u, counts[c], n, t) for u, (c, n, t) in per_url.items() if counts[c] > 1}
    got = {tuple(r) for r in audit.url_variants_of(df).collect()}
    assert want and got == want
    assert audit.url_variants(spark, data_dir("odd")).columns == ["canonical", "url", "variants", "rows", "pi"]


def _stat_row(url, date, pi):
    return (url, date, ["a"], {}, 0.0, 1.0, 1.0, pi, {})


def test_small_change_in_a_large_total_is_listed(spark, tmp_path):
    """Made-up rows for the test: one write adds 1 to a total of two billion; another changes nothing."""
    import datetime as dt

    from revtide.plans import feed
    from revtide.schema import STAT_UPDATES, URL_STATS

    d1, d2 = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    rows = [_stat_row("u", d1, 2_000_000_000), _stat_row("v", d1, 5), _stat_row("v", d2, 5)]
    spark.createDataFrame(rows, URL_STATS).write.parquet(f"{tmp_path}/url_stats.parquet")
    writes = []
    for day, pi in ((d1, 6), (d2, 5)):
        value = dict(dict.fromkeys(STAT_UPDATES.names), url="v", date=day, pi=pi, written_at=dt.datetime(2025, 1, 3), written_columns=["pi"])
        writes.append(tuple(value[c] for c in STAT_UPDATES.names))
    spark.createDataFrame(writes, STAT_UPDATES).write.parquet(f"{tmp_path}/stat_updates.parquet")
    changes = feed.late_write_total_changes(spark, str(tmp_path)).collect()
    assert [tuple(r) for r in changes] == [(d1, "a", 2_000_000_005.0, 2_000_000_006.0)]


def test_late_days_are_chosen_before_the_first_shuffle(spark):
    from revtide.plans import feed
    from tests.conftest import data_dir

    base = data_dir("sf0.001")
    dates = spark.createDataFrame([("2025-10-05",)], "date string").selectExpr("cast(date as date) as date")
    plan = feed.merged_dates(spark, base, dates)._jdf.queryExecution().optimizedPlan().toString()
    # both inputs: the aggregation by key stands above the semi-join to the dates
    assert plan.count("Join LeftSemi") == 2
    for side in plan.split("Aggregate [url")[1:]:
        assert "Join LeftSemi" in side


def test_campaign_reports_take_many_campaigns(spark, tmp_path):
    """Made-up campaigns for the test: thousands, of which one has rows to pay."""
    import datetime as dt

    from revtide.plans import revenue
    from revtide.schema import URL_STATS

    spark.createDataFrame([_stat_row("u", dt.date(2025, 1, 1), 5)], URL_STATS).write.parquet(f"{tmp_path}/url_stats.parquet")
    camp = spark.range(3000).selectExpr(
        "id as ord", "concat('c', id) as name", "if(id = 7, 'a', concat('t', id)) as tag", "100.0D as budget"
    )
    camp.write.parquet(f"{tmp_path}/campaigns.parquet")
    assert revenue.unspent_budgets(spark, str(tmp_path)).where("reason = 'no_rows'").count() == 2999
    spent = revenue.campaign_daily_spend(spark, str(tmp_path)).where("spent > 0").collect()
    assert [(r["ord"], r["spent"]) for r in spent] == [(7, 100.0)]
    assert [tuple(r)[2:] for r in revenue.campaign_matches(spark, str(tmp_path)).collect()] == [(7, "c7", "a")]
