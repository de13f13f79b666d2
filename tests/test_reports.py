"""Hand-worked rows for pacing, anomalies, payouts and lookups; all rows, urls and replies are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from revtide.plans import jobs, pacing, payouts, revenue
from revtide.schema import CAMPAIGNS, SHARE_RESPONSES, URL_STATS
from revtide.sources.tables import TableStore
from tests.conftest import data_dir

D = [dt.date(2025, 9, 1) + dt.timedelta(days=k) for k in range(40)]


def stat(url, day, tags=("a",), pi=10, revs=None):
    return (url, D[day], list(tags), revs, 0.0, None, 1.0, pi, None)


@pytest.fixture()
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


def fill(spark, store, rows, campaigns=()):
    store.write("url_stats", spark.createDataFrame(rows, URL_STATS))
    store.write("campaigns", spark.createDataFrame(list(campaigns), CAMPAIGNS))


def test_pacing_counts_days_without_traffic(spark, store):
    rows = [stat("u", 0), stat("u", 1, pi=0), stat("u", 2, tags=("b",)), stat("u", 4), stat("u", 6)]
    fill(spark, store, rows, [(1, "c", "a", 10.0), (2, "c", "a", 0.0)])
    out = pacing.campaign_pacing(spark, store.root, D[0], D[6]).orderBy("ord", "date").collect()
    found = [(r["spent_to_date"], r["due_to_date"], r["pace"], r["idle_days"]) for r in out]
    idle = [0, 1, 2, 3, 3, 4]
    assert found[:6] == [(s, d, s / d, i) for s, d, i in zip([10.0, 10.0, 10.0, 10.0, 20.0, 20.0], [10.0, 20.0, 30.0, 40.0, 50.0, 60.0], idle)]
    assert found[6:] == [(0.0, 0.0, None, i) for i in idle]


def test_anomalies_against_the_same_weekday(spark, store):
    weekly = {0: 10, 7: 20, 14: 15, 21: 40, 35: 14}  # day 28 has no rows of the tag
    rows = [stat("u", d, pi=pi) for d, pi in weekly.items()] + [stat("v", d, tags=("b",), pi=5) for d in (0, 7, 28)]
    fill(spark, store, rows)
    out = pacing.tag_total_anomalies(spark, store.root, D[1])
    assert sorted(tuple(r) for r in out.where("tag = 'a'").collect()) == [
        (D[21], "a", 40.0, 15.0),  # median of 10, 20, 15
        (D[28], "a", 0.0, 17.5),  # of 10, 20, 15, 40
    ]
    # The median of 5, 5, 0, 0 is 2.5 on day 28, where the tag is back; on day 35 it has vanished again.
    assert sorted(tuple(r) for r in out.where("tag = 'b'").collect()) == [(D[14], "b", 0.0, 5.0), (D[21], "b", 0.0, 5.0), (D[35], "b", 0.0, 5.0)]
    earlier = pacing.tag_total_anomalies(spark, store.root, D[1], D[22]).collect()
    assert sorted(earlier) == sorted(out.where(F.col("date") < D[22]).collect())


def test_site_of_a_url(spark):
    urls = {
        "https://News.Example/a?b#c": "news.example",
        "http://me:pw@news.example:8080?x=http://other.test/": "news.example",
        "ftp://sub.news.example#top": "sub.news.example",
        "http://[::1]:80/x": "[::1]",
        "news.example/a": "",
        "x://": "",
    }
    table = spark.createDataFrame([(u,) for u in urls], "url string")
    assert {r["url"]: r["site"] for r in table.select("url", payouts.site().alias("site")).collect()} == urls


def test_payouts_leave_out_stale_campaigns_and_replace_their_range(spark, store):
    rows = [stat("http://s.test/1", 0, revs={"cp_old": 9.0, "refund": -1.0, "none": None}), stat("http://S.test/2", 0, pi=30)]
    fill(spark, store, [*rows, stat("http://t.test", 1, tags=())], [(1, "c", "a", 100.0), (2, "c", "a", 40.0)])
    expected = [("s.test", 2, 2, 40.0, -1.0, 39.0), ("t.test", 1, 1, 0.0, 0.0, 0.0)]
    assert sorted(tuple(r) for r in payouts.site_payout_job(spark, store.root).collect()) == expected
    for start, end in ((0, 2), (0, 1), (0, 2)):
        jobs.run_site_payout(spark, store, D[start], D[end])
    held = payouts.current_statements(store.read("site_payouts"))
    assert sorted(tuple(r) for r in held.where(F.col("range_end") == D[2]).drop("range_start", "range_end", "settled_at").collect()) == expected
    assert held.count() == 3


def test_payouts_sum_to_those_of_campaigns(spark):
    base = data_dir("odd")
    sites = payouts.site_payout_job(spark, base).agg(F.sum("campaign_revenue")).first()[0]
    assert sites == pytest.approx(revenue.campaign_url_payouts(spark, base).agg(F.sum("payout")).first()[0])


def reply(url, hour, count=None, status=200):
    body = '[{"result": {"metadata": {"globalCounts": {"count": %s}}}}]' % ("null" if count is None else count)
    return (url, dt.datetime(2025, 9, 1, hour), status, body, None)


def test_service_is_asked_once_where_the_reply_had_no_count(spark, store):
    fill(spark, store, [stat("u", 0), stat("v", 0), stat("u", 1)])
    store.write("share_responses", spark.createDataFrame([reply("u", 1), reply("v", 1, 4)], SHARE_RESPONSES))

    def transport(_url, _request):
        return 200, reply("", 1, 9)[3], None

    for _ in range(2):
        assert jobs.run_enrich_shares(spark, store, D[0], D[2], transport=transport)["enriched"] == 3
    assert [r["url"] for r in store.read("share_responses_fetched").collect()] == ["u"]
