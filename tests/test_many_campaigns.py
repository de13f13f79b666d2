"""The budget split with thousands of campaigns gives what it gives with few; all campaigns are made up."""

import datetime as dt

import pytest

from revtide.operators import allocation
from revtide.plans import revenue
from revtide.schema import CAMPAIGNS, URL_STATS
from tests.conftest import data_dir
from tests.oracle import spark_rows

DAY = dt.date(2025, 10, 1)


@pytest.mark.parametrize("query", [revenue.range_revenue_job, revenue.undated_revenue_job, revenue.campaign_url_payouts])
def test_both_ways_of_matching_agree(spark, monkeypatch, query):
    few = sorted(spark_rows(query(spark, data_dir("odd"))), key=repr)
    monkeypatch.setattr(allocation, "MAX_ROW_OFFERS", 0)
    assert sorted(spark_rows(query(spark, data_dir("odd"))), key=repr) == few


def test_greatest_ord_wins_among_thousands(spark):
    rows = [("u", DAY, ["a", "t7"], {"x": 1.0}, 0.0, None, 1.0, 10, None), ("v", DAY, [f"t{k}" for k in range(200, 400)], None, 0.0, None, 1.0, 1, None)]
    rows = spark.createDataFrame(rows, URL_STATS)
    campaigns = [(k, f"c{k}", f"t{k}", 1.0) for k in range(3000)] + [(5000, "same", "a", 7.0), (4000, "same", "t7", 9.0)]
    out = allocation.allocate(spark, rows, spark.createDataFrame(campaigns, CAMPAIGNS)).where("url = 'u'").first()
    assert out["revs"] == {"x": 1.0, "cp_c7": 1.0, "cp_same": 7.0} and out["rev"] == 9.0
    assert [m["ord"] for m in out["matched"]] == [5000, 4000, 7]
