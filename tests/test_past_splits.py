"""Past budget splits against today's: reference SQL and hand-worked causes."""

import datetime as dt

import pytest

from revtide.operators import allocation
from revtide.plans import past_splits
from revtide.schema import CAMPAIGNS
from tests.conftest import data_dir
from tests.oracle import assert_same, duck
from tests.test_history import DAY, at, tables, write


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, sf):
    assert_same(past_splits.past_split_job(spark, data_dir(sf)), duck(data_dir(sf)), past_splits.PAST_SPLIT_SQL, sf)


@pytest.mark.parametrize("row_offers", [100, 0])
def test_each_difference_has_its_cause(spark, tmp_path, monkeypatch, row_offers):
    monkeypatch.setattr(allocation, "MAX_ROW_OFFERS", row_offers)

    def stored(url, tags, pi):
        return (url, DAY, tags, None, None, None, 1.0, pi, None)

    base = tables(
        spark,
        tmp_path,
        [stored("u", ["a"], 10), stored("v", ["a"], 5), stored("w", [], 10), stored("same", ["c"], 10)],
        [
            write("v", 1, ["pi"], pi=10),  # in time
            write("v", 3, ["pi"], pi=30),
            write("w", 3, ["tags"], tags=["b"]),
            write("new", 4, ["tags", "pi", "pif"], tags=["b"], pi=30, pif=1.0),
        ],
    )
    camp = [{"ord": k, "name": n, "tag": n.lower(), "budget": 100.0} for k, n in enumerate("ABC")]
    spark.createDataFrame(camp, CAMPAIGNS).write.parquet(f"{base}/campaigns.parquet")
    out = past_splits.past_split_job(spark, base, as_of=at(2)).drop("date").collect()
    assert sorted(map(tuple, out)) == [
        ("new", "B", 0.0, 75.0, 75.0, "tags"),
        ("same", "C", 100.0, 100.0, 0.0, None),
        ("u", "A", 50.0, 25.0, -25.0, "total"),
        ("v", "A", 50.0, 75.0, 25.0, "weight"),
        ("w", "B", 0.0, 25.0, 25.0, "tags"),
    ]
