"""Approximate reports checked against exact answers computed in pandas."""

import datetime as dt
import math

import pandas as pd

from revtide.plans import approx
from revtide.plans.common import stats
from tests.conftest import data_dir


def _clean(spark, base):
    pdf = stats(spark, base).rows.select("url", "date", "tags", "pi", "pif").toPandas()
    pdf["w"] = (pdf["pi"].astype("float64") * pdf["pif"]).fillna(0.0)
    return pdf.explode("tags").dropna(subset=["tags"]).rename(columns={"tags": "tag"})


def test_distinct_urls_within_bound(spark):
    base = data_dir("sf0.01")
    exact = _clean(spark, base).groupby(["date", "tag"])["url"].nunique()
    got = {(r["date"], r["tag"]): r["urls_estimate"] for r in approx.approx_distinct_urls_per_tag(spark, base).collect()}
    assert set(got) == set(exact.index)
    for k, n in exact.items():
        assert abs(got[k] - n) <= (1 if n < 50 else 0.02 * n), (k, n, got[k])


def test_weight_quantiles_ranks_within_bound(spark):
    base = data_dir("sf0.01")
    pdf = _clean(spark, base)
    got = {r["tag"]: r for r in approx.approx_weight_quantiles(spark, base).collect()}
    for tag, grp in pdf.groupby("tag"):
        ws = sorted(grp["w"])
        n = len(ws)
        assert got[tag]["rows"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[tag][col]
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(ws) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9, (tag, q)


def test_top_urls_within_bound(spark):
    base = data_dir("sf0.01")
    pdf = stats(spark, base).rows.select("url", "pi").toPandas()
    pdf["pi"] = pdf["pi"].fillna(0).astype("float64")
    per_url = pdf.groupby("url")["pi"].sum()
    total, phi = per_url.sum(), 0.01
    got = {r["url"]: r["pi_estimate"] for r in approx.approx_top_urls(spark, base).collect()}
    for url, t in per_url.items():
        if t > 1.1 * phi * total:
            assert url in got
        if t < 0.9 * phi * total:
            assert url not in got
    for url, est in got.items():
        assert abs(est - per_url[url]) <= 0.1 * phi * total


def _daily_totals(spark, base):
    from revtide.plans import tags

    t = tags.tag_totals_daily(spark, base).toPandas()
    p = t.pivot_table(index="date", columns="tag", values="pi", aggfunc="sum").sort_index()
    return p.reindex(pd.date_range(p.index.min(), p.index.max()).date).fillna(0.0)


def test_forecast_is_upper_quartile_of_days_with_weight(spark):
    base = data_dir("sf0.01")
    out = approx.forecast_tag_totals(spark, base, horizon=7, window=28).toPandas()
    p = _daily_totals(spark, base)
    assert list(out.columns) == ["tag", "date", "pi"]
    assert set(out["tag"]) == set(p.columns) and len(out) == 7 * len(p.columns)
    for tag, grp in out.groupby("tag"):
        days = p[tag][p[tag] > 0].iloc[-28:]
        assert math.isclose(grp["pi"].iloc[0], float(days.quantile(0.75)) if len(days) else 0.0, rel_tol=1e-9)
        assert grp["pi"].nunique() == 1


def test_forecast_spends_budgets_better_on_held_out_weeks(spark):
    """The part of each due budget spent wrongly, against the last day's totals and a median over all days."""
    base = data_dir("sf0.01")
    p = _daily_totals(spark, base).drop(columns=["invalid"], errors="ignore")
    last = p.index[-1]

    def misspent(actual, forecast):
        return min(1.0, abs(actual / forecast - 1.0)) if forecast > 0 else 1.0

    wrong = {"forecast": 0.0, "last day": 0.0, "median of all days": 0.0}
    for weeks_back in (1, 2, 3):
        cut = last - dt.timedelta(days=7 * weeks_back - 1)
        level = approx.forecast_tag_totals(spark, base, horizon=1, end=cut).toPandas().set_index("tag")["pi"]
        before = p.loc[[d for d in p.index if d < cut]]
        for day in [d for d in p.index if cut <= d < cut + dt.timedelta(days=7)]:
            for tag, actual in p.loc[day].items():
                if actual > 0:
                    wrong["forecast"] += misspent(actual, level.get(tag, 0.0))
                    wrong["last day"] += misspent(actual, before[tag].iloc[-1])
                    wrong["median of all days"] += misspent(actual, before[tag].iloc[-28:].median())
    assert wrong["forecast"] < min(wrong["last day"], wrong["median of all days"]), wrong
