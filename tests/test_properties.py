"""Laws of the budget split, a brute-force comparison on random rows, and plan shapes."""

import contextlib
import datetime as dt
import io
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from revtide.operators.allocation import allocate
from revtide.plans import revenue
from revtide.schema import CAMPAIGNS, URL_STATS
from revtide.sources.url_stats import load_url_stats
from tests.conftest import data_dir

D1, D2 = dt.date(2025, 10, 1), dt.date(2025, 10, 2)


def test_spent_equals_budget_when_weight(spark):
    base = data_dir("sf0.01")
    budgets = {r["ord"]: r["budget"] for r in spark.read.parquet(f"{base}/campaigns.parquet").collect()}
    for r in revenue.campaign_daily_spend(spark, base).collect():
        if r["total_weight"] > 0:
            assert math.isclose(r["spent"], budgets[r["ord"]], rel_tol=1e-9, abs_tol=1e-9)
        else:
            assert r["spent"] == 0.0


def test_range_is_union_of_days(spark):
    base = data_dir("sf0.01")
    days = [dt.date(2025, 10, 1) + dt.timedelta(days=i) for i in range(3)]
    rng = revenue.range_revenue_job(spark, base, days[0], days[-1] + dt.timedelta(days=1))
    got = {(r["url"], r["date"]): r["rev"] for r in rng.collect()}
    want = {}
    for d in days:
        want.update({(r["url"], r["date"]): r["rev"] for r in revenue.daily_revenue_job(spark, base, d).collect()})
    assert got == want


def test_shuffle_partitioning_has_no_effect(spark):
    base = data_dir("odd")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        out = []
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            out.append(sorted((r["url"], r["date"], r["rev"]) for r in revenue.range_revenue_job(spark, base).collect()))
        assert out[0] == out[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


# Random small inputs: a few urls, two days, tags from a small odd vocabulary.
TAGS = ["t", "u", "T", " t", "invalid"]
row_st = st.tuples(
    st.sampled_from(["a", "b", "c", "A"]),
    st.sampled_from([D1, D2]),
    st.one_of(st.none(), st.lists(st.sampled_from(TAGS), max_size=3)),
    st.one_of(st.none(), st.dictionaries(st.sampled_from(["direct", "cp_x", "cp_old"]), st.one_of(st.none(), st.floats(-5, 5)), max_size=2)),
    st.one_of(st.none(), st.integers(0, 50)),
    st.one_of(st.none(), st.sampled_from([0.5, 1.0, 2.0])),
)
camp_st = st.lists(
    st.tuples(st.sampled_from(["x", "y", "z"]), st.sampled_from(TAGS), st.sampled_from([0.0, 0.1, 10.0, 75.5])),
    min_size=1,
    max_size=4,
)


def brute_force(rows, camps):
    """The split written directly: per day, per campaign, weight / total * budget."""
    norm = {}
    for url, d, tags, revs, pi, pif in rows:
        norm.setdefault((url, d), set()).add((tuple(sorted(set(tags or []))), tuple(sorted((revs or {}).items())), pi, pif))
    clean = {k: next(iter(v)) for k, v in norm.items() if len(v) == 1}
    weight = {k: (v[2] * v[3] if v[2] is not None and v[3] is not None else 0.0) for k, v in clean.items()}
    out = {}
    for (url, d), (tags, revs, _pi, _pif) in clean.items():
        m = dict(revs)
        winners = {}
        for ordv, (name, tag, budget) in enumerate(camps):
            if tag in tags:
                total = sum(weight[k] for k, v in clean.items() if k[1] == d and tag in v[0])
                winners["cp_" + name] = 0.0 if total == 0 else weight[(url, d)] / total * budget
        m.update(winners)
        out[(url, d)] = (m, sum(v for v in m.values() if v is not None))
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row_st, min_size=1, max_size=8), camps=camp_st)
def test_split_matches_brute_force(spark, rows, camps):
    df = spark.createDataFrame([(u, d, t, r, None, None, pif, pi, None) for u, d, t, r, pi, pif in rows], URL_STATS)
    cdf = spark.createDataFrame([(i, n, t, b) for i, (n, t, b) in enumerate(camps)], CAMPAIGNS)
    got = {(r["url"], r["date"]): (r["revs"], r["rev"]) for r in allocate(spark, load_url_stats(df).rows, cdf).collect()}
    want = brute_force(rows, camps)
    assert got.keys() == want.keys()
    for k, (m, rev) in want.items():
        gm, grev = got[k]
        assert gm.keys() == m.keys()
        for key in m:
            assert (gm[key] is None and m[key] is None) or math.isclose(gm[key], m[key], rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(grev, rev, rel_tol=1e-9, abs_tol=1e-9)


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_daily_plan_shape(spark):
    from revtide.plans.common import stats_rows

    base = data_dir("sf0.01")
    day = dt.date(2025, 10, 3)
    loader = _plan(stats_rows(spark, base, day, day + dt.timedelta(days=1)))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2025-10-03), LessThan(date,2025-10-04)]" in loader
    assert loader.count("hashpartitioning(url") == 1
    split = _plan(revenue.daily_revenue_job(spark, base, day))
    assert "BroadcastHashJoin" in split and "SortMergeJoin" not in split
    assert "EvalPython" not in split and "MapInPandas" not in split
    # the split reads the day's loaded rows once written, and shuffles nothing
    assert "hashpartitioning" not in split


def test_statement_spent_equals_budget_due(spark):
    rows = revenue.campaign_statement(spark, data_dir("sf0.01")).collect()
    assert rows
    for r in rows:
        assert math.isclose(r["spent"], r["budget_due"], rel_tol=1e-9, abs_tol=1e-9)
        assert r["paying_days"] >= 0 and r["matched_rows"] >= 0
