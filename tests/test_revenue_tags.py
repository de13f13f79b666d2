"""Budget split and tag reports against their reference SQL, at two scales."""

import pytest

from revtide.plans import common, revenue, tags
from tests.conftest import data_dir
from tests.oracle import assert_same, duck

CASES = [
    (common.load_url_stats, common.LOAD_URL_STATS_SQL),
    (tags.tag_weights, tags.TAG_WEIGHTS_SQL),
    (tags.tag_totals_daily, tags.TAG_TOTALS_DAILY_SQL),
    (tags.save_tag_totals_job, tags.SAVE_TAG_TOTALS_SQL),
    (tags.tag_totals_undated, tags.TAG_TOTALS_UNDATED_SQL),
    (tags.tag_totals_weekly, tags.TAG_TOTALS_WEEKLY_SQL),
    (tags.tag_row_counts, tags.TAG_ROW_COUNTS_SQL),
    (tags.tag_pair_counts, tags.TAG_PAIR_COUNTS_SQL),
    (tags.tag_weight_shares, tags.TAG_WEIGHT_SHARES_SQL),
    (tags.untagged_rows, tags.UNTAGGED_ROWS_SQL),
    (tags.rows_with_tag, tags.ROWS_WITH_TAG_SQL),
    (tags.supplied_totals_check, tags.SUPPLIED_TOTALS_CHECK_SQL),
    (tags.tag_totals_audit, tags.TAG_TOTALS_AUDIT_SQL),
    (tags.tag_quality_report, tags.TAG_QUALITY_REPORT_SQL),
    (revenue.daily_revenue_job, revenue.DAILY_REVENUE_SQL),
    (revenue.range_revenue_job, revenue.RANGE_REVENUE_SQL),
    (revenue.daily_revenue_totals, revenue.DAILY_REVENUE_TOTALS_SQL),
    (revenue.top_earning_urls, revenue.TOP_EARNING_URLS_SQL),
    (revenue.recompute_rev, revenue.RECOMPUTE_REV_SQL),
    (revenue.revenue_micros, revenue.REVENUE_MICROS_SQL),
    (revenue.revenue_micros_compat, revenue.REVENUE_MICROS_COMPAT_SQL),
    (revenue.rev_mismatch_audit, revenue.REV_MISMATCH_AUDIT_SQL),
    (revenue.missing_supplied_totals, revenue.MISSING_SUPPLIED_TOTALS_SQL),
    (revenue.unspent_budgets, revenue.UNSPENT_BUDGETS_SQL),
    (revenue.campaign_daily_spend, revenue.CAMPAIGN_DAILY_SPEND_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf, query, sql):
    base = data_dir(sf)
    assert_same(query(spark, base), duck(base), sql, query.__name__)


MORE = [
    (revenue.range_revenue_compat_job, revenue.RANGE_REVENUE_COMPAT_SQL),
    (revenue.undated_revenue_job, revenue.UNDATED_REVENUE_SQL),
    (revenue.supplied_totals_revenue_job, revenue.SUPPLIED_TOTALS_REVENUE_SQL),
    (revenue.campaign_matches, revenue.CAMPAIGN_MATCHES_SQL),
    (revenue.campaign_url_payouts, revenue.CAMPAIGN_URL_PAYOUTS_SQL),
    (revenue.stale_campaign_entries, revenue.STALE_CAMPAIGN_ENTRIES_SQL),
    (revenue.revenue_by_source, revenue.REVENUE_BY_SOURCE_SQL),
    (revenue.revenue_rerun_diff, revenue.REVENUE_RERUN_DIFF_SQL),
    (revenue.campaign_statement, revenue.CAMPAIGN_STATEMENT_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", MORE, ids=[c[0].__name__ for c in MORE])
def test_more_match_reference_sql(spark, sf, query, sql):
    base = data_dir(sf)
    assert_same(query(spark, base), duck(base), sql, query.__name__)
