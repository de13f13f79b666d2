"""Sketch-based reach, weight quantiles and heavy hitters, plus a tag-total forecast."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revtide.operators.tags import tag_weights, tag_totals
from revtide.plans.common import CLEAN_URL_STATS_SQL, stats_rows
from revtide.sources.tables import materialize, read_table
from revtide.sources.url_stats import in_range

# percentile_approx accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_urls_per_tag(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    """Distinct urls per (date, tag); untagged rows count nowhere.

    The loaded statistics hold one row per (url, date) and each row's tags
    are a set, so the urls carrying a tag on a date are exactly that date's
    rows carrying it.  The count is therefore exact and costs one partially
    aggregated counter per (date, tag); a distinct-count sketch would ship a
    register array per group from every task and still only estimate.
    """
    rows = stats_rows(spark, base_dir, start, end)
    per_tag = tag_weights(rows, keep=("date",), untagged_weight=None)
    return per_tag.groupBy("date", "tag").agg(F.count(F.lit(1)).cast("double").alias("urls_estimate"))


def approx_weight_quantiles(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    """Per tag: rows, and approximate 50th, 90th and 99th percentiles of row weight."""
    rows = stats_rows(spark, base_dir, start, end)
    per_tag = tag_weights(rows, keep=(), untagged_weight=None)
    q = F.percentile_approx("weight", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    g = per_tag.groupBy("tag").agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
    return g.select("tag", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_top_urls(spark: SparkSession, base_dir: str, start=None, end=None, share: float = 0.01) -> DataFrame:
    """Urls holding more than ``share`` of all impressions of the range, with their totals.

    Per-url sums aggregate partially in every task, so a url holding a large
    part of all rows costs one row per task on the wire; the grand total is
    a single scalar.  The totals are exact, which is within any error bound.
    """
    rows = stats_rows(spark, base_dir, start, end)
    pi = F.coalesce(F.col("pi").cast("double"), F.lit(0.0))
    per_url = materialize(spark, rows.groupBy("url").agg(F.sum(pi).alias("pi_estimate")), "url-totals")
    total = per_url.agg(F.sum("pi_estimate")).first()[0] or 0.0
    return per_url.where(F.col("pi_estimate") > F.lit(share * total))


def forecast_tag_totals(
    spark: SparkSession, base_dir: str, horizon: int = 7, window: int = 28, end=None
) -> DataFrame:
    """Next days' tag totals, shaped like ``tag_totals``: one row per tag and forecast day.

    They stand in as denominators of the budget split before a day is
    complete, so they answer "how much weight has this tag on a day that
    carries it": the upper quartile of the tag's last ``window`` daily totals
    above 0, however long ago, the same for every forecast day.  It leans
    high because a denominator that is too low overspends a budget without
    limit, while one too high leaves part of it.  A tag that never had
    weight gets 0.  History ends at the latest stored day, or before
    ``end``.
    """
    last = in_range(read_table(spark, base_dir, "url_stats"), None, end).agg(F.max("date")).first()[0]
    if last is None:
        raise ValueError("no history to forecast from")
    totals = tag_totals(stats_rows(spark, base_dir, None, end), by=("date",))
    weighty = F.col("pi") > 0
    newest_first = Window.partitionBy("tag", weighty).orderBy(F.col("date").desc())
    recent = totals.withColumn("nth", F.row_number().over(newest_first))
    level = recent.groupBy("tag").agg(
        F.coalesce(F.percentile(F.when(weighty & (F.col("nth") <= window), F.col("pi")), 0.75), F.lit(0.0)).alias("pi")
    )
    ahead = F.array(*[F.lit(last + dt.timedelta(days=i)) for i in range(1, horizon + 1)])
    return level.select("tag", F.explode(ahead).alias("date"), "pi")


# Reference SQL (DuckDB) of the exact reach counts and heavy hitters, for the tests.
APPROX_DISTINCT_URLS_PER_TAG_SQL = (
    "WITH "
    + CLEAN_URL_STATS_SQL
    + """SELECT date, tag, CAST(count(DISTINCT url) AS DOUBLE) AS urls_estimate
    FROM (SELECT url, date, unnest(tags) AS tag FROM clean) GROUP BY ALL"""
)

APPROX_TOP_URLS_SQL = (
    "WITH "
    + CLEAN_URL_STATS_SQL
    + """, u AS (SELECT url, sum(coalesce(CAST(pi AS DOUBLE), 0.0)) AS pi_estimate FROM clean GROUP BY url)
    SELECT url, pi_estimate FROM u WHERE pi_estimate > 0.01 * (SELECT sum(pi_estimate) FROM u)"""
)
