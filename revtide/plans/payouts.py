"""What sites earned, the statement that publishers are paid by, and corrections of payouts after late writes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revtide.functions.columns import micros
from revtide.operators.allocation import allocate
from revtide.operators.feed import merge_cells, normalised_writes, reduce_writes
from revtide.plans.common import CLEAN_URL_STATS_SQL, campaigns, split_input
from revtide.plans.feed import MAX_BROADCAST_DATES, _cutoff_col, _merge_sql, default_cutoff
from revtide.plans.revenue import _SPLIT_SQL, _split_sql
from revtide.schema import CAMPAIGN_PREFIX, KEY
from revtide.sources.tables import materialize, read_table, small_side
from revtide.sources.url_stats import in_range, load_url_stats

RANGE = ["range_start", "range_end"]


def site(url: str | Column = "url") -> Column:
    """Host of a url in lower case, without user name or port; '' for one without ``://``."""
    u = F.col(url) if isinstance(url, str) else url
    authority = F.regexp_extract(u, "^.*?://([^/?#]*)", 1)
    return F.lower(F.regexp_replace(F.regexp_replace(authority, "^.*@", ""), ":[0-9]*$", ""))


def site_payouts(split: DataFrame) -> DataFrame:
    """Per site of the rows of a budget split: pages, page-days, and revenue from campaigns and other sources.

    Only what this split paid counts for campaigns; entries that earlier ones
    left count nowhere.  Rows are summed per page first, so that a site with a
    large share of all rows is spread over many tasks.
    """
    paid = F.aggregate("paid", F.lit(0.0), lambda total, p: total + F.coalesce(p["share"], F.lit(0.0)))
    others = F.map_values(F.map_filter("revs", lambda source, _value: ~source.startswith(CAMPAIGN_PREFIX)))
    other = F.aggregate(others, F.lit(0.0), lambda total, v: total + F.coalesce(v, F.lit(0.0)))
    pages = split.select("url", paid.alias("paid"), other.alias("other")).groupBy("url").agg(
        F.count(F.lit(1)).alias("days"), F.sum("paid").alias("paid"), F.sum("other").alias("other")
    )
    return pages.groupBy(site().alias("site")).agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum("days").cast("bigint").alias("page_days"),
        F.sum("paid").alias("campaign_revenue"),
        F.sum("other").alias("other_revenue"),
        (F.sum("paid") + F.sum("other")).alias("due"),
    )


def site_payout_job(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    """Per site, what its pages earned in a range from campaigns and from other sources."""
    rows = split_input(spark, base_dir, start, end, columns=(*KEY, "tags", "revs", "pi", "pif"))
    return site_payouts(allocate(spark, rows, campaigns(spark, base_dir), by=("date",)))


def current_statements(statements: DataFrame) -> DataFrame:
    """The statement stored last for each range."""
    newest = statements.groupBy(*RANGE).agg(F.max("settled_at").alias("settled_at"))
    return statements.join(F.broadcast(newest), [*RANGE, "settled_at"], "left_semi")


def payout_corrections(spark: SparkSession, stored: DataFrame, writes: DataFrame, camp: DataFrame, settled: dt.datetime) -> DataFrame:
    """Per (campaign name, url): what was ``paid`` with the writes up to ``settled``, what is ``due`` with all, and the difference.

    Days are split on their own, so only those written to after ``settled``
    are split twice; the others count for both sides.  A naive ``settled`` is UTC.
    """
    late = F.col("written_at") > _cutoff_col(settled)
    dates = small_side(spark, writes.where(late).select("date").distinct(), "late-dates", MAX_BROADCAST_DATES)

    def payments(stored: DataFrame, writes: DataFrame) -> DataFrame:
        merged = merge_cells(load_url_stats(stored), reduce_writes(normalised_writes(writes)))[0]
        merged = materialize(spark, merged.select(*KEY, "tags", "revs", "pi", "pif"), "merged")
        split = allocate(spark, merged, camp, by=("date",))
        return split.select("date", "url", F.explode("paid").alias("p")).select("date", "url", "p.name", "p.share")

    nothing = F.lit(0.0)
    now = payments(stored, writes).join(dates.withColumn("late", F.lit(True)), "date", "left")
    now = now.select("name", "url", F.when(F.col("late"), nothing).otherwise(F.col("share")).alias("paid"), F.col("share").alias("due"))
    then = payments(stored.join(dates, "date", "left_semi"), writes.where(~late).join(dates, "date", "left_semi"))
    then = then.select("name", "url", F.col("share").alias("paid"), nothing.alias("due"))
    sides = now.unionByName(then).groupBy("name", "url").agg(F.sum("paid").alias("paid"), F.sum("due").alias("due"))
    return sides.withColumn("correction", micros(F.col("due") - F.col("paid")) / 1_000_000)


def utc_stamp(at: dt.datetime) -> str:
    """A time as part of a table's name; a naive one is UTC."""
    return (at if at.tzinfo is None else at.astimezone(dt.timezone.utc)).strftime("%Y%m%dT%H%M%S.%f")


def payout_corrections_job(spark: SparkSession, base_dir: str, start=None, end=None, settled: dt.datetime | None = None) -> DataFrame:
    """What each campaign over- (negative) or underpaid each page in a range settled at a given time, before later writes.

    ``settled`` defaults to 00:00 UTC after the latest day that the feed names.
    """
    stored, writes = (in_range(read_table(spark, base_dir, t), start, end) for t in ("url_stats", "stat_updates"))
    at = default_cutoff(spark, base_dir) if settled is None else settled
    return payout_corrections(spark, stored, writes, campaigns(spark, base_dir), at)


# Reference SQL (DuckDB) for the tests, over every stored day; hosts are found by splitting.
SITE_PAYOUT_SQL = (
    "WITH "
    + CLEAN_URL_STATS_SQL
    + ", scope AS (SELECT * FROM clean), "
    + _SPLIT_SQL
    + """,
p AS (SELECT url, date, sum(v) AS paid FROM paid GROUP BY ALL),
o AS (SELECT url, date, sum(e.value) AS other FROM old WHERE NOT starts_with(e.key, 'cp_') GROUP BY ALL),
rows AS (
  SELECT r.url, coalesce(p.paid, 0.0) AS paid, coalesce(o.other, 0.0) AS other,
    CASE WHEN contains(r.url, '://')
         THEN lower(split_part(split_part(split_part(split_part(substr(r.url, strpos(r.url, '://') + 3), '/', 1), '?', 1), '#', 1), ':', 1))
         ELSE '' END AS site
  FROM scope r LEFT JOIN p ON p.url = r.url AND p.date = r.date LEFT JOIN o ON o.url = r.url AND o.date = r.date)
SELECT site, count(DISTINCT url) AS pages, count(*) AS page_days, sum(paid) AS campaign_revenue, sum(other) AS other_revenue,
       sum(paid) + sum(other) AS due
FROM rows GROUP BY site
"""
)

_PAYMENTS_SQL = (
    _merge_sql().removeprefix("WITH ")
    + """, scope AS (SELECT * FROM mclean),
tot AS (SELECT date, tag, sum(w) AS total FROM (SELECT date, unnest(tags) AS tag, w FROM scope) GROUP BY ALL), """
    + _split_sql("scope", "tot")
    + "SELECT name, url, sum(v) AS payout FROM paid GROUP BY name, url"
)

# Settled after the latest day of the feed.
PAYOUT_CORRECTIONS_SQL = (
    """WITH due AS (WITH """
    + _PAYMENTS_SQL
    + """), paid AS (WITH stat_updates AS (
  SELECT * FROM main.stat_updates
  WHERE written_at <= (SELECT CAST(max(date) + INTERVAL 1 DAY AS TIMESTAMPTZ) FROM main.stat_updates)), """
    + _PAYMENTS_SQL
    + """)
SELECT coalesce(d.name, p.name) AS name, coalesce(d.url, p.url) AS url, coalesce(p.payout, 0.0) AS paid, coalesce(d.payout, 0.0) AS due,
       floor((coalesce(d.payout, 0.0) - coalesce(p.payout, 0.0)) * 1000000 + 0.5) / 1000000 AS correction
FROM due d FULL JOIN paid p ON p.name = d.name AND p.url = d.url"""
)
