"""Watching budgets and tag traffic day by day, over full calendars."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revtide.operators.allocation import campaign_table
from revtide.operators.tags import tag_totals
from revtide.plans.common import CLEAN_URL_STATS_SQL, as_date, campaigns, next_day, stats_rows
from revtide.plans.revenue import CAMPAIGN_DAILY_SPEND_SQL, campaign_daily_spend
from revtide.sources.tables import materialize, read_table


def stored_range(spark: SparkSession, base_dir: str, start=None, end=None) -> tuple[dt.date, dt.date] | None:
    """``[start, end)`` with open bounds set by the stored days; None where there is no such day."""
    first, last = read_table(spark, base_dir, "url_stats").agg(F.min("date"), F.max("date")).first()
    if (start is None or end is None) and first is None:
        return None
    low, high = first if start is None else as_date(start), next_day(last) if end is None else as_date(end)
    return (low, high) if low < high else None


def calendar(low: dt.date, high: dt.date):
    """Every day of ``[low, high)``, one row each."""
    return F.explode(F.sequence(F.lit(low), F.date_sub(F.lit(high), 1))).alias("date")


PACING = "date date, ord bigint, name string, spent_to_date double, due_to_date double, pace double, idle_days bigint"


def campaign_pacing(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    """Per campaign and calendar day: budget spent and due since ``start``, their ratio, and days without traffic so far.

    Traffic is weight on the campaign's tag; a pace below 1 with idle days
    means that the tag lost its traffic, not that the split went wrong.
    """
    days = stored_range(spark, base_dir, start, end)
    if days is None:
        return spark.createDataFrame([], PACING)
    spend = campaign_daily_spend(spark, base_dir, *days).select("date", "ord", "total_weight", "spent")
    grid = campaign_table(campaigns(spark, base_dir)).select("ord", "name", "budget", calendar(*days))
    so_far = Window.partitionBy("ord").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    due = F.col("budget") * (F.date_diff("date", F.lit(days[0])) + 1)
    idle = F.coalesce(F.col("total_weight") == 0, F.lit(True))
    out = grid.join(spend, ["date", "ord"], "left").select(
        "date",
        "ord",
        "name",
        F.sum(F.coalesce("spent", F.lit(0.0))).over(so_far).alias("spent_to_date"),
        due.alias("due_to_date"),
        F.sum(idle.cast("bigint")).over(so_far).alias("idle_days"),
    )
    pace = F.when(F.col("due_to_date") != 0, F.col("spent_to_date") / F.col("due_to_date"))
    return out.select("date", "ord", "name", "spent_to_date", "due_to_date", pace.alias("pace"), "idle_days")


def tag_total_anomalies(spark: SparkSession, base_dir: str, start=None, end=None, factor: float = 2.0) -> DataFrame:
    """Days on which a tag's total is over ``factor`` times its forecast, or under a ``factor``-th of it.

    The forecast is the median of the tag's totals on all earlier days of the
    same weekday, from its first day on; days that have statistics but lack
    the tag count as 0, days without any statistics don't count.  Days before
    ``start`` are history too, and later days change nothing.
    """
    days = stored_range(spark, base_dir, start, end)
    if days is None:
        return spark.createDataFrame([], "date date, tag string, pi double, forecast double")
    low, high = days
    totals = materialize(spark, tag_totals(stats_rows(spark, base_dir, None, high)), "tag-totals")
    # A row per tag and day: both are far fewer than pages.
    each_day = F.explode(F.sequence("first", F.date_sub(F.lit(high), 1))).alias("date")
    grid = totals.groupBy("tag").agg(F.min("date").alias("first")).select("tag", each_day)
    held = totals.select("date").distinct().withColumn("held", F.lit(True))
    grid = grid.join(F.broadcast(held), "date", "left").join(totals, ["date", "tag"], "left")
    pi = F.coalesce("pi", F.lit(0.0))
    earlier = Window.partitionBy("tag", F.dayofweek("date")).orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    forecast = F.percentile(F.when(F.col("held"), pi), F.lit(0.5)).over(earlier)
    rows = grid.select("date", "tag", pi.alias("pi"), forecast.alias("forecast")).where(F.col("date") >= F.lit(low))
    return rows.where((F.col("pi") > factor * F.col("forecast")) | (factor * F.col("pi") < F.col("forecast")))


# Reference SQL (DuckDB) for the tests, over every stored day.
CAMPAIGN_PACING_SQL = f"""
WITH s AS ({CAMPAIGN_DAILY_SPEND_SQL}),
r AS (SELECT min(date) AS lo, max(date) AS hi FROM url_stats),
g AS (SELECT c.*, CAST(unnest(generate_series(r.lo, r.hi, INTERVAL 1 DAY)) AS DATE) AS date, r.lo FROM campaigns c, r)
SELECT g.date, g.ord, g.name, sum(coalesce(s.spent, 0.0)) AS spent_to_date, any_value(g.budget) * (date_diff('day', any_value(g.lo), g.date) + 1) AS due_to_date,
  CASE WHEN any_value(g.budget) <> 0
       THEN sum(coalesce(s.spent, 0.0)) / (any_value(g.budget) * (date_diff('day', any_value(g.lo), g.date) + 1)) END AS pace,
  count(*) FILTER (coalesce(s.total_weight, 0.0) = 0) AS idle_days
FROM g JOIN (SELECT ord, date AS past FROM g) p ON p.ord = g.ord AND p.past <= g.date
LEFT JOIN s ON s.ord = g.ord AND s.date = p.past
GROUP BY g.date, g.ord, g.name
"""

TAG_TOTAL_ANOMALIES_SQL = (
    "WITH "
    + CLEAN_URL_STATS_SQL
    + """,
t AS (SELECT date, tag, sum(w) AS pi FROM (
        SELECT date, unnest(tags) AS tag, w FROM clean UNION ALL SELECT date, 'invalid', 1.0 FROM clean WHERE len(tags) = 0) GROUP BY ALL),
d AS (SELECT DISTINCT date FROM clean),
f AS (SELECT tag, min(date) AS first FROM t GROUP BY tag),
target AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM url_stats),
h AS (
  SELECT target.date, f.tag, median(coalesce(t.pi, 0.0)) AS forecast
  FROM target JOIN d ON d.date < target.date AND date_diff('day', d.date, target.date) % 7 = 0
  JOIN f ON f.first <= d.date LEFT JOIN t ON t.date = d.date AND t.tag = f.tag GROUP BY ALL)
SELECT h.date, h.tag, coalesce(t.pi, 0.0) AS pi, h.forecast FROM h LEFT JOIN t ON t.date = h.date AND t.tag = h.tag
WHERE coalesce(t.pi, 0.0) > 2 * h.forecast OR 2 * coalesce(t.pi, 0.0) < h.forecast
"""
)
