"""A past budget split redone from the dated history, next to today's, with the cause of each difference."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtide.functions.columns import micros, weight
from revtide.operators.allocation import allocate
from revtide.plans.common import campaigns, stats
from revtide.plans.feed import _cutoff_col, default_cutoff
from revtide.plans.history import STAT_HISTORY_SQL, dated_states, stat_history
from revtide.schema import KEY
from revtide.sources.tables import materialize, read_table
from revtide.sources.url_stats import in_range, split_versions


def states_then_and_now(history: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The state of each page-day at ``as_of`` (``side`` is ``then``) and its last one (``now``); one state can be both."""
    at = _cutoff_col(as_of)
    last = F.col("valid_to").isNull()
    held = (F.col("valid_from").isNull() | (F.col("valid_from") <= at)) & (last | (F.col("valid_to") > at))
    sides = F.array_compact(F.array(F.when(held, F.lit("then")), F.when(last, F.lit("now"))))
    no_revenue = F.create_map().cast("map<string,double>").alias("revs")
    return history.select(*KEY, F.explode(sides).alias("side"), "tags", "pif", "pi", no_revenue)


def past_split(spark: SparkSession, history: DataFrame, camp: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per (date, url, campaign name): what the split paid with the writes up to ``as_of``, and what it pays now.

    ``cause`` says why the two differ by a millionth or more: ``tags`` where
    the page is paid at only one of the times, or for another of its tags;
    ``weight`` where its own weighted impressions changed; ``total`` where only
    those of other pages did.  Campaigns have no history, so both sides use
    today's.  A naive ``as_of`` is UTC.
    """
    rows = materialize(spark, states_then_and_now(history, as_of), "then-and-now")
    split = allocate(spark, rows, camp, by=("date", "side"))
    paid = split.select("date", "url", "side", weight().alias("w"), F.explode("paid").alias("p"))
    sides = paid.groupBy("date", "url", F.col("p.name").alias("name")).agg(
        *[F.max(F.when(F.col("side") == side, F.struct("p.share", "p.ord", "w"))).alias(side) for side in ("then", "now")]
    )
    shares = {side: F.coalesce(F.col(f"{side}.share"), F.lit(0.0)) for side in ("then", "now")}
    changed = micros(shares["now"] - shares["then"])
    cause = (
        F.when(changed == 0, F.lit(None))
        .when(~F.col("then.ord").eqNullSafe(F.col("now.ord")), F.lit("tags"))
        .when(F.col("then.w") != F.col("now.w"), F.lit("weight"))
        .otherwise(F.lit("total"))
    )
    return sides.select(
        "date", "url", "name", shares["then"].alias("paid_then"), shares["now"].alias("paid_now"),
        (changed / 1_000_000).alias("change"), cause.alias("cause"),
    )


def past_split_job(spark: SparkSession, base_dir: str, start=None, end=None, as_of: dt.datetime | None = None) -> DataFrame:
    """The budget splits of a range as they stood at a given time, against today's, with the cause of each difference.

    ``as_of`` defaults to 00:00 UTC after the latest day that the feed names.
    """
    at = default_cutoff(spark, base_dir) if as_of is None else as_of
    stored = split_versions(in_range(stats(spark, base_dir).per_key, start, end))
    history = stat_history(dated_states(stored, in_range(read_table(spark, base_dir, "stat_updates"), start, end)))
    return past_split(spark, history, campaigns(spark, base_dir), at)


# Reference SQL (DuckDB) for the tests, over every stored day.
PAST_SPLIT_SQL = (
    "WITH h AS ("
    + STAT_HISTORY_SQL
    + """),
cut AS (SELECT CAST(max(date) + INTERVAL 1 DAY AS TIMESTAMPTZ) AS t FROM stat_updates),
s AS (
  SELECT 'then' AS side, h.*, coalesce(CAST(pi AS DOUBLE) * pif, 0.0) AS w FROM h, cut
  WHERE coalesce(valid_from <= t, true) AND coalesce(valid_to > t, true)
  UNION ALL SELECT 'now', h.*, coalesce(CAST(pi AS DOUBLE) * pif, 0.0) FROM h WHERE valid_to IS NULL),
tot AS (SELECT side, date, tag, sum(w) AS total FROM (SELECT side, date, unnest(tags) AS tag, w FROM s) GROUP BY ALL),
hit AS (
  SELECT s.side, s.date, s.url, c.name, c.ord, s.w, CASE WHEN t.total = 0 THEN 0.0 ELSE s.w / t.total * c.budget END AS v
  FROM s JOIN campaigns c ON list_contains(s.tags, c.tag) JOIN tot t ON t.side = s.side AND t.date = s.date AND t.tag = c.tag),
p AS (SELECT side, date, url, name, max(ord) AS ord, max(w) AS w, arg_max(v, ord) AS v FROM hit GROUP BY side, date, url, name),
j AS (
  SELECT date, url, name, coalesce(a.v, 0.0) AS paid_then, coalesce(b.v, 0.0) AS paid_now,
         floor((coalesce(b.v, 0.0) - coalesce(a.v, 0.0)) * 1000000 + 0.5) / 1000000 AS change,
         a.ord IS DISTINCT FROM b.ord AS other_tags, a.w <> b.w AS other_weight
  FROM (FROM p WHERE side = 'then') a FULL JOIN (FROM p WHERE side = 'now') b USING (date, url, name))
SELECT date, url, name, paid_then, paid_now, change,
       CASE WHEN change = 0 THEN NULL WHEN other_tags THEN 'tags' WHEN other_weight THEN 'weight' ELSE 'total' END AS cause
FROM j
"""
)
