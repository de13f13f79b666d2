"""Revenue kept in tables: published copies of it, and entries that no campaign pays any more."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtide.functions.columns import empty_if_null, sum_values
from revtide.plans.audit import CLEAN_TABLE_SQL
from revtide.plans.common import CLEAN_URL_STATS_SQL, campaigns, stats, stats_rows
from revtide.plans.revenue import _RANGE_PREFIX, _split_sql, range_revenue_job
from revtide.schema import CAMPAIGN_PREFIX, COLLECTION_TYPES, KEY, URL_STATS_COLUMNS
from revtide.sources.tables import small_side
from revtide.sources.upsert import upsert_columns
from revtide.sources.url_stats import LoadedStats, in_range

REVENUE_COLUMNS = ["revs", "rev", "rev_micros"]
# Campaign names above which they are joined by shuffle instead of broadcast.
MAX_BROADCAST_NAMES = 1_000_000


def published(output: LoadedStats, split: DataFrame) -> DataFrame:
    """Rows of an output table after taking the revenue of ``split`` by key; its conflicting keys are left out."""
    writable = split.join(output.conflict_keys, KEY, "left_anti")
    merged = upsert_columns(output.rows, writable, KEY, REVENUE_COLUMNS)
    filled = {c: empty_if_null(c, kind) for c, kind in COLLECTION_TYPES.items()}
    return merged.withColumns(filled).select(*URL_STATS_COLUMNS, "rev_micros")


def publish_revenue_job(spark: SparkSession, base_dir: str, start=None, end=None, output: str = "stats_archive") -> DataFrame:
    """Rows of a range of table ``output`` once it holds the revenue of a budget split over the live statistics."""
    held = stats(spark, base_dir, output)
    in_scope = LoadedStats(in_range(held.rows, start, end), in_range(held.conflict_keys, start, end), held.per_key)
    return published(in_scope, range_revenue_job(spark, base_dir, start, end))


def without_stale_entries(spark: SparkSession, rows: DataFrame, camp: DataFrame) -> DataFrame:
    """``url, date, revs, rev`` of the rows that hold campaign revenue which no campaign pays any more, without it.

    An entry is paid if some campaign has its name and a tag of the row.
    """
    payers = camp.groupBy(F.concat(F.lit(CAMPAIGN_PREFIX), "name").alias("entry")).agg(F.collect_set("tag").alias("payer_tags"))
    payers = small_side(spark, payers, "payers", MAX_BROADCAST_NAMES)
    entries = F.filter(F.map_keys("revs"), lambda source: source.startswith(CAMPAIGN_PREFIX))
    held = rows.select(*KEY, "tags", F.map_entries("revs").alias("revs"), F.explode(entries).alias("entry")).join(payers, "entry", "left")
    stale = held.where(~F.coalesce(F.arrays_overlap("tags", "payer_tags"), F.lit(False)))
    stale = stale.groupBy(*KEY, "revs").agg(F.collect_set("entry").alias("stale"))
    left = F.filter("revs", lambda e: ~F.array_contains("stale", e["key"]))
    return stale.select(*KEY, F.map_from_entries(left).alias("revs")).withColumn("rev", sum_values("revs"))


def clear_stale_revenue_job(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    """Rows of a range that hold revenue of campaigns which no longer pay them, without it and with their new total."""
    return without_stale_entries(spark, stats_rows(spark, base_dir, start, end), campaigns(spark, base_dir))


# Reference SQL (DuckDB) for the tests, over every stored day.
PUBLISH_REVENUE_SQL = (
    _RANGE_PREFIX
    + CLEAN_TABLE_SQL.format(t="stats_archive")
    + ", "
    + _split_sql("scope", "tot")
    + """, src AS (
  SELECT * FROM split s WHERE NOT EXISTS (
    SELECT 1 FROM d_stats_archive d WHERE d.url = s.url AND d.date = s.date
      AND NOT EXISTS (SELECT 1 FROM c_stats_archive c WHERE c.url = d.url AND c.date = d.date)))
SELECT coalesce(s.url, a.url) AS url, coalesce(s.date, a.date) AS date, coalesce(a.tags, []::VARCHAR[]) AS tags,
       CASE WHEN s.url IS NULL THEN map_from_entries(a.revs_e) ELSE s.revs END AS revs,
       CASE WHEN s.url IS NULL THEN a.rev ELSE s.rev END AS rev, a.pic, a.pif, a.pi,
       map_from_entries(coalesce(a.counts_e, [])) AS counts, CAST(floor(s.rev * 1000000 + 0.5) AS BIGINT) AS rev_micros
FROM src s FULL JOIN c_stats_archive a ON a.url = s.url AND a.date = s.date
"""
)

CLEAR_STALE_REVENUE_SQL = (
    "WITH "
    + CLEAN_URL_STATS_SQL
    + """, e AS (SELECT url, date, tags, unnest(revs_e) AS e FROM clean),
f AS (SELECT url, date, e, starts_with(e.key, 'cp_') AND NOT EXISTS (
        SELECT 1 FROM campaigns c WHERE 'cp_' || c.name = e.e.key AND list_contains(e.tags, c.tag)) AS stale FROM e)
SELECT url, date, map_from_entries(coalesce(list(e ORDER BY e.key) FILTER (NOT stale), [])) AS revs,
       coalesce(sum(e.value) FILTER (NOT stale), 0.0) AS rev
FROM f GROUP BY url, date HAVING bool_or(stale)
"""
)
