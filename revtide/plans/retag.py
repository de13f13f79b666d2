"""Repairs of stored tags: page-days that lost theirs, and tags written in several spellings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revtide.plans.common import CLEAN_URL_STATS_SQL, split_input, stats
from revtide.schema import ENRICHED_TAG, KEY
from revtide.sources.tables import small_side
from revtide.sources.url_stats import in_range

# Spellings above which they are joined by shuffle instead of broadcast.
MAX_BROADCAST_SPELLINGS = 1_000_000
# (?U): Unicode white space.
OUTER_SPACE = r"(?U)^\s+|\s+\z"


def filled_tags(rows: DataFrame) -> DataFrame:
    """``url, date, tags, tags_from`` of the untagged rows whose url has a tagged day.

    Tags come from the latest earlier tagged day or, without one, from the
    earliest later one.  The enrichment marker is no tag: it isn't passed on,
    and a row that has it keeps it.
    """
    marker = F.array(F.lit(ENRICHED_TAG))
    days = rows.select(*KEY, F.array_except("tags", marker).alias("own"), F.array_intersect("tags", marker).alias("marker"))
    own_days = Window.partitionBy("url").orderBy("date")
    tagged = F.when(F.size("own") > 0, F.struct("own", "date"))
    before = F.last(tagged, ignorenulls=True).over(own_days.rowsBetween(Window.unboundedPreceding, -1))
    after = F.first(tagged, ignorenulls=True).over(own_days.rowsBetween(1, Window.unboundedFollowing))
    found = days.select(*KEY, "own", "marker", F.coalesce(before, after).alias("nearest"))
    return found.where((F.size("own") == 0) & F.col("nearest").isNotNull()).select(
        *KEY, F.array_sort(F.array_union("nearest.own", "marker")).alias("tags"), F.col("nearest.date").alias("tags_from")
    )


def fill_missing_tags_job(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    """Untagged page-days of a range with the tags of the same page's nearest tagged day, which may lie outside the range."""
    return in_range(filled_tags(stats(spark, base_dir).rows), start, end)


def trimmed(tag: str | Column) -> Column:
    """A tag without outer white space; null if nothing is left."""
    return F.nullif(F.regexp_replace(tag, OUTER_SPACE, ""), F.lit(""))


def chosen_spellings(rows: DataFrame) -> DataFrame:
    """Per lower-case tag the spelling that most rows carry, and how many there are: ``folded, spelling, spellings``.

    Of tied spellings the greatest by code point is chosen.
    """
    carried = rows.select(F.explode(F.array_distinct(F.transform("tags", trimmed))).alias("spelling")).where("spelling is not null")
    counted = carried.groupBy("spelling").agg(F.count(F.lit(1)).alias("carriers"))
    best = F.max(F.struct("carriers", "spelling")).alias("best")
    found = counted.groupBy(F.lower("spelling").alias("folded")).agg(best, F.count(F.lit(1)).alias("spellings"))
    return found.select("folded", "best.spelling", "spellings")


def respelled_rows(spark: SparkSession, rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """``url, date, tags`` of the rows whose tags change when each takes its chosen spelling.

    Only tags with several spellings are looked up, and only tags that change
    are grouped by row again.
    """
    several = small_side(spark, chosen.where("spellings > 1").select("folded", "spelling"), "spellings", MAX_BROADCAST_SPELLINGS)
    tags = rows.select(*KEY, "tags", F.explode("tags").alias("tag"))
    tags = tags.withColumn("folded", F.lower(trimmed("tag"))).join(several, "folded", "left")
    tags = tags.withColumn("new", F.coalesce("spelling", trimmed("tag"))).where(~F.col("tag").eqNullSafe(F.col("new")))
    changed = tags.groupBy(*KEY, "tags").agg(F.collect_set("tag").alias("old"), F.collect_set("new").alias("new"))
    return changed.select(*KEY, F.array_sort(F.array_union(F.array_except("tags", "old"), "new")).alias("tags"))


def respelled_campaigns(campaigns: DataFrame, chosen: DataFrame) -> DataFrame:
    """Campaigns whose tag the rows now carry in another spelling: ``ord, name, tag, spelling``."""
    found = campaigns.withColumn("folded", F.lower(trimmed("tag"))).join(chosen, "folded")
    return found.where(F.col("tag") != F.col("spelling")).select("ord", "name", "tag", "spelling")


def unify_tag_spellings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose tags change when tags that differ only in case or outer white space take one spelling."""
    rows = split_input(spark, base_dir, columns=(*KEY, "tags"))
    return respelled_rows(spark, rows, chosen_spellings(rows))


# Reference SQL (DuckDB) for the tests.
FILL_MISSING_TAGS_SQL = (
    "WITH "
    + CLEAN_URL_STATS_SQL
    + """, r AS (SELECT url, date, tags, list_filter(tags, lambda t: t <> 'gpenriched:v3') AS own FROM clean),
tagged AS (SELECT url, date, own FROM r WHERE len(own) > 0),
pairs AS (
  SELECT r.url, r.date, r.tags, t.date AS tags_from, t.own,
         row_number() OVER (PARTITION BY r.url, r.date ORDER BY t.date > r.date, abs(t.date - r.date)) AS place
  FROM r JOIN tagged t ON t.url = r.url WHERE len(r.own) = 0)
SELECT url, date, list_sort(list_distinct(list_concat(own, tags))) AS tags, tags_from FROM pairs WHERE place = 1
"""
)

UNIFY_TAG_SPELLINGS_SQL = (
    "WITH "
    + CLEAN_URL_STATS_SQL
    + r""", t AS (SELECT url, date, unnest(tags) AS tag FROM clean),
s AS (SELECT *, regexp_replace(tag, '^[\p{Z}\t-\r\x{85}]+|[\p{Z}\t-\r\x{85}]+$', '', 'g') AS spelling FROM t),
n AS (SELECT spelling, count(DISTINCT (url, date)) AS n FROM s WHERE spelling <> '' GROUP BY spelling),
best AS (SELECT lower(spelling) AS folded, arg_max(spelling, (n, spelling)) AS spelling FROM n GROUP BY ALL),
new AS (
  SELECT s.url, s.date, coalesce(list_sort(list_distinct(list(b.spelling) FILTER (b.spelling IS NOT NULL))), []::VARCHAR[]) AS tags
  FROM s LEFT JOIN best b ON b.folded = lower(s.spelling) GROUP BY ALL)
SELECT n.url, n.date, n.tags FROM new n JOIN clean c ON c.url = n.url AND c.date = n.date WHERE n.tags <> c.tags
"""
)
