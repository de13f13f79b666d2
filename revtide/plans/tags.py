"""Tag reports: weights, totals per day, week or range, pairs, shares and tag hygiene."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtide.functions.columns import weight
from revtide.operators import tags as ops
from revtide.plans.common import CLEAN_URL_STATS_SQL, campaigns, next_day, read_table, resolve_day, split_input, stats_rows
from revtide.schema import KEY, UNTAGGED_BUCKET, URL_STATS
from revtide.sources.tables import small_side
from revtide.sources.url_stats import comparable, in_range, validate

# (date, tag) totals above which the totals are joined by shuffle instead of broadcast.
MAX_BROADCAST_TOTALS = 5_000_000

# White space in the Unicode sense, as a Java regular-expression class.
_SPACE = r"[\s\p{IsWhite_Space}]"



def tag_weights(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    """One row per (row, distinct tag) with the row's weight; untagged rows once under ``invalid`` with 1.0."""
    return ops.tag_weights(stats_rows(spark, base_dir, start, end), keep=KEY)


def tag_totals_daily(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    """Weighted impressions per (date, tag), the denominators of the daily split."""
    return ops.tag_totals(stats_rows(spark, base_dir, start, end), by=("date",)).select("date", "tag", "pi")


def tag_totals_undated(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    """Weighted impressions per tag over the whole range."""
    return ops.tag_totals(stats_rows(spark, base_dir, start, end), by=()).select("tag", "pi")


def tag_totals_weekly(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    """Weighted impressions per (Monday-based week, tag) for days inside the range."""
    rows = stats_rows(spark, base_dir, start, end).withColumn("week_start", ops.week_start("date"))
    return ops.tag_totals(rows, by=("week_start",)).select("week_start", "tag", "pi")


def tag_row_counts(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    """Rows per (date, tag), each row once per distinct tag; untagged rows under ``invalid``."""
    return ops.tag_row_counts(stats_rows(spark, base_dir, start, end), by=("date",)).select("date", "tag", "rows")


def tag_pair_counts(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    """Rows and weight per (date, tag_a < tag_b) of tags that appear together on a row."""
    pairs = ops.tag_pairs(stats_rows(spark, base_dir, start, end), keep=("date",))
    return pairs.groupBy("date", "tag_a", "tag_b").agg(F.count(F.lit(1)).alias("rows"), F.sum("weight").alias("weight"))


def tag_weight_shares(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    """Each (row, tag): its weight, the day's total for the tag and its share of it."""
    rows = split_input(spark, base_dir, start, end)
    per_tag = ops.tag_weights(rows, keep=KEY, untagged_weight=None)
    totals = per_tag.groupBy("date", "tag").agg(F.sum("weight").alias("day_total"))
    # One total per (date, tag): written, size-checked and broadcast, so the
    # per-tag rows are not shuffled and a popular tag never lands in one task.
    totals = small_side(spark, totals, "day-tag-totals", MAX_BROADCAST_TOTALS)
    j = per_tag.join(totals, ["date", "tag"])
    share = F.when(F.col("day_total") == 0, F.lit(0.0)).otherwise(F.col("weight") / F.col("day_total"))
    return j.select("url", "date", "tag", "weight", "day_total", share.alias("share"))


def untagged_rows(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    """Rows without tags (null or empty), with their weight."""
    rows = stats_rows(spark, base_dir, start, end)
    return rows.where(F.size("tags") == 0).select(*KEY, weight().alias("weight"))


def rows_with_tag(spark: SparkSession, base_dir: str, tag: str | None = None, start=None, end=None) -> DataFrame:
    """Rows carrying ``tag`` exactly, with their weight.

    Without a tag, the tag of the first campaign (smallest ``ord``) is used.
    """
    if tag is None:
        tag = campaigns(spark, base_dir).orderBy("ord").select("tag").first()[0]
    rows = stats_rows(spark, base_dir, start, end)
    return rows.where(F.array_contains("tags", F.lit(tag))).select(*KEY, weight().alias("weight"))


def tag_totals_audit(spark: SparkSession, base_dir: str, day=None) -> DataFrame:
    """One day's raw tags: weighted totals per list entry plus ``invalid`` and ``processed`` counters.

    Runs on stored rows (exact repeats once), before any tag normalisation.
    """
    d = resolve_day(spark, base_dir, day)
    raw = in_range(validate(read_table(spark, base_dir, "url_stats"), URL_STATS), d, next_day(d))
    distinct = comparable(raw).dropDuplicates()
    w = weight()
    entries = F.when(
        F.col("tags").isNull(),
        F.array(F.struct(F.lit(UNTAGGED_BUCKET).alias("tag"), F.lit(1.0).alias("total"))),
    ).otherwise(
        F.concat(
            F.transform("tags", lambda t: F.struct(t.alias("tag"), w.alias("total"))),
            F.array(F.struct(F.lit("processed").alias("tag"), F.lit(1.0).alias("total"))),
        )
    )
    return distinct.select(F.inline(entries)).groupBy("tag").agg(F.sum("total").alias("total"))


def tag_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored tags with stray spaces, capitals or a malformed ``namespace:value`` shape."""
    raw = comparable(validate(read_table(spark, base_dir, "url_stats"), URL_STATS)).dropDuplicates()
    per_row = raw.select(F.explode(F.array_distinct("tags")).alias("tag"))
    counts = per_row.groupBy("tag").agg(F.count(F.lit(1)).alias("rows"))
    trimmed = F.regexp_replace("tag", rf"^{_SPACE}+|{_SPACE}+$", "")
    spaced = F.col("tag").rlike(rf"^{_SPACE}|{_SPACE}$")
    not_lower = F.col("tag") != F.lower("tag")
    malformed = ~trimmed.rlike(r"^[^:]+:[^:]+$")
    res = counts.select("tag", "rows", spaced.alias("spaced"), not_lower.alias("not_lower"), malformed.alias("malformed"))
    return res.where(F.col("spaced") | F.col("not_lower") | F.col("malformed"))


def supplied_totals_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each supplied daily total next to the computed one and their difference."""
    supplied = read_table(spark, base_dir, "tag_totals").select("tag", "date", F.col("pi").alias("supplied"))
    computed = ops.tag_totals(stats_rows(spark, base_dir), by=("date",)).withColumnRenamed("pi", "computed")
    # Only (date, tag) pairs that are supplied are needed; semi-join before the join back.
    computed = computed.join(supplied.select("date", "tag"), ["date", "tag"], "left_semi")
    j = supplied.join(computed, ["date", "tag"], "left")
    c = F.coalesce("computed", F.lit(0.0))
    return j.select("tag", "date", "supplied", c.alias("computed"), (F.col("supplied") - c).alias("diff"))


def save_tag_totals_job(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    """``(tag, date, pi)`` totals of a range, the rows a run stores by key."""
    return ops.tag_totals(stats_rows(spark, base_dir, start, end), by=("date",)).select("tag", "date", "pi")


# Reference SQL (DuckDB) of the tag reports over every stored day, for the tests.
_TAG_WEIGHTS_SQL = """
tw AS (
  SELECT url, date, unnest(tags) AS tag, w AS weight FROM clean WHERE len(tags) > 0
  UNION ALL
  SELECT url, date, 'invalid' AS tag, 1.0 AS weight FROM clean WHERE len(tags) = 0)
"""

TAG_WEIGHTS_SQL = "WITH " + CLEAN_URL_STATS_SQL + ", " + _TAG_WEIGHTS_SQL + "SELECT url, date, tag, weight FROM tw"

TAG_TOTALS_DAILY_SQL = (
    "WITH " + CLEAN_URL_STATS_SQL + ", " + _TAG_WEIGHTS_SQL + "SELECT date, tag, sum(weight) AS pi FROM tw GROUP BY ALL"
)

SAVE_TAG_TOTALS_SQL = (
    "WITH " + CLEAN_URL_STATS_SQL + ", " + _TAG_WEIGHTS_SQL + "SELECT tag, date, sum(weight) AS pi FROM tw GROUP BY ALL"
)

TAG_TOTALS_UNDATED_SQL = (
    "WITH " + CLEAN_URL_STATS_SQL + ", " + _TAG_WEIGHTS_SQL + "SELECT tag, sum(weight) AS pi FROM tw GROUP BY ALL"
)

TAG_TOTALS_WEEKLY_SQL = (
    "WITH "
    + CLEAN_URL_STATS_SQL
    + ", "
    + _TAG_WEIGHTS_SQL
    + "SELECT CAST(date_trunc('week', date) AS DATE) AS week_start, tag, sum(weight) AS pi FROM tw GROUP BY ALL"
)

TAG_ROW_COUNTS_SQL = (
    "WITH " + CLEAN_URL_STATS_SQL + ", " + _TAG_WEIGHTS_SQL + "SELECT date, tag, count(*) AS rows FROM tw GROUP BY ALL"
)

TAG_PAIR_COUNTS_SQL = (
    "WITH "
    + CLEAN_URL_STATS_SQL
    + """, p AS (SELECT date, w, unnest(tags) AS a, tags FROM clean),
       q AS (SELECT date, w, a, unnest(tags) AS b FROM p)
       SELECT date, a AS tag_a, b AS tag_b, count(*) AS rows, sum(w) AS weight FROM q WHERE a < b GROUP BY ALL"""
)

TAG_WEIGHT_SHARES_SQL = (
    "WITH "
    + CLEAN_URL_STATS_SQL
    + """, tw AS (SELECT url, date, unnest(tags) AS tag, w AS weight FROM clean),
       tot AS (SELECT date, tag, sum(weight) AS day_total FROM tw GROUP BY ALL)
       SELECT tw.url, tw.date, tw.tag, tw.weight, tot.day_total,
              CASE WHEN tot.day_total = 0 THEN 0.0 ELSE tw.weight / tot.day_total END AS share
       FROM tw JOIN tot ON tot.date = tw.date AND tot.tag = tw.tag"""
)

UNTAGGED_ROWS_SQL = "WITH " + CLEAN_URL_STATS_SQL + "SELECT url, date, w AS weight FROM clean WHERE len(tags) = 0"

ROWS_WITH_TAG_SQL = (
    "WITH "
    + CLEAN_URL_STATS_SQL
    + """SELECT url, date, w AS weight FROM clean
       WHERE list_contains(tags, (SELECT tag FROM campaigns ORDER BY ord LIMIT 1))"""
)

SUPPLIED_TOTALS_CHECK_SQL = (
    "WITH "
    + CLEAN_URL_STATS_SQL
    + ", "
    + _TAG_WEIGHTS_SQL
    + """, tot AS (SELECT date, tag, sum(weight) AS pi FROM tw GROUP BY ALL)
       SELECT s.tag, s.date, s.pi AS supplied, coalesce(t.pi, 0.0) AS computed, s.pi - coalesce(t.pi, 0.0) AS diff
       FROM tag_totals s LEFT JOIN tot t ON t.date = s.date AND t.tag = s.tag"""
)

TAG_TOTALS_AUDIT_SQL = """
WITH raw AS (
  SELECT DISTINCT url, date, tags, coalesce(list_sort(map_entries(revs)), []) AS revs_e, rev, pic, pif, pi,
         coalesce(list_sort(map_entries(counts)), []) AS counts_e, revs IS NULL AS revs_null, counts IS NULL AS counts_null
  FROM url_stats WHERE date = (SELECT max(date) FROM url_stats)),
e AS (
  SELECT 'invalid' AS tag, 1.0 AS v FROM raw WHERE tags IS NULL
  UNION ALL SELECT 'processed', 1.0 FROM raw WHERE tags IS NOT NULL
  UNION ALL SELECT unnest(tags), coalesce(CAST(pi AS DOUBLE) * pif, 0.0) FROM raw WHERE tags IS NOT NULL)
SELECT tag, sum(v) AS total FROM e GROUP BY tag
"""

TAG_QUALITY_REPORT_SQL = """
WITH raw AS (
  SELECT DISTINCT url, date, tags, list_sort(map_entries(revs)) AS revs_e, rev, pic, pif, pi,
         list_sort(map_entries(counts)) AS counts_e
  FROM url_stats),
t AS (SELECT unnest(list_distinct(tags)) AS tag FROM raw),
c AS (SELECT tag, count(*) AS rows FROM t GROUP BY tag),
f AS (SELECT tag, rows,
             regexp_matches(tag, '^\\s|\\s$') AS spaced,
             tag <> lower(tag) AS not_lower,
             NOT regexp_matches(trim(tag), '^[^:]+:[^:]+$') AS malformed
      FROM c)
SELECT * FROM f WHERE spaced OR not_lower OR malformed
"""
