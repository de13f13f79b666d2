"""Monitoring queries over the stored statistics and the archive copy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtide.plans.common import CLEAN_URL_STATS_SQL, split_input, stats
from revtide.schema import KEY, SHARES_COUNTER, VALUE_COLUMNS
from revtide.sources.tables import read_table
from revtide.sources.url_stats import comparable, normalise_url_stats


def _versions_per_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per key: different normalised rows (``versions``) and stored rows (``copies``)."""
    c = comparable(normalise_url_stats(read_table(spark, base_dir, "url_stats")))
    per_row = c.groupBy(*c.columns).agg(F.count(F.lit(1)).alias("n"))
    return per_row.groupBy(*KEY).agg(F.count(F.lit(1)).alias("versions"), F.sum("n").alias("copies"))


def conflicting_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys holding two or more different rows, the ones the loader sets aside."""
    return _versions_per_key(spark, base_dir).where(F.col("versions") > 1)


def rows_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per date: stored rows, distinct rows, distinct urls and conflicting keys."""
    k = _versions_per_key(spark, base_dir)
    return k.groupBy("date").agg(
        F.sum("copies").cast("bigint").alias("raw_rows"),
        F.sum("versions").cast("bigint").alias("distinct_rows"),
        F.count(F.lit(1)).alias("urls"),
        F.sum(F.when(F.col("versions") > 1, 1).otherwise(0)).cast("bigint").alias("conflicting_keys"),
    )


def counter_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (date, counter name): summed value and rows holding the counter."""
    e = stats(spark, base_dir).rows.select("date", F.explode("counts").alias("counter", "v"))
    return e.groupBy("date", "counter").agg(
        F.coalesce(F.sum(F.col("v").cast("bigint")), F.lit(0)).cast("bigint").alias("total"),
        F.count(F.lit(1)).alias("rows"),
    )


def share_count_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per date: rows, rows with a share counter, and their ratio."""
    r = stats(spark, base_dir).rows
    has = F.array_contains(F.map_keys("counts"), F.lit(SHARES_COUNTER))
    g = r.groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.when(has, 1).otherwise(0)).cast("bigint").alias("with_shares")
    )
    return g.withColumn("coverage", F.col("with_shares") / F.col("rows"))


def archive_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Key-by-key comparison of the live statistics with the archive copy."""
    live = comparable(stats(spark, base_dir).rows)
    arch = comparable(stats(spark, base_dir, "stats_archive").rows)
    a = live.select(*KEY, F.struct(*VALUE_COLUMNS).alias("l"), F.lit(True).alias("in_l"))
    b = arch.select(*KEY, F.struct(*VALUE_COLUMNS).alias("r"), F.lit(True).alias("in_r"))
    j = a.join(b, KEY, "full")
    diffs = [F.when(~F.col(f"l.{c}").eqNullSafe(F.col(f"r.{c}")), F.lit(c)) for c in VALUE_COLUMNS]
    changed = F.array_sort(F.array_compact(F.array(*diffs)))
    status = (
        F.when(F.col("in_r").isNull(), F.lit("only_live"))
        .when(F.col("in_l").isNull(), F.lit("only_archive"))
        .when(F.size(changed) == 0, F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    empty = F.array().cast("array<string>")
    return j.select(
        *KEY,
        status.alias("status"),
        F.when(status == "changed", changed).otherwise(empty).alias("changed_columns"),
    )


# Reference SQL (DuckDB) of the monitoring queries, for the tests.
_VERSIONS_SQL = """
n AS (
  SELECT url, date, list_sort(list_distinct(coalesce(tags, []::VARCHAR[]))) AS tags,
         coalesce(list_sort(map_entries(revs)), []) AS revs_e, rev, pic, pif, pi,
         coalesce(list_sort(map_entries(counts)), []) AS counts_e
  FROM url_stats),
pr AS (SELECT *, count(*) AS n FROM n GROUP BY ALL),
k AS (SELECT url, date, count(*) AS versions, sum(n) AS copies FROM pr GROUP BY url, date)
"""

CONFLICTING_KEYS_SQL = "WITH " + _VERSIONS_SQL + "SELECT url, date, versions, CAST(copies AS BIGINT) AS copies FROM k WHERE versions > 1"

ROWS_PER_DAY_SQL = (
    "WITH "
    + _VERSIONS_SQL
    + """SELECT date, CAST(sum(copies) AS BIGINT) AS raw_rows, CAST(sum(versions) AS BIGINT) AS distinct_rows,
       count(*) AS urls, CAST(sum(CASE WHEN versions > 1 THEN 1 ELSE 0 END) AS BIGINT) AS conflicting_keys
    FROM k GROUP BY date"""
)

COUNTER_TOTALS_SQL = (
    "WITH "
    + CLEAN_URL_STATS_SQL
    + """, e AS (SELECT date, unnest(counts_e) AS kv FROM clean)
    SELECT date, kv.key AS counter, CAST(coalesce(sum(kv.value), 0) AS BIGINT) AS total, count(*) AS rows
    FROM e GROUP BY ALL"""
)

SHARE_COUNT_COVERAGE_SQL = (
    "WITH "
    + CLEAN_URL_STATS_SQL
    + """SELECT date, count(*) AS rows,
       CAST(sum(CASE WHEN list_contains(map_keys(counts), 'gp_shares') THEN 1 ELSE 0 END) AS BIGINT) AS with_shares,
       sum(CASE WHEN list_contains(map_keys(counts), 'gp_shares') THEN 1 ELSE 0 END) / count(*) AS coverage
    FROM clean GROUP BY date"""
)

# Clean rows of any table shaped like url_stats, as relation c_<table>.
CLEAN_TABLE_SQL = """
n_{t} AS (
  SELECT url, date, list_sort(list_distinct(coalesce(tags, []::VARCHAR[]))) AS tags,
         coalesce(list_sort(map_entries(revs)), []) AS revs_e, rev, pic, pif, pi,
         coalesce(list_sort(map_entries(counts)), []) AS counts_e
  FROM {t}),
d_{t} AS (SELECT DISTINCT * FROM n_{t}),
c_{t} AS (SELECT d.* FROM d_{t} d JOIN (SELECT url, date FROM d_{t} GROUP BY ALL HAVING count(*) = 1) k
          ON k.url = d.url AND k.date = d.date)
"""

ARCHIVE_DIFF_SQL = (
    "WITH "
    + CLEAN_TABLE_SQL.format(t="url_stats")
    + ", "
    + CLEAN_TABLE_SQL.format(t="stats_archive")
    + """, j AS (
      SELECT coalesce(l.url, r.url) AS url, coalesce(l.date, r.date) AS date, l.url IS NOT NULL AS in_l, r.url IS NOT NULL AS in_r,
        list_filter(['counts', 'pi', 'pic', 'pif', 'rev', 'revs', 'tags'], lambda c:
          (c = 'tags' AND l.tags IS DISTINCT FROM r.tags) OR (c = 'revs' AND l.revs_e IS DISTINCT FROM r.revs_e)
          OR (c = 'rev' AND l.rev IS DISTINCT FROM r.rev) OR (c = 'pic' AND l.pic IS DISTINCT FROM r.pic)
          OR (c = 'pif' AND l.pif IS DISTINCT FROM r.pif) OR (c = 'pi' AND l.pi IS DISTINCT FROM r.pi)
          OR (c = 'counts' AND l.counts_e IS DISTINCT FROM r.counts_e)) AS ch
      FROM c_url_stats l FULL JOIN c_stats_archive r ON l.url = r.url AND l.date = r.date)
    SELECT url, date,
      CASE WHEN NOT in_r THEN 'only_live' WHEN NOT in_l THEN 'only_archive' WHEN len(ch) = 0 THEN 'same' ELSE 'changed' END AS status,
      CASE WHEN in_l AND in_r THEN ch ELSE []::VARCHAR[] END AS changed_columns
    FROM j"""
)


def canonical_url(url: str = "url"):
    """A page's address without scheme, query string, fragment or trailing ``/``, host in lower case.

    Paths keep their case: servers may treat ``/A`` and ``/a`` as different pages.
    """
    no_scheme = F.regexp_replace(F.col(url), r"^[A-Za-z][A-Za-z0-9+.\-]*://", "")
    no_query = F.regexp_replace(no_scheme, r"[?#].*$", "")
    host = F.lower(F.regexp_extract(no_query, r"^([^/]*)", 1))
    path = F.regexp_replace(F.regexp_extract(no_query, r"^[^/]*(/.*)?$", 1), r"/+$", "")
    return F.concat(host, path)


def url_variants_of(rows: DataFrame) -> DataFrame:
    """Urls of ``rows`` whose page also appears under another spelling, with rows and impressions.

    Rows are first summed per url (partial aggregation), so a page with very
    many rows costs one row per task before spellings are grouped.
    """
    per_url = rows.groupBy("url").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.coalesce(F.col("pi").cast("bigint"), F.lit(0))).alias("pi")
    ).withColumn("canonical", canonical_url("url"))
    spellings = per_url.groupBy("canonical").agg(F.count(F.lit(1)).alias("variants"))
    out = per_url.join(spellings.where(F.col("variants") > 1), "canonical")
    return out.select("canonical", "url", "variants", "rows", "pi")


def url_variants(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    """Pages whose traffic is split across spellings of their address (case, scheme, ``/``, query)."""
    return url_variants_of(split_input(spark, base_dir, start, end, columns=("url", "pi")))
