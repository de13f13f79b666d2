"""Days missing from the middle of a page's statistics, and their rows in the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revtide.plans.common import stats
from revtide.schema import KEY
from revtide.sources.tables import read_table


def days_around(live: DataFrame, archived: DataFrame) -> DataFrame:
    """Every day a url has in ``live`` or only in ``archived``, with the live days ``before`` and ``after`` it.

    ``after`` is the day itself for a live one, so all archived days of a gap
    share it with the live day that ends the gap.  No missing day is listed:
    a gap is the difference of two neighbouring live days.
    """
    days = live.select(*KEY, F.lit(True).alias("live")).unionByName(archived.select(*KEY, F.lit(False).alias("live")))
    days = days.groupBy(*KEY).agg(F.max("live").alias("live"))
    own_days = Window.partitionBy("url").orderBy("date")
    live_day = F.when(F.col("live"), F.col("date"))
    return days.select(
        *KEY,
        "live",
        F.last(live_day, ignorenulls=True).over(own_days.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
        F.first(live_day, ignorenulls=True).over(own_days.rowsBetween(Window.currentRow, Window.unboundedFollowing)).alias("after"),
    ).where(F.col("before").isNotNull() & F.col("after").isNotNull())


def gaps(live: DataFrame, archived: DataFrame) -> DataFrame:
    """One row per run of missing days of a url, with the days of it that ``archived`` has."""
    missing = F.date_diff("after", "before") - 1
    found = days_around(live, archived).where(missing > 0).groupBy("url", "before", "after")
    return found.agg(F.sum(F.when(F.col("live"), 0).otherwise(1)).cast("bigint").alias("restored_days")).select(
        "url",
        F.date_add("before", 1).alias("first_missing"),
        F.date_sub("after", 1).alias("last_missing"),
        missing.cast("bigint").alias("missing_days"),
        "restored_days",
    )


def missing_rows(live: DataFrame, archived: DataFrame) -> DataFrame:
    """The rows of ``archived`` that fall on missing days of ``live``."""
    return archived.join(days_around(live, archived).where("not live").select(*KEY), KEY, "left_semi")


def restore_missing_days_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gaps in the days of each page, and how many of their days the archive can restore."""
    return gaps(read_table(spark, base_dir, "url_stats"), stats(spark, base_dir, "stats_archive").rows)


# Reference SQL (DuckDB) for the tests; it lists every missing day.
RESTORE_MISSING_DAYS_SQL = """
WITH span AS (SELECT url, min(date) AS lo, max(date) AS hi FROM url_stats GROUP BY url),
day AS (SELECT url, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM span),
missing AS (SELECT * FROM day d WHERE NOT EXISTS (SELECT 1 FROM url_stats s WHERE s.url = d.url AND s.date = d.date)),
norm AS (
  SELECT DISTINCT url, date, list_sort(list_distinct(coalesce(tags, []::VARCHAR[]))) AS tags,
         coalesce(list_sort(map_entries(revs)), []) AS revs_e, rev, pic, pif, pi, coalesce(list_sort(map_entries(counts)), []) AS counts_e
  FROM stats_archive),
held AS (SELECT url, date FROM norm GROUP BY ALL HAVING count(*) = 1),
run AS (
  SELECT m.url, m.date, h.url IS NOT NULL AS restored, date_diff('day', DATE '2000-01-01', m.date) - row_number() OVER (PARTITION BY m.url ORDER BY m.date) AS run
  FROM missing m LEFT JOIN held h ON h.url = m.url AND h.date = m.date)
SELECT url, min(date) AS first_missing, max(date) AS last_missing, count(*) AS missing_days,
       CAST(sum(CASE WHEN restored THEN 1 ELSE 0 END) AS BIGINT) AS restored_days
FROM run GROUP BY url, run
"""
