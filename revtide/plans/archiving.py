"""Moving old days of the statistics into the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtide.plans.common import as_date, latest_day, stats
from revtide.sources.url_stats import in_range


def moved_days(per_key: DataFrame) -> DataFrame:
    """Per date, what becomes of its stored rows: ``stored_rows`` = ``moved_rows`` + ``repeated_rows`` + ``kept_rows``.

    A key moves as one row, its repeats go with it, and the different rows of
    one key stay.
    """
    moves = F.col("lo").eqNullSafe(F.col("hi"))
    return per_key.groupBy("date").agg(
        F.sum("copies").alias("stored_rows"),
        F.count_if(moves).alias("moved_rows"),
        F.sum(F.when(moves, F.col("copies") - 1).otherwise(0)).alias("repeated_rows"),
        F.sum(F.when(moves, 0).otherwise(F.col("copies"))).alias("kept_rows"),
    )


def archive_old_days_job(spark: SparkSession, base_dir: str, cutoff=None) -> DataFrame:
    """Per date before ``cutoff`` (the latest stored day if not given), the rows that move to the archive and those that stay."""
    before = latest_day(spark, base_dir) if cutoff is None else as_date(cutoff)
    return moved_days(in_range(stats(spark, base_dir).per_key, end=before))


# Reference SQL (DuckDB) for the tests, up to the latest stored day.
ARCHIVE_OLD_DAYS_SQL = """
WITH v AS (
  SELECT url, date, list_sort(list_distinct(coalesce(tags, []::VARCHAR[]))) AS tags, coalesce(list_sort(map_entries(revs)), []) AS r,
         rev, pic, pif, pi, coalesce(list_sort(map_entries(counts)), []) AS c, count(*) AS copies
  FROM url_stats WHERE date < (SELECT max(date) FROM url_stats) GROUP BY ALL),
k AS (SELECT *, count(*) OVER (PARTITION BY url, date) = 1 AS moves FROM v)
SELECT date, CAST(sum(copies) AS BIGINT) AS stored_rows, count(*) FILTER (moves) AS moved_rows,
       CAST(coalesce(sum(copies - 1) FILTER (moves), 0) AS BIGINT) AS repeated_rows,
       CAST(coalesce(sum(copies) FILTER (NOT moves), 0) AS BIGINT) AS kept_rows
FROM k GROUP BY date
"""
