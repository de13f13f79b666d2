"""Shared inputs of the named queries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtide.sources.tables import read_table
from revtide.sources.url_stats import LoadedStats, in_range
from revtide.sources.url_stats import load_url_stats as _load


def stats(spark: SparkSession, base_dir: str, table: str = "url_stats") -> LoadedStats:
    """``url_stats`` (or a table of the same shape) as the jobs read it."""
    return _load(read_table(spark, base_dir, table))


def stats_rows(spark: SparkSession, base_dir: str, start=None, end=None, table: str = "url_stats") -> DataFrame:
    """Clean rows with ``start <= date < end`` (open bounds when None)."""
    return in_range(stats(spark, base_dir, table).rows, start, end)


def split_input(spark: SparkSession, base_dir: str, start=None, end=None, table: str = "url_stats", columns=("*",)) -> DataFrame:
    """Clean rows of ``[start, end)``, or some of their columns, written once to the shared scratch folder.

    The budget split reads its input twice (totals, then shares); reading a
    written copy costs one shuffle and one write instead of running the
    loader's shuffle twice, and a lost executor cannot force it to rerun.
    """
    from revtide.sources.tables import materialize

    return materialize(spark, stats_rows(spark, base_dir, start, end, table).select(*columns), "split-input")


def day_rows(spark: SparkSession, base_dir: str, day, table: str = "url_stats") -> DataFrame:
    return stats_rows(spark, base_dir, day, next_day(day), table)


def next_day(day) -> dt.date:
    return as_date(day) + dt.timedelta(days=1)


def as_date(day) -> dt.date:
    if isinstance(day, dt.datetime):
        return day.date()
    if isinstance(day, dt.date):
        return day
    return dt.date.fromisoformat(str(day))


def latest_day(spark: SparkSession, base_dir: str, table: str = "url_stats") -> dt.date:
    """The most recent date stored in ``table``: the default day of the daily jobs."""
    row = read_table(spark, base_dir, table).agg(F.max("date")).first()
    if row is None or row[0] is None:
        raise ValueError(f"{table} has no rows")
    return row[0]


def resolve_day(spark: SparkSession, base_dir: str, day) -> dt.date:
    return latest_day(spark, base_dir) if day is None else as_date(day)


def load_url_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """The statistics in declared shape: normalised, repeats once, conflicting keys left out."""
    return stats(spark, base_dir).rows


def campaigns(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "campaigns")


# Reference SQL (DuckDB dialect) of the clean url_stats rows, used by the
# tests to check the Spark plans: normalised collections, exact repeats once,
# keys with two or more different rows left out.  Other reference queries
# start with ``WITH`` + this text and read the ``clean`` relation.
CLEAN_URL_STATS_SQL = """
norm AS (
  SELECT url, date,
         list_sort(list_distinct(coalesce(tags, []::VARCHAR[]))) AS tags,
         coalesce(list_sort(map_entries(revs)), []) AS revs_e,
         rev, pic, pif, pi,
         coalesce(list_sort(map_entries(counts)), []) AS counts_e
  FROM url_stats),
dist AS (SELECT DISTINCT * FROM norm),
single AS (SELECT url, date FROM dist GROUP BY url, date HAVING count(*) = 1),
clean AS (
  SELECT d.url, d.date, d.tags, map_from_entries(d.revs_e) AS revs, d.rev, d.pic, d.pif, d.pi,
         map_from_entries(d.counts_e) AS counts, d.revs_e, d.counts_e,
         coalesce(CAST(d.pi AS DOUBLE) * d.pif, 0.0) AS w
  FROM dist d JOIN single s ON s.url = d.url AND s.date = d.date)
"""

LOAD_URL_STATS_SQL = (
    "WITH "
    + CLEAN_URL_STATS_SQL
    + "SELECT url, date, tags, revs, rev, pic, pif, pi, counts FROM clean"
)
