"""Copying statistics between tables by key."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revtide.plans.audit import CLEAN_TABLE_SQL
from revtide.plans.common import day_rows, resolve_day, stats, stats_rows
from revtide.schema import KEY, URL_STATS_COLUMNS
from revtide.session import scratch_path
from revtide.sources.tables import TableStore, materialize, read_table
from revtide.sources.upsert import upsert_rows
from revtide.sources.url_stats import comparable, restore_maps


def copy_table_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The archive after copying every clean live row into it by key, archive-only keys kept."""
    source = stats(spark, base_dir).rows
    target = stats(spark, base_dir, "stats_archive").rows
    return upsert_rows(target, source, KEY).select(*URL_STATS_COLUMNS)


def copy_range_job(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    """Live rows of ``[start, end)`` after restoring the archived rows of that range by key."""
    live = stats_rows(spark, base_dir, start, end)
    archived = stats_rows(spark, base_dir, start, end, table="stats_archive")
    return upsert_rows(live, archived, KEY).select(*URL_STATS_COLUMNS)


def copy_sample_job(spark: SparkSession, base_dir: str, day=None, n: int = 10) -> DataFrame:
    """The ``n`` rows of a day with the smallest url (UTF-8 byte order): url, date, counts, tags.

    Strings compare by their UTF-8 bytes in Spark, so ordering by ``url`` is
    the requested order; ``limit`` after ``orderBy`` becomes a top-k in each
    task followed by one small merge.
    """
    d = resolve_day(spark, base_dir, day)
    rows = day_rows(spark, base_dir, d)
    return rows.orderBy("url").limit(n).select("url", "date", "counts", "tags")


def key_summary(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key: its least and greatest row (maps as sorted entries) and its stored copies."""
    values = F.struct(F.lit(0).alias("_"), *[c for c in df.columns if c not in keys])
    return comparable(df, map_columns(df)).groupBy(*keys).agg(
        F.min(values).alias("lo"), F.max(values).alias("hi"), F.count(F.lit(1)).alias("copies")
    )


def map_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema if isinstance(f.dataType, T.MapType)]


def single_rows(df: DataFrame, per_key: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows of keys that hold one row only, exact repeats counting once."""
    single = per_key.where(F.col("lo").eqNullSafe(F.col("hi"))).select(*keys, "lo.*")
    return restore_maps(single, map_columns(df)).select(*df.columns)


def conflicting_rows(df: DataFrame, per_key: DataFrame, keys: Sequence[str]) -> DataFrame:
    """All stored rows of keys that hold two or more different ones."""
    return semi_join(df, per_key.where(~F.col("lo").eqNullSafe(F.col("hi"))), keys)


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "left_semi") -> DataFrame:
    """Rows of ``df`` whose key ``other`` has (or lacks, with ``left_anti``); null keys equal null."""
    held = other.select(*[F.col(k).alias(f"_{n}") for n, k in enumerate(keys)])
    same = [F.col(k).eqNullSafe(F.col(f"_{n}")) for n, k in enumerate(keys)]
    return df.join(held, reduce(and_, same), how)


def copy_any_table(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows after copying every source row by ``keys``; columns found at run time.

    Exact repeats in the source count once.  A source key with different rows
    is not copied, as it can't be told which is right.  Target rows whose key
    is copied are replaced whole; all others stay as they are stored, repeats
    and different rows of one key included.  Source columns missing from the
    target are added (null for target-only rows).
    """
    keys = list(keys)
    missing_keys = [k for k in keys if k not in source.columns]
    if missing_keys:
        raise ValueError(f"key columns {missing_keys} not in source")
    source = single_rows(source, key_summary(source, keys), keys)
    for c in source.columns:
        if c not in target.columns:
            target = target.withColumn(c, F.lit(None).cast(source.schema[c].dataType))
    source = source.select(*[F.col(c).cast(target.schema[c].dataType).alias(c) for c in source.columns])
    return semi_join(target, source, keys, "left_anti").unionByName(source, allowMissingColumns=True)


def copy_table_by_key(spark: SparkSession, df: DataFrame, keys: Sequence[str] | None) -> tuple[DataFrame, DataFrame | None, int, int]:
    """``df`` as a keyed table holds it: the rows to write, those set aside, and how many were read and repeated.

    Rows equal in every column are written once; the different rows of one key
    are all set aside.  Without ``keys`` the table is a log, whose rows are all written.
    """
    if keys is None:
        return df, None, df.count(), 0
    maps, copies = map_columns(df), F.count(F.lit(1)).alias("_copies")
    per_key = materialize(spark, key_summary(df, keys), "table-keys")
    agree = F.col("lo").eqNullSafe(F.col("hi"))
    apart = comparable(conflicting_rows(df, per_key, keys), maps).groupBy(*df.columns).agg(copies)
    apart = materialize(spark, apart, "conflicting-rows")
    single = per_key.agg(F.sum("copies"), F.sum(F.when(agree, F.col("copies") - 1))).first()
    surplus = apart.agg(F.sum(F.col("_copies") - 1)).first()
    return single_rows(df, per_key, keys), restore_maps(apart.drop("_copies"), maps), single[0] or 0, (single[1] or 0) + (surplus[0] or 0)


# Keys of the tables of a store; None marks a log, which has none.
STORE_KEYS = {
    "url_stats": ("url", "date"),
    "stats_archive": ("url", "date"),
    "campaigns": ("ord",),
    "tag_totals": ("tag", "date"),
    "stat_updates": None,
    "share_responses": None,
}
ACCOUNT = "table string, rows_read bigint, repeated_rows bigint, set_aside_rows bigint, rows_written bigint"


def copy_all_tables(spark: SparkSession, source: TableStore, target: TableStore, tables=None) -> DataFrame:
    """Copy ``tables`` (name to key columns) of one store into another, and account for every row.

    Rows set aside are written to ``<table>_quarantine`` of the target.  What
    was written is counted in the finished copy.
    """
    account = []
    for name, keys in (tables or STORE_KEYS).items():
        rows, apart, n_read, repeated = copy_table_by_key(spark, source.read(name), keys)
        target.write(name, rows)
        n_apart = 0
        if apart is not None:
            target.write(f"{name}_quarantine", apart)
            n_apart = target.read(f"{name}_quarantine").count()
        account.append((name, n_read, repeated, n_apart, target.read(name).count()))
    return spark.createDataFrame(account, ACCOUNT)


def copy_all_tables_job(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    """Copy every table of the store into ``target_dir`` (a new scratch folder if not given): the rows of each accounted for."""
    return copy_all_tables(spark, TableStore(spark, base_dir), TableStore(spark, target_dir or scratch_path(spark, "store-copy")))


def copy_any_table_job(
    spark: SparkSession,
    base_dir: str,
    source: str = "url_stats",
    target: str = "stats_archive",
    keys: Sequence[str] = ("url", "date"),
) -> DataFrame:
    """Copy table ``source`` into ``target`` by ``keys``, with the schema discovered at run time."""
    return copy_any_table(read_table(spark, base_dir, source), read_table(spark, base_dir, target), keys)


# Reference SQL (DuckDB) of the copies, for the tests; both tables are read
# with the clean-row definition of the monitoring queries.
_COLS = "url, date, tags, map_from_entries(revs_e) AS revs, rev, pic, pif, pi, map_from_entries(counts_e) AS counts"

COPY_TABLE_SQL = (
    "WITH "
    + CLEAN_TABLE_SQL.format(t="url_stats")
    + ", "
    + CLEAN_TABLE_SQL.format(t="stats_archive")
    + " SELECT " + _COLS + " FROM c_url_stats UNION ALL SELECT " + _COLS + " FROM c_stats_archive a "
    + "WHERE NOT EXISTS (SELECT 1 FROM c_url_stats s WHERE s.url = a.url AND s.date = a.date)"
)

COPY_RANGE_SQL = (
    "WITH "
    + CLEAN_TABLE_SQL.format(t="url_stats")
    + ", "
    + CLEAN_TABLE_SQL.format(t="stats_archive")
    + " SELECT " + _COLS + " FROM c_stats_archive UNION ALL SELECT " + _COLS + " FROM c_url_stats a "
    + "WHERE NOT EXISTS (SELECT 1 FROM c_stats_archive s WHERE s.url = a.url AND s.date = a.date)"
)

COPY_SAMPLE_SQL = (
    "WITH "
    + CLEAN_TABLE_SQL.format(t="url_stats")
    + """ SELECT url, date, map_from_entries(counts_e) AS counts, tags FROM c_url_stats
      WHERE date = (SELECT max(date) FROM url_stats) ORDER BY url LIMIT 10"""
)

_SINGLE_ROWS = """
d_{t} AS (
  SELECT DISTINCT url, date, tags, list_sort(map_entries(revs)) AS revs_e, rev, pic, pif, pi,
         list_sort(map_entries(counts)) AS counts_e
  FROM {t}),
s_{t} AS (SELECT * FROM d_{t} QUALIFY count(*) OVER (PARTITION BY url, date) = 1)
"""

COPY_ANY_TABLE_SQL = (
    "WITH "
    + _SINGLE_ROWS.format(t="url_stats")
    + " SELECT " + _COLS + " FROM s_url_stats UNION ALL SELECT url, date, tags, revs, rev, pic, pif, pi, counts FROM stats_archive a "
    + "WHERE NOT EXISTS (SELECT 1 FROM s_url_stats s WHERE s.url = a.url AND s.date = a.date)"
)

_KEYED_ACCOUNT = """
SELECT '{t}' AS "table", CAST(sum(copies) AS BIGINT) AS rows_read, CAST(sum(copies - 1) AS BIGINT) AS repeated_rows,
       count(*) FILTER (versions > 1) AS set_aside_rows, count(*) FILTER (versions = 1) AS rows_written
FROM (SELECT *, count(*) OVER (PARTITION BY {keys}) AS versions
      FROM (SELECT {columns}, count(*) AS copies FROM {t} GROUP BY ALL))
"""
_STATS_COLUMNS = "url, date, tags, list_sort(map_entries(revs)) AS r, rev, pic, pif, pi, list_sort(map_entries(counts)) AS c"

COPY_ALL_TABLES_SQL = " UNION ALL ".join(
    [
        _KEYED_ACCOUNT.format(t="url_stats", keys="url, date", columns=_STATS_COLUMNS),
        _KEYED_ACCOUNT.format(t="stats_archive", keys="url, date", columns=_STATS_COLUMNS),
        _KEYED_ACCOUNT.format(t="campaigns", keys="ord", columns="ord, name, tag, budget"),
        _KEYED_ACCOUNT.format(t="tag_totals", keys="tag, date", columns="tag, date, pi"),
        *(f"SELECT '{t}', count(*), 0, 0, count(*) FROM {t}" for t in ("stat_updates", "share_responses")),
    ]
)
