"""Loading the per-URL daily statistics into their declared shape.

Rows are normalised (tags become a sorted set, null collections become
empty), exact repeats collapse, and every ``(url, date)`` that still holds two
different rows is set aside whole: the jobs cannot tell which row is right.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revtide.functions.columns import empty_if_null, entries, from_entries, tag_set
from revtide.schema import KEY, URL_STATS, URL_STATS_COLUMNS, VALUE_COLUMNS

MAP_COLUMNS = ("revs", "counts")


def validate(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in declared order, cast to declared types.

    A missing column is an error; extra columns are dropped.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"missing columns {missing}; expected {schema.simpleString()}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def normalise_url_stats(df: DataFrame) -> DataFrame:
    """Declared shape with normalised collections; scalars stay as stored."""
    v = validate(df, URL_STATS)
    return v.select(
        "url",
        "date",
        tag_set("tags").alias("tags"),
        empty_if_null("revs", URL_STATS["revs"].dataType).alias("revs"),
        "rev",
        "pic",
        "pif",
        "pi",
        empty_if_null("counts", URL_STATS["counts"].dataType).alias("counts"),
    )


def comparable(df: DataFrame, map_columns=MAP_COLUMNS) -> DataFrame:
    """Replace map columns by their sorted entries so rows can be grouped and compared."""
    return df.select(*[entries(c).alias(c) if c in map_columns else F.col(c) for c in df.columns])


def restore_maps(df: DataFrame, map_columns=MAP_COLUMNS) -> DataFrame:
    """Inverse of :func:`comparable`."""
    return df.select(*[from_entries(c).alias(c) if c in map_columns else F.col(c) for c in df.columns])


def value_struct(columns=VALUE_COLUMNS) -> Column:
    return F.struct(*[F.col(c) for c in columns])


def key_versions(normalised: DataFrame) -> DataFrame:
    """One row per key: the least and greatest normalised row and the stored copies.

    ``lo`` equals ``hi`` exactly when all rows of the key are the same row.
    ``min``/``max`` over structs aggregate partially before the shuffle, so
    a key repeated millions of times costs one row per map task.
    """
    c = comparable(normalised)
    return c.groupBy(*KEY).agg(
        F.min(value_struct()).alias("lo"),
        F.max(value_struct()).alias("hi"),
        F.count(F.lit(1)).alias("copies"),
    )


class LoadedStats(NamedTuple):
    rows: DataFrame
    """One row per clean key, nine declared columns."""
    conflict_keys: DataFrame
    """``(url, date)`` of keys holding two or more different rows."""
    per_key: DataFrame
    """The per-key summary both are derived from."""


def split_versions(per_key: DataFrame) -> LoadedStats:
    single = per_key.where(F.col("lo").eqNullSafe(F.col("hi")))
    rows = restore_maps(single.select(*KEY, "lo.*")).select(*URL_STATS_COLUMNS)
    conflicts = per_key.where(~F.col("lo").eqNullSafe(F.col("hi"))).select(*KEY)
    return LoadedStats(rows, conflicts, per_key)


def load_url_stats(df: DataFrame) -> LoadedStats:
    """Normalise, collapse repeats and set aside keys with conflicting rows."""
    return split_versions(key_versions(normalise_url_stats(df)))


def quarantined_rows(raw: DataFrame, conflict_keys: DataFrame) -> DataFrame:
    """Every stored row of a key that was set aside, as stored."""
    return validate(raw, URL_STATS).join(conflict_keys, KEY, "left_semi")


def in_range(df: DataFrame, start=None, end=None, column: str = "date") -> DataFrame:
    """Rows with ``start <= date < end``; a missing bound leaves that side open.

    The predicate is a plain comparison, so Parquet scans receive it as a
    pushed filter, or as a partition filter when the table is partitioned by date.
    """
    if start is not None:
        df = df.where(F.col(column) >= F.lit(start).cast("date"))
    if end is not None:
        df = df.where(F.col(column) < F.lit(end).cast("date"))
    return df
