"""Scalar column functions: weights, tag sets, map edits and revenue units."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weight(pi: str | Column = "pi", pif: str | Column = "pif") -> Column:
    """Weighted impressions ``pi * pif``; a null factor weighs 0.0."""
    return F.coalesce(_col(pi).cast("double") * _col(pif).cast("double"), F.lit(0.0))


def tag_set(tags: str | Column = "tags") -> Column:
    """Tags as a set: distinct values sorted by code point, null giving ``[]``.

    Spark compares strings by their UTF-8 bytes, which orders them by code
    point, so ``array_sort`` gives the same order as a code-point sort.
    """
    empty = F.array().cast(T.ArrayType(T.StringType()))
    return F.array_sort(F.array_distinct(F.coalesce(_col(tags), empty)))


def empty_if_null(c: str | Column, data_type: T.DataType) -> Column:
    """A null collection becomes an empty one of the same type."""
    if isinstance(data_type, T.MapType):
        empty = F.create_map().cast(data_type)
    else:
        empty = F.array().cast(data_type)
    return F.coalesce(_col(c).cast(data_type), empty)


def entries(m: str | Column) -> Column:
    """Map entries sorted by key: a comparable, groupable form of a map.

    Spark cannot group or compare map columns; two maps with the same
    entries in any order give equal entry arrays.
    """
    return F.array_sort(F.map_entries(_col(m)))


def from_entries(e: str | Column) -> Column:
    """Inverse of :func:`entries`."""
    return F.map_from_entries(_col(e))


def map_put(m: str | Column, key: str | Column, value: Column) -> Column:
    """Insert or replace one entry of a map, keeping every other entry."""
    key_col = F.lit(key) if isinstance(key, str) else key
    kept = F.map_filter(_col(m), lambda k, _v: k != key_col)
    return F.map_concat(kept, F.create_map(key_col, value))


def sum_values(m: str | Column) -> Column:
    """Sum of the non-null values of a map, in key order; 0.0 for none.

    Summing in key order makes the floating-point result independent of the
    order in which entries were stored.
    """
    return F.aggregate(
        entries(m),
        F.lit(0.0),
        lambda acc, e: acc + F.coalesce(e["value"].cast("double"), F.lit(0.0)),
    )


def micros(x: str | Column) -> Column:
    """Whole millionths, halves rounded up: ``floor(x * 1e6 + 0.5)`` as bigint.

    ``round`` would send -2.5 to -3; ``floor(x + 0.5)`` sends it to -2.
    """
    return F.floor(_col(x) * F.lit(1_000_000.0) + F.lit(0.5)).cast("bigint")


def wrap_int32(m: str | Column) -> Column:
    """Signed 32-bit two's-complement wrap of a 64-bit integer."""
    two32 = F.lit(4_294_967_296).cast("bigint")
    two31 = F.lit(2_147_483_648).cast("bigint")
    return (F.pmod(_col(m).cast("bigint") + two31, two32) - two31).cast("int")


def add_tag(tags: str | Column, tag: str) -> Column:
    """Add a marker tag once, keeping the list distinct and sorted."""
    return F.array_sort(F.array_union(tag_set(tags), F.array(F.lit(tag))))


def utc_day_micros(date: str | Column) -> Column:
    """Microseconds since the epoch of a date's 00:00 UTC, independent of the session time zone."""
    return F.unix_date(_col(date)).cast("bigint") * F.lit(MICROS_PER_DAY)
