"""Keyed writes: replace listed columns, or whole rows, of a target by key.

Both are joins on the key with no per-row Python.  Rows of the target outside
the written scope (for example other days) pass through untouched, without
being shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PRESENT = "_upd_present"


def _split(target: DataFrame, scope: Column | None):
    if scope is None:
        return target, None
    return target.where(scope), target.where(~scope | scope.isNull())


def upsert_columns(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    scope: Column | None = None,
    scoped_only: bool = False,
) -> DataFrame:
    """Set ``columns`` of ``target`` from ``updates`` by ``keys``; insert new keys.

    A listed column is overwritten whenever the key has an update row, even
    with null (a presence flag decides, not ``coalesce``).  Unlisted columns
    keep their value, or are null for a new key.  A listed column the target
    lacks is added.  ``scope``, a predicate that every update row satisfies,
    limits the join to the target rows it selects; with ``scoped_only`` only
    those rows (updated) are returned, for replacing their partitions.
    """
    keys = list(keys)
    columns = [c for c in columns if c not in keys]
    touched, untouched = _split(target, scope)
    target_cols = list(target.columns)
    out_cols = target_cols + [c for c in columns if c not in target_cols]
    upd = updates.select(*keys, *[F.col(c).alias(f"_u_{c}") for c in columns]).withColumn(_PRESENT, F.lit(True))
    j = touched.join(upd, keys, "full")
    exprs = []
    for c in out_cols:
        if c in keys:
            exprs.append(F.col(c))
        elif c in columns:
            old = F.col(c) if c in target_cols else F.lit(None).cast(updates.schema[c].dataType)
            exprs.append(F.when(F.col(_PRESENT), F.col(f"_u_{c}")).otherwise(old).alias(c))
        else:
            exprs.append(F.col(c))
    merged = j.select(*exprs)
    if untouched is None or scoped_only:
        return merged
    for c in columns:
        if c not in target_cols:
            untouched = untouched.withColumn(c, F.lit(None).cast(updates.schema[c].dataType))
    return merged.unionByName(untouched.select(*out_cols))


def carry_columns(rows: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``rows`` with the columns only ``stored`` has, looked up by key (null for a key it lacks).

    Of a key stored several times, one non-null value of each column is taken.
    """
    extra = [c for c in stored.columns if c not in rows.columns]
    if not extra:
        return rows
    held = stored.groupBy(*keys).agg(*[F.any_value(c, True).alias(c) for c in extra])
    return rows.join(held, list(keys), "left")


def upsert_rows(
    target: DataFrame, source: DataFrame, keys: Sequence[str], scope: Column | None = None, scoped_only: bool = False
) -> DataFrame:
    """Replace target rows by the source row of their key; keep target-only keys.

    Columns that only the target has keep their value.
    """
    touched, untouched = _split(target, scope)
    kept = touched.join(source.select(*keys), list(keys), "left_anti")
    new = carry_columns(source, touched, keys)
    merged = kept.unionByName(new.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.schema]))
    return merged if untouched is None or scoped_only else merged.unionByName(untouched)
