"""Tag expansion and weighted-impression totals, the denominators of the budget split."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revtide.functions.columns import weight
from revtide.schema import UNTAGGED_BUCKET


def tag_weights(rows: DataFrame, keep: Sequence[str] = ("url", "date"), untagged_weight: float | None = 1.0) -> DataFrame:
    """One row per (row, distinct tag) with the row's weight ``pi * pif``.

    ``rows`` carry normalised tags (a sorted set, never null).  A row without
    tags yields one row under the ``invalid`` bucket with weight
    ``untagged_weight`` (1.0, not its own weight); pass None to drop such rows.
    """
    w = weight()
    per_tag = F.transform("tags", lambda t: F.struct(t.alias("tag"), w.alias("weight")))
    if untagged_weight is None:
        pairs = per_tag
    else:
        bucket = F.array(F.struct(F.lit(UNTAGGED_BUCKET).alias("tag"), F.lit(float(untagged_weight)).alias("weight")))
        pairs = F.when(F.size("tags") > 0, per_tag).otherwise(bucket)
    return rows.select(*keep, F.inline(pairs))


def tag_totals(rows: DataFrame, by: Sequence[str] = ("date",)) -> DataFrame:
    """Sum of weights per (by..., tag), untagged rows adding 1.0 under ``invalid``.

    The sum aggregates partially in each task before the shuffle, so a tag
    carried by most rows costs one row per task and key on the wire.
    """
    return tag_weights(rows, keep=by).groupBy(*by, "tag").agg(F.sum("weight").alias("pi"))


def tag_row_counts(rows: DataFrame, by: Sequence[str] = ("date",)) -> DataFrame:
    """Rows per (by..., tag), unweighted, untagged rows counting under ``invalid``."""
    return tag_weights(rows, keep=by).groupBy(*by, "tag").agg(F.count(F.lit(1)).alias("rows"))


def week_start(date: str = "date"):
    """Monday of the date's week (``dayofweek`` runs Sunday=1 .. Saturday=7)."""
    return F.date_sub(F.col(date), F.pmod(F.dayofweek(F.col(date)) + 5, F.lit(7)))


def tag_pairs(rows: DataFrame, keep: Sequence[str] = ("date",)) -> DataFrame:
    """One row per (row, tag_a < tag_b) over the row's distinct tags, with its weight.

    Tag lists are short, so pairs are formed inside each row; no rows are paired.
    """
    w = weight()
    pairs = F.flatten(
        F.transform(
            "tags",
            lambda a: F.transform(
                F.filter("tags", lambda b: b > a),
                lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b")),
            ),
        )
    )
    return rows.select(*keep, w.alias("weight"), F.inline(pairs))
