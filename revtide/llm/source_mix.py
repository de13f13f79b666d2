"""Mixing sources to target weights by hash thresholds.

Every document has a fixed place on a line of hash values.  A source's budget
is met by taking the documents below a threshold, which is found from token
sums by hash bucket: whole buckets first, then finer buckets inside the one
that the budget cuts.  Nothing is sorted, reruns agree, and a larger budget
always contains the smaller one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revtide.llm.common import read
from revtide.sources.tables import materialize

BITS = 10
LEVELS = 4
MAX_REPEATS = 3
WEIGHTS = (1.0, 2.0, 3.0)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source, source_size, target`` for the sources of ``sizes`` (``source, size``).

    Sources in code-point order, null last, take the ``weights`` in turn and
    share the whole of all sizes by them.  A target stops at ``max_repeats``
    times its source's size and the excess goes to the others by weight.  The
    windows run over one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    totals = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))
    totals = totals.withColumn("cap", F.col("source_size") * float(max_repeats)).withColumn("level", F.col("cap") / F.col("weight"))
    everything = Window.partitionBy()
    before = Window.orderBy("level", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    # What one unit of weight gets if every source that fills up earlier is full.
    share = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    totals = totals.withColumn("share", share)
    unit = F.max(F.when(F.col("level") >= F.col("share"), F.col("share"))).over(everything)
    return totals.withColumn("unit", unit).select(
        "source", "source_size", F.least("cap", F.coalesce(F.col("unit") * F.col("weight"), F.col("cap"))).alias("target")
    )


def _place() -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit("mix"), "doc_id"), 64 - BITS * LEVELS)


def source_thresholds(
    spark: SparkSession, sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS
) -> DataFrame:
    """One row for each source of ``sizes`` (``doc_id, source, size``): how often it is taken whole, and its threshold."""
    size = F.coalesce("size", F.lit(0)).cast("long").alias("size")
    sizes = materialize(spark, sizes.select("source", size, _place().alias("place")), "mix-sizes")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    bounds = source_targets(sizes, weights, max_repeats).withColumn("whole", whole)
    bounds = bounds.withColumn("need", F.col("target") - F.col("whole") * F.col("source_size")).withColumn("below", F.lit(0).cast("long"))
    bounds = materialize(spark, bounds, "mix-bounds")
    for level in range(1, LEVELS + 1):
        bounds = materialize(spark, _refined(sizes, bounds, level), "mix-bounds")
    return bounds.select(F.col("source").alias("mixed_source"), "source_size", "target", "whole", "below")


def with_copies(docs: DataFrame, thresholds: DataFrame) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``copies``: how often the mix takes each document.

    Every document of a source is taken as often as the target holds the
    source whole, and those below the threshold once more.  Rows that repeat a
    ``doc_id`` are taken together; an empty table gives no rows.  Columns of
    ``docs`` that have one of the three names are replaced, all others stay.
    """
    added = ("source_size", "target", "copies")
    own = F.struct(*[c for c in docs.columns if c.lower() not in added]).alias("own")
    joined = docs.select("doc_id", "source", own).join(thresholds, F.col("source").eqNullSafe(F.col("mixed_source")))
    copies = F.col("whole") + (_place() < F.col("below")).cast("long")
    return joined.withColumn("copies", copies).select("own.*", *added)


def _refined(sizes: DataFrame, bounds: DataFrame, level: int) -> DataFrame:
    """``bounds`` with the threshold ``below`` moved to a finer bucket edge.

    ``below`` holds the hash prefix of the bucket that the budget cuts and
    ``need`` what is still to be taken from it.  The last level takes the cut
    bucket if that comes nearer to the budget.
    """
    named = bounds.select(F.col("source").alias("mixed_source"), F.col("below").alias("cut"))
    prefix = F.shiftright("place", BITS * (LEVELS - level + 1))
    rows = sizes.join(named, F.col("source").eqNullSafe(F.col("mixed_source")) & (prefix == F.col("cut")))
    sums = rows.groupBy("source", F.shiftright("place", BITS * (LEVELS - level)).alias("bucket")).agg(F.sum("size").alias("held"))
    upto = F.sum("held").over(Window.partitionBy("source").orderBy("bucket"))
    sums = sums.where(F.col("held") > 0).withColumn("before", upto - F.col("held"))
    sums = sums.withColumnRenamed("source", "mixed_source")
    joined = bounds.join(
        sums,
        F.col("source").eqNullSafe(F.col("mixed_source"))
        & (F.col("before") <= F.col("need"))
        & (F.col("need") < F.col("before") + F.col("held")),
        "left",
    )
    rest = F.col("need") - F.coalesce("before", F.lit(0))
    # Without a bucket to cut, all of the previous one is below the threshold.
    edge = F.when(F.col("bucket").isNull(), F.shiftleft(F.col("below") + (F.col("need") > 0).cast("long"), BITS)).otherwise(F.col("bucket"))
    if level == LEVELS:
        edge = edge + F.when(rest * 2 > F.col("held"), 1).otherwise(0)
    return joined.select("source", "source_size", "target", "whole", rest.alias("need"), edge.alias("below"))


def word_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id, source, size``: documents measured in words between ASCII white space (null text: 0)."""
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    return docs.select("doc_id", "source", F.coalesce(words, F.lit(0)).cast("long").alias("size"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document of ``documents``: its words and how many the mix takes of them, repeats counted."""
    sizes = materialize(spark, word_sizes(read(spark, base_dir, "documents")), "word-sizes")
    mixed = with_copies(sizes, source_thresholds(spark, sizes))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
