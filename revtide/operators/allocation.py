"""Campaign budget split.

For a period (a day, or a whole range) and a campaign with tag ``t`` and
budget ``b``, every row carrying ``t`` receives ``w / T(t) * b`` under the
key ``cp_<name>`` of its revenue map, where ``w = pi * pif`` and ``T(t)`` is
the summed weight of the period's rows carrying ``t``.  The row's ``rev`` is
then the sum of its revenue map, other entries included.

Plan shape (the wide rows are never shuffled):

1. explode tags of the input to ``(period, tag, w)``, keep campaign tags,
   and sum per ``(period, tag)`` with partial aggregation;
2. join those totals to the campaigns on ``tag`` and collect, per period,
   one array of offers ``(ord, key, tag, budget, total)`` - bounded by the
   number of campaigns;
3. write that per-period table to the shared scratch folder, count it, and
   broadcast it when the count is within bounds;
4. join it to the rows on the period (for a single undated period, attach
   its one offers array as a scalar subquery instead) and apply the matching
   offers with higher-order functions, the greatest ``ord`` winning among
   offers that share a revenue key.

With many campaigns that would put a long array on every row.  Then the
offers stay one small row per ``(period, tag)``, meet the exploded tags there,
and only rows with a match bring theirs back to the wide row by its key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revtide.functions.columns import micros, sum_values, weight, wrap_int32
from revtide.schema import CAMPAIGN_PREFIX, CAMPAIGNS, KEY
from revtide.sources.tables import small_side
from revtide.sources.url_stats import validate

# Offer rows (periods) above which the offers table is not broadcast; its
# written size is checked against the session's broadcast threshold as well.
MAX_BROADCAST_PERIODS = 100_000

# Offers of a period up to which they travel as one array with each row.
MAX_ROW_OFFERS = 100
# (period, tag) pairs with offers above which they are joined by shuffle instead of broadcast.
MAX_BROADCAST_TAGS = 1_000_000

OFFER = T.StructType(
    [
        T.StructField("neg_ord", T.LongType()),
        T.StructField("ord", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("tag", T.StringType()),
        T.StructField("budget", T.DoubleType()),
        T.StructField("total", T.DoubleType()),
    ]
)


def campaign_table(campaigns: DataFrame, float_budgets: bool = False) -> DataFrame:
    """Campaigns in declared shape; ``float_budgets`` rounds budgets to 32-bit floats."""
    c = validate(campaigns, CAMPAIGNS)
    if float_budgets:
        c = c.withColumn("budget", F.col("budget").cast("float").cast("double"))
    return c


def campaign_tag_totals(rows: DataFrame, campaigns: DataFrame, by: Sequence[str]) -> DataFrame:
    """``(by..., tag, total, rows)`` for campaign tags carried by at least one row.

    ``total`` sums ``w = pi * pif`` over the rows carrying the tag exactly.
    The campaign tags are a semi-join filter on the exploded rows; the
    planner broadcasts them when the campaigns file is small.
    """
    exploded = rows.select(*by, F.explode("tags").alias("tag"), weight().alias("w"))
    wanted = exploded.join(campaigns.select("tag").distinct(), "tag", "left_semi")
    return wanted.groupBy(*by, "tag").agg(F.sum("w").alias("total"), F.count(F.lit(1)).alias("rows"))


def offers_by_period(totals: DataFrame, campaigns: DataFrame, by: Sequence[str]) -> DataFrame:
    """One row per period (``by``, which may name the tag too): its campaigns, with the totals of their tags."""
    j = totals.join(campaigns, "tag")
    offer = F.struct(
        (-F.col("ord")).alias("neg_ord"),
        F.col("ord"),
        F.col("name"),
        F.concat(F.lit(CAMPAIGN_PREFIX), F.col("name")).alias("key"),
        F.col("tag"),
        F.col("budget"),
        F.col("total").cast("double").alias("total"),
    )
    # Sorted by descending ord, so the first offer of a key is the one that wins.
    return j.groupBy(*by).agg(F.array_sort(F.collect_list(offer)).alias("offers"))


def share(w: Column, total: Column, budget: Column, undefined_as_nan: bool = False) -> Column:
    """``w / total * budget``; 0.0 (or NaN) when the total is 0."""
    fallback = F.lit(float("nan")) if undefined_as_nan else F.lit(0.0)
    return F.when(total == 0, fallback).otherwise(w / total * budget)


def match_period_offers(rows: DataFrame, offers: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add ``matched``: of the offers of the row's period, those whose tag it carries (descending ord)."""
    if by:
        j = rows.join(offers, list(by), "left")
    else:
        # One period: its single offers array is an uncorrelated scalar
        # subquery, evaluated once and attached to every row without a join.
        j = rows.withColumn("offers", offers.select("offers").scalar())
    matched = F.filter(F.coalesce(F.col("offers"), _no_offers()), lambda o: F.array_contains(F.col("tags"), o["tag"]))
    return j.withColumn("matched", matched).drop("offers")


def match_tag_offers(rows: DataFrame, offers: DataFrame, by: Sequence[str]) -> DataFrame:
    """The same from offers by period and tag, for rows that are unique by key and period."""
    key = list(dict.fromkeys([*KEY, *by]))
    tags = rows.select(*key, F.explode("tags").alias("tag"))
    found = tags.join(offers, [*by, "tag"]).groupBy(*key).agg(F.array_sort(F.flatten(F.collect_list("offers"))).alias("matched"))
    return rows.join(found, key, "left").withColumn("matched", F.coalesce("matched", _no_offers()))


def _no_offers() -> Column:
    return F.array().cast(T.ArrayType(OFFER))


def pay_matched(j: DataFrame, undefined_as_nan: bool = False) -> DataFrame:
    """Add ``paid``, new ``revs`` and ``rev`` to rows with ``matched`` offers.

    ``paid`` keeps, per revenue key, the greatest ord's ``(key, name, ord, share)``.
    """
    w = weight()
    j = j.withColumn("_keys", F.transform("matched", lambda o: o["key"]))
    j = j.withColumn(
        "paid",
        F.transform(
            F.filter("matched", lambda o, i: F.array_position(F.col("_keys"), o["key"]) == i + 1),
            lambda o: F.struct(
                o["key"].alias("key"),
                o["name"].alias("name"),
                o["ord"].alias("ord"),
                share(w, o["total"], o["budget"], undefined_as_nan).alias("share"),
            ),
        ),
    )
    paid_keys = F.transform("paid", lambda p: p["key"])
    kept = F.map_filter("revs", lambda k, _v: ~F.array_contains(paid_keys, k))
    new = F.map_from_arrays(paid_keys, F.transform("paid", lambda p: p["share"]))
    j = j.withColumn("revs", F.map_concat(kept, new))
    j = j.withColumn("rev", sum_values("revs"))
    return j.drop("_keys")


def allocate(
    spark: SparkSession,
    rows: DataFrame,
    campaigns: DataFrame,
    by: Sequence[str] = ("date",),
    totals: DataFrame | None = None,
    compat: bool = False,
) -> DataFrame:
    """Budget split of ``rows`` per period ``by`` (``()`` for one undated period).

    ``totals`` may supply ``(by..., tag, total)`` in place of computed sums.
    ``compat`` reproduces the historic stored values: 32-bit float budgets and
    NaN shares where a total is 0.
    """
    by = list(by)
    camp = campaign_table(campaigns, float_budgets=compat)
    if totals is None:
        totals = campaign_tag_totals(rows, camp, by)
    if camp.count() > MAX_ROW_OFFERS:
        by_tag = small_side(spark, offers_by_period(totals, camp, [*by, "tag"]), "tag-offers", MAX_BROADCAST_TAGS)
        # Campaigns on tags that no row carries make no offer.
        most = by_tag.groupBy(*by).agg(F.sum(F.size("offers")).alias("n")).agg(F.max("n")).first()[0] or 0
        if most > MAX_ROW_OFFERS:
            return pay_matched(match_tag_offers(rows, by_tag, by), undefined_as_nan=compat)
    offers = small_side(spark, offers_by_period(totals, camp, by), "offers", MAX_BROADCAST_PERIODS)
    return pay_matched(match_period_offers(rows, offers, by), undefined_as_nan=compat)


def compat_rev(rev: str | Column = "rev") -> Column:
    """Historic stored ``rev``: 32-bit wrapped millionths, 0 for NaN."""
    r = F.col(rev) if isinstance(rev, str) else rev
    return wrap_int32(F.when(F.isnan(r), F.lit(0).cast("bigint")).otherwise(micros(r)))
