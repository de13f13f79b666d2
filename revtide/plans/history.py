"""The write feed over time: dated states of each page-day, and the feed reduced to what still matters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revtide.functions.columns import tag_set
from revtide.plans.common import CLEAN_URL_STATS_SQL, stats
from revtide.schema import KEY, STAT_UPDATES, VALUE_COLUMNS
from revtide.sources.tables import read_table, small_side
from revtide.sources.url_stats import LoadedStats, comparable, restore_maps, validate

# The columns a budget split depends on.
TRACKED = ("tags", "pif", "pi")
# Keys of the feed above which their last write times are joined by shuffle instead of broadcast.
MAX_BROADCAST_KEYS = 1_000_000


def _listed(column: str) -> Column:
    return F.coalesce(F.array_contains("written_columns", F.lit(column)), F.lit(False))


def dated_states(stored: LoadedStats, updates: DataFrame) -> DataFrame:
    """Every state of every key, with ``bad`` on those of keys whose order can't be told.

    The writes of one key and time are one state; a column counts as set when
    any of them lists it, so a listed null is a value too.  Each column is then
    carried forward on its own from its latest setting.
    """
    w = validate(updates, STAT_UPDATES)
    w = w.select(*KEY, F.col("written_at").alias("valid_from"), tag_set("tags").alias("tags"), "pif", "pi", "written_columns")
    set_to = {c: F.when(_listed(c), F.struct(F.col(c).alias("v"))) for c in TRACKED}
    w = w.select(*KEY, "valid_from", *[v.alias(c) for c, v in set_to.items()])
    w = w.where(F.greatest(*[F.col(c).isNotNull() for c in TRACKED]))
    written = w.groupBy(*KEY, "valid_from").agg(
        *[F.max(c).alias(c) for c in TRACKED],
        F.greatest(*[~F.max(c).eqNullSafe(F.min(c)) for c in TRACKED]).alias("bad"),
    )
    held = stored.per_key.select(
        *KEY,
        F.lit(None).cast("timestamp").alias("valid_from"),
        *[F.struct(F.col(f"lo.{c}").alias("v")).alias(c) for c in TRACKED],
        (~F.col("lo").eqNullSafe(F.col("hi"))).alias("bad"),
    )
    key = Window.partitionBy(*KEY)
    onward = key.orderBy(F.col("valid_from").asc_nulls_first())
    so_far = onward.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = [F.last(c, ignorenulls=True).over(so_far)["v"].alias(c) for c in TRACKED]
    return held.unionByName(written).select(
        *KEY, "valid_from", F.lead("valid_from").over(onward).alias("valid_to"), *carried, F.max("bad").over(key).alias("bad")
    )


def stat_history(states: DataFrame) -> DataFrame:
    """The states of keys whose order is known, as dated intervals."""
    tags = F.coalesce("tags", F.array().cast("array<string>")).alias("tags")
    return states.where("not bad").select(*KEY, "valid_from", "valid_to", tags, "pif", "pi")


def stat_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dated history of each page-day's tags and impressions: the stored row first, then a state per write time."""
    return stat_history(dated_states(stats(spark, base_dir), read_table(spark, base_dir, "stat_updates")))


def deciding_writes(spark: SparkSession, updates: DataFrame) -> DataFrame:
    """The writes that still decide a column of their key, reduced to those columns; equal ones once.

    A write decides a column if no later write of its key sets it; tied writes
    all do.  The last write times are one small row per key and aggregate in
    each task first; they are written before the join, so that a key with a
    large share of all writes can be split there.
    """
    u = validate(updates, STAT_UPDATES)
    last = u.groupBy(*KEY).agg(*[F.max(F.when(_listed(c), F.col("written_at"))).alias(f"last_{c}") for c in VALUE_COLUMNS])
    last = small_side(spark, last, "last-writes", MAX_BROADCAST_KEYS)
    decides = {c: _listed(c) & (F.col("written_at") == F.col(f"last_{c}")) for c in VALUE_COLUMNS}
    named = F.array_compact(F.array(*[F.when(decides[c], F.lit(c)) for c in sorted(VALUE_COLUMNS)]))
    kept = u.join(last, KEY).select(
        *KEY, *[F.when(decides[c], F.col(c)).alias(c) for c in VALUE_COLUMNS], "written_at", named.alias("written_columns")
    )
    return restore_maps(comparable(kept.where(F.size("written_columns") > 0)).dropDuplicates())


def compact_feed_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The write feed without the writes, and the columns of writes, that later ones have replaced."""
    return deciding_writes(spark, read_table(spark, base_dir, "stat_updates"))


# Reference SQL (DuckDB) of both, for the tests.  The history looks up each
# column of each state with a subquery of its own.
STAT_HISTORY_SQL = (
    "WITH "
    + CLEAN_URL_STATS_SQL
    + """,
w AS (
  SELECT DISTINCT url, date, written_at, written_columns, pif, pi,
         list_sort(list_distinct(coalesce(tags, []::VARCHAR[]))) AS tags
  FROM stat_updates WHERE list_has_any(written_columns, ['tags', 'pif', 'pi'])),
cell AS (
  SELECT url, date, written_at, 'tags' AS c, CAST(tags AS VARCHAR) AS v FROM w WHERE list_contains(written_columns, 'tags')
  UNION ALL SELECT url, date, written_at, 'pif', CAST(pif AS VARCHAR) FROM w WHERE list_contains(written_columns, 'pif')
  UNION ALL SELECT url, date, written_at, 'pi', CAST(pi AS VARCHAR) FROM w WHERE list_contains(written_columns, 'pi')),
bad AS (
  SELECT DISTINCT url, date FROM
    (SELECT url, date FROM cell GROUP BY url, date, written_at, c HAVING count(DISTINCT coalesce(v, 'null')) > 1)
  UNION SELECT url, date FROM dist GROUP BY url, date HAVING count(*) > 1),
st AS (SELECT DISTINCT url, date, written_at AS f FROM w UNION ALL SELECT url, date, NULL FROM clean),
one AS (SELECT url, date, written_at, any_value(tags) FILTER (list_contains(written_columns, 'tags')) AS tags,
               any_value(pif) FILTER (list_contains(written_columns, 'pif')) AS pif,
               any_value(pi) FILTER (list_contains(written_columns, 'pi')) AS pi,
               bool_or(list_contains(written_columns, 'tags')) AS has_tags, bool_or(list_contains(written_columns, 'pif')) AS has_pif,
               bool_or(list_contains(written_columns, 'pi')) AS has_pi
        FROM w GROUP BY ALL),
full_st AS (
  SELECT st.url, st.date, st.f, lead(st.f) OVER (PARTITION BY st.url, st.date ORDER BY st.f NULLS FIRST) AS t
  FROM st WHERE NOT EXISTS (SELECT 1 FROM bad b WHERE b.url = st.url AND b.date = st.date))
SELECT s.url, s.date, s.f AS valid_from, s.t AS valid_to,
  coalesce(CASE WHEN max(o.written_at) FILTER (o.has_tags) IS NULL THEN any_value(c.tags)
                ELSE (max_by(struct_pack(x := o.tags), o.written_at) FILTER (o.has_tags)).x END, []) AS tags,
  CASE WHEN max(o.written_at) FILTER (o.has_pif) IS NULL THEN any_value(c.pif)
       ELSE (max_by(struct_pack(x := o.pif), o.written_at) FILTER (o.has_pif)).x END AS pif,
  CASE WHEN max(o.written_at) FILTER (o.has_pi) IS NULL THEN any_value(c.pi)
       ELSE (max_by(struct_pack(x := o.pi), o.written_at) FILTER (o.has_pi)).x END AS pi
FROM full_st s
LEFT JOIN one o ON o.url = s.url AND o.date = s.date AND o.written_at <= s.f
LEFT JOIN clean c ON c.url = s.url AND c.date = s.date
GROUP BY s.url, s.date, s.f, s.t
"""
)

_DECIDES = "list_contains(u.written_columns, '{c}') AND u.written_at = last_{c}"

COMPACT_FEED_SQL = (
    "WITH l AS (SELECT url, date, "
    + ", ".join(f"max(written_at) FILTER (list_contains(written_columns, '{c}')) AS last_{c}" for c in VALUE_COLUMNS)
    + " FROM stat_updates GROUP BY ALL), d AS (SELECT DISTINCT u.url, u.date, u.written_at, "
    + ", ".join(
        f"CASE WHEN {_DECIDES.format(c=c)} THEN {f'list_sort(map_entries({c}))' if c in ('revs', 'counts') else 'u.' + c} END AS {c}"
        for c in VALUE_COLUMNS
    )
    + ", list_filter(["
    + ", ".join(f"CASE WHEN {_DECIDES.format(c=c)} THEN '{c}' END" for c in sorted(VALUE_COLUMNS))
    + "], lambda c: c IS NOT NULL) AS written_columns FROM stat_updates u JOIN l ON l.url = u.url AND l.date = u.date) "
    "SELECT url, date, tags, map_from_entries(revs) AS revs, rev, pic, pif, pi, map_from_entries(counts) AS counts, written_at, "
    "written_columns FROM d WHERE len(written_columns) > 0"
)
