"""Queries over the write feed: merging it, validating it and finding late days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtide.functions.columns import MICROS_PER_HOUR, utc_day_micros
from revtide.operators import feed as ops
from revtide.operators.allocation import allocate
from revtide.operators.tags import tag_weights
from revtide.plans.common import CLEAN_URL_STATS_SQL, campaigns, stats
from revtide.schema import VALUE_COLUMNS
from revtide.sources.tables import materialize, read_table, small_side
from revtide.sources.url_stats import load_url_stats

# Dates above which the set of late dates is joined by shuffle instead of broadcast.
MAX_BROADCAST_DATES = 1_000_000


def updates(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "stat_updates")


def merged_stats(spark: SparkSession, base_dir: str):
    """``(merged rows, keys whose tied writes were set aside)``."""
    cells = ops.reduce_writes(ops.normalised_writes(updates(spark, base_dir)))
    return ops.merge_cells(stats(spark, base_dir), cells)


def merge_stat_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """url_stats after applying every write, the latest write of each cell winning."""
    return merged_stats(spark, base_dir)[0]


def tied_update_writes(spark: SparkSession, base_dir: str) -> DataFrame:
    """(url, date, written_at) carrying two or more different writes."""
    d = ops.distinct_writes(updates(spark, base_dir))
    g = d.groupBy("url", "date", "written_at").agg(F.count(F.lit(1)).alias("writes"))
    return g.where(F.col("writes") > 1)


def invalid_update_writes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct writes that cannot be applied as they stand, with the first reason and repeats."""
    from revtide.sources.url_stats import comparable, validate
    from revtide.schema import STAT_UPDATES

    v = comparable(validate(updates(spark, base_dir), STAT_UPDATES))
    g = v.groupBy(*v.columns).agg(F.count(F.lit(1)).alias("writes"))
    known = F.array(*[F.lit(c) for c in VALUE_COLUMNS])
    listed = F.coalesce(F.col("written_columns"), F.array().cast("array<string>"))
    unknown = F.size(F.array_except(listed, known)) > 0
    stray = F.lit(False)
    for c in VALUE_COLUMNS:
        stray = stray | (~F.array_contains(listed, F.lit(c)) & F.col(c).isNotNull())
    reason = (
        F.when(F.size(listed) == 0, F.lit("no_columns"))
        .when(unknown, F.lit("unknown_column"))
        .when(stray, F.lit("stray_value"))
    )
    return g.select("url", "date", "written_at", reason.alias("reason"), "writes").where(F.col("reason").isNotNull())


def default_cutoff(spark: SparkSession, base_dir: str) -> dt.datetime:
    """00:00 UTC after the latest day named by the feed: the end of the last regular run."""
    last = updates(spark, base_dir).agg(F.max("date")).first()[0]
    return dt.datetime.combine(last + dt.timedelta(days=1), dt.time(0, 0))


def _cutoff_col(cutoff):
    return F.timestamp_micros(F.lit(int((cutoff.replace(tzinfo=dt.timezone.utc) if cutoff.tzinfo is None else cutoff).timestamp() * 1_000_000)))


def late_days_to_rerun(spark: SparkSession, base_dir: str, cutoff: dt.datetime | None = None) -> DataFrame:
    """Dates with distinct writes after ``cutoff`` (naive times are UTC), with counts and times."""
    c = default_cutoff(spark, base_dir) if cutoff is None else cutoff
    late = ops.distinct_writes(updates(spark, base_dir).where(F.col("written_at") > _cutoff_col(c)))
    return late.groupBy("date").agg(
        F.count(F.lit(1)).alias("writes"),
        F.count_distinct("url").alias("urls"),
        F.min("written_at").alias("first_at"),
        F.max("written_at").alias("last_at"),
    )


def update_lag_by_day(spark: SparkSession, base_dir: str, grace_hours: float = 24) -> DataFrame:
    """Per date: distinct writes, late ones, and the greatest lag in hours after the day began."""
    d = ops.distinct_writes(updates(spark, base_dir))
    lag_h = (F.unix_micros("written_at") - utc_day_micros("date")) / F.lit(float(MICROS_PER_HOUR))
    return d.groupBy("date").agg(
        F.count(F.lit(1)).alias("writes"),
        F.sum(F.when(ops.late_flag("date", "written_at", grace_hours), 1).otherwise(0)).cast("bigint").alias("late_writes"),
        F.max(lag_h).alias("max_lag_hours"),
    )


# Rounding that sums of doubles may show, relative to the weights summed.
SUM_ROUNDING = 1e-12


def late_write_total_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """(date, tag) totals that the write feed changes: before and after the merge.

    One pass over the merge gives every row's weight before and after.
    Whether a total changed is read from the changed rows alone, so a small
    change shows in a total of any size.
    """
    cells = ops.reduce_writes(ops.normalised_writes(updates(spark, base_dir)))
    rows = ops.merge_with_stored(stats(spark, base_dir), cells)
    used = ("tags", "pi", "pif")
    is_new = F.col("stored_row").isNull()
    changed = is_new | ~F.struct(*used).eqNullSafe(F.struct(*[F.col(f"stored_row.{c}").alias(c) for c in used]))
    after = F.struct(F.lit(1.0).alias("sign"), *used)
    before = F.struct(F.lit(-1.0).alias("sign"), *[F.col(f"stored_row.{c}").alias(c) for c in used])
    versions = rows.select("date", changed.alias("changed"), F.inline(F.when(is_new, F.array(after)).otherwise(F.array(before, after))))
    per_tag = tag_weights(versions, keep=("date", "changed", "sign"))
    moved = F.when(F.col("changed"), F.col("weight")).otherwise(0.0)
    totals = per_tag.groupBy("date", "tag").agg(
        F.sum(F.when(F.col("sign") < 0, F.col("weight")).otherwise(0.0)).alias("before"),
        F.sum(F.when(F.col("sign") > 0, F.col("weight")).otherwise(0.0)).alias("after"),
        F.sum(F.col("sign") * moved).alias("change"),
        F.sum(F.abs(moved)).alias("moved"),
    )
    return totals.where(F.abs("change") > F.lit(SUM_ROUNDING) * F.col("moved")).select("date", "tag", "before", "after")


def quarantine_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per date and reason, the keys and rows that loading and merging set aside.

    ``conflicting_rows``: stored keys with two or more different rows (rows
    counts their stored copies).  ``tied_writes``: keys whose latest feed
    writes of a cell tie with different values (rows counts their writes).
    """
    from revtide.plans.audit import conflicting_keys

    stored = conflicting_keys(spark, base_dir).groupBy("date").agg(
        F.count(F.lit(1)).alias("keys"), F.sum("copies").cast("bigint").alias("rows")
    ).withColumn("reason", F.lit("conflicting_rows"))
    writes = ops.normalised_writes(updates(spark, base_dir))
    cells = writes.groupBy("url", "date").agg(*ops.cell_aggregates(writes), F.count(F.lit(1)).alias("n"))
    tied = cells.where(ops.tied(cells)).groupBy("date").agg(
        F.count(F.lit(1)).alias("keys"), F.sum("n").cast("bigint").alias("rows")
    ).withColumn("reason", F.lit("tied_writes"))
    return stored.unionByName(tied).select("date", "reason", "keys", "rows")


def late_dates(spark: SparkSession, base_dir: str, cutoff: dt.datetime) -> DataFrame:
    """Distinct dates with a write after ``cutoff``."""
    return updates(spark, base_dir).where(F.col("written_at") > _cutoff_col(cutoff)).select("date").distinct()


def merged_dates(spark: SparkSession, base_dir: str, dates: DataFrame) -> DataFrame:
    """The merged statistics of some dates (a one-column frame)."""
    stored = load_url_stats(read_table(spark, base_dir, "url_stats").join(dates, "date", "left_semi"))
    writes = ops.normalised_writes(updates(spark, base_dir).join(dates, "date", "left_semi"))
    return ops.merge_cells(stored, ops.reduce_writes(writes))[0]


def backfill_late_days_job(spark: SparkSession, base_dir: str, cutoff: dt.datetime | None = None) -> DataFrame:
    """Merge the feed, then redo the budget split of every date written after ``cutoff``."""
    c = default_cutoff(spark, base_dir) if cutoff is None else cutoff
    dates = small_side(spark, late_dates(spark, base_dir, c), "late_dates", MAX_BROADCAST_DATES)
    # Both inputs lose the other dates before their first shuffle.  The merge
    # is written once to the scratch folder: the split reads its rows twice
    # (totals, then shares), and recomputing would repeat the merge's shuffles.
    merged = materialize(spark, merged_dates(spark, base_dir, dates), "merged")
    out = allocate(spark, merged, campaigns(spark, base_dir), by=("date",))
    return out.select("url", "date", "revs", "rev")


# Reference SQL (DuckDB) of the feed checks, for the tests.
_DISTINCT_WRITES_SQL = """
dw AS (
  SELECT DISTINCT url, date, tags, list_sort(map_entries(revs)) AS revs_e, rev, pic, pif, pi,
         list_sort(map_entries(counts)) AS counts_e, written_at, written_columns
  FROM stat_updates)
"""

TIED_UPDATE_WRITES_SQL = (
    "WITH " + _DISTINCT_WRITES_SQL + """SELECT url, date, written_at, count(*) AS writes
    FROM dw GROUP BY ALL HAVING count(*) > 1"""
)

UPDATE_LAG_BY_DAY_SQL = (
    "WITH "
    + _DISTINCT_WRITES_SQL
    + """SELECT date, count(*) AS writes,
       CAST(sum(CASE WHEN written_at >= CAST(date AS TIMESTAMPTZ) + INTERVAL 48 HOUR THEN 1 ELSE 0 END) AS BIGINT) AS late_writes,
       max(epoch_us(written_at) - epoch_us(CAST(date AS TIMESTAMPTZ))) / 3600000000.0 AS max_lag_hours
    FROM dw GROUP BY date"""
)

LATE_DAYS_TO_RERUN_SQL = (
    "WITH "
    + _DISTINCT_WRITES_SQL
    + """, c AS (SELECT CAST(max(date) + INTERVAL 1 DAY AS TIMESTAMPTZ) AS cut FROM stat_updates)
    SELECT date, count(*) AS writes, count(DISTINCT url) AS urls, min(written_at) AS first_at, max(written_at) AS last_at
    FROM dw, c WHERE written_at > c.cut GROUP BY date"""
)

INVALID_UPDATE_WRITES_SQL = """
WITH g AS (
  SELECT url, date, tags, list_sort(map_entries(revs)) AS revs_e, rev, pic, pif, pi,
         list_sort(map_entries(counts)) AS counts_e, written_at, written_columns, count(*) AS writes
  FROM stat_updates GROUP BY ALL),
r AS (
  SELECT url, date, written_at, writes,
    CASE
      WHEN len(written_columns) = 0 THEN 'no_columns'
      WHEN len(list_filter(written_columns, lambda c: NOT list_contains(['tags','revs','rev','pic','pif','pi','counts'], c))) > 0
        THEN 'unknown_column'
      WHEN (tags IS NOT NULL AND NOT list_contains(written_columns, 'tags'))
        OR (revs_e IS NOT NULL AND NOT list_contains(written_columns, 'revs'))
        OR (rev IS NOT NULL AND NOT list_contains(written_columns, 'rev'))
        OR (pic IS NOT NULL AND NOT list_contains(written_columns, 'pic'))
        OR (pif IS NOT NULL AND NOT list_contains(written_columns, 'pif'))
        OR (pi IS NOT NULL AND NOT list_contains(written_columns, 'pi'))
        OR (counts_e IS NOT NULL AND NOT list_contains(written_columns, 'counts')) THEN 'stray_value'
    END AS reason
  FROM g)
SELECT url, date, written_at, reason, writes FROM r WHERE reason IS NOT NULL
"""


def _merge_sql() -> str:
    """Reference merge: per column, the values written at the column's latest write time."""
    value = {
        "tags": "list_sort(list_distinct(coalesce(tags, []::VARCHAR[])))",
        "revs": "coalesce(list_sort(map_entries(revs)), [])",
        "rev": "rev",
        "pic": "pic",
        "pif": "pif",
        "pi": "pi",
        "counts": "coalesce(list_sort(map_entries(counts)), [])",
    }
    stored = {"tags": "s.tags", "revs": "s.revs_e", "rev": "s.rev", "pic": "s.pic", "pif": "s.pif", "pi": "s.pi", "counts": "s.counts_e"}
    empty = {"tags": "[]::VARCHAR[]", "revs": "[]", "counts": "[]"}
    ctes = [
        "w AS (SELECT url, date, written_at, written_columns, "
        + ", ".join(f"{e} AS {c}" for c, e in value.items())
        + " FROM stat_updates)"
    ]
    for c in value:
        ctes.append(
            f"l_{c} AS (SELECT url, date, max(written_at) AS ts FROM w WHERE list_contains(written_columns, '{c}') GROUP BY url, date)"
        )
        ctes.append(
            f"v_{c} AS (SELECT w.url, w.date, any_value(w.{c}) AS v, count(DISTINCT [w.{c}]) AS n FROM w "
            f"JOIN l_{c} l ON l.url = w.url AND l.date = w.date AND l.ts = w.written_at "
            f"WHERE list_contains(w.written_columns, '{c}') GROUP BY w.url, w.date)"
        )
    ctes.append("bad AS (SELECT url, date FROM dist GROUP BY url, date HAVING count(*) > 1)")
    ctes.append(
        "tie AS (" + " UNION ".join(f"SELECT url, date FROM v_{c} WHERE n > 1" for c in value) + ")"
    )
    ctes.append("keys AS (SELECT url, date FROM w UNION SELECT url, date FROM clean)")
    cols = []
    for c in value:
        old = f"coalesce({stored[c]}, {empty[c]})" if c in empty else stored[c]
        cols.append(f"CASE WHEN t.url IS NULL AND v_{c}.url IS NOT NULL THEN v_{c}.v ELSE {old} END AS {c}_m")
    joins = " ".join(f"LEFT JOIN v_{c} ON v_{c}.url = k.url AND v_{c}.date = k.date" for c in value)
    ctes.append(
        "merged AS (SELECT k.url, k.date, "
        + ", ".join(cols)
        + " FROM keys k LEFT JOIN clean s ON s.url = k.url AND s.date = k.date "
        + "LEFT JOIN tie t ON t.url = k.url AND t.date = k.date "
        + joins
        + " WHERE NOT EXISTS (SELECT 1 FROM bad b WHERE b.url = k.url AND b.date = k.date)"
        + " AND (s.url IS NOT NULL OR t.url IS NULL))"
    )
    ctes.append(
        "mclean AS (SELECT url, date, tags_m AS tags, revs_m AS revs_e, rev_m AS rev, pic_m AS pic, pif_m AS pif, "
        "pi_m AS pi, counts_m AS counts_e, coalesce(CAST(pi_m AS DOUBLE) * pif_m, 0.0) AS w FROM merged)"
    )
    return "WITH " + CLEAN_URL_STATS_SQL + ", " + ", ".join(ctes) + " "


MERGE_STAT_UPDATES_SQL = (
    _merge_sql()
    + """SELECT url, date, tags, map_from_entries(revs_e) AS revs, rev, pic, pif, pi, map_from_entries(counts_e) AS counts
    FROM mclean"""
)

_TOTALS_OF = """
{name} AS (
  SELECT date, tag, sum(weight) AS pi FROM (
    SELECT date, unnest(tags) AS tag, w AS weight FROM {src} WHERE len(tags) > 0
    UNION ALL SELECT date, 'invalid', 1.0 FROM {src} WHERE len(tags) = 0) GROUP BY ALL)
"""

LATE_WRITE_TOTAL_CHANGES_SQL = (
    _merge_sql()
    + ", "
    + _TOTALS_OF.format(name="tb", src="clean")
    + ", "
    + _TOTALS_OF.format(name="ta", src="mclean")
    + """SELECT coalesce(b.date, a.date) AS date, coalesce(b.tag, a.tag) AS tag,
       coalesce(b.pi, 0.0) AS before, coalesce(a.pi, 0.0) AS after
    FROM tb b FULL JOIN ta a ON a.date = b.date AND a.tag = b.tag
    WHERE abs(coalesce(b.pi, 0.0) - coalesce(a.pi, 0.0))
          > 1e-9 * greatest(1.0, abs(coalesce(b.pi, 0.0)), abs(coalesce(a.pi, 0.0)))"""
)


def _backfill_sql() -> str:
    from revtide.plans.revenue import _split_sql

    return (
        _merge_sql()
        + """, late AS (SELECT DISTINCT date FROM stat_updates
               WHERE written_at > (SELECT CAST(max(date) + INTERVAL 1 DAY AS TIMESTAMPTZ) FROM stat_updates)),
        scope AS (SELECT * FROM mclean WHERE date IN (SELECT date FROM late)),
        tot AS (SELECT date, tag, sum(w) AS total FROM (SELECT date, unnest(tags) AS tag, w FROM scope) GROUP BY ALL), """
        + _split_sql("scope", "tot")
        + "SELECT url, date, revs, rev FROM split"
    )


BACKFILL_LATE_DAYS_SQL = _backfill_sql()


QUARANTINE_REPORT_SQL = (
    _merge_sql()
    + """, vk AS (
      SELECT url, date, count(*) AS versions, sum(n) AS copies FROM (
        SELECT url, date, tags, revs_e, rev, pic, pif, pi, counts_e, count(*) AS n FROM norm GROUP BY ALL)
      GROUP BY url, date),
    wn AS (SELECT url, date, count(*) AS n FROM stat_updates GROUP BY url, date)
    SELECT date, 'conflicting_rows' AS reason, count(*) AS keys, CAST(sum(copies) AS BIGINT) AS rows
    FROM vk WHERE versions > 1 GROUP BY date
    UNION ALL
    SELECT t.date, 'tied_writes', count(*), CAST(sum(wn.n) AS BIGINT)
    FROM (SELECT DISTINCT url, date FROM tie) t JOIN wn ON wn.url = t.url AND wn.date = t.date GROUP BY t.date"""
)
