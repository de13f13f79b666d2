"""Jobs that store their results: budget splits, feed merge, copies and enrichment.

Every job reads its inputs from a :class:`~revtide.sources.tables.TableStore`
and writes new table versions into it.  Writes are keyed upserts that change
only the listed columns of the keys concerned.  The first write to a
statistics table stores it whole, by day; from then on a run writes only the
days it touches.  A new version becomes current only after it is fully
written, so a failed run leaves every table as it was.

Budget and enrichment jobs update the table they read, or another one named
by ``output``, which is made if it does not exist.

Each job returns a small summary dict of what it wrote.  Intermediate tables
a job writes to the scratch folder are removed when it finishes.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revtide.functions.columns import micros
from revtide.operators import feed as feed_ops
from revtide.operators.allocation import allocate, compat_rev
from revtide.operators.tags import tag_totals
from revtide.plans.archiving import moved_days
from revtide.plans.common import as_date, next_day
from revtide.plans.copy import conflicting_rows, copy_any_table, key_summary, semi_join
from revtide.plans.enrich import enrich, fetch_replies, latest_outcomes
from revtide.plans.gaps import missing_rows
from revtide.plans.history import dated_states, deciding_writes, stat_history
from revtide.plans.payouts import RANGE, payout_corrections, site_payouts, utc_stamp
from revtide.plans.retag import chosen_spellings, filled_tags, respelled_campaigns, respelled_rows
from revtide.plans.revenue import MissingTotalsError
from revtide.plans.stored_revenue import REVENUE_COLUMNS, without_stale_entries
from revtide.session import scratch_scope
from revtide.schema import KEY, SHARE_RESPONSES, URL_STATS, VALUE_COLUMNS
from revtide.sources.tables import TableStore, materialize, small_side
from revtide.sources.upsert import carry_columns, upsert_columns, upsert_rows
from revtide.sources.url_stats import in_range, load_url_stats, quarantined_rows, split_versions, validate

log = logging.getLogger(__name__)


def _scoped(job):
    """Run ``job`` inside a scratch scope, so its intermediate folders are removed afterwards."""
    import functools

    @functools.wraps(job)
    def run(spark, *args, **kwargs):
        with scratch_scope(spark):
            return job(spark, *args, **kwargs)

    return run

MAX_BROADCAST_DATES = 1_000_000


def _scope(start=None, end=None):
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("date") >= F.lit(as_date(start)))
    if end is not None:
        cond = cond & (F.col("date") < F.lit(as_date(end)))
    return cond


def _load(spark: SparkSession, store: TableStore, table: str, start=None, end=None):
    """Raw rows of a range and the loader's per-key summary, written once to scratch.

    Materializing the summary means the clean rows and the quarantine come
    from one pass over the input, and a lost executor cannot force that pass
    to run again.
    """
    raw = in_range(store.read(table), start, end)
    per_key = materialize(spark, load_url_stats(raw).per_key, f"{table}-per-key")
    return raw, split_versions(per_key)


def _set_aside(store: TableStore, name: str, rows: DataFrame, start=None, end=None) -> int:
    """Make ``rows`` what table ``name`` holds for ``[start, end)``; its other dates stay.

    Rows with a date are kept by day, so a run writes only the days of its range.
    """
    new = materialize(store.spark, rows, f"{name}-rows")
    n, inside = new.count(), F.coalesce(_scope(start, end), F.lit(False))
    if store.is_by_day(name):
        held = store.read(name).where(inside).select("date").distinct().collect()  # no more than the calendar has
        if n or held:
            store.replace_days(name, new, [r["date"] for r in held])
    elif n or store.exists(name):
        if store.exists(name):
            new = store.read(name).where(~inside).unionByName(new, allowMissingColumns=True)
        dated = T.StructField("date", T.DateType()) in new.schema.fields
        (store.replace_days if dated else store.write)(name, new)
    return n


def _quarantine(store: TableStore, table: str, raw: DataFrame, loaded, start=None, end=None) -> int:
    return _set_aside(store, f"{table}_quarantine", quarantined_rows(raw, loaded.conflict_keys), start, end)


def _store_upsert(store, target, updates, columns, start=None, end=None):
    """Upsert ``columns`` of ``updates`` into ``target`` for the dates of ``[start, end)``."""
    if not store.exists(target):
        return store.replace_days(target, updates.select(*KEY, *columns))
    rows = upsert_columns(
        store.read(target), updates, KEY, columns, scope=_scope(start, end), scoped_only=store.is_by_day(target)
    )
    return store.replace_days(target, rows)


def _store_changed(store, target, updates, columns):
    """Upsert ``columns`` of ``updates`` into ``target``; of a table kept by day, only days with updates are rewritten."""
    held = store.read(target)
    if store.is_by_day(target):
        dates = small_side(store.spark, updates.select("date").distinct(), "changed-dates", MAX_BROADCAST_DATES)
        held = held.join(dates, "date", "left_semi")
    return store.replace_days(target, upsert_columns(held, updates, KEY, columns))


@_scoped
def run_daily_revenue(
    spark: SparkSession, store: TableStore, day, table: str = "url_stats", campaigns: str = "campaigns", output: str | None = None
) -> dict:
    """Split one day's budgets and upsert ``revs`` and ``rev`` into ``table``."""
    d = as_date(day)
    raw, loaded = _load(spark, store, table, d, next_day(d))
    split = allocate(spark, loaded.rows, store.read(campaigns), by=("date",)).select("url", "date", "revs", "rev")
    q = _quarantine(store, table, raw, loaded, d, next_day(d))
    version = _store_upsert(store, output or table, split, ["revs", "rev"], d, next_day(d))
    return {"table": output or table, "version": version, "quarantined": q}


@_scoped
def run_range_revenue(
    spark: SparkSession, store: TableStore, start, end, table: str = "url_stats", campaigns: str = "campaigns", output: str | None = None
) -> dict:
    """Split each day of ``[start, end)``; upsert ``revs``, ``rev`` and ``rev_micros`` (added if absent)."""
    raw, loaded = _load(spark, store, table, start, end)
    split = allocate(spark, loaded.rows, store.read(campaigns), by=("date",))
    split = split.select("url", "date", "revs", "rev", micros("rev").alias("rev_micros"))
    q = _quarantine(store, table, raw, loaded, start, end)
    version = _store_upsert(store, output or table, split, ["revs", "rev", "rev_micros"], start, end)
    return {"table": output or table, "version": version, "quarantined": q}


@_scoped
def run_supplied_totals_revenue(
    spark: SparkSession, store: TableStore, day, table: str = "url_stats", campaigns: str = "campaigns", totals: str = "tag_totals",
    output: str | None = None,
) -> dict:
    """Split one day with supplied totals; raise before writing anything if one is missing."""
    from revtide.operators.allocation import campaign_table, campaign_tag_totals

    d = as_date(day)
    raw, loaded = _load(spark, store, table, d, next_day(d))
    camp = campaign_table(store.read(campaigns))
    supplied = in_range(store.read(totals), d, next_day(d)).where(F.col("pi").isNotNull())
    needed = campaign_tag_totals(loaded.rows, camp, ("date",))
    missing = needed.join(supplied.select("date", "tag"), ["date", "tag"], "left_anti").limit(5).collect()
    if missing:
        raise MissingTotalsError("supplied totals missing for " + ", ".join(f"({r['tag']}, {r['date']})" for r in missing))
    split = allocate(
        spark, loaded.rows, camp, by=("date",), totals=supplied.select("date", "tag", F.col("pi").alias("total"))
    ).select("url", "date", "revs", "rev")
    q = _quarantine(store, table, raw, loaded, d, next_day(d))
    version = _store_upsert(store, output or table, split, ["revs", "rev"], d, next_day(d))
    return {"table": output or table, "version": version, "quarantined": q}


@_scoped
def run_undated_revenue(
    spark: SparkSession, store: TableStore, start, end, table: str = "url_stats", campaigns: str = "campaigns", output: str | None = None
) -> dict:
    """Split each budget once over ``[start, end)`` and upsert ``revs`` and ``rev``."""
    raw, loaded = _load(spark, store, table, start, end)
    split = allocate(spark, loaded.rows, store.read(campaigns), by=()).select("url", "date", "revs", "rev")
    q = _quarantine(store, table, raw, loaded, start, end)
    version = _store_upsert(store, output or table, split, ["revs", "rev"], start, end)
    return {"table": output or table, "version": version, "quarantined": q}


@_scoped
def run_save_tag_totals(spark: SparkSession, store: TableStore, start, end, table: str = "url_stats", target: str = "computed_tag_totals") -> dict:
    """Upsert ``(tag, date, pi)`` totals of ``[start, end)`` into ``target``, keeping its other keys.

    ``tag_totals`` holds totals supplied from outside, so the computed ones go to a table of their own.
    """
    _, loaded = _load(spark, store, table, start, end)
    totals = tag_totals(loaded.rows, by=("date",)).select("tag", "date", "pi")
    if store.exists(target):
        held = store.read(target).select("tag", "date", "pi")
        totals = upsert_rows(held, totals, ["tag", "date"], scope=_scope(start, end), scoped_only=store.is_by_day(target))
    return {"table": target, "version": store.replace_days(target, totals)}


@_scoped
def run_merge_stat_updates(spark: SparkSession, store: TableStore, table: str = "url_stats", feed: str = "stat_updates") -> dict:
    """Apply the whole feed to ``table``; tied writes and rows of conflicting stored keys are quarantined.

    Merging is idempotent (the latest write of a cell wins again), so a rerun
    after a stop, or a second run, gives the same table.
    """
    raw, loaded = _load(spark, store, table)
    writes = store.read(feed)
    cells = materialize(spark, feed_ops.reduce_writes(feed_ops.normalised_writes(writes)), f"{feed}-cells")
    merged, tied_keys = feed_ops.merge_cells(loaded, cells)
    q = _quarantine(store, table, raw, loaded)
    n_tied = _set_aside(store, f"{feed}_quarantine", writes.join(tied_keys, KEY, "left_semi"))
    # Written as an upsert of the value columns: keys set aside keep their
    # stored rows untouched (a rerun sets them aside again), and columns
    # other jobs added, such as rev_micros, are kept.
    if store.is_by_day(table):
        # only the dates the feed wrote to are rewritten
        dates = small_side(spark, cells.select("date").distinct(), "feed-dates", MAX_BROADCAST_DATES)
        raw = raw.join(dates, "date", "left_semi")
        merged = merged.join(dates, "date", "left_semi")
    version = store.replace_days(table, upsert_columns(raw, merged, KEY, VALUE_COLUMNS))
    return {"table": table, "version": version, "quarantined": q, "tied_writes": n_tied}


@_scoped
def run_backfill_late_days(
    spark: SparkSession, store: TableStore, cutoff: dt.datetime, table: str = "url_stats", feed: str = "stat_updates", campaigns: str = "campaigns"
) -> dict:
    """Merge the feed, then redo the split of every date written after ``cutoff``.

    Both steps are idempotent, so resuming after a stop between them, or
    running twice, gives the same table and never applies a write twice.
    """
    from revtide.plans.feed import _cutoff_col

    merged = run_merge_stat_updates(spark, store, table, feed)
    late = store.read(feed).where(F.col("written_at") > _cutoff_col(cutoff)).select("date").distinct()
    dates = small_side(spark, late, "late-dates", MAX_BROADCAST_DATES)
    touched = store.read(table).join(dates, "date", "left_semi")
    rows = materialize(spark, load_url_stats(touched).rows, "late-rows")
    split = allocate(spark, rows, store.read(campaigns), by=("date",)).select("url", "date", "revs", "rev")
    version = store.replace_days(table, upsert_columns(touched, split, KEY, ["revs", "rev"]))
    return {"table": table, "version": version, "merged": merged["version"], "dates": dates.count()}


@_scoped
def run_copy_table(spark: SparkSession, store: TableStore, source: str = "url_stats", target: str = "stats_archive") -> dict:
    """Copy every clean source row into ``target`` by key; target-only keys stay."""
    raw_s, src = _load(spark, store, source)
    raw_t, tgt = _load(spark, store, target)
    q = _quarantine(store, source, raw_s, src) + _quarantine(store, target, raw_t, tgt)
    out = upsert_rows(carry_columns(tgt.rows, raw_t, KEY), src.rows, KEY)
    return {"table": target, "version": store.replace_days(target, out), "quarantined": q}


@_scoped
def run_copy_any_table(spark: SparkSession, store: TableStore, source: str, target: str, keys) -> dict:
    """Copy every row and column of ``source`` into ``target`` by ``keys``; ``target`` is made if absent.

    No row disappears: those of source keys that hold different rows go to
    ``<source>_quarantine``, and where a copied row replaces different rows of
    one target key, these go to ``<target>_quarantine``.
    """
    rows = store.read(source)
    held = store.read(target) if store.exists(target) else rows.limit(0)
    per_key = materialize(spark, key_summary(rows, keys), "source-keys")
    apart = conflicting_rows(rows, per_key, keys)
    copied = per_key.where(F.col("lo").eqNullSafe(F.col("hi")))
    replaced = conflicting_rows(held, semi_join(key_summary(held, keys), copied, keys), keys)
    n = _set_aside(store, f"{source}_quarantine", apart) + _set_aside(store, f"{target}_quarantine", replaced)
    out = copy_any_table(rows, held, keys)
    version = store.replace_days(target, out) if store.is_by_day(target) else store.write(target, out)
    return {"table": target, "version": version, "quarantined": n}


@_scoped
def run_restore_missing_days(spark: SparkSession, store: TableStore, table: str = "url_stats", archive: str = "stats_archive") -> dict:
    """Add the archive's rows of days missing from the middle of a page's statistics; no stored row changes."""
    live, (raw, loaded) = store.read(table), _load(spark, store, archive)
    restored = materialize(spark, missing_rows(live, loaded.rows), "restored")
    q = _quarantine(store, archive, raw, loaded)
    if store.is_by_day(table):
        live = live.join(small_side(spark, restored.select("date").distinct(), "restored-dates", MAX_BROADCAST_DATES), "date", "left_semi")
    version = store.replace_days(table, live.unionByName(restored, allowMissingColumns=True))
    return {"table": table, "version": version, "restored": restored.count(), "quarantined": q}


@_scoped
def run_stat_history(
    spark: SparkSession, store: TableStore, table: str = "url_stats", feed: str = "stat_updates", target: str = "stat_history"
) -> dict:
    """Store the dated history of the statistics; rows and writes of keys whose order is unknown are quarantined."""
    raw, loaded = _load(spark, store, table)
    writes = store.read(feed)
    states = materialize(spark, dated_states(loaded, writes), "states")
    tied = states.where("bad").select(*KEY).distinct().join(loaded.conflict_keys, KEY, "left_anti")
    q = _quarantine(store, table, raw, loaded)
    n_tied = _set_aside(store, f"{feed}_quarantine", writes.join(tied, KEY, "left_semi"))
    return {"table": target, "version": store.write(target, stat_history(states)), "quarantined": q, "tied_writes": n_tied}


@_scoped
def run_compact_feed(spark: SparkSession, store: TableStore, feed: str = "stat_updates") -> dict:
    """Replace the feed by the writes that still decide a value, once these are fully written."""
    return {"table": feed, "version": store.write(feed, deciding_writes(spark, store.read(feed)))}


@_scoped
def run_copy_range(spark: SparkSession, store: TableStore, start, end, source: str = "stats_archive", target: str = "url_stats") -> dict:
    """Restore archived rows of ``[start, end)`` into ``target`` by key, other days and columns untouched."""
    raw_s, src = _load(spark, store, source, start, end)
    raw_t, tgt = _load(spark, store, target, start, end)
    q = _quarantine(store, source, raw_s, src, start, end) + _quarantine(store, target, raw_t, tgt, start, end)
    rows = upsert_rows(store.read(target), src.rows, KEY, scope=_scope(start, end), scoped_only=store.is_by_day(target))
    return {"table": target, "version": store.replace_days(target, rows), "quarantined": q}


@_scoped
def run_copy_sample(spark: SparkSession, store: TableStore, day, n: int = 10, source: str = "url_stats", target: str = "url_stats") -> dict:
    """Copy the ``n`` smallest urls of a day (url, date, counts, tags) into ``target`` by key."""
    d = as_date(day)
    _, loaded = _load(spark, store, source, d, next_day(d))
    sample = materialize(spark, loaded.rows.orderBy("url").limit(n).select("url", "date", "counts", "tags"), "sample")
    taken = sample.count()
    log.info("copy sample of %s: %d rows selected", d, taken)
    version = _store_upsert(store, target, sample, ["counts", "tags"], d, next_day(d))
    return {"table": target, "version": version, "rows": taken}


@_scoped
def run_enrich_shares(
    spark: SparkSession,
    store: TableStore,
    start,
    end=None,
    table: str = "url_stats",
    responses: str = "share_responses",
    lookups: str = "share_lookups",
    output: str | None = None,
    transport=None,
) -> dict:
    """Set share counters and the enriched marker for ``[start, end)`` (one day if ``end`` is None).

    ``lookups`` holds each URL's classified attempts with their times; the
    latest decides.  A run adds only replies newer than those it has.  With a
    ``transport`` (see :func:`~revtide.plans.enrich.fetch_replies`), each URL
    whose latest reply has no usable count is asked for once, and the replies
    are kept in ``<responses>_fetched`` before they are used.  URLs whose
    latest attempt failed are written to ``<lookups>_failed``.
    """
    s = as_date(start)
    e = next_day(s) if end is None else as_date(end)
    _, loaded = _load(spark, store, table, s, e)
    urls = materialize(spark, loaded.rows.select("url").distinct(), "urls")
    fetched = f"{responses}_fetched"

    def add_newer(replies: DataFrame) -> None:
        found = latest_outcomes(validate(replies, SHARE_RESPONSES).join(urls, "url", "left_semi"))
        if store.exists(lookups):
            held = store.read(lookups).groupBy("url").agg(F.max("fetched_at").alias("held_at"))
            found = found.join(held, "url", "left").where(F.col("held_at").isNull() | (F.col("fetched_at") > F.col("held_at")))
        new = found.select("url", "fetched_at", "outcome", "share_count")
        store.append(lookups, materialize(spark, new, "lookups"))

    def latest() -> DataFrame:
        attempt = F.max(F.struct("fetched_at", "outcome", "share_count")).alias("last")
        return store.read(lookups).join(urls, "url", "left_semi").groupBy("url").agg(attempt).select("url", "last.*")

    add_newer(store.read(responses))
    if transport is not None:
        unanswered = urls.join(latest().where(F.col("outcome") == "count"), "url", "left_anti")
        replies = materialize(spark, fetch_replies(unanswered, transport), "replies")
        store.append(fetched, replies)
        add_newer(replies)
    current = latest()
    store.write(f"{lookups}_failed", current.where(F.col("outcome") == "failed").select("url"))
    counts = current.where(F.col("outcome") == "count").select("url", "share_count")
    enriched = materialize(spark, enrich(loaded.rows, counts), "enriched")
    version = _store_upsert(store, output or table, enriched, ["counts", "tags"], s, e)
    return {"table": output or table, "version": version, "enriched": enriched.count()}


@_scoped
def run_site_payout(
    spark: SparkSession, store: TableStore, start, end, table: str = "url_stats", campaigns: str = "campaigns", target: str = "site_payouts"
) -> dict:
    """Settle ``[start, end)`` and store the statement; of one range, the statement stored last is the valid one.

    Earlier statements stay on disk, so what was paid can be traced;
    :func:`~revtide.plans.payouts.current_statements` leaves them out.
    """
    _, loaded = _load(spark, store, table, start, end)
    due = site_payouts(allocate(spark, loaded.rows, store.read(campaigns), by=("date",)))
    bounds = [F.lit(as_date(d)).alias(c) for c, d in zip(RANGE, (start, end))]
    due = materialize(spark, due.select(*bounds, F.lit(dt.datetime.now(dt.timezone.utc)).alias("settled_at"), "*"), "statement")
    store.append(target, due)
    return {"table": target, "sites": due.count()}


def corrections_table(start, end, settled: dt.datetime) -> str:
    """Name of the table that holds the corrections of ``[start, end)`` as settled at one time."""
    return f"payout_corrections/{as_date(start)}_{as_date(end)}_{utc_stamp(settled)}"


@_scoped
def run_payout_corrections(
    spark: SparkSession, store: TableStore, start, end, settled: dt.datetime,
    table: str = "url_stats", feed: str = "stat_updates", campaigns: str = "campaigns",
) -> dict:
    """Store what campaigns over- or underpaid in a settled range; a rerun replaces the corrections of its range and time only."""
    stored, writes = (in_range(store.read(t), start, end) for t in (table, feed))
    found = payout_corrections(spark, stored, writes, store.read(campaigns), settled)
    target = corrections_table(start, end, settled)
    return {"table": target, "version": store.write(target, found)}


@_scoped
def run_publish_revenue(
    spark: SparkSession, store: TableStore, start, end, output: str, table: str = "url_stats", campaigns: str = "campaigns"
) -> dict:
    """Split budgets over ``[start, end)`` of ``table`` and upsert the revenue into ``output``, which is made if absent.

    Keys for which either table holds different rows are quarantined and keep what they have.
    """
    if output == table:
        raise ValueError(f"{table!r} can't be its own output; run_range_revenue stores revenue in place")
    if not store.exists(output):
        store.write(output, spark.createDataFrame([], URL_STATS))
    raw, loaded = _load(spark, store, table, start, end)
    raw_out, held = _load(spark, store, output, start, end)
    split = allocate(spark, loaded.rows, store.read(campaigns), by=("date",)).withColumn("rev_micros", micros("rev"))
    split = split.select(*KEY, *REVENUE_COLUMNS).join(held.conflict_keys, KEY, "left_anti")
    q = _quarantine(store, table, raw, loaded, start, end) + _quarantine(store, output, raw_out, held, start, end)
    return {"table": output, "version": _store_upsert(store, output, split, REVENUE_COLUMNS, start, end), "quarantined": q}


@_scoped
def run_clear_stale_revenue(
    spark: SparkSession, store: TableStore, start, end, table: str = "url_stats", campaigns: str = "campaigns"
) -> dict:
    """Remove campaign revenue that no campaign pays any more from ``[start, end)``; ``rev`` and a stored ``rev_micros`` follow."""
    _, loaded = _load(spark, store, table, start, end)
    cleared = without_stale_entries(spark, loaded.rows, store.read(campaigns)).withColumn("rev_micros", micros("rev"))
    cleared = materialize(spark, cleared, "cleared")
    columns = [c for c in REVENUE_COLUMNS if c != "rev_micros" or c in store.read(table).columns]
    return {"table": table, "version": _store_changed(store, table, cleared, columns), "rows": cleared.count()}


@_scoped
def run_fill_missing_tags(spark: SparkSession, store: TableStore, start, end, table: str = "url_stats") -> dict:
    """Give untagged page-days of ``[start, end)`` the tags of the same page's nearest tagged day."""
    _, loaded = _load(spark, store, table)
    filled = materialize(spark, in_range(filled_tags(loaded.rows), start, end), "filled-tags")
    return {"table": table, "version": _store_changed(store, table, filled, ["tags"]), "rows": filled.count()}


@_scoped
def run_unify_tag_spellings(spark: SparkSession, store: TableStore, table: str = "url_stats", campaigns: str = "campaigns") -> dict:
    """Rewrite each tag to its chosen spelling.

    Campaigns stay as they are; those whose tag is now spelled otherwise are
    listed in ``<campaigns>_respelled``, as they no longer reach their pages.
    """
    _, loaded = _load(spark, store, table)
    chosen = materialize(spark, chosen_spellings(loaded.rows), "chosen-spellings")
    changed = materialize(spark, respelled_rows(spark, loaded.rows, chosen), "respelled")
    store.write(f"{campaigns}_respelled", respelled_campaigns(store.read(campaigns), chosen))
    n = store.read(f"{campaigns}_respelled").count()
    return {"table": table, "version": _store_changed(store, table, changed, ["tags"]), "rows": changed.count(), "campaigns": n}


@_scoped
def run_archive_old_days(
    spark: SparkSession, store: TableStore, cutoff, table: str = "url_stats", archive: str = "stats_archive"
) -> dict:
    """Move the days before ``cutoff`` from ``table`` into ``archive``, by key and with every column.

    The archive is complete before anything leaves ``table``.  A run stopped
    in between leaves rows in both, and the next one moves them again.  Rows
    of conflicting keys stay, and are quarantined.
    """
    raw, loaded = _load(spark, store, table, end=cutoff)
    moved = materialize(spark, carry_columns(loaded.rows, raw, KEY), "moved")
    q = _quarantine(store, table, raw, loaded, end=cutoff)
    held = store.read(archive) if store.exists(archive) else moved.limit(0)
    for field in moved.schema:
        if field.name not in held.columns:
            held = held.withColumn(field.name, F.lit(None).cast(field.dataType))
    store.replace_days(archive, upsert_rows(held, moved, KEY, scope=_scope(end=cutoff), scoped_only=store.is_by_day(archive)))
    left, emptied = store.read(table), []
    if store.is_by_day(table):
        left = in_range(left, end=cutoff)
        emptied = [r["date"] for r in moved.select("date").distinct().collect()]  # no more than the calendar has
    version = store.replace_days(table, left.join(moved.select(*KEY), KEY, "left_anti"), emptied)
    days = moved_days(loaded.per_key).agg(F.sum("moved_rows"), F.sum("repeated_rows"), F.sum("kept_rows")).first()
    return {"table": table, "version": version, "quarantined": q} | dict(zip(("moved", "repeated", "kept"), (n or 0 for n in days)))


@_scoped
def run_load_url_stats(spark: SparkSession, store: TableStore, table: str = "url_stats", target: str | None = None) -> dict:
    """Write the clean statistics (one row per key) and quarantine every row of a conflicting key."""
    raw, loaded = _load(spark, store, table)
    q = _quarantine(store, table, raw, loaded)
    out = target or f"{table}_clean"
    return {"table": out, "version": store.write(out, loaded.rows, partition_by=["date"]), "quarantined": q}


@_scoped
def run_invalid_update_writes(spark: SparkSession, store: TableStore, feed: str = "stat_updates") -> dict:
    """Write the distinct feed writes that cannot be applied, with their reason, to ``<feed>_invalid``."""
    from revtide.plans.feed import invalid_update_writes

    bad = invalid_update_writes(spark, store.root)
    return {"table": f"{feed}_invalid", "version": store.write(f"{feed}_invalid", bad)}


@_scoped
def run_range_revenue_compat(
    spark: SparkSession, store: TableStore, start, end, table: str = "url_stats", campaigns: str = "campaigns", output: str | None = None
) -> dict:
    """The historic range split: upsert ``revs`` and ``rev`` as wrapped 32-bit millionths."""
    raw, loaded = _load(spark, store, table, start, end)
    split = allocate(spark, loaded.rows, store.read(campaigns), by=("date",), compat=True)
    rev_type = store.read(table).schema["rev"].dataType
    split = split.select("url", "date", "revs", compat_rev("rev").cast(rev_type).alias("rev"))
    q = _quarantine(store, table, raw, loaded, start, end)
    version = _store_upsert(store, output or table, split, ["revs", "rev"], start, end)
    return {"table": output or table, "version": version, "quarantined": q}
