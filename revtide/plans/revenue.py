"""Budget split jobs and the revenue reports built on them.

Every query takes ``(spark, base_dir, ...)``: ``base_dir`` is a table store
(see :mod:`revtide.sources.tables`).  Days default to the latest stored day;
a range ``[start, end)`` left open covers every stored day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from revtide.functions.columns import micros, sum_values, weight, wrap_int32
from revtide.operators.allocation import (
    allocate,
    campaign_table,
    campaign_tag_totals,
    compat_rev,
)
from revtide.plans.common import (
    CLEAN_URL_STATS_SQL,
    campaigns,
    next_day,
    read_table,
    resolve_day,
    split_input,
    stats,
    stats_rows,
)
from revtide.schema import CAMPAIGN_PREFIX, KEY
from revtide.sources.tables import small_side
from revtide.sources.url_stats import in_range


# What the reports built on tag totals read of the statistics.
TOTALS_INPUT = ("date", "tags", "pi", "pif")

# (date, campaign tag) totals above which they are joined by shuffle instead of broadcast.
MAX_BROADCAST_TOTALS = 5_000_000


class MissingTotalsError(RuntimeError):
    """A supplied daily total needed by the budget split is absent or null."""


def _range_split(spark, base_dir, start=None, end=None) -> DataFrame:
    rows = split_input(spark, base_dir, start, end)
    return allocate(spark, rows, campaigns(spark, base_dir), by=("date",))


def daily_revenue_job(spark: SparkSession, base_dir: str, day=None) -> DataFrame:
    """Budget split of one day: ``url, date, revs, rev`` for every clean row of the day."""
    d = resolve_day(spark, base_dir, day)
    out = allocate(spark, split_input(spark, base_dir, d, next_day(d)), campaigns(spark, base_dir), by=("date",))
    return out.select("url", "date", "revs", "rev")


def range_revenue_job(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    """Each day of ``[start, end)`` split on its own; revenue also as integer millionths."""
    out = _range_split(spark, base_dir, start, end)
    return out.select("url", "date", "revs", "rev", micros("rev").alias("rev_micros"))


def range_revenue_compat_job(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    """The range split as historically stored: float budgets, NaN shares, wrapped 32-bit micros in ``rev``."""
    rows = split_input(spark, base_dir, start, end)
    out = allocate(spark, rows, campaigns(spark, base_dir), by=("date",), compat=True)
    return out.select("url", "date", "revs", compat_rev("rev").alias("rev"))


def missing_supplied_totals(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    """``(date, tag, rows)`` of campaign tags carried on a day that lack a usable supplied total."""
    return _missing_totals(spark, base_dir, stats_rows(spark, base_dir, start, end))


def _missing_totals(spark: SparkSession, base_dir: str, rows: DataFrame) -> DataFrame:
    camp = campaign_table(campaigns(spark, base_dir))
    needed = campaign_tag_totals(rows, camp, ("date",))
    supplied = read_table(spark, base_dir, "tag_totals").where(F.col("pi").isNotNull()).select("date", "tag")
    return needed.join(supplied, ["date", "tag"], "left_anti").select("date", "tag", "rows")


def supplied_totals_revenue_job(spark: SparkSession, base_dir: str, day=None) -> DataFrame:
    """Budget split of one day with supplied daily totals as denominators.

    Fails before producing anything when a needed total is missing or null.
    """
    d = resolve_day(spark, base_dir, day)
    rows = split_input(spark, base_dir, d, next_day(d))
    absent = _missing_totals(spark, base_dir, rows).limit(5).collect()
    if absent:
        pairs = ", ".join(f"({r['tag']}, {r['date']})" for r in absent)
        raise MissingTotalsError(f"supplied totals missing for {pairs}")
    totals = (
        in_range(read_table(spark, base_dir, "tag_totals"), d, next_day(d))
        .where(F.col("pi").isNotNull())
        .select("date", "tag", F.col("pi").alias("total"))
    )
    out = allocate(spark, rows, campaigns(spark, base_dir), by=("date",), totals=totals)
    return out.select("url", "date", "revs", "rev")


def undated_revenue_job(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    """One budget split over the whole range, with totals that ignore the date."""
    rows = split_input(spark, base_dir, start, end)
    out = allocate(spark, rows, campaigns(spark, base_dir), by=())
    return out.select("url", "date", "revs", "rev")


def revenue_rerun_diff(spark: SparkSession, base_dir: str, day=None) -> DataFrame:
    """Rows of a day whose ``rev`` or ``revs`` a new split would change, with the changed keys."""
    d = resolve_day(spark, base_dir, day)
    rows = split_input(spark, base_dir, d, next_day(d)).select(
        *KEY, "tags", "pi", "pif", "revs", F.col("revs").alias("old_revs"), F.col("rev").alias("old_rev")
    )
    out = allocate(spark, rows, campaigns(spark, base_dir), by=("date",))
    keys = F.array_union(F.map_keys("old_revs"), F.map_keys("revs"))
    changed = F.array_sort(
        F.filter(
            keys,
            lambda k: ~F.try_element_at("old_revs", k).eqNullSafe(F.try_element_at("revs", k))
            | (F.array_contains(F.map_keys("old_revs"), k) != F.array_contains(F.map_keys("revs"), k)),
        )
    )
    res = out.select(*KEY, "old_rev", F.col("rev").alias("new_rev"), changed.alias("changed_entries"))
    return res.where((F.size("changed_entries") > 0) | ~F.col("old_rev").eqNullSafe(F.col("new_rev")))


def campaign_matches(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    """One row per (row, campaign whose tag it carries); unmatched rows once with nulls."""
    camp = campaign_table(campaigns(spark, base_dir)).select("ord", "name", "tag")
    paid_tags = camp.agg(F.collect_set("tag").alias("tags")).scalar()
    rows = stats_rows(spark, base_dir, start, end).select(*KEY, F.array_intersect("tags", paid_tags).alias("hit"))
    return rows.select(*KEY, F.explode_outer("hit").alias("tag")).join(camp, "tag", "left").select(*KEY, "ord", "name", "tag")


def campaign_daily_spend(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    """Per (date, campaign): rows reached, their weight and the budget spent."""
    rows = split_input(spark, base_dir, start, end, columns=TOTALS_INPUT)
    camp = campaign_table(campaigns(spark, base_dir))
    totals = campaign_tag_totals(rows, camp, ("date",)).join(camp, "tag").select("date", "tag", "ord", "total", "budget")
    totals = small_side(spark, totals, "campaign-totals", MAX_BROADCAST_TOTALS)
    exploded = rows.select("date", F.explode("tags").alias("tag"), weight().alias("w"))
    share = F.when(F.col("total") == 0, F.lit(0.0)).otherwise(F.col("w") / F.col("total") * F.col("budget"))
    reach = exploded.join(totals, ["date", "tag"]).groupBy("date", "ord").agg(
        F.count(F.lit(1)).alias("matched_rows"), F.sum("w").alias("total_weight"), F.sum(share).alias("spent")
    )
    grid = campaign_grid(rows, camp)
    res = grid.join(reach, ["date", "ord"], "left")
    return res.select(
        "date",
        "ord",
        "name",
        F.coalesce("matched_rows", F.lit(0)).cast("bigint").alias("matched_rows"),
        F.coalesce("total_weight", F.lit(0.0)).alias("total_weight"),
        F.coalesce("spent", F.lit(0.0)).alias("spent"),
    )


def campaign_statement(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    """Per campaign over a range: paying days, the budget due on them, the amount spent and rows reached.

    A day is paying when the campaign's tag has positive weight; its budget
    is then due in full, so ``spent`` should equal ``budget_due``.
    """
    spend = campaign_daily_spend(spark, base_dir, start, end)
    budgets = campaign_table(campaigns(spark, base_dir)).select("ord", "budget")
    paying = F.col("total_weight") > 0
    return spend.join(budgets, "ord").groupBy("ord", "name").agg(
        F.sum(F.when(paying, 1).otherwise(0)).cast("bigint").alias("paying_days"),
        F.sum(F.when(paying, F.col("budget")).otherwise(0.0)).alias("budget_due"),
        F.sum("spent").alias("spent"),
        F.sum("matched_rows").cast("bigint").alias("matched_rows"),
    )


def campaign_grid(rows: DataFrame, camp: DataFrame) -> DataFrame:
    """Every (date, campaign) pair of the dates in ``rows``.

    The distinct dates, bounded by the calendar, are a scalar subquery that
    each campaign row expands, so the grid needs no join and takes any
    number of campaigns.
    """
    dates = rows.agg(F.collect_set("date").alias("dates")).scalar()
    return camp.withColumn("dates", dates).select(F.explode("dates").alias("date"), "ord", "name", "tag", "budget")


def unspent_budgets(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    """Campaign days that spend nothing: ``no_rows`` or ``zero_weight``."""
    rows = split_input(spark, base_dir, start, end, columns=TOTALS_INPUT)
    camp = campaign_table(campaigns(spark, base_dir))
    totals = campaign_tag_totals(rows, camp, ("date",)).select("date", "tag", "total")
    totals = small_side(spark, totals, "campaign-totals", MAX_BROADCAST_TOTALS)
    grid = campaign_grid(rows, camp)
    j = grid.join(totals, ["date", "tag"], "left")
    reason = F.when(F.col("total").isNull(), F.lit("no_rows")).when(F.col("total") == 0, F.lit("zero_weight"))
    return j.select("date", "ord", "name", "budget", reason.alias("reason")).where(F.col("reason").isNotNull())


def campaign_url_payouts(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    """Per (campaign name, url): paying rows and summed payout of a range split."""
    out = _range_split(spark, base_dir, start, end)
    paid = out.select("url", F.explode("paid").alias("p"))
    return paid.groupBy(F.col("p.name").alias("name"), "url").agg(
        F.count(F.lit(1)).alias("days"), F.sum("p.share").alias("payout")
    )


def stale_campaign_entries(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    """``cp_`` entries of a range split's rows that no matching campaign set."""
    out = _range_split(spark, base_dir, start, end)
    keys = F.transform("matched", lambda o: o["key"])
    e = out.select(*KEY, keys.alias("_set"), F.explode("revs").alias("entry", "value"))
    return e.where(F.col("entry").startswith(CAMPAIGN_PREFIX) & ~F.array_contains("_set", F.col("entry"))).select(
        *KEY, "entry", "value"
    )


def top_earning_urls(spark: SparkSession, base_dir: str, start=None, end=None, k: int = 100) -> DataFrame:
    """The ``k`` urls with the largest summed ``rev`` of a range split, ranked from 1."""
    out = range_revenue_job(spark, base_dir, start, end)
    per_url = out.groupBy("url").agg(F.sum("rev").alias("rev_total"))
    # Global top-k: each task keeps its own best k before a single merge.
    top = per_url.orderBy(F.col("rev_total").desc(), F.col("url").asc()).limit(k)
    w = Window.orderBy(F.col("rev_total").desc(), F.col("url").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "url", "rev_total")


def revenue_by_source(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    """Per (date, revenue key): summed amount and rows holding the key."""
    out = range_revenue_job(spark, base_dir, start, end)
    e = out.select("date", F.explode("revs").alias("source", "amount"))
    return e.groupBy("date", "source").agg(
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount"), F.count(F.lit(1)).alias("rows")
    )


def daily_revenue_totals(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    """Per date of a range split: rows, summed ``rev`` and summed ``rev_micros``."""
    out = range_revenue_job(spark, base_dir, start, end)
    return out.groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("rev").alias("rev_sum"),
        F.sum("rev_micros").cast("bigint").alias("rev_micros_sum"),
    )


def recompute_rev(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each row's ``rev`` recomputed from its revenue map, without a new split."""
    return stats(spark, base_dir).rows.select(*KEY, sum_values("revs").alias("rev"))


def revenue_micros(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each row's summed revenue as whole millionths (halves up, 64-bit)."""
    return stats(spark, base_dir).rows.select(*KEY, micros(sum_values("revs")).alias("rev_micros"))


def revenue_micros_compat(spark: SparkSession, base_dir: str) -> DataFrame:
    """Millionths wrapped to a signed 32-bit integer, as older consumers store them."""
    rows = stats(spark, base_dir).rows
    return rows.select(*KEY, wrap_int32(micros(sum_values("revs"))).alias("rev_micros32"))


def rev_mismatch_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose stored ``rev`` is null or differs from the sum of ``revs``."""
    rows = stats(spark, base_dir).rows.select(*KEY, F.col("rev").alias("stored_rev"), sum_values("revs").alias("computed_rev"))
    tol = F.lit(1e-9) * F.greatest(F.lit(1.0), F.abs("computed_rev"))
    bad = F.col("stored_rev").isNull() | ~(F.abs(F.col("stored_rev") - F.col("computed_rev")) <= tol)
    return rows.where(bad)


# Reference SQL (DuckDB) of the daily and range splits, for the tests.  The
# daily form reads the latest stored day, as the query does by default.
_SPLIT_SQL = """
hit AS (
  SELECT r.url, r.date, c.ord, 'cp_' || c.name AS k,
         CASE WHEN t.total = 0 THEN 0.0 ELSE r.w / t.total * c.budget END AS v
  FROM scope r
  JOIN campaigns c ON list_contains(r.tags, c.tag)
  JOIN (SELECT date, tag, sum(w) AS total
        FROM (SELECT date, unnest(tags) AS tag, w FROM scope) GROUP BY ALL) t
    ON t.date = r.date AND t.tag = c.tag),
paid AS (SELECT url, date, k, arg_max(v, ord) AS v FROM hit GROUP BY ALL),
old AS (SELECT url, date, unnest(revs_e) AS e FROM scope),
ent AS (
  SELECT o.url, o.date, o.e.key AS k, o.e.value AS v FROM old o
  WHERE NOT EXISTS (SELECT 1 FROM paid p WHERE p.url = o.url AND p.date = o.date AND p.k = o.e.key)
  UNION ALL SELECT url, date, k, v FROM paid),
agg AS (SELECT url, date, list(struct_pack(key := k, value := v) ORDER BY k) AS es FROM ent GROUP BY ALL),
split AS (
  SELECT r.url, r.date, map_from_entries(coalesce(a.es, [])) AS revs,
         coalesce(list_reduce(list_transform(a.es, lambda e: coalesce(e.value, 0.0)), lambda x, y: x + y, 0.0), 0.0) AS rev
  FROM scope r LEFT JOIN agg a ON a.url = r.url AND a.date = r.date)
"""

DAILY_REVENUE_SQL = (
    "WITH "
    + CLEAN_URL_STATS_SQL
    + ", scope AS (SELECT * FROM clean WHERE date = (SELECT max(date) FROM url_stats)), "
    + _SPLIT_SQL
    + "SELECT url, date, revs, rev FROM split"
)

RANGE_REVENUE_SQL = (
    "WITH "
    + CLEAN_URL_STATS_SQL
    + ", scope AS (SELECT * FROM clean), "
    + _SPLIT_SQL
    + "SELECT url, date, revs, rev, CAST(floor(rev * 1000000 + 0.5) AS BIGINT) AS rev_micros FROM split"
)

DAILY_REVENUE_TOTALS_SQL = (
    "WITH "
    + CLEAN_URL_STATS_SQL
    + ", scope AS (SELECT * FROM clean), "
    + _SPLIT_SQL
    + """SELECT date, count(*) AS rows, sum(rev) AS rev_sum,
              CAST(sum(CAST(floor(rev * 1000000 + 0.5) AS BIGINT)) AS BIGINT) AS rev_micros_sum
       FROM split GROUP BY date"""
)

TOP_EARNING_URLS_SQL = (
    "WITH "
    + CLEAN_URL_STATS_SQL
    + ", scope AS (SELECT * FROM clean), "
    + _SPLIT_SQL
    + """SELECT CAST(row_number() OVER (ORDER BY rev_total DESC, url) AS INTEGER) AS rank, url, rev_total
       FROM (SELECT url, sum(rev) AS rev_total FROM split GROUP BY url)
       QUALIFY rank <= 100"""
)

RECOMPUTE_REV_SQL = (
    "WITH "
    + CLEAN_URL_STATS_SQL
    + """SELECT url, date,
       coalesce(list_reduce(list_transform(revs_e, lambda e: coalesce(e.value, 0.0)), lambda x, y: x + y, 0.0), 0.0) AS rev
       FROM clean"""
)

REVENUE_MICROS_SQL = (
    "WITH "
    + CLEAN_URL_STATS_SQL
    + """, s AS (SELECT url, date,
       coalesce(list_reduce(list_transform(revs_e, lambda e: coalesce(e.value, 0.0)), lambda x, y: x + y, 0.0), 0.0) AS s
       FROM clean)
       SELECT url, date, CAST(floor(s * 1000000 + 0.5) AS BIGINT) AS rev_micros FROM s"""
)

REVENUE_MICROS_COMPAT_SQL = (
    "WITH "
    + CLEAN_URL_STATS_SQL
    + """, s AS (SELECT url, date,
       CAST(floor(coalesce(list_reduce(list_transform(revs_e, lambda e: coalesce(e.value, 0.0)), lambda x, y: x + y, 0.0), 0.0)
                  * 1000000 + 0.5) AS BIGINT) AS m
       FROM clean)
       SELECT url, date, CAST(m - 4294967296 * floor((m + 2147483648) / 4294967296) AS INTEGER) AS rev_micros32 FROM s"""
)

REV_MISMATCH_AUDIT_SQL = (
    "WITH "
    + CLEAN_URL_STATS_SQL
    + """, s AS (SELECT url, date, rev AS stored_rev,
       coalesce(list_reduce(list_transform(revs_e, lambda e: coalesce(e.value, 0.0)), lambda x, y: x + y, 0.0), 0.0) AS computed_rev
       FROM clean)
       SELECT * FROM s
       WHERE stored_rev IS NULL OR NOT (abs(stored_rev - computed_rev) <= 1e-9 * greatest(1.0, abs(computed_rev)))"""
)

MISSING_SUPPLIED_TOTALS_SQL = (
    "WITH "
    + CLEAN_URL_STATS_SQL
    + """, need AS (
         SELECT r.date, c.tag, count(*) AS rows
         FROM (SELECT DISTINCT tag FROM campaigns) c JOIN clean r ON list_contains(r.tags, c.tag)
         GROUP BY ALL)
       SELECT n.date, n.tag, n.rows FROM need n
       WHERE NOT EXISTS (SELECT 1 FROM tag_totals t WHERE t.tag = n.tag AND t.date = n.date AND t.pi IS NOT NULL)"""
)

UNSPENT_BUDGETS_SQL = (
    "WITH "
    + CLEAN_URL_STATS_SQL
    + """, days AS (SELECT DISTINCT date FROM clean),
       tot AS (SELECT date, tag, sum(w) AS total FROM (SELECT date, unnest(tags) AS tag, w FROM clean) GROUP BY ALL)
       SELECT d.date, c.ord, c.name, c.budget,
              CASE WHEN t.total IS NULL THEN 'no_rows' ELSE 'zero_weight' END AS reason
       FROM days d CROSS JOIN campaigns c LEFT JOIN tot t ON t.date = d.date AND t.tag = c.tag
       WHERE t.total IS NULL OR t.total = 0"""
)

CAMPAIGN_DAILY_SPEND_SQL = (
    "WITH "
    + CLEAN_URL_STATS_SQL
    + """, days AS (SELECT DISTINCT date FROM clean),
       hit AS (SELECT r.date, c.ord, r.w, c.budget FROM clean r JOIN campaigns c ON list_contains(r.tags, c.tag)),
       tot AS (SELECT date, ord, count(*) AS n, sum(w) AS total FROM hit GROUP BY ALL),
       spend AS (SELECT h.date, h.ord, sum(CASE WHEN t.total = 0 THEN 0.0 ELSE h.w / t.total * h.budget END) AS spent
                 FROM hit h JOIN tot t ON t.date = h.date AND t.ord = h.ord GROUP BY ALL)
       SELECT d.date, c.ord, c.name, CAST(coalesce(t.n, 0) AS BIGINT) AS matched_rows,
              coalesce(t.total, 0.0) AS total_weight, coalesce(s.spent, 0.0) AS spent
       FROM days d CROSS JOIN campaigns c
       LEFT JOIN tot t ON t.date = d.date AND t.ord = c.ord
       LEFT JOIN spend s ON s.date = d.date AND s.ord = c.ord"""
)


def _split_sql(scope: str, totals: str, budget: str = "c.budget", zero_share: str = "0.0") -> str:
    """Reference split over relation ``scope`` with totals relation ``totals`` (keys date, tag)."""
    return (
        """
hit AS (
  SELECT r.url, r.date, c.ord, c.name, c.tag, 'cp_' || c.name AS k,
         CASE WHEN t.total = 0 THEN """
        + zero_share
        + """ ELSE r.w / t.total * """
        + budget
        + """ END AS v
  FROM """
        + scope
        + """ r
  JOIN campaigns c ON list_contains(r.tags, c.tag)
  JOIN """
        + totals
        + """ t ON t.date = r.date AND t.tag = c.tag),
paid AS (SELECT url, date, k, arg_max(name, ord) AS name, arg_max(v, ord) AS v FROM hit GROUP BY url, date, k),
old AS (SELECT url, date, unnest(revs_e) AS e FROM """
        + scope
        + """),
ent AS (
  SELECT o.url, o.date, o.e.key AS k, o.e.value AS v FROM old o
  WHERE NOT EXISTS (SELECT 1 FROM paid p WHERE p.url = o.url AND p.date = o.date AND p.k = o.e.key)
  UNION ALL SELECT url, date, k, v FROM paid),
agg AS (SELECT url, date, list(struct_pack(key := k, value := v) ORDER BY k) AS es FROM ent GROUP BY ALL),
split AS (
  SELECT r.url, r.date, map_from_entries(coalesce(a.es, [])) AS revs, coalesce(a.es, []) AS es,
         coalesce(list_reduce(list_transform(a.es, lambda e: coalesce(e.value, 0.0)), lambda x, y: x + y, 0.0), 0.0) AS rev
  FROM """
        + scope
        + """ r LEFT JOIN agg a ON a.url = r.url AND a.date = r.date)
"""
    )


_DAY_TOTALS_SQL = "tot AS (SELECT date, tag, sum(w) AS total FROM (SELECT date, unnest(tags) AS tag, w FROM scope) GROUP BY ALL)"

_RANGE_PREFIX = "WITH " + CLEAN_URL_STATS_SQL + ", scope AS (SELECT * FROM clean), " + _DAY_TOTALS_SQL + ", "

RANGE_REVENUE_COMPAT_SQL = (
    _RANGE_PREFIX
    + _split_sql("scope", "tot", "CAST(CAST(c.budget AS FLOAT) AS DOUBLE)", "CAST('NaN' AS DOUBLE)")
    + """, m AS (SELECT url, date, revs,
         CASE WHEN isnan(rev) THEN 0 ELSE CAST(floor(rev * 1000000 + 0.5) AS BIGINT) END AS m FROM split)
    SELECT url, date, revs, CAST(m - 4294967296 * floor((m + 2147483648) / 4294967296) AS INTEGER) AS rev FROM m"""
)

UNDATED_REVENUE_SQL = (
    "WITH "
    + CLEAN_URL_STATS_SQL
    + """, scope AS (SELECT * FROM clean),
    tot AS (SELECT d.date, x.tag, x.total FROM (SELECT DISTINCT date FROM scope) d,
            (SELECT tag, sum(w) AS total FROM (SELECT unnest(tags) AS tag, w FROM scope) GROUP BY tag) x), """
    + _split_sql("scope", "tot")
    + "SELECT url, date, revs, rev FROM split"
)

SUPPLIED_TOTALS_REVENUE_SQL = (
    "WITH "
    + CLEAN_URL_STATS_SQL
    + """, scope AS (SELECT * FROM clean WHERE date = (SELECT max(date) FROM url_stats)),
    tot AS (SELECT date, tag, pi AS total FROM tag_totals WHERE pi IS NOT NULL), """
    + _split_sql("scope", "tot")
    + "SELECT url, date, revs, rev FROM split"
)

CAMPAIGN_MATCHES_SQL = (
    "WITH "
    + CLEAN_URL_STATS_SQL
    + """SELECT r.url, r.date, c.ord, c.name, c.tag FROM clean r JOIN campaigns c ON list_contains(r.tags, c.tag)
    UNION ALL
    SELECT r.url, r.date, NULL, NULL, NULL FROM clean r
    WHERE NOT EXISTS (SELECT 1 FROM campaigns c WHERE list_contains(r.tags, c.tag))"""
)

CAMPAIGN_URL_PAYOUTS_SQL = (
    _RANGE_PREFIX
    + _split_sql("scope", "tot")
    + "SELECT name, url, count(*) AS days, sum(v) AS payout FROM paid GROUP BY name, url"
)

STALE_CAMPAIGN_ENTRIES_SQL = (
    _RANGE_PREFIX
    + _split_sql("scope", "tot")
    + """, e AS (SELECT url, date, unnest(es) AS kv FROM split)
    SELECT e.url, e.date, e.kv.key AS entry, e.kv.value AS value FROM e
    WHERE starts_with(e.kv.key, 'cp_')
      AND NOT EXISTS (SELECT 1 FROM hit h WHERE h.url = e.url AND h.date = e.date AND h.k = e.kv.key)"""
)

REVENUE_BY_SOURCE_SQL = (
    _RANGE_PREFIX
    + _split_sql("scope", "tot")
    + """, e AS (SELECT date, unnest(es) AS kv FROM split)
    SELECT date, kv.key AS source, coalesce(sum(kv.value), 0.0) AS amount, count(*) AS rows FROM e GROUP BY ALL"""
)

REVENUE_RERUN_DIFF_SQL = (
    "WITH "
    + CLEAN_URL_STATS_SQL
    + ", scope AS (SELECT * FROM clean WHERE date = (SELECT max(date) FROM url_stats)), "
    + _DAY_TOTALS_SQL
    + ", "
    + _split_sql("scope", "tot")
    + """, o AS (SELECT url, date, unnest(revs_e) AS kv FROM scope),
    n AS (SELECT url, date, unnest(es) AS kv FROM split),
    ch AS (
      SELECT coalesce(o.url, n.url) AS url, coalesce(o.date, n.date) AS date, coalesce(o.kv.key, n.kv.key) AS k
      FROM o FULL JOIN n ON o.url = n.url AND o.date = n.date AND o.kv.key = n.kv.key
      WHERE o.kv IS NULL OR n.kv IS NULL OR o.kv.value IS DISTINCT FROM n.kv.value),
    lst AS (SELECT url, date, list(k ORDER BY k) AS ks FROM ch GROUP BY ALL)
    SELECT s.url, s.date, s.rev AS old_rev, p.rev AS new_rev, coalesce(l.ks, []) AS changed_entries
    FROM scope s JOIN split p ON p.url = s.url AND p.date = s.date
    LEFT JOIN lst l ON l.url = s.url AND l.date = s.date
    WHERE l.url IS NOT NULL OR s.rev IS DISTINCT FROM p.rev"""
)

CAMPAIGN_STATEMENT_SQL = (
    """SELECT s.ord, s.name,
       CAST(sum(CASE WHEN s.total_weight > 0 THEN 1 ELSE 0 END) AS BIGINT) AS paying_days,
       sum(CASE WHEN s.total_weight > 0 THEN c.budget ELSE 0.0 END) AS budget_due,
       sum(s.spent) AS spent, CAST(sum(s.matched_rows) AS BIGINT) AS matched_rows
    FROM ("""
    + CAMPAIGN_DAILY_SPEND_SQL
    + """) s JOIN campaigns c ON c.ord = s.ord GROUP BY s.ord, s.name"""
)
