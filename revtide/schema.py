"""Declared shapes of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

KEY = ["url", "date"]

# Value columns of url_stats, in stored order; the write feed names these.
VALUE_COLUMNS = ["tags", "revs", "rev", "pic", "pif", "pi", "counts"]

URL_STATS_COLUMNS = KEY + VALUE_COLUMNS

TAGS_TYPE = T.ArrayType(T.StringType())
REVS_TYPE = T.MapType(T.StringType(), T.DoubleType())
COUNTS_TYPE = T.MapType(T.StringType(), T.IntegerType())

URL_STATS = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("tags", TAGS_TYPE),
        T.StructField("revs", REVS_TYPE),
        T.StructField("rev", T.DoubleType()),
        T.StructField("pic", T.DoubleType()),
        T.StructField("pif", T.DoubleType()),
        T.StructField("pi", T.IntegerType()),
        T.StructField("counts", COUNTS_TYPE),
    ]
)

STAT_UPDATES = T.StructType(
    URL_STATS.fields
    + [
        T.StructField("written_at", T.TimestampType()),
        T.StructField("written_columns", T.ArrayType(T.StringType())),
    ]
)

CAMPAIGNS = T.StructType(
    [
        T.StructField("ord", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("tag", T.StringType()),
        T.StructField("budget", T.DoubleType()),
    ]
)

TAG_TOTALS = T.StructType(
    [
        T.StructField("tag", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("pi", T.DoubleType()),
    ]
)

SHARE_RESPONSES = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

# Collections that the jobs treat as empty when stored as null.
COLLECTION_TYPES = {"tags": TAGS_TYPE, "revs": REVS_TYPE, "counts": COUNTS_TYPE}

# Default marker tag and counter key of the share enrichment.
ENRICHED_TAG = "gpenriched:v3"
SHARES_COUNTER = "gp_shares"

# Prefix of the revenue entry a campaign writes into revs.
CAMPAIGN_PREFIX = "cp_"

# Bucket that untagged rows add 1.0 to in tag totals.
UNTAGGED_BUCKET = "invalid"
