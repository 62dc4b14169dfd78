"""Declared schemas of the raw input tables.

Raw tables are always read with these schemas, never inferred, so a file
with a drifted column type fails at the scan instead of deep inside a job.
"""

from pyspark.sql import types as T

# Monthly interest facts as delivered: the first four columns are text and
# may hold the sentinel 'NULL'.
INTEREST_METRICS_RAW = T.StructType(
    [
        T.StructField("_month", T.StringType()),
        T.StructField("_year", T.StringType()),
        T.StructField("month_year", T.StringType()),
        T.StructField("interest_id", T.StringType()),
        T.StructField("composition", T.DoubleType()),
        T.StructField("index_value", T.DoubleType()),
        T.StructField("ranking", T.IntegerType()),
        T.StructField("percentile_ranking", T.DoubleType()),
    ]
)

# Typed facts: sentinels nulled, month text turned into the first day of the month.
INTEREST_METRICS_TYPED = T.StructType(
    [
        T.StructField("_month", T.IntegerType()),
        T.StructField("_year", T.IntegerType()),
        T.StructField("month_year", T.DateType()),
        T.StructField("interest_id", T.LongType()),
        T.StructField("composition", T.DoubleType()),
        T.StructField("index_value", T.DoubleType()),
        T.StructField("ranking", T.IntegerType()),
        T.StructField("percentile_ranking", T.DoubleType()),
    ]
)

INTEREST_MAP = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("interest_name", T.StringType()),
        T.StructField("interest_summary", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("last_modified", T.TimestampNTZType()),
    ]
)

INTERACTIONS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("client_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("interest_id", T.LongType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
        T.StructField("channel", T.StringType()),
    ]
)

AUDIENCE_MEMBERS = T.StructType(
    [
        T.StructField("client_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("joined_at", T.TimestampNTZType()),
    ]
)

CLIENT_ACCOUNTS = T.StructType(
    [
        T.StructField("client_id", T.LongType()),
        T.StructField("client_name", T.StringType()),
        T.StructField("industry", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("signed_at", T.TimestampNTZType()),
    ]
)

METRIC_DELIVERIES = T.StructType(
    [
        T.StructField("client_id", T.LongType()),
        T.StructField("month_year", T.StringType()),
        T.StructField("interest_id", T.LongType()),
        T.StructField("customers", T.LongType()),
        T.StructField("composition", T.DoubleType()),
        T.StructField("index_value", T.DoubleType()),
        T.StructField("ranking", T.IntegerType()),
        T.StructField("percentile_ranking", T.DoubleType()),
        T.StructField("delivered_at", T.TimestampNTZType()),
    ]
)

RAW_SCHEMAS = {
    "metric_deliveries": METRIC_DELIVERIES,
    "interest_metrics": INTEREST_METRICS_RAW,
    "interest_map": INTEREST_MAP,
    "interactions": INTERACTIONS,
    "audience_members": AUDIENCE_MEMBERS,
    "client_accounts": CLIENT_ACCOUNTS,
}

# Clean interaction events: one row per event_id, channel normalised.
EVENTS = T.StructType(
    INTERACTIONS.fields + [T.StructField("month_year", T.DateType())]
)

# Delivered figures with the time for which they were valid.
DELIVERY_VERSIONS = T.StructType(
    [
        T.StructField("client_id", T.LongType()),
        T.StructField("month_year", T.DateType()),
        T.StructField("interest_id", T.LongType()),
        T.StructField("version", T.IntegerType()),
        *METRIC_DELIVERIES.fields[3:8],
        T.StructField("valid_from", T.TimestampNTZType()),
        T.StructField("valid_to", T.TimestampNTZType()),
    ]
)
