"""Validation, de-duplication and audits of the raw interaction feed.

A raw row is valid when its interest and ingestion time are present, its
event time lies in the analysed span, and its interest and client exist.
Valid rows sharing an event_id are one event; the copy ingested first wins.

Scale notes: the feed is skewed (one interest holds about a tenth of all
rows, a few customers hold several percent, and an event may be delivered
many times). Membership checks are joins against the distinct keys of the
dimension tables, left to the optimizer's size checks (broadcast when the
key set is small, sort-merge with AQE skew splitting otherwise). The
redelivery merge is a grouped aggregation with map-side combine, so
repeated copies of one event collapse before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audiencelens.sources.schemas import INTERACTIONS

RAW_COLUMNS = [f.name for f in INTERACTIONS.fields]
EVENT_COLUMNS = RAW_COLUMNS + ["month_year"]

# The analysed span of event times: [first day, end day).
SPAN_START = dt.date(2018, 7, 1)
SPAN_END = dt.date(2019, 9, 1)
#: About as many events as one task should hold.
TASK_EVENTS = 1_000_000


def with_reject_reason(
    raw: DataFrame,
    interest_map: DataFrame,
    client_accounts: DataFrame,
    span_start: dt.date = SPAN_START,
    span_end: dt.date = SPAN_END,
) -> DataFrame:
    """Raw rows with ``reason``: the first failed check, or null when valid."""
    interests = interest_map.select(F.col("id").alias("interest_id")).distinct().withColumn(
        "_known_interest", F.lit(True)
    )
    clients = client_accounts.select("client_id").distinct().withColumn("_known_client", F.lit(True))
    start = F.lit(span_start).cast("timestamp_ntz")
    end = F.lit(span_end).cast("timestamp_ntz")
    in_span = F.coalesce((F.col("event_time") >= start) & (F.col("event_time") < end), F.lit(False))
    reason = (
        F.when(F.col("interest_id").isNull(), F.lit("null_interest"))
        .when(F.col("ingested_at").isNull(), F.lit("null_ingested"))
        .when(~in_span, F.lit("out_of_span"))
        .when(F.col("_known_interest").isNull(), F.lit("unknown_interest"))
        .when(F.col("_known_client").isNull(), F.lit("unknown_client"))
    )
    return (
        raw.join(interests, "interest_id", "left")
        .join(clients, "client_id", "left")
        .select(*RAW_COLUMNS, reason.alias("reason"))
    )


def normalise_channel(c) -> F.Column:
    return F.lower(F.trim(c))


def best_copy() -> F.Column:
    """Aggregate: of an event's copies, the one ingested first (ties broken by
    the remaining columns)."""
    return F.min(F.struct("ingested_at", "client_id", "customer_id", "interest_id", "event_time", "channel"))


def event_columns(copy: str) -> list[F.Column]:
    """The columns of a clean event, from the copy that counts."""
    return [
        F.col("event_id"),
        F.col(f"{copy}.client_id"),
        F.col(f"{copy}.customer_id"),
        F.col(f"{copy}.interest_id"),
        F.col(f"{copy}.event_time"),
        F.col(f"{copy}.ingested_at"),
        normalise_channel(F.col(f"{copy}.channel")).alias("channel"),
        F.trunc(F.to_date(f"{copy}.event_time"), "month").alias("month_year"),
    ]


def event_partitions(raw: DataFrame) -> int | None:
    """Partitions that raw rows need for tasks of bounded size, or None if Spark's setting is enough.

    ``raw`` is a table as read, which Spark counts without reading its columns."""
    needed = raw.count() // TASK_EVENTS + 1
    return needed if needed > int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def dealt_out(df: DataFrame, partitions: int | None, *keys: str) -> DataFrame:
    """Rows dealt out by key, to ``partitions`` or as many as Spark sees fit."""
    return df.repartition(partitions, *keys) if partitions else df.repartition(*keys)


def first_delivery(valid: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per event_id: the valid copy that counts, channel normalised
    and the event's month added.

    Rows are dealt out by event first: the aggregate sorts its input, and this
    way only once."""
    best = dealt_out(valid, partitions, "event_id").groupBy("event_id").agg(best_copy().alias("e"))
    return best.select(*event_columns("e"))


def clean_events(raw: DataFrame, interest_map: DataFrame, client_accounts: DataFrame) -> DataFrame:
    checked = with_reject_reason(raw, interest_map, client_accounts)
    return first_delivery(checked.where(F.col("reason").isNull()).drop("reason"), event_partitions(raw))


def quarantine(raw: DataFrame, interest_map: DataFrame, client_accounts: DataFrame) -> DataFrame:
    """Every raw row failing a check, unchanged, with the first failed check."""
    return with_reject_reason(raw, interest_map, client_accounts).where(F.col("reason").isNotNull())


def redelivery_audit(raw: DataFrame) -> DataFrame:
    """Event ids held by more than one raw row, with their delivery times."""
    content = F.struct("client_id", "customer_id", "interest_id", "event_time", "channel")
    return (
        raw.groupBy("event_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(content).alias("distinct_content"),
            F.min("ingested_at").alias("first_ingested"),
            F.max("ingested_at").alias("last_ingested"),
        )
        .where(F.col("copies") > 1)
    )


def late_arrival_audit(events: DataFrame) -> DataFrame:
    """Per event month: events, events ingested after the month closed, the
    largest delay in whole days (rounded down) and the late share."""
    month_closed = F.add_months(F.col("month_year"), 1).cast("timestamp_ntz")
    delay_us = F.timestamp_diff("MICROSECOND", F.col("event_time"), F.col("ingested_at"))
    return (
        events.groupBy("month_year")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("ingested_at") >= month_closed).alias("late_events"),
            F.max(delay_us).alias("_max_delay_us"),
        )
        .select(
            "month_year",
            "events",
            "late_events",
            F.floor(F.col("_max_delay_us") / F.lit(86_400_000_000)).cast("bigint").alias("max_delay_days"),
            (F.col("late_events") / F.col("events")).alias("late_share"),
        )
    )


def channel_mix(events: DataFrame) -> DataFrame:
    """Events and distinct customers per month and channel ('unknown' for none)."""
    return events.groupBy("month_year", F.coalesce("channel", F.lit("unknown")).alias("channel")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("customer_id").alias("customers"),
    )


def monthly_interest_reach(events: DataFrame, partitions: int | None = None) -> DataFrame:
    """Per interest and month: events, distinct customers and clients.

    Events are dealt out by customer, whose first client is marked, and then by
    client. Each distinct count is thus a plain count, even the hottest interest
    spreads over many tasks, and with enough ``partitions`` no task's share grows
    with the table."""
    group = ["interest_id", "month_year"]
    pairs = dealt_out(events.select(*group, "client_id", "customer_id"), partitions, *group, "customer_id")
    pairs = pairs.groupBy(*group, "customer_id", "client_id").agg(F.count(F.lit(1)).alias("n"))
    place = F.row_number().over(Window.partitionBy(*group, "customer_id").orderBy("client_id"))
    marked = pairs.select(*group, "client_id", "n", ((place == 1) & F.col("customer_id").isNotNull()).cast("int").alias("first"))
    clients = dealt_out(marked, partitions, *group, "client_id").groupBy(*group, "client_id")
    return clients.agg(F.sum("n").alias("n"), F.sum("first").alias("customers")).groupBy(*group).agg(
        F.sum("n").alias("interactions"), F.sum("customers").alias("customers"), F.count("client_id").alias("clients")
    )


def channel_interest_reach(events: DataFrame) -> DataFrame:
    """Per interest, month and channel ('unknown' for none): events and
    distinct customers, to show which channels carry each interest. The
    distinct count runs on (interest, month, channel, customer) first, so a
    hot interest spreads over many tasks."""
    return events.groupBy(
        "interest_id", "month_year", F.coalesce("channel", F.lit("unknown")).alias("channel")
    ).agg(
        F.count(F.lit(1)).alias("interactions"),
        F.count_distinct("customer_id").alias("customers"),
    )


def listed_pairs(audience_members: DataFrame) -> DataFrame:
    """Distinct (client_id, customer_id) pairs on the clients' lists."""
    return audience_members.select("client_id", "customer_id").distinct()


def non_member_interactions(events: DataFrame, audience_members: DataFrame) -> DataFrame:
    """Per client: events from customers not on its list, their distinct
    customers and their share of the client's events.

    Events are first counted per (client, customer), so the membership join
    sees one row per pair rather than one per event."""
    per_pair = events.groupBy("client_id", "customer_id").agg(F.count(F.lit(1)).alias("n"))
    flagged = per_pair.join(
        listed_pairs(audience_members).withColumn("_listed", F.lit(True)),
        ["client_id", "customer_id"],
        "left",
    )
    outside = F.col("_listed").isNull()
    return (
        flagged.groupBy("client_id")
        .agg(
            F.sum(F.when(outside, F.col("n"))).alias("events"),
            F.count(F.when(outside, F.col("customer_id"))).alias("customers"),
            F.sum("n").alias("_all"),
        )
        .where(F.col("events") > 0)
        .select("client_id", "events", "customers", (F.col("events") / F.col("_all")).alias("share"))
    )


# Independent SQL statements (DuckDB dialect) over the raw tables.

CHECKED_INTERACTIONS_SQL = """
SELECT r.*,
  CASE WHEN r.interest_id IS NULL THEN 'null_interest'
       WHEN r.ingested_at IS NULL THEN 'null_ingested'
       WHEN NOT COALESCE(r.event_time >= TIMESTAMP '2018-07-01' AND r.event_time < TIMESTAMP '2019-09-01', FALSE)
         THEN 'out_of_span'
       WHEN r.interest_id NOT IN (SELECT id FROM interest_map) THEN 'unknown_interest'
       WHEN r.client_id IS NULL OR r.client_id NOT IN (SELECT client_id FROM client_accounts) THEN 'unknown_client'
  END AS reason
FROM interactions r
"""

EVENTS_SQL = f"""
SELECT event_id, client_id, customer_id, interest_id, event_time, ingested_at,
       lower(trim(channel)) AS channel, CAST(date_trunc('month', event_time) AS DATE) AS month_year
FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY ingested_at, client_id NULLS FIRST,
    customer_id NULLS FIRST, interest_id NULLS FIRST, event_time NULLS FIRST, channel NULLS FIRST) AS r
  FROM ({CHECKED_INTERACTIONS_SQL}) WHERE reason IS NULL
) WHERE r = 1
"""

EVENT_VIEWS_SQL = f"WITH events AS ({EVENTS_SQL})\n"

INTERACTION_LOAD_SQL = EVENT_VIEWS_SQL + "SELECT * FROM events"

INTERACTION_QUARANTINE_SQL = f"SELECT * FROM ({CHECKED_INTERACTIONS_SQL}) WHERE reason IS NOT NULL"

REDELIVERY_AUDIT_SQL = """
SELECT event_id, COUNT(*) AS copies,
  COUNT(DISTINCT (client_id, customer_id, interest_id, event_time, channel)) AS distinct_content,
  MIN(ingested_at) AS first_ingested, MAX(ingested_at) AS last_ingested
FROM interactions GROUP BY 1 HAVING COUNT(*) > 1
"""

LATE_ARRIVAL_AUDIT_SQL = EVENT_VIEWS_SQL + """
SELECT month_year, COUNT(*) AS events,
  COUNT(*) FILTER (WHERE ingested_at >= CAST(month_year + INTERVAL 1 MONTH AS TIMESTAMP)) AS late_events,
  CAST(floor(MAX(date_diff('microsecond', event_time, ingested_at)) / 86400000000) AS BIGINT) AS max_delay_days,
  CAST(COUNT(*) FILTER (WHERE ingested_at >= CAST(month_year + INTERVAL 1 MONTH AS TIMESTAMP)) AS DOUBLE)
    / COUNT(*) AS late_share
FROM events GROUP BY 1
"""

CHANNEL_MIX_SQL = EVENT_VIEWS_SQL + """
SELECT month_year, COALESCE(channel, 'unknown') AS channel, COUNT(*) AS events,
       COUNT(DISTINCT customer_id) AS customers
FROM events GROUP BY 1, 2
"""

MONTHLY_INTEREST_REACH_SQL = EVENT_VIEWS_SQL + """
SELECT interest_id, month_year, COUNT(*) AS interactions, COUNT(DISTINCT customer_id) AS customers,
       COUNT(DISTINCT client_id) AS clients
FROM events GROUP BY 1, 2
"""

CHANNEL_INTEREST_REACH_SQL = EVENT_VIEWS_SQL + """
SELECT interest_id, month_year, COALESCE(channel, 'unknown') AS channel, COUNT(*) AS interactions,
       COUNT(DISTINCT customer_id) AS customers
FROM events GROUP BY 1, 2, 3
"""

NON_MEMBER_INTERACTIONS_SQL = EVENT_VIEWS_SQL + """
, flagged AS (
  SELECT e.*, EXISTS (SELECT 1 FROM audience_members a
                      WHERE a.client_id = e.client_id AND a.customer_id = e.customer_id) AS listed
  FROM events e
)
SELECT client_id, COUNT(*) FILTER (WHERE NOT listed) AS events,
       COUNT(DISTINCT customer_id) FILTER (WHERE NOT listed) AS customers,
       CAST(COUNT(*) FILTER (WHERE NOT listed) AS DOUBLE) / COUNT(*) AS share
FROM flagged GROUP BY 1 HAVING COUNT(*) FILTER (WHERE NOT listed) > 0
"""
