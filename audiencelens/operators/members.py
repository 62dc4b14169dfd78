"""What listed customers did, before and after they joined a client's list.

Scale notes: joins and groups use the full (client, customer) key, so a client
that holds a large share of the data spreads over many tasks. A customer with
very many events is split further: last touches are sought in several parts of
the events, and activity is counted by interest, channel and month before it is summed up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencelens.functions.expressions import month_index
from audiencelens.operators.interactions import EVENT_VIEWS_SQL, dealt_out, event_partitions
from audiencelens.operators.ranking import top_rows_per_group

PAIR = ["client_id", "customer_id"]
#: Parts into which one customer's events are split to find the last touch.
PARTS = 8


def first_joinings(audience_members: DataFrame) -> DataFrame:
    """Each listed (client_id, customer_id) with its earliest joined_at."""
    return audience_members.groupBy(*PAIR).agg(F.min("joined_at").alias("joined_at"))


def joining_last_touch(events: DataFrame, audience_members: DataFrame) -> DataFrame:
    """For each listed customer, the last event with the client before joining.

    The latest event_time strictly before the first joining counts, then the
    greatest event_id. Customers without such an event have nulls. An event
    meets only its own customer's joining."""
    joined = first_joinings(audience_members)
    parts = joined.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    touch = F.struct("event_time", "event_id", "interest_id", "channel")
    touches = events.select(*PAIR, F.pmod(F.hash("event_id"), F.lit(PARTS)).alias("part"), touch.alias("touch"))
    before = touches.join(parts, [*PAIR, "part"]).where(F.col("touch.event_time") < F.col("joined_at"))
    last = before.groupBy(*PAIR, "part").agg(F.max("touch").alias("touch")).groupBy(*PAIR).agg(F.max("touch").alias("touch"))
    return joined.join(last, PAIR, "left").select(
        *PAIR, "joined_at", "touch.event_id", "touch.event_time", "touch.interest_id", "touch.channel"
    )


def member_activity_profile(events: DataFrame, audience_members: DataFrame, partitions: int | None = None) -> DataFrame:
    """Activity of each listed customer with the client, silent ones included.

    ``top_interest_id`` and ``top_channel`` have the most events, the smallest
    id and the first name if tied; events without a channel name none. With enough
    ``partitions`` no task's share grows with the table."""
    facets = F.array(
        F.struct(F.lit("interest").alias("kind"), F.col("interest_id").alias("id"), F.lit(None).cast("string").alias("name")),
        F.struct(F.lit("channel").alias("kind"), F.lit(None).cast("bigint").alias("id"), F.col("channel").alias("name")),
        F.struct(F.lit("month").alias("kind"), month_index("month_year").cast("bigint").alias("id"), F.lit(None).cast("string").alias("name")),
    )
    found = events.select(*PAIR, "event_time", F.explode(facets).alias("facet"))
    counted = (
        dealt_out(found, partitions, *PAIR, "facet")
        .groupBy(*PAIR, "facet")
        .agg(F.count(F.lit(1)).alias("n"), F.max("event_time").alias("last"))
    )
    of = lambda kind, value: F.when(F.col("facet.kind") == kind, value)
    most = lambda kind, value: F.min(of(kind, F.when(F.col(value).isNotNull(), F.struct(-F.col("n"), F.col(value).alias("value")))))
    profile = dealt_out(counted, partitions, *PAIR).groupBy(*PAIR).agg(
        F.sum(of("interest", F.col("n"))).alias("events"),
        F.count(of("month", F.lit(1))).alias("active_months"),
        F.count(of("interest", F.lit(1))).alias("interests"),
        F.max("last").alias("last_event_time"),
        most("interest", "facet.id")["value"].alias("top_interest_id"),
        most("channel", "facet.name")["value"].alias("top_channel"),
    )
    count = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return first_joinings(audience_members).join(profile, PAIR, "left").select(
        *PAIR, "joined_at", count("events"), count("active_months"), count("interests"),
        "last_event_time", "top_interest_id", "top_channel",
    )


def lookalike_customers(audiences: DataFrame, audience_members: DataFrame, k: int = 100) -> DataFrame:
    """For each client, the k customers outside its list who are most like those on it.

    Every interest gets a weight for every client: the logarithm of how many of the
    client's listed customers have it, over how many would if they were like all
    customers (one is added to both, so rare interests say little). A customer's
    score is the sum over their interests, divided by the root of their number, so
    that neither a single interest nor a long list wins by itself. Only positive
    scores count; the smaller id comes first if tied.

    ``audiences`` holds distinct customer_id and interest_id. The clients, whose
    number does not grow with the data, become columns, so each customer's
    interests are read and summed once for all clients.
    """
    listed = audience_members.select(*PAIR).distinct()
    active = listed.join(audiences.select("customer_id").distinct(), "customer_id", "left_semi")
    sizes = {row[0]: row[1] for row in active.groupBy("client_id").count().orderBy("client_id").collect()}
    everyone = audiences.select(F.count_distinct("customer_id")).scalar()
    common = audiences.groupBy("interest_id").agg((F.count(F.lit(1)) / everyone).alias("share"))
    reached = listed.join(audiences, "customer_id").groupBy("interest_id").pivot("client_id", list(sizes)).count()
    counts = F.array(*(F.coalesce(F.col(f"`{c}`"), F.lit(0)).cast("int") for c in sizes)).alias("reached")
    # Small whole numbers take much less room in the shuffle than the weights made of them.
    known = audiences.join(common.join(reached, "interest_id", "left").select("interest_id", "share", counts), "interest_id")
    weight = lambda i, client: F.log((F.col("reached")[i] + 1) / (F.col("share") * sizes[client] + 1))
    sums = dealt_out(known.drop("interest_id"), event_partitions(audiences), "customer_id").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("interests"), *(F.sum(weight(i, c)).alias(f"c{c}") for i, c in enumerate(sizes))
    )
    # Each customer brings the lists they are on, so that scores stay where they are made.
    lists = listed.groupBy("customer_id").agg(F.collect_list("client_id").alias("lists"))
    each = [F.struct(F.lit(c).cast("bigint").alias("client_id"), F.col(f"c{c}").alias("sum")) for c in sizes]
    found = F.explode(F.array(*each) if each else F.array().cast("array<struct<client_id:bigint,sum:double>>"))
    scores = sums.join(lists, "customer_id", "left").select("customer_id", "interests", "lists", found.alias("s")).select(
        "s.client_id", "customer_id", "interests", "lists", (F.col("s.sum") / F.sqrt("interests")).alias("score")
    )
    listed_there = F.coalesce(F.array_contains("lists", F.col("client_id")), F.lit(False))
    outside = scores.where((F.col("score") > 0) & ~listed_there)
    best = top_rows_per_group(outside, ["client_id"], [F.col("score").desc(), F.col("customer_id")], k, "rank_num")
    return best.select("client_id", "rank_num", "customer_id", "score", "interests")


# Independent SQL statements (DuckDB dialect) over the raw tables.

_JOINED_SQL = """, joined AS (
  SELECT client_id, customer_id, MIN(joined_at) AS joined_at FROM audience_members GROUP BY 1, 2
)
"""

JOINING_LAST_TOUCH_SQL = EVENT_VIEWS_SQL + _JOINED_SQL + """
SELECT client_id, customer_id, joined_at, event_id, event_time, interest_id, channel FROM (
  SELECT j.*, e.event_id, e.event_time, e.interest_id, e.channel,
    ROW_NUMBER() OVER (PARTITION BY j.client_id, j.customer_id
                       ORDER BY e.event_time DESC NULLS LAST, e.event_id DESC) AS r
  FROM joined j LEFT JOIN events e
    ON e.client_id = j.client_id AND e.customer_id = j.customer_id AND e.event_time < j.joined_at
) WHERE r = 1
"""

MEMBER_ACTIVITY_PROFILE_SQL = EVENT_VIEWS_SQL + _JOINED_SQL + """, own AS (
  SELECT j.*, e.event_id, e.event_time, e.interest_id, e.channel, e.month_year
  FROM joined j LEFT JOIN events e ON e.client_id = j.client_id AND e.customer_id = j.customer_id
), interests AS (
  SELECT client_id, customer_id, interest_id FROM own GROUP BY 1, 2, 3
  QUALIFY ROW_NUMBER() OVER (PARTITION BY client_id, customer_id ORDER BY COUNT(*) DESC, interest_id) = 1
), channels AS (
  SELECT client_id, customer_id, channel FROM own WHERE channel IS NOT NULL GROUP BY 1, 2, 3
  QUALIFY ROW_NUMBER() OVER (PARTITION BY client_id, customer_id ORDER BY COUNT(*) DESC, channel) = 1
)
SELECT o.client_id, o.customer_id, o.joined_at, COUNT(event_id) AS events, COUNT(DISTINCT month_year) AS active_months,
  COUNT(DISTINCT o.interest_id) AS interests, MAX(event_time) AS last_event_time,
  ANY_VALUE(i.interest_id) AS top_interest_id, ANY_VALUE(c.channel) AS top_channel
FROM own o LEFT JOIN interests i ON i.client_id = o.client_id AND i.customer_id = o.customer_id
LEFT JOIN channels c ON c.client_id = o.client_id AND c.customer_id = o.customer_id
GROUP BY 1, 2, 3
"""
