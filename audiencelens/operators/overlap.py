"""Interests that share customers, and what to show a customer next.

An interest's audience is the set of customers with an event that names it.
Both analyses start from ``audiences``, one row per customer and interest.

Scale notes: an interest whose audience is smaller than the least overlap asked
for cannot be in a pair, so it is dropped first, without losing one. What is
left has at most (interests per customer / min_support) interests, however many
customers there are. Pairs are counted from each customer's list of interests
and combined before the shuffle. A long list is cut into blocks, and pairs of
blocks are dealt out over all tasks, so that a very active customer holds none
of them up.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencelens.functions.expressions import count_ratio, round_half_up
from audiencelens.operators.audience import LATEST_SQL
from audiencelens.operators.interactions import EVENT_VIEWS_SQL
from audiencelens.operators.ranking import top_rows_per_group

#: Interests of one customer that are paired with each other in one task.
BLOCK = 128


def audiences(events: DataFrame) -> DataFrame:
    """Distinct customer_id and interest_id of events."""
    return events.select("customer_id", "interest_id").distinct()


def shared_counts(audiences: DataFrame, block: int = BLOCK) -> DataFrame:
    """interest_a < interest_b and the number of customers who have both."""
    lists = audiences.groupBy("customer_id").agg(F.sort_array(F.collect_list("interest_id")).alias("ids"))
    last = F.floor((F.size("ids") - 1) / F.lit(block)).cast("int")
    short = lists.where(F.size("ids") <= block).select(F.col("ids").alias("left"), F.col("ids").alias("right"))
    # Each block of a long list with itself and every later one.
    firsts = lists.where(F.size("ids") > block).select("customer_id", "ids", F.explode(F.sequence(F.lit(0), last)).alias("i"))
    pairs = firsts.select("customer_id", "ids", "i", F.explode(F.sequence("i", last)).alias("j"))
    cut = lambda n: F.slice("ids", F.col(n) * block + 1, F.lit(block))
    long = pairs.select("customer_id", "i", "j", cut("i").alias("left"), cut("j").alias("right"))
    dealt = long.repartition("customer_id", "i", "j").select("left", "right")
    return (
        short.unionByName(dealt)
        .select(F.explode("left").alias("interest_a"), "right")
        .select("interest_a", F.explode("right").alias("interest_b"))
        .where(F.col("interest_a") < F.col("interest_b"))
        .groupBy("interest_a", "interest_b")
        .agg(F.count(F.lit(1)).alias("shared_customers"))
    )


def interest_overlap(audiences: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Pairs of interests that share at least one customer and at least
    ``min_support`` of all customers, with the Jaccard similarity of their
    audiences and the lift over independent audiences."""
    customers = audiences.select(F.count_distinct("customer_id")).scalar()
    least = F.lit(Decimal(str(min_support))) * customers
    sizes = audiences.groupBy("interest_id").agg(F.count(F.lit(1)).alias("customers")).where(F.col("customers") >= least)
    shared = shared_counts(audiences.join(sizes, "interest_id", "left_semi")).where(F.col("shared_customers") >= least)
    side = lambda name: sizes.select(F.col("interest_id").alias(f"interest_{name}"), F.col("customers").alias(f"customers_{name}"))
    both = F.col("shared_customers")
    product = F.col("customers_a").cast("double") * F.col("customers_b")
    return (
        shared.join(side("a"), "interest_a")
        .join(side("b"), "interest_b")
        .select(
            "interest_a",
            "interest_b",
            "customers_a",
            "customers_b",
            "shared_customers",
            round_half_up(count_ratio(both, F.col("customers_a") + F.col("customers_b") - both), 6).alias("jaccard"),
            (both.cast("double") * customers / product).alias("lift"),
        )
    )


def customer_next_interests(audiences: DataFrame, overlap: DataFrame, latest_map: DataFrame, k: int = 5) -> DataFrame:
    """Each customer's k best interests among those they don't have.

    An interest scores the summed similarity to the interests the customer has.
    The customer's own interests take part in the sum as marked rows and are
    dropped with it, which saves a join. Rows are dealt out by customer first:
    while the pairs are few enough to broadcast, all that follows stays in place.
    """
    # Similarities have six places; as whole millionths they add up exactly and fast.
    links = overlap.select("interest_a", "interest_b", F.round(F.col("jaccard") * 1_000_000).cast("bigint").alias("jaccard"))
    back = links.select(F.col("interest_b").alias("interest_a"), F.col("interest_a").alias("interest_b"), "jaccard")
    both_ways = links.unionByName(back).toDF("interest_id", "other", "jaccard")
    # With a number given, Spark keeps all partitions: the rows are few here but many after the join.
    partitions = int(audiences.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    had = audiences.repartition(partitions, "customer_id")
    scored = had.join(both_ways, "interest_id").select("customer_id", F.col("other").alias("interest_id"), "jaccard", F.lit(False).alias("had"))
    own = had.select("customer_id", "interest_id", F.lit(None).cast("bigint").alias("jaccard"), F.lit(True).alias("had"))
    totals = (
        scored.unionByName(own)
        .groupBy("customer_id", "interest_id")
        .agg(F.sum("jaccard").alias("score"), F.max("had").alias("had"))
        .where(~F.col("had"))
    )
    best = top_rows_per_group(totals, ["customer_id"], [F.col("score").desc(), F.col("interest_id")], k, "rank_num")
    names = latest_map.select(F.col("id").alias("interest_id"), "interest_name")
    return best.join(names, "interest_id", "left").select(
        "customer_id", "rank_num", "interest_id", "interest_name", (F.col("score") / 1_000_000).alias("score")
    )


# Independent SQL statements (DuckDB dialect) over the raw tables.

_OVERLAP_SQL = """, had AS (SELECT DISTINCT customer_id, interest_id FROM events),
audience AS (SELECT interest_id, COUNT(*) AS customers FROM had GROUP BY 1),
everyone AS (SELECT COUNT(DISTINCT customer_id) AS n FROM events),
overlap AS (
  SELECT p.*, (2000000 * shared_customers + either) // (2 * either) AS jaccard_m
  FROM (
    SELECT a.interest_id AS interest_a, b.interest_id AS interest_b, x.customers AS customers_a,
      y.customers AS customers_b, COUNT(*) AS shared_customers, x.customers + y.customers - COUNT(*) AS either
    FROM had a JOIN had b ON a.customer_id = b.customer_id AND a.interest_id < b.interest_id
    JOIN audience x ON x.interest_id = a.interest_id JOIN audience y ON y.interest_id = b.interest_id
    GROUP BY a.interest_id, b.interest_id, x.customers, y.customers
  ) p
  WHERE 1000 * shared_customers >= (SELECT n FROM everyone)
)
"""

INTEREST_OVERLAP_SQL = EVENT_VIEWS_SQL + _OVERLAP_SQL + """
SELECT interest_a, interest_b, customers_a, customers_b, shared_customers, jaccard_m / 1000000 AS jaccard,
  CAST(shared_customers AS DOUBLE) * (SELECT n FROM everyone) / (CAST(customers_a AS DOUBLE) * customers_b) AS lift
FROM overlap
"""

CUSTOMER_NEXT_INTERESTS_SQL = EVENT_VIEWS_SQL + _OVERLAP_SQL + f""", {LATEST_SQL},
scores AS (
  SELECT h.customer_id, IF(h.interest_id = o.interest_a, o.interest_b, o.interest_a) AS interest_id, SUM(jaccard_m) AS score
  FROM had h JOIN overlap o ON h.interest_id IN (o.interest_a, o.interest_b) GROUP BY 1, 2
), ranked AS (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY score DESC, interest_id) AS INTEGER) AS rank_num
  FROM scores s ANTI JOIN had h USING (customer_id, interest_id)
)
SELECT customer_id, rank_num, interest_id, interest_name, score / 1000000 AS score
FROM ranked LEFT JOIN latest ON id = interest_id WHERE rank_num <= 5
"""
