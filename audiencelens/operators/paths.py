"""The orders in which customers come to interests.

Paths grow by one interest at a time: a customer who follows a path to an
interest, and from there goes on to another, follows the longer path. Only
paths that enough customers follow are continued, which loses none, since a
path never has more followers than its parts.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencelens.operators.interactions import EVENT_VIEWS_SQL


def arrivals(events: DataFrame) -> DataFrame:
    """When each customer first came to each interest."""
    return events.groupBy("customer_id", "interest_id").agg(F.min(F.struct("event_time", "event_id")).alias("came"))


def interest_paths(
    events: DataFrame, save: Callable[[DataFrame, str], DataFrame], min_support: float = 0.001, max_length: int = 3
) -> DataFrame:
    """Paths of 2 to ``max_length`` interests, their followers and confidence.

    ``min_support`` is the least share of all customers, of whom there have to
    be two at least. ``save`` writes a table that several steps use and
    reads it back. Steps are joined by customer and interest, so a very active
    customer's paths are spread over many tasks."""
    n_customers = events.agg(F.count_distinct("customer_id")).first()[0]
    needed = max(2, math.ceil(Decimal(str(min_support)) * n_customers))

    def frequent(followed: DataFrame, *path: str) -> DataFrame:
        return followed.groupBy(*path).agg(F.count(F.lit(1)).alias("customers")).where(F.col("customers") >= needed)

    came = save(arrivals(events), "arrivals")
    singles = frequent(came, "interest_id")
    common = came.join(singles, "interest_id", "left_semi")
    first = common.select("customer_id", F.col("interest_id").alias("last"), "came")
    later = common.select("customer_id", F.col("interest_id").alias("next"), F.col("came").alias("then"))
    pairs = first.join(later, "customer_id").where("came < then").select("customer_id", "last", "next")
    steps = save(pairs.join(frequent(pairs, "last", "next"), ["last", "next"], "left_semi"), "steps")

    before = singles.select(F.array("interest_id").alias("path"), "customers")
    followed = steps.select("customer_id", F.array("last", "next").alias("path"), F.col("next").alias("last"))
    found = []
    for length in range(2, max_length + 1):
        if length > 2:
            followed = followed.join(steps, ["customer_id", "last"]).select(
                "customer_id", F.array_append("path", F.col("next")).alias("path"), F.col("next").alias("last")
            )
        paths = save(frequent(followed, "path"), "paths")
        prefix = before.select(F.col("path").alias("_prefix"), F.col("customers").alias("_before"))
        found.append(paths.join(prefix, F.slice("path", 1, length - 1) == F.col("_prefix")))
        if length < max_length:
            followed = followed.join(paths, "path", "left_semi")
        before = paths
    return reduce(DataFrame.unionByName, found).select(
        F.array_join(F.col("path").cast("array<string>"), ">").alias("path"),
        F.size("path").alias("length"),
        "customers",
        (F.col("customers") / F.col("_before")).alias("confidence"),
    )


INTEREST_PATHS_SQL = EVENT_VIEWS_SQL + """
, came AS (
  SELECT customer_id, interest_id, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY event_time, event_id) AS place
  FROM (SELECT * FROM events QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_id, interest_id ORDER BY event_time, event_id) = 1)
), needed AS (SELECT greatest(2, 0.001 * COUNT(DISTINCT customer_id)) AS n FROM events),
ones AS (SELECT interest_id AS a, COUNT(*) AS customers FROM came GROUP BY 1),
twos AS (
  SELECT x.interest_id AS a, y.interest_id AS b, COUNT(*) AS customers
  FROM came x JOIN came y ON x.customer_id = y.customer_id AND x.place < y.place
  GROUP BY 1, 2 HAVING COUNT(*) >= (SELECT n FROM needed)
), threes AS (
  SELECT x.interest_id AS a, y.interest_id AS b, z.interest_id AS c, COUNT(*) AS customers
  FROM came x JOIN came y ON x.customer_id = y.customer_id AND x.place < y.place
  JOIN twos ON twos.a = x.interest_id AND twos.b = y.interest_id
  JOIN came z ON y.customer_id = z.customer_id AND y.place < z.place
  GROUP BY 1, 2, 3 HAVING COUNT(*) >= (SELECT n FROM needed)
)
SELECT concat_ws('>', a, b) AS path, 2 AS length, twos.customers, twos.customers / ones.customers AS confidence
FROM twos JOIN ones USING (a)
UNION ALL
SELECT concat_ws('>', a, b, c), 3, threes.customers, threes.customers / twos.customers FROM threes JOIN twos USING (a, b)
"""
