"""The few interests that together reach most of a client's customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencelens.functions.expressions import percent


def reached_interests(events: DataFrame, audience_members: DataFrame) -> DataFrame:
    """Each listed customer with events and, as an array, the interests they had with the client."""
    listed = audience_members.select("client_id", "customer_id").distinct()
    pairs = events.select("client_id", "customer_id", "interest_id").distinct()
    return (
        pairs.groupBy("client_id", "customer_id")
        .agg(F.collect_list("interest_id").alias("interests"))
        .join(listed, ["client_id", "customer_id"], "left_semi")
    )


def client_reach_plan(customers: DataFrame, list_sizes: DataFrame, k: int = 10) -> DataFrame:
    """Choose, for each client, up to k interests, always the one that reaches
    the most customers whom no earlier choice reaches.

    ``customers`` is the saved output of ``reached_interests``. Each step scans
    it once for all clients: customers whom an earlier choice reaches are
    filtered out, and the rest are counted by interest before the shuffle. Only
    the choices, one row per client and step, come to the driver; customers never
    do, and neither does any one task see a client's whole list.
    """
    spark = customers.sparkSession
    chosen: list[tuple] = []
    for step in range(1, k + 1):
        earlier = {client: [row[2] for row in chosen if row[0] == client] for client, *_ in chosen}
        choices = spark.createDataFrame(list(earlier.items()), "client_id long, earlier array<long>")
        left = customers.join(F.broadcast(choices), "client_id", "left").where(
            "earlier IS NULL OR NOT arrays_overlap(interests, earlier)"
        )
        counts = (
            left.select("client_id", F.explode("interests").alias("interest_id"))
            .groupBy("client_id", "interest_id")
            .agg(F.count(F.lit(1)).alias("added"))
        )
        best = counts.groupBy("client_id").agg(F.max(F.struct("added", -F.col("interest_id"))).alias("best")).collect()
        if not best:
            break
        chosen += [(row["client_id"], step, -row["best"][1], row["best"][0]) for row in best]
    totals: dict[int, int] = {}
    rows = []
    for client, step, interest, added in chosen:
        totals[client] = totals.get(client, 0) + added
        rows.append((client, step, interest, added, totals[client]))
    plan = spark.createDataFrame(rows, "client_id long, step int, interest_id long, added_customers long, total_customers long")
    return plan.join(F.broadcast(list_sizes.select("client_id", "list_size")), "client_id").select(
        *plan.columns, percent(F.col("total_customers"), F.col("list_size")).alias("reach_pct")
    )
