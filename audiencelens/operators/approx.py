"""Approximate measures for fast estimates at full scale.

Each uses a mergeable sketch that Spark combines map-side (the Apache
DataSketches HyperLogLog sketch for distinct counts, the Greenwald-Khanna
summary behind percentile_approx), so a hot key costs one small sketch per
task instead of a shuffle of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUANTILES = [0.25, 0.5, 0.75, 0.9]


def reach_sketches(events: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per interest and month: events and a HyperLogLog sketch of customers.

    Sketches can be stored and merged later (``hll_union_agg``) to roll
    reach up over months or interests without rereading events.
    """
    return events.groupBy("interest_id", "month_year").agg(
        F.count(F.lit(1)).alias("interactions"),
        F.hll_sketch_agg("customer_id", lg_config_k).alias("customer_sketch"),
    )


def approx_interest_reach(events: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per interest and month: exact events and estimated distinct customers.

    With 2^14 buckets the relative standard error is about 0.8%; small
    groups are kept as coupon lists inside the sketch and come out exact,
    unlike HyperLogLog++ whose buckets can collide even for a few values.
    """
    return reach_sketches(events, lg_config_k).select(
        "interest_id",
        "month_year",
        "interactions",
        F.hll_sketch_estimate("customer_sketch").alias("customers_approx"),
    )


def approx_composition_quantiles(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per month: rows and approximate quartiles and 90th percentile of
    composition (rank error at most n / accuracy; values occur in the data)."""
    q = F.percentile_approx("composition", QUANTILES, accuracy)
    return (
        clean.groupBy("month_year")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select(
            "month_year",
            "rows",
            *[F.col("_q")[i].alias(name) for i, name in enumerate(["p25", "p50", "p75", "p90"])],
        )
    )


def approx_heavy_interests(events: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Per month, the interests holding at least ``threshold`` of the month's
    events, with their share in percent.

    Counts per (month, interest) are a map-side-combined aggregate whose size
    is bounded by the interests, so the shares are computed exactly at the
    cost of an approximation; the per-month total is a window over that
    small aggregate.
    """
    per_interest = events.groupBy("month_year", "interest_id").agg(F.count(F.lit(1)).alias("n"))
    month_total = F.sum("n").over(Window.partitionBy("month_year"))
    return (
        per_interest.select("month_year", "interest_id", (F.col("n") / month_total).alias("_share"))
        .where(F.col("_share") >= threshold)
        .select("month_year", "interest_id", (F.col("_share") * 100).alias("share_approx"))
    )
