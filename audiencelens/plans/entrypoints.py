"""Every analysis and job as a function of (spark, tables_dir).

``tables_dir`` holds the raw tables, one Parquet dataset each:
interest_metrics, interest_map, interactions, audience_members and
client_accounts. Analyses read them with declared schemas and return a lazy
DataFrame; jobs that write tables do so in a new folder under the shared
folder named by ``spark.checkpoint.dir`` and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from audiencelens.operators import (
    approx,
    audience,
    cleansing,
    clusters,
    coverage,
    dimension,
    interactions,
    leaderboard,
    members as member_analyses,
    overlap,
    paths,
    quality,
    reach,
    segments,
    trends,
)
from audiencelens.plans import jobs
from audiencelens.plans.workspace import new_run_folder, shared_folder
from audiencelens.sources.schemas import EVENTS
from audiencelens.sources.tables import read_raw, read_saved, save_table
from audiencelens.streaming import interactions as streams

# ---------------------------------------------------------------- inputs


def raw_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_raw(spark, tables_dir, "interest_metrics")


def typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleansing.typed_metrics(raw_metrics(spark, tables_dir))


def clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleansing.clean_metrics(raw_metrics(spark, tables_dir))


def dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleansing.clean_interest_map(read_raw(spark, tables_dir, "interest_map"))


def events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return interactions.clean_events(
        read_raw(spark, tables_dir, "interactions"),
        read_raw(spark, tables_dir, "interest_map"),
        read_raw(spark, tables_dir, "client_accounts"),
    )


def event_partitions(spark: SparkSession, tables_dir: str) -> int | None:
    return interactions.event_partitions(read_raw(spark, tables_dir, "interactions"))


def members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_raw(spark, tables_dir, "audience_members")


def clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_raw(spark, tables_dir, "client_accounts")


def latest_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimension.latest_interest_map(dim(spark, tables_dir))


def rebuilt_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audience.client_metrics_rebuild(composition_index(spark, tables_dir))


def saved(df: DataFrame, job: str) -> DataFrame:
    """The same rows written to a new folder and read back, for analyses that scan them several times."""
    path = new_run_folder(df.sparkSession, job)
    save_table(df, path)
    return read_saved(df.sparkSession, path, df.schema)


def audiences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return saved(overlap.audiences(events(spark, tables_dir)), "audiences")


# ------------------------------------------------------ cleansing (jobs)


def cleanse_interest_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_run_folder(spark, "cleanse_interest_metrics")
    return jobs.cleanse_interest_metrics(spark, tables_dir, out).clean


def cleanse_interest_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.cleanse_interest_map(spark, tables_dir, new_run_folder(spark, "cleanse_interest_map"))


def latest_interest_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = new_run_folder(spark, "latest_interest_map")
    return jobs.load_interest_map_by_year(spark, tables_dir, table)


def monthly_metrics_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.append_metrics_by_month(spark, tables_dir, new_run_folder(spark, "monthly_metrics_append"))


def monthly_interest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.monthly_interest_report(spark, tables_dir, new_run_folder(spark, "monthly_interest_report"))


def client_monthly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.client_monthly_report(spark, tables_dir, new_run_folder(spark, "client_monthly_report"))


def interaction_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.load_interactions(spark, tables_dir, new_run_folder(spark, "interaction_load")).events


def interaction_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_run_folder(spark, "interaction_quarantine")
    return jobs.quarantine_interactions(spark, tables_dir, out)


# ------------------------------------------------------------- part A


def typed_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed(spark, tables_dir)


def month_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleansing.month_consistency_check(raw_metrics(spark, tables_dir))


def records_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.records_per_month(typed(spark, tables_dir))


def undated_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.undated_rows(typed(spark, tables_dir))


def cleansing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.cleansing_counts(typed(spark, tables_dir))


def key_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.key_reconciliation(clean(spark, tables_dir), dim(spark, tables_dir))


def records_per_interest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.records_per_interest(clean(spark, tables_dir), dim(spark, tables_dir))


def interest_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.interest_detail(clean(spark, tables_dir), dim(spark, tables_dir))


def facts_before_creation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.facts_before_creation(clean(spark, tables_dir), dim(spark, tables_dir))


def facts_before_creation_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.facts_before_creation_month(clean(spark, tables_dir), dim(spark, tables_dir))


def unmatched_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unmatched_keys(clean(spark, tables_dir), dim(spark, tables_dir))


def dimension_key_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dimension_key_counts(dim(spark, tables_dir))


def duplicate_fact_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_fact_keys(clean(spark, tables_dir))


def interest_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.interest_name_collisions(dim(spark, tables_dir))


def ranking_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.ranking_audit(clean(spark, tables_dir))


def interest_map_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimension.interest_map_version_history(dim(spark, tables_dir))


# ------------------------------------------------------------- part B


def calendar_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coverage.calendar_coverage(clean(spark, tables_dir))


def always_present(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coverage.always_present(clean(spark, tables_dir))


def coverage_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coverage.coverage_distribution(clean(spark, tables_dir))


def coverage_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coverage.coverage_threshold(clean(spark, tables_dir))


def sparse_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coverage.sparse_row_count(clean(spark, tables_dir))


def prune_sparse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coverage.prune_sparse(clean(spark, tables_dir))


def interests_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coverage.interests_per_month(clean(spark, tables_dir))


def interest_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coverage.interest_coverage(clean(spark, tables_dir))


# ------------------------------------------------------------- part C


def peak_composition_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.peak_composition_extremes(clean(spark, tables_dir))


def named_peak_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.named_peak_extremes(clean(spark, tables_dir), dim(spark, tables_dir))


def best_average_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.best_average_rank(clean(spark, tables_dir), dim(spark, tables_dir))


def most_volatile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.most_volatile(clean(spark, tables_dir), dim(spark, tables_dir))


def volatile_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.volatile_history(clean(spark, tables_dir), dim(spark, tables_dir))


def volatile_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.volatile_extremes(clean(spark, tables_dir), dim(spark, tables_dir))


def interest_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.interest_profile(clean(spark, tables_dir))


def composition_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.composition_change(clean(spark, tables_dir))


def interest_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.interest_trends(clean(spark, tables_dir))


def average_composition_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.average_composition_drivers(clean(spark, tables_dir))


def interest_profile_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    shared_folder(spark)  # the profile is checkpointed there
    return clusters.interest_profile_clusters(clean(spark, tables_dir), latest_names(spark, tables_dir))


# ------------------------------------------------------------- part D


def ranked_composition(spark: SparkSession, tables_dir: str) -> DataFrame:
    return leaderboard.ranked_composition(clean(spark, tables_dir), dim(spark, tables_dir))


def monthly_top_interests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return leaderboard.monthly_top_interests(clean(spark, tables_dir), dim(spark, tables_dir))


def top_interest_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    return leaderboard.top_interest_churn(monthly_top_interests(spark, tables_dir))


def top_appearances(spark: SparkSession, tables_dir: str) -> DataFrame:
    return leaderboard.top_appearances(monthly_top_interests(spark, tables_dir))


def top_appearances_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return leaderboard.top_appearances_by_id(monthly_top_interests(spark, tables_dir))


def monthly_top_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return leaderboard.monthly_top_average(monthly_top_interests(spark, tables_dir))


def monthly_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return leaderboard.monthly_leaders(clean(spark, tables_dir), dim(spark, tables_dir))


def leader_rolling_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return leaderboard.leader_rolling_average(clean(spark, tables_dir), dim(spark, tables_dir))


def monthly_bottom_interests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return leaderboard.monthly_bottom_interests(clean(spark, tables_dir), dim(spark, tables_dir))


def pruned_monthly_top_interests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return leaderboard.pruned_monthly_top_interests(clean(spark, tables_dir), dim(spark, tables_dir))


def approx_composition_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_composition_quantiles(clean(spark, tables_dir))


# ------------------------------------------------------ interactions


def redelivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return interactions.redelivery_audit(read_raw(spark, tables_dir, "interactions"))


def late_arrival_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return interactions.late_arrival_audit(events(spark, tables_dir))


def channel_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return interactions.channel_mix(events(spark, tables_dir))


def monthly_interest_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    return interactions.monthly_interest_reach(events(spark, tables_dir), event_partitions(spark, tables_dir))


def channel_interest_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    return interactions.channel_interest_reach(events(spark, tables_dir))


def non_member_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return interactions.non_member_interactions(events(spark, tables_dir), members(spark, tables_dir))


def approx_interest_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_interest_reach(events(spark, tables_dir))


def approx_heavy_interests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_heavy_interests(events(spark, tables_dir))


# ---------------------------------------------------------- audiences


def audience_list_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audience.audience_list_sizes(members(spark, tables_dir), clients(spark, tables_dir))


def list_size_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audience.list_size_by_month(
        members(spark, tables_dir), clients(spark, tables_dir), events(spark, tables_dir)
    )


def list_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audience.list_retention(events(spark, tables_dir), members(spark, tables_dir))


def composition_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audience.composition_index(
        events(spark, tables_dir), members(spark, tables_dir), clients(spark, tables_dir)
    )


def industry_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audience.industry_benchmark(composition_index(spark, tables_dir), clients(spark, tables_dir))


def client_delivery_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    deliveries = read_raw(spark, tables_dir, "metric_deliveries")
    return audience.client_delivery_comparison(composition_index(spark, tables_dir), deliveries)


def delivery_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    deliveries = read_raw(spark, tables_dir, "metric_deliveries")
    return jobs.load_deliveries(deliveries, clients(spark, tables_dir), new_run_folder(spark, "delivery_load"), "all")


def client_interest_reach_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audience.client_interest_reach_share(
        events(spark, tables_dir), members(spark, tables_dir), clients(spark, tables_dir)
    )


def client_metrics_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rebuilt_metrics(spark, tables_dir)


def client_top_interests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audience.client_top_interests(rebuilt_metrics(spark, tables_dir), latest_names(spark, tables_dir))


def client_volatile_interests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audience.client_volatile_interests(rebuilt_metrics(spark, tables_dir))


def client_leader_rolling_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audience.client_leader_rolling_average(
        rebuilt_metrics(spark, tables_dir), latest_names(spark, tables_dir)
    )


# ------------------------------------------------------- customers


def interest_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overlap.interest_overlap(audiences(spark, tables_dir))


def interest_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return paths.interest_paths(events(spark, tables_dir), saved)


def customer_next_interests(spark: SparkSession, tables_dir: str) -> DataFrame:
    had = audiences(spark, tables_dir)
    pairs = saved(overlap.interest_overlap(had), "interest_overlap")
    return overlap.customer_next_interests(had, pairs, latest_names(spark, tables_dir))


def client_reach_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    listed = members(spark, tables_dir)
    customers = saved(reach.reached_interests(events(spark, tables_dir), listed), "reached_interests")
    return reach.client_reach_plan(customers, audience.audience_list_sizes(listed, clients(spark, tables_dir)))


def joining_last_touch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return member_analyses.joining_last_touch(events(spark, tables_dir), members(spark, tables_dir))


def member_activity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return member_analyses.member_activity_profile(
        events(spark, tables_dir), members(spark, tables_dir), event_partitions(spark, tables_dir)
    )


def lookalike_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return member_analyses.lookalike_customers(audiences(spark, tables_dir), members(spark, tables_dir))


# ----------------------------------------------------------- streams


def _stream_source(tables_dir: str) -> str:
    # A glob that matches exactly the interactions dataset (file or folder).
    return f"{tables_dir.rstrip('/')}/interactions.parque[t]"


def _run_stream(spark: SparkSession, tables_dir: str, job: str, views: list[str]) -> str:
    out = new_run_folder(spark, job)
    streams.run_to_end(spark, _stream_source(tables_dir), tables_dir, out, views)
    return out


def interaction_dedup_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _run_stream(spark, tables_dir, "interaction_dedup_stream", ["events"])
    return streams.read_maintained(spark, out, "events", EVENTS.fieldNames())


def monthly_reach_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _run_stream(spark, tables_dir, "monthly_reach_stream", ["events", "monthly_reach"])
    return streams.read_maintained(
        spark, out, "monthly_reach", ["interest_id", "month_year", "interactions", "customers", "clients"]
    )


def composition_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _run_stream(spark, tables_dir, "composition_stream", ["events", "composition"])
    return streams.read_maintained(
        spark,
        out,
        "composition",
        ["client_id", "interest_id", "month_year", "customers", "composition", "index_value"],
    )
