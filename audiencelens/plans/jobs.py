"""Jobs that write tables: cleansing, the interaction load, the dimension
upsert, the month-by-month fact load and the full monthly report.

Every job takes its input folder and output folder as arguments. Derived
tables are written, then read back, so that later stages start from files
(a short lineage that survives lost executors) rather than recomputing
their inputs. Reruns overwrite; no job appends blindly.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from audiencelens.operators import audience, cleansing, coverage, deliveries, interactions, leaderboard, quality, segments
from audiencelens.operators.dimension import latest_interest_map
from audiencelens.sources.schemas import DELIVERY_VERSIONS, EVENTS, INTEREST_MAP, INTEREST_METRICS_TYPED, INTERACTIONS, METRIC_DELIVERIES
from audiencelens.sources.tables import read_raw, save_table

log = logging.getLogger(__name__)

QUARANTINE_COLUMNS = [f.name for f in INTERACTIONS.fields] + ["reason"]


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a table this library wrote; partition columns go back in place."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


@dataclass
class CleansedFacts:
    typed: DataFrame
    clean: DataFrame
    rows_before: int
    rows_after: int


def cleanse_interest_metrics(spark: SparkSession, tables_dir: str, out_dir: str) -> CleansedFacts:
    """Read raw facts with the declared schema, write the typed table
    (incomplete rows kept) and the clean table (partitioned by month), and
    report the row counts around the drop."""
    typed_path, clean_path = f"{out_dir}/typed", f"{out_dir}/clean"
    save_table(cleansing.typed_metrics(read_raw(spark, tables_dir, "interest_metrics")), typed_path)
    typed = _read(spark, typed_path, INTEREST_METRICS_TYPED)
    save_table(cleansing.drop_incomplete(typed), clean_path, partition_by=["month_year"])
    clean = _read(spark, clean_path, INTEREST_METRICS_TYPED)
    counts = quality.cleansing_counts(typed).first()
    log.info("interest_metrics: %d rows before, %d after dropping incomplete rows", *counts)
    return CleansedFacts(typed, clean, counts["rows_before"], counts["rows_after"])


def cleanse_interest_map(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write the cleansed dimension (empty summary becomes null)."""
    path = f"{out_dir}/interest_map"
    save_table(cleansing.clean_interest_map(read_raw(spark, tables_dir, "interest_map")), path)
    return _read(spark, path, INTEREST_MAP)


@dataclass
class LoadedInteractions:
    events: DataFrame
    quarantine: DataFrame


def load_interactions(spark: SparkSession, tables_dir: str, out_dir: str) -> LoadedInteractions:
    """Validate raw interactions, write rejected rows with their reason to a
    quarantine, and write one row per event (first delivery) partitioned by
    month."""
    raw = read_raw(spark, tables_dir, "interactions")
    interest_map, clients = read_raw(spark, tables_dir, "interest_map"), read_raw(spark, tables_dir, "client_accounts")
    events = interactions.clean_events(raw, interest_map, clients)
    save_table(events, f"{out_dir}/events", partition_by=["month_year"])
    return LoadedInteractions(
        _read(spark, f"{out_dir}/events", EVENTS), quarantine_interactions(spark, tables_dir, out_dir)
    )


def quarantine_interactions(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write every raw interaction that fails validation, with its reason."""
    names = ("interactions", "interest_map", "client_accounts")
    save_table(interactions.quarantine(*(read_raw(spark, tables_dir, n) for n in names)), f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/quarantine").select(*QUARANTINE_COLUMNS)


def _latest_version(spark: SparkSession, table_dir: str) -> int | None:
    """The number of the last committed version of the dimension table."""
    try:
        return spark.read.parquet(f"{table_dir}/commits").agg(F.max("version")).first()[0]
    except Exception as error:  # no version committed yet
        if "PATH_NOT_FOUND" in str(error) or "UNABLE_TO_INFER_SCHEMA" in str(error):
            return None
        raise


def _version(spark: SparkSession, table_dir: str, version: int) -> DataFrame:
    return _read(spark, f"{table_dir}/version={version}", INTEREST_MAP)


def current_interest_map(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The latest committed version of the current dimension table, if any."""
    latest = _latest_version(spark, table_dir)
    return None if latest is None else _version(spark, table_dir, latest)


def upsert_interest_map(spark: SparkSession, batch: DataFrame, table_dir: str) -> DataFrame:
    """Merge a cleansed batch of the dimension feed into the current table by
    id, the latest version winning, and commit it as the next version.

    Each version is a complete table written to its own folder, so readers
    never see a half-written merge. A version counts once its number is in the
    table of commits, which is written last; what an interrupted merge left
    behind is overwritten by the next one. Merging is idempotent and
    order-independent (see ``latest_interest_map``).
    """
    latest = _latest_version(spark, table_dir)
    current = None if latest is None else _version(spark, table_dir, latest)
    merged = latest_interest_map(batch if current is None else current.unionByName(batch))
    committed = 0 if latest is None else latest + 1
    save_table(merged, f"{table_dir}/version={committed}")
    spark.range(committed, committed + 1).toDF("version").coalesce(1).write.mode("append").parquet(f"{table_dir}/commits")
    return _version(spark, table_dir, committed)


def load_interest_map_by_year(spark: SparkSession, tables_dir: str, table_dir: str) -> DataFrame:
    """Upsert the cleansed feed into the current table one delivery year at a
    time (by effective time), as successive feed deliveries would arrive."""
    feed = cleansing.clean_interest_map(read_raw(spark, tables_dir, "interest_map"))
    year = F.year(F.coalesce("last_modified", "created_at"))
    years = [r[0] for r in feed.select(year.alias("y")).distinct().orderBy("y").collect()]
    current = None
    for y in years:
        batch = feed.where(year.eqNullSafe(F.lit(y)))
        current = upsert_interest_map(spark, batch, table_dir)
    return current


def _recorded(spark: SparkSession, path: str) -> list:
    """Rows of a progress table; none when it was never written."""
    try:
        return spark.read.parquet(path).collect()
    except Exception as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        return []


def _delivery_name(raw: DataFrame) -> str:
    """A name for the files of a raw table, which changes with any of them."""
    files = raw.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    total = files.agg(F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()[0]
    return f"delivery{total or 0}"


def append_metrics_by_month(
    spark: SparkSession, tables_dir: str, out_dir: str, delivery: str | None = None
) -> DataFrame:
    """Load clean facts into a month-partitioned table one month at a time.

    The raw table is not laid out by month, so it is cleansed and staged
    once, partitioned by month; each month's load then reads only its own
    staged partition instead of rescanning the raw table. Loading a month
    overwrites that month's partition of the target only (dynamic partition
    overwrite), then records the month in a progress table. A restart reuses
    a completed staging, skips recorded months and reloads any other month
    from scratch, so no row is lost or doubled. Rows without a month never
    enter.

    Loads are numbered. A load that was stopped goes on if the same delivery
    comes again (named by ``delivery`` or else after the raw files); otherwise a
    new load starts. It replaces the months it holds, adds new ones and leaves
    other months as they are, so the last delivery always wins.
    """
    raw = read_raw(spark, tables_dir, "interest_metrics")
    delivery = delivery or _delivery_name(raw)
    target, begun, ended = f"{out_dir}/clean", f"{out_dir}/loads_begun", f"{out_dir}/loads_ended"
    last = max(_recorded(spark, begun), default=None)
    if last and last["delivery"] == delivery and last["load"] not in {row["load"] for row in _recorded(spark, ended)}:
        load = last["load"]
    else:
        load = last["load"] + 1 if last else 0
        spark.createDataFrame([(load, delivery)], "load long, delivery string").write.mode("append").parquet(begun)
    staged, staged_done, progress = (f"{out_dir}/{name}/load{load}" for name in ("staged", "staged_done", "progress"))
    if not _recorded(spark, staged_done):
        save_table(cleansing.clean_metrics(raw), staged, partition_by=["month_year"])
        spark.createDataFrame([(True,)], "staged boolean").write.mode("overwrite").parquet(staged_done)
    facts = _read(spark, staged, INTEREST_METRICS_TYPED)
    months = [r[0] for r in facts.select("month_year").distinct().orderBy("month_year").collect()]
    done = {row["month_year"] for row in _recorded(spark, progress)}
    # Without any month, the table still exists and is empty.
    facts.limit(0).write.mode("append").partitionBy("month_year").parquet(target)
    for month in months:
        if month in done:
            continue
        (
            facts.where(F.col("month_year") == F.lit(month))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("month_year")
            .parquet(target)
        )
        spark.createDataFrame([(month,)], "month_year date").write.mode("append").parquet(progress)
    spark.createDataFrame([(load,)], "load long").write.mode("append").parquet(ended)
    return _read(spark, target, INTEREST_METRICS_TYPED)


# The analyses the monthly report writes, each with default parameters.
REPORT_FACT_ANALYSES = {
    "calendar_coverage": coverage.calendar_coverage,
    "always_present": coverage.always_present,
    "coverage_distribution": coverage.coverage_distribution,
    "sparse_row_count": coverage.sparse_row_count,
    "interests_per_month": coverage.interests_per_month,
    "peak_composition_extremes": segments.peak_composition_extremes,
}
REPORT_JOINED_ANALYSES = {
    "key_reconciliation": quality.key_reconciliation,
    "records_per_interest": quality.records_per_interest,
    "facts_before_creation": quality.facts_before_creation,
    "best_average_rank": segments.best_average_rank,
    "most_volatile": segments.most_volatile,
    "volatile_history": segments.volatile_history,
    "leader_rolling_average": leaderboard.leader_rolling_average,
}


def save_concurrently(tables: dict[str, DataFrame], root: str, parallelism: int = 8) -> None:
    """Write independent tables, each to ``root/<name>``, as concurrent Spark
    jobs. The scheduler runs their stages side by side, so many small
    analyses fill the cluster together instead of queueing one after
    another; a failed write raises once all writes have finished."""
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(tables)))) as pool:
        futures = [pool.submit(save_table, df, f"{root}/{name}") for name, df in tables.items()]
    for future in futures:
        future.result()


def _run_concurrently(*jobs: Callable[[], object]) -> list[object]:
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = [pool.submit(job) for job in jobs]
    return [future.result() for future in futures]


def monthly_interest_report(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Cleanse and save both raw tables, write every part A-D analysis to its
    own folder under ``out_dir``, and return the monthly leaderboard.

    The two cleansings run side by side; the analyses then read the saved
    clean tables and are written concurrently. The top-10 leaderboard is
    written once and the two analyses built on it read it back.
    """
    facts, dim = _run_concurrently(
        lambda: cleanse_interest_metrics(spark, tables_dir, f"{out_dir}/interest_metrics"),
        lambda: cleanse_interest_map(spark, tables_dir, f"{out_dir}/interest_map"),
    )
    analyses = f"{out_dir}/analyses"
    tables = {
        "records_per_month": quality.records_per_month(facts.typed),
        "cleansing_counts": quality.cleansing_counts(facts.typed),
        "monthly_top_interests": leaderboard.monthly_top_interests(facts.clean, dim),
    }
    tables.update({name: analysis(facts.clean) for name, analysis in REPORT_FACT_ANALYSES.items()})
    tables.update({name: analysis(facts.clean, dim) for name, analysis in REPORT_JOINED_ANALYSES.items()})
    save_concurrently(tables, analyses)
    top = spark.read.parquet(f"{analyses}/monthly_top_interests").select(*leaderboard.OUTPUT)
    save_concurrently(
        {
            "top_appearances": leaderboard.top_appearances(top),
            "monthly_top_average": leaderboard.monthly_top_average(top),
        },
        analyses,
    )
    return top


def client_monthly_report(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Load the raw interactions and the current dimension once, write every
    per-client analysis from the saved tables and return a scorecard.

    Interactions are validated and deduplicated only by the load; rejected ones
    go to the quarantine. The composition, which most analyses need, is written
    first and read back. The scorecard has a row for every client and every month
    with events. A rerun into the same folder replaces every table.
    """
    loaded, _ = _run_concurrently(
        lambda: load_interactions(spark, tables_dir, f"{out_dir}/interactions"),
        lambda: save_table(
            latest_interest_map(cleansing.clean_interest_map(read_raw(spark, tables_dir, "interest_map"))), f"{out_dir}/interest_map"
        ),
    )
    events, names = loaded.events, _read(spark, f"{out_dir}/interest_map", INTEREST_MAP)
    members, clients = read_raw(spark, tables_dir, "audience_members"), read_raw(spark, tables_dir, "client_accounts")
    analyses = f"{out_dir}/analyses"
    save_concurrently(
        {
            "audience_list_sizes": audience.audience_list_sizes(members, clients),
            "client_metrics_rebuild": audience.client_metrics_rebuild(audience.composition_index(events, members, clients)),
            "client_interest_reach_share": audience.client_interest_reach_share(events, members, clients),
            "non_member_interactions": interactions.non_member_interactions(events, members),
        },
        analyses,
    )
    metrics = spark.read.parquet(f"{analyses}/client_metrics_rebuild")
    save_concurrently(
        {
            "client_top_interests": audience.client_top_interests(metrics, names),
            "client_volatile_interests": audience.client_volatile_interests(metrics),
            "client_leader_rolling_average": audience.client_leader_rolling_average(metrics, names),
        },
        analyses,
    )
    sizes, share = (spark.read.parquet(f"{analyses}/{name}") for name in ("audience_list_sizes", "client_interest_reach_share"))
    return audience.client_scorecard(events, sizes, share, metrics)


def load_deliveries(delivered: DataFrame, client_accounts: DataFrame, out_dir: str, load_id: str) -> DataFrame:
    """Add a load of supplier deliveries to the table of versions, which is returned.

    Usable rows are kept under ``accepted`` and others, with the reason, under
    ``quarantine``, both by ``load_id``: a repeated or restarted load replaces
    its own rows. The versions of the months that the load names are then
    derived from all accepted rows of those months, so the split into loads
    and their order don't matter."""
    spark = delivered.sparkSession
    checked = deliveries.with_reject_reason(delivered, client_accounts).withColumn("load_id", F.lit(load_id))
    usable = checked.where(F.col("reason").isNull()).drop("reason").withColumn("month_year", F.to_date("month_year", "MM-yyyy"))

    def replace(df: DataFrame, name: str, *parts: str) -> None:
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*parts).parquet(f"{out_dir}/{name}")

    replace(checked.where(F.col("reason").isNotNull()), "quarantine", "load_id")
    replace(usable, "accepted", "month_year", "load_id")
    kept = [f for f in METRIC_DELIVERIES.fields if f.name != "month_year"]
    schema = T.StructType([*kept, T.StructField("month_year", T.DateType()), T.StructField("load_id", T.StringType())])
    accepted = spark.read.schema(schema).parquet(f"{out_dir}/accepted")
    months = accepted.where(F.col("load_id") == load_id).select("month_year").distinct().collect()  # calendar months
    touched = accepted.where(F.col("month_year").isin([r[0] for r in months]))
    replace(deliveries.delivery_versions(touched), "versions", "month_year")
    return _read(spark, f"{out_dir}/versions", DELIVERY_VERSIONS)
