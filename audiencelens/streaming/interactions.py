"""Continuous, restartable processing of the interaction stream.

Two streaming queries read the feed and validate it against the static
dimension tables. One appends rejected rows to ``quarantine``. The other keeps
each event's state, keyed by ``event_id`` in Spark's state store: the copy
that counts and the months that any of its copies has named. So redelivered
copies are recognised however late they come, without a look at earlier input.

Each micro-batch hands over only the events whose state it touched:

1. They go to ``changes/month_year=<m>/batch_id=<id>``: the event itself under
   its own month, a removal under other months that a copy has named.
2. For the months so touched, and no others, the clean events are read from
   the changes (the latest batch wins), and every maintained table replaces
   exactly those month partitions.

Paths are keyed by the micro-batch id, so a batch that is replayed after a
restart overwrites its own output instead of adding to it. Late rows count in
the month of their event time whenever they arrive, and a redelivered event
counts once. The state grows by one entry for each distinct event, since no
bound on the delay of redeliveries is known; it is kept in RocksDB, on disk.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from audiencelens.operators import audience, interactions
from audiencelens.sources.schemas import EVENTS, INTERACTIONS, RAW_SCHEMAS
from audiencelens.sources.tables import read_raw

# An event as of a batch; not ``present`` if it has moved out of the month.
CHANGES = T.StructType(
    [f for f in EVENTS.fields if f.name != "month_year"]
    + [
        T.StructField("present", T.BooleanType()),
        T.StructField("month_year", T.DateType()),
        T.StructField("batch_id", T.IntegerType()),
    ]
)

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: Files of the feed that one micro-batch reads at most.
FILES_PER_BATCH = 1000

# A maintained table: from the clean events of some months and the static
# tables, the rows of those months.
MonthlyView = Callable[[DataFrame, dict[str, DataFrame]], DataFrame]


def _events_view(events: DataFrame, static: dict[str, DataFrame]) -> DataFrame:
    return events


def _reach_view(events: DataFrame, static: dict[str, DataFrame]) -> DataFrame:
    return interactions.monthly_interest_reach(events)


def _composition_view(events: DataFrame, static: dict[str, DataFrame]) -> DataFrame:
    return audience.composition_index(events, static["audience_members"], static["client_accounts"])


VIEWS: dict[str, MonthlyView] = {
    "events": _events_view,
    "monthly_reach": _reach_view,
    "composition": _composition_view,
}


def _overwrite_months(df: DataFrame, path: str, months: list) -> None:
    """Replace exactly the given month partitions of the table at ``path``.

    Dynamic partition overwrite replaces only the months that receive rows,
    so a month whose last event moved to another month is overwritten with
    no rows separately; otherwise its stale rows would survive.
    """
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        present = {r[0] for r in df.select("month_year").distinct().collect()}  # at most the given months
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("month_year")
            .parquet(path)
        )
        for month in sorted(set(months) - present):
            empty = df.where(F.lit(False)).drop("month_year")
            empty.write.mode("overwrite").parquet(f"{path}/month_year={month.isoformat()}")
    finally:
        df.unpersist()


def event_states(valid: DataFrame) -> DataFrame:
    """Per event the copy that counts and all months that its copies name; on
    a stream, the running state of the events that a batch touches."""
    month = F.trunc(F.to_date("event_time"), "month")
    return valid.groupBy("event_id").agg(interactions.best_copy().alias("e"), F.collect_set(month).alias("months"))


class MonthRefresher:
    """The ``foreachBatch`` handler: save changed events, refresh their months."""

    def __init__(self, static: dict[str, DataFrame], out_dir: str, views: list[str]):
        self.static = static
        self.out_dir = out_dir
        self.views = views

    def save_changes(self, states: DataFrame, batch_id: int) -> DataFrame:
        """Write the batch's changes; returns those of all batches."""
        path = f"{self.out_dir}/changes"
        rows = states.select(*interactions.event_columns("e"), F.explode("months").alias("month"))
        (
            rows.withColumn("present", F.col("month") == F.col("month_year"))
            .withColumn("month_year", F.col("month"))
            .withColumn("batch_id", F.lit(batch_id).cast("int"))
            .select(*CHANGES.fieldNames())
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("month_year", "batch_id")
            .parquet(path)
        )
        return states.sparkSession.read.schema(CHANGES).parquet(path)

    def __call__(self, states: DataFrame, batch_id: int) -> None:
        changes = self.save_changes(states, batch_id)
        touched = changes.where(F.col("batch_id") == batch_id).select("month_year").distinct()
        months = [r[0] for r in touched.collect()]  # at most one per calendar month
        if not months:
            return
        fields = [name for name in CHANGES.fieldNames() if name not in ("event_id", "month_year", "batch_id")]
        latest = (
            changes.where(F.col("month_year").isin(months))
            .repartition("event_id")
            .groupBy("event_id", "month_year")
            .agg(F.max(F.struct("batch_id", *fields)).alias("e"))
        )
        events = latest.where("e.present").select("event_id", "e.*", "month_year").select(*EVENTS.fieldNames())
        events_path = f"{self.out_dir}/events"
        _overwrite_months(events, events_path, months)
        events = (
            states.sparkSession.read.schema(EVENTS)
            .parquet(events_path)
            .where(F.col("month_year").isin(months))
            .select(*EVENTS.fieldNames())
        )
        for name in self.views:
            if name != "events":
                _overwrite_months(VIEWS[name](events, self.static), f"{self.out_dir}/{name}", months)


def static_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {
        name: read_raw(spark, tables_dir, name)
        for name in ("interest_map", "client_accounts", "audience_members")
    }


def start_interaction_stream(
    spark: SparkSession,
    source: str,
    tables_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    views: list[str],
    max_files_per_trigger: int = FILES_PER_BATCH,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Start the streams from ``source`` (a folder or glob of Parquet files in
    the raw interaction schema): the quarantine's and the events'.

    The first start fixes the number of state partitions, which is
    ``spark.sql.shuffle.partitions`` then."""
    static = static_tables(spark, tables_dir)
    feed = spark.readStream.schema(INTERACTIONS).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)
    checked = interactions.with_reject_reason(feed, static["interest_map"], static["client_accounts"])
    rejected = checked.where(F.col("reason").isNotNull()).writeStream.format("parquet").option("path", f"{out_dir}/quarantine")
    states = event_states(checked.where(F.col("reason").isNull()))
    refreshed = states.writeStream.outputMode("update").foreachBatch(MonthRefresher(static, out_dir, views))
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)  # a query keeps the settings that it starts with
    try:
        started = []
        for name, writer in (("quarantine", rejected), ("events", refreshed)):
            writer = writer.option("checkpointLocation", f"{checkpoint_dir}/{name}")
            started.append((writer.trigger(availableNow=True) if available_now else writer).start())
        return started
    finally:
        spark.conf.set(STATE_STORE, before)


def run_to_end(spark: SparkSession, source: str, tables_dir: str, out_dir: str, views: list[str]) -> None:
    """Process everything available now, checkpointing under ``out_dir``."""
    for query in start_interaction_stream(spark, source, tables_dir, out_dir, f"{out_dir}/_checkpoint", views):
        query.awaitTermination()


def read_maintained(spark: SparkSession, out_dir: str, name: str, columns: list[str]) -> DataFrame:
    """The maintained table, which is empty while no valid event has come."""
    static = {table: spark.createDataFrame([], schema) for table, schema in RAW_SCHEMAS.items()}
    none = VIEWS[name](spark.createDataFrame([], EVENTS), static).select(*columns)
    try:
        return spark.read.schema(none.schema).parquet(f"{out_dir}/{name}").select(*columns)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        return spark.createDataFrame([], none.schema)
