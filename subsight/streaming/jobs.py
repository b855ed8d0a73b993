"""Streaming jobs over the lifecycle event log and card payments.

All jobs read their source as a stream (files in arrival order), keep their state
in a checkpoint folder, and write through idempotent ``foreachBatch`` sinks, so a
restart after a stop resumes from the last committed batch without losing or
double-writing rows. ``run_*`` functions process what is available and stop;
deployments can pass another trigger for a long-running query.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from subsight import schemas
from subsight.catalog import DEFAULT_CATALOG, Catalog
from subsight.functions.dates import as_date, month_start, text_day
from subsight.functions.money import MONEY, cents
from subsight.operators.events import (
    EVENT_COLUMNS,
    INGEST_COLUMNS,
    delivery_delay_seconds,
    earliest_copies,
    parse_events,
    quarantined_events,
)
from subsight.operators.lifecycle import consumer_monthly_lifecycle, event_kind
from subsight.plans.common import output_root
from subsight.sources.snapshot import is_file
from subsight.sources.tables import table_location
from subsight.streaming.sinks import batch_folder, newest_batch, read_upserted, upsert_writer, write_batch


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its checkpoint and its output tables."""

    checkpoint: str
    output: str

    @staticmethod
    def under(folder: str) -> "StreamPaths":
        return StreamPaths(f"{folder}/_checkpoint", f"{folder}/out")


def read_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet folder (or a single Parquet file) read as a stream, oldest files first.

    A single file is streamed from its folder with a file-name filter, since the
    stream source watches folders.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        folder, name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


#: Files of a micro-batch; a first run over a long log so takes many bounded batches.
FILES_PER_BATCH = 1000


#: Keeps state on the executors' disks, so that it may outgrow their memory.
STATE_STORE = {"spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}


def _start(writer: DataStreamWriter, spark: SparkSession, paths: StreamPaths, trigger: dict | None) -> StreamingQuery:
    """Start a query, and wait for it if it stops on its own. The session's settings are as before once it runs."""
    before = {name: spark.conf.get(name, None) for name in STATE_STORE}
    for name, value in STATE_STORE.items():
        spark.conf.set(name, value)
    try:
        handle = writer.option("checkpointLocation", paths.checkpoint).trigger(**(trigger or {"availableNow": True})).start()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    if not trigger or trigger.get("availableNow"):
        handle.awaitTermination()
    return handle


def _run(stream: DataFrame, paths: StreamPaths, writer, trigger: dict | None, mode: str = "append") -> StreamingQuery:
    return _start(stream.writeStream.outputMode(mode).foreachBatch(writer), stream.sparkSession, paths, trigger)


# Event log ingest -------------------------------------------------------------

def ingest_event_batch(out: str):
    """foreachBatch function: quarantine unusable rows, append the batch's usable events by month.

    A redelivery may come in any later batch, and before the copy that was received first, so copies
    are resolved when the table is read (``read_ingested_events``): no batch has to look back.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(quarantined_events(batch), f"{out}/quarantine", batch_id)
        usable = parse_events(batch).where("usable").drop("usable").withColumn("event_month", month_start("event_time"))
        write_batch(usable.hint("rebalance", "event_month"), f"{out}/events", batch_id, partition_by=["event_month"])

    return write


def run_event_log_ingest(spark: SparkSession, source: str, paths: StreamPaths, trigger: dict | None = None,
                         max_files_per_trigger: int = FILES_PER_BATCH):
    stream = read_stream(spark, source, schemas.SUBSCRIPTION_EVENTS, max_files_per_trigger)
    return _run(stream, paths, ingest_event_batch(paths.output), trigger)


def read_ingested_events(spark: SparkSession, out: str) -> DataFrame:
    """The events ingested so far, of each event id the copy received first, whatever batch brought it."""
    first = earliest_copies(spark.read.parquet(f"{out}/events"), EVENT_COLUMNS).withColumnRenamed("customerId", "customer_id")
    return first.withColumn("event_day", F.to_date("event_time")).select(*INGEST_COLUMNS)


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/quarantine")


def read_log_months(spark: SparkSession, out: str, start, end) -> DataFrame:
    """The ingested log as it was delivered, copies included, for the months from ``start`` to ``end``.

    Only those months' files are read, and the small quarantine: a row whose clock time is
    unusable can still have a usable day.
    """
    names = schemas.SUBSCRIPTION_EVENTS.names
    month = F.col("event_month").between(F.lit(as_date(start).replace(day=1)), F.lit(as_date(end)))
    events = spark.read.parquet(f"{out}/events").where(month).select(*names)
    return events.unionByName(read_quarantine(spark, out).select(*names))


# Monthly counts and subscription states, kept by Spark's streaming state -----------------------

#: An event joining the log (1), or leaving it (-1) because a copy received earlier takes its place.
CHANGE = "event_id string, received_at timestamp_ntz, event_time timestamp_ntz, kind string, timely boolean, subscription_id string, customer_id string, change int"


def event_copies(events: DataFrame, too_late_seconds: float, catalog: Catalog) -> DataFrame:
    """event_id, copies: all copies of each event with a usable time, and when each was first read.

    As a stream, this is Spark's own state for each event, and a batch returns the events it touched.
    """
    copy = F.struct(
        "received_at", "event_time", event_kind("description", catalog).alias("kind"), (delivery_delay_seconds() <= too_late_seconds).alias("timely"),
        "subscription_id", F.col("customerId").alias("customer_id"))
    read = parse_events(events).where("usable").select("event_id", F.struct(copy.alias("copy"), F.current_timestamp().alias("read_at")).alias("read"))
    return read.groupBy("event_id").agg(F.collect_set("read").alias("copies"))


def changed_events(copies: DataFrame) -> DataFrame:
    """The lifecycle events that the last batch brought or replaced: the first-received copy counts."""
    earlier = F.expr("filter(copies, c -> c.read_at < array_max(copies.read_at)).copy")
    first = copies.select("event_id", F.array_min("copies.copy").alias("now"), F.array_min(earlier).alias("before")).where("not now <=> before")
    told = first.select("event_id", F.explode(F.expr("array(struct(now as copy, 1 as change), struct(before as copy, -1 as change))")).alias("told"))
    return told.select("event_id", "told.copy.*", "told.change").where("kind is not null")


def write_changes(out: str):
    """foreachBatch function: write the changed events, and the monthly counts they lead to."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch(changed_events(batch), f"{out}/changes", batch_id)
        changes = spark.read.schema(CHANGE).parquet(batch_folder(f"{out}/changes", batch_id)).where("timely")
        counts = changes.select(month_start("event_time").alias("month"), "kind", F.col("change").cast("long").alias("count"))
        last = newest_batch(spark, f"{out}/counts", before=batch_id)
        if last is not None:
            counts = counts.unionByName(spark.read.parquet(batch_folder(f"{out}/counts", last)))
        write_batch(counts.groupBy("month", "kind").agg(F.sum("count").alias("count")).coalesce(1), f"{out}/counts", batch_id)

    return write


def run_event_changes(spark: SparkSession, source: str, paths: StreamPaths, trigger: dict | None = None,
                      max_files_per_trigger: int = FILES_PER_BATCH, too_late_seconds: float = 7 * 86400.0,
                      catalog: Catalog = DEFAULT_CATALOG) -> StreamingQuery:
    """Follow the log: keep each event's copies as state, and write what changes and the counts of timely events."""
    stream = read_stream(spark, source, schemas.SUBSCRIPTION_EVENTS, max_files_per_trigger)
    return _run(event_copies(stream, too_late_seconds, catalog), paths, write_changes(paths.output), trigger, mode="update")


def changed_states(held: DataFrame) -> DataFrame:
    """The state of each subscription from its changes: the latest event that has joined the log and not left it."""
    left = "filter(changes, c -> c.change = -1).event"
    live = held.select("subscription_id", F.array_except(F.expr("filter(changes, c -> c.change = 1).event"), F.expr(left)).alias("live"))
    latest = live.select("subscription_id", F.array_max("live").alias("e"), F.size("live").cast("long").alias("events"))
    return latest.select("subscription_id", "e.customer_id", F.col("e.kind").alias("state"), F.col("e.event_time").alias("last_event_time"), "events")


def run_subscription_states(spark: SparkSession, changes: str, paths: StreamPaths, trigger: dict | None = None,
                            max_files_per_trigger: int = FILES_PER_BATCH) -> StreamingQuery:
    """Follow the changed events: keep those of each subscription, a few hundred at most, and write the states that change.

    They are kept as a set, so a batch of changes that is written twice after a failure counts once.
    """
    stream = read_stream(spark, changes, CHANGE, max_files_per_trigger).where("subscription_id is not null")
    event = F.struct("event_time", "received_at", "event_id", "kind", "customer_id")
    held = stream.groupBy("subscription_id").agg(F.collect_set(F.struct(event.alias("event"), "change")).alias("changes"))
    writer = lambda batch, batch_id: write_batch(changed_states(batch), paths.output, batch_id)
    return _run(held, paths, writer, trigger, mode="update")


def timely_lifecycle_counts(events: DataFrame, too_late_seconds: float = 7 * 86400.0,
                            catalog: Catalog = DEFAULT_CATALOG) -> DataFrame:
    """Events per month and lifecycle kind, without those that arrived too late."""
    timely = events.where(delivery_delay_seconds() <= too_late_seconds)
    kinds = timely.select(month_start("event_day").alias("month"), event_kind("description", catalog).alias("kind"))
    return kinds.where(F.col("kind").isNotNull()).groupBy("month", "kind").agg(F.count(F.lit(1)).alias("count"))


# Daily card income ----------------------------------------------------------------

def daily_card_income_stream(stream: DataFrame) -> DataFrame:
    """Streaming succeeded card payments and amounts per day and upper-cased currency."""
    day = text_day("created")
    rows = stream.where((F.col("status") == "succeeded") & day.isNotNull()).select(
        day.alias("day"), F.upper("currency").alias("currency"), cents("amount").alias("amount")
    )
    return rows.groupBy("day", "currency").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").cast(MONEY).alias("amount")
    )


def run_streaming_daily_card_income(spark: SparkSession, source: str, paths: StreamPaths,
                                    trigger: dict | None = None, max_files_per_trigger: int = FILES_PER_BATCH):
    stream = read_stream(spark, source, schemas.CARD_PAYMENTS, max_files_per_trigger)
    return _run(daily_card_income_stream(stream), paths, upsert_writer(paths.output), trigger, mode="update")


# Jobs over a folder of raw tables -------------------------------------------------

def stream_paths(spark: SparkSession, root: str, name: str) -> StreamPaths:
    """The same folder for the same input, so that a later call goes on where the last one stopped."""
    return StreamPaths.under(f"{output_root(spark, root)}/streams/{name}")


def _ingested(spark: SparkSession, root: str) -> str:
    paths = stream_paths(spark, root, "event_log")
    run_event_log_ingest(spark, table_location(root, "subscription_events"), paths)
    return paths.output


def event_log_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream what is new in the event log into a clean events table (and a quarantine) and read it back."""
    return read_ingested_events(spark, _ingested(spark, root))


def _event_changes(spark: SparkSession, root: str) -> str:
    paths = stream_paths(spark, root, "event_changes")
    run_event_changes(spark, table_location(root, "subscription_events"), paths)
    return paths.output


def streaming_monthly_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """Bring the stored monthly lifecycle counts up to date with what is new in the event log, and read them."""
    counts = f"{_event_changes(spark, root)}/counts"
    return spark.read.parquet(batch_folder(counts, newest_batch(spark, counts))).where("count > 0")


def streaming_subscription_state(spark: SparkSession, root: str) -> DataFrame:
    """Bring the stored state of every card subscription up to date with what is new in the event log, and read it."""
    paths = stream_paths(spark, root, "subscription_states")
    run_subscription_states(spark, f"{_event_changes(spark, root)}/changes", paths)
    columns = ["subscription_id", "customer_id", "state", "last_event_time", "events"]
    return read_upserted(spark, paths.output, ["subscription_id"], columns).where("events > 0")


def stored_month_lifecycle(spark: SparkSession, root: str, month: str = "2025-06-01") -> DataFrame:
    """Created, cancelled and incomplete events of one month, read from that month's part of the ingested log."""
    first = as_date(month).replace(day=1)
    last = (first + dt.timedelta(days=31)).replace(day=1) - dt.timedelta(days=1)
    return consumer_monthly_lifecycle(read_log_months(spark, _ingested(spark, root), first, last), first, last)


def streaming_daily_card_income(spark: SparkSession, root: str) -> DataFrame:
    """Stream card payments into daily succeeded counts and amounts per currency."""
    paths = stream_paths(spark, root, "daily_card_income")
    run_streaming_daily_card_income(spark, table_location(root, "card_payments"), paths)
    return read_upserted(spark, paths.output, ["day", "currency"], ["day", "currency", "payments", "amount"])
