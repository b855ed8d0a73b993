"""Streaming jobs: several micro-batches, a stop and a restart give the batch result."""

from __future__ import annotations

import os
import time

import pyarrow.parquet as pq

from compare import diff, rows_of_spark
from subsight.operators import events as E
from subsight.operators.lifecycle import consumer_monthly_lifecycle
from subsight.plans import event_jobs, ingest_jobs
from subsight.streaming import jobs as S

CHUNKS = 4


def _split_log(src: str, folder: str, name: str) -> list[str]:
    """Write a table as CHUNKS files in arrival order with increasing modification times."""
    table = pq.read_table(os.path.join(src, f"{name}.parquet"))
    if "received_at" in table.column_names:
        table = table.sort_by([("received_at", "ascending")])
    size = -(-table.num_rows // CHUNKS)
    paths = []
    for i in range(CHUNKS):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        stamp = time.time() - 1000 + i
        os.utime(path, (stamp, stamp))
        paths.append(path)
    return paths


def _stage(paths: list[str], folder: str, upto: int) -> None:
    for p in paths[:upto]:
        target = os.path.join(folder, os.path.basename(p))
        if not os.path.exists(target):
            os.link(p, target)
            st = os.stat(p)
            os.utime(target, (st.st_mtime, st.st_mtime))


def test_event_log_ingest_resumes_without_loss_or_duplicates(spark, odd_dir, scratch_dir):
    parts = os.path.join(scratch_dir, "parts")
    live = os.path.join(scratch_dir, "live")
    os.makedirs(parts)
    os.makedirs(live)
    files = _split_log(odd_dir, parts, "subscription_events")
    paths = S.StreamPaths.under(os.path.join(scratch_dir, "ingest"))

    _stage(files, live, 2)
    S.run_event_log_ingest(spark, live, paths, max_files_per_trigger=1)
    _stage(files, live, CHUNKS)
    S.run_event_log_ingest(spark, live, paths, max_files_per_trigger=1)
    S.run_event_log_ingest(spark, live, paths, max_files_per_trigger=1)

    got = S.read_ingested_events(spark, paths.output)
    raw = spark.read.parquet(os.path.join(odd_dir, "subscription_events.parquet"))
    expected = E.clean_events(raw).select(*E.INGEST_COLUMNS)
    assert diff(rows_of_spark(got), rows_of_spark(expected)) is None
    quarantined = S.read_quarantine(spark, paths.output)
    assert quarantined.count() == E.quarantined_events(raw).count()


def test_registered_jobs_resume_on_new_files(spark, odd_dir, scratch_dir):
    root, parts = os.path.join(scratch_dir, "raw"), os.path.join(scratch_dir, "parts")
    live = os.path.join(root, "subscription_events.parquet")
    os.makedirs(parts)
    os.makedirs(live)
    files = _split_log(odd_dir, parts, "subscription_events")
    for upto in (1, 3, CHUNKS):
        _stage(files, live, upto)
        S.event_log_ingest(spark, root)
        state, counts = S.streaming_subscription_state(spark, root), S.streaming_monthly_lifecycle(spark, root)
        for name in os.listdir(live):
            # What has been read once is not needed again.
            os.truncate(os.path.join(live, name), 0)
    assert diff(rows_of_spark(state), rows_of_spark(event_jobs.subscription_current_state(spark, odd_dir))) is None
    whole = E.clean_events(spark.read.parquet(os.path.join(odd_dir, "subscription_events.parquet")))
    assert diff(rows_of_spark(counts), rows_of_spark(S.timely_lifecycle_counts(whole))) is None


def test_late_and_reversed_copies_of_an_event(spark, scratch_dir):
    # Made-up events: one redelivered 73 days later, one whose first copy comes in a later batch.
    schema = "event_id string, timestamp string, description string, received_at timestamp"
    batches = [
        [("a", "2025-01-01T00:00:00Z", "late", "2025-03-15 00:00:00"), ("b", "2025-01-02T00:00:00Z", "second", "2025-01-09 00:00:00")],
        [("a", "2025-01-01T00:00:00Z", "first", "2025-01-01 00:01:00"), ("b", "2025-01-02T00:00:00Z", "first", "2025-01-02 00:01:00")],
    ]
    live = os.path.join(scratch_dir, "live")
    paths = S.StreamPaths.under(os.path.join(scratch_dir, "ingest"))
    for rows in batches:
        spark.createDataFrame(rows, schema.replace("received_at timestamp", "received_at string")).selectExpr(
            "event_id", "timestamp", "description", "cast(null as string) user_id", "cast(null as string) source",
            "cast(null as string) subscription_id", "cast(null as string) plan_id", "cast(null as string) customerId",
            "cast(received_at as timestamp_ntz) received_at").coalesce(1).write.mode("append").parquet(live)
        S.run_event_log_ingest(spark, live, paths)
    assert {(r.event_id, r.description) for r in S.read_ingested_events(spark, paths.output).collect()} == {("a", "first"), ("b", "first")}


def test_a_better_copy_replaces_its_event_in_counts_and_states(spark, scratch_dir):
    # Made-up events of one subscription: the second delivery holds an earlier copy that says otherwise.
    root = os.path.join(scratch_dir, "raw")
    batches = [
        [("a", "2025-01-31T10:00:00Z", "new_subscription", "s1", "2025-02-20 00:00:00"), ("b", "2025-02-02T00:00:00Z", "subscription_cancelled", "s1", "2025-02-02 00:00:09")],
        [("a", "2025-01-31T10:00:00Z", "new_subscription", "s1", "2025-01-31 10:00:01"), ("b", "2025-03-02T00:00:00Z", "subscription_cancelled", "s2", "2025-02-02 00:00:01")],
    ]
    expected = [
        ({("2025-02-01", "cancelled", 1)}, {("s1", "cancelled", 2)}),
        ({("2025-01-01", "created", 1), ("2025-03-01", "cancelled", 1)}, {("s1", "created", 1), ("s2", "cancelled", 1)}),
    ]
    for rows, (counts, states) in zip(batches, expected):
        spark.createDataFrame(rows, "event_id string, timestamp string, description string, subscription_id string, at string").selectExpr(
            "event_id", "timestamp", "description", "subscription_id", "cast(at as timestamp_ntz) received_at",
        ).coalesce(1).write.mode("append").parquet(f"{root}/subscription_events.parquet")
        assert {(str(r.month), r.kind, r["count"]) for r in S.streaming_monthly_lifecycle(spark, root).collect()} == counts
        assert {(r.subscription_id, r.state, r.events) for r in S.streaming_subscription_state(spark, root).collect()} == states


def test_one_month_reads_one_months_files(spark, odd_dir):
    month = S.stored_month_lifecycle(spark, odd_dir, "2025-06-15")
    events = spark.read.parquet(os.path.join(odd_dir, "subscription_events.parquet"))
    assert diff(rows_of_spark(month), rows_of_spark(consumer_monthly_lifecycle(events, "2025-06-01", "2025-06-30"))) is None
    out = S.stream_paths(spark, odd_dir, "event_log").output
    scan = S.read_log_months(spark, out, "2025-06-01", "2025-06-30")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_month" in scan


def test_daily_card_income_stream_over_batches(spark, odd_dir, scratch_dir):
    parts = os.path.join(scratch_dir, "parts")
    live = os.path.join(scratch_dir, "live")
    os.makedirs(parts)
    os.makedirs(live)
    files = _split_log(odd_dir, parts, "card_payments")
    paths = S.StreamPaths.under(os.path.join(scratch_dir, "daily"))
    for upto in (2, CHUNKS):
        _stage(files, live, upto)
        S.run_streaming_daily_card_income(spark, live, paths, max_files_per_trigger=1)
    got = S.read_upserted(spark, paths.output, ["day", "currency"], ["day", "currency", "payments", "amount"])
    batch = S.daily_card_income_stream(spark.read.parquet(os.path.join(odd_dir, "card_payments.parquet")))
    assert diff(rows_of_spark(got), rows_of_spark(batch)) is None


def test_ingest_jobs_replace_their_tables(spark, small_dir):
    first = ingest_jobs.subscription_documents_ingest(spark, small_dir).count()
    second = ingest_jobs.subscription_documents_ingest(spark, small_dir).count()
    assert first == second == spark.read.parquet(os.path.join(small_dir, "subscriptions.parquet")).count()
