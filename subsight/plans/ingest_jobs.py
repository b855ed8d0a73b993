"""Ingest and audit jobs: typed tables written from the raw exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subsight.functions.dates import text_day
from subsight.operators import checkout as C
from subsight.operators import exports as X
from subsight.operators.lifecycle import dedupe_exports
from subsight.operators.audit import timestamp_parse_audit as _audit
from subsight.plans.common import output_path, table
from subsight.sources.exports import check_csv_batch, read_subscriber_exports
from subsight.sources.fx import parse_quotes
from subsight.sources.merged import merge_delivery
from subsight.sources.snapshot import write_version


def wallet_export_ingest(spark: SparkSession, root: str) -> DataFrame:
    """De-duplicate the stacked subscriber exports, write the clean table, report the counts."""
    return _distinct_rows(table(spark, root, "wallet_subscribers"), output_path(spark, root, "wallet_subscribers_clean"))


def _distinct_rows(rows: DataFrame, output: str) -> DataFrame:
    """Write each distinct row once, and count what was read and written."""
    return X.dedupe_counts(rows, write_version(dedupe_exports(rows), output))


def wallet_subscriber_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Wallet subscribers whose export rows differ, for review."""
    return X.wallet_subscriber_conflicts(table(spark, root, "wallet_subscribers"))


def subscription_documents_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The consumer subscription collection as a typed table with its start day."""
    docs = table(spark, root, "subscriptions").withColumn("start_day", text_day("start_date"))
    return write_version(docs, output_path(spark, root, "subscription_documents"))


def merge_subscription_documents(delivery: DataFrame, path: str) -> DataFrame:
    """Merge a delivery of subscription documents into the table at ``path``: each added or changed one, with its statuses."""
    changed = merge_delivery(delivery, path, "doc_id")
    return changed.select("doc_id", F.when(F.col("old").isNull(), "added").otherwise("changed").alias("change"),
                          F.col("old.status").alias("old_status"), F.col("new.status").alias("new_status"))


def checkout_records_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Checkout records flattened out of their field envelope, with a country per session."""
    sessions = C.flatten_checkouts(table(spark, root, "expired_checkouts"))
    return write_version(sessions, output_path(spark, root, "checkout_sessions"))


def fx_quote_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Usable rates parsed from the stored rate-service replies, written as the rate table."""
    rates = parse_quotes(table(spark, root, "fx_quotes"))
    return write_version(rates, output_path(spark, root, "fx_rates"))


def timestamp_parse_audit(spark: SparkSession, root: str) -> DataFrame:
    """Validation report of every raw text time column, written as the audit table."""
    report = _audit(lambda name: table(spark, root, name))
    return write_version(report.coalesce(1), output_path(spark, root, "timestamp_parse_audit"))


def card_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of succeeded card amounts per currency."""
    rows = table(spark, root, "card_payments").where(F.col("status") == "succeeded")
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], 10000)
    return rows.groupBy(F.upper("currency").alias("currency")).agg(
        F.count(F.lit(1)).alias("payments"), q.alias("q")
    ).select("currency", "payments", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def ingest_wallet_exports(spark: SparkSession, paths: list[str], output: str) -> DataFrame:
    """Load a batch of wallet subscriber CSV exports, de-duplicate, write, report counts.

    The batch is checked before anything is read or written: one file whose name
    does not end in ``.csv`` rejects it whole. Columns are matched by header name.
    Returns rows_read, rows_kept and duplicate_rows.
    """
    check_csv_batch(paths)
    return _distinct_rows(read_subscriber_exports(spark, paths), output)
