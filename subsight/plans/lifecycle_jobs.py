"""Lifecycle jobs over a folder of raw tables, with the overview's default parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subsight.operators import lifecycle as L
from subsight.operators.events import approx_monthly_distinct_users as _approx_users
from subsight.operators.exports import dedupe_counts
from subsight.plans.common import output_path, table
from subsight.session import Scratch
from subsight.sources.exports import read_subscriber_exports
from subsight.sources.snapshot import publish_results, read_result, write_version

START, END, SINCE, YEAR = "2025-01-01", "2025-12-31", "2025-01-01", 2025


def monthly_subscription_totals(spark: SparkSession, root: str) -> DataFrame:
    """The overview's monthly totals across the three sources, written as a report table.

    Re-running replaces the table. The returned frame reads the written table.
    """
    result = L.monthly_subscription_totals(
        table(spark, root, "subscription_events"),
        table(spark, root, "business_subscriptions"),
        table(spark, root, "wallet_subscribers"),
        START, END, SINCE, YEAR,
    )
    return write_version(result.coalesce(1), output_path(spark, root, "monthly_subscription_totals"))


def wallet_upload_report(spark: SparkSession, root: str, uploads: list[str], store: str, year: int = YEAR, anchor_day: int = 26) -> DataFrame:
    """From uploaded wallet subscriber exports to the monthly wallet report and the overview's totals with it.

    Published under ``store`` together: ``wallet``, the report returned here; ``totals``, where the other sources come from
    ``root``; ``subscribers``, the distinct rows; and ``upload``, one row with the number of files, rows_read,
    rows_kept and duplicate_rows. An upload that is rejected or fails leaves the results published before it current.
    """
    rows = read_subscriber_exports(spark, uploads)
    subscribers = Scratch(spark).store(L.dedupe_exports(rows), "subscribers")
    run, _ = publish_results(spark, store, {
        "wallet": L.wallet_monthly_lifecycle(subscribers, year, anchor_day),
        "totals": L.monthly_subscription_totals(
            table(spark, root, "subscription_events"), table(spark, root, "business_subscriptions"), subscribers, START, END, SINCE, year, anchor_day),
        "subscribers": subscribers,
        "upload": dedupe_counts(rows, subscribers).withColumn("files", F.lit(len(set(uploads)))),
    })
    return read_result(spark, store, "wallet", run)


def consumer_monthly_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """Consumer card subscriptions created, cancelled and left incomplete per month of 2025."""
    return L.consumer_monthly_lifecycle(table(spark, root, "subscription_events"), START, END)


def creation_events(spark: SparkSession, root: str) -> DataFrame:
    """Creation events of 2025 with user, source and day."""
    return L.creation_events(table(spark, root, "subscription_events"), START, END)


def cancellation_events(spark: SparkSession, root: str) -> DataFrame:
    """Cancellation events of 2025 with user, source and day."""
    return L.cancellation_events(table(spark, root, "subscription_events"), START, END)


def incomplete_events(spark: SparkSession, root: str) -> DataFrame:
    """Incomplete-expiry events of 2025 with user, source and day."""
    return L.incomplete_events(table(spark, root, "subscription_events"), START, END)


def business_monthly_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """Business subscriptions created, cancelled and expired incomplete per month since 2025."""
    return L.business_monthly_lifecycle(table(spark, root, "business_subscriptions"), SINCE, "Total")


def business_net_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Business net subscription change per month, missing kinds counted as zero."""
    return L.business_net_monthly(table(spark, root, "business_subscriptions"), SINCE, "Total")


def consumer_net_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Consumer net subscription change per month, null where a kind is missing."""
    return L.consumer_net_monthly(table(spark, root, "subscription_events"), START, END)


def business_plan_filter(spark: SparkSession, root: str) -> DataFrame:
    """Business subscriptions on the Plus-monthly plan, nickname lifted out."""
    return L.business_plan_filter(table(spark, root, "business_subscriptions"), "Plus-monthly")


def wallet_monthly_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """Wallet creations and billing-expiry cancellations per month of 2025."""
    return L.wallet_monthly_lifecycle(table(spark, root, "wallet_subscribers"), YEAR, 26)


def wallet_monthly_creations(spark: SparkSession, root: str) -> DataFrame:
    """Wallet subscriptions started per month, from de-duplicated exports."""
    return L.wallet_monthly_creations(table(spark, root, "wallet_subscribers"))


def wallet_monthly_cancellations(spark: SparkSession, root: str) -> DataFrame:
    """Wallet cancellations per month of billing expiry, from de-duplicated exports."""
    return L.wallet_monthly_cancellations(table(spark, root, "wallet_subscribers"), 26)


def approx_monthly_distinct_users(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct users creating a card subscription per month of 2025."""
    return _approx_users(L.creation_events(table(spark, root, "subscription_events"), START, END))
