"""Jobs over the cleaned lifecycle event log (one row per event id, usable time)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from subsight.operators import events as E
from subsight.plans.common import output_path, table
from subsight.sources.snapshot import write_version


LIFECYCLE = ("description", "subscription_id", "customerId")


def _clean(spark: SparkSession, root: str, columns: tuple[str, ...] = LIFECYCLE) -> DataFrame:
    return E.clean_events(table(spark, root, "subscription_events"), columns)


def subscription_current_state(spark: SparkSession, root: str) -> DataFrame:
    """Current lifecycle state of every card subscription."""
    return E.subscription_current_state(_clean(spark, root))


def subscription_status_history(spark: SparkSession, root: str) -> DataFrame:
    """The full status history of every card subscription, written as a table."""
    history = E.subscription_status_history(_clean(spark, root, ("description", "subscription_id")))
    return write_version(history, output_path(spark, root, "subscription_status_history"))


def daily_active_base(spark: SparkSession, root: str) -> DataFrame:
    """Active card subscriptions at the end of each day of 2025."""
    return E.daily_active_base(E.subscription_status_history(_clean(spark, root, ("description", "subscription_id"))))


def involuntary_churn_report(spark: SparkSession, root: str) -> DataFrame:
    """Cancelled card subscriptions of each month of 2025, lost to a failed payment or not."""
    return E.involuntary_churn(_clean(spark, root, ("description", "subscription_id")))


def subscription_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose active subscriptions differ between the event log and the processor's list."""
    return E.subscription_reconciliation(subscription_current_state(spark, root), table(spark, root, "card_subscriptions"))


def subscription_lifespans(spark: SparkSession, root: str) -> DataFrame:
    """Creation, first cancellation and lifespan of every card subscription."""
    return E.subscription_lifespans(_clean(spark, root))


def monthly_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Retention of monthly creation cohorts up to December 2025."""
    return E.monthly_cohort_retention(E.subscription_lifespans(_clean(spark, root)), "2025-12-31")


def late_event_report(spark: SparkSession, root: str) -> DataFrame:
    """Late, very late and early event arrivals per month."""
    return E.late_event_report(_clean(spark, root, ()))


def approx_event_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 99th percentile of delivery delay per month."""
    return E.approx_event_delay_quantiles(_clean(spark, root, ()))


def hot_customer_event_profile(spark: SparkSession, root: str) -> DataFrame:
    """The ten customers with most log rows and their share."""
    return E.hot_customer_event_profile(table(spark, root, "subscription_events"), 10)
