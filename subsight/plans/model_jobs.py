"""Model and forecast jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from subsight.operators import models as M
from subsight.plans.common import table


def recovery_outcome_model(spark: SparkSession, root: str) -> DataFrame:
    """Probability of recovery for every failed payment, trained before July 2025."""
    return M.recovery_outcome_model(table(spark, root, "failed_payments"), "2025-07-01")


def cancellation_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Three-month linear-trend forecast of consumer and business cancellations."""
    history = M.monthly_cancellation_history(
        table(spark, root, "subscription_events"), table(spark, root, "business_subscriptions")
    )
    return M.cancellation_forecast(history, horizon=3, window_months=12)
