"""Unified customer view: identity components over the event log and checkouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from subsight.operators.identity import identity_components
from subsight.plans.common import table


def customer_identity_components(spark: SparkSession, root: str) -> DataFrame:
    """User ids, card customers and checkout emails grouped into connected identities."""
    return identity_components(table(spark, root, "subscription_events"), table(spark, root, "expired_checkouts"))
