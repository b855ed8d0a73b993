"""Jobs that follow card customers across tables: profiles for support, and income after expired checkouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from subsight.operators.checkout import flatten_checkouts
from subsight.operators.components import connected_components
from subsight.operators.customers import checkout_income, customer_profiles
from subsight.operators.identity import identity_edges
from subsight.operators.ledger import card_receipts, income_ledger
from subsight.operators.recovery import classify
from subsight.plans.common import output_path, table
from subsight.plans.event_jobs import subscription_current_state
from subsight.session import Scratch
from subsight.sources.snapshot import write_version


def _card_ledger(spark: SparkSession, root: str) -> DataFrame:
    return income_ledger(card_receipts(table(spark, root, "card_payments")), table(spark, root, "fx_quotes"))


def checkout_income_report(spark: SparkSession, root: str) -> DataFrame:
    """Card money that came in within 30 days of an expired checkout, by month and country of the session."""
    return checkout_income(flatten_checkouts(table(spark, root, "expired_checkouts")), _card_ledger(spark, root), max_days=30)


def customer_profile(spark: SparkSession, root: str) -> DataFrame:
    """One row per person with their subscriptions, payments, failed payments and expired checkouts, written as a table."""
    events, checkouts = table(spark, root, "subscription_events"), table(spark, root, "expired_checkouts")
    people = Scratch(spark).store(connected_components(identity_edges(events, checkouts)), "people")
    profiles = customer_profiles(
        people, events, subscription_current_state(spark, root), _card_ledger(spark, root), table(spark, root, "card_payments"),
        classify(table(spark, root, "failed_payments")), flatten_checkouts(checkouts),
    )
    return write_version(profiles, output_path(spark, root, "customer_profile"))
