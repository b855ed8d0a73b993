"""Declared schemas of the raw input tables.

Sources are read with these schemas instead of inferring types, so a drifted or
partial export fails loudly or yields nulls rather than silently changing types.
Text times stay text: parsing them is part of each query's semantics.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S = StringType()

SUBSCRIPTION_EVENTS = _s(
    ("event_id", S),
    ("timestamp", S),
    ("description", S),
    ("user_id", S),
    ("source", S),
    ("subscription_id", S),
    ("plan_id", S),
    ("customerId", S),
    ("received_at", TimestampNTZType()),
)

SUBSCRIPTIONS = _s(
    ("doc_id", S),
    ("user_id", S),
    ("provider", S),
    ("status", S),
    ("source", S),
    ("reason", S),
    ("start_date", S),
    ("is_experiment_gift", BooleanType()),
    ("is_free_balance_error", BooleanType()),
)

BUSINESS_PLAN = _s(("id", S), ("nickname", S), ("amount", DoubleType()), ("interval", S))

BUSINESS_SUBSCRIPTIONS = _s(
    ("id", S),
    ("customer", S),
    ("status", S),
    ("created", S),
    ("ended_at", S),
    ("plan", BUSINESS_PLAN),
)

CARD_SUBSCRIPTIONS = _s(("id", S), ("customer", S), ("created", LongType()), ("status", S))

WALLET_PAYMENTS = _s(
    ("id", LongType()),
    ("date_created", S),
    ("date_approved", S),
    ("description", S),
    ("operation_type", S),
    ("status", S),
    ("transaction_amount", DoubleType()),
    ("currency_id", S),
)

CARD_PAYMENTS = _s(
    ("id", S),
    ("created", S),
    ("status", S),
    ("statement_descriptor", S),
    ("amount", DoubleType()),
    ("currency", S),
    ("customer", S),
)

WALLET_SUBSCRIBERS = _s(
    ("id", S),
    ("reason", S),
    ("status", S),
    ("start_date", S),
    ("last_charge_date", S),
    ("billing_day", IntegerType()),
    ("payer_email", S),
)

FAILED_PAYMENTS = _s(
    ("payment_intent", S),
    ("customer", S),
    ("currency", S),
    ("initial_payment_failed_at", S),
    ("initial_failed_amount", DoubleType()),
    ("initial_payment_decline_reason", S),
    ("retries_exhausted", BooleanType()),
    ("recovered_amount", DoubleType()),
    ("recovered_at", S),
    ("recovery_method", S),
)

RECOVERY_SUBSCRIPTIONS = _s(
    ("subscription_id", S),
    ("customer", S),
    ("subscription_status", S),
    ("entered_recovery_at", S),
)

CHECKOUT_FIELDS = _s(
    ("client_reference_id", S),
    ("customer email", S),
    ("customer ID", S),
    ("created", LongType()),
    ("Created (date)", S),
)

EXPIRED_CHECKOUTS = _s(("id", S), ("createdTime", S), ("fields", CHECKOUT_FIELDS))

ONBOARDINGS = _s(
    ("id", S),
    ("createdAt", S),
    ("role", S),
    ("useCase", S),
    ("firstProject", S),
    ("howDidYouHear", S),
)

FX_QUOTES = _s(
    ("quote_id", LongType()),
    ("fetched_at", TimestampNTZType()),
    ("endpoint", S),
    ("request", S),
    ("payload", S),
)

TABLES: dict[str, StructType] = {
    "subscription_events": SUBSCRIPTION_EVENTS,
    "subscriptions": SUBSCRIPTIONS,
    "business_subscriptions": BUSINESS_SUBSCRIPTIONS,
    "card_subscriptions": CARD_SUBSCRIPTIONS,
    "wallet_payments": WALLET_PAYMENTS,
    "card_payments": CARD_PAYMENTS,
    "wallet_subscribers": WALLET_SUBSCRIBERS,
    "failed_payments": FAILED_PAYMENTS,
    "recovery_subscriptions": RECOVERY_SUBSCRIPTIONS,
    "expired_checkouts": EXPIRED_CHECKOUTS,
    "onboardings": ONBOARDINGS,
    "fx_quotes": FX_QUOTES,
}
