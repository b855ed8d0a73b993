"""Customer profiles: made-up people, and sums that must agree with the tables they come from."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from subsight.operators.customers import customer_profiles
from subsight.plans.customer_jobs import _card_ledger, customer_profile
from subsight.plans.identity_jobs import customer_identity_components


def test_profiles_of_made_up_people(spark):
    day = dt.date(2025, 3, 1)
    make = spark.createDataFrame
    people = make([(n, "customer:a") for n in ("customer:a", "customer:b", "user:1", "email:x@y")], "node string, component string")
    events = make([("a",), ("",), (None,), ("quiet",)], "customerId string")
    states = make([("a", "created"), ("b", "created"), ("b", "cancelled"), (None, "created")], "customer_id string, state string")
    ledger = make([("a", day, Decimal(5)), ("b", day + dt.timedelta(9), Decimal(7)), ("lone", day, Decimal(1)), ("", day, Decimal(9))],
                  "customer_id string, day date, amount_usd decimal(18,2)")
    failed = make([("a", "Recovered"), ("b", "In recovery"), ("lone", "Not recovered")], "customer string, recovery_status string")
    sessions = make([("b",), ("b",), (None,)], "customer_id string")
    payments = make([("lone",), ("b",)], "customer string")
    got = {tuple(r) for r in customer_profiles(people, events, states, ledger, payments, failed, sessions).collect()}
    assert got == {
        ("customer:a", 1, 2, 1, 2, Decimal(12), day, day + dt.timedelta(9), 1, 2),
        ("customer:lone", 0, 1, 0, 0, Decimal(1), day, day, 1, 0),
        ("customer:quiet", 0, 1, 0, 0, Decimal(0), None, None, 0, 0),
    }


def test_profiles_hold_all_income_and_every_identity(spark, odd_dir):
    profiles = customer_profile(spark, odd_dir)
    paid = _card_ledger(spark, odd_dir).where("customer_id != ''").agg(F.sum("amount_usd")).first()[0]
    assert profiles.agg(F.sum("paid_usd")).first()[0] == paid
    assert profiles.count() == profiles.select("component").distinct().count()
    nodes = customer_identity_components(spark, odd_dir)
    assert profiles.agg(F.sum("users"), F.sum("emails")).first()[:] == (nodes.where("kind = 'user'").count(), nodes.where("kind = 'email'").count())
