"""Reports that follow a card customer across tables.

Every table is reduced to a row per customer, or per customer and day, before any join or
window, so one busy customer is combined early and never gathered row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subsight.functions.dates import month_start
from subsight.functions.money import MONEY

NOTHING = {"users": "0L", "customers": "0L", "emails": "0L", "active_subscriptions": "0L", "paid_usd": "cast(0 as decimal(18,2))",
           "first_paid_day": "cast(null as date)", "last_paid_day": "cast(null as date)", "unrecovered_payments": "0L", "expired_checkouts": "0L"}


def checkout_income(sessions: DataFrame, ledger: DataFrame, max_days: int = 30) -> DataFrame:
    """Card money received from customers after a checkout session of theirs had expired, by the session's month and country.

    A payment is credited to the customer's latest session up to its day, if that is at most
    ``max_days`` old. ``sessions`` are flattened checkouts, ``ledger`` holds card receipts.
    """
    opened = F.expr("date_add(date'1970-01-01', cast(floor(created / 86400) as int))")
    dated = sessions.where("created is not null").withColumn("day", opened).withColumn("month", month_start("day"))
    newest = dated.where("customer_id is not null").groupBy("customer_id", "day").agg(
        F.max(F.struct("created", "session_id", "day", "month", "country")).alias("session"))
    paid = ledger.where("customer_id is not null").groupBy("customer_id", "day").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount_usd").alias("income"))
    # A customer has at most two rows a day here: the day's last session and the day's payments.
    so_far = Window.partitionBy("customer_id").orderBy("day", F.col("session").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    credited = (
        newest.unionByName(paid, allowMissingColumns=True)
        .withColumn("session", F.last("session", ignorenulls=True).over(so_far))
        .where((F.col("payments") > 0) & (F.date_diff("day", "session.day") <= max_days))
        .groupBy("session").agg(F.sum("payments").alias("payments"), F.sum("income").alias("income"))
    )
    each = dated.select("month", "country", F.lit(1).alias("sessions"), F.lit(0).alias("paying"), F.lit(0).cast("long").alias("payments"), F.lit(0).cast(MONEY).alias("income"))
    gained = credited.select("session.month", "session.country", F.lit(0).alias("sessions"), F.lit(1).alias("paying"), "payments", "income")
    return each.unionByName(gained).groupBy("month", "country").agg(
        F.sum("sessions").alias("sessions"), F.sum("paying").alias("paying_sessions"), F.sum("payments").alias("payments"),
        F.sum("income").cast(MONEY).alias("income_usd"))


def _facts(rows: DataFrame, owner: str, **facts: Column) -> DataFrame:
    """``facts`` of ``rows`` by customer, in the columns of a profile; rows of nobody are left out."""
    held = rows.where(F.col(owner).isNotNull() & (F.col(owner) != "")).groupBy(F.col(owner).alias("customer")).agg(
        *[v.alias(k) for k, v in facts.items()], F.lit(1).alias("seen"))
    return held.select("customer", *[F.col(k) if k in facts else F.expr(v).alias(k) for k, v in NOTHING.items()])


def _united(rows: DataFrame, key: str) -> DataFrame:
    least, most = F.min("first_paid_day"), F.max("last_paid_day")
    return rows.groupBy(key).agg(*[
        {"first_paid_day": least, "last_paid_day": most}.get(k, F.sum(k).cast(MONEY if k == "paid_usd" else "long")).alias(k) for k in NOTHING])


def customer_profiles(identities: DataFrame, events: DataFrame, states: DataFrame, ledger: DataFrame, payments: DataFrame,
                      failed: DataFrame, sessions: DataFrame) -> DataFrame:
    """One row per person: how many ids they go by, and the sums over all their card customers.

    ``identities`` has node (``kind:value``) and component. A customer that it doesn't know is a
    person of their own. ``events`` and ``payments`` only tell which customers exist; ``states`` are
    current subscription states, ``ledger`` card receipts, ``failed`` classified failed payments and
    ``sessions`` flattened checkouts.
    """
    count = F.count(F.lit(1))
    facts = [
        _facts(events, "customerId"),
        _facts(payments, "customer"),
        _facts(states, "customer_id", active_subscriptions=F.count_if(F.col("state") == "created")),
        _facts(ledger, "customer_id", paid_usd=F.sum("amount_usd").cast(MONEY), first_paid_day=F.min("day"), last_paid_day=F.max("day")),
        _facts(failed, "customer", unrecovered_payments=F.count_if(~F.col("recovery_status").eqNullSafe("Recovered"))),
        _facts(sessions, "customer_id", expired_checkouts=count),
    ]
    every = facts[0]
    for more in facts[1:]:
        every = every.unionByName(more)
    node = F.concat(F.lit("customer:"), "customer")
    placed = _united(every, "customer").withColumn("node", node).join(identities, "node", "left")
    placed = placed.withColumns({"customers": F.col("component").isNull().cast("long"), "component": F.coalesce("component", "node")})
    kinds = {"users": "user:", "customers": "customer:", "emails": "email:"}
    members = identities.select("component", *[
        F.col("node").startswith(kinds[k]).cast("long").alias(k) if k in kinds else F.expr(v).alias(k) for k, v in NOTHING.items()])
    return _united(placed.select("component", *NOTHING).unionByName(members), "component")
