"""The card processor's lifecycle event log: cleaning, state, lifespans and lateness.

The log is large and dirty: redeliveries repeat an event id, some events arrive
late, timestamps may be junk, and one test customer holds a large share of rows.
Every per-key reduction here is an aggregate of a struct (``min``/``max``), which
Spark evaluates map-side first, so a hot key never gathers its raw rows in one task
and no window is partitioned by a skewed key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subsight.catalog import DEFAULT_CATALOG, Catalog
from subsight.functions.dates import as_date, instant_from, month_start, parse_time_parts, seconds_between
from subsight.operators.lifecycle import CANCELLED, CREATED, event_kind

EVENT_COLUMNS = ("description", "user_id", "source", "subscription_id", "plan_id", "customerId")


def parse_events(events: DataFrame) -> DataFrame:
    """Raw events with ``event_time`` (clock time as written), ``offset_seconds`` and ``usable``."""
    parts = parse_time_parts("timestamp")
    return events.withColumns(
        {"event_time": parts["event_time"], "offset_seconds": parts["offset_seconds"]}
    ).withColumn("usable", F.col("event_time").isNotNull())


def quarantine_reason() -> F.Column:
    return F.when(F.col("timestamp").isNull(), F.lit("missing timestamp")).otherwise(F.lit("unusable timestamp"))


def quarantined_events(events: DataFrame) -> DataFrame:
    """Rows whose timestamp is null or unusable, with the reason."""
    parsed = parse_events(events)
    return parsed.where(~F.col("usable")).select(
        "event_id", "timestamp", *EVENT_COLUMNS, "received_at", quarantine_reason().alias("reason")
    )


def earliest_copies(parsed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Of the rows that share an event_id, the one received first, with its times and ``columns``.

    The minimum is taken over a struct, so copies are combined before the shuffle and only
    the columns named here are read.
    """
    first = parsed.groupBy("event_id").agg(F.min(F.struct("received_at", "event_time", "offset_seconds", *columns)).alias("e"))
    return first.select("event_id", "e.*")


def clean_events(events: DataFrame, columns: Sequence[str] = EVENT_COLUMNS) -> DataFrame:
    """One row per event id with a usable timestamp, keeping the earliest-received copy.

    Columns: event_id, event_time, event_day, those of ``columns`` (``customerId`` as customer_id),
    received_at, offset_seconds.
    """
    first = earliest_copies(parse_events(events).where(F.col("usable")), columns)
    return first.select(
        "event_id", "event_time", F.to_date("event_time").alias("event_day"),
        *[F.col(c).alias("customer_id" if c == "customerId" else c) for c in columns],
        "received_at", "offset_seconds",
    )


INGEST_COLUMNS = ("event_id", "event_time", "event_day", "description", "user_id", "source", "subscription_id",
                  "plan_id", "customer_id", "received_at")


def delivery_delay_seconds() -> F.Column:
    """received_at minus the event's instant (its written time less its offset), in seconds."""
    return seconds_between(instant_from(F.col("event_time"), F.col("offset_seconds")), F.col("received_at"))


def _lifecycle(clean: DataFrame, catalog: Catalog) -> DataFrame:
    return clean.where(F.col("subscription_id").isNotNull()).withColumn("kind", event_kind("description", catalog)).where(
        F.col("kind").isNotNull()
    )


def subscription_current_state(clean: DataFrame, catalog: Catalog = DEFAULT_CATALOG) -> DataFrame:
    """Latest lifecycle event per subscription (ties: later received_at, larger event id)."""
    rows = _lifecycle(clean, catalog)
    latest = rows.groupBy("subscription_id").agg(
        F.max(F.struct("event_time", "received_at", "event_id", "kind", "customer_id")).alias("e"),
        F.count(F.lit(1)).alias("events"),
    )
    return latest.select(
        "subscription_id",
        F.col("e.customer_id").alias("customer_id"),
        F.col("e.kind").alias("state"),
        F.col("e.event_time").alias("last_event_time"),
        "events",
    )


def subscription_status_history(clean: DataFrame, catalog: Catalog = DEFAULT_CATALOG) -> DataFrame:
    """The periods of every subscription: unbroken runs of events with the same state.

    A window over a subscription sorts its lifecycle events only, of which even a busy one has a few hundred.
    """
    order = Window.partitionBy("subscription_id").orderBy("event_time", "received_at", "event_id")
    turns = _lifecycle(clean, catalog).withColumn("before", F.lag("kind").over(order)).withColumn(
        "period", F.sum(F.when(F.col("kind").eqNullSafe(F.col("before")), 0).otherwise(1)).over(order).cast("int"))
    runs = turns.groupBy("subscription_id", "period").agg(
        F.first("kind").alias("state"), F.min("event_time").alias("valid_from"), F.count(F.lit(1)).alias("events"))
    following = F.lead("valid_from").over(Window.partitionBy("subscription_id").orderBy("period"))
    return runs.select("subscription_id", "period", "state", "valid_from", following.alias("valid_to"), "events")


def daily_active_base(history: DataFrame, start="2025-01-01", end="2025-12-31") -> DataFrame:
    """Subscriptions active at the end of each day, and how many started or ended that day.

    A subscription's last period of a day tells its state at the end of it. Only days on which that
    changes count, summed by day; the base is their running total.
    """
    first, last = as_date(start), as_date(end)
    by_day = history.groupBy("subscription_id", F.to_date("valid_from").alias("day")).agg(
        (F.max(F.struct("period", "state"))["state"] == CREATED).alias("active"))
    before = F.lag("active", 1, False).over(Window.partitionBy("subscription_id").orderBy("day"))
    changes = by_day.withColumn("before", before).where((F.col("active") != F.col("before")) & (F.col("day") <= F.lit(last)))
    totals = changes.groupBy(F.greatest("day", F.date_sub(F.lit(first), 1)).alias("day")).agg(
        F.count_if("active").alias("started"), F.count_if("before").alias("ended"))
    days = history.sparkSession.range(1).select(
        F.explode(F.sequence(F.date_sub(F.lit(first), 1), F.lit(last))).alias("day"))
    counted = days.join(totals, "day", "left").na.fill(0, ["started", "ended"])
    active = F.sum(F.col("started") - F.col("ended")).over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    return counted.select("day", active.cast("bigint").alias("active"), F.col("started").cast("bigint").alias("started"),
                          F.col("ended").cast("bigint").alias("ended")).where(F.col("day") >= F.lit(first))


def subscription_reconciliation(states: DataFrame, listed: DataFrame) -> DataFrame:
    """Customers whose number of active subscriptions differs between the log and the processor's list.

    Both sides are stacked and summed by customer, so a customer with many rows is combined before the shuffle.
    """
    log = states.where(F.col("state") == CREATED).select("customer_id", F.lit(1).alias("log"), F.lit(0).alias("list"))
    active = listed.where(F.col("status") == "active").select(F.col("customer").alias("customer_id"), F.lit(0).alias("log"), F.lit(1).alias("list"))
    both = log.unionByName(active).where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.sum("log").cast("bigint").alias("log_active"), F.sum("list").cast("bigint").alias("listed_active"))
    finding = F.when(F.col("listed_active") == 0, "log only").when(F.col("log_active") == 0, "list only").otherwise("counts differ")
    return both.where("log_active != listed_active").withColumn("finding", finding)


def involuntary_churn(clean: DataFrame, start="2025-01-01", end="2025-12-31", max_days: int = 30, catalog: Catalog = DEFAULT_CATALOG) -> DataFrame:
    """Cancellations of each month, split by whether a failed payment led to them.

    A cancellation is involuntary if the subscription's last payment event before it is a failure of at
    most ``max_days`` ago. Cancellations and payment events of a subscription are few, and are joined by it.
    """
    first, last = as_date(start), as_date(end)
    history = subscription_status_history(clean, catalog).where((F.col("state") == CANCELLED) & F.to_date("valid_from").between(F.lit(first), F.lit(last)))
    payments = clean.where(F.col("description").isin("invoice_paid", "payment_failed")).select(
        "subscription_id", F.struct("event_time", "received_at", "event_id", "description").alias("payment"))
    before = F.max(F.when(F.col("payment.event_time") <= F.col("valid_from"), F.col("payment"))).alias("payment")
    judged = history.join(payments, "subscription_id", "left").groupBy("subscription_id", "period", "valid_from").agg(before)
    failed = (F.col("payment.description") == "payment_failed") & (F.col("payment.event_time") >= F.timestamp_add("DAY", F.lit(-max_days), "valid_from"))
    counts = judged.groupBy(month_start("valid_from").alias("month")).agg(
        F.count(F.lit(1)).alias("cancelled"), F.count_if(failed).cast("bigint").alias("involuntary"))
    months = clean.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(first.replace(day=1)), F.lit(last), F.expr("interval 1 month"))).alias("month"))
    share = F.try_divide(F.col("involuntary").cast("double"), F.col("cancelled").cast("double"))
    return months.join(counts, "month", "left").na.fill(0, ["cancelled", "involuntary"]).select(
        "month", "cancelled", "involuntary", (F.col("cancelled") - F.col("involuntary")).alias("voluntary"), share.alias("involuntary_share"))


def subscription_lifespans(clean: DataFrame, catalog: Catalog = DEFAULT_CATALOG) -> DataFrame:
    """First creation, first cancellation at or after it, and the days between.

    The cancellation side is reduced to distinct (subscription, time) pairs before
    it meets the one-row-per-subscription creation side.
    """
    rows = _lifecycle(clean, catalog)
    created = rows.where(F.col("kind") == CREATED).groupBy("subscription_id").agg(
        F.min("event_time").alias("created_time")
    )
    cancels = rows.where(F.col("kind") == CANCELLED).select("subscription_id", F.col("event_time").alias("t")).distinct()
    first_cancel = (
        cancels.join(created, "subscription_id")
        .where(F.col("t") >= F.col("created_time"))
        .groupBy("subscription_id")
        .agg(F.min("t").alias("cancelled_time"))
    )
    out = created.join(first_cancel, "subscription_id", "left")
    return out.select(
        "subscription_id",
        "created_time",
        "cancelled_time",
        F.datediff(F.to_date("cancelled_time"), F.to_date("created_time")).cast("int").alias("lifespan_days"),
    )


def monthly_cohort_retention(lifespans: DataFrame, end="2025-12-31") -> DataFrame:
    """Share of each creation-month cohort not yet cancelled at the end of each later month.

    Subscriptions are first reduced to counts per (cohort, cancellation month); the
    grid of cohorts and month offsets is bounded by the number of months squared.
    """
    end_month = as_date(end).replace(day=1)
    cohorts = lifespans.select(
        month_start("created_time").alias("cohort_month"),
        month_start("cancelled_time").alias("cancel_month"),
    ).where(F.col("cohort_month") <= F.lit(end_month))
    counts = cohorts.groupBy("cohort_month", "cancel_month").agg(F.count(F.lit(1)).alias("n"))
    sizes = counts.groupBy("cohort_month").agg(F.sum("n").cast("bigint").alias("cohort_size"))
    grid = sizes.select(
        "cohort_month",
        "cohort_size",
        F.explode(
            F.sequence(F.lit(0), F.months_between(F.lit(end_month), F.col("cohort_month")).cast("int"))
        ).alias("months_since"),
    ).withColumn("month_k", F.add_months("cohort_month", F.col("months_since")))
    cancelled = F.broadcast(counts.where(F.col("cancel_month").isNotNull()).withColumnRenamed("cohort_month", "c_month"))
    joined = grid.join(
        cancelled,
        (grid.cohort_month == cancelled.c_month) & (cancelled.cancel_month <= grid.month_k),
        "left",
    )
    agg = joined.groupBy("cohort_month", "months_since", "cohort_size").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("gone")
    )
    return agg.select(
        "cohort_month",
        F.col("months_since").cast("int").alias("months_since"),
        "cohort_size",
        (F.col("cohort_size") - F.col("gone")).alias("retained"),
        ((F.col("cohort_size") - F.col("gone")) / F.col("cohort_size")).alias("retention"),
    )


def late_event_report(clean: DataFrame, allowed_seconds: float = 3600.0, very_seconds: float = 7 * 86400.0) -> DataFrame:
    """Events per month of their day: how many arrived late, very late, or before they happened."""
    delay = delivery_delay_seconds()
    return clean.groupBy(month_start("event_day").alias("month")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(delay > allowed_seconds).cast("bigint").alias("late"),
        F.count_if(delay > very_seconds).cast("bigint").alias("very_late"),
        F.count_if(delay < 0).cast("bigint").alias("early"),
    )


def approx_event_delay_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 99th percentile of delivery delay per month (rank error about 1/accuracy)."""
    q = F.percentile_approx(delivery_delay_seconds(), [0.5, 0.99], accuracy)
    return clean.groupBy(month_start("event_day").alias("month")).agg(
        F.count(F.lit(1)).alias("events"), q.alias("q")
    ).select("month", "events", F.col("q")[0].alias("p50_seconds"), F.col("q")[1].alias("p99_seconds"))


def hot_customer_event_profile(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with most raw log rows and their share of the log.

    The top is found from plain counts; distinct events and subscriptions are then counted for
    these customers only, by way of distinct (customer, id) pairs, which spreads a hot one over tasks.
    """
    order = [F.col("events").desc(), F.col("customer_id").asc_nulls_last()]
    counts = events.groupBy(F.col("customerId").alias("customer_id")).agg(F.count(F.lit(1)).alias("events"))
    top = counts.orderBy(*order).limit(k)
    theirs = events.join(F.broadcast(top), F.col("customerId").eqNullSafe(F.col("customer_id")))
    ids = F.array(F.struct(F.lit(0).alias("kind"), F.col("event_id").alias("id")), F.struct(F.lit(1).alias("kind"), F.col("subscription_id").alias("id")))
    pairs = theirs.select("customer_id", "events", F.inline(ids)).where("id is not null").distinct()
    profile = pairs.groupBy("customer_id", "events").agg(
        F.count_if(F.col("kind") == 0).alias("distinct_event_ids"), F.count_if(F.col("kind") == 1).alias("subscriptions"))
    total = events.agg(F.count(F.lit(1))).scalar()
    return profile.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "customer_id", "events", "distinct_event_ids", "subscriptions", (F.col("events") / total).alias("share"),
    )


def approx_monthly_distinct_users(creations: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct users with a creation event per month (HyperLogLog++)."""
    return (
        creations.where(F.col("user_id").isNotNull())
        .groupBy(month_start("day").alias("month"))
        .agg(F.approx_count_distinct("user_id", rsd).cast("bigint").alias("distinct_users"))
    )
