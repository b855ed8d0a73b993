"""Subscription lifecycle: creations, cancellations and incomplete expiries per month.

Three sources feed the overview's monthly table:

* the card processor's event log (consumer product), counted by event day;
* business-product subscriptions, counted by creation and end day;
* wallet subscriber exports, counted by start day and by the billing expiry that
  follows the last charge.

Each series is a single scan followed by one partial+final aggregation; kinds are
tagged with conditional expressions (or a two-element ``inline``) instead of one
scan per kind, so the event log is read once however many kinds are reported.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subsight.catalog import DEFAULT_CATALOG, Catalog
from subsight.functions.dates import as_date, billing_expiry, day_in_range, month_start, text_day

CREATED, CANCELLED, INCOMPLETE = "created", "cancelled", "incomplete"
KINDS = (CREATED, CANCELLED, INCOMPLETE)


def event_kind(description: Column | str = "description", catalog: Catalog = DEFAULT_CATALOG) -> Column:
    """Lifecycle kind of an event description (exact text), or null for other events."""
    d = F.col(description) if isinstance(description, str) else description
    return (
        F.when(d.isin(*catalog.created_events), F.lit(CREATED))
        .when(d.isin(*catalog.cancelled_events), F.lit(CANCELLED))
        .when(d.isin(*catalog.incomplete_events), F.lit(INCOMPLETE))
    )


def _kind_descriptions(kinds, catalog: Catalog) -> list[str]:
    out: list[str] = []
    for k in kinds:
        out += list({CREATED: catalog.created_events, CANCELLED: catalog.cancelled_events,
                     INCOMPLETE: catalog.incomplete_events}[k])
    return out


def events_of_kinds(events: DataFrame, kinds: list[str], start, end, catalog: Catalog = DEFAULT_CATALOG,
                    include_end_day: bool = True) -> DataFrame:
    """Events of some kinds whose day lies in [start, end], from one scan: kind, user_id, source, day.

    Every row counts, redelivered copies included. The description and a raw-text
    time range reach the Parquet scan as pushed filters. ``include_end_day=False``
    stops before the end day.
    """
    day = text_day("timestamp")
    last = as_date(end) if include_end_day else as_date(end) - dt.timedelta(days=1)
    return events.where(
        F.col("description").isin(*_kind_descriptions(kinds, catalog)) & day_in_range("timestamp", day, start, last)
    ).select(event_kind("description", catalog).alias("kind"), "user_id", "source", day.alias("day"))


def lifecycle_events(events: DataFrame, kind: str, start, end, catalog: Catalog = DEFAULT_CATALOG,
                     include_end_day: bool = True) -> DataFrame:
    """Events of one kind in a day range: user_id, source, day (see ``events_of_kinds``)."""
    return events_of_kinds(events, [kind], start, end, catalog, include_end_day).drop("kind")


def creation_events(events, start="2025-01-01", end="2025-12-31", catalog=DEFAULT_CATALOG):
    return lifecycle_events(events, CREATED, start, end, catalog)


def cancellation_events(events, start="2025-01-01", end="2025-12-31", catalog=DEFAULT_CATALOG):
    return lifecycle_events(events, CANCELLED, start, end, catalog)


def incomplete_events(events, start="2025-01-01", end="2025-12-31", catalog=DEFAULT_CATALOG):
    return lifecycle_events(events, INCOMPLETE, start, end, catalog)


def events_as_subscriptions(events: DataFrame, provider: str = "stripe") -> DataFrame:
    """Lifecycle events shaped like subscription documents (event day as ``start_day``,
    a fixed card provider), so document breakdowns can count events."""
    return events.select(
        "user_id", "source", F.col("day").alias("start_day"), F.lit(provider).alias("provider")
    )


def consumer_monthly_lifecycle(events: DataFrame, start="2025-01-01", end="2025-12-31",
                               catalog: Catalog = DEFAULT_CATALOG) -> DataFrame:
    """Created, cancelled and incomplete events per month in a day range: month, kind, count."""
    day = text_day("timestamp")
    tagged = events.where(
        F.col("description").isin(*_kind_descriptions(KINDS, catalog)) & day_in_range("timestamp", day, start, end)
    ).select(month_start(day).alias("month"), event_kind("description", catalog).alias("kind"))
    return tagged.groupBy("month", "kind").agg(F.count(F.lit(1)).alias("count"))


def business_plan_filter(business: DataFrame, label: str | None = "Plus-monthly",
                         catalog: Catalog = DEFAULT_CATALOG) -> DataFrame:
    """Business subscriptions of one plan label with the nickname lifted out.

    ``Total`` or an unknown label keeps every row; a null plan never matches a label.
    """
    nickname = catalog.business_nickname(label)
    out = business.select("id", "status", "created", "ended_at", F.col("plan.nickname").alias("nickname"))
    if nickname is not None:
        out = out.where(F.col("nickname") == nickname)
    return out


def business_monthly_lifecycle(business: DataFrame, since="2025-01-01", label: str | None = "Total",
                               until=None, catalog: Catalog = DEFAULT_CATALOG) -> DataFrame:
    """Business subscriptions created, cancelled and expired incomplete per month.

    created: any status, by month of ``created``. cancelled / incomplete: by month of
    ``ended_at`` for the matching status. Days before ``since`` (or after the
    optional ``until``) do not count.
    """
    nickname = catalog.business_nickname(label)
    rows = business
    if nickname is not None:
        rows = rows.where(F.col("plan.nickname") == nickname)
    ended = text_day("ended_at")
    events = F.array(
        F.struct(F.lit(CREATED).alias("kind"), text_day("created").alias("day")),
        F.struct(
            F.when(F.col("status") == catalog.business_cancelled_status, F.lit(CANCELLED))
            .when(F.col("status") == catalog.business_incomplete_status, F.lit(INCOMPLETE))
            .alias("kind"),
            ended.alias("day"),
        ),
    )
    cond = F.col("kind").isNotNull() & (F.col("day") >= F.lit(as_date(since)))
    if until is not None:
        cond = cond & (F.col("day") <= F.lit(as_date(until)))
    return (
        rows.select(F.inline(events))
        .where(cond)
        .groupBy(month_start("day").alias("month"), "kind")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def net_monthly(lifecycle: DataFrame, fill_missing: bool) -> DataFrame:
    """Pivot (month, kind, count) rows to one row per month with net change.

    ``fill_missing`` counts a missing kind as 0; otherwise the kind and the net are
    null for that month.
    """
    def pick(kind: str) -> Column:
        v = F.sum(F.when(F.col("kind") == kind, F.col("count")))
        return (F.coalesce(v, F.lit(0)) if fill_missing else v).cast("bigint").alias(kind)

    wide = lifecycle.groupBy("month").agg(pick(CREATED), pick(CANCELLED), pick(INCOMPLETE))
    return wide.withColumn("net", F.col(CREATED) - F.col(CANCELLED) - F.col(INCOMPLETE))


def consumer_net_monthly(events, start="2025-01-01", end="2025-12-31", catalog=DEFAULT_CATALOG):
    """Consumer net change per month; null when any kind is missing that month."""
    return net_monthly(consumer_monthly_lifecycle(events, start, end, catalog), fill_missing=False)


def business_net_monthly(business, since="2025-01-01", label="Total", catalog=DEFAULT_CATALOG):
    """Business net change per month; a missing kind counts as 0."""
    return net_monthly(business_monthly_lifecycle(business, since, label, catalog=catalog), fill_missing=True)


def dedupe_exports(rows: DataFrame) -> DataFrame:
    """Rows repeated in every column (null equal to null) kept once."""
    return rows.dropDuplicates()


def _wallet_tagged(subscribers: DataFrame, anchor_day: int, catalog: Catalog) -> DataFrame:
    """De-duplicated subscriber rows as (kind, month) events: start and expiry."""
    rows = dedupe_exports(subscribers)
    expiry = billing_expiry(text_day("last_charge_date"), anchor_day)
    events = F.array(
        F.struct(F.lit(CREATED).alias("kind"), month_start(text_day("start_date")).alias("month")),
        F.struct(
            F.when(F.col("status") == catalog.wallet_cancelled_status, F.lit(CANCELLED)).alias("kind"),
            month_start(expiry).alias("month"),
        ),
    )
    return rows.select(F.inline(events)).where(F.col("kind").isNotNull() & F.col("month").isNotNull())


def wallet_monthly_creations(subscribers: DataFrame, catalog: Catalog = DEFAULT_CATALOG) -> DataFrame:
    """Wallet subscriptions started per month, any status: month, creations_count."""
    rows = dedupe_exports(subscribers).select(month_start(text_day("start_date")).alias("month"))
    return rows.where(F.col("month").isNotNull()).groupBy("month").agg(F.count(F.lit(1)).alias("creations_count"))


def wallet_monthly_cancellations(subscribers: DataFrame, anchor_day: int = 26,
                                 catalog: Catalog = DEFAULT_CATALOG) -> DataFrame:
    """Cancelled wallet subscriptions per month of billing expiry: month, cancelations_count."""
    rows = dedupe_exports(subscribers).where(F.col("status") == catalog.wallet_cancelled_status)
    month = month_start(billing_expiry(text_day("last_charge_date"), anchor_day))
    return (
        rows.select(month.alias("month"))
        .where(F.col("month").isNotNull())
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("cancelations_count"))
    )


def wallet_monthly_lifecycle(subscribers: DataFrame, year: int = 2025, anchor_day: int = 26,
                             catalog: Catalog = DEFAULT_CATALOG) -> DataFrame:
    """Wallet creations and cancellations per month of one year, with net change.

    Months with cancellations but no creation have no row (the creations series
    leads the join).
    """
    tagged = _wallet_tagged(subscribers, anchor_day, catalog).where(F.year("month") == year)
    agg = tagged.groupBy("month").agg(
        F.count_if(F.col("kind") == CREATED).cast("bigint").alias("creations_count"),
        F.count_if(F.col("kind") == CANCELLED).cast("bigint").alias("cancelations_count"),
    )
    return agg.where(F.col("creations_count") > 0).withColumn(
        "net_subscriptions", F.col("creations_count") - F.col("cancelations_count")
    )


TOTALS_COLUMNS = (
    "consumer_created", "consumer_cancelled", "consumer_incomplete",
    "business_created", "business_cancelled", "business_incomplete",
    "wallet_created", "wallet_cancelled",
)


def monthly_subscription_totals(events: DataFrame, business: DataFrame, subscribers: DataFrame,
                                start="2025-01-01", end="2025-12-31", since="2025-01-01", year: int = 2025,
                                anchor_day: int = 26, catalog: Catalog = DEFAULT_CATALOG) -> DataFrame:
    """The overview's monthly table across consumer card, business and wallet sources.

    The seven series are stacked in long form and pivoted by one aggregation, which
    equals an outer join chain because each series is unique per month and kind.
    """
    consumer = consumer_monthly_lifecycle(events, start, end, catalog).select(
        "month", F.concat(F.lit("consumer_"), "kind").alias("series"), "count"
    )
    biz = business_monthly_lifecycle(business, since, catalog.all_plans_label, catalog=catalog).select(
        "month", F.concat(F.lit("business_"), "kind").alias("series"), "count"
    )
    wallet = wallet_monthly_lifecycle(subscribers, year, anchor_day, catalog)
    wallet_long = wallet.select(
        "month",
        F.inline(
            F.array(
                F.struct(F.lit("wallet_created").alias("series"), F.col("creations_count").alias("count")),
                F.struct(F.lit("wallet_cancelled").alias("series"), F.col("cancelations_count").alias("count")),
            )
        ),
    )
    long = consumer.unionByName(biz).unionByName(wallet_long)
    wide = long.groupBy("month").agg(
        *[F.coalesce(F.sum(F.when(F.col("series") == c, F.col("count"))), F.lit(0)).cast("bigint").alias(c)
          for c in TOTALS_COLUMNS]
    )
    return wide.select(
        "month",
        *TOTALS_COLUMNS,
        (F.col("consumer_created") + F.col("business_created") + F.col("wallet_created")).alias("total_creations"),
        (F.col("consumer_cancelled") + F.col("business_cancelled") + F.col("wallet_cancelled")).alias(
            "total_cancellations"
        ),
        (F.col("consumer_incomplete") + F.col("business_incomplete")).alias("total_incomplete"),
    ).withColumn("net_total", F.col("total_creations") - F.col("total_cancellations") - F.col("total_incomplete"))


