"""The overview's stored result set and report snapshots."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subsight.functions.dates import month_label
from subsight.operators import lifecycle as L
from subsight.operators import revenue as R
from subsight.operators import subscriptions as S
from subsight.functions.geo import with_subscriber_country
from subsight.plans.common import output_path, output_root, table
from subsight.sources.snapshot import publish_results, read_version, write_version

START, END, SINCE, AS_OF = "2025-01-01", "2025-12-31", "2025-01-01", "2025-07-15"

OVERVIEW_RESULTS = (
    "consumer_created", "consumer_cancelled", "consumer_incomplete",
    "business_created", "business_cancelled", "business_incomplete",
    "creations_by_country", "cancellations_by_country",
    "card_subscription_payments", "topup_income", "wallet_active_by_plan", "wallet_payments",
)


def monthly_events_by_country_frame(events: DataFrame, start=START, end=END) -> DataFrame:
    """Creations and cancellations per kind, month label, subscriber country and provider."""
    rows = with_subscriber_country(L.events_of_kinds(events, [L.CREATED, L.CANCELLED], start, end), "source", "user_id", "country")
    return rows.groupBy(
        "kind", month_label("day").alias("month"), "country", F.lit("stripe").alias("provider"),
    ).agg(F.count(F.lit(1)).alias("count"))


def subscription_balance_frame(events: DataFrame, start=START, end=END) -> DataFrame:
    """Per day and country: creations minus cancellations, a missing side counting 0."""
    signed = L.events_of_kinds(events, [L.CREATED, L.CANCELLED], start, end).withColumn(
        "sign", F.when(F.col("kind") == L.CREATED, 1).otherwise(-1)
    )
    rows = with_subscriber_country(signed, "source", "user_id", "country")
    per = rows.groupBy(
        F.date_format("day", "yyyy-MM-dd").alias("date"), "country", F.lit("stripe").alias("provider"),
    ).agg(F.sum("sign").cast("bigint").alias("balance"))
    return per.select("date", "country", "balance")


def monthly_events_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Creations and cancellations per month, country and provider."""
    return monthly_events_by_country_frame(table(spark, root, "subscription_events"))


def subscription_balance(spark: SparkSession, root: str) -> DataFrame:
    """Daily creations minus cancellations per country."""
    return subscription_balance_frame(table(spark, root, "subscription_events"))


@dataclass(frozen=True)
class OverviewDates:
    """The range of events and payments, the first day of business subscriptions, and the day of the rates."""

    start: str = START
    end: str = END
    since: str = SINCE
    as_of: str = AS_OF


def overview_results(spark: SparkSession, root: str, dates: OverviewDates = OverviewDates()) -> dict[str, DataFrame]:
    """The twelve named results the overview reads, as lazy frames."""
    return _overview_frames(spark, root, dates)[0]


def _overview_frames(spark: SparkSession, root: str, dates: OverviewDates) -> tuple[dict[str, DataFrame], list[DataFrame]]:
    start, end = dates.start, dates.end
    events = table(spark, root, "subscription_events")
    business = table(spark, root, "business_subscriptions")
    card = table(spark, root, "card_payments")
    # Small shared aggregates, each feeding several results, are computed once.
    consumer = L.consumer_monthly_lifecycle(events, start, end).persist()
    biz = L.business_monthly_lifecycle(business, dates.since, "Total").persist()
    by_country = monthly_events_by_country_frame(events, start, end).persist()
    out: dict[str, DataFrame] = {}
    for kind in L.KINDS:
        out[f"consumer_{kind}"] = consumer.where(F.col("kind") == kind)
        out[f"business_{kind}"] = biz.where(F.col("kind") == kind)
    out["creations_by_country"] = by_country.where(F.col("kind") == L.CREATED)
    out["cancellations_by_country"] = by_country.where(F.col("kind") == L.CANCELLED)
    out["card_subscription_payments"] = R.card_subscription_payments(card, start, end)
    out["topup_income"] = R.monthly_topup_income(card, table(spark, root, "fx_quotes"), start, end, dates.as_of)
    out["wallet_active_by_plan"] = S.wallet_active_by_plan(table(spark, root, "subscriptions"))
    out["wallet_payments"] = R.wallet_payments_in_range(table(spark, root, "wallet_payments"), start, end)
    return {name: out[name] for name in OVERVIEW_RESULTS}, [consumer, biz, by_country]


def overview_refresh(spark: SparkSession, root: str, dates: OverviewDates = OverviewDates()) -> DataFrame:
    """Compute and publish the overview's twelve results together, then list them.

    Results are written into a run folder and published by one manifest row, so a
    failure leaves the previous run current and two runs never mix.
    """
    store = output_path(spark, root, "overview")
    results, shared = _overview_frames(spark, root, dates)
    with ThreadPoolExecutor(max_workers=len(shared)) as pool:
        list(pool.map(lambda df: df.count(), shared))
    try:
        _, counts = publish_results(spark, store, results, parallelism=6)
    finally:
        for df in shared:
            df.unpersist()
    return spark.createDataFrame([(n, counts[n]) for n in OVERVIEW_RESULTS], "result_name string, row_count bigint")


def report_snapshot_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Save the monthly totals under a name and restore them with their types."""
    totals = L.monthly_subscription_totals(
        table(spark, root, "subscription_events"), table(spark, root, "business_subscriptions"),
        table(spark, root, "wallet_subscribers"), START, END, SINCE, 2025,
    )
    path = f"{output_root(spark, root)}/snapshots/monthly_subscription_totals"
    write_version(totals.coalesce(1), path)
    return read_version(spark, path).select("month", "total_creations", "total_cancellations", "total_incomplete", "net_total")
