"""Current consumer subscription base: live and active documents and their breakdowns."""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subsight.catalog import DEFAULT_CATALOG, Catalog
from subsight.functions.dates import day_label, month_label
from subsight.functions.geo import with_phone_country, with_subscriber_country

DOC_COLUMNS = ("doc_id", "user_id", "provider", "status", "source", "reason")


def live_subscriptions(subs: DataFrame, catalog: Catalog = DEFAULT_CATALOG) -> DataFrame:
    """Documents not cancelled (a null status is kept) with neither exclusion flag set.

    Any set flag excludes the row, ``false`` included. ``start_day`` is the first ten
    characters of start_date as text, unchecked.
    """
    keep = (
        ~F.col("status").eqNullSafe(catalog.consumer_cancelled_status)
        & F.col("is_experiment_gift").isNull()
        & F.col("is_free_balance_error").isNull()
    )
    return subs.where(keep).select(*DOC_COLUMNS, F.substring("start_date", 1, 10).alias("start_day"))


def active_subscriptions(subs: DataFrame, catalog: Catalog = DEFAULT_CATALOG) -> DataFrame:
    """Documents in the active status group, whatever their exclusion flags."""
    return subs.where(F.col("status").isin(*catalog.active_statuses)).select(*DOC_COLUMNS)


def with_provider_default(df: DataFrame, catalog: Catalog = DEFAULT_CATALOG) -> DataFrame:
    """A null provider is the wallet provider."""
    return df.withColumn("provider", F.coalesce(F.col("provider"), F.lit(catalog.default_provider)))


def enrich_live(subs: DataFrame, prefix_table: Mapping[str, str] | None = None,
                catalog: Catalog = DEFAULT_CATALOG) -> DataFrame:
    """Live documents with default provider, country and a checked start date."""
    live = with_provider_default(live_subscriptions(subs, catalog), catalog)
    live = with_subscriber_country(live, "source", "user_id", "country", prefix_table, catalog)
    return live.withColumn("start_date_valid", F.try_to_date("start_day", "yyyy-MM-dd"))


def _count_by(df: DataFrame, keys: Sequence[str], hidden: Sequence[str] = ()) -> DataFrame:
    """Count rows per ``keys``, dropping rows null in any key or hidden key."""
    cond = F.lit(True)
    for k in list(keys) + list(hidden):
        cond = cond & F.col(k).isNotNull()
    return df.where(cond).groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def active_by_provider_country(subs: DataFrame, prefix_table=None, catalog: Catalog = DEFAULT_CATALOG) -> DataFrame:
    """Live documents in the active group per provider and country.

    Rows without a valid start date or a source drop out, as in the day-level
    breakdown the overview map is built from.
    """
    live = enrich_live(subs.where(F.col("status").isin(*catalog.active_statuses)), prefix_table, catalog)
    return _count_by(live, ["provider", "country"], hidden=["start_date_valid", "source"])


def troubled_by_status_country(subs: DataFrame, prefix_table=None, catalog: Catalog = DEFAULT_CATALOG) -> DataFrame:
    """Live documents in payment trouble per status and country."""
    live = enrich_live(subs.where(F.col("status").isin(*catalog.trouble_statuses)), prefix_table, catalog)
    return _count_by(live, ["status", "country"], hidden=["start_date_valid", "source"])


DIMENSIONS = ("status", "reason", "source", "country", "provider")


def _chosen(rows: DataFrame, grain: str, choices: Mapping[str, str | Sequence[str] | None]) -> tuple[DataFrame, list[str]]:
    """Rows with their ``date`` label that pass every filter, and the columns to count by."""
    g = grain.lower() if isinstance(grain, str) else None
    if g not in ("day", "month"):
        raise ValueError(f"grain must be 'day' or 'month', not {grain!r}")
    rows = rows.withColumn("date", day_label("start_date_valid") if g == "day" else month_label("start_date_valid"))
    for name, value in choices.items():
        if value is not None and value != "all":
            rows = rows.where(F.col(name).isin(*([value] if isinstance(value, str) else value)))
    return rows, ["date", *[name for name, value in choices.items() if value is not None]]


def subscription_counts(subs: DataFrame, grain: str = "month", status=None, reason=None, source=None,
                        country="all", provider="all", prefix_table=None,
                        catalog: Catalog = DEFAULT_CATALOG) -> DataFrame:
    """Live documents counted per start day or month and by every chosen dimension.

    Each dimension argument is None (not a dimension), ``'all'`` (a dimension with no
    filter), a value or a list of values (filter and dimension). Rows null in the
    date or in any chosen dimension are dropped.
    """
    choices = dict(zip(DIMENSIONS, (status, reason, source, country, provider)))
    return _count_by(*_chosen(enrich_live(subs, prefix_table, catalog), grain, choices))


def subscription_cells(subs: DataFrame, prefix_table=None, catalog: Catalog = DEFAULT_CATALOG) -> DataFrame:
    """Live documents counted per start day and all dimensions at once, nulls being values of their own.

    Stored once, these cells answer ``counts_of_cells`` for any choice without reading the documents again.
    """
    live = enrich_live(subs, prefix_table, catalog).where("start_date_valid is not null")
    return live.groupBy("start_date_valid", *DIMENSIONS).agg(F.count(F.lit(1)).alias("documents"))


def counts_of_cells(cells: DataFrame, grain: str = "month", status=None, reason=None, source=None, country="all", provider="all") -> DataFrame:
    """What ``subscription_counts`` returns for the same choice, from ``subscription_cells``."""
    rows, keys = _chosen(cells, grain, dict(zip(DIMENSIONS, (status, reason, source, country, provider))))
    return rows.dropna(subset=keys).groupBy(*keys).agg(F.sum("documents").cast("bigint").alias("count"))


def wallet_active_by_plan(subs: DataFrame, plans: Sequence[str] | None = None,
                          catalog: Catalog = DEFAULT_CATALOG) -> DataFrame:
    """Authorized documents per listed wallet plan: reason, count."""
    plans = list(plans if plans is not None else catalog.wallet_plans)
    return (
        subs.where((F.col("status") == "authorized") & F.col("reason").isin(*plans))
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def active_subscription_summary(subs: DataFrame, business: DataFrame, plans: Sequence[str] | None = None,
                                catalog: Catalog = DEFAULT_CATALOG) -> DataFrame:
    """One row of summary-card counts: consumer active, business active, wallet authorized, total.

    Both tables reduce to one partial count each; the two single rows are put side
    by side with a union and a global aggregate rather than a join.
    """
    plans = list(plans if plans is not None else catalog.wallet_plans)
    consumer = subs.select(
        F.when(F.col("status") == "active", 1).alias("c"),
        F.when((F.col("status") == "authorized") & F.col("reason").isin(*plans), 1).alias("w"),
        F.lit(None).cast("int").alias("b"),
    )
    biz = business.select(
        F.lit(None).cast("int").alias("c"),
        F.lit(None).cast("int").alias("w"),
        F.when(F.col("status") == "active", 1).alias("b"),
    )
    agg = consumer.unionByName(biz).agg(
        F.count("c").alias("consumer_active"), F.count("b").alias("business_active"), F.count("w").alias("wallet_authorized")
    )
    return agg.withColumn("total", F.col("consumer_active") + F.col("business_active") + F.col("wallet_authorized"))


def phone_countries(subs: DataFrame, prefix_table=None, catalog: Catalog = DEFAULT_CATALOG) -> DataFrame:
    """Country of each distinct non-null user id read as an international number."""
    users = subs.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    return with_phone_country(users, "user_id", "country", prefix_table, catalog)


def subscriber_country_mix(subs: DataFrame, prefix_table=None, catalog: Catalog = DEFAULT_CATALOG) -> DataFrame:
    """Distinct live subscribers and documents per country and provider.

    Distinct users are counted by first reducing to (country, provider, user_id),
    a partial aggregate, so a user holding many documents never concentrates work.
    """
    live = enrich_live(subs, prefix_table, catalog).where(F.col("user_id").isNotNull())
    per_user = live.groupBy("country", "provider", "user_id").agg(F.count(F.lit(1)).alias("docs"))
    return per_user.groupBy("country", "provider").agg(
        F.count(F.lit(1)).alias("subscribers"), F.sum("docs").cast("bigint").alias("documents")
    )
