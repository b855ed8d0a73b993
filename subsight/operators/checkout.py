"""Expired checkout sessions: flattening, countries and the conversion funnel.

A session converts when the same card customer later holds an active
subscription. Instead of a range join, the subscription side is first reduced to
each customer's newest active subscription (a partial ``max`` of a struct, one row
per customer): a session converts exactly when that newest subscription started
strictly after it, and that subscription is the one reported. The remaining join
is a plain equi-join on customer with no fan-out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subsight.catalog import DEFAULT_CATALOG, Catalog
from subsight.functions.dates import text_day
from subsight.functions.geo import with_checkout_country

#: Customers that the sketch of busy ones returns; any other has under a thousandth of the sessions.
BUSIEST = 1000
#: Sessions of one customer that are joined in one place.
SHARE_SESSIONS = 100_000


def flatten_checkouts(records: DataFrame, prefix_table=None, catalog: Catalog = DEFAULT_CATALOG) -> DataFrame:
    """Checkout records lifted out of their ``fields`` envelope, with a country per session."""
    f = F.col("fields")
    flat = records.select(
        F.col("id").alias("session_id"),
        f.getField("client_reference_id").alias("client_reference_id"),
        f.getField("customer email").alias("customer_email"),
        f.getField("customer ID").alias("customer_id"),
        f.getField("created").alias("created"),
        f.getField("Created (date)").alias("created_date"),
    )
    return with_checkout_country(flat, "client_reference_id", "country", prefix_table, catalog)


def left_email(catalog: Catalog = DEFAULT_CATALOG) -> Column:
    """Whether a session left an email and is not from the business product (null country passes)."""
    return F.col("customer_email").isNotNull() & ~F.col("country").eqNullSafe(catalog.business_country)


def emailed_checkouts(sessions: DataFrame, catalog: Catalog = DEFAULT_CATALOG) -> DataFrame:
    """Sessions that left an email and are not from the business product."""
    return sessions.where(left_email(catalog)).select("session_id", "customer_id", "created", "country")


def newest_active_subscription(card_subs: DataFrame) -> DataFrame:
    """Per customer, the active subscription with the largest created (ties: largest id)."""
    return (
        card_subs.where((F.col("status") == "active") & F.col("customer").isNotNull() & F.col("created").isNotNull())
        .groupBy("customer")
        .agg(F.max(F.struct("created", "id")).alias("s"))
        .select(F.col("customer").alias("customer_id"), F.col("s.id").alias("sub_id"),
                F.col("s.created").alias("sub_created"))
    )


def customer_shares(sessions: DataFrame, share_sessions: int = SHARE_SESSIONS) -> DataFrame:
    """customer_id, shares: into how many shares to split each busy customer's sessions, so that none has many more than others.

    A heavy-hitter sketch finds the busiest customers in one pass; its size does not grow with the data.
    """
    busiest = sessions.where("customer_id is not null").agg(F.expr(f"approx_top_k(customer_id, {BUSIEST})").alias("top")).select(F.inline("top"))
    shares = F.ceil(F.col("count") / share_sessions).cast("int")
    return busiest.select(F.col("item").alias("customer_id"), shares.alias("shares")).where("shares > 1")


def with_newest_subscription(sessions: DataFrame, card_subs: DataFrame, how: str, share_sessions: int = SHARE_SESSIONS) -> DataFrame:
    """``sessions`` joined with their customer's newest active subscription.

    The sessions of a busy customer are dealt into shares, each with a copy of the customer's one
    subscription, so they don't meet in one task. All others are joined as they are.
    """
    shares = F.broadcast(customer_shares(sessions, share_sessions))
    count = F.coalesce("shares", F.lit(1))
    copies = newest_active_subscription(card_subs).join(shares, "customer_id", "left").withColumn("share", F.explode(F.sequence(F.lit(0), count - 1)))
    dealt = sessions.join(shares, "customer_id", "left").withColumn("share", F.pmod(F.xxhash64("session_id"), count).cast("int"))
    return dealt.drop("shares").join(copies.drop("shares"), ["customer_id", "share"], how).drop("share")


def checkout_conversions(sessions: DataFrame, card_subs: DataFrame, catalog: Catalog = DEFAULT_CATALOG) -> DataFrame:
    """Emailed sessions followed by an active subscription of the same customer."""
    emailed = emailed_checkouts(sessions, catalog).where(F.col("customer_id").isNotNull())
    joined = with_newest_subscription(emailed, card_subs, "inner").where(F.col("sub_created") > F.col("created"))
    return joined.select("session_id", "customer_id", "country", "created", "sub_id", "sub_created")


def checkout_funnel_by_country(sessions: DataFrame, card_subs: DataFrame,
                               catalog: Catalog = DEFAULT_CATALOG) -> DataFrame:
    """Per country and stage: expired sessions, emailed, subscribed (non-zero rows only).

    Only sessions that can have led to a subscription are joined to the reduced subscription
    side; the others, many without a customer, are counted as they are.
    """
    known = sessions.where(F.col("country").isNotNull()).withColumn("emailed", left_email(catalog))
    may_subscribe = F.col("emailed") & F.col("customer_id").isNotNull() & F.col("created").isNotNull()
    joined = with_newest_subscription(known.where(may_subscribe), card_subs, "left").select(
        "country", "emailed", (F.col("sub_created") > F.col("created")).alias("subscribed")
    )
    others = known.where(~F.coalesce(may_subscribe, F.lit(False))).select("country", "emailed", F.lit(False).alias("subscribed"))
    tagged = joined.unionByName(others)
    per_country = tagged.groupBy("country").agg(
        F.count(F.lit(1)).alias("s1"),
        F.count_if("emailed").cast("bigint").alias("s2"),
        F.count_if(F.coalesce("subscribed", F.lit(False))).cast("bigint").alias("s3"),
    )
    stages = F.array(*[
        F.struct(F.lit(name).alias("stage"), F.col(f"s{i}").alias("count"))
        for i, name in enumerate(catalog.funnel_stages, start=1)
    ])
    return per_country.select("country", F.inline(stages)).where(F.col("count") > 0).select("stage", "country", "count")


def checkout_funnel(sessions: DataFrame, card_subs: DataFrame, catalog: Catalog = DEFAULT_CATALOG) -> DataFrame:
    """Funnel stage totals over all countries, in funnel order, non-zero stages only."""
    by_country = checkout_funnel_by_country(sessions, card_subs, catalog)
    order = {name: i for i, name in enumerate(catalog.funnel_stages, start=1)}
    pos = F.try_element_at(
        F.map_from_arrays(F.array(*[F.lit(k) for k in order]), F.array(*[F.lit(v) for v in order.values()])),
        F.col("stage"),
    )
    return by_country.groupBy("stage").agg(F.sum("count").cast("bigint").alias("count")).select(
        pos.cast("int").alias("position"), "stage", "count"
    )


def expired_checkouts_by_country(sessions: DataFrame) -> DataFrame:
    """Sessions per non-null country."""
    return sessions.where(F.col("country").isNotNull()).groupBy("country").agg(F.count(F.lit(1)).alias("count"))


def expired_checkouts_per_day(sessions: DataFrame) -> DataFrame:
    """Sessions per day (from the session's date text) and non-null country."""
    day = text_day("created_date")
    return (
        sessions.where(F.col("country").isNotNull() & day.isNotNull())
        .groupBy(day.alias("day"), "country")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def checkout_followup_list(sessions: DataFrame, card_subs: DataFrame, catalog: Catalog = DEFAULT_CATALOG) -> DataFrame:
    """One row for each email address to write to: its sessions, and the last of them.

    Case and outer blanks of an address don't matter. Addresses are left out if a customer of any of
    their sessions has an active subscription. Sessions are first reduced to one row per address and
    customer, so neither a busy address nor a busy customer gathers its sessions in one task.
    """
    email = F.lower(F.trim("customer_email"))
    last = F.max(F.struct("created", "session_id", "country"))
    each = sessions.where(left_email(catalog) & (email != "")).groupBy(email.alias("email"), "customer_id").agg(
        F.count(F.lit(1)).alias("sessions"), last.alias("last"))
    active = card_subs.where((F.col("status") == "active") & F.col("customer").isNotNull()).select(F.col("customer").alias("customer_id")).distinct()
    subscribed = each.where(F.col("customer_id").isNotNull()).join(active, "customer_id", "left_semi").select("email").distinct()
    per_email = each.groupBy("email").agg(F.sum("sessions").cast("bigint").alias("sessions"), F.max("last").alias("last"))
    return per_email.join(subscribed, "email", "left_anti").select(
        "email", "sessions", F.col("last.session_id").alias("last_session_id"), F.col("last.created").alias("last_created"),
        F.col("last.country").alias("country"))
