"""Jobs over the current subscription base, revenue, checkouts and onboarding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subsight.operators import checkout as C
from subsight.operators import onboarding as O
from subsight.operators import revenue as R
from subsight.operators import subscriptions as S
from subsight.plans.common import output_path, table
from subsight.sources.snapshot import write_version

START, END, AS_OF = "2025-01-01", "2025-12-31", "2025-07-15"


# Current base ---------------------------------------------------------------

def live_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    """Consumer documents neither cancelled nor flagged, with their start day."""
    return S.live_subscriptions(table(spark, root, "subscriptions"))


def active_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    """Consumer documents in the active status group."""
    return S.active_subscriptions(table(spark, root, "subscriptions"))


def active_by_provider_country(spark: SparkSession, root: str) -> DataFrame:
    """Active live subscriptions per provider and subscriber country."""
    return S.active_by_provider_country(table(spark, root, "subscriptions"))


def troubled_by_status_country(spark: SparkSession, root: str) -> DataFrame:
    """Live subscriptions in payment trouble per status and subscriber country."""
    return S.troubled_by_status_country(table(spark, root, "subscriptions"))


def subscription_counts(spark: SparkSession, root: str) -> DataFrame:
    """Live subscriptions per start month, country and provider."""
    return S.subscription_counts(table(spark, root, "subscriptions"), grain="month")


def refresh_subscription_cells(spark: SparkSession, root: str) -> DataFrame:
    """Store the live subscriptions' counts by day and all dimensions, from which any choice of them can be counted."""
    cells = S.subscription_cells(table(spark, root, "subscriptions"))
    return write_version(cells, output_path(spark, root, "subscription_cells"))


def stored_subscription_counts(spark: SparkSession, root: str) -> DataFrame:
    """Live subscriptions per start day, status and provider, counted from the stored cells."""
    return S.counts_of_cells(refresh_subscription_cells(spark, root), grain="day", status="all", country=None)


def wallet_active_by_plan(spark: SparkSession, root: str) -> DataFrame:
    """Authorized wallet subscriptions per listed plan."""
    return S.wallet_active_by_plan(table(spark, root, "subscriptions"))


def active_subscription_summary(spark: SparkSession, root: str) -> DataFrame:
    """Summary-card counts of active subscriptions across products and providers."""
    return S.active_subscription_summary(table(spark, root, "subscriptions"), table(spark, root, "business_subscriptions"))


def phone_country(spark: SparkSession, root: str) -> DataFrame:
    """Country of each distinct subscriber number."""
    return S.phone_countries(table(spark, root, "subscriptions"))


def subscriber_country_mix(spark: SparkSession, root: str) -> DataFrame:
    """Distinct live subscribers and documents per country and provider."""
    return S.subscriber_country_mix(table(spark, root, "subscriptions"))


# Revenue --------------------------------------------------------------------

def wallet_payments_in_range(spark: SparkSession, root: str) -> DataFrame:
    """Wallet payments created in 2025, any status."""
    return R.wallet_payments_in_range(table(spark, root, "wallet_payments"), START, END)


def card_subscription_payments(spark: SparkSession, root: str) -> DataFrame:
    """Succeeded card subscription payments of 2025 labelled with their plan."""
    return R.card_subscription_payments(table(spark, root, "card_payments"), START, END)


def card_topup_payments(spark: SparkSession, root: str) -> DataFrame:
    """Succeeded card top-ups of 2025."""
    return R.card_topup_payments(table(spark, root, "card_payments"), START, END)


def convert_to_usd(spark: SparkSession, root: str) -> DataFrame:
    """Succeeded card income of 2025 per currency, converted at the mid-July rate."""
    return R.convert_to_usd(table(spark, root, "card_payments"), table(spark, root, "fx_quotes"), START, END, AS_OF)


def last_month_wallet_income(spark: SparkSession, root: str) -> DataFrame:
    """Approved wallet income of the last full month before mid-July 2025."""
    return R.last_month_wallet_income(table(spark, root, "wallet_payments"), AS_OF)


def last_month_card_income(spark: SparkSession, root: str) -> DataFrame:
    """Succeeded card income in dollars of the last full month before mid-July 2025."""
    return R.last_month_card_income(table(spark, root, "card_payments"), table(spark, root, "fx_quotes"), AS_OF)


def last_month_income_summary(spark: SparkSession, root: str) -> DataFrame:
    """Summary-card income figures for the last full month."""
    return R.last_month_income_summary(
        table(spark, root, "wallet_payments"), table(spark, root, "card_payments"), table(spark, root, "fx_quotes"), AS_OF
    )


def monthly_topup_income(spark: SparkSession, root: str) -> DataFrame:
    """Card top-up income per month of 2025 in dollars."""
    return R.monthly_topup_income(table(spark, root, "card_payments"), table(spark, root, "fx_quotes"), START, END, AS_OF)


def monthly_total_income(spark: SparkSession, root: str) -> DataFrame:
    """Monthly income in dollars across wallet, card subscriptions and top-ups."""
    return R.monthly_total_income(
        table(spark, root, "wallet_payments"), table(spark, root, "card_payments"), table(spark, root, "fx_quotes"),
        START, END, AS_OF,
    )


def wallet_one_off_payment_counts(spark: SparkSession, root: str) -> DataFrame:
    """One-off wallet payments per month and product."""
    return R.wallet_one_off_payment_counts(table(spark, root, "wallet_payments"), "all", START, END)


def wallet_recurring_payment_counts(spark: SparkSession, root: str) -> DataFrame:
    """Recurring wallet payments per month."""
    return R.wallet_recurring_payment_counts(table(spark, root, "wallet_payments"), "all", START, END)


def wallet_monthly_income(spark: SparkSession, root: str) -> DataFrame:
    """Approved wallet income per approval month, local currency."""
    return R.wallet_monthly_income(table(spark, root, "wallet_payments"), "all", START, END)


def business_monthly_income(spark: SparkSession, root: str) -> DataFrame:
    """Business-product card income per month."""
    return R.business_monthly_income(table(spark, root, "card_payments"), "Total", START, END)


def consumer_monthly_income(spark: SparkSession, root: str) -> DataFrame:
    """Consumer card subscription income per month."""
    return R.consumer_monthly_income(table(spark, root, "card_payments"), "Total", START, END)


def live_fx_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Currency totals converted with rates asked for at run time.

    The provider here answers from the newest stored rate replies; a deployment
    passes its own provider (for example a client of its rate service) to
    ``revenue.live_fx_conversion``.
    """
    quotes = table(spark, root, "fx_quotes")
    return R.live_fx_conversion(table(spark, root, "card_payments"), R.stored_rate_provider(quotes), START, END)


def summary_cards(spark: SparkSession, root: str, as_of: str = AS_OF, dollar_value: float | None = 1250) -> DataFrame:
    """All summary cards in one row: active subscriptions, last month's income, and its dollar total at the user's own rate."""
    active = S.active_subscription_summary(table(spark, root, "subscriptions"), table(spark, root, "business_subscriptions"))
    income = R.last_month_income_summary(
        table(spark, root, "wallet_payments"), table(spark, root, "card_payments"), table(spark, root, "fx_quotes"), as_of, dollar_value)
    figures = income.select(F.struct("wallet_income", "card_income", F.col("local_per_usd").alias("dollar_value"), "total_usd")).scalar()
    return active.withColumnRenamed("total", "total_active").withColumn("figures", figures).select(
        "consumer_active", "business_active", "wallet_authorized", "total_active", "figures.*")


def card_income_by_plan(spark: SparkSession, root: str) -> DataFrame:
    """Card subscription income per month, plan and currency."""
    return R.card_income_by_plan(table(spark, root, "card_payments"), START, END)


def card_income_usd_asof(spark: SparkSession, root: str) -> DataFrame:
    """Monthly card income in dollars at each payment's own day's rate."""
    return R.card_income_usd_asof(table(spark, root, "card_payments"), table(spark, root, "fx_quotes"), START, END)


# Checkout funnel ------------------------------------------------------------

def _sessions(spark: SparkSession, root: str) -> DataFrame:
    return C.flatten_checkouts(table(spark, root, "expired_checkouts"))


def emailed_checkouts(spark: SparkSession, root: str) -> DataFrame:
    """Expired checkout sessions that left an email, business sessions excluded."""
    return C.emailed_checkouts(_sessions(spark, root))


def checkout_conversions(spark: SparkSession, root: str) -> DataFrame:
    """Emailed checkouts followed by an active subscription of the same customer."""
    return C.checkout_conversions(_sessions(spark, root), table(spark, root, "card_subscriptions"))


def checkout_funnel_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Checkout funnel counts per stage and country."""
    return C.checkout_funnel_by_country(_sessions(spark, root), table(spark, root, "card_subscriptions"))


def checkout_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Checkout funnel counts per stage over all countries."""
    return C.checkout_funnel(_sessions(spark, root), table(spark, root, "card_subscriptions"))


def expired_checkouts_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Expired checkout sessions per country."""
    return C.expired_checkouts_by_country(_sessions(spark, root))


def expired_checkouts_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Expired checkout sessions per day and country."""
    return C.expired_checkouts_per_day(_sessions(spark, root))


# Onboarding -----------------------------------------------------------------

def onboarding_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Every answer to the role question with count and percentage."""
    return O.onboarding_distribution(table(spark, root, "onboardings"), "role")


def onboarding_report(spark: SparkSession, root: str) -> DataFrame:
    """Top role answers plus a remainder row, as the survey chart shows them."""
    return O.onboarding_top_answers(table(spark, root, "onboardings"), "role", 7)


def phone_number_validation(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct subscriber number and web-checkout number with its country and validity.

    Numbers are reduced to distinct values per source before the lookups, so each
    number is checked once however many documents or sessions carry it.
    """
    from pyspark.sql import functions as F

    from subsight.functions.geo import with_number_validity

    subs = table(spark, root, "subscriptions").where(F.col("user_id").isNotNull()).select(
        F.lit("subscriber").alias("source"), F.col("user_id").alias("written"),
        F.concat(F.lit("+"), F.col("user_id")).alias("number"),
    )
    ref = F.col("fields.client_reference_id")
    checkouts = table(spark, root, "expired_checkouts").where(F.substring(ref, 1, 1) == "w").select(
        F.lit("checkout").alias("source"), ref.alias("written"), F.concat(F.lit("+"), F.substring(ref, F.lit(2), F.length(ref))).alias("number"),
    )
    numbers = subs.unionByName(checkouts).distinct()
    return with_number_validity(numbers, F.col("number")).select(
        "source", "written", "number", "country", "calling_code", "national_length", "valid"
    )


def checkout_followup_list(spark: SparkSession, root: str) -> DataFrame:
    """Email addresses to write to after an expired checkout, written as a table."""
    sessions = C.flatten_checkouts(table(spark, root, "expired_checkouts"))
    people = C.checkout_followup_list(sessions, table(spark, root, "card_subscriptions"))
    return write_version(people, output_path(spark, root, "checkout_followup_list"))
