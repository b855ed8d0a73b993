"""Revenue: wallet and card payments, plan labels, currency conversion and income reports.

Money is taken to exact cents before any sum. Conversion happens after
aggregating per currency (one multiplication per currency and month instead of one
per payment), against a rate table reduced to one row per currency and broadcast.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subsight.catalog import DEFAULT_CATALOG, Catalog
from subsight.functions.dates import as_date, day_in_range, month_start, previous_month_window, text_day
from subsight.functions.labels import one_off_product, plan_from_amount, wallet_category
from subsight.functions.money import MONEY, cents, convert, money, round_cents, sum_money
from subsight.session import Scratch
from subsight.sources.fx import local_rate_as_of, rates_by_day, usd_rates_as_of


def _text_range(col: str, start, end, include_end: bool) -> Column:
    s, e = as_date(start).isoformat(), as_date(end).isoformat()
    c = F.col(col)
    return (c >= F.lit(s)) & ((c <= F.lit(e)) if include_end else (c < F.lit(e)))


def _day_range(col: str, start, end) -> Column:
    """Whole days ``start`` to ``end`` of a text time (the text's date prefix)."""
    return day_in_range(col, text_day(col), start, end)


def wallet_payments_in_range(payments: DataFrame, start="2025-01-01", end="2025-12-31",
                             include_end_day: bool = False) -> DataFrame:
    """Wallet payments with ``start <= date_created <= end`` compared as text, any status.

    A time on the end day sorts after the bare end date, so only the bare date text
    of the end day is kept; ``include_end_day`` keeps the whole end day instead.
    """
    keep = _day_range("date_created", start, end) if include_end_day else _text_range(
        "date_created", start, end, include_end=True)
    return payments.where(keep).select(
        "date_created", "date_approved", "description", "operation_type", "status",
        cents("transaction_amount").alias("transaction_amount"),
    )


def _succeeded_in_range(payments: DataFrame, start, end, include_end_day: bool = False) -> DataFrame:
    """Succeeded card payments from ``start``; the end day is excluded unless ``include_end_day``."""
    keep = _day_range("created", start, end) if include_end_day else _text_range("created", start, end, include_end=False)
    return payments.where((F.col("status") == "succeeded") & keep)


def card_subscription_payments(payments: DataFrame, start="2025-01-01", end="2025-12-31",
                               catalog: Catalog = DEFAULT_CATALOG, include_end_day: bool = False) -> DataFrame:
    """Succeeded card payments with a descriptor, end day excluded, labelled by exact amount."""
    rows = _succeeded_in_range(payments, start, end, include_end_day).where(F.col("statement_descriptor").isNotNull())
    amount = cents("amount")
    return rows.select(
        "id", "created", "statement_descriptor", amount.alias("amount"), "currency",
        plan_from_amount(amount, catalog).alias("description"),
    )


def card_topup_payments(payments: DataFrame, start="2025-01-01", end="2025-12-31",
                        include_end_day: bool = False) -> DataFrame:
    """Succeeded card payments without a descriptor (top-ups), end day excluded."""
    rows = _succeeded_in_range(payments, start, end, include_end_day).where(F.col("statement_descriptor").isNull())
    return rows.select("id", "created", cents("amount").alias("amount"), "currency")


def convert_totals(totals: DataFrame, rates: DataFrame, amount_col: str = "amount",
                   missing: str = "keep") -> DataFrame:
    """Convert per-currency totals to dollars.

    ``totals`` has an upper-cased ``currency`` and an exact amount; ``rates`` has
    currency and usd_per_unit (one row per currency). USD keeps its amount. A
    currency without a rate (or null) is flagged ``fx_missing`` and, by ``missing``:
    ``keep`` adds its amount unconverted, ``drop`` leaves the row out, ``error``
    fails the query.
    """
    if missing not in ("keep", "drop", "error"):
        raise ValueError("missing must be 'keep', 'drop' or 'error'")
    joined = totals.join(rates, on="currency", how="left")
    is_usd = F.col("currency") == "USD"
    converted = F.when(is_usd, money(amount_col)).when(
        F.col("usd_per_unit").isNotNull(), convert(F.col(amount_col), F.col("usd_per_unit"))
    ).otherwise(money(amount_col))
    flag = F.when(is_usd, F.lit(False)).otherwise(F.col("usd_per_unit").isNull())
    out = joined.withColumn("amount_usd", converted).withColumn("fx_missing", flag).drop("usd_per_unit")
    if missing == "drop":
        out = out.where(~F.col("fx_missing"))
    elif missing == "error":
        out = out.withColumn(
            "amount_usd",
            F.when(F.col("fx_missing"), F.raise_error(F.concat(F.lit("no rate for currency "),
                                                               F.coalesce(F.col("currency"), F.lit("null")))))
            .otherwise(F.col("amount_usd")),
        )
    return out


def convert_to_usd(payments: DataFrame, quotes: DataFrame, start="2025-01-01", end="2025-12-31",
                   as_of="2025-07-15", catalog: Catalog = DEFAULT_CATALOG) -> DataFrame:
    """Succeeded card payments in a range totalled per currency and converted at one day's rate."""
    rows = _succeeded_in_range(payments, start, end)
    totals = rows.groupBy(F.upper("currency").alias("currency")).agg(sum_money("amount").alias("amount"))
    return convert_totals(totals, usd_rates_as_of(quotes, as_of, catalog)).select(
        "currency", "amount", "amount_usd", "fx_missing"
    )


def last_month_wallet_income(payments: DataFrame, as_of="2025-07-15") -> DataFrame:
    """Approved wallet income of the last full calendar month, local currency; 0 if none."""
    start, end = previous_month_window(as_of)
    rows = payments.where((F.col("status") == "approved") & _day_range("date_approved", start, end - dt.timedelta(days=1)))
    return rows.agg(F.coalesce(sum_money("transaction_amount"), F.lit(0).cast(MONEY)).alias("income"))


def _last_month_card_totals(payments: DataFrame, quotes: DataFrame, as_of, catalog: Catalog) -> DataFrame:
    start, end = previous_month_window(as_of)
    rows = payments.where((F.col("status") == "succeeded") & _day_range("created", start, end - dt.timedelta(days=1)))
    totals = rows.groupBy(F.upper("currency").alias("currency")).agg(sum_money("amount").alias("amount"))
    return convert_totals(totals, usd_rates_as_of(quotes, as_of, catalog))


def last_month_card_income(payments: DataFrame, quotes: DataFrame, as_of="2025-07-15",
                           catalog: Catalog = DEFAULT_CATALOG) -> DataFrame:
    """Succeeded card income of the last full month in dollars, converted per currency; 0 if none."""
    conv = _last_month_card_totals(payments, quotes, as_of, catalog)
    return conv.agg(F.coalesce(F.sum("amount_usd"), F.lit(0)).cast(MONEY).alias("income"))


def last_month_income_summary(wallet: DataFrame, card: DataFrame, quotes: DataFrame, as_of="2025-07-15",
                              dollar_value: Decimal | float | None = None, catalog: Catalog = DEFAULT_CATALOG) -> DataFrame:
    """Summary cards: last month's wallet income, card income in dollars and their dollar total.

    The total takes the stored official rate, or the user's own ``dollar_value`` in local currency for a dollar.
    The card income and the local rate are single values, read as scalar subqueries
    next to the one-row wallet total.
    """
    if dollar_value is not None and not dollar_value > 0:
        raise ValueError("dollar_value must be above 0")
    start, _ = previous_month_window(as_of)
    card_income = last_month_card_income(card, quotes, as_of, catalog).select(round_cents("income")).scalar()
    rate = local_rate_as_of(quotes, as_of, catalog) if dollar_value is None else F.lit(Decimal(str(dollar_value))).cast("decimal(18,8)")
    out = last_month_wallet_income(wallet, as_of).select(
        round_cents("income").alias("wallet_income"), card_income.alias("card_income"), rate.alias("local_per_usd")
    )
    total = round_cents(F.try_divide(F.col("wallet_income"), F.col("local_per_usd")) + F.col("card_income"))
    return out.select(
        F.lit(start).alias("window_start"), "wallet_income", "card_income", "local_per_usd", total.alias("total_usd")
    )


def monthly_topup_income(payments: DataFrame, quotes: DataFrame, start="2025-01-01", end="2025-12-31",
                         as_of="2025-07-15", catalog: Catalog = DEFAULT_CATALOG) -> DataFrame:
    """Top-up income per month in dollars: summed per month and currency, converted, summed."""
    rows = card_topup_payments(payments, start, end)
    month = month_start(text_day("created"))
    totals = rows.where(month.isNotNull()).groupBy(month.alias("month"), F.upper("currency").alias("currency")).agg(
        F.sum("amount").cast(MONEY).alias("amount")
    )
    conv = convert_totals(totals, usd_rates_as_of(quotes, as_of, catalog))
    return conv.groupBy("month").agg(round_cents(F.sum("amount_usd")).alias("income"))


def monthly_total_income(wallet: DataFrame, card: DataFrame, quotes: DataFrame, start="2025-01-01",
                         end="2025-12-31", as_of="2025-07-15", catalog: Catalog = DEFAULT_CATALOG,
                         approved_only: bool = False, convert_subscriptions: bool = False) -> DataFrame:
    """Monthly income in dollars: wallet (by approval month, at the official rate),
    card subscriptions (unconverted) and top-ups, with the card subtotal and total.

    The three monthly parts are stacked and pivoted by one aggregation, so a month
    present in any part keeps its key. By default wallet payments of any status with
    an approval date count and card subscription amounts are not converted;
    ``approved_only`` and ``convert_subscriptions`` change either rule.
    """
    rate = local_rate_as_of(quotes, as_of, catalog)
    w_rows = wallet_payments_in_range(wallet, start, end)
    if approved_only:
        w_rows = w_rows.where(F.col("status") == "approved")
    w_month = month_start(text_day("date_approved"))
    w = (
        w_rows.where(w_month.isNotNull())
        .groupBy(w_month.alias("month"))
        .agg(F.sum("transaction_amount").cast(MONEY).alias("local"))
        .select("month", F.lit("wallet").alias("part"), round_cents(F.try_divide(F.col("local"), rate)).alias("amount"))
    )
    subs = card_subscription_payments(card, start, end, catalog)
    if convert_subscriptions:
        per_currency = subs.groupBy(
            month_start(text_day("created")).alias("month"), F.upper("currency").alias("currency")
        ).agg(F.sum("amount").cast(MONEY).alias("amount"))
        s = convert_totals(per_currency, usd_rates_as_of(quotes, as_of, catalog)).groupBy("month").agg(
            F.sum("amount_usd").cast(MONEY).alias("amount")
        ).select("month", F.lit("subscription").alias("part"), "amount")
    else:
        s = subs.groupBy(month_start(text_day("created")).alias("month")).agg(
            F.sum("amount").cast(MONEY).alias("amount")
        ).select("month", F.lit("subscription").alias("part"), "amount")
    t = monthly_topup_income(card, quotes, start, end, as_of, catalog).select(
        "month", F.lit("topup").alias("part"), F.col("income").alias("amount")
    )
    long = w.unionByName(s).unionByName(t).where(F.col("month").isNotNull())

    def part(name: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("part") == name, F.col("amount"))), F.lit(0)).cast(MONEY).alias(
            {"wallet": "wallet_income", "subscription": "card_subscription_income", "topup": "topup_income"}[name]
        )

    wide = long.groupBy("month").agg(part("wallet"), part("subscription"), part("topup"))
    card_income = money(F.col("card_subscription_income") + F.col("topup_income"))
    return wide.withColumn("card_income", card_income).withColumn(
        "total_income", money(F.col("wallet_income") + F.col("card_income"))
    )


def _status_choice(df: DataFrame, status_choice: str | None) -> DataFrame:
    if status_choice is None or status_choice == "all":
        return df
    return df.where(F.col("status") == status_choice)


def wallet_one_off_payment_counts(payments: DataFrame, status_choice: str = "all", start="2025-01-01",
                                  end="2025-12-31", catalog: Catalog = DEFAULT_CATALOG) -> DataFrame:
    """One-off wallet payments per creation month and product."""
    rows = _status_choice(wallet_payments_in_range(payments, start, end), status_choice)
    product = one_off_product("description", catalog)
    rows = rows.where((F.col("operation_type") == catalog.wallet_one_off_operation) & product.isNotNull())
    month = month_start(text_day("date_created"))
    return rows.where(month.isNotNull()).groupBy(month.alias("month"), product.alias("product")).agg(
        F.count(F.lit(1)).alias("count")
    )


def wallet_recurring_payment_counts(payments: DataFrame, status_choice: str = "all", start="2025-01-01",
                                    end="2025-12-31", catalog: Catalog = DEFAULT_CATALOG) -> DataFrame:
    """Recurring wallet subscription payments per creation month."""
    rows = _status_choice(wallet_payments_in_range(payments, start, end), status_choice)
    rows = rows.where(F.col("operation_type") == catalog.wallet_recurring_operation)
    month = month_start(text_day("date_created"))
    return rows.where(month.isNotNull()).groupBy(month.alias("month")).agg(F.count(F.lit(1)).alias("count"))


def wallet_monthly_income(payments: DataFrame, category_choice: str = "all", start="2025-01-01",
                          end="2025-12-31", catalog: Catalog = DEFAULT_CATALOG) -> DataFrame:
    """Approved wallet income per approval month in local currency, for all or one category."""
    rows = wallet_payments_in_range(payments, start, end).where(F.col("status") == "approved")
    if category_choice is not None and category_choice != "all":
        rows = rows.where(wallet_category("description", catalog) == category_choice)
    month = month_start(text_day("date_approved"))
    return rows.where(month.isNotNull()).groupBy(month.alias("month")).agg(
        F.sum("transaction_amount").cast(MONEY).alias("income")
    )


def _monthly_card_income(rows: DataFrame, plan: str | None, catalog: Catalog) -> DataFrame:
    if plan is not None and plan != catalog.all_plans_label:
        rows = rows.where(F.col("description") == plan)
    month = month_start(text_day("created"))
    return rows.where(month.isNotNull()).groupBy(month.alias("month")).agg(
        F.sum("amount").cast(MONEY).alias("income")
    )


def business_monthly_income(payments: DataFrame, plan: str = "Total", start="2025-01-01", end="2025-12-31",
                            descriptor: str | None = None, catalog: Catalog = DEFAULT_CATALOG) -> DataFrame:
    """Business-product card income per month (business descriptor), unconverted."""
    d = descriptor if descriptor is not None else catalog.business_descriptor
    rows = card_subscription_payments(payments, start, end, catalog).where(F.col("statement_descriptor") == d)
    return _monthly_card_income(rows, plan, catalog)


def consumer_monthly_income(payments: DataFrame, plan: str = "Total", start="2025-01-01", end="2025-12-31",
                            consumer_plans_only: bool = False, catalog: Catalog = DEFAULT_CATALOG) -> DataFrame:
    """Consumer card subscription income per month, unconverted.

    By default this keeps the long-standing report's rule, which excludes payments
    whose *descriptor* is the top-up label; as that label only ever appears in the
    plan description, business and unmatched payments stay in. ``consumer_plans_only``
    instead drops business and unmatched payments.
    """
    rows = card_subscription_payments(payments, start, end, catalog)
    rows = rows.where(~F.col("statement_descriptor").eqNullSafe(catalog.topup_label))
    if consumer_plans_only:
        rows = rows.where((F.col("statement_descriptor") != catalog.business_descriptor)
                          & (F.col("description") != catalog.topup_label))
    return _monthly_card_income(rows, plan, catalog)


def card_income_by_plan(payments: DataFrame, start="2025-01-01", end="2025-12-31",
                        catalog: Catalog = DEFAULT_CATALOG) -> DataFrame:
    """Succeeded card subscription income per month, plan label and currency."""
    rows = card_subscription_payments(payments, start, end, catalog)
    month = month_start(text_day("created"))
    return rows.where(month.isNotNull()).groupBy(
        month.alias("month"), "description", F.upper("currency").alias("currency")
    ).agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").cast(MONEY).alias("income"))


def card_income_usd_asof(payments: DataFrame, quotes: DataFrame, start="2025-01-01", end="2025-12-31",
                         catalog: Catalog = DEFAULT_CATALOG) -> DataFrame:
    """Monthly succeeded card income in dollars, each payment at the rate of its own day.

    The as-of join becomes an equi-join on (currency, day) against a table of daily rates,
    which is broadcast and never grows with the payment volume.
    """
    day = text_day("created")
    rates, last_day = rates_by_day(quotes, catalog)
    rates = F.broadcast(rates.where(F.col("endpoint") == "pair").drop("endpoint"))
    rows = payments.where((F.col("status") == "succeeded") & day_in_range("created", day, start, end)).select(
        day.alias("day"), F.upper("currency").alias("priced_in"), cents("amount").alias("amount")
    )
    joined = rows.withColumn("rate_day", F.least("day", last_day)).join(rates, ["priced_in", "rate_day"], "left")
    as_is = F.col("priced_in").eqNullSafe("USD") | F.col("rate").isNull()
    usd = F.when(as_is, F.col("amount")).otherwise(convert(F.col("amount"), F.col("rate")))
    unconverted = ~F.col("priced_in").eqNullSafe("USD") & F.col("rate").isNull()
    return joined.groupBy(month_start("day").alias("month")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum(usd).cast(MONEY).alias("income_usd"),
        F.count_if(unconverted).cast("bigint").alias("unconverted_payments"),
    )


def stored_rate_provider(quotes: DataFrame, catalog: Catalog = DEFAULT_CATALOG) -> Callable[[str], Decimal | None]:
    """A rate provider answering with the newest usable stored quote of a currency; it stands in for a live rate service."""
    from subsight.sources.fx import parse_quotes

    pairs = parse_quotes(quotes, catalog).where("endpoint = 'pair' and length(currency) = 3")
    latest = pairs.groupBy("currency").agg(F.max(F.struct("fetched_at", "quote_id", "rate"))["rate"].alias("rate"))
    return {r["currency"]: r["rate"] for r in latest.collect()}.get


def live_fx_conversion(payments: DataFrame, provider: Callable[[str], Decimal | float | None], start="2025-01-01", end="2025-12-31") -> DataFrame:
    """Succeeded card payments per currency converted with rates asked for at run time.

    ``provider`` answers a currency code with dollars per unit, or with nothing. It is asked once for
    each currency with payments, never for dollars; only three-letter codes are asked for, which
    bounds their number. Where it has no answer or fails, the amount stays as it is and is flagged.
    """
    spark = payments.sparkSession
    totals = Scratch(spark).store(_succeeded_in_range(payments, start, end).groupBy(F.upper("currency").alias("currency")).agg(
        sum_money("amount").alias("amount")), "totals")
    rates = [("USD", Decimal(1))]
    for (code,) in totals.select("currency").where("currency rlike '^[A-Z]{3}\\\\z' and currency != 'USD'").collect():
        try:
            rate = provider(code)
        except Exception as failure:
            logging.getLogger(__name__).warning("no rate for %s: %s", code, failure)
            continue
        if rate is not None:
            rates.append((code, Decimal(str(rate))))
    known = F.broadcast(spark.createDataFrame(rates, "currency string, usd_per_unit decimal(18,8)"))
    return convert_totals(totals, known).join(known, "currency", "left").select(
        "currency", "amount", F.col("usd_per_unit").alias("rate"), "amount_usd", "fx_missing")
