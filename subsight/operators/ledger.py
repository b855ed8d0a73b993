"""The income ledger: every payment that brought money in, in dollars of its own day.

Reports on customers build on it: what moved recurring revenue from month to month, and
what a customer has paid since the first payment. Both first reduce payments to one row per
customer and month, with map-side combine. A customer has no more such rows than there are
months, so windows over a customer stay small however often one customer pays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subsight.catalog import DEFAULT_CATALOG, Catalog
from subsight.functions.dates import as_date, month_start, text_day
from subsight.functions.labels import plan_from_amount, wallet_category
from subsight.functions.money import MONEY, cents, convert, convert_back, round_cents
from subsight.sources.fx import rates_by_day

LEDGER_COLUMNS = ("source", "payment_id", "day", "customer_id", "product", "currency", "amount", "amount_usd", "fx_missing")


def card_receipts(payments: DataFrame, catalog: Catalog = DEFAULT_CATALOG) -> DataFrame:
    """Succeeded card payments in the ledger's columns, with the text of their time and what prices them."""
    currency, amount = F.upper("currency"), cents("amount")
    product = F.when(F.col("statement_descriptor").isNull(), F.lit(catalog.topup_label)).otherwise(plan_from_amount(amount, catalog))
    return payments.where(F.col("status") == "succeeded").select(
        F.lit("card").alias("source"), F.col("id").cast("string").alias("payment_id"), F.col("created").alias("paid_at"),
        F.col("customer").alias("customer_id"), product.alias("product"), currency.alias("currency"), amount.alias("amount"),
        F.lit("pair").alias("endpoint"), currency.alias("priced_in"),
    )


def wallet_receipts(payments: DataFrame, catalog: Catalog = DEFAULT_CATALOG) -> DataFrame:
    """Approved wallet payments in the same columns; they are always in local money."""
    return payments.where(F.col("status") == "approved").select(
        F.lit("wallet").alias("source"), F.col("id").cast("string").alias("payment_id"), F.col("date_approved").alias("paid_at"),
        F.lit(None).cast("string").alias("customer_id"), wallet_category("description", catalog).alias("product"),
        F.upper("currency_id").alias("currency"), cents("transaction_amount").alias("amount"),
        F.lit("official").alias("endpoint"), F.lit(catalog.local_rate_currency).alias("priced_in"),
    )


def undated_receipts(receipts: DataFrame) -> DataFrame:
    """Payments that can't enter the ledger for want of a valid day, with the reason."""
    reason = F.when(F.col("paid_at").isNull(), F.lit("missing date")).otherwise(F.lit("unusable date"))
    return receipts.where(text_day("paid_at").isNull()).select(
        "source", "payment_id", "paid_at", "customer_id", "product", "currency", "amount", reason.alias("reason"))


def income_ledger(receipts: DataFrame, quotes: DataFrame, catalog: Catalog = DEFAULT_CATALOG) -> DataFrame:
    """Receipts with a valid day, each converted to dollars at the rate of that day.

    The table of daily rates grows with the time the rate services have been in use, not with
    payments, so it is broadcast. Without a rate the amount stays as it is, and is flagged.
    """
    rates, last_day = rates_by_day(quotes, catalog)
    dated = receipts.withColumn("day", text_day("paid_at")).where(F.col("day").isNotNull())
    priced = dated.withColumn("rate_day", F.least("day", last_day)).join(F.broadcast(rates), ["endpoint", "priced_in", "rate_day"], "left")
    dollars = (F.col("source") == "card") & F.col("currency").eqNullSafe("USD")
    known = F.col("rate").isNotNull()
    amount_usd = (
        F.when(dollars | ~known, F.col("amount"))
        .when(F.col("source") == "card", convert(F.col("amount"), F.col("rate")))
        .otherwise(convert_back(F.col("amount"), F.col("rate")))
    )
    return priced.withColumns({"amount_usd": amount_usd, "fx_missing": ~dollars & ~known}).select(*LEDGER_COLUMNS)


def _total(amount: Column | str) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY)


def monthly_revenue_movement(ledger: DataFrame, start="2025-01-01", end="2025-12-31", catalog: Catalog = DEFAULT_CATALOG) -> DataFrame:
    """What new, returning, growing, shrinking and lost customers changed in each month's recurring card revenue.

    A yearly plan's payment counts a twelfth in each of twelve months. A customer's month is
    compared with the customer's last month that had revenue: it tells the kind of change in that
    month and, where the next month has none, the loss in the next.
    """
    first, last = as_date(start).replace(day=1), as_date(end).replace(day=1)
    recurring = ledger.where((F.col("source") == "card") & F.col("customer_id").isNotNull() & (F.col("product") != catalog.topup_label))
    yearly = F.lit(False)
    for mark in catalog.yearly_plan_marks:
        yearly = yearly | F.col("product").contains(mark)
    paid = recurring.select(
        "customer_id", month_start("day").alias("month"), F.when(yearly, 12).otherwise(1).alias("months"), "amount_usd"
    ).select("customer_id", "month", "months", round_cents(F.col("amount_usd") / F.col("months")).alias("part"))
    parts = paid.groupBy("customer_id", "month", "months").agg(F.sum("part").alias("part"))
    revenue = (
        parts.select("customer_id", "part", F.explode(F.expr("transform(sequence(0, months - 1), k -> add_months(month, k))")).alias("month"))
        .where(F.col("month") <= F.lit(last))
        .groupBy("customer_id", "month").agg(F.sum("part").cast(MONEY).alias("now")).where("now != 0")
    )
    order = Window.partitionBy("customer_id").orderBy("month")
    seen = revenue.select(
        "month", "now", F.lag("month").over(order).alias("earlier"), F.lag("now").over(order).alias("before"), F.lead("month").over(order).alias("later")
    )
    follows = F.col("earlier") == F.add_months("month", -1)
    change, zero = F.col("now") - F.col("before"), F.lit(0).cast(MONEY)
    here = F.struct(
        F.col("month").alias("month"), zero.alias("opening"),
        F.when(F.col("earlier").isNull(), F.col("now")).alias("new_revenue"),
        F.when(~follows, F.col("now")).alias("returning_revenue"),
        F.when(follows & (change > 0), change).cast(MONEY).alias("expansion"),
        F.when(follows & (change < 0), -change).cast(MONEY).alias("contraction"),
        zero.alias("lost"), F.col("now").alias("closing"),
    )
    goes_on = F.coalesce(F.col("later") == F.add_months("month", 1), F.lit(False))
    after = F.struct(
        F.add_months("month", 1).alias("month"), F.col("now").alias("opening"), *[zero.alias(c) for c in ("new_revenue", "returning_revenue", "expansion", "contraction")],
        F.when(~goes_on, F.col("now")).alias("lost"), zero.alias("closing"),
    )
    moves = seen.select(F.inline(F.array(here, after)))
    figures = [c for c in moves.columns if c != "month"]
    months = ledger.sparkSession.range(1).select(F.explode(F.expr(f"sequence(date'{first}', date'{last}', interval 1 month)")).alias("month"))
    summed = moves.where(F.col("month").between(F.lit(first), F.lit(last))).groupBy("month").agg(*[_total(c).alias(c) for c in figures])
    return months.join(summed, "month", "left").select("month", *[F.coalesce(F.col(c), zero).alias(c) for c in figures])


def cohort_lifetime_value(ledger: DataFrame, end="2025-12-31") -> DataFrame:
    """What card customers have paid, by month of first payment and months since, up to ``end``."""
    last = as_date(end)
    paid = ledger.where((F.col("source") == "card") & F.col("customer_id").isNotNull() & (F.col("day") <= F.lit(last)))
    monthly = paid.groupBy("customer_id", month_start("day").alias("month")).agg(_total("amount_usd").alias("income"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    by_month = monthly.withColumn("cohort_month", first).groupBy("cohort_month", "month").agg(
        F.sum("income").alias("income"), F.count_if(F.col("month") == F.col("cohort_month")).alias("started"))
    cohorts = by_month.where("started > 0").select("cohort_month", F.col("started").cast("bigint").alias("customers"))
    months = F.sequence("cohort_month", F.lit(last.replace(day=1)), F.expr("interval 1 month"))
    grid = cohorts.select("cohort_month", "customers", F.posexplode(months).alias("months_since", "month"))
    so_far = Window.partitionBy("cohort_month").orderBy("months_since").rowsBetween(Window.unboundedPreceding, 0)
    filled = grid.join(by_month.drop("started"), ["cohort_month", "month"], "left").withColumn("income_usd", F.coalesce("income", F.lit(0)).cast(MONEY))
    return filled.withColumn("cumulative_usd", F.sum("income_usd").over(so_far).cast(MONEY)).select(
        "cohort_month", "months_since", "customers", "income_usd", "cumulative_usd",
        (F.col("cumulative_usd").cast("double") / F.col("customers")).alias("usd_per_customer"),
    )
