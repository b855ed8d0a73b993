"""Jobs over the income ledger: the ledger itself, revenue movement and customer value."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subsight.functions.dates import as_date, day_in_range, month_start, text_day
from subsight.operators import ledger as G
from subsight.plans.common import output_path, table
from subsight.sources.snapshot import entries, newest_version, read_version, write_version


def receipts(spark: SparkSession, root: str) -> DataFrame:
    """Wallet and card payments that brought money in."""
    return G.card_receipts(table(spark, root, "card_payments")).unionByName(G.wallet_receipts(table(spark, root, "wallet_payments")))


def income_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The ledger of all payments received, written by month; those without a valid day are written apart."""
    rows = receipts(spark, root)
    write_version(G.undated_receipts(rows), output_path(spark, root, "undated_receipts"))
    ledger = G.income_ledger(rows, table(spark, root, "fx_quotes")).withColumn("month", month_start("day"))
    return write_version(ledger.hint("rebalance", "month"), output_path(spark, root, "income_ledger"), ["month"]).drop("month")


def _redone_months(spark: SparkSession, root: str) -> str:
    """Where months computed anew since the last full run are kept, a table each."""
    whole = newest_version(spark, output_path(spark, root, "income_ledger"))
    if whole is None:
        raise FileNotFoundError("the ledger has not been written yet")
    return whole.replace("/version-", "/redone-")


def refresh_ledger_month(spark: SparkSession, root: str, month: str | dt.date) -> DataFrame:
    """Compute one month of the written ledger anew and replace that month only."""
    first = as_date(month).replace(day=1)
    last = (first + dt.timedelta(days=31)).replace(day=1) - dt.timedelta(days=1)
    rows = receipts(spark, root).where(day_in_range("paid_at", text_day("paid_at"), first, last))
    return write_version(G.income_ledger(rows, table(spark, root, "fx_quotes")), f"{_redone_months(spark, root)}/{first}")


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The written ledger, with the newest state of every month."""
    folder = _redone_months(spark, root)
    redone = {m: v for m in entries(spark, folder) if (v := newest_version(spark, f"{folder}/{m}"))}
    ledger = read_version(spark, output_path(spark, root, "income_ledger"))
    kept = ledger.where(~F.col("month").cast("string").isin(*redone)).drop("month")
    return kept.unionByName(spark.read.schema(kept.schema).parquet(*redone.values())) if redone else kept


def _card_ledger(spark: SparkSession, root: str) -> DataFrame:
    return G.income_ledger(G.card_receipts(table(spark, root, "card_payments")).where(F.col("customer_id").isNotNull()), table(spark, root, "fx_quotes"))


def monthly_revenue_movement(spark: SparkSession, root: str) -> DataFrame:
    """What changed recurring card revenue in each month of 2025."""
    return G.monthly_revenue_movement(_card_ledger(spark, root), "2025-01-01", "2025-12-31")


def cohort_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    """What card customers have paid by the end of 2025, by month of first payment."""
    return G.cohort_lifetime_value(_card_ledger(spark, root), "2025-12-31")
