"""Failed card payments and their recovery.

Each failed payment is classified by outcome, then reported by month of failure,
month of recovery, decline reason and subscription status. Amounts are summed as
exact cents in whatever currency they were charged (the export does not convert).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from subsight.catalog import DEFAULT_CATALOG, Catalog
from subsight.functions.dates import month_start, text_day
from subsight.functions.labels import recovery_status
from subsight.functions.money import MONEY, cents, percentage, sum_money
from subsight.operators.reporting import report_page, share_within, stacked_totals, with_positions

RECOVERED, NOT_RECOVERED, IN_RECOVERY = "Recovered", "Not recovered", "In recovery"


def classify(failed: DataFrame) -> DataFrame:
    """Adds ``recovery_status`` to every failed payment."""
    return failed.withColumn("recovery_status", recovery_status())


def failed_amount_by_recovery_status(failed: DataFrame) -> DataFrame:
    """Failed amount and payments per month of failure and recovery status."""
    month = month_start(text_day("initial_payment_failed_at"))
    rows = failed.select(month.alias("month"), recovery_status().alias("recovery_status"), "initial_failed_amount")
    return rows.where(F.col("month").isNotNull()).groupBy("month", "recovery_status").agg(
        sum_money("initial_failed_amount").alias("failed_amount"), F.count(F.lit(1)).alias("payments")
    )


def recovered_amount_by_method(failed: DataFrame) -> DataFrame:
    """Recovered money per month of *recovery* and method (recovered payments only)."""
    month = month_start(text_day("recovered_at"))
    rows = failed.where(
        (recovery_status() == RECOVERED) & F.col("recovery_method").isNotNull() & month.isNotNull()
    )
    return rows.groupBy(month.alias("month"), "recovery_method").agg(
        sum_money("recovered_amount").alias("recovered_amount"), F.count(F.lit(1)).alias("payments")
    )


def recovery_method_stacked_totals(failed: DataFrame) -> DataFrame:
    """Recovered amount per month and method plus one total row per month."""
    totals = stacked_totals(recovered_amount_by_method(failed), "month", "recovery_method", "recovered_amount", "payments")
    return totals.withColumn("recovered_amount", F.col("recovered_amount").cast(MONEY))


def top_reasons(failed: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` decline reasons with most failed money all time: reason, rank.

    Reasons are first reduced per reason (partial aggregation), so the ranking runs
    over one row per distinct reason.
    """
    per_reason = (
        failed.where(F.col("initial_payment_decline_reason").isNotNull())
        .groupBy(F.col("initial_payment_decline_reason").alias("reason"))
        .agg(sum_money("initial_failed_amount").alias("total"))
    )
    ranked = per_reason.orderBy(F.col("total").desc_nulls_last(), F.col("reason").asc()).limit(k)
    w = Window.orderBy(F.col("total").desc_nulls_last(), F.col("reason").asc())
    return ranked.select("reason", F.row_number().over(w).cast("int").alias("rank"))


def failed_amount_by_reason(failed: DataFrame, k: int = 5, catalog: Catalog = DEFAULT_CATALOG) -> DataFrame:
    """Failed amount and payments per month for the top ``k`` decline reasons and ``Others``."""
    top = F.broadcast(top_reasons(failed, k))
    month = month_start(text_day("initial_payment_failed_at"))
    rows = failed.where(month.isNotNull()).select(
        month.alias("month"), F.col("initial_payment_decline_reason").alias("reason"), "initial_failed_amount")
    labelled = rows.join(top, "reason", "left")
    label = F.when(F.col("rank").isNotNull(), F.col("reason")).otherwise(F.lit(catalog.others_label))
    return labelled.groupBy("month", label.alias("label"), F.coalesce("rank", F.lit(k + 1)).cast("int").alias("rank")).agg(
        sum_money("initial_failed_amount").alias("failed_amount"), F.count(F.lit(1)).alias("payments"))


def top_decline_reasons_monthly(failed: DataFrame, k: int = 5, catalog: Catalog = DEFAULT_CATALOG) -> DataFrame:
    """Failed amount per month for the top ``k`` reasons and ``Others``, with each label's share of its month."""
    return share_within(failed_amount_by_reason(failed, k, catalog).drop("payments"), "failed_amount", ["month"])


def monthly_recovery_reports(failed: DataFrame) -> dict[str, DataFrame]:
    """The monthly reports by outcome, recovery method and decline reason: month, label, amount, payments."""
    reports = {
        "status": failed_amount_by_recovery_status(failed),
        "method": recovered_amount_by_method(failed),
        "reason": failed_amount_by_reason(failed).groupBy("month", "label").agg(
            F.sum("failed_amount").cast(MONEY).alias("failed_amount"), F.sum("payments").alias("payments")),
    }
    names = ("month", "label", "amount", "payments")
    return {name: df.select(*[F.col(c).alias(n) for c, n in zip(df.columns, names)]) for name, df in reports.items()}


def decline_reason_detail(failed: DataFrame, month_label: str | None = None) -> DataFrame:
    """Failed amount and percentage of every non-null decline reason, largest first.

    Positions and the grand total come from a distributed numbering, so the number
    of distinct reasons never has to fit in one task.
    """
    rows = failed.where(F.col("initial_payment_decline_reason").isNotNull())
    if month_label:
        rows = rows.where(F.col("initial_payment_failed_at").startswith(month_label))
    per = rows.groupBy(F.col("initial_payment_decline_reason").alias("reason")).agg(
        sum_money("initial_failed_amount").alias("failed_amount")
    )
    ranked = with_positions(
        per, [F.col("failed_amount").desc_nulls_last(), F.col("reason").asc()],
        extra_totals={"__total": F.sum("failed_amount")},
    )
    return ranked.select(
        F.col("position").cast("int").alias("position"),
        "reason",
        "failed_amount",
        percentage(F.col("failed_amount"), F.col("__total")).alias("percentage"),
    )


def recovery_funnel(recovery_subs: DataFrame, catalog: Catalog = DEFAULT_CATALOG) -> DataFrame:
    """Subscriptions that entered recovery and how many are in each later status.

    One pass of conditional counts, unpivoted into six fixed rows (zeros kept).
    """
    counts = [F.count(F.lit(1)).alias("s1")]
    for i, (_, status) in enumerate(catalog.recovery_stages, start=2):
        counts.append(F.count_if(F.col("subscription_status") == status).cast("bigint").alias(f"s{i}"))
    one = recovery_subs.agg(*counts)
    stages = [catalog.recovery_entry_stage] + [s for s, _ in catalog.recovery_stages]
    rows = F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(name).alias("stage"), F.col(f"s{i}").alias("count"))
        for i, name in enumerate(stages, start=1)
    ])
    return one.select(F.inline(rows))


def failed_payment_detail(failed: DataFrame, status_choice: str | None = "all") -> DataFrame:
    """Failed payments with their recovery status, for all or one of these."""
    rows = classify(failed)
    if status_choice is not None and status_choice != "all":
        rows = rows.where(F.col("recovery_status") == status_choice)
    return rows.select(
        "payment_intent", "customer", "currency", cents("initial_failed_amount").alias("initial_failed_amount"),
        "initial_payment_decline_reason", "recovery_status",
    )


def detail_order() -> list[Column]:
    """The order of the detail: by failed amount descending, ties by payment id."""
    return [F.col("initial_failed_amount").desc_nulls_last(), F.col("payment_intent").asc_nulls_last()]


def failed_payment_detail_page(failed: DataFrame, status_choice: str = "all", page: int = 1,
                               page_size: int = 10) -> DataFrame:
    """One page of failed payments in ``detail_order``, without a stored order; meant for the first pages.

    Planned as a top-(page * page_size) per partition followed by a final merge, so
    only a page's worth of rows per task ever moves.
    """
    shown = failed_payment_detail(failed, status_choice)
    return report_page(shown, detail_order(), page, page_size).select("position", *shown.columns)


def recovery_rate_by_reason(failed: DataFrame) -> DataFrame:
    """Among settled payments (retries ended), the recovered share per decline reason."""
    status = recovery_status()
    rows = failed.where(status.isin(RECOVERED, NOT_RECOVERED)).select(
        F.col("initial_payment_decline_reason").alias("reason"),
        (status == RECOVERED).alias("ok"),
        cents("initial_failed_amount").alias("failed"),
        cents("recovered_amount").alias("recovered_amt"),
    )
    agg = rows.groupBy("reason").agg(
        F.count(F.lit(1)).alias("settled"),
        F.count_if("ok").cast("bigint").alias("recovered"),
        F.sum("failed").cast(MONEY).alias("failed_amount"),
        F.coalesce(F.sum("recovered_amt"), F.lit(0)).cast(MONEY).alias("recovered_amount"),
    )
    return agg.withColumn("recovery_rate", F.col("recovered") / F.col("settled"))


def customer_payment_summary(card: DataFrame, failed: DataFrame) -> DataFrame:
    """Per card customer: payments by outcome and recovery cases.

    Both tables are stacked as tagged rows and reduced by one aggregation (partial
    aggregates first), so a customer with many rows never concentrates raw rows.
    """
    c = card.where(F.col("customer").isNotNull()).select(
        "customer",
        F.lit(1).alias("p"),
        F.when(F.col("status") == "succeeded", 1).otherwise(0).alias("s"),
        F.when(F.col("status") == "failed", 1).otherwise(0).alias("f"),
        F.lit(0).alias("rc"),
        F.lit(0).alias("rr"),
    )
    r = failed.where(F.col("customer").isNotNull()).select(
        "customer",
        F.lit(0).alias("p"), F.lit(0).alias("s"), F.lit(0).alias("f"),
        F.lit(1).alias("rc"),
        F.when(recovery_status() == RECOVERED, 1).otherwise(0).alias("rr"),
    )
    return c.unionByName(r).groupBy("customer").agg(
        F.sum("p").cast("bigint").alias("payments"),
        F.sum("s").cast("bigint").alias("succeeded"),
        F.sum("f").cast("bigint").alias("failed"),
        F.sum("rc").cast("bigint").alias("recovery_cases"),
        F.sum("rr").cast("bigint").alias("recovered_cases"),
    )


def card_payment_outcomes_monthly(card: DataFrame) -> DataFrame:
    """Card charges per month of their day: succeeded, failed, other outcomes and failure rate.

    The failure rate is failed / (succeeded + failed); months without either have a
    null rate. One pass of conditional counts, partially aggregated.
    """
    month = month_start(text_day("created"))
    per = card.where(month.isNotNull()).groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_if(F.col("status") == "succeeded").cast("bigint").alias("succeeded"),
        F.count_if(F.col("status") == "failed").cast("bigint").alias("failed"),
    )
    return per.withColumn("other", F.col("payments") - F.col("succeeded") - F.col("failed")).withColumn(
        "failure_rate", F.try_divide(F.col("failed"), F.col("succeeded") + F.col("failed"))
    )
