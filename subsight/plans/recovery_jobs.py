"""Revenue-recovery jobs over the failed-payment export and recovery subscriptions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subsight.functions.money import dollar_label
from subsight.operators import recovery as R
from subsight.plans.common import output_path, table, write_tables
from subsight.session import Scratch
from subsight.sources.exports import read_failed_payments_upload
from subsight.sources.paged import read_page, store_in_order
from subsight.sources.report_csv import export_report_csv, read_report_csv
from subsight.sources.snapshot import publish_results, read_result


def recovery_report(spark: SparkSession, root: str) -> DataFrame:
    """Failed amount per month of failure and recovery outcome, plus the side reports.

    The side reports (recovered amount by method, top decline reasons per month
    and the recovery funnel) are written as tables next to the main one.
    """
    failed = table(spark, root, "failed_payments")
    main = output_path(spark, root, "recovery_report")
    written = write_tables({
        output_path(spark, root, "recovered_amount_by_method"): R.recovered_amount_by_method(failed),
        output_path(spark, root, "top_decline_reasons_monthly"): R.top_decline_reasons_monthly(failed),
        output_path(spark, root, "recovery_funnel"): R.recovery_funnel(table(spark, root, "recovery_subscriptions")),
        main: R.failed_amount_by_recovery_status(failed),
    })
    return written[main]


def recovery_upload_report(spark: SparkSession, uploads: list[str], store: str) -> DataFrame:
    """From uploaded recovery exports to the three monthly reports, published under ``store`` together.

    Records that don't fit the declared types are published beside them as ``quarantine``. An upload
    that is rejected leaves the reports published before it current.
    """
    fitting, others = read_failed_payments_upload(spark, uploads)
    failed = Scratch(spark).store(fitting, "failed_payments")
    reports = R.monthly_recovery_reports(failed)
    run, _ = publish_results(spark, store, reports | {"quarantine": others})
    stored = [read_result(spark, store, name, run).select(F.lit(name).alias("report"), "*") for name in reports]
    return reduce(DataFrame.unionByName, stored)


def recovered_amount_by_method(spark: SparkSession, root: str) -> DataFrame:
    """Money recovered per month of recovery and method."""
    return R.recovered_amount_by_method(table(spark, root, "failed_payments"))


def top_decline_reasons_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Failed amount per month for the top decline reasons and the rest."""
    return R.top_decline_reasons_monthly(table(spark, root, "failed_payments"))


def decline_reason_detail(spark: SparkSession, root: str) -> DataFrame:
    """Failed amount and share of every decline reason, all time."""
    return R.decline_reason_detail(table(spark, root, "failed_payments"))


def recovery_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Subscriptions that entered recovery and their current statuses."""
    return R.recovery_funnel(table(spark, root, "recovery_subscriptions"))


def recovery_method_stacked_totals(spark: SparkSession, root: str) -> DataFrame:
    """Recovered amount per month and method with monthly totals."""
    return R.recovery_method_stacked_totals(table(spark, root, "failed_payments"))


def failed_payment_detail_page(spark: SparkSession, root: str) -> DataFrame:
    """First page of failed payments by amount."""
    return R.failed_payment_detail_page(table(spark, root, "failed_payments"), "all", 1, 10)


def failed_payment_stored_page(spark: SparkSession, root: str, page: int = 100, page_size: int = 10) -> DataFrame:
    """Store all failed payments in the order of the detail table, and open a page far down."""
    path = output_path(spark, root, "failed_payment_detail")
    store_in_order(R.failed_payment_detail(table(spark, root, "failed_payments")), R.detail_order(), path)
    return read_page(spark, path, page, page_size)


def recovery_rate_by_reason(spark: SparkSession, root: str) -> DataFrame:
    """Recovered share of settled failed payments per decline reason."""
    return R.recovery_rate_by_reason(table(spark, root, "failed_payments"))


def card_payment_outcomes_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Card charges per month by outcome, with the failure rate."""
    return R.card_payment_outcomes_monthly(table(spark, root, "card_payments"))


def customer_payment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per card customer: payments by outcome and recovery cases."""
    return R.customer_payment_summary(table(spark, root, "card_payments"), table(spark, root, "failed_payments"))


DETAIL_HEADERS = ("Decline reason", "Failed amount", "Percentage")


def report_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Export the all-time decline reason detail as CSV and return the file read back."""
    detail = R.decline_reason_detail(table(spark, root, "failed_payments"))
    path = output_path(spark, root, "decline_reason_detail_csv")
    export_report_csv(
        detail,
        path,
        {
            DETAIL_HEADERS[0]: F.col("reason"),
            DETAIL_HEADERS[1]: dollar_label("failed_amount"),
            DETAIL_HEADERS[2]: F.col("percentage").cast("string"),
        },
        [F.col("position")],
    )
    back = read_report_csv(spark, path)
    return back.select(
        F.col(f"`{DETAIL_HEADERS[0]}`").alias("reason"),
        F.col(f"`{DETAIL_HEADERS[1]}`").alias("failed_amount_label"),
        F.col(f"`{DETAIL_HEADERS[2]}`").alias("percentage_label"),
    )
