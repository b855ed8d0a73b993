"""Stored tables: failed writes, months and ranges computed anew, and uploads."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import diff, rows_of_spark
from subsight.plans import ledger_jobs, overview_jobs
from subsight.plans.common import output_path
from subsight.plans.recovery_jobs import recovery_upload_report
from subsight.sources.exports import NotCsvError
from subsight.sources.snapshot import read_result, read_version, write_version


def test_a_failed_write_leaves_the_table_readable(spark, scratch_dir):
    path = os.path.join(scratch_dir, "table")
    write_version(spark.range(3), path)
    broken = spark.range(10).select(F.when(F.col("id") == 9, F.raise_error(F.lit("made to fail"))).otherwise(F.col("id")).cast("long").alias("id"))
    with pytest.raises(Exception, match="made to fail"):
        write_version(broken, path)
    assert read_version(spark, path).count() == 3
    with pytest.raises(FileNotFoundError):
        read_version(spark, os.path.join(scratch_dir, "nothing"))


def test_one_month_of_the_ledger_is_replaced(spark, small_dir):
    whole = rows_of_spark(ledger_jobs.income_ledger(spark, small_dir))
    with_no_month_anew = rows_of_spark(ledger_jobs.read_ledger(spark, small_dir))
    month = ledger_jobs.refresh_ledger_month(spark, small_dir, "2025-03-01")
    assert month.count() and month.where("date_format(day, 'yyyy-MM') != '2025-03'").isEmpty()
    assert diff(with_no_month_anew, whole) is None
    assert diff(rows_of_spark(ledger_jobs.read_ledger(spark, small_dir)), whole) is None
    folder = ledger_jobs._redone_months(spark, small_dir)
    write_version(month.limit(1), f"{folder}/2025-03-01")
    assert ledger_jobs.read_ledger(spark, small_dir).count() == len(whole) - month.count() + 1


def test_the_overview_takes_other_dates(spark, small_dir):
    dates = overview_jobs.OverviewDates("2024-03-01", "2024-04-30", "2025-06-01", "2024-05-15")
    overview_jobs.overview_refresh(spark, small_dir, dates)
    store = output_path(spark, small_dir, "overview")
    months = {str(r.month)[:7] for r in read_result(spark, store, "consumer_created").collect()}
    assert months == {"2024-03", "2024-04"}
    assert min(str(r.month)[:7] for r in read_result(spark, store, "business_created").collect()) >= "2025-06"


HEADER = ("recovery_method,payment_intent,customer,currency,initial_payment_failed_at,initial_failed_amount,initial_payment_decline_reason,"
          "retries_exhausted,recovered_amount,recovered_at\n")
# Made-up records: text with quotes, commas and a line break, then three that don't fit the types or the header.
RECORDS = ('retry,p1,c,usd,2025-01-05,10.5," odd ""reason"",\nin two lines ",true,10.5,2025-02-01\n'
           ",p2,c,usd,2025-01-06,4,,false,,\n"
           ",p3,c,usd,2025-01-06,four,x,true,,\n,p4,c,usd,2025-01-06,4,x,maybe,,\n,p5,c,usd\n")


def test_from_an_upload_to_the_recovery_reports(spark, scratch_dir):
    upload, store = os.path.join(scratch_dir, "march upload.csv"), os.path.join(scratch_dir, "reports")
    with open(upload, "w") as f:
        f.write(HEADER + RECORDS)
    got = {(r.report, str(r.month), r.label, str(r.amount), r.payments) for r in recovery_upload_report(spark, [upload], store).collect()}
    assert got == {
        ("status", "2025-01-01", "Recovered", "10.50", 1), ("status", "2025-01-01", "In recovery", "4.00", 1), ("method", "2025-02-01", "retry", "10.50", 1),
        ("reason", "2025-01-01", ' odd "reason",\nin two lines ', "10.50", 1), ("reason", "2025-01-01", "Others", "4.00", 1)}
    kept_out = {r.payment_intent: r.reason for r in read_result(spark, store, "quarantine").collect()}
    assert kept_out == {"p3": "initial_failed_amount is no double", "p4": "retries_exhausted is no boolean", "p5": "wrong number of values"}
    with pytest.raises(NotCsvError):
        recovery_upload_report(spark, [upload.replace(".csv", ".xlsx")], store)
    other = os.path.join(scratch_dir, "other.csv")
    with open(other, "w") as f:
        f.write("a,b\n1,2\n")
    with pytest.raises(NotCsvError):
        recovery_upload_report(spark, [other], store)
    assert read_result(spark, store, "status").count() == 2
