"""Deliveries merged into a stored table, and uploaded wallet exports that become reports."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import diff, rows_of_spark
from subsight.plans import lifecycle_jobs
from subsight.plans.common import table
from subsight.sources.exports import NotCsvError
from subsight.sources.merged import listed_parts, merge_delivery, read_merged
from subsight.sources.snapshot import read_result


def test_merging_rewrites_only_changed_parts(spark, small_dir, scratch_dir):
    path = os.path.join(scratch_dir, "documents")
    docs = table(spark, small_dir, "subscriptions")
    first = docs.where("doc_id not like '%7'")
    assert merge_delivery(first, path, "doc_id", parts=32).where("old is null").count() == first.count()
    before = listed_parts(spark, path)[0]
    ids = [r.doc_id for r in first.orderBy("doc_id").limit(3).collect()]
    delivery = first.withColumn("status", F.when(F.col("doc_id") == ids[0], None).when(F.col("doc_id") == ids[1], "new\n").otherwise(F.col("status")))
    changed = merge_delivery(delivery.where(F.col("doc_id") != ids[2]), path, "doc_id").collect()
    assert {(r.doc_id, r.new.status) for r in changed} == {(ids[0], None), (ids[1], "new\n")}
    after = listed_parts(spark, path)[0]
    assert 1 <= sum(before[p] != after[p] for p in before) <= 2 and len(after) == 32
    stored = read_merged(spark, path, docs.schema)
    assert stored.schema == docs.schema and diff(rows_of_spark(stored), rows_of_spark(delivery)) is None
    assert merge_delivery(delivery, path, "doc_id").count() == 0 and listed_parts(spark, path)[0] == after


def test_merging_survives_odd_deliveries(spark, scratch_dir):
    # Made-up documents: one without an id, one delivered twice in two forms.
    path = os.path.join(scratch_dir, "documents")
    docs = spark.createDataFrame([("a", "x"), ("a", "y"), (None, "z")], "id string, value string")
    assert merge_delivery(docs.where("false"), path, "id").count() == 0 and read_merged(spark, path, docs.schema).count() == 0
    assert merge_delivery(docs, path, "id").count() == 1
    assert merge_delivery(docs.orderBy(F.desc("value")), path, "id").count() == 0
    failing = docs.withColumn("value", F.raise_error(F.lit("broken delivery")).cast("string"))
    with pytest.raises(Exception, match="broken delivery"):
        merge_delivery(failing, path, "id")
    assert read_merged(spark, path, docs.schema).count() == 1


def test_uploaded_exports_become_the_wallet_report(spark, odd_dir, scratch_dir):
    rows = table(spark, odd_dir, "wallet_subscribers")
    uploads = []
    for half, columns in enumerate((rows.columns, rows.columns[::-1])):
        folder = os.path.join(scratch_dir, f"half-{half}")
        rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(2)) == half).select(columns).coalesce(1).write.options(
            header=True, escape='"', emptyValue="", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(folder)
        uploads += [os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".csv")]
    store = os.path.join(scratch_dir, "reports")
    report = rows_of_spark(lifecycle_jobs.wallet_upload_report(spark, odd_dir, uploads, store))
    assert diff(report, rows_of_spark(lifecycle_jobs.wallet_monthly_lifecycle(spark, odd_dir))) is None
    totals = rows_of_spark(read_result(spark, store, "totals"))
    assert diff(totals, rows_of_spark(lifecycle_jobs.monthly_subscription_totals(spark, odd_dir))) is None
    told = read_result(spark, store, "upload").first()
    assert (told.files, told.rows_read, told.rows_kept) == (2, rows.count(), rows.distinct().count())
    with pytest.raises(NotCsvError):
        lifecycle_jobs.wallet_upload_report(spark, odd_dir, [*uploads, "/x/notes.txt"], store)
    twice = lifecycle_jobs.wallet_upload_report(spark, odd_dir, uploads + uploads[:1], store)
    assert diff(report, rows_of_spark(twice)) is None
