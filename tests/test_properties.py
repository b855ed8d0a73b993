"""Properties that hold whatever the data: identities, monotone funnels, invariance."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from compare import diff, rows_of_spark
from jobs import job
from subsight.operators import lifecycle as L
from subsight.operators import onboarding as O
from subsight.operators import subscriptions
from subsight.operators.reporting import report_page, share_within, stacked_totals, with_positions
from subsight.plans import base_jobs
from subsight.plans.common import table
from subsight.sources.paged import read_page, store_in_order


def test_positions_follow_the_order_across_partitions(spark):
    # Made-up values with many ties on the first key.
    rnd = random.Random(7)
    rows = [(f"k{i:04d}", rnd.randint(0, 20)) for i in range(2000)]
    df = spark.createDataFrame(rows, "key string, n int").repartition(13)
    got = with_positions(df, [F.col("n").desc(), F.col("key").asc()], extra_totals={"total": F.sum("n")}).collect()
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    by_pos = sorted(got, key=lambda r: r.position)
    assert [r.position for r in by_pos] == list(range(1, len(rows) + 1))
    assert [(r.key, r.n) for r in by_pos] == expected
    assert all(r.total == sum(n for _, n in rows) for r in got)


def test_report_page_and_shares(spark):
    df = spark.createDataFrame([(f"r{i}", i) for i in range(25)], "r string, v int")
    page = report_page(df, [F.col("v").desc(), F.col("r")], page=3, page_size=10).orderBy("position").collect()
    assert [r.position for r in page] == [21, 22, 23, 24, 25] and [r.v for r in page] == [4, 3, 2, 1, 0]
    shares = share_within(df.withColumn("g", F.col("v") % 2), "v", ["g"]).groupBy("g").agg(F.sum("share")).collect()
    assert all(abs(r[1] - 100.0) < 1e-9 for r in shares)


def test_stacked_totals_add_up(spark):
    df = spark.createDataFrame([("a", "x", 1), ("a", "y", 2), ("b", "x", 5)], "m string, s string, v int")
    rows = {(r.m, r.s, r.is_total): r.v for r in stacked_totals(df, "m", "s", "v").collect()}
    assert rows[("a", None, True)] == 3 and rows[("b", None, True)] == 5 and rows[("a", "y", False)] == 2


def test_net_is_created_less_cancelled_less_incomplete(spark, small_dir):
    for name in ("business_net_monthly", "consumer_net_monthly"):
        for r in job(name)(spark, small_dir).collect():
            if r.net is not None:
                assert r.net == r.created - r.cancelled - r.incomplete


def test_top_answers_and_remainder_keep_the_total(spark, small_dir):
    df = spark.read.parquet(os.path.join(small_dir, "onboardings.parquet"))
    for q in ("role", "useCase", "firstProject", "howDidYouHear"):
        rows = O.onboarding_top_answers(df, q, 7).collect()
        assert sum(r["count"] for r in rows) == df.where(F.col(q).isNotNull()).count()


def test_funnel_stages_never_grow(spark, small_dir):
    rows = sorted(job("checkout_funnel")(spark, small_dir).collect(), key=lambda r: r.position)
    counts = [r["count"] for r in rows]
    assert counts == sorted(counts, reverse=True)
    by_country = job("checkout_funnel_by_country")(spark, small_dir).groupBy("stage").agg(F.sum("count")).collect()
    assert {r.stage: r[1] for r in by_country} == {r.stage: r["count"] for r in rows}


def test_dedupe_is_idempotent(spark, small_dir):
    rows = spark.read.parquet(os.path.join(small_dir, "wallet_subscribers.parquet"))
    once = L.dedupe_exports(rows)
    assert once.count() == L.dedupe_exports(once).count()


@pytest.mark.parametrize("name", ["consumer_monthly_lifecycle", "subscription_current_state", "onboarding_distribution",
                                  "checkout_conversions", "decline_reason_detail"])
def test_results_do_not_depend_on_partitioning(spark, small_dir, name):
    before = rows_of_spark(job(name)(spark, small_dir))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        after = rows_of_spark(job(name)(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert diff(after, before) is None


@pytest.mark.parametrize("name", ["consumer_monthly_lifecycle", "monthly_total_income", "card_income_usd_asof",
                                  "late_event_report", "subscription_current_state", "fx_quote_ingest"])
def test_results_do_not_depend_on_session_time_zone(spark, small_dir, name):
    before = rows_of_spark(job(name)(spark, small_dir))
    for zone in ("America/Argentina/Buenos_Aires", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            after = rows_of_spark(job(name)(spark, small_dir))
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert diff(after, before) is None, zone


def test_stored_cells_count_like_the_documents(spark, odd_dir):
    docs = table(spark, odd_dir, "subscriptions")
    cells = base_jobs.refresh_subscription_cells(spark, odd_dir)
    for choice in ({}, {"grain": "day", "status": ["active", "paused"], "country": None}, {"source": "w", "reason": "all"},
                   {"country": "Telegram", "provider": None}, {"status": "none of these"}):
        direct = rows_of_spark(subscriptions.subscription_counts(docs, **choice))
        assert diff(rows_of_spark(subscriptions.counts_of_cells(cells, **choice)), direct) is None


def test_any_page_of_a_stored_report(spark, scratch_dir):
    rows = spark.createDataFrame([(i % 7, i) for i in range(1000)], "v int, r int")
    order = [F.col("v").desc(), F.col("r")]
    store_in_order(rows, order, scratch_dir, folder_rows=64)
    for page in (1, 7, 100, 101):
        far = [tuple(r) for r in read_page(spark, scratch_dir, page, 10, folder_rows=64).select("position", "v", "r").collect()]
        assert far == [tuple(r) for r in report_page(rows, order, page, 10).select("position", "v", "r").orderBy("position").collect()]
    page = read_page(spark, scratch_dir, 50, 10, folder_rows=64)
    assert len([f for f in page.inputFiles()]) > 2
    assert "PartitionFilters: [isnotnull(folder" in page._jdf.queryExecution().executedPlan().toString()
