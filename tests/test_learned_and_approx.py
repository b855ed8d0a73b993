"""Queries without a closed SQL form: checked against brute force, exact values or held-out accuracy."""

from __future__ import annotations

import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from subsight.operators import events as E
from subsight.operators import identity as I
from subsight.operators import lifecycle as L
from subsight.operators import models as M
from subsight.operators.components import connected_components
from subsight.plans import ingest_jobs, model_jobs


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    return {n: (min(members), len(members)) for members in groups.values() for n in members}


def test_connected_components_small_graph(spark):
    # A made-up chain, a star and a lone pair.
    edges = [("user:1", "customer:a"), ("customer:a", "email:x"), ("email:x", "customer:b"), ("customer:b", "user:9"),
             ("customer:c", "user:2"), ("customer:c", "user:3"), ("customer:c", "email:y"), ("user:7", "customer:z")]
    df = spark.createDataFrame(edges, "a string, b string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    expected = _union_find(edges)
    assert got == {n: c for n, (c, _) in expected.items()}


def test_a_long_path_is_one_component(spark):
    order = [1, *range(10_000, 1, -1)]
    df = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    groups = connected_components(df).groupBy("component").count().collect()
    assert [(r["component"], r["count"]) for r in groups] == [(1, 10_000)]


def test_identity_components_match_union_find(spark, odd_dir):
    events = spark.read.parquet(os.path.join(odd_dir, "subscription_events.parquet"))
    checkouts = spark.read.parquet(os.path.join(odd_dir, "expired_checkouts.parquet"))
    edges = [(r.a, r.b) for r in I.identity_edges(events, checkouts).collect()]
    expected = _union_find(edges)
    got = {f"{r.kind}:{r.value}": (r.component, r.component_size) for r in I.identity_components(events, checkouts).collect()}
    assert got == expected


def test_approx_distinct_users_within_five_percent(spark, small_dir):
    events = spark.read.parquet(os.path.join(small_dir, "subscription_events.parquet"))
    creations = L.creation_events(events)
    approx = {r.month: r.distinct_users for r in E.approx_monthly_distinct_users(creations).collect()}
    exact = {
        r.month: r.n
        for r in creations.where(F.col("user_id").isNotNull())
        .groupBy(F.trunc("day", "month").alias("month"))
        .agg(F.countDistinct("user_id").alias("n"))
        .collect()
    }
    assert approx.keys() == exact.keys()
    assert all(abs(approx[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def _rank_ok(values, estimate, q, tol=0.01):
    n = len(values)
    below = sum(v < estimate for v in values) / n
    at_most = sum(v <= estimate for v in values) / n
    return below <= q + tol and at_most >= q - tol and estimate in values


def test_card_amount_quantiles_rank_error(spark, small_dir):
    got = ingest_jobs.card_amount_quantiles(spark, small_dir).collect()
    rows = spark.read.parquet(os.path.join(small_dir, "card_payments.parquet")).where(F.col("status") == "succeeded")
    amounts = {}
    for r in rows.select(F.upper("currency").alias("c"), "amount").collect():
        amounts.setdefault(r.c, []).append(r.amount)
    for r in got:
        values = amounts[r.currency]
        assert r.payments == len(values)
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(values, est, q)


def test_event_delay_quantiles_rank_error(spark, small_dir):
    clean = E.clean_events(spark.read.parquet(os.path.join(small_dir, "subscription_events.parquet")))
    got = E.approx_event_delay_quantiles(clean).collect()
    delays = {}
    for r in clean.select(F.trunc("event_day", "month").alias("m"), E.delivery_delay_seconds().alias("d")).collect():
        delays.setdefault(r.m, []).append(r.d)
    for r in got:
        values = delays[r.month]
        assert r.events == len(values)
        assert _rank_ok(values, r.p50_seconds, 0.5) and _rank_ok(values, r.p99_seconds, 0.99)


def test_recovery_model_scores_every_payment(spark, small_dir):
    failed = spark.read.parquet(os.path.join(small_dir, "failed_payments.parquet"))
    scores = model_jobs.recovery_outcome_model(spark, small_dir)
    assert scores.count() == failed.count()
    assert scores.where(F.col("p_recovered").isNull() | (F.col("p_recovered") < 0) | (F.col("p_recovered") > 1)).count() == 0
    again = model_jobs.recovery_outcome_model(spark, small_dir)
    a = {r.payment_intent: r.p_recovered for r in scores.collect()}
    b = {r.payment_intent: r.p_recovered for r in again.collect()}
    assert all(abs(a[k] - b[k]) < 1e-9 for k in a)


def test_recovery_model_held_out_auc(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    failed = spark.read.parquet(os.path.join(root, "failed_payments.parquet"))
    scores = M.recovery_outcome_model(failed, "2025-07-01")
    feats = M.failure_features(failed).select("payment_intent", "label", "day")
    test = scores.join(feats, "payment_intent").where(F.col("label").isNotNull() & (F.col("day") >= F.lit("2025-07-01")))
    counts = {r.label: r["count"] for r in test.groupBy("label").count().collect()}
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_recovered", labelCol="label").evaluate(test)
    if min(counts.values()) >= 300:
        assert auc >= 0.60


def test_cancellation_forecast_follows_a_linear_trend(spark):
    # Made-up history rising by 2 a month.
    import datetime as dt

    months = [dt.date(2025, m, 1) for m in range(1, 13)]
    hist = spark.createDataFrame([("consumer", m, 10 + 2 * i) for i, m in enumerate(months)],
                                 "series string, month date, cancellations bigint")
    out = {r.month: r.forecast_cancellations for r in M.cancellation_forecast(hist, 2).collect()}
    assert abs(out[dt.date(2026, 1, 1)] - 34.0) < 1e-6 and abs(out[dt.date(2026, 2, 1)] - 36.0) < 1e-6
