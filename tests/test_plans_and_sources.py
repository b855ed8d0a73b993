"""Physical plans stay JVM-side and push work to the scan; sources and sinks round-trip."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from subsight import schemas
from subsight.operators import exports as X
from subsight.plans import base_jobs, ingest_jobs, lifecycle_jobs, recovery_jobs
from subsight.plans.common import output_path, table
from subsight.sources.exports import NotCsvError, read_subscriber_exports
from subsight.sources.snapshot import read_version, publish_results, read_result, write_version


def _plan(df) -> str:
    import contextlib
    import io

    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", [
    lifecycle_jobs.consumer_monthly_lifecycle, base_jobs.active_by_provider_country, base_jobs.convert_to_usd,
    base_jobs.card_income_usd_asof, base_jobs.checkout_funnel_by_country, recovery_jobs.top_decline_reasons_monthly,
])
def test_no_python_in_plans(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_range_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(lifecycle_jobs.creation_events(spark, small_dir))
    assert "PushedFilters" in plan and "GreaterThanOrEqual(timestamp,2025-01-01)" in plan
    assert "LessThan(timestamp,2026-01-01)" in plan


def test_only_needed_columns_are_read(spark, small_dir):
    plan = _plan(lifecycle_jobs.consumer_monthly_lifecycle(spark, small_dir))
    assert "ReadSchema: struct<timestamp:string,description:string>" in plan


def test_rates_are_broadcast(spark, small_dir):
    df = base_jobs.convert_to_usd(spark, small_dir)
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_csv_exports_match_columns_by_header(spark, scratch_dir):
    # Two made-up exports with the same row and the columns in another order.
    a = os.path.join(scratch_dir, "a.csv")
    b = os.path.join(scratch_dir, "b.csv")
    with open(a, "w") as f:
        f.write("id,reason,status,start_date,last_charge_date,billing_day,payer_email\n")
        f.write("x1,Plus Mensual,authorized,2025-01-02,,5,a@example.com\n")
    with open(b, "w") as f:
        f.write("status,id,billing_day,reason,start_date,last_charge_date,payer_email\n")
        f.write("authorized,x1,5,Plus Mensual,2025-01-02,,a@example.com\n")
    rows = read_subscriber_exports(spark, [a, b])
    assert rows.count() == 2 and rows.dropDuplicates().count() == 1
    assert rows.where(F.col("last_charge_date").isNull()).count() == 2
    counts = X.dedupe_counts(rows, rows.dropDuplicates()).first()
    assert tuple(counts) == (2, 1, 1)


def test_non_csv_batch_is_rejected(spark, scratch_dir):
    a = os.path.join(scratch_dir, "a.csv")
    with open(a, "w") as f:
        f.write("id\nx\n")
    with pytest.raises(NotCsvError):
        read_subscriber_exports(spark, [a, os.path.join(scratch_dir, "b.xlsx")])


def test_snapshot_keeps_types(spark, scratch_dir):
    df = spark.createDataFrame([("2025-01-01", 3, Decimal("1.50"))], "m string, n bigint, a decimal(18,2)").select(
        F.to_date("m").alias("month"), "n", "a")
    path = os.path.join(scratch_dir, "snap")
    write_version(df.union(df), path)
    write_version(df, path)
    back = read_version(spark, path)
    assert back.schema == df.schema and back.collect() == df.collect()


def test_result_sets_publish_all_or_none(spark, scratch_dir):
    root = os.path.join(scratch_dir, "store")
    good = spark.createDataFrame([(1,)], "x int")
    run1, counts = publish_results(spark, root, {"a": good, "b": good})
    assert counts == {"a": 1, "b": 1}

    def broken():
        raise RuntimeError("source unavailable")

    with pytest.raises(RuntimeError):
        publish_results(spark, root, {"a": good.union(good), "b": broken})
    assert read_result(spark, root, "a").count() == 1
    run3, _ = publish_results(spark, root, {"a": good.union(good), "b": good})
    assert run3 != run1 and read_result(spark, root, "a").count() == 2


def test_report_csv_export_reads_back_display_labels(spark, small_dir):
    rows = recovery_jobs.report_csv_export(spark, small_dir).collect()
    assert rows and all(r.failed_amount_label.startswith("$") for r in rows)
    assert all("." in r.percentage_label for r in rows)


def test_failed_payments_csv_blanks_are_null(spark, scratch_dir):
    from subsight.sources.exports import read_failed_payments_csv

    path = os.path.join(scratch_dir, "failed.csv")
    with open(path, "w") as f:
        f.write("payment_intent,customer,currency,initial_payment_failed_at,initial_failed_amount,"
                "initial_payment_decline_reason,retries_exhausted,recovered_amount,recovered_at,recovery_method\n")
        f.write("pi_1,cus_1,usd,2025-01-01T00:00:00Z,10.5,,true,,,\n")
        f.write("pi_2,cus_1,usd,2025-01-02T00:00:00Z,oops,do_not_honor,,3,2025-01-03T00:00:00Z,retry\n")
    df = read_failed_payments_csv(spark, [path])
    assert df.schema == schemas.FAILED_PAYMENTS
    r1, r2 = df.orderBy("payment_intent").collect()
    assert r1.initial_payment_decline_reason is None and r1.retries_exhausted is True and r1.recovered_amount is None
    assert r2.initial_failed_amount is None and r2.retries_exhausted is None and r2.recovered_amount == 3.0


def test_wallet_export_batch_ingest(spark, scratch_dir):
    from subsight.plans.ingest_jobs import ingest_wallet_exports

    # Made-up exports: the second repeats one row with columns reordered and adds one.
    a = os.path.join(scratch_dir, "e1.csv")
    b = os.path.join(scratch_dir, "e2.csv")
    with open(a, "w") as f:
        f.write("id,reason,status,start_date,last_charge_date,billing_day,payer_email\n")
        f.write("x1,Plus Mensual,authorized,2025-01-02,2025-02-02,5,a@example.com\n")
        f.write("x2,Plus Anual,cancelled,2025-01-03,2025-03-01,7,b@example.com\n")
    with open(b, "w") as f:
        f.write("payer_email,billing_day,last_charge_date,start_date,status,reason,id\n")
        f.write("a@example.com,5,2025-02-02,2025-01-02,authorized,Plus Mensual,x1\n")
        f.write("c@example.com,9,,2025-02-03,paused,Basico Mensual,x3\n")
    out = os.path.join(scratch_dir, "clean")
    counts = ingest_wallet_exports(spark, [a, b], out).first()
    assert tuple(counts) == (4, 3, 1)
    assert read_version(spark, out).count() == 3
    rejected = os.path.join(scratch_dir, "never")
    with pytest.raises(NotCsvError):
        ingest_wallet_exports(spark, [a, os.path.join(scratch_dir, "e3.txt")], rejected)
    assert not os.path.exists(rejected)


def test_recovery_report_writes_its_side_tables(spark, small_dir):
    from compare import diff, rows_of_spark
    from subsight.plans.common import output_path

    recovery_jobs.recovery_report(spark, small_dir)
    for name in ("recovered_amount_by_method", "top_decline_reasons_monthly", "recovery_funnel"):
        written = read_version(spark, output_path(spark, small_dir, name))
        direct = getattr(recovery_jobs, name)(spark, small_dir)
        assert diff(rows_of_spark(written.select(*direct.columns)), rows_of_spark(direct)) is None, name


def test_overview_results_read_back_as_computed(spark, small_dir):
    from compare import diff, rows_of_spark
    from subsight.plans import overview_jobs
    from subsight.plans.common import output_path

    listed = {r.result_name: r.row_count for r in overview_jobs.overview_refresh(spark, small_dir).collect()}
    store = output_path(spark, small_dir, "overview")
    direct = overview_jobs.overview_results(spark, small_dir)
    assert set(listed) == set(direct)
    for name, df in direct.items():
        back = read_result(spark, store, name)
        assert back.schema.simpleString() == df.schema.simpleString(), name
        assert listed[name] == back.count()
        assert diff(rows_of_spark(back), rows_of_spark(df)) is None, name


def test_export_names_with_spaces(spark, scratch_dir):
    # A made-up export whose file name holds a space.
    a = os.path.join(scratch_dir, "march export.csv")
    with open(a, "w") as f:
        f.write("status,id,billing_day,reason,start_date,last_charge_date,payer_email\n")
        f.write("authorized,x9,3,Plus Anual,2025-03-02,,z@example.com\n")
    row = read_subscriber_exports(spark, [a]).first()
    assert (row.id, row.status, row.billing_day) == ("x9", "authorized", 3)


def test_last_month_is_read_by_the_scan(spark, small_dir):
    assert "GreaterThanOrEqual(date_approved,2025-06-01)" in _plan(base_jobs.last_month_wallet_income(spark, small_dir))
    assert "GreaterThanOrEqual(created,2025-06-01)" in _plan(base_jobs.last_month_card_income(spark, small_dir))


def test_clean_subscribers_have_the_columns_of_the_input(spark, odd_dir):
    ingest_jobs.wallet_export_ingest(spark, odd_dir)
    raw = table(spark, odd_dir, "wallet_subscribers")
    stored = read_version(spark, output_path(spark, odd_dir, "wallet_subscribers_clean"))
    assert stored.schema == raw.schema and stored.exceptAll(raw.distinct()).isEmpty() and stored.count() == raw.distinct().count()


def test_summary_cards_take_the_users_rate(spark, small_dir):
    own, stored = base_jobs.summary_cards(spark, small_dir).first(), base_jobs.summary_cards(spark, small_dir, dollar_value=None).first()
    assert own.total_usd == (own.wallet_income / 1250 + own.card_income).quantize(Decimal("0.01"))
    assert stored.total_usd == base_jobs.last_month_income_summary(spark, small_dir).first().total_usd
    assert own[:6] == stored[:6] and own.dollar_value == 1250
    with pytest.raises(ValueError):
        base_jobs.summary_cards(spark, small_dir, dollar_value=0)
