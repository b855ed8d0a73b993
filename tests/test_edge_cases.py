"""Hand-written rows for the semantic corners of each operator.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from subsight import schemas
from subsight.functions.dates import billing_expiry, month_start, parse_time_parts, text_day
from subsight.functions.geo import phone_country, with_checkout_country, with_phone_country
from subsight.functions.labels import plan_from_amount, recovery_status
from subsight.functions.money import dollar_label
from subsight.operators import checkout as C
from subsight.operators import lifecycle as L
from subsight.operators import onboarding as O
from subsight.operators import recovery as R
from subsight.operators import revenue as V
from subsight.operators import subscriptions as S


def _one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_phone_country_longest_prefix(spark):
    df = _one_col(spark, ["5491142000001", "584122000001", "14162000001", "9992000001", "+549", " 5491", None, "447700000001",
                          "441534000001", "77012345678", "6000000544"])
    got = [r.c for r in with_phone_country(df.withColumn("i", F.monotonically_increasing_id()), "v", "c").orderBy("i").collect()]
    assert got == ["Argentina", "Venezuela", "Canada", "Invalid_number", "Invalid_number", "Invalid_number",
                   "Invalid_number", "United Kingdom", "Jersey", "Kazakhstan", "Malaysia"]


def test_custom_prefix_table(spark):
    df = _one_col(spark, ["123", "129", "45"])
    got = [r.c for r in with_phone_country(df.withColumn("i", F.monotonically_increasing_id()), "v", "c",
                                            {"12": "A", "123": "B"}).orderBy("i").collect()]
    assert got == ["B", "A", "Invalid_number"]


def test_checkout_country(spark):
    df = _one_col(spark, ["u1", "t1", "w34612000001", "z1", "W34612000001", "", None, "w"])
    got = [r.c for r in with_checkout_country(df.withColumn("i", F.monotonically_increasing_id()), "v", "c").orderBy("i").collect()]
    assert got == ["Business", "Telegram", "Spain", None, None, None, None, "Invalid_number"]


def test_plan_from_amount(spark):
    df = _one_col(spark, [19.99, 20.0, 30.0, 1.5, 42.56], "double")
    got = [r[0] for r in df.select(plan_from_amount("v")).collect()]
    assert got == ["Unlimited-monthly", "Recarga", "Plan Plus", "Plan Basic", "Plus US / ESP Anual"]


def test_recovery_status(spark):
    df = spark.createDataFrame([(False, 10.0), (True, None), (True, 0.0), (True, 5.0), (None, 5.0)],
                               "retries_exhausted boolean, recovered_amount double")
    got = [r[0] for r in df.select(recovery_status()).collect()]
    assert got == ["In recovery", "Not recovered", "Not recovered", "Recovered", "In recovery"]


def test_billing_expiry(spark):
    df = _one_col(spark, ["2025-01-25", "2025-01-26", "2025-12-31", None])
    got = [r[0] for r in df.select(billing_expiry(text_day("v"))).collect()]
    assert got == [dt.date(2025, 1, 26), dt.date(2025, 2, 26), dt.date(2026, 1, 26), None]


def test_day_and_month_keep_written_clock_time(spark):
    df = _one_col(spark, ["2025-01-31T23:30:00.000-04:00", "2025-02-30T00:00:00Z", "31/12/2025", "N/A", "", "0000-00-00T00:00:00Z"])
    got = df.select(text_day("v").alias("d"), month_start(text_day("v")).alias("m")).collect()
    assert got[0] == (dt.date(2025, 1, 31), dt.date(2025, 1, 1))
    assert all(r == (None, None) for r in got[1:])


def test_live_subscription_flags(spark):
    rows = [
        ("a", "1", None, None, "w", None, "2025-01-01", None, None),
        ("b", "1", None, "active", "w", None, "2025-01-01", False, None),
        ("c", "1", None, "canceled", "w", None, "2025-01-01", None, None),
        ("d", "1", None, "cancelled", "w", None, "2025-01-01", None, None),
        ("e", "1", None, "active", "w", None, "2025-01-01", None, True),
    ]
    df = spark.createDataFrame(rows, schemas.SUBSCRIPTIONS)
    assert sorted(r.doc_id for r in S.live_subscriptions(df).collect()) == ["a", "c"]


def _events(spark, rows):
    full = [(f"e{i}", ts, desc, "1", "w", f"s{i}", None, "c", dt.datetime(2025, 1, 1)) for i, (ts, desc) in enumerate(rows)]
    return spark.createDataFrame(full, schemas.SUBSCRIPTION_EVENTS)


def test_event_range_includes_the_end_day(spark):
    ev = _events(spark, [("2025-03-31T23:59:59Z", "new_subscription"), ("2025-04-01T00:00:00.000Z", "new_subscription"),
                         ("2025-03-31T22:00:00-04:00", "new_subscription"), ("2025-03-01", "New_Subscription")])
    got = L.creation_events(ev, "2025-03-01", "2025-03-31").collect()
    assert len(got) == 2


def test_wallet_range_and_card_range_end_rules(spark):
    wallet = spark.createDataFrame(
        [(1, "2025-03-31", None, "x", "regular_payment", "approved", 1.0, "ARS"),
         (2, "2025-03-31T08:00:00", None, "x", "regular_payment", "approved", 1.0, "ARS")], schemas.WALLET_PAYMENTS)
    assert V.wallet_payments_in_range(wallet, "2025-03-01", "2025-03-31").count() == 1
    card = spark.createDataFrame(
        [("a", "2025-03-31", "succeeded", "X", 1.0, "usd", "c"), ("b", "2025-03-31T08:00:00", "succeeded", "X", 1.0, "usd", "c")],
        schemas.CARD_PAYMENTS)
    assert V.card_subscription_payments(card, "2025-03-01", "2025-03-31").count() == 0


def test_wallet_month_with_only_cancellations_has_no_row(spark):
    rows = [(f"id{i}", "p", "cancelled", "2025-01-10", "2025-02-10", 1, None) for i in range(3)]
    rows.append(("x", "p", "authorized", "2025-01-05", None, 1, None))
    df = spark.createDataFrame(rows, schemas.WALLET_SUBSCRIBERS)
    got = {r.month: (r.creations_count, r.cancelations_count) for r in L.wallet_monthly_lifecycle(df, 2025).collect()}
    assert got == {dt.date(2025, 1, 1): (4, 0)}


def test_net_monthly_null_versus_zero(spark):
    lc = spark.createDataFrame([(dt.date(2025, 1, 1), "created", 5), (dt.date(2025, 1, 1), "cancelled", 2)],
                               "month date, kind string, count bigint")
    consumer = L.net_monthly(lc, fill_missing=False).first()
    business = L.net_monthly(lc, fill_missing=True).first()
    assert consumer.net is None and consumer.incomplete is None
    assert business.net == 3 and business.incomplete == 0


def test_convert_with_missing_rate(spark):
    totals = spark.createDataFrame([("USD", Decimal("10.00")), ("EUR", Decimal("10.00")), ("XXX", Decimal("10.00")), (None, Decimal("1.00"))],
                                   "currency string, amount decimal(18,2)")
    rates = spark.createDataFrame([("EUR", Decimal("1.08"))], "currency string, usd_per_unit decimal(18,8)")
    got = {r.currency: (r.amount_usd, r.fx_missing) for r in V.convert_totals(totals, rates).collect()}
    assert got == {"USD": (Decimal("10.00"), False), "EUR": (Decimal("10.80"), False),
                   "XXX": (Decimal("10.00"), True), None: (Decimal("1.00"), True)}


def test_checkout_conversion_needs_strictly_later_subscription(spark):
    sessions = spark.createDataFrame(
        [("s1", "w5491100000001", "a@example.com", "cus_1", 100, "2025-01-01", "Argentina"),
         ("s2", "w5491100000001", "a@example.com", "cus_2", 100, "2025-01-01", "Argentina"),
         ("s3", "w5491100000001", "a@example.com", None, 100, "2025-01-01", "Argentina")],
        "session_id string, client_reference_id string, customer_email string, customer_id string, created bigint, "
        "created_date string, country string")
    subs = spark.createDataFrame(
        [("a", "cus_1", 100, "active"), ("b", "cus_1", 101, "active"), ("c", "cus_1", 105, "active"), ("d", "cus_1", 110, "canceled"),
         ("e", "cus_2", 100, "active")], schemas.CARD_SUBSCRIPTIONS)
    got = [(r.session_id, r.sub_id, r.sub_created) for r in C.checkout_conversions(sessions, subs).collect()]
    assert got == [("s1", "c", 105)]


def test_recovery_funnel_keeps_zero_stages(spark):
    df = spark.createDataFrame([("s1", "c", "active", "x"), ("s2", "c", "trialing", "x"), ("s3", "c", None, "x")],
                               schemas.RECOVERY_SUBSCRIPTIONS)
    got = [(r.position, r.stage, r["count"]) for r in R.recovery_funnel(df).orderBy("position").collect()]
    assert got == [(1, "Entered Recovery", 3), (2, "Unpaid", 0), (3, "Past Due", 0), (4, "Active", 1), (5, "Canceled", 0),
                   (6, "Incomplete", 0)]


def test_onboarding_top_answers_remainder(spark):
    rows = [(f"id{i}", "2025-01-01", f"answer{i}", None, None, None) for i in range(9)]
    df = spark.createDataFrame(rows, schemas.ONBOARDINGS)
    got = O.onboarding_top_answers(df, "role", 7).orderBy("position").collect()
    assert len(got) == 8
    assert all(r.percentage == Decimal("11.11") and not r.is_remainder for r in got[:7])
    assert (got[7].answer, got[7]["count"], got[7].percentage, got[7].is_remainder) == ("Otros", 2, Decimal("22.22"), True)


def test_onboarding_unknown_question(spark):
    df = spark.createDataFrame([], schemas.ONBOARDINGS)
    with pytest.raises(ValueError):
        O.onboarding_distribution(df, "age")


def test_null_reason_counts_under_others_and_not_in_detail(spark):
    rows = [(f"p{i}", "c", "usd", "2025-01-05", 10.0, None if i == 0 else f"r{i}", True, None, None, None) for i in range(8)]
    df = spark.createDataFrame(rows, schemas.FAILED_PAYMENTS)
    monthly = {r.label: r.failed_amount for r in R.top_decline_reasons_monthly(df).collect()}
    assert monthly["Others"] == Decimal("30.00")
    detail = R.decline_reason_detail(df).collect()
    assert len(detail) == 7 and all(r.reason is not None for r in detail)


def test_dollar_label_rounds_half_even(spark):
    df = _one_col(spark, [1234567.5, 1234568.5, 0.5, 999.49], "double")
    assert [r[0] for r in df.select(dollar_label("v")).collect()] == ["$1,234,568", "$1,234,568", "$0", "$999"]


def test_empty_inputs_give_typed_results(spark):
    wallet = spark.createDataFrame([], schemas.WALLET_PAYMENTS)
    card = spark.createDataFrame([], schemas.CARD_PAYMENTS)
    quotes = spark.createDataFrame([], schemas.FX_QUOTES)
    assert V.last_month_wallet_income(wallet).first().income == Decimal("0.00")
    assert V.last_month_card_income(card, quotes).first().income == Decimal("0.00")
    subs = spark.createDataFrame([], schemas.SUBSCRIPTIONS)
    biz = spark.createDataFrame([], schemas.BUSINESS_SUBSCRIPTIONS)
    summary = S.active_subscription_summary(subs, biz).first()
    assert tuple(summary) == (0, 0, 0, 0)
    rec = spark.createDataFrame([], schemas.RECOVERY_SUBSCRIPTIONS)
    assert [r["count"] for r in R.recovery_funnel(rec).collect()] == [0] * 6
    assert L.consumer_monthly_lifecycle(spark.createDataFrame([], schemas.SUBSCRIPTION_EVENTS)).count() == 0


def test_subscription_counts_grain_is_checked(spark):
    df = spark.createDataFrame([], schemas.SUBSCRIPTIONS)
    with pytest.raises(ValueError):
        S.subscription_counts(df, grain="week")
    assert S.subscription_counts(df, grain="DAY").columns == ["date", "country", "provider", "count"]


def test_subscription_counts_dimensions(spark):
    rows = [("a", "5491100000001", None, "active", "w", "r1", "2025-01-02", None, None),
            ("b", "5491100000002", "stripe", "paused", "t", "r1", "2025-01-03", None, None),
            ("c", "5491100000003", "stripe", "active", "w", None, "2025-01-03", None, None)]
    df = spark.createDataFrame(rows, schemas.SUBSCRIPTIONS)
    got = S.subscription_counts(df, grain="month", status="active", reason="all", country=None, provider=None).collect()
    assert [(r.date, r.status, r.reason, r["count"]) for r in got] == [("2025-01", "active", "r1", 1)]


def test_json_documents_tell_present_null_flags_from_absent(spark, scratch_dir):
    import json
    import os

    from subsight.sources.documents import read_subscription_documents

    # Made-up documents: one without flags, one with a flag present as null, one with false.
    docs = [
        {"doc_id": "a", "user_id": "5491100000001", "status": "active", "start_date": "2025-01-01"},
        {"doc_id": "b", "user_id": "5491100000002", "status": "active", "is_experiment_gift": None},
        {"doc_id": "c", "user_id": "5491100000003", "status": "active", "is_free_balance_error": False},
    ]
    path = os.path.join(scratch_dir, "subs.json")
    with open(path, "w") as f:
        f.write("\n".join(json.dumps(d) for d in docs))
    df = read_subscription_documents(spark, path)
    flags = {r.doc_id: (r.is_experiment_gift, r.is_free_balance_error) for r in df.collect()}
    assert flags == {"a": (None, None), "b": (False, None), "c": (None, False)}
    assert [r.doc_id for r in S.live_subscriptions(df).collect()] == ["a"]


def test_number_validity(spark):
    from subsight.functions.geo import with_number_validity

    nums = ["+5491122334455", "+541122334455", "+54112233", "+12125550100", "+121255501", "+999123", "+60123456789", "12"]
    df = spark.createDataFrame([(n,) for n in nums], "n string")
    got = {r.n: (r.country, r.calling_code, r.valid) for r in with_number_validity(df, F.col("n")).collect()}
    assert got["+5491122334455"] == ("Argentina", "54", True)
    assert got["+541122334455"] == ("Argentina", "54", True)
    assert got["+54112233"][2] is False
    assert got["+12125550100"] == ("United States", "1", True)
    assert got["+121255501"][2] is False
    assert got["+999123"] == ("Invalid_number", None, False)
    assert got["+60123456789"] == ("Malaysia", "60", True)
    assert got["12"][2] is False


def test_live_conversion_calls_the_provider_once_per_currency(spark):
    # Made-up payments and a made-up rate provider.
    rows = [("a", "2025-02-01T00:00:00Z", "succeeded", "X", 10.0, "eur", "c"),
            ("b", "2025-02-02T00:00:00Z", "succeeded", "X", 5.0, "EUR", "c"),
            ("c", "2025-02-03T00:00:00Z", "succeeded", None, 7.0, "usd", "c"),
            ("d", "2025-02-04T00:00:00Z", "succeeded", None, 3.0, "xxx", "c"),
            ("e", "2025-02-05T00:00:00Z", "failed", None, 99.0, "eur", "c"),
            ("f", "2025-02-05T00:00:00Z", "succeeded", None, 2.0, "gbp", "c"),
            ("g", "2025-02-05T00:00:00Z", "succeeded", None, 1.0, None, "c")]
    card = spark.createDataFrame(rows, schemas.CARD_PAYMENTS)
    calls = []

    def provider(code):
        calls.append(code)
        if code == "GBP":
            raise TimeoutError("no answer")
        return {"EUR": 1.1}.get(code)

    got = V.live_fx_conversion(card, provider)
    assert got.columns == ["currency", "amount", "rate", "amount_usd", "fx_missing"]
    assert sorted(calls) == ["EUR", "GBP", "XXX"]
    d = Decimal
    assert {tuple(r) for r in got.collect()} == {
        ("EUR", d("15.00"), d("1.1"), d("16.50"), False), ("USD", d("7.00"), d(1), d("7.00"), False),
        ("XXX", d("3.00"), None, d("3.00"), True), ("GBP", d("2.00"), None, d("2.00"), True), (None, d("1.00"), None, d("1.00"), True)}


def test_a_line_break_at_the_end_is_no_part_of_a_number_or_time(spark):
    # Made-up values with a line break after them.
    rows = spark.createDataFrame([("5491122334455\n", "2025-01-01\n"), ("5491122334455", "2025-01-01")], "number string, at string")
    got = rows.select(phone_country("number"), parse_time_parts("at")["event_time"].isNull()).collect()
    assert [tuple(r) for r in got] == [("Invalid_number", True), ("Argentina", False)]


def test_range_and_conversion_options(spark):
    # Made-up payments on the end day and in an unknown currency.
    card = spark.createDataFrame(
        [("a", "2025-03-31T08:00:00Z", "succeeded", None, 2.0, "usd", "c"), ("b", "2025-03-10", "succeeded", None, 1.0, "xxx", "c")],
        schemas.CARD_PAYMENTS)
    assert V.card_topup_payments(card, "2025-03-01", "2025-03-31").count() == 1
    assert V.card_topup_payments(card, "2025-03-01", "2025-03-31", include_end_day=True).count() == 2
    totals = spark.createDataFrame([("USD", Decimal("2.00")), ("XXX", Decimal("1.00"))], "currency string, amount decimal(18,2)")
    rates = spark.createDataFrame([], "currency string, usd_per_unit decimal(18,8)")
    assert [r.currency for r in V.convert_totals(totals, rates, missing="drop").collect()] == ["USD"]
    with pytest.raises(Exception):
        V.convert_totals(totals, rates, missing="error").collect()
    ev = _events(spark, [("2025-03-31T10:00:00Z", "subscription_cancelled"), ("2025-03-30T10:00:00Z", "subscription_cancelled")])
    assert L.cancellation_events(ev, "2025-03-01", "2025-03-31").count() == 2
    assert L.lifecycle_events(ev, "cancelled", "2025-03-01", "2025-03-31", include_end_day=False).count() == 1


def test_detail_pages_continue_the_order(spark):
    # Made-up failed payments with tied amounts.
    rows = [(f"pi_{i:02d}", "c", "usd", "2025-01-01", float(i % 5), None, True, None, None, None) for i in range(23)]
    df = spark.createDataFrame(rows, schemas.FAILED_PAYMENTS)
    pages = [R.failed_payment_detail_page(df, "all", p, 10).orderBy("position").collect() for p in (1, 2, 3, 4)]
    assert [len(p) for p in pages] == [10, 10, 3, 0]
    order = [r.payment_intent for p in pages for r in p]
    expected = [r[0] for r in sorted(rows, key=lambda r: (-r[4], r[0]))]
    assert order == expected and [r.position for p in pages for r in p] == list(range(1, 24))


def test_events_as_subscriptions_and_time_buckets(spark):
    from subsight.functions.dates import time_bucket

    ev = _events(spark, [("2025-03-31T10:00:00-04:00", "new_subscription")])
    shaped = L.events_as_subscriptions(L.creation_events(ev, "2025-03-01", "2025-03-31")).first()
    assert (shaped.start_day, shaped.provider) == (dt.date(2025, 3, 31), "stripe")
    df = spark.createDataFrame([(dt.date(2025, 3, 31),)], "d date")
    assert df.select(time_bucket("d", "Day"), time_bucket("d", "MONTH")).first() == ("2025-03-31", "2025-03")
    with pytest.raises(ValueError):
        time_bucket("d", "week")
