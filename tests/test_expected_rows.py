"""Small made-up inputs whose reports were worked out by hand."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal as D

import pytest

from subsight import schemas
from subsight.operators import checkout as C
from subsight.operators import events as E
from subsight.operators import ledger as G
from subsight.operators import lifecycle as L
from subsight.operators import revenue as V
from subsight.operators import subscriptions as S

JAN, FEB, MAR, APR = (dt.date(2025, m, 1) for m in (1, 2, 3, 4))


def event(number, time, kind, subscription="s1", received=None, customer="c1"):
    """An event that arrived at once unless ``received`` says otherwise."""
    at = dt.datetime.fromisoformat(received or time[:19])
    return (f"e{number}", time, kind, "5491100000001", "w", subscription, None, customer, at)


@pytest.fixture(scope="module")
def quotes(spark):
    def pair(n, day, base, rate):
        return (n, dt.datetime.fromisoformat(f"{day}T12:00:00"), "pair", f"{base}/USD",
                json.dumps({"result": "success", "base_code": base, "target_code": "USD", "conversion_rate": rate}))

    return spark.createDataFrame([
        pair(1, "2025-01-10", "EUR", 1.1), pair(2, "2025-02-10", "EUR", 1.2), pair(3, "2025-02-10", "BRL", "NaN"),
        (4, dt.datetime(2025, 1, 5), "official", "USD/ARS", json.dumps({"compra": 990, "venta": 1000})),
        (5, dt.datetime(2025, 2, 5), "official", "USD/ARS", '{"venta":null}'),
        (6, dt.datetime(2025, 2, 6), "official", "USD/ARS", "<html>busy</html>"),
    ], schemas.FX_QUOTES)


@pytest.fixture(scope="module")
def card(spark):
    return spark.createDataFrame([
        ("p1", "2025-01-09T10:00:00Z", "succeeded", "CONSUMERAPP", 5.32, "usd", "a"),
        ("p2", "2025-01-20T10:00:00Z", "succeeded", "BIZAPP", 15.0, "eur", "b"),
        ("p3", "2025-02-20T23:30:00-04:00", "succeeded", None, 10.0, "EUR", "a"),
        ("p4", "2025-02-21T10:00:00Z", "succeeded", None, 4.0, None, "a"),
        ("p5", "2025-02-22T10:00:00Z", "failed", None, 99.0, "usd", "a"),
        ("p6", "N/A", "succeeded", None, 7.0, "usd", "a"),
    ], schemas.CARD_PAYMENTS)


@pytest.fixture(scope="module")
def wallet(spark):
    return spark.createDataFrame([
        (1, "2025-01-31T10:00:00Z", "2025-02-01T08:00:00Z", "Consumer Plus", "recurring_payment", "approved", 2500.0, "ARS"),
        (2, "2025-02-03T10:00:00Z", "2025-02-03T10:00:00Z", "single_payment_C", "regular_payment", "refunded", 500.0, "ARS"),
        (3, "2025-02-04T10:00:00Z", None, "x", "regular_payment", "approved", 900.0, "ARS"),
    ], schemas.WALLET_PAYMENTS)


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_monthly_totals_of_three_sources(spark):
    events = spark.createDataFrame([
        event(1, "2025-01-05T00:00:00Z", "new_subscription"), event(2, "2025-01-06", "subscription_already_created"),
        event(3, "2025-02-01T00:00:00Z", "subscription_cancelled"), event(4, "2025-02-02T00:00:00Z", "subscription_incomplete_expired"),
        event(5, "2025-02-03T00:00:00Z", "Subscription_cancelled"), event(6, "2024-12-31T23:59:59Z", "new_subscription"),
    ], schemas.SUBSCRIPTION_EVENTS)
    business = spark.createDataFrame([
        ("b1", "x", "active", "2025-01-10T00:00:00Z", None, None), ("b2", "x", "canceled", "2024-06-01T00:00:00Z", "2025-03-02T00:00:00Z", None),
    ], schemas.BUSINESS_SUBSCRIPTIONS)
    subscriber = ("w1", "Plus Mensual", "cancelled", "2025-01-15", "2025-01-25", 1, None)
    exports = spark.createDataFrame([subscriber, subscriber, ("w2", "Plus Mensual", "authorized", "2025-02-15", None, 1, None)], schemas.WALLET_SUBSCRIBERS)
    got = rows(L.monthly_subscription_totals(events, business, exports), "month")
    # month, consumer created, cancelled, incomplete, business the same, wallet created, cancelled, totals, net
    assert got == [
        (JAN, 2, 0, 0, 1, 0, 0, 1, 1, 4, 1, 0, 3),
        (FEB, 0, 1, 1, 0, 0, 0, 1, 0, 1, 1, 1, -1),
        (MAR, 0, 0, 0, 0, 1, 0, 0, 0, 0, 1, 0, -1),
    ]
    assert rows(L.business_monthly_lifecycle(business), "month") == [(JAN, "created", 1), (MAR, "cancelled", 1)]


def test_monthly_income(wallet, card, quotes):
    assert rows(V.monthly_topup_income(card, quotes, as_of="2025-07-15"), "month") == [(FEB, D("16.00"))]
    got = rows(V.monthly_total_income(wallet, card, quotes, as_of="2025-07-15"), "month")
    assert got == [(JAN, D("0.00"), D("20.32"), D("0.00"), D("20.32"), D("20.32")), (FEB, D("3.00"), D("0.00"), D("16.00"), D("16.00"), D("19.00"))]


def test_last_month_summary(wallet, card, quotes):
    got = rows(V.last_month_income_summary(wallet, card, quotes, as_of="2025-03-15"), "window_start")
    assert got == [(FEB, D("2500.00"), D("16.00"), D("1000.00000000"), D("18.50"))]


def test_income_at_each_days_rate(card, quotes):
    assert rows(V.card_income_usd_asof(card, quotes), "month") == [(JAN, 2, D("21.82"), 0), (FEB, 2, D("16.00"), 1)]


def test_ledger(wallet, card, quotes):
    receipts = G.card_receipts(card).unionByName(G.wallet_receipts(wallet))
    got = [(r.payment_id, r.day, r.product, r.amount_usd, r.fx_missing) for r in G.income_ledger(receipts, quotes).orderBy("payment_id").collect()]
    assert got == [
        ("1", FEB, "Suscripciones", D("2.50"), False),
        ("p1", dt.date(2025, 1, 9), "Plus US / ESP", D("5.32"), False),
        ("p2", dt.date(2025, 1, 20), "Plus-monthly", D("16.50"), False),
        ("p3", dt.date(2025, 2, 20), "Recarga", D("12.00"), False),
        ("p4", dt.date(2025, 2, 21), "Recarga", D("4.00"), True),
    ]
    assert [(r.payment_id, r.reason) for r in G.undated_receipts(receipts).orderBy("payment_id").collect()] == [("3", "missing date"), ("p6", "unusable date")]


def ledger_of(spark, payments):
    full = [("card", f"p{i}", dt.date.fromisoformat(day), who, product, "USD", D(usd), D(usd), False) for i, (day, who, product, usd) in enumerate(payments)]
    return spark.createDataFrame(full, "source string, payment_id string, day date, customer_id string, product string, currency string, "
                                       "amount decimal(18,2), amount_usd decimal(18,2), fx_missing boolean")


def test_revenue_movement(spark):
    ledger = ledger_of(spark, [
        ("2024-12-05", "grows", "Plus-monthly", "10.00"), ("2025-01-05", "grows", "Plus-monthly", "15.00"), ("2025-02-05", "grows", "Plus-monthly", "12.00"),
        ("2024-11-05", "returns", "Telegram", "2.00"), ("2025-02-05", "returns", "Telegram", "3.00"),
        ("2025-02-28", "yearly", "Plus-yearly", "1.26"),  # 0.105 a month: 0.10
        ("2025-01-05", "tops up", "Recarga", "50.00"),
    ])
    got = rows(G.monthly_revenue_movement(ledger, "2025-01-01", "2025-04-30"), "month")
    # month, opening, new, returning, expansion, contraction, lost, closing
    assert got == [
        (JAN, *map(D, ("10.00", "0.00", "0.00", "5.00", "0.00", "0.00", "15.00"))),
        (FEB, *map(D, ("15.00", "0.10", "3.00", "0.00", "3.00", "0.00", "15.10"))),
        (MAR, *map(D, ("15.10", "0.00", "0.00", "0.00", "0.00", "15.00", "0.10"))),
        (APR, *map(D, ("0.10", "0.00", "0.00", "0.00", "0.00", "0.00", "0.10"))),
    ]


def test_customer_value(spark):
    ledger = ledger_of(spark, [("2025-01-05", "a", "Telegram", "2.00"), ("2025-03-05", "a", "Recarga", "3.00"), ("2025-01-30", "b", "Telegram", "1.00"),
                               ("2025-03-31", "c", "Telegram", "4.00"), ("2025-04-01", "d", "Telegram", "9.00")])
    assert rows(G.cohort_lifetime_value(ledger, "2025-03-31"), "cohort_month", "months_since") == [
        (JAN, 0, 2, D("3.00"), D("3.00"), 1.5), (JAN, 1, 2, D("0.00"), D("3.00"), 1.5), (JAN, 2, 2, D("3.00"), D("6.00"), 3.0),
        (MAR, 0, 1, D("4.00"), D("4.00"), 4.0)]


@pytest.fixture(scope="module")
def log(spark):
    return E.clean_events(spark.createDataFrame([
        event(1, "2025-01-01T10:00:00Z", "new_subscription"), event(2, "2025-01-01T11:00:00Z", "subscription_already_created"),
        event(3, "2025-01-03T10:00:00Z", "subscription_cancelled"), event(3, "2025-01-03T10:00:00Z", "subscription_cancelled", received="2025-03-20T10:00:00"),
        event(4, "2025-01-05T10:00:00Z", "new_subscription"),
        event(5, "2025-01-02T10:00:00Z", "new_subscription", "s2", customer="c2"), event(6, "2025-01-02T12:00:00Z", "subscription_cancelled", "s2", customer="c2"),
        event(7, "2025-02-01T10:00:00-04:00", "new_subscription", "s3", received="2025-02-01T13:00:00", customer="c3"),
        event(8, "2025-02-02T10:00:00Z", "invoice_paid", "s3", received="2025-02-10T10:00:00", customer="c3"),
    ], schemas.SUBSCRIPTION_EVENTS))


def test_status_history_and_daily_base(log):
    history = E.subscription_status_history(log)
    at = lambda day, hour=10: dt.datetime(2025, 1, day, hour)
    assert rows(history.where("subscription_id = 's1'"), "period") == [
        ("s1", 1, "created", at(1), at(3), 2), ("s1", 2, "cancelled", at(3), at(5), 1), ("s1", 3, "created", at(5), None, 1)]
    days = rows(E.daily_active_base(history, "2025-01-02", "2025-01-06"), "day")
    assert [r[1:] for r in days] == [(1, 0, 0), (0, 0, 1), (0, 0, 0), (1, 1, 0), (1, 0, 0)]


def test_lifespans_retention_and_lateness(log):
    spans = E.subscription_lifespans(log)
    assert [(r.subscription_id, r.lifespan_days) for r in spans.orderBy("subscription_id").collect()] == [("s1", 2), ("s2", 0), ("s3", None)]
    assert rows(E.monthly_cohort_retention(spans, "2025-02-28"), "cohort_month", "months_since") == [
        (JAN, 0, 2, 0, 0.0), (JAN, 1, 2, 0, 0.0), (FEB, 0, 1, 1, 1.0)]
    assert rows(E.late_event_report(log), "month") == [(JAN, 6, 0, 0, 0), (FEB, 2, 1, 1, 1)]


def test_hot_customers(spark):
    events = spark.createDataFrame([event(i, "2025-01-01", "x", f"s{i % 2}", customer="hot") for i in (1, 2, 3, 3)]
                                   + [event(9, "2025-01-01", "x", None, customer=None)], schemas.SUBSCRIPTION_EVENTS)
    assert rows(E.hot_customer_event_profile(events), "rank") == [(1, "hot", 4, 3, 2, 0.8), (2, None, 1, 1, 0, 0.2)]


def test_reconciliation(spark, log):
    listed = spark.createDataFrame([("x", "c1", 1, "active"), ("y", "c1", 1, "active"), ("z", "c2", 1, "active"), ("v", None, 1, "active")], schemas.CARD_SUBSCRIPTIONS)
    assert rows(E.subscription_reconciliation(E.subscription_current_state(log), listed), "customer_id") == [
        ("c1", 1, 2, "counts differ"), ("c2", 0, 1, "list only"), ("c3", 1, 0, "log only")]


def test_active_by_provider_and_country(spark):
    docs = [("a", "5491100000001", None, "active", "w", None, "2025-01-01", None, None), ("b", "123", "stripe", "authorized", "t", None, "2025-01-01", None, None),
            ("c", "+549110000000", None, "active", "w", None, "2025-01-01", None, None), ("d", "5491100000001", None, "active", None, None, "2025-01-01", None, None),
            ("e", "5491100000001", None, "active", "w", None, "N/A", None, None)]
    got = rows(S.active_by_provider_country(spark.createDataFrame(docs, schemas.SUBSCRIPTIONS)), "provider", "country")
    assert got == [("mp", "Argentina", 1), ("mp", "Invalid_number", 1), ("stripe", "Telegram", 1)]


SESSION = "session_id string, client_reference_id string, customer_email string, customer_id string, created bigint, created_date string, country string"


def test_followup_list(spark):
    sessions = spark.createDataFrame([
        ("s1", None, "Ana@example.com ", None, 5, None, "Spain"), ("s2", None, "ana@example.com", "c9", None, None, None), ("s3", None, "ana@EXAMPLE.com", None, 5, None, "Chile"),
        ("s4", None, "bo@example.com", "c1", 7, None, None), ("s5", None, "bo@example.com", None, 8, None, None),
        ("s6", None, " ", None, 1, None, None), ("s7", None, "biz@example.com", None, 1, None, "Business"), ("s8", None, None, None, 1, None, None),
    ], SESSION)
    subs = spark.createDataFrame([("x", "c1", 1, "active"), ("y", "c9", 1, "canceled"), ("z", None, 1, "active")], schemas.CARD_SUBSCRIPTIONS)
    assert rows(C.checkout_followup_list(sessions, subs), "email") == [("ana@example.com", 3, "s3", 5, "Chile")]


def test_a_busy_customers_sessions_all_convert(spark):
    sessions = spark.range(500).selectExpr("cast(id as string) session_id", "'w1' client_reference_id", "'a@example.com' customer_email",
                                           "'hot' customer_id", "id created", "'2025-01-01' created_date", "'Spain' country")
    subs = spark.createDataFrame([("x", "hot", 400, "active")], schemas.CARD_SUBSCRIPTIONS)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert [tuple(r) for r in C.customer_shares(sessions, 60).collect()] == [("hot", 9)]
        joined = C.with_newest_subscription(sessions, subs, "left", 60)
        assert joined.where("sub_id = 'x'").count() == 500 and set(joined.columns) == {*sessions.columns, "sub_id", "sub_created"}
        assert C.checkout_conversions(sessions, subs).count() == 400
        assert rows(C.checkout_funnel(sessions, subs), "position") == [(1, "Expired Sessions", 500), (2, "Emailed", 500), (3, "Subscribed", 400)]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_involuntary_churn(spark):
    # Made-up events: s1 fails and is lost, s2 fails too long ago, s3 pays after a failure, s4 has no payments, s5 fails afterwards.
    log = [("s1", "payment_failed", "2025-03-01"), ("s1", "subscription_cancelled", "2025-03-31"), ("s2", "payment_failed", "2025-03-01"),
           ("s2", "subscription_cancelled", "2025-04-01"), ("s3", "payment_failed", "2025-03-01"), ("s3", "invoice_paid", "2025-03-02"),
           ("s3", "subscription_cancelled", "2025-03-03"), ("s4", "subscription_cancelled", "2025-03-03"), ("s5", "subscription_cancelled", "2025-03-03"),
           ("s5", "payment_failed", "2025-03-04"), ("s6", "subscription_cancelled", "2025-05-01")]
    clean = spark.createDataFrame([(f"e{i}", s, d, t) for i, (s, d, t) in enumerate(log)], "event_id string, subscription_id string, description string, t string").selectExpr(
        "event_id", "subscription_id", "description", "cast(t as timestamp_ntz) event_time", "cast(t as timestamp_ntz) received_at")
    got = rows(E.involuntary_churn(clean, "2025-02-10", "2025-04-30"), "month")
    assert [r[1:] for r in got] == [(0, 0, 0, None), (4, 1, 3, 0.25), (1, 0, 1, 0.0)]
