"""Tests for FX rates, prices, refunds, reconciliation and dashboard metrics against hand-computed values."""

from dataclasses import replace
from datetime import date, timedelta
from decimal import Decimal

import pyarrow as pa
import pytest

from appgauge import DayRange
from appgauge.operators import board, purchases, refunds, sales, spend
from appgauge.operators.fx import ExchangeRates
from appgauge.plans import money
from appgauge.plans.history import History
from appgauge.settings import DEMO_SETTINGS
from tests.builders import (
    ad_report_row,
    event,
    make_df,
    business_noon,
    make_event_log,
    march_date,
    order_number,
    registered,
    store_order,
    spend_line,
    values,
    voided_purchase,
    write_tables,
)

FRIDAY = march_date(7)
SUNDAY = march_date(9)
MONDAY = march_date(10)


def quotes(day, **per_eur):
    return [
        {"rate_date": day, "currency": code, "per_eur": rate}
        for code, rate in per_eur.items()
    ]


def make_purchase_events(spark, events, **registry_fields):
    return purchases.purchase_events(
        make_event_log(spark, events),
        make_df(spark, "app_registry", [registered(**registry_fields)]),
        DEMO_SETTINGS,
    )


def test_fx_rates_use_latest_quote_date_or_fallback(spark):
    quote_rows = (
        quotes(FRIDAY, KRW=1500.0, USD=1.25)
        + quotes(march_date(8), USD=9.0)
        + quotes(MONDAY, KRW=1600.0)
    )
    rules = make_df(
        spark, "currency_rules", [{"currency": "USD", "fallback_rate": 1000.0}]
    )
    expected = [
        (march_date(6), "USD", 1000.0, "fallback"),
        (SUNDAY, "KRW", 1.0, "base"),
        (SUNDAY, "USD", 1200.0, "quote"),
        (SUNDAY, "XXX", 0.0, "missing"),
        (MONDAY, "USD", 1000.0, "fallback"),
        (date(2031, 1, 1), "EUR", 1600.0, "quote"),
    ]
    facts = spark.createDataFrame(
        pa.Table.from_pylist([{"day": row[0], "currency": row[1]} for row in expected])
    )
    facts_with_rates = ExchangeRates(
        make_df(spark, "fx_quotes", quote_rows), rules, "KRW"
    ).attach(facts)
    assert (
        values(facts_with_rates, "day", "currency", "rate", "rate_source") == expected
    )


def test_price_rules_apply_in_order_and_treat_zero_as_missing(spark):
    rows = [
        event("iap_purchase", "a", value=2.5, micros=9, currency="usd"),
        event("iap_purchase", "b", value=0, micros=1_990_000, currency="USD"),
        event("iap_purchase", "c", value=5, won=1400),
        event("iap_purchase", "d", sku="gems", country="South Korea"),
        event("iap_purchase", "e", product_id="gems", order_id=""),
        event("iap_purchase", "f", sku="unlisted"),
        event("iap_purchase", "g", won=1400, order="1.2.3.4.5"),
        event("iap_purchase", "test phone", won=1400, model="TD-100"),
    ]
    custom_purchases = purchases.classify_custom_purchases(
        make_purchase_events(
            spark, rows, sku_prices=[{"sku": "gems", "krw": 1200.0, "usd": 0.99}]
        )
    )
    assert values(
        custom_purchases, "user_pseudo_id", "price_rule", "currency", "amount"
    ) == [
        ("a", "value", "USD", 2.5),
        ("b", "micros", "USD", 1.99),
        ("c", "won", "KRW", 1400.0),
        ("d", "list", "KRW", 1200.0),
        ("e", "list", "USD", 0.99),
        ("f", "unpriced", None, None),
        ("g", "forged", None, None),
    ]


def test_custom_purchases_only_count_on_days_without_standard_revenue(spark):
    rows = [
        event("purchase", at=march_date(1), value=1.0, currency="USD"),
        event("iap_purchase", at=march_date(1), won=1400),
        event("purchase", at=march_date(2), value=0, currency="USD"),
        event("iap_purchase", at=march_date(2), won=1400),
        event("iap_purchase", at=march_date(2), won=99_000, order_id="forged"),
    ]
    revenue = values(
        purchases.event_revenue(make_purchase_events(spark, rows)),
        "day",
        "amount",
        "source",
    )
    assert revenue == [(march_date(1), 1, "standard"), (march_date(2), 1400, "custom")]


@pytest.mark.parametrize(
    ("days_since_run", "look_back"), [(0, 3), (10, 11), (90, 60), (None, 60)]
)
def test_lookback_window_grows_with_days_since_last_run(days_since_run, look_back):
    last_run = (
        None if days_since_run is None else DEMO_SETTINGS.days_ago(days_since_run)
    )
    assert purchases.PRIMARY_LOOK_BACK.scan(
        last_run, DEMO_SETTINGS.today
    ) == DEMO_SETTINGS.since(look_back)


def test_void_matches_by_order_id_or_nearest_event_without_order_id(spark):
    def make_purchase(day, minutes, amount_krw, **fields):
        return event(
            "iap_purchase",
            at=business_noon(march_date(day), minutes=minutes),
            won=amount_krw,
            **fields,
        )

    rows = [
        make_purchase(1, 1, 1, order_id=order_number(9)),
        make_purchase(1, 4, 2),
        make_purchase(1, 10, 3),
        make_purchase(3, 0, 4),
        make_purchase(3, 600, 5, order_id=order_number(3)),
        make_purchase(5, -10, 6),
        make_purchase(5, 24 * 60, 7, order_id=order_number(5)),
        make_purchase(7, -2, 8),
        make_purchase(7, 2, 9),
    ]
    voided_orders = make_df(
        spark,
        "voided_orders",
        [
            voided_purchase(order_number(d), business_noon(march_date(d)))
            for d in (1, 3, 5, 7)
        ],
    )
    voids = refunds.decode_voids(
        voided_orders,
        make_df(spark, "app_registry", [registered()]),
        DEMO_SETTINGS.zone,
    )
    matches = values(
        refunds.match_refunds(voids, make_purchase_events(spark, rows)),
        "void_id",
        "match_kind",
        "amount",
    )
    assert [match[1:] for match in matches] == [
        ("time", 2),
        ("order", 5),
        ("none", None),
        ("time", 8),
    ]


def test_coverage_ranges_merge_consecutive_months_and_end_at_last_order():
    coverage = sales.Coverage(
        ("", "202412", "202502", "202503", "202504", "202513"), march_date(9)
    )
    december = DayRange(date(2024, 12, 1), date(2024, 12, 31))
    assert coverage.stretches() == [december, DayRange(date(2025, 2, 1), march_date(9))]


def test_void_after_report_coverage_still_matches_reported_purchase(spark, tmp_path):
    """Otherwise the void would match another user's purchase and deduct it from revenue."""
    just_after_coverage = business_noon(march_date(11), hours=-12)
    reported_purchase = event(
        "purchase",
        at=just_after_coverage - timedelta(hours=23),
        won=5,
        order=order_number(1),
    )
    data_dir = write_tables(
        tmp_path,
        app_registry=[registered()],
        store_orders=[store_order(MONDAY)],
        voided_orders=[voided_purchase(order_number(1), just_after_coverage)],
        app_events=[
            reported_purchase,
            event("purchase", "stranger", just_after_coverage, won=7),
        ],
    )
    assert money.refund_adjustments(spark, data_dir).isEmpty()


def test_refunds_are_subtracted_from_buyers_only_once(spark, tmp_path):
    order_rows = [
        store_order(MONDAY),
        store_order(MONDAY, "1,000"),
        store_order(MONDAY, "-1000", "Refund"),
        store_order(MONDAY, status="Cancelled"),
    ]
    data_dir = write_tables(
        tmp_path, store_orders=order_rows, app_registry=[registered(biz="paid")]
    )
    daily_sales = sales.daily_sales(
        History(spark, data_dir, DEMO_SETTINGS).monthly_sales()
    )
    assert values(daily_sales, "net", "net_orders", "refunds") == [(1000, 1, 1)]
    assert values(money.paid_buyers(spark, data_dir), "buyers") == [1]


def test_only_positive_spend_remainder_is_unassigned(spark):
    rows = []
    for day, campaign_cost in ((1, 70.0), (2, 120.0)):
        campaign = spend_line(
            day + 10,
            march_date(day),
            campaign_cost,
            grain="campaign",
            package_id="example.harbor",
        )
        rows += [spend_line(day, march_date(day), 100.0), campaign]
    ad_spend = make_df(spark, "ad_spend", rows)
    allocation = spend.allocate_spend(
        spend.account_spend(spend.parse_account_lines(ad_spend)),
        spend.campaign_spend(spend.parse_campaign_lines(ad_spend)),
        make_df(spark, "app_registry", [registered()]),
        DayRange(march_date(1), march_date(2)),
    )
    expected = [
        (march_date(1), "_unassigned", 30),
        (march_date(1), "harbor", 70),
        (march_date(2), "harbor", 120),
    ]
    assert values(allocation, "day", "app", "cost") == expected


@pytest.mark.parametrize(
    ("today", "projected"), [(date(2025, 4, 11), 3000.0), (date(2025, 4, 1), 0.0)]
)
def test_revenue_projection_excludes_partial_day(spark, today, projected):
    revenue_by_day = {today - timedelta(1): 1000.0, today: 777.0}
    rows = [
        {"app": "harbor", "day": day, "ad_krw": krw, "purchase_krw": 0.0}
        for day, krw in revenue_by_day.items()
    ]
    apps = make_df(spark, "app_registry", [registered()])
    run_rate = board.revenue_run_rate(
        spark.createDataFrame(pa.Table.from_pylist(rows)), apps, today
    )
    assert dict(values(run_rate, "app", "projected_krw")) == {
        "harbor": projected,
        "_other": 0.0,
        "_total": projected,
    }


def test_revenue_uses_highest_priority_available_source(spark, tmp_path):
    """The sales report covers March 1-10 but not February. Tax is 10% and 1 USD is 1,000 KRW."""
    before_coverage = march_date(-5)
    covered_day = march_date(5)
    after_coverage = march_date(12)

    def make_purchase(app, day, **fields):
        return event("purchase", at=day, app=app, value=1100, currency="KRW", **fields)

    def make_manual_order(order_id, day):
        order = {"order_id": order_id, "package_id": "example.side", "earn": Decimal(7)}
        return {**order, "ordered_at": business_noon(day), "order_date": day}

    def make_ledger_entry(entry_id, day):
        fields = {"entry_date": str(day), "series": "ad_revenue", "amount_text": "30"}
        return {"entry_id": entry_id, "entered_at": DEMO_SETTINGS.now, **fields}

    data_dir = write_tables(
        tmp_path,
        app_registry=[registered(), registered("side", ad_names=["Side"])],
        currency_rules=[
            {"currency": "KRW", "tax_rate": 0.1},
            {"currency": "USD", "fallback_rate": 1000.0},
        ],
        store_orders=[
            store_order(MONDAY, "200"),
            store_order(MONDAY, "400", package_id="stranger"),
        ],
        app_events=[
            *(
                make_purchase(app, day)
                for app in ("harbor", "side")
                for day in (before_coverage, covered_day, after_coverage)
            ),
            make_purchase("side", march_date(15), transaction_id=order_number(1)),
        ],
        voided_orders=[
            voided_purchase(
                order_id, business_noon(march_date(15)), package_id="example.side"
            )
            for order_id in (order_number(1), "voided")
        ],
        manual_orders=[
            make_manual_order("reported", covered_day),
            make_manual_order("new", march_date(14)),
            make_manual_order("voided", march_date(16)),
        ],
        ad_network_report=[ad_report_row(1, march_date(1), "Side", 2_000_000)],
        ledger_entries=[
            make_ledger_entry(1, march_date(1)),
            make_ledger_entry(2, march_date(2)),
        ],
    )
    revenue = History(
        spark, data_dir, replace(DEMO_SETTINGS, earlier_sync_runs=())
    ).revenue()
    assert values(revenue, "app", "day", "ad_krw", "purchase_krw", "provisional") == [
        ("_other", MONDAY, 0, 340, False),
        ("harbor", before_coverage, 0, 850, True),
        ("harbor", march_date(2), 30, 0, False),
        ("harbor", MONDAY, 0, 170, False),
        ("harbor", after_coverage, 0, 850, True),
        ("side", march_date(1), 2000, 0, False),
        ("side", after_coverage, 0, 850, True),
        ("side", march_date(14), 0, 7, False),
        ("side", march_date(15), 0, 0, True),
    ]
