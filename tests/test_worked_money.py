"""Test the financial reports against hand-calculated values for a small app portfolio.

The exchange rate is 1,000 KRW per USD, KRW prices include 10% tax, and the store fee is 15%.

    day      source                                  app      KRW
    Jan 10   purchase, 2,000 KRW before tax          harbor   1,700
    Feb 19   ad revenue, 1 USD                       harbor   1,000   day before the payback window
    Feb 20   ad revenue, 2 USD                       harbor   2,000
    Mar 5    purchase, 10,000 KRW before tax         harbor   8,500
    Mar 5    ad revenue, 3 USD, unmapped app name    _other   3,000
"""

from dataclasses import replace
from datetime import date, timedelta

import pytest
from pytest import approx

from appgauge.plans import board, money, retention, runs
from appgauge.settings import DEMO_SETTINGS, DayRange, Series
from tests.builders import (
    ad_report_row,
    event,
    march_date,
    order_number,
    registered,
    store_order,
    spend_line,
    values,
    write_tables,
)

JAN, FEB, MAR = (date(2025, month, 1) for month in (1, 2, 3))
FEB_19, FEB_20 = march_date(-9), march_date(-8)
RULES = [
    {"currency": "USD", "fallback_rate": 1000.0},
    {"currency": "KRW", "tax_rate": 0.1},
]


def ledger_entry(entry_id, day, series, amount, note=None):
    fields = {
        "entry_date": str(day),
        "series": series,
        "amount_text": amount,
        "note": note,
    }
    return {"entry_id": entry_id, "entered_at": DEMO_SETTINGS.now, **fields}


def assert_rows(df, columns, expected):
    assert values(df, *columns.split()) == [approx(row) for row in expected]


@pytest.fixture(scope="module")
def portfolio(tmp_path_factory):
    campaign_fields = {
        "grain": "campaign",
        "package_id": "example.harbor",
        "conversions": 2.0,
    }
    return write_tables(
        tmp_path_factory.mktemp("portfolio"),
        app_registry=[registered(ad_names=["Harbor"]), registered("idle")],
        currency_rules=RULES,
        store_orders=[
            store_order(date(2025, 1, 10), "2000"),
            store_order(march_date(5), "10000"),
        ],
        ad_network_report=[
            ad_report_row(1, FEB_19, "Harbor", 1_000_000),
            ad_report_row(1, FEB_20, "Harbor", 2_000_000),
            ad_report_row(1, march_date(5), "Unknown", 3_000_000),
        ],
        ad_spend=[
            spend_line(1, FEB_19, 700.0),
            spend_line(2, FEB_20, 5000.0),
            spend_line(3, march_date(5), 4000.0),
            spend_line(4, FEB_20, 3000.0, **campaign_fields),
            spend_line(5, march_date(5), 4000.0, **campaign_fields),
        ],
        app_events=[
            event(user=user, at=day, touch=day)
            for user, day in (("ann", FEB_20), ("bob", FEB_20), ("cy", march_date(5)))
        ],
    )


def test_app_roi(spark, portfolio):
    assert_rows(
        board.app_roi(spark, portfolio),
        "app spend ad_krw purchase_krw profit_krw roas new_users spend_per_new_user",
        [
            ("_other", 0, 3000, 0, 3000, None, None, None),
            ("_total", 9000, 5000, 8500, 4500, 1.5, 3, 3000),
            ("_unassigned", 2000, 0, 0, -2000, 0, None, None),
            ("harbor", 7000, 2000, 8500, 3500, 1.5, 3, 7000 / 3),
            ("idle", 0, 0, 0, 0, None, None, None),
        ],
    )


def test_payback_curve(spark, portfolio):
    curve = values(
        board.payback_curve(spark, portfolio), "day", "new_users", "total_profit_krw"
    )
    assert (len(curve), curve[0], curve[-1]) == (
        29,
        (FEB_20, 2, -3000),
        (march_date(20), 0, 4500),
    )
    assert curve[12:14] == [(march_date(4), 0, -3000), (march_date(5), 1, 4500)]


def test_monthly_summary(spark, portfolio):
    assert_rows(
        board.monthly_summary(spark, portfolio),
        "month ad_krw purchase_krw mean_dau new_users dau_incomplete is_current",
        [
            (JAN, 0, 1700, None, None, True, False),
            (FEB, 3000, 0, 2, 2, True, False),
            (MAR, 3000, 8500, 1, 1, True, True),
        ],
    )


def test_app_month_revenue(spark, portfolio):
    assert_rows(
        board.app_month_revenue(spark, portfolio),
        "app m_2024_12 m_2025_01 m_2025_02 m_2025_03 total_krw",
        [
            ("_other", 0, 0, 0, 3000, 3000),
            ("_total", 0, 1700, 3000, 11500, 16200),
            ("harbor", 0, 1700, 3000, 8500, 13200),
            ("idle", 0, 0, 0, 0, 0),
        ],
    )


@pytest.mark.parametrize(
    ("credit", "february", "march_row"),
    [
        (DEMO_SETTINGS.credit_period, (0, -1000, False), (4000, 10500, True)),
        (DayRange(FEB_20, date.max), (5000, 4000, True), (4000, 15500, True)),
        (None, (0, -1000, False), (0, 6500, False)),
    ],
)
def test_credit_affects_cash_profit_but_not_profit(
    spark, portfolio, credit, february, march_row
):
    assert_rows(
        board.monthly_cash_profit(
            spark, portfolio, replace(DEMO_SETTINGS, credit_period=credit)
        ),
        "month profit_krw credit_krw total_cash_profit_krw on_credit",
        [(JAN, 1700, 0, 1700, False), (FEB, -2700, *february), (MAR, 7500, *march_row)],
    )


def test_conversion_audit_flags_only_conversions_exceeding_installs(spark, portfolio):
    assert_rows(
        board.conversion_audit(spark, portfolio).filter("app = 'harbor'"),
        "day installs overclaimed claimed_cpi measured_cpi",
        [(FEB_20, 2, False, 1500, 1500), (march_date(5), 1, True, 2000, 4000)],
    )


def test_purchase_basis_is_unknown_for_month_without_report_or_revenue(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        store_orders=[store_order(date(2025, 1, 10)), store_order(march_date(5))],
    )
    assert_rows(
        board.monthly_purchase_basis(spark, data_dir),
        "month purchase_krw basis",
        [(JAN, 850, "reported"), (FEB, 0, "unknown"), (MAR, 850, "partial")],
    )


def test_ledger_profit_with_custom_series(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        currency_rules=RULES,
        ad_network_report=[ad_report_row(1, march_date(1), "Harbor", 2_000_000)],
        ledger_entries=[
            ledger_entry(1, march_date(1), "ad_revenue", "999"),
            ledger_entry(2, march_date(1), "purchases", "USD:4 XXX:9"),
            ledger_entry(3, march_date(2), "spend", "300"),
            ledger_entry(4, march_date(2), "second_network", "USD:1"),
            ledger_entry(5, march_date(2), "servers", "50"),
        ],
    )
    columns = "day ad_krw purchase_krw spend_krw profit_krw"
    first_day_row = (march_date(1), 2000, 3400, 0, 5400)
    assert_rows(
        money.ledger_profit(spark, data_dir),
        columns,
        [first_day_row, (march_date(2), 0, 0, 300, -300)],
    )
    extended_series = (
        *DEMO_SETTINGS.ledger_series,
        Series("second_network"),
        Series("servers", "cost"),
    )
    extended_df = money.ledger_profit(
        spark, data_dir, replace(DEMO_SETTINGS, ledger_series=extended_series)
    )
    assert_rows(
        extended_df, columns, [first_day_row, (march_date(2), 1000, 0, 350, 650)]
    )


def test_ledger_journal_records_effect_of_each_entry(spark, tmp_path):
    entries = [
        ledger_entry(1, march_date(1), "tips", "USD:2", "launch"),
        ledger_entry(2, march_date(1), "spend", "500"),
        ledger_entry(3, march_date(1), "spend", "lots", "ignored"),
        ledger_entry(4, march_date(1), "tips", "1,000원", ""),
    ]
    data_dir = write_tables(tmp_path, currency_rules=RULES, ledger_entries=entries)
    assert_rows(
        runs.ledger_journal_job(spark, data_dir),
        "entry_id action old_krw new_krw day_note revenue_krw profit_krw",
        [
            (1, "added", None, 2000, "launch", 1700, 1700),
            (2, "updated", None, 500, "launch", 1700, 1200),
            (3, "rejected", None, None, None, None, None),
            (4, "updated", 2000, 1000, "", 850, 350),
        ],
    )


def test_cohort_value_includes_day_seven_and_excludes_day_eight(spark, tmp_path):
    events = [event("first_open", user, march_date(1)) for user in ("ann", "bob")] + [
        event("purchase", "ann", march_date(1), value=1100, currency="krw"),
        event(
            "purchase", "bob", march_date(1), value=1100, currency="KRW", model="TD-100"
        ),
        event("purchase", "bob", march_date(8), value=2.0, currency="USD"),
        event("purchase", "bob", march_date(9), value=9.0, currency="USD"),
    ]
    data_dir = write_tables(tmp_path, app_events=events, currency_rules=RULES)
    assert_rows(
        retention.cohort_purchase_value(spark, data_dir),
        "day_n base payers net_krw value_per_install",
        [(0, 2, 1, 850, 425), (7, 2, 2, 2550, 1275)],
    )


def test_ecpm_uses_latest_cumulative_report(spark, tmp_path):
    report_rows = [
        ad_report_row(
            pull_id,
            None,
            app_label,
            earnings_micros,
            country=country,
            impressions=impressions,
            kind="country",
        )
        for pull_id, app_label, country, earnings_micros, impressions in [
            (1, "Harbor", "JP", 9_000_000, "1"),
            (2, "My HARBOR", "JP", 3_000_000, "1500"),
            (2, "Harbor", "", 1_000_000, "0"),
            (2, "Other", "JP", 7_000_000, "1"),
        ]
    ]
    assert_rows(
        money.ecpm_by_country(
            spark, write_tables(tmp_path, ad_network_report=report_rows)
        ),
        "country usd impressions share ecpm",
        [("??", 1, 0, 0.25, 0), ("JP", 3, 1500, 0.75, 2)],
    )


def test_unlogged_orders_and_payment_dispute_evidence(spark, tmp_path):
    orders = [
        store_order(
            march_date(5), order_number=order_number(serial), buyer_country=country
        )
        for serial, country in ((1, "JP"), (2, " JP"), (2, "JP"), (3, None), (4, "FR"))
    ]
    data_dir = write_tables(
        tmp_path,
        app_registry=[registered()],
        countries=[{"geo_id": "1", "iso_code": "JP", "country_name": "Japan"}],
        store_orders=orders,
        app_events=[
            event(
                "purchase",
                at=march_date(5),
                country=None,
                transaction_id=order_number(1),
            ),
            event("purchase", app="another", order_id=order_number(2)),
            event("purchase_failed", at=march_date(5)),
            *(
                event("spend_virtual_currency", at=march_date(5), balance=balance)
                for balance in (10, 900)
            ),
            event(
                "spend_virtual_currency",
                at=march_date(5),
                shard=march_date(7),
                balance=5000,
            ),
        ],
    )
    unlogged_df = money.unlogged_store_orders(spark, data_dir)
    assert_rows(unlogged_df, "charged_orders logged unlogged_share", [(4, 1, 0.75)])
    columns = "buyer_country place purchases failures low high"
    japan_row = ("JP", 1, 0, 1, 10, 900)
    expected = [("", 1, 1, 1, 10, 900), ("FR", 0, 0, 0, None, None), japan_row]
    assert_rows(runs.payment_dispute_job(spark, data_dir), columns, expected)
    assert_rows(
        runs.payment_dispute_job(spark, data_dir, DEMO_SETTINGS, march_date(5), "JP"),
        columns,
        [japan_row],
    )


def test_source_is_stale_only_when_older_than_three_hours(spark, tmp_path):
    cutoff = DEMO_SETTINGS.now - timedelta(hours=3)
    spend_rows = [
        spend_line(1, march_date(1), 1.0, received_at=cutoff),
        spend_line(
            2,
            march_date(1),
            1.0,
            received_at=cutoff - timedelta(seconds=1),
            account_id=2,
        ),
    ]
    freshness_df = money.source_freshness(
        spark, write_tables(tmp_path, ad_spend=spend_rows)
    )
    assert_rows(
        freshness_df.filter("stale IS NOT NULL"),
        "source stale accounts stale_accounts",
        [("ad_revenue", True, 0, 0), ("spend", False, 2, 1)],
    )


def test_country_cost_ratios_round_half_to_even(spark, tmp_path):
    # Per country: (users, payers) before the spend date, (users, payers) on that date, and ad spend.
    markets = {
        "A": ((2468, 6), (781, 0), 43_899.0),
        "B": ((1663, 14), (536, 2), 102_785.0),
    }
    data_dir = write_tables(
        tmp_path,
        countries=[
            dict.fromkeys(("geo_id", "iso_code", "country_name"), code)
            for code in markets
        ],
        ad_spend=[
            spend_line(
                line_id, march_date(5), markets[code][2], grain="country", geo_id=code
            )
            for line_id, code in enumerate(markets)
        ],
        app_events=[
            event(
                "purchase" if i < payers else "open",
                f"{code}{day}{i}",
                day,
                country=code,
            )
            for code, metrics in markets.items()
            for day, (users, payers) in zip((march_date(4), march_date(5)), metrics)
            for i in range(users)
        ],
    )
    assert_rows(
        runs.country_roi_job(spark, data_dir),
        "country payers_per_1k cpi cost_per_payer expected_cost",
        [
            ("A", 6000 / 3249, 56, None, 30_437),
            ("B", 16_000 / 2199, 192, 51_392, 26_355),
        ],
    )
