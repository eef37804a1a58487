"""Tests for financial feed sync jobs: incremental loads, replays, interruptions and rejected rows."""

from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql.functions import unix_micros

from appgauge import Tables
from appgauge.jobs import feedback, feeds, ledger, purchases, refunds, sales
from appgauge.operators import ad_network, spend
from appgauge.operators.sales import Coverage, daily_sales
from appgauge.plans.definitions import definition
from appgauge.settings import DEMO_SETTINGS
from tests.builders import (
    ad_report_row,
    add_corrupt_file,
    event,
    feedback_doc,
    business_noon,
    march_date,
    order_number,
    registered,
    store_order,
    spend_line,
    stopping_before_commit,
    tables,
    values,
    voided_purchase,
    write_tables_by_app,
)
from tests.compare import assert_same_table, run_sql

# Definition name -> (job, source table, target table, summary function, first-batch filter).
BATCHED_SYNCS = {
    "daily_account_spend": (
        feeds.sync_account_spend,
        "ad_spend",
        feeds.ACCOUNT_SPEND,
        spend.daily_spend_audit,
        "line_id < 200000",
    ),
    "campaign_spend": (
        feeds.sync_campaign_spend,
        "ad_spend",
        feeds.CAMPAIGN_SPEND,
        lambda df: df.drop("payload_id"),
        "payload_id = 1",
    ),
    "daily_country_spend": (
        feeds.sync_country_spend,
        "ad_spend",
        feeds.COUNTRY_SPEND,
        spend.daily_country_spend,
        "line_id > 200000",
    ),
    "ad_revenue_by_name": (
        feeds.sync_ad_revenue,
        "ad_network_report",
        feeds.AD_REVENUE,
        ad_network.revenue_by_name,
        "pull_id IN (0, 2)",
    ),
    "daily_store_sales": (
        sales.load_sales_reports,
        "store_orders",
        sales.MONTHLY_SALES,
        daily_sales,
        "report_file LIKE '%.zip'",
    ),
}


@pytest.mark.parametrize("name", BATCHED_SYNCS)
def test_incremental_loads_match_full_load_after_interruption_and_replay(
    spark, store, hostile_dir, name
):
    job, source, target, summarize, first_batch_filter = BATCHED_SYNCS[name]

    def load_batch(batch_filter):
        job(
            store,
            Tables(
                spark,
                hostile_dir,
                {source: Tables(spark, hostile_dir)[source].filter(batch_filter)},
            ),
            DEMO_SETTINGS,
        )

    load_batch(first_batch_filter)
    with stopping_before_commit():
        load_batch(f"NOT ({first_batch_filter})")
    load_batch(f"NOT ({first_batch_filter})")
    load_batch(first_batch_filter)
    assert_same_table(
        summarize(store.read(target)), run_sql(definition(name), hostile_dir)
    )


def test_account_spend_reports_changes_and_rejects(spark, store):
    feeds.sync_account_spend(
        store,
        tables(spark, ad_spend=[spend_line(n, march_date(n), 10.0) for n in (1, 2, 3)]),
        DEMO_SETTINGS,
    )
    restated_rows = [
        spend_line(4, march_date(1), 0.0),
        spend_line(5, march_date(2), 10.4),
        spend_line(6, march_date(4), 7.0),
    ]
    invalid_rows = [
        spend_line(7, march_date(3), -1.0),
        spend_line(8, march_date(3), None),
        spend_line(9, "3/3", 1.0),
    ]
    second_batch = tables(spark, ad_spend=restated_rows + invalid_rows)
    feeds.sync_account_spend(store, second_batch, DEMO_SETTINGS)
    assert values(store.read(feeds.ACCOUNT_SPEND), "day", "cost", "restatements") == [
        (march_date(1), 0, 1),
        (march_date(2), 10, 0),
        (march_date(3), 10, 0),
        (march_date(4), 7, 0),
    ]
    changes = values(
        store.read(feeds.ACCOUNT_SPEND_CHANGES), "day", "old_cost", "new_cost"
    )
    assert changes == [(march_date(1), 10, 0), (march_date(4), None, 7)]

    later_settings = replace(DEMO_SETTINGS, now=DEMO_SETTINGS.now + timedelta(hours=1))
    feeds.sync_account_spend(store, second_batch, later_settings)
    assert store.read(feeds.ACCOUNT_SPEND_CHANGES).isEmpty()
    assert store.mark("account_spend.checked_at") == later_settings.now.isoformat()
    rejected_rows = values(
        store.read(feeds.REJECTED_ACCOUNT_SPEND), "line_id", "reject_reason"
    )
    assert rejected_rows == [(7, "negative_cost"), (8, "missing_cost"), (9, "bad_date")]


def test_campaign_spend_removes_stopped_campaign_and_ignores_empty_batch(spark, store):
    def sync_batch(*lines):
        rows = [
            spend_line(
                line_id,
                day,
                5.0,
                grain="campaign",
                payload_id=payload_id,
                campaign=campaign,
            )
            for line_id, payload_id, day, campaign in lines
        ]
        feeds.sync_campaign_spend(store, tables(spark, ad_spend=rows), DEMO_SETTINGS)
        return store.folders(feeds.CAMPAIGN_SPEND)

    folders_before = sync_batch(
        (1, 1, march_date(0), "old"),
        (2, 1, march_date(1), "stopped"),
        (3, 1, march_date(1), "running"),
    )
    folders_after = sync_batch((4, 2, march_date(1), "running"))
    assert values(store.read(feeds.CAMPAIGN_SPEND), "day", "campaigns") == [
        (march_date(0), ["old"]),
        (march_date(1), ["running"]),
    ]
    assert folders_after["2025-02"] == folders_before["2025-02"]
    assert sync_batch() == folders_after


def test_country_spend_reports_unknown_geo_ids(spark, store):
    lines = [
        spend_line(n, march_date(1), 5.0, grain="country", geo_id=geo)
        for n, geo in enumerate("199")
    ]
    countries = [{"geo_id": "1", "iso_code": "JP", "country_name": "Japan"}]
    feeds.sync_country_spend(
        store, tables(spark, ad_spend=lines, countries=countries), DEMO_SETTINGS
    )
    assert values(store.read(feeds.UNKNOWN_GEO_IDS), "geo_id", "lines") == [("9", 2)]


def test_ad_revenue_reports_changed_daily_totals(spark, store):
    first_batch = [
        ad_report_row(1, march_date(day), name, 1_000_000)
        for day in (1, 2)
        for name in "AB"
    ]
    feeds.sync_ad_revenue(
        store, tables(spark, ad_network_report=first_batch), DEMO_SETTINGS
    )
    second_batch = [
        ad_report_row(2, march_date(1), "A", 3_000_000),
        ad_report_row(2, march_date(2), "A", 4_000),
        ad_report_row(2, "x", "A", 1),
    ]
    feeds.sync_ad_revenue(
        store, tables(spark, ad_network_report=second_batch), DEMO_SETTINGS
    )
    assert values(
        store.read(feeds.AD_REVENUE_CHANGES), "day", "old_usd", "new_usd"
    ) == [(march_date(1), 2, 3)]
    assert values(store.read(feeds.REJECTED_AD_REVENUE), "reject_reason") == [
        "bad_date"
    ]


def test_sales_load_replaces_refetched_month_and_skips_unchanged_month(spark, store):
    def load_batch(*lines):
        return sales.load_sales_reports(
            store, tables(spark, store_orders=list(lines)), DEMO_SETTINGS
        )

    first_batch = [
        store_order(march_date(0)),
        store_order(march_date(1)),
        store_order(march_date(2), "n/a"),
        store_order(march_date(2), status="Declined"),
    ]
    assert load_batch(*first_batch) == ["202502", "202503"]
    assert values(store.read(sales.REJECTED), "item_price", "reject_reason") == [
        ("n/a", "bad_price")
    ]
    assert values(store.read(sales.SKIPPED), "month", "status", "lines") == [
        ("202503", "Declined", 1)
    ]

    version = store.version
    assert (
        load_batch()
        == load_batch(*reversed(first_batch))
        == load_batch(
            store_order(march_date(9), fetched_at=business_noon(march_date(9)))
        )
        == []
    )
    assert store.version == version

    assert load_batch(
        store_order(march_date(3), fetched_at=DEMO_SETTINGS.now + timedelta(1))
    ) == ["202503"]
    assert values(daily_sales(store.read(sales.MONTHLY_SALES)), "day") == [
        march_date(0),
        march_date(3),
    ]
    assert store.read(sales.REJECTED).isEmpty()
    assert sales.read_coverage(store) == Coverage(
        ("202502", "202503"), march_date(3), business_noon(march_date(3)).timestamp()
    )


def manual_ledger_entry(entry_id, day, series, amount_text):
    return {
        "entry_id": entry_id,
        "entered_at": DEMO_SETTINGS.now,
        "entry_date": str(day),
        "series": series,
        "amount_text": amount_text,
    }


def test_manual_entry_replaces_only_its_own_series(spark, store):
    first_batch = [
        manual_ledger_entry(1, march_date(1), "spend", "9원"),
        manual_ledger_entry(2, march_date(1), "purchases", "USD:1 jpy:2"),
    ]
    ledger.load_ledger_entries(
        store,
        tables(spark, ledger_entries=first_batch),
        DEMO_SETTINGS.on(march_date(2)),
    )
    second_batch = [
        manual_ledger_entry(3, march_date(1), "purchases", "EUR:1 eur:2"),
        manual_ledger_entry(4, march_date(1), "spend", "1 2"),
    ]
    ledger.load_ledger_entries(
        store, tables(spark, ledger_entries=second_batch), DEMO_SETTINGS
    )
    assert values(store.read(ledger.LEDGER), "series", "currency", "amount") == [
        ("purchases", "EUR", 3),
        ("spend", "KRW", 9),
    ]
    assert values(store.read(ledger.REJECTED), "entry_id", "reject_reason") == [
        (4, "bad_amount")
    ]
    updates_df = store.read(ledger.SERIES_UPDATES).withColumn(
        "at", unix_micros("updated_at")
    )
    assert values(updates_df, "series", "at") == [
        ("purchases", DEMO_SETTINGS.micros()),
        ("spend", DEMO_SETTINGS.on(march_date(2)).micros()),
    ]


def purchase_event(day, app="harbor", **fields):
    return event(
        "purchase", at=day, app=app, **{"value": 100, "currency": "KRW", **fields}
    )


def test_primary_purchases_catch_up_after_gap_and_preserve_manual_entries(spark, store):
    inputs = tables(
        spark,
        app_events=[purchase_event(march_date(day)) for day in (1, 5, 10)],
        ledger_entries=[manual_ledger_entry(1, march_date(5), "purchases", "USD:7")],
    )
    ledger.load_ledger_entries(store, inputs, DEMO_SETTINGS)
    for settings in (DEMO_SETTINGS.on(march_date(1)), DEMO_SETTINGS):
        ledger.sync_primary_purchases(store, inputs, settings)
    expected = [
        (march_date(1), 100, "events"),
        (march_date(5), 7, "manual"),
        (march_date(10), 100, "events"),
    ]
    assert values(store.read(ledger.LEDGER), "day", "amount", "source") == expected
    outcomes = values(store.read(ledger.PURCHASE_OUTCOMES), "day", "outcome")
    assert outcomes == [(march_date(5), "skipped_manual"), (march_date(10), "changed")]

    ledger.sync_primary_purchases(store, inputs, DEMO_SETTINGS)
    assert values(store.read(ledger.LEDGER), "day", "amount", "source") == expected


def test_gap_beyond_lookback_window_is_logged_and_can_be_backfilled(
    spark, store, caplog
):
    inputs = tables(spark, app_events=[purchase_event(DEMO_SETTINGS.days_ago(70))])
    ledger.sync_primary_purchases(
        store, inputs, DEMO_SETTINGS.on(DEMO_SETTINGS.days_ago(80))
    )
    ledger.sync_primary_purchases(store, inputs, DEMO_SETTINGS)
    assert "backfill" in caplog.text
    assert store.read(ledger.LEDGER).isEmpty()
    ledger.sync_primary_purchases(store, inputs, DEMO_SETTINGS, days=80)
    assert values(store.read(ledger.LEDGER), "day") == [DEMO_SETTINGS.days_ago(70)]


def test_event_purchases_drop_days_missing_from_source_and_isolate_app_failures(
    spark, store, tmp_path
):
    registry = [registered("good"), registered("broken")]
    first_batch = [
        purchase_event(march_date(day), app)
        for day in (1, 10)
        for app in ("good", "broken")
    ]
    purchases.sync_event_purchases(
        store,
        tables(spark, app_events=first_batch, app_registry=registry),
        DEMO_SETTINGS.on(march_date(10)),
    )

    second_batch = [
        purchase_event(march_date(15), "good"),
        purchase_event(march_date(15), "broken"),
        event("iap_purchase", at=march_date(16), app="good", won=5, order_id="forged"),
        event("iap_purchase", at=march_date(17), app="good", sku="unlisted"),
    ]
    folder = write_tables_by_app(
        tmp_path / "tables", second_batch, app_registry=registry
    )
    add_corrupt_file(folder, "broken")
    assert list(
        purchases.sync_event_purchases(store, Tables(spark, folder), DEMO_SETTINGS)
    ) == ["broken"]
    good_app_rows = [("good", march_date(1)), ("good", march_date(15))]
    stored_rows = values(store.read(purchases.EVENT_REVENUE), "app", "day")
    assert stored_rows == [
        ("broken", march_date(1)),
        ("broken", march_date(10)),
        *good_app_rows,
    ]
    assert values(store.read(purchases.FORGED_ORDERS), "day", "orders") == [
        (march_date(16), 1)
    ]
    assert values(store.read(purchases.UNPRICED_PRODUCTS), "sku") == ["unlisted"]

    assert not purchases.sync_event_purchases(
        store,
        tables(spark, app_events=second_batch, app_registry=registry),
        DEMO_SETTINGS,
    )
    stored_rows = values(store.read(purchases.EVENT_REVENUE), "app", "day")
    assert stored_rows == [
        ("broken", march_date(1)),
        ("broken", march_date(15)),
        *good_app_rows,
    ]
    assert store.mark("event_purchases.failures") == {}


def test_refunds_accumulate_and_only_recent_unpriced_orders_are_retried(spark, store):
    def sync_batch(voided_order_days, amount_by_day):
        inputs = tables(
            spark,
            app_registry=[registered()],
            voided_orders=[
                voided_purchase(order_number(day), business_noon(march_date(day)))
                for day in voided_order_days
            ],
            app_events=[
                purchase_event(
                    march_date(day), value=amount, transaction_id=order_number(day)
                )
                for day, amount in amount_by_day.items()
            ],
        )
        refunds.sync_refunds(store, inputs, DEMO_SETTINGS)
        return values(refunds.read_last_run_refunds(store), "purchased")

    assert sync_batch([15, 16, 17], {15: 100}) == [
        march_date(15),
        march_date(16),
        march_date(17),
    ]
    assert sync_batch([17, 18], dict.fromkeys([15, 16, 17, 18], 200)) == [
        march_date(18)
    ]
    assert values(store.read(refunds.REFUNDS), "purchased", "status", "amount") == [
        (march_date(15), "priced", 100),
        (march_date(16), "unpriced", None),
        (march_date(17), "priced", 200),
        (march_date(18), "priced", 200),
    ]


def test_corrupt_export_defers_refunds_only_for_affected_app(spark, store, tmp_path):
    apps = ("broken", "good")
    rows_by_table = {
        "app_events": [purchase_event(march_date(1), app) for app in apps],
        "app_registry": [registered(app) for app in apps],
        "voided_orders": [
            voided_purchase(
                app, business_noon(march_date(1)), package_id=f"example.{app}"
            )
            for app in apps
        ],
    }
    folder = write_tables_by_app(tmp_path / "tables", **rows_by_table)
    add_corrupt_file(folder, "broken")
    assert list(refunds.sync_refunds(store, Tables(spark, folder), DEMO_SETTINGS)) == [
        "broken"
    ]
    assert values(refunds.read_last_run_refunds(store), "app") == ["good"]
    assert not refunds.sync_refunds(
        store, tables(spark, **rows_by_table), DEMO_SETTINGS
    )
    assert values(refunds.read_last_run_refunds(store), "app", "status") == [
        ("broken", "priced")
    ]


def test_feedback_is_counted_exactly_once_after_interruption_and_rerun(spark, store):
    docs = [
        feedback_doc(f"d{n}", business_noon(march_date(1), hours=hour))
        for n, hour in enumerate((0, 0, 1))
    ]
    inputs = tables(spark, feedback_docs=docs)
    feedback.sync_feedback(
        store, inputs, DEMO_SETTINGS, before=business_noon(march_date(1), hours=1)
    )
    with stopping_before_commit():
        feedback.sync_feedback(store, inputs, DEMO_SETTINGS)
    assert values(feedback.sync_feedback(store, inputs, DEMO_SETTINGS), "new_docs") == [
        1
    ]
    assert feedback.sync_feedback(store, inputs, DEMO_SETTINGS).isEmpty()
    assert values(store.read(feedback.COUNTS), "docs") == [3]
    assert values(store.read(feedback.RUNS), "run", "new_docs") == [(1, 2), (2, 1)]
