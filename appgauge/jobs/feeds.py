"""Sync the marketing and ad network feeds, whose deliveries restate the last few days.

A run may contain any number of payloads or pulls, but each must be complete.

Every sync quarantines rejected lines with the reason and records the check time even if nothing
changed, so that a feed with no new data can be distinguished from a stalled job.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from appgauge.execution import materialize
from appgauge.operators import ad_network, spend
from appgauge.operators.merges import find_changed_values, replace_keys, upsert
from appgauge.operators.validation import filter_accepted, filter_rejected
from appgauge.settings import Settings
from appgauge.sinks.store import Store, Table, Write, by_month, by_utc_month
from appgauge.sources.tables import Tables

ACCOUNT_SPEND = Table(
    "account_spend",
    "account_id bigint, day date, cost bigint, line_id bigint, restatements bigint",
    by_month("day"),
)
CAMPAIGN_SPEND = Table(
    "campaign_spend",
    """account_id bigint, day date, package_id string, cost bigint, conversions double,
    campaigns array<string>, payload_id bigint""",
    by_month("day"),
)
COUNTRY_SPEND = Table(
    "country_spend",
    """account_id bigint, day date, iso_code string, cost bigint, conversions double,
    click_count bigint, impressions bigint, line_id bigint""",
    by_month("day"),
)
AD_REVENUE = Table(
    "ad_revenue",
    "account_id bigint, day date, ad_name string, usd decimal(18,2), pull_id bigint",
    by_month("day"),
)

REJECTED_ACCOUNT_SPEND = Table(
    "account_spend_rejected", partition=by_utc_month("received_at")
)
REJECTED_CAMPAIGN_SPEND = Table(
    "campaign_spend_rejected", partition=by_utc_month("received_at")
)
REJECTED_COUNTRY_SPEND = Table(
    "country_spend_rejected", partition=by_utc_month("received_at")
)
REJECTED_AD_REVENUE = Table("ad_revenue_rejected", partition=by_utc_month("pulled_at"))

# Audit tables for the latest run of each sync.
ACCOUNT_SPEND_CHANGES = Table("account_spend_changes")
AD_REVENUE_CHANGES = Table("ad_revenue_changes")
UNKNOWN_GEO_IDS = Table("unknown_geo_ids")


def _checked_at_marker(table: Table, settings: Settings) -> dict[str, str]:
    return {f"{table.name}.checked_at": settings.now.isoformat()}


def _quarantine_rows(
    store: Store, table: Table, df: DataFrame, *delivery_keys: str
) -> Write:
    """Quarantine rejected rows, merging on ``delivery_keys`` so that reloads add no duplicates."""
    return store.merge(
        table, filter_rejected(df), partial(replace_keys, keys=delivery_keys)
    )


def sync_account_spend(store: Store, tables: Tables, settings: Settings) -> None:
    """Apply daily account totals in arrival order and report the values that changed."""
    lines = materialize(spend.parse_account_lines(tables["ad_spend"]))
    affected_months = store.touched(ACCOUNT_SPEND, filter_accepted(lines))
    stored = store.read(ACCOUNT_SPEND, affected_months)
    merged = materialize(spend.restate_account_spend(stored, lines))
    store.commit(
        ACCOUNT_SPEND.replace(merged),
        ACCOUNT_SPEND_CHANGES.overwrite(
            find_changed_values(stored, merged, spend.ACCOUNT_DAY_KEY, "cost")
        ),
        _quarantine_rows(store, REJECTED_ACCOUNT_SPEND, lines, "line_id"),
        marks=_checked_at_marker(ACCOUNT_SPEND, settings),
    )


def sync_campaign_spend(store: Store, tables: Tables, settings: Settings) -> None:
    """Replace all rows for each restated account and day, so that stopped campaigns are removed."""
    lines = materialize(spend.parse_campaign_lines(tables["ad_spend"]))

    def upsert_latest_payload(stored: DataFrame, updates: DataFrame) -> DataFrame:
        return upsert(stored, updates, spend.ACCOUNT_DAY_KEY, "payload_id")

    store.commit(
        store.merge(CAMPAIGN_SPEND, spend.campaign_spend(lines), upsert_latest_payload),
        _quarantine_rows(store, REJECTED_CAMPAIGN_SPEND, lines, "line_id"),
        marks=_checked_at_marker(CAMPAIGN_SPEND, settings),
    )


def sync_country_spend(store: Store, tables: Tables, settings: Settings) -> None:
    """Upsert cost by account, day and country, and report unknown geo IDs."""
    lines = materialize(
        spend.parse_country_lines(tables["ad_spend"], tables["countries"])
    )

    def upsert_latest_line(stored: DataFrame, updates: DataFrame) -> DataFrame:
        return upsert(stored, updates, spend.ACCOUNT_DAY_COUNTRY_KEY, "line_id")

    store.commit(
        store.merge(COUNTRY_SPEND, spend.country_spend(lines), upsert_latest_line),
        UNKNOWN_GEO_IDS.overwrite(spend.find_unknown_geo_ids(lines)),
        _quarantine_rows(store, REJECTED_COUNTRY_SPEND, lines, "line_id"),
        marks=_checked_at_marker(COUNTRY_SPEND, settings),
    )


def sync_ad_revenue(store: Store, tables: Tables, settings: Settings) -> None:
    """Replace all rows for each restated account and day, and report changed daily totals."""
    entries = materialize(ad_network.parse_daily_entries(tables["ad_network_report"]))
    affected_months = store.touched(
        AD_REVENUE, ad_network.filter_positive_earnings(entries)
    )
    stored = store.read(AD_REVENUE, affected_months)
    updates = ad_network.account_revenue(entries)
    merged = materialize(
        upsert(stored, updates, ad_network.ACCOUNT_DAY_KEYS, "pull_id")
    )
    daily_totals = map(ad_network.revenue_by_day, (stored, merged))
    store.commit(
        AD_REVENUE.replace(merged),
        AD_REVENUE_CHANGES.overwrite(
            find_changed_values(*daily_totals, ["day"], "usd")
        ),
        _quarantine_rows(store, REJECTED_AD_REVENUE, entries, "account_id", "pull_id"),
        marks=_checked_at_marker(AD_REVENUE, settings),
    )
