"""Maintain the daily ledger from manual entries and the primary app's purchase events."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from appgauge.execution import materialize
from appgauge.jobs.per_app import filter_by_apps
from appgauge.operators import ledger, purchases
from appgauge.operators.merges import find_changed_values, upsert
from appgauge.operators.shards import select_preferred_shards, get_shard_date_range
from appgauge.operators.validation import filter_accepted, filter_rejected
from appgauge.settings import Settings
from appgauge.sinks.store import Store, Table, by_month
from appgauge.sources import schemas
from appgauge.sources.tables import Tables

log = logging.getLogger(__name__)

# Not partitioned: it holds only a few rows per day, regardless of event volume.
LEDGER = Table(
    "ledger",
    """day date, series string, currency string, amount decimal(18,2),
    entry_id bigint, source string""",
)
ENTRIES = Table("ledger_entries", schemas.LEDGER_ENTRIES)
NOTES = Table("ledger_notes", "day date, note string")
JOURNAL = Table("ledger_journal")
SERIES_UPDATES = Table("ledger_updates", "series string, updated_at timestamp")
REJECTED = Table("ledger_rejected", partition="reject_reason")
# Days that the latest purchase sync changed, or skipped because they have manual entries.
PURCHASE_OUTCOMES = Table("primary_purchase_outcomes", "day date, outcome string")
OVERSIZED = Table(
    "oversized_primary_purchases",
    "app string, day date, currency string, purchases bigint, reject_reason string",
    by_month("day"),
)

_SCANNED_KEY = "primary_purchases.scanned"


def _upsert_series_updates(
    store: Store, series: DataFrame, settings: Settings
) -> DataFrame:
    updates = series.select("series", lit(settings.now).alias("updated_at")).distinct()
    return upsert(store.read(SERIES_UPDATES), updates, ["series"])


def load_ledger_entries(store: Store, tables: Tables, settings: Settings) -> None:
    """Upsert manual entries by day and series, store each day's note, and journal every change.

    Entries that cannot be parsed are quarantined. The load is idempotent, and its result does not
    depend on how entries are batched.
    """
    entries = upsert(
        store.read(ENTRIES), tables["ledger_entries"].distinct(), ["entry_id"]
    )
    parsed = materialize(
        ledger.parse_entries(entries, settings.base_currency, settings.ledger_series)
    )
    valid_batch_entries = filter_accepted(parsed).join(
        tables["ledger_entries"], "entry_id", "semi"
    )
    store.commit(
        ENTRIES.overwrite(parsed),
        LEDGER.overwrite(
            ledger.upsert_ledger(store.read(LEDGER), ledger.build_manual_ledger(parsed))
        ),
        NOTES.overwrite(ledger.get_latest_daily_notes(parsed)),
        JOURNAL.overwrite(
            ledger.build_journal(parsed, tables["currency_rules"], settings)
        ),
        SERIES_UPDATES.overwrite(
            _upsert_series_updates(store, valid_batch_entries, settings)
        ),
        REJECTED.overwrite(filter_rejected(parsed).drop("amounts")),
    )


def sync_primary_purchases(
    store: Store, tables: Tables, settings: Settings, days: int | None = None
) -> None:
    """Upsert the primary app's purchases since the last run, or backfill the last ``days`` days.

    Days entered manually from the app store console are never overwritten.
    """
    lookback = purchases.PRIMARY_LOOK_BACK
    last_run = store.mark(_SCANNED_KEY) and date.fromisoformat(store.mark(_SCANNED_KEY))
    scan_range = (
        lookback.scan(last_run, settings.today)
        if days is None
        else settings.since(days)
    )
    if last_run and last_run < scan_range.start:
        log.warning(
            "Purchases from %s to %s were never scanned; backfill them",
            last_run,
            scan_range.start,
        )

    events = filter_by_apps(tables.events(settings), [settings.primary_app])
    purchase_events = materialize(
        purchases.extract_standard_purchases(
            select_preferred_shards(events, get_shard_date_range(scan_range))
        )
    )
    updates = ledger.purchases_to_ledger_rows(
        purchases.compute_standard_revenue(purchase_events, scan_range)
    )
    oversized = purchases.count_oversized_purchases(
        purchases.sum_standard_purchases(purchase_events, scan_range)
    )
    stored = store.read(LEDGER)
    store.commit(
        store.replace_from(
            OVERSIZED, scan_range.start, scan_range.holds("day"), oversized
        ),
        LEDGER.overwrite(ledger.upsert_ledger(stored, updates)),
        PURCHASE_OUTCOMES.overwrite(
            _merge_outcomes(ledger.filter_series(stored, ledger.PURCHASES), updates)
        ),
        marks={_SCANNED_KEY: settings.today.isoformat()},
    )


def _merge_outcomes(stored: DataFrame, updates: DataFrame) -> DataFrame:
    matched_rows = stored.join(updates, "day", "semi")
    skipped_days = matched_rows.filter(col("source") == ledger.MANUAL).select("day")
    changed_days = find_changed_values(
        matched_rows, updates, ["day", "currency"], "amount"
    ).select("day")
    days = skipped_days.withColumn("is_manual", lit(True)).unionByName(
        changed_days, True
    )
    outcome = when(F.max("is_manual"), "skipped_manual").otherwise("changed")
    return days.groupBy("day").agg(outcome.alias("outcome"))
