"""The daily ledger: manually entered or synced amounts per day, series and currency."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    forall,
    inline,
    lag,
    last,
    lit,
    max_by,
    regexp_replace,
    row_number,
    size,
    split,
    struct,
    transform,
    trim,
    upper,
    when,
)

from appgauge.functions.clock import parse_iso_day
from appgauge.functions.columns import alias_without_pushdown, holds, alias_columns
from appgauge.functions.numbers import (
    MONEY_TYPE,
    finite_or_null,
    zero_if_null,
    parse_money,
)
from appgauge.operators.ad_network import AD_CURRENCY, revenue_by_day
from appgauge.operators.merges import keep_latest, upsert
from appgauge.operators.shaping import union_all
from appgauge.operators.spend import SPEND_CURRENCY, compute_daily_spend
from appgauge.operators.validation import (
    filter_accepted,
    filter_rejected,
    with_reject_reason,
)
from appgauge.settings import (
    AD_REVENUE,
    LEDGER_SERIES,
    PURCHASES,
    SPEND,
    Series,
    Settings,
)

MANUAL, EVENTS = "manual", "events"
LEDGER_KEYS = ("day", "series")


def parse_entries(
    entries: DataFrame,
    base_currency: str,
    known_series: Iterable[Series] = LEDGER_SERIES,
) -> DataFrame:
    """Parse and validate manual entries, adding ``day``, ``amounts`` and ``reject_reason``.

    An entry is one amount in ``base_currency`` (``12,400원``) or any number of ``CUR:amount``
    tokens (``USD:8.10 jpy:450``). The whole entry is rejected if any token is invalid.
    """
    tokens = split(trim("amount_text"), " +")

    def parse_amount(token: Column) -> Column:
        has_code = token.rlike(r"\A[A-Za-z]{3}:")
        currency = when(has_code, upper(token.substr(1, 3))).when(
            size(tokens) == 1, base_currency
        )
        digits = regexp_replace(token, r"\A[A-Za-z]{3}:|[,원]", "")
        return struct(*alias_columns(currency=currency, amount=parse_money(digits)))

    def is_valid_amount(parsed_token: Column) -> Column:
        return parsed_token["currency"].isNotNull() & parsed_token["amount"].isNotNull()

    parsed = entries.select(
        "*",
        alias_without_pushdown(
            day=parse_iso_day("entry_date"), amounts=transform(tokens, parse_amount)
        ),
    )
    return with_reject_reason(
        parsed,
        bad_date=col("day").isNull(),
        unknown_series=~holds(
            col("series").isin([series.name for series in known_series])
        ),
        bad_amount=~holds(forall("amounts", is_valid_amount)),
    )


def build_manual_ledger(entries: DataFrame) -> DataFrame:
    """Build ledger rows from `parse_entries`, keeping only the latest entry per day and series."""
    amounts = (
        filter_accepted(entries)
        .select(*LEDGER_KEYS, "entry_id", inline("amounts"))
        .groupBy(*LEDGER_KEYS, "currency", "entry_id")
        .agg(F.sum("amount").cast(MONEY_TYPE).alias("amount"))
    )
    return keep_latest(amounts, LEDGER_KEYS, "entry_id").select(
        *LEDGER_KEYS, "currency", "amount", "entry_id", lit(MANUAL).alias("source")
    )


def purchases_to_ledger_rows(purchase_totals: DataFrame) -> DataFrame:
    """Convert event-derived purchase totals (day, currency, amount) to ledger rows."""
    return purchase_totals.select(
        "day",
        lit(PURCHASES).alias("series"),
        "currency",
        "amount",
        *alias_columns(entry_id=lit(None).cast("bigint"), source=lit(EVENTS)),
    )


def upsert_ledger(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ledger rows by day and series, replacing all currency rows for each key.

    Synced rows have no entry ID, so they can overwrite other synced rows but never a manual entry.
    """
    return upsert(existing, updates, LEDGER_KEYS, "entry_id")


def filter_series(ledger: DataFrame, series: str) -> DataFrame:
    return ledger.filter(col("series") == series)


def ledger_profit(
    ledger: DataFrame,
    ad_accounts: DataFrame,
    spend_accounts: DataFrame,
    rules: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Estimate daily profit at the fixed exchange rates, ignoring daily quotes and tax.

    Manual ad revenue and spend are only used for days missing from the automated feeds. Additional
    revenue series count as purchases if they are subject to the store fee, and as ads otherwise.
    """

    def feed_to_ledger_rows(
        daily_totals: DataFrame, series: str, currency: str
    ) -> DataFrame:
        labels = alias_columns(
            series=lit(series), currency=lit(currency), is_automatic=lit(True)
        )
        return daily_totals.toDF("day", "amount").select("*", *labels)

    combined = union_all(
        [
            ledger.select(*LEDGER_KEYS, "currency", "amount"),
            feed_to_ledger_rows(revenue_by_day(ad_accounts), AD_REVENUE, AD_CURRENCY),
            feed_to_ledger_rows(
                compute_daily_spend(spend_accounts), SPEND, SPEND_CURRENCY
            ),
        ]
    )
    ads, purchases, spend = _revenue_and_cost_columns(
        settings, lambda name: F.sum(when(col("series") == name, col("value")))
    )
    return (
        _convert_at_fixed_rates(
            keep_latest(combined, LEDGER_KEYS, "is_automatic"), rules, settings
        )
        .groupBy("day")
        .agg(
            *alias_columns(
                ad_krw=ads,
                purchase_krw=purchases,
                spend_krw=spend,
                profit_krw=ads + purchases - spend,
            )
        )
    )


def build_journal(
    entries: DataFrame, rules: DataFrame, settings: Settings
) -> DataFrame:
    """Build an audit log of each entry's change and the resulting daily note and profit.

    ``entries`` is the output of `parse_entries`. Entries are applied in ID order, and amounts are
    converted at the fixed exchange rates.
    """
    amounts = filter_accepted(entries).select(
        "entry_id", *LEDGER_KEYS, "note", inline("amounts")
    )
    entry_totals = (
        _convert_at_fixed_rates(amounts, rules, settings)
        .groupBy("entry_id", *LEDGER_KEYS, "note")
        .agg(F.sum("value").alias("new_krw"))
    )
    day_window = Window.partitionBy("day").orderBy("entry_id")

    def get_latest_value(name: str) -> Column:
        series_value = when(col("series") == name, col("new_krw"))
        return last(series_value, ignorenulls=True).over(day_window)

    ads, purchases, spend = _revenue_and_cost_columns(settings, get_latest_value)
    applied = entry_totals.select(
        "entry_id",
        when(row_number().over(day_window) == 1, "added")
        .otherwise("updated")
        .alias("action"),
        *LEDGER_KEYS,
        *alias_columns(
            old_krw=lag("new_krw").over(
                Window.partitionBy(*LEDGER_KEYS).orderBy("entry_id")
            ),
            new_krw="new_krw",
            day_note=last("note", ignorenulls=True).over(day_window),
            revenue_krw=ads + purchases,
            spend_krw=spend,
            profit_krw=ads + purchases - spend,
        ),
    )
    rejected = filter_rejected(entries).select(
        "entry_id", lit("rejected").alias("action")
    )
    return union_all([applied, rejected])


def get_latest_daily_notes(entries: DataFrame) -> DataFrame:
    """Return each day's latest non-null ``note`` from the accepted `parse_entries` rows."""
    entries_with_notes = filter_accepted(entries).filter("note IS NOT NULL")
    return entries_with_notes.groupBy("day").agg(
        max_by("note", "entry_id").alias("note")
    )


def _convert_at_fixed_rates(
    amounts: DataFrame, rules: DataFrame, settings: Settings
) -> DataFrame:
    is_base = col("currency") == settings.base_currency
    rate = when(is_base, 1.0).otherwise(zero_if_null(finite_or_null("fallback_rate")))
    return amounts.join(rules, "currency", "left").withColumn(
        "value", col("amount") * rate
    )


def _revenue_and_cost_columns(
    settings: Settings, get_series_value: Callable[[str], Column]
) -> tuple[Column, ...]:
    """Return columns for fee-exempt revenue, other revenue net of the store fee, and cost."""
    fee_exempt_revenue = store_revenue = cost = lit(0.0)
    for series in settings.ledger_series:
        value = zero_if_null(get_series_value(series.name))
        if series.kind == "cost":
            cost += value
        elif series.pays_fee:
            store_revenue += value
        else:
            fee_exempt_revenue += value
    return fee_exempt_revenue, store_revenue * (1 - settings.store_fee), cost
