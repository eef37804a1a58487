"""Streaming upserts of restated marketing spend and ad revenue from payloads and reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_json, when
from pyspark.sql.streaming import StreamingQuery

from appgauge.execution import materialize
from appgauge.functions.columns import alias_columns
from appgauge.functions.numbers import MONEY_TYPE
from appgauge.operators import ad_network, spend
from appgauge.operators.ledger import AD_REVENUE, SPEND
from appgauge.operators.merges import keep_latest
from appgauge.operators.shaping import union_all
from appgauge.operators.validation import filter_accepted, filter_rejected
from appgauge.sinks.store import Store, Table, Write, by_month
from appgauge.sources import schemas
from appgauge.streaming.arrivals import FileStreamSource, start

LIVE_LEDGER = Table(
    "live_ledger",
    """series string, account_id bigint, day date, currency string, amount decimal(18,2),
    source_id bigint""",
    by_month("day"),
)
REJECTED_ENTRIES = Table(
    "live_ledger_rejected",
    """series string, account_id bigint, source_id bigint, reject_reason string, as_written string,
    batch bigint""",
    partition="batch div 100",
)

_LEDGER_KEY = ("series", "account_id", "day")


def stream_ledger_upsert(
    store: Store,
    payloads: FileStreamSource,
    reports: FileStreamSource,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert the amount from the latest spend line or report pull per series, account and day."""
    spend_rows = payloads.read(store.spark, schemas.AD_SPEND)
    ad_rows = reports.read(store.spark, schemas.AD_NETWORK_REPORT)
    spend_entries = spend.parse_account_lines(spend_rows).select(
        *_build_entry_columns(
            SPEND, spend.SPEND_CURRENCY, "cost", "line_id", spend_rows.columns
        )
    )
    revenue_entries = (
        ad_network.parse_daily_entries(ad_rows)
        .filter("usd > 0 OR reject_reason IS NOT NULL")
        .select(
            *_build_entry_columns(
                AD_REVENUE, ad_network.AD_CURRENCY, "usd", "pull_id", ad_rows.columns
            )
        )
    )
    entries = spend_entries.unionByName(revenue_entries)
    return start(
        entries,
        store,
        "live_ledger",
        lambda batch_df, batch_id: _upsert_ledger_batch(store, batch_df, batch_id),
        every,
    )


def _build_entry_columns(
    series: str, currency: str, amount_col: str, source_id_col: str, raw_cols: list[str]
) -> list[Column]:
    return alias_columns(
        series=lit(series),
        account_id="account_id",
        day="day",
        currency=lit(currency),
        amount=col(amount_col).cast(MONEY_TYPE),
        source_id=source_id_col,
        reject_reason="reject_reason",
        as_written=when(col("reject_reason").isNotNull(), to_json(struct(*raw_cols))),
    )


def _upsert_ledger_batch(
    store: Store, batch_df: DataFrame, batch_id: int
) -> list[Write]:
    entries = materialize(batch_df)
    stored = store.read(
        LIVE_LEDGER, store.touched(LIVE_LEDGER, filter_accepted(entries))
    )
    # A report pull can span batches, so its new entries are summed with those already stored.
    # A spend line is self-contained, so another row with the same ID can only be a redelivery.
    amount = when(col("series") == SPEND, F.max("amount")).otherwise(F.sum("amount"))
    amounts_by_source = (
        stored.unionByName(filter_accepted(entries).select(*stored.columns))
        .groupBy(*_LEDGER_KEY, "currency", "source_id")
        .agg(amount.cast(MONEY_TYPE).alias("amount"))
    )
    rejected = filter_rejected(entries).withColumn("batch", lit(batch_id))
    return [
        LIVE_LEDGER.replace(keep_latest(amounts_by_source, _LEDGER_KEY, "source_id")),
        store.merge(
            REJECTED_ENTRIES,
            rejected,
            lambda existing, incoming: union_all([existing, incoming]),
        ),
    ]
