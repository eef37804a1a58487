"""Load the app store's monthly sales reports."""

from __future__ import annotations

from pyspark.sql.functions import col, concat_ws, unix_micros, when

from appgauge.execution import materialize
from appgauge.operators import sales
from appgauge.operators.merges import aggregate_fingerprint, row_hash
from appgauge.operators.validation import filter_rejected
from appgauge.settings import Settings
from appgauge.sinks.store import Store, Table
from appgauge.sources.tables import Tables

MONTHLY_SALES = Table(
    "store_sales",
    """month string, fetched_at timestamp, day date, package_id string, currency string,
    net decimal(18,2), gross decimal(18,2), net_orders bigint, refunds bigint, last_unix bigint""",
    partition="month",
)
COVERAGE = Table("store_sales_coverage", partition="month")
SKIPPED = Table("store_sales_skipped", partition="month")
REJECTED = Table("store_sales_rejected", partition="month")

_COPIES_KEY = "store_sales.copies"


def load_sales_reports(store: Store, tables: Tables, settings: Settings) -> list[str]:
    """Overwrite each month that has a newer, changed report snapshot, and return those months.

    A report is fetched repeatedly during its month and later snapshots can omit lines, so the whole
    partition is always replaced. No table is written if there are no new or changed reports.
    """
    is_rejected = col("reject_reason").isNotNull()
    lines = materialize(
        sales.parse_sales_lines(tables["store_orders"], settings.zone).withColumns(
            {
                "hash": row_hash("as_written"),
                "as_written": when(is_rejected, col("as_written")),
            }
        )
    )
    fetched_micros = unix_micros("fetched_at")
    # One row per downloaded file.
    downloads = (
        lines.groupBy("month", fetched_micros)
        .agg(aggregate_fingerprint(col("hash")))
        .collect()
    )

    previous = store.mark(_COPIES_KEY, {})
    latest = dict(previous)
    for month, micros, fingerprint in sorted(downloads):
        if month not in latest or micros >= latest[month]["fetched"]:
            latest[month] = {"fetched": micros, "content": fingerprint}
    changed_months = [
        m
        for m, snapshot in latest.items()
        if snapshot["content"] != previous.get(m, {}).get("content")
    ]

    writes = []
    if changed_months:
        snapshot_keys = [
            f"{month}@{latest[month]['fetched']}" for month in changed_months
        ]
        new_lines = lines.filter(
            concat_ws("@", "month", fetched_micros).isin(snapshot_keys)
        )
        monthly = materialize(sales.monthly_sales(new_lines))
        writes = [
            MONTHLY_SALES.replace(monthly),
            COVERAGE.replace(sales.compute_month_coverage(monthly)),
            SKIPPED.replace(sales.count_skipped_statuses(new_lines), changed_months),
            REJECTED.replace(
                filter_rejected(new_lines).select(
                    *sales.REPORT_SNAPSHOT_KEY, "reject_reason", "as_written.*"
                ),
                changed_months,
            ),
        ]
    if latest != previous:
        store.commit(*writes, marks={_COPIES_KEY: latest})
    return sorted(changed_months)


def read_coverage(store: Store) -> sales.Coverage:
    return sales.Coverage.of(store.read(MONTHLY_SALES))
