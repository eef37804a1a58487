"""Match voided orders to purchase events, since the store's void records have no amount."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    get,
    last,
    lit,
    pmod,
    struct,
    substring,
    when,
)

from appgauge.functions.clock import HOUR, MILLISECOND, MINUTE, to_local_date, to_micros
from appgauge.functions.columns import alias_columns
from appgauge.functions.numbers import MONEY_TYPE, floor_divide
from appgauge.functions.text import is_order_number, null_if_empty
from appgauge.operators.fx import ExchangeRates, net_of_tax_and_fee
from appgauge.operators.registry import build_package_lookup
from appgauge.operators.sales import Coverage
from appgauge.operators.shaping import top_k, union_all
from appgauge.operators.user_facts import is_event
from appgauge.settings import Settings

# Labels for the store's reason and source codes, indexed by code (0-based).
VOID_REASONS = (
    "other",
    "remorse",
    "not_received",
    "defective",
    "accidental_purchase",
    "fraud",
    "friendly_fraud",
    "chargeback",
    "unacknowledged_purchase",
)
VOID_SOURCES = ("user", "developer", "google")

TOKEN_ID_LENGTH = 24
ORDER_MATCH_TOLERANCE = 24 * HOUR
NEAREST_MATCH_TOLERANCE = 10 * MINUTE

VOID_COLUMNS = ("void_id", "app", "purchased", "voided", "reason", "source", "kind")
PRICE_COLUMNS = ("event_day", "currency", "amount", "is_test")


def _decode_enum(code_col: str, labels: Sequence[str]) -> Column:
    return coalesce(get(lit(list(labels)), code_col), col(code_col).cast("string"))


def get_listed_app_voids(raw_voids: DataFrame, registry: DataFrame) -> DataFrame:
    """Return void records for listed apps, adding ``app`` and ``void_id``. Duplicates are kept."""
    order_id = null_if_empty("order_id")
    void_id = coalesce(order_id, substring("purchase_token", 1, TOKEN_ID_LENGTH))
    app_voids = raw_voids.join(build_package_lookup(registry), "package_id")
    return app_voids.withColumns({"order_id": order_id, "void_id": void_id})


def decode_voids(raw_voids: DataFrame, registry: DataFrame, zone: str) -> DataFrame:
    """Decode and deduplicate voids for listed apps, keeping the earliest fetched record of each."""
    time_cols = ("pulled_at", "voided_time_millis", "purchase_time_millis")
    tiebreakers = ("app", "order_id", "voided_reason", "voided_source")
    purchase_ts = to_micros("purchase_time_millis", MILLISECOND)
    return top_k(
        get_listed_app_voids(raw_voids, registry),
        ["void_id"],
        [*time_cols, *tiebreakers],
        1,
    ).select(
        "void_id",
        "app",
        *alias_columns(
            purchased=to_local_date(purchase_ts, zone),
            voided=to_local_date(to_micros("voided_time_millis", MILLISECOND), zone),
            reason=_decode_enum("voided_reason", VOID_REASONS),
            source=_decode_enum("voided_source", VOID_SOURCES),
            kind=when(col("void_id").contains(".."), "sub").otherwise("iap"),
            order_id="order_id",
            purchase_ts=purchase_ts,
        ),
    )


def match_refunds(
    voids: DataFrame, purchases: DataFrame, only: Column | None = None
) -> DataFrame:
    """Match each void to a purchase event by order number, falling back to the nearest timestamp.

    Voids are matched independently, so several may match the same event. If ``only`` is given,
    only voids that satisfy it are looked up. Both inputs are read more than once.
    """
    voids_to_match = voids if only is None else voids.filter(only)
    event = struct(
        "event_timestamp",
        "event_name",
        "event_day",
        "is_test",
        *alias_columns(
            currency="price.currency", amount=col("price.amount").try_cast(MONEY_TYPE)
        ),
    )
    candidates = purchases.filter("succeeded").select(
        "app",
        "order_number",
        *alias_columns(is_standard=is_event("purchase"), event=event),
    )
    fallback_candidates = candidates.filter(~is_order_number("order_number"))
    match_kind = when(col("by_order").isNotNull(), "order").when(
        col("by_time").isNotNull(), "time"
    )
    return (
        voids.join(_match_by_order_id(voids_to_match, candidates), "void_id", "left")
        .join(
            _match_by_nearest_time(voids_to_match, fallback_candidates),
            ["app", "purchase_ts"],
            "left",
        )
        .withColumn("event", coalesce("by_order", "by_time"))
        .select(
            *voids.columns, match_kind.otherwise("none").alias("match_kind"), "event.*"
        )
    )


def _abs_time_diff() -> Column:
    return F.abs(col("event.event_timestamp") - col("purchase_ts"))


def _match_by_order_id(voids: DataFrame, candidates: DataFrame) -> DataFrame:
    # Voids are unique per order, so the join cannot fan out even if events are duplicated.
    sort_key = struct(~col("is_standard"), "event")
    return (
        candidates.filter("order_number != ''")
        .withColumnRenamed("order_number", "order_id")
        .join(voids, ["app", "order_id"])
        .filter(_abs_time_diff() < ORDER_MATCH_TOLERANCE)
        .groupBy("void_id")
        .agg(F.min(sort_key)["event"].alias("by_order"))
    )


def _match_by_nearest_time(voids: DataFrame, candidates: DataFrame) -> DataFrame:
    """Find the nearest event less than ten minutes from each void's purchase time, per app.

    To avoid a range join, voids and events are unioned and sorted by time, and each void is
    compared with the previous and next event. Void timestamps have millisecond precision, so only
    the first and last event of each millisecond can match. Windows are partitioned into ten-minute
    buckets of at most 600,000 such rows, and each void is replicated to both adjacent buckets.
    """
    event_ts = col("event.event_timestamp")
    timeline = union_all(
        [
            candidates.select(
                "app",
                "event",
                (event_ts - pmod(event_ts, MILLISECOND)).alias("purchase_ts"),
            ),
            voids.select("app", "purchase_ts", lit(True).alias("has_void")),
        ]
    )
    per_millisecond = timeline.groupBy("app", "purchase_ts").agg(
        *alias_columns(
            has_void=F.max("has_void"),
            first=F.min("event"),
            last=F.min(when(event_ts.isNotNull(), struct(-event_ts, "event")))["event"],
        )
    )
    bucket = floor_divide("purchase_ts", NEAREST_MATCH_TOLERANCE)
    buckets = when(col("has_void"), array(bucket - 1, bucket, bucket + 1)).otherwise(
        array(bucket)
    )
    window = Window.partitionBy("app", "stretch")
    prev_window = window.orderBy("purchase_ts").rowsBetween(
        Window.unboundedPreceding, -1
    )
    next_window = window.orderBy(desc("purchase_ts")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    neighbours = array(
        last("last", ignorenulls=True).over(prev_window),
        last("first", ignorenulls=True).over(next_window),
    )
    return (
        per_millisecond.withColumn("stretch", explode(buckets))
        .withColumn("neighbours", neighbours)
        .filter("has_void")
        .withColumn("event", explode("neighbours"))
        .filter(_abs_time_diff() < NEAREST_MATCH_TOLERANCE)
        .groupBy("app", "purchase_ts")
        .agg(F.min(struct(_abs_time_diff(), "event"))["event"].alias("by_time"))
    )


def filter_events_near_voids(
    events: DataFrame, voids: DataFrame, coverage: Coverage
) -> DataFrame:
    """Filter events to the time range needed to match voids not covered by a sales report."""
    uncovered = voids.filter(~coverage.reaches("purchased"))
    min_ts, max_ts = uncovered.agg(F.min("purchase_ts"), F.max("purchase_ts")).first()
    if min_ts is None:
        return events.limit(0)
    event_ts = col("event_timestamp")
    return events.filter(
        event_ts.between(min_ts - ORDER_MATCH_TOLERANCE, max_ts + ORDER_MATCH_TOLERANCE)
    )


def resolve_voids(
    voids: DataFrame, manual_orders: DataFrame, coverage: Coverage, purchases: DataFrame
) -> DataFrame:
    """Assign each void a ``status``, plus a price if it requires a revenue adjustment.

    A ``manual`` order is excluded once voided, and a ``covered`` one is deducted in its sales
    report. The rest are ``priced`` from their purchase event or remain ``unpriced``.
    """
    manual_ids = manual_orders.select(
        *alias_columns(void_id="order_id", is_manual=lit(True))
    ).distinct()
    is_covered = coverage.reaches("purchased")
    status = (
        when(col("is_manual"), "manual")
        .when(is_covered, "covered")
        .when(col("amount").isNotNull(), "priced")
        .otherwise("unpriced")
    )
    is_priced = status == "priced"
    return (
        match_refunds(voids, purchases, only=~is_covered)
        .join(manual_ids, "void_id", "left")
        .select(
            *voids.columns,
            status.alias("status"),
            *(when(is_priced, col(name)).alias(name) for name in PRICE_COLUMNS),
        )
    )


def select_refund_records(refunds: DataFrame) -> DataFrame:
    """Return resolved voids without the columns used only for matching."""
    return refunds.select(*VOID_COLUMNS, "status", *PRICE_COLUMNS)


def get_uncovered_refunds(
    refunds: DataFrame, coverage: Coverage, primary_app: str
) -> DataFrame:
    """Return priced refunds of non-test purchases whose revenue came from events, not a report."""
    is_primary = col("app") == primary_app
    in_report = when(is_primary, coverage.covers("event_day"))
    return (
        refunds.filter("status = 'priced' AND NOT is_test")
        .filter(~in_report.otherwise(coverage.reaches("event_day")))
        .select("app", col("event_day").alias("day"), "currency", "amount")
    )


def compute_refund_adjustments(
    refunds: DataFrame, coverage: Coverage, rates: ExchangeRates, settings: Settings
) -> DataFrame:
    """Compute the net revenue deduction per app and purchase date (not void date)."""
    return (
        rates.attach(get_uncovered_refunds(refunds, coverage, settings.primary_app))
        .groupBy("app", "day")
        .agg(
            *alias_columns(
                refunds=count("*"),
                adjustment_krw=0.0
                - F.sum(net_of_tax_and_fee("amount", settings.store_fee)),
            )
        )
    )
