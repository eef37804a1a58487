"""Purchase revenue from app events, used provisionally until the store's sales report arrives.

Some apps send the standard ``purchase`` event. Others send a custom event with app-specific price
fields, and tampered clients send forged events.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    expr,
    get,
    lit,
    nvl,
    struct,
    upper,
    when,
)

from appgauge.functions import params
from appgauge.functions.columns import (
    alias_without_pushdown,
    holds,
    lookup,
    alias_columns,
)
from appgauge.functions.numbers import finite_or_null, zero_if_null, sum_to_cents
from appgauge.functions.text import is_order_number, null_if_empty
from appgauge.operators.merges import keep_latest
from appgauge.operators.registry import join_event_specs
from appgauge.operators.shaping import union_all
from appgauge.operators.shards import (
    SHARD_KEY,
    is_in_scan_range,
    filter_by_event_names,
    filter_events_with_user,
)
from appgauge.operators.user_facts import is_event
from appgauge.settings import DayRange, Settings
from appgauge.sources.events import PRODUCT_KEYS

STANDARD, CUSTOM, PAYWALL = PURCHASE_EVENTS = (
    "purchase",
    "iap_purchase",
    "paywall_buy",
)
# Event parameter keys for the store order ID. The standard event uses the last one.
CUSTOM_ORDER_KEYS = ("order_id", "order")
ORDER_KEYS = (*CUSTOM_ORDER_KEYS, "transaction_id")
WON, DOLLAR = "KRW", "USD"
DEFAULT_MANUAL_PLAN_DAYS = 31

# Values are client-supplied. Any at or above this limit are rejected as implausible in any currency.
MAX_PURCHASE = 1e15


@dataclass(frozen=True)
class LookbackPolicy:
    """Lookback window for a sync. Rescans the days since the last run to backfill after a pause."""

    first_run: int
    at_least: int = 3
    at_most: int | None = None

    def wanted(self, last_run: date | None, today: date) -> int:
        return (
            max((today - last_run).days + 1, self.at_least)
            if last_run
            else self.first_run
        )

    def scan(self, last_run: date | None, today: date) -> DayRange:
        lookback_days = self.wanted(last_run, today)
        return DayRange(
            today - timedelta(min(lookback_days, self.at_most or lookback_days)), today
        )

    def scans(self, run_dates: Sequence[date]) -> list[DayRange]:
        """Return the scan range for each run date, assuming no earlier runs."""
        return list(map(self.scan, [None, *run_dates], run_dates))


PRIMARY_LOOK_BACK = LookbackPolicy(first_run=60, at_most=60)
OTHER_APPS_LOOK_BACK = LookbackPolicy(first_run=30)


def get_logged_orders(events: DataFrame) -> DataFrame:
    """Return (app, order_number) for every purchase event that has an order number."""
    order_number = params.first_string(*ORDER_KEYS).alias("order_number")
    orders = filter_by_event_names(events, *PURCHASE_EVENTS).select("app", order_number)
    return orders.filter("order_number IS NOT NULL")


def extract_standard_purchases(events: DataFrame) -> DataFrame:
    """Extract standard purchase events with their ``value`` and upper-cased ``currency``."""
    payment_fields = alias_without_pushdown(
        currency=null_if_empty(upper("currency")), value=params.as_amount("value")
    )
    return filter_by_event_names(events, STANDARD).select(
        *_get_passthrough_columns(events), payment_fields
    )


def _get_passthrough_columns(events: DataFrame) -> list[str]:
    passthrough_cols = (
        *SHARD_KEY,
        "superseded",
        "user_pseudo_id",
        "event_timestamp",
        "event_day",
        "event_name",
    )
    return [name for name in events.columns if name in passthrough_cols]


def _extract_purchase_fields(events: DataFrame, settings: Settings) -> DataFrame:
    param_keys = ("currency", "value", "micros", "won", "result", "web", "debug_event")
    purchases, resolved_params = params.resolve_params(
        filter_by_event_names(events, *PURCHASE_EVENTS),
        *param_keys,
        *PRODUCT_KEYS,
        *ORDER_KEYS,
    )
    return purchases.select(
        *_get_passthrough_columns(events),
        alias_without_pushdown(
            currency=null_if_empty(
                upper(params.string_value(resolved_params["currency"]))
            ),
            value=params.as_amount(resolved_params["value"]),
            micros=params.as_count(resolved_params["micros"]),
            won=params.as_count(resolved_params["won"]),
            sku=null_if_empty(
                params.first_string(*map(resolved_params.get, PRODUCT_KEYS))
            ),
            order_id=params.first_string(*map(resolved_params.get, CUSTOM_ORDER_KEYS)),
            order_number=params.first_string(*map(resolved_params.get, ORDER_KEYS)),
            succeeded=~is_event(PAYWALL)
            | params.string_value(resolved_params["result"]).eqNullSafe("ok"),
            on_web=params.int_value(resolved_params["web"]).isNotNull(),
            is_debug=params.int_value(resolved_params["debug_event"]).isNotNull(),
            is_test=holds(col("device_model").isin(*settings.test_models)),
            at_home=col("country") == settings.home_country,
        ),
    )


def purchase_events(
    events: DataFrame, registry: DataFrame, settings: Settings
) -> DataFrame:
    """Project all purchase events to their purchase fields and resolve each one's ``price``.

    ``price`` is a struct of ``rule``, ``currency`` and ``amount``. Rules in order of precedence:
    value or micros with a currency, an amount in KRW, the list price. Zero is treated as missing.
    """
    sku = coalesce("sku", "paywall_sku")
    list_prices = expr("IF(at_home, sku_prices.krw, sku_prices.usd)")
    price_rules = {
        "value": (col("currency"), col("value")),
        "micros": (col("currency"), col("micros") / 1e6),
        "won": (lit(WON), col("won").cast("double")),
        "list": (
            when(col("at_home"), WON).otherwise(DOLLAR),
            finite_or_null(lookup(col("sku_prices.sku"), list_prices, sku)),
        ),
    }
    candidate_prices = [
        struct(*alias_columns(rule=lit(rule), currency=currency, amount=amount))
        for rule, (currency, amount) in price_rules.items()
    ]
    valid_prices = F.filter(
        array(candidate_prices),
        lambda price: price["currency"].isNotNull() & (price["amount"] != 0),
    )
    is_store_paywall = expr("succeeded AND paywall_sku IS NOT NULL AND NOT on_web")
    is_custom = (is_event(CUSTOM) | (is_event(PAYWALL) & is_store_paywall)) & ~col(
        "is_debug"
    )
    return (
        _extract_purchase_fields(events, settings)
        .join(registry, "app", "left")
        .select(
            *_get_passthrough_columns(events),
            *("currency", "value", "order_id", "order_number", "succeeded", "is_test"),
            alias_without_pushdown(
                sku=sku, price=get(valid_prices, 0), is_custom=is_custom
            ),
        )
    )


def _is_forged() -> Column:
    """Flag order IDs that do not match the store's format. Missing IDs are not flagged."""
    return holds(col("order_id") != "") & ~is_order_number("order_id")


def classify_custom_purchases(purchases: DataFrame) -> DataFrame:
    """Classify non-test custom purchases from `purchase_events` as forged, priced or unpriced."""
    price = when(~_is_forged(), col("price"))
    price_rule = coalesce(
        when(_is_forged(), "forged"), col("price.rule"), lit("unpriced")
    )
    return purchases.filter("is_custom AND NOT is_test").select(
        "app",
        "user_pseudo_id",
        "event_timestamp",
        "event_day",
        "event_name",
        "order_id",
        "sku",
        *alias_columns(
            price_rule=price_rule, currency=price["currency"], amount=price["amount"]
        ),
    )


def count_forged_orders(custom_purchases: DataFrame) -> DataFrame:
    """Count forged orders from `classify_custom_purchases` per app and day."""
    forged = custom_purchases.filter("price_rule = 'forged'").groupBy(
        "app", col("event_day").alias("day")
    )
    return forged.agg(
        *alias_columns(orders=count("*"), users=count_distinct("user_pseudo_id"))
    )


def find_unpriced_products(custom_purchases: DataFrame) -> DataFrame:
    """Find products whose custom purchases add no revenue until the registry lists a price."""
    unpriced = custom_purchases.filter("price_rule = 'unpriced'").groupBy("app", "sku")
    return unpriced.agg(*alias_columns(orders=count("*"), last_day=F.max("event_day")))


def _sum_purchase_amounts(purchases: DataFrame, *keys: str) -> DataFrame:
    """Sum ``amount`` per key, day and currency, counting excluded purchases in ``too_large``.

    The limit applies to each purchase individually.
    """
    is_too_large = F.abs("value") >= MAX_PURCHASE
    amount = sum_to_cents(when(~is_too_large, col("value")))
    return (
        purchases.filter("currency IS NOT NULL")
        .groupBy(*keys, col("event_day").alias("day"), "currency")
        .agg(*alias_columns(amount=amount, too_large=count_if(is_too_large)))
    )


def _filter_positive_amounts(totals: DataFrame) -> DataFrame:
    return totals.filter("amount > 0").drop("too_large")


def count_oversized_purchases(totals: DataFrame) -> DataFrame:
    """Count purchases rejected as too large per app, day and currency.

    ``totals`` is the output of `sum_standard_purchases` or `sum_purchase_events`.
    """
    return (
        totals.filter("too_large > 0")
        .groupBy("app", "day", "currency")
        .agg(
            *alias_columns(
                purchases=F.sum("too_large"), reject_reason=lit("amount_too_large")
            )
        )
    )


def sum_standard_purchases(purchases: DataFrame, *scan_ranges: DayRange) -> DataFrame:
    """Sum one app's `extract_standard_purchases` output separately for each scan range."""
    scan_indices = (
        when(is_in_scan_range(scan_range), index)
        for index, scan_range in enumerate(scan_ranges)
    )
    scanned_purchases = (
        filter_by_event_names(purchases, STANDARD)
        .withColumn("scan", explode(array(*scan_indices)))
        .filter("scan IS NOT NULL")
    )
    return _sum_purchase_amounts(scanned_purchases, "app", "scan")


def compute_standard_revenue(purchases: DataFrame, *scan_ranges: DayRange) -> DataFrame:
    """Sum one app's `extract_standard_purchases` output in preferred shards by day and currency.

    When scans overlap, each day's totals come from the last scan that found revenue on that day.
    """
    totals = _filter_positive_amounts(sum_standard_purchases(purchases, *scan_ranges))
    return keep_latest(totals, ["day"], "scan").drop("app", "scan")


def sum_purchase_events(purchases: DataFrame) -> DataFrame:
    """Sum standard and custom `purchase_events` separately, excluding test and forged purchases."""
    is_standard = is_event(STANDARD)
    valid_purchases = purchases.filter(
        ~col("is_test") & (is_standard | (col("is_custom") & ~_is_forged()))
    ).select(
        "app",
        "event_day",
        *alias_columns(
            is_standard=is_standard,
            currency=when(is_standard, col("currency")).otherwise(
                col("price.currency")
            ),
            value=when(is_standard, col("value")).otherwise(col("price.amount")),
        ),
    )
    return _sum_purchase_amounts(valid_purchases, "app", "is_standard")


def event_revenue(purchases: DataFrame) -> DataFrame:
    """Compute revenue per app, day and currency, excluding test devices and forged orders.

    An app may log the same purchase as both a standard and a custom event. To avoid double
    counting, custom events are used only on days without standard revenue.
    """
    source = when(col("is_standard"), "standard").otherwise("custom")
    daily_revenue = keep_latest(
        _filter_positive_amounts(sum_purchase_events(purchases)),
        ["app", "day"],
        "is_standard",
    )
    return daily_revenue.select(
        "app", "day", "currency", "amount", source.alias("source")
    )


def estimate_active_subscribers(
    events: DataFrame, manual_orders: DataFrame, registry: DataFrame, settings: Settings
) -> DataFrame:
    """Count subscribers with an unexpired plan for each subscription app.

    This is an estimate because renewals and cancellations happen in the store and emit no event.
    """
    subscription_apps = registry.filter("subs IS NOT NULL").select(
        "app", "package_id", "subs.*"
    )
    (max_plan_days,) = subscription_apps.agg(
        F.max(array_max("plans.plan_days"))
    ).first()
    # Older purchases have expired, and the filter lets Parquet statistics skip those days.
    cutoff_date = settings.days_ago(
        min(max(max_plan_days or 0, 0), (settings.today - date.min).days - 1)
    )
    events = events.filter(col("event_timestamp") >= settings.midnight(cutoff_date))

    def is_active(
        purchase_date_col: str, plan: Column, default_plan_days: int
    ) -> Column:
        plan_days = lookup(col("plans.plan_name"), col("plans.plan_days"), plan)
        return datediff(lit(settings.today), purchase_date_col) < nvl(
            plan_days, lit(default_plan_days)
        )

    event_subscribers = (
        join_event_specs(
            filter_events_with_user(events),
            subscription_apps.withColumnRenamed("event", "event_name"),
        )
        .filter(is_active("event_day", params.string_value(col("param")), 0))
        .select("app", "user_pseudo_id")
        .distinct()
    )
    manual_subscribers = (
        manual_orders.filter("kind = 'subscription'")
        .join(subscription_apps, "package_id")
        .filter(is_active("order_date", col("plan_name"), DEFAULT_MANUAL_PLAN_DAYS))
        .select("app", lit(1).alias("orders"))
    )
    user_count = count("user_pseudo_id")
    order_count = zero_if_null(F.sum("orders"))
    return (
        union_all(
            [subscription_apps.select("app"), event_subscribers, manual_subscribers]
        )
        .groupBy("app")
        .agg(
            *alias_columns(
                event_subscribers=user_count,
                manual_subscribers=order_count,
                active=user_count + order_count,
            )
        )
    )
