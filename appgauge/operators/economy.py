"""In-game economy and checkout metrics: balances, currency sinks and purchase attempts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    lit,
    percentile_approx,
    when,
)

from appgauge.functions import params
from appgauge.functions.columns import alias_columns
from appgauge.functions.numbers import bounded_sum, floor_divide, zero_if_null
from appgauge.functions.text import (
    ALL_LABEL,
    NONE_LABEL,
    label_if_null,
    short_user_hash,
)
from appgauge.operators.shaping import add_rollup_rows, top_k
from appgauge.operators.shards import filter_by_event_names, filter_events_with_user
from appgauge.operators.user_facts import (
    USER_KEY,
    TRUTHY_VALUES,
    max_fact,
    compute_user_facts,
)
from appgauge.settings import DayRange

SPEND_EVENT = "spend_virtual_currency"
FAILED_PURCHASE_EVENTS = ("purchase_failed", "purchase_anomaly")


def _filter_spend_events(events: DataFrame) -> DataFrame:
    return filter_by_event_names(events, SPEND_EVENT)


def _filter_business_day(events: DataFrame, day: date) -> DataFrame:
    """Filter events to one business day, using that date's shard and the two adjacent shards."""
    shard_range = DayRange(day - timedelta(1), day + timedelta(1))
    return events.filter(shard_range.holds("table_date") & (col("event_day") == day))


def balance_quantiles(
    events: DataFrame, percentiles: Sequence[int] = (50, 75, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles of users' peak balances per app (rank error within 0.01%)."""
    peak_balances = compute_user_facts(
        _filter_spend_events(events), peak=max_fact(params.as_count("balance"))
    )
    quantiles = percentile_approx(
        "peak", [percentile / 100 for percentile in percentiles]
    )
    return (
        peak_balances.filter("peak IS NOT NULL")
        .groupBy("app")
        .agg(
            count("*").alias("users"),
            *(
                quantiles[index].alias(f"p{percentile}")
                for index, percentile in enumerate(percentiles)
            ),
            F.max("peak").alias("max_balance"),
        )
    )


def balance_ranges(
    events: DataFrame,
    day: date | None = None,
    country: str | None = None,
    top_n: int = 15,
) -> DataFrame:
    """Return balance ranges for the top spenders by peak balance, per app and business day.

    A balance increase indicates that purchased goods were delivered. Pass ``day`` and ``country``
    to filter to a single dispute, as in `get_purchase_attempts`.
    """
    if day is not None:
        events = _filter_business_day(events, day)
    if country is not None:
        events = events.filter(col("country") == country)
    spenders = (
        filter_events_with_user(_filter_spend_events(events))
        .withColumn("balance", params.as_count("balance"))
        .filter("balance IS NOT NULL")
        .groupBy(*USER_KEY, col("event_day").alias("day"))
        .agg(
            *alias_columns(
                spends=count("*"),
                low=F.min("balance"),
                high=F.max("balance"),
                first_ts=F.min("event_timestamp"),
                last_ts=F.max("event_timestamp"),
            )
        )
    )
    return top_k(
        spenders, ["app", "day"], [desc("high"), "user_pseudo_id"], top_n
    ).select(
        "app",
        "day",
        "user_pseudo_id",
        "place",
        "spends",
        "low",
        "high",
        "first_ts",
        "last_ts",
    )


def currency_sinks(events: DataFrame) -> DataFrame:
    """Aggregate virtual currency spend by app and reason."""
    decimal_amount = col("amount").cast("decimal(20,0)")
    return (
        _filter_spend_events(events)
        .groupBy("app", label_if_null("reason").alias("reason"))
        .agg(
            *alias_columns(
                events=count("*"),
                users=count_distinct("user_pseudo_id"),
                amount=bounded_sum(zero_if_null(params.as_count("value"))),
            )
        )
        .withColumn("per_event", floor_divide(decimal_amount, col("events")))
    )


def purchase_failure_reasons(events: DataFrame) -> DataFrame:
    """Count failed and fraudulent purchases by reason and whether the goods were still granted."""
    granted = col("granted")
    attempts = filter_by_event_names(events, *FAILED_PURCHASE_EVENTS).select(
        *USER_KEY,
        "event_name",
        "product_id",
        *alias_columns(
            reason=label_if_null("reason"),
            granted=when(granted.isin(*TRUTHY_VALUES), "yes")
            .when(granted.isNull(), NONE_LABEL)
            .otherwise("no"),
        ),
    )
    return (
        add_rollup_rows(attempts, "granted", ALL_LABEL)
        .groupBy("app", "event_name", "reason", "granted")
        .agg(
            *alias_columns(
                events=count("*"),
                users=count_distinct("user_pseudo_id"),
                products=count_distinct("product_id"),
            )
        )
    )


def _select_trace_columns(events: DataFrame, trace_type: str) -> DataFrame:
    return events.select(
        lit(trace_type).alias("trace"),
        "app",
        "event_timestamp",
        short_user_hash("user_pseudo_id").alias("tag"),
        "event_name",
        "product_id",
        params.as_amount("value").alias("amount"),
        "reason",
        "granted",
        "version",
    )


def get_latest_purchases(
    events: DataFrame, currency: str, top_n: int = 50
) -> DataFrame:
    """Return each app's latest ``top_n`` purchases in the given currency."""
    purchases = filter_by_event_names(events, "purchase").filter(
        col("currency") == currency
    )
    tiebreakers = ("tag", "product_id", "amount", "reason", "granted", "version")
    latest = top_k(
        _select_trace_columns(purchases, "currency"),
        ["app"],
        [desc("event_timestamp"), *tiebreakers],
        top_n,
    )
    return latest.drop("place")


def get_purchase_attempts(events: DataFrame, country: str, day: date) -> DataFrame:
    """Return all successful, failed and fraudulent purchases for one country and business day."""
    attempts = filter_by_event_names(
        _filter_business_day(events, day), "purchase", *FAILED_PURCHASE_EVENTS
    )
    return _select_trace_columns(attempts.filter(col("country") == country), "day")
