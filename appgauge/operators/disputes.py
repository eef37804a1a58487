"""Delivery evidence for orders that were charged by the store but not logged by any app.

The store does not identify buyers, so each case is keyed by app, day and buyer country. Its
evidence is that country's player activity on that day, where a balance increase indicates delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    lit,
    trim,
    when,
)

from appgauge.functions import params
from appgauge.functions.columns import alias_columns
from appgauge.functions.numbers import zero_if_null
from appgauge.functions.text import label_if_null, short_user_hash
from appgauge.operators.economy import SPEND_EVENT
from appgauge.operators.registry import OTHER, with_country_codes
from appgauge.operators.sales import get_charged_lines
from appgauge.operators.shaping import top_k
from appgauge.operators.shards import filter_by_event_names
from appgauge.operators.user_facts import USER_KEY, is_event

CASE_KEYS = ("app", "day", "buyer_country")
ANY_COUNTRY = ""

_ATTEMPT_EVENTS = {
    "purchases": "purchase",
    "failures": "purchase_failed",
    "anomalies": "purchase_anomaly",
}
_SPEND_AGGREGATES = {
    "spends": F.sum,
    "low": F.min,
    "high": F.max,
    "first_ts": F.min,
    "last_ts": F.max,
}


def find_disputed_orders(
    sales_lines: DataFrame, logged_orders: DataFrame, registry: DataFrame
) -> DataFrame:
    """Return listed apps' charged orders missing from ``logged_orders``, with their case keys.

    Orders are matched on (app, order_number).
    """
    country = trim(label_if_null("as_written.buyer_country", ANY_COUNTRY)).alias(
        "buyer_country"
    )
    return (
        get_charged_lines(sales_lines, registry)
        .filter(col("app") != OTHER)
        .select("app", "day", country, "order_number")
        .distinct()
        .join(logged_orders.distinct(), ["app", "order_number"], "anti")
    )


def aggregate_case_activity(
    orders: DataFrame, events: DataFrame, countries: DataFrame
) -> DataFrame:
    """Aggregate purchase attempts and balance ranges per case and user.

    ``orders`` is the output of `find_disputed_orders`.
    """
    balance = when(is_event(SPEND_EVENT), params.as_count("balance"))
    spent_at = when(col("balance").isNotNull(), col("event_timestamp"))
    user_activity = (
        filter_by_event_names(events, SPEND_EVENT, *_ATTEMPT_EVENTS.values())
        .filter(F.abs(datediff("table_date", "event_day")) <= 1)
        .withColumn("balance", balance)
        .groupBy(*USER_KEY, col("event_day").alias("day"), "country")
        .agg(
            *(
                count_if(is_event(event)).alias(name)
                for name, event in _ATTEMPT_EVENTS.items()
            ),
            *alias_columns(
                spends=count("balance"), low=F.min("balance"), high=F.max("balance")
            ),
            *alias_columns(first_ts=F.min(spent_at), last_ts=F.max(spent_at)),
        )
    )
    country_join_keys = array_distinct(array("iso_code", lit(ANY_COUNTRY)))
    agg_funcs = dict.fromkeys(_ATTEMPT_EVENTS, F.sum) | _SPEND_AGGREGATES
    return (
        with_country_codes(user_activity, countries)
        .withColumn("buyer_country", explode(country_join_keys))
        .join(orders.select(*CASE_KEYS).distinct(), list(CASE_KEYS), "semi")
        .groupBy(*CASE_KEYS, "user_pseudo_id")
        .agg(*(agg_func(name).alias(name) for name, agg_func in agg_funcs.items()))
    )


def dispute_evidence(
    orders: DataFrame, activity: DataFrame, top_n: int = 15
) -> DataFrame:
    """Return each case's purchase attempt counts and top spenders by peak balance.

    Spenders are identified by a hashed ``tag``. A case with no spenders has one row with ``place`` 0.
    """
    cases = orders.groupBy(*CASE_KEYS).agg(count("*").alias("unlogged"))
    attempts = activity.groupBy(*CASE_KEYS).agg(
        *(F.sum(name).alias(name) for name in _ATTEMPT_EVENTS)
    )
    spenders = activity.filter("user_pseudo_id IS NOT NULL AND spends > 0").drop(
        *_ATTEMPT_EVENTS
    )
    top_by_balance = top_k(spenders, CASE_KEYS, [desc("high"), "user_pseudo_id"], top_n)
    return (
        cases.join(attempts, list(CASE_KEYS), "left")
        .join(top_by_balance, list(CASE_KEYS), "left")
        .select(
            *CASE_KEYS,
            zero_if_null("place").alias("place"),
            "unlogged",
            *(zero_if_null(name).alias(name) for name in _ATTEMPT_EVENTS),
            short_user_hash("user_pseudo_id").alias("tag"),
            *_SPEND_AGGREGATES,
        )
    )
