"""Rewarded ad metrics. User dismissals are counted separately from ad supply failures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, grouping, when

from appgauge.functions.columns import alias_columns
from appgauge.functions.numbers import percent
from appgauge.functions.text import ALL_LABEL, null_if_empty, label_if_null
from appgauge.operators.funnels import SHOP_PLACEMENT
from appgauge.operators.shaping import share_of_group
from appgauge.operators.shards import filter_by_event_names, filter_events_with_user
from appgauge.operators.user_facts import USER_KEY, users_where

# Ad request results: completed, dismissed by the user, and two kinds of supply failure.
AD_OUTCOMES = ("earned", "dismissed", "no_ad", "failed")
OTHER_COUNTRIES = "(other)"

_COUNT_COLUMNS = ("requests", *AD_OUTCOMES)


def _request_count_aggs() -> list[Column]:
    outcome_counts = {name: count_if(col("result") == name) for name in AD_OUTCOMES}
    return alias_columns(requests=count("*"), **outcome_counts)


def _sum_count_aggs() -> list[Column]:
    return [F.sum(name).alias(name) for name in _COUNT_COLUMNS]


def _with_rates(counts: DataFrame) -> DataFrame:
    earned, dismissed, no_ad, failed = map(col, AD_OUTCOMES)
    return counts.select(
        "*",
        *alias_columns(
            finish_pct=percent(earned, earned + dismissed),
            supply_pct=percent(no_ad + failed, "requests"),
        ),
    )


DAILY_FACTS = ("ads", "ads_earned", "ads_dismissed", "ads_unserved")


def ads_daily(user_days: DataFrame) -> DataFrame:
    """Aggregate ad requests, outcomes, viewers and DAU per app and shard date.

    ``user_days`` is the output of `compute_user_day_facts` with the `DAILY_FACTS` columns.
    Dates without ad requests are omitted.
    """
    return (
        user_days.groupBy("app", "table_date")
        .agg(
            *alias_columns(
                requests=F.sum("ads"),
                earned=F.sum("ads_earned"),
                dismissed=F.sum("ads_dismissed"),
                supply_failures=F.sum("ads_unserved"),
                viewers=users_where(col("ads") > 0),
                dau=count("user_pseudo_id"),
            )
        )
        .filter("requests > 0")
    )


def outcomes_by_placement(events: DataFrame) -> DataFrame:
    """Aggregate ad outcomes per placement, plus a total row per app with deduplicated viewers."""
    requests = filter_by_event_names(events, "ad_impression").select(
        *USER_KEY,
        "result",
        label_if_null(null_if_empty("placement")).alias("placement"),
    )
    counts = requests.groupingSets(
        [["app", "placement"], ["app"]], "app", "placement"
    ).agg(
        (grouping("placement") == 1).alias("is_total"),
        *_request_count_aggs(),
        count_distinct("user_pseudo_id").alias("viewers"),
    )
    return _with_rates(
        counts.withColumn("placement", label_if_null("placement", ALL_LABEL))
    )


def outcomes_by_country(events: DataFrame, min_requests: int = 10) -> DataFrame:
    """Aggregate ad outcomes per app and country.

    Countries with too few requests for a reliable rate are grouped under `OTHER_COUNTRIES`
    and counted in ``lumped``.
    """
    country_counts = (
        filter_by_event_names(events, "ad_impression")
        .groupBy(*USER_KEY, "country")
        .agg(*_request_count_aggs())
        .groupBy("app", "country")
        .agg(*_sum_count_aggs(), count("user_pseudo_id").alias("users"))
    )
    is_low_volume = col("requests") < min_requests
    label = when(is_low_volume, OTHER_COUNTRIES).otherwise(col("country"))
    return _with_rates(
        country_counts.groupBy("app", label.alias("country")).agg(
            count_if(is_low_volume).alias("lumped"),
            *_sum_count_aggs(),
            F.sum("users").alias("users"),
        )
    )


def daily_cap_usage(
    events: DataFrame, placement: str = SHOP_PLACEMENT, cap: int = 5
) -> DataFrame:
    """Count user-days by number of completed ads at a placement with a daily limit of ``cap``."""
    return (
        filter_events_with_user(filter_by_event_names(events, "ad_impression"))
        .filter((col("placement") == placement) & (col("result") == "earned"))
        .groupBy(*USER_KEY, "table_date")
        .agg(count("*").alias("views"))
        .groupBy("app", "views")
        .agg(count("*").alias("user_days"))
        .select(
            "*",
            *alias_columns(
                share=share_of_group("user_days", "app"), at_cap=col("views") >= cap
            ),
        )
    )
