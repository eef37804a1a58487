"""Named queries for rewarded ads, in-game currency and purchase attempts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from appgauge.jobs.ingame import recent_dates
from appgauge.operators import ads, economy, funnels
from appgauge.operators.shards import get_live_shard, settled, exclude_robots
from appgauge.operators.user_facts import compute_user_day_facts
from appgauge.settings import DEMO_SETTINGS, Settings
from appgauge.sources.tables import read_events

# By default, trace a day old enough that final shards have landed for it and its adjacent days.
TRACE_DAYS_AGO = 4


def ads_daily(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Count ad requests, completions, supply failures, viewers and users for each recent day."""
    events = settled(read_events(spark, data_dir, settings), recent_dates(settings))
    return ads.ads_daily(compute_user_day_facts(events, *ads.DAILY_FACTS))


def ad_outcomes_by_placement(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Aggregate rewarded ad outcomes by placement for the live shard."""
    events = get_live_shard(read_events(spark, data_dir, settings))
    return ads.outcomes_by_placement(exclude_robots(events))


def ad_outcomes_by_country(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Compute ad completion and supply failure rates by country for the live shard."""
    events = get_live_shard(read_events(spark, data_dir, settings))
    return ads.outcomes_by_country(exclude_robots(events))


def daily_cap_usage(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Measure daily shop ad completions per player and how often players reach the cap."""
    return ads.daily_cap_usage(settled(read_events(spark, data_dir, settings)))


def monetization_funnel(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Count users per funnel step: active, shop visit, currency spend, purchase attempt, paid."""
    return funnels.monetization_funnel(settled(read_events(spark, data_dir, settings)))


def balance_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Compute quantiles of players' peak balances to show whether unspent currency accumulates."""
    return economy.balance_quantiles(settled(read_events(spark, data_dir, settings)))


def balance_ranges(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEMO_SETTINGS,
    day: date | None = None,
    country: str | None = None,
) -> DataFrame:
    """Return min and max balances for each day's top 15 spenders by balance, using all shards."""
    return economy.balance_ranges(read_events(spark, data_dir, settings), day, country)


def currency_sinks(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Summarize what players spend in-game currency on."""
    return economy.currency_sinks(settled(read_events(spark, data_dir, settings)))


def purchase_failure_reasons(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Count failed and forged purchases by reason and by whether the items were still granted."""
    return economy.purchase_failure_reasons(
        settled(read_events(spark, data_dir, settings))
    )


def purchase_trace(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEMO_SETTINGS,
    currency: str | None = None,
    country: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Return the latest purchases in ``currency`` and the attempts from ``country`` on ``day``.

    Used to investigate disputed payments. Defaults to the base currency, the home country and
    four days ago.
    """
    events = read_events(spark, data_dir, settings)
    attempts = economy.get_purchase_attempts(
        events,
        country or settings.home_country,
        day or settings.days_ago(TRACE_DAYS_AGO),
    )
    return economy.get_latest_purchases(
        events, currency or settings.base_currency
    ).unionByName(attempts)
