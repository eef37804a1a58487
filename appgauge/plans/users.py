"""Named queries for individual users and sign-ups in the last 24 hours."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from appgauge.execution import materialize
from appgauge.operators import live, profiles, timeline
from appgauge.operators.shards import filter_final_shards, settled
from appgauge.operators.user_facts import compute_user_facts
from appgauge.settings import DEMO_SETTINGS, Settings
from appgauge.sources.tables import Tables, read_events


def _get_live_build_signups(
    events: DataFrame, settings: Settings, fact_names: Collection[str]
) -> DataFrame:
    return live.filter_live_build_signups(
        materialize(live.get_recent_signups(events, settings, *fact_names))
    )


def recent_signups(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Return users who installed a released build in the last 24 hours, with funnel progress."""
    events = read_events(spark, data_dir, settings)
    signups = _get_live_build_signups(events, settings, live.SIGNUP_LIST_FACTS)
    return live.signup_list(signups, settings.ladder)


def live_builds(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Classify builds as released or test by their share of sign-ups in the last 24 hours."""
    return live.live_builds(
        live.get_recent_signups(read_events(spark, data_dir, settings), settings)
    )


def signup_funnel(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Return the funnel for sign-ups in the last 24 hours, inferring unlogged earlier stages."""
    events = read_events(spark, data_dir, settings)
    signups = _get_live_build_signups(events, settings, live.SIGNUP_FUNNEL_FACTS)
    return live.signup_funnel(signups, settings.ladder)


def market_funnel(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Return the funnel for sign-ups in the last 24 hours by country and market tier."""
    tables = Tables(spark, data_dir)
    signups = _get_live_build_signups(
        tables.events(settings), settings, live.MARKET_FACTS
    )
    return live.market_funnel(signups, tables["countries"], settings.ladder)


def profile_index(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Count users overall, by sign-up date, by established version and by progress milestone."""
    events = settled(read_events(spark, data_dir, settings))
    return profiles.profile_index(
        compute_user_facts(events, *profiles.INDEX_FACTS), settings.zone
    )


def user_timeline(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEMO_SETTINGS,
    tags: Collection[str] | None = None,
    day: date | None = None,
) -> DataFrame:
    """Return each user's events in order, optionally filtered by ``tags`` and shard ``day``."""
    return timeline.user_timeline(
        filter_final_shards(read_events(spark, data_dir, settings)), tags, day
    )
