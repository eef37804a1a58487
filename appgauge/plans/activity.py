"""Named queries for user activity, app versions and export health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from appgauge.jobs.ingame import recent_dates
from appgauge.jobs.portfolio import CATALOG_DAYS, VERSION_DAYS, WINDOW_DAYS
from appgauge.operators import activity, feedback, shards
from appgauge.operators.shards import (
    filter_intraday_shards,
    filter_by_event_days,
    settled,
    exclude_robots,
)
from appgauge.operators.user_facts import compute_user_facts
from appgauge.plans.history import History
from appgauge.settings import DEMO_SETTINGS, DayRange, Settings
from appgauge.sources.events import extract_typed_parameters
from appgauge.sources.tables import Tables, read_events

AUDIT_DAYS = 8


def _get_recent_human_events(
    days: int, events: DataFrame, settings: Settings
) -> DataFrame:
    return exclude_robots(
        filter_by_event_days(events, DayRange.ending(settings.today, days))
    )


def typed_event_params(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Extract key-value event parameters into typed columns, whichever value field the app used."""
    return extract_typed_parameters(read_events(spark, data_dir, settings))


def dau_series(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Count active users and installs in recent final shards and all intraday shards."""
    is_intraday_or_recent = col("is_intraday") | recent_dates(settings).holds(
        "table_date"
    )
    return activity.dau_series(
        read_events(spark, data_dir, settings).filter(is_intraday_or_recent)
    )


def daily_health(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Compute health metrics for each app's latest 14 days.

    Includes new and returning users, sessions and ads per user, and crashes.
    """
    return activity.daily_health(History(spark, data_dir, settings).daily_activity())


def rolling_active_users(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Count daily, weekly and cumulative users for every date in each app's history."""
    return activity.rolling_active_users(
        settled(read_events(spark, data_dir, settings))
    )


def event_catalog(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Return each app's 60 most frequent events over the last two weeks."""
    events = read_events(spark, data_dir, settings)
    return activity.event_catalog(
        _get_recent_human_events(CATALOG_DAYS, events, settings)
    )


def custom_event_catalog(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Return `event_catalog` without automatically collected events, to show user behavior."""
    events = _get_recent_human_events(
        CATALOG_DAYS, read_events(spark, data_dir, settings), settings
    )
    return activity.event_catalog(events, hidden=activity.AUTOMATIC_EVENTS)


def version_share(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Return each app's 12 most used versions over the last week."""
    events = read_events(spark, data_dir, settings)
    return activity.version_share(
        _get_recent_human_events(VERSION_DAYS, events, settings)
    )


def version_rollout(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Measure version adoption among users in the intraday shards."""
    events = filter_intraday_shards(read_events(spark, data_dir, settings))
    return activity.version_rollout(compute_user_facts(events, *activity.ROLLOUT_FACTS))


def shard_inventory(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """List the available daily shards with their size, user count and latest event."""
    return shards.build_shard_inventory(read_events(spark, data_dir, settings))


def robot_traffic(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Count rows per shard from store test robots, which most reports exclude."""
    return shards.count_robot_traffic(read_events(spark, data_dir, settings))


def cohort_size_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Count recent installs by shard type to explain cohort size differences between reports."""
    events = exclude_robots(read_events(spark, data_dir, settings))
    is_recent = col("table_date") >= settings.days_ago(AUDIT_DAYS)
    return activity.cohort_size_audit(events.filter(is_recent))


def app_data_status(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Return the export status and all-time user count for each registered app."""
    tables = Tables(spark, data_dir)
    recent_shard_dates = shards.get_shard_date_range(settings.since(WINDOW_DAYS))
    observations = activity.collect_export_observations(tables.events(settings))
    return activity.data_status(
        observations, tables["app_registry"], recent_shard_dates
    )


def feedback_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Summarize feedback per listed app for today, the last week and the last 30 days."""
    tables = Tables(spark, data_dir)
    daily_feedback = feedback.daily_feedback(
        feedback.parse_feedback_dates(tables["feedback_docs"], settings.zone)
    )
    return feedback.feedback_summary(
        daily_feedback, tables["app_registry"], settings.today
    )
