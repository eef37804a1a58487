"""Named queries for retention and install cohort value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from appgauge.jobs.live import AGE_RETENTION_DAYS, PROVISIONAL_COHORT_DAYS
from appgauge.jobs.portfolio import WINDOW_DAYS
from appgauge.jobs.revenue import load_exchange_rates
from appgauge.operators import acquisition, retention
from appgauge.operators.shards import (
    filter_recent_shards,
    filter_by_event_days,
    settled,
    exclude_robots,
)
from appgauge.operators.user_facts import compute_user_day_facts
from appgauge.settings import DEMO_SETTINGS, Settings
from appgauge.sources.tables import Tables, read_events


def cohort_retention(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Return classic and rolling D1/3/7/14/30 retention per sign-up day in the last 45 days."""
    date_range = settings.since(WINDOW_DAYS)
    events = filter_by_event_days(read_events(spark, data_dir, settings), date_range)
    return retention.compute_cohort_retention(exclude_robots(events), date_range)


def weighted_retention(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Return classic and rolling rates per app and day, weighted over the latest mature cohorts."""
    return retention.compute_weighted_retention(
        cohort_retention(spark, data_dir, settings), settings.today
    )


def cohort_triangle(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Return the full cohort triangle of install date by days since install."""
    events = settled(read_events(spark, data_dir, settings))
    user_days = compute_user_day_facts(events, *retention.INSTALL_FACTS)
    return retention.cohort_triangle(retention.build_install_matrix(user_days))


def retention_curve(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Return D1 to D30 retention, pooled over all installs old enough to be observed."""
    return retention.retention_curve(cohort_triangle(spark, data_dir, settings))


def provisional_cohort_cells(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Return the cohort triangle cells that are not yet final, computed from intraday shards."""
    events = read_events(spark, data_dir, settings)
    recent_events = filter_recent_shards(
        events, PROVISIONAL_COHORT_DAYS, all_intraday=True
    )
    return retention.provisional_cohort_cells(exclude_robots(recent_events))


def age_retention(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Return next-day retention for recent installs, based on each user's time since install."""
    recent_events = filter_recent_shards(
        read_events(spark, data_dir, settings), AGE_RETENTION_DAYS
    )
    return retention.age_retention(exclude_robots(recent_events), settings)


def cohort_purchase_value(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Return net purchase revenue per install through D0, D7 and D30, for comparison with CPI."""
    tables = Tables(spark, data_dir)
    events = settled(tables.events(settings))
    return acquisition.cohort_purchase_value(
        events, load_exchange_rates(tables, settings), settings
    )
