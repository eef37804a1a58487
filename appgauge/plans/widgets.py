"""Named queries for each game's configured widgets over the last 30 days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from appgauge.jobs.widgets import WINDOW_DAYS
from appgauge.operators import declared, widgets
from appgauge.operators.shards import select_preferred_shards, exclude_robots
from appgauge.settings import DEMO_SETTINGS, DayRange, Settings
from appgauge.sources.tables import Tables


def load_widget_inputs(
    tables: Tables, settings: Settings, new_users_only: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return the widgets' input events and the app registry that defines the widgets."""
    date_range = settings.since(WINDOW_DAYS)
    events = exclude_robots(
        select_preferred_shards(tables.events(settings), date_range)
    )
    if new_users_only:
        events = events.filter(widgets.is_new_user(date_range.start))
    return events, tables["app_registry"]


def _load_level_plays(
    tables: Tables, settings: Settings, new_users_only: bool = False
) -> DataFrame:
    events, registry = load_widget_inputs(tables, settings, new_users_only)
    return widgets.aggregate_level_plays(
        events, registry, settings.days_ago(WINDOW_DAYS)
    )


def _load_widget_values(tables: Tables, settings: Settings, kind: str) -> DataFrame:
    return widgets.compute_widget_values(*load_widget_inputs(tables, settings), [kind])


def level_stats(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Count starts, clears and failures per level, and flag levels where players get stuck."""
    return widgets.flag_difficulty_walls(
        widgets.level_stats(_load_level_plays(Tables(spark, data_dir), settings))
    )


def level_reach(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Return the share of recent new users who started each level or a later one."""
    return widgets.level_reach(
        _load_level_plays(Tables(spark, data_dir), settings, new_users_only=True)
    )


def param_breakdown(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Return the 25 most frequent values for each configured breakdown."""
    values = _load_widget_values(Tables(spark, data_dir), settings, widgets.BREAKDOWN)
    return widgets.param_breakdown(values)


def max_value_distribution(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Count users by their maximum value, such as rank or rebirths, for each configured widget."""
    values = _load_widget_values(Tables(spark, data_dir), settings, widgets.MAXVAL)
    return widgets.max_value_distribution(values)


def param_crosstab(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Cross-tabulate configured parameters by install source, country, OS version or certificate."""
    values = _load_widget_values(Tables(spark, data_dir), settings, widgets.CROSSTAB)
    return widgets.param_crosstab(values)


def spec_drift_audit(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEMO_SETTINGS,
    days: int = 7,
) -> DataFrame:
    """Report which configured events and parameters stopped arriving in the last ``days`` days."""
    tables = Tables(spark, data_dir)
    recent_range = DayRange.ending(settings.today, days)
    events = exclude_robots(select_preferred_shards(tables.events(settings)))
    return declared.detect_spec_drift(events, tables["app_registry"], recent_range)
