"""Named queries for funnels and player progression in the idle games."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from appgauge.jobs.ingame import recent_dates
from appgauge.operators import funnels, progression
from appgauge.operators.shards import (
    filter_final_shards,
    get_live_shard,
    settled,
    exclude_robots,
)
from appgauge.operators.user_facts import compute_user_facts
from appgauge.settings import DEMO_SETTINGS, Settings
from appgauge.sources.tables import read_events


def milestone_funnel(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Count users who ever reached the game start, retirement and rebirth milestones."""
    return funnels.milestone_funnel(settled(read_events(spark, data_dir, settings)))


def late_game_funnel(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Compute the all-time late-game funnel, from entry through first actions to completion."""
    return funnels.late_game_funnel(settled(read_events(spark, data_dir, settings)))


def late_game_today(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Count late-game users per step in the live shard, two days ahead of the final shards."""
    events = get_live_shard(read_events(spark, data_dir, settings))
    return funnels.late_game_activity(exclude_robots(events))


def version_funnel(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Compute recent funnel progress for the 12 latest versions, with each cohort's age."""
    events = settled(read_events(spark, data_dir, settings), recent_dates(settings))
    user_facts = compute_user_facts(
        events, *funnels.VERSION_FUNNEL_FACTS, ladder=settings.ladder
    )
    return funnels.version_funnel(user_facts, settings)


def version_funnel_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Compute the all-time onboarding funnel by users' first app version."""
    events = settled(read_events(spark, data_dir, settings))
    user_facts = compute_user_facts(
        events, *funnels.VERSION_FUNNEL_FACTS, ladder=settings.ladder
    )
    return funnels.version_funnel_rollup(user_facts, ladder=settings.ladder)


def age_matched_funnel(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Compare the latest versions by stages reached within 6 and 24 hours, using all shards."""
    return funnels.age_matched_funnel(read_events(spark, data_dir, settings), settings)


def gate_eligibility(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Show whether late-game entry is limited by eligibility requirements or version rollout."""
    events = settled(read_events(spark, data_dir, settings))
    return progression.gate_eligibility(
        compute_user_facts(events, *progression.GATE_FACTS), settings
    )


def collection_visibility(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Measure how many users ever reported their collection, to bound the eligibility undercount."""
    events = settled(read_events(spark, data_dir, settings))
    return progression.collection_visibility(
        compute_user_facts(events, *progression.COLLECTION_FACTS)
    )


def eligible_by_version(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Count users eligible for the late game by their current app version."""
    return progression.eligible_by_version(read_events(spark, data_dir, settings))


def pacing_curve(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Compute the median time to reach each progress percentage in the main game and late game."""
    events = settled(read_events(spark, data_dir, settings))
    return progression.pacing_curve(events, recent_dates(settings))


def dropoff_curve(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Measure player drop-off across the first five percent of the late game."""
    return progression.dropoff_curve(settled(read_events(spark, data_dir, settings)))


def progress_heatmap(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Group advancing players into five-percent progress buckets for each recent day."""
    events = settled(read_events(spark, data_dir, settings))
    return progression.progress_heatmap(events, recent_dates(settings))


def reach_by_version(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Summarize users' maximum lifetime progress by their first app version."""
    events = settled(read_events(spark, data_dir, settings))
    return progression.reach_by_version(
        compute_user_facts(events, *progression.REACH_FACTS)
    )


def progress_survival(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Count users who passed each late-stage threshold of main-game and collection progress."""
    return progression.progress_survival(
        filter_final_shards(read_events(spark, data_dir, settings))
    )
