"""Lifetime user profiles and their index."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count_if, greatest, lit, row_number

from appgauge.functions.clock import to_local_date, to_local_time
from appgauge.functions.columns import alias_columns
from appgauge.functions.ladder import DEFAULT_FUNNEL, StageFunnel
from appgauge.functions.numbers import zero_if_null
from appgauge.functions.text import newest_first, null_if_empty, short_user_hash
from appgauge.operators.shaping import unpivot_row
from appgauge.operators.shards import filter_events_with_user
from appgauge.operators.user_facts import (
    count,
    any_fact,
    is_event,
    compute_user_day_facts,
)

MS_PER_MINUTE = 60_000

PLAY_FACTS = ("engaged_ms", "best_pct", "best_deci", "stage_mask")
PROFILE_FACTS = (
    *PLAY_FACTS,
    "first_ts",
    "last_ts",
    "active_days",
    "best_rebirth",
    "purchases",
    "first_country",
    "last_version",
)
INDEX_FACTS = ("first_ts", "last_version", "best_pct", "best_deci")


def minutes_played() -> Column:
    return zero_if_null("engaged_ms") / MS_PER_MINUTE


def best_progress_pct() -> Column:
    """Return a user's maximum progress in percent. Early progress is logged in 0.1% steps."""
    return greatest(lit(0.0), col("best_pct"), col("best_deci") / 10)


def pseudonymize_users(users: DataFrame) -> DataFrame:
    """Replace the raw user ID with a hashed ``tag``, as required for all published data."""
    return users.withColumn("tag", short_user_hash("user_pseudo_id")).drop(
        "user_pseudo_id"
    )


def user_profiles(
    users: DataFrame, timezone: str, funnel: StageFunnel = DEFAULT_FUNNEL
) -> DataFrame:
    """Build each user's lifetime profile. Requires `PROFILE_FACTS`.

    Sign-up time comes from the earliest event rather than the first-touch timestamp, because
    device clocks can be years off and would create spurious cohorts.
    """
    return users.select(
        "app",
        "user_pseudo_id",
        *alias_columns(
            tag=short_user_hash("user_pseudo_id"),
            joined_day=to_local_date("first_ts", timezone),
            joined_at=to_local_time("first_ts", timezone),
            last_day=to_local_date("last_ts", timezone),
            active_days=col("active_days").cast("bigint"),
            minutes=minutes_played(),
            progress=best_progress_pct(),
            rebirths=greatest(lit(0), col("best_rebirth")),
            purchases="purchases",
            country="first_country",
            version="last_version",
            stage_mask="stage_mask",
            far=funnel.furthest("stage_mask"),
        ),
    )


def user_days(events: DataFrame, funnel: StageFunnel = DEFAULT_FUNNEL) -> DataFrame:
    """Aggregate common report metrics per user and shard date. Assumes one shard per date."""
    fact_names = (
        "events",
        "ads",
        "purchases",
        "first_ts",
        "last_ts",
        "first_country",
        "last_version",
    )
    daily_facts = compute_user_day_facts(
        filter_events_with_user(events),
        *PLAY_FACTS,
        *fact_names,
        ladder=funnel,
        provisional=any_fact(col("is_intraday")),
        first_opens=count(is_event("first_open")),
        sessions=count(is_event("session_start")),
    )
    return daily_facts.select(
        *("app", "table_date", "user_pseudo_id"),
        *("provisional", "events", "first_opens", "sessions"),
        *alias_columns(
            ad_impressions="ads",
            purchases="purchases",
            first_ts="first_ts",
            last_ts="last_ts",
        ),
        *alias_columns(minutes=minutes_played(), progress=best_progress_pct()),
        *alias_columns(
            country="first_country", version="last_version", stage_mask="stage_mask"
        ),
    )


def profile_index(
    users: DataFrame,
    timezone: str,
    min_version_users: int = 30,
    progress_thresholds: Sequence[int] = (1, 10, 50, 90, 100),
) -> DataFrame:
    """Count users overall and by sign-up day, version (if large enough) and progress threshold."""
    always_true = lit(True)
    segments = [
        ("total", lit("all"), always_true),
        ("day", to_local_date("first_ts", timezone).cast("string"), always_true),
        ("version", null_if_empty("last_version"), always_true),
        *(
            ("progress", lit(str(pct)), best_progress_pct() >= pct)
            for pct in progress_thresholds
        ),
    ]
    rows = (
        {"scope": lit(scope), "label": label, "counts": condition}
        for scope, label, condition in segments
    )
    is_version = col("scope") == "version"
    is_reportable = col("label").isNotNull() & (col("users") >= min_version_users)
    rank = row_number().over(
        Window.partitionBy("app", "scope").orderBy(*newest_first("label"))
    )
    return (
        users.select("app", unpivot_row(rows))
        .groupBy("app", "scope", "label")
        .agg(count_if("counts").alias("users"))
        .filter(~is_version | is_reportable)
        .withColumn("is_newest", is_version & (rank == 1))
    )
