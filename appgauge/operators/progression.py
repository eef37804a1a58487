"""Player progression and pacing metrics for the main game and the late game."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    first,
    greatest,
    inline,
    lag,
    least,
    lit,
    percentile_approx,
    struct,
    when,
)

from appgauge.functions.columns import holds, alias_columns
from appgauge.functions.numbers import (
    null_if_zero,
    zero_if_null,
    percent,
    ratio,
    truncating_divide,
)
from appgauge.functions.text import ALL_LABEL, label_if_null
from appgauge.operators.shaping import add_rollup_rows, fill_gaps
from appgauge.operators.shards import filter_by_event_names, filter_events_with_user
from appgauge.operators.user_facts import (
    USER_KEY,
    max_fact,
    is_event,
    value_on_event,
    compute_user_facts,
)
from appgauge.settings import DayRange, Settings

COMPLETE_PCT = 100

# Progress thresholds in percent for each track, keyed by the event that reports the track.
SURVIVAL_THRESHOLDS = {
    "progress_pct": (50, 80, 90, 95, 100),
    "codex_open": (0, 25, 50, 70, 90, 100),
}


def _median_time_to_milestone(
    milestone_events: DataFrame, milestone_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Count ``users`` per milestone and compute the median of each user's minimum ``elapsed``.

    The median comes from a mergeable sketch and is within 0.01% of the true rank.
    """
    return (
        filter_events_with_user(milestone_events)
        .groupBy(*USER_KEY, *milestone_cols)
        .agg(F.min("elapsed").alias("elapsed"))
        .groupBy("app", *milestone_cols)
        .agg(
            count("*").alias("users"),
            percentile_approx("elapsed", 0.5).alias(output_col),
        )
    )


def pacing_curve(events: DataFrame, main_date_range: DayRange) -> DataFrame:
    """Compute the median time to reach each progress percentage.

    Time is in seconds since install (``main``) or days since entry (``late``). The main game is
    rebalanced often, so its events are limited to shards in ``main_date_range``.
    """
    is_main = is_event("progress_pct")
    pct = col("pct")
    milestone_events = events.filter(
        (is_main & main_date_range.holds("table_date") & pct.between(1, COMPLETE_PCT))
        | (is_event("city_progress_pct") & pct.isNotNull())
    ).select(
        *USER_KEY,
        "pct",
        *alias_columns(
            track=when(is_main, "main").otherwise("late"),
            elapsed=when(is_main, col("secs_since_install")).otherwise(
                col("days_since_enter")
            ),
        ),
    )
    return _median_time_to_milestone(
        milestone_events, ["track", "pct"], "median_elapsed"
    )


def dropoff_curve(events: DataFrame, max_milestone: int = 50) -> DataFrame:
    """Compute user drop-off per 0.1% step at the start of the late game. ``mark`` 0 is entry."""
    progress_tenths = value_on_event("city_progress_deci", "deci")
    milestone = when(is_event("city_enter"), 0).when(
        progress_tenths.between(1, max_milestone), progress_tenths
    )
    milestone_events = (
        filter_by_event_names(events, "city_enter", "city_progress_deci")
        .select(*USER_KEY, *alias_columns(mark=milestone, elapsed="days_since_enter"))
        .filter("mark IS NOT NULL")
    )
    milestone_stats = _median_time_to_milestone(
        milestone_events, ["mark"], "median_days"
    )
    curve = fill_gaps(milestone_stats, ["app"], "mark", ["users"], first=0).filter(
        "mark = 0 OR users > 0"
    )
    milestone_window = Window.partitionBy("app").orderBy("mark")
    unbounded_window = milestone_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    initial_users = first(null_if_zero("users"), ignorenulls=True).over(
        unbounded_window
    )
    previous_users = lag("users").over(milestone_window)
    return curve.select(
        "app",
        "mark",
        "users",
        *alias_columns(
            pct_of_start=percent("users", initial_users),
            drop_pct=percent(previous_users - col("users"), previous_users),
            median_days=when(col("mark") == 0, 0).otherwise(col("median_days")),
        ),
    )


def progress_heatmap(
    events: DataFrame, date_range: DayRange, bucket_width: int = 5
) -> DataFrame:
    """Count users by shard date and bucket of daily maximum progress, as a dense grid."""
    num_buckets = COMPLETE_PCT // bucket_width + 1
    # Flatten the grid to a row-major index so that gaps can be filled along a single axis.
    cell_index = datediff(
        "table_date", lit(date_range.start)
    ) * num_buckets + truncating_divide("best", bucket_width)
    cell_counts = (
        filter_events_with_user(filter_by_event_names(events, "progress_pct"))
        .filter(date_range.holds("table_date"))
        .groupBy(*USER_KEY, "table_date")
        .agg(F.max("pct").alias("best"))
        .filter(col("best").between(1, COMPLETE_PCT))
        .groupBy("app", cell_index.alias("cell"))
        .agg(count("*").alias("users"))
    )
    return fill_gaps(
        cell_counts, ["app"], "cell", ["users"], 0, date_range.days * num_buckets - 1
    ).select(
        "app",
        *alias_columns(
            day=date_add(
                lit(date_range.start),
                truncating_divide("cell", num_buckets).cast("int"),
            ),
            bucket=(col("cell") % num_buckets * bucket_width).cast("int"),
        ),
        "users",
    )


REACH_FACTS = ("first_version", "best_pct")


def reach_by_version(users: DataFrame, min_users: int = 30) -> DataFrame:
    """Count users by first version and lifetime maximum progress (101 for anything above 100).

    Versions with fewer than ``min_users`` users are omitted but still count toward the total.
    """
    overflow_bucket = COMPLETE_PCT + 1
    bucket = least(greatest("best_pct", lit(0)), lit(overflow_bucket)).cast("int")
    user_buckets = users.filter("first_version IS NOT NULL").select(
        "app", *alias_columns(version="first_version", bucket=bucket)
    )
    version_window = Window.partitionBy("app", "version")
    version_users = F.sum("users").over(version_window)
    users_with_progress = zero_if_null(
        F.sum(when(col("bucket") > 0, col("users"))).over(version_window)
    )
    bucket_counts = (
        add_rollup_rows(user_buckets, "version", ALL_LABEL)
        .groupBy("app", "version", "bucket")
        .agg(count("*").alias("users"))
        .select(
            "*",
            *alias_columns(
                version_users=version_users,
                advanced_pct=percent(users_with_progress, version_users),
            ),
        )
        .filter((col("version") == ALL_LABEL) | (col("version_users") >= min_users))
    )
    return fill_gaps(
        bucket_counts, ["app", "version"], "bucket", ["users"], 0, overflow_bucket
    )


def progress_survival(
    events: DataFrame,
    track_thresholds: Mapping[str, Sequence[int]] = SURVIVAL_THRESHOLDS,
) -> DataFrame:
    """Count users who reached each threshold and those still below the next, with the pass rate."""

    def build_buckets(thresholds: Sequence[int]) -> Column:
        bounds = zip_longest(thresholds, thresholds[1:])
        return array(
            *(
                struct(
                    *alias_columns(threshold=lit(lower), next=lit(upper).cast("int"))
                )
                for lower, upper in bounds
            )
        )

    max_progress = (
        filter_events_with_user(filter_by_event_names(events, *track_thresholds))
        .groupBy(*USER_KEY, col("event_name").alias("track"))
        .agg(F.max("pct").alias("best"))
    )
    track_buckets = (
        when(col("track") == track, build_buckets(thresholds))
        for track, thresholds in track_thresholds.items()
    )
    reached_threshold = col("best") >= col("threshold")
    reached_next = holds(col("best") >= col("next"))
    previous_users = lag("users").over(
        Window.partitionBy("app", "track").orderBy("threshold")
    )
    return (
        max_progress.select("app", "track", "best", inline(coalesce(*track_buckets)))
        .groupBy("app", "track", "threshold")
        .agg(
            *alias_columns(
                users=count_if(reached_threshold),
                in_band=count_if(reached_threshold & ~reached_next),
            )
        )
        .withColumn("pass_rate", ratio("users", previous_users))
    )


GATE_FACTS = (
    "best_codex",
    "best_pct",
    "last_event_date",
    "last_version",
    "in_late_game",
)


def _is_eligible() -> Column:
    """Check late-game eligibility, which requires completing the main game and the collection."""
    return (col("best_codex") >= COMPLETE_PCT) & (col("best_pct") >= COMPLETE_PCT)


def gate_eligibility(
    users: DataFrame, settings: Settings, active_days: int = 30
) -> DataFrame:
    """Measure whether late-game entry is limited by eligibility or by the build rollout."""
    active_since = settings.days_ago(active_days)
    is_eligible = _is_eligible()
    is_on_build = col("last_version") == lit(settings.late_game_build)
    has_entered = col("in_late_game")
    segments = {
        "codex_full": col("best_codex") >= COMPLETE_PCT,
        "progress_full": col("best_pct") >= COMPLETE_PCT,
        "eligible": is_eligible,
        "eligible_recent": is_eligible
        & (col("last_event_date") >= f"{active_since:%Y%m%d}"),
        "on_build": is_on_build,
        "entered": has_entered,
        "eligible_on_build": is_eligible & is_on_build,
        "eligible_entered": is_eligible & is_on_build & has_entered,
    }
    segment_counts = users.groupBy("app").agg(
        count("*").alias("all_users"),
        *(count_if(condition).alias(name) for name, condition in segments.items()),
    )
    return segment_counts.select(
        "*",
        *alias_columns(
            conversion_pct=percent("eligible_entered", "eligible_on_build"),
            rollout_pct=percent("on_build", "all_users"),
        ),
    )


COLLECTION_FACTS = ("opened_codex", "best_codex", "best_pct", "best_world")


def collection_visibility(users: DataFrame) -> DataFrame:
    """Estimate the potential undercount in `gate_eligibility`.

    Collection progress is only logged when its screen is opened, so ``finished_unseen`` players,
    who completed the main game without opening that screen, may also be eligible.
    """
    return users.groupBy("app").agg(
        *alias_columns(
            all_users=count("*"),
            opened_codex=count_if("opened_codex"),
            codex_full=count_if(col("best_codex") >= COMPLETE_PCT),
            finished_unseen=count_if(
                (col("best_pct") >= COMPLETE_PCT) & ~col("opened_codex")
            ),
            furthest_world=F.max("best_world"),
        )
    )


def eligible_by_version(events: DataFrame) -> DataFrame:
    """Count users eligible for the late game by their current version.

    Pass all shards: eligibility uses only final shards, but intraday ones supply today's updates.
    """
    is_final = ~col("is_intraday")
    users = compute_user_facts(
        events,
        "last_version",
        "in_late_game",
        "last_ts",
        best_codex=max_fact(when(is_final, value_on_event("codex_open", "pct"))),
        best_pct=max_fact(when(is_final, value_on_event("progress_pct", "pct"))),
    )
    return (
        users.filter(_is_eligible())
        .groupBy("app", label_if_null("last_version").alias("version"))
        .agg(
            *alias_columns(
                eligible=count("*"),
                entered=count_if("in_late_game"),
                last_ts=F.max("last_ts"),
            )
        )
    )
