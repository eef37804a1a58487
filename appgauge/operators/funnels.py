"""Unordered funnels: each step counts every user who completed it, regardless of event order."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    get,
    lit,
    map_from_arrays,
    posexplode,
    when,
)

from appgauge.functions.clock import HOUR
from appgauge.functions.columns import alias_columns
from appgauge.functions.ladder import DEFAULT_FUNNEL, StageFunnel
from appgauge.functions.numbers import percent, truncating_divide
from appgauge.functions.text import ALL_LABEL, newest_first
from appgauge.operators.shaping import add_rollup_rows, top_k
from appgauge.operators.shards import filter_by_event_names, filter_events_with_user
from appgauge.operators.user_facts import (
    USER_KEY,
    any_fact,
    is_event,
    is_late_game,
    is_step,
    min_fact,
    value_on_event,
    compute_user_facts,
    users_where,
)
from appgauge.settings import Settings

# Step names as the games send them.
MILESTONES = ("new_game", "game_sale", "first_rebirth")
LATE_GAME_ACTIONS = ("first_conquer", "first_upgrade", "first_rent", "first_event")
AGE_MATCHED_STAGES = (
    "intro_done",
    "dev_launch",
    "property_1",
    "property_2",
    "game_sale",
    "first_donate",
    "first_rebirth",
)
# The ad placement inside the shop.
SHOP_PLACEMENT = "gem_ad"

# Versions are compared on gameplay, so the first ad view stage is excluded.
_STAGES_EXCLUDED_FROM_COMPARISON = ("first_ad",)


def build_step_funnel(
    events: DataFrame,
    steps: Mapping[str, Column],
    first_no: int = 1,
    gated: bool = False,
) -> DataFrame:
    """Count ``users`` with a matching event per app and step, and their ``pct`` of the first step.

    A step can be any predicate on an event row. If ``gated``, only users who completed the first
    step are counted, and apps with no such users are excluded.
    """
    flag_cols = [f"did_{index}" for index in range(len(steps))]
    users = events.groupBy(*USER_KEY).agg(
        *(
            F.max(condition).alias(flag)
            for flag, condition in zip(flag_cols, steps.values(), strict=True)
        )
    )
    if gated:
        users = filter_events_with_user(users).filter(flag_cols[0])
    totals = users.groupBy("app").agg(
        array(*map(users_where, flag_cols)).alias("counts")
    )
    return totals.select("*", posexplode("counts").alias("position", "users")).select(
        "app",
        *alias_columns(
            step_no=col("position") + first_no, step=get(lit([*steps]), "position")
        ),
        "users",
        percent("users", col("counts")[0]).alias("pct"),
    )


def milestone_funnel(
    events: DataFrame, milestones: Sequence[str] = MILESTONES
) -> DataFrame:
    """Count users who reached each milestone (by default: new game, retirement and rebirth)."""
    steps = {name: col("step") == name for name in milestones}
    funnel = build_step_funnel(filter_by_event_names(events, "onb_step"), steps)
    return funnel.withColumnRenamed("pct", "pct_of_start")


def _late_game_steps() -> dict[str, Column]:
    return {
        "city_enter": is_event("city_enter"),
        **{action: is_step(action, "city_onb_step") for action in LATE_GAME_ACTIONS},
        "city_complete": is_event("city_complete"),
    }


def late_game_funnel(events: DataFrame) -> DataFrame:
    """Build the funnel for users who entered the late game: entry, first actions and completion."""
    return build_step_funnel(
        events.filter(is_late_game()), _late_game_steps(), first_no=0, gated=True
    )


def late_game_activity(events: DataFrame) -> DataFrame:
    """Build the funnel for all users active in the late game, regardless of when they entered."""
    steps = {"active": lit(True), **_late_game_steps()}
    return build_step_funnel(events.filter(is_late_game()), steps, gated=True)


def monetization_funnel(
    events: DataFrame, shop_placement: str = SHOP_PLACEMENT
) -> DataFrame:
    """Count users who were active, visited the shop, spent game currency, tried to buy and paid."""
    steps = {
        "active": lit(True),
        "shop": value_on_event("ad_impression", "placement") == shop_placement,
        "spent": is_event("spend_virtual_currency"),
        "tried": is_event("purchase", "purchase_failed", "purchase_anomaly"),
        "paid": is_event("purchase"),
    }
    return build_step_funnel(filter_events_with_user(events), steps)


VERSION_FUNNEL_FACTS = ("first_version", "first_ts", "stage_mask")


def _aggregate_by_first_version(
    users: DataFrame, ladder: StageFunnel, min_users: int, *extra_aggs: Column
) -> DataFrame:
    return (
        users.filter("first_version IS NOT NULL")
        .groupBy("app", col("first_version").alias("version"))
        .agg(
            *alias_columns(users=count("*"), counts=ladder.logged_counts("stage_mask")),
            *extra_aggs,
        )
        .filter(col("users") >= min_users)
    )


def _explode_stages(versions: DataFrame, ladder: StageFunnel) -> DataFrame:
    return (
        versions.select("*", posexplode("counts").alias("stage_no", "reached"))
        .select(
            "*",
            *alias_columns(stage=ladder.name_of("stage_no"), starters=col("counts")[0]),
        )
        .filter(~col("stage").isin(*_STAGES_EXCLUDED_FROM_COMPARISON))
    )


def version_funnel(
    users: DataFrame, settings: Settings, min_users: int = 50, max_versions: int = 12
) -> DataFrame:
    """Compute stage reach for the latest versions, grouping users by their first app version.

    ``age_days`` is the cohort's mean age, included because a recent cohort can look like a
    regression. ``rebirth_pct`` is the conversion rate between the two ``ladder.conversion`` stages.
    """
    ladder = settings.ladder
    age_hours = truncating_divide(settings.micros() - col("first_ts"), HOUR)
    versions = _aggregate_by_first_version(
        users, ladder, min_users, (avg(age_hours) / 24).alias("age_days")
    )
    base_count = converted_count = lit(None).cast("bigint")
    if ladder.conversion:
        base_count, converted_count = (
            col("counts")[ladder.number(stage)] for stage in ladder.conversion
        )
    return _explode_stages(
        top_k(versions, ["app"], newest_first(), max_versions), ladder
    ).select(
        "app",
        "version",
        "stage_no",
        "users",
        "age_days",
        "reached",
        *alias_columns(
            pct=percent("reached", "starters"),
            rebirth_pct=percent(converted_count, base_count),
        ),
    )


def version_funnel_rollup(
    users: DataFrame, min_users: int = 30, ladder: StageFunnel = DEFAULT_FUNNEL
) -> DataFrame:
    """Compute stage reach by first app version, with rollup rows over the included versions."""
    stages = _explode_stages(
        _aggregate_by_first_version(users, ladder, min_users), ladder
    )
    return (
        add_rollup_rows(stages, "version", ALL_LABEL)
        .groupBy("app", "version", "stage_no", "stage")
        .agg(
            *alias_columns(
                users=F.sum("users"),
                reached=F.sum("reached"),
                pct=percent(F.sum("reached"), F.sum("starters")),
            )
        )
    )


def age_matched_funnel(
    events: DataFrame,
    settings: Settings,
    window_hours: Sequence[int] = (6, 24),
    stages: Sequence[str] = AGE_MATCHED_STAGES,
    min_starters: int = 30,
    max_versions: int = 6,
) -> DataFrame:
    """Compute stage reach within each time window after install, for the latest versions.

    Only users who started a game and whose window has fully elapsed are counted, so that old and
    new versions are comparable.
    """
    secs_to_stage = {
        stage: min_fact(when(col("step") == stage, col("secs_since_install")))
        for stage in stages
    }
    users = compute_user_facts(
        filter_by_event_names(events, "onb_step"),
        "first_version",
        "first_ts",
        started=any_fact(col("step") == MILESTONES[0]),
        **secs_to_stage,
    )
    reach_counts = (count_if(col(stage) <= col("hours") * 3600) for stage in stages)
    versions = (
        users.filter("started AND first_version IS NOT NULL")
        .withColumn("hours", explode(lit(list(window_hours))))
        .filter(col("first_ts") <= settings.micros() - col("hours") * HOUR)
        .groupBy("app", "hours", col("first_version").alias("version"))
        .agg(*alias_columns(starters=count("*"), counts=array(*reach_counts)))
        .filter(col("starters") >= min_starters)
    )
    stage_reach = explode(map_from_arrays(lit(list(stages)), "counts")).alias(
        "stage", "reached"
    )
    return (
        top_k(versions, ["app", "hours"], newest_first(), max_versions)
        .select("*", stage_reach)
        .select("app", "hours", "version", "stage", "starters", "reached")
        .withColumn("pct", percent("reached", "starters"))
    )
