"""Build any number of funnel, ladder and level widgets per game from a spec document.

Each step, including a level widget's start, clear and fail steps, becomes a row in a lookup table.
Prefixes are resolved to observed event names, so a single equi-join matches all events to all
widgets. Matches are pre-aggregated per user before the shuffle, and every widget is derived from
the resulting *hits* table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    lag,
    lit,
    posexplode,
    when,
)

from appgauge.functions import params
from appgauge.functions.columns import holds, alias_columns
from appgauge.functions.numbers import zero_if_null, ratio
from appgauge.operators import widgets
from appgauge.operators.registry import join_event_specs
from appgauge.operators.shaping import union_all
from appgauge.operators.shards import filter_events_with_user
from appgauge.operators.user_facts import USER_KEY

FUNNEL = "funnel"
LADDER = "ladder"
LEVELS = "levels"
WIDGET_KINDS = (FUNNEL, LADDER, LEVELS, *widgets.KINDS)
LEVEL_ROLES = ("start", "clear", "fail")
WIDGET_KEYS = ["app", "widget_no"]

_START, _CLEAR, _FAIL = 1, 2, 3


def explode_widget_specs(games: DataFrame) -> DataFrame:
    """Return one row per widget, numbered from 1 in the order of its game's spec."""
    return widgets.get_widget_specs(games)


def explode_step_specs(games: DataFrame) -> DataFrame:
    """Return one row per step. A level widget's steps are start, clear and fail."""
    is_level_widget = col("kind") == LEVELS
    steps = when(is_level_widget, array(*LEVEL_ROLES)).when(
        col("kind").isin(FUNNEL, LADDER), col("steps")
    )
    return (
        explode_widget_specs(games)
        .select(
            *WIDGET_KEYS,
            "kind",
            "param",
            "max_level",
            posexplode(steps).alias("index", "step"),
        )
        .filter("step IS NOT NULL")
        .select("*", (col("index") + 1).alias("step_no"), "step.*")
        .withColumns({"event_name": col("event"), "side": holds(col("side"))})
        .drop("index", "step", "event")
    )


def build_event_step_lookup(games: DataFrame, event_names: DataFrame) -> DataFrame:
    """Map each ``(app, event_name)`` in ``event_names`` to its matching `explode_step_specs` rows.

    Install events and all events referenced by a game's spec also get a row with no widget or
    filters, so that their users count toward the game's user base.
    """
    steps = explode_step_specs(games)
    prefix_matches = (
        steps.drop("event_name")
        .join(event_names, "app")
        .filter("startswith(event_name, prefix)")
    )
    resolved_steps = prefix_matches.unionByName(steps.filter("event_name IS NOT NULL"))
    installs = games.withColumn("event_name", lit("first_open"))
    event_sources = (resolved_steps, explode_widget_specs(games), installs)
    tracked_events = (df.select("app", "event_name") for df in event_sources)
    return union_all([resolved_steps, union_all(tracked_events).distinct()])


def aggregate_widget_hits(events: DataFrame, step_lookup: DataFrame) -> DataFrame:
    """Count ``events`` per user, widget, step and ``level``, flagging any sent as a new user.

    The input must have an ``is_newcomer`` column. Levels outside 1 to ``max_level`` become null.
    """
    reported_level = when(col("kind") == LEVELS, params.as_integer(col("param")))
    max_level = coalesce("max_level", lit(widgets.DEFAULT_MAX_LEVEL))
    level = when(col("reported").between(1, max_level), col("reported"))
    return (
        join_event_specs(events, step_lookup)
        .filter(widgets.passes_filters())
        .withColumn("reported", reported_level)
        .groupBy(
            *USER_KEY, "widget_no", "kind", "step_no", "side", level.alias("level")
        )
        .agg(*alias_columns(events=count("*"), is_newcomer=F.max("is_newcomer")))
    )


def _filter_new_users(hits: DataFrame) -> DataFrame:
    return filter_events_with_user(hits).filter("is_newcomer")


def count_base_users(hits: DataFrame) -> DataFrame:
    """Count each game's ``base``: new users who installed it or sent an event in its spec."""
    base_users = _filter_new_users(hits).filter("widget_no IS NULL")
    return base_users.groupBy("app").agg(count("*").alias("base"))


def funnel_steps(
    hits: DataFrame, games: DataFrame, max_drop_rate: float = 0.15
) -> DataFrame:
    """Count new users at each funnel and ladder step, regardless of event order.

    For ladders, ``users`` also includes users who only logged a later step, while ``recorded``
    does not. ``stopped`` counts users who progressed no further than the step.
    """
    is_funnel = col("kind").isin(FUNNEL, LADDER)
    step = col("step_no")
    is_main_ladder_step = (col("kind") == LADDER) & ~col("side")
    furthest_step = F.max(when(is_main_ladder_step, step)).over(
        Window.partitionBy(*USER_KEY, "widget_no")
    )
    counts = (
        _filter_new_users(hits.filter(is_funnel))
        .withColumn("is_furthest", step == furthest_step)
        .groupBy(*WIDGET_KEYS, "step_no")
        .agg(*alias_columns(recorded=count("*"), stopped=count_if("is_furthest")))
    )
    step_window = Window.partitionBy(*WIDGET_KEYS, "side")
    recorded = zero_if_null("recorded")
    stopped = zero_if_null("stopped")
    user_count = when(
        is_main_ladder_step, F.sum(stopped).over(step_window.orderBy(step.desc()))
    ).otherwise(recorded)
    previous_count = when(~col("side"), lag("users").over(step_window.orderBy(step)))
    drop_rate = ratio(previous_count - col("users"), previous_count)
    return (
        explode_step_specs(games)
        .filter(is_funnel)
        .join(counts, [*WIDGET_KEYS, "step_no"], "left")
        .join(count_base_users(hits), "app", "left")
        .withColumn("users", user_count)
        .select(
            *(*WIDGET_KEYS, "step_no", "label", "side", "users"),
            *alias_columns(
                recorded=recorded, stopped=when(is_main_ladder_step, stopped)
            ),
            *alias_columns(share=ratio("users", "base"), drop_rate=drop_rate),
            holds(drop_rate > max_drop_rate).alias("flagged"),
        )
    )


def level_stats(hits: DataFrame) -> DataFrame:
    """Compute starters, clearers, attempts, failures and difficulty walls per widget and level."""

    def count_step_events(step_no: int) -> Column:
        return zero_if_null(F.sum(when(col("step_no") == step_no, col("events"))))

    user_levels = hits.groupBy(*USER_KEY, "widget_no", "level").agg(
        *alias_columns(
            attempts=count_step_events(_START),
            cleared=count_step_events(_CLEAR) > 0,
            fails=count_step_events(_FAIL),
        )
    )
    return widgets.flag_difficulty_walls(
        widgets.level_stats(user_levels, WIDGET_KEYS), by=WIDGET_KEYS
    )


def level_reach(hits: DataFrame) -> DataFrame:
    """Count new users who stopped at each level and who reached at least that level, per widget."""
    max_level_counts = (
        _filter_new_users(hits)
        .filter((col("step_no") == _START) & col("level").isNotNull())
        .groupBy(*USER_KEY, "widget_no")
        .agg(F.max("level").alias("level"))
        .groupBy(*WIDGET_KEYS, "level")
        .agg(count("*").alias("stopped"))
    )
    return widgets.build_reach_curve(
        max_level_counts.join(count_base_users(hits), "app"), WIDGET_KEYS
    )


def union_widget_items(steps: DataFrame, levels: DataFrame) -> DataFrame:
    """Union `funnel_steps` and `level_stats` into a narrow table with one row per step or level."""
    step_items = steps.select(
        *WIDGET_KEYS, col("step_no").cast("long").alias("item_no"), "users"
    )
    level_cols = alias_columns(
        item_no="level", users="starters", clearers="clearers", fails="fails"
    )
    level_items = levels.select(*WIDGET_KEYS, *level_cols)
    return union_all([level_items, step_items])
