"""Compute the widgets each game declares in the registry: a funnel, levels and parameter breakdowns.

Widgets are data-driven. Their specs are exploded into (app, event, parameter spec) rows and joined
to the events, so one scan serves every game and adding a widget requires no code changes.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    first,
    forall,
    get,
    inline,
    lag,
    lit,
    max_by,
    posexplode,
    row_number,
    split_part,
    struct,
    when,
)

from appgauge.functions import params
from appgauge.functions.columns import alias_without_pushdown, holds, alias_columns
from appgauge.functions.numbers import zero_if_null, ratio
from appgauge.functions.text import NONE_LABEL, label_if_null
from appgauge.operators.registry import join_event_specs
from appgauge.operators.shaping import fill_gaps, share_of_group, top_k, union_all
from appgauge.operators.shards import filter_events_with_user
from appgauge.operators.user_facts import USER_KEY, users_where

DEFAULT_MAX_LEVEL = 100
BREAKDOWN, MAXVAL, CROSSTAB = KINDS = ("breakdown", "maxval", "crosstab")

# Maps each supported crosstab dimension to its event column.
DIMENSIONS = {
    "install_source": "install_source",
    "country": "country",
    "os_version": "os_version",
    "cert": "apk_cert",
}

_WIDGET_KEY = ("app", "widget_no")
_BASE_STEP = 0


def is_new_user(since: date) -> Column:
    """Return whether first touch is on or after ``since``; older users' first steps predate it."""
    return col("first_touch_day") >= since


def _explode_specs(registry: DataFrame, specs_col: str, index_col: str) -> DataFrame:
    """Explode a spec array into rows numbered from 1, dropping null entries without renumbering."""
    return (
        registry.select("app", posexplode(specs_col).alias("position", "spec"))
        .filter("spec IS NOT NULL")
        .select("app", (col("position") + 1).alias(index_col), "spec.*")
        .withColumnRenamed("event", "event_name")
    )


def get_funnel_specs(registry: DataFrame) -> DataFrame:
    return _explode_specs(registry, "funnel_steps", "step_no")


def get_widget_specs(registry: DataFrame) -> DataFrame:
    return _explode_specs(registry, "widgets", "widget_no")


def _level_event_names() -> Column:
    return array(
        "level_spec.start_event", "level_spec.clear_event", "level_spec.fail_event"
    )


def _get_tracked_events(registry: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the events that define a game's user base: ``first_open`` and any named in its specs."""
    declared_events = (
        coalesce(field, array()) for field in ("funnel_steps.event", "widgets.event")
    )
    event_names = array_distinct(
        concat(lit(["first_open"]), _level_event_names(), *declared_events)
    )
    return registry.select("app", *extra_cols, explode(event_names).alias("event_name"))


def _filter_accepts(filter_spec: Column, value: Column) -> Column:
    return filter_spec.isNull() | holds(array_contains(filter_spec["accept"], value))


def passes_filters() -> Column:
    """Return whether a row's parameters, read as strings, match all of its ``filters``, if any."""
    all_match = forall(
        "filters", lambda spec: _filter_accepts(spec, params.as_text(spec["param"]))
    )
    return col("filters").isNull() | all_match


def match_funnel_steps(events: DataFrame, steps: DataFrame) -> DataFrame:
    """Return a row per event and step whose ``filters`` all match the event's parameters as strings.

    A game's steps usually filter on different values of one parameter of one event, so the first
    filter's parameter is extracted once per event, using codegen. Only steps with additional
    filters pass the event's parameters to a higher-order function, which Spark interprets per row.
    """
    first_filter = get("filters", 0)
    steps_by_param = steps.groupBy(
        "app", "event_name", first_filter["param"].alias("param")
    ).agg(collect_list(struct("step_no", "filters")).alias("steps"))
    param_text = when(col("param").isNotNull(), params.as_text(col("param")))
    has_extra_filters = array_size("filters") > 1
    residual_cols = {
        name: when(has_extra_filters, col(name)) for name in ("filters", "event_params")
    }
    return (
        join_event_specs(events, steps_by_param)
        .select(
            *USER_KEY, "steps", "event_params", alias_without_pushdown(text=param_text)
        )
        .select(*USER_KEY, "text", "event_params", inline("steps"))
        .filter(_filter_accepts(first_filter, col("text")))
        .select(*USER_KEY, "step_no", alias_without_pushdown(**residual_cols))
        .filter(passes_filters())
    )


def compute_declared_funnel(
    events: DataFrame, registry: DataFrame, max_drop_rate: float = 0.15
) -> DataFrame:
    """Compute each declared step's users, share of the base and drop-off from the previous step."""
    steps = get_funnel_specs(registry)
    base_step = lit(_BASE_STEP).alias("step_no")
    specs = union_all([steps, _get_tracked_events(registry).select("*", base_step)])
    user_counts = (
        match_funnel_steps(filter_events_with_user(events), specs)
        .groupBy("app", "step_no")
        .agg(count_distinct("user_pseudo_id").alias("users"))
    )
    step_window = Window.partitionBy("app").orderBy("step_no")
    users = zero_if_null("users")
    base_users = first(users).over(step_window)
    previous_users = lag(users).over(step_window)
    has_previous_step = lag("step_no").over(step_window) != _BASE_STEP
    drop_rate = when(has_previous_step, ratio(previous_users - users, previous_users))
    return (
        union_all(
            [steps.select("app", "step_no", "label"), registry.select("app", base_step)]
        )
        .join(user_counts, ["app", "step_no"], "left")
        .select(
            "app",
            "step_no",
            "label",
            *alias_columns(
                base=base_users,
                users=users,
                share=ratio(users, base_users),
                drop_rate=drop_rate,
                flagged=holds(drop_rate > max_drop_rate),
            ),
        )
        .filter(col("step_no") != _BASE_STEP)
    )


def assess_funnel_health(
    funnel: DataFrame,
    num_steps: int = 6,
    min_base: int = 30,
    bad_threshold: float = 0.6,
    weak_threshold: float = 0.85,
) -> DataFrame:
    """Return each app's ``verdict`` and worst conversion for the first `compute_declared_funnel` steps."""
    step_window = Window.partitionBy("app").orderBy("step_no")

    def cap_at_one(rate: Column) -> Column:
        return when(rate > 1, 1.0).otherwise(rate)

    conversion = cap_at_one(
        ratio("users", coalesce(lag("users").over(step_window), "base"))
    )
    first_steps = top_k(funnel, ["app"], ["step_no"], num_steps).withColumn(
        "conversion", conversion
    )
    worst_step = F.min(
        when(col("conversion").isNotNull(), struct("conversion", "step_no"))
    )
    verdict = (
        when(col("base") < min_base, "hold")
        .when(col("worst_conversion") < bad_threshold, "bad")
        .when(
            (col("worst_conversion") < weak_threshold)
            | (col("overall") < bad_threshold),
            "ok",
        )
        .otherwise("good")
    )
    return (
        first_steps.groupBy("app", "base")
        .agg(
            *alias_columns(
                worst_step=worst_step["step_no"],
                worst_conversion=worst_step["conversion"],
                overall=cap_at_one(ratio(max_by("users", "step_no"), "base")),
            )
        )
        .withColumn("verdict", verdict)
    )


def aggregate_level_plays(
    events: DataFrame, registry: DataFrame, since: date
) -> DataFrame:
    """Aggregate attempts, failures and clears per user and ``level`` for games with a level spec.

    A user's other tracked events are grouped into a null-level row, which includes the user in the
    base of `level_reach`. That function counts only users first seen on or after ``since``.
    """
    specs = _get_tracked_events(registry.filter("level_spec IS NOT NULL"), "level_spec")
    is_start, is_clear, is_fail = (
        col("event_name") == col(f"level_spec.{event_type}_event")
        for event_type in ("start", "clear", "fail")
    )
    reported_level = when(
        is_start | is_clear | is_fail, params.as_integer(col("level_spec.param"))
    )
    max_level = coalesce("level_spec.max_level", lit(DEFAULT_MAX_LEVEL))
    level = when(col("reported").between(1, max_level), col("reported"))
    return (
        join_event_specs(events, specs)
        .select("*", alias_without_pushdown(reported=reported_level))
        .groupBy(*USER_KEY, level.alias("level"))
        .agg(
            *alias_columns(
                attempts=count_if(is_start),
                fails=count_if(is_fail),
                cleared=F.max(is_clear),
                is_newcomer=F.max(is_new_user(since)),
                started_as_newcomer=F.max(is_start & is_new_user(since)),
            )
        )
    )


def level_stats(plays: DataFrame, by: Sequence[str] = ("app",)) -> DataFrame:
    """Count starters, clearers, attempts and failures per level from `aggregate_level_plays`."""
    level_plays = plays.filter("level IS NOT NULL")
    level_totals = level_plays.groupBy(*by, "level").agg(
        *alias_columns(
            starters=users_where(col("attempts") > 0),
            clearers=users_where("cleared"),
            attempts=F.sum("attempts"),
            fails=F.sum("fails"),
        )
    )
    return level_totals.select(
        "*",
        *alias_columns(
            clear_rate=ratio("clearers", "starters"),
            attempts_per_starter=ratio("attempts", "starters"),
            fails_per_starter=ratio("fails", "starters"),
        ),
    )


def detect_retry_logging(stats: DataFrame, min_retry_percent: int = 5) -> DataFrame:
    """Return a ``logs_retries`` flag for each game in the `level_stats` output.

    Some games log a level's start event only on the first attempt. Their attempts per starter are
    always about 1 and do not reflect level difficulty.
    """
    logs_retries = F.sum("attempts") * 100 > F.sum("starters") * (
        100 + min_retry_percent
    )
    return stats.groupBy("app").agg(logs_retries.alias("logs_retries"))


def flag_difficulty_walls(
    stats: DataFrame,
    top_n: int = 3,
    tutorial_levels: int = 2,
    min_starters: int = 5,
    easy_clear_rate: float = 0.9,
    by: Sequence[str] = ("app",),
) -> DataFrame:
    """Add ``is_wall`` to `level_stats` output, flagging the lowest clear and highest fail rates."""
    is_candidate = (col("level") > tutorial_levels) & (col("starters") >= min_starters)

    def is_in_top_n(is_eligible: Column, sort_order: Column) -> Column:
        rank_window = Window.partitionBy(*by).orderBy(
            holds(is_eligible).desc(), sort_order, "level"
        )
        return holds(is_eligible) & (row_number().over(rank_window) <= top_n)

    clear_rate = col("clear_rate")
    fails_per_starter = col("fails_per_starter")
    return stats.withColumn(
        "is_wall",
        is_in_top_n(is_candidate & (clear_rate < easy_clear_rate), clear_rate.asc())
        | is_in_top_n(is_candidate & (fails_per_starter > 0), fails_per_starter.desc()),
    )


def level_reach(plays: DataFrame) -> DataFrame:
    """Count new users who ``stopped`` at each level and those who ``reached`` it or a higher one."""
    stop_counts = (
        filter_events_with_user(plays)
        .filter("is_newcomer")
        .groupBy(*USER_KEY)
        .agg(F.max(when(col("started_as_newcomer"), col("level"))).alias("level"))
        .groupBy("app", "level")
        .agg(count("*").alias("stopped"))
        .withColumn("base", F.sum("stopped").over(Window.partitionBy("app")))
        .filter("level IS NOT NULL")
    )
    return build_reach_curve(stop_counts, ["app"])


def build_reach_curve(stop_counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute every level's cumulative reach and share of ``base`` from sparse ``stopped`` counts."""
    reached = F.sum("stopped").over(Window.partitionBy(*by).orderBy(desc("level")))
    return fill_gaps(stop_counts, by, "level", ["stopped"], first=1).select(
        *by,
        "level",
        "base",
        "stopped",
        *alias_columns(reached=reached, share=ratio(reached, "base")),
    )


def compute_widget_values(
    events: DataFrame, registry: DataFrame, kinds: Collection[str] = KINDS
) -> DataFrame:
    """Compute per-user values for every widget of the given ``kinds`` in a single scan.

    Breakdowns and crosstabs count each user's ``events`` per ``param_value`` and ``dim_value``.
    If a crosstab sets ``split``, only the parameter's prefix before that delimiter is used. Maxval
    widgets take each user's ``max_value``.
    """
    param_key, kind = col("param"), col("kind")
    is_numeric = (kind == MAXVAL) | ((kind == BREAKDOWN) & holds(col("as_number")))
    param_cols = alias_without_pushdown(
        number=when(is_numeric, params.as_integer(param_key)),
        text=when(~is_numeric, params.as_text(param_key)),
    )
    param_label = label_if_null(coalesce(col("number").cast("string"), "text"))
    prefix = split_part(label_if_null("text", ""), col("split"), lit(1))
    crosstab_label = (
        when(param_key.isNull(), "")
        .when(col("split") != "", prefix)
        .otherwise(param_label)
    )
    value = when(kind == BREAKDOWN, param_label).when(kind == CROSSTAB, crosstab_label)
    # Skip reading the dimension columns when no crosstabs are requested.
    dimension = when(
        kind == CROSSTAB, _resolve_dimension() if CROSSTAB in kinds else NONE_LABEL
    )
    return (
        join_event_specs(events, get_widget_specs(registry).filter(kind.isin(*kinds)))
        .select("*", param_cols)
        .groupBy(
            *USER_KEY,
            "widget_no",
            "kind",
            *alias_columns(param_value=value, dim_value=dimension),
        )
        .agg(*alias_columns(events=count("*"), max_value=F.max("number")))
    )


def _resolve_dimension() -> Column:
    dimension_cases = (
        when(col("dim") == dim, col(name)) for dim, name in DIMENSIONS.items()
    )
    return label_if_null(coalesce(*dimension_cases))


def _get_top_values(values: DataFrame, top_n: int, *columns: str) -> DataFrame:
    counts = values.groupBy(*_WIDGET_KEY, *columns).agg(
        *alias_columns(events=F.sum("events"), users=count("user_pseudo_id"))
    )
    top_values = top_k(counts, _WIDGET_KEY, [desc("events"), *columns], top_n).drop(
        "place"
    )
    return top_values.withColumn(
        "share_of_shown", share_of_group("events", *_WIDGET_KEY)
    )


def param_breakdown(values: DataFrame, top_n: int = 25) -> DataFrame:
    """Return the most frequent parameter values per breakdown in `compute_widget_values`."""
    return _get_top_values(
        values.filter(col("kind") == BREAKDOWN), top_n, "param_value"
    )


def param_crosstab(values: DataFrame, top_n: int = 60) -> DataFrame:
    """Return the most frequent (parameter, dimension) pairs per crosstab in `compute_widget_values`."""
    return _get_top_values(
        values.filter(col("kind") == CROSSTAB), top_n, "param_value", "dim_value"
    )


def max_value_distribution(values: DataFrame) -> DataFrame:
    """Count users by their maximum value for each maxval widget in `compute_widget_values`."""
    return (
        filter_events_with_user(values)
        .filter((col("kind") == MAXVAL) & col("max_value").isNotNull())
        .groupBy(*_WIDGET_KEY, "max_value")
        .agg(count("*").alias("users"))
    )
