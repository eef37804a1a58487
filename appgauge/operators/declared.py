"""Reports driven by registry specs: per-game progression funnels and spec drift detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, desc, lit, when

from appgauge.functions import params
from appgauge.functions.columns import holds, alias_columns
from appgauge.functions.ladder import SIDE_EVENT
from appgauge.functions.numbers import zero_if_null, percent
from appgauge.operators.registry import join_event_specs
from appgauge.operators.shaping import unpivot_row, union_all
from appgauge.operators.shards import filter_events_with_user
from appgauge.operators.user_facts import USER_KEY
from appgauge.operators.widgets import (
    get_funnel_specs,
    passes_filters,
    match_funnel_steps,
    get_widget_specs,
)
from appgauge.settings import DayRange

_SPEC_ITEM_KEYS = ("app", "section", "item_no")


def ladder_funnel(events: DataFrame, registry: DataFrame) -> DataFrame:
    """Count the users who reached and stopped at each of a game's ``funnel_steps``.

    Watching an ad is an optional side step. All other steps are sequential, so reaching one implies
    the earlier ones. ``reached`` includes these inferred steps; ``recorded`` counts only logged ones.
    """
    is_side_step = holds(col("event_name") == SIDE_EVENT)
    steps = get_funnel_specs(registry).withColumn("side", is_side_step)
    events = filter_events_with_user(events)
    cohort_sizes = events.groupBy("app").agg(
        count_distinct("user_pseudo_id").alias("cohort")
    )
    main_step_no = when(~col("side"), col("step_no"))
    step_counts = (
        match_funnel_steps(events, steps)
        .select(*USER_KEY, "step_no")
        .distinct()
        .join(steps.select("app", "step_no", "side"), ["app", "step_no"])
        .withColumn("far", F.max(main_step_no).over(Window.partitionBy(*USER_KEY)))
        .groupBy("app", "step_no")
        .agg(
            *alias_columns(
                recorded=count("*"), stopped=count_if(col("far") == col("step_no"))
            )
        )
    )
    reverse_step_window = Window.partitionBy("app").orderBy(desc("step_no"))
    recorded = zero_if_null("recorded")
    stopped = zero_if_null("stopped")
    reached = when(col("side"), recorded).otherwise(
        F.sum(stopped).over(reverse_step_window)
    )
    return (
        steps.join(step_counts, ["app", "step_no"], "left")
        .join(cohort_sizes, "app", "left")
        .select(
            "app",
            "step_no",
            "label",
            "side",
            *alias_columns(
                cohort=zero_if_null("cohort"), recorded=recorded, reached=reached
            ),
            *alias_columns(
                stopped=when(~col("side"), stopped), pct=percent(reached, "cohort")
            ),
        )
    )


def detect_spec_drift(
    events: DataFrame, registry: DataFrame, recent_period: DayRange
) -> DataFrame:
    """Report whether each declared event still arrives and matches its spec, and when it last did.

    Without this check, a renamed event or parameter would silently zero out report metrics.
    """
    spec_items = _extract_spec_items(registry)
    is_recent = recent_period.holds("table_date")
    has_required_param = (
        col("param").isNull() | params.as_text(col("param")).isNotNull()
    )
    is_usable = col("usable")
    event_counts = (
        join_event_specs(events, spec_items)
        .withColumn("usable", has_required_param & passes_filters())
        .groupBy(*_SPEC_ITEM_KEYS)
        .agg(
            *alias_columns(
                events=count("*"),
                recent_events=count_if(is_recent),
                recent_usable=count_if(is_recent & is_usable),
                last_usable=F.max(when(is_usable, col("table_date"))),
            )
        )
    )
    active_apps = (
        events.filter(is_recent).select("app", lit(True).alias("alive")).distinct()
    )
    status = (
        when(col("alive").isNull(), "no_data")
        .when(col("recent_usable") > 0, "ok")
        .when(col("recent_events") > 0, "param_mismatch")
        .when(col("events") > 0, "gone_silent")
        .otherwise("never_seen")
    )
    count_cols = (
        zero_if_null(name).alias(name)
        for name in ("events", "recent_events", "recent_usable")
    )
    return (
        spec_items.join(event_counts, list(_SPEC_ITEM_KEYS), "left")
        .join(active_apps, "app", "left")
        .select(
            *_SPEC_ITEM_KEYS,
            "event_name",
            *count_cols,
            "last_usable",
            status.alias("status"),
        )
    )


def _extract_spec_items(registry: DataFrame) -> DataFrame:
    """Return one row per event reference in the specs, with its required ``param`` or ``filters``."""
    single_event_specs = [
        ("level", 1, "level_spec.start_event", "level_spec.param"),
        ("level", 2, "level_spec.clear_event", "level_spec.param"),
        ("level", 3, "level_spec.fail_event", "level_spec.param"),
        ("subs", 1, "subs.event", "subs.param"),
    ]
    rows = (
        {
            "section": lit(section),
            "item_no": lit(item_no),
            "event_name": event,
            "param": param,
        }
        for section, item_no, event, param in single_event_specs
    )
    steps = get_funnel_specs(registry).select(
        "app",
        *alias_columns(section=lit("funnel"), item_no="step_no"),
        "event_name",
        "filters",
    )
    widgets = get_widget_specs(registry).select(
        "app",
        *alias_columns(section=lit("widget"), item_no="widget_no"),
        "event_name",
        "param",
    )
    spec_items = union_all([steps, widgets, registry.select("app", unpivot_row(rows))])
    return spec_items.filter("event_name IS NOT NULL")
