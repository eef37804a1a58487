"""Evaluate a spec document and publish each game's widgets in declaration order."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    date_sub,
    expr,
    lit,
    sort_array,
    struct,
)

from appgauge.execution import run_concurrently, materialize, shared
from appgauge.functions.columns import any_of, alias_columns
from appgauge.functions.numbers import zero_if_null
from appgauge.jobs.per_app import Failures, filter_by_apps, run_for_apps
from appgauge.operators import game_widgets, widgets
from appgauge.operators.game_widgets import WIDGET_KEYS
from appgauge.operators.shaping import union_all
from appgauge.operators.shards import select_preferred_shards, exclude_robots
from appgauge.settings import DayRange, Settings
from appgauge.sinks.reports import Attachment, Report, Section, define_report_table
from appgauge.sinks.store import Store, Table
from appgauge.sources.game_specs import create_games_df, read_game_specs
from appgauge.sources.tables import Tables

WINDOW_DAYS = 30

ITEMS = Table(
    "game_widget_items",
    "app string, widget_no int, item_no bigint, users bigint, clearers bigint, fails bigint",
    partition="app",
)
DOCUMENTS = define_report_table("game_report")


def publish_game_specs(
    store: Store,
    tables: Tables,
    settings: Settings,
    spec: str,
    days: int = WINDOW_DAYS,
    apps: Collection[str] | None = None,
) -> Failures:
    """Rebuild the report for each game in the document at ``spec``, optionally limited to ``apps``.

    The lookback window is ``days`` days unless a game's spec overrides it. Returns the games with
    an invalid spec or export, along with their errors; their previous reports are preserved.
    """
    specs = read_game_specs(store.spark, spec)

    def publish_batch(batch: Sequence[str]) -> None:
        _publish(
            store, tables, settings, {app: specs[app] or {} for app in batch}, days
        )

    games = sorted(app for app in specs if apps is None or app in apps)
    return run_for_apps(store, "game_specs", games, publish_batch)


def _publish(
    store: Store,
    tables: Tables,
    settings: Settings,
    specs: Mapping[str, Any],
    days: int,
) -> None:
    games = create_games_df(store.spark, specs).fillna(days, ["days"])
    window_events = _filter_to_game_windows(tables.events(settings), games, settings)
    human_events = exclude_robots(window_events)
    event_names = shared(lambda: window_events.select("app", "event_name").distinct())

    @shared
    def hits() -> DataFrame:
        return game_widgets.aggregate_widget_hits(
            human_events,
            materialize(game_widgets.build_event_step_lookup(games, event_names())),
        )

    steps = shared(lambda: game_widgets.funnel_steps(hits(), games))
    levels = shared(lambda: game_widgets.level_stats(hits()))
    values = shared(lambda: widgets.compute_widget_values(human_events, games))
    max_values = shared(lambda: widgets.max_value_distribution(values()))

    def build_header() -> DataFrame:
        apps_with_data = (
            event_names().select("app", lit("ok").alias("status")).distinct()
        )
        return games.join(apps_with_data, "app", "left").select(
            *(
                "app",
                "title",
                "note",
                coalesce("status", lit("no_data")).alias("status"),
            ),
            date_sub(lit(settings.today), "days").alias("window_start"),
            lit(settings.today).alias("window_end"),
        )

    def build_widgets() -> DataFrame:
        """Build one row per widget. Distributions are unbounded, so report only ``attached_rows``."""
        run_concurrently(store.spark, steps, levels)
        top_values = union_all(
            [widgets.param_breakdown(values()), widgets.param_crosstab(values())]
        )
        contents = [
            _collect_widget_rows(steps(), "steps", "step_no"),
            _collect_widget_rows(levels(), "levels", "level"),
            _collect_widget_rows(
                game_widgets.level_reach(hits()).drop("base"), "reach", "level"
            ),
            _collect_widget_rows(top_values, "values", "-events"),
            max_values().groupBy(*WIDGET_KEYS).agg(count("*").alias("attached_rows")),
        ]
        widget_headers = (
            game_widgets.explode_widget_specs(games)
            .join(game_widgets.count_base_users(hits()), "app", "left")
            .select(*WIDGET_KEYS, "kind", "title", zero_if_null("base").alias("base"))
        )
        return reduce(
            lambda acc, df: acc.join(df, WIDGET_KEYS, "left"), contents, widget_headers
        )

    sections = {
        "widgets": Section(build_widgets, "widget_no"),
        "max_values": Attachment(max_values, "widget_no, max_value"),
    }
    report = Report(store, DOCUMENTS, build_header, sections)
    items = game_widgets.union_widget_items(steps(), levels())
    store.commit(*report.writes(list(specs)), ITEMS.replace(items, list(specs)))


def _filter_to_game_windows(
    events: DataFrame, games: DataFrame, settings: Settings
) -> DataFrame:
    """Select preferred shards in each game's window; ``is_newcomer`` flags users new since its start."""
    apps_by_window = defaultdict(list)
    for app, days in games.select("app", "days").collect():
        apps_by_window[settings.since(days)].append(app)

    def build_per_game_condition(predicate: Callable[[DayRange], Column]) -> Column:
        return any_of(
            col("app").isin(apps) & predicate(w) for w, apps in apps_by_window.items()
        )

    game_events = filter_by_apps(
        events, [app for apps in apps_by_window.values() for app in apps]
    )
    return (
        select_preferred_shards(
            game_events, max(apps_by_window, key=lambda window: window.days)
        )
        .filter(build_per_game_condition(lambda window: window.holds("table_date")))
        .withColumn(
            "is_newcomer",
            build_per_game_condition(lambda window: widgets.is_new_user(window.start)),
        )
    )


def _collect_widget_rows(
    df: DataFrame, output_column: str, sort_expr: str
) -> DataFrame:
    """Collect each widget's rows into a sorted array, whose size is bounded by the widget's spec."""
    entry = struct(
        *alias_columns(key=expr(sort_expr), row=struct(*df.drop(*WIDGET_KEYS).columns))
    )
    return df.groupBy(*WIDGET_KEYS).agg(
        sort_array(collect_list(entry))["row"].alias(output_column)
    )
