"""Compute and publish the widgets that each game declares in the registry."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit

from appgauge.execution import shared
from appgauge.functions.columns import alias_columns
from appgauge.jobs.per_app import Failures, app_names, filter_by_apps, run_for_apps
from appgauge.operators import widgets
from appgauge.operators.shaping import union_all
from appgauge.operators.shards import select_preferred_shards, exclude_robots
from appgauge.settings import DayRange, Settings
from appgauge.sinks.reports import Attachment, Report, Section, define_report_table
from appgauge.sinks.store import Store, Table
from appgauge.sources.tables import Tables

WINDOW_DAYS = 30

FUNNELS = Table(
    "game_funnels",
    """app string, step_no int, label string, base bigint, users bigint,
    share double, drop_rate double, flagged boolean""",
)
DOCUMENTS = define_report_table("widget_report")


def publish_widgets(
    store: Store,
    tables: Tables,
    settings: Settings,
    days: int = WINDOW_DAYS,
    apps: Collection[str] | None = None,
) -> Failures:
    """Rebuild the document of every game with a spec, or of ``apps``, over the last ``days`` days.

    Returns the failed games with their errors. Their previous documents are left unchanged.
    """
    has_spec = (
        "funnel_steps IS NOT NULL OR level_spec IS NOT NULL OR widgets IS NOT NULL"
    )
    games = app_names(tables["app_registry"].filter(has_spec), apps)
    publish = partial(_publish, store, tables, settings, settings.since(days))
    return run_for_apps(store, "widgets", games, publish)


def _publish(
    store: Store,
    tables: Tables,
    settings: Settings,
    window: DayRange,
    games: Sequence[str],
) -> None:
    registry = filter_by_apps(tables["app_registry"], games)
    shards = select_preferred_shards(
        filter_by_apps(tables.events(settings), games), window
    )
    human_events = exclude_robots(shards)
    new_user_events = human_events.filter(widgets.is_new_user(window.start))
    plays = shared(
        lambda: widgets.aggregate_level_plays(human_events, registry, window.start)
    )
    values = shared(lambda: widgets.compute_widget_values(human_events, registry))
    max_values = shared(lambda: widgets.max_value_distribution(values()))

    def build_header() -> DataFrame:
        apps_with_data = shards.select("app", lit("ok").alias("status")).distinct()
        retry_logging = widgets.detect_retry_logging(widgets.level_stats(plays()))
        return registry.join(
            apps_with_data.join(retry_logging, "app", "left"), "app", "left"
        ).select(
            "app",
            "logs_retries",
            *alias_columns(
                status=coalesce("status", lit("no_data")),
                window_start=lit(window.start),
                window_end=lit(window.end),
                widget_specs="widgets",
            ),
        )

    def build_parameter_widgets() -> DataFrame:
        """Union all widgets. Distributions are unbounded, so they only report ``attached_rows``."""
        distributions = max_values().groupBy("app", "widget_no")
        results_by_kind = {
            widgets.BREAKDOWN: widgets.param_breakdown(values()),
            widgets.MAXVAL: distributions.agg(count("*").alias("attached_rows")),
            widgets.CROSSTAB: widgets.param_crosstab(values()),
        }
        return union_all(
            df.withColumn("kind", lit(kind)) for kind, df in results_by_kind.items()
        )

    sections = {
        "funnel": Section(
            lambda: widgets.compute_declared_funnel(new_user_events, registry),
            "step_no",
        ),
        "level_stats": Section(
            lambda: widgets.flag_difficulty_walls(widgets.level_stats(plays())), "level"
        ),
        "level_reach": Section(lambda: widgets.level_reach(plays()), "level"),
        "widgets": Section(build_parameter_widgets, "widget_no, -events"),
        "max_values": Attachment(max_values, "widget_no, max_value"),
    }
    report = Report(store, DOCUMENTS, build_header, sections)
    other_games = store.read(FUNNELS).filter(~col("app").isin(*games))
    store.commit(
        *report.writes(games),
        FUNNELS.overwrite(other_games.unionByName(report.rows["funnel"])),
    )
