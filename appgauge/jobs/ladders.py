"""Publish player progression through each game's configured funnel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from appgauge.execution import broadcast_if_small, materialize
from appgauge.functions.ladder import StageFunnel
from appgauge.jobs.per_app import filter_by_apps
from appgauge.operators import live
from appgauge.operators.declared import ladder_funnel
from appgauge.operators.shaping import union_all
from appgauge.operators.shards import settled
from appgauge.operators.user_facts import USER_KEY
from appgauge.settings import Settings
from appgauge.sinks.reports import Report, Section, define_report_table
from appgauge.sinks.store import Store
from appgauge.sources.tables import Tables

DOCUMENTS = define_report_table("ladder_report")


def publish_ladders(store: Store, tables: Tables, settings: Settings) -> DataFrame:
    """Overwrite and return each game's funnels for the last day's sign-ups and for all time."""
    events = tables.events(settings)
    registry = tables["app_registry"]

    def build_signup_funnel() -> DataFrame:
        users = live.filter_live_build_signups(
            materialize(live.get_recent_signups(events, settings))
        ).select(*USER_KEY)
        recent_events = live.filter_recent_events(events, settings)
        return ladder_funnel(
            recent_events.join(broadcast_if_small(users), list(USER_KEY), "semi"),
            registry,
        )

    def build_header() -> DataFrame:
        games = registry.filter("funnel_steps IS NOT NULL")
        return games.select("app", lit(settings.now.isoformat()).alias("as_of"))

    sections = {
        "live": Section(build_signup_funnel, "step_no"),
        "final": Section(lambda: ladder_funnel(settled(events), registry), "step_no"),
    }
    report = Report(store, DOCUMENTS, build_header, sections)
    store.commit(*report.writes())
    return union_all(
        df.select("app", lit(scope).alias("scope"), *df.drop("app").columns)
        for scope, df in report.rows.items()
    )


def get_game_funnel(registry: DataFrame, app: str) -> StageFunnel:
    """Return a game's configured funnel for use as `Settings.ladder`."""
    game = filter_by_apps(registry, [app]).select("funnel_steps").first()
    steps = game and game.asDict(recursive=True)["funnel_steps"]
    return StageFunnel.declared(steps or [])
