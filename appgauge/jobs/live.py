"""Build each app's live report for the current partial day from its intraday shards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from appgauge.execution import shared
from appgauge.operators import activity, ads, fraud, funnels, live, retention
from appgauge.operators.profiles import pseudonymize_users
from appgauge.operators.shards import (
    filter_intraday_shards,
    get_live_shard,
    filter_recent_shards,
    exclude_robots,
)
from appgauge.operators.user_facts import USER_KEY, compute_user_facts
from appgauge.settings import Settings
from appgauge.sinks.reports import Attachment, Report, Section, define_report_table
from appgauge.sinks.store import Store
from appgauge.sources.tables import Tables

DOCUMENTS = define_report_table("live_report")

# Install lookback window for each retention metric, in days before the live day.
AGE_RETENTION_DAYS = 4
PROVISIONAL_COHORT_DAYS = 30
TOP_CERTIFICATES = 10

_TODAY_FIELDS = (
    *USER_KEY,
    "table_date",
    "event_name",
    "event_timestamp",
    "first_touch_day",
    "country",
    "version",
    "apk_cert",
    "step",
    "placement",
    "result",
    "reason",
)


def publish_live_reports(store: Store, tables: Tables, settings: Settings) -> DataFrame:
    """Overwrite every app's live report as of ``settings.now`` and return the summaries."""
    events = tables.events(settings)
    stage_funnel = settings.ladder
    recent_events = filter_recent_shards(events, AGE_RETENTION_DAYS)
    facts = (*live.SIGNUP_LIST_FACTS, *live.SIGNUP_FUNNEL_FACTS, *live.MARKET_FACTS)
    live_events = shared(lambda: get_live_shard(recent_events).select(*_TODAY_FIELDS))
    installs = shared(lambda: live.get_recent_signups(recent_events, settings, *facts))
    signups = shared(lambda: live.filter_live_build_signups(installs()))
    users = shared(lambda: compute_user_facts(live_events(), *fraud.TRIAGE_FACTS))

    def get_human_events() -> DataFrame:
        return exclude_robots(live_events())

    def build_provisional_cells() -> DataFrame:
        cohort_events = filter_recent_shards(
            events, PROVISIONAL_COHORT_DAYS, all_intraday=True
        )
        return retention.provisional_cohort_cells(exclude_robots(cohort_events))

    def build_header() -> DataFrame:
        summary = live.live_summary(live_events(), settings.today)
        return summary.withColumn("as_of", lit(settings.now.isoformat()))

    sections = {
        "recent_signups": Attachment(
            lambda: pseudonymize_users(live.signup_list(signups(), stage_funnel)),
            "-joined_ts, tag",
        ),
        "live_builds": Section(lambda: live.live_builds(installs()), "-signups"),
        "signup_funnel": Section(
            lambda: live.signup_funnel(signups(), stage_funnel), "stage_no"
        ),
        "market_funnel": Section(
            lambda: live.market_funnel(signups(), tables["countries"], stage_funnel),
            "scope, -users",
        ),
        "age_retention": Section(
            lambda: retention.age_retention(exclude_robots(recent_events), settings),
            "scope, label",
        ),
        "provisional_cohort_cells": Section(
            build_provisional_cells, "cohort_day, return_day"
        ),
        "dau_series": Section(
            lambda: activity.dau_series(filter_intraday_shards(events)), "table_date"
        ),
        "ad_outcomes_by_placement": Section(
            lambda: ads.outcomes_by_placement(get_human_events()), "is_total, -requests"
        ),
        "ad_outcomes_by_country": Section(
            lambda: ads.outcomes_by_country(get_human_events()), "lumped, -requests"
        ),
        "certificate_triage": Attachment(
            lambda: pseudonymize_users(fraud.certificate_triage(users())),
            "-purchases, -cert_events, tag",
        ),
        "certificate_share": Section(
            lambda: fraud.certificate_share(
                users(), settings.genuine_certs, TOP_CERTIFICATES
            ),
            "-users",
        ),
        "late_game_steps": Section(
            lambda: funnels.late_game_activity(get_human_events()), "step_no"
        ),
    }
    report = Report(store, DOCUMENTS, build_header, sections)
    store.commit(*report.writes())
    return report.head.drop("as_of")
