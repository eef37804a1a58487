"""Monitor each app for cheating, forged purchases and incorrectly blocked payers."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit, struct

from appgauge.execution import shared
from appgauge.operators import fraud
from appgauge.operators.profiles import pseudonymize_users
from appgauge.operators.shaping import top_k
from appgauge.operators.shards import settled
from appgauge.operators.user_facts import compute_user_facts
from appgauge.settings import Settings
from appgauge.sinks.reports import Report, Section, define_report_table
from appgauge.sinks.store import Store
from appgauge.sources.tables import Tables

DOCUMENTS = define_report_table("anomaly_report")
MAX_LISTED_USERS = 200

_FACTS = (
    *fraud.FLAG_FACTS,
    *fraud.TRIAGE_FACTS,
    *fraud.SEGMENT_FACTS,
    *fraud.COMPARISON_FACTS,
)


def watch_anomalies(
    store: Store,
    tables: Tables,
    settings: Settings,
    limits: fraud.Thresholds = fraud.THRESHOLDS,
) -> DataFrame:
    """Overwrite every app's anomaly report and return the alert levels."""
    events_df = settled(tables.events(settings))
    get_users = shared(
        lambda: fraud.with_fraud_flags(
            compute_user_facts(events_df, *_FACTS),
            fraud.compute_peak_bursts(events_df),
            settings.zone,
            limits,
        )
    )

    def build_header() -> DataFrame:
        thresholds = struct(
            *(lit(value).alias(name) for name, value in asdict(limits).items())
        )
        return fraud.alert_levels(get_users(), settings, limits).withColumn(
            "thresholds", thresholds
        )

    def get_latest_flagged_users() -> DataFrame:
        order_by = [desc("first_ts"), "user_pseudo_id"]
        latest_df = top_k(
            get_users().filter("is_flagged"), ["app"], order_by, MAX_LISTED_USERS
        )
        return pseudonymize_users(fraud.flagged_users(latest_df, "place"))

    sections = {
        "anomaly_signals": Section(
            lambda: fraud.signal_totals(get_users(), settings, limits), "signal"
        ),
        "anomaly_trend": Section(lambda: fraud.anomaly_trend(get_users()), "first_day"),
        "forgery_segment_lift": Section(
            lambda: fraud.segment_lift(get_users()), "-users"
        ),
        "forger_comparison": Section(
            lambda: fraud.forger_comparison(get_users()), "segment"
        ),
        "anomaly_reasons": Section(lambda: fraud.anomaly_reasons(events_df), "-events"),
        "certificate_verdicts": Section(
            lambda: fraud.verdict_totals(fraud.certificate_triage(get_users())),
            "verdict",
        ),
        "certificate_share": Section(
            lambda: fraud.certificate_share(get_users(), settings.genuine_certs),
            "-users",
        ),
        "flagged_users": Section(get_latest_flagged_users, "place"),
    }
    report = Report(store, DOCUMENTS, build_header, sections)
    store.commit(*report.writes())
    return report.head.drop("thresholds")
