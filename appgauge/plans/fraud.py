"""Named queries for cheating and purchase forgery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from appgauge.jobs.live import TOP_CERTIFICATES
from appgauge.operators import fraud
from appgauge.operators.shaping import union_all
from appgauge.operators.shards import filter_final_shards, get_live_shard, settled
from appgauge.operators.user_facts import compute_user_facts
from appgauge.settings import DEMO_SETTINGS, Settings
from appgauge.sources.tables import read_events


def _compute_fraud_flags(events: DataFrame, settings: Settings) -> DataFrame:
    settled_events = settled(events)
    user_facts = compute_user_facts(settled_events, *fraud.FLAG_FACTS)
    return fraud.with_fraud_flags(
        user_facts, fraud.compute_peak_bursts(settled_events), settings.zone
    )


def _get_all_time_and_live_events(events: DataFrame) -> list[DataFrame]:
    return [settled(events), get_live_shard(events)]


def _union_scopes(**dfs_by_scope: DataFrame) -> DataFrame:
    return union_all(
        df.select(lit(scope).alias("scope"), "*") for scope, df in dfs_by_scope.items()
    )


def clock_drift_scan(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Return the 60 users per app whose device clock was furthest ahead of server time."""
    events = filter_final_shards(read_events(spark, data_dir, settings))
    return fraud.clock_drift_scan(compute_user_facts(events, *fraud.CLOCK_FACTS))


def flagged_users(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Return users flagged for clock tampering, progress jumps or purchase forgery."""
    return fraud.flagged_users(
        _compute_fraud_flags(read_events(spark, data_dir, settings), settings)
    )


def anomaly_trend(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Count flagged users by sign-up date and anomaly type."""
    return fraud.anomaly_trend(
        _compute_fraud_flags(read_events(spark, data_dir, settings), settings)
    )


def anomaly_signals(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Count users per fraud signal, both all-time and among the last week's new users."""
    return fraud.signal_totals(
        _compute_fraud_flags(read_events(spark, data_dir, settings), settings), settings
    )


def purchase_validity(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Measure the share of apparent purchases that are forged."""
    return fraud.purchase_validity(
        filter_final_shards(read_events(spark, data_dir, settings))
    )


def anomaly_reasons(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Count rejected purchases and their users by the reason the app reported."""
    return fraud.anomaly_reasons(settled(read_events(spark, data_dir, settings)))


def forgery_segment_lift(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Measure how over-represented forgers are among the most advanced players."""
    events = settled(read_events(spark, data_dir, settings))
    return fraud.segment_lift(compute_user_facts(events, *fraud.SEGMENT_FACTS))


def forger_comparison(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Compare forgers with other users to estimate the cost of forgery."""
    events = settled(read_events(spark, data_dir, settings))
    return fraud.forger_comparison(compute_user_facts(events, *fraud.COMPARISON_FACTS))


def forgery_by_version(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Break down forgery by app version to show whether it clusters in particular builds."""
    events = filter_final_shards(read_events(spark, data_dir, settings))
    return fraud.forgery_by_version(compute_user_facts(events, *fraud.VERSION_FACTS))


def forgery_overlap(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Measure the overlap between forgers and paying users, and between two forgery reasons."""
    events = filter_final_shards(read_events(spark, data_dir, settings))
    return fraud.forgery_overlap(compute_user_facts(events, *fraud.OVERLAP_FACTS))


def forgery_bands(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Bucket users by forged purchase count to separate accidental cases from mass forgery."""
    return fraud.forgery_bands(
        filter_final_shards(read_events(spark, data_dir, settings))
    )


def certificate_triage(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Classify users blocked for an invalid certificate, both all-time and in the live shard."""
    scoped_events = _get_all_time_and_live_events(
        read_events(spark, data_dir, settings)
    )
    final, live = (
        compute_user_facts(fraud.filter_blocked_user_events(df), *fraud.TRIAGE_FACTS)
        for df in scoped_events
    )
    return _union_scopes(
        final=fraud.certificate_triage(final), live=fraud.certificate_triage(live)
    )


def certificate_share(
    spark: SparkSession, data_dir: str, settings: Settings = DEMO_SETTINGS
) -> DataFrame:
    """Count users by signing certificate, both all-time and in the live shard."""
    scoped_events = _get_all_time_and_live_events(
        read_events(spark, data_dir, settings)
    )
    final, live = (
        compute_user_facts(df, *fraud.CERTIFICATE_FACTS) for df in scoped_events
    )
    return _union_scopes(
        final=fraud.certificate_share(final, settings.genuine_certs),
        live=fraud.certificate_share(live, settings.genuine_certs, TOP_CERTIFICATES),
    )
