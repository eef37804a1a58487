"""Publish all-time user metrics, retention and profiles, including dates with expired exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from appgauge.execution import shared
from appgauge.functions.columns import alias_columns
from appgauge.jobs.rollup import USER_DAYS
from appgauge.operators import lifetime, retention
from appgauge.operators.profiles import pseudonymize_users
from appgauge.settings import Settings
from appgauge.sinks.reports import Report, Section, define_report_table
from appgauge.sinks.store import Store, Table, by_month

HISTORY = Table("daily_history")
PROFILES = Table(
    "lifetime_profiles", partition=by_month("joined_day"), newest_first="first_ts"
)
DOCUMENTS = define_report_table("history_report")


def publish_history(
    store: Store, settings: Settings, rollup_store: Store | None = None
) -> None:
    """Rebuild each app's all-time report and profiles from the user-day rollup.

    No events are read. The rollup comes from ``rollup_store`` if given, otherwise from ``store``.
    """
    user_days = (rollup_store or store).read(USER_DAYS)
    profiles = shared(
        lambda: lifetime.build_lifetime_profiles(
            user_days, settings.zone, settings.ladder
        )
    )
    dau_series = shared(lambda: lifetime.daily_users(user_days))

    @shared
    def get_cohort_triangle() -> DataFrame:
        matrix = retention.build_install_matrix(lifetime.get_final_installs(user_days))
        return retention.cohort_triangle(matrix)

    def build_header() -> DataFrame:
        date = col("table_date")
        last_final = F.max(when(~col("is_intraday"), date))
        date_bounds = alias_columns(
            first_date=F.min(date), last_date=F.max(date), last_final=last_final
        )
        return (
            dau_series()
            .groupBy("app")
            .agg(*date_bounds, lit(settings.now.isoformat()).alias("as_of"))
        )

    sections = {
        "history": Section(
            lambda: lifetime.daily_history(dau_series(), profiles()), "day"
        ),
        "dau_series": Section(dau_series, "table_date"),
        "cohort_triangle": Section(get_cohort_triangle, "cohort_day, day_n"),
        "retention_curve": Section(
            lambda: retention.retention_curve(get_cohort_triangle()), "day_n"
        ),
    }
    report = Report(store, DOCUMENTS, build_header, sections)
    store.commit(
        *report.writes(),
        HISTORY.overwrite(report.rows["history"]),
        PROFILES.overwrite(pseudonymize_users(profiles())),
    )
