"""Tests that published report sections match the SQL definitions of their queries.

Jobs derive their sections from shared scans, so they use a different code path from named queries.
"""

import pyarrow as pa
import pytest

from appgauge import Store, Tables
from appgauge.jobs import anomalies, ingame, live, widgets
from appgauge.plans.definitions import definition
from appgauge.settings import DEMO_SETTINGS
from tests.builders import read_documents, read_section_rows
from tests.compare import assert_same_table, run_sql

JOBS = {
    "ingame": (ingame.build_ingame_reports, ingame.DOCUMENTS),
    "widgets": (widgets.publish_widgets, widgets.DOCUMENTS),
    "live": (live.publish_live_reports, live.DOCUMENTS),
    "anomalies": (anomalies.watch_anomalies, anomalies.DOCUMENTS),
}

# Sections that contain the full result of the SQL definition with the same name.
WHOLE_SECTIONS = {
    "ingame": (
        "retention_curve",
        "cohort_triangle",
        "milestone_funnel",
        "version_funnel",
        "version_funnel_rollup",
        "reach_by_version",
        "progress_heatmap",
        "ads_daily",
        "late_game_funnel",
        "gate_eligibility",
    ),
    "widgets": ("level_stats", "level_reach"),
    "live": (
        "live_builds",
        "signup_funnel",
        "market_funnel",
        "age_retention",
        "provisional_cohort_cells",
        "ad_outcomes_by_placement",
        "ad_outcomes_by_country",
    ),
    "anomalies": (
        "anomaly_signals",
        "anomaly_trend",
        "forgery_segment_lift",
        "forger_comparison",
    ),
}


@pytest.fixture(scope="module")
def published(spark, hostile_dir):
    """Return a function that reads the rows of a job's report section across all apps."""
    store = Store.temporary(spark)

    def get_section_rows(job, section):
        run_job, table = JOBS[job]
        if not store.folders(table):
            run_job(store, Tables(spark, hostile_dir), DEMO_SETTINGS)
        return [
            {"app": app, **row}
            for app, document in read_documents(store, table).items()
            for row in read_section_rows(store, document, section)
        ]

    return get_section_rows


def assert_same_rows(rows, statement, data_dir):
    expected = run_sql(statement, data_dir)
    assert expected.num_rows > 0, "an empty result would prove nothing"
    columns = {name: [row[name] for row in rows] for name in expected.column_names}
    assert_same_table(pa.table(columns).cast(expected.schema), expected)


@pytest.mark.parametrize(
    ("job", "section"),
    [(job, name) for job, names in WHOLE_SECTIONS.items() for name in names],
)
def test_section_matches_sql_definition(published, hostile_dir, job, section):
    assert_same_rows(published(job, section), definition(section), hostile_dir)


@pytest.mark.parametrize(
    ("job", "section", "columns", "condition"),
    [
        ("ingame", "dau_series", "*", "NOT is_intraday"),
        ("live", "dau_series", "*", "is_intraday"),
        ("live", "recent_signups", "* EXCLUDE (user_pseudo_id)", "true"),
        (
            "live",
            "certificate_triage",
            "* EXCLUDE (scope, user_pseudo_id)",
            "scope = 'live'",
        ),
        ("live", "certificate_share", "* EXCLUDE (scope)", "scope = 'live'"),
        ("anomalies", "certificate_share", "* EXCLUDE (scope)", "scope = 'final'"),
    ],
)
def test_section_matches_filtered_sql_definition(
    published, hostile_dir, job, section, columns, condition
):
    statement = f"SELECT {columns} FROM ({definition(section)}) WHERE {condition}"
    assert_same_rows(published(job, section), statement, hostile_dir)


@pytest.mark.parametrize(
    ("kind", "query"),
    [
        ("breakdown", "param_breakdown"),
        ("maxval", "max_value_distribution"),
        ("crosstab", "param_crosstab"),
    ],
)
def test_each_widget_kind_matches_sql_definition(published, hostile_dir, kind, query):
    rows = [row for row in published("widgets", "widgets") if row["kind"] == kind]
    if kind == "maxval":
        expected_row_count = sum(row["attached_rows"] for row in rows)
        rows = published("widgets", "max_values")
        assert len(rows) == expected_row_count
    assert_same_rows(rows, definition(query), hostile_dir)


def test_reasons_are_listed_for_every_app_with_an_alert_level(published, hostile_dir):
    reasons_sql, levels_sql = map(definition, ("anomaly_reasons", "alert_levels"))
    statement = f"FROM ({reasons_sql}) SEMI JOIN ({levels_sql}) USING (app)"
    assert_same_rows(published("anomalies", "anomaly_reasons"), statement, hostile_dir)
