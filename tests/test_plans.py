"""Physical plan checks for scalability: join strategies, pruning and predicate pushdown."""

import re

import pytest

from appgauge.plans import (
    activity,
    board,
    monetization,
    money,
    progression,
    retention,
    runs,
)
from appgauge.plans.catalog import discover_named_queries
from tests.builders import arrow_table, event, march_date
from tests.prefetch import run_cases

REPORTS = {
    name: query
    for name, query in discover_named_queries().items()
    if query.__module__ != runs.__name__
}


def formatted_plan(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def scan_details(df, heading: str) -> str:
    return "\n".join(
        re.findall(rf"^{heading}: .*$", formatted_plan(df), flags=re.MULTILINE)
    )


@pytest.fixture(scope="module")
def plans(request, spark, hostile_dir):
    yield from run_cases(
        request, lambda name: formatted_plan(REPORTS[name](spark, hostile_dir))
    )


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cross_joins_and_python_udfs(request, plans, name):
    plan = plans[request.node.nodeid].result()
    assert not re.findall(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan
    )


@pytest.mark.parametrize(
    "query",
    [
        retention.cohort_retention,
        retention.cohort_triangle,
        activity.daily_health,
        activity.event_catalog,
    ],
)
def test_audience_reports_prune_event_params_column(spark, sample_dir, query):
    read_schema = scan_details(query(spark, sample_dir), "ReadSchema")
    assert "user_pseudo_id" in read_schema
    assert "event_params" not in read_schema


def test_milestone_funnel_prunes_nested_fields_and_pushes_down_filters(
    spark, sample_dir
):
    funnel = progression.milestone_funnel(spark, sample_dir)
    assert "value:struct<string_value:string>>" in scan_details(funnel, "ReadSchema")
    pushed_filters = scan_details(funnel, "PushedFilters")
    assert "EqualTo(event_name,onb_step)" in pushed_filters
    assert "Not(EqualTo(geo.country,))" in pushed_filters


@pytest.mark.parametrize(
    "query",
    [
        board.app_day_signups,
        board.portfolio_dau,
        board.funnel_triage,
        money.active_subscribers,
    ],
)
def test_reports_on_recent_days_push_down_timestamp_filter(spark, sample_dir, query):
    pushed_filters = scan_details(query(spark, sample_dir), "PushedFilters")
    assert "GreaterThanOrEqual(event_timestamp," in pushed_filters


def test_app_data_status_scans_events_once(spark, sample_dir):
    status = activity.app_data_status(spark, sample_dir)
    assert scan_details(status, "Location").count("app_events") == 1


def test_live_report_prunes_partitions_to_live_date(spark, tmp_path):
    rows = [
        event("ad_impression", at=march_date(day), intraday=day > 18)
        for day in range(15, 21)
    ]
    events = spark.createDataFrame(arrow_table("app_events", rows))
    events.write.partitionBy("table_date").parquet(str(tmp_path / "app_events.parquet"))
    report = monetization.ad_outcomes_by_placement(spark, str(tmp_path))
    assert "2025-03-20" in scan_details(report, "PartitionFilters")
    assert "Join" not in formatted_plan(report)
