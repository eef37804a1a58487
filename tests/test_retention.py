"""Tests for retention metrics against manually calculated cohorts."""

from datetime import timedelta

from appgauge import DayRange
from appgauge.operators import retention
from appgauge.operators.shards import filter_recent_shards
from appgauge.operators.user_facts import compute_user_day_facts
from appgauge.plans import retention as queries
from appgauge.settings import DEMO_SETTINGS
from tests.builders import event, make_event_log, march_date, values


def test_unobservable_cells_are_null_and_inactive_days_are_zero(spark):
    visits = [event(at=march_date(day), touch=march_date(1)) for day in (1, 5)]
    events = make_event_log(spark, [*visits, event(user=None, at=march_date(8))])
    cells = retention.compute_cohort_retention(
        events, DayRange(march_date(1), march_date(20))
    )
    assert values(cells, "day_n", "base", "retained", "rolling") == [
        (1, 1, 0, 1),
        (3, 1, 0, 1),
        (7, 1, 0, 0),
        (14, 1, None, None),
        (30, 1, None, None),
    ]


def test_reinstall_does_not_move_user_to_later_cohort(spark):
    events = make_event_log(
        spark,
        [event("first_open", at=march_date(1)), event("first_open", at=march_date(3))],
    )
    matrix = retention.build_install_matrix(
        compute_user_day_facts(events, *retention.INSTALL_FACTS)
    )
    cells = values(
        retention.cohort_triangle(matrix, horizon=3), "cohort_day", "day_n", "retained"
    )
    assert cells == [
        (march_date(1), 1, 0),
        (march_date(1), 2, 1),
        (march_date(1), 3, None),
    ]
    assert values(
        retention.compute_headline_metrics(matrix),
        "wau",
        "new_7d",
        "total_users",
        "d1_base",
        "d7_pct",
    ) == [(1, 1, 1, 1, None)]


def test_provisional_cells_use_full_cohort_as_denominator(spark):
    installs = [event("first_open", f"u{n}", march_date(18)) for n in range(200)]
    return_visits = [
        event(user=f"u{n}", at=march_date(19), intraday=True) for n in range(91)
    ]
    today_visit = event(user="u0", at=march_date(20), intraday=True)
    cells = retention.provisional_cohort_cells(
        filter_recent_shards(
            make_event_log(spark, [*installs, *return_visits, today_visit]), 30
        )
    )
    assert values(cells, "return_day", "pct", "rising") == [
        (march_date(19), 45.5, False),
        (march_date(20), 0.5, True),
    ]


def test_next_day_retention_window_excludes_24h_and_includes_48h(spark):
    microsecond = timedelta(microseconds=1)
    day = timedelta(hours=24)
    installed_at = DEMO_SETTINGS.now - 2 * day
    offsets = {
        "at 24": day,
        "after 24": day + microsecond,
        "at 48": 2 * day,
        "after 48": 2 * day + microsecond,
    }
    rows = [event("first_open", "young", installed_at + microsecond, version="young")]
    for name, offset in offsets.items():
        rows += [
            event("first_open", name, installed_at, version=name),
            event(user=name, at=installed_at + offset),
        ]
    result = retention.age_retention(
        make_event_log(spark, rows), DEMO_SETTINGS, min_version_users=1
    )
    retained_by_user = dict(
        values(result.filter("scope = 'version'"), "label", "retained")
    )
    assert retained_by_user == {"at 24": 0, "after 24": 1, "at 48": 1, "after 48": 0}


def test_rolling_retention_is_between_classic_retention_and_cohort_size(
    spark, hostile_dir
):
    assert (
        queries.cohort_retention(spark, hostile_dir)
        .filter("retained > rolling OR rolling > base")
        .isEmpty()
    )
