"""Test the gameplay, ad and fraud reports against hand-calculated values at boundary conditions."""

from datetime import timedelta

import pytest
from pytest import approx

from appgauge.plans import fraud, monetization, progression, retention, runs, widgets
from appgauge.settings import DEMO_SETTINGS
from tests.builders import event, march_date, registered, values, write_tables

INT64_MAX = 2**63 - 1


@pytest.fixture
def report(spark, tmp_path):
    """Return a helper that runs a query on the given events and collects the selected columns."""

    def run_query(query, events, columns, condition="true", registry=(), **options):
        data_dir = write_tables(
            tmp_path, app_events=events, app_registry=list(registry)
        )
        rows = values(
            query(spark, data_dir, **options).filter(condition), *columns.split()
        )
        return [approx(row) for row in rows]

    return run_query


def events_for_users(size, name="screen_view", prefix="u", **fields):
    return [event(name, f"{prefix}{i}", **fields) for i in range(size)]


def ad_impressions(*results, **fields):
    return [event("ad_impression", result=result, **fields) for result in results]


def test_ads_daily(report):
    events = ad_impressions("earned", "Earned", "dismissed") + ad_impressions(
        "no_ad", "failed", user=None
    )
    events += [
        event(user="bob"),
        event(at=march_date(11)),
        *ad_impressions("earned", at=DEMO_SETTINGS.today),
    ]
    columns = "table_date requests earned dismissed supply_failures viewers dau"
    assert report(monetization.ads_daily, events, columns) == [
        (march_date(10), 5, 1, 1, 2, 1, 2)
    ]


def test_ad_outcomes_by_placement(report):
    events = ad_impressions(
        "earned",
        "earned",
        "earned",
        "dismissed",
        "odd",
        placement="shop",
        intraday=True,
    )
    events += ad_impressions("no_ad", placement="", intraday=True) + ad_impressions(
        "earned", at=march_date(9), intraday=True
    )
    columns = "placement requests viewers finish_pct supply_pct"
    assert report(monetization.ad_outcomes_by_placement, events, columns) == [
        ("(all)", 6, 1, 75, 100 / 6),
        ("(none)", 1, 1, None, 100),
        ("shop", 5, 1, 75, 0),
    ]


def test_countries_below_ten_ad_requests_are_grouped_as_other(report):
    events = ad_impressions(
        *["earned"] * 8, "failed", "failed", country="Ten", intraday=True
    )
    events += ad_impressions(*["dismissed"] * 9, country="Nine", intraday=True)
    events += ad_impressions("earned", country="One", intraday=True)
    columns = "country lumped requests users finish_pct supply_pct"
    assert report(monetization.ad_outcomes_by_country, events, columns) == [
        ("(other)", 2, 10, 2, 10, 0),
        ("Ten", 0, 10, 1, 100, 20),
    ]


def test_daily_cap_is_reached_at_five_views(report):
    events = ad_impressions("dismissed", placement="gem_ad", at=march_date(1))
    for day, views in ((1, 4), (2, 5), (3, 5), (4, 6)):
        events += ad_impressions(
            *["earned"] * views, placement="gem_ad", at=march_date(day)
        )
    assert report(
        monetization.daily_cap_usage, events, "views user_days share at_cap"
    ) == [
        (4, 1, 0.25, False),
        (5, 2, 0.5, True),
        (6, 1, 0.25, True),
    ]


def test_currency_sinks_round_down_and_clamp_on_overflow(report):
    spends = [("hat", 2.5), ("hat", 4), ("hat", "text"), ("undo", -3), ("undo", 0)]
    spends += [("cheat", INT64_MAX)] * 2
    events = [
        event("spend_virtual_currency", reason=reason, value=value)
        for reason, value in spends
    ]
    assert report(
        monetization.currency_sinks, events, "reason events amount per_event"
    ) == [
        ("cheat", 2, INT64_MAX, INT64_MAX // 2),
        ("hat", 3, 7, 2),
        ("undo", 2, -3, -2),
    ]


def test_balance_ranges_filter_by_day_and_country(report):
    events = [
        event(
            "spend_virtual_currency",
            country,
            march_date(day),
            country=country,
            balance=day,
        )
        for day in (4, 5)
        for country in ("Japan", "Peru")
    ]
    filters = {"day": march_date(5), "country": "Peru"}
    actual = report(
        monetization.balance_ranges, events, "user_pseudo_id place high", **filters
    )
    assert actual == [("Peru", 1, 5)]


def test_version_funnel_requires_at_least_fifty_users(report):
    event_time = DEMO_SETTINGS.now - timedelta(hours=36, minutes=59)
    events = events_for_users(50, version="v2", at=event_time) + events_for_users(
        49, prefix="few", version="v3", at=event_time
    )
    for step, users in (("new_game", 40), ("game_sale", 10), ("first_rebirth", 4)):
        events += events_for_users(users, "onb_step", step=step, at=event_time)
    columns = "version stage_no age_days reached pct rebirth_pct"
    assert report(
        progression.version_funnel, events, columns, "stage_no IN (1, 14)"
    ) == [
        ("v2", 1, 1.5, 0, 0, 40),
        ("v2", 14, 1.5, 10, 25, 40),
    ]


def test_age_matched_funnel_cutoff_is_inclusive(report):
    fields = {"at": DEMO_SETTINGS.now - timedelta(hours=6), "version": "v1"}
    events = events_for_users(30, "onb_step", step="new_game", **fields)
    events += events_for_users(
        3, "onb_step", step="intro_done", secs_since_install=21_600, **fields
    )
    events += events_for_users(
        9, "onb_step", step="intro_done", secs_since_install=21_601, **fields
    )
    columns = "hours starters reached pct"
    intro_filter = "stage = 'intro_done'"
    assert report(progression.age_matched_funnel, events, columns, intro_filter) == [
        (6, 30, 3, 10)
    ]


def test_gate_eligibility(report):
    events = events_for_users(4, "codex_open", pct=100, at=march_date(-11))
    events += events_for_users(3, "progress_pct", pct=100, at=march_date(-11))
    events += events_for_users(5, "progress_pct", pct=99, at=march_date(-11))
    events += events_for_users(
        2, version=DEMO_SETTINGS.late_game_build, at=march_date(-10)
    ) + events_for_users(1, "city_enter")
    columns = "all_users eligible eligible_recent eligible_on_build conversion_pct rollout_pct"
    assert report(progression.gate_eligibility, events, columns) == [
        (5, 3, 2, 2, 50, 40)
    ]


def test_heatmap_excludes_user_days_with_max_progress_above_100(report):
    user_progress = [
        ("a", 4),
        ("b", 2),
        ("b", 5),
        ("c", 100),
        ("d", 50),
        ("d", 101),
        ("e", 0),
    ]
    events = [event("progress_pct", user, pct=pct) for user, pct in user_progress]
    nonempty_buckets = report(
        progression.progress_heatmap, events, "bucket users", "users > 0"
    )
    assert nonempty_buckets == [(0, 1), (5, 1), (100, 1)]


def test_reach_total_includes_versions_below_min_users(report):
    events = events_for_users(30, version="v1") + events_for_users(
        10, prefix="few", version="v2"
    )
    max_progress = (("u0", -1), ("u1", 100), ("u2", 250), ("few0", 100))
    events += [event("progress_pct", user, pct=pct) for user, pct in max_progress]
    columns = "version bucket users advanced_pct"
    assert report(progression.reach_by_version, events, columns, "users > 0") == [
        *(
            ("(all)", bucket, users, 7.5)
            for bucket, users in ((0, 37), (100, 2), (101, 1))
        ),
        *(
            ("v1", bucket, users, 20 / 3)
            for bucket, users in ((0, 28), (100, 1), (101, 1))
        ),
    ]


def test_progress_survival(report):
    events = [event("progress_pct", str(pct), pct=pct) for pct in (49, 50, 79, 80, 90)]
    assert report(
        progression.progress_survival, events, "threshold users in_band pass_rate"
    ) == [
        (50, 4, 2, None),
        (80, 2, 1, 0.5),
        (90, 1, 1, 0.5),
        (95, 0, 0, 0),
        (100, 0, 0, None),
    ]


def test_weighted_retention_weights_cohorts_by_size(report):
    events = []
    # Day-1 retention aggregates the cohorts from 30 to 2 days ago, inclusive.
    for days_ago, cohort_size, retained in (
        (31, 5, 5),
        (30, 9, 0),
        (2, 1, 1),
        (1, 5, 5),
    ):
        cohort_date = DEMO_SETTINGS.days_ago(days_ago)
        prefix = f"{days_ago}-"
        events += events_for_users(
            cohort_size, prefix=prefix, at=cohort_date, touch=cohort_date
        )
        events += events_for_users(
            retained, prefix=prefix, at=cohort_date + timedelta(1), touch=cohort_date
        )
    columns = "cohorts base retained classic_rate"
    assert report(retention.weighted_retention, events, columns, "day_n = 1") == [
        (2, 10, 1, 0.1)
    ]


def test_forgery_bands(report):
    events = [
        event("purchase_anomaly", str(n))
        for n in (1, 3, 4, 10, 50, 51)
        for _ in range(n)
    ]
    assert report(fraud.forgery_bands, events, "band users events") == [
        ("1", 1, 1),
        ("11-50", 1, 50),
        ("2-3", 1, 3),
        ("4-10", 2, 14),
        ("51+", 1, 51),
    ]


def test_forgery_is_attributed_to_first_seen_version(report):
    events = events_for_users(30, version="v1") + events_for_users(
        29, prefix="few", version="v2"
    )
    events += 2 * events_for_users(
        3, "purchase_anomaly", at=march_date(11), version="v2"
    ) + events_for_users(1, "purchase")
    columns = "version forgers forged_events payers forger_pct"
    assert report(fraud.forgery_by_version, events, columns) == [("v1", 3, 6, 1, 10)]


def test_forgery_overlap(report):
    events = events_for_users(
        2, "purchase_anomaly", reason="bad_orderid"
    ) + events_for_users(4)
    events += [event("purchase", user) for user in ("u1", "u2")] + ad_impressions(
        "a", "b", "c", user="u0"
    )
    columns = "pair only_a only_b in_both in_neither mean_ads_a mean_ads_only_b"
    assert report(fraud.forgery_overlap, events, columns) == [
        ("forger_payer", 1, 1, 1, 1, 1.5, 0),
        ("orderid_price", 2, 0, 0, 2, 1.5, None),
    ]


def test_forgery_segment_lift(report):
    events = events_for_users(10, "progress_pct", pct=49) + events_for_users(
        4, "progress_pct", pct=50
    )
    events += events_for_users(1, "progress_pct", pct=90) + events_for_users(
        2, "purchase_anomaly"
    )
    assert report(fraud.forgery_segment_lift, events, "segment users rate lift") == [
        ("all", 10, 0.2, 1),
        ("late_game", 0, None, None),
        ("progress_100", 0, None, None),
        ("progress_50", 4, 0.5, 2.5),
        ("progress_90", 1, 1, 5),
    ]


def test_extreme_clock_drift_is_flagged_without_overflow(report):
    elapsed_secs = (INT64_MAX, -5, 0, 0, 0)
    events = [
        event(secs_since_install=secs, engagement_time_msec=INT64_MAX)
        for secs in elapsed_secs
    ]
    assert report(fraud.flagged_users, events, "clock_drift drift_secs") == [
        (True, INT64_MAX)
    ]
    assert report(runs.user_snapshot_job, events, "minutes") == [INT64_MAX / 60_000]


def test_configured_funnel_backfills_main_steps_but_not_optional_steps(report):
    steps = [{"event": name} for name in ("start", "ad_impression", "middle", "end")]
    events = (
        events_for_users(4)
        + events_for_users(2, "start")
        + events_for_users(1, "end")
        + events_for_users(1, "ad_impression", prefix="x")
    )
    columns = "step_no recorded reached stopped pct"
    registry = [registered(funnel_steps=steps)]
    assert report(
        runs.declared_ladder_job, events, columns, "scope = 'final'", registry
    ) == [
        (1, 2, 2, 1, 40),
        (2, 1, 1, None, 20),
        (3, 0, 1, 0, 20),
        (4, 1, 1, 1, 20),
    ]


def test_spec_drift_distinguishes_renamed_events_from_renamed_parameters(report):
    specs = [
        {"event": name, "param": "n"}
        for name in ("fine", "reworded", "stopped", "typo")
    ]
    events = [
        event("fine", at=march_date(14), n=1),
        event("reworded", at=march_date(20), count=1),
    ]
    events += [
        event("reworded", at=march_date(2), n=1),
        event("stopped", at=march_date(13), n=1),
    ]
    registry = [registered(widgets=specs), registered("quiet", widgets=specs[:1])]
    assert report(
        widgets.spec_drift_audit, events, "status last_usable", registry=registry
    ) == [
        ("gone_silent", march_date(13)),
        ("never_seen", None),
        ("no_data", None),
        ("ok", march_date(14)),
        ("param_mismatch", march_date(2)),
    ]
