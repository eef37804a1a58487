"""Tests for funnels, sign-ups and user profiles against hand-computed values."""

from datetime import date

import pyarrow as pa

from appgauge.operators import funnels, live, profiles, widgets
from appgauge.operators.user_facts import compute_user_facts
from appgauge.settings import DEMO_SETTINGS
from tests.builders import (
    event,
    make_df,
    business_noon,
    make_event_log,
    march_date,
    values,
)


def signup(user, name="first_open", **fields):
    return event(name, user, DEMO_SETTINGS.today, intraday=True, **fields)


def test_later_milestone_can_have_more_users_than_earlier_one(spark):
    steps = [
        ("ann", "new_game"),
        ("ann", "game_sale"),
        ("bob", "game_sale"),
        (None, "first_rebirth"),
    ]
    events = make_event_log(
        spark, [event("onb_step", user, step=step) for user, step in steps]
    )
    result = values(
        funnels.milestone_funnel(events), "step_no", "users", "pct_of_start"
    )
    assert result == [(1, 1, 100.0), (2, 2, 200.0), (3, 0, 0.0)]


def test_signup_funnel_infers_main_stages_but_not_side_stages(spark):
    steps = [
        signup("ann", "onb_step", step=step) for step in ("dev_design", "first_finance")
    ]
    signups = live.get_recent_signups(
        make_event_log(spark, [signup("ann"), *steps]),
        DEMO_SETTINGS,
        *live.SIGNUP_FUNNEL_FACTS,
    )
    funnel = live.signup_funnel(signups)
    assert values(funnel.filter("reached > 0"), "stage_no", "recorded") == [
        (0, 0),
        (1, 0),
        (2, 0),
        (3, 1),
        (24, 1),
    ]


def test_live_build_threshold_scales_with_daily_signups(spark):
    signup_counts = {"v9": 9, "v10": 4, "v11": 2, "v12": 1}
    high_volume_signups = [
        signup(f"{build}/{n}", version=build)
        for build, count in signup_counts.items()
        for n in range(count)
    ]
    rows = [
        *high_volume_signups,
        signup("robot", country=""),
        signup("alone", app="quiet", version="v1"),
    ]
    builds = live.live_builds(
        live.get_recent_signups(make_event_log(spark, rows), DEMO_SETTINGS)
    )
    assert values(builds, "version", "is_live", "is_newest", "robots") == [
        ("v1", True, True, 0),
        ("v10", True, False, 1),
        ("v11", True, True, 1),
        ("v12", False, False, 1),
        ("v9", True, False, 1),
    ]


def test_tier_median_is_computed_over_users(spark):
    country_minutes = [("Nauru", 1), ("Nauru", 2), ("Nauru", 3), ("Tonga", 4)]
    rows = [
        signup(f"u{m}", country=country, engagement_time_msec=m * 60_000)
        for country, m in country_minutes
    ]
    signups = live.get_recent_signups(
        make_event_log(spark, rows), DEMO_SETTINGS, *live.MARKET_FACTS
    )
    markets = live.market_funnel(signups, make_df(spark, "countries", []))
    assert values(markets, "market", "median_minutes") == [
        ("Nauru", 2.0),
        ("T3", 3.0),
        ("Tonga", 4.0),
    ]


def test_assigns_each_funnel_health_verdict(spark):
    cases = {
        "good": (100, [90, 80]),
        "ok": (100, [80, 70]),
        "ok by its total": (100, [86, 74, 64, 55]),
        "bad": (100, [90, 50]),
        "bad and then undefined": (100, [0, 5]),
        "good for six steps": (100, [100] * 6 + [0]),
        "hold": (29, [1, 1]),
    }
    rows = [
        {"app": name, "base": base, "step_no": step_no, "users": users}
        for name, (base, step_counts) in cases.items()
        for step_no, users in enumerate(step_counts, 1)
    ]
    health = widgets.assess_funnel_health(
        spark.createDataFrame(pa.Table.from_pylist(rows))
    )
    assert dict(values(health, "app", "verdict")) == {
        name: name.split()[0] for name in cases
    }


def test_signup_date_ignores_incorrect_device_clock(spark):
    rows = [
        event(
            at=business_noon(march_date(2), minutes=5),
            touch=date(2011, 5, 1),
            version="b",
            country="Peru",
        ),
        event("progress_deci", at=march_date(4), version="a", deci=15),
        event(at=march_date(4), version="c"),
        event(at=march_date(5)),
    ]
    profile = profiles.user_profiles(
        compute_user_facts(make_event_log(spark, rows), *profiles.PROFILE_FACTS),
        DEMO_SETTINGS.zone,
    )
    assert values(
        profile,
        "joined_day",
        "joined_at",
        "active_days",
        "progress",
        "country",
        "version",
    ) == [(march_date(2), "12:05", 3, 1.5, "Peru", "c")]
