"""Fraud detection flags injected fraud cases and ignores near misses."""

from appgauge.operators import fraud
from appgauge.operators.user_facts import compute_user_facts
from appgauge.settings import DEMO_SETTINGS
from tests.builders import event, business_noon, make_event_log, march_date, values


def compute_fraud_flags(spark, rows):
    events = make_event_log(spark, rows)
    users = compute_user_facts(events, *fraud.FLAG_FACTS, *fraud.VERDICT_FACTS)
    return fraud.with_fraud_flags(
        users, fraud.compute_peak_bursts(events), DEMO_SETTINGS.zone
    )


def test_drift_flag_requires_over_one_hour_and_at_least_five_events(spark):
    cases = {
        "exactly an hour": (3600, 5),
        "too few events": (3601, 4),
        "cheat": (3601, 5),
    }
    rows = [
        event(user=user, secs_since_install=drift if index else 0)
        for user, (drift, count) in cases.items()
        for index in range(count)
    ]
    assert values(
        fraud.flagged_users(compute_fraud_flags(spark, rows)), "user_pseudo_id"
    ) == ["cheat"]


def test_burst_flag_requires_events_in_the_same_second(spark):
    def make_progress_events(user, offsets_ms):
        return [
            event(
                "progress_pct",
                user,
                business_noon(march_date(10), milliseconds=ms),
                pct=1,
            )
            for ms in offsets_ms
        ]

    rows = make_progress_events("cheat", range(10)) + make_progress_events(
        "across two seconds", range(-5, 5)
    )
    assert values(
        fraud.flagged_users(compute_fraud_flags(spark, rows)), "user_pseudo_id", "burst"
    ) == [("cheat", 10)]


def test_certificate_verdicts_ignore_event_order(spark):
    bad_cert_events = [
        event("purchase_anomaly", user, reason="bad_apk_cert")
        for user in ("forger", "payer", "other")
    ]
    rows = [
        *bad_cert_events,
        event("purchase", "forger"),
        event("purchase_anomaly", "forger", march_date(1), reason="no_price"),
        event("purchase", "payer", march_date(15)),
        event("purchase", "never blocked"),
    ]
    triage = fraud.certificate_triage(
        compute_user_facts(make_event_log(spark, rows), *fraud.TRIAGE_FACTS)
    )
    expected = {"forger": "known_bad", "payer": "false_pos", "other": "unknown"}
    assert dict(values(triage, "user_pseudo_id", "verdict")) == expected


def test_assigns_each_alert_level(spark):
    def make_events_with_one_fraud_user(app, total_users, fraud_signup_day):
        legitimate_events = [
            event(user=f"u{n}", at=march_date(13), app=app)
            for n in range(total_users - 1)
        ]
        return [
            *legitimate_events,
            event("purchase_anomaly", "forger", fraud_signup_day, app=app),
        ]

    rows = [
        *make_events_with_one_fraud_user("alert by rate", 200, march_date(13)),
        *make_events_with_one_fraud_user("warn by rate", 201, march_date(13)),
        *make_events_with_one_fraud_user("ok as the forger is old", 10, march_date(12)),
        event(
            "purchase_anomaly",
            at=march_date(1),
            app="alert for a payer",
            reason="bad_apk_cert",
        ),
        event("purchase", at=march_date(1), app="alert for a payer"),
    ]
    levels = values(
        fraud.alert_levels(compute_fraud_flags(spark, rows), DEMO_SETTINGS),
        "app",
        "alert_level",
    )
    assert len(levels) == 4
    assert all(app.startswith(level) for app, level in levels)
