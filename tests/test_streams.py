"""Tests that streams match their batch definitions after out-of-order data, restarts and replays."""

from datetime import date
from pathlib import Path
from random import Random
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from appgauge import Store
from appgauge.plans.definitions import definition
from appgauge.settings import DEMO_SETTINGS
from appgauge.streaming import (
    activity,
    audience,
    certificates,
    ledger,
    sessions,
    signups,
    timers,
)
from appgauge.streaming.arrivals import FileStreamSource
from appgauge.streaming.sightings import STATE_RETENTION_DAYS, history_folder
from tests.builders import (
    ad_report_row,
    arrow_table,
    event,
    business_noon,
    march_date,
    micros,
    corrupt_files_in_place,
    spend_line,
    stopping_before_commit,
    values,
)
from tests.compare import assert_same_table, run_sql

# Definition name -> (source tables, function that starts the stream, function that reads its output).
STREAMS = {
    "users_by_event_day": (
        ["app_events"],
        lambda store, events: activity.stream_dau(store, events, DEMO_SETTINGS),
        lambda store: store.read(activity.LIVE_DAU),
    ),
    "audience_by_tick": (
        ["app_events"],
        lambda store, events: audience.stream_live_audience(
            store, events, DEMO_SETTINGS
        ),
        audience.current_audience,
    ),
    "play_sessions": (
        ["app_events"],
        lambda store, events: sessions.stream_session_log(store, events, DEMO_SETTINGS),
        sessions.current_sessions,
    ),
    "first_two_days": (
        ["app_events"],
        lambda store, events: signups.stream_signup_tracker(
            store, events, DEMO_SETTINGS
        ),
        lambda store: signups.current_signups(store, DEMO_SETTINGS),
    ),
    "daily_certificate_verdicts": (
        ["app_events"],
        lambda store, events: certificates.stream_certificate_watch(
            store, events, DEMO_SETTINGS
        ),
        certificates.current_verdicts,
    ),
    "daily_feedback": (
        ["feedback_docs"],
        lambda store, docs: activity.stream_feedback_counts(store, docs, DEMO_SETTINGS),
        lambda store: store.read(activity.LIVE_FEEDBACK),
    ),
    "account_ledger": (
        ["ad_spend", "ad_network_report"],
        ledger.stream_ledger_upsert,
        lambda store: store.read(ledger.LIVE_LEDGER),
    ),
}


def append_input_file(folder: Path, table) -> None:
    folder.mkdir(exist_ok=True)
    pq.write_table(table, folder / f"{len(list(folder.iterdir()))}.parquet")


def await_state_row_count(query) -> int:
    """Wait for the query to terminate and return the number of rows in Spark's state store."""
    query.awaitTermination()
    return sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)


def run_and_count_state_rows(start_stream, store, folder: Path, *rows) -> int:
    """Append a file of events, run the stream and return its state store row count."""
    append_input_file(folder / "events", arrow_table("app_events", list(rows)))
    return await_state_row_count(
        start_stream(store, FileStreamSource(str(folder / "events")), DEMO_SETTINGS)
    )


@pytest.mark.parametrize("name", STREAMS)
def test_stream_recovers_from_interruptions_before_and_after_commit(
    spark, store, hostile_dir, tmp_path, name
):
    sources, start_stream, read_result = STREAMS[name]

    def append_input_split(index):
        for source in sources:
            table = pq.read_table(f"{hostile_dir}/{source}.parquet")
            shuffled_indices = Random(0).sample(range(len(table)), len(table))
            append_input_file(tmp_path / source, table.take(shuffled_indices[index::3]))

    def run_stream():
        file_sources = (
            FileStreamSource(str(tmp_path / source), files_per_batch=1)
            for source in sources
        )
        start_stream(Store(spark, store.root), *file_sources).awaitTermination()

    original_commit = Store.commit

    def commit_and_interrupt(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise InterruptedError("stopped by the test")

    append_input_split(0)
    with patch.object(Store, "commit", commit_and_interrupt), pytest.raises(
        Exception, match="stopped by"
    ):
        run_stream()
    append_input_split(1)
    with stopping_before_commit():
        run_stream()
    append_input_split(2)
    run_stream()
    assert_same_table(
        read_result(Store(spark, store.root)), run_sql(definition(name), hostile_dir)
    )


def test_verdict_is_published_immediately_and_updated_by_later_events(store, tmp_path):
    def run_batch(*rows):
        append_input_file(tmp_path / "events", arrow_table("app_events", list(rows)))
        certificates.stream_certificate_watch(
            store, FileStreamSource(str(tmp_path / "events")), DEMO_SETTINGS
        ).awaitTermination()
        return values(certificates.current_verdicts(store), "verdict", "cert_events")

    cert_anomaly = event("purchase_anomaly", reason="bad_apk_cert")
    assert run_batch(event("purchase")) == []
    assert run_batch(cert_anomaly) == [("false_pos", 1)]
    assert run_batch(cert_anomaly, event("purchase_anomaly", reason="no_price")) == [
        ("known_bad", 1)
    ]


def test_dau_counts_arbitrarily_late_events(store, tmp_path):
    for user, day in (("ann", 1), ("ann", 9), ("bob", 8), ("bob", 1)):
        append_input_file(
            tmp_path / "events",
            arrow_table("app_events", [event(user=user, at=march_date(day))]),
        )
        events = FileStreamSource(str(tmp_path / "events"))
        activity.stream_dau(store, events, DEMO_SETTINGS).awaitTermination()
    expected = [(march_date(1), 2), (march_date(8), 1), (march_date(9), 1)]
    assert values(store.read(activity.LIVE_DAU), "day", "dau") == expected


def test_old_days_are_evicted_from_state_and_history_is_read_only_for_late_events(
    store, tmp_path
):
    def run_batch(*rows):
        state_row_count = run_and_count_state_rows(
            activity.stream_dau, store, tmp_path, *rows
        )
        daily_counts = values(store.read(activity.LIVE_DAU), "day", "dau", "new_users")
        return state_row_count, daily_counts[0][1:], daily_counts[-1][1:]

    daily_events = [event(at=march_date(day)) for day in range(1, 21)]
    assert run_batch(*daily_events) == (STATE_RETENTION_DAYS, (1, 0), (1, 0))
    for day in range(2, 21):
        corrupt_files_in_place(
            Path(store.root, history_folder("live_dau"), f"day={march_date(day)}")
        )
    late_events = (
        daily_events[0],
        event("first_open", at=march_date(1)),
        event(user="bob", at=march_date(1)),
    )
    on_time_events = daily_events[-1], event(user="bob", at=march_date(20))
    assert run_batch(*late_events, *on_time_events) == (
        STATE_RETENTION_DAYS + 1,
        (2, 1),
        (2, 0),
    )


def test_future_dated_event_does_not_make_subsequent_events_late(store, tmp_path):
    def run_batch(*rows):
        state_row_count = run_and_count_state_rows(
            activity.stream_dau, store, tmp_path, *rows
        )
        return state_row_count, values(store.read(activity.LIVE_DAU), "day", "dau")

    future_date = date(2200, 1, 1)
    rows = event(at=march_date(1)), event(at=future_date)
    assert run_batch(*rows) == (2, [(march_date(1), 1), (future_date, 1)])
    corrupt_files_in_place(Path(store.root, history_folder("live_dau")))
    assert run_batch(*rows, event(user="bob", at=march_date(1))) == (
        3,
        [(march_date(1), 2), (future_date, 1)],
    )
    assert run_batch(event(at=march_date(20)))[0] == 2


def test_feedback_is_deduplicated_after_state_eviction(store, tmp_path):
    def epoch_seconds(day):
        return micros(business_noon(march_date(day))) // 1_000_000

    def run_batch(**day_by_doc):
        docs = [
            {
                "doc_name": name,
                "app": "harbor",
                "created_unix": {"integer_value": epoch_seconds(day)},
            }
            for name, day in day_by_doc.items()
        ]
        append_input_file(tmp_path / "docs", arrow_table("feedback_docs", docs))
        query = activity.stream_feedback_counts(
            store, FileStreamSource(str(tmp_path / "docs")), DEMO_SETTINGS
        )
        return await_state_row_count(query), values(
            store.read(activity.LIVE_FEEDBACK), "last_unix", "docs"
        )

    assert run_batch(old=1, recent=20) == (
        1,
        [(epoch_seconds(1), 1), (epoch_seconds(20), 1)],
    )
    assert run_batch(old=1, late=1, recent=20) == (
        1,
        [(epoch_seconds(1), 2), (epoch_seconds(20), 1)],
    )


def test_verdict_is_updated_after_state_eviction(store, tmp_path):
    def run_batch(*rows):
        state_row_count = run_and_count_state_rows(
            certificates.stream_certificate_watch, store, tmp_path, *rows
        )
        return state_row_count, values(
            certificates.current_verdicts(store), "verdict", "purchases"
        )

    purchase = event("purchase", at=march_date(1))
    assert run_batch(purchase, event("purchase", "bob", march_date(20))) == (1, [])
    cert_anomaly = event("purchase_anomaly", at=march_date(1), reason="bad_apk_cert")
    assert run_batch(purchase, cert_anomaly) == (1, [("false_pos", 1)])


def test_late_arriving_earlier_install_shifts_48_hour_window_back(store, tmp_path):
    def run_batch(*rows):
        append_input_file(tmp_path / "events", arrow_table("app_events", list(rows)))
        signups.stream_signup_tracker(
            store, FileStreamSource(str(tmp_path / "events")), DEMO_SETTINGS
        ).awaitTermination()
        return values(
            signups.current_signups(store, DEMO_SETTINGS), "engaged_ms", "returned"
        )

    def event_at_hour(hour, name="user_engagement", **params):
        return event(name, at=business_noon(march_date(10), hours=hour), **params)

    engagements = [
        event_at_hour(hour, engagement_time_msec=ms)
        for hour, ms in ((1, 1), (11, 20), (50, 300))
    ]
    assert run_batch(*engagements) == []
    assert run_batch(event_at_hour(10, "first_open"), *engagements) == [(320, True)]
    assert run_batch(event_at_hour(0, "first_open")) == [(21, False)]
    assert run_batch(event_at_hour(-40, "first_open")) == [(1, True)]


def test_signup_batch_skips_unaffected_day_partitions(spark, store, tmp_path):
    def run_batch(*rows):
        append_input_file(tmp_path / "events", arrow_table("app_events", list(rows)))
        events = FileStreamSource(str(tmp_path / "events"))
        signups.stream_signup_tracker(store, events, DEMO_SETTINGS).awaitTermination()

    idle_events = [
        event(user="old", at=business_noon(march_date(1), seconds=second))
        for second in range(500)
    ]
    run_batch(event("first_open", "old", march_date(1)), *idle_events)
    history_dir = Path(store.root, signups.HISTORY_FOLDER)
    assert spark.read.parquet(str(history_dir)).count() == 1
    # Add a deliberately corrupt file so that re-reading this partition would fail.
    (history_dir / "day=2025-03-01" / "torn.parquet").write_bytes(b"not Parquet data")
    run_batch(event(user="old", at=march_date(4)))
    folders_before = store.folders(signups.SIGNUPS)

    run_batch(
        event("first_open", "new", march_date(9)), event(user="old", at=march_date(8))
    )
    assert store.folders(signups.SIGNUPS).items() > folders_before.items()
    assert not (history_dir / "day=2025-03-08").exists()


def test_users_are_evicted_from_state_after_48_hours_and_late_events_still_count(
    store, tmp_path
):
    def run_batch(*rows):
        state_row_count = run_and_count_state_rows(
            signups.stream_signup_tracker, store, tmp_path, *rows
        )
        assert (
            values(store.read(timers.STREAM_STATE), "batch", "held")[-1][1]
            == state_row_count
        )
        return state_row_count, values(
            store.read(signups.SIGNUPS), "user_pseudo_id", "settled", "engaged_ms"
        )

    installs = event("first_open", "ann", march_date(1)), event(
        "first_open", "bob", march_date(2)
    )
    assert run_batch(*installs) == (2, [("ann", False, 0), ("bob", False, 0)])
    event_without_install = event(
        user="cat", at=business_noon(march_date(3), minutes=1)
    )
    assert run_batch(event_without_install, installs[1]) == (
        1,
        [("ann", True, 0), ("bob", False, 0)],
    )
    late_events = [event(user="ann", at=march_date(2), engagement_time_msec=5)]
    late_events.append(event("first_open", "dan", march_date(0)))
    expected = [("ann", True, 5), ("bob", True, 0), ("dan", True, 0)]
    assert run_batch(*late_events, event(user="cat", at=march_date(9))) == (0, expected)


def test_inactive_sessions_are_closed_and_evicted_but_accept_updates(store, tmp_path):
    def run_batch(*rows):
        state_row_count = run_and_count_state_rows(
            sessions.stream_session_log, store, tmp_path, *rows
        )
        assert (
            values(store.read(timers.STREAM_STATE), "batch", "held")[-1][1]
            == state_row_count
        )
        columns = ("session_id", "events", "engaged_ms", "closed")
        return state_row_count, values(store.read(sessions.SESSIONS), *columns)

    def event_at_minute(minute, session_id, **params):
        return event(
            at=business_noon(march_date(1), minutes=minute),
            ga_session_id=session_id,
            **params,
        )

    first_event = event_at_minute(0, 1, engagement_time_msec=10)
    assert run_batch(first_event, first_event, event_at_minute(29, 2)) == (
        2,
        [(1, 1, 10, False), (2, 1, 0, False)],
    )
    assert run_batch(event_at_minute(30, 2)) == (
        1,
        [(1, 1, 10, True), (2, 2, 0, False)],
    )
    late_events = event_at_minute(0, 1, engagement_time_msec=25), event_at_minute(
        -5000, 1, engagement_time_msec=1
    )
    assert run_batch(*late_events) == (1, [(1, 2, 26, True), (2, 2, 0, False)])
    # An event newer than the session's last event must not trigger a history read.
    corrupt_files_in_place(Path(store.root, sessions.EVIDENCE_FOLDER))
    assert run_batch(event_at_minute(600, 1)) == (
        1,
        [(1, 3, 26, False), (2, 2, 0, True)],
    )


def test_active_users_carry_over_midnight_while_daily_totals_reset(store, tmp_path):
    def minutes_past_midnight(minutes):
        return business_noon(march_date(1), hours=12, minutes=minutes)

    rows = [event("first_open", "ann", minutes_past_midnight(-2))]
    rows.append(event(user="bob", at=minutes_past_midnight(22)))
    run_and_count_state_rows(audience.stream_live_audience, store, tmp_path, *rows)
    columns = ("day", "active_users", "day_users", "day_new_users")
    audience_rows = values(audience.current_audience(store), "tick_ts", *columns)
    metrics_by_tick = {tick: metrics for tick, *metrics in audience_rows}
    assert len(metrics_by_tick) == 11
    assert [
        metrics_by_tick[micros(minutes_past_midnight(minutes))]
        for minutes in (0, 5, 25, 30)
    ] == [
        [march_date(1), 1, 1, 1],
        [march_date(2), 1, 0, 0],
        [march_date(2), 2, 1, 0],
        [march_date(2), 1, 1, 0],
    ]


def test_redelivered_spend_is_deduplicated_while_ad_revenue_is_summed(store, tmp_path):
    file_sources = [FileStreamSource(str(tmp_path / feed)) for feed in ("spend", "ads")]
    spend_row = spend_line(1, march_date(1), 500.0)
    ad_row = ad_report_row(1, march_date(1), "Harbor", 3_000_000)
    for _ in range(2):
        append_input_file(tmp_path / "spend", arrow_table("ad_spend", [spend_row]))
        append_input_file(tmp_path / "ads", arrow_table("ad_network_report", [ad_row]))
        ledger.stream_ledger_upsert(store, *file_sources).awaitTermination()
    ledger_rows = values(store.read(ledger.LIVE_LEDGER), "series", "amount")
    assert ledger_rows == [("ad_revenue", 6), ("spend", 500)]
