"""Tests that the session log pre-aggregates each micro-batch and still counts every event once."""

from appgauge.execution import materialize
from appgauge.streaming import sessions
from tests.builders import event, business_noon, march_date, values
from tests.test_streams import run_and_count_state_rows


def test_batch_is_staged_by_hour_and_deduplicated(store, tmp_path, monkeypatch):
    staged_row_counts = []

    def materialize_and_count(df):
        df = materialize(df)
        staged_row_counts.append(df.count())
        return df

    def make_event(minute, name="user_engagement", **params):
        return event(
            name,
            at=business_noon(march_date(1), minutes=minute),
            ga_session_id=1,
            **params
        )

    def run_batch(*rows):
        run_and_count_state_rows(sessions.stream_session_log, store, tmp_path, *rows)
        return values(store.read(sessions.SESSIONS), "events", "ads", "engaged_ms")

    monkeypatch.setattr(sessions, "materialize", materialize_and_count)
    engagement_events = [
        make_event(minute, engagement_time_msec=10) for minute in range(120)
    ]
    ad_event = make_event(0, "ad_impression")
    assert run_batch(
        *engagement_events,
        ad_event,
        ad_event,
        make_event(0),
        make_event(1, engagement_time_msec=15)
    ) == [(121, 1, 1205)]
    late_events = make_event(2, engagement_time_msec=30), make_event(
        70, "ad_impression", engagement_time_msec=-1
    )
    assert run_batch(*engagement_events, ad_event, *late_events) == [(122, 2, 1224)]
    assert max(staged_row_counts) == 2
