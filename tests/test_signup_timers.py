"""Tests for the timers that expire sign-up state."""

from appgauge.settings import DEMO_SETTINGS
from appgauge.streaming import signups, timers
from appgauge.streaming.arrivals import FileStreamSource
from tests.builders import arrow_table, event, march_date, values
from tests.test_streams import append_input_file


def test_timers_use_native_state_operator_and_are_not_reset_by_reinstall(
    store, tmp_path
):
    def run_batch(*rows):
        append_input_file(tmp_path / "events", arrow_table("app_events", list(rows)))
        query = signups.stream_signup_tracker(
            store, FileStreamSource(str(tmp_path / "events")), DEMO_SETTINGS
        )
        query.awaitTermination()
        (state_operator,) = query.lastProgress.stateOperators
        assert state_operator.operatorName == "stateStoreSave"
        pending_count = values(store.read(timers.STREAM_STATE), "batch", "held")[-1][1]
        return (
            state_operator.numRowsTotal,
            pending_count,
            values(store.read(signups.SIGNUPS), "settled"),
        )

    installs = [event("first_open", at=march_date(day)) for day in (1, 1, 2)]
    assert run_batch(*installs) == (2, 1, [False])
    assert run_batch(event(user="cat", at=march_date(3))) == (1, 0, [True])
