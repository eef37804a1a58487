"""Tests for selecting the shards included in a report."""

import pytest

from appgauge.operators import shards
from tests.builders import event, make_event_log, march_date, values


@pytest.fixture(params=["as a filter", "as a join"], autouse=True)
def both_ways_of_choosing(request, monkeypatch):
    if request.param == "as a join":
        monkeypatch.setattr(shards, "MAX_LITERAL_SHARDS", 0)


@pytest.fixture
def events(spark):
    return make_event_log(
        spark,
        [
            event("final 1", at=march_date(1)),
            event("final 2", at=march_date(2)),
            event("intraday 2", at=march_date(2), intraday=True),
            event("intraday 3", at=march_date(3), intraday=True),
            event("other intraday 1", at=march_date(1), intraday=True, app="other"),
            event("other intraday 2", at=march_date(2), intraday=True, app="other"),
            event("stopped final 1", at=march_date(1), app="stopped"),
        ],
    )


def test_final_shard_supersedes_intraday_shard_for_same_date(events):
    assert set(values(events, "event_name")) - set(
        values(shards.select_preferred_shards(events), "event_name")
    ) == {"intraday 2"}


def test_robot_only_final_shard_still_supersedes_intraday_shard(spark):
    events = make_event_log(
        spark, [event(country=""), event(country=None), event(intraday=True)]
    )
    assert shards.exclude_robots(shards.select_preferred_shards(events)).isEmpty()


def test_live_shard_includes_only_latest_intraday_date(events):
    assert values(shards.get_live_shard(events), "event_name") == [
        "intraday 3",
        "other intraday 2",
    ]


def test_day_before_live_shard_is_read_from_preferred_shard(events):
    expected = ["final 2", "intraday 3", "other intraday 1", "other intraday 2"]
    assert values(shards.get_live_and_previous_shards(events), "event_name") == expected
    recent_events = shards.filter_recent_shards(events, 4)
    assert (
        values(shards.get_live_and_previous_shards(recent_events), "event_name")
        == expected
    )
