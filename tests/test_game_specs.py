"""Tests for widgets built from a game spec against hand-computed values."""

import json

import pytest
from pyspark.sql.functions import col

from appgauge import Store
from appgauge.functions.ladder import StageFunnel
from appgauge.jobs import game_specs
from appgauge.operators.validation import InvalidInputError
from appgauge.settings import DEMO_SETTINGS
from appgauge.sources.game_specs import create_games_df
from tests.builders import (
    read_documents,
    event,
    make_event_log,
    march_date,
    read_section_rows,
    tables,
    values,
)


def ending(result, **extra_params):
    required_params = {"result": result} | extra_params
    filters = [
        {"param": key, "accept": [value]} for key, value in required_params.items()
    ]
    return {"event": "level_end", "filters": filters}


LEVELS = {
    "kind": "levels",
    "param": "level",
    "max_level": 9,
    "start": {"event": "level_start"},
    "clear": ending("win"),
    "fail": ending("lose"),
}
STEPS = [
    {"prefix": "tut_"},
    {"event": "ad", "side": True},
    ending("win"),
    {"prefix": "%"},
]
WIDGETS = [
    {"kind": "funnel", "steps": STEPS},
    LEVELS,
    {"kind": "ladder", "steps": STEPS},
    LEVELS | {"title": "Hard mode", "start": None, "clear": ending("win", hard=1)},
    {"kind": "breakdown", "event": "level_end", "param": "result"},
    {"kind": "maxval", "event": "level_start", "param": "level"},
]


def gameplay_event(name, user, touch=march_date(1), **params):
    return event(name, user, touch=touch, **params)


EVENTS = [
    gameplay_event("tut_begin", "ann"),
    gameplay_event("tut_done", "ann"),
    gameplay_event("tutor", "cat"),
    gameplay_event("first_open", "dan"),
    gameplay_event("ad", "ann"),
    *[
        gameplay_event("level_start", "ann", level=1),
        gameplay_event("level_end", "ann", level=1, result="lose"),
    ]
    * 2,
    gameplay_event("level_start", "bob", level=3),
    gameplay_event("level_end", "bob", level="3", result="win", hard=1.0),
    gameplay_event("level_end", "bob", level=3, result="WIN"),
    gameplay_event("level_start", "bob", level=10),
    gameplay_event(
        "level_end", "veteran", touch=march_date(-60), level=1, result="win"
    ),
    gameplay_event("level_end", None, level=1, result="lose"),
    gameplay_event(
        "tut_begin", "in", touch=march_date(18), at=march_date(18), app="short"
    ),
    gameplay_event(
        "tut_begin", "too old", touch=march_date(17), at=march_date(18), app="short"
    ),
    gameplay_event(
        "tut_begin", "too early", touch=march_date(18), at=march_date(17), app="short"
    ),
]


def publish(store, spec_dir, **games):
    (spec_dir / "games.json").write_text(json.dumps({"games": games}))
    inputs = tables(store.spark, app_events=EVENTS)
    return game_specs.publish_game_specs(
        store, inputs, DEMO_SETTINGS, str(spec_dir / "games.json")
    )


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory):
    spec_dir = tmp_path_factory.mktemp("specs")
    store = Store(spark, spec_dir / "store")
    short_window_spec = {"days": 2, "widgets": WIDGETS[:1]}
    assert not publish(
        store,
        spec_dir,
        harbor={"widgets": WIDGETS},
        short=short_window_spec,
        silent=short_window_spec,
    )
    return store


def read_widgets(store, app="harbor"):
    return read_documents(store, game_specs.DOCUMENTS)[app]["widgets"]


def select_fields(rows, *keys):
    return [tuple(row[key] for key in keys) for row in rows]


def test_widgets_preserve_spec_order(published):
    widgets = read_widgets(published)
    assert select_fields(widgets, "kind", "base") == [
        (widget["kind"], 3) for widget in WIDGETS
    ]
    result_counts = select_fields(widgets[4]["values"], "param_value", "events")
    assert result_counts == [("lose", 3), ("win", 2), ("WIN", 1)]
    document = read_documents(published, game_specs.DOCUMENTS)["harbor"]
    assert select_fields(
        read_section_rows(published, document, "max_values"), "max_value"
    ) == [(1,), (10,)]


def test_param_filter_distinguishes_level_clears_from_failures(published):
    _, levels, _, hard_mode, *_ = read_widgets(published)
    fields = ("level", "starters", "attempts", "clearers", "fails")
    assert select_fields(levels["levels"], *fields) == [
        (1, 1, 2, 1, 3),
        (3, 1, 1, 1, 0),
    ]
    assert select_fields(levels["reach"], "level", "reached") == [
        (1, 2),
        (2, 1),
        (3, 1),
    ]
    assert select_fields(hard_mode["levels"], "level", "clearers") == [(1, 0), (3, 1)]


def test_prefixes_match_literally_and_only_ladder_widget_infers_steps(published):
    funnel, _, ladder, *_ = read_widgets(published)
    assert select_fields(funnel["steps"], "users", "drop_rate") == [
        (1, None),
        (1, None),
        (1, 0),
        (0, 1),
    ]
    expected = [(2, 1, 1), (1, 1, None), (1, 1, 1), (0, 0, 0)]
    assert select_fields(ladder["steps"], "users", "recorded", "stopped") == expected


def test_lookback_window_is_configurable_per_game(published):
    documents = read_documents(published, game_specs.DOCUMENTS).values()
    assert sorted(select_fields(documents, "app", "status", "window_start")) == [
        ("harbor", "ok", "2025-02-18"),
        ("short", "ok", "2025-03-18"),
        ("silent", "no_data", "2025-03-18"),
    ]
    assert read_widgets(published, "short")[0]["steps"][0]["users"] == 1


def test_invalid_spec_preserves_previously_published_widgets(published, tmp_path):
    widgets_before = read_widgets(published)
    item_count_before = published.read(game_specs.ITEMS).count()
    short_window_spec = {"days": 2, "title": "Renamed", "widgets": WIDGETS[:1]}
    failures = publish(
        published,
        tmp_path,
        harbor={"widgets": [{"kind": "pie"}]},
        short=short_window_spec,
    )
    assert list(failures) == ["harbor"]
    assert (read_widgets(published), published.read(game_specs.ITEMS).count()) == (
        widgets_before,
        item_count_before,
    )
    assert (
        read_documents(published, game_specs.DOCUMENTS)["short"]["title"] == "Renamed"
    )


@pytest.mark.parametrize(
    ("spec", "complaint"),
    [
        ({"days": "7"}, "game.days must be of type integer"),
        ({"days": -1}, "game.days must be from 0"),
        (
            {"widgets": [LEVELS | {"fail": {"filter": []}}]},
            "fail has the unknown key filter",
        ),
        (
            {"widgets": [LEVELS | {"fail": {"event": "a", "prefix": ""}}]},
            "both an event and a",
        ),
    ],
)
def test_invalid_spec_raises_descriptive_error(spark, spec, complaint):
    with pytest.raises(InvalidInputError, match=complaint):
        create_games_df(spark, {"game": spec})


def test_funnel_stage_can_match_event_name_prefix(spark):
    funnel = StageFunnel.declared([{"prefix": "tut_"}, ending("win")])
    masks = (
        make_event_log(spark, EVENTS)
        .withColumn("mask", funnel.logged_by_event())
        .filter(col("mask") > 0)
    )
    expected = {("tut_begin", 1), ("tut_done", 1), ("level_end", 2)}
    assert set(values(masks, "event_name", "mask")) == expected
