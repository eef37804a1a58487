"""Tests for column expressions and settings against hand-computed values."""

import json
from dataclasses import replace
from datetime import UTC, date, datetime
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from appgauge import Settings
from appgauge.functions import clock, numbers, params, text
from appgauge.functions.ladder import DEFAULT_FUNNEL, StageFunnel, Stage
from appgauge.operators.user_facts import bit_or_fact, compute_user_facts
from appgauge.settings import DEMO_SETTINGS
from tests.builders import (
    event,
    key_values,
    make_event_log,
    micros,
    order_number,
    values,
)

NAN, INF = float("nan"), float("inf")


def assert_maps(spark, expression, cases):
    inputs, expected = zip(*cases, strict=True)
    rows = (
        spark.createDataFrame(pa.table({"x": inputs}))
        .select(expression(col("x")))
        .collect()
    )
    assert [value for (value,) in rows] == list(expected)


def read_parameter(spark, extractor, inputs):
    events = make_event_log(spark, [event(key=value) for value in inputs])
    return [value for (value,) in events.select(extractor("key")).collect()]


def test_as_text_formats_numbers_in_shortest_plain_notation(spark):
    inputs = ["", 7, 3.0, -0.0, 2.5, 1e21, 1.5e-7, NAN, {"float_value": 1.0}]
    expected = ["", "7", "3", "0", "2.5", "1" + "0" * 21, "0.00000015", None, None]
    assert read_parameter(spark, params.as_text, inputs) == expected


def test_as_integer_rounds_half_away_from_zero_and_rejects_invalid_values(spark):
    inputs = [2.5, -2.5, "+4", " 4", "4\n", "4.0", "9" * 19, 2.0**63, INF]
    assert read_parameter(spark, params.as_integer, inputs) == [3, -3, 4] + [None] * 6


def test_as_amount_prefers_double_then_float_then_int(spark):
    inputs = [
        {"double_value": 1.5, "int_value": 9},
        {"double_value": NAN, "float_value": 2.5},
        3,
        "4",
    ]
    assert read_parameter(spark, params.as_amount, inputs) == [1.5, 2.5, 3.0, None]


def test_duplicate_param_key_uses_first_entry_even_if_value_is_null(spark):
    param_arrays = [
        [None, *key_values(key=1), *key_values(key=2)],
        [{"key": "key"}, *key_values(key=2)],
        None,
    ]
    events = make_event_log(
        spark, [{**event(), "event_params": entries} for entries in param_arrays]
    )
    assert [row[0] for row in events.select(params.int_value("key")).collect()] == [
        1,
        None,
        None,
    ]


def test_business_date_rolls_over_at_local_midnight(spark):
    midnight = micros(datetime(2025, 3, 9, 15, tzinfo=UTC))
    before_1970 = -9 * clock.HOUR - 1
    date_cases = [(midnight - 1, date(2025, 3, 9)), (midnight, date(2025, 3, 10))]
    assert_maps(
        spark,
        lambda x: clock.to_local_date(x, "+09:00"),
        [*date_cases, (before_1970, date(1969, 12, 31))],
    )
    assert_maps(
        spark,
        lambda x: clock.to_local_time(x, "+09:00"),
        [(midnight - 1, "23:59"), (midnight, "00:00")],
    )


def test_named_time_zones_follow_daylight_saving(spark):
    cases = [
        (micros(datetime(2025, month, 1, 12, tzinfo=UTC)), time)
        for month, time in ((1, "13:00"), (7, "14:00"))
    ]
    assert_maps(spark, lambda x: clock.to_local_time(x, "Europe/Berlin"), cases)


def test_date_parsing_rejects_invalid_and_malformed_dates(spark):
    invalid_dates = [
        "2025-02-30",
        "2025-3-01",
        "2025-03-01 ",
        "2025-03-01\n",
        "0000-01-01",
        "20250301",
    ]
    assert_maps(
        spark,
        clock.parse_iso_day,
        [("2024-02-29", date(2024, 2, 29)), *((raw, None) for raw in invalid_dates)],
    )
    assert_maps(
        spark,
        clock.parse_compact_day,
        [("20250301", date(2025, 3, 1)), ("20251301", None)],
    )


def test_money_rounds_half_to_even(spark):
    valid_cases = [
        ("2.675", "2.68"),
        ("2.665", "2.66"),
        ("2.6651", "2.67"),
        ("-0.005", "0.00"),
        ("+5", "5.00"),
    ]
    invalid_cases = [(raw, None) for raw in ("1e3", "1,000", "", "9" * 17)]
    assert_maps(
        spark,
        numbers.parse_money,
        [(raw, Decimal(rounded)) for raw, rounded in valid_cases] + invalid_cases,
    )
    assert_maps(
        spark,
        numbers.round_half_even,
        [(0.5, 0), (1.5, 2), (-2.5, -2), (NAN, None), (1e30, None)],
    )


def test_build_number_extracts_first_v_prefixed_number(spark):
    assert_maps(
        spark,
        text.build_number,
        [("1.0 (v118)", 118), ("dev v7 v300", 7), ("V9", -1), (None, -1)],
    )


def test_order_number_validation_requires_full_match(spark):
    valid = order_number(1)
    invalid = [
        f"{valid}..",
        f"{valid}\n",
        f" {valid}",
        valid.lower(),
        valid[:-1] + "٣",
        None,
    ]
    assert_maps(
        spark,
        text.is_order_number,
        [(valid, True), (f"{valid}..12", True), *((raw, False) for raw in invalid)],
    )


def test_stage_mask_sets_one_bit_per_logged_stage(spark):
    step_events = [
        event("onb_step", step=name)
        for name in [*DEFAULT_FUNNEL.names[:15], "first_finance"]
    ]
    wrong_type_events = [
        event("onb_step", "bob", step="class2"),
        event("onb_step", "bob", step="first_ad"),
    ]
    class_and_ad_events = [
        event("class_up", "cy", level=3),
        event("ad_impression", "cy", result="earned"),
    ]
    users = compute_user_facts(
        make_event_log(spark, step_events + wrong_type_events + class_and_ad_events),
        "stage_mask",
    )
    assert values(
        users.withColumn("far", DEFAULT_FUNNEL.furthest("stage_mask")),
        "user_pseudo_id",
        "stage_mask",
        "far",
    ) == [
        ("ann", 2**15 - 1 + 2**24, 14),
        ("bob", 0, -1),
        ("cy", 2**16 + 2**17 + 2**25, 17),
    ]


def test_stage_mask_supports_custom_funnel(spark):
    funnel = StageFunnel(tuple(Stage(f"s{index}") for index in range(40)))
    events = make_event_log(spark, [event("onb_step", step="s39")])
    users = compute_user_facts(events, stage_mask=bit_or_fact(funnel.logged_by_event()))
    assert users.select("stage_mask", funnel.furthest("stage_mask")).first() == (
        2**39,
        39,
    )


def test_today_uses_business_time_zone():
    settings = replace(DEMO_SETTINGS, now=datetime(2025, 3, 20, 15, tzinfo=UTC))
    assert settings.today == date(2025, 3, 21)
    assert replace(settings, zone="America/New_York").today == date(2025, 3, 20)
    with pytest.raises(ValueError, match="time zone"):
        replace(DEMO_SETTINGS, now=datetime(2025, 3, 20))


def test_settings_load_from_file(tmp_path):
    path = tmp_path / "settings.json"
    path.write_text(
        json.dumps(
            {"primary_app": "a", "test_models": ["m"], "roi_start": "2025-01-05"}
        )
    )
    expected = Settings(
        DEMO_SETTINGS.now, "a", test_models=("m",), roi_start=date(2025, 1, 5)
    )
    assert Settings.from_file(str(path), DEMO_SETTINGS.now) == expected
