"""Flatten raw events into the typed event log used by all operators."""

from __future__ import annotations

from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame

from appgauge.functions import params
from appgauge.functions.clock import to_local_date
from appgauge.functions.columns import alias_without_pushdown, alias_columns

# Event parameter keys that apps use for the product ID of a purchase.
PRODUCT_KEYS = ("sku", "product_id", "id")

_ENVELOPE_COLUMNS = (
    "app",
    "table_date",
    "is_intraday",
    "user_pseudo_id",
    "event_name",
    "event_timestamp",
    "event_date",
    "event_params",
    "user_properties",
)


def flatten_events(raw_events: DataFrame, zone: str) -> DataFrame:
    """Flatten nested dimensions and derive the event and first-touch dates in time zone ``zone``."""
    return raw_events.select(
        *_ENVELOPE_COLUMNS,
        *_build_dimension_columns(raw_events.sparkSession.sparkContext, zone),
    )


def with_parameters(events: DataFrame) -> DataFrame:
    """Add a typed column for each parameter shared across apps.

    Spark prunes unused columns, so a query that selects none of these never reads the parameter
    arrays, which account for most of the data size.
    """
    return events.select(
        "*", *_build_parameter_columns(events.sparkSession.sparkContext)
    )


def normalize_events(events: DataFrame, zone: str) -> DataFrame:
    """Convert exported events, batch or streaming, to the schema that the operators expect.

    Events that are already normalized are returned unchanged.
    """
    return (
        events
        if "event_day" in events.columns
        else with_parameters(flatten_events(events, zone))
    )


def extract_typed_parameters(events: DataFrame) -> DataFrame:
    """Build a flat table for ad-hoc analysis, resolving parameters whose value field varies by app."""
    text_keys = ("step", "granted")
    integer_keys = ("level", "stage", "balance")
    events, resolved = params.resolve_params(
        events.drop(*integer_keys), *text_keys, *integer_keys, "value", *PRODUCT_KEYS
    )
    # Use two projections to keep each one's generated code small enough for the JVM to compile.
    integer_columns = alias_without_pushdown(
        **{key: params.as_integer(resolved[key]) for key in integer_keys}
    )
    return events.select("*", integer_columns).select(
        "app",
        "user_pseudo_id",
        "event_timestamp",
        "event_name",
        "session_id",
        *(params.as_text(resolved[key]).alias(key) for key in text_keys),
        *integer_keys,
        params.as_amount(resolved["value"]).alias("amount"),
        params.first_string(*map(resolved.get, PRODUCT_KEYS)).alias("sku"),
        "apk_cert",
    )


# Building these expressions takes hundreds of JVM calls, so cache them per SparkContext.
@lru_cache(maxsize=4)
def _build_dimension_columns(context: SparkContext, zone: str) -> list[Column]:
    return alias_columns(
        event_day=to_local_date("event_timestamp", zone),
        first_touch_day=to_local_date("user_first_touch_timestamp", zone),
        country="geo.country",
        version="app_info.version",
        install_source="app_info.install_source",
        device_model="device.mobile_model_name",
        os_version="device.operating_system_version",
    )


@lru_cache(maxsize=1)
def _build_parameter_columns(context: SparkContext) -> list[Column]:
    return alias_columns(
        session_id=params.int_value("ga_session_id"),
        engagement_ms=params.int_value("engagement_time_msec"),
        secs_since_install=params.int_value("secs_since_install"),
        apk_cert=params.user_property("apk_cert"),
        step=params.string_value("step"),
        level=params.int_value("level"),
        rebirth=params.int_value("rebirth"),
        world=params.int_value("world"),
        pct=params.int_value("pct"),
        deci=params.int_value("deci"),
        days_since_enter=params.int_value("days_since_enter"),
        method=params.string_value("method"),
        placement=params.string_value("placement"),
        result=params.string_value("result"),
        reason=params.string_value("reason"),
        product_id=params.string_value("product_id"),
        currency=params.string_value("currency"),
        granted=params.as_flag("granted"),
    )
