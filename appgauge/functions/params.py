"""Typed accessors for an event's array of key-value parameters.

Each value has four fields (string, int, float, double), and apps may use different fields for the
same key. For duplicate keys, the first entry is used. Lookups use the array position rather than a
lambda or an explode, so they stay in codegen and Parquet decodes only the requested fields.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, coalesce, col, lit

from appgauge.functions.columns import alias_without_pushdown, lookup
from appgauge.functions.numbers import finite_or_null, parse_integer, round_half_away


class ResolvedParam(NamedTuple):
    """A parameter extracted into a column by `resolve_params`, usable in place of a key."""

    column: str


Key = Column | str | ResolvedParam

# A number format that fits every fractional digit of a double without scientific notation.
_PLAIN_NUMBER_FORMAT = "0." + "#" * 340


def resolve_params(
    events_df: DataFrame, *keys: str
) -> tuple[DataFrame, dict[str, ResolvedParam]]:
    """Extract each parameter into a column once, for projections that read many value fields.

    Repeating the lookup per field would make the generated code too large for the JVM to compile.
    """
    resolved = {key: ResolvedParam(f"found_{key}") for key in keys}
    names = col("event_params.key")
    entries = col("event_params")
    values = {
        param.column: lookup(names, entries, key)["value"]
        for key, param in resolved.items()
    }
    return events_df.select("*", alias_without_pushdown(**values)), resolved


def _get_value_field(key: Key, field: str, source_col: str = "event_params") -> Column:
    if isinstance(key, ResolvedParam):
        return col(f"{key.column}.{field}")
    return lookup(col(f"{source_col}.key"), col(f"{source_col}.value.{field}"), key)


def string_value(key: Key) -> Column:
    return _get_value_field(key, "string_value")


def int_value(key: Key) -> Column:
    return _get_value_field(key, "int_value")


def first_string(*keys: Key) -> Column:
    """Return the first non-null string value among ``keys``, since key names vary across apps."""
    return coalesce(*map(string_value, keys))


def user_property(key: Key) -> Column:
    """Return the string value of a user property."""
    return _get_value_field(key, "string_value", "user_properties")


def as_flag(key: Key) -> Column:
    """Return a boolean parameter as raw text. Apps send ``true``/``false`` or ``1``/``0``."""
    return coalesce(string_value(key), int_value(key).cast("string"))


def as_text(key: Key) -> Column:
    """Coalesce the string, int and double values to text in shortest plain form (3.0 is ``3``)."""
    # Adding zero normalizes -0.0 to 0.0.
    number = finite_or_null(_get_value_field(key, "double_value")) + 0.0
    return coalesce(
        as_flag(key), call_function("format_number", number, lit(_PLAIN_NUMBER_FORMAT))
    )


def as_count(key: Key) -> Column:
    """Return the int value, falling back to the double rounded half away from zero."""
    return coalesce(
        int_value(key), round_half_away(_get_value_field(key, "double_value"))
    )


def as_integer(key: Key) -> Column:
    """Return `as_count`, falling back to the string parsed as an optionally signed integer."""
    return coalesce(as_count(key), parse_integer(string_value(key)))


def as_amount(key: Key) -> Column:
    """Return the first finite value among the double, float and int fields."""
    return coalesce(
        finite_or_null(_get_value_field(key, "double_value")),
        finite_or_null(_get_value_field(key, "float_value")),
        int_value(key).cast("double"),
    )
