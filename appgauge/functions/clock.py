"""Business date and time expressions, independent of the Spark session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    lit,
    lpad,
    pmod,
    timestamp_micros,
    try_multiply,
    unix_seconds,
    when,
)

from appgauge.functions.columns import ColumnOrName, column

# Durations in microseconds, the unit of event timestamps.
MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE

_SECONDS_PER_DAY = 86_400


def _local_seconds(micros: ColumnOrName, time_zone: str) -> Column:
    return unix_seconds(from_utc_timestamp(timestamp_micros(micros), time_zone))


def to_local_date(micros: ColumnOrName, time_zone: str) -> Column:
    """Convert epoch microseconds to a date in ``time_zone``."""
    epoch_days = floor(_local_seconds(micros, time_zone) / _SECONDS_PER_DAY)
    return date_from_unix_date(epoch_days.cast("int"))


def to_local_time(micros: ColumnOrName, time_zone: str) -> Column:
    """Format epoch microseconds as ``HH:mm`` in ``time_zone``."""
    minute_of_day = floor(
        pmod(_local_seconds(micros, time_zone), _SECONDS_PER_DAY) / 60
    )
    parts = (floor(minute_of_day / 60), minute_of_day % 60)
    return concat_ws(":", *(lpad(part.cast("string"), 2, "0") for part in parts))


def to_micros(epoch: ColumnOrName, unit: int) -> Column:
    """Convert an epoch time from ``unit`` to microseconds, returning null on overflow."""
    return try_multiply(epoch, lit(unit))


def parse_iso_day(text: ColumnOrName) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, returning null for other formats or invalid dates."""
    text = column(text)
    return when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def parse_compact_day(text: ColumnOrName) -> Column:
    """Parse a strict ``yyyyMMdd`` date, returning null for other formats or invalid dates."""
    text = column(text)
    iso_text = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(text.rlike(r"\A(?!0000)[0-9]{8}\z"), iso_text.try_cast("date"))
