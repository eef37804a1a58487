"""User feedback volume metrics, based on document timestamps. Feedback text is never read."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, unix_date, when

from appgauge.functions.clock import SECOND, to_local_date, to_micros
from appgauge.functions.columns import alias_columns
from appgauge.functions.numbers import zero_if_null
from appgauge.operators.registry import get_listed_apps
from appgauge.settings import DayRange

TRAILING_DAYS = (7, 30)


def parse_feedback_dates(docs: DataFrame, time_zone: str) -> DataFrame:
    """Derive ``created`` (epoch seconds) and local ``day``, dropping rows without a valid timestamp."""
    integer_value = col("created_unix.integer_value")
    double_value = col("created_unix.double_value")
    created = coalesce(integer_value, double_value.try_cast("bigint"))
    return docs.select(
        "doc_name",
        "app",
        *alias_columns(
            created=created, day=to_local_date(to_micros(created, SECOND), time_zone)
        ),
    ).filter("created > 0 AND day IS NOT NULL")


def daily_feedback(feedback: DataFrame) -> DataFrame:
    """Return the document count and latest timestamp per app and day.

    ``feedback`` is the output of `parse_feedback_dates`.
    """
    return feedback.groupBy("app", "day").agg(
        *alias_columns(docs=count("*"), last_unix=F.max("created"))
    )


def add_counts(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Merge two `daily_feedback` aggregates. The inputs must cover disjoint sets of documents."""
    grouped = stored.unionByName(fresh).groupBy("app", "day")
    return grouped.agg(*alias_columns(docs=F.sum("docs"), last_unix=F.max("last_unix")))


def with_trailing_totals(daily: DataFrame) -> DataFrame:
    """Add per-app rolling document counts over the 7 and 30 calendar days ending on each day."""
    day_window = Window.partitionBy("app").orderBy(unix_date("day"))
    return daily.withColumns(
        {
            f"docs_{days}d": F.sum("docs").over(day_window.rangeBetween(1 - days, 0))
            for days in TRAILING_DAYS
        }
    )


def feedback_summary(daily: DataFrame, registry: DataFrame, today: date) -> DataFrame:
    """Return today's and trailing document counts, plus the latest timestamp, per listed app."""
    periods = {"docs_today": 1, **{f"docs_{days}d": days for days in TRAILING_DAYS}}
    totals = (
        zero_if_null(
            F.sum(when(DayRange.ending(today, days).holds("day"), col("docs")))
        ).alias(name)
        for name, days in periods.items()
    )
    return (
        get_listed_apps(registry)
        .join(daily, "app", "left")
        .groupBy("app")
        .agg(*totals, F.max("last_unix").alias("last_unix"))
    )
