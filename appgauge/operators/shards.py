"""Select the daily shards and rows of the event log to include in a report.

A day's events first arrive in an *intraday* shard. About two days later its *final* shard lands,
and for a while both exist. Shards are selected before any other filter, so that a final shard
containing only robot traffic still supersedes its intraday shard.

Selections that depend on which shards exist look them up first, reading three columns. A small
result becomes a literal filter, which enables partition pruning; a large one becomes a join.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lit,
    when,
)

from appgauge.execution import broadcast_if_small, collect_if_small
from appgauge.functions.columns import any_of, holds, alias_columns
from appgauge.settings import DayRange

SHARD_KEY = ("app", "table_date", "is_intraday")
MAX_LITERAL_SHARDS = 1_000


def is_human() -> Column:
    """Return a predicate that excludes app store test robots, which have no country."""
    return col("country") != ""


def exclude_robots(events: DataFrame) -> DataFrame:
    return events.filter(is_human())


def filter_events_with_user(events: DataFrame) -> DataFrame:
    """Return events with a non-null user ID."""
    return events.filter("user_pseudo_id IS NOT NULL")


def filter_by_event_names(events: DataFrame, *names: str) -> DataFrame:
    return events.filter(col("event_name").isin(*names))


def filter_final_shards(events: DataFrame) -> DataFrame:
    return events.filter("NOT is_intraday")


def filter_intraday_shards(events: DataFrame) -> DataFrame:
    return events.filter("is_intraday")


def settled(events: DataFrame, dates: DayRange | None = None) -> DataFrame:
    """Return non-robot events from final shards, optionally within ``dates``. Used by most reports."""
    final_events = exclude_robots(filter_final_shards(events))
    return final_events.filter(dates.holds("table_date")) if dates else final_events


def with_superseded(events: DataFrame) -> DataFrame:
    """Add ``superseded``, true for rows of an intraday shard whose final shard exists.

    Only the few dates that still have an intraday shard are scanned for final shards.
    """
    if "superseded" in events.columns:
        return events
    intraday_dates = (
        filter_intraday_shards(events).select("table_date").distinct().collect()
    )
    has_intraday = col("table_date").isin([day for (day,) in intraday_dates])
    return _flag_superseded(events, filter_final_shards(events).filter(has_intraday))


def _flag_superseded(events: DataFrame, final_events: DataFrame) -> DataFrame:
    final_shards = final_events.select("app", "table_date").distinct()
    app_filters = _build_app_filters_by_date(final_shards)
    if app_filters is None:
        final_lookup = broadcast_if_small(
            final_shards.withColumn("has_final", lit(True))
        )
        events = events.join(final_lookup, ["app", "table_date"], "left")
        has_final = holds(col("has_final"))
    else:
        has_final = any_of(
            (col("table_date") == day) & app_filter for day, app_filter in app_filters
        )
    return events.withColumn("superseded", col("is_intraday") & has_final).drop(
        "has_final"
    )


def select_preferred_shards(
    events: DataFrame, dates: DayRange | None = None
) -> DataFrame:
    """Select the final shard for each app and date, falling back to the intraday shard."""
    if dates:
        events = events.filter(dates.holds("table_date"))
    return with_superseded(events).filter("NOT superseded")


def get_shard_date_range(*scan_ranges: DayRange) -> DayRange:
    """Return the shard dates to read, starting a day early for exports in other time zones."""
    return DayRange(
        min(s.start for s in scan_ranges) - timedelta(1),
        max(s.end for s in scan_ranges),
    )


def is_in_scan_range(days: DayRange) -> Column:
    """Return whether a scan of the given event days includes the row."""
    return get_shard_date_range(days).holds("table_date") & days.holds("event_day")


def filter_by_event_days(events: DataFrame, *scan_ranges: DayRange) -> DataFrame:
    """Return events for the given business days from the preferred shards.

    Multiple ranges represent successive job runs, each overwriting history from the start of its
    range onward. Each day keeps the rows read by the last run that covered it.
    """
    range_filters = []
    for index, days in enumerate(scan_ranges):
        effective_end = min(
            [
                days.end,
                *(later.start - timedelta(1) for later in scan_ranges[index + 1 :]),
            ]
        )
        range_filters.append(
            get_shard_date_range(days).holds("table_date")
            & DayRange(days.start, effective_end).holds("event_day")
        )
    return select_preferred_shards(events, get_shard_date_range(*scan_ranges)).filter(
        any_of(range_filters)
    )


def filter_recent_shards(
    events: DataFrame, lookback_days: int, all_intraday: bool = False
) -> DataFrame:
    """Return final and intraday shards for each app's live date and the previous ``lookback_days``.

    The live date, added as ``live_date``, is the date of the app's latest intraday shard; apps
    without one are excluded. With ``all_intraday``, older intraday shards are also included.
    """
    live_dates = (
        filter_intraday_shards(events)
        .groupBy("app")
        .agg(F.max("table_date").alias("live_date"))
    )
    app_filters = _build_app_filters_by_date(live_dates)
    if app_filters is None:
        events = events.join(broadcast_if_small(live_dates), "app")
        in_lookback = datediff("live_date", "table_date").between(0, lookback_days)
    else:
        date_cases = [when(app_filter, day) for day, app_filter in app_filters]
        events = events.withColumn(
            "live_date", coalesce(*date_cases, lit(None).cast("date"))
        )
        in_lookback = any_of(
            DayRange.ending(day, lookback_days + 1).holds("table_date") & app_filter
            for day, app_filter in app_filters
        )
    return events.filter(
        in_lookback | col("is_intraday") if all_intraday else in_lookback
    )


def get_live_shard(events: DataFrame) -> DataFrame:
    """Return only each app's latest intraday shard, which holds the day in progress."""
    return _filter_live_lookback(events, 0).filter("is_intraday")


def get_live_and_previous_shards(events: DataFrame) -> DataFrame:
    """Return each app's latest intraday shard and the previous date's preferred shard."""
    recent_events = _filter_live_lookback(events, 1)
    shards = _flag_superseded(recent_events, filter_final_shards(recent_events))
    return shards.filter("IF(table_date = live_date, is_intraday, NOT superseded)")


def _filter_live_lookback(events: DataFrame, lookback_days: int) -> DataFrame:
    if "live_date" not in events.columns:
        return filter_recent_shards(events, lookback_days)
    return events.filter(datediff("live_date", "table_date").between(0, lookback_days))


def _build_app_filters_by_date(
    shards: DataFrame,
) -> Sequence[tuple[date, Column]] | None:
    """Convert (app, date) rows to (date, app predicate) pairs, or None if too many to collect."""
    rows = collect_if_small(shards, MAX_LITERAL_SHARDS)
    if rows is None:
        return None
    apps_by_date = defaultdict(list)
    for app, day in sorted(rows):
        apps_by_date[day].append(app)
    return [(day, col("app").isin(apps)) for day, apps in sorted(apps_by_date.items())]


def build_shard_inventory(events: DataFrame) -> DataFrame:
    """List each shard with its event and user counts, last event time and superseded flag."""
    shards = events.groupBy(*SHARD_KEY).agg(
        *alias_columns(
            events=count("*"),
            users=count_distinct("user_pseudo_id"),
            last_ts=F.max("event_timestamp"),
        )
    )
    app_window = Window.partitionBy("app")
    same_date_window = app_window.orderBy("table_date").rangeBetween(
        Window.currentRow, Window.currentRow
    )
    return shards.select(
        "*",
        *alias_columns(
            superseded=col("is_intraday")
            & ~F.min("is_intraday").over(same_date_window),
            latest_final=F.max(when(~col("is_intraday"), col("table_date"))).over(
                app_window
            ),
        ),
    )


def count_robot_traffic(events: DataFrame) -> DataFrame:
    """Count each shard's total ``events`` and those sent by app store test ``robots``."""
    return events.groupBy(*SHARD_KEY).agg(
        *alias_columns(events=count("*"), robots=count_if(~holds(is_human())))
    )
