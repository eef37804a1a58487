"""Track each new user's activity during their first 48 hours.

Spark's state store holds one timer per recent sign-up. When it fires, the user is published as
settled and evicted from state; late events look up the start time in the output table.

A user's events can arrive before their ``first_open``, and an earlier ``first_open`` can arrive at
any time and shift the tracking window back. For a cloned user id, that event history is too large
for a single state value, so it is stored in files partitioned by day. Each micro-batch reads only
the days of the affected sign-ups and overwrites only their output partitions.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    floor,
    isnull,
    sequence,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from appgauge.execution import broadcast_if_small, run_concurrently, materialize
from appgauge.functions.clock import HOUR
from appgauge.functions.columns import ColumnOrName, alias_columns
from appgauge.functions.ladder import StageFunnel
from appgauge.functions.numbers import bounded_sum, zero_if_null
from appgauge.operators.shaping import union_all
from appgauge.operators.shards import filter_events_with_user, exclude_robots
from appgauge.operators.skew import salted_join
from appgauge.operators.user_facts import USER_KEY, is_event, value_on_event
from appgauge.settings import Settings
from appgauge.sinks.store import Store, Table, Write
from appgauge.sources import schemas
from appgauge.sources.events import normalize_events
from appgauge.streaming.arrivals import FileStreamSource
from appgauge.streaming.evidence import EvidenceLog, utc_day
from appgauge.streaming.timers import (
    Progress,
    fixed_duration_timers,
    start_timer_stream,
)

TRACKED_HOURS = 48
RETURN_HOURS = 24

# A user is ``settled`` once stream time reaches the end of their 48-hour tracking window.
SIGNUPS = Table(
    "live_signups",
    """app string, user_pseudo_id string, t0 bigint, stage_mask bigint, far int, engaged_ms bigint,
    returned boolean, settled boolean, install_day date""",
    partition="install_day",
    prunable=True,
)
HISTORY_FOLDER = "live_signup_evidence"

_HISTORY_COLUMNS = (
    *USER_KEY,
    "day",
    "event_name",
    "first_ts",
    "last_ts",
    "stages",
    "engagement_ms",
)


def stream_signup_tracker(
    store: Store, events: FileStreamSource, settings: Settings, every: str | None = None
) -> StreamingQuery:
    """Start a query that upserts each sign-up's funnel stages, engagement and next-day return."""
    event_log = normalize_events(
        events.read(store.spark, schemas.APP_EVENTS), settings.zone
    )
    user_events = filter_events_with_user(exclude_robots(event_log))
    stages = settings.ladder.logged_by_event().alias("stages")
    activity = user_events.select(
        *USER_KEY, "event_timestamp", "event_name", "engagement_ms", stages
    )
    timers = fixed_duration_timers(
        activity, USER_KEY, is_event("first_open"), TRACKED_HOURS * HOUR
    )
    process_batch = partial(_process_batch, store, settings.ladder)
    return start_timer_stream(
        union_all([activity, timers]), store, SIGNUPS.name, process_batch, every
    )


def current_signups(store: Store, settings: Settings) -> DataFrame:
    """Return each sign-up's latest state, flagged ``mature`` once its tracking window has ended."""
    is_mature = col("t0") <= settings.micros(hours_ago=TRACKED_HOURS)
    return (
        store.read(SIGNUPS)
        .drop("settled", "install_day")
        .withColumn("mature", is_mature)
    )


def _tracking_window_end() -> Column:
    return col("t0") + TRACKED_HOURS * HOUR


def _process_batch(
    store: Store, ladder: StageFunnel, batch: DataFrame, progress: Progress
) -> tuple[list[Write], Progress]:
    history = EvidenceLog(store, HISTORY_FOLDER)
    compacted = materialize(_folded(batch))
    row_count, max_event_time = compacted.agg(count("*"), F.max("last_ts")).first()
    if not row_count:
        return [], progress
    progress = progress.advanced(max_event_time)
    is_expired = progress.has_passed("t0", TRACKED_HOURS * HOUR)
    start_times = _resolve_start_times(store, compacted)
    # A start time can only move earlier, so events past the current window end are safe to drop.
    events = compacted.filter("day IS NOT NULL").select(*_HISTORY_COLUMNS)
    relevant_events = materialize(
        _join_start_times(events, start_times, "left").filter(
            isnull("t0") | (col("first_ts") <= _tracking_window_end())
        )
    )
    signup_events = relevant_events.filter("t0 IS NOT NULL")
    affected_users = materialize(signup_events.select(*start_times.columns).distinct())
    newly_settled = start_times.filter(~col("settled") & is_expired)
    tracked_days, install_days, tracked_user_count = run_concurrently(
        store.spark,
        lambda: _collect_distinct_days(
            affected_users, sequence(utc_day("t0"), utc_day(_tracking_window_end()))
        ),
        lambda: _collect_distinct_days(
            affected_users.unionByName(newly_settled), "install_days"
        ),
        lambda: _count_tracked_users(store, start_times, is_expired),
    )
    # List the history files before appending: this batch's rows already have their start times.
    past_events = history.read(tracked_days, events.schema)
    history.append_unshuffled(relevant_events.select(*_HISTORY_COLUMNS))
    # If a user's start time moved earlier, their old row may be in another install-day partition.
    partitions = [day.isoformat() for day in install_days]
    users = store.read(SIGNUPS, partitions).drop("settled")
    if tracked_days:
        all_events = union_all(
            [
                signup_events,
                _join_start_times(past_events, affected_users.select(*USER_KEY, "t0")),
            ]
        )
        updated_users = _summarize(all_events, ladder)
        users = updated_users.unionByName(
            users.join(affected_users, list(USER_KEY), "anti")
        )
    write = SIGNUPS.replace(users.withColumn("settled", is_expired), partitions)
    return [write] if partitions else [], progress._replace(held=tracked_user_count)


def _join_start_times(
    events: DataFrame, start_times: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join start times, salting by hour to spread cloned ids but keep other users' rows together."""
    salted_events = events.withColumn("hour", floor(col("first_ts") / HOUR))
    return salted_join(salted_events, start_times, USER_KEY, "hour", how).drop("hour")


def _count_tracked_users(
    store: Store, start_times: DataFrame, is_expired: Column
) -> int:
    """Count users whose tracking window is still open after applying the batch's ``start_times``."""
    recent_signups = store.read(SIGNUPS).filter(~is_expired)
    by_user = union_all(
        df.select(*USER_KEY, "t0") for df in (recent_signups, start_times)
    ).groupBy(*USER_KEY)
    return by_user.agg(F.min("t0").alias("t0")).filter(~is_expired).count()


def _resolve_start_times(store: Store, compacted: DataFrame) -> DataFrame:
    """Return the earliest ``t0`` and all install days of batch users with a new or stored start."""
    batch_users = broadcast_if_small(compacted.select(*USER_KEY).distinct())
    stored_starts = (
        store.read(SIGNUPS)
        .select(*USER_KEY, "t0", "settled")
        .join(batch_users, list(USER_KEY), "semi")
    )
    new_starts = compacted.filter("opened IS NOT NULL").select(
        *USER_KEY, col("opened").alias("t0")
    )
    days = collect_set(utc_day("t0"))
    aggregations = alias_columns(
        t0=F.min("t0"), install_days=days, settled=F.max("settled")
    )
    return materialize(
        union_all([stored_starts, new_starts]).groupBy(*USER_KEY).agg(*aggregations)
    )


def _collect_distinct_days(users: DataFrame, days: ColumnOrName) -> list[date]:
    return [day for (day,) in users.select(explode(days)).distinct().collect()]


def _folded(batch: DataFrame) -> DataFrame:
    """Deduplicate events and collapse idle events into one row per user and day.

    An idle event has no funnel stage or engagement time, so it can only indicate a return. The
    first and last timestamps suffice: any 24-hour window that contains one of a day's events also
    contains its first or last. Timer rows have a null day.
    """
    event_time = col("event_timestamp")
    has_metrics = (col("stages") != 0) | col("engagement_ms").isNotNull()
    return (
        batch.groupBy(
            *USER_KEY,
            *alias_columns(
                day=utc_day(event_time),
                event_name=when(has_metrics, col("event_name")),
                moment=when(has_metrics, event_time),
            ),
        )
        .agg(
            *alias_columns(
                first_ts=F.min(event_time),
                last_ts=F.max(event_time),
                stages=bit_or("stages"),
                engagement_ms=F.max("engagement_ms"),
                opened=F.min(value_on_event("first_open", "event_timestamp")),
            )
        )
        .drop("moment")
    )


def _summarize(events: DataFrame, ladder: StageFunnel) -> DataFrame:
    """Aggregate each user's events in the tracking window. Duplicates add no engagement time."""
    t0 = col("t0")
    timestamps = (col("last_ts"), col("first_ts"))
    timestamps_in_window = (
        when(ts.between(t0, _tracking_window_end()), ts) for ts in timestamps
    )
    return (
        events.withColumn("time", coalesce(*timestamps_in_window))
        .filter("time IS NOT NULL")
        .groupBy(*USER_KEY, "t0", "time", "event_name")
        .agg(
            *alias_columns(
                stages=bit_or("stages"), engagement_ms=F.max("engagement_ms")
            )
        )
        .groupBy(*USER_KEY, "t0")
        .agg(
            *alias_columns(
                stage_mask=bit_or("stages"),
                engaged_ms=zero_if_null(bounded_sum("engagement_ms")),
                returned=F.max("time") > t0 + RETURN_HOURS * HOUR,
            )
        )
        .select(
            "*",
            *alias_columns(far=ladder.furthest("stage_mask"), install_day=utc_day(t0)),
        )
    )
