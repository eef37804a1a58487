"""Incrementally maintain a table of play sessions from an unbounded event stream.

Spark's state holds only a timer per open session. When the timer fires, the session is written as
closed and evicted from state. Each batch merges its events into the stored session rows, whether
open or long closed. An event outside its session's stored time range must be new, so only events
within that range need a duplicate check against earlier events from the same day.

Each batch is shuffled once into segments (``spells``): one row per session and hour, with an array
of its events. After that, only session totals and duplicate candidates are shuffled.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_set,
    count,
    floor,
    get,
    greatest,
    inline,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from appgauge.execution import broadcast_if_small, run_concurrently, materialize
from appgauge.functions.clock import HOUR, MINUTE
from appgauge.functions.columns import alias_columns
from appgauge.functions.numbers import zero_if_null
from appgauge.operators.profiles import MS_PER_MINUTE
from appgauge.operators.shaping import union_all
from appgauge.operators.shards import filter_events_with_user, exclude_robots
from appgauge.operators.user_facts import USER_KEY, is_event
from appgauge.settings import Settings
from appgauge.sinks.store import Store, Table, Write
from appgauge.sources import schemas
from appgauge.sources.events import normalize_events
from appgauge.streaming.arrivals import FileStreamSource
from appgauge.streaming.evidence import EvidenceLog, utc_day
from appgauge.streaming.timers import Progress, inactivity_timeouts, start_timer_stream

INACTIVITY_TIMEOUT = 30 * MINUTE

# ``batch`` is the last batch that updated the session; ``day`` is the UTC date of its last event.
SESSIONS = Table(
    "live_sessions",
    """app string, user_pseudo_id string, session_id bigint, first_ts bigint, last_ts bigint,
    events bigint, ads bigint, engaged_ms decimal(38,0), closed boolean, batch bigint, day date""",
    partition="day",
    prunable=True,
    sorted_by=("session_id",),
)
EVIDENCE_FOLDER = "live_session_evidence"

_SESSION_KEY = [*USER_KEY, "session_id"]
_EVENT_KEY = [*_SESSION_KEY, "event_timestamp", "event_name"]


def stream_session_log(
    store: Store, events: FileStreamSource, settings: Settings, every: str | None = None
) -> StreamingQuery:
    """Upsert the sessions changed by each batch, and close those inactive for 30 minutes."""
    event_log = normalize_events(
        events.read(store.spark, schemas.APP_EVENTS), settings.zone
    )
    user_events = filter_events_with_user(exclude_robots(event_log))
    session_events = user_events.filter("session_id IS NOT NULL").select(
        *_EVENT_KEY, "engagement_ms"
    )
    stream = union_all(
        [
            session_events,
            inactivity_timeouts(session_events, _SESSION_KEY, INACTIVITY_TIMEOUT),
        ]
    )
    return start_timer_stream(
        stream, store, SESSIONS.name, partial(_log_batch, store), every
    )


def current_sessions(store: Store) -> DataFrame:
    """Return all sessions. Those due to time out in the next batch are already shown as closed."""
    progress = Progress(*store.mark(f"{SESSIONS.name}.progress", ()))
    return store.read(SESSIONS).select(
        *(
            "app",
            "user_pseudo_id",
            "session_id",
            "first_ts",
            "last_ts",
            "events",
            "ads",
        ),
        (col("engaged_ms").cast("double") / MS_PER_MINUTE).alias("minutes"),
        (col("closed") | progress.has_passed("last_ts", INACTIVITY_TIMEOUT)).alias(
            "closed"
        ),
    )


def _log_batch(
    store: Store, batch: DataFrame, progress: Progress
) -> tuple[list[Write], Progress]:
    evidence_log = EvidenceLog(store, EVIDENCE_FOLDER)
    segments = materialize(_aggregate_session_segments(batch))
    active_session_id = when(col("end").isNotNull(), col("session_id"))
    segment_count, latest_ts, *id_bounds = segments.agg(
        count("*"), F.max("end"), F.min(active_session_id), F.max(active_session_id)
    ).first()
    if not segment_count:
        return [], progress
    progress = progress.advanced(latest_ts)
    metadata_cols = alias_columns(
        batch=lit(progress.batch), day=utc_day("event_timestamp")
    )
    events = _explode_segment_events(segments).select("*", *metadata_cols)
    stored_sessions, _ = run_concurrently(
        store.spark,
        partial(_read_affected_sessions, store, segments, id_bounds),
        partial(evidence_log.append_unshuffled, events),
    )

    stored_ranges = stored_sessions.select(*_SESSION_KEY, "first_ts", "last_ts")
    overlaps = segments.join(stored_ranges, _SESSION_KEY).filter(
        "begin <= last_ts AND end >= first_ts"
    )
    duplicate_candidates = materialize(overlaps.select(*segments.columns))
    days, earliest_ts = duplicate_candidates.agg(
        collect_set(utc_day("begin")), F.min("begin")
    ).first()
    history_filter = (col("batch") < progress.batch) & (
        col("event_timestamp") >= earliest_ts
    )
    corrections = _duplicate_corrections(
        duplicate_candidates,
        evidence_log.read(days, events.schema).filter(history_filter),
    )
    changed = materialize(
        _changed_sessions(
            stored_sessions, union_all([_session_deltas(events), corrections]), progress
        )
    )

    sessions_by_sign = {
        1: changed,
        -1: changed.filter("stored IS NOT NULL").select(*_SESSION_KEY, "stored.*"),
    }
    open_deltas = union_all(
        sessions.select("day", when(~col("closed"), sign).alias("opened"))
        for sign, sessions in sessions_by_sign.items()
    )
    open_deltas_by_day = dict(
        open_deltas.groupBy("day").agg(zero_if_null(F.sum("opened"))).collect()
    )
    affected_partitions = [day.isoformat() for day in open_deltas_by_day]
    outdated_keys = broadcast_if_small(sessions_by_sign[-1].select(*_SESSION_KEY))
    unchanged = store.read(SESSIONS, affected_partitions).join(
        outdated_keys, _SESSION_KEY, "anti"
    )
    write = SESSIONS.replace(
        changed.drop("stored").unionByName(unchanged), affected_partitions
    )
    return [write] if affected_partitions else [], progress._replace(
        held=progress.held + sum(open_deltas_by_day.values())
    )


def _aggregate_session_segments(batch: DataFrame) -> DataFrame:
    """Collect deduplicated ``events`` per session and hour, with their ``begin`` and ``end`` times.

    Rows with a null timestamp are expired timers, and produce segments with no events.
    """
    event_ts = col("event_timestamp")
    sorted_events = col("sent")
    event = when(event_ts.isNotNull(), struct(event_ts, "event_name", "engagement_ms"))

    def is_first_occurrence(current: Column, index: Column) -> Column:
        previous = get(sorted_events, index - 1)
        same_time, same_name = (
            current[name].eqNullSafe(previous[name]) for name in _EVENT_KEY[-2:]
        )
        return ~(same_time & same_name)

    # Sort descending so that the duplicate with the highest engagement time comes first.
    return (
        batch.groupBy(*_SESSION_KEY, floor(event_ts / HOUR))
        .agg(sort_array(collect_set(event), asc=False).alias("sent"))
        .select(
            *_SESSION_KEY,
            *alias_columns(
                begin=array_min("sent.event_timestamp"),
                end=array_max("sent.event_timestamp"),
                events=F.filter(sorted_events, is_first_occurrence),
            ),
        )
    )


def _explode_segment_events(spells: DataFrame) -> DataFrame:
    return spells.select(*_SESSION_KEY, inline("events"))


def _read_affected_sessions(
    store: Store, spells: DataFrame, ids: list[int | None]
) -> DataFrame:
    """Read stored sessions that ``spells`` can change. ``ids`` bounds the IDs that have events."""
    # Apps derive session IDs from the start time, so Parquet statistics skip most of the history.
    candidates = store.read(SESSIONS).filter(
        col("session_id").between(*ids) | ~col("closed")
    )
    batch_keys = broadcast_if_small(
        spells.select(*_SESSION_KEY, isnull("end").alias("is_timer"))
    )
    can_change = ~(candidates["closed"] & batch_keys["is_timer"])
    same_session = [candidates[key] == batch_keys[key] for key in _SESSION_KEY]
    return materialize(candidates.join(batch_keys, [*same_session, can_change], "semi"))


def _session_deltas(events: DataFrame) -> DataFrame:
    """Return each event's contribution to its session, before correcting for duplicates."""
    return events.select(
        *_SESSION_KEY,
        *alias_columns(first_ts="event_timestamp", last_ts="event_timestamp"),
        *alias_columns(events=lit(1), ads=is_event("ad_impression").cast("long")),
        zero_if_null("engagement_ms").alias("engaged_ms"),
    )


def _duplicate_corrections(spells: DataFrame, history: DataFrame) -> DataFrame:
    """Return deltas that cancel events already in ``history``, except extra engagement time."""
    session_history = history.join(spells, _SESSION_KEY, "semi")
    known_events = session_history.groupBy(*_EVENT_KEY).agg(
        F.max("engagement_ms").alias("known_ms")
    )
    max_engagement_ms = zero_if_null(greatest("engagement_ms", "known_ms")).cast(
        "decimal(20,0)"
    )
    return known_events.join(_explode_segment_events(spells), _EVENT_KEY).select(
        *_SESSION_KEY,
        *alias_columns(events=lit(-1), ads=-is_event("ad_impression").cast("long")),
        (
            max_engagement_ms - zero_if_null("known_ms") - zero_if_null("engagement_ms")
        ).alias("engaged_ms"),
    )


def _changed_sessions(
    before: DataFrame, news: DataFrame, progress: Progress
) -> DataFrame:
    """Apply the ``news`` deltas and return changed sessions, with any old values in ``stored``."""
    compared_cols = ("events", "engaged_ms", "closed", "day")
    previous_cols = {f"stored_{name}": col(name) for name in compared_cols}
    sums = (F.sum(name).alias(name) for name in ("events", "ads", "engaged_ms"))
    maxima = (F.max(name).alias(name) for name in ("last_ts", *previous_cols))
    sessions = union_all([before.withColumns(previous_cols), news]).groupBy(
        *_SESSION_KEY
    )
    stored = struct(
        *alias_columns(**dict(zip(compared_cols, previous_cols, strict=True)))
    )
    after = sessions.agg(
        F.min("first_ts").alias("first_ts"), *sums, *maxima
    ).withColumns(
        {
            "closed": progress.has_passed("last_ts", INACTIVITY_TIMEOUT),
            "batch": lit(progress.batch),
            "day": utc_day("last_ts"),
            "stored": when(col("stored_day").isNotNull(), stored),
        }
    )
    return after.filter(~col("stored").eqNullSafe(struct(*compared_cols))).drop(
        *previous_cols
    )
