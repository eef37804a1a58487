"""Streaming counts of daily active users, installs and feedback."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, array_max, count_if, size
from pyspark.sql.streaming import StreamingQuery

from appgauge.functions.columns import holds, alias_columns
from appgauge.operators import feedback
from appgauge.operators.shaping import union_all
from appgauge.operators.shards import filter_events_with_user, exclude_robots
from appgauge.operators.user_facts import USER_KEY, is_event
from appgauge.settings import Settings
from appgauge.sinks.store import Store, Table, Write, by_month
from appgauge.sources import schemas
from appgauge.sources.events import flatten_events
from appgauge.streaming.arrivals import FileStreamSource
from appgauge.streaming.sightings import start_observation_stream

LIVE_DAU = Table(
    "live_dau", "app string, day date, dau bigint, new_users bigint", by_month("day")
)
LIVE_FEEDBACK = Table(
    "live_feedback",
    "app string, day date, docs bigint, last_unix bigint",
    by_month("day"),
)


def stream_dau(
    store: Store, events: FileStreamSource, settings: Settings, every: str | None = None
) -> StreamingQuery:
    """Maintain exact DAU and installs per app and business day, including incomplete days."""
    event_log = flatten_events(
        events.read(store.spark, schemas.APP_EVENTS), settings.zone
    )
    observations = filter_events_with_user(exclude_robots(event_log)).select(
        *USER_KEY,
        *alias_columns(day="event_day", sighting=holds(is_event("first_open"))),
    )

    def sum_daily_counts(*counts: DataFrame) -> DataFrame:
        by_app_day = union_all(counts).groupBy("app", "day")
        return by_app_day.agg(
            *alias_columns(dau=F.sum("dau"), new_users=F.sum("new_users"))
        )

    def build_writes(new_observations: DataFrame) -> list[Write]:
        first_seen_flags = {
            "dau": size("before") == 0,
            "new_users": array_contains("new", True),
        }
        deltas = new_observations.withColumns(
            {name: flag.cast("long") for name, flag in first_seen_flags.items()}
        )
        return [store.merge(LIVE_DAU, sum_daily_counts(deltas), sum_daily_counts)]

    return start_observation_stream(
        observations, store, LIVE_DAU.name, build_writes, every
    )


def stream_feedback_counts(
    store: Store, docs: FileStreamSource, settings: Settings, every: str | None = None
) -> StreamingQuery:
    """Count feedback per app and day. Late or duplicate documents are counted exactly once."""
    dated_docs = feedback.parse_feedback_dates(
        docs.read(store.spark, schemas.FEEDBACK_DOCS), settings.zone
    )
    observations = dated_docs.withColumnRenamed("created", "sighting")

    def build_writes(new_observations: DataFrame) -> list[Write]:
        aggregations = alias_columns(
            docs=count_if(size("before") == 0), last_unix=F.max(array_max("new"))
        )
        batch_counts = new_observations.groupBy("app", "day").agg(*aggregations)
        return [store.merge(LIVE_FEEDBACK, batch_counts, feedback.add_counts)]

    return start_observation_stream(
        observations, store, LIVE_FEEDBACK.name, build_writes, every
    )
