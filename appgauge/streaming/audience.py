"""Streaming active users per app, over a 30-minute window that slides in five-minute ticks.

The state holds the ticks at which each user was seen per day. Each batch applies a delta: its
users' current contribution minus their previous one. Late rows therefore correct past ticks
exactly, and the rows of a cloned user ID are pre-aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    col,
    concat,
    explode,
    flatten,
    lit,
    sequence,
    struct,
    transform,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from appgauge.execution import materialize
from appgauge.functions.clock import MINUTE, to_local_date
from appgauge.functions.columns import holds, alias_columns
from appgauge.functions.numbers import floor_divide
from appgauge.operators.shaping import unpivot_row
from appgauge.operators.shards import filter_events_with_user, exclude_robots
from appgauge.operators.user_facts import USER_KEY, is_event
from appgauge.settings import Settings
from appgauge.sinks.store import Store, Table, Write, by_month
from appgauge.sources import schemas
from appgauge.sources.events import flatten_events
from appgauge.streaming.arrivals import FileStreamSource
from appgauge.streaming.sightings import start_observation_stream

TICK_INTERVAL = 5 * MINUTE
WINDOW_DURATION = 30 * MINUTE

# ``arrivals`` and ``installs`` are each tick's increments to the daily running totals.
LIVE_AUDIENCE = Table(
    "live_audience",
    """app string, tick_ts bigint, day date, active_users bigint, day_users bigint,
    day_new_users bigint, arrivals bigint, installs bigint""",
    by_month("day"),
)

# Offset between the first and last windows that contain a given event.
_WINDOW_OVERLAP = WINDOW_DURATION - TICK_INTERVAL
_TICK_KEY = ("app", "day", "tick_ts")
_COUNT_COLUMNS = ("active_users", "arrivals", "installs")


def stream_live_audience(
    store: Store, events: FileStreamSource, settings: Settings, every: str | None = None
) -> StreamingQuery:
    """Maintain exact 30-minute active users per tick, plus cumulative daily users and installs."""
    event_log = flatten_events(
        events.read(store.spark, schemas.APP_EVENTS), settings.zone
    )

    def build_writes(new_observations: DataFrame) -> list[Write]:
        deltas = materialize(
            _sum_deltas(_compute_tick_deltas(new_observations, settings.zone))
        )
        stored = store.read(LIVE_AUDIENCE, store.touched(LIVE_AUDIENCE, deltas))
        cumulative_window = Window.partitionBy("app", "day").orderBy("tick_ts")
        ticks = _sum_deltas(deltas.unionByName(stored.select(*deltas.columns))).select(
            "*",
            F.sum("arrivals").over(cumulative_window).alias("day_users"),
            F.sum("installs").over(cumulative_window).alias("day_new_users"),
        )
        return [LIVE_AUDIENCE.replace(ticks)]

    observations = _assign_events_to_ticks(
        filter_events_with_user(exclude_robots(event_log)), settings.zone
    )
    return start_observation_stream(
        observations, store, LIVE_AUDIENCE.name, build_writes, every
    )


def current_audience(store: Store) -> DataFrame:
    """Return every tick whose window has at least one user, including open windows."""
    return store.read(LIVE_AUDIENCE).drop("arrivals", "installs")


def _sum_deltas(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy(*_TICK_KEY).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )


def _tick_to_day(tick: Column, zone: str) -> Column:
    return to_local_date(tick - 1, zone)


def _assign_events_to_ticks(events: DataFrame, zone: str) -> DataFrame:
    """Assign each event to the next tick, with one row for each day whose windows contain it."""
    tick = (floor_divide("event_timestamp", TICK_INTERVAL) + 1) * TICK_INTERVAL
    # An event just before midnight is also in the first windows of the next day.
    days = array_distinct(
        array(_tick_to_day(tick, zone), _tick_to_day(tick + _WINDOW_OVERLAP, zone))
    )
    observation = struct(
        *alias_columns(tick=tick, opened=holds(is_event("first_open")))
    )
    return events.select(
        *USER_KEY, observation.alias("sighting"), explode(days).alias("day")
    )


def _compute_tick_deltas(new_observations: DataFrame, zone: str) -> DataFrame:
    """For each updated user-day, emit +1 at its current ticks and -1 at its previous ticks."""
    observations_by_sign = {1: concat("before", "new"), -1: col("before")}
    same_day_observations = F.filter(
        "seen", lambda obs: _tick_to_day(obs["tick"], zone) == col("day")
    )
    window_ends = transform(
        "seen.tick",
        lambda tick: sequence(tick, tick + _WINDOW_OVERLAP, lit(TICK_INTERVAL)),
    )
    tick, sign = col("tick_ts"), col("sign")
    return (
        new_observations.select(
            "app",
            "day",
            unpivot_row(
                {"sign": lit(s), "seen": v} for s, v in observations_by_sign.items()
            ),
        )
        .select(
            "*",
            *alias_columns(
                arrived=array_min(same_day_observations["tick"]),
                installed=array_min(
                    F.filter(same_day_observations, lambda obs: obs["opened"])["tick"]
                ),
            ),
        )
        .withColumn("tick_ts", explode(array_distinct(flatten(window_ends))))
        .filter(_tick_to_day(tick, zone) == col("day"))
        .select(
            *_TICK_KEY,
            *alias_columns(
                active_users=sign,
                arrivals=when(tick == col("arrived"), sign).otherwise(0),
                installs=when(tick == col("installed"), sign).otherwise(0),
            ),
        )
    )
