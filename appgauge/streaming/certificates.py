"""Flag wrongly blocked paying users within one micro-batch of the evidence arriving."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from appgauge.functions.columns import alias_columns
from appgauge.operators.fraud import VERDICT_FACTS, certificate_verdict
from appgauge.operators.shaping import union_all
from appgauge.operators.shards import filter_events_with_user
from appgauge.operators.user_facts import (
    BAD_CERTIFICATE,
    FACTS,
    FORGERY_REASONS,
    USER_KEY,
    is_anomaly,
    is_event,
)
from appgauge.settings import Settings
from appgauge.sinks.store import Store, Table, Write
from appgauge.sources import schemas
from appgauge.sources.events import normalize_events
from appgauge.streaming.arrivals import FileStreamSource
from appgauge.streaming.sightings import start_observation_stream

# Users with purchases or forgery events get a row, but ``verdict`` is null unless they are blocked.
VERDICTS = Table(
    "live_certificate_verdicts",
    """app string, user_pseudo_id string, day date, cert_events bigint, forgery_events bigint,
    purchases bigint, verdict string""",
    partition="day",
    prunable=True,
)


def stream_certificate_watch(
    store: Store, events: FileStreamSource, settings: Settings, every: str | None = None
) -> StreamingQuery:
    """Maintain a verdict per blocked user and business day, updating it as evidence arrives.

    Events that appear in both an intraday and a final shard are deduplicated.
    """
    event_log = filter_events_with_user(
        normalize_events(events.read(store.spark, schemas.APP_EVENTS), settings.zone)
    )
    evidence = event_log.filter(
        is_event("purchase") | is_anomaly(BAD_CERTIFICATE, *FORGERY_REASONS)
    )
    event = struct("event_timestamp", "event_name", "reason")
    observations = evidence.select(
        *USER_KEY, *alias_columns(day="event_day", event=event, sighting=lit(True))
    )

    def build_writes(new_observations: DataFrame) -> list[Write]:
        user_days = new_observations.select(*USER_KEY, "day", "event.*").groupBy(
            *USER_KEY, "day"
        )
        counts = user_days.agg(
            *(FACTS[name]().partial.alias(name) for name in VERDICT_FACTS)
        )
        return [store.merge(VERDICTS, _compute_verdicts(counts), _compute_verdicts)]

    return start_observation_stream(
        observations, store, "live_certificates", build_writes, every
    )


def _compute_verdicts(*counts: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in VERDICT_FACTS)
    verdict = when(col("cert_events") > 0, certificate_verdict())
    return (
        union_all(counts)
        .groupBy(*USER_KEY, "day")
        .agg(*sums)
        .withColumn("verdict", verdict)
    )


def current_verdicts(store: Store) -> DataFrame:
    """Return the latest verdict for each blocked user and day."""
    return store.read(VERDICTS).filter("cert_events > 0")
