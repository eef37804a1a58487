"""Incrementally add new feedback to the stored daily counts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from appgauge.execution import materialize
from appgauge.functions.columns import alias_columns
from appgauge.functions.numbers import zero_if_null
from appgauge.operators import feedback
from appgauge.operators.merges import upsert
from appgauge.settings import Settings
from appgauge.sinks.store import Store, Table
from appgauge.sources.tables import Tables

COUNTS = Table("feedback_counts", "app string, day date, docs bigint, last_unix bigint")
WATERMARKS = Table("feedback_marks", "app string, mark bigint")
RUNS = Table(
    "feedback_runs", "run bigint, app string, new_docs bigint", partition="run"
)

_RUN_COUNTER_KEY = "feedback.runs"


def sync_feedback(
    store: Store, tables: Tables, settings: Settings, before: datetime | None = None
) -> DataFrame:
    """Count documents newer than their app's watermark, optionally only those ``before`` a cutoff.

    Returns this run's new document count per app, which is also recorded in `RUNS`.
    """
    watermarks = store.read(WATERMARKS)
    new_docs = (
        feedback.parse_feedback_dates(tables["feedback_docs"], settings.zone)
        .join(watermarks, "app", "left")
        .filter(col("created") > zero_if_null("mark"))
    )
    if before:
        new_docs = new_docs.filter(col("created") < before.timestamp())
    new_counts = materialize(feedback.daily_feedback(new_docs))
    run_id = store.mark(_RUN_COUNTER_KEY, 0) + 1
    run_summary = new_counts.groupBy("app").agg(
        *alias_columns(run=lit(run_id), new_docs=F.sum("docs"), mark=F.max("last_unix"))
    )
    writes = []
    if not new_counts.isEmpty():
        writes = [
            COUNTS.overwrite(feedback.add_counts(store.read(COUNTS), new_counts)),
            WATERMARKS.overwrite(
                upsert(watermarks, run_summary.select("app", "mark"), ["app"])
            ),
            RUNS.replace(run_summary),
        ]
    store.commit(*writes, marks={_RUN_COUNTER_KEY: run_id})
    return run_summary.select("app", "new_docs")
