"""Union per-app exports into a single raw event table and report their schema differences."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count_if,
    lit,
    max_by,
    nullif,
    posexplode_outer,
    sort_array,
    when,
)
from pyspark.sql.types import ArrayType

from appgauge.execution import repartition_for_write, materialize_all
from appgauge.functions.columns import alias_columns
from appgauge.functions.numbers import zero_if_null
from appgauge.jobs.per_app import Failures, filter_by_apps, run_for_apps
from appgauge.jobs.shard_feed import ShardChanges, ShardChangeFeed
from appgauge.operators.reconciliation import (
    CAST,
    DROPPED,
    FILLED,
    KEPT,
    build_value_count_exprs,
)
from appgauge.operators.shaping import unpivot_row, union_all
from appgauge.operators.shards import SHARD_KEY
from appgauge.settings import Settings
from appgauge.sinks.shard_tables import (
    read_partitions,
    replace_shards,
    define_shard_table,
)
from appgauge.sinks.store import Store, Table
from appgauge.sources import schemas
from appgauge.sources.exports import DERIVED, Exports
from appgauge.sources.shard_sources import Apps, EventRows, is_in_apps

CONSUMER = "union"

UNIFIED_EVENTS = define_shard_table("united_events", schemas.APP_EVENTS, clustered=True)
FIELDS = Table(
    "export_fields",
    "app string, field string, action string, events bigint, non_null bigint, found_as string",
)
STATUS = Table(
    "export_status",
    "app string, location string, status string, error string, as_of string",
)
# The field report is stored per shard so that it stays complete across incremental runs.
SHARD_FIELDS = Table(
    "united_shard_fields",
    """app string, table_date date, is_intraday boolean, field string, events bigint,
    non_null bigint, written int""",
)
SHARD_ACTIONS = Table(
    "united_shard_actions",
    """app string, table_date date, is_intraday boolean, field string, action string,
    found_as string""",
)

# Ascending precedence: if a field's action differs across an app's files, the highest is reported.
_ACTION_PRECEDENCE = [FILLED, DERIVED, KEPT, CAST, DROPPED]


def union_exports(
    store: Store, exports: Exports, settings: Settings, apps: Apps = None
) -> Failures:
    """Sync all export rows into `UNIFIED_EVENTS`, reading only new or changed files.

    Only the shards in those files are written. `FIELDS` records per app which fields were kept,
    cast, filled with nulls or dropped, along with all their source types. A field is reported as
    cast if any file needs a cast, and as filled only if every file lacks it. Returns the apps whose
    export is missing or unreadable; their rows are preserved and their errors recorded in `STATUS`.
    """
    exports = Exports(exports.spark, exports.by_app.values(), small_tasks=True)
    selected_apps = sorted(app for app in exports.by_app if apps is None or app in apps)

    def record_status(failures: Failures) -> None:
        status_columns = {
            "app": selected_apps,
            "location": [exports.by_app[app].location for app in selected_apps],
            "status": ["failed" if app in failures else "ok" for app in selected_apps],
            "error": [failures.get(app) for app in selected_apps],
            "as_of": [settings.now.isoformat()] * len(selected_apps),
        }
        status_rows = store.spark.createDataFrame(
            pa.table(status_columns), STATUS.schema
        )
        other_app_rows = store.read(STATUS).filter(~is_in_apps(selected_apps))
        store.commit(STATUS.overwrite(status_rows.unionByName(other_app_rows)))

    return run_for_apps(
        store,
        "exports",
        selected_apps,
        partial(_union_app_exports, store, exports),
        record_status,
    )


def read_unified_events(store: Store) -> DataFrame:
    """Read the raw events of all apps in the form that every report consumes."""
    return read_partitions(store, UNIFIED_EVENTS)


def united_shards(store: Store) -> EventRows:
    """Expose the unified event table as a shard source for incremental jobs."""
    fingerprint_columns = alias_columns(
        part=lit(""), stamp=col("written").cast("string")
    )
    listing = (
        store.read(SHARD_FIELDS).select(*SHARD_KEY, *fingerprint_columns).distinct()
    )
    return EventRows(read_unified_events(store), listing)


def _union_app_exports(store: Store, exports: Exports, apps: Sequence[str]) -> None:
    changes = ShardChangeFeed(store, exports).scan(apps).unread(CONSUMER, apps)
    counts = store.read(SHARD_FIELDS)
    actions = store.read(SHARD_ACTIONS)
    writes = []
    if changes:
        new_counts = _count_shard_fields(changes.events()).withColumn(
            "written", lit(store.version)
        )
        counts, actions = materialize_all(
            store.spark,
            partial(_replace_changed_shards, counts, new_counts, changes),
            partial(
                _replace_changed_shards,
                actions,
                exports.shard_actions(changes.parts),
                changes,
            ),
        )
        events = repartition_for_write(changes.events(), *SHARD_KEY)
        events_write = replace_shards(store, UNIFIED_EVENTS, events, changes.kinds)
        writes = [
            events_write,
            SHARD_FIELDS.overwrite(counts),
            SHARD_ACTIONS.overwrite(actions),
        ]
    all_actions = union_all(
        [exports.declared_actions(apps), filter_by_apps(actions, apps)]
    )
    report = _build_field_report(all_actions, filter_by_apps(counts, apps))
    other_app_rows = store.read(FIELDS).filter(~is_in_apps(apps))
    store.commit(
        *writes,
        FIELDS.overwrite(report.unionByName(other_app_rows)),
        marks=changes.marks,
    )


def _replace_changed_shards(
    stored: DataFrame, fresh: DataFrame, changes: ShardChanges
) -> DataFrame:
    return fresh.unionByName(stored.join(changes.shards, list(SHARD_KEY), "anti"))


def _count_shard_fields(events: DataFrame) -> DataFrame:
    # Explode arrays before counting: Spark interprets array lambdas but uses codegen for row counts.
    array_columns = [
        field.name for field in events.schema if isinstance(field.dataType, ArrayType)
    ]
    zipped = arrays_zip(
        *(coalesce(name, array()).alias(name) for name in array_columns)
    )
    exploded = events.select("*", posexplode_outer(zipped).alias("position", "entries"))
    element_rows = exploded.withColumns(
        {name: col("entries")[name] for name in array_columns}
    )
    is_first = zero_if_null("position") == 0
    count_exprs = {
        field: (
            expr if field.partition(".")[0] in array_columns else when(is_first, expr)
        )
        for field, expr in build_value_count_exprs(
            element_rows.select(*events.columns).schema
        ).items()
    }
    shard_counts = element_rows.groupBy(*SHARD_KEY).agg(
        *alias_columns(
            events=count_if(is_first), counts=array(*map(F.sum, count_exprs.values()))
        )
    )
    field_counts = (
        {"field": lit(field), "non_null": col("counts")[index]}
        for index, field in enumerate(count_exprs)
    )
    return shard_counts.select(*SHARD_KEY, "events", unpivot_row(field_counts))


def _build_field_report(actions: DataFrame, counts: DataFrame) -> DataFrame:
    action = max_by("action", array_position(lit(_ACTION_PRECEDENCE), col("action")))
    source_types = nullif(
        array_join(sort_array(collect_set("found_as")), " | "), lit("")
    )
    totals = counts.groupBy("app", "field").agg(
        *alias_columns(events=F.sum("events"), non_null=F.sum("non_null"))
    )
    non_null = when(col("action") != DROPPED, zero_if_null("non_null"))
    return (
        actions.groupBy("app", "field")
        .agg(*alias_columns(action=action, found_as=source_types))
        .join(totals.drop("events"), ["app", "field"], "left")
        .join(totals.select("app", "events").distinct(), "app", "left")
        .withColumns({"events": zero_if_null("events"), "non_null": non_null})
    )
