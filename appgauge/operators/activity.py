"""App activity: daily and rolling active users, event and version breakdowns, and export health."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    asc_nulls_first,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    first,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_entries,
    map_keys,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from appgauge.functions.columns import holds, alias_columns
from appgauge.functions.numbers import zero_if_null, ratio
from appgauge.functions.text import null_if_empty, label_if_null
from appgauge.operators.shaping import fill_gaps, unpivot_row, share_of_group, top_k
from appgauge.operators.shards import (
    SHARD_KEY,
    filter_intraday_shards,
    is_human,
    filter_by_event_names,
    select_preferred_shards,
    filter_events_with_user,
    exclude_robots,
)
from appgauge.operators.user_facts import USER_KEY, is_event, users_where
from appgauge.settings import DayRange

# Maps each daily health metric to the event it counts.
HEALTH_EVENTS = {
    "sessions": "session_start",
    "exceptions": "app_exception",
    "ad_impressions": "ad_impression",
    "purchases": "purchase",
    "uninstalls": "app_remove",
}

# Events that the analytics SDK logs automatically in every app.
AUTOMATIC_EVENTS = (
    "screen_view",
    "user_engagement",
    "session_start",
    "first_open",
    "app_remove",
    "firebase_campaign",
    "os_update",
    "app_update",
    "app_clear_data",
    "ad_impression",
    "in_app_purchase",
    "notification_receive",
    "notification_open",
    "notification_dismiss",
    "notification_foreground",
    "first_visit",
    "page_view",
    "dynamic_link_first_open",
    "dynamic_link_app_open",
    "app_exception",
)

# 2^16 registers give a standard error of 0.4% in 32 KiB per app and day.
_HLL_LG_CONFIG_K = 16


def daily_activity(events: DataFrame) -> DataFrame:
    """Compute DAU, new users (by first touch) and health metrics per app and business ``day``."""
    health_counts = {
        name: count_if(is_event(event)) for name, event in HEALTH_EVENTS.items()
    }
    user_days = events.groupBy(*USER_KEY, col("event_day").alias("day")).agg(
        *alias_columns(
            is_new=F.max(col("first_touch_day") == col("event_day")), **health_counts
        )
    )
    return user_days.groupBy("app", "day").agg(
        *alias_columns(
            dau=count("user_pseudo_id"),
            new_users=users_where("is_new"),
            **{name: F.sum(name) for name in HEALTH_EVENTS},
            sessions_per_user=ratio(F.sum("sessions"), count("user_pseudo_id")),
            ads_per_user=ratio(F.sum("ad_impressions"), count("user_pseudo_id")),
        )
    )


def with_provisional(daily: DataFrame, events: DataFrame) -> DataFrame:
    """Add a ``provisional`` flag for days where the app has an intraday shard but no final shard."""
    intraday_only = filter_intraday_shards(select_preferred_shards(events))
    provisional_days = intraday_only.select(
        "app", *alias_columns(day="table_date", provisional=lit(True))
    ).distinct()
    return daily.join(provisional_days, ["app", "day"], "left").fillna(
        False, ["provisional"]
    )


def daily_health(daily: DataFrame, num_days: int = 14) -> DataFrame:
    """Return each app's latest ``num_days`` rows of `daily_activity`, with returning user counts."""
    return top_k(daily, ["app"], [desc("day")], num_days).select(
        "app",
        "day",
        "dau",
        "new_users",
        greatest(lit(0), col("dau") - col("new_users")).alias("returning_users"),
        "sessions_per_user",
        "ads_per_user",
        "exceptions",
        "uninstalls",
    )


def _user_count_aggs() -> list[Column]:
    return alias_columns(
        dau=count("user_pseudo_id"), new_users=users_where("installed")
    )


def dau_series(events: DataFrame) -> DataFrame:
    """Count human users and installs per shard; ``rising`` flags the shard still receiving events.

    Include bot events in the input: they are not counted, but they can be in the latest shard.
    """
    users = events.groupBy(
        *SHARD_KEY, "user_pseudo_id", holds(is_human()).alias("human")
    ).agg(F.max(is_event("first_open")).alias("installed"))
    shards = users.groupBy(*SHARD_KEY, "human").agg(*_user_count_aggs())
    intraday_date = when(col("is_intraday"), col("table_date"))
    is_latest_intraday = holds(
        intraday_date == F.max(intraday_date).over(Window.partitionBy("app"))
    )
    return shards.withColumn("rising", is_latest_intraday).filter("human").drop("human")


def final_dau_series(user_days: DataFrame) -> DataFrame:
    """Compute `dau_series` for final shards from `compute_user_day_facts` rows with ``installed``."""
    shards = user_days.withColumn("is_intraday", lit(False)).groupBy(*SHARD_KEY)
    return shards.agg(*_user_count_aggs(), lit(False).alias("rising"))


def rolling_active_users(events: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute exact DAU and approximate WAU and cumulative users for each date of an app's history.

    Each date is reduced to one HyperLogLog sketch, and the windows merge sketches instead of
    recounting every user-day for every later date.
    """
    user_days = (
        filter_events_with_user(events)
        .select(*USER_KEY, col("table_date").alias("day"))
        .distinct()
    )
    daily = user_days.groupBy("app", "day").agg(
        *alias_columns(
            dau=count("*"),
            sketch=hll_sketch_agg(xxhash64("user_pseudo_id"), _HLL_LG_CONFIG_K),
        )
    )
    app_window = Window.partitionBy("app").orderBy("day")

    def estimate_users(frame_start: int) -> Column:
        sketch_union = hll_union_agg(when(col("dau") > 0, col("sketch")))
        return hll_sketch_estimate(
            sketch_union.over(app_window.rowsBetween(frame_start, 0))
        )

    return fill_gaps(daily, ["app"], "day", ["dau"]).select(
        "app",
        "day",
        "dau",
        *alias_columns(
            wau=estimate_users(1 - window_days),
            total_users=estimate_users(Window.unboundedPreceding),
        ),
    )


def event_catalog(
    events: DataFrame, top_n: int = 60, hidden: Collection[str] = ()
) -> DataFrame:
    """Return each app's most frequent event names, with counts per observed day and peak daily users.

    Names in ``hidden``, such as automatic events, are excluded after ranking.
    """
    user_days = events.groupBy(*USER_KEY, "event_day", "event_name").agg(
        count("*").alias("rows")
    )
    # Rollup rows (null event name) cover all of an app's events, so they provide its observed days.
    group_cols = ["app", "event_day", "event_name"]
    daily = user_days.groupingSets([group_cols, group_cols[:2]], *group_cols).agg(
        *alias_columns(rows=F.sum("rows"), users=count("user_pseudo_id"))
    )
    event_totals = daily.groupBy("app", "event_name").agg(
        *alias_columns(
            total=F.sum("rows"),
            peak_users=F.max("users"),
            rows_by_day=map_from_entries(collect_list(struct("event_day", "rows"))),
        )
    )
    ranked = top_k(
        event_totals, ["app"], [desc("total"), asc_nulls_first("event_name")], top_n + 1
    )
    observed_days = first(map_keys("rows_by_day")).over(
        Window.partitionBy("app").orderBy("place")
    )
    return (
        ranked.withColumn("observed", sort_array(observed_days))
        .filter((col("place") > 1) & ~col("event_name").isin(*hidden))
        .select(
            "app",
            "event_name",
            (col("place") - 1).alias("place"),
            "total",
            *alias_columns(
                by_day=transform(
                    "observed", lambda day: zero_if_null(col("rows_by_day")[day])
                ),
                daily_mean=ratio("total", size("observed")),
            ),
            "peak_users",
        )
    )


def _rank_top_versions(version_users: DataFrame, top_n: int) -> DataFrame:
    top_versions = top_k(version_users, ["app"], [desc("users"), "version"], top_n)
    return top_versions.select(
        "app",
        "version",
        "users",
        share_of_group("users", "app").alias("share_of_shown"),
    )


def version_share(events: DataFrame, top_n: int = 12) -> DataFrame:
    """Return each app's top versions by user count. Users count under every version they used."""
    versions = filter_events_with_user(events).groupBy(
        "app", label_if_null(null_if_empty("version")).alias("version")
    )
    return _rank_top_versions(
        versions.agg(count_distinct("user_pseudo_id").alias("users")), top_n
    )


ROLLOUT_FACTS = ("last_version",)


def version_rollout(users: DataFrame, top_n: int = 6) -> DataFrame:
    """Count each app's users by last-seen version. Each user counts once."""
    versions = users.groupBy("app", label_if_null("last_version").alias("version"))
    return _rank_top_versions(versions.agg(count("*").alias("users")), top_n)


def cohort_size_audit(events: DataFrame) -> DataFrame:
    """Count installs per shard date in the final shard, in the intraday shard and in either."""
    installs = (
        filter_by_event_names(events, "first_open")
        .groupBy(*USER_KEY, "table_date")
        .agg(
            *alias_columns(
                in_final=~F.min("is_intraday"), in_intraday=F.max("is_intraday")
            )
        )
    )
    return installs.groupBy("app", "table_date").agg(
        *alias_columns(
            any_users=count("user_pseudo_id"),
            final_users=users_where("in_final"),
            intraday_users=users_where("in_intraday"),
        )
    )


def total_users(events: DataFrame) -> DataFrame:
    """Count each app's all-time distinct users, excluding bots."""
    by_app = exclude_robots(events).groupBy("app")
    return by_app.agg(count_distinct("user_pseudo_id").alias("total_users"))


def collect_export_observations(events: DataFrame) -> DataFrame:
    """Extract the distinct observations that `data_status` needs in a single scan.

    Each row is either a human user, or a shard with an ``event_date`` of its human events. The
    result is a set, so later observations can be added incrementally.
    """
    user_cols = {"user_pseudo_id": when(is_human(), col("user_pseudo_id"))}
    shard_cols = {
        "table_date": "table_date",
        "is_intraday": "is_intraday",
        "event_date": when(is_human(), col("event_date")),
    }
    null_cols = dict.fromkeys([*user_cols, *shard_cols], lit(None))
    return events.select(
        "app", unpivot_row([null_cols | user_cols, null_cols | shard_cols])
    ).distinct()


def data_status(
    observations: DataFrame, registry: DataFrame, recent_days: DayRange
) -> DataFrame:
    """Return the export status of every registered app, so that apps without data are reported too.

    ``observations`` is the all-time output of `collect_export_observations`. An export is active
    if it has a shard dated within ``recent_days``.
    """
    app_stats = observations.groupBy("app").agg(
        *alias_columns(
            is_alive=F.max(recent_days.holds("table_date")),
            last_final=F.max(when(~col("is_intraday"), col("table_date"))),
            total_users=when(count("event_date") > 0, count("user_pseudo_id")),
            first_event_date=array_min(collect_set("event_date")),
        )
    )
    status = (
        when(~col("has_export"), "no_export")
        .when(col("is_alive"), "ok")
        .otherwise("no_data")
    )
    return registry.join(app_stats, "app", "left").select(
        "app", status.alias("status"), "last_final", "total_users", "first_event_date"
    )
