"""Full-history reports built only from `user_days`.

Each user has at most one row per day, so even a cloned user ID's history fits in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bit_or,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    datediff,
    lit,
    struct,
    when,
)

from appgauge.functions.clock import to_local_date
from appgauge.functions.columns import holds, alias_columns
from appgauge.functions.ladder import DEFAULT_FUNNEL, StageFunnel
from appgauge.functions.numbers import zero_if_null
from appgauge.operators.retention import HEADLINE_DAYS
from appgauge.operators.shaping import fill_gaps, union_all
from appgauge.operators.user_facts import USER_KEY

_ADDITIVE_METRICS = ("minutes", "sessions", "ad_impressions", "purchases")


def build_lifetime_profiles(
    user_days: DataFrame,
    timezone: str,
    funnel: StageFunnel = DEFAULT_FUNNEL,
    retention_days: Sequence[int] = HEADLINE_DAYS,
) -> DataFrame:
    """Aggregate each user's daily rows, including provisional ones, into a lifetime profile.

    ``cohort_day`` is the user's first date with a ``first_open``, if any. ``returned_on`` lists
    the ``retention_days`` (offsets from that date) on which the user was active.
    """
    date = col("table_date")
    timestamped_version = when(col("version").isNotNull(), struct("last_ts", "version"))
    users = user_days.groupBy(*USER_KEY).agg(
        *alias_columns(
            first_date=F.min(date),
            cohort_day=F.min(when(col("first_opens") > 0, date)),
            dates=collect_list(date),
            first_ts=F.min("first_ts"),
            last_ts=F.max("last_ts"),
            active_dates=count("*"),
            **{name: F.sum(name) for name in _ADDITIVE_METRICS},
            progress=F.max("progress"),
            country=F.min(struct("first_ts", "country"))["country"],
            version=F.max(timestamped_version)["version"],
            stage_mask=bit_or("stage_mask"),
        )
    )
    retained_days = F.filter(
        lit(list(retention_days)),
        lambda n: array_contains("dates", _cohort_day_plus(n)),
    )
    return users.select(
        "*",
        *alias_columns(
            joined_day=to_local_date("first_ts", timezone),
            last_day=to_local_date("last_ts", timezone),
        ),
        *alias_columns(far=funnel.furthest("stage_mask"), returned_on=retained_days),
    ).drop("dates")


def _cohort_day_plus(n: Column) -> Column:
    return date_add("cohort_day", n)


def daily_users(user_days: DataFrame) -> DataFrame:
    """Compute the same metrics as `dau_series` from the single shard rolled up for each date."""
    shards = user_days.groupBy(
        "app", "table_date", col("provisional").alias("is_intraday")
    )
    intraday_date = when(col("is_intraday"), col("table_date"))
    is_latest_intraday = holds(
        intraday_date == F.max(intraday_date).over(Window.partitionBy("app"))
    )
    count_aggs = alias_columns(
        dau=count("*"), new_users=count_if(col("first_opens") > 0)
    )
    return shards.agg(*count_aggs).withColumn("rising", is_latest_intraday)


def get_final_installs(user_days: DataFrame) -> DataFrame:
    """Return the non-provisional rows in the schema that `build_install_matrix` expects."""
    installed = (col("first_opens") > 0).alias("installed")
    return user_days.filter("NOT provisional").select(
        *USER_KEY, "table_date", installed
    )


def daily_history(
    daily_counts: DataFrame,
    users: DataFrame,
    retention_days: Sequence[int] = HEADLINE_DAYS,
) -> DataFrame:
    """Return user counts and install cohort metrics for every calendar day of each app.

    ``daily_counts`` comes from `daily_users` and ``users`` from `build_lifetime_profiles`. Each
    user is counted only on their first date, so the running sum is the exact cumulative user count.
    """
    active_users = daily_counts.select(
        "app",
        "dau",
        *alias_columns(day="table_date", intraday=col("is_intraday").cast("int")),
    )
    first_seen_counts = users.groupBy("app", col("first_date").alias("day")).agg(
        count("*").alias("arrivals")
    )
    retention_aggs = {
        f"d{n}": count_if(array_contains("returned_on", n)) for n in retention_days
    }
    cohorts = (
        users.filter("cohort_day IS NOT NULL")
        .groupBy("app", col("cohort_day").alias("day"))
        .agg(
            *alias_columns(installs=count("*"), **retention_aggs),
            *alias_columns(
                payers=count_if(col("purchases") > 0), minutes=F.sum("minutes")
            ),
        )
    )
    combined = union_all([active_users, first_seen_counts, cohorts])
    metric_cols = combined.drop("app", "day").columns
    daily_totals = combined.groupBy("app", "day").agg(
        *(zero_if_null(F.sum(m)).alias(m) for m in metric_cols)
    )
    app_window = Window.partitionBy("app")
    cohort_age_days = datediff(F.max("day").over(app_window), "day")
    return fill_gaps(daily_totals, ["app"], "day", metric_cols).select(
        "app",
        "day",
        *alias_columns(provisional=col("intraday") > 0, dau="dau"),
        *alias_columns(
            total_users=F.sum("arrivals").over(app_window.orderBy("day")),
            installs="installs",
        ),
        *(
            when(cohort_age_days >= n, col(f"d{n}")).alias(f"d{n}")
            for n in retention_days
        ),
        "payers",
        "minutes",
    )
