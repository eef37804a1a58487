"""User retention metrics, using three separate cohort definitions for different purposes.

* By first touch and business day: classic and rolling retention for the portfolio dashboard.
* By the shard date of the first ``first_open``: the detailed curve, triangle and headline metrics.
* By hours since each user's install: next-day retention without bias against recent installs.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    exists,
    explode,
    flatten,
    inline,
    lit,
    map_from_entries,
    sequence,
    struct,
    when,
)

from appgauge.functions.clock import HOUR, to_local_date
from appgauge.functions.columns import alias_columns
from appgauge.functions.numbers import floor_divide, zero_if_null, percent, ratio
from appgauge.functions.text import null_if_empty, label_if_null
from appgauge.operators.shaping import unpivot_row
from appgauge.operators.shards import filter_events_with_user
from appgauge.operators.user_facts import (
    USER_KEY,
    is_event,
    value_on_event,
    users_where,
)
from appgauge.settings import DayRange, Settings

RETENTION_DAYS = (1, 3, 7, 14, 30)
HEADLINE_DAYS = (1, 7, 30)


def _is_observable() -> Column:
    """Check whether the data extends to a cohort's ``day_n``. Later cells are unknown, not zero."""
    return datediff("last_day", "cohort_day") >= col("day_n")


def compute_cohort_retention(
    events: DataFrame, cohort_range: DayRange, days: Sequence[int] = RETENTION_DAYS
) -> DataFrame:
    """Count retained users per first-touch day in ``cohort_range`` and ``day_n``.

    ``retained`` counts users active on day N; ``rolling`` counts those active on or after it. Each
    event is assigned by its own first touch, so a user whose device clock changed appears in
    several cohorts.
    """
    in_cohort = (
        cohort_range.holds("first_touch_day") & col("user_pseudo_id").isNotNull()
    )
    age = datediff("event_day", "first_touch_day")
    # Events outside all cohorts aggregate to one row per app, kept to find its last day with data.
    cohort_users = events.groupBy(
        *alias_columns(
            member=when(in_cohort, col("user_pseudo_id")),
            cohort_day=when(in_cohort, col("first_touch_day")),
        ),
        "app",
    ).agg(
        F.max("event_day").alias("last_seen"),
        *(F.max(age == n).alias(f"on_{n}") for n in days),
    )
    last_age = datediff("last_seen", "cohort_day")
    cells = (
        struct(
            *alias_columns(
                day_n=lit(n),
                retained=count_if(f"on_{n}"),
                rolling=count_if(last_age >= n),
            )
        )
        for n in days
    )
    return (
        cohort_users.groupBy("app", "cohort_day")
        .agg(
            *alias_columns(
                base=count("*"), last_seen=F.max("last_seen"), cells=array(*cells)
            )
        )
        .withColumn("last_day", F.max("last_seen").over(Window.partitionBy("app")))
        .filter("cohort_day IS NOT NULL")
        .select("app", "cohort_day", "base", "last_day", inline("cells"))
        .select(
            "app",
            "cohort_day",
            "day_n",
            "base",
            *(
                when(_is_observable(), col(name)).alias(name)
                for name in ("retained", "rolling")
            ),
        )
    )


def compute_weighted_retention(
    retention: DataFrame, today: date, cohort_days: int = 29
) -> DataFrame:
    """Aggregate `compute_cohort_retention` over the latest mature cohorts, weighted by size."""
    days_mature = datediff(lit(today), "cohort_day") - col("day_n")
    return (
        retention.filter(
            col("retained").isNotNull() & days_mature.between(1, cohort_days)
        )
        .groupBy("app", "day_n")
        .agg(
            *alias_columns(
                cohorts=count("*"),
                base=F.sum("base"),
                retained=F.sum("retained"),
                rolling=F.sum("rolling"),
                classic_rate=ratio(F.sum("retained"), F.sum("base")),
                rolling_rate=ratio(F.sum("rolling"), F.sum("base")),
            )
        )
    )


INSTALL_FACTS = ("installed",)


def build_install_matrix(user_days: DataFrame) -> DataFrame:
    """Count users per app, install date (``cohort_day``) and activity date (``table_date``).

    ``cohort_day`` is null if no install was logged. The table's size is bounded by the date range,
    and it feeds the triangle, curve and headline metrics. Besides ``users``, it counts users whose
    last activity or last ``first_open`` falls on the date; summing either count over the latest
    dates gives distinct users.
    ``user_days`` is the output of `compute_user_day_facts` with `INSTALL_FACTS`.
    """
    user_window = Window.partitionBy(*USER_KEY)
    day = col("table_date")
    open_day = when(col("installed"), day)
    return (
        user_days.select(
            "*",
            *alias_columns(
                cohort_day=F.min(open_day).over(user_window),
                is_last=day == F.max(day).over(user_window),
                is_last_open=day == F.max(open_day).over(user_window),
            ),
        )
        .groupBy("app", "cohort_day", "table_date")
        .agg(
            *alias_columns(
                users=count("user_pseudo_id"),
                last_seen_users=users_where("is_last"),
                last_opened_users=users_where("is_last_open"),
            )
        )
    )


def _with_last_day(matrix: DataFrame) -> DataFrame:
    return matrix.select(
        "*",
        *alias_columns(
            last_day=F.max("table_date").over(Window.partitionBy("app")),
            age=datediff("table_date", "cohort_day"),
        ),
    )


def cohort_triangle(matrix: DataFrame, horizon: int = 30) -> DataFrame:
    """Compute retention by install day and days since install from `build_install_matrix` output.

    Cells that are not yet observable are null.
    """
    cohorts = (
        _with_last_day(matrix)
        .filter(col("age").between(0, horizon) & (col("users") > 0))
        .groupBy("app", "cohort_day", "last_day")
        .agg(
            map_from_entries(collect_list(struct("age", "users"))).alias("users_by_age")
        )
        .withColumn("day_n", explode(sequence(lit(1), lit(horizon))))
    )
    cohort_size = col("users_by_age")[0]
    retained = when(_is_observable(), zero_if_null(col("users_by_age")[col("day_n")]))
    return cohorts.select(
        "app",
        "cohort_day",
        "day_n",
        *alias_columns(
            base=cohort_size, retained=retained, pct=percent(retained, cohort_size)
        ),
    )


def retention_curve(triangle: DataFrame) -> DataFrame:
    """Aggregate the observable cells from `cohort_triangle` per app and ``day_n``."""
    eligible_users = zero_if_null(F.sum(when(col("retained").isNotNull(), col("base"))))
    retained = zero_if_null(F.sum("retained"))
    return triangle.groupBy("app", "day_n").agg(
        *alias_columns(
            base=eligible_users,
            retained=retained,
            pct=percent(retained, eligible_users),
        )
    )


def compute_headline_metrics(
    matrix: DataFrame, days: Sequence[int] = HEADLINE_DAYS
) -> DataFrame:
    """Compute each app's KPIs as of its last day with data, from `build_install_matrix` output."""

    def sum_if(measure: str, condition: Column) -> Column:
        return zero_if_null(F.sum(when(condition, col(measure))))

    days_back = datediff("last_day", "table_date")
    metrics = {
        "dau": sum_if("users", days_back == 0),
        "wau": sum_if("last_seen_users", days_back < 7),
        "new_7d": sum_if("last_opened_users", days_back < 7),
        "total_users": F.sum("last_seen_users"),
    }
    for n in days:
        eligible_users = sum_if("users", (col("age") == 0) & (days_back >= n))
        metrics[f"d{n}_base"] = eligible_users
        metrics[f"d{n}_pct"] = percent(sum_if("users", col("age") == n), eligible_users)
    return (
        _with_last_day(matrix).groupBy("app", "last_day").agg(*alias_columns(**metrics))
    )


def provisional_cohort_cells(events: DataFrame) -> DataFrame:
    """Compute provisional retention from activity in intraday shards.

    The denominator is the full cohort, including users who never returned. ``events`` must have
    the ``live_date`` column added by `filter_recent_shards`.
    """
    day = col("table_date")
    user_days = (
        filter_events_with_user(events)
        .groupBy(*USER_KEY, "live_date", "table_date")
        .agg(
            *alias_columns(
                opened=F.max(is_event("first_open")), in_intraday=F.max("is_intraday")
            )
        )
    )
    cohort_day = F.min(when(col("opened"), day)).over(Window.partitionBy(*USER_KEY))
    cells = (
        user_days.withColumn("cohort_day", cohort_day)
        .filter("cohort_day IS NOT NULL")
        .groupBy("app", "live_date", "cohort_day", "table_date")
        .agg(*alias_columns(users=count("*"), returned=count_if("in_intraday")))
    )
    # Every user in a cohort is active on day 0, so that day's count is the cohort size.
    cohort_size = F.max(when(day == col("cohort_day"), col("users")))
    return (
        cells.withColumn(
            "base", cohort_size.over(Window.partitionBy("app", "cohort_day"))
        )
        .filter("returned > 0")
        .select(
            "app",
            "cohort_day",
            day.alias("return_day"),
            "base",
            "returned",
            *alias_columns(
                pct=percent("returned", "base"), rising=day == col("live_date")
            ),
        )
    )


def age_retention(
    events: DataFrame,
    settings: Settings,
    after_hours: int = 24,
    until_hours: int = 48,
    min_version_users: int = 5,
) -> DataFrame:
    """Compute the share of users active in (``after_hours``, ``until_hours``] since install.

    Only users whose interval has fully elapsed are included. Results are reported overall, by
    installed version and by install day.

    Events are grouped into time buckets as long as the interval. Any interval containing an event
    must also contain the first or last event of some bucket, so only those timestamps are kept per
    user. This avoids joining events to installs.
    """
    event_ts = col("event_timestamp")
    buckets = filter_events_with_user(events).groupBy(
        *USER_KEY,
        *alias_columns(
            slot=floor_divide(event_ts, (until_hours - after_hours) * HOUR),
            version=null_if_empty(value_on_event("first_open", "version")),
        ),
    )
    bucket_bounds = buckets.agg(
        *alias_columns(
            edges=array(F.min(event_ts), F.max(event_ts)),
            opened=F.min(value_on_event("first_open", "event_timestamp")),
        )
    )
    versioned_open = when(col("version").isNotNull(), struct("opened", "version"))
    users = bucket_bounds.groupBy(*USER_KEY).agg(
        *alias_columns(
            t0=F.min("opened"),
            version=label_if_null(F.min(versioned_open)["version"], "?"),
            times=flatten(collect_list("edges")),
        )
    )
    install_ts = col("t0")
    is_retained = exists(
        "times",
        lambda ts: (ts - install_ts > after_hours * HOUR)
        & (ts - install_ts <= until_hours * HOUR),
    )
    labels = {
        "all": lit("all"),
        "version": col("version"),
        "day": to_local_date(install_ts, settings.zone).cast("string"),
    }
    scopes = unpivot_row(
        {"scope": lit(scope), "label": label} for scope, label in labels.items()
    )
    return (
        users.filter(install_ts <= settings.micros(hours_ago=until_hours))
        .select("app", is_retained.alias("came_back"), scopes)
        .groupBy("app", "scope", "label")
        .agg(*alias_columns(base=count("*"), retained=count_if("came_back")))
        .filter((col("scope") != "version") | (col("base") >= min_version_users))
        .withColumn("pct", percent("retained", "base"))
    )
