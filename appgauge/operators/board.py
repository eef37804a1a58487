"""Board reports built from the portfolio's daily tables.

``revenue`` is the output of `compute_daily_revenue` and ``daily`` is the output of `daily_activity`.
``apps`` holds the listed apps, which are included even when they have no data. These tables have at
most one row per app and day, so rankings and running totals stay cheap regardless of event volume.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    desc,
    explode,
    last_day,
    lit,
    map_from_entries,
    row_number,
    sequence,
    struct,
    transform,
    trunc,
    when,
)

from appgauge.functions.columns import ColumnOrName, column, holds, alias_columns
from appgauge.functions.numbers import zero_if_null, ratio
from appgauge.functions.text import label_if_null
from appgauge.operators.registry import OTHER, TOTAL, UNASSIGNED, only_apps
from appgauge.operators.sales import Coverage
from appgauge.operators.shaping import (
    add_rollup_rows,
    build_date_spine,
    fill_gaps,
    group_sum,
    union_all,
)
from appgauge.settings import DayRange, Settings

MINOR_APPS_LABEL = "_minor"
# Funnel verdicts in priority order, most urgent first.
VERDICTS = ("bad", "ok", "good", "hold", "none")

_GRAND_TOTAL_KEYS = ()


def _krw() -> Column:
    return col("ad_krw") + col("purchase_krw")


def _sum_over_days(period: DayRange, value: ColumnOrName) -> Column:
    """Return an aggregate that sums ``value`` within ``period``, or 0 if no rows match."""
    return zero_if_null(F.sum(when(period.holds("day"), column(value))))


def _build_placeholder_rows(apps: DataFrame, *labels: str) -> DataFrame:
    """Build one ``app``-only row per app and label, to union with facts so each always appears."""
    label_col = explode(lit(list(labels)).cast("array<string>")).alias("app")
    return apps.select("app").union(
        apps.sparkSession.range(0, 1, numPartitions=1).select(label_col)
    )


def app_roi(
    revenue: DataFrame,
    allocation: DataFrame,
    spend: DataFrame,
    daily: DataFrame,
    apps: DataFrame,
    period: DayRange,
) -> DataFrame:
    """Compare each app's allocated marketing spend with its revenue and new users.

    The total row uses account-level spend, even if the per-app allocations sum to more.
    """
    in_period = period.holds("day")
    # Count days outside the period as 0 so that only apps with no metrics at all stay null.
    new_users = when(in_period, col("new_users")).otherwise(0).alias("new_users")
    additive_facts = [
        revenue.filter(in_period).select("app", "ad_krw", "purchase_krw"),
        only_apps(daily, apps).select("app", new_users),
    ]
    combined = union_all(
        [
            add_rollup_rows(union_all(additive_facts), "app", TOTAL),
            allocation.select("app", "cost"),
            spend.filter(in_period).select(lit(TOTAL).alias("app"), "cost"),
            _build_placeholder_rows(apps, OTHER, UNASSIGNED, TOTAL),
        ]
    )
    totals = combined.groupBy("app").agg(
        *alias_columns(
            spend=zero_if_null(F.sum("cost")),
            ad_krw=zero_if_null(F.sum("ad_krw")),
            purchase_krw=zero_if_null(F.sum("purchase_krw")),
            new_users=coalesce(F.sum("new_users"), when(col("app") == TOTAL, 0)),
        )
    )
    positive_spend = when(col("spend") > 0, col("spend"))
    return totals.select(
        "app",
        "spend",
        "ad_krw",
        "purchase_krw",
        *alias_columns(
            profit_krw=_krw() - col("spend"),
            roas=ratio(_krw(), positive_spend),
            new_users="new_users",
            spend_per_new_user=ratio(positive_spend, "new_users"),
        ),
    )


def payback_curve(
    revenue: DataFrame,
    spend: DataFrame,
    daily: DataFrame,
    apps: DataFrame,
    period: DayRange,
) -> DataFrame:
    """Return daily spend, revenue and new users, with cumulative spend, revenue and profit."""
    combined = union_all(
        [
            build_date_spine(revenue.sparkSession, period),
            spend.select("day", "cost"),
            revenue.select("day", _krw().alias("krw")),
            only_apps(daily, apps).select("day", "new_users"),
        ]
    )
    measures = {"spend": "cost", "revenue_krw": "krw", "new_users": "new_users"}
    daily_totals = (
        combined.filter(period.holds("day"))
        .groupBy("day")
        .agg(
            *(
                zero_if_null(F.sum(source_col)).alias(name)
                for name, source_col in measures.items()
            )
        )
    )
    running_spend, running_revenue = (
        F.sum(name).over(Window.orderBy("day")) for name in ("spend", "revenue_krw")
    )
    return daily_totals.select(
        "*",
        *alias_columns(
            total_spend=running_spend,
            total_revenue_krw=running_revenue,
            total_profit_krw=running_revenue - running_spend,
        ),
    )


def revenue_run_rate(revenue: DataFrame, apps: DataFrame, today: date) -> DataFrame:
    """Summarize recent revenue and project the current month's total from its completed days.

    The projection is 0 on the first day of the month.
    """
    yesterday = today - timedelta(1)
    month = DayRange.month_of(today)
    month_to_date = DayRange(month.start, today)
    completed_days = DayRange(month.start, yesterday)
    with_total = add_rollup_rows(
        union_all([revenue, _build_placeholder_rows(apps, OTHER)]), "app", TOTAL
    )
    return (
        with_total.withColumn("krw", _krw())
        .groupBy("app")
        .agg(
            *alias_columns(
                today_krw=_sum_over_days(DayRange(today, today), "krw"),
                yesterday_krw=_sum_over_days(DayRange(yesterday, yesterday), "krw"),
                week_mean_krw=_sum_over_days(DayRange.ending(yesterday, 7), "krw") / 7,
                last_30_krw=_sum_over_days(DayRange.ending(today, 30), "krw"),
                month_krw=_sum_over_days(month_to_date, "krw"),
                month_ad_krw=_sum_over_days(month_to_date, "ad_krw"),
                month_purchase_krw=_sum_over_days(month_to_date, "purchase_krw"),
                projected_krw=_sum_over_days(completed_days, "krw")
                / max(completed_days.days, 1)
                * month.days,
            )
        )
    )


def latest_revenue(
    revenue: DataFrame, apps: DataFrame, today: date, days: int = 2
) -> DataFrame:
    """Return daily ad and purchase revenue for the last ``days`` days, per app and in total.

    The two sources arrive at different times, so a drop in the total alone can be misleading.
    """
    period = DayRange.ending(today, days)
    exploded_days = explode(sequence(lit(period.start), lit(period.end)))
    app_day_spine = _build_placeholder_rows(apps, OTHER).withColumn(
        "day", exploded_days
    )
    with_total = add_rollup_rows(
        union_all([revenue.filter(period.holds("day")), app_day_spine]), "app", TOTAL
    )
    return with_total.groupBy("app", "day").agg(
        *alias_columns(
            ad_krw=zero_if_null(F.sum("ad_krw")),
            purchase_krw=zero_if_null(F.sum("purchase_krw")),
            revenue_krw=zero_if_null(F.sum(_krw())),
            provisional=holds(F.max("provisional")),
        )
    )


def monthly_purchase_basis(
    revenue: DataFrame, coverage: Coverage, today: date
) -> DataFrame:
    """Return monthly purchase revenue since the first revenue date, with its source as ``basis``.

    A month is ``reported`` if sales reports cover it through month end, and ``partial`` if coverage
    stops earlier. Later months fall back to ``events``. An earlier month without a report is
    ``unknown``: only the primary app's purchases are counted, so other apps' zeros are missing data.
    """
    month = trunc("day", "month")
    basis = (
        when(coverage.covers("month_end"), "reported")
        .when(coverage.covers("month"), "partial")
        .when(coverage.reaches("month"), "unknown")
        .otherwise("events")
    )
    grouped_by_day = revenue.filter(col("day") <= today).groupBy("day")
    daily_purchases = grouped_by_day.agg(F.sum("purchase_krw").alias("purchase_krw"))
    return (
        fill_gaps(
            daily_purchases, _GRAND_TOTAL_KEYS, "day", ["purchase_krw"], last=today
        )
        .groupBy(*alias_columns(month=month, month_end=last_day("day")))
        .agg(F.sum("purchase_krw").alias("purchase_krw"))
        .select("month", "purchase_krw", basis.alias("basis"))
    )


def pivot_by_app_and_period(
    facts: DataFrame,
    value: ColumnOrName,
    apps: DataFrame,
    periods: Mapping[str, DayRange],
) -> DataFrame:
    """Sum ``value`` into one row per app and one column per named period.

    Apps not in ``apps`` are included only if they have a positive value on at least one day.
    The `TOTAL` row sums the included rows.
    """
    combined = union_all(
        [
            facts.select(
                "app", "day", *alias_columns(value=value, is_shown=column(value) > 0)
            ),
            apps.select("app", lit(True).alias("is_shown")),
        ]
    )
    period_sums = (
        _sum_over_days(period, "value").alias(name) for name, period in periods.items()
    )
    pivoted = (
        combined.groupBy("app")
        .agg(F.max("is_shown").alias("is_shown"), *period_sums)
        .filter("is_shown")
    )
    with_total = union_all(
        [
            add_rollup_rows(pivoted, "app", TOTAL),
            _build_placeholder_rows(apps.limit(0), TOTAL),
        ]
    )
    return with_total.groupBy("app").agg(
        *(zero_if_null(F.sum(name)).alias(name) for name in periods)
    )


def app_month_revenue(
    revenue: DataFrame, apps: DataFrame, today: date, months: int = 6
) -> DataFrame:
    """Pivot recent revenue by app and month (e.g. ``m_2025_03``), with row and column totals."""
    month_ranges = [DayRange.month_of(today)]
    while len(month_ranges) < months:
        month_ranges.insert(0, DayRange.month_of(month_ranges[0].start - timedelta(1)))
    periods = {f"m_{month.start:%Y_%m}": month for month in month_ranges}
    periods["total_krw"] = DayRange(month_ranges[0].start, today)
    return pivot_by_app_and_period(
        revenue.filter(col("day") <= today), _krw(), apps, periods
    )


def app_day_signups(
    daily: DataFrame, apps: DataFrame, today: date, days: int = 7
) -> DataFrame:
    """Pivot recent new users by app and day (e.g. ``d_2025_03_20``), with row and column totals."""
    period = DayRange.ending(today, days)
    dates = (period.start + timedelta(offset) for offset in range(days))
    daily_periods = {f"d_{day:%Y_%m_%d}": DayRange(day, day) for day in dates}
    return pivot_by_app_and_period(
        only_apps(daily, apps), "new_users", apps, {**daily_periods, "total": period}
    )


def monthly_summary(
    revenue: DataFrame, daily: DataFrame, apps: DataFrame, today: date
) -> DataFrame:
    """Aggregate portfolio revenue, mean DAU and new users per month since the first revenue date.

    ``dau_incomplete`` flags months containing days with no activity metrics for any app.
    """
    measures = ("ad_krw", "purchase_krw", "dau", "new_users")
    first_revenue_day = F.min(when(col("ad_krw").isNotNull(), col("day")))
    daily_totals = (
        union_all([revenue, only_apps(daily, apps).select("day", "dau", "new_users")])
        .filter(col("day") <= today)
        .groupBy("day")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .withColumn(
            "first_day", first_revenue_day.over(Window.partitionBy(*_GRAND_TOTAL_KEYS))
        )
        .filter("day >= first_day")
        .withColumn("measured", col("dau").isNotNull().cast("int"))
    )
    ad_revenue, purchase_revenue, measured_days = (
        zero_if_null(F.sum(name)) for name in ("ad_krw", "purchase_krw", "measured")
    )
    return (
        fill_gaps(
            daily_totals, _GRAND_TOTAL_KEYS, "day", [*measures, "measured"], last=today
        )
        .groupBy(trunc("day", "month").alias("month"))
        .agg(
            *alias_columns(
                ad_krw=ad_revenue,
                purchase_krw=purchase_revenue,
                revenue_krw=ad_revenue + purchase_revenue,
                mean_dau=ratio(F.sum("dau"), measured_days),
                new_users=when(measured_days > 0, F.sum("new_users")),
                dau_incomplete=measured_days < count("*"),
            )
        )
        .withColumn("is_current", col("month") == today.replace(day=1))
    )


def app_scorecard(
    revenue: DataFrame,
    daily: DataFrame,
    cohorts: DataFrame,
    users: DataFrame,
    apps: DataFrame,
    settings: Settings,
    days: int = 30,
) -> DataFrame:
    """Rank apps by revenue, with user and retention metrics. All date ranges end yesterday.

    ``cohorts`` is the output of `compute_cohort_retention` and ``users`` is the output of
    `total_users`.
    """
    yesterday = settings.yesterday
    period = DayRange.ending(yesterday, days)

    def compute_pooled_retention(day_n: int, lookback_days: int) -> Column:
        cohort_range = DayRange(
            settings.days_ago(lookback_days), settings.days_ago(day_n + 1)
        )
        is_eligible = cohort_range.holds("cohort_day") & (col("day_n") == day_n)
        return ratio(
            *(F.sum(when(is_eligible, col(name))) for name in ("retained", "base"))
        )

    revenue_entry = struct(datediff("day", lit(period.start)), "krw")
    combined = union_all(
        [
            revenue.filter(period.holds("day")).select(
                "app", "day", _krw().alias("krw")
            ),
            daily.select("app", "day", "dau", "new_users"),
            cohorts.filter("retained IS NOT NULL"),
            users,
            apps.select("app", lit(True).alias("is_listed")),
        ]
    )
    app_metrics = combined.groupBy("app").agg(
        *alias_columns(
            is_listed=F.max("is_listed"),
            dau=F.max(when(col("day") == yesterday, col("dau"))),
            new_7d=when(
                count("dau") > 0,
                _sum_over_days(DayRange.ending(yesterday, 7), "new_users"),
            ),
            total_users=F.max("total_users"),
            d1=compute_pooled_retention(1, lookback_days=15),
            d7=compute_pooled_retention(7, lookback_days=37),
            revenue_krw=zero_if_null(F.sum("krw")),
            by_day=map_from_entries(
                collect_list(when(col("krw").isNotNull(), revenue_entry))
            ),
            user_days=_sum_over_days(period, "dau"),
        )
    )
    rank_window = Window.orderBy(desc("revenue_krw"), zero_if_null("dau").desc(), "app")
    day_offsets = sequence(lit(0), lit(days - 1))
    return app_metrics.filter("is_listed").select(
        "app",
        row_number().over(rank_window).alias("place"),
        "dau",
        "new_7d",
        "total_users",
        "d1",
        "d7",
        "revenue_krw",
        *alias_columns(
            trend=transform(
                day_offsets, lambda offset: zero_if_null(col("by_day")[offset])
            ),
            arpdau=ratio("revenue_krw", "user_days"),
        ),
    )


def portfolio_dau(
    daily: DataFrame, apps: DataFrame, today: date, days: int = 30, min_dau: int = 10
) -> DataFrame:
    """Return a daily time series of DAU and new users per app.

    Apps averaging below ``min_dau`` over the previous 7 days are grouped under `MINOR_APPS_LABEL`.
    User IDs are not shared across apps, so a person who uses two apps is counted twice.
    """
    period = DayRange.ending(today, days)
    last_week = DayRange.ending(today - timedelta(1), 7)
    app_window = Window.partitionBy("app")
    is_major = (
        F.sum(when(last_week.holds("day"), col("dau"))).over(app_window) >= min_dau * 7
    )
    daily_series = (
        only_apps(daily, apps)
        .filter(period.holds("day") & (col("dau") > 0))
        .select(
            "day",
            "dau",
            "new_users",
            *alias_columns(
                series=when(holds(is_major), col("app")).otherwise(MINOR_APPS_LABEL),
                is_apps_first=col("day") == F.min("day").over(app_window),
            ),
        )
        .groupBy("series", "day")
        .agg(
            *alias_columns(
                apps=count_if("is_apps_first"),
                dau=F.sum("dau"),
                new_users=F.sum("new_users"),
            )
        )
        .withColumn("apps", group_sum("apps", "series"))
    )
    # After gap filling, every series has one row per day, so the mean over rows equals the daily mean.
    completed_day_dau = when(
        (col("day") < today) & (col("total_dau") > 0), col("total_dau")
    )
    return (
        fill_gaps(
            daily_series,
            ["series"],
            "day",
            ["dau", "new_users"],
            period.start,
            period.end,
        )
        .withColumn("total_dau", group_sum("dau", "day"))
        .withColumn(
            "mean_total_dau",
            avg(completed_day_dau).over(Window.partitionBy(*_GRAND_TOTAL_KEYS)),
        )
    )


def funnel_triage(
    health: DataFrame, daily: DataFrame, apps: DataFrame, day: date
) -> DataFrame:
    """Rank apps by funnel verdict, most urgent first, then by descending DAU on ``day``."""
    app_dau = daily.filter(col("day") == day).select("app", "dau")
    priority = array_position(lit(list(VERDICTS)), col("verdict"))
    return (
        apps.select("app")
        .join(health, "app", "left")
        .join(app_dau, "app", "left")
        .withColumn("verdict", label_if_null("verdict", "none"))
        .select(
            "app",
            row_number()
            .over(Window.orderBy(priority, zero_if_null("dau").desc(), "app"))
            .alias("place"),
            "verdict",
            "base",
            "worst_step",
            "worst_conversion",
            "overall",
            "dau",
            count("*").over(Window.partitionBy("verdict")).alias("verdict_apps"),
        )
    )
