"""Marketing audits: ad spend payback and reconciliation of reported installs.

Like the board reports, these use daily aggregates, which stay small regardless of event volume.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    datediff,
    explode,
    last_day,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    trunc,
    when,
)

from appgauge.functions.columns import alias_columns
from appgauge.functions.numbers import zero_if_null, ratio
from appgauge.operators.fx import ExchangeRates
from appgauge.operators.ledger import filter_series
from appgauge.operators.registry import (
    TOTAL,
    get_listed_apps,
    only_apps,
    build_package_lookup,
)
from appgauge.operators.shaping import add_rollup_rows, fill_gaps, union_all
from appgauge.operators.spend import compute_daily_spend
from appgauge.settings import SPEND, DayRange


def monthly_cash_profit(
    revenue: DataFrame,
    accounts: DataFrame,
    ledger: DataFrame,
    rates: ExchangeRates,
    today: date,
    credit_period: DayRange | None = None,
) -> DataFrame:
    """Compute monthly revenue, spend and profit, separating out spend during ``credit_period``.

    Promotional credit is not a cash cost, so a month can be cash-positive and still show a loss.
    Manually entered spend is the fallback for days with no advertiser account data.
    """
    reported_spend = compute_daily_spend(accounts).toDF("day", "spent")
    manual_spend = rates.attach(
        filter_series(ledger, SPEND).join(reported_spend, "day", "anti")
    )
    sources = [
        revenue.select("day", (col("ad_krw") + col("purchase_krw")).alias("earned")),
        manual_spend.select("day", (col("amount") * col("rate")).alias("spent")),
        reported_spend,
    ]
    daily_totals = (
        union_all(sources)
        .filter(col("day") <= today)
        .groupBy("day")
        .agg(*(zero_if_null(F.sum(name)).alias(name) for name in ("earned", "spent")))
    )
    is_credit_day = is_credit_month = lit(False)
    if credit_period:
        is_credit_day = credit_period.holds("day")
        is_credit_month = (col("month") <= credit_period.end) & (
            last_day("month") >= credit_period.start
        )
    cash_profit = col("revenue_krw") - col("cash_krw")
    return (
        fill_gaps(daily_totals, (), "day", ["earned", "spent"], last=today)
        .groupBy(trunc("day", "month").alias("month"))
        .agg(
            *alias_columns(
                revenue_krw=F.sum("earned"),
                credit_krw=zero_if_null(F.sum(when(is_credit_day, col("spent")))),
                cash_krw=zero_if_null(F.sum(when(~is_credit_day, col("spent")))),
            )
        )
        .select(
            "*",
            *alias_columns(
                profit_krw=cash_profit - col("credit_krw"),
                cash_profit_krw=cash_profit,
                total_cash_profit_krw=F.sum(cash_profit).over(Window.orderBy("month")),
                on_credit=is_credit_month,
            ),
        )
    )


def conversion_audit(
    campaigns: DataFrame, daily_metrics: DataFrame, registry: DataFrame
) -> DataFrame:
    """Compare installs reported by the ad platform with all new users measured by the apps."""
    app_campaigns = campaigns.join(build_package_lookup(registry), "package_id", "left")
    reported_conversions = (
        add_rollup_rows(app_campaigns, "app", TOTAL)
        .filter("app IS NOT NULL")
        .groupBy("app", "day")
        .agg(
            *alias_columns(
                cost=F.sum("cost"), conversions=F.round(F.sum("conversions"), 4)
            )
        )
    )
    measured_installs = (
        add_rollup_rows(
            only_apps(daily_metrics, get_listed_apps(registry)), "app", TOTAL
        )
        .groupBy("app", "day")
        .agg(F.sum("new_users").alias("installs"))
    )

    def cost_per(divisor: str) -> Column:
        return when((col("cost") > 0) & (col(divisor) > 0), col("cost") / col(divisor))

    return reported_conversions.join(measured_installs, ["app", "day"], "left").select(
        "*",
        (col("conversions") > col("installs")).alias("overclaimed"),
        *alias_columns(
            claimed_cpi=cost_per("conversions"), measured_cpi=cost_per("installs")
        ),
    )


def cohort_payback(
    install_matrix: DataFrame,
    revenue: DataFrame,
    allocated_spend: DataFrame,
    horizon_days: int = 30,
) -> DataFrame:
    """Compare each install cohort's cumulative revenue by age in days with its install-day spend.

    Ad earnings and store reports have no user IDs, so daily revenue is allocated equally across
    that day's active users, including those in no cohort. Revenue on days with no users stays
    unallocated. ``install_matrix`` is the output of `build_install_matrix`, and
    ``allocated_spend`` is the spend per app and day.
    """
    daily_revenue = revenue.select(
        "app",
        *alias_columns(table_date="day", earned=col("ad_krw") + col("purchase_krw")),
    )
    app_window = Window.partitionBy("app")
    daily_users = F.sum("users").over(Window.partitionBy("app", "table_date"))
    cell = struct(
        *alias_columns(
            active="users", share=ratio(col("earned") * col("users"), daily_users)
        )
    )
    cohorts = (
        install_matrix.join(daily_revenue, ["app", "table_date"], "left")
        .withColumn("last_day", F.max("table_date").over(app_window))
        .withColumns({"cell": cell, "age": datediff("table_date", "cohort_day")})
        .filter(col("age").between(0, horizon_days) & (col("users") > 0))
        .groupBy("app", "cohort_day", "last_day")
        .agg(map_from_entries(collect_list(struct("age", "cell"))).alias("cells"))
    )
    observed_ages = sequence(
        lit(0), least(lit(horizon_days), datediff("last_day", "cohort_day"))
    )
    day_n_cell = col("cells")[col("day_n")]
    cohort_window = Window.partitionBy("app", "cohort_day").orderBy("day_n")
    cum_revenue = F.sum(zero_if_null(day_n_cell["share"])).over(cohort_window)
    cohort_size = col("cells")[0]["active"]
    cohort_spend = allocated_spend.select(
        "app", *alias_columns(cohort_day="day", spend="cost")
    )
    return (
        cohorts.join(cohort_spend, ["app", "cohort_day"], "left")
        .withColumn("day_n", explode(observed_ages))
        .select(
            "app",
            "cohort_day",
            "day_n",
            *alias_columns(base=cohort_size, active=zero_if_null(day_n_cell["active"])),
            *alias_columns(
                revenue_krw=cum_revenue,
                ltv=cum_revenue / cohort_size,
                spend="spend",
                cpi=col("spend") / cohort_size,
            ),
            when(col("spend") > 0, cum_revenue / col("spend")).alias("recovered"),
        )
    )
