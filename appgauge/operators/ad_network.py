"""The ad network's earnings reports: daily revenue by app name, and earnings by country."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, col, lower, when

from appgauge.functions.clock import parse_compact_day
from appgauge.functions.columns import alias_without_pushdown, alias_columns
from appgauge.functions.numbers import MONEY_TYPE, zero_if_null, parse_integer, ratio
from appgauge.functions.text import null_if_empty, label_if_null
from appgauge.operators.merges import keep_latest
from appgauge.operators.shaping import group_sum, share_of_group
from appgauge.operators.validation import filter_accepted, with_reject_reason

AD_CURRENCY = "USD"
ACCOUNT_DAY_KEYS = ("account_id", "day")

_MICRO = Decimal("0.000001")


def _dimension(path: str) -> Column:
    return col(f"report_row.dimension_values.{path}")


def _metric(path: str) -> Column:
    return zero_if_null(
        parse_integer(col(f"report_row.metric_values.{path}"), max_digits=18)
    )


def _earnings() -> Column:
    return _metric("estimated_earnings.micros_value").cast("decimal(18,0)") * _MICRO


def parse_daily_entries(report: DataFrame) -> DataFrame:
    """Parse daily report entries, adding ``day``, ``ad_name``, ``usd`` and ``reject_reason``.

    Each entry is rounded to cents before aggregation to match the network's statements.
    """
    app_name = coalesce(
        *(
            null_if_empty(_dimension(path))
            for path in ("app.display_label", "app.value")
        )
    )
    entries = report.filter("report_kind = 'daily' AND report_row IS NOT NULL").select(
        "*",
        alias_without_pushdown(
            day=parse_compact_day(_dimension("report_date.value")),
            ad_name=label_if_null(app_name, "(unknown)"),
            usd=bround(_earnings(), 2).cast(MONEY_TYPE),
        ),
    )
    return with_reject_reason(entries, bad_date=col("day").isNull())


def filter_positive_earnings(entries: DataFrame) -> DataFrame:
    return filter_accepted(entries).filter("usd > 0")


def account_revenue(entries: DataFrame) -> DataFrame:
    """Sum USD revenue per account, day and ad name.

    Later pulls restate earlier ones, so only the latest pull for each account and day is kept.
    """
    pull_totals = (
        filter_positive_earnings(entries)
        .groupBy(*ACCOUNT_DAY_KEYS, "ad_name", "pull_id")
        .agg(F.sum("usd").cast(MONEY_TYPE).alias("usd"))
    )
    return keep_latest(pull_totals, ACCOUNT_DAY_KEYS, "pull_id")


def revenue_by_name(accounts: DataFrame) -> DataFrame:
    """Sum `account_revenue` across accounts and add each day's total over all ad names."""
    name_totals = accounts.groupBy("day", "ad_name").agg(
        F.sum("usd").cast(MONEY_TYPE).alias("usd")
    )
    return name_totals.withColumn("day_usd", group_sum("usd", "day").cast(MONEY_TYPE))


def revenue_by_day(accounts: DataFrame) -> DataFrame:
    return accounts.groupBy("day").agg(F.sum("usd").cast(MONEY_TYPE).alias("usd"))


def ecpm_by_country(report: DataFrame, name_contains: str) -> DataFrame:
    """Compute earnings, share and eCPM per country for ad names containing ``name_contains``.

    Country reports are cumulative, so only each account's latest report is used, even if it no
    longer lists the app.
    """
    matches_name = lower(_dimension("app.display_label")).contains(
        name_contains.lower()
    )
    country = when(
        matches_name, label_if_null(null_if_empty(_dimension("country.value")), "??")
    )
    pull_totals = (
        report.filter("report_kind = 'country'")
        .groupBy("account_id", "pull_id", country.alias("country"))
        .agg(
            *alias_columns(
                usd=F.sum(_earnings()),
                impressions=F.sum(_metric("impressions.integer_value")),
            )
        )
    )
    return (
        keep_latest(pull_totals, ["account_id"], "pull_id")
        .filter("country IS NOT NULL")
        .groupBy("country")
        .agg(
            *alias_columns(
                usd=F.sum("usd").cast("double"), impressions=F.sum("impressions")
            )
        )
        .select(
            "*",
            *alias_columns(
                share=share_of_group("usd"),
                ecpm=zero_if_null(ratio(col("usd") * 1000, "impressions")),
            ),
        )
    )
