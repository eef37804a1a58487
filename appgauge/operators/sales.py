"""Store sales reports (the source of truth for purchases) and manual orders not yet reported."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    lower,
    regexp_replace,
    replace,
    right,
    struct,
    trim,
    unix_micros,
    when,
)

from appgauge.execution import broadcast_if_small
from appgauge.functions.clock import SECOND, to_local_date
from appgauge.functions.columns import alias_without_pushdown, alias_columns
from appgauge.functions.numbers import (
    MONEY_TYPE,
    finite_or_null,
    zero_if_null,
    parse_money,
    ratio,
)
from appgauge.functions.text import null_if_empty, label_if_null
from appgauge.operators.merges import keep_latest
from appgauge.operators.registry import OTHER, attribute_by_package, get_listed_apps
from appgauge.operators.shaping import union_all
from appgauge.operators.validation import with_reject_reason
from appgauge.settings import DayRange, Settings
from appgauge.sources.schemas import SALES_FIELDS

REPORT_SNAPSHOT_KEY = ("month", "fetched_at")

_VALID_MONTH_PATTERN = re.compile("[1-9][0-9]{3}(0[1-9]|1[0-2])")
_SALES_KEY = ("day", "package_id", "currency")
_IS_COUNTED = "sign IS NOT NULL AND reject_reason IS NULL"


def _parse_report_month() -> Column:
    return right(regexp_replace("report_file", "[^0-9]+", ""), lit(6))


def parse_sales_lines(orders: DataFrame, zone: str) -> DataFrame:
    """Parse and validate report lines. ``sign`` is +1 for a charge, -1 for a refund, else null."""

    def clean_text(name: str) -> Column:
        return trim(label_if_null(name, ""))

    def parse_price(name: str) -> Column:
        return F.abs(
            parse_money(
                label_if_null(null_if_empty(replace(clean_text(name), lit(","))), "0")
            )
        )

    status = lower(clean_text("financial_status"))
    is_refund = status.contains("refund") | status.contains("chargeback")
    timestamp = clean_text("order_charged_timestamp")
    epoch_seconds = when(
        timestamp.rlike(r"\A[0-9]{1,10}\z"), timestamp.try_cast("bigint")
    )
    lines = orders.select(
        "fetched_at",
        *alias_columns(
            month=_parse_report_month(),
            order_number=clean_text("order_number"),
            status=clean_text("financial_status"),
            package_id=clean_text("package_id"),
            currency=clean_text("currency_of_sale"),
            as_written=struct(*SALES_FIELDS),
        ),
        alias_without_pushdown(
            sign=when(is_refund, -1).when(status == "charged", 1),
            unix=epoch_seconds,
            price=parse_price("item_price"),
            charged=parse_price("charged_amount"),
        ),
    ).withColumn("day", to_local_date(col("unix") * SECOND, zone))
    reject_rules = {
        "bad_timestamp": col("unix").isNull(),
        "blank_package": col("package_id") == "",
        "blank_currency": col("currency") == "",
        "bad_price": col("price").isNull() | col("charged").isNull(),
    }
    is_transaction = col("sign").isNotNull()
    return with_reject_reason(
        lines, **{name: is_transaction & rule for name, rule in reject_rules.items()}
    )


def get_latest_report_snapshots(orders: DataFrame) -> DataFrame:
    """Return the raw lines of each month's latest snapshot, which fully replaces earlier ones."""
    lines = orders.withColumn("month", _parse_report_month())
    latest = lines.groupBy("month").agg(F.max("fetched_at").alias("fetched_at"))
    return lines.join(broadcast_if_small(latest), list(REPORT_SNAPSHOT_KEY), "semi")


def monthly_sales(lines: DataFrame) -> DataFrame:
    """Aggregate each month's latest snapshot by day, package and currency.

    A snapshot's skipped and rejected lines are grouped into one row with a null day, so a month
    with no valid sales still appears as reported.
    """
    sign = col("sign")
    group_cols = (when(expr(_IS_COUNTED), col(name)).alias(name) for name in _SALES_KEY)
    snapshots = lines.groupBy(*REPORT_SNAPSHOT_KEY, *group_cols).agg(
        *alias_columns(
            net=F.sum(sign * col("price")).try_cast(MONEY_TYPE),
            gross=F.sum(sign * col("charged")).try_cast(MONEY_TYPE),
            net_orders=F.sum(sign),
            refunds=count_if(sign < 0),
            last_unix=F.max("unix"),
        )
    )
    return keep_latest(snapshots, ["month"], "fetched_at")


def filter_counted_sales(monthly: DataFrame) -> DataFrame:
    return monthly.filter("day IS NOT NULL")


def daily_sales(monthly: DataFrame) -> DataFrame:
    """Sum `monthly_sales` across months, since a business day can span two reports."""
    return (
        filter_counted_sales(monthly)
        .groupBy(*_SALES_KEY)
        .agg(
            *alias_columns(
                net=F.sum("net").cast(MONEY_TYPE),
                gross=F.sum("gross").cast(MONEY_TYPE),
                net_orders=F.sum("net_orders"),
                refunds=F.sum("refunds"),
                last_unix=F.max("last_unix"),
            )
        )
    )


def count_skipped_statuses(lines: DataFrame) -> DataFrame:
    """Count lines that are neither a charge nor a refund, per month and status."""
    return (
        lines.filter("sign IS NULL")
        .groupBy("month", "status")
        .agg(count("*").alias("lines"))
    )


def compute_month_coverage(monthly: DataFrame) -> DataFrame:
    """Return each reported month's download time and the day and minute of its last order.

    ``last_minute`` is in epoch seconds, truncated to the minute to match the store console.
    """
    last_order_ts = F.max(when(col("day").isNotNull(), col("last_unix")))
    return monthly.groupBy(*REPORT_SNAPSHOT_KEY).agg(
        *alias_columns(
            last_day=F.max("day"),
            last_minute=last_order_ts - last_order_ts % 60,
        )
    )


@dataclass(frozen=True)
class Coverage:
    """The period covered by sales reports. Other purchase sources are only used outside it."""

    months: tuple[str, ...] = ()
    last_day: date | None = None
    last_minute: int | None = None

    @classmethod
    def of(cls, monthly: DataFrame) -> Coverage:
        """Build from `monthly_sales` output. Collects one row per reported month to the driver."""
        months = compute_month_coverage(monthly).collect()
        months_with_orders = [month for month in months if month.last_day]
        return cls(
            tuple(sorted(month.month for month in months)),
            max((month.last_day for month in months_with_orders), default=None),
            max((month.last_minute for month in months_with_orders), default=None),
        )

    def reaches(self, date_col: str) -> Column:
        """Check whether a date is on or before the last reported day."""
        return col(date_col) <= self.last_day if self.last_day else lit(False)

    def covers(self, date_col: str) -> Column:
        """Check whether a date satisfies `reaches` and its month has a report."""
        month = replace(col(date_col).cast("string").substr(1, 7), lit("-"))
        return self.reaches(date_col) & month.isin(*self.months)

    def stretches(self) -> list[DayRange]:
        """Return the contiguous date ranges for which `covers` is true."""
        ranges: list[DayRange] = []
        for year_month in filter(_VALID_MONTH_PATTERN.fullmatch, self.months):
            month = DayRange.month_of(date.fromisoformat(f"{year_month}01"))
            if self.last_day and month.start <= self.last_day:
                is_contiguous = ranges and (month.start - ranges[-1].end).days == 1
                start = ranges.pop().start if is_contiguous else month.start
                ranges.append(DayRange(start, min(month.end, self.last_day)))
        return ranges


def filter_unreported_events(
    events: DataFrame, coverage: Coverage, settings: Settings
) -> DataFrame:
    """Filter to events that can still affect revenue, typically a small part of the history.

    Filtering on the raw timestamp enables data skipping via Parquet statistics. The last two days
    of each covered range are kept, since a void just after it can match a purchase a day earlier.
    """
    event_ts = col("event_timestamp")
    for date_range in coverage.stretches():
        skip_start, skip_end = map(
            settings.midnight, (date_range.start, date_range.end - timedelta(1))
        )
        events = events.filter((event_ts < skip_start) | (event_ts >= skip_end))
    return events


def get_pending_manual_orders(
    manual_orders: DataFrame,
    coverage: Coverage,
    voids: DataFrame,
    registry: DataFrame,
    base_currency: str,
) -> DataFrame:
    """Return manual orders that are not yet in a report and have not been voided.

    ``earn`` is already net of tax and fee. A missing currency defaults to ``base_currency``.
    """
    orders = manual_orders.filter("order_date IS NOT NULL")
    if coverage.last_minute is not None:
        orders = orders.filter(
            unix_micros("ordered_at") > coverage.last_minute * SECOND
        )
    voided_ids = voids.select(col("void_id").alias("order_id")).distinct()
    pending_orders = orders.join(voided_ids, "order_id", "anti")
    return attribute_by_package(pending_orders, registry).select(
        "order_id",
        "app",
        *alias_columns(
            day="order_date",
            currency=label_if_null(null_if_empty("currency"), base_currency),
            earn=zero_if_null("earn").cast(MONEY_TYPE),
        ),
    )


def count_paid_app_buyers(
    monthly: DataFrame, pending_orders: DataFrame, registry: DataFrame
) -> DataFrame:
    """Count buyers per paid app. Reported orders are already net of refunds."""
    paid_apps = (
        get_listed_apps(registry).filter("biz = 'paid'").select("app", "package_id")
    )
    reported = filter_counted_sales(monthly).join(paid_apps, "package_id")
    order_counts = union_all(
        [
            paid_apps.select("app"),
            reported.select(
                "app",
                *alias_columns(report_orders="net_orders", report_refunds="refunds"),
            ),
            pending_orders.join(paid_apps, "app", "semi").select(
                "app", lit(1).alias("pending_orders")
            ),
        ]
    )
    sum_exprs = (
        zero_if_null(F.sum(name)).alias(name) for name in order_counts.columns[1:]
    )
    buyers = col("report_orders") + col("pending_orders")
    return order_counts.groupBy("app").agg(*sum_exprs).withColumn("buyers", buyers)


def get_charged_lines(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the valid charges from `parse_sales_lines` output, adding ``app``."""
    return attribute_by_package(lines.filter(f"{_IS_COUNTED} AND sign > 0"), registry)


def audit_tax_rates(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Compare the effective and configured tax rates of valid charges from `parse_sales_lines`.

    Event revenue is the list price net of the configured rate, so an ``estimate_ratio`` above 1
    means it is overstated. Results are per currency and also per buyer country, since countries
    can share a currency.
    """
    country = label_if_null(
        null_if_empty(trim("as_written.buyer_country")), "(unknown)"
    )
    charges = lines.filter(f"{_IS_COUNTED} AND sign > 0 AND price > 0 AND charged > 0")
    totals = (
        charges.withColumn("country", country)
        .groupingSets([["currency", "country"], ["currency"]], "currency", "country")
        .agg(
            *alias_columns(
                charges=count("*"), net=F.sum("price"), gross=F.sum("charged")
            )
        )
    )
    tax_rates = rules.select("currency", finite_or_null("tax_rate").alias("rate"))
    net = col("net")
    gross = col("gross")
    rate = zero_if_null("rate")
    return totals.join(tax_rates, "currency", "left").select(
        "currency",
        *alias_columns(
            scope=when(col("country").isNull(), "currency").otherwise("country"),
            country=label_if_null("country", "all"),
            charges="charges",
            net=net.try_cast(MONEY_TYPE),
            gross=gross.try_cast(MONEY_TYPE),
            measured_rate=(gross - net).cast("double") / net,
            tax_rate=rate,
            configured=col("rate").isNotNull(),
            estimate_ratio=ratio(gross, 1 + rate) / net,
        ),
    )


def count_unlogged_orders(
    lines: DataFrame, logged_orders: DataFrame, registry: DataFrame
) -> DataFrame:
    """Count charged orders missing from ``logged_orders`` (app, order_number), per app and day."""
    charges = get_charged_lines(lines, registry)
    logged_keys = (
        logged_orders.filter(col("app") != OTHER)
        .distinct()
        .withColumn("is_logged", lit(True))
    )
    order_count = count("*")
    logged_count = count("is_logged")
    return (
        charges.select("app", "day", "order_number")
        .distinct()
        .join(logged_keys, ["app", "order_number"], "left")
        .groupBy("app", "day")
        .agg(
            *alias_columns(
                charged_orders=order_count,
                logged=logged_count,
                unlogged=order_count - logged_count,
                unlogged_share=ratio(order_count - logged_count, order_count),
            )
        )
    )
