"""Marketing spend. Payloads restate recent days at three grains whose totals do not reconcile.

The account total is authoritative. Campaign lines attribute spend to apps, and country lines
attribute it to markets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    lag,
    lit,
    max_by,
    min_by,
    shiftright,
    sort_array,
    trim,
)

from appgauge.functions.clock import parse_iso_day
from appgauge.functions.columns import alias_without_pushdown, alias_columns
from appgauge.functions.numbers import finite_or_null, zero_if_null, round_half_even
from appgauge.functions.text import null_if_empty, label_if_null
from appgauge.operators.merges import keep_latest
from appgauge.operators.registry import UNASSIGNED, build_package_lookup
from appgauge.operators.shaping import union_all
from appgauge.operators.validation import filter_accepted, with_reject_reason
from appgauge.settings import DayRange

SPEND_CURRENCY = "KRW"
ACCOUNT_DAY_KEY = ("account_id", "day")
ACCOUNT_DAY_COUNTRY_KEY = (*ACCOUNT_DAY_KEY, "iso_code")

_COUNTRY_MEASURES = ("cost", "conversions", "click_count", "impressions")
_LINE_BLOCK_BITS = 16


def _parse_spend_lines(spend: DataFrame, grain: str) -> DataFrame:
    return spend.filter(col("grain") == grain).select(
        "*",
        alias_without_pushdown(
            day=parse_iso_day("spend_date"), cost=round_half_even("cost_krw")
        ),
    )


def parse_account_lines(spend: DataFrame) -> DataFrame:
    """Parse account totals, adding ``day``, rounded ``cost`` and ``reject_reason``."""
    return with_reject_reason(
        _parse_spend_lines(spend, "account"),
        bad_date=col("day").isNull(),
        missing_cost=col("cost").isNull(),
        negative_cost=col("cost") < 0,
    )


def account_spend(lines: DataFrame) -> DataFrame:
    """Return the ``cost`` and ``line_id`` of the latest accepted line per account and day."""
    by_account_day = filter_accepted(lines).groupBy(*ACCOUNT_DAY_KEY)
    return by_account_day.agg(
        *alias_columns(cost=max_by("cost", "line_id"), line_id=F.max("line_id"))
    )


def restate_account_spend(existing: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute `account_spend` incrementally from ``existing`` rows and count ``restatements``.

    A restatement is a line whose cost differs from the previous line's. Lines up to the existing
    ``line_id`` were already applied and are skipped. Costs are compared within blocks of 65,536
    line IDs and then across block boundaries, which keeps windows small for high-volume accounts.
    """
    watermarks = existing.select(*ACCOUNT_DAY_KEY, col("line_id").alias("applied"))
    new_lines = (
        filter_accepted(lines)
        .join(watermarks, list(ACCOUNT_DAY_KEY), "left")
        .filter("applied IS NULL OR line_id > applied")
        .select(*ACCOUNT_DAY_KEY, "cost", "line_id", lit(0).alias("restatements"))
    )
    segments = (
        union_all([existing, new_lines])
        .select(
            "*",
            *alias_columns(
                opening_cost="cost", block=shiftright("line_id", _LINE_BLOCK_BITS)
            ),
        )
        .repartition(*ACCOUNT_DAY_KEY, "block")
    )
    for keys in ([*ACCOUNT_DAY_KEY, "block"], ACCOUNT_DAY_KEY):
        previous_cost = lag("cost").over(Window.partitionBy(*keys).orderBy("line_id"))
        segments = (
            segments.withColumn("restates", col("opening_cost") != previous_cost)
            .groupBy(*keys)
            .agg(
                *alias_columns(
                    opening_cost=min_by("opening_cost", "line_id"),
                    cost=max_by("cost", "line_id"),
                    line_id=F.max("line_id"),
                    restatements=F.sum("restatements") + count_if("restates"),
                )
            )
        )
    return segments.drop("opening_cost")


def compute_daily_spend(accounts: DataFrame) -> DataFrame:
    """Sum ``cost`` per day across all accounts."""
    return accounts.groupBy("day").agg(F.sum("cost").alias("cost"))


def daily_spend_audit(accounts: DataFrame) -> DataFrame:
    """Return the total cost, account count and restatement count per day."""
    return accounts.groupBy("day").agg(
        *alias_columns(
            cost=F.sum("cost"), accounts=count("*"), restatements=F.sum("restatements")
        )
    )


def parse_campaign_lines(spend: DataFrame) -> DataFrame:
    return with_reject_reason(
        _parse_spend_lines(spend, "campaign"), bad_date=col("day").isNull()
    )


def campaign_spend(lines: DataFrame) -> DataFrame:
    """Sum cost per account, day and package, keeping only the latest payload per account and day."""
    package = label_if_null(null_if_empty(trim("package_id")), "(unspecified)")
    payload_totals = (
        filter_accepted(lines)
        .groupBy(*ACCOUNT_DAY_KEY, package.alias("package_id"), "payload_id")
        .agg(
            *alias_columns(
                cost=F.sum(zero_if_null("cost")),
                conversions=F.sum(zero_if_null(finite_or_null("conversions"))),
                campaigns=sort_array(collect_set(null_if_empty("campaign"))),
            )
        )
    )
    return keep_latest(payload_totals, ACCOUNT_DAY_KEY, "payload_id")


def parse_country_lines(spend: DataFrame, countries: DataFrame) -> DataFrame:
    """Parse country lines, adding ``day``, rounded ``cost``, ``iso_code`` and ``reject_reason``."""
    return with_reject_reason(
        _parse_spend_lines(spend, "country").join(
            countries.select("geo_id", "iso_code"), "geo_id", "left"
        ),
        bad_date=col("day").isNull(),
        unknown_geo_id=col("iso_code").isNull(),
    )


def country_spend(lines: DataFrame) -> DataFrame:
    """Deduplicate to the latest line with nonzero cost or clicks per account, day and country."""
    zero_filled = {name: zero_if_null(name) for name in _COUNTRY_MEASURES}
    return (
        filter_accepted(lines)
        .withColumns(
            {**zero_filled, "conversions": zero_if_null(finite_or_null("conversions"))}
        )
        .filter("cost != 0 OR click_count != 0")
        .groupBy(*ACCOUNT_DAY_COUNTRY_KEY)
        .agg(
            *(max_by(name, "line_id").alias(name) for name in _COUNTRY_MEASURES),
            F.max("line_id").alias("line_id"),
        )
    )


def daily_country_spend(accounts: DataFrame) -> DataFrame:
    """Sum `country_spend` across accounts."""
    return accounts.groupBy("day", "iso_code").agg(
        *(F.sum(n).alias(n) for n in _COUNTRY_MEASURES)
    )


def find_unknown_geo_ids(lines: DataFrame) -> DataFrame:
    """Count `parse_country_lines` rows for each geo ID missing from the country lookup."""
    unmatched = lines.filter("iso_code IS NULL").groupBy("geo_id")
    return unmatched.agg(
        *alias_columns(lines=count("*"), last_received=F.max("received_at"))
    )


def allocate_spend(
    accounts: DataFrame, campaigns: DataFrame, registry: DataFrame, period: DayRange
) -> DataFrame:
    """Allocate each nonzero daily total to registered apps, with the remainder as `UNASSIGNED`.

    Campaign costs are never scaled, even when their sum exceeds the total.
    """
    in_period = period.holds("day")
    daily_totals = (
        compute_daily_spend(accounts.filter(in_period))
        .filter("cost != 0")
        .toDF("day", "day_total")
    )
    app_spend = (
        campaigns.filter(in_period)
        .join(build_package_lookup(registry), "package_id")
        .groupBy("day", "app")
        .agg(F.sum("cost").alias("cost"))
    )
    day_window = Window.partitionBy("day")
    remainder = col("day_total") - zero_if_null(F.sum("cost").over(day_window))
    return (
        union_all([app_spend, daily_totals.withColumn("app", lit(UNASSIGNED))])
        .select(
            "day",
            "app",
            *alias_columns(
                cost=coalesce("cost", remainder),
                day_total=F.max("day_total").over(day_window),
            ),
        )
        .filter("day_total IS NOT NULL")
        .filter((col("app") != UNASSIGNED) | (col("cost") > 0))
    )
