"""User acquisition cost by country and revenue per install."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, explode, lit, upper, when

from appgauge.functions import params
from appgauge.functions.columns import alias_without_pushdown, holds, alias_columns
from appgauge.functions.numbers import (
    null_if_zero,
    zero_if_null,
    ratio,
    round_half_even,
)
from appgauge.operators.fx import ExchangeRates, net_of_tax_and_fee
from appgauge.operators.registry import with_country_codes
from appgauge.operators.user_facts import USER_KEY, is_event
from appgauge.settings import Settings

COUNTRY_FACTS = ("first_country", "first_event_date", "purchases")

# Ads cannot be bought in these countries, so they are expected to have no geo id.
NO_AD_COUNTRIES = ("Iran", "Cuba", "North Korea", "Syria", "Sudan")


def aggregate_country_costs(spend: DataFrame) -> DataFrame:
    """Sum cost, conversions and clicks per country, with the first and last day of its data."""
    return spend.groupBy("iso_code").agg(
        *(F.sum(name).alias(name) for name in ("cost", "conversions", "click_count")),
        *alias_columns(first_day=F.min("day"), last_day=F.max("day")),
    )


def country_roi(users: DataFrame, costs: DataFrame, countries: DataFrame) -> DataFrame:
    """Join user and payer counts by first-seen country with `aggregate_country_costs` output.

    Country costs have a shorter history than the events, so they are divided only by users
    acquired within ``spend_from``..``spend_to``. Few of those users have paid yet, so
    ``expected_cost`` also estimates the cost per payer from the full window's payer rate.
    """
    spend_from, spend_to = costs.agg(F.min("first_day"), F.max("last_day")).first()
    in_spend_window = lit(False)
    if spend_from:
        in_spend_window = col("first_event_date").between(
            f"{spend_from:%Y%m%d}", f"{spend_to:%Y%m%d}"
        )
    is_payer = col("purchases") > 0
    country_counts = users.groupBy(col("first_country").alias("country")).agg(
        *alias_columns(
            users=F.count("*"),
            payers=count_if(is_payer),
            win_users=count_if(in_spend_window),
            win_payers=count_if(in_spend_window & is_payer),
        )
    )

    def cost_per(count: Column, multiplier: Column | int = 1) -> Column:
        return round_half_even(
            ratio(null_if_zero("cost").cast("double") * multiplier, count)
        )

    return (
        with_country_codes(country_counts, countries)
        .join(costs, "iso_code", "left")
        .select(
            "country",
            "iso_code",
            "users",
            "payers",
            *alias_columns(
                payers_per_1k=ratio(col("payers") * 1000, "users"),
                cost=zero_if_null("cost"),
            ),
            "win_users",
            "win_payers",
            *alias_columns(
                cpi=cost_per(col("win_users")),
                cost_per_payer=cost_per(col("win_payers")),
                expected_cost=cost_per(col("win_users") * col("payers"), col("users")),
                spend_from=lit(spend_from).cast("date"),
                spend_to=lit(spend_to).cast("date"),
            ),
        )
    )


def find_unmapped_countries(
    roi: DataFrame, expected_unmapped: Sequence[str] = NO_AD_COUNTRIES
) -> DataFrame:
    """Return `country_roi` countries unexpectedly missing an ISO code; costs cannot join to them."""
    is_unmapped = col("iso_code").isNull() & ~col("country").isin(*expected_unmapped)
    return roi.filter(is_unmapped).select("country", "users", "payers")


def _aggregate_installs_and_payments(
    events: DataFrame, rates: ExchangeRates, settings: Settings
) -> DataFrame:
    """Compute ``installed`` and ``paid`` flags and ``net`` revenue per user and shard date.

    All other events are aggregated into one null-user row per app and date, which preserves the
    app's date range without a second scan.
    """
    is_test_device = holds(col("device_model").isin(*settings.test_models))
    currency = upper(params.string_value("currency"))
    is_valid_purchase = is_event("purchase") & ~is_test_device & (currency != "")
    is_install = is_event("first_open")
    is_payment = col("value") > 0
    by_currency = (
        events.select(
            "*",
            alias_without_pushdown(
                value=when(is_valid_purchase, params.as_amount("value"))
            ),
        )
        .groupBy(
            "app",
            "table_date",
            *alias_columns(
                user_pseudo_id=when(is_install | is_payment, col("user_pseudo_id")),
                day=when(is_payment, col("event_day")),
                currency=when(is_payment, currency),
            ),
        )
        .agg(
            *alias_columns(
                installed=F.max(is_install), value=F.sum(when(is_payment, col("value")))
            )
        )
    )
    net_revenue = F.sum(net_of_tax_and_fee("value", settings.store_fee))
    return (
        rates.attach(by_currency)
        .groupBy(*USER_KEY, "table_date")
        .agg(
            *alias_columns(
                installed=F.max("installed"), paid=F.max(is_payment), net=net_revenue
            )
        )
    )


def cohort_purchase_value(
    events: DataFrame,
    rates: ExchangeRates,
    settings: Settings,
    days: Sequence[int] = (0, 7, 30),
) -> DataFrame:
    """Compute cumulative net purchase revenue per install at each of ``days`` a cohort has reached."""
    is_install = col("installed") & col("user_pseudo_id").isNotNull()
    cohort_day = F.min(when(is_install, col("table_date"))).over(
        Window.partitionBy(*USER_KEY)
    )
    within_horizon = datediff("table_date", "cohort_day").between(0, col("day_n"))
    cohort_users = (
        _aggregate_installs_and_payments(events, rates, settings)
        .withColumn("cohort_day", cohort_day)
        .withColumn("day_n", explode(lit(list(days))))
        .groupBy(*USER_KEY, "cohort_day", "day_n")
        .agg(
            *alias_columns(
                paid=F.max(within_horizon & col("paid")),
                net=F.sum(when(within_horizon, col("net"))),
                last_seen=F.max("table_date"),
            )
        )
    )
    cohort_totals = cohort_users.groupBy("app", "cohort_day", "day_n").agg(
        *alias_columns(
            base=F.count("*"),
            payers=count_if("paid"),
            net_krw=zero_if_null(F.sum("net")),
            last_seen=F.max("last_seen"),
        )
    )
    return (
        cohort_totals.withColumn(
            "last_day", F.max("last_seen").over(Window.partitionBy("app"))
        )
        .filter(datediff("last_day", "cohort_day") >= col("day_n"))
        .drop("last_seen", "last_day")
        .withColumn("value_per_install", ratio("net_krw", "base"))
    )
