"""Net revenue per app and day, combining overlapping sources without double counting.

======================  ==========================================  =========================
Source                  Included                                    Deductions
======================  ==========================================  =========================
Ad network              always                                      none
Manual ad revenue       on days with no ad network data             none
Sales reports           always                                      store fee
Manual orders           after the last reported order, not voided   none
Primary app's ledger    on days not covered by a report             tax and store fee
Other apps' events      after the last reported day                 tax and store fee
Refunds (negative)      if the purchase was counted from events     tax and store fee
======================  ==========================================  =========================
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, unix_micros, when

from appgauge.functions.clock import HOUR
from appgauge.functions.columns import holds, alias_columns
from appgauge.functions.numbers import zero_if_null
from appgauge.operators.ad_network import AD_CURRENCY
from appgauge.operators.fx import ExchangeRates, net_of_tax_and_fee
from appgauge.operators.ledger import AD_REVENUE, EVENTS, PURCHASES, filter_series
from appgauge.operators.merges import keep_latest
from appgauge.operators.refunds import get_uncovered_refunds
from appgauge.operators.registry import attribute_by_ad_name, attribute_by_package
from appgauge.operators.sales import Coverage, filter_counted_sales
from appgauge.operators.shaping import add_rollup_rows, union_all
from appgauge.settings import Settings

_REVENUE_KEY = ("app", "day", "currency")
_AMOUNT_COLUMNS = ("ads", "earned", "pre_tax", "list_price")


@dataclass(frozen=True)
class Books:
    """Revenue sources, each as output by its upstream operator or sync job.

    ``oversized`` holds the purchase events rejected upstream.
    """

    ad_accounts: DataFrame
    monthly_sales: DataFrame
    coverage: Coverage
    pending_orders: DataFrame
    ledger: DataFrame
    event_revenue: DataFrame
    refunds: DataFrame
    oversized: DataFrame


def _compute_ad_revenue(
    sources: Books, registry: DataFrame, primary_app: str
) -> DataFrame:
    reported_ads = (
        attribute_by_ad_name(sources.ad_accounts, registry)
        .groupBy("app", "day")
        .agg(
            *alias_columns(
                currency=lit(AD_CURRENCY), ads=F.sum("usd"), is_reported=lit(True)
            )
        )
    )
    manual_ads = filter_series(sources.ledger, AD_REVENUE).select(
        "day", "currency", *alias_columns(app=lit(primary_app), ads="amount")
    )
    return keep_latest(
        union_all([reported_ads, manual_ads]), ["day"], "is_reported"
    ).drop("is_reported")


def revenue_by_currency(
    sources: Books, registry: DataFrame, rates: ExchangeRates, settings: Settings
) -> DataFrame:
    """Compute source amounts, the exchange rate and net revenue per app, day and currency."""
    coverage = sources.coverage
    primary_app = settings.primary_app
    from_reports = attribute_by_package(
        filter_counted_sales(sources.monthly_sales), registry
    )
    from_ledger = filter_series(sources.ledger, PURCHASES).filter(
        ~coverage.covers("day")
    )
    from_events = sources.event_revenue.filter(~coverage.reaches("day"))
    refunds = get_uncovered_refunds(sources.refunds, coverage, primary_app)
    contributions = [
        _compute_ad_revenue(sources, registry, primary_app),
        from_reports.select(*_REVENUE_KEY, *alias_columns(pre_tax="net")),
        sources.pending_orders.select(*_REVENUE_KEY, *alias_columns(earned="earn")),
        from_ledger.withColumn("app", lit(primary_app)).select(
            *_REVENUE_KEY,
            *alias_columns(list_price="amount", provisional=col("source") == EVENTS),
        ),
        from_events.select(
            *_REVENUE_KEY, *alias_columns(list_price="amount", provisional=lit(True))
        ),
        refunds.select(*_REVENUE_KEY, *alias_columns(list_price=-col("amount"))),
    ]
    amounts = (
        union_all(contributions)
        .groupBy(*_REVENUE_KEY)
        .agg(
            *(zero_if_null(F.sum(name)).alias(name) for name in _AMOUNT_COLUMNS),
            holds(F.max("provisional")).alias("provisional"),
        )
    )
    rate, fee = col("rate"), settings.store_fee
    purchase_revenue = (
        col("earned") * rate
        + col("pre_tax") * rate * (1 - fee)
        + zero_if_null(net_of_tax_and_fee("list_price", fee))
    )
    return rates.attach(amounts).select(
        "*", *alias_columns(ad_krw=col("ads") * rate, purchase_krw=purchase_revenue)
    )


def compute_daily_revenue(by_currency: DataFrame) -> DataFrame:
    """Sum net revenue per app and day, marked ``provisional`` if estimated from purchase events."""
    return by_currency.groupBy("app", "day").agg(
        *(F.round(F.sum(name), 4).alias(name) for name in ("ad_krw", "purchase_krw")),
        F.max("provisional").alias("provisional"),
    )


def unconverted_currencies(by_currency: DataFrame) -> DataFrame:
    """Return currencies valued at 0 due to a missing exchange rate, with the affected amounts."""
    return (
        by_currency.filter("rate_source = 'missing'")
        .groupBy("currency")
        .agg(
            *alias_columns(
                amount=F.sum(sum(map(col, _AMOUNT_COLUMNS))).cast("double"),
                first_day=F.min("day"),
                last_day=F.max("day"),
            )
        )
    )


def compute_source_freshness(
    automatic_sources: dict[str, DataFrame],
    on_demand_sources: dict[str, DataFrame],
    settings: Settings,
    stale_hours: int = 3,
) -> DataFrame:
    """Report each revenue source's last load time and flag stale automatic feeds and accounts.

    DataFrames in ``automatic_sources`` have the columns (account ID, load time); those in
    ``on_demand_sources`` have only (load time).
    """
    stale_cutoff = settings.micros() - stale_hours * HOUR
    is_fresh = unix_micros("loaded") >= stale_cutoff
    automatic_stats = [
        loads.toDF("account_id", "loaded")
        .groupBy("account_id")
        .agg(F.max("loaded").alias("loaded"))
        .agg(
            *alias_columns(
                source=lit(source),
                last_loaded=F.max("loaded"),
                stale=count_if(is_fresh) == 0,
                accounts=count("*"),
                stale_accounts=count_if(~is_fresh),
            )
        )
        for source, loads in automatic_sources.items()
    ]
    on_demand_stats = [
        loads.toDF("loaded").agg(
            *alias_columns(source=lit(source), last_loaded=F.max("loaded"))
        )
        for source, loads in on_demand_sources.items()
    ]
    is_automatic = col("source").isin(*automatic_sources)
    return (
        add_rollup_rows(union_all(automatic_stats + on_demand_stats), "source", "all")
        .groupBy("source")
        .agg(
            F.max("last_loaded").alias("last_loaded"),
            *(
                when(is_automatic, F.max(name)).alias(name)
                for name in ("stale", "accounts", "stale_accounts")
            ),
        )
    )
