"""Recompute the jobs' output tables directly from the raw tables, without a store.

Intended for ad hoc reports. It uses the same operators as the jobs and the run dates in the
settings, so the results match what the jobs would have persisted.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from appgauge.execution import run_concurrently, materialize, memoize, shared
from appgauge.jobs.per_app import filter_by_apps
from appgauge.jobs.portfolio import WINDOW_DAYS
from appgauge.jobs.purchases import get_apps_to_sync
from appgauge.jobs.revenue import load_exchange_rates
from appgauge.operators import (
    activity,
    ad_network,
    ledger,
    purchases,
    refunds,
    retention,
    revenue,
    sales,
    spend,
)
from appgauge.operators.fx import ExchangeRates
from appgauge.operators.registry import get_apps_with_export, get_listed_apps, only_apps
from appgauge.operators.shaping import union_all
from appgauge.operators.shards import (
    filter_by_event_days,
    select_preferred_shards,
    get_shard_date_range,
    with_superseded,
    exclude_robots,
)
from appgauge.settings import DayRange, Settings
from appgauge.sources.tables import Tables


class History:
    """The portfolio's daily metrics and financial data as of ``settings.now``.

    Methods can be called concurrently; shared intermediate results are computed once.
    """

    def __init__(self, spark: SparkSession, data_dir: str, settings: Settings):
        self.tables = Tables(spark, data_dir)
        self.settings = settings
        self._shards = memoize(lambda: with_superseded(self.tables.events(settings)))
        self.books = memoize(self._gather_books)

    @property
    def registry(self) -> DataFrame:
        return self.tables["app_registry"]

    @property
    def apps(self) -> DataFrame:
        return get_listed_apps(self.registry)

    @property
    def rates(self) -> ExchangeRates:
        return load_exchange_rates(self.tables, self.settings)

    def daily_activity(self, since: date | None = None) -> DataFrame:
        """Compute daily metrics. ``since`` skips earlier events via Parquet predicate pushdown."""
        runs = self.settings.runs(self.settings.earlier_metrics_runs)
        events = filter_by_event_days(
            self._shards(), *(run.since(WINDOW_DAYS) for run in runs)
        )
        if since:
            events = events.filter(
                col("event_timestamp") >= self.settings.midnight(since)
            )
        daily_metrics = activity.daily_activity(exclude_robots(events))
        return only_apps(daily_metrics, get_apps_with_export(self.registry))

    def cohorts(self) -> DataFrame:
        """Compute retention for the first-touch cohorts in the latest run's window."""
        window = self.settings.since(WINDOW_DAYS)
        events = filter_by_event_days(self._shards(), window)
        return retention.compute_cohort_retention(exclude_robots(events), window)

    def total_users(self) -> DataFrame:
        return activity.total_users(self.tables.events(self.settings))

    def account_spend(self) -> DataFrame:
        return spend.account_spend(spend.parse_account_lines(self.tables["ad_spend"]))

    def country_spend(self) -> DataFrame:
        lines = spend.parse_country_lines(
            self.tables["ad_spend"], self.tables["countries"]
        )
        return spend.country_spend(lines)

    def campaign_spend(self) -> DataFrame:
        return spend.campaign_spend(spend.parse_campaign_lines(self.tables["ad_spend"]))

    def spend_allocation(self) -> DataFrame:
        campaigns = self.campaign_spend()
        period = self.settings.payback_period
        return spend.allocate_spend(
            self.account_spend(), campaigns, self.registry, period
        )

    def ad_accounts(self) -> DataFrame:
        return ad_network.account_revenue(
            ad_network.parse_daily_entries(self.tables["ad_network_report"])
        )

    def monthly_sales(self) -> DataFrame:
        lines = sales.parse_sales_lines(self.tables["store_orders"], self.settings.zone)
        return sales.monthly_sales(lines)

    def coverage(self) -> sales.Coverage:
        return sales.Coverage.of(self.monthly_sales())

    def pending_orders(self, coverage: sales.Coverage) -> DataFrame:
        voids = refunds.get_listed_app_voids(
            self.tables["voided_orders"], self.registry
        )
        return sales.get_pending_manual_orders(
            self.tables["manual_orders"],
            coverage,
            voids,
            self.registry,
            self.settings.base_currency,
        )

    def voids(self) -> DataFrame:
        return refunds.decode_voids(
            self.tables["voided_orders"], self.registry, self.settings.zone
        )

    def purchase_events(self, events: DataFrame) -> DataFrame:
        return purchases.purchase_events(events, self.registry, self.settings)

    def hand_ledger(self) -> DataFrame:
        base_currency = self.settings.base_currency
        series = self.settings.ledger_series
        entries = ledger.parse_entries(
            self.tables["ledger_entries"], base_currency, series
        )
        return ledger.build_manual_ledger(entries)

    def ledger(self, purchase_events: DataFrame | None = None) -> DataFrame:
        """Upsert the primary app's purchases into the manual ledger.

        Reuses ``purchase_events`` if provided.
        """
        scan_ranges = self._scans(purchases.PRIMARY_LOOK_BACK)
        if purchase_events is None:
            purchase_events = purchases.extract_standard_purchases(self._shards())
        primary_purchases = select_preferred_shards(
            filter_by_apps(purchase_events, [self.settings.primary_app]),
            get_shard_date_range(*scan_ranges),
        )
        ledger_updates = ledger.purchases_to_ledger_rows(
            purchases.compute_standard_revenue(primary_purchases, *scan_ranges)
        )
        return ledger.upsert_ledger(self.hand_ledger(), ledger_updates)

    def _gather_books(self) -> revenue.Books:
        """Load all revenue sources.

        Event-based sources share a single scan of the days not covered by a sales report.
        """
        load_monthly_sales = shared(self.monthly_sales)
        load_coverage = memoize(lambda: sales.Coverage.of(load_monthly_sales()))

        @shared
        def load_purchases() -> DataFrame:
            events = sales.filter_unreported_events(
                self._shards(), load_coverage(), self.settings
            )
            return self.purchase_events(events)

        def load_other_app_purchases() -> DataFrame:
            other_purchases = only_apps(
                load_purchases(), get_apps_to_sync(self.registry, self.settings)
            )
            return filter_by_event_days(
                other_purchases, *self._scans(purchases.OTHER_APPS_LOOK_BACK)
            )

        def count_oversized() -> DataFrame:
            scan_ranges = self._scans(purchases.PRIMARY_LOOK_BACK)
            primary_purchases = filter_by_event_days(
                filter_by_apps(load_purchases(), [self.settings.primary_app]),
                *scan_ranges,
            )
            primary_totals = purchases.sum_standard_purchases(
                primary_purchases, get_shard_date_range(*scan_ranges)
            )
            return purchases.count_oversized_purchases(
                union_all(
                    [
                        primary_totals,
                        purchases.sum_purchase_events(load_other_app_purchases()),
                    ]
                )
            )

        def resolve_refunds() -> DataFrame:
            voids = materialize(self.voids())
            return refunds.resolve_voids(
                voids, self.tables["manual_orders"], load_coverage(), load_purchases()
            )

        # Materialize only the sources that are read more than once.
        loaders = {
            "ad_accounts": self.ad_accounts,
            "monthly_sales": load_monthly_sales,
            "coverage": load_coverage,
            "pending_orders": lambda: self.pending_orders(load_coverage()),
            "ledger": shared(lambda: self.ledger(load_purchases())),
            "event_revenue": lambda: purchases.event_revenue(
                load_other_app_purchases()
            ),
            "refunds": resolve_refunds,
            "oversized": count_oversized,
        }
        results = run_concurrently(self.tables.spark, *loaders.values())
        return revenue.Books(**dict(zip(loaders, results, strict=True)))

    def revenue_by_currency(self) -> DataFrame:
        return revenue.revenue_by_currency(
            self.books(), self.registry, self.rates, self.settings
        )

    def revenue(self) -> DataFrame:
        return revenue.compute_daily_revenue(self.revenue_by_currency())

    def revenue_and(self, *loaders: Callable[[], DataFrame]) -> list[DataFrame]:
        """Return revenue followed by the result of each loader, all computed concurrently."""
        return run_concurrently(self.tables.spark, self.revenue, *map(shared, loaders))

    def _scans(self, lookback_policy: purchases.LookbackPolicy) -> list[DayRange]:
        runs = self.settings.runs(self.settings.earlier_sync_runs)
        return lookback_policy.scans([run.today for run in runs])
