"""Exchange rates for any day and currency, from business-day euro quotes and fixed fallbacks."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from appgauge.functions.columns import alias_columns
from appgauge.functions.numbers import finite_or_null, zero_if_null
from appgauge.operators.shaping import union_all
from appgauge.settings import DayRange

# Quotes are expressed as units of each currency per one unit of this currency.
REFERENCE_CURRENCY = "EUR"


@dataclass(frozen=True)
class ExchangeRates:
    """Rate lookup into the ``base`` currency, using euro ``quotes`` and per-currency ``rules``."""

    quotes: DataFrame
    rules: DataFrame
    base: str

    def attach(self, facts: DataFrame) -> DataFrame:
        """Add ``rate``, ``rate_source``, ``quote_date`` and ``tax_rate``, by day and currency.

        The rate comes from the latest quote date on or before the row's day. If that date has no
        quote for the currency, the fixed fallback rate applies, never an older quote. If neither
        exists, the rate is 0 and its source is ``missing``, so the gap is visible instead of
        silently understating revenue.

        Each quote is exploded over the days it is valid for, which turns the as-of lookup into an
        equi-join against a table that only grows with the date range.
        """
        last_quote_day = (
            self._usable().filter(self._is_base()).agg(F.max("rate_date")).scalar()
        )
        joined = (
            facts.withColumn("valid_on", least("day", last_quote_day))
            .join(self._quotes_by_day(), ["valid_on", "currency"], "left")
            .join(self.rules, "currency", "left")
        )
        rates_by_source = {
            "base": when(self._is_base(), 1.0),
            "quote": col("quoted_rate"),
            "fallback": finite_or_null("fallback_rate"),
            "missing": lit(0.0),
        }
        return joined.select(
            *facts.columns,
            *alias_columns(
                rate=coalesce(*rates_by_source.values()),
                rate_source=coalesce(
                    *(when(r.isNotNull(), s) for s, r in rates_by_source.items())
                ),
                quote_date="quote_date",
                tax_rate=zero_if_null(finite_or_null("tax_rate")),
            ),
        )

    def daily(self, date_range: DayRange, *currency_dfs: DataFrame) -> DataFrame:
        """Return daily rates over the range for all known currencies and any in ``currency_dfs``."""
        spark = self.quotes.sparkSession
        required_currencies = spark.range(0, 1, numPartitions=1).select(
            explode(lit([self.base, REFERENCE_CURRENCY])).alias("currency")
        )
        currency_sources = (required_currencies, self.quotes, self.rules, *currency_dfs)
        grid = (
            union_all(df.select("currency") for df in currency_sources)
            .distinct()
            .select(
                explode(sequence(lit(date_range.start), lit(date_range.end))).alias(
                    "day"
                ),
                "*",
            )
        )
        return self.attach(grid).drop("tax_rate")

    def _is_base(self) -> Column:
        return col("currency") == self.base

    def _usable(self) -> DataFrame:
        """Return the finite, positive quotes, plus the reference currency at 1.0 on each date."""
        quotes = self.quotes.filter(
            (finite_or_null("per_eur") > 0) & (col("currency") != REFERENCE_CURRENCY)
        )
        reference_quote = struct(
            *alias_columns(currency=lit(REFERENCE_CURRENCY), per_eur=lit(1.0))
        )
        return quotes.select(
            "rate_date", inline(array(struct("currency", "per_eur"), reference_quote))
        )

    def _quotes_by_day(self) -> DataFrame:
        quote_days = (
            self._usable()
            .groupBy(col("rate_date").alias("quote_date"))
            .agg(
                F.max(when(self._is_base(), struct("currency", "per_eur"))).alias(
                    "base"
                ),
                collect_set(
                    when(~self._is_base(), struct("currency", "per_eur"))
                ).alias("rest"),
            )
            .filter("base IS NOT NULL")
        )
        date_window = Window.partitionBy("base.currency").orderBy("quote_date")
        valid_until = coalesce(lead("quote_date").over(date_window) - 1, "quote_date")
        return (
            quote_days.withColumn("valid_days", sequence("quote_date", valid_until))
            .select("quote_date", "valid_days", "base", inline("rest"))
            .select(
                "quote_date",
                "currency",
                (col("base.per_eur") / col("per_eur")).alias("quoted_rate"),
                explode("valid_days").alias("valid_on"),
            )
        )


def net_of_tax_and_fee(price_col: str, store_fee: float) -> Column:
    """Convert a tax-inclusive price to revenue net of tax and store fee, using the row's rates."""
    return try_divide(
        col(price_col) * col("rate") * (1 - store_fee), 1 + col("tax_rate")
    )
