"""Aggregate events into one row of facts per user.

Each fact is defined once, in `FACTS`. A report requests the facts it needs by name, and a job that
builds several reports requests all of them together, so the events are scanned once.

Counts, minimums and maximums use a single hash aggregate. String-valued facts, such as a user's
first version, would force Spark to sort every event. They instead group by the string column first,
which leaves a few rows per user for a second, cheap aggregation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_set,
    count_distinct,
    count_if,
    size,
    struct,
    when,
)

from appgauge.execution import shared
from appgauge.functions.columns import ColumnOrName, column, holds
from appgauge.functions.ladder import DEFAULT_FUNNEL, StageFunnel
from appgauge.functions.numbers import bounded_sum
from appgauge.operators.shards import filter_events_with_user
from appgauge.settings import DayRange

# The ID comes first because Spark sorts by a prefix of the first key, and most rows share an app.
USER_KEY = ("user_pseudo_id", "app")

# Reason codes an app logs for a forged purchase and for a failed check of its own APK certificate.
FORGERY_REASONS = ("bad_orderid", "dup_orderid", "no_price")
BAD_CERTIFICATE = "bad_apk_cert"
# Values that apps use for true in a boolean parameter.
TRUTHY_VALUES = ("true", "1")


class Fact(NamedTuple):
    """A two-stage aggregation: ``partial`` per user and ``grain``, followed by ``merge``."""

    partial: Column
    merge: Callable[[str], Column]
    grain: str | None = None


def total(value: ColumnOrName) -> Fact:
    return Fact(bounded_sum(value), bounded_sum)


def count(condition: Column) -> Fact:
    return Fact(count_if(condition), F.sum)


def any_fact(condition: Column) -> Fact:
    return Fact(F.max(holds(condition)), F.max)


def min_fact(value: ColumnOrName) -> Fact:
    return Fact(F.min(value), F.min)


def max_fact(value: ColumnOrName) -> Fact:
    return Fact(F.max(value), F.max)


def bit_or_fact(mask: Column) -> Fact:
    return Fact(bit_or(mask), bit_or)


def earliest_fact(col_name: str) -> Fact:
    """Build a fact for the first non-null value by event time; ties take the smallest value."""
    return Fact(
        F.min("event_timestamp"),
        lambda ts: F.min(_timestamped_value(ts, col_name))[col_name],
        col_name,
    )


def latest_fact(col_name: str) -> Fact:
    """Build a fact for the last non-null value by event time; ties take the largest value."""
    return Fact(
        F.max("event_timestamp"),
        lambda ts: F.max(_timestamped_value(ts, col_name))[col_name],
        col_name,
    )


def distinct_values_fact(col_name: str, aggregate: Callable[[str], Column]) -> Fact:
    """Build a fact from a duplicate-insensitive aggregate of a column."""
    return Fact(F.count("*"), lambda _: aggregate(col_name), col_name)


def _timestamped_value(ts_col: str, value_col: str) -> Column:
    return when(col(value_col).isNotNull(), struct(ts_col, value_col))


def is_event(*names: str) -> Column:
    return col("event_name").isin(*names)


def value_on_event(event_name: str, col_name: str) -> Column:
    """Return the column's value for events named ``event_name``, otherwise null."""
    return when(is_event(event_name), col(col_name))


def is_step(step: str, event_name: str = "onb_step") -> Column:
    return is_event(event_name) & (col("step") == step)


def is_anomaly(*reasons: str) -> Column:
    return is_event("purchase_anomaly") & col("reason").isin(*reasons)


def is_late_game() -> Column:
    return col("event_name").startswith("city_")


def users_where(flag: ColumnOrName) -> Column:
    """Count users where ``flag`` is true, excluding null user IDs. Expects one row per user."""
    return F.count(when(column(flag), col("user_pseudo_id")))


def _timestamp_if_install_age_known() -> Column:
    return when(col("secs_since_install").isNotNull(), col("event_timestamp"))


FACTS: dict[str, Callable[[], Fact]] = {
    # Activity
    "events": lambda: Fact(F.count("*"), F.sum),
    "first_ts": lambda: min_fact("event_timestamp"),
    "last_ts": lambda: max_fact("event_timestamp"),
    "first_event_date": lambda: distinct_values_fact("event_date", F.min),
    "last_event_date": lambda: distinct_values_fact("event_date", F.max),
    "active_days": lambda: distinct_values_fact(
        "event_date", lambda day: size(collect_set(day))
    ),
    "sessions": lambda: distinct_values_fact("session_id", count_distinct),
    "engaged_ms": lambda: total("engagement_ms"),
    "installed": lambda: any_fact(is_event("first_open")),
    # Country and app build
    "first_country": lambda: earliest_fact("country"),
    "first_version": lambda: earliest_fact("version"),
    "last_version": lambda: latest_fact("version"),
    "last_cert": lambda: latest_fact("apk_cert"),
    # Progression; ``stage_mask`` is defined separately because it depends on the stage funnel
    "stayed": lambda: any_fact(is_step("first_settle")),
    "best_pct": lambda: max_fact(value_on_event("progress_pct", "pct")),
    "best_deci": lambda: max_fact(value_on_event("progress_deci", "deci")),
    "best_codex": lambda: max_fact(value_on_event("codex_open", "pct")),
    "best_rebirth": lambda: max_fact(value_on_event("prog_rebirth", "rebirth")),
    "best_world": lambda: max_fact(value_on_event("prog_rebirth", "world")),
    "opened_codex": lambda: any_fact(is_event("codex_open")),
    "in_late_game": lambda: any_fact(is_late_game()),
    # Ads and purchases
    "ads": lambda: count(is_event("ad_impression")),
    "ads_earned": lambda: count(value_on_event("ad_impression", "result") == "earned"),
    "ads_dismissed": lambda: count(
        value_on_event("ad_impression", "result") == "dismissed"
    ),
    "ads_unserved": lambda: count(
        value_on_event("ad_impression", "result").isin("no_ad", "failed")
    ),
    "claims": lambda: count(is_event("mon_offline_claim")),
    "boosted": lambda: count(
        value_on_event("mon_offline_claim", "method").isin("ad", "gem")
    ),
    "purchases": lambda: count(is_event("purchase")),
    # Purchase fraud
    "forged": lambda: count(is_event("purchase_anomaly")),
    "forged_granted": lambda: count(
        value_on_event("purchase_anomaly", "granted").isin(*TRUTHY_VALUES)
    ),
    "cert_events": lambda: count(is_anomaly(BAD_CERTIFICATE)),
    "forgery_events": lambda: count(is_anomaly(*FORGERY_REASONS)),
    "bad_order_id": lambda: any_fact(is_anomaly("bad_orderid")),
    "no_price": lambda: any_fact(is_anomaly("no_price")),
    # Device clock, for events with a non-null ``secs_since_install``
    "timed_events": lambda: Fact(F.count("secs_since_install"), F.sum),
    "timed_first_ts": lambda: min_fact(_timestamp_if_install_age_known()),
    "timed_last_ts": lambda: max_fact(_timestamp_if_install_age_known()),
    "least_device_secs": lambda: min_fact("secs_since_install"),
    "greatest_device_secs": lambda: max_fact("secs_since_install"),
}


def compute_user_facts(
    events: DataFrame,
    *names: str,
    ladder: StageFunnel = DEFAULT_FUNNEL,
    **custom_facts: Fact,
) -> DataFrame:
    """Return one row per app and user with the named `FACTS` and any ``custom_facts``.

    A custom fact overrides the standard fact of the same name. ``stage_mask`` is a bitmask of the
    funnel stages in ``ladder``. Events with a null user ID are ignored.
    """
    return _aggregate_facts(
        filter_events_with_user(events),
        _resolve_standard_facts(names, ladder) | custom_facts,
        *USER_KEY,
    )


def compute_user_day_facts(
    events: DataFrame,
    *names: str,
    ladder: StageFunnel = DEFAULT_FUNNEL,
    **custom_facts: Fact,
) -> DataFrame:
    """Like `compute_user_facts`, but also grouped by shard date. Null user IDs form their own group."""
    return _aggregate_facts(
        events,
        _resolve_standard_facts(names, ladder) | custom_facts,
        *USER_KEY,
        "table_date",
    )


class UserDayAggregates:
    """Events pre-aggregated by user and shard date, for jobs whose reports span different dates.

    Provides the results of `compute_user_facts` and `compute_user_day_facts` for any facts in
    ``names`` and any date range without rescanning the events. The scan runs lazily on first use.
    """

    def __init__(
        self, events: DataFrame, *names: str, ladder: StageFunnel = DEFAULT_FUNNEL
    ):
        self._facts = _resolve_standard_facts(names, ladder)
        self._folded = shared(
            lambda: _aggregate_partials(events, self._facts, *USER_KEY, "table_date")
        )

    def users(self, *names: str, dates: DayRange | None = None) -> DataFrame:
        return filter_events_with_user(self._merged(names, dates, *USER_KEY))

    def user_days(self, *names: str, dates: DayRange | None = None) -> DataFrame:
        return self._merged(names, dates, *USER_KEY, "table_date")

    def _merged(
        self, names: Iterable[str], dates: DayRange | None, *keys: str
    ) -> DataFrame:
        partials = (
            self._folded().filter(dates.holds("table_date"))
            if dates
            else self._folded()
        )
        return _merge_partials(
            partials, {name: self._facts[name] for name in names}, *keys
        )


def _resolve_standard_facts(
    names: Iterable[str], ladder: StageFunnel
) -> dict[str, Fact]:
    fact_factories = FACTS | {
        "stage_mask": lambda: bit_or_fact(ladder.logged_by_event())
    }
    return {name: fact_factories[name]() for name in dict.fromkeys(names)}


def _aggregate_facts(
    events: DataFrame, facts: dict[str, Fact], *keys: str
) -> DataFrame:
    partials = _aggregate_partials(events, facts, *keys)
    return (
        _merge_partials(partials, facts, *keys)
        if any(fact.grain for fact in facts.values())
        else partials
    )


def _aggregate_partials(
    events: DataFrame, facts: dict[str, Fact], *keys: str
) -> DataFrame:
    grains = dict.fromkeys(fact.grain for fact in facts.values() if fact.grain)
    partial_exprs = (fact.partial.alias(name) for name, fact in facts.items())
    return events.groupBy(*keys, *grains).agg(*partial_exprs)


def _merge_partials(
    partials: DataFrame, facts: dict[str, Fact], *keys: str
) -> DataFrame:
    return partials.groupBy(*keys).agg(
        *(f.merge(name).alias(name) for name, f in facts.items())
    )
