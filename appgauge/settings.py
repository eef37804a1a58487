"""Portfolio configuration for a run, and the date ranges derived from it."""

from __future__ import annotations

import json
from calendar import monthrange
from dataclasses import dataclass, replace
from datetime import UTC, date, datetime, time, timedelta, tzinfo
from pathlib import Path
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import col

from appgauge.functions.ladder import DEFAULT_FUNNEL, StageFunnel

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_MICROS_PER_HOUR = 3_600_000_000


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range from ``start`` to ``end``."""

    start: date
    end: date

    @classmethod
    def ending(cls, end: date, num_days: int) -> DayRange:
        """Return the range of ``num_days`` days ending on ``end``."""
        return cls(end - timedelta(num_days - 1), end)

    @classmethod
    def month_of(cls, day: date) -> DayRange:
        return cls(
            day.replace(day=1), day.replace(day=monthrange(day.year, day.month)[1])
        )

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1

    def holds(self, date_col: str) -> Column:
        """Return a predicate that is true where ``date_col`` falls within the range."""
        return col(date_col).between(self.start, self.end)

    def overlaps(self, other: DayRange) -> bool:
        return max(self.start, other.start) <= min(self.end, other.end)


@dataclass(frozen=True)
class Series:
    """A ``revenue`` or ``cost`` line item in the daily ledger, and whether the store fee applies."""

    name: str
    kind: str = "revenue"
    pays_fee: bool = False

    def __post_init__(self) -> None:
        if self.kind not in ("revenue", "cost"):
            raise ValueError(f"Series {self.name} must be of kind revenue or cost")


# These three series can also be populated from feeds and events.
AD_REVENUE = "ad_revenue"
PURCHASES = "purchases"
SPEND = "spend"
LEDGER_SERIES = (
    Series(AD_REVENUE),
    Series(PURCHASES, pays_fee=True),
    Series(SPEND, "cost"),
)


@dataclass(frozen=True)
class Settings:
    """Portfolio business rules and the run's as-of time. Operators never read the system clock.

    Attributes:
        now: The run's as-of timestamp. Must be timezone-aware.
        primary_app: The app whose purchases are stored in the manually editable ledger.
        zone: The business time zone, as an offset (``+09:00``) or an IANA name.
        base_currency: The currency of the ``_krw`` columns. Marketing spend is reported in KRW, so
            reports that compare it with revenue are only valid with the default.
        home_country: The country whose buyers pay list prices in KRW.
        store_fee: The app store's commission, as a fraction of the pre-tax price.
        test_models: Models of internal test devices, whose purchases are excluded from revenue.
        genuine_certs: Signing certificates of untampered builds.
        late_game_build: The version that ships the late-game content.
        roi_start: Start date of the marketing payback period. Defaults to the first of the month.
        credit_period: The date range in which marketing was paid with promotional credit, if any.
            Its end is ``date.max`` while the credit is still active.
        ladder: The stages used by funnels, profiles and the sign-up tracker.
        ledger_series: The series allowed in manual ledger entries.
        earlier_metrics_runs: Dates of portfolio metrics refreshes before today.
        earlier_sync_runs: Dates of purchase and feedback syncs before today.
            Incremental jobs have a limited lookback, so their history depends on when they ran.
            Reports computed directly from the raw tables use both lists to reproduce that history.
    """

    now: datetime
    primary_app: str
    zone: str = "+09:00"
    base_currency: str = "KRW"
    home_country: str = "South Korea"
    store_fee: float = 0.15
    test_models: tuple[str, ...] = ()
    genuine_certs: tuple[str, ...] = ()
    late_game_build: str | None = None
    roi_start: date | None = None
    credit_period: DayRange | None = None
    ladder: StageFunnel = DEFAULT_FUNNEL
    ledger_series: tuple[Series, ...] = LEDGER_SERIES
    earlier_metrics_runs: tuple[date, ...] = ()
    earlier_sync_runs: tuple[date, ...] = ()

    def __post_init__(self) -> None:
        if self.now.tzinfo is None:
            raise ValueError(
                "Settings.now needs a time zone, such as 2025-03-20T09:00:00Z"
            )

    @classmethod
    def from_file(cls, path: str, now: datetime) -> Settings:
        """Read settings from a JSON object whose keys are the attribute names.

        ``ladder`` is a list of steps in the registry's ``funnel_steps`` format, ``ledger_series``
        is a list of objects, and ``credit_period`` is a start date and a nullable end date.
        """
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        for key in ("test_models", "genuine_certs"):
            config[key] = tuple(config.get(key, ()))
        for key in ("earlier_metrics_runs", "earlier_sync_runs"):
            config[key] = tuple(map(date.fromisoformat, config.get(key, ())))
        if config.get("roi_start"):
            config["roi_start"] = date.fromisoformat(config["roi_start"])
        if config.get("credit_period"):
            bounds = (
                date.fromisoformat(day) if day else date.max
                for day in config["credit_period"]
            )
            config["credit_period"] = DayRange(*bounds)
        if "ladder" in config:
            config["ladder"] = StageFunnel.declared(config["ladder"])
        if "ledger_series" in config:
            config["ledger_series"] = tuple(
                Series(**series) for series in config["ledger_series"]
            )
        return cls(now=now, **config)

    @property
    def today(self) -> date:
        return self.now.astimezone(_parse_time_zone(self.zone)).date()

    @property
    def yesterday(self) -> date:
        return self.days_ago(1)

    @property
    def payback_period(self) -> DayRange:
        return DayRange(self.roi_start or self.today.replace(day=1), self.today)

    def days_ago(self, num_days: int) -> date:
        return self.today - timedelta(num_days)

    def since(self, days_ago: int) -> DayRange:
        """Return the range from ``days_ago`` days ago through today, inclusive."""
        return DayRange(self.days_ago(days_ago), self.today)

    def micros(self, hours_ago: int = 0) -> int:
        """Return ``now`` minus ``hours_ago`` hours, in epoch microseconds."""
        return _to_epoch_micros(self.now) - hours_ago * _MICROS_PER_HOUR

    def midnight(self, day: date) -> int:
        """Return the start of ``day`` in the business time zone, in epoch microseconds."""
        return _to_epoch_micros(
            datetime.combine(day, time(), _parse_time_zone(self.zone))
        )

    def on(self, run_date: date) -> Settings:
        """Return a copy with ``now`` shifted to the same time of day on ``run_date``."""
        return replace(self, now=self.now + (run_date - self.today))

    def runs(self, run_dates: tuple[date, ...]) -> list[Settings]:
        """Return the settings for each earlier run, oldest first, followed by today's."""
        return [self.on(day) for day in sorted(run_dates) if day < self.today] + [self]


def _to_epoch_micros(timestamp: datetime) -> int:
    return (timestamp - _EPOCH) // timedelta(microseconds=1)


def _parse_time_zone(zone: str) -> tzinfo:
    return datetime.strptime(zone, "%z").tzinfo if zone[0] in "+-" else ZoneInfo(zone)


# Settings for the demo portfolio, used by the named queries by default.
DEMO_SETTINGS = Settings(
    now=datetime(2025, 3, 20, 9, tzinfo=UTC),
    primary_app="harbor",
    test_models=("TD-100",),
    genuine_certs=("0a1b2c3d4e5f6a7b",),
    late_game_build="1.0 (v121)",
    roi_start=date(2025, 2, 20),
    credit_period=DayRange(date(2025, 3, 1), date(2025, 3, 12)),
    earlier_metrics_runs=(date(2025, 2, 20),),
    earlier_sync_runs=(date(2025, 3, 1),),
)
