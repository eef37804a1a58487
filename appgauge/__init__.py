"""Product, revenue and fraud analytics for a portfolio of mobile apps, on Spark."""

from appgauge.settings import DayRange, Settings
from appgauge.sinks.store import Store
from appgauge.sources.tables import Tables

__all__ = ["DayRange", "Settings", "Store", "Tables"]
