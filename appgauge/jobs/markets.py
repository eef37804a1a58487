"""Publish cost per install and cost per payer by country."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from appgauge.execution import materialize
from appgauge.jobs.feeds import COUNTRY_SPEND
from appgauge.operators import acquisition
from appgauge.operators.shards import settled
from appgauge.operators.user_facts import compute_user_facts
from appgauge.settings import Settings
from appgauge.sinks.store import Store, Table
from appgauge.sources.tables import Tables

WINDOW_DAYS = 60

COUNTRY_ROI = Table("country_roi")
UNCODED_COUNTRIES = Table("uncoded_countries")


def publish_country_roi(
    store: Store,
    tables: Tables,
    settings: Settings,
    days: int = WINDOW_DAYS,
    spend: DataFrame | None = None,
) -> None:
    """Overwrite the cost per install and per payer by country, using the last ``days`` days.

    ``spend`` defaults to the stored spend by country. User metrics are published even if there is
    no spend data.
    """
    spend = store.read(COUNTRY_SPEND) if spend is None else spend
    window = settings.since(days)
    users = compute_user_facts(
        settled(tables.events(settings), window), *acquisition.COUNTRY_FACTS
    )
    costs = materialize(
        acquisition.aggregate_country_costs(spend.filter(col("day") >= window.start))
    )
    roi = materialize(acquisition.country_roi(users, costs, tables["countries"]))
    store.commit(
        COUNTRY_ROI.overwrite(roi),
        UNCODED_COUNTRIES.overwrite(acquisition.find_unmapped_countries(roi)),
    )
