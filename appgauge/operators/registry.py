"""Lookups against the app registry and the country table.

These are plain joins. Spark broadcasts the small side if its file size allows, or else shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, lit, struct

from appgauge.execution import collect_if_small
from appgauge.functions.columns import holds, alias_columns
from appgauge.functions.text import label_if_null

# Sentinel app values: rows matching no listed app, spend without a campaign, and the grand total.
OTHER = "_other"
UNASSIGNED = "_unassigned"
TOTAL = "_total"

MAX_LITERAL_SPECS = 1_000


def get_listed_apps(registry: DataFrame) -> DataFrame:
    """Return the registry, excluding apps still in store review."""
    return registry.filter(~holds(col("in_review")))


def get_apps_with_export(registry: DataFrame) -> DataFrame:
    return registry.filter("has_export")


def only_apps(df: DataFrame, apps: DataFrame) -> DataFrame:
    """Filter ``df`` to rows whose app is in ``apps``."""
    return df.join(apps.select("app"), "app", "left_semi")


def join_event_specs(events: DataFrame, specs: DataFrame) -> DataFrame:
    """Inner join events to ``specs`` on ``app`` and ``event_name``.

    ``specs`` is usually small. Also applying its keys as a filter enables partition pruning by app,
    which a join alone would not. The filter and broadcast hint are skipped if ``specs`` is large.
    """
    join_keys = ["app", "event_name"]
    spec_rows = collect_if_small(specs.select(*join_keys).dropna(), MAX_LITERAL_SPECS)
    if spec_rows is None:
        return events.join(specs, join_keys)
    for key in join_keys:
        events = events.filter(col(key).isin(sorted({row[key] for row in spec_rows})))
    return events.join(broadcast(specs), join_keys)


def _build_app_lookup(registry: DataFrame, key: Column, name: str) -> DataFrame:
    """Map each key to a listed app, taking the minimum ``app`` if several share the key."""
    app_keys = get_listed_apps(registry).select("app", key.alias(name))
    return app_keys.groupBy(name).agg(F.min("app").alias("app"))


def build_package_lookup(registry: DataFrame) -> DataFrame:
    return _build_app_lookup(registry, col("package_id"), "package_id")


def attribute_by_package(facts: DataFrame, registry: DataFrame) -> DataFrame:
    """Add ``app`` by looking up ``package_id``, defaulting to `OTHER`."""
    joined = facts.join(build_package_lookup(registry), "package_id", "left")
    return joined.withColumn("app", label_if_null("app", OTHER))


def attribute_by_ad_name(facts: DataFrame, registry: DataFrame) -> DataFrame:
    """Add ``app`` by looking up its ad network name (``ad_name``), defaulting to `OTHER`."""
    joined = facts.join(
        _build_app_lookup(registry, explode("ad_names"), "ad_name"), "ad_name", "left"
    )
    return joined.withColumn("app", label_if_null("app", OTHER))


def with_country_codes(facts: DataFrame, countries: DataFrame) -> DataFrame:
    """Add ``iso_code`` and ``tier`` for each row's ``country`` name, null if it is unknown.

    Aliases take precedence over official names. Ties are broken by the lowest geo ID.
    """
    geo_cols = ("geo_id", "iso_code", "tier")
    aliases = countries.select(
        *alias_columns(country=explode("aliases"), rank=lit(0)), *geo_cols
    )
    official_names = countries.select(
        *alias_columns(country="country_name", rank=lit(1)), *geo_cols
    )
    country_lookup = (
        aliases.unionByName(official_names)
        .groupBy("country")
        .agg(F.min(struct("rank", *geo_cols)).alias("best"))
        .select("country", "best.iso_code", "best.tier")
    )
    return facts.join(country_lookup, "country", "left")
