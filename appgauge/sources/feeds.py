"""Readers for JSON Lines feeds, one folder per feed, and for manually maintained JSON files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    explode,
    from_json,
    map_entries,
    posexplode,
    size,
    transform,
)
from pyspark.sql.types import StructType

from appgauge.functions.clock import parse_iso_day
from appgauge.functions.columns import alias_columns
from appgauge.sources import schemas


def _read_json(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    # Fail fast on truncated files: a partially restated day must never overwrite a complete one.
    return spark.read.json(
        folder, schema=schema, mode="FAILFAST", recursiveFileLookup=True
    )


def read_ad_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Read the line items of marketing cost payloads at all grains."""
    return _read_json(spark, folder, schemas.AD_SPEND)


def read_ad_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Read the nested records of the ad network's earnings reports."""
    return _read_json(spark, folder, schemas.AD_NETWORK_REPORT)


def read_voided_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Read the store's voided order records."""
    return _read_json(spark, folder, schemas.VOIDED_ORDERS)


def read_ledger_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Read manual ledger entries."""
    return _read_json(spark, folder, schemas.LEDGER_ENTRIES)


def read_daily_ledger(
    spark: SparkSession, path: str, series_by_field: Mapping[str, str]
) -> DataFrame:
    """Read a single-document JSON ledger as entries for seeding the stored ledger.

    The document is ``{"daily": [{"date": ..., <field>: <amount>, ...}]}``, where an amount is a
    number in the base currency or an object mapping currencies to numbers. ``series_by_field`` maps
    field names to ledger series. Entries get negative IDs so that any manual entry overrides them.
    """
    fields_ddl = "".join(f", `{field}`: string" for field in series_by_field)
    schema = f"daily array<struct<date: string, note: string{fields_ddl}>>"
    document = spark.read.json(path, schema, multiLine=True, mode="FAILFAST")
    daily_entries = document.select(
        size("daily").alias("days"), posexplode("daily")
    ).select(
        *alias_columns(
            entry_id=(col("pos") - col("days")).cast("bigint"), entry_date="col.date"
        ),
        "col.note",
        *(col("col")[field].alias(name) for field, name in series_by_field.items()),
    )
    amounts = map_entries(from_json("amount_text", "map<string, string>"))
    tokens = transform(
        amounts, lambda amount: concat_ws(":", amount["key"], amount["value"])
    )
    return (
        daily_entries.unpivot(
            ["entry_id", "entry_date", "note"], None, "series", "amount_text"
        )
        .filter("amount_text IS NOT NULL")
        .withColumn("amount_text", coalesce(array_join(tokens, " "), "amount_text"))
        .to(StructType.fromDDL(schemas.LEDGER_ENTRIES))
    )


def read_feedback(spark: SparkSession, folder: str) -> DataFrame:
    """Read the name, app and creation time of feedback documents, excluding the message body."""
    return _read_json(spark, folder, schemas.FEEDBACK_DOCS)


def read_fx_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``{"rates": {date: {currency: units per euro}}}`` documents as one row per quote."""
    return (
        _read_json(spark, folder, schemas.FX_DOCUMENT)
        .select(explode("rates").alias("date", "quotes"))
        .select(
            parse_iso_day("date").alias("rate_date"),
            explode("quotes").alias("currency", "per_eur"),
        )
        .filter(col("rate_date").isNotNull())
    )


def read_hand_kept(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a manually maintained table, such as the registry, from JSON files with an array of rows."""
    return spark.read.json(
        path, schemas.BY_TABLE[table], multiLine=True, mode="FAILFAST"
    )
