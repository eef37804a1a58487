"""Idempotent strategies for merging incoming rows into stored data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    desc,
    lit,
    struct,
    to_json,
    xxhash64,
)


def keep_latest(df: DataFrame, keys: Sequence[str], *version_cols: str) -> DataFrame:
    """Keep all rows of each key's highest version, so a later batch replaces all its earlier rows."""
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(*map(desc, version_cols)))
    return df.withColumn("recency", rank).filter("recency = 1").drop("recency")


def upsert(
    stored: DataFrame, fresh: DataFrame, keys: Sequence[str], *version_cols: str
) -> DataFrame:
    """Upsert ``fresh`` by key, keeping stored rows that are unmatched or have a higher version."""
    combined = stored.withColumn("is_fresh", lit(False)).unionByName(
        fresh.withColumn("is_fresh", lit(True))
    )
    return keep_latest(combined, keys, *version_cols, "is_fresh").drop("is_fresh")


def replace_keys(stored: DataFrame, fresh: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform an unversioned `upsert` for keys that may have too many rows to sort in one task."""
    return fresh.unionByName(
        stored.join(fresh.select(*keys).distinct(), list(keys), "anti")
    )


def find_changed_values(
    old: DataFrame, new: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return changed keys with ``old_<value_col>`` and ``new_<value_col>``, null where missing."""
    old_col = f"old_{value_col}"
    new_col = f"new_{value_col}"
    return (
        old.select(*keys, col(value_col).alias(old_col))
        .join(new.select(*keys, col(value_col).alias(new_col)), list(keys), "full")
        .filter(~col(old_col).eqNullSafe(col(new_col)))
    )


def row_hash(*columns: str) -> Column:
    """Hash a row's content, distinguishing which columns are null."""
    return xxhash64(to_json(struct(*columns)))


def aggregate_fingerprint(hashes: Column) -> Column:
    """Aggregate `row_hash` values into an order-independent fingerprint string."""
    return concat_ws(":", count("*"), F.sum(hashes.cast("decimal(28,0)")))
