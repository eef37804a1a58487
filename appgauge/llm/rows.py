"""Helpers for document join keys, hash sampling and collision-free temporary column names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import shiftrightunsigned, struct, xxhash64

# Matches the key's type when read back from a file. Joining on keys that differ even in
# nullability would require a cast, causing an extra shuffle of the texts.
KEY_TYPE = "struct<doc_id: long, text_hash: long>"


def document_key() -> Column:
    """Return a non-null join key that distinguishes different texts with the same id.

    Keys sort by id, so the smallest key of a group belongs to its earliest document.
    """
    return struct("doc_id", xxhash64("text")).cast(KEY_TYPE)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def sample_by_hash(df: DataFrame, size: int, *columns: str) -> DataFrame:
    """Return the ``size`` rows with the smallest hash of ``columns``, ordered by that hash.

    Rows are counted first to prefilter them, so only about twice the sample size reaches one task.
    """
    normalized_hash = shiftrightunsigned(xxhash64(*columns), 11) / 2.0**53
    fraction = (2 * size + 100) / max(df.count(), 1)
    return df.filter(normalized_hash < fraction).orderBy(normalized_hash).limit(size)
