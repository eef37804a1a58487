"""Helpers for manual document labels and the holdout split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32


def held_out() -> Column:
    """Flag a deterministic third of the ids for model evaluation. Null ids evaluate to false."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def binary_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one ``(doc_id, label)`` row per id labelled 0 or 1. Conflicts resolve to 1."""
    return (
        labels.filter(col("doc_id").isNotNull() & col(column).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(column).cast("int").alias("label"))
    )
