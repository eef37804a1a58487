"""Quarantine invalid input rows with a reject reason instead of failing or dropping them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, concat, lit, raise_error, when

# Spark's error name for an unparseable record. `raise_row_error` uses it as its message prefix.
MALFORMED_RECORD = "MALFORMED_RECORD"


class InvalidInputError(ValueError):
    """Raised when an entire input, such as an app's export or a game's spec, is unusable."""


def raise_row_error(message: Column) -> Column:
    """Return an expression that fails the read, for rows that must not be imputed or dropped."""
    return raise_error(concat(lit(f"{MALFORMED_RECORD}: "), message))


def with_reject_reason(rows: DataFrame, **reject_conditions: Column) -> DataFrame:
    """Add ``reject_reason``: the name of the first condition the row matches, or null."""
    return rows.withColumn(
        "reject_reason",
        coalesce(
            *(
                when(condition, reason)
                for reason, condition in reject_conditions.items()
            )
        ),
    )


def filter_accepted(rows: DataFrame) -> DataFrame:
    return rows.filter("reject_reason IS NULL")


def filter_rejected(rows: DataFrame) -> DataFrame:
    return rows.filter("reject_reason IS NOT NULL")
