"""String expressions for labels, user hashes, build numbers and order numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    desc,
    lit,
    md5,
    nullif,
    regexp_extract,
    substring,
)

from appgauge.functions.columns import ColumnOrName, column, holds

# Labels for missing values and total rows.
NONE_LABEL = "(none)"
ALL_LABEL = "(all)"

# Matches a store order number. Subscription renewals append two dots and a counter.
ORDER_NUMBER_PATTERN = r"\AGPA\.[0-9]{4}-[0-9]{4}-[0-9]{4}-[0-9]{5}(\.\.[0-9]+)?\z"


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def label_if_null(text: ColumnOrName, label: str = NONE_LABEL) -> Column:
    """Replace nulls with ``label``."""
    return coalesce(text, lit(label))


def short_user_hash(user_id: ColumnOrName) -> Column:
    """Hash a user ID to six hex digits for reports. Hashes can collide; never group by them."""
    return substring(md5(user_id), 1, 6)


def build_number(version: ColumnOrName) -> Column:
    """Extract the first number directly after a ``v``, as in ``1.0 (v118)``, or -1 if absent."""
    digits = regexp_extract(version, "v([0-9]+)", 1)
    return coalesce(digits.try_cast("decimal(38,0)"), lit(-1))


def newest_first(version: str = "version") -> list[Column]:
    """Return sort keys for versions: build number, then version string, both descending."""
    return [build_number(version).desc(), desc(version)]


def is_order_number(text: ColumnOrName) -> Column:
    """Check whether the text is a well-formed store order number, returning false for null."""
    return holds(column(text).rlike(ORDER_NUMBER_PATTERN))
