"""Helpers for building column lists and conditions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    get,
    inline,
    lit,
    struct,
)

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def alias_columns(**columns: ColumnOrName) -> list[Column]:
    """Alias each expression to its keyword name, for use in ``select``, ``agg`` and ``struct``."""
    return [column(value).alias(name) for name, value in columns.items()]


def alias_without_pushdown(**columns: ColumnOrName) -> Column:
    """Alias expensive expressions like `alias_columns`, but block predicate pushdown.

    Spark inlines a plain column's expression into every filter that references it, so a parsed
    field would be parsed several times per row. A single-row generator prevents this.
    """
    return inline(array(struct(*alias_columns(**columns))))


def holds(condition: Column) -> Column:
    """Coalesce a null condition to false, so it can be safely negated or displayed."""
    return coalesce(condition, lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, using a balanced tree to keep the expression shallow."""
    terms = list(conditions)
    if len(terms) <= 1:
        return terms[0] if terms else lit(False)
    middle = len(terms) // 2
    return any_of(terms[:middle]) | any_of(terms[middle:])


def lookup(keys: Column, values: Column, key: Column | str) -> Column:
    """Return the element of ``values`` at the first index of ``key`` in ``keys``, or null."""
    return get(values, array_position(keys, key).cast("int") - 1)
