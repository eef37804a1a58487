"""Safe arithmetic: unparseable and undefined values become null instead of failing the job."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    call_function,
    coalesce,
    lit,
    nullif,
    pmod,
    rint,
    try_add,
    try_divide,
    try_sum,
    when,
)

from appgauge.functions.columns import ColumnOrName, column

MONEY_TYPE = "decimal(18,2)"

_MAX_BIGINT = 2**63 - 1
_MAX_MONEY = Decimal("9999999999999999.99")
_DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), column(value))


def zero_if_null(value: ColumnOrName) -> Column:
    return coalesce(value, lit(0))


def null_if_zero(value: ColumnOrName) -> Column:
    return nullif(value, lit(0))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is zero."""
    return try_divide(numerator, denominator)


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``100 * numerator / denominator``, or null if the denominator is zero."""
    return try_divide(column(numerator) * 100.0, denominator)


def truncating_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Perform exact integer division, rounding toward zero."""
    return call_function("div", column(dividend), lit(divisor))


def floor_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Perform exact integer division by a positive divisor, rounding down."""
    return truncating_divide(column(dividend) - pmod(dividend, divisor), divisor)


def round_half_away(value: ColumnOrName) -> Column:
    """Round a double half away from zero to a bigint, returning null on overflow."""
    return _to_bigint(F.round(value))


def round_half_even(value: ColumnOrName) -> Column:
    """Round a double half-even to a bigint, returning null on overflow."""
    return _to_bigint(rint(value))


def _to_bigint(value: Column) -> Column:
    # The cast saturates exactly 2^63 to the maximum bigint; the addition overflows that to null.
    return try_add(value.try_cast("bigint"), lit(1)) - 1


def parse_integer(text: Column, max_digits: int | None = None) -> Column:
    """Parse optionally signed ASCII digits as a bigint, returning null for any other input."""
    pattern = rf"\A[+-]?[0-9]{{1,{max_digits or ''}}}\z"
    return when(text.rlike(pattern), text.try_cast("bigint"))


def parse_money(text: Column) -> Column:
    """Parse an optionally signed plain decimal, rounding half-even to cents; null if invalid."""
    amount = bround(text.try_cast("decimal(38,20)"), 2).try_cast(MONEY_TYPE)
    return when(text.rlike(_DECIMAL_PATTERN), amount)


def sum_to_cents(amount: ColumnOrName) -> Column:
    """Sum a column of doubles and round the total half-up to cents.

    Values are cast to decimal first, so the rounding does not depend on row order.
    The total is clamped to the range of `MONEY_TYPE`.
    """
    total = F.sum(column(amount).try_cast("decimal(28,10)"))
    overflow_bound = when(total > 0, _MAX_MONEY).when(total < 0, -_MAX_MONEY)
    return coalesce(total.try_cast(MONEY_TYPE), overflow_bound)


def clamp_to_bigint(value: Column) -> Column:
    """Cast a whole number of any type to bigint, clamping out-of-range values."""
    return (
        when(value >= _MAX_BIGINT, _MAX_BIGINT)
        .when(value <= -_MAX_BIGINT - 1, -_MAX_BIGINT - 1)
        .otherwise(value.try_cast("bigint"))
    )


def bounded_sum(value: ColumnOrName) -> Column:
    """Sum client-supplied bigints, clamping on overflow so that bad input cannot fail the job."""
    return coalesce(
        try_sum(value), clamp_to_bigint(F.sum(column(value).cast("double")))
    )
