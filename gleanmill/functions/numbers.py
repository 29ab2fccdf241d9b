"""Numeric helpers for safe arithmetic and aggregation."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from gleanmill.functions.columns import ColumnOrName, as_column

MONEY_TYPE = "decimal(12,2)"


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    value = as_column(value)
    return F.when(F.abs(value) < float("inf"), value)


def to_money(value: ColumnOrName, digits: int = 12) -> Column:
    """Convert a double to a decimal with scale 2, rounding half away from zero.

    Return null if the value is not finite or overflows the precision given by ``digits``. Spark's
    cast converts via a string, so amounts that are already whole cents use a fast path.
    """
    value = as_column(value)
    data_type = f"decimal({digits},2)"
    cents = F.rint(value * 100)
    is_whole_cents = (cents / 100 == value) & (F.abs(cents) < 10.0 ** min(digits, 14))
    exact_amount = cents.cast("long").cast("decimal(14,0)") * F.lit(Decimal("0.01"))
    return F.when(is_whole_cents, exact_amount.cast(data_type)).otherwise(
        value.try_cast(data_type)
    )


def ratio(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide in double precision, returning null on division by zero.

    Dividing decimals directly would limit the result to a few decimal places.
    """
    return F.try_divide(
        as_column(dividend).cast("double"), as_column(divisor).cast("double")
    )


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp the value between ``low`` and ``high``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)
