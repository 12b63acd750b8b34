"""Exact fixed-point arithmetic for monetary amounts.

Amounts are doubles that represent decimals with at most four places. A floating-point sum depends
on row order, so two runs could rank tied customers differently. Amounts are therefore summed as
integer ten-thousandths ("units") in Spark's maximum-precision decimal type.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, try_divide, when

from cohortkit.functions.columns import ColumnOrName, as_column

UNITS_PER_AMOUNT = 10_000

_UNITS_TYPE = "decimal(38,0)"
# Below this limit, scaling a double gives the exact units and avoids a slow double-to-decimal cast.
_EXACT_SCALING_LIMIT = 1e11
_DECIMAL_OVERFLOW_LIMIT = 1e28


def to_units(amount: ColumnOrName) -> Column:
    """Convert to integer ten-thousandths. NaN and overflow (magnitude >= 1e28) become null."""
    amount = as_column(amount)
    scaled_long = rint(amount * UNITS_PER_AMOUNT).cast("long")
    scaled_decimal = amount.try_cast("decimal(32,4)") * UNITS_PER_AMOUNT
    is_below_limit = F.abs(amount) < _EXACT_SCALING_LIMIT
    return when(is_below_limit, scaled_long.cast(_UNITS_TYPE)).otherwise(
        scaled_decimal.cast(_UNITS_TYPE)
    )


def to_approximate_units(amount: ColumnOrName) -> Column:
    """Approximate `to_units` as a double: cheaper to sort, and suitable for anything but sums."""
    amount = as_column(amount)
    return when(
        F.abs(amount) < _DECIMAL_OVERFLOW_LIMIT, rint(amount * UNITS_PER_AMOUNT) + 0.0
    )


def to_amount(units: ColumnOrName) -> Column:
    """Convert units to the double nearest to the exact amount."""
    return as_column(units).cast("double") / UNITS_PER_AMOUNT


def sum_units(units: ColumnOrName) -> Column:
    """Aggregate units into an exact sum, returning 0 if there are no non-null values."""
    return coalesce(F.sum(units), lit(0))


def mean_amount(units: ColumnOrName, count: ColumnOrName) -> Column:
    """Compute the mean amount from total units, rounding only once. Null if `count` is 0."""
    return try_divide(
        as_column(units).cast("double"), as_column(count) * float(UNITS_PER_AMOUNT)
    )
