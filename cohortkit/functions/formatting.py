"""Locale-independent number formatting for display."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, format_number, lit, replace

from cohortkit.functions.columns import ColumnOrName

CURRENCY_PREFIX = "R "


def format_two_decimals(value: ColumnOrName, thousands: bool = False) -> Column:
    """Format to two decimals, rounding the exact binary value half to even (2.675 gives 2.67).

    `format_string` would round the shortest decimal representation instead and give 2.68.
    """
    formatted = format_number(value, 2)
    return formatted if thousands else replace(formatted, lit(","))


def money_text(
    value: ColumnOrName, prefix: str = CURRENCY_PREFIX, thousands: bool = True
) -> Column:
    return concat(lit(prefix), format_two_decimals(value, thousands))


def percent_text(percentage: ColumnOrName) -> Column:
    return concat(format_two_decimals(percentage), lit("%"))
