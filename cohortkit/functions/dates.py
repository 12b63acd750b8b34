"""Wall-clock date arithmetic that is independent of the session time zone.

Every function accepts both `date` and `timestamp_ntz` columns; a date is treated as midnight.
"""

from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import date_add, extract, lit

from cohortkit.functions.columns import ColumnOrName, as_column, integer_divide

DateLike = date | str
TimeLike = datetime | date | str


def as_datetime(value: TimeLike) -> datetime:
    if isinstance(value, str):
        return datetime.fromisoformat(value)
    return value if isinstance(value, datetime) else datetime.combine(value, time.min)


def as_date(value: DateLike) -> date:
    parsed = as_datetime(value)
    if parsed.time() != time.min:
        raise ValueError(f"Expected a date without a time of day, got {value}")
    return parsed.date()


def moment(value: TimeLike) -> Column:
    """Build a `date` or `timestamp_ntz` literal. `lit` would apply the system time zone."""
    parsed = as_datetime(value)
    if parsed.time() == time.min:
        return lit(parsed.date().isoformat()).cast("date")
    return lit(parsed.isoformat()).cast("timestamp_ntz")


def floor_to_day(value: ColumnOrName) -> Column:
    """Truncate the value to a date."""
    return as_column(value).cast("date")


def ceil_day(value: ColumnOrName) -> Column:
    """Round the value up to a date. A value at exactly midnight keeps its date."""
    day = floor_to_day(value)
    return date_add(day, (as_column(value) > day).cast("int"))


def elapsed_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the full 24-hour periods from `start` to a later `end`.

    `datediff` counts calendar day boundaries instead, and `timestamp_diff` can be off by one
    around a daylight saving transition in the session time zone.
    """
    return extract(lit("DAY"), as_column(end) - as_column(start))


def elapsed_weeks(start: ColumnOrName, end: ColumnOrName) -> Column:
    return integer_divide(elapsed_days(start, end), 7).cast("int")
