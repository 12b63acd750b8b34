"""General-purpose column expressions and schema helpers."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    from_json,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def require_columns(df: DataFrame, names: Sequence[str], required_by: str) -> None:
    """Raise a ValueError listing any missing columns. Names are case-insensitive, as in Spark."""
    existing = {name.lower() for name in df.columns}
    missing = [name for name in names if name.lower() not in existing]
    if missing:
        raise ValueError(
            f"{required_by} needs the columns {missing}; found {df.columns}"
        )


def get_column_type(df: DataFrame, name: str) -> DataType:
    return next(
        field.dataType for field in df.schema if field.name.lower() == name.lower()
    )


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build a constant array from one JSON literal, avoiding a separate literal per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def count_below(value: Column, edges: Sequence, offset: int = 0) -> Column:
    """Count the ascending `edges` that are strictly less than `value`, using binary search.

    A null value returns `offset`, as if it were below every edge.
    """
    if not edges:
        return lit(offset)
    middle = len(edges) // 2
    above = count_below(value, edges[middle + 1 :], offset + middle + 1)
    below = count_below(value, edges[:middle], offset)
    return when(value > edges[middle], above).otherwise(below)


def uniform_hash(columns: Sequence[ColumnOrName], seed: int = 0) -> Column:
    """Hash the columns and seed to a pseudo-random number in [0, 1).

    Unlike `rand`, the result is deterministic across task retries, reordering and repartitioning.
    """
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / float(1 << 53)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating towards zero, without casting to double."""
    return call_function("div", dividend, lit(divisor))


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), value)
