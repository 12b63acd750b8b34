"""The canonical transaction schema that every operator reads, and its time filters.

Source columns are mapped once to four canonical columns: `customer_id`, `transaction_id`,
`transaction_date` (a date or a timestamp without time zone) and `amount`.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    nanvl,
    raise_error,
    when,
)
from pyspark.sql.types import (
    DateType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from cohortkit.functions.columns import require_columns, get_column_type
from cohortkit.functions.dates import TimeLike, as_datetime, moment
from cohortkit.functions.parsing import parse_time

_ROLE_TYPES = {
    "customer_id": (StringType, IntegralType),
    "transaction_id": (StringType, IntegralType),
    "transaction_date": (DateType, TimestampNTZType, TimestampType, StringType),
    "amount": (NumericType,),
}


@dataclass(frozen=True)
class Roles:
    """The source column name for each canonical column. `date_format` applies to string dates."""

    customer_id: str = "customer_id"
    transaction_id: str = "transaction_id"
    transaction_date: str = "transaction_date"
    amount: str = "amount"
    date_format: str = "yyyy-MM-dd"

    def columns(self) -> dict[str, str]:
        return {role: getattr(self, role) for role in _ROLE_TYPES}


def _validate_column_mapping(source: DataFrame, column_mapping: Roles) -> None:
    columns = column_mapping.columns()
    require_columns(source, list(columns.values()), "A transaction source")
    mapped_cols = {name.lower() for name in columns.values()}
    if len(mapped_cols) < len(columns):
        raise ValueError(f"Each role needs a column of its own, got {columns}")
    unmapped_cols = {name.lower() for name in source.columns} - mapped_cols
    for role, name in columns.items():
        data_type = get_column_type(source, name)
        if not isinstance(data_type, _ROLE_TYPES[role]):
            raise TypeError(
                f"Column '{name}' is {data_type.simpleString()}, unfit for {role}"
            )
        if role in unmapped_cols:
            raise ValueError(
                f"Cannot rename '{name}' to '{role}': that column already exists"
            )


def _parse_transaction_date(source: DataFrame, date_format: str) -> Column:
    value = col("transaction_date")
    data_type = get_column_type(source, "transaction_date")
    if isinstance(data_type, StringType):
        error_message = concat(
            lit(f"Transaction date does not match {date_format}: "), value
        )
        parsed = coalesce(parse_time(value, date_format), raise_error(error_message))
        return when(value.isNotNull(), parsed)
    return value if isinstance(data_type, DateType) else value.cast("timestamp_ntz")


def apply_column_mapping(
    source: DataFrame, column_mapping: Roles = Roles()
) -> DataFrame:
    """Validate and rename the four mapped columns, keeping every row and all other columns.

    String dates are parsed strictly, and a malformed one fails the job. A NaN amount becomes null.
    """
    _validate_column_mapping(source, column_mapping)
    rename_map = {name.lower(): role for role, name in column_mapping.columns().items()}
    renamed = source.toDF(
        *[rename_map.get(name.lower(), name) for name in source.columns]
    )
    return renamed.withColumns(
        {
            "transaction_date": _parse_transaction_date(
                renamed, column_mapping.date_format
            ),
            "amount": nanvl(col("amount").cast("double"), lit(None)),
        }
    )


def union_sources(sources: Mapping[str, tuple[DataFrame, Roles]]) -> DataFrame:
    """Map each source to the canonical schema and union them, adding a `source_name` column."""
    normalized_dfs = [
        apply_column_mapping(source, column_mapping).select(
            lit(name).alias("source_name"),
            col("customer_id").cast("string"),
            col("transaction_id").cast("string"),
            col("transaction_date").cast("timestamp_ntz"),
            "amount",
        )
        for name, (source, column_mapping) in sources.items()
    ]
    return reduce(DataFrame.unionByName, normalized_dfs)


def has_customer_and_date() -> Column:
    """Match rows where both `customer_id` and `transaction_date` are non-null."""
    return col("customer_id").isNotNull() & col("transaction_date").isNotNull()


def profile_transactions(
    transactions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the row count, date range and number of rows missing a customer or a date."""
    return transactions.groupBy(*group_cols).agg(
        count("*").alias("row_count"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
        count_if(~has_customer_and_date()).alias("unusable_rows"),
    )


def in_lookback(snapshot: TimeLike, days: int | None = None) -> Column:
    """Match `snapshot - days < transaction_date < snapshot`, with no lower bound if `days` is None."""
    transaction_date = col("transaction_date")
    end = as_datetime(snapshot)
    is_before = transaction_date < moment(end)
    return (
        is_before
        if days is None
        else is_before & (transaction_date > moment(end - timedelta(days)))
    )


def in_lookahead(snapshot: TimeLike, days: int | None = None) -> Column:
    """Match `snapshot < transaction_date <= snapshot + days`, with no upper bound if `days` is None.

    A row exactly at the snapshot is in neither the lookback nor the lookahead window.
    """
    transaction_date = col("transaction_date")
    start = as_datetime(snapshot)
    is_after = transaction_date > moment(start)
    return (
        is_after
        if days is None
        else is_after & (transaction_date <= moment(start + timedelta(days)))
    )


def resolve_cutoff(transactions: DataFrame, cutoff: TimeLike | None = None) -> datetime:
    """Return `cutoff` as a datetime, defaulting to the latest `transaction_date`."""
    if cutoff is None:
        max_date = F.max("transaction_date").cast("string")
        cutoff = transactions.agg(max_date).first()[0] or datetime(1970, 1, 1)
    return as_datetime(cutoff)


def filter_to_cutoff(
    transactions: DataFrame, cutoff: TimeLike | None = None
) -> DataFrame:
    """Keep the rows at or before `cutoff`, which defaults to the latest `transaction_date`."""
    return transactions.filter(
        col("transaction_date") <= moment(resolve_cutoff(transactions, cutoff))
    )
