"""Deduplicate demographic attributes to the latest record per customer."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from cohortkit.functions.columns import require_columns
from cohortkit.operators.snapshots import (
    Calendar,
    Snapshots,
    AggregateSpec,
    build_customer_spans,
    lookback_range,
    to_panel,
)

ATTRIBUTES = ("gender", "age", "province")


def _build_record_struct(
    time_col: str, tie_breaker: str, attributes: Sequence[str]
) -> Column:
    """Build a struct whose maximum is the latest row. A null timestamp counts as the latest."""
    fields = dict.fromkeys([time_col, tie_breaker, *attributes])
    return struct(col(time_col).isNull().alias("_undated"), *fields)


def unpack_attributes(df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    return df.withColumns({name: col("record")[name] for name in attributes}).drop(
        "record"
    )


def get_latest_attributes(
    df: DataFrame,
    attributes: Sequence[str] = ATTRIBUTES,
    time_col: str = "transaction_date",
    tie_breaker: str = "transaction_id",
) -> DataFrame:
    """Return the attributes from each customer's latest row, including nulls. Supports streaming.

    Timestamp ties are broken by `tie_breaker` and then by the attribute values, so the result
    never depends on row order.
    """
    require_columns(
        df, [time_col, tie_breaker, *attributes], "Choosing the latest attributes"
    )
    latest_records = (
        df.filter(col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.max(_build_record_struct(time_col, tie_breaker, attributes)).alias(
                "record"
            )
        )
    )
    return unpack_attributes(latest_records, attributes)


def build_attribute_tally(
    calendar: Calendar, attributes: Sequence[str] = ATTRIBUTES
) -> AggregateSpec:
    """Build the spec for the latest `record` before each snapshot; see `unpack_attributes`."""
    record = _build_record_struct("transaction_date", "transaction_id", attributes)
    return AggregateSpec(lookback_range(calendar), latest={"record": record})


def get_attributes_as_of(
    transactions: DataFrame,
    snapshots: Snapshots,
    attributes: Sequence[str] = ATTRIBUTES,
) -> DataFrame:
    """Return each customer's latest attributes before each snapshot, avoiding data leakage."""
    require_columns(transactions, attributes, "Choosing the latest attributes")
    calendar = Calendar(snapshots)
    spans = build_customer_spans(
        transactions, calendar, build_attribute_tally(calendar, attributes)
    )
    panel = to_panel(unpack_attributes(spans, attributes), calendar)
    return panel.select("customer_id", "snapshot_date", *attributes)
