"""Descriptor modes: each customer's most frequent channel, category, payment method and store."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    desc,
    posexplode,
    sort_array,
    struct,
    when,
)

from cohortkit.functions.columns import require_columns
from cohortkit.functions.dates import DateLike, moment
from cohortkit.operators.skew import (
    DataFrameTransform,
    find_hot_keys,
    repartition_by_keys,
)
from cohortkit.operators.snapshots import (
    Calendar,
    Snapshots,
    lookback_range,
    deltas_to_spans,
    to_panel,
)

# Maps each output column to its source column in the transactions.
DESCRIPTORS = {
    "most_frequented_channel": "purchase_channel",
    "most_frequented_category": "product_category",
    "most_used_payment_method": "payment_method",
    "most_frequented_store": "store",
}


def _select_descriptor_values(
    transactions: DataFrame, calendar: Calendar, descriptors: Mapping[str, str]
) -> DataFrame:
    """Select each transaction's descriptor `values` and the first snapshot slot to include it."""
    require_columns(transactions, list(descriptors.values()), "Finding buying habits")
    slot_range = lookback_range(calendar)
    values = array(
        *[col(source_col).cast("string") for source_col in descriptors.values()]
    )
    return transactions.filter(
        col("customer_id").isNotNull() & slot_range.condition
    ).select(
        "customer_id", slot_range.first.alias("first_slot"), values.alias("values")
    )


def _count_values(df: DataFrame) -> DataFrame:
    """Count new occurrences (`uses`) per customer, descriptor index, value and slot.

    Nulls are kept with a count of 0, so they never outrank a value but their customer is retained.
    """
    return (
        df.select("*", posexplode("values").alias("descriptor", "value"))
        .groupBy("customer_id", "descriptor", "value", "first_slot")
        .agg(count("value").alias("uses"))
    )


def _aggregate_per_customer(
    df: DataFrame, aggregate_fn: DataFrameTransform
) -> DataFrame:
    """Apply `aggregate_fn` with one shuffle for regular keys and staged aggregation for hot keys."""
    return find_hot_keys(df, ["customer_id"]).route(
        df,
        ordinary=lambda subset: aggregate_fn(
            repartition_by_keys(subset, "customer_id")
        ),
        hot=aggregate_fn,
    )


def _value_for_descriptor(index: int, col_name: str) -> Column:
    return when(col("descriptor") == index, col(col_name))


def compute_tied_modes(
    transactions: DataFrame,
    snapshot: DateLike,
    descriptors: Mapping[str, str] = DESCRIPTORS,
) -> DataFrame:
    """Return a sorted array of all modes before the snapshot, per customer and descriptor."""
    rank = F.rank().over(
        Window.partitionBy("customer_id", "descriptor").orderBy(desc("uses"))
    )
    mode_aggs = [
        sort_array(collect_list(_value_for_descriptor(index, "value"))).alias(name)
        for index, name in enumerate(descriptors)
    ]

    def aggregate_modes(df: DataFrame) -> DataFrame:
        # Spark applies the top-rank filter both before and after the shuffle.
        modes = _count_values(df).withColumn("place", rank).filter(col("place") == 1)
        return modes.groupBy("customer_id").agg(
            moment(snapshot).alias("snapshot_date"), *mode_aggs
        )

    return _aggregate_per_customer(
        _select_descriptor_values(transactions, Calendar([snapshot]), descriptors),
        aggregate_modes,
    )


def compute_descriptor_modes(
    transactions: DataFrame,
    snapshots: Snapshots,
    descriptors: Mapping[str, str] = DESCRIPTORS,
) -> DataFrame:
    """Return each customer's modes before each snapshot, breaking ties by the smallest value.

    Cumulative counts never decrease, so the mode at a snapshot is the value with the highest count
    so far. Tracking a running maximum avoids recounting every value at every snapshot.
    """
    calendar = Calendar(snapshots)
    running_count = col("uses")
    if len(calendar) > 1:
        slot_window = Window.partitionBy("customer_id", "descriptor", "value").orderBy(
            "first_slot"
        )
        running_count = F.sum(running_count).over(slot_window)
    sort_key = struct((-running_count).alias("negated_uses"), "value")
    mode_aggs = [
        F.min(_value_for_descriptor(index, "claim")).alias(name)
        for index, name in enumerate(descriptors)
    ]

    def aggregate_modes(df: DataFrame) -> DataFrame:
        candidates = _count_values(df).withColumn("claim", sort_key)
        deltas = candidates.groupBy("customer_id", "first_slot").agg(*mode_aggs)
        return deltas_to_spans(
            deltas, len(calendar), {name: F.min(name) for name in descriptors}
        )

    spans = _aggregate_per_customer(
        _select_descriptor_values(transactions, calendar, descriptors), aggregate_modes
    )
    return to_panel(spans, calendar).select(
        "customer_id",
        "snapshot_date",
        *[col(name)["value"].alias(name) for name in descriptors]
    )
