"""Streaming jobs that maintain one up-to-date record per customer."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, pmod, xxhash64

from cohortkit.functions.dates import elapsed_days
from cohortkit.functions.money import to_amount, to_units, sum_units
from cohortkit.operators.attributes import ATTRIBUTES, get_latest_attributes
from cohortkit.operators.churn import (
    aggregate_daily_activity,
    gap_statistics,
    gap_aggregates,
    with_gaps,
)
from cohortkit.operators.skew import filter_by_keys, lookup_join
from cohortkit.operators.transactions import has_customer_and_date
from cohortkit.sources.scratch import materialize
from cohortkit.sources.stored import StoredTable
from cohortkit.streaming.runner import StreamingTable, start, upsert_changes

_CUSTOMER_KEYS = ["customer_id"]
_DAY_BUCKETS = 32
_GAP_AGGREGATE_COLUMNS = ("gap_days", "gap_squares", "longest_gap")


def track_rfm(
    transactions: DataFrame, path: str, interval: str | None = None
) -> StreamingTable:
    """Maintain each customer's last purchase date, frequency and monetary value.

    Recency is relative to the latest purchase across all customers. It changes for every customer
    at once, so it is computed at read time rather than stored.
    """
    totals_df = (
        transactions.filter(has_customer_and_date())
        .groupBy("customer_id")
        .agg(
            F.max("transaction_date").alias("last_purchase_date"),
            count("transaction_id").alias("frequency"),
            to_amount(sum_units(to_units("amount"))).alias("monetary"),
        )
    )
    totals_table = upsert_changes(totals_df, path, ["customer_id"], interval)

    def read_with_recency() -> DataFrame:
        current_df = totals_table.read()
        reference_date = current_df.agg(F.max("last_purchase_date")).scalar()
        recency = elapsed_days("last_purchase_date", reference_date).alias("recency")
        return current_df.select(
            "customer_id", "last_purchase_date", recency, "frequency", "monetary"
        )

    return StreamingTable(totals_table.query, read_with_recency)


def track_attributes(
    transactions: DataFrame,
    path: str,
    attributes: Sequence[str] = ATTRIBUTES,
    interval: str | None = None,
) -> StreamingTable:
    """Maintain each customer's latest demographics. Late rows never overwrite newer ones."""
    latest_df = get_latest_attributes(transactions, attributes)
    return upsert_changes(latest_df, path, ["customer_id"], interval)


def _to_intervals(daily_df: DataFrame) -> DataFrame:
    """Convert daily activity to intervals: time ranges with aggregates of their internal gaps."""
    initial_gap_cols = [
        lit(0).cast("long").alias(name) for name in _GAP_AGGREGATE_COLUMNS
    ]
    return daily_df.select("customer_id", "first", "last", "rows", *initial_gap_cols)


def _merge_intervals(intervals_df: DataFrame) -> DataFrame:
    """Merge each customer's intervals into one. The input intervals must not overlap."""
    gap_sum, gap_sum_squares, max_gap = gap_aggregates()
    return (
        with_gaps(intervals_df)
        .groupBy("customer_id")
        .agg(
            *_interval_aggregates(),
            (gap_sum + F.sum("gap_days")).alias("gap_days"),
            (gap_sum_squares + F.sum("gap_squares")).alias("gap_squares"),
            greatest(max_gap, F.max("longest_gap")).alias("longest_gap"),
        )
    )


def _interval_aggregates() -> list[Column]:
    return [
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("rows").alias("rows"),
    ]


def track_purchase_gaps(
    transactions: DataFrame, path: str, interval: str | None = None
) -> StreamingTable:
    """Maintain each customer's purchase gap statistics, allowing arbitrarily late data.

    In-order purchases update the stored totals incrementally. A late purchase splits an existing
    gap, so each batch also appends its daily activity to a history table bucketed by customer.
    That table is read only to recompute customers with late rows, and only from their buckets.
    """
    spark = transactions.sparkSession
    history_table = StoredTable(spark, f"{path}/days", partition_by="bucket")
    schema = _to_intervals(aggregate_daily_activity(transactions)).schema
    totals_table = StoredTable(spark, path, _CUSTOMER_KEYS).ensure(schema)
    bucket = pmod(xxhash64("customer_id"), lit(_DAY_BUCKETS)).alias("bucket")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        daily_df = materialize(aggregate_daily_activity(batch_df))
        if not history_table.has_batch(batch_id):
            history_table.append(
                daily_df.select("*", bucket).hint("rebalance", "bucket"), batch_id
            )
        existing_df = materialize(
            filter_by_keys(totals_table.read(), daily_df, _CUSTOMER_KEYS)
        )
        intervals_df = existing_df.unionByName(_to_intervals(daily_df))

        last_seen_df = existing_df.select(
            "customer_id", col("last").alias("seen_until")
        )
        late_df = daily_df.join(last_seen_df, _CUSTOMER_KEYS).filter(
            col("first") < col("seen_until")
        )
        late_df = materialize(late_df.select("customer_id").distinct())
        if late_counts_by_bucket := dict(late_df.groupBy(bucket).count().collect()):
            join_on_customer = partial(
                lookup_join,
                keys=_CUSTOMER_KEYS,
                lookup_rows=sum(late_counts_by_bucket.values()),
            )
            history_df = join_on_customer(
                history_table.read(*late_counts_by_bucket), late_df, how="left_semi"
            )
            recomputed_df = _to_intervals(
                history_df.groupBy("customer_id", "day").agg(*_interval_aggregates())
            )
            intervals_df = join_on_customer(
                intervals_df, late_df, how="left_anti"
            ).unionByName(recomputed_df)
        totals_table.upsert(_merge_intervals(intervals_df), batch_id=batch_id)

    def read_gap_statistics() -> DataFrame:
        total_txn = col("rows").alias("total_txn")
        last_purchase = col("last").alias("last_purchase")
        gap_cols = gap_statistics(col("rows"), *map(col, _GAP_AGGREGATE_COLUMNS))
        return totals_table.read().select(
            "customer_id", total_txn, last_purchase, *gap_cols
        )

    return StreamingTable(
        start(transactions, totals_table, process_batch, interval), read_gap_statistics
    )
