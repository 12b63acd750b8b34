"""Recency, frequency and monetary value (RFM) per customer, at one or more snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    xxhash64,
)

from cohortkit.functions.dates import ceil_day
from cohortkit.functions.money import to_amount, to_units
from cohortkit.operators.snapshots import (
    Calendar,
    Snapshots,
    AggregateSpec,
    build_customer_spans,
    explode_slots,
    lookback_range,
    to_panel,
)

MEASURES = ("recency", "frequency", "monetary")
PANEL_KEY = ("customer_id", "snapshot_date")


def history_aggregate_spec(
    calendar: Calendar, lookback_days: int | None = None
) -> AggregateSpec:
    """Return the aggregations needed to compute the RFM measures.

    `last_day` is rounded up, so its date difference to a midnight counts only full elapsed days.
    """
    return AggregateSpec(
        lookback_range(calendar, lookback_days),
        sums={
            "history_rows": lit(1),
            "frequency": col("transaction_id").isNotNull().cast("int"),
            "monetary_units": to_units("amount"),
        },
        latest={"last_day": ceil_day("transaction_date")},
    )


def build_rfm_spans(
    transactions: DataFrame,
    calendar: Calendar,
    lookback_days: int | None = None,
    extra_specs: Sequence[AggregateSpec] = (),
) -> DataFrame:
    """Return the spans in which a customer has history, aggregating `extra_specs` in the same pass."""
    spans = build_customer_spans(
        transactions,
        calendar,
        history_aggregate_spec(calendar, lookback_days),
        *extra_specs
    )
    return spans.filter(col("history_rows") > 0)


def build_measure_panel(spans: DataFrame, calendar: Calendar) -> DataFrame:
    """Explode spans from `build_rfm_spans` to one row per snapshot, adding `recency` and `monetary`."""
    spans_with_monetary = spans.withColumn("monetary", to_amount("monetary_units"))
    return to_panel(spans_with_monetary, calendar).withColumn(
        "recency", datediff("snapshot_date", "last_day")
    )


def compute_rfm(
    transactions: DataFrame, snapshots: Snapshots, lookback_days: int | None = None
) -> DataFrame:
    """Compute RFM measures per snapshot for each customer with a transaction in the lookback window.

    `recency` is the number of full days since the latest transaction, `frequency` is the number of
    rows with a transaction id, and `monetary` is the exact total amount. The window excludes both
    endpoints and covers all history by default.
    """
    calendar = Calendar(snapshots)
    spans = build_rfm_spans(transactions, calendar, lookback_days)
    return build_measure_panel(spans, calendar).select(*PANEL_KEY, *MEASURES)


def approx_active_customers(
    transactions: DataFrame, snapshots: Snapshots, lookback_days: int
) -> DataFrame:
    """Return the exact row count and approximate distinct customer count per lookback window.

    Transactions that contribute to the same snapshots share one HyperLogLog sketch (standard error
    0.6%), so only sketches are shuffled and no panel is built.
    """
    calendar = Calendar(snapshots)
    snapshot_range = lookback_range(calendar, lookback_days)
    valid_df = transactions.filter(
        col("customer_id").isNotNull() & snapshot_range.condition
    )
    sketches = valid_df.groupBy(
        snapshot_range.first.alias("first_slot"), snapshot_range.stop.alias("stop_slot")
    ).agg(
        count("*").alias("rows"),
        hll_sketch_agg(xxhash64("customer_id"), lgConfigK=15).alias("customers"),
    )
    activity_df = (
        explode_slots(sketches.filter(col("first_slot") < col("stop_slot")))
        .groupBy("slot")
        .agg(
            F.sum("rows").alias("purchase_rows"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("active_customers"),
        )
    )
    calendar_df = calendar.to_frame(transactions.sparkSession)
    return calendar_df.join(activity_df, "slot", "left").drop("slot").fillna(0)
