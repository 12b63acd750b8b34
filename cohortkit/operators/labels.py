"""Repurchase labels: whether a customer purchased after a snapshot, and how much they spent."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from cohortkit.functions.money import to_amount, to_units
from cohortkit.operators.snapshots import (
    Calendar,
    SnapshotRange,
    Snapshots,
    AggregateSpec,
    build_customer_spans,
    lookback_range,
    lookahead_range,
    to_panel,
)

HORIZON_DAYS = 56 * 7
OUTCOME_COLUMNS = ("target", "subsequent_purchases")
MAX_SNAPSHOT_DATES = 20_000


def build_outcome_tally(calendar: Calendar, horizon_days: int) -> AggregateSpec:
    return AggregateSpec(
        lookahead_range(calendar, horizon_days),
        sums={"later_rows": lit(1), "later_units": to_units("amount")},
    )


def repurchase_flag(min_spend: float | None = None) -> Column:
    """Return 1 if the window has any transaction and, when given, its total reaches `min_spend`."""
    has_repurchased = col("later_rows") > 0
    if min_spend is not None:
        has_repurchased &= to_amount("later_units") >= min_spend
    return has_repurchased.cast("int")


def with_outcomes(df: DataFrame, min_spend: float | None = None) -> DataFrame:
    """Add `target` and `subsequent_purchases` to rows aggregated with `build_outcome_tally`."""
    return df.withColumns(
        {
            "target": repurchase_flag(min_spend),
            "subsequent_purchases": to_amount("later_units"),
        }
    )


def build_repurchase_labels(
    transactions: DataFrame,
    snapshots: Snapshots,
    horizon_days: int = HORIZON_DAYS,
    min_spend: float | None = None,
) -> DataFrame:
    """Return the repurchase labels for every customer at each snapshot.

    This includes customers first seen after the snapshot and those with no dated transactions.
    The window is `snapshot < transaction_date <= snapshot + horizon_days`, and `target` flags any
    transaction in it. If `min_spend` is given, `target_min_spend` also requires that total spend.
    """
    calendar = Calendar(snapshots)
    all_customers_spec = AggregateSpec(SnapshotRange(condition=lit(True), first=lit(0)))
    spans = build_customer_spans(
        transactions,
        calendar,
        all_customers_spec,
        build_outcome_tally(calendar, horizon_days),
    )
    targets = {"target": repurchase_flag()}
    if min_spend is not None:
        targets["target_min_spend"] = repurchase_flag(min_spend)
    return to_panel(with_outcomes(spans).withColumns(targets), calendar).select(
        "customer_id", "snapshot_date", *targets, "subsequent_purchases"
    )


def infer_calendar(df: DataFrame) -> Calendar:
    """Build a calendar from the distinct snapshot dates, or a placeholder date if there are none."""
    date_rows = (
        df.select("snapshot_date").dropna().distinct().take(MAX_SNAPSHOT_DATES + 1)
    )
    if len(date_rows) > MAX_SNAPSHOT_DATES:
        raise ValueError(f"More than {MAX_SNAPSHOT_DATES} distinct snapshot dates")
    return Calendar([row.snapshot_date for row in date_rows] or "1970-01-01")


def attach_outcomes(
    predictions: DataFrame,
    transactions: DataFrame,
    horizon_days: int = HORIZON_DAYS,
    prior_spend: bool = False,
    exact: bool = False,
) -> DataFrame:
    """Join the actual outcomes to rows that have a `customer_id` and a `snapshot_date`.

    `prior_spend` also adds `monetary`, the customer's spend before the snapshot. `exact` also adds
    the amounts in exact units, for reports that sum them. Transactions are pre-aggregated into
    spans, so a hot customer key contributes only a few rows to the join.
    """
    calendar = infer_calendar(predictions)
    specs = [build_outcome_tally(calendar, horizon_days)]
    added_cols = [*OUTCOME_COLUMNS]
    if prior_spend:
        specs.append(
            AggregateSpec(
                lookback_range(calendar), sums={"monetary_units": to_units("amount")}
            )
        )
        added_cols.append(to_amount("monetary_units").alias("monetary"))

    spans = build_customer_spans(transactions, calendar, *specs)
    spans = spans.withColumnRenamed("customer_id", "_buyer")
    predictions_with_slot = predictions.withColumn(
        "_slot", calendar.slots_before(col("snapshot_date"))
    )
    join_condition = expr(
        "customer_id = _buyer AND _slot >= first_slot AND _slot < stop_slot"
    )
    sum_cols = [name for spec in specs for name in spec.sums]
    joined_df = predictions_with_slot.join(spans, join_condition, "left").fillna(
        0, sum_cols
    )
    if exact:
        added_cols += [name for name in sum_cols if name.endswith("_units")]
    return with_outcomes(joined_df).select(*predictions.columns, *added_cols)


def compute_class_balance(
    labelled_df: DataFrame, label_col: str = "target"
) -> DataFrame:
    """Return the row count and share of rows for each label."""
    counts = labelled_df.groupBy(label_col).agg(count("*").alias("row_count"))
    total = counts.agg(F.sum("row_count")).scalar()
    return counts.withColumn("share", col("row_count") / total)
