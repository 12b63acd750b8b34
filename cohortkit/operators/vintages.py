"""Vintage analysis: the weekly spend of customer cohorts after a snapshot.

Cohorts are defined by any table of `customer_id` and `segment`, such as score bands, RFM segments
or marketing lists. Week 0 contains the transactions less than seven full days after the snapshot.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    date_sub,
    datediff,
    explode,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
)

from cohortkit.functions.columns import integer_divide
from cohortkit.functions.dates import (
    TimeLike,
    ceil_day,
    elapsed_weeks,
    floor_to_day,
    moment,
)
from cohortkit.functions.money import mean_amount, to_amount, to_units, sum_units
from cohortkit.operators.skew import salted_join
from cohortkit.operators.snapshots import Calendar, Snapshots, to_panel
from cohortkit.operators.transactions import (
    in_lookahead,
    in_lookback,
    has_customer_and_date,
)
from cohortkit.session import create_small_df
from cohortkit.sources.scratch import materialize

GAP_FILL_MODES = ("carry", "zero")


def distinct_memberships(members: DataFrame) -> DataFrame:
    """Return the distinct, non-null pairs of `customer_id` and `segment`."""
    return members.select("customer_id", "segment").dropna().distinct()


def _transactions_after_snapshot(
    transactions: DataFrame, snapshot: TimeLike
) -> DataFrame:
    post_snapshot = transactions.filter(
        has_customer_and_date() & in_lookahead(snapshot)
    )
    return post_snapshot.withColumn(
        "week_no", elapsed_weeks(moment(snapshot), "transaction_date")
    )


def cohort_transactions(
    transactions: DataFrame, members: DataFrame, snapshot: TimeLike
) -> DataFrame:
    """Join each transaction after the snapshot to its customer's segments, and add `week_no`."""
    post_snapshot = _transactions_after_snapshot(transactions, snapshot)
    return salted_join(post_snapshot, distinct_memberships(members), ["customer_id"])


def aggregate_customer_weeks(transactions: DataFrame, snapshot: TimeLike) -> DataFrame:
    """Aggregate `rows` and `units` per customer and week after the snapshot, removing key skew."""
    return (
        _transactions_after_snapshot(transactions, snapshot)
        .groupBy("customer_id", "week_no")
        .agg(count("*").alias("rows"), sum_units(to_units("amount")).alias("units"))
    )


def aggregate_segment_weeks(
    customer_weeks: DataFrame, distinct_members: DataFrame
) -> DataFrame:
    """Roll up the output of `aggregate_customer_weeks` by segment and week."""
    return (
        customer_weeks.join(distinct_members, "customer_id")
        .groupBy("segment", "week_no")
        .agg(
            F.sum("rows").alias("purchase_rows"),
            sum_units("units").alias("spend_units"),
        )
    )


def compute_weekly_totals(
    transactions: DataFrame, members: DataFrame, snapshot: TimeLike
) -> DataFrame:
    """Compute `purchase_rows` and exact `spend_units` for each segment and week with purchases."""
    return aggregate_segment_weeks(
        aggregate_customer_weeks(transactions, snapshot), distinct_memberships(members)
    )


def to_weekly_spend(totals: DataFrame) -> DataFrame:
    """Convert `spend_units` in the output of `compute_weekly_totals` to a `spend` amount."""
    return totals.withColumn("spend", to_amount("spend_units")).drop("spend_units")


def _accumulate_over_grid(
    grid: DataFrame, totals: DataFrame, cohort_keys: Sequence[str]
) -> DataFrame:
    """Left-join weekly totals onto a dense cohort-by-week grid and add the running `cum_units`."""
    running_window = Window.partitionBy(*cohort_keys).orderBy("week_no")
    filled = grid.join(totals, [*cohort_keys, "week_no"], "left").fillna(
        0, ["spend_units"]
    )
    return filled.withColumn("cum_units", F.sum("spend_units").over(running_window))


def build_dense_curves(
    totals: DataFrame, segments: DataFrame, gap_fill: str = "carry"
) -> DataFrame:
    """Compute `spend` and `cum_spend` for every segment and week, up to the last week in `totals`.

    With `gap_fill='carry'` the running total is forward-filled over weeks without purchases. With
    'zero' a week in which no segment has purchases shows 0 instead. `totals` is read more than once.
    """
    if gap_fill not in GAP_FILL_MODES:
        raise ValueError(f"gap_fill must be one of {GAP_FILL_MODES}, got '{gap_fill}'")
    last_week = totals.agg(F.max("week_no")).scalar()
    grid = segments.withColumn("last_week", last_week).select(
        "segment", explode(sequence(lit(0), "last_week")).alias("week_no")
    )
    curves = _accumulate_over_grid(grid, totals, ["segment"])
    cum_spend = to_amount("cum_units")
    if gap_fill == "zero":
        active_weeks = totals.select("week_no", lit(True).alias("traded")).distinct()
        curves = curves.join(active_weeks, "week_no", "left")
        cum_spend = when(col("traded"), cum_spend).otherwise(0.0)
    return curves.select(
        "segment",
        "week_no",
        to_amount("spend_units").alias("spend"),
        cum_spend.alias("cum_spend"),
    )


def build_vintage_curves(
    transactions: DataFrame,
    members: DataFrame,
    snapshot: TimeLike,
    segments: Sequence[str] | None = None,
    gap_fill: str = "carry",
    is_distinct: bool = False,
) -> DataFrame:
    """Compute each segment's weekly and cumulative spend after the snapshot, with no missing weeks.

    By default every segment in `members` gets a curve; pass `segments` to include empty ones too.
    Set `is_distinct` if `members` has no duplicates or nulls, to skip the deduplication shuffle.
    """
    if segments is None:
        segments_df = members.select("segment").dropna().distinct()
    else:
        segments_df = create_small_df(
            transactions.sparkSession, list(zip(segments)), "segment string"
        )
    members = members if is_distinct else distinct_memberships(members)
    totals = materialize(
        aggregate_segment_weeks(
            aggregate_customer_weeks(transactions, snapshot), members
        )
    )
    return build_dense_curves(totals, segments_df, gap_fill)


def pivot_curves(curves: DataFrame, segments: Sequence[str]) -> DataFrame:
    """One row per week, with the `cum_spend` of each named segment in a column of its own."""
    return curves.groupBy("week_no").pivot("segment", list(segments)).max("cum_spend")


def build_rolling_vintages(
    transactions: DataFrame,
    segment_history: DataFrame,
    snapshots: Snapshots,
    weeks: int = 56,
) -> DataFrame:
    """Build a fixed-length spend curve for every segment at each snapshot.

    `segment_history` has one `segment` per customer and `snapshot_date`. It is collected into one
    map per customer, so each daily total is shuffled once and then exploded only to the snapshots
    that it contributes to.
    """
    calendar = Calendar(snapshots)
    cohort_keys = ["snapshot_date", "segment"]
    horizon_days = 7 * weeks
    segment_maps = materialize(
        segment_history.filter(col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(map_from_entries(collect_list(struct(*cohort_keys))).alias("segments"))
    )
    # Group midnight rows separately from the rest of their day, as they may coincide with a snapshot.
    day = floor_to_day("transaction_date")
    day_end = ceil_day("transaction_date")
    daily_totals = (
        transactions.filter(
            has_customer_and_date()
            & in_lookahead(calendar.dates[0], calendar.span_days + horizon_days)
        )
        .groupBy("customer_id", day.alias("day"), day_end.alias("day_end"))
        .agg(sum_units(to_units("amount")).alias("units"))
    )
    elapsed_days = datediff("day", "snapshot_date")
    slot_bounds = {
        "first_slot": calendar.slots_before(date_sub("day", horizon_days - 1)),
        "stop_slot": calendar.slots_before(col("day_end")),
    }
    spans = (
        daily_totals.withColumns(slot_bounds)
        .filter("first_slot < stop_slot")
        .join(segment_maps, "customer_id")
    )
    totals = (
        to_panel(spans, calendar)
        .withColumn("segment", try_element_at("segments", "snapshot_date"))
        .groupBy(
            *cohort_keys, integer_divide(elapsed_days, 7).cast("int").alias("week_no")
        )
        .agg(sum_units("units").alias("spend_units"))
    )
    grid = (
        segment_maps.select(explode("segments").alias(*cohort_keys))
        .groupBy(*cohort_keys)
        .agg(count("*").alias("customers"))
        .withColumn("week_no", explode(sequence(lit(0), lit(weeks - 1))))
    )
    return _accumulate_over_grid(grid, totals, cohort_keys).select(
        *cohort_keys,
        "week_no",
        "customers",
        to_amount("cum_units").alias("cum_spend"),
        mean_amount("cum_units", "customers").alias("cum_spend_per_customer"),
    )


def aggregate_first_repurchases(
    transactions: DataFrame, members: DataFrame, snapshot: TimeLike
) -> DataFrame:
    """Count existing `customers` and sum their first repurchase, by segment and repurchase week.

    Customers who never repurchased are counted under a null week. Ties on `transaction_date` are
    broken by the lowest `transaction_id`.
    """
    sort_key = struct("transaction_date", "transaction_id", "amount")
    first_repurchases = (
        transactions.filter(has_customer_and_date())
        .groupBy("customer_id")
        .agg(
            bool_or(in_lookback(snapshot)).alias("has_history"),
            F.min(when(in_lookahead(snapshot), sort_key)).alias("comeback"),
        )
        .filter("has_history")
    )
    week_no = elapsed_weeks(moment(snapshot), "comeback.transaction_date").alias(
        "week_no"
    )
    spend_units = sum_units(to_units("comeback.amount")).alias("spend_units")
    return (
        first_repurchases.join(distinct_memberships(members), "customer_id")
        .groupBy("segment", week_no)
        .agg(count("*").alias("customers"), spend_units)
    )
