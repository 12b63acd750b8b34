"""Streaming jobs that monitor cohort spend and the outcomes of logged scores."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from cohortkit.functions.dates import TimeLike
from cohortkit.operators.labels import (
    HORIZON_DAYS,
    OUTCOME_COLUMNS,
    infer_calendar,
    build_outcome_tally,
    with_outcomes,
)
from cohortkit.operators.rfm import PANEL_KEY
from cohortkit.operators.skew import filter_by_keys
from cohortkit.operators.snapshots import to_panel
from cohortkit.operators.vintages import (
    aggregate_customer_weeks,
    distinct_memberships,
    aggregate_segment_weeks,
    to_weekly_spend,
)
from cohortkit.sources.scratch import materialize
from cohortkit.sources.stored import StoredTable
from cohortkit.streaming.runner import StreamingTable, start, upsert_changes


def track_weekly_spend(
    transactions: DataFrame,
    members: DataFrame,
    snapshot: TimeLike,
    path: str,
    interval: str | None = None,
) -> StreamingTable:
    """Maintain weekly purchases and spend per segment since the snapshot; `members` is static.

    Each batch is pre-aggregated by customer before the join with `members`, which a stream-static
    join could not do. Only memberships of customers in the batch are joined, and the resulting
    weekly totals are added to the stored totals.
    """
    members = materialize(distinct_memberships(members))
    keys = ["segment", "week_no"]
    schema = aggregate_segment_weeks(
        aggregate_customer_weeks(transactions, snapshot), members
    ).schema
    table = StoredTable(transactions.sparkSession, path, keys).ensure(schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        customer_weeks_df = materialize(aggregate_customer_weeks(batch_df, snapshot))
        batch_members_df = filter_by_keys(members, customer_weeks_df, ["customer_id"])
        new_df = aggregate_segment_weeks(customer_weeks_df, batch_members_df)
        existing_df = table.read()
        updated_totals = [
            (new_df[name] + coalesce(existing_df[name], lit(0))).alias(name)
            for name in ("purchase_rows", "spend_units")
        ]
        table.upsert(
            new_df.join(existing_df, keys, "left").select(*keys, *updated_totals),
            batch_id=batch_id,
        )

    return StreamingTable(
        start(transactions, table, process_batch, interval),
        lambda: to_weekly_spend(table.read()),
    )


def track_score_outcomes(
    transactions: DataFrame,
    score_log: DataFrame,
    path: str,
    horizon_days: int = HORIZON_DAYS,
    interval: str | None = None,
) -> StreamingTable:
    """Maintain the outcome to date for each row of a static `score_log`, defaulting to no purchase.

    Outcomes are upserted once per customer and snapshot, regardless of how many models scored them,
    and joined to the log at read time. The cost of a batch therefore depends only on what changed.
    """
    calendar = infer_calendar(score_log)
    keys = list(PANEL_KEY)
    tally = build_outcome_tally(calendar, horizon_days)
    in_horizon_df = (
        transactions.filter(col("customer_id").isNotNull() & tally.reach.condition)
        .withColumns({"first_slot": tally.reach.first, "stop_slot": tally.reach.stop})
        .filter(col("first_slot") < col("stop_slot"))
    )
    totals_df = (
        to_panel(in_horizon_df, calendar).groupBy(*keys).agg(*tally.aggregates())
    )
    outcomes_table = upsert_changes(
        with_outcomes(totals_df).select(*keys, *OUTCOME_COLUMNS), path, keys, interval
    )

    def read_with_scores() -> DataFrame:
        joined_df = score_log.distinct().join(outcomes_table.read(), keys, "left")
        return joined_df.fillna(0, list(OUTCOME_COLUMNS))

    return StreamingTable(outcomes_table.query, read_with_scores)
