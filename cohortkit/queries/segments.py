"""Queries for recency, frequency and monetary (RFM) metrics and customer segmentation."""

from pyspark.sql import DataFrame, SparkSession

from cohortkit.operators import labels, reports, rfm, segments, snapshots
from cohortkit.plans import segmentation
from cohortkit.queries.plain_sql import (
    PAYMENTS,
    PURCHASES,
    calendar,
    measures,
    rfm_scores_sql,
)
from cohortkit.queries.settings import (
    BIWEEKLY_SNAPSHOTS,
    REVIEW_SNAPSHOT,
    SEGMENT_SNAPSHOT,
    YEAR_DAYS,
)
from cohortkit.sources.retail import (
    COLUMN_MAPPINGS,
    read_card_payments,
    purchases,
    read_table,
)
from cohortkit.sources.scratch import new_scratch_path

_RFM_COLUMNS_SQL = (
    "customer_id, snapshot_date, recency, frequency, monetary::DOUBLE AS monetary"
)


def rfm_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM metrics per customer at one snapshot from timestamped card payments."""
    return rfm.compute_rfm(read_card_payments(spark, data_dir), SEGMENT_SNAPSHOT)


RFM_SNAPSHOT_SQL = (
    f"SELECT {_RFM_COLUMNS_SQL} FROM {measures(PAYMENTS, SEGMENT_SNAPSHOT)}"
)


def rfm_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute full-history RFM metrics per customer at each biweekly snapshot."""
    return rfm.compute_rfm(purchases(spark, data_dir), BIWEEKLY_SNAPSHOTS)


RFM_PANEL_SQL = (
    f"SELECT {_RFM_COLUMNS_SQL} FROM {measures(PURCHASES, BIWEEKLY_SNAPSHOTS)}"
)


def rfm_rolling_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM metrics over a rolling one-year window of payments at each biweekly snapshot."""
    return rfm.compute_rfm(
        read_card_payments(spark, data_dir), BIWEEKLY_SNAPSHOTS, YEAR_DAYS
    )


RFM_ROLLING_PANEL_SQL = f"SELECT {_RFM_COLUMNS_SQL} FROM {measures(PAYMENTS, BIWEEKLY_SNAPSHOTS, YEAR_DAYS)}"


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign RFM scores (1 to 5) and a named segment to each customer at one snapshot."""
    source_df = read_table(spark, data_dir, "purchases")
    return segmentation.segment_customers(
        source_df, COLUMN_MAPPINGS["purchases"], SEGMENT_SNAPSHOT
    )


RFM_SEGMENTS_SQL = f"""
    SELECT {_RFM_COLUMNS_SQL}, rfm_score, rfm_score_int, segment
    FROM {rfm_scores_sql(PURCHASES, SEGMENT_SNAPSHOT)}"""


def rfm_trailing_year_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each card customer's exact RFM ranks and scores over the trailing year."""
    return segments.compute_rfm_ranks(
        read_card_payments(spark, data_dir), REVIEW_SNAPSHOT, YEAR_DAYS
    )


RFM_TRAILING_YEAR_SCORES_SQL = f"""
    SELECT {_RFM_COLUMNS_SQL}, recency_rank, frequency_rank, monetary_rank, r_score, f_score, m_score
    FROM {rfm_scores_sql(PAYMENTS, REVIEW_SNAPSHOT, YEAR_DAYS)}"""


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate RFM scores for very large customer bases, with small errors near quintile edges."""
    return segments.approx_rfm_scores(purchases(spark, data_dir), SEGMENT_SNAPSHOT)


def segment_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each customer's score and segment history, and return the stored table."""
    path = new_scratch_path(spark, "segments")
    return segmentation.backfill_segments(
        purchases(spark, data_dir), path, BIWEEKLY_SNAPSHOTS
    ).read()


SEGMENT_PANEL_SQL = f"""
    SELECT customer_id, snapshot_date, rfm_score, rfm_score_int, segment
    FROM {rfm_scores_sql(PURCHASES, BIWEEKLY_SNAPSHOTS)}"""


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer segment transitions between consecutive biweekly snapshots."""
    history_df = segments.rfm_segments(purchases(spark, data_dir), BIWEEKLY_SNAPSHOTS)
    return reports.segment_migration(history_df, BIWEEKLY_SNAPSHOTS)


SEGMENT_MIGRATION_SQL = f"""
    WITH history AS ({SEGMENT_PANEL_SQL})
    SELECT *, customers / sum(customers) OVER (PARTITION BY snapshot_date, from_segment) AS share
    FROM (
        SELECT later.snapshot_date, coalesce(earlier.segment, '(none)') AS from_segment,
            later.segment AS to_segment, count(*) AS customers
        FROM history AS later LEFT JOIN history AS earlier
            ON earlier.customer_id = later.customer_id
            AND earlier.snapshot_date = later.snapshot_date - 14
        WHERE later.snapshot_date > DATE '2022-08-30' GROUP BY ALL)"""


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct customers who purchased in the year before each snapshot."""
    return rfm.approx_active_customers(
        purchases(spark, data_dir), BIWEEKLY_SNAPSHOTS, YEAR_DAYS
    )


def snapshot_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the purchases in the history and outcome windows of each biweekly snapshot.

    Shows which snapshots have enough history for training and which have incomplete outcomes.
    """
    return snapshots.coverage(
        purchases(spark, data_dir), BIWEEKLY_SNAPSHOTS, labels.HORIZON_DAYS
    )


SNAPSHOT_CALENDAR_SQL = f"""
    SELECT snapshot_date, count(*) FILTER (ts < snapshot_date) AS history_rows,
        count(*) FILTER (ts > snapshot_date AND ts <= snapshot_date + 392) AS outcome_rows,
        coalesce(max(ts) >= snapshot_date + 392, false) AS outcomes_complete
    FROM {calendar(BIWEEKLY_SNAPSHOTS)} LEFT JOIN {PURCHASES} ON true GROUP BY snapshot_date"""
