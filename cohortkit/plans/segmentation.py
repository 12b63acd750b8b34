"""Segment customers from any source, and backfill a segment history table."""

import logging

from pyspark.sql import DataFrame

from cohortkit.functions.dates import DateLike
from cohortkit.operators.rfm import PANEL_KEY, build_measure_panel, build_rfm_spans
from cohortkit.operators.segments import (
    score_with_boundaries,
    assign_segments,
    compute_quintile_boundaries,
    materialize_with_sort_keys,
    rfm_segments,
    repartition_spans,
)
from cohortkit.operators.snapshots import Calendar, Snapshots, clip_spans
from cohortkit.operators.transactions import Roles, apply_column_mapping
from cohortkit.sources.scratch import materialize, scratch_scope
from cohortkit.sources.stored import SnapshotTable

log = logging.getLogger(__name__)


def segment_customers(
    source: DataFrame,
    column_mapping: Roles,
    snapshot: DateLike,
    lookback_days: int | None = None,
) -> DataFrame:
    """Validate and map the source columns, then assign RFM scores and segments at the snapshot."""
    return rfm_segments(
        apply_column_mapping(source, column_mapping), [snapshot], lookback_days
    )


@scratch_scope()
def backfill_segments(
    transactions: DataFrame,
    path: str,
    snapshots: Snapshots,
    lookback_days: int | None = None,
    snapshots_per_commit: int = 27,
) -> SnapshotTable:
    """Backfill the `snapshots` that are missing from the segment history at `path`.

    The transactions are read and ranked once. The result is then committed in batches, by default
    about a year of fortnightly snapshots each, so an interrupted run keeps its progress. Raises an
    error if the existing history was built with a different `lookback_days`.
    """
    table = SnapshotTable(transactions.sparkSession, path)
    settings = {"lookback_days": lookback_days}
    table.require_settings(settings)
    missing_dates = set(Calendar(snapshots)) - set(table.snapshots())
    if not missing_dates:
        return table

    calendar = Calendar(missing_dates)
    spans = materialize_with_sort_keys(
        build_rfm_spans(transactions, calendar, lookback_days)
    )
    boundaries = materialize(compute_quintile_boundaries(spans))
    for first in range(0, len(calendar), snapshots_per_commit):
        stop = first + snapshots_per_commit
        panel = build_measure_panel(
            repartition_spans(clip_spans(spans, first, stop)), calendar
        )
        segmented = assign_segments(score_with_boundaries(panel, boundaries))
        batch_dates = calendar.dates[first:stop]
        batch_df = segmented.select(*PANEL_KEY, "rfm_score", "rfm_score_int", "segment")
        table.write(batch_df, batch_dates, settings)
        log.info("Stored segments from %s to %s", batch_dates[0], batch_dates[-1])
    return table
