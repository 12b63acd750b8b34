"""Snapshot dates, cutoffs and time windows used by the standard queries."""

from datetime import date

from cohortkit.operators.snapshots import Calendar

BIWEEKLY_SNAPSHOTS = Calendar.every(14, "2022-08-30", "2025-09-26")
TRAINING_END = date(2024, 7, 31)
TRAINING_SNAPSHOTS = BIWEEKLY_SNAPSHOTS.before(TRAINING_END)
BACKTEST_SNAPSHOTS = Calendar(["2024-01-02", "2024-04-09", "2024-07-30"])
COMPARISON_SNAPSHOTS = Calendar.every(14, "2023-09-26", TRAINING_END)

SCORING_SNAPSHOT = date(2022, 1, 1)
SEGMENT_SNAPSHOT = date(2023, 7, 31)
REVIEW_SNAPSHOT = date(2024, 7, 31)
LATEST_SNAPSHOT = BIWEEKLY_SNAPSHOTS.dates[-1]
ORDERS_SNAPSHOT = date(1998, 1, 1)

CHURN_CUTOFF = date(2025, 7, 1)
CHURN_TRAINING_CUTOFF = date(2023, 7, 31)
CHURN_SCORING_CUTOFF = date(2024, 8, 26)
QUARTER_STARTS = Calendar(
    date(year, month, 1) for year in (2023, 2024, 2025) for month in (1, 4, 7, 10)
).before("2025-10-01")

YEAR_DAYS = 365
SHORT_HORIZON_DAYS = 28
MIN_REPURCHASE_SPEND = 250.0
FORECAST_WEEKS = 56
