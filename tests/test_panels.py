"""Check each panel against a reference implementation that loops over snapshots and customers."""

from collections import Counter
from datetime import date, timedelta

import pytest

from cohortkit.functions.dates import as_datetime
from cohortkit.operators import attributes, descriptors, labels, rfm
from cohortkit.operators.snapshots import Calendar
from tests.support import (
    collect_by_key,
    exact_total,
    make_df,
    rows_of,
    make_transactions,
)

CALENDARS = {
    "even": Calendar.every(14, "2024-01-10", "2024-07-01"),
    "uneven": Calendar(["2023-12-01", "2024-03-10", "2024-03-11", "2024-05-02"]),
    "many uneven": Calendar(
        date(2024, 1, 9) + timedelta(n * n // 3) for n in range(20)
    ),
    "single": Calendar("2024-03-11"),
}
parametrize_calendars = pytest.mark.parametrize(
    "calendar", CALENDARS.values(), ids=CALENDARS
)


def iter_customer_histories(rows, calendar, lookback_days=None):
    for snapshot in calendar:
        end = as_datetime(snapshot)
        start = end - timedelta(lookback_days or 99_999)
        for customer in {row[0] for row in rows} - {None}:
            history = [
                row
                for row in rows
                if row[0] == customer and row[2] and start < row[2] < end
            ]
            if history:
                yield customer, snapshot, history


def get_future_amounts(rows, customer, snapshot, horizon_days):
    start = as_datetime(snapshot)
    end = start + timedelta(horizon_days)
    return [
        row[3]
        for row in rows
        if row[0] == customer and row[2] and start < row[2] <= end
    ]


def test_calendar_end_is_exclusive():
    calendar = Calendar.every(14, "2022-08-30", "2025-09-26")
    assert (len(calendar), calendar.dates[-1]) == (81, date(2025, 9, 23))
    assert len(calendar.before("2024-07-31")) == 51
    assert len(Calendar.every(7, "2024-01-01", "2024-01-15")) == 2
    with pytest.raises(ValueError, match="at least one"):
        calendar.before("2022-08-30")


def test_rfm_measures_at_window_boundaries(boundary):
    rfm_df = rfm.compute_rfm(boundary, "2024-03-01", lookback_days=60)
    assert collect_by_key(rfm_df, "customer_id", *rfm.MEASURES) == {
        "a": (6, 2, 80),
        "b": (20, 1, 40),
    }


@parametrize_calendars
@pytest.mark.parametrize("lookback_days", [None, 5, 28])
def test_rfm_measures(messy, messy_rows, calendar, lookback_days):
    expected = Counter(
        (
            customer,
            snapshot,
            (as_datetime(snapshot) - max(row[2] for row in history)).days,
            sum(row[1] is not None for row in history),
            exact_total(row[3] for row in history),
        )
        for customer, snapshot, history in iter_customer_histories(
            messy_rows, calendar, lookback_days
        )
    )
    assert rows_of(rfm.compute_rfm(messy, calendar, lookback_days)) == expected


@parametrize_calendars
def test_active_customers(messy, messy_rows, calendar):
    expected = {snapshot: (0, 0) for snapshot in calendar}
    for _, snapshot, history in iter_customer_histories(messy_rows, calendar, 10):
        expected[snapshot] = (
            expected[snapshot][0] + len(history),
            expected[snapshot][1] + 1,
        )
    active_df = rfm.approx_active_customers(messy, calendar, 10)
    assert (
        collect_by_key(active_df, "snapshot_date", "purchase_rows", "active_customers")
        == expected
    )


def test_active_customer_estimate_is_accurate_at_high_cardinality(spark):
    transactions_df = spark.range(300_000).selectExpr(
        "id % 100000 AS customer_id",
        "date_add(DATE '2024-01-01', int(id % 90)) AS transaction_date",
    )
    active_df = rfm.approx_active_customers(
        transactions_df, ["2024-02-01", "2024-06-01"], 365
    )
    estimate = collect_by_key(active_df, "snapshot_date", "active_customers")[
        date(2024, 6, 1)
    ]
    assert estimate == pytest.approx(100_000, rel=0.03)


def test_min_spend_label_requires_purchase_meeting_threshold(boundary):
    labels_df = labels.build_repurchase_labels(boundary, "2024-03-01", 28, min_spend=50)
    actual = collect_by_key(
        labels_df, "customer_id", "subsequent_purchases", "target", "target_min_spend"
    )
    assert actual == {"a": (5, 1, 0), "b": (50, 1, 1), "c": (0, 0, 0), "d": (0, 0, 0)}
    zero_threshold_df = labels.build_repurchase_labels(
        boundary, "2024-03-01", 28, min_spend=0
    )
    assert collect_by_key(zero_threshold_df, "customer_id", "target_min_spend") == {
        "a": 1,
        "b": 1,
        "c": 0,
        "d": 0,
    }


@parametrize_calendars
@pytest.mark.parametrize("horizon_days", [3, 28])
def test_labels(spark, messy_rows, calendar, horizon_days):
    rows = [row[:4] for row in messy_rows] + [("never dated", 0, None, 1.0)]
    expected = Counter()
    for customer in {row[0] for row in rows} - {None}:
        for snapshot in calendar:
            amounts = get_future_amounts(rows, customer, snapshot, horizon_days)
            expected[customer, snapshot, int(bool(amounts)), exact_total(amounts)] += 1
    labels_df = labels.build_repurchase_labels(
        make_transactions(spark, rows), calendar, horizon_days
    )
    assert rows_of(labels_df) == expected


@parametrize_calendars
def test_outcomes_are_attached_to_every_prediction(spark, messy, messy_rows, calendar):
    prediction_keys = [
        (customer, snapshot)
        for customer in ("guest", "c1", "c1", "stranger")
        for snapshot in calendar
    ]
    prior_spend = {
        (customer, snapshot): exact_total(row[3] for row in history)
        for customer, snapshot, history in iter_customer_histories(messy_rows, calendar)
    }
    expected = Counter()
    for key in prediction_keys:
        amounts = get_future_amounts(messy_rows, *key, 20)
        expected[
            *key, int(bool(amounts)), exact_total(amounts), prior_spend.get(key, 0.0)
        ] += 1
    predictions_df = make_df(
        spark, prediction_keys, "customer_id string, snapshot_date date"
    )
    assert (
        rows_of(labels.attach_outcomes(predictions_df, messy, 20, prior_spend=True))
        == expected
    )


def test_latest_attributes_break_ties_by_id_and_treat_null_dates_as_latest(
    spark, boundary
):
    null_date_df = make_transactions(
        spark, [("b", 0, None, 1.0, None, "x")], "province string, c string"
    )
    latest_df = attributes.get_latest_attributes(
        boundary.union(null_date_df), ["province"]
    )
    assert collect_by_key(latest_df, "customer_id", "province") == {
        "a": "P3",
        "b": None,
        "c": "P2",
        "d": "P1",
    }


@parametrize_calendars
def test_attributes_as_of(messy, messy_rows, calendar):
    def sort_key(row):
        return row[2], -1 if row[1] is None else row[1], row[4] or ""

    expected = Counter(
        (customer, snapshot, max(history, key=sort_key)[4])
        for customer, snapshot, history in iter_customer_histories(messy_rows, calendar)
    )
    assert (
        rows_of(attributes.get_attributes_as_of(messy, calendar, ["channel"]))
        == expected
    )


def test_returns_all_tied_modes(boundary):
    modes_df = descriptors.compute_tied_modes(
        boundary, "2024-03-01", {"usual": "channel"}
    )
    expected = {"a": ["App", "Online"], "b": [], "d": ["Online"]}
    assert collect_by_key(modes_df, "customer_id", "usual") == expected


@parametrize_calendars
def test_descriptor_modes(messy, messy_rows, calendar):
    expected = Counter()
    for customer, snapshot, history in iter_customer_histories(messy_rows, calendar):
        channel_counts = Counter(row[4] for row in history if row[4])
        expected[
            customer,
            snapshot,
            min(sorted(channel_counts), key=lambda v: -channel_counts[v], default=None),
        ] += 1
    assert (
        rows_of(
            descriptors.compute_descriptor_modes(messy, calendar, {"usual": "channel"})
        )
        == expected
    )
