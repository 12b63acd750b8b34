import math
import re
import statistics
from datetime import datetime, timedelta
from itertools import pairwise

import pandas as pd
import pytest
from pyspark.sql.functions import collect_list

from cohortkit.operators import churn, loyalty
from cohortkit.operators.segments import rfm_segments
from tests.support import (
    collect_by_key,
    exact_total,
    override_group_row_limit,
    make_transactions,
    written_plans,
)

CUTOFFS = [datetime(2024, 2, 1), datetime(2024, 3, 10, 2, 30), datetime(2024, 6, 10)]


def test_features_match_known_values(boundary):
    features_df = churn.churn_features(boundary, "2024-03-01", recent_days=[30])
    actual = collect_by_key(features_df, "customer_id", *churn.get_feature_names([30]))
    assert set(actual) == {"a", "b", "d"}
    assert actual["a"] == pytest.approx(
        (54, 6, 27, 30, 3, 90, 30, 20, 60, 10, 21.602469, 0.720082, 1.457863)
        + (3, 1.666667, 0, 0.3333333, 80, 2, 7, 1, 0, 0, 0)
    )
    assert actual["b"] == pytest.approx(
        (20, 0, 20, 20, 0, 110, 55, 55, 70, 40, 15, 0.2727273, None)
        + (2, 2, 4, 0.5, 110, 2, None, None, 1, 0, 0)
    )
    assert actual["d"] == (
        (0, 91, None, None, None, 0, 0, 0, 0, 0, 0, None, None)
        + (1, 1, 4, 0, 0, 0, None, -1, 0, 0, 1)
    )


@pytest.mark.parametrize("limit", [12, 50_000])
def test_features_match_reference_implementation(spark, messy, messy_rows, limit):
    with override_group_row_limit(spark, limit):
        actual = churn.churn_features(messy, CUTOFFS).collect()
    valid_rows = [row for row in messy_rows if row[0] is not None and row[2]]
    keys = {
        (row[0], cutoff) for row in valid_rows for cutoff in CUTOFFS if row[2] <= cutoff
    }
    assert sorted((row.customer_id, row.cutoff) for row in actual) == sorted(keys)

    for features in actual:
        history = [
            row
            for row in valid_rows
            if row[0] == features.customer_id and row[2] <= features.cutoff
        ]
        timestamps = sorted(row[2] for row in history)
        gaps = [(later - earlier).days for earlier, later in pairwise(timestamps)]
        amounts = [row[3] for row in history if row[3] is not None]
        recent_amounts = [
            row[3] for row in history if row[2] >= features.cutoff - timedelta(60)
        ]
        expected = {
            "tenure_days": (timestamps[-1] - timestamps[0]).days,
            "recency_days": (features.cutoff - timestamps[-1]).days,
            "avg_gap_days": statistics.mean(gaps) if gaps else None,
            "max_gap_days": max(gaps, default=None),
            "std_gap_days": statistics.pstdev(gaps) if gaps else None,
            "total_spend": exact_total(amounts),
            "median_spend": statistics.median(amounts) if amounts else None,
            "std_spend": statistics.pstdev(amounts) if amounts else None,
            "skew_spend": pd.Series(amounts).skew() if len(amounts) > 2 else None,
            "dow_mode": min(statistics.multimode(ts.weekday() for ts in timestamps)),
            "spend_last_60d": exact_total(recent_amounts),
            "freq_last_60d": len(recent_amounts),
        }
        assert {name: features[name] for name in expected} == pytest.approx(
            expected, abs=1e-9
        )


def test_features_use_one_scan_and_one_shuffle(messy):
    with written_plans() as plans:
        churn.churn_features(messy, CUTOFFS)
    (plan,) = plans
    plan_nodes = re.findall(r"^\(\d+\) \w*(Scan|Exchange|Join)", plan, re.MULTILINE)
    assert plan_nodes == ["Scan", "Exchange"]


def test_degenerate_amounts(spark):
    amounts = {"same": [0.1] * 7, "none": [None] * 3, "cancelled": [0.1, 0.2, -0.3]}
    amounts["large"] = [1_000_000.0001, 1_000_000.0002, 1_000_000.0003]
    rows = [
        (customer, 1, "2024-01-01", amount)
        for customer in amounts
        for amount in amounts[customer]
    ]
    spend_df = churn.spend(make_transactions(spark, rows))
    actual = collect_by_key(
        spend_df, "customer_id", "total_spend", "std_spend", "cv_spend", "skew_spend"
    )
    assert actual["same"] == (0.7, 0, 0, 0)
    assert actual["none"] == (0, None, None, None)
    assert (actual["cancelled"][0], actual["cancelled"][2]) == (0, None)
    assert actual["large"][3] == 0


def test_monthly_spend_change_is_independent_of_recent_days(boundary):
    activity_df = churn.compute_recent_activity(boundary, "2024-03-01", recent_days=[7])
    assert "spend_last_30d" not in activity_df.columns
    assert collect_by_key(
        activity_df, "customer_id", "spend_last_7d", "spend_change_30"
    )["a"] == (60, 7)


def test_loyalty_threshold_is_interpolated_median(spark):
    counts = {"two": 2, "three": 3, "four": 4, "five": 5}
    rows = [
        (customer, i, "2024-12-01" if i else "2024-01-01", 1.0)
        for customer, count in counts.items()
        for i in range(count)
    ]
    actual = collect_by_key(
        churn.compute_lifecycle_flags(make_transactions(spark, rows)),
        "customer_id",
        "is_loyal",
    )
    assert actual == {"two": 0, "three": 0, "four": 1, "five": 1}


def test_empty_input_returns_empty_features(spark):
    features_df = churn.churn_features(make_transactions(spark, []))
    assert (
        features_df.columns[2:] == churn.get_feature_names()
        and len(churn.get_feature_names()) == 28
    )
    assert features_df.isEmpty()


def test_approx_medians_are_within_rank_tolerance(spark):
    df = spark.range(60_000).selectExpr(
        "if(id < 55, floor(sqrt(2 * id)), -1) AS customer_id",
        "DATE '2024-01-01' AS transaction_date",
        "double(pmod(xxhash64(id), 100000)) AS amount",
    )
    amounts = dict(df.groupBy("customer_id").agg(collect_list("amount")).collect())
    estimates = churn.approx_median_spend(df).collect()
    assert len(estimates) == len(amounts)
    for customer, count, median in estimates:
        sorted_amounts = sorted(amounts[customer])
        assert count == len(sorted_amounts)
        assert (
            sorted_amounts[math.ceil(0.49 * count) - 1]
            <= median
            <= sorted_amounts[math.floor(0.51 * count)]
        )


def test_uplift_applies_to_all_rows_of_repeat_customers(spark):
    rows = [("a", 1, None, 1.0), ("a", 1, None, -2.0), ("a", None, None, 3.0)]
    rows += [("b", 2, None, 4.0), ("b", None, None, 5.0)]
    rows += [(None, 3, None, 6.0), (None, 4, None, 7.0)]
    with override_group_row_limit(spark, 1):
        uplifted_df = loyalty.repeat_uplift(make_transactions(spark, rows))
    expected = {1: 3, -2: -6, 3: 9, 4: 4, 5: 5, 6: 6, 7: 7}
    assert collect_by_key(uplifted_df, "amount", "uplifted_amount") == expected


def test_tier_thresholds_are_exclusive(spark):
    rows = [
        (str(count), 1, None, None, 2, 10.0)
        for count in (2, 3, 5, 6)
        for _ in range(count)
    ]
    purchases_df = make_transactions(spark, rows, "quantity int, price_per_unit double")
    tiered_df = loyalty.add_frequency_tier_amounts(purchases_df).distinct()
    assert collect_by_key(tiered_df, "customer_rows", "tier_amount") == {
        2: 30,
        3: 40,
        5: 40,
        6: 60,
    }


def test_large_amounts_sum_without_precision_loss(spark):
    amounts = {
        "whale": [1e15, 1e15, 0.5],
        "refunded": [1e15, 0.0001, -1e15],
        "usual": [2.5],
    }
    rows = [
        (customer, 1, "2024-01-05", amount)
        for customer, payments in amounts.items()
        for amount in payments
    ]
    transactions_df = make_transactions(spark, rows)
    expected = {
        customer: exact_total(payments) for customer, payments in amounts.items()
    }
    assert (
        collect_by_key(
            rfm_segments(transactions_df, "2024-02-01"), "customer_id", "monetary"
        )
        == expected
    )
    assert (
        collect_by_key(
            churn.churn_features(transactions_df), "customer_id", "total_spend"
        )
        == expected
    )
