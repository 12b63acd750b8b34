"""Check that approximate standard queries stay within their error bounds of the exact results."""

import math

import numpy as np
import pytest

from cohortkit.queries import bins, churn, evaluation, segments, settings, training
from cohortkit.queries.plain_sql import (
    PURCHASES,
    measures,
    outcomes_sql,
    rfm_scores_sql,
)
from tests.support import dirty_data_dir, pairwise_auc, run_sql


@pytest.fixture(scope="module")
def tables():
    return dirty_data_dir()


@pytest.fixture(scope="module")
def exact(tables):
    return lambda sql: run_sql(sql, tables).to_pandas()


def test_rfm_scores(spark, tables, exact):
    ranks = exact(
        f"SELECT customer_id, COLUMNS('_rank') FROM {rfm_scores_sql(PURCHASES, '2023-07-31')}"
    )
    actual = (
        segments.approx_rfm_scores(spark, tables).toPandas().merge(ranks, how="outer")
    )
    count = len(ranks)
    tolerance = math.ceil(0.01 * len(ranks))
    quintiles = {
        "recency": 6 - actual.r_score,
        "frequency": actual.f_score,
        "monetary": actual.m_score,
    }
    for measure, quintile in quintiles.items():
        low, high = (
            np.ceil(5 * (actual[f"{measure}_rank"] + offset - 1) / (count - 1)).clip(
                1, 5
            )
            for offset in (-tolerance, tolerance)
        )
        assert quintile.between(low, high).all()


def test_active_customers(spark, tables, exact):
    expected = exact(
        f"""
        SELECT snapshot_date, count(*) AS customers, sum(frequency)::BIGINT AS purchase_rows
        FROM {measures(PURCHASES, settings.BIWEEKLY_SNAPSHOTS, 365)} GROUP BY snapshot_date"""
    )
    actual = segments.approx_active_customers(spark, tables).toPandas().merge(expected)
    assert len(actual) == len(settings.BIWEEKLY_SNAPSHOTS)
    np.testing.assert_allclose(actual.active_customers, actual.customers, rtol=0.05)


def test_median_spend(spark, tables, exact):
    expected = exact(f"""
        SELECT customer_id, list(total_amount ORDER BY total_amount) AS amounts FROM {PURCHASES}
        WHERE ts IS NOT NULL AND amount IS NOT NULL GROUP BY customer_id""")
    actual = (
        churn.approx_median_spend(spark, tables).toPandas().merge(expected, how="outer")
    )
    for _, count, median, amounts in actual.itertuples(index=False):
        assert count == len(amounts)
        assert (
            amounts[math.ceil(0.49 * count) - 1]
            <= median
            <= amounts[math.floor(0.51 * count)]
        )


def test_bin_edges(spark, tables, exact):
    expected = exact("""
        SELECT measure, list(try_cast(written AS DOUBLE)) AS numbers
        FROM affiliate_measures UNPIVOT (written FOR measure IN (recency, frequency, monetary))
        WHERE isfinite(try_cast(written AS DOUBLE)) GROUP BY measure""")
    actual = bins.approx_bin_edges(spark, tables).toPandas().merge(expected)
    assert len(actual) == 18
    for _, quantile_no, count, edge, values in actual.itertuples(index=False):
        tolerance, sorted_values = 0.005 * (0 < quantile_no < 5), np.sort(values)
        low, high = (
            (quantile_no / 5 + offset) * (count - 1)
            for offset in (-tolerance, tolerance)
        )
        assert count == len(values)
        assert sorted_values[math.floor(low)] <= edge <= sorted_values[math.ceil(high)]


def test_roc_auc(spark, tables, exact):
    dates = exact("SELECT DISTINCT snapshot_date FROM score_log").snapshot_date
    predictions = exact(
        f"""
        FROM (SELECT DISTINCT * FROM score_log WHERE score IS NOT NULL)
        LEFT JOIN {outcomes_sql(PURCHASES, dates)} USING (customer_id, snapshot_date)"""
    )
    groups = predictions.fillna({"target": 0}).groupby(["model_name", "snapshot_date"])
    actual = evaluation.approx_roc_auc(spark, tables).collect()
    assert len(actual) == len(groups)
    for model, snapshot_date, positives, negatives, auc in actual:
        rows = groups.get_group((model, snapshot_date))
        assert (positives, positives + negatives) == (rows.target.sum(), len(rows))
        assert auc == pytest.approx(pairwise_auc(rows.target, rows.score), abs=0.002)


def test_split_proportions_hold_per_snapshot_and_class(spark, tables, exact):
    training_table = exact(training.BUILD_TRAINING_TABLE_SQL)
    actual = training.train_test_split(spark, tables).toArrow().to_pandas()
    assert len(actual) == len(actual.merge(training_table)) == len(training_table)
    for column in ("snapshot_date", "target"):
        for _, rows in actual.groupby(column):
            proportions = rows.split_name.value_counts(normalize=True).to_dict()
            expected = {"test": 0.2, "validation": 0.16, "train": 0.64}
            assert proportions == pytest.approx(
                expected, abs=2.5 / math.sqrt(len(rows))
            )
