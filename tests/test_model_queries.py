"""Validate the standard queries that fit a model, using holdout data or brute-force search."""

import math
from datetime import timedelta
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from cohortkit.operators.features import training_table
from cohortkit.plans import valuation
from cohortkit.plans.churn_model import train_churn_model
from cohortkit.queries import churn, plain_sql, settings, training
from cohortkit.sources.retail import purchases
from cohortkit.sources.scratch import materialize
from tests.support import (
    assert_optimal_curve_fit,
    assert_matches_sql,
    assert_same_rows,
    data_dir,
    pairwise_auc,
    run_sql,
    run_with_plan_checks,
)

KEY = ["customer_id", "snapshot_date", "target"]


@pytest.fixture(scope="module")
def tables():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def training_rows(tables):
    return run_sql(training.BUILD_TRAINING_TABLE_SQL, tables).to_pandas()


def assert_no_worse_than(baseline, targets, scores):
    assert scores.between(0, 1).all()
    tolerance = 0.01 + 1 / math.sqrt(len(scores))
    assert pairwise_auc(targets, scores) >= pairwise_auc(targets, baseline) - tolerance


def test_boosted_classifier(spark, tables, training_rows):
    actual = (
        training.train_boosted_classifier(spark, tables)
        .toPandas()
        .merge(training_rows, on=KEY)
    )
    assert len(actual) == len(training_rows) and 1 <= actual.rounds[0] <= 50
    assert actual.is_validation.mean() == pytest.approx(
        0.2, abs=2 / math.sqrt(len(actual))
    )
    holdout = actual[actual.is_validation]
    assert_no_worse_than(-holdout.recency, holdout.target, holdout.score)

    def log_loss(probability):
        return -np.log(
            np.where(holdout.target == 1, probability, 1 - probability)
        ).mean()

    assert log_loss(holdout.score) < log_loss(
        actual.target[~actual.is_validation].mean()
    )


def test_backtest_trains_only_on_complete_label_windows(spark, tables, training_rows):
    actual = (
        training.propensity_backtest(spark, tables)
        .toPandas()
        .merge(training_rows, on=KEY)
    )
    assert (
        len(actual)
        == training_rows.snapshot_date.isin(settings.BACKTEST_SNAPSHOTS).sum()
    )
    for snapshot_date, rows in actual.groupby("snapshot_date"):
        expected_train_count = (
            training_rows.snapshot_date <= snapshot_date - timedelta(392)
        ).sum()
        assert set(rows.train_rows) == {expected_train_count}
        assert_no_worse_than(-rows.recency, rows.target, rows.score)


def test_churn_model(spark, tables, caplog):
    cutoff = settings.CHURN_SCORING_CUTOFF
    expected_sql = f"""
        SELECT customer_id, recency, 1 - target AS churned
        FROM {plain_sql.measures(plain_sql.PURCHASES, cutoff + timedelta(1))}
        JOIN {plain_sql.outcomes_sql(plain_sql.PURCHASES, cutoff)} USING (customer_id)"""
    expected = run_sql(expected_sql, tables).to_pandas()
    actual = (
        run_with_plan_checks(churn.train_churn_model, spark, tables)
        .toPandas()
        .merge(expected)
    )
    assert len(actual) == len(expected) and "not converged" not in caplog.text
    assert_no_worse_than(actual.recency, actual.churned, actual.churn_score)


def test_churn_model_rejects_label_window_past_scoring_cutoff(boundary):
    with pytest.raises(ValueError, match="complete"):
        train_churn_model(boundary, "2024-01-01", "2024-03-01")


def test_restarted_run_reuses_saved_model(spark, tables, tmp_path, monkeypatch):
    snapshot = settings.SCORING_SNAPSHOT
    run_args = (
        purchases(spark, tables),
        settings.TRAINING_SNAPSHOTS,
        snapshot,
        str(tmp_path),
    )
    first_run_df = valuation.retrain_and_value(*run_args, trials=3)
    monkeypatch.setattr(
        valuation, "train_propensity_model", Mock(side_effect=InterruptedError)
    )
    assert_same_rows(valuation.retrain_and_value(*run_args, trials=3), first_run_df)
    with pytest.raises(InterruptedError):
        valuation.retrain_and_value(*run_args, trials=4)

    expected_sql = f"""
        SELECT customer_id, recency, year.target, ever.subsequent_purchases::DOUBLE AS spend
        FROM {plain_sql.training_rows_sql(snapshot)} AS year
        JOIN {plain_sql.outcomes_sql(plain_sql.PURCHASES, snapshot, 99_999)} AS ever
        USING (customer_id)"""
    actual = first_run_df.toPandas().merge(
        run_sql(expected_sql, tables).to_pandas(), how="outer"
    )
    np.testing.assert_allclose(actual.later_spend, actual.spend, equal_nan=False)
    assert_no_worse_than(-actual.recency, actual.target, actual.score)

    expected_bands = np.select(
        [actual.score <= 0.11, actual.score <= 0.12], ["Low", "Medium"], "High"
    )
    assert actual.band.tolist() == expected_bands.tolist()
    future_payments_sql = f"""
        SELECT customer_id, (purchase_date - DATE '{snapshot}') // 7 AS week, amount::DOUBLE AS paid
        FROM {plain_sql.PURCHASES} WHERE purchase_date > DATE '{snapshot}'"""
    payments = run_sql(future_payments_sql, tables).to_pandas().merge(actual)
    weeks = range(payments.week.max() + 1)
    for (band, a, b), _ in actual.groupby(["band", "a", "b"], dropna=False):
        weekly_spend = payments[payments.band == band].groupby("week").paid.sum()
        assert_optimal_curve_fit(
            weeks, weekly_spend.reindex(weeks, fill_value=0).cumsum(), a, b
        )


def test_retraining_does_not_materialize_full_training_table(
    spark, tables, training_rows, tmp_path, monkeypatch
):
    written_row_counts = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path, **options):
        original_parquet(writer, path, **options)
        written_row_counts.append(spark.read.parquet(path).count())

    mock_train = Mock(side_effect=InterruptedError)
    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    monkeypatch.setattr(valuation, "train_propensity_model", mock_train)
    run_args = (settings.TRAINING_SNAPSHOTS, settings.SCORING_SNAPSHOT, str(tmp_path))
    with pytest.raises(InterruptedError):
        valuation.retrain_and_value(purchases(spark, tables), *run_args)
    assert_matches_sql(
        mock_train.call_args.args[0], training.BUILD_TRAINING_TABLE_SQL, tables
    )
    assert max(written_row_counts) < len(training_rows) / 2
