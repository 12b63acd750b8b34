"""Queries that build labels and training tables and fit repurchase propensity models."""

from pyspark.sql import DataFrame, SparkSession

from cohortkit.modeling.encoding import CategoryEncoding, compute_target_statistics
from cohortkit.modeling.propensity import ModelStore
from cohortkit.modeling.splits import split_name
from cohortkit.operators import features, labels
from cohortkit.operators.features import Recipe
from cohortkit.operators.rfm import PANEL_KEY
from cohortkit.plans import training
from cohortkit.queries import plain_sql, settings
from cohortkit.queries.customers import ATTRIBUTES_AS_OF_PANEL_SQL
from cohortkit.queries.plain_sql import PAYMENTS, PURCHASES, outcomes_sql
from cohortkit.queries.settings import (
    BIWEEKLY_SNAPSHOTS,
    LATEST_SNAPSHOT,
    TRAINING_SNAPSHOTS,
)
from cohortkit.sources.retail import (
    COLUMN_MAPPINGS,
    read_card_payments,
    purchases,
    read_table,
)
from cohortkit.sources.scratch import new_scratch_path

ENCODED_COLUMN_NAMES = {"gender": "gender_encoded", "province": "province_encoded"}

_TRAINING_ROWS_SQL = plain_sql.training_rows_sql(TRAINING_SNAPSHOTS)


def _build_training_table(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return features.training_table(
        purchases(spark, data_dir), TRAINING_SNAPSHOTS, **options
    )


def _build_label_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build_training_table(
        spark, data_dir, recipe=Recipe(attributes=()), scores=False
    )


def _build_reusable_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.build_reusable_training_table(
        purchases(spark, data_dir), TRAINING_SNAPSHOTS
    )


def repurchase_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build four-week repurchase labels for card customers, with and without a minimum spend."""
    return labels.build_repurchase_labels(
        read_card_payments(spark, data_dir),
        settings.REVIEW_SNAPSHOT,
        settings.SHORT_HORIZON_DAYS,
        settings.MIN_REPURCHASE_SPEND,
    )


REPURCHASE_LABEL_SQL = f"""
    SELECT customer_id, snapshot_date, target,
        (target = 1 AND o.subsequent_purchases >= 250)::INT AS target_min_spend,
        o.subsequent_purchases::DOUBLE AS subsequent_purchases
    FROM {outcomes_sql(PAYMENTS, settings.REVIEW_SNAPSHOT, 28)} AS o"""


def label_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 56-week repurchase label and spend per customer at each biweekly snapshot."""
    return labels.build_repurchase_labels(
        purchases(spark, data_dir), BIWEEKLY_SNAPSHOTS
    )


LABEL_PANEL_SQL = f"""
    SELECT * REPLACE (subsequent_purchases::DOUBLE AS subsequent_purchases)
    FROM {outcomes_sql(PURCHASES, BIWEEKLY_SNAPSHOTS)}"""


def build_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back the table of features and labels per customer and training snapshot."""
    transactions_df = purchases(spark, data_dir)
    path = new_scratch_path(spark, "training")
    table = training.build_training_table(
        transactions_df, path, BIWEEKLY_SNAPSHOTS, settings.TRAINING_END
    )
    return table.read()


BUILD_TRAINING_TABLE_SQL = f"SELECT * FROM {_TRAINING_ROWS_SQL}"


def point_in_time_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table with demographics as of each snapshot to avoid data leakage."""
    return _build_training_table(spark, data_dir, recipe=Recipe(point_in_time=True))


POINT_IN_TIME_TRAINING_TABLE_SQL = f"""
    SELECT t.* REPLACE (known.gender AS gender, known.age AS age, known.province AS province)
    FROM {_TRAINING_ROWS_SQL} AS t
    JOIN ({ATTRIBUTES_AS_OF_PANEL_SQL}) AS known USING (customer_id, snapshot_date)"""


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of training rows in each target class."""
    return labels.compute_class_balance(_build_label_table(spark, data_dir))


CLASS_BALANCE_SQL = f"""
    SELECT target, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS share
    FROM {_TRAINING_ROWS_SQL} GROUP BY target"""


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically assign each training row to 'train', 'validation' or 'test'."""
    labels_df = _build_label_table(spark, data_dir)
    return labels_df.select(*PANEL_KEY, "target", split_name().alias("split_name"))


def _fit_and_save_encoding(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    categorical_cols = list(ENCODED_COLUMN_NAMES)
    stats_df = compute_target_statistics(
        _build_training_table(spark, data_dir, scores=False), categorical_cols
    )
    CategoryEncoding.from_statistics(stats_df, categorical_cols).save(path)
    return stats_df


def target_encoding_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit target encodings for gender and province, smoothed towards the global repurchase rate."""
    return _fit_and_save_encoding(spark, data_dir, new_scratch_path(spark, "encoding"))


TARGET_ENCODING_FIT_SQL = f"""
    SELECT * EXCLUDE (w), w * target_mean + (1 - w) * prior AS encoded FROM (
        SELECT feature, category, count(*) AS row_count, avg(target) AS target_mean, prior,
            1 / (1 + exp(-(row_count - 20) / 10)) AS w
        FROM (SELECT *, avg(target) OVER () AS prior FROM {_TRAINING_ROWS_SQL})
            UNPIVOT INCLUDE NULLS (category FOR feature IN (gender, province))
        GROUP BY feature, category, prior)"""


def target_encoding_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload the target encoding, then apply it to the latest snapshot's features."""
    path = new_scratch_path(spark, "encoding")
    _fit_and_save_encoding(spark, data_dir, path)
    features_df = features.build_scoring_features(
        purchases(spark, data_dir), LATEST_SNAPSHOT
    )
    encoded_df = CategoryEncoding.load(spark, path).transform(features_df)
    return encoded_df.withColumnsRenamed(ENCODED_COLUMN_NAMES)


TARGET_ENCODING_APPLY_SQL = f"""
    WITH levels AS ({TARGET_ENCODING_FIT_SQL})
    SELECT customer_id, snapshot_date, recency, frequency, monetary,
        coalesce(g.encoded, (SELECT max(prior) FROM levels)) AS gender_encoded, age,
        coalesce(p.encoded, (SELECT max(prior) FROM levels)) AS province_encoded, rfm_score_int
    FROM {plain_sql.model_inputs_sql(LATEST_SNAPSHOT)}
    LEFT JOIN levels AS g ON g.feature = 'gender' AND g.category IS NOT DISTINCT FROM gender
    LEFT JOIN levels AS p ON p.feature = 'province' AND p.category IS NOT DISTINCT FROM province"""


def train_boosted_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a boosted classifier with early stopping and return the scored training rows."""
    model, scored_df = training.train_boosted_classifier(
        _build_reusable_training_table(spark, data_dir)
    )
    return scored_df.selectExpr(
        *PANEL_KEY,
        "target",
        "is_validation",
        "score",
        f"{model.scorer.rounds} AS rounds",
    )


def propensity_tuning_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hyperparameters and validation ROC AUC for each of ten tuning trials."""
    return training.tune_propensity_model(
        _build_reusable_training_table(spark, data_dir)
    ).trials


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune a model and return its normalised feature importances in descending order."""
    tuning_result = training.tune_propensity_model(
        _build_reusable_training_table(spark, data_dir)
    )
    return tuning_result.importances.orderBy("importance", ascending=False)


def train_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune, evaluate and publish a model, and return the training rows with scores and bands."""
    store = ModelStore(spark, new_scratch_path(spark, "model"))
    scored_df = training.train_propensity_model(
        _build_reusable_training_table(spark, data_dir), store
    )
    return scored_df.select(*PANEL_KEY, "target", "is_holdout", "score", "band")


def train_and_score_any_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict card spend of at least 250 using only the four mapped columns and a year's lookback.

    Returns the scored training rows and the latest snapshot scored by the reloaded model.
    """
    table_name = "channel_transactions"
    source_df = read_table(spark, data_dir, table_name).select(
        *COLUMN_MAPPINGS[table_name].columns().values()
    )
    feature_config = Recipe(
        settings.YEAR_DAYS, min_spend=settings.MIN_REPURCHASE_SPEND, attributes=()
    )
    store = ModelStore(spark, new_scratch_path(spark, "model"))
    return training.train_and_score(
        source_df,
        COLUMN_MAPPINGS[table_name],
        feature_config,
        TRAINING_SNAPSHOTS,
        LATEST_SNAPSHOT,
        store,
    )


def propensity_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest three snapshots, training each model only on outcomes complete by that date."""
    training_df = _build_reusable_training_table(spark, data_dir)
    backtest = training.backtest_propensity(training_df, settings.BACKTEST_SNAPSHOTS)
    return backtest.predictions.select(*PANEL_KEY, "target", "train_rows", "score")
