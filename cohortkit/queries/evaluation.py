"""Evaluation metrics for logged scores, and aggregate reports by score band and RFM score."""

from pyspark.sql import DataFrame, SparkSession

from cohortkit.modeling.bands import ScoreBands
from cohortkit.operators import features, labels, metrics, reports
from cohortkit.queries.plain_sql import BAND, BANDS, PURCHASES, total, training_rows_sql
from cohortkit.queries.settings import TRAINING_SNAPSHOTS
from cohortkit.sources.retail import purchases, read_table
from cohortkit.sources.scratch import new_scratch_path

_MODEL_KEYS = ["model_name"]
_MODEL_SNAPSHOT_KEYS = ["model_name", "snapshot_date"]

_LOOKAHEAD_PREDICATE = "ts > snapshot_date AND ts <= snapshot_date + 392"
_PREDICTIONS_SQL = f"""(
    SELECT customer_id, snapshot_date, model_name, score, {BAND} AS band,
        (count(*) FILTER ({_LOOKAHEAD_PREDICATE}) > 0)::INT AS target, {total(_LOOKAHEAD_PREDICATE)} AS subsequent_purchases,
        {total("ts < snapshot_date")} AS monetary
    FROM (SELECT DISTINCT * FROM score_log WHERE score IS NOT NULL)
    LEFT JOIN {PURCHASES} USING (customer_id)
    GROUP BY customer_id, snapshot_date, model_name, score)"""


def _load_labeled_predictions(
    spark: SparkSession, data_dir: str, prior_spend: bool = False
) -> DataFrame:
    """Load the deduplicated, non-null logged scores with their bands and observed outcomes."""
    scores_df = (
        read_table(spark, data_dir, "score_log").dropna(subset=["score"]).distinct()
    )
    transactions = purchases(spark, data_dir)
    labeled_df = labels.attach_outcomes(
        scores_df, transactions, prior_spend=prior_spend, exact=True
    )
    return ScoreBands().assign(labeled_df)


def score_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each logged score to a band, using saved and reloaded band edges."""
    path = new_scratch_path(spark, "bands.json")
    ScoreBands().save(spark, path)
    return ScoreBands.load(spark, path).assign(
        read_table(spark, data_dir, "score_log").distinct()
    )


SCORE_BANDS_SQL = f"""
    SELECT DISTINCT customer_id, snapshot_date, model_name, score,
        list_position(['Low', 'Medium', 'High'], {BAND}) AS band_no, {BAND} AS band
    FROM score_log"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC against the repurchase label."""
    return metrics.roc_auc(_load_labeled_predictions(spark, data_dir), _MODEL_KEYS)


ROC_AUC_SQL = f"""
    SELECT model_name, count(*) FILTER (target = 1) AS positives,
        count(*) FILTER (target = 0) AS negatives,
        (sum(midrank * target) - positives * (positives + 1) / 2)
            / nullif(positives * negatives, 0) AS auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY model_name ORDER BY score)
            + (count(*) OVER (PARTITION BY model_name, score) - 1) / 2 AS midrank
        FROM {_PREDICTIONS_SQL})
    GROUP BY model_name"""


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate ROC AUC per model and snapshot, accurate to within 0.002."""
    return metrics.approx_roc_auc(
        _load_labeled_predictions(spark, data_dir), _MODEL_SNAPSHOT_KEYS
    )


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log loss per model and snapshot."""
    return metrics.log_loss(
        _load_labeled_predictions(spark, data_dir), _MODEL_SNAPSHOT_KEYS
    )


LOG_LOSS_SQL = f"""
    SELECT model_name, snapshot_date, count(*) AS predictions,
        avg(-ln(greatest(if(target = 1, score, 1 - score), 1e-15))) AS log_loss
    FROM {_PREDICTIONS_SQL} GROUP BY model_name, snapshot_date"""


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per model at the 0.5 threshold."""
    return metrics.classification_report(
        _load_labeled_predictions(spark, data_dir), _MODEL_KEYS
    )


CLASSIFICATION_REPORT_SQL = f"""
    WITH classes AS (
        SELECT model_name, class, count(*) FILTER (target = class) AS support,
            count(*) FILTER (target = class AND (score > 0.5)::INT = class) AS hits,
            hits / greatest(count(*) FILTER ((score > 0.5)::INT = class), 1) AS p,
            hits / greatest(support, 1) AS r, if(hits = 0, 0, 2 * p * r / (p + r)) AS f
        FROM {_PREDICTIONS_SQL}, (SELECT unnest([0, 1]) AS class) GROUP BY model_name, class)
    SELECT model_name, class::VARCHAR AS row_label, p AS "precision", r AS recall, f AS f1, support
    FROM classes
    UNION ALL SELECT model_name, 'accuracy', NULL, NULL, sum(hits) / sum(support),
        sum(support)::BIGINT FROM classes GROUP BY model_name
    UNION ALL SELECT model_name, 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT
        FROM classes GROUP BY model_name
    UNION ALL SELECT model_name, 'weighted avg', weighted_avg(p, support),
        weighted_avg(r, support), weighted_avg(f, support), sum(support)::BIGINT
        FROM classes GROUP BY model_name"""


def _report_metrics_sql(partition_clause: str) -> str:
    prior_spend_sql = "coalesce(sum(monetary::DECIMAL(28, 4)), 0)"
    later_spend_sql = "coalesce(sum(subsequent_purchases::DECIMAL(28, 4)), 0)"
    return f"""
        count(target) AS row_count, {prior_spend_sql}::DOUBLE AS prior_spend,
        100 * {prior_spend_sql}::DOUBLE / nullif(sum({prior_spend_sql}) OVER ({partition_clause}), 0) AS prior_spend_pct,
        avg(target) AS purchase_rate, {later_spend_sql}::DOUBLE AS later_spend,
        ({later_spend_sql} * 10000)::DOUBLE / nullif(count(target) * 10000, 0) AS mean_later_spend"""


def _formatted_report_sql(report_sql: str) -> str:
    return f"""
    SELECT * REPLACE (
        format('R {{:,.2f}}', prior_spend) AS prior_spend,
        format('{{:.2f}}%', prior_spend_pct) AS prior_spend_pct,
        format('{{:.2f}}%', 100 * round(purchase_rate * row_count) / row_count) AS purchase_rate,
        format('R {{:,.2f}}', later_spend) AS later_spend,
        format('R {{:.2f}}', mean_later_spend) AS mean_later_spend)
    FROM ({report_sql})"""


def band_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report size, prior spend, repurchase rate and subsequent spend per model and band."""
    labeled_df = _load_labeled_predictions(spark, data_dir, prior_spend=True)
    return reports.value_report(labeled_df, "band", _MODEL_KEYS, ScoreBands().names)


BAND_REPORT_SQL = f"""
    WITH predictions AS {_PREDICTIONS_SQL}
    SELECT model_name, band, {_report_metrics_sql("PARTITION BY model_name")}
    FROM (FROM (SELECT DISTINCT model_name FROM predictions), {BANDS})
    LEFT JOIN predictions USING (model_name, band) GROUP BY model_name, band"""


def band_report_formatted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the band report with currency and percentage columns formatted for display."""
    return reports.format_report(band_report(spark, data_dir))


BAND_REPORT_FORMATTED_SQL = _formatted_report_sql(BAND_REPORT_SQL)


def rfm_score_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the band report metrics per summed RFM score, the model-free alternative to bands."""
    feature_config = features.Recipe(attributes=())
    panel_df = features.build_outcome_panel(
        purchases(spark, data_dir), TRAINING_SNAPSHOTS, feature_config
    )
    return reports.value_report(panel_df, "rfm_score_int")


RFM_SCORE_REPORT_SQL = f"""
    SELECT rfm_score_int, {_report_metrics_sql("")}
    FROM {training_rows_sql(TRAINING_SNAPSHOTS)} GROUP BY rfm_score_int"""


def rfm_score_report_formatted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the RFM score report with currency and percentage columns formatted for display."""
    return reports.format_report(rfm_score_report(spark, data_dir))


RFM_SCORE_REPORT_FORMATTED_SQL = _formatted_report_sql(RFM_SCORE_REPORT_SQL)


def band_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the variation in each band's repurchase rate and spend across snapshots."""
    return reports.stability_report(
        _load_labeled_predictions(spark, data_dir), "band", _MODEL_KEYS
    )


BAND_STABILITY_SQL = f"""
    SELECT model_name, band, count(*) AS snapshots, avg(rate) AS rate_mean,
        stddev_pop(rate) AS rate_std, avg(spend) AS spend_mean, stddev_pop(spend) AS spend_std,
        spend_std / nullif(spend_mean, 0) AS spend_cv
    FROM (
        SELECT model_name, band, avg(target) AS rate, avg(subsequent_purchases) AS spend
        FROM {_PREDICTIONS_SQL} GROUP BY model_name, band, snapshot_date)
    GROUP BY model_name, band"""
