"""Queries for churn features, value at risk and churn model training."""

from pyspark.sql import DataFrame, SparkSession

from cohortkit.operators import churn, reports, segments
from cohortkit.plans import churn_model
from cohortkit.queries import settings
from cohortkit.queries.plain_sql import (
    PAYMENTS,
    PURCHASES,
    calendar,
    days,
    rfm_scores_sql,
    total,
)
from cohortkit.queries.settings import CHURN_CUTOFF, QUARTER_STARTS
from cohortkit.sources.retail import read_card_payments, purchases


def _features(source_sql: str, cutoffs_sql: str) -> str:
    in_window = {
        window_days: f"ts >= cutoff - INTERVAL {window_days} DAY"
        for window_days in (30, 60, 90)
    }
    window_aggs = [
        f"{total(predicate)}::DOUBLE AS spend_last_{window_days}d,"
        f" count(*) FILTER ({predicate}) AS freq_last_{window_days}d"
        for window_days, predicate in in_window.items()
    ]
    older_spend = total(f"NOT {in_window[30]}")
    older_count = f"count(*) FILTER (NOT {in_window[30]})"
    return f"""(
    SELECT *, (known_days <= 30)::INT AS is_new,
        (tenure_days > 180 AND total_txn >= median(total_txn) OVER (PARTITION BY cutoff))::INT
            AS is_loyal,
        (recency_days > 30 AND freq_last_30d = 0)::INT AS at_risk
    FROM (
        SELECT customer_id, cutoff, {days("min(ts)", "cutoff")} AS known_days,
            {days("min(ts)", "max(ts)")} AS tenure_days,
            {days("max(ts)", "cutoff")} AS recency_days,
            avg(gap) AS avg_gap_days, max(gap) AS max_gap_days, stddev_pop(gap) AS std_gap_days,
            {total()}::DOUBLE AS total_spend, sum(amount)::DOUBLE / count(amount) AS mean_spend,
            median(amount::DOUBLE) AS median_spend, max(amount)::DOUBLE AS max_spend,
            min(amount)::DOUBLE AS min_spend,
            if(min_spend = max_spend, 0, sqrt(avg(offcentre ^ 2))) AS std_spend,
            std_spend / nullif(mean_spend, 0) AS cv_spend,
            CASE WHEN count(amount) < 3 THEN NULL WHEN min_spend = max_spend THEN 0
                ELSE sqrt(count(amount) * (count(amount) - 1)) / (count(amount) - 2)
                    * avg(offcentre ^ 3) / avg(offcentre ^ 2) ^ 1.5 END AS skew_spend,
            count(*) AS total_txn, total_txn / greatest(tenure_days / 30, 1) AS txn_per_month,
            (-max([same_weekday, -weekday])[2])::INT AS dow_mode,
            avg((weekday >= 5)::INT) AS weekend_ratio, {", ".join(window_aggs)},
            ({total(in_window[30])} - {older_spend})::DOUBLE / nullif({older_spend}, 0)::DOUBLE
                AS spend_change_30,
            (freq_last_30d - {older_count}) / nullif({older_count}, 0) AS freq_change_30
        FROM (
            SELECT customer_id, cutoff, ts, amount, isodow(ts) - 1 AS weekday,
                {days("(lag(ts) OVER (one ORDER BY ts))", "ts")} AS gap,
                amount::DOUBLE - avg(amount) OVER one AS offcentre,
                count(*) OVER (PARTITION BY customer_id, cutoff, isodow(ts)) AS same_weekday
            FROM {source_sql} JOIN {cutoffs_sql} AS c(cutoff) ON ts <= cutoff
            WINDOW one AS (PARTITION BY customer_id, cutoff))
        GROUP BY customer_id, cutoff))"""


_PAYMENT_FEATURES_SQL = _features(PAYMENTS, calendar(CHURN_CUTOFF))
_FEATURE_COLUMNS_SQL = ", ".join(churn.get_feature_names())


def churn_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tenure, recency, purchase gaps, monthly rate and weekday features per card customer."""
    return churn.compute_timing_features(
        read_card_payments(spark, data_dir), CHURN_CUTOFF
    ).drop("cutoff")


CHURN_TIMING_SQL = f"""
    SELECT customer_id, {", ".join(churn.TIMING_FEATURES + churn.HABIT_FEATURES)} FROM {_PAYMENT_FEATURES_SQL}"""


def churn_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each card customer's spend total, mean, median, range, dispersion and skewness."""
    return churn.spend(read_card_payments(spark, data_dir), CHURN_CUTOFF).drop("cutoff")


CHURN_SPEND_SQL = f"SELECT customer_id, {', '.join(churn.SPEND_FEATURES)} FROM {_PAYMENT_FEATURES_SQL}"


def churn_recent_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute card customers' 30/60/90-day activity and compare the last 30 days to all prior history."""
    return churn.compute_recent_activity(
        read_card_payments(spark, data_dir), CHURN_CUTOFF
    ).drop("cutoff")


CHURN_RECENT_ACTIVITY_SQL = f"""
    SELECT customer_id, COLUMNS('_last_'), COLUMNS('_change_') FROM {_PAYMENT_FEATURES_SQL}"""


def churn_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each card customer is new, loyal or at risk."""
    return churn.compute_lifecycle_flags(
        read_card_payments(spark, data_dir), CHURN_CUTOFF
    ).drop("cutoff")


CHURN_FLAGS_SQL = (
    f"SELECT customer_id, is_new, is_loyal, at_risk FROM {_PAYMENT_FEATURES_SQL}"
)


def churn_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all 28 churn features per customer, as of the latest purchase in the data."""
    return churn.churn_features(purchases(spark, data_dir)).drop("cutoff")


CHURN_FEATURES_SQL = f"""
    SELECT customer_id, {_FEATURE_COLUMNS_SQL}
    FROM {_features(PURCHASES, "(SELECT max(purchase_date) FROM purchases)")}"""


def churn_feature_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 28 point-in-time churn features per card customer at each quarter start."""
    features_df = churn.churn_features(
        read_card_payments(spark, data_dir), QUARTER_STARTS
    )
    return features_df.withColumnRenamed("cutoff", "cutoff_date")


CHURN_FEATURE_PANEL_SQL = f"""
    SELECT customer_id, cutoff AS cutoff_date, {_FEATURE_COLUMNS_SQL}
    FROM {_features(PAYMENTS, calendar(QUARTER_STARTS))}"""


def at_risk_value_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of at-risk customers and their historical spend per RFM segment."""
    transactions = purchases(spark, data_dir)
    return reports.value_at_risk(
        segments.rfm_segments(transactions, CHURN_CUTOFF),
        churn.compute_lifecycle_flags(transactions, CHURN_CUTOFF),
    )


AT_RISK_VALUE_BY_SEGMENT_SQL = f"""
    SELECT segment, count(*) AS customers, count(*) FILTER (at_risk = 1) AS at_risk_customers,
        count(*) FILTER (at_risk = 1 AND is_loyal = 1) AS loyal_at_risk,
        sum(s.monetary)::DOUBLE AS monetary, sum(s.monetary * at_risk)::DOUBLE AS at_risk_monetary
    FROM {rfm_scores_sql(PURCHASES, CHURN_CUTOFF)} AS s
    JOIN {_features(PURCHASES, calendar(CHURN_CUTOFF))} USING (customer_id) GROUP BY segment"""


def approx_median_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's approximate median amount. Scales to any number of purchases."""
    return churn.approx_median_spend(purchases(spark, data_dir))


def train_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's actual label and churn probability from a model trained 56 weeks earlier."""
    _, scored_df = churn_model.train_churn_model(
        purchases(spark, data_dir),
        settings.CHURN_TRAINING_CUTOFF,
        settings.CHURN_SCORING_CUTOFF,
    )
    return scored_df.select("customer_id", "churned", "churn_score")
