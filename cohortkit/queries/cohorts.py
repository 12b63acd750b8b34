"""Queries for post-snapshot cohort spend and the saturating curves fitted to it."""

from pyspark.sql import DataFrame, SparkSession

from cohortkit.operators import curves, segments, vintages
from cohortkit.plans import valuation
from cohortkit.queries.plain_sql import PURCHASES, rfm_scores_sql, total
from cohortkit.queries.settings import (
    FORECAST_WEEKS,
    ORDERS_SNAPSHOT,
    SEGMENT_SNAPSHOT,
    TRAINING_SNAPSHOTS,
)
from cohortkit.sources.retail import purchases, read_table, read_transactions

_SERIES_KEYS = ["series_id"]

_MEMBER_PURCHASES_SQL = f"""(
    SELECT *, ((purchase_date - DATE '{SEGMENT_SNAPSHOT}') // 7)::INT AS week_no
    FROM (SELECT DISTINCT * FROM segment_members WHERE segment IS NOT NULL)
    JOIN {PURCHASES} USING (customer_id) WHERE purchase_date > DATE '{SEGMENT_SNAPSHOT}')"""


def cohort_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each post-snapshot purchase with its customer's marketing lists and its week number."""
    members = read_table(spark, data_dir, "segment_members")
    tagged_df = vintages.cohort_transactions(
        purchases(spark, data_dir), members, SEGMENT_SNAPSHOT
    )
    return tagged_df.withColumnRenamed("transaction_date", "purchase_date").select(
        "segment", "customer_id", "transaction_id", "purchase_date", "week_no", "amount"
    )


COHORT_TRANSACTIONS_SQL = f"""
    SELECT segment, customer_id, transaction_id, purchase_date, week_no, total_amount AS amount
    FROM {_MEMBER_PURCHASES_SQL}"""


def cohort_weekly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchase count and spend per marketing list and week, omitting empty weeks."""
    members = read_table(spark, data_dir, "segment_members")
    weekly_totals_df = vintages.compute_weekly_totals(
        purchases(spark, data_dir), members, SEGMENT_SNAPSHOT
    )
    return vintages.to_weekly_spend(weekly_totals_df)


COHORT_WEEKLY_SPEND_SQL = f"""
    SELECT segment, week_no, count(*) AS purchase_rows, {total()}::DOUBLE AS spend
    FROM {_MEMBER_PURCHASES_SQL} GROUP BY segment, week_no"""


def vintage_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly and cumulative spend per marketing list, filling in missing weeks."""
    members = read_table(spark, data_dir, "segment_members")
    return vintages.build_vintage_curves(
        purchases(spark, data_dir), members, SEGMENT_SNAPSHOT
    )


VINTAGE_CURVES_SQL = f"""
    WITH later AS {_MEMBER_PURCHASES_SQL}
    SELECT segment, week_no, {total()}::DOUBLE AS spend,
        (sum({total()}) OVER (PARTITION BY segment ORDER BY week_no))::DOUBLE AS cum_spend
    FROM (
        FROM (SELECT DISTINCT segment FROM segment_members WHERE segment IS NOT NULL),
            (SELECT unnest(range(max(week_no) + 1))::INT AS week_no FROM later))
    LEFT JOIN later USING (segment, week_no) GROUP BY segment, week_no"""


def rolling_rfm_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 56-week spend curve for each RFM segment at each training snapshot."""
    transactions = purchases(spark, data_dir)
    segment_history_df = segments.rfm_segments(transactions, TRAINING_SNAPSHOTS)
    return vintages.build_rolling_vintages(
        transactions, segment_history_df, TRAINING_SNAPSHOTS, FORECAST_WEEKS
    )


ROLLING_RFM_VINTAGES_SQL = f"""
    WITH members AS {rfm_scores_sql(PURCHASES, TRAINING_SNAPSHOTS)}
    SELECT snapshot_date, segment, week_no, customers,
        (sum({total()}) OVER (PARTITION BY snapshot_date, segment ORDER BY week_no))::DOUBLE
            AS cum_spend,
        cum_spend / customers AS cum_spend_per_customer
    FROM (
        SELECT snapshot_date, segment, count(*) AS customers, unnest(range(56))::INT AS week_no
        FROM members GROUP BY snapshot_date, segment)
    LEFT JOIN (
        SELECT snapshot_date, segment, ((purchase_date - snapshot_date) // 7)::INT AS week_no,
            amount
        FROM members JOIN {PURCHASES} USING (customer_id) WHERE purchase_date > snapshot_date)
    USING (snapshot_date, segment, week_no) GROUP BY snapshot_date, segment, week_no, customers"""


def first_repurchase_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a first-repurchase curve for the existing customers of each market segment."""
    members = read_table(spark, data_dir, "customer").toDF("customer_id", "segment")
    orders = read_transactions(spark, data_dir, "orders")
    return valuation.fit_repurchase_curves(orders, members, ORDERS_SNAPSHOT)


def curve_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean squared error of each franchise series under its initial curve parameters."""
    series_df = read_table(spark, data_dir, "spend_series")
    return curves.compute_curve_mse(
        series_df,
        curves.estimate_initial_parameters(series_df, _SERIES_KEYS),
        _SERIES_KEYS,
    )


CURVE_MSE_SQL = """
    SELECT series_id, count(*) AS points, a, 0.1::DOUBLE AS b,
        avg((a * (1 - exp(-0.1 * week_no)) - cum_spend) ^ 2) AS mse
    FROM (
        SELECT DISTINCT *, max(cum_spend) OVER (PARTITION BY series_id) AS a
        FROM spend_series WHERE cum_spend IS NOT NULL)
    GROUP BY series_id, a"""


def curve_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for curve parameters per series, within fixed bounds and a budget of 300 trials."""
    return curves.search_curves(
        read_table(spark, data_dir, "spend_series"), _SERIES_KEYS
    )


def curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares curve to each series."""
    return curves.fit_curves(read_table(spark, data_dir, "spend_series"), _SERIES_KEYS)


def curve_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and fitted spend per series and week, with a 56-week forecast."""
    series_df = read_table(spark, data_dir, "spend_series")
    return curves.compute_fitted_values(
        series_df,
        curves.fit_curves(series_df, _SERIES_KEYS),
        _SERIES_KEYS,
        FORECAST_WEEKS,
    )


def curve_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each series' curve, using its last eight weeks as the holdout."""
    return curves.backtest_curves(
        read_table(spark, data_dir, "spend_series"), _SERIES_KEYS
    )
