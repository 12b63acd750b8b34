"""Queries for customer demographics, purchase behavior and loyalty."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortkit.operators import attributes, descriptors, features, loyalty
from cohortkit.operators.snapshots import Snapshots
from cohortkit.queries import plain_sql
from cohortkit.queries.plain_sql import PAYMENTS, PURCHASES, calendar
from cohortkit.queries.settings import BIWEEKLY_SNAPSHOTS, SEGMENT_SNAPSHOT
from cohortkit.sources.retail import read_card_payments, purchases


def latest_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the demographics from each customer's most recent purchase."""
    return attributes.get_latest_attributes(purchases(spark, data_dir))


LATEST_ATTRIBUTES_SQL = f"SELECT * FROM {plain_sql.attributes(PURCHASES)}"


def attributes_as_of_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's point-in-time demographics at every biweekly snapshot."""
    return attributes.get_attributes_as_of(
        purchases(spark, data_dir), BIWEEKLY_SNAPSHOTS
    )


ATTRIBUTES_AS_OF_PANEL_SQL = f"""
    SELECT customer_id, snapshot_date, gender, age, province
    FROM {PURCHASES} JOIN {calendar(BIWEEKLY_SNAPSHOTS)} ON ts < snapshot_date
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, snapshot_date ORDER BY ts DESC, transaction_id DESC) = 1"""


def _modes_sql(snapshots: Snapshots, pick: str = "") -> str:
    mode_exprs = [
        f"""coalesce(list(used ORDER BY used) FILTER (source = '{source_col}' AND used IS NOT NULL), [])
            {pick} AS {output_col}"""
        for output_col, source_col in descriptors.DESCRIPTORS.items()
    ]
    return f"""
    SELECT customer_id, snapshot_date, {", ".join(mode_exprs)} FROM (
        SELECT customer_id, snapshot_date, source, used
        FROM (FROM {PAYMENTS} JOIN {calendar(snapshots)} ON ts < snapshot_date)
            UNPIVOT INCLUDE NULLS (used FOR source
                IN (purchase_channel, product_category, payment_method, store))
        GROUP BY customer_id, snapshot_date, source, used
        QUALIFY rank() OVER (
            PARTITION BY customer_id, snapshot_date, source ORDER BY count(used) DESC) = 1)
    GROUP BY customer_id, snapshot_date"""


def modal_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card customer's modal channel, category, payment method and store, with ties."""
    return descriptors.compute_tied_modes(
        read_card_payments(spark, data_dir), SEGMENT_SNAPSHOT
    )


MODAL_DESCRIPTORS_SQL = _modes_sql(SEGMENT_SNAPSHOT)


def descriptor_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single mode per descriptor for each card customer at every biweekly snapshot."""
    return descriptors.compute_descriptor_modes(
        read_card_payments(spark, data_dir), BIWEEKLY_SNAPSHOTS
    )


DESCRIPTOR_PANEL_SQL = _modes_sql(BIWEEKLY_SNAPSHOTS, pick="[1]")


def customer_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join RFM scores, demographics and descriptor modes into one row per card customer."""
    return features.build_customer_profiles(
        read_card_payments(spark, data_dir), SEGMENT_SNAPSHOT
    )


CUSTOMER_FEATURE_TABLE_SQL = f"""
    SELECT customer_id, snapshot_date, recency, frequency, monetary::DOUBLE AS monetary, rfm_score,
        segment, gender, age, province, {", ".join(descriptors.DESCRIPTORS)}
    FROM {plain_sql.rfm_scores_sql(PAYMENTS, SEGMENT_SNAPSHOT)}
    JOIN {plain_sql.attributes(PAYMENTS)} USING (customer_id)
    JOIN ({_modes_sql(SEGMENT_SNAPSHOT, pick="[1]")}) USING (customer_id, snapshot_date)"""


def repeat_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the card customers with at least two transactions."""
    return loyalty.filter_repeat_customers(read_card_payments(spark, data_dir))


REPEAT_CUSTOMERS_SQL = f"""
    SELECT customer_id, count(transaction_id) AS transaction_count FROM {PAYMENTS}
    GROUP BY customer_id HAVING transaction_count >= 2"""


def repeat_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all card payments with repeat customers' amounts tripled, as a loyalty what-if scenario."""
    return loyalty.repeat_uplift(read_card_payments(spark, data_dir)).select(
        "customer_id",
        "transaction_id",
        "transaction_date",
        col("amount").alias("transaction_amount"),
        "is_repeat",
        "uplifted_amount",
    )


REPEAT_UPLIFT_SQL = """
    SELECT customer_id, transaction_id, transaction_date, transaction_amount,
        customer_id IS NOT NULL AND count(transaction_id) OVER (PARTITION BY customer_id) >= 2
            AS is_repeat,
        transaction_amount * if(is_repeat, 3, 1) AS uplifted_amount
    FROM channel_transactions"""


def frequency_tier_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each purchase by a multiplier that increases with the customer's purchase frequency."""
    return loyalty.add_frequency_tier_amounts(purchases(spark, data_dir)).select(
        "transaction_id", "customer_id", "customer_rows", "multiplier", "tier_amount"
    )


FREQUENCY_TIER_AMOUNT_SQL = f"""
    SELECT transaction_id, customer_id, count(*) OVER (PARTITION BY customer_id) AS customer_rows,
        CASE WHEN customer_rows > 5 THEN 3 WHEN customer_rows > 2 THEN 2 ELSE 1.5 END::DOUBLE
            AS multiplier,
        quantity * price_per_unit * multiplier AS tier_amount
    FROM {PURCHASES}"""
