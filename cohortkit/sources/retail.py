"""Schemas, column mappings and readers for the retail Parquet tables.

Each table is stored at `<data_dir>/<table_name>.parquet`, as a single file or a directory.
"""

from pyspark.sql import DataFrame, SparkSession

from cohortkit.operators.transactions import Roles, apply_column_mapping

_PURCHASE_SCHEMA = """
    transaction_id bigint, customer_id string, product_id string, purchase_date date,
    quantity int, price_per_unit double, age int, gender string, province string,
    total_amount double"""

SCHEMAS = {
    "purchases": _PURCHASE_SCHEMA,
    "purchase_corrections": f"change_id bigint, is_void boolean, {_PURCHASE_SCHEMA}",
    "purchase_file_lines": "file_name string, line_no bigint, raw_line string",
    "channel_transactions": """
        customer_id string, transaction_id string, transaction_date timestamp_ntz,
        transaction_amount double, product_category string, age int, province string,
        gender string, payment_method string, purchase_channel string, store string""",
    "profile_exports": """
        export_id bigint, customer_id string, recorded_at string, gender string, age int,
        province string""",
    "score_log": "customer_id string, snapshot_date date, model_name string, score double",
    "segment_members": "customer_id string, segment string",
    "affiliate_measures": "member_id bigint, recency string, frequency string, monetary string",
    "spend_series": "series_id bigint, week_no int, cum_spend double",
    "model_nodes": """
        node_id bigint, tree_no int, is_root boolean, is_leaf boolean, feature string,
        threshold double, yes_id bigint, no_id bigint, missing_id bigint, leaf_value double""",
    "encoder_levels": "feature string, level_kind string, category string, encoded double",
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderdate timestamp_ntz, o_totalprice double",
    "customer": "c_custkey bigint, c_mktsegment string",
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double",
}

COLUMN_MAPPINGS = {
    "purchases": Roles(transaction_date="purchase_date", amount="total_amount"),
    "channel_transactions": Roles(amount="transaction_amount"),
    "orders": Roles("o_custkey", "o_orderkey", "o_orderdate", "o_totalprice"),
    "events": Roles("user_id", "event_id", "ts", "value"),
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_transactions(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return apply_column_mapping(
        read_table(spark, data_dir, table_name), COLUMN_MAPPINGS[table_name]
    )


def purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read point-of-sale line items as transactions. They have a date but no time of day."""
    return read_transactions(spark, data_dir, "purchases")


def read_card_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read loyalty-card payments as transactions, including timestamp, channel and store."""
    return read_transactions(spark, data_dir, "channel_transactions")
