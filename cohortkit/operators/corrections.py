"""Apply corrections for late-arriving, restated and voided transactions.

Each correction has a `change_id` (higher means later), an `is_void` flag and the full updated row.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, struct

from cohortkit.functions.columns import require_columns
from cohortkit.operators.skew import salted_join


def get_latest_changes(
    corrections: DataFrame, key: str = "transaction_id"
) -> DataFrame:
    """Return the latest change for each transaction, including voids. Supports streaming."""
    require_columns(
        corrections, [key, "change_id", "is_void"], "A table of corrections"
    )
    change = struct(*[name for name in corrections.columns if name != key])
    return (
        corrections.groupBy(key)
        .agg(max_by(change, "change_id").alias("change"))
        .select(key, "change.*")
    )


def apply_changes(
    df: DataFrame, changes: DataFrame, key: str = "transaction_id"
) -> DataFrame:
    """Apply `get_latest_changes` output: delete voided keys and upsert one row for each other."""
    unchanged = salted_join(df, changes.select(key), [key], "left_anti")
    upserts = changes.filter(~col("is_void")).select(*df.columns)
    return upserts.unionByName(unchanged)


def find_affected_customers(
    df: DataFrame,
    corrections: DataFrame,
    key: str = "transaction_id",
    customer_col: str = "customer_id",
) -> DataFrame:
    """Return the customers who owned a corrected transaction before or after any of its changes."""
    corrected_keys = corrections.select(key).distinct()
    before_df = salted_join(
        df.select(key, customer_col), corrected_keys, [key], "left_semi"
    )
    after_df = corrections.filter(~col("is_void"))
    return (
        before_df.select(customer_col)
        .union(after_df.select(customer_col))
        .dropna()
        .distinct()
    )
