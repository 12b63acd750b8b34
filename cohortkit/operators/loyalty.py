"""Repeat customer detection and what-if amounts based on purchase frequency."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when

from cohortkit.functions.columns import count_below
from cohortkit.operators.skew import salted_join

# Multipliers by row count threshold (exclusive). All other customers get the base multiplier.
FREQUENCY_TIERS = {2: 2.0, 5: 3.0}
BASE_MULTIPLIER = 1.5


def filter_repeat_customers(transactions: DataFrame, min_count: int = 2) -> DataFrame:
    """Return customers that have at least `min_count` rows with a non-null transaction id."""
    return (
        transactions.filter(col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(count("transaction_id").alias("transaction_count"))
        .filter(col("transaction_count") >= min_count)
    )


def repeat_uplift(
    transactions: DataFrame, factor: float = 3.0, min_count: int = 2
) -> DataFrame:
    """Add `is_repeat` and `uplifted_amount`, which scales repeat customers' amounts by `factor`."""
    repeat_customers = filter_repeat_customers(transactions, min_count)
    is_repeat = col("transaction_count").isNotNull()
    return salted_join(transactions, repeat_customers, ["customer_id"], "left").select(
        *transactions.columns,
        is_repeat.alias("is_repeat"),
        (col("amount") * when(is_repeat, factor).otherwise(1.0)).alias(
            "uplifted_amount"
        ),
    )


def add_frequency_tier_amounts(
    transactions: DataFrame,
    tiers: Mapping[int, float] = FREQUENCY_TIERS,
    base_multiplier: float = BASE_MULTIPLIER,
    quantity_col: str = "quantity",
    unit_price_col: str = "price_per_unit",
) -> DataFrame:
    """Compute each row's amount as quantity times unit price times the customer's tier multiplier.

    Adds `customer_rows`, `multiplier` and `tier_amount`. Rows with a null `customer_id` are dropped.
    """
    valid_df = transactions.filter(col("customer_id").isNotNull())
    thresholds = sorted(tiers)
    multipliers = lit(
        [float(base_multiplier), *(float(tiers[threshold]) for threshold in thresholds)]
    )
    customer_tiers = (
        valid_df.groupBy("customer_id")
        .agg(count("*").alias("customer_rows"))
        .withColumn(
            "multiplier", multipliers[count_below(col("customer_rows"), thresholds)]
        )
    )
    return salted_join(valid_df, customer_tiers, ["customer_id"], "left").withColumn(
        "tier_amount", col(quantity_col) * col(unit_price_col) * col("multiplier")
    )
