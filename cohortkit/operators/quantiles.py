"""Quantiles and bin edges for measures stored as numbers or possibly malformed strings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    col,
    collect_set,
    count,
    lit,
    percentile_approx,
    posexplode,
    size,
    sort_array,
    when,
)
from pyspark.sql.types import StringType

from cohortkit.functions.columns import (
    finite,
    require_columns,
    get_column_type,
    integer_divide,
)
from cohortkit.functions.parsing import parse_number
from cohortkit.operators.ranking import order_statistics, with_range_buckets
from cohortkit.sources.scratch import materialize

EDGE_DECIMALS = 8


def to_finite_double(df: DataFrame, col_name: str) -> Column:
    """Convert a string or numeric column to double, with null for invalid or non-finite values."""
    if isinstance(get_column_type(df, col_name), StringType):
        return parse_number(col(col_name))
    return finite(col(col_name).cast("double"))


def _unpivot_numeric_measures(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Unpivot the measures into `measure` and `value` rows, dropping null or invalid values."""
    require_columns(df, measures, "Finding quantiles")
    numeric_df = df.select(
        *[to_finite_double(df, measure).alias(measure) for measure in measures]
    )
    return numeric_df.unpivot([], list(measures), "measure", "value").dropna()


def exact_quantiles(df: DataFrame, measures: Sequence[str], num_bins: int) -> DataFrame:
    """Compute each measure's linearly interpolated quantiles at `quantile_no / num_bins`.

    Avoids Spark's `percentile`, which collects all of a measure's distinct values in one task.
    """

    def get_interpolation_positions(total: Column) -> list[Column]:
        numerators = [quantile_no * (total - 1) for quantile_no in range(num_bins + 1)]
        return [
            integer_divide(numerator + offset, num_bins)
            for numerator in numerators
            for offset in (0, num_bins - 1)
        ]

    value_counts = materialize(
        _unpivot_numeric_measures(df, measures).groupBy("measure", "value").count()
    )
    bucketed_df = with_range_buckets(
        value_counts, ["measure", "value"], value_counts.count()
    )
    order_stats = order_statistics(
        bucketed_df, ["measure"], ["value"], get_interpolation_positions, weight="count"
    )

    lower, upper = F.min("value"), F.max("value")
    fraction = col("quantile_no") * (col("total") - 1) % num_bins / num_bins
    return (
        order_stats.withColumn(
            "quantile_no", integer_divide(col("position_no"), 2).cast("int")
        )
        .groupBy("measure", "quantile_no", "total")
        .agg((lower + (upper - lower) * fraction).alias("edge"))
        .withColumnRenamed("total", "value_count")
    )


def approx_quantiles(
    df: DataFrame, measures: Sequence[str], num_bins: int, accuracy: int = 2_000
) -> DataFrame:
    """Approximate `exact_quantiles` in a single pass.

    The minimum and maximum are exact. Other quantiles have a relative rank error of at most
    `1 / accuracy`.
    """
    probabilities = [quantile_no / num_bins for quantile_no in range(num_bins + 1)]
    estimates_df = (
        _unpivot_numeric_measures(df, measures)
        .groupBy("measure")
        .agg(
            count("*").alias("value_count"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
            percentile_approx("value", probabilities, accuracy).alias("estimates"),
        )
        .select("*", posexplode("estimates").alias("quantile_no", "estimate"))
    )
    edge = _with_exact_ends(col("estimate"), col("quantile_no"), lit(num_bins))
    return estimates_df.select(
        "measure", "quantile_no", "value_count", edge.alias("edge")
    )


def _with_exact_ends(edge: Column, index: Column, last_index: Column) -> Column:
    return (
        when(index == last_index, col("highest"))
        .when(index == 0, col("lowest"))
        .otherwise(edge)
    )


def compute_bin_edges(
    df: DataFrame, measures: Sequence[str], num_bins: int
) -> DataFrame:
    """Return the distinct edges of `num_bins` equal-frequency bins per measure, numbered from 0.

    Quantiles are deduplicated after rounding to eight decimals, so a measure with many ties has
    fewer bins. The outer edges are the exact minimum and maximum.
    """
    rounded_edges = sort_array(collect_set(bround("edge", EDGE_DECIMALS)))
    edges_df = (
        exact_quantiles(df, measures, num_bins)
        .groupBy("measure")
        .agg(
            rounded_edges.alias("edges"),
            F.min("edge").alias("lowest"),
            F.max("edge").alias("highest"),
        )
        .select("*", posexplode("edges").alias("edge_no", "rounded"))
    )
    edge = _with_exact_ends(col("rounded"), col("edge_no"), size("edges") - 1)
    return edges_df.select("measure", "edge_no", edge.alias("edge"))
