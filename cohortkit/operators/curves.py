"""Fit saturating spend curves, `a * (1 - exp(-b * week_no))`, to every series in a DataFrame.

`a` is the asymptote (a cohort's lifetime spend) and `b` is the saturation rate. The input has key
columns, `week_no` and `cum_spend`. Null values are dropped and rows are deduplicated. This leaves
at most one point per week, so series length is bounded and there are no hot keys.
"""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expm1,
    expr,
    least,
    lit,
    max_by,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from cohortkit.functions.columns import ColumnOrName, as_column, finite
from cohortkit.operators.curve_search import SearchSpace, SeriesBatch, find_best_curves
from cohortkit.operators.skew import repartition_by_keys
from cohortkit.sources.scratch import materialize

# Parameter bounds for the least-squares fit and the budgeted search, and the initial guess for b.
MIN_PARAMETER = 1e-6
FIT_A_RANGE = (MIN_PARAMETER, math.inf)
FIT_B_RANGE = (MIN_PARAMETER, 1.0)
SEARCH_A_RANGE = (0.0, 100_000.0)
SEARCH_B_RANGE = (0.0, 1.0)
INITIAL_RATE = 0.1

_FIT_TRIALS = 200
_BOUND_TOLERANCE = 0.001
_WEEKS_PER_BLOCK = 4_096


def evaluate_curve(
    a: ColumnOrName = "a", b: ColumnOrName = "b", week: ColumnOrName = "week_no"
) -> Column:
    return as_column(a) * (0.0 - expm1(-as_column(b) * as_column(week)))


def _squared_error() -> Column:
    return F.pow(evaluate_curve() - col("cum_spend"), 2)


def _select_observations(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    cum_spend = finite(col("cum_spend").cast("double")).alias("cum_spend")
    return series.select(*keys, "week_no", cum_spend).dropna()


def _select_distinct_points(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    return _select_observations(series, keys).distinct()


def _join_points(
    series: DataFrame, per_series_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return _select_distinct_points(series, keys).join(per_series_df, list(keys))


def estimate_initial_parameters(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return an initial guess for each series: its maximum `cum_spend` as `a`, and a fixed `b`."""
    return (
        _select_observations(series, keys)
        .groupBy(*keys)
        .agg(F.max("cum_spend").alias("a"), lit(INITIAL_RATE).alias("b"))
    )


def compute_curve_mse(
    series: DataFrame, parameters: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute each series' mean squared error against the curve given by its `a` and `b`."""
    return (
        _join_points(series, parameters.select(*keys, "a", "b"), keys)
        .groupBy(*keys, "a", "b")
        .agg(count("*").alias("points"), avg(_squared_error()).alias("mse"))
        .select(*keys, "points", "a", "b", "mse")
    )


def _fit_in_batches(
    series: DataFrame, keys: Sequence[str], space: SearchSpace
) -> DataFrame:
    """Collect each series' distinct points in one shuffle, then fit them with a vectorized UDF."""

    @arrow_udf("a double, b double, mse double")
    def fit_batch(weeks: pa.Array, spend: pa.Array) -> pa.Array:
        batch = SeriesBatch(
            weeks.value_lengths().to_numpy(),
            weeks.flatten().to_numpy(),
            spend.flatten().to_numpy(),
        )
        return pa.StructArray.from_arrays(
            find_best_curves(batch, space), names=["a", "b", "mse"]
        )

    # The fit is deterministic, but marking it otherwise stops a later filter from re-evaluating it.
    fit_udf = fit_batch.asNondeterministic()
    sorted_points = sort_array(collect_set(struct("week_no", "cum_spend")))
    return (
        _select_observations(series, keys)
        .groupBy(*keys)
        .agg(sorted_points.alias("timeline"))
        .select(
            *keys,
            size("timeline").cast("long").alias("points"),
            fit_udf("timeline.week_no", "timeline.cum_spend").alias("best"),
            expr("timeline[0].week_no").alias("first_week"),
        )
        .select(*keys, "points", "best.*", "first_week")
    )


def search_curves(
    series: DataFrame,
    keys: Sequence[str],
    a_range: tuple[float, float] = SEARCH_A_RANGE,
    b_range: tuple[float, float] = SEARCH_B_RANGE,
    trials: int = 300,
) -> DataFrame:
    """Return the best of at most `trials` `(a, b)` pairs per series, within the given ranges."""
    return _fit_in_batches(series, keys, SearchSpace(a_range, b_range, trials)).drop(
        "first_week"
    )


def _is_near_bound(col_name: str, bounds: tuple[float, float]) -> Column:
    low, high = bounds
    return ~col(col_name).between(
        low * (1 + _BOUND_TOLERANCE), high * (1 - _BOUND_TOLERANCE)
    )


def fit_curves(
    series: DataFrame,
    keys: Sequence[str],
    a_range: tuple[float, float] = FIT_A_RANGE,
    b_range: tuple[float, float] = FIT_B_RANGE,
) -> DataFrame:
    """Fit each series by least squares, returning `points`, `a`, `b`, `mse` and `at_bound`.

    `at_bound` flags a parameter at its bound, as when a series is linear and does not saturate;
    `a` should then not be interpreted as a lifetime value. A series with fewer than two points
    after week 0 is underdetermined and yields nulls.
    """
    fits = _fit_in_batches(
        series, keys, SearchSpace(a_range, b_range, _FIT_TRIALS, valleys=2)
    )
    fits = fits.withColumn(
        "at_bound", _is_near_bound("a", a_range) | _is_near_bound("b", b_range)
    )
    has_enough_points = col("points") - (col("first_week") == 0).cast("int") >= 2
    fit_cols = [
        when(has_enough_points, col(name)).alias(name)
        for name in ("a", "b", "mse", "at_bound")
    ]
    return fits.select(*keys, "points", *fit_cols)


def _get_last_weeks(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        _select_observations(series, keys)
        .groupBy(*keys)
        .agg(F.max("week_no").alias("last_week"))
    )


def compute_fitted_values(
    series: DataFrame, fits: DataFrame, keys: Sequence[str], horizon_weeks: int = 0
) -> DataFrame:
    """Return weekly `actual` and `fitted` spend from week 0 to `horizon_weeks` past series end."""
    curves = (
        fits.select(*keys, "a", "b")
        .dropna()
        .join(_get_last_weeks(series, keys), list(keys))
    )
    start = col("block_start")
    end = col("last_week") + horizon_weeks
    block_starts = explode(sequence(lit(0), end, lit(_WEEKS_PER_BLOCK)))
    weeks = explode(sequence(start, least(start + (_WEEKS_PER_BLOCK - 1), end)))
    return (
        repartition_by_keys(
            curves.withColumn("block_start", block_starts), *keys, "block_start"
        )
        .withColumn("week_no", weeks)
        .join(_select_distinct_points(series, keys), [*keys, "week_no"], "left")
        .select(
            *keys,
            "week_no",
            col("cum_spend").alias("actual"),
            evaluate_curve().alias("fitted"),
            (col("week_no") > col("last_week")).alias("is_forecast"),
        )
    )


def backtest_curves(
    series: DataFrame, keys: Sequence[str], test_weeks: int = 8
) -> DataFrame:
    """Fit each series with its last `test_weeks` weeks held out and measure the holdout error."""
    points = materialize(_join_points(series, _get_last_weeks(series, keys), keys))
    is_test = col("week_no") > col("last_week") - test_weeks
    fits = fit_curves(points.filter(~is_test), keys).select(*keys, "a", "b").dropna()
    return (
        points.join(fits, list(keys))
        .groupBy(*keys)
        .agg(
            count_if(~is_test).alias("train_points"),
            count_if(is_test).alias("test_points"),
            F.max("a").alias("a"),
            F.max("b").alias("b"),
            max_by("cum_spend", "week_no").alias("actual_last"),
            max_by(evaluate_curve(), "week_no").alias("predicted_last"),
            avg(when(is_test, _squared_error())).alias("test_mse"),
        )
    )
