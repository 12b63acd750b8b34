"""Exact ranks and order statistics for groups that are too large for one task.

A window over a whole group sorts it in a single task. To avoid that, rows are first split into
range buckets by sort key. The bucket row counts give each bucket's starting offset, so buckets can
be ranked independently, and those without a target position are pruned before the shuffle.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    exists,
    explode,
    expr,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
)

from cohortkit.functions.columns import uniform_hash, integer_divide
from cohortkit.session import get_group_row_limit
from cohortkit.sources.scratch import materialize

PositionsFn = Callable[[Column], Sequence[Column]]

RANGE_COL = "_range"
MAX_RANGES = 1 << 16
_DEFAULT_NUM_RANGES = 256
_ROWS_PER_RANGE = 1_000_000


def with_range_buckets(
    df: DataFrame,
    sort_cols: Sequence[str],
    row_count: int,
    num_measures: int = 1,
    weight: Column | float = 1.0,
) -> DataFrame:
    """Add `RANGE_COL`, a bucket id that increases with `sort_cols`, if groups may be large.

    `df` has `row_count` rows for each of `num_measures` measures. It is returned unchanged if
    `row_count` is within the group row limit. Split points come from a hash sample weighted by
    `weight`, which should average 1. They only affect bucket balance, never the result. `df`
    should be cheap to rescan and mostly distinct on `sort_cols`.
    """
    if row_count <= get_group_row_limit(df.sparkSession):
        return df
    min_ranges = min(math.isqrt(row_count), _DEFAULT_NUM_RANGES)
    num_ranges = min(max(row_count // _ROWS_PER_RANGE, min_ranges), MAX_RANGES)
    sample_df = df.filter(uniform_hash(sort_cols) < weight * (num_ranges / row_count))
    split_points = sample_df.agg(sort_array(collect_set(struct(*sort_cols)))).scalar()

    # Binary search, unrolled to stay in codegen, with headroom for a larger-than-expected sample.
    num_steps = (num_ranges * num_measures * 5 // 4).bit_length()
    bucketed_df = df.withColumns(
        {"_splits": split_points, "_sort_key": struct(*sort_cols), RANGE_COL: lit(0)}
    )
    for stride in (1 << step for step in reversed(range(num_steps))):
        is_after_split = f"get(_splits, {RANGE_COL} + {stride - 1}) < _sort_key"
        bucketed_df = bucketed_df.withColumn(
            RANGE_COL, expr(f"{RANGE_COL} + if({is_after_split}, {stride}, 0)")
        )
    # The optimizer would inline these steps into a later join, doubling the expression size with
    # each step. It does not inline through generators, so explode acts as an optimization barrier.
    return bucketed_df.drop("_splits", "_sort_key").withColumn(
        RANGE_COL, explode(array(RANGE_COL))
    )


def range_partition_keys(bucketed_df: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return the window partition columns: the group keys, plus `RANGE_COL` if present."""
    return [*keys, RANGE_COL] if RANGE_COL in bucketed_df.columns else list(keys)


def exclusive_cumsum(
    value: Column | str, keys: Sequence[str], sort_cols: Sequence[str]
) -> Column:
    """Return the cumulative sum of `value` within the group, excluding the current row."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value).over(preceding_window), lit(0))


def _group_total(
    value: Column | str, keys: Sequence[str], sort_cols: Sequence[str]
) -> Column:
    """Sum `value` over the whole group. The window is ordered to share a pass with `exclusive_cumsum`."""
    group_window = Window.partitionBy(*keys).orderBy(*sort_cols)
    unbounded_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return F.sum(value).over(unbounded_window)


def _with_range_offsets(range_sizes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each range's starting `_offset` and its group's `total`, both derived from `size`."""
    return range_sizes.withColumns(
        {
            "_offset": exclusive_cumsum("size", keys, [RANGE_COL]),
            "total": _group_total("size", keys, [RANGE_COL]),
        }
    )


def find_target_ranges(
    range_sizes: DataFrame, keys: Sequence[str], positions_fn: PositionsFn
) -> DataFrame:
    """Return the ranges that contain a target position, given the `size` per group and range."""
    start, size = col("_offset"), col("size")
    target_positions = array(*positions_fn(col("total")))
    contains_target = exists(
        target_positions, lambda position: position.between(start, start + size - 1)
    )
    return _with_range_offsets(range_sizes, keys).filter(contains_target).drop("size")


def select_rows_at_positions(
    candidates: DataFrame,
    keys: Sequence[str],
    sort_cols: Sequence[str],
    positions_fn: PositionsFn,
    weight: Column | int = 1,
) -> DataFrame:
    """Sort candidates joined to `find_target_ranges` and keep the rows at the target positions."""
    weight = lit(weight)
    first_position = col("_offset") + exclusive_cumsum(
        weight, range_partition_keys(candidates, keys), sort_cols
    )
    target_positions = posexplode(array(*positions_fn(col("total")))).alias(
        "position_no", "_position"
    )
    return (
        candidates.withColumn("_first", first_position)
        .select("*", target_positions)
        .filter(col("_position").between(col("_first"), col("_first") + weight - 1))
        .select(*keys, *sort_cols, "total", "position_no")
    )


def order_statistics(
    bucketed_df: DataFrame,
    keys: Sequence[str],
    sort_cols: Sequence[str],
    positions_fn: PositionsFn,
    weight: str | None = None,
) -> DataFrame:
    """Return the rows at given zero-based positions in each group, sorted ascending by `sort_cols`.

    `bucketed_df` comes from `with_range_buckets`. `positions_fn` maps a group's size to the target
    positions, and a row with a `weight` occupies that many positions. The result has `keys`,
    `sort_cols`, the group size `total` and `position_no`, an index into the list of positions.

    One row per group and position is broadcast, so the caller must ensure that the number of
    groups is bounded, as it is for measures, snapshots or hot keys.
    """
    row_weight = col(weight) if weight else lit(1)
    if RANGE_COL in bucketed_df.columns:
        range_sizes = bucketed_df.groupBy(*keys, RANGE_COL).agg(
            F.sum(row_weight).alias("size")
        )
        target_ranges = broadcast(find_target_ranges(range_sizes, keys, positions_fn))
        candidates = bucketed_df.join(target_ranges, [*keys, RANGE_COL])
    else:
        total = _group_total(row_weight, keys, sort_cols)
        candidates = bucketed_df.withColumns({"_offset": lit(0), "total": total})
    return select_rows_at_positions(
        candidates, keys, sort_cols, positions_fn, row_weight
    )


def middle_positions(total: Column) -> list[Column]:
    """Return the two zero-based positions averaged for the median. They are equal if `total` is odd."""
    return [integer_divide(total - 1, 2), integer_divide(total, 2)]


def add_ordinal_ranks(
    df: DataFrame,
    measures: Sequence[str],
    tie_breaker: str,
    within: Sequence[str] = (),
    row_count: int | None = None,
) -> DataFrame:
    """Add `<measure>_rank`, the one-based ascending rank with ties broken by `tie_breaker`.

    `within` and `tie_breaker` must form a unique, non-null key. All measures are ranked in the
    same shuffle. Pass `row_count` if `df` is already materialized and counted.
    """
    if row_count is None:
        df = materialize(df)
        row_count = df.count()
    keys = ["_measure", *within]
    sort_cols = ["_value", tie_breaker]
    unpivoted_df = df.select(
        *within, tie_breaker, posexplode(array(*measures)).alias("_measure", "_value")
    )
    bucketed_df = with_range_buckets(
        unpivoted_df, [*keys, *sort_cols], row_count, len(measures)
    )
    rank = row_number().over(
        Window.partitionBy(*range_partition_keys(bucketed_df, keys)).orderBy(*sort_cols)
    )
    ranked_df = bucketed_df.withColumn("_rank", rank.cast("long"))
    if RANGE_COL in bucketed_df.columns:
        range_sizes = bucketed_df.groupBy(*keys, RANGE_COL).agg(
            count("*").alias("size")
        )
        ranked_df = ranked_df.join(
            _with_range_offsets(range_sizes, keys), [*keys, RANGE_COL]
        ).withColumn("_rank", col("_offset") + col("_rank"))

    pivoted_ranks = ranked_df.groupBy(*within, tie_breaker).agg(
        *[
            F.max(when(col("_measure") == index, col("_rank"))).alias(f"{measure}_rank")
            for index, measure in enumerate(measures)
        ]
    )
    return df.join(pivoted_ranks, [*within, tie_breaker])
