"""RFM quintile scores and the customer segments derived from them.

Customers are ranked on each measure within a snapshot, with ties broken by customer id, and split
into quintiles. A score depends only on how a customer compares with the four customers at the
quintile boundaries. Only those boundaries are computed, and the panel is scored against them
without a sort or shuffle.
"""

import re
from collections.abc import Mapping
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    unix_date,
    when,
)

from cohortkit.functions.columns import uniform_hash, integer_divide
from cohortkit.functions.dates import DateLike
from cohortkit.operators.ranking import (
    RANGE_COL,
    find_target_ranges,
    order_statistics,
    select_rows_at_positions,
    add_ordinal_ranks,
    with_range_buckets,
)
from cohortkit.operators.rfm import (
    MEASURES,
    PANEL_KEY,
    build_measure_panel,
    build_rfm_spans,
)
from cohortkit.operators.snapshots import (
    Calendar,
    Snapshots,
    count_per_slot,
    explode_slots,
)
from cohortkit.session import get_shuffle_partitions
from cohortkit.sources.scratch import materialize

SCORES = ("r_score", "f_score", "m_score")

# Segment names keyed by the leading digits of the three-digit score: recency, then frequency.
SEGMENT_RULES = {
    "55": "Champions",
    "54": "Loyal Customers",
    "45": "Potential Loyalists",
    "53": "New or Returning Customers",
    "33": "Promising",
    "22": "Needs Attention",
}
DEFAULT_SEGMENT = "Others"

_QUINTILES = 5
_LARGEST = 2**63 - 1
_LEAST_SPANS_PER_TASK = 20_000
_PANEL_ROWS_PER_TASK = 1_500_000


def materialize_with_sort_keys(spans: DataFrame) -> DataFrame:
    """Materialize spans from `build_rfm_spans` with a 64-bit integer sort key for each measure.

    Decimals are slow to read and compare, so ranking falls back to the decimal total only when it
    does not fit in a long.
    """
    units = col("monetary_units")
    clamped_units = greatest(least(units, lit(_LARGEST)), lit(-_LARGEST))
    sort_keys = {
        "_recency_value": -unix_date("last_day").cast("long"),
        "_frequency_value": col("frequency"),
        "_monetary_value": clamped_units.cast("long"),
        "_huge": when(F.abs(units) >= _LARGEST, units),
    }
    return materialize(spans.withColumns(sort_keys))


def quintile_from_rank(rank: Column, total: Column) -> Column:
    """Map a rank from 1 to `total` to a quintile from 1 to 5.

    Unlike `ntile`, boundaries are interpolated between ranks: seven rows get 1, 1, 2, 3, 4, 5, 5.
    """
    num_intervals = greatest(total - 1, lit(1))
    quintile = integer_divide(
        _QUINTILES * (rank - 1) + num_intervals - 1, num_intervals
    )
    return greatest(quintile, lit(1)).cast("int")


def _quintile_boundary_positions(total: Column) -> list[Column]:
    """Return the zero-based position of the last row in each of the first four quintiles."""
    return [
        integer_divide(quintile * (total - 1), _QUINTILES)
        for quintile in range(1, _QUINTILES)
    ]


def _unpivot_measures(spans: DataFrame) -> DataFrame:
    """Unpivot to one row per span and `measure`, with sort keys `value` (64-bit) and `huge` (overflow)."""
    unpivoted_df = spans.select(
        "customer_id",
        "first_slot",
        "stop_slot",
        col("_huge").alias("huge"),
        array(*[f"_{measure}_value" for measure in MEASURES]).alias("values"),
    ).select("*", posexplode("values").alias("measure", "value"))
    is_monetary = col("measure") == MEASURES.index("monetary")
    return unpivoted_df.drop("values").withColumn(
        "huge", when(is_monetary, col("huge"))
    )


def compute_quintile_boundaries(spans: DataFrame) -> DataFrame:
    """Return one row per slot with the value and customer id at each measure's four boundaries.

    The search runs directly on the spans from `materialize_with_sort_keys`. With range bucketing,
    only the spans near a boundary are expanded to snapshots.
    """
    keys = ["slot", "measure"]
    sort_cols = ["value", "huge", "customer_id"]
    span_length = col("stop_slot") - col("first_slot")
    span_count, mean_length = spans.agg(count("*"), avg(span_length)).first()
    bucketed_df = with_range_buckets(
        _unpivot_measures(spans),
        ["measure", *sort_cols],
        span_count,
        len(MEASURES),
        weight=span_length / mean_length,
    )
    if RANGE_COL in bucketed_df.columns:
        range_sizes = count_per_slot(bucketed_df, ["measure", RANGE_COL])
        target_ranges = find_target_ranges(
            range_sizes, keys, _quintile_boundary_positions
        )
        # Safe to broadcast: at most twelve ranges per snapshot contain a boundary.
        joined_df = bucketed_df.join(broadcast(target_ranges), ["measure", RANGE_COL])
        candidates = joined_df.filter("slot >= first_slot AND slot < stop_slot")
        boundaries = select_rows_at_positions(
            candidates, keys, sort_cols, _quintile_boundary_positions
        )
    else:
        boundaries = order_statistics(
            explode_slots(bucketed_df), keys, sort_cols, _quintile_boundary_positions
        )

    sorted_boundaries = sort_array(
        collect_list(struct("measure", "position_no", *sort_cols))
    )
    prefixes = [
        f"{measure}_{quintile}"
        for measure in MEASURES
        for quintile in range(1, _QUINTILES)
    ]
    select_exprs = []
    for index, prefix in enumerate(prefixes):
        boundary = f"borders[{index}]"
        select_exprs.append(f"{boundary}.value AS {prefix}_value")
        if prefix.startswith("monetary"):
            select_exprs.append(f"{boundary}.huge AS {prefix}_huge")
        select_exprs.append(f"{boundary}.customer_id AS {prefix}_customer_id")
    return (
        boundaries.groupBy("slot")
        .agg(sorted_boundaries.alias("borders"))
        .selectExpr("slot", *select_exprs)
    )


def _scores_from_quintiles(quintiles: list[Column]) -> dict[str, Column]:
    """Map quintiles to score columns, reversing recency so that recent customers score highest."""
    recency, frequency, monetary = quintiles
    return dict(zip(SCORES, [_QUINTILES + 1 - recency, frequency, monetary]))


def _quintile_from_boundaries(measure: str) -> Column:
    value_col, when_clauses = f"_{measure}_value", []
    for quintile in range(1, _QUINTILES):
        prefix = f"{measure}_{quintile}"
        tie_break = f"customer_id <= {prefix}_customer_id"
        if measure == "monetary":
            tie_break = (
                f"if(_huge != {prefix}_huge, _huge < {prefix}_huge, {tie_break})"
            )
        # The values are integers, so subtracting 1 breaks a tie without affecting other comparisons.
        when_clauses.append(
            f"WHEN {value_col} - int({tie_break}) < {prefix}_value THEN {quintile}"
        )
    return expr(f"CASE {' '.join(when_clauses)} ELSE {_QUINTILES} END")


def score_with_boundaries(panel: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Add the three scores and their sum, `rfm_score_int`.

    `panel` must include the sort keys from `materialize_with_sort_keys`.
    """
    scores = _scores_from_quintiles(
        [_quintile_from_boundaries(measure) for measure in MEASURES]
    )
    # Safe to broadcast: the boundaries have one row per snapshot, regardless of customer count.
    scored_df = panel.join(broadcast(boundaries), "slot").withColumns(scores)
    return scored_df.select(
        *panel.columns, *SCORES, expr(" + ".join(SCORES)).alias("rfm_score_int")
    )


def repartition_spans(spans: DataFrame) -> DataFrame:
    """Repartition materialized spans by customer to bound the number of panel rows per task.

    On write, each task sorts its whole partition by snapshot and writes one file per snapshot. The
    partition count therefore scales with the panel size and stays low for small inputs.
    """
    spark = spans.sparkSession
    span_length = col("stop_slot") - col("first_slot")
    span_count, panel_row_count = spans.agg(count("*"), F.sum(span_length)).first()
    max_parallelism = min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    partitions_for_parallelism = min(
        span_count // _LEAST_SPANS_PER_TASK + 1, max_parallelism
    )
    partitions_for_memory = (panel_row_count or 0) // _PANEL_ROWS_PER_TASK + 1
    return spans.repartition(
        max(partitions_for_parallelism, partitions_for_memory), "customer_id"
    )


def build_scored_panel(
    spans: DataFrame, calendar: Calendar, reusable: bool = False
) -> DataFrame:
    """Explode RFM spans into a panel with measures and exact scores, preserving other columns.

    A multi-snapshot panel is partitioned by customer, so downstream per-customer operations need
    no shuffle. With `reusable`, the panel is instead derived directly from materialized spans and
    boundaries, so each pass is shuffle-free and cheaper than materializing the panel.
    """
    spans = materialize_with_sort_keys(spans)
    if reusable:
        panel = score_with_boundaries(
            build_measure_panel(spans, calendar),
            materialize(compute_quintile_boundaries(spans)),
        )
        # This coalesce keeps the partition count but breaks whole-stage codegen. If fused with
        # downstream operators, the generated method is too large for the JVM to compile well.
        return panel.coalesce(max(spans.rdd.getNumPartitions(), 1))
    partitioned_spans = repartition_spans(spans) if len(calendar) > 1 else spans
    return score_with_boundaries(
        build_measure_panel(partitioned_spans, calendar),
        compute_quintile_boundaries(spans),
    )


def assign_segments(
    scored_df: DataFrame,
    rules: Mapping[str, str] = SEGMENT_RULES,
    default: str = DEFAULT_SEGMENT,
) -> DataFrame:
    """Add the three-digit `rfm_score` and the `segment` of the first matching rule.

    Each rule is a regular expression matched at the start of the score. There are only 125
    possible scores, so the rules are evaluated once on the driver rather than per row.
    """
    score_codes = ["".join(digits) for digits in product("12345", repeat=len(SCORES))]
    segment = lit(default)
    for pattern, segment_name in reversed(rules.items()):
        if matching_codes := [code for code in score_codes if re.match(pattern, code)]:
            segment = when(
                expr(f"_code IN ({', '.join(matching_codes)})"), segment_name
            ).otherwise(segment)
    return (
        scored_df.withColumn("_code", expr("100 * r_score + 10 * f_score + m_score"))
        .withColumns({"rfm_score": col("_code").cast("string"), "segment": segment})
        .drop("_code")
    )


def rfm_segments(
    transactions: DataFrame,
    snapshots: Snapshots,
    lookback_days: int | None = None,
    rules: Mapping[str, str] = SEGMENT_RULES,
) -> DataFrame:
    """Return each customer's RFM measures, score and segment, ranked within each snapshot."""
    calendar = Calendar(snapshots)
    scored_df = build_scored_panel(
        build_rfm_spans(transactions, calendar, lookback_days), calendar
    )
    return assign_segments(scored_df, rules).select(
        *PANEL_KEY, *MEASURES, "rfm_score", "rfm_score_int", "segment"
    )


def compute_rfm_ranks(
    transactions: DataFrame, snapshot: DateLike, lookback_days: int | None = None
) -> DataFrame:
    """Return each customer's exact rank on each measure and the scores derived from those ranks."""
    calendar = Calendar([snapshot])
    spans = materialize(build_rfm_spans(transactions, calendar, lookback_days))
    customer_count = spans.count()
    ranked_df = add_ordinal_ranks(
        build_measure_panel(spans, calendar),
        ["recency", "frequency", "monetary_units"],
        "customer_id",
        row_count=customer_count,
    ).withColumnRenamed("monetary_units_rank", "monetary_rank")
    rank_cols = [f"{measure}_rank" for measure in MEASURES]
    scores = _scores_from_quintiles(
        [quintile_from_rank(col(name), lit(customer_count)) for name in rank_cols]
    )
    return ranked_df.select(*PANEL_KEY, *MEASURES, *rank_cols).withColumns(scores)


def approx_rfm_scores(
    transactions: DataFrame,
    snapshot: DateLike,
    lookback_days: int | None = None,
    sample_size: int = 200_000,
) -> DataFrame:
    """Compute exact measures for all customers and score them against sampled quintile boundaries.

    The standard error of a boundary's position is `0.5 / sqrt(sample_size)` as a fraction of all
    customers, so by default a 1% error is nine standard errors. Scores are exact when there are
    at most `sample_size` customers.
    """
    calendar = Calendar([snapshot])
    spans = materialize_with_sort_keys(
        build_rfm_spans(transactions, calendar, lookback_days)
    )
    fraction = sample_size / max(spans.count(), 1)
    sample_df = (
        materialize(spans.filter(uniform_hash(["customer_id"]) < fraction))
        if fraction < 1
        else spans
    )
    scored_df = score_with_boundaries(
        build_measure_panel(spans, calendar), compute_quintile_boundaries(sample_df)
    )
    return scored_df.select(*PANEL_KEY, *MEASURES, *SCORES, "rfm_score_int")
