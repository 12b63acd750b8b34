"""Churn features: purchase timing, spend, recent activity and lifecycle flags per customer.

Each feature builder accepts one or more cutoffs, defaulting to the latest timestamp in the data.
It returns one row per `cutoff` and customer with a transaction at or before that cutoff, and never
uses later data.
"""

from collections.abc import Iterable, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    asc_nulls_last,
    avg,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    lag,
    lit,
    nullif,
    percentile_approx,
    row_number,
    sqrt,
    stddev_pop,
    try_divide,
    weekday,
    when,
)

from cohortkit.functions.columns import count_below
from cohortkit.functions.dates import (
    TimeLike,
    as_datetime,
    elapsed_days,
    floor_to_day,
    moment,
)
from cohortkit.functions.money import (
    to_approximate_units,
    mean_amount,
    to_amount,
    to_units,
    sum_units,
)
from cohortkit.operators.ranking import (
    middle_positions,
    order_statistics,
    with_range_buckets,
)
from cohortkit.operators.skew import (
    DataFrameTransform,
    find_hot_keys,
    repartition_by_keys,
)
from cohortkit.operators.transactions import (
    has_customer_and_date,
    resolve_cutoff,
    filter_to_cutoff,
)
from cohortkit.sources.scratch import materialize

Cutoffs = TimeLike | Iterable[TimeLike] | None

# Window lengths and lifecycle thresholds, in days.
RECENT_DAYS = (30, 60, 90)
CHANGE_DAYS = 30
NEW_DAYS = 30
LOYAL_DAYS = 180
AT_RISK_DAYS = 30
DAYS_PER_MONTH = 30.0

KEY_COLUMNS = ("customer_id", "cutoff")
TIMING_FEATURES = (
    "tenure_days",
    "recency_days",
    "avg_gap_days",
    "max_gap_days",
    "std_gap_days",
)
SPEND_FEATURES = (
    "total_spend",
    "mean_spend",
    "median_spend",
    "max_spend",
    "min_spend",
    "std_spend",
    "cv_spend",
    "skew_spend",
)
HABIT_FEATURES = ("total_txn", "txn_per_month", "dow_mode", "weekend_ratio")
FLAG_FEATURES = ("is_new", "is_loyal", "at_risk")

_SKEW_TOLERANCE = 1e-9


def _get_recent_feature_names(recent_days: Sequence[int]) -> list[str]:
    names = [
        f"{metric}_last_{days}d" for days in recent_days for metric in ("spend", "freq")
    ]
    return [
        *dict.fromkeys(names),
        f"spend_change_{CHANGE_DAYS}",
        f"freq_change_{CHANGE_DAYS}",
    ]


def get_feature_names(recent_days: Sequence[int] = RECENT_DAYS) -> list[str]:
    """Return the feature columns of `churn_features` in order (28 with the default windows)."""
    return [
        *TIMING_FEATURES,
        *SPEND_FEATURES,
        *HABIT_FEATURES,
        *_get_recent_feature_names(recent_days),
        *FLAG_FEATURES,
    ]


def _filter_to_last_cutoff(
    transactions: DataFrame, cutoffs: Cutoffs
) -> tuple[DataFrame, list[datetime]]:
    """Return the valid rows up to the last cutoff, and the cutoffs in ascending order."""
    if cutoffs is None or isinstance(cutoffs, (date, str)):
        cutoffs = [resolve_cutoff(transactions, cutoffs)]
    cutoff_times = sorted({as_datetime(cutoff) for cutoff in cutoffs})
    if not cutoff_times:
        raise ValueError("Churn features need at least one cutoff")
    return (
        filter_to_cutoff(transactions, cutoff_times[-1]).filter(
            has_customer_and_date()
        ),
        cutoff_times,
    )


def _explode_cutoffs(
    df: DataFrame, cutoffs: Sequence[datetime], time_col: str
) -> DataFrame:
    """Repeat each row for every `cutoff` at or after its timestamp."""
    if len(cutoffs) == 1:
        return df.withColumn("cutoff", moment(cutoffs[0]))
    exploded = df.withColumn("cutoff", explode(array(*map(moment, cutoffs))))
    return exploded.filter(col(time_col) <= col("cutoff"))


def aggregate_daily_activity(transactions: DataFrame, *extra_keys: Column) -> DataFrame:
    """Compute the `first` and `last` timestamps and the number of `rows` per customer and day.

    This is enough to compute gaps, since same-day transactions are 0 whole days apart. It also
    bounds each customer's row count by the number of days, regardless of transaction volume.
    """
    day = floor_to_day("transaction_date").alias("day")
    return (
        transactions.filter(has_customer_and_date())
        .groupBy("customer_id", day, *extra_keys)
        .agg(
            F.min("transaction_date").alias("first"),
            F.max("transaction_date").alias("last"),
            F.count("*").alias("rows"),
        )
    )


def _days_since_previous(first_col: str, last_col: str) -> Column:
    """Return whole days from `last_col` of the customer's previous row to this `first_col`."""
    previous = lag(last_col).over(
        Window.partitionBy("customer_id").orderBy(first_col, last_col)
    )
    return coalesce(elapsed_days(previous, first_col).cast("long"), lit(0))


def with_gaps(daily_df: DataFrame) -> DataFrame:
    """Add `gap`, whole days since the previous active day, to `aggregate_daily_activity` output."""
    return repartition_by_keys(daily_df, "customer_id").withColumn(
        "gap", _days_since_previous("first", "last")
    )


def gap_aggregates() -> list[Column]:
    """Return the sum, sum of squares and maximum of the `gap` column added by `with_gaps`."""
    return [F.sum("gap"), F.sum(col("gap") * col("gap")), F.max("gap")]


def gap_statistics(
    row_count: Column, gap_sum: Column, gap_sum_sq: Column, max_gap: Column
) -> list[Column]:
    """Derive the mean, maximum and standard deviation of gaps from `gap_aggregates`.

    Same-day gaps are 0, so they contribute only through `row_count`.
    """
    gap_count = nullif(row_count - 1, lit(0)).cast("double")
    return [
        (gap_sum / gap_count).alias("avg_gap_days"),
        when(gap_count.isNotNull(), max_gap).cast("int").alias("max_gap_days"),
        (sqrt(gap_count * gap_sum_sq - gap_sum * gap_sum) / gap_count).alias(
            "std_gap_days"
        ),
    ]


def _lifetime_columns(
    first_time: Column, last_time: Column, row_count: Column
) -> list[Column]:
    return [
        elapsed_days(first_time, last_time).alias("tenure_days"),
        elapsed_days(last_time, "cutoff").alias("recency_days"),
        elapsed_days(first_time, "cutoff").alias("known_days"),
        row_count.alias("total_txn"),
    ]


def _timing_aggregates(
    first_col: str, last_col: str, txn_count: Column
) -> list[Column]:
    """Build timing aggregates over rows that each have a `gap` and cover `txn_count` transactions.

    The transactions covered by one row must fall on the same day.
    """
    total_txn = F.sum(txn_count)
    tenure, *lifetime_cols = _lifetime_columns(
        F.min(first_col), F.max(last_col), total_txn
    )
    weekday_counts = [
        F.sum(when(weekday(first_col) == day, txn_count).otherwise(0))
        for day in range(7)
    ]
    dow_mode = array_position(array(*weekday_counts), greatest(*weekday_counts)) - 1
    return [
        tenure,
        *lifetime_cols,
        *gap_statistics(total_txn, *gap_aggregates()),
        (total_txn / greatest(tenure / DAYS_PER_MONTH, lit(1.0))).alias(
            "txn_per_month"
        ),
        dow_mode.cast("int").alias("dow_mode"),
        ((weekday_counts[5] + weekday_counts[6]) / total_txn).alias("weekend_ratio"),
    ]


def _aggregate_timing(df: DataFrame, cutoffs: Sequence[datetime]) -> DataFrame:
    # A cutoff may fall mid-day, so rows before and after it are aggregated separately.
    period = count_below(
        col("transaction_date"), [moment(cutoff) for cutoff in cutoffs[:-1]]
    )
    daily_df = _explode_cutoffs(
        with_gaps(aggregate_daily_activity(df, period.alias("period"))), cutoffs, "last"
    )
    return daily_df.groupBy(*KEY_COLUMNS).agg(
        *_timing_aggregates("first", "last", col("rows"))
    )


def _select_amounts(df: DataFrame) -> DataFrame:
    units = to_approximate_units("amount").alias("units")
    return df.select("customer_id", "transaction_date", "amount", units)


def _spend_aggregates(offset: Column) -> list[Column]:
    """Build all spend aggregates but the median. Moments subtract `offset` for precision."""
    count = F.count("units").cast("double")
    total = sum_units(to_units("amount"))
    shifted = col("units") - offset
    is_constant = F.min("units") == F.max("units")
    mean = mean_amount(total, count)
    stddev = when(is_constant, 0.0).otherwise(to_amount(stddev_pop(shifted)))
    skewness = F.skewness(shifted) * try_divide(sqrt(count * (count - 1)), count - 2)
    is_symmetric = is_constant | (F.abs(skewness) < _SKEW_TOLERANCE)
    return [
        to_amount(total).alias("total_spend"),
        mean.alias("mean_spend"),
        to_amount(F.max("units")).alias("max_spend"),
        to_amount(F.min("units")).alias("min_spend"),
        stddev.alias("std_spend"),
        (try_divide(stddev, mean) + 0.0).alias("cv_spend"),
        when(count >= 3, when(is_symmetric, 0.0).otherwise(skewness)).alias(
            "skew_spend"
        ),
    ]


def _recent_aggregates(recent_days: Sequence[int]) -> list[Column]:
    """Build spend and count aggregates per lookback window, inclusive at both ends.

    Also includes the relative change between the last `CHANGE_DAYS` days and all earlier history.
    """

    def spend_and_count(days: int) -> tuple[Column, Column]:
        is_recent = expr(f"transaction_date >= cutoff - INTERVAL {int(days)} DAY")
        return sum_units(when(is_recent, to_units("amount"))), count_if(is_recent)

    def relative_change(recent: Column, total: Column) -> Column:
        older = total - recent
        return try_divide((recent - older).cast("double"), older.cast("double"))

    aggs = []
    for days in dict.fromkeys(recent_days):
        spend_units, row_count = spend_and_count(days)
        aggs += [to_amount(spend_units), row_count]
    spend_units, row_count = spend_and_count(CHANGE_DAYS)
    total_units = sum_units(to_units("amount"))
    aggs += [
        relative_change(spend_units, total_units),
        relative_change(row_count, F.count("*")),
    ]
    return [
        agg.alias(name)
        for name, agg in zip(_get_recent_feature_names(recent_days), aggs)
    ]


def _aggregate_regular_spend(
    amounts: DataFrame, cutoffs: Sequence[datetime], extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate spend in one shuffle, sorting each customer's amounts in one task for the median.

    `extra_aggs` may reference each row's `gap`, which is computed only if they do.
    """
    gap = _days_since_previous("transaction_date", "transaction_date")
    partitioned = repartition_by_keys(amounts, "customer_id").withColumn("gap", gap)
    amount_window = Window.partitionBy(*KEY_COLUMNS).orderBy(asc_nulls_last("units"))
    full_window = amount_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = _explode_cutoffs(partitioned, cutoffs, "transaction_date").select(
        "*",
        (row_number().over(amount_window) - 1).alias("position"),
        F.count("units").over(full_window).alias("size"),
        F.min("units").over(full_window).alias("lowest"),
    )
    is_median_row = col("position").between(*middle_positions(col("size")))
    median = to_amount(avg(when(is_median_row, col("units")))).alias("median_spend")
    return ranked.groupBy(*KEY_COLUMNS).agg(
        *_spend_aggregates(col("lowest")), median, *extra_aggs
    )


def _aggregate_hot_key_spend(
    amounts: DataFrame, cutoffs: Sequence[datetime], extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate spend for hot keys using partial aggregation and a distributed median search."""
    exploded = _explode_cutoffs(amounts, cutoffs, "transaction_date")
    counts = materialize(
        exploded.filter(col("units").isNotNull()).groupBy(*KEY_COLUMNS, "units").count()
    )
    bucketed = with_range_buckets(counts, [*KEY_COLUMNS, "units"], counts.count())
    median_rows = order_statistics(
        bucketed, KEY_COLUMNS, ["units"], middle_positions, weight="count"
    )
    medians = median_rows.groupBy(*KEY_COLUMNS).agg(
        to_amount(avg("units")).alias("median_spend")
    )
    statistics = exploded.groupBy(*KEY_COLUMNS).agg(
        *_spend_aggregates(lit(0)), *extra_aggs
    )
    return statistics.join(medians, list(KEY_COLUMNS), "left")


def _route_by_customer_size(
    df: DataFrame, ordinary: DataFrameTransform, hot: DataFrameTransform
) -> DataFrame:
    """Route each customer's amounts to `ordinary` or `hot`, materializing hot rows for reuse."""
    amounts = _select_amounts(df)
    hot_keys = find_hot_keys(amounts, ["customer_id"])
    return hot_keys.route(amounts, ordinary, lambda subset: hot(materialize(subset)))


def _with_flags(features: DataFrame) -> DataFrame:
    """Add lifecycle flags. Loyalty uses each cutoff's median `total_txn`, from a histogram."""
    features = materialize(features)
    histogram = features.groupBy("cutoff", "total_txn").count()
    median_rows = order_statistics(
        histogram, ["cutoff"], ["total_txn"], middle_positions, "count"
    )
    median_per_cutoff = median_rows.groupBy("cutoff").agg(
        avg("total_txn").alias("median_txn")
    )
    is_frequent = col("total_txn") >= col("median_txn")
    return features.join(broadcast(median_per_cutoff), "cutoff").withColumns(
        {
            "is_new": (col("known_days") <= NEW_DAYS).cast("int"),
            "is_loyal": ((col("tenure_days") > LOYAL_DAYS) & is_frequent).cast("int"),
            "at_risk": (col("recency_days") > AT_RISK_DAYS).cast("int"),
        }
    )


def compute_timing_features(
    transactions: DataFrame, cutoffs: Cutoffs = None
) -> DataFrame:
    """Compute tenure, recency, purchase gaps, monthly rate and weekday features (Monday is 0)."""
    return _aggregate_timing(*_filter_to_last_cutoff(transactions, cutoffs)).select(
        *KEY_COLUMNS, *TIMING_FEATURES, *HABIT_FEATURES
    )


def spend(transactions: DataFrame, cutoffs: Cutoffs = None) -> DataFrame:
    """Compute total, mean, exact median, min, max, population stddev, CV and sample skewness."""
    df, cutoff_times = _filter_to_last_cutoff(transactions, cutoffs)
    return _route_by_customer_size(
        df,
        ordinary=lambda subset: _aggregate_regular_spend(subset, cutoff_times),
        hot=lambda subset: _aggregate_hot_key_spend(subset, cutoff_times),
    ).select(*KEY_COLUMNS, *SPEND_FEATURES)


def compute_recent_activity(
    transactions: DataFrame,
    cutoffs: Cutoffs = None,
    recent_days: Sequence[int] = RECENT_DAYS,
) -> DataFrame:
    """Compute spend and frequency per lookback window, and the last 30 days vs. older history."""
    df, cutoff_times = _filter_to_last_cutoff(transactions, cutoffs)
    exploded = _explode_cutoffs(_select_amounts(df), cutoff_times, "transaction_date")
    return exploded.groupBy(*KEY_COLUMNS).agg(*_recent_aggregates(recent_days))


def compute_lifecycle_flags(
    transactions: DataFrame, cutoffs: Cutoffs = None
) -> DataFrame:
    """Compute 0/1 flags: new (recently acquired), loyal (tenured, frequent), at risk (inactive)."""
    df, cutoff_times = _filter_to_last_cutoff(transactions, cutoffs)
    lifetime_aggs = _lifetime_columns(
        F.min("transaction_date"), F.max("transaction_date"), F.count("*")
    )
    lifetimes = (
        _explode_cutoffs(df, cutoff_times, "transaction_date")
        .groupBy(*KEY_COLUMNS)
        .agg(*lifetime_aggs)
    )
    return _with_flags(lifetimes).select(*KEY_COLUMNS, *FLAG_FEATURES)


def churn_features(
    transactions: DataFrame,
    cutoffs: Cutoffs = None,
    recent_days: Sequence[int] = RECENT_DAYS,
) -> DataFrame:
    """Compute the timing, spend, recent activity and lifecycle flag features in one DataFrame.

    Except for hot keys, transactions are shuffled once and their aggregates need no join.
    """
    df, cutoff_times = _filter_to_last_cutoff(transactions, cutoffs)
    recent_aggs = _recent_aggregates(recent_days)
    timing_aggs = _timing_aggregates("transaction_date", "transaction_date", lit(1))
    features = _route_by_customer_size(
        df,
        ordinary=lambda subset: _aggregate_regular_spend(
            subset, cutoff_times, [*recent_aggs, *timing_aggs]
        ),
        hot=lambda subset: _aggregate_hot_key_spend(
            subset, cutoff_times, recent_aggs
        ).join(_aggregate_timing(subset, cutoff_times), list(KEY_COLUMNS)),
    )
    return _with_flags(features).select(*KEY_COLUMNS, *get_feature_names(recent_days))


def approx_median_spend(transactions: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Estimate each customer's median amount in one pass (relative rank error `1 / accuracy`)."""
    return (
        transactions.filter(has_customer_and_date() & col("amount").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("amount_count"),
            percentile_approx("amount", 0.5, accuracy).alias("median_spend"),
        )
    )
