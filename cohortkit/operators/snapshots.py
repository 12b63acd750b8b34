"""Snapshot calendars and single-pass per-customer aggregation across all snapshots.

A customer's aggregates change only when a transaction enters or leaves a window. They are therefore
computed as *spans*: one row per customer and run of consecutive snapshots with unchanged values. A
snapshot is identified by its *slot*, its index in the calendar, and a span covers the half-open
range `[first_slot, stop_slot)`. Shuffles, joins and writes operate on spans; they are exploded into
the much larger customer-by-snapshot panel only as the last step.
"""

from bisect import bisect_left
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, timedelta
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    get,
    greatest,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from cohortkit.functions.columns import array_literal, count_below, integer_divide
from cohortkit.functions.dates import DateLike, as_date, ceil_day, floor_to_day, moment
from cohortkit.operators.skew import repartition_by_keys
from cohortkit.operators.transactions import (
    in_lookahead,
    in_lookback,
    has_customer_and_date,
)

_MAX_COMPARED_DATES = 15


class Calendar:
    """Distinct snapshot dates in ascending order. Each snapshot is taken at midnight."""

    def __init__(self, dates: DateLike | Iterable[DateLike]):
        input_dates = [dates] if isinstance(dates, (date, str)) else dates
        self.dates = tuple(sorted({as_date(day) for day in input_dates}))
        if not self.dates:
            raise ValueError("A calendar needs at least one snapshot date")
        steps = {(later - earlier).days for earlier, later in pairwise(self.dates)}
        self._even_step = steps.pop() if len(steps) == 1 else None

    @classmethod
    def every(cls, step_days: int, start: DateLike, end: DateLike) -> "Calendar":
        """Create a calendar with a snapshot every `step_days` from `start` to `end` (exclusive)."""
        if step_days < 1:
            raise ValueError(f"Snapshots must be at least a day apart, got {step_days}")
        start_date = as_date(start)
        offsets = range(0, (as_date(end) - start_date).days, step_days)
        return cls(start_date + timedelta(offset) for offset in offsets)

    def __iter__(self):
        return iter(self.dates)

    def __len__(self) -> int:
        return len(self.dates)

    def __repr__(self) -> str:
        return f"Calendar({len(self)} snapshots, {self.dates[0]} to {self.dates[-1]})"

    @property
    def span_days(self) -> int:
        return (self.dates[-1] - self.dates[0]).days

    def before(self, end: DateLike) -> "Calendar":
        return Calendar(day for day in self if day < as_date(end))

    def slots_before(self, day: Column) -> Column:
        """Count the snapshots strictly before `day`, which gives the first slot on or after it."""
        step = self._even_step
        if step is None and len(self) <= _MAX_COMPARED_DATES:
            return count_below(day, [moment(snapshot) for snapshot in self])
        offset = greatest(datediff(day, moment(self.dates[0])), lit(0))
        if step is not None:
            return least(
                integer_divide(offset + (step - 1), step).cast("int"), lit(len(self))
            )
        offsets = self._offsets()
        slot_by_offset = [
            bisect_left(offsets, days) for days in range(self.span_days + 1)
        ]
        return coalesce(
            get(array_literal(slot_by_offset, "int"), offset), lit(len(self))
        )

    def date_at(self, slot: Column) -> Column:
        start = moment(self.dates[0])
        if len(self) == 1:
            return start
        if self._even_step is None:
            return date_add(start, get(array_literal(self._offsets(), "int"), slot))
        return date_add(start, slot * self._even_step)

    def _offsets(self) -> list[int]:
        return [(day - self.dates[0]).days for day in self]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per snapshot, with its `slot` and `snapshot_date`."""
        slots = spark.range(0, len(self), 1, 1).select(
            col("id").cast("int").alias("slot")
        )
        return slots.withColumn("snapshot_date", self.date_at(col("slot")))


Snapshots = Calendar | DateLike | Iterable[DateLike]


@dataclass(frozen=True)
class SnapshotRange:
    """The slot range `[first, stop)` that a transaction contributes to, unbounded if `stop` is None.

    `condition` is a simple predicate that filters out irrelevant rows at scan time.
    """

    condition: Column
    first: Column
    stop: Column | None = None


def lookback_range(
    calendar: Calendar, lookback_days: int | None = None
) -> SnapshotRange:
    """Return the range of snapshots whose lookback window contains a transaction."""
    first = calendar.slots_before(date_add(floor_to_day("transaction_date"), 1))
    if lookback_days is None:
        return SnapshotRange(in_lookback(calendar.dates[-1]), first)
    stop = calendar.slots_before(date_add(ceil_day("transaction_date"), lookback_days))
    return SnapshotRange(
        in_lookback(calendar.dates[-1], calendar.span_days + lookback_days), first, stop
    )


def lookahead_range(calendar: Calendar, horizon_days: int) -> SnapshotRange:
    """Return the range of snapshots whose lookahead window contains a transaction."""
    day = ceil_day("transaction_date")
    return SnapshotRange(
        in_lookahead(calendar.dates[0], calendar.span_days + horizon_days),
        calendar.slots_before(date_sub(day, horizon_days)),
        calendar.slots_before(day),
    )


@dataclass(frozen=True)
class AggregateSpec:
    """Per-customer aggregates to compute over the transactions in the snapshot range `reach`.

    `sums` are integer expressions whose sum defaults to 0 when no rows match. `latest` expressions
    are aggregated with max and must be non-decreasing over time, so that the maximum is the last
    value to leave a window.
    """

    reach: SnapshotRange
    sums: Mapping[str, Column] = field(default_factory=dict)
    latest: Mapping[str, Column] = field(default_factory=dict)

    def aggregates(self) -> list[Column]:
        in_range = self.reach.condition
        sums = [
            F.sum(when(in_range, value)).alias(name)
            for name, value in self.sums.items()
        ]
        latest = [
            F.max(when(in_range, value)).alias(name)
            for name, value in self.latest.items()
        ]
        return sums + latest


def _compute_deltas(
    transactions: DataFrame, calendar: Calendar, specs: Sequence[AggregateSpec]
) -> DataFrame:
    """Compute deltas per customer and slot: positive on entering a window, negative on leaving it.

    Transactions with the same snapshot range are pre-aggregated before the first shuffle. That
    leaves a few rows per customer and snapshot, however many transactions the customer has.
    """
    names = [name for spec in specs for name in (*spec.sums, *spec.latest)]

    def build_delta(slot: Column, values: Mapping[str, Column]) -> Column:
        fields = [values.get(name, lit(None)).alias(name) for name in names]
        return struct(slot.alias("first_slot"), *fields)

    bounds, deltas = [], []
    for index, spec in enumerate(specs):
        slot_range = spec.reach
        first_col = f"_first{index}"
        stop_col = f"_stop{index}"
        in_range = slot_range.condition
        if slot_range.stop is not None:
            in_range &= slot_range.first < slot_range.stop
            bounds.append(when(in_range, slot_range.stop).alias(stop_col))
            deltas.append(
                build_delta(col(stop_col), {name: -col(name) for name in spec.sums})
            )
        bounds.append(when(in_range, slot_range.first).alias(first_col))
        entry_values = {name: col(name) for name in (*spec.sums, *spec.latest)}
        deltas.append(build_delta(col(first_col), entry_values))

    aggregates = [aggregate for spec in specs for aggregate in spec.aggregates()]
    pre_aggregated = transactions.groupBy("customer_id", *bounds).agg(*aggregates)
    return (
        repartition_by_keys(pre_aggregated, "customer_id")
        .select("customer_id", inline(array(*deltas)))
        .filter(col("first_slot") < len(calendar))
    )


def deltas_to_spans(
    deltas: DataFrame,
    num_slots: int,
    running_aggs: Mapping[str, Column],
    keys: Sequence[str] = ("customer_id",),
) -> DataFrame:
    """Convert deltas at `first_slot` into spans of running aggregates, ending at `num_slots`."""
    slot_window = Window.partitionBy(*keys).orderBy("first_slot")
    running_window = slot_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    spans = deltas.select(
        *keys,
        "first_slot",
        lead("first_slot", default=num_slots).over(slot_window).alias("stop_slot"),
        *[
            aggregate.over(running_window).alias(name)
            for name, aggregate in running_aggs.items()
        ],
    )
    return spans.filter(col("first_slot") < col("stop_slot"))


def build_customer_spans(
    transactions: DataFrame, calendar: Calendar, *specs: AggregateSpec
) -> DataFrame:
    """Build spans of the aggregates, starting at each customer's first snapshot in any spec."""
    in_any_range = reduce(or_, (spec.reach.condition for spec in specs))
    filtered = transactions.filter(col("customer_id").isNotNull() & in_any_range)
    sum_cols = [name for spec in specs for name in spec.sums]
    if len(calendar) == 1:
        spans = filtered.groupBy("customer_id").agg(
            lit(0).alias("first_slot"),
            lit(1).alias("stop_slot"),
            *[aggregate for spec in specs for aggregate in spec.aggregates()],
        )
    else:
        running_aggs = {name: F.sum(name) for name in sum_cols}
        running_aggs |= {name: F.max(name) for spec in specs for name in spec.latest}
        spans = deltas_to_spans(
            _compute_deltas(filtered, calendar, specs), len(calendar), running_aggs
        )
    return spans.withColumns({name: coalesce(name, lit(0)) for name in sum_cols})


def clip_spans(spans: DataFrame, first: int, stop: int) -> DataFrame:
    """Clip spans to the slot range `[first, stop)`, dropping those outside it."""
    clipped_bounds = {
        "first_slot": greatest("first_slot", lit(first)),
        "stop_slot": least("stop_slot", lit(stop)),
    }
    return spans.filter(f"first_slot < {stop} AND stop_slot > {first}").withColumns(
        clipped_bounds
    )


def explode_slots(spans: DataFrame) -> DataFrame:
    """Explode each span into one row per `slot` that it covers."""
    slots = explode(sequence("first_slot", col("stop_slot") - 1))
    return spans.withColumn("slot", slots).drop("first_slot", "stop_slot")


def count_per_slot(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the spans covering each `slot` as `size`, using their bounds to avoid exploding them."""
    delta_expr = (
        "inline(array((first_slot, 1 AS step), (stop_slot AS first_slot, -1 AS step)))"
    )
    net_delta = F.sum("step")
    deltas = (
        spans.selectExpr(*keys, delta_expr)
        .groupBy(*keys, "first_slot")
        .agg(net_delta.alias("step"))
    )
    counts = deltas_to_spans(deltas, 0, {"size": net_delta}, keys)
    return explode_slots(counts.filter(col("size") > 0))


def to_panel(spans: DataFrame, calendar: Calendar) -> DataFrame:
    """Explode each span into one row per snapshot it covers, with `slot` and `snapshot_date`."""
    return explode_slots(spans).withColumn(
        "snapshot_date", calendar.date_at(col("slot"))
    )


def coverage(
    transactions: DataFrame, snapshots: Snapshots, horizon_days: int
) -> DataFrame:
    """Report each snapshot's history and outcome row counts, and whether its horizon is complete.

    A snapshot whose horizon extends past the end of the data undercounts repurchases, so it should
    not be used for training.
    """
    calendar = Calendar(snapshots)
    lookback = lookback_range(calendar)
    lookahead = lookahead_range(calendar, horizon_days)
    complete_stop = calendar.slots_before(
        date_sub(floor_to_day("transaction_date"), horizon_days - 1)
    )
    bounds = {
        "known": lookback.first,
        "opens": lookahead.first,
        "ends": lookahead.stop,
        "closed": complete_stop,
    }
    range_counts = (
        transactions.filter(has_customer_and_date())
        .groupBy(*[bound.alias(name) for name, bound in bounds.items()])
        .count()
        .withColumn("slot", explode(sequence(lit(0), lit(len(calendar) - 1))))
    )
    slot_counts = range_counts.groupBy("slot").agg(
        expr("sum(count) FILTER (WHERE slot >= known)").alias("history_rows"),
        expr("sum(count) FILTER (WHERE slot >= opens AND slot < ends)").alias(
            "outcome_rows"
        ),
        expr("bool_or(slot < closed)").alias("outcomes_complete"),
    )
    calendar_df = calendar.to_frame(transactions.sparkSession)
    return (
        calendar_df.join(slot_counts, "slot", "left")
        .drop("slot")
        .fillna(0)
        .fillna(False)
    )
