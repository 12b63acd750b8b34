"""Feature tables for training and scoring the repurchase model."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cohortkit.functions.columns import require_columns
from cohortkit.functions.dates import DateLike
from cohortkit.operators.attributes import (
    ATTRIBUTES,
    build_attribute_tally,
    get_latest_attributes,
    unpack_attributes,
)
from cohortkit.operators.descriptors import DESCRIPTORS, compute_descriptor_modes
from cohortkit.operators.labels import (
    HORIZON_DAYS,
    OUTCOME_COLUMNS,
    build_outcome_tally,
    with_outcomes,
)
from cohortkit.operators.rfm import (
    MEASURES,
    PANEL_KEY,
    build_measure_panel,
    build_rfm_spans,
)
from cohortkit.operators.segments import assign_segments, build_scored_panel
from cohortkit.operators.snapshots import Calendar, Snapshots, AggregateSpec


@dataclass(frozen=True)
class Recipe:
    """Settings for deriving features and labels from transactions, saved with tables and models.

    The RFM measures cover `lookback_days`, or all history if unset. The target is any purchase
    within `horizon_days`, or a total spend of at least `min_spend` if set. `attributes` come from
    the customer's latest record, even if it is after the snapshot. With `point_in_time`, they come
    from the latest record before the snapshot.
    """

    lookback_days: int | None = None
    horizon_days: int = HORIZON_DAYS
    min_spend: float | None = None
    attributes: Sequence[str] = ATTRIBUTES
    point_in_time: bool = False

    def __post_init__(self):
        object.__setattr__(self, "attributes", tuple(self.attributes))

    @property
    def features(self) -> tuple[str, ...]:
        return (*MEASURES, *self.attributes, "rfm_score_int")


MODEL_FEATURES = Recipe().features

_INTERMEDIATE_TOTALS = ("history_rows", "later_rows", "later_units")


def _build_feature_spans(
    transactions: DataFrame,
    calendar: Calendar,
    recipe: Recipe,
    extra_specs: Sequence[AggregateSpec] = (),
) -> DataFrame:
    attributes = recipe.attributes
    require_columns(transactions, attributes, "The feature recipe")
    if attributes and recipe.point_in_time:
        specs = [*extra_specs, build_attribute_tally(calendar, attributes)]
        spans = build_rfm_spans(transactions, calendar, recipe.lookback_days, specs)
        return unpack_attributes(spans, attributes)
    spans = build_rfm_spans(transactions, calendar, recipe.lookback_days, extra_specs)
    if not attributes:
        return spans
    # Both sides are already partitioned by customer, so this join needs no shuffle.
    return spans.join(
        get_latest_attributes(transactions, attributes), "customer_id", "left"
    )


def build_scoring_features(
    transactions: DataFrame, snapshots: Snapshots, recipe: Recipe = Recipe()
) -> DataFrame:
    """Return the model features for every customer with history at each snapshot."""
    calendar = Calendar(snapshots)
    spans = _build_feature_spans(transactions, calendar, recipe)
    return build_scored_panel(spans, calendar).select(*PANEL_KEY, *recipe.features)


def _build_labelled_spans(
    transactions: DataFrame, calendar: Calendar, recipe: Recipe
) -> DataFrame:
    outcome_spec = build_outcome_tally(calendar, recipe.horizon_days)
    spans = _build_feature_spans(transactions, calendar, recipe, [outcome_spec])
    return with_outcomes(spans, recipe.min_spend)


def build_outcome_panel(
    transactions: DataFrame,
    snapshots: Snapshots,
    recipe: Recipe = Recipe(),
    scores: bool = True,
) -> DataFrame:
    """Return `training_table` with its intermediate columns: RFM scores and totals in exact units."""
    calendar = Calendar(snapshots)
    labelled_spans = _build_labelled_spans(transactions, calendar, recipe)
    return (
        build_scored_panel(labelled_spans, calendar)
        if scores
        else build_measure_panel(labelled_spans, calendar)
    )


def training_table(
    transactions: DataFrame,
    snapshots: Snapshots,
    recipe: Recipe = Recipe(),
    scores: bool = True,
) -> DataFrame:
    """Return the features from `build_scoring_features` with the outcome labels for each snapshot.

    History and outcomes are aggregated in a single pass. Setting `scores=False` omits
    `rfm_score_int` and skips the ranking it requires.
    """
    feature_cols = [
        name for name in recipe.features if scores or name != "rfm_score_int"
    ]
    panel = build_outcome_panel(transactions, snapshots, recipe, scores)
    return panel.select(*PANEL_KEY, *feature_cols, *OUTCOME_COLUMNS)


def build_reusable_training_table(
    transactions: DataFrame, snapshots: Snapshots, recipe: Recipe = Recipe()
) -> DataFrame:
    """Return the rows of `training_table`, optimized for repeated reads such as model fitting.

    Transactions are aggregated and ranked once, during this call. Only the spans and quintile
    boundaries are materialized, and each pass derives just the rows and columns it needs from them.
    """
    calendar = Calendar(snapshots)
    spans = _build_labelled_spans(transactions, calendar, recipe)
    panel = build_scored_panel(
        spans.drop(*_INTERMEDIATE_TOTALS), calendar, reusable=True
    )
    return panel.select(*PANEL_KEY, *recipe.features, *OUTCOME_COLUMNS)


def build_customer_profiles(
    transactions: DataFrame, snapshot: DateLike, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Return one row per customer with RFM measures, segment, demographics and purchase descriptors."""
    calendar = Calendar([snapshot])
    descriptor_modes = compute_descriptor_modes(transactions, calendar).drop(
        "snapshot_date"
    )
    spans = _build_feature_spans(transactions, calendar, Recipe(attributes=attributes))
    spans = spans.join(descriptor_modes, "customer_id", "left")
    return assign_segments(build_scored_panel(spans, calendar)).select(
        *PANEL_KEY, *MEASURES, "rfm_score", "segment", *attributes, *DESCRIPTORS
    )
