"""Main valuation pipeline: estimate the value of each customer band from transactions and a model.

Future spend is too noisy to predict per customer, but is stable in aggregate. Customers are
therefore grouped into score bands, a saturating curve is fitted to each band's cumulative spend,
and the curve's asymptote is divided evenly among the band's customers.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, exp, expr, lit

from cohortkit.functions.dates import DateLike, TimeLike
from cohortkit.functions.money import to_amount, to_units, sum_units
from cohortkit.modeling.propensity import ModelStore, PropensityModel
from cohortkit.operators.curves import evaluate_curve, fit_curves
from cohortkit.operators.features import Recipe, build_reusable_training_table
from cohortkit.operators.segments import DEFAULT_SEGMENT, SEGMENT_RULES, rfm_segments
from cohortkit.operators.snapshots import Calendar, Snapshots
from cohortkit.operators.transactions import in_lookahead
from cohortkit.operators.vintages import (
    build_dense_curves,
    aggregate_first_repurchases,
    build_vintage_curves,
)
from cohortkit.plans.scoring import score_customers
from cohortkit.plans.training import train_propensity_model
from cohortkit.sources.scratch import materialize, scratch_scope
from cohortkit.sources.stored import StoredTable

log = logging.getLogger(__name__)


def materialize_band_members(
    transactions: DataFrame, model: PropensityModel, snapshot: DateLike
) -> DataFrame:
    """Materialize each customer's `score` and `band` at the snapshot for downstream reuse."""
    scored_df = score_customers(transactions, model, [snapshot])
    return materialize(scored_df.select("customer_id", "score", "band"))


def build_band_vintages(
    transactions: DataFrame,
    members: DataFrame,
    bands: Sequence[str],
    snapshot: DateLike,
    gap_fill: str = "carry",
) -> DataFrame:
    """Build vintage curves per band. Each customer must belong to exactly one of `bands`."""
    cohorts_df = members.select("customer_id", col("band").alias("segment"))
    return build_vintage_curves(
        transactions, cohorts_df, snapshot, bands, gap_fill, is_distinct=True
    )


@dataclass(frozen=True)
class Valuation:
    """Valuation result: band `members`, fitted `parameters` per band and weekly `curves`."""

    members: DataFrame
    parameters: DataFrame
    curves: DataFrame

    def customer_values(self, horizon_weeks: int = 56) -> DataFrame:
        """Return each customer's share of their band's lifetime and `horizon_weeks` forecast spend."""
        band_size = col("band_customers")
        last_week = col("points") - 1
        remaining_spend = col("a") * exp(-col("b") * last_week)
        horizon_spend = evaluate_curve(remaining_spend, week=lit(horizon_weeks))
        band_values_df = (
            self.members.groupBy("band")
            .agg(count("*").alias("band_customers"))
            .join(self.parameters, "band", "left")
            .select(
                "band",
                band_size,
                (col("a") / band_size).alias("lifetime_value"),
                (horizon_spend / band_size).alias(f"next_{horizon_weeks}_weeks"),
            )
        )
        customer_values_df = self.members.join(broadcast(band_values_df), "band")
        return customer_values_df.select("customer_id", *band_values_df.columns)


@scratch_scope()
def value_bands(
    transactions: DataFrame,
    members: DataFrame,
    bands: Sequence[str],
    snapshot: DateLike,
    path: str,
    gap_fill: str = "carry",
) -> Valuation:
    """Build and fit the spend curve of each band, regardless of how `band` was assigned.

    Writes the `parameters` and `curves` (actual and fitted values) tables under `path`.
    """
    spark = transactions.sparkSession
    vintages_df = build_band_vintages(transactions, members, bands, snapshot, gap_fill)
    actuals_df = vintages_df.withColumnRenamed("segment", "band")

    fits_df = fit_curves(actuals_df, ["band"])
    parameters_df = StoredTable(spark, f"{path}/parameters").replace(fits_df).read()
    fitted_values_df = actuals_df.join(parameters_df, "band").select(
        "band", "week_no", "cum_spend", evaluate_curve().alias("fitted"), "a", "b"
    )
    curves_df = StoredTable(spark, f"{path}/curves").replace(fitted_values_df).read()
    return Valuation(members, parameters_df, curves_df)


def value_segments(
    transactions: DataFrame,
    model: PropensityModel,
    snapshot: DateLike,
    path: str,
    gap_fill: str = "carry",
) -> Valuation:
    """Score customers at the snapshot and value the model's bands."""
    members = materialize_band_members(transactions, model, snapshot)
    return value_bands(
        transactions, members, model.bands.names, snapshot, path, gap_fill
    )


def value_rfm_segments(
    transactions: DataFrame, snapshot: DateLike, path: str
) -> Valuation:
    """Value customers without a model, using their RFM segments at the snapshot as bands."""
    segments_df = rfm_segments(transactions, [snapshot])
    members = materialize(
        segments_df.select("customer_id", col("segment").alias("band"))
    )
    segment_names = [*SEGMENT_RULES.values(), DEFAULT_SEGMENT]
    return value_bands(transactions, members, segment_names, snapshot, path)


def retrain_and_value(
    transactions: DataFrame,
    training_snapshots: Snapshots,
    snapshot: DateLike,
    path: str,
    recipe: Recipe = Recipe(),
    **tuning_params,
) -> DataFrame:
    """Train and publish a model, reload it, and value the bands it assigns at the snapshot.

    `path` is specific to one run. Training is skipped if it already holds a model with the same
    snapshots, feature config and tuning parameters, e.g. when resuming an interrupted run. Returns
    each customer's score, band and post-snapshot spend, with the band's curve parameters `a` and `b`.
    """
    store = ModelStore(transactions.sparkSession, f"{path}/model")
    settings = {
        "snapshots": Calendar(training_snapshots).dates,
        "recipe": recipe,
        **tuning_params,
    }
    if store.has_model(settings):
        log.info("Resuming with the model in %s", store.current_path())
    else:
        training_df = build_reusable_training_table(
            transactions, training_snapshots, recipe
        )
        train_propensity_model(
            training_df, store, settings, recipe=recipe, **tuning_params
        )
    valuation = value_segments(transactions, store.load(), snapshot, path)

    later_spend_df = (
        transactions.filter(in_lookahead(snapshot))
        .groupBy("customer_id")
        .agg(to_amount(sum_units(to_units("amount"))).alias("later_spend"))
    )
    return (
        valuation.members.join(later_spend_df, "customer_id", "left")
        .join(broadcast(valuation.parameters), "band", "left")
        .fillna(0.0, ["later_spend"])
        .select("customer_id", "score", "band", "later_spend", "a", "b")
    )


def fit_repurchase_curves(
    transactions: DataFrame, members: DataFrame, snapshot: TimeLike
) -> DataFrame:
    """Fit a curve per segment to the cumulative value of existing customers' first repurchases.

    Total spend often grows linearly, whereas first-repurchase spend must saturate and so fits well.
    """
    weekly_df = materialize(
        aggregate_first_repurchases(transactions, members, snapshot)
    )
    segment_totals_df = weekly_df.groupBy("segment").agg(
        F.sum("customers").alias("customers"),
        expr("sum(if(week_no IS NULL, 0, customers))").alias("repurchasers"),
        to_amount(F.sum("spend_units")).alias("total_spend"),
    )
    fits_df = fit_curves(
        materialize(build_dense_curves(weekly_df, segment_totals_df.select("segment"))),
        ["segment"],
    )
    return segment_totals_df.join(
        fits_df.select("segment", "a", "b"), "segment", "left"
    )
