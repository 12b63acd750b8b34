"""Compare customer segmentations by how accurately they forecast spend."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, unix_date, when

from cohortkit.functions.dates import moment
from cohortkit.functions.money import mean_amount, to_amount, sum_units
from cohortkit.modeling.propensity import PropensityModel
from cohortkit.operators.features import build_outcome_panel
from cohortkit.operators.segments import assign_segments
from cohortkit.operators.snapshots import Calendar, Snapshots


def compare_segmentations(
    transactions: DataFrame, model: PropensityModel, snapshots: Snapshots
) -> DataFrame:
    """Forecast each score band's and RFM segment's spend from its own cohort one horizon earlier.

    Returns one row per `segmentation`, snapshot and non-empty `segment`. `forecast_spend` is
    `customers` times the earlier cohort's spend per customer, or null if there is no such cohort.
    `error_share` is the weighted absolute percentage error (WAPE) per segmentation and snapshot:
    total absolute error divided by the total absolute `actual_spend` of segments with a forecast.
    Both segmentations share one panel, which is never shuffled.
    """
    feature_config = model.recipe_for(transactions)
    eval_calendar = Calendar(snapshots)
    horizon_days = feature_config.horizon_days
    calendar = Calendar(
        [*eval_calendar, *(day - timedelta(horizon_days) for day in eval_calendar)]
    )
    panel = model.score(
        assign_segments(build_outcome_panel(transactions, calendar, feature_config))
    )
    cohorts = (
        panel.withColumnsRenamed({"band": "score_band", "segment": "rfm_segment"})
        .groupBy("snapshot_date", "score_band", "rfm_segment")
        .agg(count("*").alias("customers"), sum_units("later_units").alias("units"))
        .unpivot(
            ["snapshot_date", "customers", "units"], None, "segmentation", "segment"
        )
        .groupBy("segmentation", "snapshot_date", "segment")
        .agg(F.sum("customers").alias("customers"), sum_units("units").alias("units"))
    )

    segment_window = Window.partitionBy("segmentation", "segment").orderBy(
        unix_date("snapshot_date")
    )
    lag_window = segment_window.rangeBetween(-horizon_days, -horizon_days)
    forecasts = cohorts.withColumns(
        {
            "actual_spend": to_amount("units"),
            "forecast_spend": col("customers")
            * F.max(mean_amount("units", "customers")).over(lag_window),
        }
    ).filter(col("snapshot_date").isin(*map(moment, eval_calendar)))

    actual = col("actual_spend")
    forecast = col("forecast_spend")
    snapshot_window = Window.partitionBy("segmentation", "snapshot_date")
    total_abs_error = F.sum(F.abs(forecast - actual)).over(snapshot_window)
    total_abs_actual = F.sum(when(forecast.isNotNull(), F.abs(actual))).over(
        snapshot_window
    )
    return forecasts.withColumn(
        "error_share", try_divide(total_abs_error, total_abs_actual)
    ).drop("units")
