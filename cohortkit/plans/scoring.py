"""Score customers with a saved model, at one snapshot or as a historical backfill."""

from dataclasses import replace

from pyspark.sql import DataFrame

from cohortkit.modeling.bands import ScoreBands
from cohortkit.modeling.propensity import PropensityModel
from cohortkit.operators.features import build_scoring_features
from cohortkit.operators.rfm import PANEL_KEY
from cohortkit.operators.snapshots import Calendar, Snapshots
from cohortkit.sources.scratch import scratch_scope
from cohortkit.sources.stored import SnapshotTable


def score_customers(
    transactions: DataFrame,
    model: PropensityModel,
    snapshots: Snapshots,
    bands: ScoreBands | None = None,
) -> DataFrame:
    """Return encoded features, `score` and `band` for every customer with history at each snapshot.

    Nothing is refitted, and features use the same configuration that the model was trained with.
    `bands` overrides the band edges saved with the model.
    """
    features = build_scoring_features(
        transactions, snapshots, model.recipe_for(transactions)
    )
    return replace(model, bands=bands or model.bands).score(features)


@scratch_scope()
def backfill_scores(
    transactions: DataFrame, model: PropensityModel, path: str, snapshots: Snapshots
) -> SnapshotTable:
    """Write every customer's score and band at each snapshot, overwriting existing scores."""
    calendar = Calendar(snapshots)
    scores = score_customers(transactions, model, calendar).select(
        *PANEL_KEY, "score", "band"
    )
    return SnapshotTable(transactions.sparkSession, path).write(scores, calendar)
