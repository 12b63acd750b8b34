"""Train a churn classifier on the churn features and score customers with it."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cohortkit.functions.dates import DateLike, as_date, moment
from cohortkit.modeling.classifier import (
    Classifier,
    Settings,
    TrainingLimits,
    TrainingSet,
)
from cohortkit.operators.churn import KEY_COLUMNS, churn_features, get_feature_names
from cohortkit.operators.labels import HORIZON_DAYS, build_repurchase_labels
from cohortkit.sources.scratch import materialize


def train_churn_model(
    transactions: DataFrame,
    training_cutoff: DateLike,
    scoring_cutoff: DateLike,
    horizon_days: int = HORIZON_DAYS,
    settings: Settings = Settings("linear", l2_penalty=0.01),
    max_rounds: int = 1_000,
    limits: TrainingLimits = TrainingLimits(),
) -> tuple[Classifier, DataFrame]:
    """Train a churn model at `training_cutoff` and score customers at `scoring_cutoff`.

    A customer has churned if no transaction follows within `horizon_days`. The linear fit runs
    until it converges, and warns if it reaches `max_rounds` first. Returns the model and the
    features at `scoring_cutoff`, with the `churned` label and the predicted `churn_score`.
    """
    cutoffs = [as_date(training_cutoff), as_date(scoring_cutoff)]
    if cutoffs[0] + timedelta(horizon_days) > cutoffs[1]:
        raise ValueError("The training outcomes must be complete by the scoring cutoff")

    labels = build_repurchase_labels(transactions, cutoffs, horizon_days).selectExpr(
        "customer_id", "snapshot_date AS cutoff", "1 - target AS churned"
    )
    labeled_df = materialize(
        churn_features(transactions, cutoffs).join(labels, list(KEY_COLUMNS))
    )
    training_df, scoring_df = (
        labeled_df.filter(col("cutoff") == moment(cutoff)) for cutoff in cutoffs
    )
    training_set = TrainingSet(
        training_df, get_feature_names(), "churned", limits=limits
    )
    classifier = training_set.fit(settings, max_rounds)
    return classifier, classifier.score(scoring_df).withColumnRenamed(
        "score", "churn_score"
    )
