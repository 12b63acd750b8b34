"""Target encoding: replace each category with its target mean, smoothed towards the global mean.

The sigmoid weighting follows Micci-Barreca (2001). MLlib's encoder uses a different weighting and
requires categories to be indexed on one machine first, so this encoding is stored as a DataFrame.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exp,
    explode,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import AtomicType, StringType

from cohortkit.functions.columns import array_literal, require_columns, get_column_type
from cohortkit.operators.skew import lookup_join
from cohortkit.sources.files import Location
from cohortkit.sources.scratch import materialize

# A category with MIN_ROWS rows gets a weight of 0.5; SMOOTHING controls how fast the weight grows.
MIN_ROWS = 20
SMOOTHING = 10.0


def get_categorical_features(df: DataFrame, features: Sequence[str]) -> list[str]:
    """Return the string columns in `features`. Reject nested types, such as tied-mode arrays."""
    require_columns(df, features, "The encoding")
    types = {name: get_column_type(df, name) for name in features}
    nested = [name for name in features if not isinstance(types[name], AtomicType)]
    if nested:
        raise TypeError(
            f"Features must hold one value per row, but {nested} hold lists or records"
        )
    return [name for name in features if isinstance(types[name], StringType)]


def compute_target_statistics(
    df: DataFrame,
    features: Sequence[str],
    label_col: str = "target",
    min_rows: int = MIN_ROWS,
    smoothing: float = SMOOTHING,
) -> DataFrame:
    """Compute `row_count`, `target_mean`, `prior` and `encoded` per string feature and category.

    Null is treated as its own category. All features are counted in one pass by grouping on
    category combinations, so only the aggregated rows are unpivoted rather than the full input.
    """
    categorical_cols = get_categorical_features(df, features)
    pairs = [
        struct(lit(name).alias("feature"), col(name).alias("category"))
        for name in categorical_cols
    ]
    pair_array = array(*pairs).cast("array<struct<feature string, category string>>")
    counts = materialize(
        df.filter(col(label_col).isNotNull())
        .groupBy(*dict.fromkeys(categorical_cols))
        .agg(count("*").alias("_rows"), F.sum(label_col).alias("_positives"))
        .select("_rows", "_positives", inline(pair_array))
        .groupBy("feature", "category")
        .agg(F.sum("_rows").alias("row_count"), F.sum("_positives").alias("positives"))
    )
    prior = counts.agg(F.sum("positives") / F.sum("row_count")).scalar()
    weight = 1 / (1 + exp((min_rows - col("row_count")) / smoothing))
    return (
        counts.withColumns(
            {"target_mean": col("positives") / col("row_count"), "prior": prior}
        )
        .withColumn(
            "encoded", weight * col("target_mean") + (1 - weight) * col("prior")
        )
        .drop("positives")
    )


class CategoryEncoding:
    """A target encoder backed by a table of `feature`, `level_kind`, `category` and `encoded`.

    In addition to its 'seen' categories, each feature has one 'unseen' fallback level, encoded as
    the prior, and may have one 'missing' level for nulls.
    """

    def __init__(self, levels: DataFrame):
        require_columns(
            levels, ["feature", "level_kind", "category", "encoded"], "An encoding"
        )
        self.levels = levels

    @classmethod
    def from_statistics(
        cls, statistics: DataFrame, features: Sequence[str]
    ) -> "CategoryEncoding":
        """Build from `compute_target_statistics` output. If empty, `features` encode to null."""
        level_kind = when(col("category").isNull(), "missing").otherwise("seen")
        observed = statistics.select(
            "feature", level_kind.alias("level_kind"), "category", "encoded"
        )
        unseen = statistics.agg(F.max("prior").alias("encoded")).select(
            explode(array_literal(features, "string")).alias("feature"),
            lit("unseen").alias("level_kind"),
            "encoded",
        )
        levels = observed.unionByName(unseen, allowMissingColumns=True).fillna(
            "", ["category"]
        )
        return cls(materialize(levels))

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], label_col: str = "target"
    ) -> "CategoryEncoding":
        """Fit an encoding for the string columns in `features`; numeric columns pass through."""
        categorical_cols = get_categorical_features(df, features)
        return cls.from_statistics(
            compute_target_statistics(df, categorical_cols, label_col), categorical_cols
        )

    @cached_property
    def _features(self) -> list[Row]:
        """One row per feature, with its level count and its missing and unseen fallback values."""
        fallbacks = [
            F.max(when(col("level_kind") == kind, col("encoded"))).alias(kind)
            for kind in ("missing", "unseen")
        ]
        summary = self.levels.groupBy("feature").agg(
            count("*").alias("levels"), *fallbacks
        )
        return sorted(summary.collect())

    @property
    def features(self) -> list[str]:
        return [row.feature for row in self._features]

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each categorical column with its encoded value. Categories must match exactly."""
        require_columns(df, self.features, "The encoding")
        encoded_df = df
        seen_levels = self.levels.filter(col("level_kind") == "seen")
        for feature, level_count, missing_value, unseen_value in self._features:
            feature_levels = seen_levels.filter(col("feature") == feature)
            lookup = feature_levels.select(
                col("category").alias(feature), col("encoded").alias("_seen")
            )
            null_fallback = when(col(feature).isNull(), lit(missing_value))
            encoded_df = (
                lookup_join(encoded_df, lookup, [feature], "left", level_count)
                .withColumn(
                    feature, coalesce("_seen", null_fallback, lit(unseen_value))
                )
                .drop("_seen")
            )
        return encoded_df.select(*df.columns)

    def save(self, path: str) -> None:
        self.levels.write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CategoryEncoding":
        return cls(
            spark.read.parquet(Location(spark, path).require("Category encoding").path)
        )
