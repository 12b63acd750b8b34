"""Shared document classifier utilities: bounded training samples, an optimizer, and scoring."""

import io
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, octet_length, xxhash64

from cohortkit.llm.frames import materialize_and_cleanup, make_text_udf
from cohortkit.llm.ragged import to_binary_array
from cohortkit.operators.ranking import exclusive_cumsum
from cohortkit.sources.files import Location
from cohortkit.sources.scratch import scratch_scope

Weights = dict[str, np.ndarray]

_NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"


@dataclass(frozen=True)
class TrainingBudget:
    """Training limits. They apply only to the labelled sample; every document is still scored.

    Each class gets half of `max_rows` and of `max_bytes`. Sampled texts are never truncated.
    """

    max_rows: int = 6_000
    max_bytes: int = 24 << 20
    steps: int = 400
    batch_rows: int = 24
    seed: int = 0


@dataclass(frozen=True)
class TextClassifier:
    """Base class for binary neural text classifiers. Subclasses implement `logits`."""

    weights: Weights

    @classmethod
    def constant(cls, label: int) -> Self:
        """Return a constant predictor, used when the training sample is missing a class."""
        return cls({"constant": np.array(float(label))})

    def logits(self, texts: pa.Array) -> np.ndarray:
        raise NotImplementedError

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text, or 0 if the text is null or blank."""
        has_content = pc.match_substring_regex(
            to_binary_array(texts), _NON_WHITESPACE_PATTERN
        ).to_numpy(zero_copy_only=False)
        if "constant" in self.weights:
            return has_content * self.weights["constant"]
        return has_content * sigmoid(self.logits(texts).astype(np.float64))

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add `score`, computed solely from the full text, and `predicted` (0 or 1).

        Null or blank texts score 0. All rows are preserved, including duplicates and rows with a
        null id, and empty input produces empty output. Input columns pass through unless an output
        column of the same name overwrites them.
        """
        spark = docs.sparkSession
        broadcast_model = spark.sparkContext.broadcast(self)
        probability_udf = make_text_udf(
            spark,
            lambda texts: pa.array(broadcast_model.value.probabilities(texts)),
            "double",
        )
        scored = docs.withColumn("score", probability_udf("text"))
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the weights to a new `.npz` file."""
        buffer = io.BytesIO()
        np.savez_compressed(buffer, **self.weights)
        Location(spark, path).create_bytes(buffer.getvalue())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        content = Location(spark, path).require("The model").read_bytes()
        return cls(dict(np.load(io.BytesIO(content))))


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, budget: TrainingBudget
) -> tuple[pa.Array, np.ndarray]:
    """Sample texts and their binary labels from `label_col`, using a hash of `doc_id`.

    Blank texts, null ids, null labels and ids with conflicting labels are skipped. Duplicate ids
    are deduplicated by keeping the lexicographically greatest text. The sample is independent of
    partitioning and row order.
    """
    doc_labels = (
        labels.filter(col(label_col).cast("int").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg(col(label_col).cast("int")).alias("target"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sample_order = [xxhash64("doc_id", lit(budget.seed)), "doc_id"]
    with scratch_scope():
        doc_labels = materialize_and_cleanup(doc_labels)
        negatives, positives = (
            doc_labels.filter(col("target") == target)
            .orderBy(*sample_order)
            .limit(budget.max_rows // 2)
            for target in (0, 1)
        )
        text_bytes = octet_length("text")
        max_class_bytes = budget.max_bytes // 2
        texts = materialize_and_cleanup(
            docs.select("doc_id", "text")
            .join(broadcast(negatives.union(positives)), "doc_id")
            .groupBy("doc_id", "target")
            .agg(F.max("text").alias("text"))
            .filter(
                col("text").rlike(_NON_WHITESPACE_PATTERN)
                & (text_bytes <= max_class_bytes)
            )
        )
        cumulative_bytes = (
            exclusive_cumsum(text_bytes, ["target"], sample_order) + text_bytes
        ).alias("spent")
        within_budget = texts.select("doc_id", cumulative_bytes).filter(
            col("spent") <= max_class_bytes
        )
        sample = texts.join(broadcast(within_budget), "doc_id", "left_semi").toArrow()
    sample = sample.sort_by("doc_id")
    return to_binary_array(sample["text"]), sample["target"].to_numpy().astype(
        np.float32
    )


def iter_balanced_batches(
    targets: np.ndarray, budget: TrainingBudget, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, float]]:
    """Yield class-balanced row indices and a learning rate multiplier for each training step.

    The multiplier is 1 for the first half of training, then decays linearly towards 0.
    """
    class_indices = [np.flatnonzero(targets == target) for target in (0, 1)]
    for step in range(budget.steps):
        batch_indices = np.concatenate(
            [rng.choice(indices, budget.batch_rows // 2) for indices in class_indices]
        )
        yield batch_indices, min(1.0, 2 * (1 - step / budget.steps))


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def random_weights(rng: np.random.Generator, scale: float, *shape: int) -> np.ndarray:
    return rng.normal(0, scale, shape).astype(np.float32)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the weights in place."""

    _MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._moments: dict[str, tuple[np.ndarray, np.ndarray]] = {}

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments.get(name, (0.0, 0.0))
            first_moment = (
                self._MEAN_DECAY * first_moment + (1 - self._MEAN_DECAY) * gradient
            )
            second_moment = (
                self._SQUARE_DECAY * second_moment
                + (1 - self._SQUARE_DECAY) * gradient**2
            )
            self._moments[name] = first_moment, second_moment
            denominator = (
                np.sqrt(second_moment / (1 - self._SQUARE_DECAY**self._steps)) + 1e-8
            )
            self._weights[name] -= (
                learning_rate
                * first_moment
                / (1 - self._MEAN_DECAY**self._steps)
                / denominator
            )
