"""Score bands for segmenting customers by model score."""

import json
from dataclasses import asdict, dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, isnan, when

from cohortkit.functions.columns import array_literal, count_below
from cohortkit.sources.files import Location


@dataclass(frozen=True)
class ScoreBands:
    """Named bands defined by ascending edges. A score equal to an edge falls in the lower band."""

    edges: tuple[float, ...] = (0.11, 0.12)
    names: tuple[str, ...] = ("Low", "Medium", "High")

    def __post_init__(self):
        if any(lower >= upper for lower, upper in pairwise(self.edges)):
            raise ValueError(f"Band edges must ascend, got {self.edges}")
        if not len(set(self.names)) == len(self.names) == len(self.edges) + 1:
            raise ValueError(
                f"{len(self.edges) + 1} distinct names are needed, got {self.names}"
            )

    def assign(self, df: DataFrame, score_col: str = "score") -> DataFrame:
        """Add `band_no` (1-based) and `band`. Both are null where the score is null or NaN."""
        score = col(score_col)
        band_index = when(
            score.isNotNull() & ~isnan(score), count_below(score, self.edges)
        )
        band_name = get(array_literal(self.names, "string"), band_index)
        return df.withColumns({"band_no": band_index + 1, "band": band_name})

    def save(self, spark: SparkSession, path: str) -> None:
        Location(spark, path).create_text(json.dumps(asdict(self)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ScoreBands":
        config = json.loads(Location(spark, path).require("Band edges").read_text())
        return cls(tuple(config["edges"]), tuple(config["names"]))
