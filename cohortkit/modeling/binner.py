"""Quantile binning with edges that are fitted once and reused, so bins are comparable over time."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from cohortkit.functions.columns import count_below, require_columns
from cohortkit.operators.quantiles import to_finite_double, compute_bin_edges
from cohortkit.operators.rfm import MEASURES
from cohortkit.sources.files import Location


@dataclass
class QuantileBinner:
    """Bins each of `measures` from 1 to `bins`. For `reversed_measures`, low values get high bins.

    Unlike quintile scores, bins depend only on the value, so equal values always share a bin.
    """

    bins: int = 5
    measures: Sequence[str] = MEASURES
    reversed_measures: Sequence[str] = ("recency",)
    edges: dict[str, list[float]] | None = None

    def __post_init__(self):
        if self.bins < 1:
            raise ValueError(f"At least one bin is needed, got {self.bins}")

    def fit(self, df: DataFrame) -> "QuantileBinner":
        """Compute at most `bins + 1` edges per measure, ignoring non-numeric values."""
        edge_rows = sorted(compute_bin_edges(df, self.measures, self.bins).collect())
        self.edges = {
            measure: [row.edge for row in edge_rows if row.measure == measure]
            for measure in self.measures
        }
        return self

    def transform(self, df: DataFrame) -> DataFrame:
        """Add `<measure>_bin`. Bins are right-closed, and the first also includes its left edge.

        The bin is null for a value that is non-numeric or outside the fitted range, and for a
        measure that was constant or empty at fit time.
        """
        if self.edges is None:
            raise ValueError("The binner has no edges yet: call fit() or load() first")
        require_columns(df, self.measures, "The binner")
        source_cols = {f"{measure}_bin": measure for measure in self.measures}
        cast_exprs = {
            name: to_finite_double(df, measure) for name, measure in source_cols.items()
        }
        bin_exprs = {
            name: self._bin(measure, col(name)) for name, measure in source_cols.items()
        }
        return df.withColumns(cast_exprs).withColumns(bin_exprs)

    def _bin(self, measure: str, value: Column) -> Column:
        edges = self.edges[measure]
        if len(edges) < 2:
            return lit(None).cast("int")
        bin_index = count_below(value, edges[1:-1])
        bin_number = (
            self.bins - bin_index
            if measure in self.reversed_measures
            else bin_index + 1
        )
        return when(value.between(edges[0], edges[-1]), bin_number)

    def save(self, spark: SparkSession, path: str) -> None:
        Location(spark, path).create_text(json.dumps(asdict(self)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QuantileBinner":
        return cls(**json.loads(Location(spark, path).require("Bin edges").read_text()))
