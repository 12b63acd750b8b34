"""Read corpus tables from `<data_dir>/<name>.parquet` and split their labels into folds."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table by name.

    The tables are `documents`, `benchmark` (`item_id`, `text`) and `labels` (`doc_id`, `quality`,
    `toxic`).
    """
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


@dataclass(frozen=True)
class Holdout:
    """The fold excluded from training: documents where `crc32(doc_id) % folds == fold`."""

    folds: int
    fold: int

    def contains(self) -> Column:
        """Return the holdout predicate. It is false for null ids, which cannot match a label."""
        checksum = crc32(col("doc_id").cast("string").cast("binary"))
        return (checksum % self.folds).eqNullSafe(self.fold)

    def training_labels(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return read_corpus_table(spark, data_dir, "labels").filter(~self.contains())
