"""Ingest purchase files and profile exports, quarantining invalid records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from cohortkit.functions.parsing import parse_time
from cohortkit.operators.attributes import ATTRIBUTES, get_latest_attributes
from cohortkit.operators.transactions import Roles, apply_column_mapping
from cohortkit.sources.deliveries import (
    SOURCE_URI_COL,
    POS_COLUMN_MAPPING,
    parse_files,
    purchase_schema,
    read_lines,
)
from cohortkit.sources.scratch import scratch_scope
from cohortkit.sources.stored import StoredTable

PROFILE_TIME_FORMAT = "MM-dd-yyyy HH:mm:ss"


class LoadedPurchases:
    """Accepted purchases and quarantined lines, stored as two partitions of one table.

    Both are written in a single pass and commit, so every line lands in exactly one partition.
    """

    def __init__(
        self, spark: SparkSession, path: str, roles: Roles = POS_COLUMN_MAPPING
    ):
        self.table = StoredTable(
            spark, path, keys=[SOURCE_URI_COL], partition_by="status"
        )
        self._schema = purchase_schema(roles)

    def ensure(self) -> "LoadedPurchases":
        """Create an empty table if it does not exist."""
        fields_ddl = ", ".join(
            f"{field.name} {field.data_type}" for field in self._schema
        )
        columns_ddl = f"file_name string, {fields_ddl}, raw_line string, reason string, status string"
        self.table.ensure(StructType.fromDDL(f"{SOURCE_URI_COL} string, {columns_ddl}"))
        return self

    def sort_lines(self, lines: DataFrame, skip: DataFrame | None = None) -> DataFrame:
        """Parse lines into accepted or quarantined rows. Only quarantined rows keep `raw_line`."""
        is_rejected = col("reason").isNotNull()
        return parse_files(lines, self._schema, skip).withColumns(
            {
                "status": when(is_rejected, "quarantined").otherwise("accepted"),
                "raw_line": when(is_rejected, col("raw_line")),
            }
        )

    def accepted(self) -> DataFrame:
        return self.table.read("accepted").drop(
            SOURCE_URI_COL, "raw_line", "reason", "status"
        )

    def transactions(self) -> DataFrame:
        """Return the accepted purchases in the canonical transaction schema that operators read."""
        return apply_column_mapping(
            self.accepted(), Roles(transaction_date="purchase_date")
        )

    def quarantined(self) -> DataFrame:
        return self.table.read("quarantined").select("file_name", "raw_line", "reason")


@scratch_scope()
def ingest_purchase_files(
    spark: SparkSession,
    path: str,
    table_path: str,
    roles: Roles = POS_COLUMN_MAPPING,
    only_new: bool = False,
) -> LoadedPurchases:
    """Load the CSV files at `path`, using `roles` to map their headers to canonical columns.

    Files are keyed by full path, so reruns are idempotent: a previously loaded file has its rows
    replaced, or is skipped if `only_new` is set.
    """
    loaded = LoadedPurchases(spark, table_path, roles)
    lines = read_lines(spark, path)
    if only_new and loaded.table.exists():
        loaded.table.append(loaded.sort_lines(lines, skip=loaded.table.read()))
    else:
        loaded.table.upsert(loaded.sort_lines(lines))
    return loaded


def find_unparseable_profiles(
    exports: DataFrame, time_format: str = PROFILE_TIME_FORMAT
) -> DataFrame:
    """Return the exports whose `recorded_at` is non-null but cannot be parsed with `time_format`."""
    raw_time = col("recorded_at")
    return exports.filter(
        raw_time.isNotNull() & parse_time(raw_time, time_format).isNull()
    )


def get_latest_profiles(
    exports: DataFrame,
    quarantine_path: str,
    time_format: str = PROFILE_TIME_FORMAT,
    attributes: Sequence[str] = ATTRIBUTES,
) -> DataFrame:
    """Quarantine exports with an unparseable timestamp and return each customer's latest export."""
    quarantine = StoredTable(exports.sparkSession, quarantine_path)
    quarantine.replace(find_unparseable_profiles(exports, time_format))

    raw_time = col("recorded_at")
    parsed_time = parse_time(raw_time, time_format)
    valid_df = exports.filter(raw_time.isNull() | parsed_time.isNotNull()).withColumn(
        "recorded_at", parsed_time
    )
    return get_latest_attributes(
        valid_df, ["recorded_at", *attributes], "recorded_at", "export_id"
    )
