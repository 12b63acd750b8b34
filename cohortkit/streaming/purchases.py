"""Streaming jobs that ingest purchase files and apply corrections to the purchase tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortkit.operators.transactions import Roles
from cohortkit.plans.ingestion import LoadedPurchases
from cohortkit.plans.maintenance import merge_corrections
from cohortkit.sources.deliveries import POS_COLUMN_MAPPING, read_lines
from cohortkit.sources.stored import StoredTable
from cohortkit.streaming.runner import StreamingTable, start, file_stream_options


def ingest_purchase_files(
    spark: SparkSession,
    landing_path: str,
    table_path: str,
    column_mapping: Roles = POS_COLUMN_MAPPING,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> StreamingTable:
    """Ingest each CSV file in the landing folder exactly once, using the batch load's rules.

    Malformed files and lines never fail the stream; see `LoadedPurchases.quarantined`.
    """
    lines_df = read_lines(
        spark, landing_path, stream=True, **file_stream_options(files_per_batch)
    )
    purchases = LoadedPurchases(spark, table_path, column_mapping).ensure()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        purchases.table.append(purchases.sort_lines(batch_df), batch_id)

    return StreamingTable(
        start(lines_df, purchases.table, process_batch, interval), purchases.accepted
    )


def apply_corrections(
    corrections: DataFrame, table: StoredTable, interval: str | None = None
) -> StreamingTable:
    """Apply a stream of possibly out-of-order corrections to a stored purchase table.

    The table tracks each transaction's latest change, so an older change that arrives after a
    void cannot restore the purchase, and the stream itself is stateless.
    """
    merge_batch = partial(merge_corrections, table)
    return StreamingTable(start(corrections, table, merge_batch, interval), table.read)
