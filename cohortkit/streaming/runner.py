"""Helpers for writing a stream to a stored table with exactly-once semantics.

These jobs do not use watermarks, so late-arriving purchases are never dropped.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cohortkit.sources.files import Location
from cohortkit.sources.scratch import scratch_scope
from cohortkit.sources.stored import StoredTable


@dataclass(frozen=True)
class StreamingTable:
    """A streaming query and a function that reads its result as of the last committed batch."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read its result."""
        self.query.awaitTermination()
        return self.read()


def file_stream_options(files_per_batch: int | None) -> dict[str, str | int]:
    """Return the options for a file stream source.

    `maxFileAge` is raised because by default Spark skips files whose modification time is more
    than a week old on arrival.
    """
    rate_limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return {"maxFileAge": "36500d", **rate_limit}


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders using an explicit schema."""
    Location(spark, path).require("Stream folder")
    reader = spark.readStream.schema(schema).options(
        **file_stream_options(files_per_batch)
    )
    return reader.parquet(path, recursiveFileLookup=True)


def start(
    stream_df: DataFrame,
    table: StoredTable,
    process_batch: Callable[[DataFrame, int], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Start an update-mode query that calls `process_batch` on batches not yet in `table`.

    With a trigger `interval` such as '1 minute' the query runs until stopped; without one it
    processes the available data and terminates. The checkpoint is stored inside the table's folder
    so that the two stay in sync.
    """

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            # Consume the replayed batch anyway: Spark saves aggregation state only as it is read.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope():
            process_batch(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch_once)
        .option("checkpointLocation", f"{table.path}/stream")
        .trigger(**trigger)
        .start()
    )


def upsert_changes(
    aggregated_df: DataFrame, path: str, keys: list[str], interval: str | None = None
) -> StreamingTable:
    """Upsert a streaming aggregate into a stored table, writing only the keys that changed."""
    table = StoredTable(aggregated_df.sparkSession, path, keys).ensure(
        aggregated_df.schema
    )
    query = start(
        aggregated_df,
        table,
        lambda batch_df, batch_id: table.upsert(batch_df, batch_id=batch_id),
        interval,
    )
    return StreamingTable(query, table.read)
