"""DataFrame helpers for the corpus operators: memory-bounded Arrow UDFs, row keys and joins."""

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, struct, transform, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

import cohortkit
from cohortkit.session import session_setting, get_shared_dir
from cohortkit.sources.files import TemporaryDirectory
from cohortkit.sources.scratch import materialize

SLICE_BYTES = 1 << 20
ROW_KEY = "row_key"

_BYTES_PER_ROW = 256
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@lru_cache(maxsize=1)
def ship_library(context: SparkContext) -> None:
    """Distribute this package to the Python workers once, so they do not need it installed."""
    package_dir = Path(cohortkit.__file__).parent
    if not package_dir.is_dir():
        return  # Running from an archive that `--py-files` has already distributed.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source_file in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source_file.relative_to(package_dir.parent).as_posix(),
                source_file.read_bytes(),
            )
    spark = SparkSession.active()
    zip_path = (
        TemporaryDirectory(spark, get_shared_dir(spark)) / "cohortkit-workers.zip"
    )
    zip_path.create_bytes(buffer.getvalue())
    context.addPyFile(zip_path.uri())


def compute_text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[slice]:
    """Split a text array into contiguous row slices of at most `slice_bytes` plus one row."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + _BYTES_PER_ROW
    )
    boundaries = (np.flatnonzero(np.diff(np.cumsum(sizes) // slice_bytes)) + 1).tolist()
    return [
        slice(start, end)
        for start, end in zip([0, *boundaries], [*boundaries, len(texts)])
    ]


def make_text_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Wrap a function of Arrow arrays as a UDF. Its first argument must be the text column.

    The function is called on one slice at a time to bound memory use and improve cache locality.
    """
    ship_library(spark.sparkContext)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_to_slices(*columns):
        slices = compute_text_slices(columns[0], slice_bytes)
        results = (
            func(*(column[row_slice] for column in columns)) for row_slice in slices
        )
        return pa.concat_arrays([result.cast(arrow_type) for result in results])

    # Mark as nondeterministic so the optimizer does not re-evaluate it for a filter on its result.
    return arrow_udf(apply_to_slices, spark_type).asNondeterministic()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields dicts of columns. Missing columns are null."""
    ship_library(df.sparkSession.sparkContext)
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_partition(batches):
        for result in func(batches):
            yield from conform_to_schema(result, arrow_schema).to_batches()

    return df.mapInArrow(process_partition, schema)


def slice_batches(
    batches: Iterator[pa.RecordBatch], slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split record batches to bound the size of the `text` column in each one."""
    for batch in batches:
        for row_slice in compute_text_slices(batch["text"], slice_bytes):
            yield batch[row_slice]


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def conform_to_schema(columns: dict, schema: pa.Schema) -> pa.Table:
    """Build an Arrow table that matches `schema` exactly, filling missing columns with nulls."""
    table = pa.table(columns)
    null_columns = {
        f.name: pa.nulls(len(table), f.type) for f in schema if f.name not in columns
    }
    return (
        pa.table({**dict(zip(columns, table)), **null_columns})
        .select(schema.names)
        .cast(schema)
    )


def materialize_and_cleanup(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Run `materialize` with small Arrow batches, then clean up the upstream shuffle files."""
    spark = df.sparkSession
    with (
        session_setting(spark, _SHUFFLE_CLEANUP_CONF, "true"),
        session_setting(spark, _ARROW_BATCH_BYTES_CONF, 7 * SLICE_BYTES),
    ):
        return materialize(df, compression)


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, however often `body` references it, even inside array functions."""
    return transform(array(value), body)[0]


def row_key(*extra_columns: Column | str) -> Column:
    """Build a composite key of `doc_id` and a content hash, since IDs may be null or duplicated."""
    content_hash = xxhash64("text", *extra_columns)
    return struct(
        col("doc_id").cast("long").alias("doc_id"), content_hash.alias("content")
    )


def make_temp_column_name(df: DataFrame) -> str:
    existing = {name.lower() for name in df.columns}
    return next(
        name
        for n in range(len(existing) + 1)
        if (name := f"_working_{n}") not in existing
    )


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add each field of a struct as a top-level column."""
    temp_column = make_temp_column_name(df)
    struct_df = df.withColumn(temp_column, struct_column)
    field_names = struct_df.schema[temp_column].dataType.names
    return struct_df.withColumns(
        {name: col(temp_column)[name] for name in field_names}
    ).drop(temp_column)


def join_on_row_key(
    df: DataFrame, key: Column, lookup_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join `df` on `key` to `lookup_df`, which must have at most one row per `ROW_KEY`."""
    temp_column = make_temp_column_name(df)
    keyed_df = df.withColumn(temp_column, key).drop(*lookup_df.drop(ROW_KEY).columns)
    return keyed_df.join(
        lookup_df.withColumnRenamed(ROW_KEY, temp_column), temp_column, how
    ).drop(temp_column)
