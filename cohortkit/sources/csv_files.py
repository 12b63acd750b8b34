"""Transaction loading and export for well-formed CSV files with a header.

For files with inconsistent headers or malformed lines, see `deliveries`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType, TimestampNTZType

from cohortkit.operators.transactions import Roles, apply_column_mapping
from cohortkit.sources.files import Location

# RFC 4180: a header line, and quotes doubled inside quoted fields.
_CSV_OPTIONS = {"header": True, "escape": '"', "encoding": "UTF-8"}
_EXPORT_FILE_GLOB = "{part-*.csv,_SUCCESS,_temporary}"
# Multiline CSV files are not splittable (one task per file), so cap the size of exported files.
_ROWS_PER_FILE = 2_000_000


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None, **options
) -> DataFrame:
    """Read a CSV file or directory, failing on malformed lines. Infers `schema` if omitted.

    Extra `options` are passed to Spark's reader. Quoted fields may contain line breaks, so each
    file is read by one task. If none do, pass `multiLine=False` to make large files splittable.
    """
    Location(spark, path).require("CSV input")
    reader = spark.read.options(
        **_CSV_OPTIONS, mode="FAILFAST", enforceSchema=False, multiLine=True
    )
    return reader.options(**options).csv(
        path, schema=schema, inferSchema=schema is None
    )


def load_transactions(
    spark: SparkSession,
    path: str,
    column_mapping: Roles,
    schema: StructType | str | None = None,
    **options,
) -> DataFrame:
    """Read CSV files and apply `column_mapping` to produce the columns that operators expect.

    Without a `schema`, types are inferred in an extra pass. The date is then read as a string and
    parsed strictly, since inference would accept other formats and apply the session time zone.
    The customer ID is also read as a string so that `007` and `7` remain distinct customers.
    """
    if schema is None:
        string_cols = {
            column_mapping.transaction_date.lower(),
            column_mapping.customer_id.lower(),
        }
        schema = StructType()
        for field in read_csv(spark, path, **options).schema:
            schema.add(
                field.name,
                "string" if field.name.lower() in string_cols else field.dataType,
            )
    return apply_column_mapping(
        read_csv(spark, path, schema, **options), column_mapping
    )


def export_csv(df: DataFrame, path: str, replace: bool = False) -> None:
    """Write `df` as a directory of CSV files that round-trips through `read_export`.

    Only empty strings are lost: like nulls, they are written as empty fields. With `replace`, a
    previous export is overwritten; a directory with any other content is always rejected.
    """
    output_dir = Location(df.sparkSession, path)
    if output_dir.exists():
        if output_dir.is_file() or output_dir.names() != output_dir.names(
            _EXPORT_FILE_GLOB
        ):
            raise FileExistsError(
                f"{path} holds something other than an earlier CSV export"
            )
        if not replace:
            raise FileExistsError(f"{path} already exists; ask to replace it")

    # Cast timestamps to strings so that fractional seconds are written only when present.
    timestamp_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, TimestampNTZType)
    ]
    output_df = df.withColumns(
        {name: col(name).cast("string") for name in timestamp_cols}
    )
    output_df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE).csv(
        path,
        mode="overwrite" if replace else "errorifexists",
        lineSep="\n",
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_export(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a directory written by `export_csv`."""
    return read_csv(spark, path, schema, lineSep="\n")
