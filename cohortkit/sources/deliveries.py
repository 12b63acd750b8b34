"""Strict parsing of CSV files delivered by point-of-sale (POS) systems.

Each file has its own header and column order, and any line may be malformed. Spark's CSV reader
applies one header to all files and silently repairs bad quoting. Files are therefore read as
text, which also keeps them splittable, and each line is parsed against its own file's header.
Multiline records are not supported.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_position,
    coalesce,
    col,
    count,
    expr,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    replace,
    size,
    substr,
    transform,
    url_decode,
    when,
)

from cohortkit.functions import parsing
from cohortkit.operators.skew import filter_by_keys, lookup_join
from cohortkit.operators.transactions import Roles
from cohortkit.sources.files import Location
from cohortkit.sources.scratch import materialize

ERROR_REASONS = ("bad_header", "bad_shape", "bad_date", "bad_number")

# Default POS header names for the four required transaction columns.
POS_COLUMN_MAPPING = Roles("CustomerID", "TransactionID", "PurchaseDate", "TotalAmount")

# The full URI identifies a file regardless of which directory it was loaded from.
SOURCE_URI_COL = "source_uri"

_REPEATS_PER_BATCH = 10_000
_BYTES_PER_NARROW_ROW = 100


@dataclass(frozen=True)
class Field:
    """A column in a declared file schema: its CSV header name, output name and data type."""

    header: str
    name: str
    data_type: str = "string"
    required: bool = False

    def parse(self, raw_value: Column) -> Column:
        match self.data_type:
            case "string":
                return raw_value
            case "date":
                return parsing.parse_iso_date(raw_value)
            case "double":
                return parsing.parse_plain_decimal(raw_value)
            case "int" | "bigint":
                return parsing.parse_integer(raw_value, self.data_type)
        raise ValueError(
            f"Field '{self.header}' has the unsupported type {self.data_type}"
        )


def purchase_schema(column_mapping: Roles = POS_COLUMN_MAPPING) -> tuple[Field, ...]:
    """Return the schema of a POS file. The four mapped columns are required."""
    return (
        Field(column_mapping.transaction_id, "transaction_id", "bigint", required=True),
        Field(column_mapping.customer_id, "customer_id", required=True),
        Field("ProductID", "product_id"),
        Field(column_mapping.transaction_date, "purchase_date", "date", required=True),
        Field("Quantity", "quantity", "int"),
        Field("PricePerUnit", "price_per_unit", "double"),
        Field("Age", "age", "int"),
        Field("Gender", "gender"),
        Field("Province", "province"),
        Field(column_mapping.amount, "amount", "double", required=True),
    )


def read_lines(
    spark: SparkSession, path: str, stream: bool = False, **options: str | int
) -> DataFrame:
    """Read raw lines from a file, or recursively from a directory, as input for `parse_files`.

    Following Spark's convention, files starting with '.' or '_' are treated as not ready.
    """
    source = Location(spark, path).require("Delivery path")
    base_dir = source.absolute_path()
    if source.is_file():
        base_dir = base_dir.rpartition("/")[0]
    reader = spark.readStream if stream else spark.read
    return (
        reader.options(recursiveFileLookup=True, **options)
        .text(path)
        .select(
            lit(f"{base_dir.rstrip('/')}/").alias("folder"),
            col("_metadata.file_path").alias("uri"),
            col("_metadata.file_block_start").alias("block_start"),
            col("value").alias("raw_line"),
        )
    )


def _relative_file_path() -> Column:
    """Return the file path relative to the delivery directory."""
    encoded_path = regexp_replace("uri", r"^[^:/]+:(//[^/]*)?", "")
    decoded_path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
    return substr(decoded_path, length("folder") + 1).alias("file_name")


def _find_headers(lines_df: DataFrame, schema: Sequence[Field]) -> DataFrame:
    """Return each file's URI, name and `header`. Only one line per file is shuffled.

    A first line with no known column name is not a header and is rejected with the other lines.
    """
    first_line = col("first_line")
    has_known_column = reduce(
        or_, (first_line.contains(field.header) for field in schema)
    )
    source_uri = regexp_replace("uri", "^([^:/]+):///", "$1:/").alias(SOURCE_URI_COL)
    return (
        lines_df.filter(col("block_start") == 0)
        .withColumn("row", monotonically_increasing_id())
        .groupBy("folder", "uri")
        .agg(min_by("raw_line", "row").alias("first_line"))
        .select(
            "uri",
            source_uri,
            _relative_file_path(),
            when(has_known_column, first_line).alias("header"),
        )
    )


def _join_headers(
    lines_df: DataFrame, headers_df: DataFrame, join_key: str
) -> DataFrame:
    """Join lines to headers, counting long headers as several rows towards the broadcast limit."""
    row_weight = 1 + coalesce(octet_length("header"), lit(0)) / _BYTES_PER_NARROW_ROW
    return lookup_join(
        lines_df,
        headers_df,
        [join_key],
        "inner",
        headers_df.agg(F.sum(row_weight)).first()[0] or 0,
    )


def _with_header_layout(headers_df: DataFrame, schema: Sequence[Field]) -> DataFrame:
    """Add each header's validity flag, column count and positions of the declared fields."""
    header_names = transform(
        parsing.split_csv_record(col("header")), parsing.unquote_csv_field
    )
    required_names = lit([field.header for field in schema if field.required])
    declared_names = lit([field.header for field in schema])
    has_required_names = size(array_except(required_names, "names")) == 0
    has_unique_names = size(array_distinct("names")) == size("names")
    positions = transform(
        declared_names, lambda name: array_position("names", name).cast("int") - 1
    )
    layout_cols = {
        "header_ok": col("names").isNotNull() & has_required_names & has_unique_names,
        "width": size("names"),
        "positions": positions,
    }
    return materialize(
        headers_df.withColumn("names", header_names)
        .withColumns(layout_cols)
        .drop("names")
    )


def _parse_lines(
    lines_df: DataFrame, schema: Sequence[Field], *file_columns: str
) -> DataFrame:
    """Parse lines joined to their header layout into typed columns and the first error `reason`."""
    raw_cols = {field.name: f"_{field.name}_text" for field in schema}
    split_df = lines_df.withColumn("fields", parsing.split_csv_record(col("raw_line")))
    extracted_df = split_df.withColumns(
        {
            raw_col: expr(f"get(fields, get(positions, {i}))")
            for i, raw_col in enumerate(raw_cols.values())
        }
    )
    typed_df = extracted_df.withColumns(
        {
            raw_col: parsing.unquote_csv_field(col(raw_col))
            for raw_col in raw_cols.values()
        }
    ).withColumns(
        {field.name: field.parse(col(raw_cols[field.name])) for field in schema}
    )

    def has_parse_error(*data_types: str) -> Column:
        conditions = [
            f"{raw_cols[field.name]} IS NOT NULL AND {field.name} IS NULL"
            for field in schema
            if field.data_type in data_types
        ]
        return expr(" OR ".join(["false", *conditions]))

    reason = (
        when(~col("header_ok"), "bad_header")
        .when(col("fields").isNull() | (size("fields") != col("width")), "bad_shape")
        .when(has_parse_error("date"), "bad_date")
        .when(has_parse_error("int", "bigint", "double"), "bad_number")
    )
    return typed_df.select(*file_columns, *raw_cols, "raw_line", reason.alias("reason"))


def _explode_repeated_headers(headers_df: DataFrame) -> DataFrame:
    """Emit one row per duplicate header line, exploding in batches to bound the array size."""
    batch_offsets_expr = f"explode(sequence(0L, repeats - 1, {_REPEATS_PER_BATCH}L))"
    duplicates_expr = f"explode(array_repeat(header, int(least(repeats - done, {_REPEATS_PER_BATCH}))))"
    return (
        headers_df.filter("repeats > 0")
        .selectExpr("*", f"{batch_offsets_expr} AS done")
        .selectExpr(*headers_df.columns, f"{duplicates_expr} AS raw_line")
    )


def parse_files(
    lines_df: DataFrame,
    schema: Sequence[Field],
    excluded_files_df: DataFrame | None = None,
) -> DataFrame:
    """Parse each non-empty data line from `read_lines`. `reason` is null for valid rows.

    Headers are extracted first, so data lines can be parsed without a shuffle.
    Files whose `SOURCE_URI_COL` value is in `excluded_files_df` are skipped.
    """
    headers_df = _find_headers(lines_df, schema)
    if excluded_files_df is not None:
        headers_df = filter_by_keys(
            headers_df, excluded_files_df, [SOURCE_URI_COL], "left_anti"
        )
    headers_df = _with_header_layout(headers_df, schema)
    non_empty_df = lines_df.filter(col("raw_line") != "").select("uri", "raw_line")
    joined_df = _join_headers(non_empty_df, headers_df, "uri")
    # There are no line numbers, so drop every line equal to the header and restore all but one.
    is_header = col("raw_line").eqNullSafe(col("header"))
    grouped_headers = joined_df.filter(is_header).groupBy(*headers_df.columns)
    repeat_counts_df = grouped_headers.agg((count("*") - 1).alias("repeats"))
    data_df = joined_df.filter(~is_header).unionByName(
        _explode_repeated_headers(repeat_counts_df).drop("repeats")
    )
    return _parse_lines(data_df, schema, SOURCE_URI_COL, "file_name")


def audit_lines(numbered_lines_df: DataFrame, schema: Sequence[Field]) -> DataFrame:
    """Report whether each file would pass a strict load, with data line counts by first error.

    The input is a landing table of `file_name`, `line_no` (1 for the header) and `raw_line`.
    """
    first_lines_df = numbered_lines_df.filter(col("line_no") == 1)
    headers_df = _with_header_layout(
        first_lines_df.selectExpr("file_name", "raw_line AS header"), schema
    )
    data_df = numbered_lines_df.filter((col("line_no") > 1) & (col("raw_line") != ""))
    parsed_df = _parse_lines(
        _join_headers(data_df, headers_df, "file_name"), schema, "file_name"
    )
    counts_by_file = (
        parsed_df.groupBy("file_name", "reason").count().groupBy("file_name")
    )

    def count_lines(reason: str | None) -> Column:
        return F.sum(when(col("reason").eqNullSafe(reason), col("count")))

    totals_df = counts_by_file.agg(
        F.sum("count").alias("data_lines"),
        *[
            count_lines(error_reason).alias(error_reason)
            for error_reason in ERROR_REASONS
        ],
        count_lines(None).alias("accepted"),
    )
    report_df = (
        headers_df.select("file_name", "header_ok")
        .join(totals_df, "file_name", "left")
        .fillna(0)
    )
    return report_df.withColumn("loadable", expr("header_ok AND accepted = data_lines"))
