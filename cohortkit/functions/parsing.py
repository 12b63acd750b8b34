"""Strict string parsers that return null for invalid input and never raise.

Spark's built-in casts are lenient (they accept '2024-1-5', '1e3f' or ' 7'), so the format is
validated before casting.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    try_to_timestamp,
    unix_micros,
    when,
    year,
)

from cohortkit.functions.columns import finite

_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_PLAIN_DECIMAL_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?\z"
_NUMBER_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Possessive quantifiers keep matching linear and prevent stack overflows on long fields.
_CSV_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_CSV_RECORD_PATTERN = rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z"


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse ASCII digits with an optional minus sign. The value must fit in `data_type`."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def parse_plain_decimal(text: Column) -> Column:
    """Parse ASCII digits with an optional minus sign and an optional fractional part."""
    return when(text.rlike(_PLAIN_DECIMAL_PATTERN), finite(text.try_cast("double")))


def parse_number(text: Column) -> Column:
    """Parse a finite number, allowing leading and trailing spaces, a sign and an exponent."""
    return when(text.rlike(_NUMBER_PATTERN), finite(text.try_cast("double")))


def parse_iso_date(text: Column) -> Column:
    """Parse a valid date in strict yyyy-MM-dd format."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def parse_time(text: Column, time_format: str) -> Column:
    """Parse a valid `timestamp_ntz` using a Spark datetime pattern without a time zone.

    Spark's only non-raising parser returns zoned timestamps. Parsing as UTC and adding the elapsed
    time to the epoch recovers the wall-clock time, even in a DST gap of the session time zone.
    """
    instant = try_to_timestamp(concat(text, lit("|Z")), lit(f"{time_format}|X"))
    since_epoch = unix_micros(instant) * expr("INTERVAL 1 MICROSECOND")
    parsed = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch
    return when(year(parsed).between(1, 9999), parsed)


def split_csv_record(line: Column) -> Column:
    """Split an RFC 4180 record into fields, keeping quotes. Null if the quoting is malformed."""
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_CSV_FIELD_PATTERN}),")
    )
    has_no_quotes = ~line.contains('"')
    is_well_formed = line.rlike(_CSV_RECORD_PATTERN)
    return when(has_no_quotes, split(line, ",")).when(is_well_formed, quoted_fields)


def unquote_csv_field(field: Column) -> Column:
    """Unquote a field from `split_csv_record`. An empty field becomes null, quoted or not."""
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
