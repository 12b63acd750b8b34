import csv
import io
import math
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, transform

from cohortkit.functions import parsing
from cohortkit.functions.columns import count_below, finite
from cohortkit.functions.dates import as_date, ceil_day, elapsed_days, moment
from cohortkit.functions.formatting import money_text, percent_text
from cohortkit.functions.money import to_amount, to_units, sum_units
from tests.support import make_df


def evaluate(spark, values, data_type, column_fn):
    df = make_df(spark, enumerate(values), f"n int, value {data_type}")
    return [row[1] for row in sorted(df.select("n", column_fn(col("value"))).collect())]


def assert_parses(spark, parser, cases):
    assert dict(zip(cases, evaluate(spark, cases, "string", parser))) == cases


def test_parse_integer_requires_ascii_digits_within_range(spark):
    cases = {"007": 7, "-0": 0, "2147483647": 2**31 - 1, "-2147483648": -(2**31)}
    cases |= dict.fromkeys(
        ["2147483648", "+1", " 1", "1.0", "1\n", "\u0661", "", "-", None]
    )
    assert_parses(spark, lambda text: parsing.parse_integer(text, "int"), cases)


def test_parse_plain_decimal(spark):
    cases = {"12": 12.0, "-0.50": -0.5} | dict.fromkeys(
        ["1.", ".5", "1e3", "1,5", "9" * 400]
    )
    assert_parses(spark, parsing.parse_plain_decimal, cases)


def test_parse_number_accepts_lenient_formats(spark):
    cases = {" 12 ": 12.0, "+.5": 0.5, "5.": 5.0, "-1E-2": -0.01, "007": 7.0}
    cases |= dict.fromkeys(
        ["NaN", "inf", "1,204", "1e999", "1d", "0x10", "\t1", ".", "", None]
    )
    assert_parses(spark, parsing.parse_number, cases)


def test_parse_iso_date(spark):
    cases = {"2024-02-29": date(2024, 2, 29)}
    cases |= dict.fromkeys(
        ["2023-02-29", "2024-2-9", "2024-02-29 ", "0000-01-01", "20240229"]
    )
    assert_parses(spark, parsing.parse_iso_date, cases)


def test_parse_time_preserves_wall_clock_time_in_dst_gap(spark):
    cases = {
        "03-10-2024 02:30:00": datetime(2024, 3, 10, 2, 30),
        "12-31-9999 23:59:59": datetime(9999, 12, 31, 23, 59, 59),
        "10-10-1582 00:00:01": datetime(1582, 10, 10, 0, 0, 1),
    }
    cases |= dict.fromkeys(
        [
            "02-30-2024 00:00:00",
            "01-01-2024 24:00:00",
            "1-01-2024 00:00:00",
            "01-01-2024",
            "",
        ]
        + ["01-01-2024 00:00:00 ", "01-01-+12024 00:00:00", "01-01-2024 00:00:60"]
    )
    assert_parses(
        spark, lambda text: parsing.parse_time(text, "MM-dd-yyyy HH:mm:ss"), cases
    )


def split(line):
    return transform(parsing.split_csv_record(line), parsing.unquote_csv_field)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.text(' ,"\\a\U0001f6d2', max_size=5), min_size=2), min_size=20)
)
def test_csv_split_round_trips_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    expected = [[field or None for field in record] for record in records]
    assert evaluate(spark, buffer.getvalue().splitlines(), "string", split) == expected


def test_csv_split_rejects_malformed_quoting_and_accepts_long_fields(spark):
    long_field = 'ab""' * 50_000
    lines = ['"a', 'a"b,c', '"a"b,c', '"a" ,c', f'"{long_field}",x']
    assert evaluate(spark, lines, "string", split) == [None] * 4 + [
        ['ab"' * 50_000, "x"]
    ]


def test_money_sums_with_decimal_precision(spark):
    df = make_df(
        spark, zip([0.1, 0.2, -0.3, None, math.inf, 1e11, 1e-4, -1e11]), "x double"
    )
    total = to_amount(sum_units(to_units("x")))
    assert df.agg(total).first()[0] == 0.0001
    assert df.filter("false").agg(total).first()[0] == 0.0


def test_sum_units_does_not_overflow_int64(spark):
    assert spark.range(100).agg(sum_units(to_units(lit(9e14)))).first()[0] == 9 * 10**20


def test_formatting_rounds_by_binary_value(spark):
    values = [2.675, 0.125, 0.375, 0.005, -1234.5, 1e15]
    assert evaluate(spark, values, "double", money_text) == [
        f"R {x:,.2f}" for x in values
    ]
    assert evaluate(spark, [1234.5, None], "double", percent_text) == ["1234.50%", None]


def test_elapsed_days_ignore_daylight_saving(spark):
    starts = [datetime(2024, 3, 10, 2, 30), datetime(2024, 3, 10, 2, 31)]
    end = moment("2024-03-11 02:30")
    assert evaluate(
        spark, starts, "timestamp_ntz", lambda start: elapsed_days(start, end)
    ) == [1, 0]


def test_ceil_day(spark):
    timestamps = [datetime(1969, 12, 31), datetime(1969, 12, 31, microsecond=1)]
    expected = [date(1969, 12, 31), date(1970, 1, 1)]
    assert evaluate(spark, timestamps, "timestamp_ntz", ceil_day) == expected


def test_as_date_rejects_time_of_day():
    with pytest.raises(ValueError, match="time of day"):
        as_date("2024-01-01 12:00")


def test_count_below_is_strict(spark):
    counts = evaluate(
        spark, [0, 1, 2, 3, 4, 6], "int", lambda x: count_below(x, [1, 3, 5])
    )
    assert counts == [0, 0, 1, 1, 2, 3]


def test_finite(spark):
    values = [1.5, math.nan, math.inf, -math.inf, None]
    assert evaluate(spark, values, "double", finite) == [1.5, None, None, None, None]
