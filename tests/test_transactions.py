import math
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException

from cohortkit.operators import transactions
from cohortkit.operators.transactions import Roles, apply_column_mapping
from cohortkit.session import session_setting
from tests.support import collect_by_key, make_df

ROLES = Roles("Who", "Receipt No.", "When", "Total")
SCHEMA = "Who string, `Receipt No.` int, When string, Total double, Note string"


def ids(df):
    return sorted(row.transaction_id for row in df.collect())


def test_column_mapping_renames_mapped_columns_and_keeps_others(spark):
    rows = [("a", 1, "2024-03-10", math.nan, "x"), (None, 2, None, 2.5, "y")]
    mapped_df = apply_column_mapping(make_df(spark, rows, SCHEMA), ROLES)
    assert mapped_df.columns == [
        "customer_id",
        "transaction_id",
        "transaction_date",
        "amount",
        "Note",
    ]
    assert collect_by_key(
        mapped_df, "transaction_id", "transaction_date", "amount"
    ) == {
        1: (datetime(2024, 3, 10), None),
        2: (None, 2.5),
    }


def test_unparseable_date_string_fails_job(spark):
    mapped_df = apply_column_mapping(
        make_df(spark, [("a", 1, "10/03/2024", 1.0, "")], SCHEMA), ROLES
    )
    with pytest.raises(PySparkException, match="does not match yyyy-MM-dd: 10/03/2024"):
        mapped_df.collect()


@pytest.mark.parametrize(
    ("roles", "error", "message"),
    [
        (Roles("Customer", "Receipt No.", "When", "Total"), ValueError, "Customer"),
        (Roles("Who", "Receipt No.", "When", "Note"), TypeError, "'Note' is string"),
        (Roles("Who", "Who", "When", "Total"), ValueError, "column of its own"),
    ],
)
def test_invalid_column_mapping_is_rejected(spark, roles, error, message):
    with pytest.raises(error, match=message):
        apply_column_mapping(make_df(spark, [], SCHEMA), roles)


def test_column_mapping_rejects_collision_with_existing_column(spark):
    with pytest.raises(ValueError, match="already exists"):
        apply_column_mapping(make_df(spark, [], f"{SCHEMA}, Amount double"), ROLES)


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo", "Pacific/Kiritimati"])
def test_union_sources_is_independent_of_session_time_zone(spark, zone):
    with session_setting(spark, "spark.sql.session.timeZone", zone):
        source_df = make_df(
            spark, [(7, 8, date(2017, 10, 15), 1.0)], "c int, t long, d date, x double"
        )
        unioned_df = transactions.union_sources(
            {"till": (source_df, Roles("c", "t", "d", "x"))}
        )
        assert tuple(unioned_df.first()) == (
            "till",
            "7",
            "8",
            datetime(2017, 10, 15),
            1.0,
        )


def test_time_window_boundaries(boundary):
    assert ids(boundary.filter(transactions.in_lookback("2024-03-01", 60))) == [2, 3, 5]
    assert ids(boundary.filter(transactions.in_lookback("2024-03-01"))) == [
        1,
        2,
        3,
        5,
        10,
    ]
    assert ids(boundary.filter(transactions.in_lookahead("2024-03-01", 28))) == [4, 7]
    assert ids(boundary.filter(transactions.in_lookahead("2024-03-01"))) == [4, 7, 8, 9]
    assert ids(transactions.filter_to_cutoff(boundary, "2024-03-01")) == [
        1,
        2,
        3,
        5,
        6,
        10,
    ]
    assert transactions.resolve_cutoff(boundary) == datetime(2024, 3, 30)


def test_profile_reports_row_counts_and_date_range(messy, messy_rows):
    timestamps = [row[2] for row in messy_rows if row[2]]
    invalid_row_count = sum(row[0] is None or row[2] is None for row in messy_rows)
    expected = (len(messy_rows), min(timestamps), max(timestamps), invalid_row_count)
    assert tuple(transactions.profile_transactions(messy).first()) == expected
