"""End-to-end tests of the CLI jobs, starting from CSV files with point-of-sale column headers."""

from datetime import date

import pytest

from cohortkit.cli import main
from cohortkit.operators.features import Recipe
from cohortkit.queries import segments
from cohortkit.sources.csv_files import export_csv
from cohortkit.sources.deliveries import purchase_schema
from cohortkit.sources.retail import read_table
from cohortkit.sources.stored import SnapshotTable, StoredTable
from tests.support import assert_matches_sql, data_dir

POS_COLUMN_ARGS = [
    *("--customer-id", "CustomerID", "--transaction-id", "TransactionID"),
    *("--transaction-date", "PurchaseDate", "--amount", "TotalAmount"),
]


@pytest.fixture(scope="module")
def csv_source(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("cli") / "csv")
    purchases_df = read_table(spark, data_dir("sf0.001"), "purchases")
    export_csv(purchases_df.toDF(*[field.header for field in purchase_schema()]), path)
    return [path, "--format", "csv", *POS_COLUMN_ARGS]


def test_ingest_describe_segment_and_churn(spark, csv_source, tmp_path, capsys):
    main(["ingest", csv_source[0], "--output", f"{tmp_path}/loaded"])
    source_args = [f"{tmp_path}/loaded", "--format", "ingested"]
    main(["describe", *source_args])
    row_count = read_table(spark, data_dir("sf0.001"), "purchases").count()
    assert str(row_count) in capsys.readouterr().out

    main(
        [
            "segment",
            *source_args,
            "--snapshot",
            "2023-07-31",
            "--output",
            f"{tmp_path}/segments",
        ]
    )
    expected_sql = f"SELECT * EXCLUDE (recency, frequency, monetary) FROM ({segments.RFM_SEGMENTS_SQL})"
    segments_df = SnapshotTable(spark, f"{tmp_path}/segments").read()
    assert_matches_sql(segments_df, expected_sql, data_dir("sf0.001"))

    main(
        [
            "churn-features",
            *source_args,
            "--recent-days",
            "7",
            "--output",
            f"{tmp_path}/churn",
        ]
    )
    assert "spend_last_7d" in StoredTable(spark, f"{tmp_path}/churn").read().columns


def test_reads_exported_csv_with_multiline_fields(spark, tmp_path, capsys):
    payments_df = read_table(spark, data_dir("sf0.001"), "channel_transactions")
    export_csv(payments_df.fillna("two\nlines", ["store"]), f"{tmp_path}/export")
    column_args = [
        "--amount",
        "transaction_amount",
        "--date-format",
        "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    ]
    main(["describe", f"{tmp_path}/export", "--format", "csv", *column_args])
    assert str(payments_df.count()) in capsys.readouterr().out
