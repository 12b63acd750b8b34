from collections import Counter
from dataclasses import replace
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from cohortkit.operators import skew
from cohortkit.operators.transactions import Roles
from cohortkit.plans import ingestion
from cohortkit.session import session_setting, get_shared_dir
from cohortkit.sources import csv_files, deliveries, scratch
from cohortkit.sources.files import Location
from cohortkit.sources.stored import StoredTable
from tests.support import collect_by_key, make_df, rows_of, override_group_row_limit
from tests.till_files import EXPECTED_ACCEPTED_ROWS, FILES, HEADER, land


def test_ingestion_accepts_or_quarantines_lines_and_is_idempotent(spark, tmp_path):
    landing_dir = land(tmp_path / "land ing", FILES)
    for _ in range(2):
        loaded = ingestion.ingest_purchase_files(
            spark, landing_dir, str(tmp_path / "table")
        )
        assert rows_of(loaded.accepted()) == EXPECTED_ACCEPTED_ROWS
    plain_lines = FILES["plain.csv"]
    assert rows_of(loaded.quarantined()) == Counter(
        [("plain.csv", line, "bad_shape") for line in plain_lines[5:7]]
        + [("plain.csv", line, "bad_date") for line in plain_lines[7:9]]
        + [("plain.csv", plain_lines[9], "bad_number")]
        + [
            (name, FILES[name][1], "bad_header")
            for name in ("no_amount.csv", "twice.csv")
        ]
    )


def test_ingested_files_are_tracked_by_full_path(spark, tmp_path):
    files = {
        f"{month}/till.csv": [HEADER, f"1,{month},2024-01-05,1"]
        for month in ("jan", "feb")
    }
    landing_dir = land(tmp_path / "landing", files)
    for subpath in ("/jan", "/feb/", "", "/jan/till.csv"):
        loaded = ingestion.ingest_purchase_files(
            spark, landing_dir + subpath, f"{tmp_path}/table"
        )
        expected = {("jan",): 1} if subpath == "/jan" else {("jan",): 1, ("feb",): 1}
        assert rows_of(loaded.accepted().select("customer_id")) == expected


def test_headerless_file_is_fully_quarantined(spark, tmp_path):
    lines = ["1,ann,2024-01-05,10.50", "2,bob,2024-01-06,11.50"]
    files = {"bare.csv": lines, "marked.csv": [f"\ufeff{HEADER}", lines[0]]}
    landing_dir = land(tmp_path / "landing", files)
    loaded = ingestion.ingest_purchase_files(spark, landing_dir, f"{tmp_path}/table")
    assert collect_by_key(loaded.quarantined(), "raw_line", "reason") == dict.fromkeys(
        lines, "bad_header"
    )
    assert collect_by_key(loaded.accepted(), "file_name", "transaction_id") == {
        "marked.csv": 1
    }


def test_audit_counts_each_line_under_first_validation_error(spark):
    rows = [
        (name, *line) for name, lines in FILES.items() for line in enumerate(lines, 1)
    ]
    rows += [("blank_first.csv", 1, ""), ("blank_first.csv", 2, HEADER)]
    lines_df = make_df(spark, rows, "file_name string, line_no bigint, raw_line string")
    audit_df = deliveries.audit_lines(lines_df, deliveries.purchase_schema())
    assert collect_by_key(audit_df, *audit_df.columns) == {
        "plain.csv": (True, 8, 0, 2, 2, 1, 3, False),
        "sub folder/a+b 100%.csv": (True, 1, 0, 0, 0, 0, 1, True),
        "no_amount.csv": (False, 1, 1, 0, 0, 0, 0, False),
        "twice.csv": (False, 1, 1, 0, 0, 0, 0, False),
        "blank_first.csv": (False, 1, 1, 0, 0, 0, 0, False),
        "header_only.csv": (True, 0, 0, 0, 0, 0, 0, True),
    }


def test_ingests_split_file_with_custom_mapping_without_broadcasting_headers(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    lines = [
        "No,Card,Day,Paid",
        *(
            f"{transaction_id},Card holder,2024-01-01,1"
            for transaction_id in range(600)
        ),
    ]
    land(tmp_path, {"big.csv": lines + lines[:1] * 2})
    with session_setting(
        spark, "spark.sql.files.maxPartitionBytes", 2_000
    ), override_group_row_limit(spark):
        loaded = ingestion.ingest_purchase_files(
            spark,
            f"{tmp_path}/big.csv",
            f"{tmp_path}/table",
            Roles("Card", "No", "Day", "Paid"),
        )
    accepted = collect_by_key(loaded.accepted(), "transaction_id", "file_name")
    assert accepted == dict.fromkeys(range(600), "big.csv")
    assert rows_of(loaded.quarantined()) == {("big.csv", lines[0], "bad_date"): 2}


def test_missing_path_error_includes_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        ingestion.ingest_purchase_files(
            spark, f"{tmp_path}/nowhere", f"{tmp_path}/table"
        )
    with pytest.raises(FileNotFoundError, match="nowhere"):
        csv_files.read_csv(spark, f"{tmp_path}/nowhere")


def test_well_formed_csv_loads_with_inferred_types(spark, tmp_path):
    path = land(
        tmp_path, {"t.csv": [f"{HEADER},Age", '1,"a ""b""",03-10-2024 02:30:00,2.5,40']}
    )
    column_mapping = replace(
        deliveries.POS_COLUMN_MAPPING, date_format="MM-dd-yyyy HH:mm:ss"
    )
    (row,) = csv_files.load_transactions(spark, path, column_mapping).collect()
    assert tuple(row) == (1, 'a "b"', datetime(2024, 3, 10, 2, 30), 2.5, 40)


def test_schema_inference_preserves_customer_ids_and_timestamps(spark, tmp_path):
    path = land(tmp_path, {"t.csv": [HEADER, "1,007,2024-03-10 02:30:00,2.5"]})
    column_mapping = replace(
        deliveries.POS_COLUMN_MAPPING, date_format="yyyy-MM-dd HH:mm:ss"
    )
    (row,) = csv_files.load_transactions(spark, path, column_mapping).collect()
    assert (row.customer_id, row.transaction_date) == (
        "007",
        datetime(2024, 3, 10, 2, 30),
    )


def test_csv_export_round_trips_all_values_except_empty_strings(spark, tmp_path):
    # Synthetic edge cases: strings that CSV writers and readers tend to corrupt.
    strings = [
        " a ",
        'q"q',
        '"',
        '""',
        "a,b",
        "x\ny",
        "x\r\ny",
        "x\ry",
        "\r",
        "\n",
        "b\\",
        '\\"',
    ]
    strings += [
        "#c",
        "\x00z",
        "\ufeffb",
        "\t",
        " ",
        "NULL",
        "\U0001f6d2",
        "é" * 70_000,
        None,
    ]
    timestamps = [
        datetime(2024, 3, 10, 2, 30),
        datetime(1, 1, 1, microsecond=120),
        None,
    ]
    rows = [
        (text, timestamps[i % 3], 1e7 + i / 10_000, text)
        for i, text in enumerate(strings)
    ]
    schema = "a string, at timestamp_ntz, amount double, z string"
    path = str(tmp_path / "export")

    csv_files.export_csv(make_df(spark, rows, schema).repartition(5), path)
    csv_files.export_csv(
        make_df(spark, [*rows, ("", None, None, "")], schema), path, replace=True
    )
    assert rows_of(csv_files.read_export(spark, path, schema)) == Counter(
        [*rows, (None,) * 4]
    )
    raw_csv = "".join(
        part_file.read_bytes().decode() for part_file in Path(path).glob("*.csv")
    )
    assert all(field in raw_csv for field in ['"q""q"', '"a,b"', '"x\ry"', '"x\r\ny"'])
    assert raw_csv.startswith("a,at,amount,z\n") and ",2024-03-10 02:30:00," in raw_csv


def test_csv_export_overwrites_only_previous_export_and_requires_replace(
    spark, tmp_path
):
    df = spark.range(1)
    path = str(tmp_path / "export")
    csv_files.export_csv(df, path)
    with pytest.raises(FileExistsError, match="already exists"):
        csv_files.export_csv(df, path)
    land(Path(path), {"notes.txt": ["keep me"]})
    with pytest.raises(FileExistsError, match="something other"):
        csv_files.export_csv(df, path, replace=True)
    assert (Path(path) / "notes.txt").exists()


def test_latest_profiles_order_by_timestamp_and_quarantine_unparseable_dates(
    spark, tmp_path
):
    rows = [
        (1, "a", "31.12.2023", 1),
        (2, "a", "01.01.2024", 2),
        (3, "a", "30.02.2024", 3),
    ]
    rows += [(4, "b", None, 4), (5, "b", "01.01.2030", 5), (6, "c", "", 6)]
    exports_df = make_df(
        spark, rows, "export_id int, customer_id string, recorded_at string, age int"
    )
    latest_df = ingestion.get_latest_profiles(
        exports_df, str(tmp_path), "dd.MM.yyyy", ["age"]
    )
    assert set(rows_of(latest_df)) == {("a", datetime(2024, 1, 1), 2), ("b", None, 4)}
    assert set(
        collect_by_key(StoredTable(spark, str(tmp_path)).read(), "export_id", "age")
    ) == {3, 6}


def test_scratch_tables_are_written_to_shared_dir(spark):
    file_path, *_ = scratch.materialize(spark.range(1)).inputFiles()
    assert get_shared_dir(spark).removeprefix("file:") in file_path


def test_scratch_scope_deletes_only_tables_created_in_scope(spark):
    outer_df = scratch.materialize(spark.range(1))
    with scratch.scratch_scope():
        scoped_file, *_ = scratch.materialize(spark.range(1)).inputFiles()
    assert outer_df.count() == 1 and not Location(spark, scoped_file).exists()


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
