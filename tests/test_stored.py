from collections import Counter
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, input_file_name

from cohortkit.operators.corrections import apply_changes, get_latest_changes
from cohortkit.operators.rfm import compute_rfm
from cohortkit.operators.snapshots import Calendar
from cohortkit.operators.transactions import Roles
from cohortkit.plans import maintenance, rescoring
from cohortkit.plans.segmentation import backfill_segments
from cohortkit.sources import stored
from cohortkit.sources.retail import SCHEMAS
from cohortkit.sources.stored import CommitLog, SnapshotTable, StoredTable
from tests.support import (
    assert_same_rows,
    collect_by_key,
    make_df,
    get_query_plan,
    rows_of,
    make_transactions,
)
from tests.till_files import HEADER, land

SCHEMA = "key int, value string"
JAN, FEB, MAR = (date(2024, month, 1) for month in (1, 2, 3))


@pytest.fixture
def corrections(spark):
    rows = [
        ("d", 10, None, None, 1, True),
        ("b", 2, "2023-11-01", 21.0, 2, False),
        ("a", 3, None, None, 3, True),
        ("a", 3, "2024-02-25", 61.0, 4, False),
        ("e", 11, "2024-01-15", 7.0, 5, False),
        ("x", 99, None, None, 6, True),
    ]
    return make_transactions(
        spark, rows + rows[:2], "change_id bigint, is_void boolean"
    )


def test_commit_log_finds_latest_version_for_any_log_length(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    for version in range(18):
        assert log.latest()["version"] == version
        log.commit(log.latest())
    with pytest.raises(FileExistsError):
        log.commit({"version": 3})


@pytest.mark.parametrize("broadcast_bytes", [0, stored.MAX_BROADCAST_BYTES])
def test_upsert_replaces_all_rows_with_matching_keys(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(stored, "MAX_BROADCAST_BYTES", broadcast_bytes)
    table = StoredTable(spark, str(tmp_path), ["key"])
    is_deleted = col("value").isNull()
    table.replace(
        make_df(spark, [(1, "a"), (1, "a"), (2, "b"), (2, "b"), (3, "c")], SCHEMA)
    )
    table.upsert(
        make_df(spark, [(2, "B"), (3, None), (4, "d"), (9, None)], SCHEMA),
        delete=is_deleted,
    )
    table.upsert(make_df(spark, [(3, "C"), (4, None)], SCHEMA), delete=is_deleted)
    table.append(make_df(spark, [(2, "again")], SCHEMA))
    expected = Counter([(1, "a"), (1, "a"), (2, "B"), (2, "again"), (3, "C")])
    assert rows_of(table.read()) == expected
    assert rows_of(table.compact().read()) == expected
    assert (
        len(table.unused_folders()) == len(list((tmp_path / "data").iterdir())) - 1 >= 4
    )


def test_large_upsert_rewrites_only_affected_files_and_reads_without_shuffle(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "MAX_BROADCAST_BYTES", 200)
    table = StoredTable(spark, str(tmp_path), ["key"])
    table.replace(spark.range(0, 400, 1, 4).selectExpr("id AS key", "'old' AS value"))
    original_files = set(table.read().inputFiles())
    expected = dict.fromkeys(range(400), "old")
    for unchanged_file_count, start_key in ((3, 10), (2, 90)):
        table.upsert(
            spark.range(start_key, start_key + 50).selectExpr(
                "id AS key", "string(id) AS value"
            )
        )
        expected |= {key: str(key) for key in range(start_key, start_key + 50)}
        assert collect_by_key(table.read(), "key", "value") == expected
        assert "Exchange" not in get_query_plan(table.read())
        active_files = {
            name for (name,) in table.read().select(input_file_name()).collect()
        }
        assert len(active_files & original_files) == unchanged_file_count


def test_table_persists_key_columns(spark, tmp_path):
    for value in ("old", "new"):
        StoredTable(spark, str(tmp_path), ["key"]).upsert(
            make_df(spark, [(1, value)], SCHEMA)
        )
    assert collect_by_key(StoredTable(spark, str(tmp_path)).read(), "key", "value") == {
        1: "new"
    }
    with pytest.raises(ValueError, match="keyed by"):
        StoredTable(spark, str(tmp_path), ["value"])


def test_compaction_merges_layers_and_preserves_batch_ids(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), ["key"])
    for batch_id in range(10):
        table.upsert(
            make_df(spark, [(batch_id % 2, str(batch_id))], SCHEMA), batch_id=batch_id
        )
    assert collect_by_key(table.read(), "key", "value") == {0: "8", 1: "9"}
    assert table.unused_folders()
    assert table.compact().has_batch(9) and not table.has_batch(10)


def test_merging_small_layers_preserves_write_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "MAX_LAYERS", 4)
    table = StoredTable(spark, str(tmp_path), ["key"])
    for key in range(6):
        table.append(make_df(spark, [(key, "appended")], SCHEMA))
        table.upsert(
            make_df(spark, [(key - 1, "hidden"), (9, str(key))], SCHEMA), col("key") < 9
        )
    assert collect_by_key(table.read(), "key", "value") == {5: "appended", 9: "5"}
    assert len(CommitLog(spark, str(tmp_path)).latest()["layers"]) == 8


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), ["key"]).replace(
        make_df(spark, [(1, "old")], SCHEMA)
    )
    failing_df = spark.range(8).selectExpr(
        "id AS key", "if(id < 7, 'new', raise_error('x')) AS value"
    )
    with pytest.raises(PySparkException):
        table.upsert(failing_df)
    assert collect_by_key(table.read(), "key", "value") == {1: "old"}


def test_reading_before_writing_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No table"):
        StoredTable(spark, str(tmp_path)).read()


def test_snapshot_write_overwrites_entire_snapshot(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    schema = "snapshot_date date, value string"
    table.write(
        make_df(spark, [(JAN, "a"), (FEB, "b"), (MAR, "c")], schema), [JAN, FEB, MAR]
    )
    table.write(make_df(spark, [(FEB, "B")], schema), FEB)
    table.write(make_df(spark, [], schema), MAR)
    assert table.snapshots() == [JAN, FEB, MAR]
    assert collect_by_key(table.read(), "snapshot_date", "value") == {
        JAN: "a",
        FEB: "B",
    }
    assert collect_by_key(table.read(JAN), "snapshot_date", "value") == {JAN: "a"}
    with pytest.raises(KeyError, match="2024-04-01"):
        table.read("2024-04-01")


def test_backfill_rejects_changed_lookback(boundary, tmp_path):
    backfill_segments(boundary, str(tmp_path), FEB)
    for snapshots in (FEB, [FEB, MAR]):
        with pytest.raises(ValueError, match="was built with"):
            backfill_segments(boundary, str(tmp_path), snapshots, lookback_days=30)


@pytest.mark.parametrize(
    ("runs", "broadcast_bytes"),
    [((9, 3, 5), stored.MAX_BROADCAST_BYTES), ((5, 9, 3), 0)],
)
def test_merge_corrections_is_order_independent(
    spark, tmp_path, monkeypatch, runs, broadcast_bytes
):
    monkeypatch.setattr(stored, "MAX_BROADCAST_BYTES", broadcast_bytes)
    purchases = make_transactions(spark, [("a", key, None, 1.0) for key in (1, 2, 3)])
    table = maintenance.get_or_create_purchase_table(purchases, str(tmp_path))
    voided_by = [(1, 9), (2, 5), (4, 9)]
    for change_id in runs:
        rows = [
            ("a", key, None, float(change_id), change_id, change_id == void_id)
            for key, void_id in voided_by
        ]
        changes = make_transactions(spark, rows, "change_id int, is_void boolean")
        maintenance.merge_corrections(table, changes)
        if change_id == 9:
            table.compact()
    assert collect_by_key(table.read(), "transaction_id", "amount") == {2: 9.0, 3: 1.0}


def test_update_purchases_handles_files_and_corrections_across_repeated_runs(
    spark, tmp_path
):
    def make_purchase_row(transaction_id, amount):
        return (transaction_id, "ann", None, JAN, *[None] * 5, amount)

    original_df = make_df(spark, [make_purchase_row(1, 1.0)], SCHEMAS["purchases"])
    lines = [HEADER, *(f"{key},ann,2024-01-01,5" for key in ("1", "2", "3", ""))]
    changes = [
        (8, True, *make_purchase_row(2, None)),
        (9, False, *make_purchase_row(3, 9.0)),
    ]
    for month, correction_rows in (
        ("jan", changes),
        ("feb", [(4, False, *make_purchase_row(2, 4.0))]),
        ("feb", []),
    ):
        landing_dir = land(tmp_path / month, {"till.csv": lines})
        corrections = make_df(spark, correction_rows, SCHEMAS["purchase_corrections"])
        table = rescoring.update_purchases(
            original_df, landing_dir, corrections, f"{tmp_path}/run"
        )
    actual = rows_of(table.read().select("transaction_id", "total_amount"))
    assert actual == {(1, 1.0): 1, (1, 5.0): 2, (3, 9.0): 1, (None, 5.0): 2}


def test_merge_corrections_is_idempotent(boundary, corrections, tmp_path):
    purchases = boundary.drop("province", "channel")
    purchases = purchases.union(purchases.filter("transaction_id <= 2"))
    expected = Counter({1: 2} | dict.fromkeys([2, 3, 4, 5, 6, 7, 8, 9, 11], 1))
    for _ in range(2):
        table = maintenance.get_or_create_purchase_table(purchases, str(tmp_path))
        merged_df = maintenance.merge_corrections(table, corrections).read()
        assert Counter(row.transaction_id for row in merged_df.collect()) == expected
    assert_same_rows(
        merged_df, apply_changes(purchases, get_latest_changes(corrections))
    )


def test_incremental_refresh_matches_rebuild_and_writes_only_affected_customers(
    spark, boundary, corrections, tmp_path
):
    purchases = boundary.drop("province", "channel")
    calendar = Calendar([JAN, FEB, MAR, "2024-04-01"])
    rebuilt_df = compute_rfm(
        apply_changes(purchases, get_latest_changes(corrections)), calendar
    )
    for _ in range(2):
        panel = maintenance.get_or_create_rfm_panel(purchases, str(tmp_path), calendar)
        maintenance.refresh_rfm_panel(panel, purchases, corrections, Roles(), calendar)
        assert_same_rows(panel.read(), rebuilt_df)
    last_layer_df = spark.read.parquet(str(max((tmp_path / "data").iterdir())))
    assert {row.customer_id for row in last_layer_df.collect()} == {"a", "b", "d", "e"}


def test_refresh_removes_intermediate_customer_when_purchase_is_reassigned_twice(
    spark, tmp_path
):
    purchases = make_transactions(spark, [("a", 1, "2023-06-01", 5.0)])
    reassignments = [
        (customer_id, 1, "2023-06-01", 5.0, change_id, False)
        for change_id, customer_id in enumerate("bc")
    ]
    panel = maintenance.get_or_create_rfm_panel(purchases, str(tmp_path), JAN)
    for correction_rows in (reassignments[:1], reassignments):
        corrections = make_transactions(
            spark, correction_rows, "change_id int, is_void boolean"
        )
        maintenance.refresh_rfm_panel(panel, purchases, corrections, Roles(), JAN)
    assert collect_by_key(panel.read(), "customer_id", "monetary") == {"c": 5}
