"""Test streaming jobs across a restart that replays the first run's last micro-batch."""

import os
import re
from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import coalesce, col, lit

from cohortkit.functions.dates import elapsed_days, moment
from cohortkit.operators import attributes, churn, labels, rfm, vintages
from cohortkit.operators.transactions import resolve_cutoff
from cohortkit.plans.ingestion import LoadedPurchases
from cohortkit.plans.maintenance import get_or_create_purchase_table
from cohortkit.session import session_setting
from cohortkit.streaming import customers, monitoring, purchases
from cohortkit.streaming.runner import read_parquet_stream
from tests.support import (
    assert_same_rows,
    collect_by_key,
    make_df,
    rows_of,
    make_transactions,
    written_plans,
)
from tests.till_files import EXPECTED_ACCEPTED_ROWS, FILES, land


def remove_last_checkpoint_commit(table_path: Path) -> None:
    """Simulate a crash after the table commits a batch but before Spark checkpoints it."""
    commits_dir = table_path / "stream" / "commits"
    last_commit = max(commits_dir.glob("[0-9]*"))
    last_commit.unlink()
    for checksum in commits_dir.glob(f"*{last_commit.name}*.crc"):
        checksum.unlink()


@pytest.fixture
def run_interrupted(spark, tmp_path):
    def run(first_batch, second_batch, start_job):
        landing_dir = str(tmp_path / "landing")
        table_path = tmp_path / "table"
        first_batch.coalesce(1).write.parquet(landing_dir)
        start_job(
            read_parquet_stream(spark, landing_dir, first_batch.schema), str(table_path)
        ).result()
        remove_last_checkpoint_commit(table_path)
        second_batch.coalesce(1).write.mode("append").parquet(landing_dir)
        return start_job(
            read_parquet_stream(spark, landing_dir, first_batch.schema), str(table_path)
        ).result()

    return run


@pytest.fixture
def halves(spark, messy_rows):
    return [
        make_transactions(spark, messy_rows[start::2], "channel string")
        for start in (0, 1)
    ]


def test_rfm_state_matches_batch(run_interrupted, halves, messy):
    state_df = run_interrupted(*halves, customers.track_rfm)
    columns = ["customer_id", "frequency", "monetary"]
    assert_same_rows(
        state_df.select(*columns), rfm.compute_rfm(messy, "2030-01-01").select(*columns)
    )
    expected_recency = collect_by_key(
        churn.compute_timing_features(messy), "customer_id", "recency_days"
    )
    assert collect_by_key(state_df, "customer_id", "recency") == expected_recency
    days_since_last_purchase = elapsed_days(
        "last_purchase_date", moment(resolve_cutoff(messy))
    )
    assert state_df.filter(days_since_last_purchase != col("recency")).isEmpty()


def test_latest_attributes_match_batch(run_interrupted, halves, messy):
    state_df = run_interrupted(
        *halves,
        lambda stream, path: customers.track_attributes(stream, path, ["channel"]),
    )
    assert_same_rows(state_df, attributes.get_latest_attributes(messy, ["channel"]))


def test_late_arriving_purchases_split_existing_gaps(run_interrupted, halves, messy):
    gaps_df = run_interrupted(*halves, customers.track_purchase_gaps).drop(
        "last_purchase"
    )
    assert_same_rows(
        gaps_df, churn.compute_timing_features(messy).select(*gaps_df.columns)
    )


def test_in_order_purchases_do_not_scan_days_table(run_interrupted, messy):
    is_early = coalesce(col("transaction_date") < "2024-03-01 02:00:00", lit(True))
    with written_plans() as plans:
        batches = messy.filter(is_early), messy.filter(~is_early)
        gaps_df = run_interrupted(*batches, customers.track_purchase_gaps).drop(
            "last_purchase"
        )
    assert_same_rows(
        gaps_df, churn.compute_timing_features(messy).select(*gaps_df.columns)
    )
    assert any("/table/data/" in plan for plan in plans)
    assert not any("/table/days/" in plan for plan in plans)


def test_weekly_spend_matches_batch(spark, run_interrupted, halves, messy):
    rows = [("guest", "x"), ("guest", "y"), ("c1", "x"), ("c1", "x"), (None, "z")]
    members_df = make_df(spark, rows, "customer_id string, segment string")
    auto_broadcast_disabled = session_setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", -1
    )
    with auto_broadcast_disabled, written_plans() as plans:
        weekly_spend_df = run_interrupted(
            *halves,
            lambda stream, path: monitoring.track_weekly_spend(
                stream, members_df, "2024-02-01", path
            ),
        )
    # A broadcast semi join filters the stored members to the batch's customers before the shuffle.
    assert re.search(r"Exchange \(\d+\)\W+BroadcastHashJoin LeftSemi", plans[-1])
    expected = vintages.to_weekly_spend(
        vintages.compute_weekly_totals(messy, members_df, "2024-02-01")
    )
    assert_same_rows(weekly_spend_df, expected)


def test_score_outcomes_match_batch(spark, run_interrupted, halves, messy):
    rows = [
        (customer_id, date(2024, month, 1), model, score)
        for customer_id in ("guest", "c2", "stranger")
        for month in (1, 2, 5)
        for model, score in (("first", 0.5), ("second", None))
    ]
    schema = "customer_id string, snapshot_date date, model string, score double"
    score_log_df = make_df(spark, rows * 2, schema)
    outcomes_df = run_interrupted(
        *halves,
        lambda stream, path: monitoring.track_score_outcomes(
            stream, score_log_df, path, 45
        ),
    )
    assert_same_rows(
        outcomes_df, labels.attach_outcomes(score_log_df.distinct(), messy, 45)
    )


def test_stale_correction_is_ignored(spark, run_interrupted):
    original_df = make_transactions(
        spark, [("a", key, None, 1.0) for key in (1, 2, 3, 3)]
    )
    first_rows = [("a", 1, None, None, 20, True), ("a", 2, None, None, 21, True)]
    second_rows = [
        ("a", 1, None, 5.0, 10, False),
        ("a", 2, None, 6.0, 30, False),
        first_rows[1],
    ]
    extra_columns = "change_id int, is_void boolean"

    def start_job(stream, path):
        return purchases.apply_corrections(
            stream, get_or_create_purchase_table(original_df, path)
        )

    batches = [
        make_transactions(spark, rows, extra_columns)
        for rows in (first_rows, second_rows)
    ]
    corrected_df = run_interrupted(*batches, start_job)
    actual = rows_of(corrected_df.select("transaction_id", "amount"))
    assert actual == Counter([(2, 6.0), (3, 1.0), (3, 1.0)])


def test_files_are_ingested_exactly_once_regardless_of_modification_time(
    spark, tmp_path
):
    landing_dir = tmp_path / "landing"
    table_path = tmp_path / "table"
    file_names = list(FILES)
    land(landing_dir, {name: FILES[name] for name in file_names[::2]})
    purchases.ingest_purchase_files(
        spark, str(landing_dir), str(table_path), files_per_batch=2
    ).result()
    remove_last_checkpoint_commit(table_path)
    land(landing_dir, {name: FILES[name] for name in file_names[1::2]})
    os.utime(landing_dir / file_names[1], (1e9, 1e9))
    accepted_df = purchases.ingest_purchase_files(
        spark, str(landing_dir), str(table_path)
    ).result()
    assert rows_of(accepted_df) == EXPECTED_ACCEPTED_ROWS
    assert LoadedPurchases(spark, str(table_path)).quarantined().count() == 7


def test_streams_without_input_have_empty_results(spark, messy, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    stream = read_parquet_stream(spark, str(landing_dir), messy.schema)
    assert customers.track_rfm(stream, f"{tmp_path}/rfm").result().isEmpty()
    assert (
        purchases.ingest_purchase_files(spark, str(landing_dir), f"{tmp_path}/t")
        .result()
        .isEmpty()
    )
