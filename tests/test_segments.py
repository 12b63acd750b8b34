import pandas as pd
import pytest
from pyspark.sql.functions import (
    col,
    input_file_name,
    regexp_extract,
    spark_partition_id,
)

from cohortkit.operators import features, segments
from cohortkit.operators.rfm import MEASURES
from cohortkit.operators.snapshots import Calendar
from cohortkit.plans.segmentation import backfill_segments
from cohortkit.sources.stored import CommitLog, SnapshotTable
from tests.support import (
    assert_same_rows,
    collect_by_key,
    get_query_plan,
    override_group_row_limit,
    make_transactions,
)

BIWEEKLY_CALENDAR = Calendar.every(14, "2024-01-10", "2024-06-01")


def fifths(values: pd.Series) -> pd.Series:
    return pd.qcut(values.rank(method="first"), 5, labels=False) + 1


def test_quintile_from_rank_matches_pandas_qcut(spark):
    ranks = spark.range(2, 60).selectExpr("id AS n", "explode(sequence(1, id)) AS rank")
    actual = ranks.withColumn(
        "q", segments.quintile_from_rank(col("rank"), col("n"))
    ).toPandas()
    assert actual.q[actual.n == 7].tolist() == [1, 1, 2, 3, 4, 5, 5]
    assert actual.q.tolist() == actual.groupby("n")["rank"].transform(fifths).tolist()


@pytest.mark.parametrize("limit", [5, 50_000])
@pytest.mark.parametrize("lookback_days", [None, 20])
def test_scores_match_full_sort_per_snapshot(spark, messy, limit, lookback_days):
    with override_group_row_limit(spark, limit):
        actual = segments.rfm_segments(
            messy, BIWEEKLY_CALENDAR, lookback_days
        ).toPandas()
    actual = actual.sort_values("customer_id")
    r, f, m = (
        actual.groupby("snapshot_date")[measure].transform(fifths)
        for measure in MEASURES
    )
    assert actual.snapshot_date.nunique() == len(BIWEEKLY_CALENDAR)
    assert (
        actual.rfm_score.tolist() == (100 * (6 - r) + 10 * f + m).astype(str).tolist()
    )
    assert actual.rfm_score_int.tolist() == (6 - r + f + m).tolist()


@pytest.mark.parametrize("limit", [5, 50_000])
def test_ranks_match_full_sort(spark, messy, limit):
    with override_group_row_limit(spark, limit):
        actual = (
            segments.compute_rfm_ranks(messy, "2024-04-01", 60)
            .toPandas()
            .sort_values("customer_id")
        )
    for measure in MEASURES:
        assert (
            actual[f"{measure}_rank"].tolist()
            == actual[measure].rank(method="first").tolist()
        )
    assert actual.r_score.tolist() == (6 - fifths(actual.recency)).tolist()


def test_equal_decimal_totals_break_ties_by_customer_id(spark):
    rows = [
        ("a", 1, "2024-01-01", 0.1),
        ("a", 2, "2024-01-01", 0.2),
        ("b", 3, "2024-01-01", 0.3),
    ]
    scored_df = segments.rfm_segments(make_transactions(spark, rows), "2024-02-01")
    assert collect_by_key(scored_df, "customer_id", "rfm_score", "segment") == {
        "a": ("551", "Champions"),
        "b": ("115", "Others"),
    }


def test_segments_handle_one_or_zero_customers(spark):
    single_customer_df = make_transactions(spark, [("a", 1, "2024-01-05", 1.0)])
    scored_df = segments.rfm_segments(single_customer_df, ["2024-01-01", "2024-02-01"])
    assert collect_by_key(scored_df, "customer_id", "rfm_score") == {"a": "511"}
    assert segments.rfm_segments(single_customer_df, "2024-01-01").isEmpty()


def test_assign_segments_uses_first_matching_rule(spark):
    scores = spark.sql(
        "VALUES (5, 5, 5), (1, 2, 5), (1, 2, 3) AS t(r_score, f_score, m_score)"
    )
    segmented_df = segments.assign_segments(
        scores, {"[45]5": "Top", "..5": "Big", "9": "None"}, "Rest"
    )
    assert collect_by_key(segmented_df, "rfm_score", "segment") == {
        "555": "Top",
        "125": "Big",
        "123": "Rest",
    }


def test_approx_scores_differ_only_near_quintile_boundaries(spark):
    transactions = spark.range(60_000).selectExpr(
        "string(id % 50000) AS customer_id",
        "id AS transaction_id",
        "date_add(DATE '2023-01-01', int(pmod(xxhash64(id), 300))) AS transaction_date",
        "double(pmod(xxhash64(id, 1), 5000)) AS amount",
    )
    actual = segments.approx_rfm_scores(
        transactions, "2024-01-01", sample_size=25_000
    ).toPandas()
    actual = actual.sort_values("customer_id")
    assert len(actual) == 50_000
    for measure, score in zip(
        MEASURES, [6 - actual.r_score, actual.f_score, actual.m_score]
    ):
        percentile_rank = actual[measure].rank(method="first", pct=True)
        assert percentile_rank.between((score - 1) / 5 - 0.01, score / 5 + 0.01).all()


def test_backfill_resumes_after_interruption_and_builds_only_missing_snapshots(
    spark, messy, tmp_path, monkeypatch
):
    path = str(tmp_path)
    original_commit = CommitLog.commit

    def fail_on_second_commit(log, previous, **changes):
        if previous["version"] == 1:
            raise InterruptedError
        return original_commit(log, previous, **changes)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(CommitLog, "commit", fail_on_second_commit)
        backfill_segments(messy, path, BIWEEKLY_CALENDAR, snapshots_per_commit=4)
    table = SnapshotTable(spark, path)
    assert table.snapshots() == list(BIWEEKLY_CALENDAR.dates[:4])
    committed_files = set(table.read().inputFiles())

    history = backfill_segments(messy, path, BIWEEKLY_CALENDAR).read()
    assert committed_files < set(history.inputFiles())
    assert_same_rows(
        history,
        segments.rfm_segments(messy, BIWEEKLY_CALENDAR).select(*history.columns),
    )
    rerun_history = backfill_segments(messy.limit(0), path, BIWEEKLY_CALENDAR).read()
    assert set(rerun_history.inputFiles()) == set(history.inputFiles())


@pytest.mark.parametrize("limit", [2, 1_000])
def test_totals_beyond_64_bits_are_ranked_exactly(spark, limit):
    payments = {
        "e": [-2e15],
        "d": [-1e15],
        "c": [5.0],
        "b": [1e15],
        "a": [1e15, 0.0001],
    }
    rows = [
        (customer_id, 1, "2024-01-05", amount)
        for customer_id, amounts in payments.items()
        for amount in amounts
    ]
    with override_group_row_limit(spark, limit):
        scored_df = segments.rfm_segments(make_transactions(spark, rows), "2024-02-01")
    scores = collect_by_key(scored_df, "customer_id", "rfm_score")
    assert [scores[customer_id][-1] for customer_id in payments] == list("12345")


@pytest.mark.parametrize("limit", [5, 50_000])
def test_reusable_training_table_is_read_without_shuffle(spark, messy, limit):
    config = features.Recipe(horizon_days=20, attributes=["channel"])
    with override_group_row_limit(spark, limit):
        training_df = features.build_reusable_training_table(
            messy, BIWEEKLY_CALENDAR, config
        )
    assert ") Exchange" not in get_query_plan(training_df)
    assert_same_rows(
        training_df, features.training_table(messy, BIWEEKLY_CALENDAR, config)
    )


def test_large_panel_write_bounds_rows_per_task(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(segments, "_PANEL_ROWS_PER_TASK", 1_000)
    transactions = spark.range(6_000).selectExpr(
        "string(id) AS customer_id",
        "id AS transaction_id",
        "DATE '2024-01-01' AS transaction_date",
        "double(id) AS amount",
    )
    snapshots = BIWEEKLY_CALENDAR.dates[:3]
    history = backfill_segments(transactions, str(tmp_path), snapshots).read()
    writer_task_id = regexp_extract(input_file_name(), r"/part-(\d+)", 1)
    panel = segments.rfm_segments(transactions, snapshots)
    for df, task_id in [(history, writer_task_id), (panel, spark_partition_id())]:
        rows_per_task = df.select(task_id.alias("task")).toPandas().task.value_counts()
        assert rows_per_task.sum() == 18_000 and rows_per_task.max() < 1_250
