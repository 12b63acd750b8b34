import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from cohortkit.operators import ranking, skew
from cohortkit.session import session_setting
from tests.support import (
    assert_same_rows,
    collect_by_key,
    get_query_plan,
    override_group_row_limit,
)


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the rows share one hot key, and some keys are null."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 10 = 1 THEN NULL ELSE id END"
    return spark.range(0, 3_000, 1, 8).selectExpr(f"{key_expr} AS key")


@pytest.fixture
def lookup(spark):
    """Return a lookup table with two rows per odd key and a narrower key type than `facts`."""
    return spark.range(1, 2_000, 2).selectExpr(
        "int(id) AS key", "explode(array(1, 2)) AS tag"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, facts, lookup, how):
    with override_group_row_limit(spark, 100):
        salted_df = skew.salted_join(facts, lookup, ["key"], how)
    assert "_salt" in get_query_plan(salted_df)
    assert_same_rows(salted_df, facts.join(lookup, "key", how))


def test_salted_join_spreads_identical_hot_key_rows_across_tasks(spark, facts, lookup):
    with (
        override_group_row_limit(spark, 100),
        session_setting(spark, "spark.sql.adaptive.enabled", "false"),
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
    ):
        joined_df = skew.salted_join(facts, lookup, ["key"]).withColumn(
            "task", spark_partition_id()
        )
        rows_per_task = collect_by_key(
            joined_df.where("key = 7").groupBy("task").count(), "task", "count"
        )
    assert max(rows_per_task.values()) <= sum(rows_per_task.values()) / 2


def test_salting_is_skipped_without_hot_keys(facts, lookup):
    assert not skew.find_hot_keys(facts, ["key"])
    assert "_salt" not in get_query_plan(skew.salted_join(facts, lookup, ["key"]))


def test_lookup_join_broadcasts_only_within_row_limit(spark, facts, lookup):
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        at_limit_plan, over_limit_plan = (
            get_query_plan(skew.lookup_join(facts, lookup, ["key"], "left", row_count))
            for row_count in (skew.MAX_BROADCAST_ROWS, skew.MAX_BROADCAST_ROWS + 1)
        )
    assert "Broadcast" in at_limit_plan and "Broadcast" not in over_limit_plan


def test_range_buckets_are_ordered_and_split_tied_values(spark):
    df = spark.range(20_000).selectExpr(
        "if(id % 2 = 0, 1, id) AS value", "string(id) AS name"
    )
    with override_group_row_limit(spark):
        bucketed_pdf = ranking.with_range_buckets(
            df, ["value", "name"], 20_000
        ).toPandas()
    assert bucketed_pdf.sort_values(["value", "name"])[
        ranking.RANGE_COL
    ].is_monotonic_increasing
    assert bucketed_pdf[ranking.RANGE_COL].value_counts().max() < 2_000


def test_range_bucket_expression_is_not_inlined_downstream(spark):
    bucketed_df = ranking.with_range_buckets(spark.range(10), ["id"], row_count=10**12)
    assert len(get_query_plan(bucketed_df.where(col(ranking.RANGE_COL) > 0))) < 20_000


def test_ordinal_ranks_match_row_number_within_groups(spark):
    df = spark.range(900).selectExpr("id", "id % 3 AS part", "id % 7 AS x", "-id AS y")
    with override_group_row_limit(spark):
        ranked_df = ranking.add_ordinal_ranks(df, ["x", "y"], "id", within=["part"])
    window = Window.partitionBy("part")
    row_number = F.row_number()
    expected = {
        f"{name}_rank": row_number.over(window.orderBy(name, "id")).cast("long")
        for name in "xy"
    }
    assert_same_rows(ranked_df, df.withColumns(expected).select(*ranked_df.columns))


@pytest.mark.parametrize("limit", [20, 50_000])
def test_weighted_order_statistics(spark, limit):
    df = spark.range(500).selectExpr(
        "id % 2 AS part", "id AS value", "1 + id % 5 AS weight"
    )
    with override_group_row_limit(spark, limit):
        bucketed_df = ranking.with_range_buckets(df, ["part", "value"], 500)
    actual = ranking.order_statistics(
        bucketed_df, ["part"], ["value"], ranking.middle_positions, "weight"
    )
    expected = set()
    for part in (0, 1):
        values = [value for value in range(part, 500, 2) for _ in range(1 + value % 5)]
        middle_values = [values[(len(values) - 1) // 2], values[len(values) // 2]]
        expected |= {
            (part, value, len(values), index)
            for index, value in enumerate(middle_values)
        }
    assert set(map(tuple, actual.collect())) == expected
