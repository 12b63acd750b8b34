import math
import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, expr
from cohortkit.modeling.encoding import CategoryEncoding, compute_target_statistics
from cohortkit.operators import skew
from tests.support import (
    assert_same_rows,
    collect_by_key,
    make_df,
    override_group_row_limit,
    written_plans,
)

NUMERIC_FEATURES = ["recency", "age"]


@pytest.fixture(scope="module")
def planted(spark):
    """Return synthetic training data whose target depends only on recency and province."""
    df = spark.range(0, 6_000, 1, 2).selectExpr(
        "string(id div 4) AS customer_id",
        "date_add(DATE '2024-01-01', int(id % 4) * 14) AS snapshot_date",
        "int(pmod(xxhash64(id, 1), 400)) AS recency",
        "pmod(xxhash64(id, 2), 9) AS frequency",
        "pmod(xxhash64(id, 3), 90000) / 100D AS monetary",
        "get(array('F', 'M'), int(pmod(xxhash64(id, 4), 3))) AS gender",
        "nullif(int(pmod(xxhash64(id, 5), 20)), 0) + 20 AS age",
        "concat('P', pmod(xxhash64(id, 6), 4)) AS province",
        "int(pmod(xxhash64(id, 7), 13)) + 3 AS rfm_score_int",
        "pmod(xxhash64(id, 8), 1000) / 1000 AS draw",
    )
    target = expr("int(draw < 1 / (1 + exp(recency / 70 - if(province = 'P0', 4, 1))))")
    return df.withColumns(
        {"target": target, "subsequent_purchases": target * 9.5}
    ).drop("draw")


def test_target_encoding_uses_sigmoid_smoothing(spark):
    df = make_df(
        spark, [("a", 1)] * 30 + [("A", 0)] * 9 + [(None, 0)], "kind string, target int"
    )
    actual = collect_by_key(
        compute_target_statistics(df, ["kind"]), "category", "encoded"
    )
    expected = {}
    for category, count, mean in [("a", 30, 1), ("A", 9, 0), (None, 1, 0)]:
        weight = 1 / (1 + math.exp(-(count - 20) / 10))
        expected[category] = weight * mean + (1 - weight) * 0.75
    assert actual == pytest.approx(expected)


@pytest.mark.parametrize("broadcast_rows", [0, skew.MAX_BROADCAST_ROWS])
def test_reloaded_encoding_handles_null_empty_and_unseen_categories(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast_rows)
    schema = "with_null string, without string, target int"
    path = str(tmp_path / "encoding")
    train_df = make_df(spark, [("", "x", 1)] * 20 + [(None, "y", 0)] * 20, schema)
    CategoryEncoding.fit(train_df, ["with_null", "without", "target"]).save(path)
    test_df = make_df(
        spark, [("", "x", 1), (None, None, 2), ("new", "X", 3)] * 5, schema
    )
    with override_group_row_limit(spark, 2):
        encoded_df = CategoryEncoding.load(spark, path).transform(test_df)
    expected = [(0.25, 0.5, 2)] * 5 + [(0.5, 0.5, 3)] * 5 + [(0.75, 0.75, 1)] * 5
    assert sorted(map(tuple, encoded_df.collect())) == expected


def test_target_statistics_aggregate_before_unpivoting(planted):
    with written_plans() as plans:
        stats_df = compute_target_statistics(planted, ["gender", "province"])
    assert plans[0].index(") HashAggregate") < plans[0].index(") Generate")
    for feature in ("gender", "province"):
        feature_stats_df = stats_df.filter(col("feature") == feature)
        expected_df = planted.groupBy(feature).agg(
            F.count("*").alias("n"), avg("target").alias("mean")
        )
        actual = collect_by_key(
            feature_stats_df, "category", "row_count", "target_mean"
        )
        assert actual == collect_by_key(expected_df, feature, "n", "mean")


def test_encoding_fitted_on_empty_input_returns_nulls(planted):
    encoded_df = CategoryEncoding.fit(planted.limit(0), ["province"]).transform(planted)
    assert ("province", "double") in encoded_df.dtypes
    assert encoded_df.filter("province IS NOT NULL").isEmpty()


def test_rejects_array_features(planted):
    with pytest.raises(TypeError, match="stores"):
        CategoryEncoding.fit(
            planted.withColumn("stores", array("province")), ["age", "stores"]
        )


def test_numeric_features_pass_through_unchanged(planted):
    assert_same_rows(
        CategoryEncoding.fit(planted, NUMERIC_FEATURES).transform(planted), planted
    )


def generate_random_forest(rng):
    """Return node rows for five unbalanced trees that route nulls left, right or to a third branch."""
    nodes = []

    def build_subtree(tree_no, depth):
        node_id = len(nodes)
        nodes.append(None)
        if depth == 4 or rng.random() < 0.2:
            node_fields = (True, "", 0.0, node_id, node_id, node_id, rng.uniform(-1, 1))
        else:
            yes_id = build_subtree(tree_no, depth + 1)
            no_id = build_subtree(tree_no, depth + 1)
            missing_id = (
                rng.choice([yes_id, no_id])
                if rng.random() < 0.8
                else build_subtree(tree_no, depth + 1)
            )
            node_fields = (
                False,
                rng.choice("xy"),
                float(rng.randrange(-2, 3)),
                yes_id,
                no_id,
                missing_id,
                0.0,
            )
        nodes[node_id] = (node_id, tree_no, depth == 0, *node_fields)
        return node_id

    for tree_no in range(5):
        build_subtree(tree_no, 0)
    return nodes
