"""Test each standard query against its reference SQL statement."""

import inspect
import pkgutil
from importlib import import_module

import pytest

from cohortkit import queries
from cohortkit.sources.scratch import materialize
from tests.support import (
    assert_matches_sql,
    data_dir,
    dirty_data_dir,
    get_query_plan,
    run_with_plan_checks,
    override_group_row_limit,
    written_plans,
)

MODULES = [
    import_module(f"{queries.__name__}.{module.name}")
    for module in pkgutil.iter_modules(queries.__path__)
]
STATED_IN_SQL = {
    name: (query, getattr(module, f"{name.upper()}_SQL"))
    for module in MODULES
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if hasattr(module, f"{name.upper()}_SQL")
}
QUERIES_WITH_LARGE_GROUP_PATH = [
    "build_training_table",
    "churn_feature_panel",
    "cohort_transactions",
    "frequency_tier_amount",
    "refresh_rfm_panel",
    "repeat_uplift",
    "rfm_bins",
    "rfm_segments",
    "rfm_trailing_year_scores",
    "roc_auc",
]


@pytest.mark.parametrize("name", STATED_IN_SQL)
def test_query_matches_reference_sql(spark, name):
    query, sql = STATED_IN_SQL[name]
    result = run_with_plan_checks(query, spark, data_dir("sf0.001"))
    assert_matches_sql(result, sql, data_dir("sf0.001"))


def test_plan_checks_detect_materialized_cross_join(spark):
    with pytest.raises(AssertionError):
        run_with_plan_checks(
            lambda: materialize(spark.range(2).toDF("a").crossJoin(spark.range(2)))
        )


@pytest.mark.parametrize("name", QUERIES_WITH_LARGE_GROUP_PATH)
def test_query_matches_reference_sql_on_dirty_data_with_large_groups(spark, name):
    query, sql = STATED_IN_SQL[name]
    with override_group_row_limit(spark, 100):
        assert_matches_sql(
            run_with_plan_checks(query, spark, dirty_data_dir()), sql, dirty_data_dir()
        )


@pytest.mark.parametrize(
    ("name", "pushed", "unread"),
    [
        ("rfm_snapshot", "LessThan(transaction_date,2023-07-31", "store"),
        ("rfm_panel", "LessThan(purchase_date,2025-09-23", "product_id"),
        (
            "churn_timing",
            "LessThanOrEqual(transaction_date,2025-07-01",
            "transaction_amount",
        ),
        (
            "cohort_weekly_spend",
            "GreaterThan(purchase_date,2023-07-31",
            "transaction_id",
        ),
    ],
)
def test_predicate_pushdown_and_column_pruning(spark, name, pushed, unread):
    plan = get_query_plan(STATED_IN_SQL[name][0](spark, data_dir("sf0.001")))
    assert pushed in plan and unread not in plan


@pytest.mark.parametrize(
    "name", ["rfm_panel", "rfm_rolling_panel", "label_panel", "descriptor_panel"]
)
def test_panel_is_exploded_after_last_shuffle(spark, name):
    plan = get_query_plan(STATED_IN_SQL[name][0](spark, data_dir("sf0.001")))
    assert plan.index("Generate") < plan.index("Exchange")


def test_panel_write_does_not_shuffle_by_snapshot_date(spark):
    with written_plans() as plans:
        STATED_IN_SQL["build_training_table"][0](spark, data_dir("sf0.001"))
    assert "Generate" in plans[-1] and "hashpartitioning(snapshot_date" not in plans[-1]
