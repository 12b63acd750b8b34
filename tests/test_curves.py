import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortkit.operators import curves
from cohortkit.operators.curve_search import SearchSpace, SeriesBatch, find_best_curves
from cohortkit.queries import cohorts
from cohortkit.sources.retail import read_table
from tests.support import (
    assert_optimal_curve_fit,
    collect_by_key,
    reference_curve_mse,
    data_dir,
    dirty_data_dir,
    make_df,
    run_sql,
    grid_search_curve,
    override_group_row_limit,
)

KEY = ["name"]
WEEKS = range(50)
CURVES = {
    "known": {week: 49 * -math.expm1(-0.1 * week) for week in WEEKS},
    "gappy": {
        week: 5e6 * -math.expm1(-0.004 * week) + week % 7 for week in range(3, 500, 11)
    },
    "huge start": {0: 1e9} | {week: -math.expm1(-0.2 * week) for week in range(1, 9)},
    "straight": {week: 3.0 * week for week in WEEKS},
    "jump": {week: 80.0 for week in WEEKS},
    "late jump": {100: 80.0, 101: 80.0},
    "zeros": {0: 9.0, 1: 0.0, 2: -1.0},
    "short": {0: 1.0, 1: 2.0, 2: None},
    "unreported": {0: None},
}


def build_series_df(spark, points_by_name):
    rows = [
        (name, *point)
        for name, points in points_by_name.items()
        for point in points.items()
    ]
    return make_df(
        spark, rows + rows[::3], "name string, week_no int, cum_spend double"
    )


def load_franchise_series(spark, tables_dir):
    rows = read_table(spark, tables_dir, "spend_series").dropna().distinct().toPandas()
    return dict(list(rows.groupby("series_id")))


def test_fits_known_curve_shapes(spark):
    fits_df = curves.fit_curves(build_series_df(spark, CURVES), KEY)
    actual = collect_by_key(fits_df, "name", "points", "a", "b", "at_bound")
    assert actual["known"] == pytest.approx((50, 49, 0.1, False), rel=1e-7)
    assert actual["gappy"] == pytest.approx((46, 5e6, 0.004, False), rel=1e-4)
    assert actual["huge start"] == pytest.approx((9, 1, 0.2, False), rel=1e-7)
    assert actual["straight"][2:] == (1e-6, True)
    assert actual["jump"][2:] == actual["late jump"][2:] == (1.0, True)
    assert actual["zeros"] == (3, 1e-6, 1e-6, True)
    assert actual["short"] == (2, None, None, None)
    assert "unreported" not in actual


def test_fit_is_independent_of_group_row_limit(spark):
    expected = collect_by_key(
        curves.fit_curves(build_series_df(spark, CURVES), KEY),
        "name",
        "a",
        "b",
        "at_bound",
    )
    with override_group_row_limit(spark, 10):
        fits_df = curves.fit_curves(build_series_df(spark, CURVES), KEY)
        assert collect_by_key(fits_df, "name", "a", "b", "at_bound") == expected


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(
        st.integers(0, 520), st.integers(-500, 5_000), min_size=1, max_size=12
    )
)
def test_finds_global_minimum_for_noisy_series(points):
    weeks = np.array(list(points))
    spend = np.array(list(points.values()), float)
    space = SearchSpace(curves.FIT_A_RANGE, curves.FIT_B_RANGE, 200, valleys=2)
    (a,), (b,), (mse,) = find_best_curves(
        SeriesBatch(np.array([len(weeks)]), weeks, spend), space
    )
    assert mse == pytest.approx(
        reference_curve_mse(weeks, spend, a, b), rel=1e-12, abs=1e-9
    )
    assert mse <= grid_search_curve(weeks, spend)[2] * (1 + 1e-9) + 1e-9


@pytest.mark.parametrize("trials", [2, 17, 300])
def test_search_respects_trial_budget(trials, monkeypatch):
    evaluated_positions = set()
    original_evaluate = SeriesBatch.evaluate

    def spy_evaluate(batch, space, position):
        evaluated_positions.add(float(np.squeeze(position)))
        return original_evaluate(batch, space, position)

    monkeypatch.setattr(SeriesBatch, "evaluate", spy_evaluate)
    batch = SeriesBatch(
        np.array([50]), np.array(WEEKS), np.array(list(CURVES["known"].values()))
    )
    find_best_curves(batch, SearchSpace((0, 100), (0, 1), trials))
    assert len(evaluated_positions) <= trials


def test_search_respects_parameter_bounds(spark):
    actual = curves.search_curves(
        build_series_df(spark, CURVES), KEY, (10, 60), (0.05, 0.5)
    ).toPandas()
    assert len(actual) == len(CURVES) - 1
    assert actual.a.between(10, 60).all() and actual.b.between(0.05, 0.5).all()


def test_franchise_fits_and_searches_match_grid_search(spark):
    tables = dirty_data_dir()
    series = load_franchise_series(spark, tables)
    fits = collect_by_key(cohorts.curve_fit(spark, tables), "series_id", "a", "b")
    search_results = collect_by_key(
        cohorts.curve_search(spark, tables), "series_id", "a", "b", "mse"
    )
    assert fits.keys() == search_results.keys() == series.keys()
    for series_id, points in series.items():
        weeks = points.week_no.to_numpy()
        spend = points.cum_spend.to_numpy()
        if (weeks > 0).sum() < 2:
            assert fits[series_id] == (None, None)
        else:
            assert_optimal_curve_fit(weeks, spend, *fits[series_id])
        a, b, mse = search_results[series_id]
        assert mse == pytest.approx(
            reference_curve_mse(weeks, spend, a, b), rel=1e-12, abs=1e-9
        )
        assert (
            mse
            <= grid_search_curve(weeks, spend, (0, 100_000), 1e-10)[2] * 1.001 + 1e-6
        )


def test_franchise_forecasts_and_backtests(spark):
    tables = data_dir("sf0.001")
    series = load_franchise_series(spark, tables)
    for series_id, forecast in (
        cohorts.curve_forecast(spark, tables).toPandas().groupby("series_id")
    ):
        assert sorted(forecast.week_no) == list(
            range(series[series_id].week_no.max() + 57)
        )
        assert sorted(forecast.actual.dropna()) == sorted(series[series_id].cum_spend)
    backtests = cohorts.curve_backtest(spark, tables).collect()
    assert backtests
    for row in backtests:
        points = series[row.series_id]
        is_test = points.week_no > points.week_no.max() - 8
        train, holdout = points[~is_test], points[is_test]
        assert_optimal_curve_fit(train.week_no, train.cum_spend, row.a, row.b)
        expected_mse = reference_curve_mse(
            holdout.week_no, holdout.cum_spend, row.a, row.b
        )
        assert row.test_mse == pytest.approx(expected_mse)


def test_first_repurchase_curves_by_market_segment(spark):
    first_repurchase_sql = """
        SELECT c_mktsegment AS segment,
            (min(o_orderdate::DATE) FILTER (later) - DATE '1998-01-01') // 7 AS week,
            first(o_totalprice ORDER BY o_orderdate, o_orderkey) FILTER (later) AS paid
        FROM (SELECT *, o_orderdate > DATE '1998-01-01' AS later FROM orders)
        JOIN customer ON o_custkey = c_custkey
        GROUP BY c_custkey, c_mktsegment HAVING min(o_orderdate) < DATE '1998-01-01'"""
    customers = run_sql(first_repurchase_sql, dirty_data_dir()).to_pandas()
    weeks = range(int(customers.week.max()) + 1)
    actual = cohorts.first_repurchase_curves(spark, dirty_data_dir()).collect()
    assert len(actual) == customers.segment.nunique()
    for row in actual:
        cohort = customers[customers.segment == row.segment]
        assert row[1:4] == pytest.approx(
            (len(cohort), cohort.week.count(), cohort.paid.sum())
        )
        spend = [cohort.paid[cohort.week <= week].sum() for week in weeks]
        assert_optimal_curve_fit(weeks, spend, row.a, row.b)


def test_forecasts_cover_every_week(spark):
    series_df = build_series_df(
        spark, {"s": {1: 10.0, 2: None, 4: 25.0, 5: None}, "short": {1: 1.0}}
    )
    forecast_df = curves.compute_fitted_values(
        series_df, curves.fit_curves(series_df, KEY), KEY, horizon_weeks=2
    )
    rows = sorted(forecast_df.collect())
    assert [(row.name, row.week_no) for row in rows] == [
        ("s", week) for week in range(7)
    ]
    assert [row.actual for row in rows] == [None, 10, None, None, 25, None, None]
    assert [row.is_forecast for row in rows] == [False] * 5 + [True] * 2
    assert [rows[week].fitted for week in (0, 1, 4)] == pytest.approx([0, 10, 25])


def test_backtest_excludes_holdout_weeks_from_fit(spark):
    shifted = {week: spend + 2 * (week > 41) for week, spend in CURVES["known"].items()}
    series_df = build_series_df(
        spark, {"shifted": shifted, "young": {1: 1.0, 8: 5.0, 9: 6.0}}
    )
    (actual,) = curves.backtest_curves(series_df, KEY).collect()
    assert actual[:3] == ("shifted", 42, 8)
    assert actual[3:] == pytest.approx(
        (49, 0.1, shifted[49], shifted[49] - 2, 4), rel=1e-6
    )
