import math

import numpy as np
import pytest

from cohortkit.modeling.bands import ScoreBands
from cohortkit.modeling.binner import QuantileBinner
from cohortkit.operators import quantiles
from tests.support import collect_by_key, make_df, override_group_row_limit

SCHEMA = "id int, recency double, frequency double, monetary double"
SAMPLE_ROWS = [
    (1, 10, 5, 1000),
    (2, 150, 1, 0),
    (3, 30, 8, 1500),
    (4, 200, 2, 300),
    (5, 50, 10, 2000),
]
TIED_ROWS = [(1, 10, 1, 100), (2, 20, 1, 200), (3, 10, 2, 100)]


@pytest.mark.parametrize(
    ("rows", "bins", "recency_edges", "expected"),
    [
        (
            SAMPLE_ROWS,
            5,
            [10, 26, 42, 90, 160, 200],
            ["533", "211", "444", "122", "355"],
        ),
        (
            SAMPLE_ROWS,
            3,
            [10, 36.66666667, 116.66666667, 200],
            ["322", "111", "333", "111", "233"],
        ),
        (TIED_ROWS, 5, [10, 12, 16, 20], ["511", "313", "531"]),
    ],
)
def test_edges_and_bins_match_known_values(spark, rows, bins, recency_edges, expected):
    customers_df = make_df(spark, rows, SCHEMA)
    binner = QuantileBinner(bins).fit(customers_df)
    assert binner.edges["recency"] == recency_edges
    binned_rows = sorted(binner.transform(customers_df).collect())
    assert ["".join(map(str, row[4:])) for row in binned_rows] == expected


def test_saved_edges_apply_to_new_data(spark, tmp_path):
    path = str(tmp_path / "edges.json")
    QuantileBinner(measures=["monetary"]).fit(make_df(spark, SAMPLE_ROWS, SCHEMA)).save(
        spark, path
    )
    cases = {
        "0": 1,
        " 240 ": 1,
        "240.01": 2,
        "2e3": 5,
        "-1": None,
        "2001": None,
        "n/a": None,
    }
    input_df = make_df(spark, [(text,) for text in cases], "monetary string")
    binned_df = QuantileBinner.load(spark, path).transform(input_df)
    assert collect_by_key(binned_df, "monetary", "monetary_bin") == cases


def test_constant_and_empty_measures_have_no_bins(spark):
    df = make_df(spark, [(1, 3, None, 1), (2, 3, math.nan, 2)], SCHEMA)
    binner = QuantileBinner().fit(df)
    assert (binner.edges["recency"], binner.edges["frequency"]) == ([3], [])
    actual = [row[4:] for row in sorted(binner.transform(df).collect())]
    assert actual == [(None, None, 1), (None, None, 5)]


def test_transform_before_fit_raises(spark):
    with pytest.raises(ValueError, match="fit"):
        QuantileBinner().transform(make_df(spark, SAMPLE_ROWS, SCHEMA))


def test_quantiles_of_large_column_with_many_ties(spark):
    df = spark.range(30_001).selectExpr(
        "if(id % 2 = 0, 1, pmod(xxhash64(id), 99991) / 7) AS x"
    )
    values = np.sort(df.toPandas().x)
    with override_group_row_limit(spark):
        exact_edges = collect_by_key(
            quantiles.exact_quantiles(df, ["x"], 7), "quantile_no", "edge"
        )
    assert [exact_edges[k] for k in range(8)] == pytest.approx(
        np.quantile(values, np.arange(8) / 7)
    )

    approx_edges = collect_by_key(
        quantiles.approx_quantiles(df, ["x"], 5), "quantile_no", "edge"
    )
    assert (approx_edges[0], approx_edges[5]) == (values[0], values[-1])
    for k in range(1, 5):
        assert values[6_000 * k - 150] <= approx_edges[k] <= values[6_000 * k + 150]


def test_score_on_edge_is_assigned_to_lower_band(spark):
    values = [0.0, 0.11, 0.1100001, 0.12, 1.0, None, math.nan]
    scores_df = make_df(spark, enumerate(values), "n int, score double")
    actual = [row[2:] for row in sorted(ScoreBands().assign(scores_df).collect())]
    assert (
        actual
        == [(1, "Low")] * 2 + [(2, "Medium")] * 2 + [(3, "High")] + [(None, None)] * 2
    )


def test_saved_bands_round_trip_and_cannot_be_overwritten(spark, tmp_path):
    path = str(tmp_path / "bands.json")
    bands = ScoreBands((0.5,), ("Cold", "Warm"))
    bands.save(spark, path)
    with pytest.raises(FileExistsError):
        ScoreBands().save(spark, path)
    assert ScoreBands.load(spark, path) == bands


@pytest.mark.parametrize("edges", [(0.2, 0.1), (0.1,)])
def test_rejects_invalid_band_edges(edges):
    with pytest.raises(ValueError):
        ScoreBands(edges)
