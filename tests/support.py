"""Helpers shared by the tests."""

import os
import re
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from decimal import Decimal
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortkit.functions.dates import as_datetime
from cohortkit.session import GROUP_ROW_LIMIT_KEY, session_setting
from cohortkit.sources.retail import SCHEMAS

TRANSACTION_SCHEMA = "customer_id string, transaction_id bigint, transaction_date timestamp_ntz, amount double"


def data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def dirty_data_dir() -> str:
    """Return the path of the optional dataset with extra nulls and duplicates, or else sf0.01."""
    return data_dir("odd") if Path(data_dir("odd")).exists() else data_dir("sf0.01")


def make_df(spark: SparkSession, rows, schema: str) -> DataFrame:
    """Create a small JVM-backed DataFrame, so that scanning it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_transactions(spark: SparkSession, rows, extra_schema: str = "") -> DataFrame:
    """Create a DataFrame from `(customer, id, timestamp or ISO string, amount, *extra)` rows."""
    parsed = [
        (customer_id, txn_id, ts and as_datetime(ts), *rest)
        for customer_id, txn_id, ts, *rest in rows
    ]
    return make_df(
        spark, parsed, ", ".join(filter(None, [TRANSACTION_SCHEMA, extra_schema]))
    )


def run_sql(sql: str, input_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{input_dir}/{table}.parquet'"
            )
        return pa.table(connection.sql(sql))


def _sort_rows(table: pa.Table) -> pd.DataFrame:
    """Sort rows by non-float columns first, so that rounding error cannot reorder them."""
    for position, column in enumerate(table.schema):
        if pa.types.is_list(column.type):
            serialized = pa.array(map(repr, table[position].to_pylist()), pa.string())
            table = table.set_column(position, column.name, serialized)
    sort_columns = sorted(
        table.schema, key=lambda column: pa.types.is_floating(column.type)
    )
    table = table.sort_by([(column.name, "ascending") for column in sort_columns])
    return table.to_pandas(date_as_object=False, integer_object_nulls=True)


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and rounding in doubles."""
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        assert (
            actual_field.type.id == expected_field.type.id
        ), f"{actual_field} is not {expected_field}"
    assert actual.num_rows == expected.num_rows
    left = _sort_rows(actual)
    right = _sort_rows(expected)
    for name in left:
        if left[name].dtype == float:
            np.testing.assert_allclose(
                left[name], right[name], rtol=1e-9, atol=1e-9, err_msg=name
            )
        elif not left[name].equals(right[name]):
            pd.testing.assert_series_equal(left[name], right[name], check_exact=True)


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert_same_table(actual.toArrow(), expected.toArrow())


def assert_matches_sql(actual: DataFrame, sql: str, input_dir: str) -> None:
    assert_same_table(actual.toArrow(), run_sql(sql, input_dir))


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Collect rows as `{key: value}` for one column, or `{key: (values...)}` for several."""
    rows = df.select(key, *columns).collect()
    result = {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}
    assert len(result) == len(rows), f"{key} is not unique"
    return result


def rows_of(df: DataFrame) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, df.collect()))


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def written_plans():
    """Capture the query plan of every DataFrame written to Parquet inside the block."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **options):
        plans.append(get_query_plan(writer._df))
        return original_write(writer, *args, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_and_write)
        yield plans


def run_with_plan_checks(query, *args) -> DataFrame:
    """Run a query and check its intermediate and final plans.

    Fail on any Cartesian product, broadcast nested loop join or row-at-a-time Python UDF.
    """
    with written_plans() as plans:
        result_df = query(*args)
    plan_text = "".join([*plans, get_query_plan(result_df)])
    assert not re.findall(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan_text
    )
    return result_df


def exact_total(amounts) -> float:
    return float(sum(Decimal(str(amount)) for amount in amounts if amount is not None))


def pairwise_auc(targets, scores) -> float:
    """Return the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    targets = np.asarray(targets)
    scores = np.asarray(scores)
    positives = scores[targets == 1]
    negatives = np.sort(scores[targets == 0])
    n_below, n_at_or_below = (
        np.searchsorted(negatives, positives, side) for side in ("left", "right")
    )
    return (n_below + n_at_or_below).sum() / 2 / len(positives) / len(negatives)


def override_group_row_limit(spark: SparkSession, limit: int = 20):
    """Lower the group row limit so small inputs exercise the hot-key and large-group code paths."""
    return session_setting(spark, GROUP_ROW_LIMIT_KEY, limit)


def reference_curve_mse(weeks, spend, a, b) -> float:
    return float(
        np.mean((a * -np.expm1(-b * np.asarray(weeks, float)) - np.asarray(spend)) ** 2)
    )


def grid_search_curve(weeks, spend, a_range=(1e-6, np.inf), min_rate=1e-6):
    """Return the best `(a, b, mse)` from a grid search over 20,001 rates."""
    spend = np.asarray(spend, float)
    rates = np.geomspace(min_rate, 1, 20_001)
    unit_curves = -np.expm1(-np.outer(rates, weeks))
    asymptotes = np.clip(
        unit_curves @ spend / np.maximum((unit_curves**2).sum(axis=1), 1e-300), *a_range
    )
    errors = ((asymptotes[:, None] * unit_curves - spend) ** 2).mean(axis=1)
    best_index = errors.argmin()
    return asymptotes[best_index], rates[best_index], errors[best_index]


def assert_optimal_curve_fit(weeks, spend, a, b) -> None:
    best_a, best_b, min_mse = grid_search_curve(weeks, spend)
    assert reference_curve_mse(weeks, spend, a, b) <= min_mse * (1 + 1e-9) + 1e-12
    assert (a, b) == pytest.approx((best_a, best_b), rel=1e-3)
