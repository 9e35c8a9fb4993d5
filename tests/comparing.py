"""Helpers for inspecting Spark results and query plans, and for comparing results with DuckDB."""

import io
import math
from collections import Counter
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cardrisk.sources.folders import Folder
from cardrisk.sources.workspace import get_checkpoint_root


def run_sql(data_dir, sql):
    """Run ``sql`` in DuckDB with the tables in ``data_dir`` as views and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 1, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, float(f"{value:.13g}"))
    return (0, 0) if value is None else (1, value)


def _values_equal(left, right):
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right


def _to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_sorted_rows(df):
    """Collect a DataFrame's rows as a sorted list of tuples."""
    return sorted(_to_tuples(df.toArrow()), key=_sort_key)


def assert_rows_equal(df, expected):
    """Assert that the rows match in any order, including duplicates, with doubles equal to nine digits."""
    actual = collect_sorted_rows(df)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_equal(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df, data_dir, sql):
    """Assert that the column names, types and rows match DuckDB's result for ``sql``."""
    expected = run_sql(data_dir, sql)
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert df.schema.simpleString() == expected_schema.simpleString()
    assert_rows_equal(df, _to_tuples(expected))


def count_rows_per_partition(df):
    partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return list(Counter(partition_ids.to_pylist()).values())


def get_physical_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def auroc(labels, scores):
    """Return the fraction of positive/negative pairs where the positive scores higher; ties count half."""
    labels = np.asarray(labels, dtype=bool)
    scores = np.asarray(scores, dtype=float)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def count_materialized_tables(spark, prefix):
    """Count the intermediate tables the session has materialized under this name prefix."""
    return sum(
        name.startswith(f"{prefix}-")
        for name in Folder(spark, get_checkpoint_root(spark)).names()
    )
