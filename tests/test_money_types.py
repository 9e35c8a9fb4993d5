"""Operators return the same results for integer (minor unit), decimal and double money columns."""

import pytest
from pyspark.sql import functions as F

from cardrisk.operators import profiling, rules
from cardrisk.operators.drift import compute_psi
from cardrisk.operators.encoding import FeatureEncoder
from cardrisk.operators.fraud_rates import class_profile
from cardrisk.schema import MONEY_ATTRIBUTES
from cardrisk.sources import tables
from cardrisk.sources.folders import Folder
from tests.comparing import assert_rows_equal, collect_sorted_rows


def stored_and_encoded(rows):
    folder = Folder.new(rows.sparkSession, "encoding")
    FeatureEncoder.fit(rows).save(folder)
    return FeatureEncoder.load(folder).labelled_vectors(rows)


OPERATORS = {
    "encoding": stored_and_encoded,
    "profile": class_profile,
    "description": lambda rows: profiling.describe(rows, MONEY_ATTRIBUTES),
    "histograms": lambda rows: profiling.compute_histograms(rows, MONEY_ATTRIBUTES),
    "correlations": lambda rows: profiling.compute_correlations(rows, MONEY_ATTRIBUTES),
    "drift": lambda rows: compute_psi(rows, rows.filter("outcome")),
    "balances": rules.balance_mismatches,
}


def cast_decimals_to_double(rows):
    decimal_columns = [
        name for name, dtype in rows.dtypes if dtype.startswith("decimal")
    ]
    return rows.withColumns(
        {name: F.col(name).cast("double") for name in decimal_columns}
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_results_are_independent_of_money_column_type(spark, small_dir, name):
    history = tables.transactions(spark, small_dir)
    expected = collect_sorted_rows(OPERATORS[name](history))
    for dtype in ("decimal(18, 2)", "double"):
        cast_df = history.withColumns(
            {c: F.col(c).cast(dtype) for c in MONEY_ATTRIBUTES}
        )
        assert_rows_equal(cast_decimals_to_double(OPERATORS[name](cast_df)), expected)
