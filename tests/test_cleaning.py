import pytest

from cardrisk.operators import joins
from cardrisk.operators.cleaning import (
    clean_ages,
    impute_mean,
    get_reusable_training_rows,
    get_usable_rows,
)
from cardrisk.sources.tables import create_literal_df
from tests.builders import make_df, make_transaction
from tests.comparing import assert_rows_equal

NAN = float("nan")


def make_ages_df(spark, values, data_type="double"):
    return create_literal_df(
        spark, [(value,) for value in values], f"customer_age {data_type}"
    )


@pytest.mark.parametrize(
    ("kind", "values", "expected"),
    [
        ("double", [20, 21, 21, None, NAN], [20, 21, 21, 21, 21]),
        ("double", [20, 21, None], [20, 21, 21]),
        ("double", [-0.5, 2.5, 0.49999999999999994], [-1, 3, 0]),
        ("int", [20, 21, 21, None], [20, 21, 21, 20]),
        ("double", [], []),
    ],
)
def test_ages_are_imputed_and_rounded(spark, kind, values, expected):
    cleaned_df = clean_ages(make_ages_df(spark, values, kind))
    assert_rows_equal(cleaned_df, [(age,) for age in expected])
    assert_rows_equal(clean_ages(cleaned_df), [(age,) for age in expected])


def test_clean_ages_raises_when_all_ages_are_missing(spark):
    with pytest.raises(ValueError, match="customer_age"):
        clean_ages(make_ages_df(spark, [None, NAN]))


def test_impute_mean_uses_per_column_means(spark):
    df = create_literal_df(
        spark, [(1.0, None), (2.0, 8.0), (None, 9.0)], "a double, b double"
    )
    assert_rows_equal(impute_mean(df, ["a", "b"]), [(1.0, 8.5), (2.0, 8.0), (1.5, 9.0)])


def test_usable_rows_allow_missing_values_only_in_age_and_string_columns(spark):
    rows = [
        make_transaction(1, customer_age=NAN, gender=None),
        make_transaction(1, customer_age=NAN, gender=None),
        make_transaction(2, outcome=None),
        make_transaction(3, atm=None),
    ]
    assert_rows_equal(get_usable_rows(make_df(spark, rows)).select("txn_id"), [(1,)])


@pytest.mark.parametrize(("broadcast_rows", "n_written"), [(1000, 5), (1, 53)])
def test_only_rows_with_duplicate_ids_are_rewritten(
    spark, monkeypatch, broadcast_rows, n_written
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    rows = [make_transaction(n) for n in (*range(50), 1, 1)] + [
        make_transaction(2, amount=99)
    ]
    rows += [make_transaction(n) | {"txn_id": None} for n in (3, 3, 4)]
    rows += [make_transaction(n, outcome=None) for n in (60, 60, 61)]
    history_df = make_df(spark, rows)
    usable_df = get_reusable_training_rows(history_df)
    assert usable_df.count() == 53
    assert usable_df.exceptAll(get_usable_rows(history_df)).isEmpty()
    written_paths = [path for path in usable_df.inputFiles() if "/usable-" in path]
    assert spark.read.parquet(*written_paths).count() == n_written
