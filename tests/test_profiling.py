import numpy as np
import pytest
from pyspark.sql import functions as F

from cardrisk.jobs.exploration import explore
from cardrisk.operators import profiling, quantiles
from cardrisk.operators.drift import compute_psi
from cardrisk.operators.fraud_rates import class_profile, class_shares
from cardrisk.plans.profiling import approx_amount_quartiles, approx_distinct_values
from cardrisk.schema import ATTRIBUTES
from cardrisk.sources.tables import create_literal_df
from tests.builders import make_df, make_transaction
from tests.comparing import assert_rows_equal, collect_sorted_rows, run_sql


def test_class_shares_round_half_to_even(spark):
    df = create_literal_df(spark, [(True,)] + [(False,)] * 31, "outcome boolean")
    assert_rows_equal(class_shares(df), [(True, 1, 3.12), (False, 31, 96.88)])


def test_boxplot_summary_and_outliers(spark):
    df = create_literal_df(
        spark, [(True, v) for v in (1, 2, 3, 4, 5, 100)], "outcome boolean, v long"
    )
    assert_rows_equal(
        quantiles.compute_boxplot_summary(df, "v"),
        [(True, 1, 2.25, 3.5, 4.75, 100, 1, 5)],
    )
    assert_rows_equal(quantiles.find_iqr_outliers(df, "v"), [(True, 100, "high", 8.5)])


def test_value_equal_to_iqr_fence_is_not_an_outlier(spark):
    df = create_literal_df(
        spark, [(True, v) for v in (-2, 2, 3, 4, 7)], "outcome boolean, v long"
    )
    assert_rows_equal(quantiles.find_iqr_outliers(df, "v"), [(True, -2, "low", -1.0)])


def test_boxplot_stats_are_null_when_all_amounts_are_null(spark):
    df = make_df(spark, [make_transaction(1, amount=None, outcome=None)])
    assert_rows_equal(class_profile(df), [(None, 1, 100.0, 40.0, *[None] * 7)])


def test_preview_returns_distinct_rows_despite_many_duplicates(spark):
    df = spark.range(1000).select((F.col("id") / 100).cast("bigint").alias("key"))
    assert_rows_equal(profiling.preview(df, "key", 3), [(0,), (1,), (2,)])


def test_histograms_handle_full_int64_range(spark):
    rows = [
        (-(2**63), 2**62, True),
        (1, 2**62 + 4, None),
        (2**63 - 1, 2**62 + 10, True),
    ]
    df = create_literal_df(spark, rows, "wide long, narrow long, outcome boolean")
    bins = profiling.compute_histograms(df, ["wide", "narrow"]).select(
        "column_name", "bin_no"
    )
    assert_rows_equal(
        bins, [("wide", n) for n in (0, 5, 9)] + [("narrow", n) for n in (0, 4, 9)]
    )


@pytest.mark.parametrize("shift", [0, 2**62])
def test_correlation_is_shift_invariant(spark, shift):
    a, b = [1, 2, 4, 9], [3, 1, 4, 5]
    df = create_literal_df(
        spark, [(x + shift, y) for x, y in zip(a, b)], "a long, b long"
    )
    assert_rows_equal(
        profiling.compute_correlations(df, ["a", "b"]),
        [("a", "b", 4, np.corrcoef(a, b)[0, 1])],
    )


def test_psi_is_zero_for_identical_inputs(spark):
    df = make_df(spark, [make_transaction(n, amount=n) for n in range(50)])
    assert_rows_equal(compute_psi(df, df).select("psi", "n_unseen"), [(0.0, 0)] * 18)


def test_psi_is_null_for_empty_baseline(spark):
    df = make_df(spark, [make_transaction(n, amount=n) for n in range(5)])
    drift = compute_psi(make_df(spark, []), df).drop("column_name")
    assert_rows_equal(drift, [(1, None, 5)] * 18)


def test_approximate_quartiles_are_within_rank_tolerance(spark, data_dir):
    history = run_sql(
        data_dir, "SELECT outcome, amount FROM card_transactions"
    ).drop_null()
    estimates = collect_sorted_rows(approx_amount_quartiles(spark, data_dir))
    assert [row[0] for row in estimates] == [False, True]
    for outcome, n_rows, min_amount, *quartiles, max_amount in estimates:
        amounts = np.sort(
            history["amount"].to_numpy()[history["outcome"].to_numpy() == outcome]
        )
        assert (n_rows, min_amount, max_amount) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for quantile, estimate in zip((0.25, 0.5, 0.75), quartiles):
            ranks = np.flatnonzero(amounts == estimate) + 1
            assert np.abs(ranks - quantile * n_rows).min() <= 0.001 * n_rows + 1


def test_approximate_distinct_counts_are_within_tolerance(spark, data_dir):
    history = run_sql(data_dir, "SELECT * FROM card_transactions").to_pandas()
    estimates = collect_sorted_rows(approx_distinct_values(spark, data_dir))
    assert [row[0] for row in estimates] == sorted(ATTRIBUTES)
    for name, n_values, estimate in estimates:
        assert n_values == history[name].count()
        assert estimate == pytest.approx(history[name].nunique(), rel=0.05, abs=2)


def test_approximate_distinct_counts_are_accurate_across_cardinalities_and_ignore_duplicates(
    spark,
):
    cardinalities = {
        f"n{size}": size for size in (1, 30, 700, 8_000, 45_000, 90_000, 300_000)
    }
    df = spark.range(300_000).withColumns(
        {name: F.col("id") % n for name, n in cardinalities.items()}
    )

    def estimate_cardinalities(input_df):
        return collect_sorted_rows(
            profiling.approximate_distinct_counts(input_df, list(cardinalities)).drop(
                "n_values"
            )
        )

    estimates = estimate_cardinalities(df)
    assert dict(estimates) == pytest.approx(cardinalities, rel=0.025)
    assert estimate_cardinalities(df.union(df).repartition(3)) == estimates


def test_approximate_quartiles_preserve_large_integer_precision(spark):
    amounts = [2**60 + 2 * n + 1 for n in range(8)]
    df = make_df(
        spark, [make_transaction(n, amount=amount) for n, amount in enumerate(amounts)]
    )
    expected = (False, 8, *(amounts[index] for index in (0, 1, 3, 5, 7)))
    assert_rows_equal(
        quantiles.approximate_five_number_summary(df, "amount"), [expected]
    )


def test_explore_reports_row_count_and_schema(spark, folder):
    df = make_df(spark, [make_transaction(1), make_transaction(1), make_transaction(2)])
    explore(df, folder)
    assert folder.read_json("table.json") == {"n_rows": 3, "schema": dict(df.dtypes)}
