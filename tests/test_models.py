from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array
from cardrisk.models import linear
from cardrisk.models.boosting import BoostingParams, with_class_weights
from cardrisk.models.training_sets import RAW, TrainingSets, fit_on_all
from cardrisk.schema import ATTRIBUTES, INCOMING
from cardrisk.sources import tables
from tests.builders import at, make_df, make_transaction
from tests.comparing import assert_rows_equal, get_physical_plan, collect_sorted_rows

SMALL_BOOSTING_CONFIG = BoostingParams(n_rounds=4, max_leaves=8)


@pytest.fixture(scope="module")
def sets(spark, small_dir):
    return TrainingSets.prepare(tables.transactions(spark, small_dir))


@pytest.fixture(scope="module")
def model(sets):
    return sets.fit(RAW, SMALL_BOOSTING_CONFIG)


def probabilities(model, df):
    return model.score(df).select("txn_id", "probability")


def test_fit_is_independent_of_row_order_and_partitioning(
    spark, small_dir, sets, model
):
    reordered = tables.transactions(spark, small_dir).orderBy("amount").repartition(5)
    refitted = TrainingSets.prepare(reordered).fit(RAW, SMALL_BOOSTING_CONFIG)
    assert_rows_equal(
        probabilities(refitted, sets.test),
        collect_sorted_rows(probabilities(model, sets.test)),
    )


def test_fit_raises_without_usable_rows(spark):
    with pytest.raises(ValueError, match="no usable transactions"):
        fit_on_all(
            make_df(spark, [make_transaction(1, outcome=None)]),
            RAW,
            SMALL_BOOSTING_CONFIG,
        )


def test_scoring_handles_nulls_and_unseen_categories(spark, model):
    rows = [
        make_transaction(1, **dict.fromkeys(ATTRIBUTES)),
        make_transaction(2, cards="never seen"),
    ]
    for row in model.score(make_df(spark, rows, INCOMING)).collect():
        assert 0 < row.probability < 1
        assert row.prediction == (row.probability > 0.5)


def test_class_weights_give_each_class_half_the_total_weight(sets):
    weighted = with_class_weights(sets.encoding.labelled_vectors(sets.train))
    expected_weight = sets.train.count() / 2
    assert_rows_equal(
        weighted.groupBy("outcome").sum("weight"),
        [(0, expected_weight), (1, expected_weight)],
    )


@pytest.fixture(scope="module")
def abroad_is_fraud(spark):
    rows = [
        make_transaction(
            n,
            txn_domain="Abroad" if n % 3 else "Local",
            outcome=n % 3 > 0,
            amount=n % 7,
        )
        for n in range(600)
    ]
    history = make_df(spark, rows)
    return history, fit_on_all(history, RAW, SMALL_BOOSTING_CONFIG)


def test_odds_ratios_are_empty_for_single_class(spark):
    assert linear.compute_odds_ratios(
        make_df(spark, [make_transaction(1), make_transaction(2)])
    ).isEmpty()


@pytest.mark.parametrize("max_leaves", [1, 32, 1024])
def test_scores_and_leaves_match_mllib_without_udfs(spark, max_leaves):
    # Synthetic data with random labels, so the trees grow to their size limit.
    samples = np.random.default_rng(0).integers(0, 1000, (4000, 4)).tolist()
    rows = [
        make_transaction(
            n, amount=amount, cvv=cvv, cards=f"Brand {brand % 9}", outcome=noise < 500
        )
        for n, (amount, cvv, brand, noise) in enumerate(samples)
    ]
    params = BoostingParams(n_rounds=3, max_leaves=max_leaves, min_leaf_rows=2)
    model = fit_on_all(make_df(spark, rows), RAW, params)
    edge_cases = [
        make_transaction(-1, **dict.fromkeys(ATTRIBUTES)),
        make_transaction(-2, cards="never seen"),
    ]
    input_df = make_df(spark, rows[:500] + edge_cases)

    vectors = model.encoding.with_features(input_df).withColumn(
        "_vector", array_to_vector("features")
    )
    expected = model.booster.transform(vectors, {model.booster.leafCol: "leaves"})
    expected_scores = expected.select(
        "txn_id", vector_to_array("probability")[1], "prediction"
    )
    expected_leaves = expected.select(
        "txn_id", vector_to_array("leaves").cast("array<int>")
    )
    scored_df = model.score(input_df)
    leaves_df = model.with_leaves(input_df)
    assert_rows_equal(
        scored_df.select("txn_id", "probability", "prediction"),
        collect_sorted_rows(expected_scores),
    )
    assert collect_sorted_rows(
        leaves_df.select("txn_id", "leaves")
    ) == collect_sorted_rows(expected_leaves)
    assert "UDF(" not in get_physical_plan(scored_df) + get_physical_plan(leaves_df)
