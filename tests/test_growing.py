import math
import pickle
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from cardrisk.models import bins, growing
from cardrisk.models.bins import ROOT_NODE_ID
from cardrisk.models.boosting import BoostingParams, FraudModel
from cardrisk.models.growing import N_ROWS, BinnedRows
from cardrisk.models.training_sets import (
    BALANCED,
    RAW,
    WEIGHTED,
    build_training_vectors,
)
from cardrisk.operators.encoding import FeatureEncoder, expand_vectors
from cardrisk.session import changed_settings
from cardrisk.sources.workspace import materialize_to_parquet
from tests.builders import make_df, make_transaction

N_TRANSACTIONS = 3000


@pytest.fixture(scope="module")
def history(spark):
    # Synthetic data: fraud probability increases with the amount and is higher for one card brand.
    samples = np.random.default_rng(0).integers(0, 1000, (N_TRANSACTIONS, 4)).tolist()
    rows = [
        make_transaction(
            n,
            amount=amount,
            old_balance=balance,
            cards=f"Brand {brand % 5}",
            outcome=amount + 300 * (brand % 5 == 0) > 2 * noise,
        )
        for n, (amount, balance, brand, noise) in enumerate(samples)
    ]
    return materialize_to_parquet(make_df(spark, rows), "history")


@pytest.fixture(scope="module")
def encoding(history):
    return FeatureEncoder.fit(history)


@pytest.mark.parametrize("run_name", [RAW, BALANCED, WEIGHTED])
def test_scores_match_mllib_gbt_classifier(history, encoding, run_name):
    params = BoostingParams(n_rounds=5, max_leaves=8, min_leaf_rows=100, max_bins=31)
    vectors_df = materialize_to_parquet(
        build_training_vectors(encoding, history, run_name), "vectors"
    )
    train_df = expand_vectors(vectors_df, encoding.n_levels).withColumn(
        "_vector", array_to_vector("features")
    )
    if run_name != WEIGHTED:
        train_df = train_df.withColumn("weight", F.lit(1.0))

    def collect_scores(booster):
        scored_df = booster.transform(train_df).select("txn_id", "probability")
        return {txn_id: probability[1] for txn_id, probability in scored_df.collect()}

    expected = collect_scores(GBTClassifier(**params.mllib_params()).fit(train_df))
    assert collect_scores(
        FraudModel.fit(encoding, vectors_df, params).booster
    ) == pytest.approx(expected)


def test_trees_use_all_rows_and_are_independent_of_partitioning(
    history, encoding, monkeypatch
):
    def fit_trees():
        binned_rows = BinnedRows.of(encoding, encoding.compact_vectors(history), 255, 1)
        trees = binned_rows.boost(7, 0.1, 3, 20)
        assert {tree.sums[ROOT_NODE_ID][N_ROWS] for tree in trees} == {N_TRANSACTIONS}
        return [(tree.splits, tree.gains, tree.step()[1].tolist()) for tree in trees]

    single_block_trees = fit_trees()
    monkeypatch.setattr(growing, "_FEWEST_TASK_ROWS", 1000)
    monkeypatch.setattr(growing, "_ROUNDS_PER_RESTART", 4)
    assert fit_trees() == single_block_trees


def test_cached_blocks_are_compact_and_unpersisted_after_boosting(
    spark, history, encoding
):
    replicated_df = history.crossJoin(spark.range(40)).withColumn(
        "txn_id", F.expr("40 * txn_id + id")
    )
    binned_rows = BinnedRows.of(
        encoding, encoding.compact_vectors(replicated_df), 255, 1
    )
    assert (
        binned_rows.blocks.map(pickle.dumps).map(len).sum() < 10 * 40 * N_TRANSACTIONS
    )
    [tree] = binned_rows.boost(1, 0.1, 1, 20)
    assert tree.sums[ROOT_NODE_ID][N_ROWS] == 40 * N_TRANSACTIONS
    assert not binned_rows.blocks.is_cached


def test_constant_features_produce_trees_without_splits(spark):
    history = make_df(
        spark, [make_transaction(n, outcome=n % 2 == 0) for n in range(100)]
    )
    encoding = FeatureEncoder.fit(history)
    model = FraudModel.fit(
        encoding, encoding.compact_vectors(history), BoostingParams(n_rounds=3)
    )
    assert {row.probability for row in model.score(history).collect()} == {0.5}


@pytest.mark.parametrize("weight", [None, "1 + outcome", "txn_id % 7 / 3"])
def test_trees_are_independent_of_block_and_codebook_size(
    history, encoding, monkeypatch, weight
):
    vectors_df = encoding.compact_vectors(history)
    vectors_df = (
        vectors_df.withColumn("weight", F.expr(weight)) if weight else vectors_df
    )

    def fit_trees():
        binned_rows = BinnedRows.of(encoding, vectors_df, 255, 1)
        return binned_rows.blocks.count(), [
            (tree.splits, tree.gains) for tree in binned_rows.boost(5, 0.1, 9, 2)
        ]

    n_large_blocks, expected = fit_trees()
    monkeypatch.setattr(bins, "_BLOCK_ROWS", 200)
    monkeypatch.setattr(growing, "_CODEBOOK_VALUES", 1)
    arrow_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000"}
    with changed_settings(history.sparkSession, arrow_batch_conf):
        n_small_blocks, trees = fit_trees()
    assert n_small_blocks > 5 * n_large_blocks
    assert trees == expected


def test_synthetic_rows_are_packed_separately_from_original_rows(history, encoding):
    vectors_df = materialize_to_parquet(
        build_training_vectors(encoding, history, BALANCED), "vectors"
    )
    rows_per_codebook = []
    for item in BinnedRows.of(encoding, vectors_df, 255, 1).blocks.collect():
        if "bundles" in item:
            rows_per_codebook.append(0)
        else:
            rows_per_codebook[-1] += len(item["codes"][0])
    assert sorted(rows_per_codebook) == [
        vectors_df.filter("is_synthetic").count(),
        N_TRANSACTIONS,
    ]


def test_small_training_set_limits_partition_count(spark, history, encoding):
    replicated_df = history.crossJoin(spark.range(40)).withColumn(
        "txn_id", F.expr("40 * txn_id + id")
    )
    binned_rows = BinnedRows.of(
        encoding, encoding.compact_vectors(replicated_df), 255, 1
    )
    assert binned_rows.blocks.getNumPartitions() == min(
        2, spark.sparkContext.defaultParallelism
    )


def test_concurrent_fits_split_available_cores(spark, history, encoding, monkeypatch):
    monkeypatch.setattr(growing, "_FEWEST_TASK_ROWS", 1)
    monkeypatch.setattr(growing, "_ROWS_PER_FURTHER_TASK", 1)
    vectors_df = encoding.compact_vectors(history)
    n_cores = spark.sparkContext.defaultParallelism
    for n_fits in (1, 3):
        binned_rows = BinnedRows.of(encoding, vectors_df, 255, 1, n_fits)
        assert binned_rows.blocks.getNumPartitions() == math.ceil(n_cores / n_fits)


def test_block_odds_match_reference_tree_traversal():
    columns = np.random.default_rng(2).integers(
        0, [[200], [200], [2], [3]], (4, 1001), np.uint8
    )
    splits = {1: (0, 90), 2: (2, 0), 3: (2, 0), 4: (1, 30), 7: (3, 1), 15: (0, 150)}
    node_values = np.linspace(-1, 1, 32)

    def find_leaf(row, node=ROOT_NODE_ID):
        if node not in splits:
            return node
        feature, threshold_bin = splits[node]
        return find_leaf(row, 2 * node + int(row[feature] > threshold_bin))

    blocks = bins.pack_blocks(np.array([0, 199, 398, 399, 401]), columns, np.ones(1001))
    _, block = bins.advanced(blocks, [(splits, node_values), ({}, node_values)])
    margins = (
        node_values[[find_leaf(row) for row in columns.T]] + node_values[ROOT_NODE_ID]
    )
    assert block["odds"] == pytest.approx(np.exp(2 * margins), rel=1e-14)


def test_class_weight_sums_are_derived_from_counts():
    rng = np.random.default_rng(3)
    columns = rng.integers(0, 100, (2, 500), np.uint8)
    outcome = rng.integers(0, 2, 500)
    codebook, *blocks = bins.pack_blocks(
        np.array([0, 99, 198]), columns, outcome, 0.7 + outcome
    )
    row_weighted_blocks = [
        block | {"weight": np.full(len(block["codes"][0]), block["weight"])}
        for block in blocks
    ]
    splits, unit = {ROOT_NODE_ID: (0, 40)}, 2.0**-38

    def sum_histograms(input_blocks):
        steps = [(splits, np.array([0, 0, -0.3, 0.2]))]
        return sum(
            bins.histograms([codebook, *input_blocks], steps, splits, [2, 3], 198, unit)
        ).tolist()

    assert [
        len(bins._compute_histogram_terms(block, None, unit)) for block in blocks
    ] == [1, 1]
    assert sum_histograms(blocks) == sum_histograms(row_weighted_blocks)


def test_histograms_count_and_sum_two_features_per_pass(monkeypatch):
    n_rows, original_add, passes = 40_000, np.add, []
    columns = np.random.default_rng(4).integers(0, 256, (8, n_rows), np.uint8)
    blocks = list(
        bins.pack_blocks(
            255 * np.arange(9), columns, np.ones(n_rows), np.full(n_rows, 0.7)
        )
    )

    def spy_add_at(sums, indices, values):
        passes.append((len(indices), values.itemsize))
        original_add.at(sums, indices, values)

    with monkeypatch.context() as patch:
        patch.setattr(
            np,
            "add",
            SimpleNamespace(
                at=spy_add_at,
                reduce=original_add.reduce,
                reduceat=original_add.reduceat,
            ),
        )
        sums = sum(bins.histograms(blocks, [], {}, [ROOT_NODE_ID], 8 * 255, 2.0**-26))
    assert sums[N_ROWS, 0, -1] == n_rows
    assert passes == [(n_rows, 8)] * 4


@pytest.mark.parametrize("unit", [2.0**-20, 2.0**-33])
@pytest.mark.parametrize("weights_differ", [False, True])
def test_histograms_match_reference_sums_regardless_of_bit_width(unit, weights_differ):
    n_rows, rng = 300_000, np.random.default_rng(5)
    n_bins = np.array([256, 256, 100, 3, 200])
    columns = rng.integers(0, n_bins[:, None], (len(n_bins), n_rows), np.uint8)
    columns[1, : n_rows * 9 // 10] = 255
    outcome = (rng.random(n_rows) < 0.8).astype(int)
    weight = rng.random(n_rows) if weights_differ else 1.7 - outcome
    offsets = np.cumsum([0, *(n_bins - 1)])
    blocks = list(bins.pack_blocks(offsets, columns, outcome, weight))
    node_values = np.array([0, 0, -0.3, 0.2])
    is_right = columns[0] > 240
    label = 2 * outcome - 1
    residual = 4 * label * weight / (1 + np.exp(2 * label * node_values[2 + is_right]))
    measures = [
        np.ones(n_rows),
        *(np.rint(values / unit) * unit for values in (weight, residual)),
    ]

    def compute_reference_histogram(measure, mask):
        bin_sums = [
            np.bincount(column[mask], measure[mask], n)[1:]
            for column, n in zip(columns, n_bins)
        ]
        return [*np.concatenate(bin_sums), measure[mask].sum()]

    steps = [({ROOT_NODE_ID: (0, 240)}, node_values)]
    all_rows_mask = np.ones(n_rows, bool)
    for splits, node_masks in [
        ({}, {ROOT_NODE_ID: all_rows_mask}),
        (
            {ROOT_NODE_ID: (0, 240), 3: (0, 9)},
            {2: ~is_right, 6: ~all_rows_mask, 7: is_right},
        ),
    ]:
        sums = sum(
            bins.histograms(blocks, steps, splits, list(node_masks), offsets[-1], unit)
        )
        assert sums.tolist() == [
            [compute_reference_histogram(measure, mask) for mask in node_masks.values()]
            for measure in measures
        ]
