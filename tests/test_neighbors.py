import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardrisk.operators import kd_tree
from cardrisk.operators.kd_tree import find_k_nearest
from cardrisk.operators.neighbors import (
    APPROXIMATE_SLACK,
    find_nearest_neighbors,
    find_neighbor_lists,
)
from cardrisk.plans import features_sql
from cardrisk.plans.features import approx_smote_neighbors
from cardrisk.sources.tables import create_literal_df
from tests.comparing import assert_rows_equal, collect_sorted_rows, run_sql

POINT_GENERATORS = {
    "uniform": lambda rng, n: rng.integers(0, 1000, (n, 6)),
    "full of ties": lambda rng, n: rng.integers(0, 3, (n, 6)),
    "far from the origin": lambda rng, n: rng.integers(0, 50, (n, 6)) + 10**15,
    "in distant clusters": lambda rng, n: rng.choice(9, (n, 6))
    + rng.choice(9, (n, 1)) * 1e7,
    "half identical": lambda rng, n: rng.integers(0, 99, (n, 6))
    * rng.integers(0, 2, (n, 1)),
    "all identical": lambda rng, n: np.ones((n, 6)),
    "heavy-tailed": lambda rng, n: rng.standard_cauchy((n, 6)),
}


def make_points(shape, size, seed=0):
    rng = np.random.default_rng(seed)
    return (
        POINT_GENERATORS[shape](rng, size).astype(float),
        rng.permutation(size) * 3 - size,
    )


def make_vectors_df(spark, points, ids):
    rows = zip(ids.tolist(), points.tolist())
    return create_literal_df(spark, rows, "txn_id bigint, features array<double>")


def brute_force_neighbors(points, ids, k=5):
    expected = []
    for point, txn_id in zip(points, ids.tolist()):
        sq_distances = ((points - point) ** 2).sum(axis=1)
        neighbor_indices = [
            index
            for index in np.lexsort((ids, sq_distances))[: k + 1]
            if ids[index] != txn_id
        ]
        for rank, index in enumerate(neighbor_indices[:k], start=1):
            expected.append(
                (txn_id, rank, int(ids[index]), float(np.sqrt(sq_distances[index])))
            )
    return expected


@settings(max_examples=40, deadline=None, database=None)
@given(
    st.sampled_from(list(POINT_GENERATORS)),
    st.integers(1, 900),
    st.integers(1, 8),
    st.integers(0, 99),
)
def test_local_search_matches_brute_force(shape, size, k, seed):
    points, ids = make_points(shape, size, seed)
    queries, _ = make_points(shape, 60, seed + 1)
    _, neighbor_ids, _ = find_k_nearest(
        points, ids, queries, np.full(60, np.inf), k, slack=0.0
    )
    expected_indices = [
        np.lexsort((ids, ((points - query) ** 2).sum(axis=1)))[:k] for query in queries
    ]
    assert neighbor_ids.tolist() == ids[np.concatenate(expected_indices)].tolist()


@pytest.mark.parametrize("shape", POINT_GENERATORS)
def test_search_across_small_cells_and_shards_matches_brute_force(spark, shape):
    points, ids = make_points(shape, 1500)
    actual = find_nearest_neighbors(
        make_vectors_df(spark, points, ids), task_values=6 * 200
    )
    assert_rows_equal(actual, brute_force_neighbors(points, ids))


@pytest.mark.parametrize("shape", ["full of ties", "all identical"])
def test_category_codes_are_equivalent_to_one_hot_encoding(spark, shape):
    numeric_features, ids = make_points(shape, 900)
    codes = np.random.default_rng(1).integers(-1, 30, (900, 2))
    one_hot = (codes[:, :, None] == np.arange(30)).reshape(900, -1)
    coded_df = make_vectors_df(spark, np.hstack([codes, numeric_features]), ids)
    actual = find_nearest_neighbors(coded_df, coded=[0, 1], task_values=8 * 400)
    assert_rows_equal(
        actual, brute_force_neighbors(np.hstack([one_hot, numeric_features]), ids)
    )


def test_search_is_exact_with_constant_split_axis(spark):
    points, ids = make_points("uniform", 600)
    points[:, 0] = 0
    actual = find_nearest_neighbors(
        make_vectors_df(spark, points, ids), axes=[0], task_values=6 * 200
    )
    assert_rows_equal(actual, brute_force_neighbors(points, ids))


@pytest.mark.parametrize("size", [0, 1, 2, 6])
def test_small_input_returns_all_other_rows_as_neighbors(spark, size):
    points, ids = make_points("uniform", size)
    actual = find_nearest_neighbors(make_vectors_df(spark, points, ids))
    assert_rows_equal(actual, brute_force_neighbors(points, ids))


def assert_high_neighbor_recall(actual, exact):
    assert [row[:2] for row in actual] == [row[:2] for row in exact]
    assert len(
        {
            (txn_id, neighbor_id)
            for txn_id, _, neighbor_id, _ in actual
            if neighbor_id != txn_id
        }
    ) == len(actual)
    distances, exact_distances = (
        np.reshape([row[3] for row in rows], (-1, 5)) for rows in (actual, exact)
    )
    assert (distances <= exact_distances * (1 + APPROXIMATE_SLACK)).all()
    assert (distances <= exact_distances[:, -1:] * (1 + 1e-12)).mean() > 0.95


def test_approximate_search_returns_true_distances(spark):
    points, ids = make_points("uniform", 4000)
    vectors = make_vectors_df(spark, points, ids)
    actual = collect_sorted_rows(
        find_nearest_neighbors(vectors, slack=APPROXIMATE_SLACK, task_values=6 * 300)
    )
    assert_high_neighbor_recall(actual, sorted(brute_force_neighbors(points, ids)))
    points_by_id = dict(zip(ids, points))
    true_distances = [
        np.linalg.norm(points_by_id[a] - points_by_id[b]) for a, _, b, _ in actual
    ]
    assert np.allclose([row[3] for row in actual], true_distances)


def test_approximate_smote_neighbors_have_high_recall(spark, data_dir):
    exact = run_sql(data_dir, features_sql.MINORITY_NEIGHBORS).to_pylist()
    actual = collect_sorted_rows(approx_smote_neighbors(spark, data_dir))
    assert_high_neighbor_recall(actual, sorted(tuple(row.values()) for row in exact))


@pytest.mark.parametrize("shape", ["uniform", "half identical"])
def test_returns_one_complete_neighbor_list_per_row(spark, shape):
    points, ids = make_points(shape, 900)
    neighbor_lists = find_neighbor_lists(
        make_vectors_df(spark, points, ids), task_values=6 * 200
    ).collect()
    assert len(neighbor_lists) == len(ids)
    actual = [
        (row.txn_id, rank, neighbor_id, float(np.sqrt(sq_distance)))
        for row in neighbor_lists
        for rank, (neighbor_id, sq_distance) in enumerate(
            zip(row.ids, row.squared, strict=True), start=1
        )
    ]
    assert sorted(actual) == sorted(brute_force_neighbors(points, ids))


@pytest.mark.parametrize("shape", POINT_GENERATORS)
def test_local_search_matches_one_hot_encoding_for_any_numeric_distribution(shape):
    numeric_features, ids = make_points(shape, 700)
    codes = np.random.default_rng(1).integers(-1, 3, (700, 4))
    one_hot_points = np.hstack(
        [numeric_features, *(codes == level for level in range(3))]
    )
    points = np.hstack([numeric_features, codes])
    search_radii = np.full(700, np.inf)
    _, neighbor_ids, _ = find_k_nearest(
        points, ids, points, search_radii, 6, 0.0, coded=range(6, 10)
    )
    expected_indices = [
        np.lexsort((ids, ((one_hot_points - query) ** 2).sum(axis=1)))[:6]
        for query in one_hot_points
    ]
    assert neighbor_ids.tolist() == ids[np.concatenate(expected_indices)].tolist()


def test_numeric_distance_prunes_pairs_before_categorical_comparison(monkeypatch):
    numeric_features, ids = make_points("uniform", 2000)
    points = np.hstack(
        [numeric_features, np.random.default_rng(1).integers(0, 3, (2000, 2))]
    )
    original_level_distances = kd_tree._level_distances
    recorded_distances = []

    def spy_level_distances(left, right):
        recorded_distances.append(original_level_distances(left, right))
        return recorded_distances[-1]

    monkeypatch.setattr(kd_tree, "_level_distances", spy_level_distances)
    find_k_nearest(points, ids, points, np.full(2000, np.inf), 6, 0.0, coded=[6, 7])
    assert sum(distances.size for distances in recorded_distances) < 20 * len(points)
