"""NumPy routines for nearest-neighbour search: k-d tree partitioning and search within a cell."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np

_LEAF_SIZE = 256
_QUERIES_PER_CHUNK = 8192
# Distinct levels are at least 1 apart. Scaling their codes by this factor keeps them closer than
# that, so bounding-box distances remain lower bounds.
_CODE_SCALE = 2.0**-32


@dataclass(frozen=True)
class KdTree:
    """An array-backed k-d tree.

    Node ``i`` routes a point to node ``child[i]`` if its coordinate on ``axis[i]`` is at most
    ``cut[i]``, and otherwise to ``child[i] + 1``. Leaves have child 0. ``low`` and ``high`` hold
    each node's bounding box on the ``box_axes``.
    """

    axis: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    low: np.ndarray | None = None
    high: np.ndarray | None = None

    @classmethod
    def grow(cls, points: np.ndarray, max_leaf_size: int, min_leaf_size: int) -> KdTree:
        """Split nodes larger than ``max_leaf_size``, creating no leaf under ``min_leaf_size``."""
        node_indices, nodes = [np.arange(len(points))], []
        while len(nodes) < len(node_indices):
            indices, node_indices[len(nodes)] = node_indices[len(nodes)], None
            split = (
                _find_median_split(points[indices], min_leaf_size)
                if len(indices) > max_leaf_size
                else None
            )
            nodes.append((*split, len(node_indices)) if split else (0, 0.0, 0))
            if split:
                is_left = points[indices, split[0]] <= split[1]
                node_indices += [indices[is_left], indices[~is_left]]
        return cls(*map(np.array, zip(*nodes)))

    @property
    def box_axes(self) -> np.ndarray:
        return np.unique(self.axis)

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        nodes = np.zeros(len(points), dtype=np.int64)
        while (active := np.flatnonzero(self.child[nodes])).size:
            current = nodes[active]
            nodes[active] = self.child[current] + (
                points[active, self.axis[current]] > self.cut[current]
            )
        return nodes

    def around(self, leaves: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> KdTree:
        """Return a copy whose bounding boxes enclose the corner pairs assigned to each leaf."""
        low = np.full((len(self.child), len(self.box_axes)), np.inf)
        high = -low
        np.minimum.at(low, leaves, lows[:, self.box_axes])
        np.maximum.at(high, leaves, highs[:, self.box_axes])
        for node in np.flatnonzero(self.child)[::-1]:
            children = slice(self.child[node], self.child[node] + 2)
            low[node], high[node] = low[children].min(axis=0), high[children].max(
                axis=0
            )
        return replace(self, low=low, high=high)

    def within(
        self, points: np.ndarray, reach: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each point index with every leaf whose box is within squared radius ``reach``."""
        points = points[:, self.box_axes]
        rows = np.arange(len(points))
        nodes = np.zeros(len(points), dtype=np.int64)
        matched_rows = [rows[:0]]
        matched_leaves = [nodes[:0]]
        while rows.size:
            box_offsets = (
                points[rows].clip(self.low[nodes], self.high[nodes]) - points[rows]
            )
            # Allow for rounding error, as box and point distances are summed in different orders.
            in_range = _squared_norms(box_offsets) <= reach[rows] * (1 + 1e-9)
            is_leaf = self.child[nodes] == 0
            matched_rows.append(rows[in_range & is_leaf])
            matched_leaves.append(nodes[in_range & is_leaf])
            rows = np.repeat(rows[in_range & ~is_leaf], 2)
            nodes = (self.child[nodes[in_range & ~is_leaf], None] + (0, 1)).ravel()
        return np.concatenate(matched_rows), np.concatenate(matched_leaves)


def _find_median_split(
    points: np.ndarray, min_leaf_size: int
) -> tuple[int, float] | None:
    """Return the most balanced split on the highest-variance axis that meets ``min_leaf_size``."""
    for axis in np.argsort(-points.var(axis=0), kind="stable"):
        values = np.sort(points[:, axis])
        left_sizes = np.flatnonzero(values[:-1] < values[1:]) + 1
        left_sizes = left_sizes[
            np.minimum(left_sizes, len(values) - left_sizes) >= min_leaf_size
        ]
        if left_sizes.size:
            return (
                axis,
                values[left_sizes[np.abs(2 * left_sizes - len(values)).argmin()] - 1],
            )
    return None


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _top_k_per_group(
    groups: np.ndarray, order: tuple[np.ndarray, ...], limit: int
) -> np.ndarray:
    """Return the indices of each group's first ``limit`` entries, sorted by group and ``order``."""
    indices = np.lexsort((*reversed(order), groups))
    sorted_groups = groups[indices]
    return indices[
        np.arange(len(sorted_groups)) - np.searchsorted(sorted_groups, sorted_groups)
        < limit
    ]


def _group_by_leaf(rows: np.ndarray, leaves: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(leaves)
    leaf_ids, starts = np.unique(leaves[order], return_index=True)
    return dict(zip(leaf_ids, np.split(rows[order], starts[1:])))


def limit_duplicate_points(
    points: np.ndarray, ids: np.ndarray, limit: int
) -> np.ndarray:
    """Return the indices of the ``limit`` smallest ids in each group of identical points."""
    point_bytes = (
        np.ascontiguousarray(points)
        .view(f"V{points.itemsize * points.shape[1]}")
        .ravel()
    )
    return _top_k_per_group(
        np.unique(point_bytes, return_inverse=True)[1], (ids,), limit
    )


def find_k_nearest(
    points: np.ndarray,
    ids: np.ndarray,
    queries: np.ndarray,
    reach: np.ndarray,
    k: int,
    slack: float,
    coded: Sequence[int] = (),
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, point id and squared distance of each query's ``k`` nearest points.

    Points beyond a query's squared search radius ``reach`` are excluded, and ties go to the
    smaller id. Leaves are pruned unless they could hold a point that is closer by a factor of
    ``1 + slack``. The ``coded`` positions hold level codes (negative if missing) and contribute
    to the distance as if one-hot encoded.
    """
    is_categorical = np.isin(np.arange(points.shape[1]), coded)
    scale = np.where(is_categorical, _CODE_SCALE, 1.0)
    scaled_points = points * scale
    scaled_queries = queries * scale
    tree = KdTree.grow(scaled_points, _LEAF_SIZE, k)
    leaves = tree.leaf_of(scaled_points)
    tree = tree.around(leaves, scaled_points, scaled_points)
    indices_by_leaf = _group_by_leaf(np.arange(len(points)), leaves)
    reach, query_leaves, candidates = reach.copy(), tree.leaf_of(scaled_queries), []
    point_codes, query_codes = (
        matrix.T[is_categorical].astype(np.int32) for matrix in (points, queries)
    )
    # In approximate search (slack > 0) the radius affects the results, so it must not be widened
    # by an upper bound on the level distance.
    max_level_distance = None if slack else 2 * len(point_codes)
    points, queries = (
        matrix.compress(~is_categorical, 1) for matrix in (points, queries)
    )

    def search_leaves(query_indices: np.ndarray, leaf_ids: np.ndarray) -> None:
        for leaf, rows in _group_by_leaf(query_indices, leaf_ids).items():
            level_distance_fn = partial(
                _level_distances,
                query_codes[:, rows, None],
                point_codes[:, indices_by_leaf[leaf]],
            )
            row, column, reach[rows] = _find_candidate_pairs(
                queries[rows],
                points[indices_by_leaf[leaf]],
                level_distance_fn,
                max_level_distance,
                reach[rows],
                k,
            )
            query_idx = rows[row]
            point_idx = indices_by_leaf[leaf][column]
            sq_distances = _squared_norms(
                queries.take(query_idx, 0) - points.take(point_idx, 0)
            )
            level_distances = _level_distances(
                query_codes.take(query_idx, 1), point_codes.take(point_idx, 1)
            )
            candidates.append(
                (query_idx, ids[point_idx], sq_distances + level_distances)
            )

    # Sort queries by leaf so that each chunk is spatially local and searches the same few leaves.
    for chunk in np.array_split(
        np.argsort(query_leaves), len(queries) // _QUERIES_PER_CHUNK + 1
    ):
        search_leaves(chunk, query_leaves[chunk])
        rows, nearby_leaves = tree.within(
            scaled_queries[chunk], reach[chunk] / (1 + slack) ** 2
        )
        is_other_leaf = nearby_leaves != query_leaves[chunk[rows]]
        search_leaves(chunk[rows[is_other_leaf]], nearby_leaves[is_other_leaf])
    query_idx, point_ids, sq_distances = map(np.concatenate, zip(*candidates))
    in_range = np.flatnonzero(sq_distances <= reach[query_idx])
    top_k = in_range[
        _top_k_per_group(
            query_idx[in_range], (sq_distances[in_range], point_ids[in_range]), k
        )
    ]
    return query_idx[top_k], point_ids[top_k], sq_distances[top_k]


def _level_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the Hamming distance between one-hot encodings. Axis 0 indexes the code positions."""
    dtype = np.min_scalar_type(2 * len(left))
    n_set = (left >= 0).sum(axis=0, dtype=dtype) + (right >= 0).sum(axis=0, dtype=dtype)
    n_matches = np.zeros_like(n_set)
    for left_codes, right_codes in zip(
        left, np.ascontiguousarray(np.where(right < 0, -2, right))
    ):
        n_matches += (left_codes == right_codes).view(np.uint8)
    return n_set - 2 * n_matches


def _find_candidate_pairs(
    queries: np.ndarray,
    points: np.ndarray,
    level_distance_fn: Callable[[], np.ndarray],
    max_level_distance: int | None,
    reach: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query and point indices of top-``k`` candidates, and the tightened ``reach``.

    A matrix product computes distances quickly but with rounding error, so they are only used to
    prune pairs, with a tolerance for that error. The caller computes exact distances for the few
    that remain. ``level_distance_fn`` returns the categorical part of each pair's squared distance.
    It is not called if its upper bound ``max_level_distance`` is enough to prune nearly all pairs.
    """
    queries, points = queries - points[0], points - points[0]
    query_sq_norms = _squared_norms(queries)
    point_sq_norms = _squared_norms(points)
    partial_distances = queries @ (-2 * points.T)
    partial_distances += point_sq_norms

    def prune_pairs(
        max_included: int, max_omitted: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        magnitude = query_sq_norms + point_sq_norms.max() + max_included + max_omitted
        tolerance = 4 * (points.shape[1] + 4) * np.finfo(float).eps * magnitude
        is_candidate = (
            partial_distances <= (reach + tolerance - query_sq_norms)[:, None]
        )
        new_reach = reach.copy()
        rows_with_k = np.flatnonzero(is_candidate.sum(axis=1, dtype=np.uint32) >= k)
        if rows_with_k.size:
            row_distances = partial_distances[rows_with_k]
            kth_bound = (
                np.partition(row_distances, k - 1, axis=1)[:, k - 1]
                + tolerance[rows_with_k]
                + max_omitted
            )
            new_reach[rows_with_k] = np.minimum(
                reach[rows_with_k], kth_bound + query_sq_norms[rows_with_k]
            )
            is_candidate[rows_with_k] &= (
                row_distances <= (kth_bound + tolerance[rows_with_k])[:, None]
            )
        return *np.divmod(np.flatnonzero(is_candidate), len(points)), new_reach

    if max_level_distance is not None:
        pairs = prune_pairs(0, max_level_distance)
        if not max_level_distance or len(pairs[0]) <= 2 * k * len(queries):
            return pairs
    level_distances = level_distance_fn()
    partial_distances += level_distances
    return prune_pairs(level_distances.max(), 0)
