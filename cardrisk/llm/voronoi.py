"""Jaccard similarity join of a region that fits in one task, using recursive pivot partitioning.

Jaccard distance is a metric. Let p be the pivot nearest to x, and let y lie within the join radius
of x. By the triangle inequality, p is then at most two radii further from y than y's own nearest
pivot. A Voronoi cell plus a window of that width therefore contains every match of its members.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa

from cardrisk.llm.blocks import sorted_distinct, split_lists

N_PIVOTS = 9
# A split must reduce comparisons to this fraction. Otherwise the windows cover the whole region.
MAX_SPLIT_RATIO = 0.7
# Widens each bound by far more than double-precision rounding error.
DISTANCE_TOLERANCE = 1e-9
_BLOCK_ROWS = 256
_BLOCK_COLUMNS = 2048


def window_width(threshold: Fraction) -> float:
    return 2 * float(1 - threshold) + DISTANCE_TOLERANCE


def join_region(region: pa.Table, threshold: Fraction) -> pa.Table:
    """Match a region's ``home`` rows against its ``partner`` rows without materializing the pairs.

    Returns each matched ``node`` with its ``anchor``, the minimum node in its connected component
    within the region. For home rows, ``n_links`` is the total ``weight`` of the matching partners.
    ``shingles`` may contain only a set's symmetric difference with a reference set shared by the
    region; ``size`` is always the size of the full set.
    """
    region = region.sort_by("node")
    nodes = region["node"].to_numpy()
    weights = region["weight"].to_numpy()
    homes, partners = (
        np.flatnonzero(region[role].to_numpy()) for role in ("home", "partner")
    )
    n_links = np.zeros(len(nodes), np.int64)
    component_ids = nodes.copy()
    sets = split_lists(region["shingles"])
    sizes = region["size"].to_numpy().astype(np.int64)
    for rows, columns, is_match in _iter_link_blocks(
        sets, sizes, homes, partners, threshold
    ):
        is_match &= nodes[rows, None] != nodes[columns]
        n_links[rows] = is_match @ weights[columns]
        for row, row_matches in zip(rows, is_match):
            ids_to_merge = np.append(
                component_ids[columns[row_matches]], component_ids[row]
            )
            if ids_to_merge.min() < ids_to_merge.max():
                component_ids[np.isin(component_ids, ids_to_merge)] = ids_to_merge.min()
    result = pa.table({"node": nodes, "anchor": component_ids, "n_links": n_links})
    return result.filter((n_links > 0) | (component_ids != nodes))


def _iter_link_blocks(
    sets: Sequence[np.ndarray],
    sizes: np.ndarray,
    homes: np.ndarray,
    partners: np.ndarray,
    threshold: Fraction,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield match-matrix blocks as (rows, columns, values), with each home row in at most one."""
    stored_sizes = np.array([len(shingles) for shingles in sets])

    def compare(rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        intersection = _compute_intersection_sizes(
            [sets[row] for row in rows], [sets[row] for row in columns]
        )
        sym_diff = stored_sizes[rows, None] + stored_sizes[columns] - 2 * intersection
        union = (sizes[rows, None] + sizes[columns] + sym_diff) // 2
        return (
            sym_diff / union,
            (union - sym_diff) * threshold.denominator >= union * threshold.numerator,
        )

    pending = [(homes, partners)]
    while pending:
        homes, partners = pending.pop()
        if not len(homes) or not len(partners):
            continue
        pivots = homes[:: -(-len(homes) // N_PIVOTS)]
        homes = np.setdiff1d(homes, pivots, assume_unique=True)
        all_rows = np.union1d(homes, partners)
        distances, is_match = compare(pivots, all_rows)
        partner_indices = np.searchsorted(all_rows, partners)
        yield pivots, partners, is_match[:, partner_indices]
        if not len(homes):
            continue

        nearest_pivot = distances.argmin(axis=0)[np.searchsorted(all_rows, homes)]
        in_window = (distances <= distances.min(axis=0) + window_width(threshold))[
            :, partner_indices
        ]
        cells = [
            (homes[nearest_pivot == cell], partners[in_window[cell]])
            for cell in range(len(pivots))
        ]
        if sum(len(a) * len(b) for a, b in cells) <= MAX_SPLIT_RATIO * len(homes) * len(
            partners
        ):
            pending += cells
            continue
        for start in range(0, len(homes), _BLOCK_ROWS):
            rows = homes[start : start + _BLOCK_ROWS]
            yield rows, partners, compare(rows, partners)[1]


def _compute_intersection_sizes(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices of common shingles."""
    common_shingles = np.intersect1d(
        *(sorted_distinct(np.concatenate(side)) for side in (left, right)),
        assume_unique=True,
    )
    counts = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(common_shingles), _BLOCK_COLUMNS):
        columns = common_shingles[start : start + _BLOCK_COLUMNS]
        counts += (
            _build_incidence_matrix(left, columns)
            @ _build_incidence_matrix(right, columns).T
        ).astype(np.int64)
    return counts


def _build_incidence_matrix(
    sets: Sequence[np.ndarray], columns: np.ndarray
) -> np.ndarray:
    """Build a 0/1 matrix indicating which of the sorted ``columns`` each sorted set contains."""
    first, last = columns[0], columns[-1]
    slices = [
        hashes[hashes.searchsorted(first) : hashes.searchsorted(last, "right")]
        for hashes in sets
    ]
    values = np.concatenate(slices)
    rows = np.repeat(np.arange(len(sets)), [len(hashes) for hashes in slices])
    column_indices = np.searchsorted(columns, values)
    is_present = columns[column_indices] == values
    matrix = np.zeros((len(sets), len(columns)), np.float32)
    matrix[rows[is_present], column_indices[is_present]] = 1
    return matrix
