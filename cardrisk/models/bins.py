"""NumPy kernels for boosting: pack a task's rows into binned blocks and compute their histograms.

A value's bin index is the number of its feature's thresholds that lie below it. Blocks are plain
dictionaries of arrays because they are serialized between Spark's cache and Python at every tree
level, and they are kept small enough to fit in the CPU cache. Each group of blocks shares a
codebook, which maps their codes to bins and precedes them in the partition.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import accumulate, batched, islice, pairwise
from operator import or_

import numpy as np

# Maps node ID to (feature index, highest bin that goes left). Node n has children 2n and 2n + 1.
Splits = dict[int, tuple[int, int]]
# A fitted tree's splits and each node's contribution to the margin.
BoostingStep = tuple[Splits, np.ndarray]

ROOT_NODE_ID = 1
_MAX_BUNDLE_CODES = 4096
_BLOCK_ROWS = 250_000
# From this row count on, aggregating two bundles in one pass outweighs the cost of a joint table.
_MIN_ROWS_FOR_PAIRING = 30_000
_WORD_BITS = 64


def compute_quantile_thresholds(
    values: np.ndarray, weights: np.ndarray, n_bins: int
) -> np.ndarray:
    """Return midpoints that split sorted distinct values into bins of similar weight, as in MLlib."""
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= n_bins:
        return midpoints
    cum_weights = np.cumsum(weights).tolist()
    selected = []
    target = stride = cum_weights[-1] / n_bins
    for index in range(len(midpoints)):
        if abs(cum_weights[index] - target) < abs(cum_weights[index + 1] - target):
            selected.append(index)
            target += stride
    return midpoints[selected]


def expand_features(compact: np.ndarray, n_levels: Mapping[int, int]) -> np.ndarray:
    """One-hot encode the categoricals in compact vectors, returning a (feature, row) matrix."""
    return np.vstack(
        [
            (
                column == np.arange(n_levels[position])[:, None]
                if position in n_levels
                else column
            )
            for position, column in enumerate(compact.T)
        ],
        dtype=float,
    )


def binned(values: np.ndarray, thresholds: Sequence[np.ndarray]) -> np.ndarray:
    """Return the bin index of each value in a (feature, row) matrix."""
    if not np.isfinite(values).all():
        raise ValueError("Features must not be NaN or infinite.")
    bins = np.empty(values.shape, np.min_scalar_type(max(map(len, thresholds))))
    for feature, edges in enumerate(thresholds):
        column = values[feature]
        bins[feature] = (
            column > edges[0] if len(edges) == 1 else np.searchsorted(edges, column)
        )
    return bins


def bundle_features(columns: np.ndarray, offsets: np.ndarray) -> Iterator[dict]:
    """Dictionary-encode adjacent low-cardinality features, such as indicators, as one code per row.

    ``table`` maps each code back to its bins. ``entries`` lists the codes that contribute to each
    of the histogram's ``slots``, in segments beginning at ``starts``. A feature's slots begin at
    its offset.
    """
    first_feature = 0
    while first_feature < len(columns):
        codes = columns[first_feature].astype(np.intp)
        table = np.arange(codes.max() + 1)[None]
        for column in columns[first_feature + 1 :]:
            n_bins = int(column.max()) + 1
            joint_codes = codes * n_bins + column
            observed = np.bincount(joint_codes) > 0
            if observed.sum() > _MAX_BUNDLE_CODES:
                break
            prev_codes, new_bins = np.divmod(np.flatnonzero(observed), n_bins)
            codes = (np.cumsum(observed) - 1)[joint_codes]
            table = np.vstack([table[:, prev_codes], new_bins])
        feature_idx, code_idx = np.nonzero(table)
        slot_idx = (
            offsets[first_feature + feature_idx] + table[feature_idx, code_idx] - 1
        )
        order = np.argsort(slot_idx)
        slots, starts = np.unique(slot_idx[order], return_index=True)
        code_dtype = np.min_scalar_type(table.shape[1] - 1)
        yield {
            "codes": codes.astype(code_dtype),
            "table": table.astype(columns.dtype),
            "entries": code_idx[order].astype(code_dtype),
            "starts": starts,
            "slots": slots,
        }
        first_feature += len(table)


def pack_blocks(
    offsets: np.ndarray,
    columns: np.ndarray,
    outcome: np.ndarray,
    weight: np.ndarray | None = None,
) -> Iterator[dict]:
    """Yield a codebook followed by its single-label blocks. Uniform weights are stored as a scalar."""
    bundles = list(bundle_features(columns, offsets))
    labels = (2 * outcome - 1).astype(np.int8)
    codes = [bundle.pop("codes") for bundle in bundles]
    block_rows = []
    for label in np.unique(labels):
        rows = np.flatnonzero(labels == label)
        block_rows += np.array_split(rows, math.ceil(len(rows) / _BLOCK_ROWS))
    yield {
        "bundles": bundles,
        "n_blocks": len(block_rows),
        "is_weighted": weight is not None,
    }
    for rows in block_rows:
        block = {
            "codes": [column[rows] for column in codes],
            "label": float(labels[rows[0]]),
        }
        if weight is not None:
            block["weight"] = weight[rows] if np.ptp(weight[rows]) else weight[rows[0]]
        yield block


def advanced(
    partition: Iterator[dict], steps: Sequence[BoostingStep]
) -> Iterator[dict]:
    """Yield each codebook and its blocks, with ``odds`` updated by the trees in ``steps``."""
    for codebook, blocks in _group_by_codebook(partition):
        update_odds = _make_odds_updater(codebook, steps)
        yield codebook
        yield from (block | {"odds": update_odds(block)} for block in blocks)


def histograms(
    partition: Iterator[dict],
    steps: Sequence[BoostingStep],
    splits: Splits,
    nodes: Sequence[int],
    n_thresholds: int,
    unit: float,
) -> Iterator[np.ndarray]:
    """Yield partial (statistic, node, slot) histograms of the rows ``splits`` route to ``nodes``.

    The statistics are the row count, the weight sum (for weighted data only) and the weighted
    residual sum after applying the trees in ``steps``. A threshold's slot holds the bin just above
    it, and the last slot holds the node total. All terms are rounded to multiples of ``unit``.
    """
    for codebook, blocks in _group_by_codebook(partition):
        route_rows = _make_row_router(codebook, splits)
        update_odds = _make_odds_updater(codebook, steps)
        sizes = [bundle["table"].shape[1] for bundle in codebook["bundles"]]
        code_sums = np.zeros((len(nodes), 2 + codebook["is_weighted"], sum(sizes)))
        for block in blocks:
            lengths = [len(block["codes"][0])]
            if splits:
                bitmaps = route_rows(block["codes"])
                rows = [
                    np.flatnonzero(np.unpackbits(bitmaps[node]).view(bool))
                    for node in nodes
                ]
                block, lengths = _select_rows(block, np.concatenate(rows)), map(
                    len, rows
                )
            terms = _compute_histogram_terms(
                block, update_odds(block) if steps or "odds" in block else None, unit
            )
            for sums, (start, stop) in zip(
                code_sums, pairwise(accumulate(lengths, initial=0))
            ):
                codes = [column[start:stop] for column in block["codes"]]
                counts, residuals = _count_and_sum_by_code(
                    codes, sizes, terms[-1][start:stop]
                )
                sums[0] += counts
                sums[-1] += block["label"] * residuals
                if len(terms) > 1:
                    sums[1] += _count_and_sum_by_code(
                        codes, sizes, terms[0][start:stop]
                    )[1]
                elif codebook["is_weighted"]:
                    sums[1] += counts * np.rint(block["weight"] / unit)
        slot_sums = _sum_by_slot(codebook, code_sums, n_thresholds).swapaxes(0, 1)
        slot_sums[1:] *= unit
        yield slot_sums


def _count_and_sum_by_code(
    codes: Sequence[np.ndarray], sizes: Sequence[int], values: np.ndarray
) -> np.ndarray:
    """Return the row count and the sum of ``values`` for each code, concatenated across bundles.

    The count is packed into the high bits the sum leaves unused, so one pass computes both. If
    they would overflow a word, the rows are split in half and processed recursively.
    """
    n_bits = int(values.sum()).bit_length()
    if n_bits + len(values).bit_length() > _WORD_BITS:
        halves = slice(len(values) // 2), slice(len(values) // 2, None)
        return sum(
            _count_and_sum_by_code(
                [column[half] for column in codes], sizes, values[half]
            )
            for half in halves
        )
    packed = _sum_by_code(codes, sizes, values.view(np.uint64) + (1 << n_bits))
    return np.array([packed >> n_bits, packed & (1 << n_bits) - 1]).view(np.int64)


def _sum_by_code(
    codes: Sequence[np.ndarray], sizes: Sequence[int], values: np.ndarray
) -> np.ndarray:
    """Sum ``values`` by code. Two single-byte bundles can be aggregated in the same pass."""
    sums = {}
    if len(values) >= _MIN_ROWS_FOR_PAIRING:
        byte_bundles = [
            index for index, column in enumerate(codes) if column.itemsize == 1
        ]
        for high, low in zip(byte_bundles[::2], byte_bundles[1::2]):
            cells = codes[high].astype(np.uint16) * sizes[low] + codes[low]
            joint_sums = _sum_by_cell(cells, sizes[high] * sizes[low], values).reshape(
                -1, sizes[low]
            )
            sums[high], sums[low] = joint_sums.sum(axis=1), joint_sums.sum(axis=0)
    for index in range(len(codes)) - sums.keys():
        sums[index] = _sum_by_cell(codes[index], sizes[index], values)
    return np.concatenate([sums[index] for index in range(len(codes))])


def _sum_by_cell(cells: np.ndarray, n_cells: int, values: np.ndarray) -> np.ndarray:
    sums = np.zeros(n_cells, values.dtype)
    np.add.at(sums, cells, values)
    return sums


def _sum_by_slot(
    codebook: dict, code_sums: np.ndarray, n_thresholds: int
) -> np.ndarray:
    ends = np.cumsum([bundle["table"].shape[1] for bundle in codebook["bundles"]])
    sums_by_bundle = np.split(code_sums, ends[:-1], axis=2)
    sums = np.zeros((*code_sums.shape[:2], n_thresholds + 1))
    for bundle, bundle_sums in zip(codebook["bundles"], sums_by_bundle):
        entries = _take_unchecked(bundle_sums, bundle["entries"])
        sums[..., bundle["slots"]] = np.add.reduceat(entries, bundle["starts"], axis=2)
    sums[..., -1] = sums_by_bundle[0].sum(axis=2)
    return sums


def _group_by_codebook(
    partition: Iterator[dict],
) -> Iterator[tuple[dict, Iterator[dict]]]:
    items = iter(partition)
    return ((codebook, islice(items, codebook["n_blocks"])) for codebook in items)


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values[..., indices]`` twice as fast by assuming the indices are in bounds."""
    return values.take(indices, axis=-1, mode="wrap")


def _select_rows(block: dict, rows: np.ndarray) -> dict:
    row_arrays = {
        name: _take_unchecked(value, rows)
        for name, value in block.items()
        if isinstance(value, np.ndarray)
    }
    return (
        block
        | row_arrays
        | {"codes": [_take_unchecked(column, rows) for column in block["codes"]]}
    )


def _compute_histogram_terms(
    block: dict, odds: np.ndarray | None, unit: float
) -> list[np.ndarray]:
    """Return row weights (if non-uniform) and weighted residuals as integer multiples of ``unit``.

    Residuals are unsigned; their sign is that of the block's label.
    """
    # The first tree is fitted to the labels, later trees to the negative gradient of the log loss.
    weight = block.get("weight", 1.0) / unit
    if odds is None:
        residual = np.full(len(block["codes"][0]), weight)
    else:
        residual = 1 + odds
        np.divide(4 * weight, residual, out=residual)
    terms = [weight, residual] if isinstance(weight, np.ndarray) else [residual]
    return [np.rint(term, out=term).astype(np.int64) for term in terms]


def _make_row_router(codebook: dict, splits: Splits) -> Callable:
    """Return a function that maps a block's codes to a row bitmap for each leaf of ``splits``.

    Bitmaps are much faster to split than lists of row indices. A split shared by several nodes is
    evaluated once, and a single lookup evaluates up to eight splits on the same bundle.
    """
    comparisons, lookups, first_feature = [], [], 0
    for bundle_idx, bundle in enumerate(codebook["bundles"]):
        table = bundle["table"]
        bundle_splits = {
            split
            for split in splits.values()
            if 0 <= split[0] - first_feature < len(table)
        }
        if len(table) == 1:
            comparisons += [(split, bundle_idx) for split in bundle_splits]
        else:
            for split_batch in batched(bundle_splits, 8):
                masks = [
                    table[feature - first_feature] > split_bin
                    for feature, split_bin in split_batch
                ]
                bits = sum(mask.view(np.uint8) << n for n, mask in enumerate(masks))
                lookups.append((split_batch, bundle_idx, bits))
        first_feature += len(table)

    def route_rows(codes: Sequence[np.ndarray]) -> dict[int, np.ndarray]:
        goes_right = {
            split: np.packbits(codes[bundle_idx] > split[1])
            for split, bundle_idx in comparisons
        }
        for split_batch, bundle_idx, lookup_table in lookups:
            bits = _take_unchecked(lookup_table, codes[bundle_idx])
            goes_right |= {
                split: np.packbits(bits & (1 << n))
                for n, split in enumerate(split_batch)
            }
        bitmaps = {ROOT_NODE_ID: np.packbits(np.ones(len(codes[0]), bool))}
        for node, split in sorted(splits.items()):
            bitmaps[2 * node + 1] = bitmaps[node] & goes_right[split]
            bitmaps[2 * node] = bitmaps.pop(node) ^ bitmaps[2 * node + 1]
        return bitmaps

    return route_rows


def _decode_node_ids(bitmaps: Mapping[int, np.ndarray], n_rows: int) -> np.ndarray:
    """Reconstruct each row's node ID, bit by bit, from the per-node bitmaps."""
    node_ids = np.zeros(n_rows, np.min_scalar_type(max(bitmaps)))
    for bit in reversed(range(max(bitmaps).bit_length())):
        node_ids += node_ids
        if matching := [bitmap for node, bitmap in bitmaps.items() if node >> bit & 1]:
            node_ids += np.unpackbits(reduce(or_, matching), count=n_rows)
    return node_ids


def _make_odds_updater(
    codebook: dict, steps: Sequence[BoostingStep]
) -> Callable[[dict], np.ndarray]:
    """Return a function that gives a block's odds, ``exp(2 * label * margin)``, after ``steps``.

    Adding to the margin multiplies the odds, so the exponential is computed per node, not per row.
    """
    trees = [(_make_row_router(codebook, splits), values) for splits, values in steps]

    def update_odds(block: dict) -> np.ndarray:
        codes = block["codes"]
        odds = block.get("odds", 1.0)
        for route_rows, values in trees:
            leaf_ids = _decode_node_ids(route_rows(codes), len(codes[0]))
            factors = _take_unchecked(np.exp(2 * block["label"] * values), leaf_ids)
            with np.errstate(over="ignore"):
                odds = np.multiply(factors, odds, out=factors)
        return odds

    return update_odds
