"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def text_blocks(texts: pa.Array, max_bytes: int, max_rows: int) -> Iterator[pa.Array]:
    """Yield consecutive slices within both limits. A text over ``max_bytes`` gets its own slice."""
    offsets = np.append(0, np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy()))
    start = 0
    while start < len(texts):
        n_within_limit = (
            np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1 - start
        )
        n_rows = int(np.clip(n_within_limit, 1, max_rows))
        yield texts.slice(start, n_rows)
        start += n_rows


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return sorted distinct values, avoiding ``np.unique``'s slower hash path for integers."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and per-row lengths of a list column that has no nulls."""
    return np.asarray(pc.list_flatten(lists)), np.asarray(pc.list_value_length(lists))


def split_lists(lists: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    values, lengths = flatten_lists(lists)
    return np.split(values, np.cumsum(lengths))[:-1]


def pad_sequences(
    values: np.ndarray, lengths: np.ndarray, width: int, pad_value: object
) -> np.ndarray:
    """Split ``values`` into matrix rows of the given ``lengths``, right-padded to ``width``."""
    matrix = np.full((len(lengths), width), pad_value, values.dtype)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix
