"""Exact AUROC and AUPRC for rows with an array of scores, such as one per boosting stage.

Exploding to one Spark row per score would make sorting the scores cost more than computing them.
Instead, each array position is range-partitioned into ranges of roughly equal row count. Tasks
pre-aggregate counts by score and shuffle them as one packed sorted run per range, and each range
is then ranked independently.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.functions.draws import random_fraction
from cardrisk.operators.arrow_arrays import to_matrix
from cardrisk.operators.curves import normalized_area_aggregates

ROWS_PER_RANGE = 1_000_000
_SAMPLES_PER_RANGE = 100
_SCORES_PER_CHUNK = 4_000_000
_SORTED_RUNS_SCHEMA = (
    "position bigint, range_no bigint, tp bigint, fp bigint, counts binary"
)
_RANGE_AREAS_SCHEMA = (
    "position bigint, fraud bigint, honest bigint, roc double, precision_recall double"
)


def compute_curve_areas_by_position(
    df: DataFrame, width: int, rows_per_range: int = ROWS_PER_RANGE
) -> DataFrame:
    """Return ``compute_curve_areas`` metrics for each zero-based ``position`` in ``scores``.

    Rows need a unique ``txn_id``, a non-null ``outcome`` and a ``scores`` array of length
    ``width``. Range boundaries come from a small sample, which only affects performance; every row
    is ranked.
    """
    boundaries = _compute_range_boundaries(df, width, rows_per_range)

    def to_sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_scores = [], 0
        for batch in batches:
            buffer.append(batch)
            n_scores += len(batch) * width
            if n_scores >= _SCORES_PER_CHUNK:
                yield from _build_sorted_runs(pa.Table.from_batches(buffer), boundaries)
                buffer, n_scores = [], 0
        if n_scores:
            yield from _build_sorted_runs(pa.Table.from_batches(buffer), boundaries)

    return (
        df.select(F.col("outcome").cast("boolean"), "scores")
        .mapInArrow(to_sorted_runs, _SORTED_RUNS_SCHEMA)
        .groupBy("position", "range_no")
        .applyInArrow(_compute_range_areas, _RANGE_AREAS_SCHEMA)
        .groupBy("position")
        .agg(*normalized_area_aggregates(F.col("roc"), F.col("precision_recall")))
    )


def _compute_range_boundaries(
    df: DataFrame, width: int, rows_per_range: int
) -> list[np.ndarray]:
    """Return, for each position, the negated scores at which a new range begins."""
    n_rows = df.count()
    if n_rows <= rows_per_range:
        return [np.empty(0)] * width
    sample_fraction = _SAMPLES_PER_RANGE * math.ceil(n_rows / rows_per_range) / n_rows
    sample = df.filter(random_fraction("txn_id", "range") < sample_fraction)
    sorted_scores = np.sort(
        -to_matrix(sample.select("scores").toArrow()[0], width), axis=0
    )
    return [
        np.unique(quantiles)
        for quantiles in sorted_scores[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE].T
    ]


def _count_by_score(
    scores: np.ndarray, positives: np.ndarray, negatives: np.ndarray
) -> np.ndarray:
    """Return the distinct scores in ascending order with their fraud and non-fraud counts."""
    distinct_scores, inverse = np.unique(scores, return_inverse=True)
    return np.array(
        [
            distinct_scores,
            np.bincount(inverse, positives),
            np.bincount(inverse, negatives),
        ]
    )


def _build_sorted_runs(
    chunk: pa.Table, boundaries: Sequence[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Yield the chunk's packed ``counts`` for each position and range.

    ``tp`` and ``fp`` count the chunk's fraud and non-fraud rows that rank above the range.
    """
    is_fraud = chunk["outcome"].to_numpy()
    for position, scores in enumerate(to_matrix(chunk["scores"], len(boundaries)).T):
        counts = _count_by_score(-scores, is_fraud, ~is_fraud)
        offsets = [
            0,
            *np.searchsorted(counts[0], boundaries[position]),
            counts.shape[1],
        ]
        cumulative_counts = np.cumulative_sum(
            counts[1:].astype(np.int64), axis=1, include_initial=True
        )
        tp, fp = cumulative_counts.take(offsets[:-1], axis=1)
        runs = [counts[:, start:end].tobytes() for start, end in pairwise(offsets)]
        keys = {"position": [position] * len(runs), "range_no": np.arange(len(runs))}
        yield pa.record_batch(keys | {"tp": tp, "fp": fp, "counts": runs})


def _compute_range_areas(runs: pa.Table) -> pa.Table:
    counts = np.hstack(
        [np.frombuffer(run).reshape(3, -1) for run in runs["counts"].to_pylist()]
    )
    _, positives, negatives = _count_by_score(*counts)
    tp = runs["tp"].to_numpy().sum() + positives.cumsum()
    fp = runs["fp"].to_numpy().sum() + negatives.cumsum()
    precision = tp / (tp + fp)
    n_above = tp - positives + fp - negatives
    previous_precision = np.divide(
        tp - positives, n_above, out=precision.copy(), where=n_above > 0
    )
    return pa.table(
        {
            "position": runs["position"][:1],
            "fraud": [int(positives.sum())],
            "honest": [int(negatives.sum())],
            "roc": [np.sum(negatives * (tp - positives / 2))],
            "precision_recall": [
                np.sum(positives * (precision + previous_precision) / 2)
            ],
        }
    )
