"""Train gradient-boosted trees from histograms that Spark aggregates over all training rows.

The algorithm matches MLlib's ``GBTClassifier`` in threshold selection, loss, gain and leaf values,
but is much cheaper per row. Rows are cached in blocks at about twenty bytes per row, and only the
smaller of two sibling nodes is aggregated; the other is derived by histogram subtraction.

Each tree level runs as one Spark job whose result size is independent of the row count. The sums
are exact, so training is deterministic regardless of row order and the number of tasks.
"""

from __future__ import annotations

import gc
import math
import operator
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cardrisk.functions.draws import random_fraction, random_index
from cardrisk.models.bins import (
    ROOT_NODE_ID,
    Splits,
    BoostingStep,
    advanced,
    binned,
    compute_quantile_thresholds,
    expand_features,
    histograms,
    pack_blocks,
)
from cardrisk.operators.arrow_arrays import to_matrix
from cardrisk.operators.encoding import FeatureEncoder, expand_vectors

# Below this size, task startup overhead outweighs the gain from parallelism.
_FEWEST_TASK_ROWS = 25_000
# Each task beyond the second must save enough time to justify taking a core from other jobs.
_ROWS_PER_FURTHER_TASK = 400_000
_MAX_ROWS_PER_TASK = 8_000_000
_CODEBOOK_VALUES = 80_000_000
_MAX_REDUCE_FAN_IN = 64
_MIN_THRESHOLD_SAMPLE_ROWS = 10_000
# The cached odds are updated with the latest trees every few rounds. Periodically they are
# recomputed from the first tree instead, which keeps the RDD lineage short.
_ROUNDS_PER_UPDATE = 2
_ROUNDS_PER_RESTART = 50
_OBJECT_COUNT_THRESHOLD = 20_000
_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER
_MAX_RESIDUAL = 4
_EPSILON = float(np.finfo(float).eps)
# Indices of the histogram statistics. For unweighted data, N_ROWS and WEIGHT are the same entry.
N_ROWS, WEIGHT, RESIDUAL = 0, -2, -1


@dataclass
class Tree:
    """A regression tree with its ensemble ``weight``, per-node ``sums``, splits and split gains."""

    weight: float
    sums: dict[int, np.ndarray] = field(default_factory=dict)
    splits: Splits = field(default_factory=dict)
    gains: dict[int, float] = field(default_factory=dict)

    def prediction(self, node: int) -> float:
        return float(self.sums[node][RESIDUAL] / self.sums[node][WEIGHT])

    def step(self) -> BoostingStep:
        values = np.zeros(max(self.sums) + 1)
        values[list(self.sums)] = [
            self.weight * self.prediction(node) for node in self.sums
        ]
        return self.splits, values


@dataclass(frozen=True)
class BinnedRows:
    """The training data as binned ``blocks``, with each feature's bin ``thresholds``.

    ``unit`` is the quantization step: a power of two large enough that any sum of its multiples
    over the rows is exactly representable as a double.
    """

    blocks: RDD
    thresholds: list[np.ndarray]
    unit: float

    @classmethod
    def of(
        cls,
        encoding: FeatureEncoder,
        vectors_df: DataFrame,
        max_bins: int,
        seed: int,
        n_fits: int = 1,
    ) -> BinnedRows:
        """Bin compact vectors produced by ``encoding``. A ``weight`` column is used if present."""
        weight = (F.col("weight") if "weight" in vectors_df.columns else F.lit(1)).cast(
            "double"
        )
        n_rows, n_valid, total_weight = vectors_df.agg(
            F.count("*"), F.count_if(weight >= 0), F.sum(weight)
        ).first()
        if not n_rows:
            raise ValueError("There are no usable transactions to train on.")
        if n_valid < n_rows or not 0 < total_weight < math.inf:
            raise ValueError("Weights must be finite, not negative and not all zero.")
        # As in MLlib, thresholds come from a sample of this size. Trees are trained on all rows.
        sample_fraction = max(max_bins**2, _MIN_THRESHOLD_SAMPLE_ROWS) / n_rows
        sample_df = vectors_df.filter(
            random_fraction("txn_id", "thresholds", seed) < sample_fraction
        )
        sample_df = sample_df.withColumn("weight", weight)
        thresholds = _compute_bin_thresholds(encoding, sample_df, min(max_bins, n_rows))
        unit = 2.0 ** round(math.log2(2 * _MAX_RESIDUAL * total_weight)) * _EPSILON
        n_tasks = _choose_task_count(vectors_df.sparkSession, n_rows, n_fits)
        return cls(
            _build_binned_blocks(encoding, vectors_df, thresholds, n_tasks),
            thresholds,
            unit,
        )

    def boost(
        self, n_rounds: int, rate: float, depth: int, min_leaf_rows: int
    ) -> list[Tree]:
        """Fit one tree per round to the residuals of the preceding trees."""
        offsets = _compute_offsets(self.thresholds)
        grow = partial(
            _grow_tree,
            offsets=offsets,
            rate=rate,
            depth=depth,
            min_leaf_rows=min_leaf_rows,
        )
        if self.blocks.getNumPartitions() == 1:
            slots = (offsets[-1], self.unit)
            boost_partition = partial(
                _boost_single_partition, grow=grow, n_rounds=n_rounds, slots=slots
            )
            return [
                Tree(**fields)
                for fields in self.blocks.mapPartitions(boost_partition).collect()
            ]
        trees, steps, n_applied = [], [], 0
        current_rdd = self.blocks.persist(_STORAGE_LEVEL)
        cached_rdds = []
        try:
            for round_idx in range(n_rounds):
                if round_idx - n_applied == _ROUNDS_PER_UPDATE:
                    if round_idx % _ROUNDS_PER_RESTART == 0:
                        current_rdd, n_applied = self.blocks, 0
                    current_rdd = current_rdd.mapPartitions(
                        partial(advanced, steps=steps[n_applied:])
                    )
                    cached_rdds.append(current_rdd.persist(_STORAGE_LEVEL))
                    n_applied = round_idx
                compute_histograms = partial(
                    self._histograms, current_rdd, steps[n_applied:]
                )
                trees.append(grow(compute_histograms, not round_idx))
                steps.append(trees[-1].step())
                if len(cached_rdds) > 1:
                    cached_rdds.pop(0).unpersist()
        finally:
            for rdd in (*cached_rdds, self.blocks):
                rdd.unpersist()
        return trees

    def _histograms(
        self, blocks: RDD, steps: list[BoostingStep], splits: Splits, nodes: list[int]
    ) -> dict[int, np.ndarray]:
        histogram_args = (
            steps,
            splits,
            nodes,
            sum(map(len, self.thresholds)),
            self.unit,
        )
        n_stages = math.ceil(math.log(blocks.getNumPartitions(), _MAX_REDUCE_FAN_IN))

        def compute_partial_histograms(own: Iterator[dict]) -> Iterator[np.ndarray]:
            # Python workers run garbage collection after each task, which takes longer than the
            # task itself unless the objects of imported modules are frozen once.
            if len(gc.get_objects()) > _OBJECT_COUNT_THRESHOLD:
                gc.freeze()
            return histograms(own, *histogram_args)

        partial_sums = blocks.mapPartitions(compute_partial_histograms)
        total = (
            partial_sums.treeReduce(operator.add, n_stages)
            if n_stages > 1
            else partial_sums.sum()
        )
        return dict(zip(nodes, total.swapaxes(0, 1)))


def _boost_single_partition(
    own: Iterator[dict], grow: Callable, n_rounds: int, slots: tuple
) -> Iterator:
    """Run all rounds in one task and yield each tree's fields, for data that fits one partition."""
    blocks = list(own)

    def compute_histograms(splits: Splits, nodes: list[int]) -> dict[int, np.ndarray]:
        total = sum(histograms(blocks, [], splits, nodes, *slots))
        return dict(zip(nodes, total.swapaxes(0, 1)))

    for round_idx in range(n_rounds):
        tree = grow(compute_histograms, not round_idx)
        blocks = list(advanced(blocks, [tree.step()]))
        yield vars(tree)


def _grow_tree(
    measure: Callable[[Splits, list[int]], dict[int, np.ndarray]],
    is_first: bool,
    offsets: np.ndarray,
    rate: float,
    depth: int,
    min_leaf_rows: int,
) -> Tree:
    level_histograms = measure({}, [ROOT_NODE_ID])
    tree = Tree(
        1.0 if is_first else rate,
        {ROOT_NODE_ID: level_histograms[ROOT_NODE_ID][:, -1].copy()},
    )
    for remaining_levels in reversed(range(depth)):
        smaller_children = []
        for node, histogram in sorted(level_histograms.items()):
            if best_split := _find_best_split(histogram, offsets, min_leaf_rows):
                tree.splits[node], tree.gains[node], left, right = best_split
                tree.sums |= {2 * node: left, 2 * node + 1: right}
                smaller_children.append(2 * node + int(right[N_ROWS] < left[N_ROWS]))
        if not smaller_children or not remaining_levels:
            break
        child_histograms = measure(tree.splits, smaller_children)
        level_histograms = child_histograms | {
            node ^ 1: level_histograms[node // 2] - child_histograms[node]
            for node in smaller_children
        }
    return tree


def _find_best_split(
    histogram: np.ndarray, offsets: np.ndarray, min_leaf_rows: int
) -> tuple[tuple[int, int], float, np.ndarray, np.ndarray] | None:
    """Return the first split with maximal variance reduction, its gain and both children's sums."""
    slot_sums = histogram[:, :-1]
    starts = np.unique(offsets)[:-1]
    # The right child starts with all of a feature's slots and loses one at each threshold.
    deltas = -slot_sums
    deltas[:, starts] += np.add.reduceat(slot_sums, starts, axis=1)
    right = deltas.cumsum(axis=1) + slot_sums
    left = histogram[:, -1:] - right
    min_child_sums = np.minimum(left, right)
    is_valid = (min_child_sums[N_ROWS] >= min_leaf_rows) & (min_child_sums[WEIGHT] > 0)
    with np.errstate(divide="ignore", invalid="ignore"):
        mean_diff = left[RESIDUAL] / left[WEIGHT] - right[RESIDUAL] / right[WEIGHT]
        gains = left[WEIGHT] * right[WEIGHT] * (mean_diff / histogram[WEIGHT, -1]) ** 2
    gains[~is_valid] = 0
    if gains.max(initial=0) <= _EPSILON:
        return None
    slot = gains.argmax()
    feature = np.searchsorted(offsets, slot, "right") - 1
    split = (int(feature), int(slot - offsets[feature]))
    return split, float(gains[slot]), left[:, slot].copy(), right[:, slot].copy()


def _compute_offsets(thresholds: Sequence[np.ndarray]) -> np.ndarray:
    return np.cumsum([0, *map(len, thresholds)])


def _compute_bin_thresholds(
    encoding: FeatureEncoder, vectors_df: DataFrame, n_bins: int
) -> list[np.ndarray]:
    def compute_feature_thresholds(group: pa.Table) -> pa.Table:
        group = group.sort_by([("value", "ascending"), ("weight", "ascending")])
        values, inverse = np.unique(group["value"].to_numpy(), return_inverse=True)
        weights = np.bincount(
            inverse, group["weight"].to_numpy() * group["count"].to_numpy()
        )
        thresholds = compute_quantile_thresholds(values, weights, n_bins)
        return pa.table({"feature": group["feature"][:1], "thresholds": [thresholds]})

    thresholds_by_feature = dict(
        expand_vectors(vectors_df, encoding.n_levels)
        .select(F.posexplode_outer("features").alias("feature", "value"), "weight")
        .groupBy("feature", "value", "weight")
        .count()
        .groupBy("feature")
        .applyInArrow(
            compute_feature_thresholds, "feature int, thresholds array<double>"
        )
        .collect()
    )
    return [
        np.array(thresholds_by_feature.get(feature, []))
        for feature in range(encoding.n_features)
    ]


def _choose_task_count(spark: SparkSession, n_rows: int, n_fits: int) -> int:
    """Choose a count of equal-sized tasks that run in full waves, as each level waits for its last.

    Each task also has a fixed overhead, so the cores are divided among ``n_fits`` concurrent fits.
    """
    n_cores = math.ceil(spark.sparkContext.defaultParallelism / n_fits)
    n_waves = math.ceil(n_rows / _MAX_ROWS_PER_TASK / n_cores)
    max_useful_tasks = math.ceil(
        min(n_rows / _FEWEST_TASK_ROWS, 1 + n_rows / _ROWS_PER_FURTHER_TASK)
    )
    return min(max_useful_tasks, n_waves * n_cores)


def _build_binned_blocks(
    encoding: FeatureEncoder,
    vectors_df: DataFrame,
    thresholds: list[np.ndarray],
    n_tasks: int,
) -> RDD:
    """Bin rows map-side, then shuffle them to ``n_tasks`` partitions in serialized chunks."""
    width = len(encoding.attributes)
    n_levels = encoding.n_levels
    offsets = _compute_offsets(thresholds)
    rows_per_codebook = _CODEBOOK_VALUES / len(thresholds)
    extra_cols = [name for name in ("outcome", "weight") if name in vectors_df.columns]

    def build_feature_matrix(batch: pa.RecordBatch, is_synthetic: bool) -> np.ndarray:
        values = expand_features(to_matrix(batch["features"], width), n_levels)
        if is_synthetic:
            neighbor_values = expand_features(
                to_matrix(batch["toward"], width), n_levels
            )
            values += batch["gap"].to_numpy() * (neighbor_values - values)
        return values

    def bin_and_serialize(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            synthetic_mask = batch["is_blend"].to_numpy(zero_copy_only=False)
            for is_synthetic in np.unique(synthetic_mask).tolist():
                subset = batch.filter(synthetic_mask == is_synthetic).sort_by("task")
                task_ids, starts = np.unique(
                    subset["task"].to_numpy(), return_index=True
                )
                extra_arrays = (
                    subset[name].to_numpy().astype(float) for name in extra_cols
                )
                arrays = [
                    binned(build_feature_matrix(subset, is_synthetic), thresholds),
                    *extra_arrays,
                ]
                chunks = zip(
                    *(np.split(array, starts[1:], axis=-1) for array in arrays)
                )
                payloads = [pickle.dumps((is_synthetic, chunk)) for chunk in chunks]
                yield pa.record_batch({"task": task_ids, "parcel": payloads})

    def pack_chunks(chunks: list[tuple[np.ndarray, ...]]) -> Iterator[dict]:
        return pack_blocks(
            offsets, *(np.concatenate(arrays, axis=-1) for arrays in zip(*chunks))
        )

    def build_blocks(rows: Iterator[Row]) -> Iterator[dict]:
        # Interpolated rows get separate codebooks, as strictly 0/1 indicators need far fewer bundles.
        buffers, n_rows = defaultdict(list), 0
        for row in rows:
            is_synthetic, chunk = pickle.loads(row.parcel)
            buffers[is_synthetic].append(chunk)
            n_rows += len(chunk[-1])
            if n_rows >= rows_per_codebook:
                yield from chain.from_iterable(map(pack_chunks, buffers.values()))
                buffers, n_rows = defaultdict(list), 0
        yield from chain.from_iterable(map(pack_chunks, buffers.values()))

    interpolation_cols = [F.lit(False).alias("is_blend")]
    if "toward" in vectors_df.columns:
        # Spark takes ten times as long to transfer a run of null arrays to Python as non-null ones.
        neighbor_col = F.coalesce("toward", F.array()).alias("toward")
        interpolation_cols = [
            F.isnotnull("toward").alias("is_blend"),
            neighbor_col,
            "gap",
        ]
    task_id = random_index("txn_id", "task", n_tasks).cast("int").alias("task")
    input_df = vectors_df.select("features", task_id, *extra_cols, *interpolation_cols)
    chunks_df = input_df.mapInArrow(bin_and_serialize, "task int, parcel binary")
    return chunks_df.repartitionById(n_tasks, "task").rdd.mapPartitions(build_blocks)
