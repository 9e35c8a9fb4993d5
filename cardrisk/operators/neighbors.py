"""Exact k-nearest-neighbour search in feature space, without an all-pairs comparison.

1. A k-d tree of bounded size partitions the space into cells with roughly equal row counts.
2. Each cell is searched locally. The distance to a row's k-th local neighbour is its search radius.
3. Each row then queries only the other cells whose bounding box is within that radius.
4. The local and remote results are merged and the nearest k are kept.

A task holds at most about ``MAX_VALUES_PER_TASK`` values. An oversized cell, such as one with many
identical rows, is salted into shards, and a cell with too many queries processes them in batches.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from cardrisk.functions.draws import random_fraction, random_index
from cardrisk.operators.arrow_arrays import to_list_array, to_matrix
from cardrisk.operators.kd_tree import KdTree, find_k_nearest, limit_duplicate_points
from cardrisk.schema import BIGINT, BOOLEAN, DOUBLE, struct
from cardrisk.sources.workspace import materialize

DEFAULT_NUM_NEIGHBORS = 5
# With this slack a row queries far fewer cells and still finds nearly all its neighbours.
APPROXIMATE_SLACK = 0.75
# Maximum number of feature values in one shard or one query batch (200 MB).
MAX_VALUES_PER_TASK = 25_000_000
# Approximate cap on the sample used to fit the tree, which limits it to 200,000 cells.
_MAX_SAMPLE_POINTS = 2_000_000
_MIN_SAMPLES_PER_CELL = 10
_SAMPLES_PER_CELL = 200
_FEWEST_TASK_ROWS = 2000
# Task size and task count both scale with the square root of the row count.
_TASK_ROWS_PER_ROOT = 32
_HOME_CELL_RESULT_SCHEMA = struct(
    is_candidate=BOOLEAN,
    reach=DOUBLE,
    neighbor_txn_id=ArrayType(BIGINT),
    squared=ArrayType(DOUBLE),
)


def find_nearest_neighbors(
    vectors: DataFrame,
    k: int = DEFAULT_NUM_NEIGHBORS,
    axes: Sequence[int] = (),
    slack: float = 0.0,
    task_values: int = MAX_VALUES_PER_TASK,
    coded: Collection[int] = (),
    shape: tuple[int, int] | None = None,
) -> DataFrame:
    """Return ``txn_id``, ``neighbor_rank``, ``neighbor_txn_id`` and Euclidean ``distance``.

    ``vectors`` holds distinct ``txn_id``s with ``features`` and should be materialized; ``shape``
    is its row count and vector width, if known. ``coded`` lists the indices of categorical
    features, which are treated as if one-hot encoded. Ties go to the smaller id. ``axes`` lists the
    feature indices used to partition the space, by default all numeric ones, and only affects
    speed. With a ``slack`` above 0 the search is approximate: each returned distance is correct for
    its pair, but may be up to ``1 + slack`` times that of the exact neighbour of the same rank.
    """
    neighbor_lists = find_neighbor_lists(
        vectors, k, axes, slack, task_values, coded, shape
    )
    pairs = neighbor_lists.select(
        "*", F.posexplode_outer("ids").alias("position", "neighbor_txn_id")
    )
    return pairs.dropna(subset="position").select(
        "txn_id",
        (F.col("position") + 1).alias("neighbor_rank"),
        "neighbor_txn_id",
        F.sqrt(F.col("squared")[F.col("position")]).alias("distance"),
    )


def find_neighbor_lists(
    vectors: DataFrame,
    k: int = DEFAULT_NUM_NEIGHBORS,
    axes: Sequence[int] = (),
    slack: float = 0.0,
    task_values: int = MAX_VALUES_PER_TASK,
    coded: Collection[int] = (),
    shape: tuple[int, int] | None = None,
) -> DataFrame:
    """Return one row per ``txn_id`` with its neighbours' ``ids`` and ``squared`` distances.

    See ``find_nearest_neighbors`` for the parameters.
    """
    n_rows, width = (
        shape or vectors.agg(F.count("*"), F.max(F.array_size("features"))).first()
    )
    width = width or 1
    task_rows = min(
        max(_TASK_ROWS_PER_ROOT * n_rows**0.5, _FEWEST_TASK_ROWS), task_values / width
    )
    axes = [axis for axis in axes or range(width) if axis not in coded]
    # Search for k + 1 neighbours because each row also matches itself.
    search = _KnnSearch(k + 1, slack, width, axes, list(coded), math.ceil(task_rows))
    tree, shards_by_cell = search.cut_space(vectors, n_rows)
    local_results = materialize(search.at_home(vectors, tree, shards_by_cell))
    return _merge_neighbor_lists(local_results, search.away(local_results, tree), k)


def _merge_neighbor_lists(
    local_results: DataFrame, remote_results: DataFrame, k: int
) -> DataFrame:
    """Merge each row's local and remote neighbours, which is far cheaper than sorting all pairs."""
    remote_lists = remote_results.groupBy("txn_id").agg(
        F.collect_list(F.struct("squared", "neighbor_txn_id")).alias("further")
    )
    # Most rows have no remote matches, and their local results are already sorted.
    combined = F.sort_array(
        F.concat(F.arrays_zip("squared", "neighbor_txn_id"), "further")
    )
    merged = (
        local_results.join(remote_lists, "txn_id", "left")
        .withColumn("both", F.when(F.isnotnull("further"), combined))
        .select(
            "txn_id",
            F.coalesce("both.neighbor_txn_id", "neighbor_txn_id").alias("found"),
            F.coalesce("both.squared", "squared").alias("squared"),
        )
    )
    ids = F.slice(F.array_remove(F.array_distinct("found"), F.col("txn_id")), 1, k)
    sq_distances = F.transform(
        "ids", lambda x: F.col("squared")[F.array_position("found", x) - 1]
    )
    return merged.withColumn("ids", ids).select(
        "txn_id", "ids", sq_distances.alias("squared")
    )


@dataclass(frozen=True)
class _KnnSearch:
    """The stages of a search for the ``wanted`` nearest rows among vectors of length ``width``."""

    wanted: int
    slack: float
    width: int
    axes: list[int]
    coded: list[int]
    task_rows: int

    @property
    def n_axes(self) -> int:
        return max(len(self.axes), 1)

    def coordinates(self) -> list[Column]:
        return [F.col("features")[axis] for axis in self.axes] or [F.lit(0.0)]

    def cut_space(self, vectors: DataFrame, n_rows: int) -> tuple[KdTree, np.ndarray]:
        """Fit a k-d tree on a sample and return it with the estimated shard count per cell."""
        cell_rows = self.task_rows / 2
        max_samples = min(_MAX_SAMPLE_POINTS, MAX_VALUES_PER_TASK / self.n_axes)
        fraction = min(1.0, _SAMPLES_PER_CELL / cell_rows, max_samples / max(n_rows, 1))
        sample_df = vectors.filter(random_fraction("txn_id", "guide") < fraction)
        samples = to_matrix(
            sample_df.select(F.array(*self.coordinates())).toArrow()[0], self.n_axes
        )
        tree = KdTree.grow(
            samples, cell_rows * fraction, max(self.wanted, _MIN_SAMPLES_PER_CELL)
        )
        estimated_rows = (
            np.bincount(tree.leaf_of(samples), minlength=len(tree.child)) / fraction
        )
        return tree, np.ceil(estimated_rows / self.task_rows).clip(min=1).astype(
            np.int64
        )

    def at_home(
        self, vectors: DataFrame, tree: KdTree, shards_by_cell: np.ndarray
    ) -> DataFrame:
        """Assign each row to a cell and find its nearest neighbours within its own shard.

        ``reach`` is the resulting squared search radius. Among identical rows, only those with the
        smallest ids can be returned as neighbours; ``is_candidate`` is false for the rest.
        """
        k = self.wanted
        slack = self.slack
        width = self.width
        coded = self.coded
        n_axes = self.n_axes

        @F.arrow_udf("cell bigint, n_shards bigint")
        def assign_cell(coords: pa.Array) -> pa.Array:
            cells = tree.leaf_of(to_matrix(coords, n_axes))
            return pa.StructArray.from_arrays(
                [cells, shards_by_cell[cells]], ["cell", "n_shards"]
            )

        def search_shard(table: pa.Table) -> pa.Table:
            ids = table["txn_id"].to_numpy()
            points = to_matrix(table["features"], width)
            candidates = limit_duplicate_points(points, ids, k)
            sq_radius = np.full(len(ids), np.inf)
            query_idx, neighbor_ids, sq_distances = find_k_nearest(
                points[candidates], ids[candidates], points, sq_radius, k, slack, coded
            )
            n_found = np.bincount(query_idx, minlength=len(ids))
            result_columns = {
                "is_candidate": np.isin(ids, ids[candidates]),
                "reach": np.where(
                    n_found == k, sq_distances[np.cumsum(n_found) - 1], sq_radius
                ),
                "neighbor_txn_id": to_list_array(neighbor_ids, n_found),
                "squared": to_list_array(sq_distances, n_found),
            }
            return pa.table(
                dict(zip(table.column_names, table.columns)) | result_columns
            )

        assigned = vectors.withColumn(
            "home", assign_cell(F.array(*self.coordinates()))
        ).select("txn_id", "features", "home.*")
        shards = assigned.groupBy(
            "cell", random_index("txn_id", "shard", F.col("n_shards"))
        )
        return shards.applyInArrow(
            search_shard, struct(*assigned.schema, *_HOME_CELL_RESULT_SCHEMA)
        )

    def away(self, local_results: DataFrame, tree: KdTree) -> DataFrame:
        """Find each row's neighbours outside its own shard but within its search radius."""
        k = self.wanted
        slack = self.slack
        width = self.width
        coded = self.coded
        candidates_df = local_results.filter("is_candidate").select(
            "txn_id", "features", "cell"
        )
        cell_stats = candidates_df.groupBy("cell").agg(
            F.ceil(F.count("*") / self.task_rows).alias("n_shards"),
            F.array(*map(F.min, self.coordinates())).alias("low"),
            F.array(*map(F.max, self.coordinates())).alias("high"),
        )
        cell_table = cell_stats.toArrow()
        queries_df = self._visitors(local_results, tree, cell_table)
        # Safe to broadcast: one row per cell, and the tree size is bounded.
        task_counts = F.broadcast(
            queries_df.groupBy("cell")
            .agg(F.ceil(F.count("*") / self.task_rows).alias("n_shifts"))
            .join(
                local_results.sparkSession.createDataFrame(
                    cell_table.drop(["low", "high"])
                ),
                "cell",
            )
        )

        def assign_tasks(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
            return (
                df.join(task_counts, "cell")
                .withColumn(
                    salt_col,
                    random_index("txn_id", salt_col, F.col(f"n_{salt_col}s")) + 1,
                )
                .withColumn(
                    replica_col, F.explode(F.sequence(F.lit(1), f"n_{replica_col}s"))
                )
                .drop("n_shards", "n_shifts")
            )

        def search_shard(table: pa.Table) -> pa.Table:
            candidates = table.filter(table["reach"].is_null())
            queries = table.drop_null()
            query_idx, neighbor_ids, sq_distances = find_k_nearest(
                to_matrix(candidates["features"], width),
                candidates["txn_id"].to_numpy(),
                to_matrix(queries["features"], width),
                queries["reach"].to_numpy(),
                k,
                slack,
                coded,
            )
            query_ids = queries["txn_id"].to_numpy()[query_idx]
            return pa.table(
                {
                    "txn_id": query_ids,
                    "neighbor_txn_id": neighbor_ids,
                    "squared": sq_distances,
                }
            )

        return (
            assign_tasks(candidates_df, salt_col="shard", replica_col="shift")
            .withColumn("reach", F.lit(None))
            .unionByName(
                assign_tasks(queries_df, salt_col="shift", replica_col="shard")
            )
            .groupBy("cell", "shard", "shift")
            .applyInArrow(
                search_shard, "txn_id bigint, neighbor_txn_id bigint, squared double"
            )
        )

    def _visitors(
        self, local_results: DataFrame, tree: KdTree, cell_table: pa.Table
    ) -> DataFrame:
        """Replicate each row once for every ``cell`` that it still has to query."""
        n_axes = self.n_axes
        bounds = (to_matrix(cell_table[bound], n_axes) for bound in ("low", "high"))
        bbox_tree = tree.around(cell_table["cell"].to_numpy(), *bounds)

        @F.arrow_udf("array<bigint>")
        def find_cells_in_radius(coords: pa.Array, sq_radius: pa.Array) -> pa.Array:
            row_idx, cells = bbox_tree.within(
                to_matrix(coords, n_axes), sq_radius.to_numpy()
            )
            return to_list_array(
                cells[np.argsort(row_idx)], np.bincount(row_idx, minlength=len(coords))
            )

        nearby = find_cells_in_radius(
            F.array(*self.coordinates()), F.col("reach") / (1 + self.slack) ** 2
        )
        searched_cell = F.when(F.col("n_shards") == 1, F.col("cell")).otherwise(-1)
        cell = F.explode_outer(F.array_remove(nearby, searched_cell)).alias("cell")
        queries_df = local_results.select("txn_id", "features", "reach", cell)
        return materialize(queries_df.dropna(subset="cell"))
