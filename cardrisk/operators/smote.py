"""Balance the classes by oversampling with SMOTE (Chawla et al., 2002).

The functions take labelled vectors: a unique ``txn_id``, ``outcome`` as 1 or 0, and ``features``.
The features may be compact, with category indices at the ``coded`` positions. A synthetic row is
stored as its base and neighbor vectors until ``encoding.expand_vectors`` interpolates them. Fraud
is not always the minority class, so the minority is determined from the class counts.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.functions.draws import DEFAULT_SEED, random_fraction, random_index
from cardrisk.operators.encoding import expand_vectors
from cardrisk.operators.neighbors import (
    DEFAULT_NUM_NEIGHBORS,
    find_nearest_neighbors,
    find_neighbor_lists,
)
from cardrisk.operators.ordering import add_row_numbers
from cardrisk.session import run_concurrently
from cardrisk.sources.tables import create_literal_df
from cardrisk.sources.workspace import materialize

# Broadcast the minority class if it has at most this many feature values (24 MB).
_MAX_BROADCAST_VALUES = 3_000_000
_SAMPLE_SCHEMA = (
    "sample_no bigint, outcome int, base_txn_id bigint, neighbor_txn_id bigint, gap double, "
    "features array<double>, toward array<double>"
)


class MinorityClass(NamedTuple):
    """The minority label, its materialized rows, their shape and the row deficit to balance."""

    outcome: int
    rows: DataFrame
    size: int
    width: int
    deficit: int

    def neighbors(
        self, k: int, coded: Collection[int], slack: float = 0.0
    ) -> DataFrame:
        shape = (self.size, self.width)
        return find_nearest_neighbors(
            self.rows, k, slack=slack, coded=coded, shape=shape
        )


def find_minority_class(vectors: DataFrame) -> MinorityClass:
    """Return the minority class, or the non-fraud class on a tie."""
    count_exprs = (F.count_if(F.col("outcome") == label) for label in (0, 1))
    class_counts = vectors.agg(*count_exprs).first()
    outcome = int(class_counts[1] < class_counts[0])
    minority_df = materialize(
        vectors.filter(F.col("outcome") == outcome).select("txn_id", "features")
    )
    (width,) = minority_df.agg(F.max(F.size("features"))).first()
    return MinorityClass(
        outcome,
        minority_df,
        min(class_counts),
        width,
        max(class_counts) - min(class_counts),
    )


def generate_synthetic_samples(
    vectors: DataFrame,
    k: int = DEFAULT_NUM_NEIGHBORS,
    coded: Mapping[int, int] | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate the minority samples that balance the classes, with their base and neighbor ids.

    Each sample is interpolated by a random fraction ``gap`` from a random minority row toward a
    random one of its ``k`` nearest neighbors. The random values depend only on ``sample_no`` and
    the seed. ``coded`` maps each categorical position to its number of levels; the returned
    features are expanded.
    """
    return expand_vectors(
        _sample_parent_pairs(vectors, k, coded or {}, seed), coded or {}
    )


def _sample_parent_pairs(
    vectors: DataFrame, k: int, coded: Collection[int], seed: int
) -> DataFrame:
    spark = vectors.sparkSession
    minority = find_minority_class(vectors)
    if not minority.deficit:
        return create_literal_df(spark, [], _SAMPLE_SCHEMA)
    if minority.size <= k:
        raise ValueError(
            f"Balancing needs over {k} rows of each outcome; found {minority.size}."
        )

    base_indices = spark.range(1, minority.deficit + 1).select(
        F.col("id").alias("sample_no"),
        (random_index("id", "base", minority.size, seed) + 1).alias("row_no"),
    )
    shape = (minority.size, minority.width)
    numbered_ids, neighbors = run_concurrently(
        spark,
        lambda: add_row_numbers(minority.rows.select("txn_id"), [], ["txn_id"]),
        lambda: find_neighbor_lists(minority.rows, k, coded=coded, shape=shape),
    )
    neighbor_index = random_index("sample_no", "neighbor", k, seed)
    neighbor_id = F.get("ids", neighbor_index)
    # Many identical rows share the same few neighbors, which would become hot join keys. A
    # zero-distance neighbor has the same features as the base row, so use the base row's id.
    lookup_id = F.when(
        F.get("squared", neighbor_index) == 0, F.col("txn_id")
    ).otherwise(neighbor_id)
    # Rows are sampled uniformly, so keys are hot only when there are few enough rows to broadcast.
    n_values = minority.size * minority.width
    maybe_broadcast = (
        F.broadcast if n_values <= _MAX_BROADCAST_VALUES else lambda df: df
    )
    # The base and neighbor lookups both rename every column. That makes their plans equal, so
    # Spark reuses one shuffle or broadcast of the minority features for both joins.
    samples = (
        base_indices.join(maybe_broadcast(numbered_ids), "row_no")
        .join(maybe_broadcast(neighbors), "txn_id")
        .withColumns({"neighbor_txn_id": neighbor_id, "lookup_id": lookup_id})
        .withColumnRenamed("txn_id", "base_txn_id")
        .join(maybe_broadcast(minority.rows.toDF("base_txn_id", "base")), "base_txn_id")
        .join(maybe_broadcast(minority.rows.toDF("lookup_id", "toward")), "lookup_id")
    )
    return samples.withColumn("gap", random_fraction("sample_no", "gap", seed)).select(
        "sample_no",
        F.lit(minority.outcome).alias("outcome"),
        "base_txn_id",
        "neighbor_txn_id",
        "gap",
        F.col("base").alias("features"),
        "toward",
    )


def oversample_compact(
    vectors: DataFrame,
    k: int = DEFAULT_NUM_NEIGHBORS,
    coded: Collection[int] = (),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return ``oversample`` rows before expansion; synthetic rows have ``toward`` and ``gap``."""
    originals = vectors.select(
        "txn_id", "outcome", "features", F.lit(False).alias("is_synthetic")
    )
    samples = _sample_parent_pairs(vectors, k, coded, seed).withColumns(
        {"txn_id": -F.col("sample_no"), "is_synthetic": F.lit(True)}
    )
    return originals.unionByName(
        samples.select(*originals.columns, "toward", "gap"), True
    )


def oversample(
    vectors: DataFrame,
    k: int = DEFAULT_NUM_NEIGHBORS,
    coded: Mapping[int, int] | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the original and synthetic rows with expanded features and an ``is_synthetic`` flag.

    A synthetic row's ``txn_id`` is its negated ``sample_no``.
    """
    return expand_vectors(
        oversample_compact(vectors, k, coded or {}, seed), coded or {}
    ).drop("gap")


def count_by_origin(balanced: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Group by ``key`` and compute ``n_original``, ``n_synthetic`` and any extra aggregates."""
    return balanced.groupBy(key).agg(
        F.count_if(~F.col("is_synthetic")).alias("n_original"),
        F.count_if("is_synthetic").alias("n_synthetic"),
        *aggregates,
    )
