"""Distributed connected components.

The algorithm alternates large-star and small-star steps (Kiveris et al., "Connected Components
in MapReduce and Beyond", 2014). The steps never increase the edge count, and a path of length n
converges in about log2(n) steps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.operators.joins import HotKeys
from cardrisk.sources.workspace import materialize


def with_group_min(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add ``smallest``, the group minimum of ``value_col``, without shuffling a whole group to one task."""
    group_mins = df.groupBy(*keys).agg(F.min(value_col).alias("smallest"))
    return HotKeys.measure(df, *keys).join(df, group_mins, "inner", spread_by=value_col)


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component, given integer node pairs.

    Nodes that have only self-loops are omitted.
    """
    edges = materialize(_normalize_edges(pairs))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    roots = edges.select("low", "low").distinct()
    return edges.union(roots).toDF("node", "root")


def _normalize_edges(pairs: DataFrame) -> DataFrame:
    """Orient edges from ``high`` to ``low``, dropping duplicates and self-loops."""
    edges = pairs.toDF("a", "b").filter(F.col("a") != F.col("b"))
    return (
        edges.select(F.greatest("a", "b"), F.least("a", "b"))
        .toDF("high", "low")
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    parents = edges.groupBy("high").agg(F.min("low")).toDF("low", "parent")
    with_parents = HotKeys.measure(edges, "low").join(
        edges, parents, "left", spread_by="high"
    )
    return _normalize_edges(with_parents.select("high", F.coalesce("parent", "low")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    source = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return _normalize_edges(
        with_group_min(edges, ["high"], "low").select(source, "smallest")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.max("is_high").alias("high")
    )
    return degrees.filter((F.col("high") == 1) & (F.col("degree") > 1)).isEmpty()
