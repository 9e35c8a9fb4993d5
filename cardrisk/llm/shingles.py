"""Build word-shingle sets and group them into components such that no match spans two components.

Pivots cannot separate unrelated documents, since all of them are at distance 1 from every pivot.
The metric join therefore starts from candidate components, which rely on an exact bound: a set of
n shingles that matches another at threshold t has at most ``max_unshared = floor((1 - t) n)``
shingles missing from the other. This module never generates or compares document pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.llm.blocks import sorted_distinct, text_blocks
from cardrisk.llm.frames import materialize
from cardrisk.operators.arrow_arrays import to_list_array
from cardrisk.operators.components import connected_components
from cardrisk.operators.joins import lookup_join

_BLOCK_BYTES = 4 << 20
_BLOCK_ROWS = 4096
# Widens the size bands by far more than the floating-point error of a logarithm.
_BAND_TOLERANCE = 1e-6


def shingle_hashes(text: bytes | None, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit shingle hashes of UTF-8 text.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``width`` words produces a single shingle, and a text with no words produces none.
    """
    words = (text or b"").lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    shingles = hashes
    for offset in range(1, min(width, len(words))):
        shingles = shingles[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[offset:]
    return sorted_distinct(shingles.view(np.int64))


def shingle_set(text: Column, width: int, fraction: Fraction = Fraction(1)) -> Column:
    """Return a struct of the shingle set's ``digest``, ``size`` and ``hashes``.

    ``hashes`` includes only the values in the lowest ``fraction`` of the hash range.
    """
    max_hash = min(int(fraction * 2**64) - 2**63, 2**63 - 1)

    @F.arrow_udf("digest binary, size bigint, hashes array<bigint>")
    def build_shingle_sets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for block in text_blocks(
                texts.cast(pa.large_binary()), _BLOCK_BYTES, _BLOCK_ROWS
            ):
                sets = [
                    shingle_hashes(raw_text, width) for raw_text in block.to_pylist()
                ]
                sampled_sets = [
                    hashes[: hashes.searchsorted(max_hash, "right")] for hashes in sets
                ]
                fields = [
                    pa.array(
                        [xxhash.xxh3_128_digest(hashes) for hashes in sets], pa.binary()
                    ),
                    pa.array([len(hashes) for hashes in sets], pa.int64()),
                    to_list_array(
                        np.concatenate(sampled_sets),
                        [len(hashes) for hashes in sampled_sets],
                    ),
                ]
                yield pa.StructArray.from_arrays(fields, ["digest", "size", "hashes"])

    return build_shingle_sets(text)


def compute_probe_fraction(threshold: Fraction) -> Fraction:
    """Return the fraction of the hash range needed to identify most isolated documents."""
    return 2 * (1 - threshold)


def find_isolated_sets(sampled_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the ``node`` of each set with more than ``max_unshared`` shingles unique to it.

    ``sampled_sets`` contains the ``node``, ``size`` and ``hashes`` of distinct sets. The hashes may
    be restricted to any single range: missing an isolated set costs time but never loses a match.
    """
    by_shingle = sampled_sets.select(
        "node", F.explode("hashes").alias("shingle")
    ).groupBy("shingle")
    shingle_counts = by_shingle.agg(
        F.count("*").alias("n_sets"), F.min("node").alias("node")
    )
    unique_counts = (
        shingle_counts.filter(F.col("n_sets") == 1)
        .groupBy("node")
        .agg(F.count("*").alias("n_own"))
    )
    with_sizes = unique_counts.join(sampled_sets.select("node", "size"), "node")
    return with_sizes.filter(F.col("n_own") > _max_unshared_shingles(threshold)).select(
        "node"
    )


def find_candidate_components(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``node`` and component id ``island`` for distinct ``shingles`` sets, minus singletons.

    Two matching sets share a shingle that is among the ``max_unshared + 1`` rarest of both (prefix
    filter), and their sizes fall in a common band (length filter). Using the rarest shingles stops
    boilerplate from connecting many documents, and the bands stop short texts from connecting long
    ones.
    """
    band_width = -math.log(threshold) + _BAND_TOLERANCE
    band = F.floor(F.log("size") / band_width)
    banded = _select_prefix_shingles(sets, threshold).withColumn(
        "band", F.explode(F.array(band, band + 1))
    )
    blocking_keys = materialize(
        banded.select("node", F.xxhash64("hash", "band").alias("mark")), "rare-shingles"
    )
    key_stats = blocking_keys.groupBy("mark").agg(
        F.min("node").alias("first"), F.count("*").alias("n_sets")
    )
    min_nodes = materialize(
        key_stats.filter(F.col("n_sets") > 1).drop("n_sets"), "first-holders"
    )
    # Connect each set only to the minimum node per blocking key, not to every set with that key.
    edges = lookup_join(
        blocking_keys, min_nodes, ["mark"], "inner", "node", width=2
    ).select("node", "first")
    return connected_components(edges).toDF("node", "island")


def _select_prefix_shingles(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Select each set's ``max_unshared + 1`` rarest shingles, then drop those unique to the set."""
    size = F.size("shingles").alias("size")
    exploded = sets.select("node", size, F.explode("shingles").alias("hash"))
    shared = materialize(
        exploded.groupBy("hash").count().filter(F.col("count") > 1), "shared-shingles"
    )
    with_counts = lookup_join(exploded, shared, ["hash"], "inner", "node", width=2)
    set_window = Window.partitionBy("node").orderBy("count", "hash")
    full_window = set_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank = (
        F.col("size") - F.count("*").over(full_window) + F.row_number().over(set_window)
    )
    return with_counts.withColumn("rank", rank).filter(
        F.col("rank") <= _max_unshared_shingles(threshold) + 1
    )


def _max_unshared_shingles(threshold: Fraction) -> Column:
    max_distance = 1 - threshold
    return F.expr(
        f"bigint(size) * {max_distance.numerator} div {max_distance.denominator}"
    )
