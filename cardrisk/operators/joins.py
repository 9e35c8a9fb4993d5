"""Salted joins for skewed keys, and size-checked broadcast joins."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardrisk.functions.draws import DEFAULT_SEED, random_index
from cardrisk.session import get_shuffle_partitions

# Up to this many rows, a single task can process the whole table, so no key is treated as hot.
SMALL_TABLE_ROWS = 50_000
# Broadcast threshold, measured in narrow rows of about 16 bytes, such as a list of ids.
BROADCAST_ROWS = 1_000_000
_SALT_COLUMN = "_lane"
_SALT_BUCKETS_PER_TASK = 4
_SAMPLE_ROWS_PER_SALT_BUCKET = 200


@dataclass(frozen=True)
class HotKeys:
    """The skewed join keys that would overload a task, and the number of salt buckets for each.

    Joining on key and salt distributes a hot key's rows across its buckets and replicates the
    matching lookup row in each. The result does not depend on the bucket counts, so estimates
    are sufficient.
    """

    keys: Sequence[str]
    lanes_by_hash: Mapping[int, int]

    @classmethod
    def measure(cls, df: DataFrame, *keys: str) -> HotKeys:
        """Detect the hot keys of ``df`` by sampling. There are under four per shuffle partition."""
        n_rows = df.count()
        if n_rows <= SMALL_TABLE_ROWS:
            return cls(keys, {})
        n_buckets = _SALT_BUCKETS_PER_TASK * get_shuffle_partitions(df.sparkSession)
        fraction = min(1.0, _SAMPLE_ROWS_PER_SALT_BUCKET * n_buckets / n_rows)
        rows_per_bucket = fraction * n_rows / n_buckets
        sample_df = df.select(F.xxhash64(*keys).alias("key_hash")).sample(
            fraction, DEFAULT_SEED
        )
        hot_key_counts = (
            sample_df.groupBy("key_hash")
            .count()
            .filter(F.col("count") > rows_per_bucket)
            .collect()
        )
        return cls(
            keys,
            {
                key_hash: math.ceil(count / rows_per_bucket)
                for key_hash, count in hot_key_counts
            },
        )

    def join(
        self, df: DataFrame, lookup_df: DataFrame, how: str, spread_by: str
    ) -> DataFrame:
        """Join the skewed ``df`` with ``lookup_df`` on the keys, salting any hot keys.

        Supports inner, left, semi and anti joins. The salt is derived from ``spread_by``, an
        integer column of ``df`` that has high cardinality within a hot key.
        """
        if not self.lanes_by_hash:
            return df.join(lookup_df, list(self.keys), how)
        n_buckets = self._n_lanes(df.schema)
        salted_df = df.withColumn(
            _SALT_COLUMN, random_index(spread_by, "lane", n_buckets).cast("int")
        )
        replicated_df = lookup_df.withColumn(
            _SALT_COLUMN, F.explode(F.sequence(F.lit(0), n_buckets - 1))
        )
        return salted_df.join(replicated_df, [*self.keys, _SALT_COLUMN], how).drop(
            _SALT_COLUMN
        )

    def _n_lanes(self, skewed_schema: StructType) -> Column:
        # Hashes depend on the data type, so cast the keys to get the same hash on both sides.
        key_hash = F.xxhash64(
            *(F.col(key).try_cast(skewed_schema[key].dataType) for key in self.keys)
        )
        hashes = list(self.lanes_by_hash)
        bucket_counts = list(self.lanes_by_hash.values())
        buckets_by_hash = F.map_from_arrays(
            F.lit(hashes).cast("array<bigint>"), F.lit(bucket_counts)
        )
        return F.when(key_hash.isin(hashes), buckets_by_hash[key_hash]).otherwise(1)


def can_broadcast(df: DataFrame, width: int | Column = 1) -> bool:
    """Check whether a stored ``df`` can be broadcast, counting each row as ``width`` narrow rows."""
    return (df.agg(F.sum(F.lit(width))).first()[0] or 0) <= BROADCAST_ROWS


def broadcast_if_small(df: DataFrame, width: int | Column = 1) -> DataFrame:
    """Add a broadcast hint to a stored or materialized ``df`` if a count shows that it fits."""
    return F.broadcast(df) if can_broadcast(df, width) else df


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: str,
    width: int | Column = 1,
) -> DataFrame:
    """Join a skewed ``df`` with a stored ``lookup_df``, by broadcast if it fits, else by salting."""
    if can_broadcast(lookup_df, width):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return HotKeys.measure(df, *keys).join(df, lookup_df, how, spread_by)
