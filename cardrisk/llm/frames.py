"""Helpers for reading corpus tables and joining narrow result tables back to the documents."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.operators.joins import HotKeys, can_broadcast
from cardrisk.session import changed_settings
from cardrisk.sources import workspace
from cardrisk.sources.tables import table_path

# A table of up to this size is cheap to shuffle, and often a single row group.
SMALL_INPUT_BYTES = 64 << 20
ARROW_BATCH_BYTES = 2_000_000
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared workspace and have Spark clean up its upstream shuffle files."""
    with changed_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return workspace.materialize_to_parquet(df, label)


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small table with few files across all cores before expensive per-row work."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_bytes = df._jdf.queryExecution().analyzed().stats().sizeInBytes()
    is_small = n_bytes <= SMALL_INPUT_BYTES and 0 < len(df.inputFiles()) < n_cores
    return df.repartition(n_cores) if is_small else df


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit.

    Spark's default is 64 MB. A task holds several off-heap copies of a batch, and its worker
    retains that memory. The setting is not restored, since Spark reads it only when a query runs.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def document_key() -> Column:
    """Return a composite key of id and text hash, as ids may be null or non-unique.

    Only duplicate rows share a key.
    """
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash"))


def enrich_from_lookup(
    df: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
    width: int | Column,
    spread_by: Column | None = None,
) -> DataFrame:
    """Left join ``lookup_df`` and add ``build_columns(match)``, replacing same-named columns.

    ``match`` is a struct of the row in the materialized ``lookup_df`` whose ``key`` column equals
    ``join_key``, or null if there is none. Column names in ``lookup_df`` cannot collide with those
    in ``df``. The lookup table is broadcast if it is small enough given its row ``width``.
    Otherwise hot keys are salted with ``spread_by``; duplicate rows, which get the same salt, are
    left to Spark's adaptive skew join.
    """
    key_col, match_col, salt_col = (
        f"{name}_{uuid.uuid4().int}" for name in ("key", "found", "salt")
    )
    packed_df = lookup_df.select(
        F.col("key").alias(key_col), F.struct("*").alias(match_col)
    )
    keyed_df = df.withColumn(key_col, join_key)
    if can_broadcast(lookup_df, width):
        joined_df = keyed_df.join(F.broadcast(packed_df), key_col, "left")
    elif spread_by is None:
        joined_df = keyed_df.join(packed_df, key_col, "left")
    else:
        salted_df = keyed_df.withColumn(salt_col, spread_by)
        joined_df = HotKeys.measure(keyed_df, key_col).join(
            salted_df, packed_df, "left", salt_col
        )
    return joined_df.withColumns(build_columns(F.col(match_col))).drop(
        key_col, match_col, salt_col
    )
