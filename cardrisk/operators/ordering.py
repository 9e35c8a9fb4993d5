"""Skew-resistant running totals and row numbers within groups of any size.

A plain window sends each group to one task, which fails for a model run with billions of scores or
an account with a third of all transactions. Instead, rows are range-partitioned evenly by group and
sort order, the window runs within each partition, and each partition adds an offset aggregated from
the group's rows in earlier partitions. Only the first and last group of a partition can span
partitions, so there are at most two offset rows per partition and they are safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.session import get_shuffle_partitions
from cardrisk.sources.workspace import materialize

_PARTITION_ID_COLUMN = "_slice"


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    measures: Sequence[str],
) -> DataFrame:
    """Add ``running_<m>`` and ``total_<m>`` for each non-null column ``m`` in ``measures``.

    The first sums ``m`` over the row's group up to and including the row, the second over the
    whole group. ``order`` must be unique within a group. Null keys are grouped like any other
    value, and without ``keys`` the whole table is one group.
    """
    if not keys:
        single_group_df = df.withColumn("_group", F.lit(0))
        return add_running_totals(single_group_df, ["_group"], order, measures).drop(
            "_group"
        )
    partitioned = _range_partition(df, keys, order)
    local_window = Window.partitionBy(*keys, _PARTITION_ID_COLUMN).orderBy(*order)
    running_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    local_totals = _repartition_by_partition_id(partitioned).select(
        "*",
        *(F.sum(m).over(running_window).alias(f"running_{m}") for m in measures),
        *(F.sum(m).over(total_window).alias(f"total_{m}") for m in measures),
    )
    sums = [f"{prefix}_{m}" for prefix in ("running", "total") for m in measures]
    return _join_partition_offsets(
        local_totals, _compute_partition_offsets(partitioned, keys, measures), keys
    ).select(
        *df.columns,
        *(
            (F.col(name) + F.coalesce(f"_carried.{name}", F.lit(0))).alias(name)
            for name in sums
        ),
    )


def aggregate_earlier(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column],
) -> DataFrame:
    """Add the named ``sums`` and ``maxima`` over the preceding rows in each row's group.

    Nulls are ignored; with no values, a sum is 0 and a maximum is null. The expressions are
    evaluated after the shuffles, so adding more does not widen the shuffled rows. ``order`` must be
    unique within a group, and null keys are grouped like any other value.
    """
    partitioned = _range_partition(df, keys, order)
    exprs = {**sums, **maxima}
    agg_funcs = dict.fromkeys(sums, F.sum) | dict.fromkeys(maxima, F.max)
    preceding_frame = Window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_rows = preceding_frame.partitionBy(*keys, _PARTITION_ID_COLUMN).orderBy(
        *order
    )
    preceding_partitions = preceding_frame.partitionBy(*keys).orderBy(
        _PARTITION_ID_COLUMN
    )

    local_aggs = _repartition_by_partition_id(partitioned).withColumns(
        {
            name: agg_funcs[name](expr).over(preceding_rows)
            for name, expr in exprs.items()
        }
    )
    partition_aggs = partitioned.groupBy(_PARTITION_ID_COLUMN, *keys).agg(
        *(agg_funcs[name](expr).alias(name) for name, expr in exprs.items())
    )
    offsets = partition_aggs.withColumns(
        {name: agg_funcs[name](name).over(preceding_partitions) for name in exprs}
        | {"_n_slices": F.count("*").over(preceding_partitions)}
    )
    joined = _join_partition_offsets(
        local_aggs, offsets.filter(F.col("_n_slices") > 0), keys
    )
    zero = F.lit(0)
    return joined.withColumns(
        {
            name: F.coalesce(name, zero) + F.coalesce(f"_carried.{name}", zero)
            for name in sums
        }
        | {name: F.greatest(name, f"_carried.{name}") for name in maxima}
    ).drop(_PARTITION_ID_COLUMN, "_carried")


def _range_partition(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    partitioned = df.repartitionByRange(*keys, *order)
    return materialize(
        partitioned.withColumn(_PARTITION_ID_COLUMN, F.spark_partition_id())
    )


def _repartition_by_partition_id(df: DataFrame) -> DataFrame:
    """Repartition directly by the stored partition id, as hash collisions would cause skew."""
    return df.repartitionById(
        get_shuffle_partitions(df.sparkSession), _PARTITION_ID_COLUMN
    )


def _join_partition_offsets(
    df: DataFrame, offsets: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``_carried``, a struct of the offsets for the row's partition and group, or null."""
    offset_structs = offsets.select(F.struct("*").alias("_carried"))
    join_condition = [
        F.col(name).eqNullSafe(F.col(f"_carried.{name}"))
        for name in (_PARTITION_ID_COLUMN, *keys)
    ]
    return df.join(F.broadcast(offset_structs), join_condition, "left")


def _compute_partition_offsets(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """For groups that span partitions, sum over the preceding partitions and over all others."""
    partition_sums = df.groupBy(_PARTITION_ID_COLUMN, *keys).agg(
        *(F.sum(m).alias(m) for m in measures)
    )
    # Each group has one row per partition here, so these windows stay small even for large groups.
    group_window = Window.partitionBy(*keys).orderBy(_PARTITION_ID_COLUMN)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    total_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = partition_sums.select(
        _PARTITION_ID_COLUMN,
        *keys,
        *(F.sum(m).over(preceding_window).alias(f"running_{m}") for m in measures),
        *(
            (F.sum(m).over(total_window) - F.col(m)).alias(f"total_{m}")
            for m in measures
        ),
        F.count("*").over(total_window).alias("_n_slices"),
    )
    return offsets.filter(F.col("_n_slices") > 1)


def add_row_numbers(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Add the 1-based ``row_no`` within each group and the group size ``n_rows``."""
    with_ones = df.withColumn("_one", F.lit(1))
    return (
        add_running_totals(with_ones, keys, order, ["_one"])
        .withColumnsRenamed({"running__one": "row_no", "total__one": "n_rows"})
        .drop("_one")
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``row_no``.

    Spark keeps only ``limit`` rows per group in each task before the shuffle, so skewed groups cost
    no extra. This applies to limits up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    row_no = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("row_no", row_no).filter(F.col("row_no") <= limit)
