"""Split a stored table into consecutive batches for backfills or stream replay."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.operators.ordering import add_row_numbers


def _split_at_boundaries(
    df: DataFrame, col_name: str, boundaries: Sequence[Column]
) -> list[DataFrame]:
    """Split with range filters to allow predicate pushdown. Boundaries are inclusive upper bounds."""
    if not boundaries:
        return [df]
    value = F.col(col_name)
    inner_ranges = [
        (value > low) & (value <= high) for low, high in pairwise(boundaries)
    ]
    return [
        df.filter(predicate)
        for predicate in (value <= boundaries[0], *inner_ranges, value > boundaries[-1])
    ]


def split_by_time(df: DataFrame, time_col: str, n_batches: int) -> list[DataFrame]:
    """Split into ``n_batches`` batches of equal duration. ``time_col`` must not contain nulls."""
    min_ts, max_ts = F.min(time_col), F.max(time_col)
    boundary_exprs = [
        min_ts + (max_ts - min_ts) * (i / n_batches) for i in range(1, n_batches)
    ]
    # Collect timestamps as strings so that time zone settings cannot shift them.
    (boundaries,) = df.agg(F.array(*boundary_exprs).cast("array<string>")).first()
    data_type = df.schema[time_col].dataType
    return _split_at_boundaries(
        df, time_col, [F.lit(boundary).cast(data_type) for boundary in boundaries]
    )


def split_by_file(lines: DataFrame, n_batches: int) -> list[DataFrame]:
    """Distribute whole files evenly across at most ``n_batches`` batches, ordered by ``file_name``."""
    files = add_row_numbers(lines.select("file_name").distinct(), [], ["file_name"])
    batch_no = F.expr(f"{n_batches} * (row_no - 1) div n_rows")
    upper_bounds = sorted(files.groupBy(batch_no).agg(F.max("file_name")).collect())
    return _split_at_boundaries(
        lines, "file_name", [F.lit(bound) for _, bound in upper_bounds[:-1]]
    )
