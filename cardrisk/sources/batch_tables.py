"""Crash-safe Parquet tables that are written in numbered batches.

Each batch is written to its own directory and becomes visible once its commit marker is created.
Committed batches are never rewritten, so writes are idempotent. Batches are compacted as they
accumulate. Cleanup of superseded directories is left to a retention policy.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardrisk.schema import BIGINT, struct
from cardrisk.sources.folders import Folder
from cardrisk.sources.tables import create_literal_df

_BATCH_ID_COLUMN = "_batch_id"


class BatchTable:
    """An append-only table of batches with increasing IDs. Supports one writer at a time.

    Compaction is tiered: every ``compact_every`` batch IDs are merged into one directory, every
    ``compact_every`` of those into a larger one, and so on. Both the number of directories to read
    and the write amplification grow only logarithmically.
    """

    def __init__(self, folder: Folder, schema: StructType, compact_every: int = 32):
        self.folder = folder
        self.schema = schema
        self.compact_every = max(compact_every, 2)

    def batch_ids(self) -> list[int]:
        return self._committed("batch")

    def next_batch_id(self) -> int:
        return max(self.batch_ids(), default=-1) + 1

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch, unless its ID is already committed."""
        if not self._has(f"batch={batch_id}"):
            batch_id_col = F.lit(batch_id).cast(BIGINT).alias(_BATCH_ID_COLUMN)
            self._commit(
                df.select(*self.schema.names, batch_id_col), f"batch={batch_id}"
            )
        self._compact(batch_id)

    def read(self, before: float = math.inf) -> DataFrame:
        """Read the batches with an ID below ``before``, or all batches by default."""
        return self._load(self._covering(0, before)).drop(_BATCH_ID_COLUMN)

    def _compact(self, batch_id: int) -> None:
        span, end = self.compact_every, batch_id + 1
        while end >= span and end % span == 0:
            if not self._has(segment := f"batches={end - span}-{batch_id}"):
                self._commit(self._load(self._covering(end - span, end)), segment)
            span *= self.compact_every

    def _covering(self, start: int, end: float) -> list[str]:
        """Return the fewest segment directories that cover the batch IDs in ``[start, end)``."""
        id_ranges = []
        for segment in (self.folder / "_commits").names():
            ids = [int(id_str) for id_str in segment.partition("=")[2].split("-")]
            id_ranges.append((ids[0], -ids[-1], segment))
        segments = []
        for first_id, negated_last_id, segment in sorted(id_ranges):
            if first_id >= start and -negated_last_id < end:
                segments.append(segment)
                start = 1 - negated_last_id
        return segments

    def _has(self, segment: str) -> bool:
        return (self.folder / "_commits" / segment).exists()

    def _committed(self, segment_type: str) -> list[int]:
        markers = (name.partition("=") for name in (self.folder / "_commits").names())
        return sorted(
            int(id_str) for prefix, _, id_str in markers if prefix == segment_type
        )

    def _commit(self, df: DataFrame, segment: str) -> None:
        (self.folder / segment).replace(df.write.mode("append").parquet)
        (self.folder / "_commits").mark(segment)

    def _load(self, segments: Sequence[str]) -> DataFrame:
        spark = self.folder.spark
        storage_schema = struct(*self.schema, **{_BATCH_ID_COLUMN: BIGINT})
        if not segments:
            return create_literal_df(spark, [], storage_schema)
        return spark.read.schema(storage_schema).parquet(
            *((self.folder / segment).path for segment in segments)
        )


class UpsertTable(BatchTable):
    """A merge-on-read table in which each batch replaces all existing rows with matching keys.

    Write cost scales with the batch size, not the table size; readers select the latest rows per
    key. If ``newest_by`` is set, the row with the greatest values in those columns takes precedence
    regardless of batch order. Current rows are snapshotted every ``compact_every`` batches.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        keys: Sequence[str],
        newest_by: Sequence[str] = (),
        compact_every: int = 32,
    ):
        super().__init__(folder, schema, compact_every)
        self.keys = keys
        self.newest_by = newest_by

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch, unless its ID is already committed. New IDs must be increasing."""
        committed_ids = self.batch_ids()
        if (
            committed_ids
            and batch_id < committed_ids[-1]
            and batch_id not in committed_ids
        ):
            raise ValueError(
                f"Batch {batch_id} can't follow batch {committed_ids[-1]}."
            )
        super().write(df, batch_id)

    def _compact(self, batch_id: int) -> None:
        segments = self._live_parts(math.inf)
        if len(segments) > self.compact_every:
            self._commit(self._current(segments), f"snapshot={self.batch_ids()[-1]}")

    def read(self, before: float = math.inf) -> DataFrame:
        """Read the current rows, or the table state prior to batch ID ``before``."""
        return self._current(self._live_parts(before)).drop(_BATCH_ID_COLUMN)

    def _live_parts(self, before: float) -> list[str]:
        snapshot_ids = [
            snapshot_id
            for snapshot_id in self._committed("snapshot")
            if snapshot_id < before
        ][-1:]
        last_snapshot_id = max(snapshot_ids, default=-math.inf)
        delta_ids = [
            batch_id
            for batch_id in self.batch_ids()
            if last_snapshot_id < batch_id < before
        ]
        return [f"snapshot={n}" for n in snapshot_ids] + [
            f"batch={n}" for n in delta_ids
        ]

    def _current(self, segments: Sequence[str]) -> DataFrame:
        if self.newest_by or len(segments) <= 1:
            return self._newest(segments)
        # The oldest segment holds most of the data. The anti join filters it without a shuffle,
        # provided the later segments are small enough for Spark to broadcast their keys.
        base_df = self._load(segments[:1])
        updates_df = self._load(segments[1:])
        join_condition = [base_df[key].eqNullSafe(updates_df[key]) for key in self.keys]
        return base_df.join(updates_df, join_condition, "anti").union(
            self._newest(segments[1:])
        )

    def _newest(self, segments: Sequence[str]) -> DataFrame:
        df = self._load(segments)
        if len(segments) <= 1 and not self.newest_by:
            return df
        newest_first = [F.desc(name) for name in (*self.newest_by, _BATCH_ID_COLUMN)]
        recency_rank = F.rank().over(
            Window.partitionBy(*self.keys).orderBy(*newest_first)
        )
        return (
            df.withColumn("_age", recency_rank).filter(F.col("_age") == 1).drop("_age")
        )
