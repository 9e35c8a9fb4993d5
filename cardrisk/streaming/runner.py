"""Shared streaming utilities: landing zones, exactly-once sinks, and starting and resuming queries.

Duplicates can arrive arbitrarily late and late rows are never dropped, so no job sets a watermark.
State therefore grows with the number of transactions and is kept on disk in RocksDB.
"""

from __future__ import annotations

import threading
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from cardrisk.session import changed_settings
from cardrisk.sources.batch_tables import UpsertTable
from cardrisk.sources.folders import Folder
from cardrisk.sources.workspace import cached

# Limit the input size of each micro-batch when processing a backlog.
MICRO_BATCH_OPTIONS = {"maxBytesPerTrigger": str(64 * 2**30)}
# State store defaults. Values set on the session take precedence.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class LandingZone:
    """A directory that receives Parquet files with a fixed schema."""

    folder: Folder
    schema: StructType

    def add(self, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.folder.path)

    def read(self) -> DataFrame:
        """Read all rows received so far as a batch DataFrame."""
        self.folder.create()
        return self.folder.read_rows(self.schema)

    def stream(self) -> DataFrame:
        self.folder.create()
        reader = self.folder.spark.readStream.schema(self.schema).options(
            **MICRO_BATCH_OPTIONS
        )
        return reader.parquet(self.folder.path)


@dataclass(frozen=True)
class StreamJob:
    """A streaming query checkpointed under ``folder``. ``result()`` reads its output."""

    folder: Folder
    writer: DataStreamWriter
    result: Callable[[], DataFrame]

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the query, for example with ``processingTime="1 minute"``."""
        writer = self.writer.option(
            "checkpointLocation", (self.folder / "progress").path
        )
        # A query copies the session config at startup, so the overrides are only needed until then.
        with _QUERY_START_LOCK, changed_settings(
            self.folder.spark, _get_state_store_overrides(self.folder.spark)
        ):
            return writer.trigger(**trigger).start()

    def catch_up(self) -> None:
        """Process everything that has arrived since the last run, then stop."""
        query = self.start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()


def _get_state_store_overrides(spark: SparkSession) -> dict[str, str]:
    """Return the state store config for a stateful query, preferring the session's own values."""
    return {
        key: spark.conf.get(key, default) for key, default in STATE_STORE_CONF.items()
    }


def deduplicate_stream(stream: DataFrame, *keys: str) -> DataFrame:
    """Keep the first row for each key, no matter how late its duplicates arrive.

    Spark shuffles every row of a stream to the task that holds its key's state. Deduplicating each
    Arrow batch before the shuffle prevents mass redeliveries from skewing one task. An append-mode
    stream cannot aggregate, so the grouping is done in Arrow, on the key columns only.
    """

    @F.arrow_udf("boolean")
    def is_first_in_chunk(*key_arrays: pa.Array) -> pa.Array:
        row_ids = np.arange(len(key_arrays[0]))
        groups = pa.table([*key_arrays, row_ids], [*keys, "_row"]).group_by(
            list(keys), use_threads=False
        )
        return pa.array(
            np.isin(row_ids, groups.aggregate([("_row", "min")])["_row_min"].to_numpy())
        )

    return stream.filter(is_first_in_chunk.asNondeterministic()(*keys)).dropDuplicates(
        list(keys)
    )


def build_append_job(df: DataFrame, folder: Folder, name: str) -> StreamJob:
    """Build a job that appends the stream to the Parquet table ``folder/name``, exactly once."""
    output = folder / name
    output.create()
    writer = df.writeStream.format("parquet").option("path", output.path)
    return StreamJob(folder, writer, lambda: output.read_rows(df.schema))


def build_upsert_job(
    agg_df: DataFrame, folder: Folder, name: str, keys: list[str]
) -> StreamJob:
    """Build a job that upserts the changed rows of a streaming aggregate into ``folder/name``."""
    table = UpsertTable(folder / name, agg_df.schema, keys)
    return StreamJob(
        folder,
        build_foreach_batch_writer(agg_df, table.write).outputMode("update"),
        table.read,
    )


def build_foreach_batch_writer(
    df: DataFrame, batch_fn: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a writer that caches each micro-batch and passes it to ``batch_fn``.

    The batch is fully materialized first, so ``batch_fn`` may read it repeatedly or not at all. The
    stream's state advances even when ``batch_fn`` skips a batch it already wrote before a restart.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            batch_df.count()
            batch_fn(batch_df, batch_id)

    return df.writeStream.foreachBatch(process_batch)
