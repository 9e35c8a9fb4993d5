"""Streaming ingestion of CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.functions.values import sum_or_zero
from cardrisk.operators.export_lines import (
    QUARANTINE_SCHEMA,
    select_accepted,
    parse_lines,
    select_rejected,
)
from cardrisk.schema import TEXT, TRANSACTIONS, struct
from cardrisk.sources.batch_tables import BatchTable
from cardrisk.sources.exports import ExportFolder
from cardrisk.sources.folders import Folder
from cardrisk.sources.workspace import cached
from cardrisk.streaming.runner import MICRO_BATCH_OPTIONS, StreamJob


def build_export_loader_job(exports: ExportFolder, folder: Folder) -> StreamJob:
    """Append each new file's valid lines to ``transactions`` and invalid ones to ``quarantine``.

    The job's result has one row per loaded file, aggregated from those two tables.
    """
    transactions = BatchTable(
        folder / "transactions", struct(*TRANSACTIONS, file_name=TEXT)
    )
    quarantine = BatchTable(folder / "quarantine", QUARANTINE_SCHEMA)

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(parse_lines(batch_df)) as parsed:
            transactions.write(select_accepted(parsed, "file_name"), batch_id)
            quarantine.write(select_rejected(parsed), batch_id)

    def summarize_by_file() -> DataFrame:
        lines = transactions.read().unionByName(
            quarantine.read(), allowMissingColumns=True
        )
        return lines.groupBy("file_name").agg(
            F.count("txn_id").alias("n_accepted"),
            F.count("reason").alias("n_rejected"),
            sum_or_zero("amount").alias("total_amount"),
            F.min("txn_ts").alias("first_txn_ts"),
            F.max("txn_ts").alias("last_txn_ts"),
        )

    writer = exports.stream(**MICRO_BATCH_OPTIONS).writeStream.foreachBatch(load_batch)
    return StreamJob(folder, writer, summarize_by_file)
