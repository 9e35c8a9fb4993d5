"""Load CSV files into the transaction table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from cardrisk.operators.batching import split_by_file
from cardrisk.operators.export_lines import (
    QUARANTINE_SCHEMA,
    select_accepted,
    parse_lines,
    select_rejected,
)
from cardrisk.operators.joins import HotKeys
from cardrisk.schema import BIGINT, EXPORT_LINES, TEXT, TRANSACTIONS, struct
from cardrisk.sources.batch_tables import BatchTable, UpsertTable
from cardrisk.sources.exports import ExportFolder, read_flat_extract
from cardrisk.sources.folders import Folder
from cardrisk.sources.tables import register_table
from cardrisk.sources.workspace import cached

# Approximate batch size for merging a backlog, which is split into at least two batches.
LINES_PER_BATCH = 5_000_000_000


def load_exports(
    exports: ExportFolder, table_name: str, output_dir: Folder
) -> DataFrame:
    """Overwrite a catalog table with valid export lines and the quarantine with invalid ones.

    Both are partitions of ``output_dir/lines``, so the files are read once. Returns the table.
    """
    status = F.when(F.isnull("reason"), "accepted").otherwise("rejected")
    parsed_df = parse_lines(exports.read()).withColumn("status", status)
    (output_dir / "lines").replace_rows(parsed_df, partition_by=["status"])
    location = output_dir / "lines" / "status=accepted"
    location.create()
    return register_table(table_name, location, TRANSACTIONS)


def read_quarantined_lines(output_dir: Folder) -> DataFrame:
    """Read the lines rejected by ``load_exports``, with their file name and rejection reason."""
    lines = (output_dir / "lines").read_rows(struct(*QUARANTINE_SCHEMA, status=TEXT))
    return lines.filter(F.col("status") == "rejected").drop("status")


def load_flat_extract(
    path: str,
    table_name: str,
    location: Folder,
    money_type: DataType = BIGINT,
    multi_line: bool = False,
) -> DataFrame:
    """Overwrite a catalog table with the rows of a flat card extract, and return the table."""
    written_df = location.replace_rows(
        read_flat_extract(location.spark, path, money_type, multi_line)
    )
    return register_table(table_name, location, written_df.schema)


class ExportMerge:
    """Upserts export files into a transaction table, keeping the latest line per transaction.

    A batch's files are marked as merged only after its rows are written. If the job fails in
    between, the next run merges those files again, which is safe because the merge is idempotent.
    """

    def __init__(self, folder: Folder):
        self.transactions = UpsertTable(
            folder / "transactions",
            struct(*TRANSACTIONS, line_id=BIGINT, file_name=TEXT),
            keys=["txn_id"],
            newest_by=["line_id"],
        )
        self.quarantine = UpsertTable(
            folder / "quarantine",
            struct(EXPORT_LINES["line_id"], *QUARANTINE_SCHEMA),
            keys=["line_id"],
        )
        self.merged_files = BatchTable(folder / "merged_files", struct(file_name=TEXT))

    def merge(self, lines: DataFrame) -> None:
        """Merge ``lines`` as a single batch. The batch must consist of complete files."""
        output_tables = (self.transactions, self.quarantine, self.merged_files)
        batch_id = max(table.next_batch_id() for table in output_tables)
        with cached(parse_lines(lines)) as parsed_df:
            self.transactions.write(
                select_accepted(parsed_df, "line_id", "file_name"), batch_id
            )
            self.quarantine.write(select_rejected(parsed_df), batch_id)
        self.merged_files.write(lines.select("file_name").distinct(), batch_id)

    def catch_up(self, lines: DataFrame) -> None:
        """Merge all files not yet marked as merged, committing progress after each batch."""
        n_batches = max(2, math.ceil(lines.count() / LINES_PER_BATCH))
        if self.merged_files.batch_ids():
            hot_keys = HotKeys.measure(lines, "file_name")
            lines = hot_keys.join(
                lines, self.merged_files.read(), "anti", spread_by="line_id"
            )
        for batch_df in split_by_file(lines, n_batches):
            self.merge(batch_df)
