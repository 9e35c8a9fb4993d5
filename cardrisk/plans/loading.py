"""Queries that load exports and review outcomes into stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardrisk.jobs.labels import LabelledTransactions
from cardrisk.jobs.loading import ExportMerge, load_exports
from cardrisk.operators.export_lines import parse_lines, select_rejected
from cardrisk.sources import tables
from cardrisk.sources.exports import ExportFolder
from cardrisk.sources.folders import Folder


def load_card_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV exports into a typed catalog table, quarantining invalid lines."""
    folder = Folder.new(spark, "export-load")
    exports = ExportFolder(folder / "exports", in_parts=True)
    exports.add(tables.read_export_lines(spark, data_dir))
    return load_exports(
        exports, tables.build_catalog_name("exported_transactions", folder), folder
    )


def rejected_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the export lines that fail validation and return them with the reason."""
    rejected_lines = select_rejected(
        parse_lines(tables.read_export_lines(spark, data_dir))
    )
    return (
        Folder.new(spark, "quarantine").replace_rows(rejected_lines).drop("line_text")
    )


def merge_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the exports batch by batch, so that a corrected line replaces the earlier one."""
    merge_job = ExportMerge(Folder.new(spark, "export-merge"))
    merge_job.catch_up(tables.read_export_lines(spark, data_dir))
    return merge_job.transactions.read()


def merge_outcome_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest reviews into a stored copy of the history and return the label changes."""
    labelled_table = LabelledTransactions(Folder.new(spark, "labelled-transactions"))
    labelled_table.start_from(tables.transactions(spark, data_dir))
    labelled_table.merge(tables.read_reviews(spark, data_dir))
    return labelled_table.changes()
