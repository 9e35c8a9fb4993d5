"""Readers for the issuer's input tables (``<data_dir>/<name>.parquet``) and catalog helpers."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardrisk import schema
from cardrisk.sources.folders import Folder


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def _read_table(
    spark: SparkSession, data_dir: str, name: str, table_schema: StructType
) -> DataFrame:
    return spark.read.schema(table_schema).parquet(table_path(data_dir, name))


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled transaction history. Rows with the same ``txn_id`` are exact duplicates."""
    return _read_table(spark, data_dir, "card_transactions", schema.TRANSACTIONS)


def read_incoming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unlabelled transaction feed. Rows with the same ``txn_id`` are exact duplicates."""
    return _read_table(spark, data_dir, "incoming_transactions", schema.INCOMING)


def read_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the reference card details, one row per account."""
    return _read_table(spark, data_dir, "card_accounts", schema.ACCOUNTS)


def read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw CSV export lines. A higher ``line_id`` means the line was exported later."""
    return _read_table(spark, data_dir, "card_export_lines", schema.EXPORT_LINES)


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read investigators' verdicts. Rows with the same ``review_id`` are exact duplicates."""
    return _read_table(spark, data_dir, "outcome_reviews", schema.REVIEWS)


def score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read model predictions. Rows with the same ``run_id`` and ``txn_id`` are exact duplicates."""
    return _read_table(spark, data_dir, "score_log", schema.SCORE_LOG)


def model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read metadata for the models in the score log, one row per run."""
    return _read_table(spark, data_dir, "model_runs", schema.MODEL_RUNS)


def read_source(spark: SparkSession, source: str) -> DataFrame:
    """Read ``source`` as a Parquet path if it contains a slash, otherwise as a catalog table."""
    return spark.read.parquet(source) if "/" in source else spark.table(source)


def build_catalog_name(prefix: str, location: Folder) -> str:
    """Suffix ``prefix`` with a hash of the location to avoid name collisions across directories."""
    return f"{prefix}_{hashlib.sha256(location.uri.encode()).hexdigest()[:12]}"


def register_table(
    name: str, location: Folder, table_schema: StructType | None = None
) -> DataFrame:
    """Register Parquet files as an external catalog table and return it as a DataFrame.

    Raises ``ValueError`` if a table with that name already exists at a different location.
    """
    spark = location.spark
    try:
        return spark.catalog.createTable(name, location.uri, "parquet", table_schema)
    except AnalysisException as error:
        if error.getCondition() != "TABLE_OR_VIEW_ALREADY_EXISTS":
            raise
    details = spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", {"name": name}
    ).collect()
    existing_locations = [
        row.data_type for row in details if row.col_name == "Location"
    ]
    if (
        not existing_locations
        or Folder(spark, existing_locations[-1]).uri != location.uri
    ):
        raise ValueError(f"The catalog has another table named {name}.")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], columns: StructType | str
) -> DataFrame:
    """Create a small DataFrame, such as a model's feature names, embedded in the query plan."""
    df_schema = StructType.fromDDL(columns) if isinstance(columns, str) else columns
    records = [dict(zip(df_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(df_schema)), df_schema
    )
