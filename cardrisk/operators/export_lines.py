"""Parse and validate the lines of CSV exports without a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.functions.export_fields import is_record, split_fields, parse_field
from cardrisk.functions.values import explode_records
from cardrisk.schema import TEXT, TEXT_ATTRIBUTES, TRANSACTIONS, struct

KEY_COLUMNS = ("txn_id", "txn_ts")
QUARANTINE_SCHEMA = struct(file_name=TEXT, line_text=TEXT, reason=TEXT, bad_column=TEXT)


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse ``line_text`` into the transaction columns, adding ``reason`` and ``bad_column``.

    Null lines, empty lines and headers are dropped. ``reason`` is null for a valid line; otherwise
    it is the first that applies of ``malformed`` (broken quoting or a wrong number of fields),
    ``missing_key`` and ``bad_value``. ``bad_column`` is the leftmost column with that error. Only
    invalid lines keep their raw text.
    """
    line = F.col("line_text")
    columns = TRANSACTIONS.names
    raw_fields = {name: F.get("fields", index) for index, name in enumerate(columns)}
    parsed_fields = {
        name: parse_field(raw_fields[name], TRANSACTIONS[name].dataType)
        for name in columns
    }

    is_well_formed = F.array_size("fields").eqNullSafe(len(columns))
    missing_key = F.coalesce(
        *(F.when(raw_fields[name] == "", name) for name in KEY_COLUMNS)
    )
    non_text_columns = [name for name in columns if name not in TEXT_ATTRIBUTES]
    parse_failures = [
        F.when(F.isnull(name) & (raw_fields[name] != ""), name)
        for name in non_text_columns
    ]
    error_fields = {
        "bad_column": F.when(is_well_formed, F.coalesce(missing_key, *parse_failures))
    }
    reason = (
        F.when(~is_well_formed, "malformed")
        .when(missing_key.isNotNull(), "missing_key")
        .when(F.isnotnull("bad_column"), "bad_value")
    )
    # Generators block predicate pushdown, so each line is split and parsed exactly once.
    return (
        lines_df.filter(is_record(line))
        .withColumn("fields", split_fields(line))
        .select("*", explode_records([parsed_fields]))
        .select("*", explode_records([error_fields]))
        .select(*lines_df.columns, *columns, reason.alias("reason"), "bad_column")
        .withColumn("line_text", F.when(F.isnotnull("reason"), line))
    )


def select_accepted(parsed_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the transaction columns of the valid lines, followed by ``extra_columns``."""
    return parsed_df.filter(F.isnull("reason")).select(
        *TRANSACTIONS.names, *extra_columns
    )


def select_rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid lines with their raw text, ``reason`` and ``bad_column``."""
    return parsed_df.filter(F.isnotnull("reason")).drop(*TRANSACTIONS.names)
