"""Exploratory profiling of a transaction table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardrisk.operators.fraud_rates import class_profile
from cardrisk.sources.folders import Folder
from cardrisk.sources.tables import create_literal_df


def explore(transactions: DataFrame, output_dir: Folder) -> DataFrame:
    """Write the row count and schema to ``output_dir/table.json`` and return the class profile."""
    profile_df = class_profile(transactions)
    class_rows = profile_df.collect()
    report = {
        "n_rows": sum(row.n_rows for row in class_rows),
        "schema": dict(transactions.dtypes),
    }
    output_dir.write_json("table.json", report)
    return create_literal_df(output_dir.spark, class_rows, profile_df.schema)
