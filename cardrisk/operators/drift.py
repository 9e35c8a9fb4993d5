"""The population stability index (PSI) of new transactions against the history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.functions.values import (
    is_integer_column,
    nan_to_null,
    explode_records,
    sum_or_zero,
)
from cardrisk.operators.cleaning import deduplicate_transactions
from cardrisk.operators.ordering import add_running_totals
from cardrisk.schema import ATTRIBUTES, TEXT_ATTRIBUTES
from cardrisk.sources.tables import create_literal_df

NUMERIC_BINS = 10
# Lower bound on a bin's share, which keeps the logarithm finite for empty bins.
MIN_BIN_SHARE = 0.0001
# Use one value column per data type so that long integers are never compared as doubles.
_VALUE_COLUMN_TYPES = {"whole": "bigint", "fractional": "double", "text": "string"}


def compute_psi(history: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return each attribute's non-empty bin count, PSI and count of new rows in unseen bins.

    Numeric attributes are binned by the history's exact deciles and text attributes by level.
    Missing values share one bin.
    """
    count_columns = ["n_history", "n_incoming", "n_numbers"]
    cumulative_df = add_running_totals(
        _count_values(history, incoming),
        ["position"],
        list(_VALUE_COLUMN_TYPES),
        count_columns,
    )
    bins_df = cumulative_df.groupBy("position", _decile_index(), "text").agg(
        F.sum("n_history").alias("n_history"),
        F.sum("n_incoming").alias("n_incoming"),
        _clipped_bin_share("n_history").alias("before"),
        _clipped_bin_share("n_incoming").alias("after"),
    )
    expected, actual = F.col("before"), F.col("after")
    psi_df = bins_df.groupBy("position").agg(
        F.count("*").alias("n_bins"),
        F.sum((actual - expected) * F.ln(actual / expected)).alias("psi"),
        sum_or_zero("n_incoming", where=F.col("n_history") == 0).alias("n_unseen"),
    )
    attributes_df = create_literal_df(
        history.sparkSession, enumerate(ATTRIBUTES), "position int, column_name string"
    )
    report_df = attributes_df.join(psi_df, "position", "left").drop("position")
    return report_df.fillna(0, ["n_bins", "n_unseen"])


def _count_values(history: DataFrame, incoming: DataFrame) -> DataFrame:
    """Count the occurrences of each attribute value in the historical and incoming data."""
    combined_df = deduplicate_transactions(
        history, *ATTRIBUTES, F.lit(False).alias("is_new")
    ).unionByName(
        deduplicate_transactions(incoming, *ATTRIBUTES, F.lit(True).alias("is_new"))
    )

    def build_value_record(position: int, name: str) -> dict[str, Column]:
        numeric_field = (
            "whole" if is_integer_column(combined_df, name) else "fractional"
        )
        target_field = "text" if name in TEXT_ATTRIBUTES else numeric_field
        return {"position": F.lit(position)} | {
            field: (
                nan_to_null(combined_df, name) if field == target_field else F.lit(None)
            ).cast(dtype)
            for field, dtype in _VALUE_COLUMN_TYPES.items()
        }

    return (
        combined_df.select(
            "is_new",
            explode_records(
                build_value_record(*entry) for entry in enumerate(ATTRIBUTES)
            ),
        )
        .groupBy("position", *_VALUE_COLUMN_TYPES)
        .agg(
            F.count_if(~F.col("is_new")).alias("n_history"),
            F.count_if("is_new").alias("n_incoming"),
        )
        .withColumn("n_numbers", F.when(_is_numeric(), F.col("n_history")).otherwise(0))
    )


def _is_numeric() -> Column:
    return F.isnotnull("whole") | F.isnotnull("fractional")


def _decile_index() -> Column:
    """Return a numeric value's zero-based decile: the full tenths of the history below it."""
    deciles_below = F.expr(
        f"{NUMERIC_BINS} * (running_n_numbers - n_numbers) div greatest(total_n_numbers, 1)"
    )
    return F.when(_is_numeric(), F.least(deciles_below, F.lit(NUMERIC_BINS - 1))).alias(
        "decile"
    )


def _clipped_bin_share(count_column: str) -> Column:
    """Return a bin's share of its table, at least ``MIN_BIN_SHARE``; null if the table is empty."""
    total = F.max(f"total_{count_column}")
    return F.when(
        total > 0, F.greatest(F.sum(count_column) / total, F.lit(MIN_BIN_SHARE))
    )
