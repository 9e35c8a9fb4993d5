"""Queries that clean and profile the transaction history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.jobs.exploration import explore
from cardrisk.operators import (
    cleaning,
    drift,
    fraud_rates,
    novelty,
    profiling,
    quantiles,
)
from cardrisk.schema import AGE, ATTRIBUTES, NUMERIC_ATTRIBUTES
from cardrisk.sources import tables
from cardrisk.sources.folders import Folder

PREVIEW_ROWS = 5


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the transaction history in the catalog and read it by table name."""
    location = Folder(spark, tables.table_path(data_dir, "card_transactions"))
    return tables.register_table(
        tables.build_catalog_name("card_transactions", location), location
    )


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the catalog table's columns, types, row counts and missing values."""
    overview_df = profiling.profile_columns(scan_table(spark, data_dir), "txn_id")
    return overview_df.withColumnRenamed("n_keys", "n_transactions")


def preview_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five transactions with the smallest IDs."""
    return profiling.preview(
        tables.transactions(spark, data_dir), "txn_id", PREVIEW_ROWS
    )


def fraud_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions labelled as fraud."""
    return tables.transactions(spark, data_dir).filter(F.col("outcome"))


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ages with the mean age, without rounding."""
    return cleaning.impute_mean(tables.transactions(spark, data_dir), [AGE])


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ages with the mean age and round all ages."""
    return cleaning.clean_ages(tables.transactions(spark, data_dir))


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per outcome class."""
    return fraud_rates.count_by_class(tables.transactions(spark, data_dir))


def class_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of rows in each outcome class."""
    return fraud_rates.class_shares(tables.transactions(spark, data_dir))


def box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quartiles, min, max and box plot whiskers of the amount per outcome."""
    return quantiles.compute_boxplot_summary(
        tables.transactions(spark, data_dir), "amount"
    )


def explore_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count, share, mean age and amount box plot statistics per outcome."""
    return explore(
        tables.transactions(spark, data_dir), Folder.new(spark, "exploration")
    )


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min and max of each cleaned attribute."""
    return profiling.describe(clean_transactions(spark, data_dir), ATTRIBUTES)


def _load_labelled_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        tables.transactions(spark, data_dir)
        .select("txn_id", "outcome", "amount")
        .dropna()
    )


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled rows whose amount is an IQR outlier within their outcome class."""
    return quantiles.find_iqr_outliers(
        _load_labelled_amounts(spark, data_dir), "amount"
    )


def approx_amount_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of the amount for each outcome in a single pass."""
    return quantiles.approximate_five_number_summary(
        _load_labelled_amounts(spark, data_dir), "amount"
    )


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each attribute's cardinality, to detect identifier columns before encoding."""
    return profiling.approximate_distinct_counts(
        tables.transactions(spark, data_dir), ATTRIBUTES
    )


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and fraud rows in ten equal-width bins for each numeric attribute."""
    return profiling.compute_histograms(
        tables.transactions(spark, data_dir), NUMERIC_ATTRIBUTES
    )


def numeric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the numeric attributes and the label."""
    df = tables.transactions(spark, data_dir).withColumn(
        "outcome", F.col("outcome").cast("int")
    )
    return profiling.compute_correlations(df, [*NUMERIC_ATTRIBUTES, "outcome"])


def fraud_share_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate and lift for each level of each categorical attribute."""
    return fraud_rates.compute_fraud_rate_by_level(tables.transactions(spark, data_dir))


def daily_fraud_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily volume, fraud amount and fraud rate, plus a seven-day rolling fraud rate."""
    return fraud_rates.compute_daily_trend(tables.transactions(spark, data_dir))


def incoming_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each attribute's drift (PSI) between the history and the incoming feed."""
    history_df = tables.transactions(spark, data_dir)
    incoming_df = tables.read_incoming(spark, data_dir)
    return drift.compute_psi(history_df, incoming_df)


def unusual_incoming_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank incoming transactions by anomaly score against the history, with the main reason."""
    history_df = tables.transactions(spark, data_dir)
    incoming_df = tables.read_incoming(spark, data_dir)
    return novelty.rank_anomalies(history_df, incoming_df)
