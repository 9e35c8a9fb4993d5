"""Fraud rates: overall, by category and by day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.functions.values import sum_or_zero
from cardrisk.operators.cleaning import clean_ages, deduplicate_transactions
from cardrisk.operators.quantiles import join_on_outcome, compute_boxplot_summary
from cardrisk.schema import AGE, TEXT_ATTRIBUTES
from cardrisk.session import run_concurrently
from cardrisk.sources.tables import create_literal_df
from cardrisk.sources.workspace import materialize

TREND_WINDOW_DAYS = 7


def count_by_class(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Return ``n_rows`` and any extra aggregates per outcome, treating null as its own class."""
    return df.groupBy("outcome").agg(F.count("*").alias("n_rows"), *aggregates)


def class_shares(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Return ``count_by_class`` with each class's percentage, rounded half-even to two decimals."""
    aggregated_df = count_by_class(df, *aggregates)
    class_rows = aggregated_df.collect()
    counts_df = create_literal_df(df.sparkSession, class_rows, aggregated_df.schema)
    total = F.lit(sum(row.n_rows for row in class_rows))
    share_pct = F.rint(F.try_divide(F.col("n_rows") * 10_000, total)) / 100
    return counts_df.select(
        "outcome", "n_rows", share_pct.alias("share_pct"), *counts_df.columns[2:]
    )


def class_profile(transactions: DataFrame) -> DataFrame:
    """Return each outcome's row count, share, mean cleaned age and amount box-plot statistics."""
    shares_df, boxplot_df = run_concurrently(
        transactions.sparkSession,
        lambda: class_shares(clean_ages(transactions), F.avg(AGE).alias("mean_age")),
        lambda: compute_boxplot_summary(transactions, "amount"),
    )
    return join_on_outcome(shares_df, boxplot_df, "left")


def compute_fraud_rate_by_level(transactions: DataFrame) -> DataFrame:
    """Return the fraud rate per level of each text attribute and its lift over the overall rate."""
    labelled_df = transactions.filter(F.isnotnull("outcome"))
    level_counts_df = materialize(
        deduplicate_transactions(labelled_df, "outcome", *TEXT_ATTRIBUTES)
        .unpivot("outcome", TEXT_ATTRIBUTES, "column_name", "level_value")
        .groupBy("column_name", "level_value")
        .agg(F.count("*").alias("n_txns"), F.count_if("outcome").alias("n_fraud"))
    )
    # Every attribute covers all transactions, so summing over all levels gives the overall rate.
    overall_rate = level_counts_df.agg(
        F.try_divide(F.sum("n_fraud"), F.sum("n_txns"))
    ).scalar()
    fraud_rate = F.col("n_fraud") / F.col("n_txns")
    return level_counts_df.withColumns(
        {"fraud_share": fraud_rate, "lift": F.try_divide(fraud_rate, overall_rate)}
    )


def compute_daily_trend(transactions: DataFrame) -> DataFrame:
    """Return the daily volume, fraud amount and fraud rate, plus the rolling seven-day rate."""
    daily_df = (
        deduplicate_transactions(
            transactions, F.to_date("txn_ts").alias("day"), "outcome", "amount"
        )
        .groupBy("day")
        .agg(
            F.count("*").alias("n_txns"),
            F.count("outcome").alias("n_labelled"),
            F.count_if("outcome").alias("n_fraud"),
            sum_or_zero("amount", where=F.col("outcome")).alias("fraud_amount"),
        )
    )
    # Explode each day's totals into every rolling window that includes it; lag 0 is the day itself.
    same_day_totals = [
        F.max(F.when(F.col("lag") == 0, F.col(name))).alias(name)
        for name in daily_df.columns[1:]
    ]
    return (
        daily_df.withColumn("lag", F.explode(F.lit(list(range(TREND_WINDOW_DAYS)))))
        .groupBy(F.date_add("day", "lag").alias("txn_day"))
        .agg(
            *same_day_totals,
            F.try_divide(F.sum("n_fraud"), F.sum("n_labelled")).alias("fraud_share_7d"),
        )
        .filter(F.isnotnull("n_txns"))
        .select(
            "txn_day",
            *daily_df.columns[1:],
            F.try_divide("n_fraud", "n_labelled").alias("fraud_share"),
            "fraud_share_7d",
        )
    )
