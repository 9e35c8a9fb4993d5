"""Streaming aggregates of the feed and model predictions. Late rows update their event-time window."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.functions import metrics, rules
from cardrisk.functions.values import sum_or_zero
from cardrisk.operators.decisions import compute_confusion_counts
from cardrisk.sources.folders import Folder
from cardrisk.streaming.runner import StreamJob, build_upsert_job, deduplicate_stream

WATERMARK_DELAY = timedelta(hours=1)


def hourly_activity(feed: DataFrame, folder: Folder) -> StreamJob:
    """Upsert hourly volume, total amount, over-limit attempts and late arrivals into ``hours``."""
    is_late = F.col("received_at") > F.col("txn_ts") + F.lit(WATERMARK_DELAY)
    transactions = feed.select(
        "txn_id",
        "txn_ts",
        "amount",
        rules.over_limit().alias("over"),
        is_late.alias("late"),
    )
    hourly_totals = (
        deduplicate_stream(transactions, "txn_id")
        .groupBy(F.window("txn_ts", "1 hour")["start"].alias("hour_start"))
        .agg(
            F.count("*").alias("n_txns"),
            sum_or_zero("amount").alias("total_amount"),
            F.count_if("over").alias("n_over_limit"),
            F.count_if("late").alias("n_late"),
        )
    )
    return build_upsert_job(hourly_totals, folder, "hours", ["hour_start"])


def build_daily_run_metrics_job(score_log: DataFrame, folder: Folder) -> StreamJob:
    """Upsert each run's daily confusion matrix counts and accuracy into ``metrics``."""
    keys = ["run_id", "score_day"]
    predictions = (
        score_log.dropna(subset=["outcome", "prediction"])
        .withColumn("score_day", F.to_date("scored_at"))
        .select(*keys, "txn_id", "outcome", "prediction")
    )
    daily_counts = compute_confusion_counts(
        deduplicate_stream(predictions, "run_id", "txn_id"), keys
    )
    return build_upsert_job(
        daily_counts.withColumn("accuracy", metrics.accuracy()), folder, "metrics", keys
    )
