"""Queries that replay stored tables through the streaming jobs and return the final results.

Rows are replayed unchanged, in their original arrival order. After each input batch, the job
processes all available data and stops, so every batch after the first runs in a restarted query.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cardrisk import schema
from cardrisk.jobs.training import register_final_model
from cardrisk.models.registry import ModelVersions
from cardrisk.operators.batching import split_by_file, split_by_time
from cardrisk.sources import tables
from cardrisk.sources.exports import ExportFolder
from cardrisk.sources.folders import Folder
from cardrisk.streaming import alerts, monitoring
from cardrisk.streaming.loading import build_export_loader_job
from cardrisk.streaming.runner import LandingZone, StreamJob
from cardrisk.streaming.scoring import build_scoring_job
from cardrisk.streaming.verdicts import build_fresh_labels_job

NUM_INPUT_BATCHES = 2

ReplaySchedule = tuple[LandingZone | ExportFolder, Sequence[DataFrame]]


def _replay_stream(
    job_factory: Callable[[], StreamJob], *schedules: ReplaySchedule
) -> DataFrame:
    landing_zones, batches_per_zone = zip(*schedules)
    for current_batches in zip(*batches_per_zone, strict=True):
        for landing_zone, batch_df in zip(landing_zones, current_batches):
            landing_zone.add(batch_df)
        job = job_factory()
        job.catch_up()
    return job.result()


def _build_feed_schedule(
    folder: Folder, data_dir: str
) -> tuple[LandingZone, Sequence[DataFrame]]:
    batches = split_by_time(
        tables.read_incoming(folder.spark, data_dir), "received_at", NUM_INPUT_BATCHES
    )
    return LandingZone(folder / "feed", schema.INCOMING), batches


def stream_load_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV exports as they arrive and count the accepted and rejected lines per file."""
    folder = Folder.new(spark, "export-stream")
    exports = ExportFolder(folder / "exports", in_parts=True)
    batches = split_by_file(
        tables.read_export_lines(spark, data_dir), NUM_INPUT_BATCHES
    )
    return _replay_stream(
        lambda: build_export_loader_job(exports, folder), (exports, batches)
    )


def stream_rule_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each violation of the balance, credit and debit rules in the feed."""
    folder = Folder.new(spark, "rule-alerts")
    feed, batches = _build_feed_schedule(folder, data_dir)
    return _replay_stream(
        lambda: alerts.rule_alerts(feed.stream(), folder), (feed, batches)
    )


def stream_attempt_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track accounts with more than three wrong-detail or over-limit attempts."""
    folder = Folder.new(spark, "attempt-alerts")
    feed, batches = _build_feed_schedule(folder, data_dir)
    accounts_df = tables.read_accounts(spark, data_dir)
    return _replay_stream(
        lambda: alerts.build_attempt_alerts_job(feed.stream(), accounts_df, folder),
        (feed, batches),
    )


def stream_over_limit_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of more than three over-limit attempts on one account in quick succession."""
    folder = Folder.new(spark, "bursts")
    feed, batches = _build_feed_schedule(folder, data_dir)
    return _replay_stream(
        lambda: alerts.over_limit_bursts(feed.stream(), folder), (feed, batches)
    )


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the feed's volume, over-limit attempts and late arrivals by hour."""
    folder = Folder.new(spark, "hourly-activity")
    feed, batches = _build_feed_schedule(folder, data_dir)
    return _replay_stream(
        lambda: monitoring.hourly_activity(feed.stream(), folder), (feed, batches)
    )


def stream_score_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and register a model on the history, then score transactions as they arrive."""
    folder = Folder.new(spark, "stream-scores")
    registry = ModelVersions(folder / "models")
    version = 1
    register_final_model(tables.transactions(spark, data_dir), registry, version)
    feed, batches = _build_feed_schedule(folder, data_dir)
    job = build_scoring_job(feed.stream(), registry, version, folder)
    return _replay_stream(lambda: job, (feed, batches))


def stream_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's daily confusion matrix and accuracy from the streaming score log."""
    folder = Folder.new(spark, "run-metrics")
    score_log = LandingZone(folder / "score_log", schema.SCORE_LOG)
    batches = split_by_time(
        tables.score_log(spark, data_dir), "scored_at", NUM_INPUT_BATCHES
    )
    return _replay_stream(
        lambda: monitoring.build_daily_run_metrics_job(score_log.stream(), folder),
        (score_log, batches),
    )


def stream_match_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label incoming transactions by joining them to reviews made within seven days."""
    folder = Folder.new(spark, "fresh-labels")
    feed, feed_batches = _build_feed_schedule(folder, data_dir)
    reviews = LandingZone(folder / "reviews", schema.REVIEWS)
    review_batches = split_by_time(
        tables.read_reviews(spark, data_dir), "reviewed_at", NUM_INPUT_BATCHES
    )
    return _replay_stream(
        lambda: build_fresh_labels_job(feed, reviews, folder),
        (feed, feed_batches),
        (reviews, review_batches),
    )
