"""Score the transaction feed with a saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardrisk.models.registry import ModelVersions
from cardrisk.sources.folders import Folder
from cardrisk.streaming.runner import StreamJob, build_append_job, deduplicate_stream


def build_scoring_job(
    feed: DataFrame, registry: ModelVersions, version: int, folder: Folder
) -> StreamJob:
    """Append each new transaction's fraud probability and prediction to ``predictions``."""
    scored = registry.load(version).score(deduplicate_stream(feed, "txn_id"))
    predictions = scored.select("txn_id", "txn_ts", "probability", "prediction")
    return build_append_job(predictions, folder, "predictions")
