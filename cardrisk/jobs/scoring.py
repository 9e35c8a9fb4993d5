"""Score a table with a registered model and publish the predictions."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.models.registry import ModelVersions
from cardrisk.operators.decisions import with_numeric_labels
from cardrisk.operators.joins import broadcast_if_small
from cardrisk.sources.folders import Folder

_EXPECTATION_FAILED_MESSAGE = "A prediction does not meet the expectation"


class PredictionValidationError(ValueError):
    """Raised when a scored row fails validation, in which case nothing is published."""


def publish_predictions(
    registry: ModelVersions,
    version: int,
    transactions: DataFrame,
    output_dir: Folder,
    file_format: str = "parquet",
    expect: Column | None = None,
) -> DataFrame:
    """Overwrite ``output_dir`` with the transactions, their features and a model's predictions.

    An unknown version or a missing attribute raises an error before anything is overwritten.
    ``expect`` is checked on every row during the write, and a false or null result raises
    ``PredictionValidationError``. As with any failed write, the previous predictions stay intact.
    """
    scored_df = (
        registry.load(version)
        .score(transactions)
        .withColumn("model_version", F.lit(version))
    )
    if expect is not None:
        scored_df = scored_df.filter(
            F.assert_true(expect, _EXPECTATION_FAILED_MESSAGE).isNull()
        )
    try:
        return output_dir.replace_rows(scored_df, file_format)
    except (PySparkException, Py4JJavaError) as error:
        if f"[USER_RAISED_EXCEPTION] {_EXPECTATION_FAILED_MESSAGE}" not in str(error):
            raise
        raise PredictionValidationError(
            f"{_EXPECTATION_FAILED_MESSAGE}, so {output_dir.path} is unchanged."
        ) from error


def publish_logged_predictions(
    score_log: DataFrame, runs: DataFrame, run_name: str, output_dir: Folder
) -> DataFrame:
    """Overwrite ``output_dir`` with numeric labels and predictions for runs named ``run_name``."""
    run_ids = broadcast_if_small(
        runs.filter(F.col("run_name") == run_name).select("run_id")
    )
    predictions = score_log.select(
        "run_id", "txn_id", "outcome", "prediction"
    ).distinct()
    return output_dir.replace_rows(
        with_numeric_labels(predictions.join(run_ids, "run_id", "semi"))
    )
