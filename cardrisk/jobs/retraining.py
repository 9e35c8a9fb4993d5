"""Retrain on newly reviewed transactions and promote the new model if it beats the baseline."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.jobs.labels import get_latest_verdicts
from cardrisk.models.boosting import DEFAULT_BOOSTING_PARAMS, BoostingParams, FraudModel
from cardrisk.models.registry import ModelVersions
from cardrisk.models.validation import score_auroc
from cardrisk.operators.cleaning import get_ids_in_range, is_complete, is_usable
from cardrisk.operators.encoding import FeatureEncoder
from cardrisk.operators.ordering import add_row_numbers
from cardrisk.session import map_concurrently
from cardrisk.sources.tables import create_literal_df
from cardrisk.sources.workspace import materialize, materialize_to_parquet


def get_newly_labelled_transactions(
    history: DataFrame, incoming: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return complete incoming transactions absent from the history, with their latest verdict."""
    return (
        incoming.filter(is_complete())
        .distinct()
        .join(get_latest_verdicts(reviews).select("txn_id", "outcome"), "txn_id")
        .join(get_ids_in_range(history, incoming), "txn_id", "anti")
        .select(*history.columns)
    )


def retrain_and_promote(
    history: DataFrame,
    new_df: DataFrame,
    registry: ModelVersions,
    baseline_version: int = 1,
    settings: BoostingParams = DEFAULT_BOOSTING_PARAMS,
) -> DataFrame:
    """Train and register a baseline and a challenger, then promote the one with the higher AUROC.

    ``new_df`` is split chronologically, with the later half as the test set. The baseline is
    trained on the history. The challenger, registered as the next version, is trained on the
    history plus the earlier half. Versions saved by an interrupted run are reused, and promotion
    is the final step.
    """
    spark = history.sparkSession
    challenger_version = baseline_version + 1
    numbered_df = materialize(add_row_numbers(new_df, [], ["txn_ts", "txn_id"]))
    is_first_half = 2 * F.col("row_no") <= F.col("n_rows")
    test_df = numbered_df.filter(~is_first_half)
    n_test = test_df.count()
    new_train_df = numbered_df.filter(is_first_half).select(*history.columns)
    data_by_version = {
        baseline_version: history,
        challenger_version: history.union(new_train_df),
    }
    missing_versions = [
        version for version in data_by_version if version not in registry
    ]
    usable_df = (
        _materialize_versioned_rows(history, new_train_df, baseline_version)
        if missing_versions
        else None
    )

    def train_if_missing(version: int) -> dict:
        if version in missing_versions:
            encoder = FeatureEncoder.fit(data_by_version[version])
            train_df = usable_df.filter(F.col("_since") <= version)
            model = FraudModel.fit(
                encoder,
                encoder.compact_vectors(train_df),
                settings,
                len(missing_versions),
            )
            metrics = {
                "n_train": train_df.count(),
                "n_test": n_test,
                "auroc": score_auroc(model, test_df),
            }
            registry.store(version, model, {"parameters": asdict(settings), **metrics})
        return registry.record(version)

    baseline, challenger = runs = map_concurrently(
        spark, train_if_missing, data_by_version
    )
    is_better = (
        baseline["auroc"] is not None and challenger["auroc"] > baseline["auroc"]
    )
    registry.promote(challenger_version if is_better else baseline_version)
    current_version = registry.current()
    return create_literal_df(
        spark,
        (
            (
                version,
                run["n_train"],
                run["n_test"],
                run["auroc"],
                version == current_version,
            )
            for version, run in zip(data_by_version, runs)
        ),
        "model_version int, n_train bigint, n_test bigint, auroc double, is_current boolean",
    )


def _materialize_versioned_rows(
    history: DataFrame, new_train_df: DataFrame, baseline_version: int
) -> DataFrame:
    """Union, deduplicate and materialize the usable rows of both inputs.

    ``_since`` is the first model version whose training set includes the row.
    """
    versioned_df = history.withColumn("_since", F.lit(baseline_version)).union(
        new_train_df.withColumn("_since", F.lit(baseline_version + 1))
    )
    grouped = versioned_df.filter(is_usable()).groupBy(*history.columns)
    return materialize_to_parquet(
        grouped.agg(F.min("_since").alias("_since")), "usable"
    )
