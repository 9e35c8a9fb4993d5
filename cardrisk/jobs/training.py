"""Jobs that write training sets and train, evaluate and register model versions."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.functions import metrics
from cardrisk.functions.draws import DEFAULT_SEED
from cardrisk.models.boosting import DEFAULT_BOOSTING_PARAMS, BoostingParams, FraudModel
from cardrisk.models.registry import ModelVersions
from cardrisk.models.training_sets import (
    BALANCED,
    DATA_ENHANCEMENTS,
    RAW,
    TrainingSets,
    fit_on_all,
)
from cardrisk.models.validation import auroc_by_round
from cardrisk.operators.cleaning import is_usable
from cardrisk.operators.decisions import evaluate
from cardrisk.operators.encoding import expand_vectors
from cardrisk.operators.profiling import compute_content_digest
from cardrisk.operators.smote import oversample, count_by_origin
from cardrisk.session import map_concurrently, run_concurrently
from cardrisk.sources.folders import Folder
from cardrisk.sources.tables import create_literal_df
from cardrisk.sources.workspace import materialize

# Version numbers for the first training job in a registry. Each later job uses the next two.
VERSIONS = {RAW: 1, BALANCED: 2}


def write_training_sets(
    transactions: DataFrame, output: Folder, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Overwrite the encoded ``train``, ``test`` and ``balanced`` sets and return their row counts.

    The sets are written under ``output``. Rows that are invalid for training go to
    ``output/unusable``.
    """
    training_sets = TrainingSets.prepare(transactions, seed)
    encoding = training_sets.encoding
    synthetic_flag = F.lit(False).alias("is_synthetic")
    # Materialize once: these rows feed two output sets, the class counts and the minority lookup.
    train_df = materialize(encoding.compact_vectors(training_sets.train))
    set_builders = {
        "train": lambda: expand_vectors(train_df, encoding.n_levels).select(
            "*", synthetic_flag
        ),
        "test": lambda: encoding.labelled_vectors(training_sets.test).select(
            "*", synthetic_flag
        ),
        "balanced": lambda: oversample(train_df, coded=encoding.n_levels, seed=seed),
    }

    def write_set(set_name: str) -> DataFrame:
        written_df = (output / set_name).replace_rows(set_builders[set_name]())
        return written_df.withColumn("set_name", F.lit(set_name))

    written_dfs, _, _ = run_concurrently(
        output.spark,
        lambda: map_concurrently(output.spark, write_set, set_builders),
        lambda: (output / "unusable").replace_rows(
            transactions.filter(~is_usable()).distinct()
        ),
        lambda: encoding.save(output),
    )
    counts_df = count_by_origin(
        reduce(DataFrame.union, written_dfs),
        "set_name",
        F.count_if(F.col("outcome") == 1).alias("n_fraud"),
        F.count_if(F.col("outcome") == 0).alias("n_no_fraud"),
    )
    names_df = create_literal_df(
        output.spark, ((name,) for name in set_builders), "set_name string"
    )
    report_df = names_df.join(counts_df, "set_name", "left").fillna(0)
    return report_df.withColumn("n_features", F.lit(encoding.n_features))


def train_and_register(
    training_sets: TrainingSets,
    registry: ModelVersions,
    source: str,
    run_names: Sequence[str] = (RAW, BALANCED),
    settings: BoostingParams = DEFAULT_BOOSTING_PARAMS,
    build: int | None = None,
) -> list[dict[str, Any]]:
    """Register the raw and balanced runs as the next two versions and return their metadata.

    The metadata holds the run's parameters, its ``source``, its test set metrics and its test AUROC
    per boosting round. The job is idempotent: a run that is already registered for the same data,
    features, settings and ``build`` number (if given) is not retrained.
    """
    lineage = {
        "source": source,
        "data_digest": compute_content_digest(training_sets.rows),
        "attributes": training_sets.encoding.attributes,
        "parameters": asdict(settings),
    }
    if build is not None:
        lineage["build"] = build
    offset = _get_version_offset(registry, lineage)
    pending_runs = [
        name for name in run_names if offset + VERSIONS[name] not in registry
    ]
    binned_sets = training_sets.binned(pending_runs, settings)

    def train_if_missing(run_name: str) -> dict[str, Any]:
        version = offset + VERSIONS[run_name]
        if run_name in binned_sets:
            model = FraudModel.grow(
                training_sets.encoding, binned_sets[run_name], settings
            )
            metadata = (
                _build_run_metadata(run_name, settings)
                | lineage
                | _evaluate_model(model, training_sets.test)
            )
            registry.store(version, model, metadata)
        return registry.record(version)

    return map_concurrently(
        training_sets.rows.sparkSession, train_if_missing, run_names
    )


def _get_version_offset(registry: ModelVersions, lineage: dict[str, Any]) -> int:
    """Return this job's version offset, reusing that of any version with the same lineage."""
    registered = registry.versions()
    step = len(VERSIONS)
    matching = [
        version
        for version in registered
        if lineage.items() <= registry.record(version).items()
    ]
    return step * (
        (matching[0] - 1) // step
        if matching
        else math.ceil(max(registered, default=0) / step)
    )


def _evaluate_model(model: FraudModel, test_df: DataFrame) -> dict[str, Any]:
    metrics_df = evaluate(model.score(test_df), []).withColumn(
        "n_test", metrics.total_count()
    )
    metrics_row, auroc_curve = run_concurrently(
        test_df.sparkSession, metrics_df.first, lambda: auroc_by_round(model, test_df)
    )
    return metrics_row.asDict() | {"auroc_by_round": auroc_curve}


def register_final_model(
    transactions: DataFrame,
    registry: ModelVersions,
    version: int,
    run_name: str = RAW,
    settings: BoostingParams = DEFAULT_BOOSTING_PARAMS,
) -> None:
    """Train a model on all usable rows and register it, unless it is already registered.

    Raises ``ValueError`` if the version holds a model trained with different data or settings.
    """
    metadata = _build_run_metadata(run_name, settings) | {
        "data_digest": compute_content_digest(transactions)
    }
    if version not in registry:
        registry.store(version, fit_on_all(transactions, run_name, settings), metadata)
    elif not metadata.items() <= registry.record(version).items():
        raise ValueError(
            f"Version {version} was trained on other rows or with other settings."
        )


def _build_run_metadata(run_name: str, settings: BoostingParams) -> dict[str, Any]:
    return {
        "run_name": run_name,
        "data_enhancement": DATA_ENHANCEMENTS[run_name],
        "parameters": asdict(settings),
    }
