"""End-to-end pipeline from raw table to published predictions, with resume and refresh support."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.functions.draws import DEFAULT_SEED
from cardrisk.jobs.scoring import publish_predictions
from cardrisk.jobs.training import train_and_register
from cardrisk.models.boosting import DEFAULT_BOOSTING_PARAMS, BoostingParams
from cardrisk.models.registry import ModelVersions
from cardrisk.models.training_sets import BALANCED, TrainingSets, build_training_vectors
from cardrisk.operators.cleaning import (
    deduplicate_transactions,
    is_usable,
    get_reusable_training_rows,
)
from cardrisk.operators.encoding import FeatureEncoder
from cardrisk.operators.fraud_rates import class_profile
from cardrisk.operators.profiling import (
    compute_content_digest,
    describe,
    profile_columns,
)
from cardrisk.operators.smote import count_by_origin
from cardrisk.operators.splitting import hold_out
from cardrisk.schema import AGE, ATTRIBUTES, require_transaction_columns
from cardrisk.session import run_concurrently
from cardrisk.sources.exports import normalize_extract
from cardrisk.sources.folders import Folder
from cardrisk.sources.tables import read_source, create_literal_df
from cardrisk.sources.workspace import materialize_to_parquet

_HISTORY_SCHEMA = (
    "build int, model_version int, run_name string, n_rows bigint, mean_age double, n_test bigint, "
    "auroc_curve array<double>, auprc double, is_winner boolean"
)


def build_fraud_model(
    source: str,
    output_dir: Folder,
    seed: int = DEFAULT_SEED,
    settings: BoostingParams = DEFAULT_BOOSTING_PARAMS,
    exclude: Sequence[str] = (),
    expect: Column | None = None,
) -> DataFrame:
    """Profile, split, balance, train a raw and a balanced model, and score with the better one.

    ``source`` is a catalog table or a Parquet path, ``exclude`` lists attributes to omit from the
    features, and ``expect`` is a condition that all predictions must meet to be published.
    ``output_dir`` has this layout::

        builds/<n>/     one build per source snapshot processed, numbered from 1:
            split/      the usable rows, with a held_out flag
            encoding/   the means and category levels, fitted on the training rows only
            balanced/   the original and synthetic training rows, as compact vectors
            reports/    overview (row count, schema, missing values), columns (statistics),
                        classes (distribution, amounts) and balancing (counts before and after)
            result/     the build's model versions and the best one, written after publishing
        models/         a raw and a balanced version per build, with metrics, AUROC by round and
                        feature importance
        predictions/    the test set of the last completed build, scored by its best model

    If the source data is unchanged since the last build, a rerun resumes that build after its last
    completed step. Otherwise it starts a new build, with a new split and the next two model
    versions. The previous predictions and the current model stay in place until a build has
    written all its predictions.

    Raises ``ValueError`` if the arguments differ from those first recorded in ``output_dir``, or
    if the source has no usable rows. Returns each usable transaction's ``outcome`` and
    ``held_out``, along with the best ``model_version`` and its ``prediction``.
    """
    settings = replace(settings, seed=seed)
    source_df = read_source(output_dir.spark, source)
    transactions = _validate_input(normalize_extract(source_df))
    _record_or_validate_arguments(
        output_dir / "job",
        {"source": source, "exclude": sorted(exclude), **asdict(settings)},
    )
    build_number = _resolve_build_number(
        output_dir,
        {
            "data_digest": compute_content_digest(
                _drop_generated_ids(transactions, source_df)
            )
        },
    )
    build_dir = output_dir / "builds" / build_number
    reports_dir = output_dir / "builds" / build_number / "reports"

    split_df = _load_or_compute(
        build_dir / "split", lambda: _split_train_test(transactions, seed)
    )
    encoder = _load_or_fit_encoding(
        build_dir / "encoding", split_df.filter(~F.col("held_out")), exclude
    )
    datasets = TrainingSets(encoder, split_df)
    registry = ModelVersions(output_dir / "models")

    def write_profile_reports() -> None:
        _load_or_compute(
            reports_dir / "overview", lambda: profile_columns(transactions, "txn_id")
        )
        _load_or_compute(
            reports_dir / "columns", lambda: describe(transactions, ATTRIBUTES)
        )
        _load_or_compute(reports_dir / "classes", lambda: class_profile(transactions))

    def balance_classes() -> TrainingSets:
        balanced_df = _load_or_compute(
            build_dir / "balanced",
            lambda: build_training_vectors(encoder, datasets.train, BALANCED, seed),
        )
        _load_or_compute(
            reports_dir / "balancing", lambda: count_by_origin(balanced_df, "outcome")
        )
        return replace(datasets, balanced=balanced_df)

    prepared_datasets, _ = run_concurrently(
        output_dir.spark, balance_classes, write_profile_reports
    )
    runs = train_and_register(
        prepared_datasets, registry, source, settings=settings, build=build_number
    )
    _, best_version = max((run["auprc"], run["model_version"]) for run in runs)
    predictions = publish_predictions(
        registry, best_version, datasets.test, output_dir / "predictions", expect=expect
    )
    _finalize_build(build_dir / "result", registry, runs, best_version)
    return datasets.with_test_results(predictions, "prediction").select(
        "txn_id",
        "outcome",
        "held_out",
        F.lit(best_version).alias("model_version"),
        "prediction",
    )


def get_build_history(output_dir: Folder) -> DataFrame:
    """Return one row per model version of each completed build, using the stored metadata.

    ``n_rows`` and ``mean_age`` describe the build's source data before deduplication.
    ``auroc_curve`` holds the test AUROC at every tenth boosting round.
    """
    registry = ModelVersions(output_dir / "models")
    rows = []
    for build_number in _list_builds(output_dir):
        build_dir = output_dir / "builds" / build_number
        if not (build_dir / "result").is_committed():
            continue
        result = (build_dir / "result").read_json("result.json")
        n_rows = (build_dir / "reports" / "overview").read_rows().first().n_rows
        column_stats = (build_dir / "reports" / "columns").read_rows()
        mean_age = column_stats.filter(F.col("column_name") == AGE).first().mean_value
        for version in result["versions"]:
            run = registry.record(version)
            auroc_curve = [point["auroc"] for point in run["auroc_by_round"]]
            test_results = (
                run["n_test"],
                auroc_curve,
                run["auprc"],
                version == result["winner"],
            )
            rows.append(
                (
                    build_number,
                    version,
                    run["run_name"],
                    n_rows,
                    mean_age,
                    *test_results,
                )
            )
    return create_literal_df(output_dir.spark, rows, _HISTORY_SCHEMA)


def _validate_input(df: DataFrame) -> DataFrame:
    """Select the required columns. Raise ``ValueError`` if any is missing or has the wrong type."""
    required_cols = ["txn_id", *ATTRIBUTES, "outcome"]
    require_transaction_columns(df, required_cols)
    return df.select(*required_cols)


def _drop_generated_ids(transactions: DataFrame, source_df: DataFrame) -> DataFrame:
    """Drop ``txn_id`` if it was generated on read, since such IDs depend on the file splits."""
    return (
        transactions if "txn_id" in source_df.columns else transactions.drop("txn_id")
    )


def _split_train_test(transactions: DataFrame, seed: int) -> DataFrame:
    """Return the usable rows with a ``held_out`` flag. The cutoff is computed from IDs only."""
    ids_df, usable_df = run_concurrently(
        transactions.sparkSession,
        lambda: materialize_to_parquet(
            deduplicate_transactions(transactions.filter(is_usable())), "ids"
        ),
        lambda: get_reusable_training_rows(transactions),
    )
    if ids_df.isEmpty():
        raise ValueError("There are no usable transactions to train on.")
    return hold_out(usable_df, seed=seed, ids=ids_df)


def _record_or_validate_arguments(folder: Folder, arguments: dict) -> None:
    """Save the job arguments on the first run, and raise ``ValueError`` if a rerun's differ."""
    if not folder.is_committed():
        folder.write_json("arguments.json", arguments)
        folder.commit()
    saved_arguments = folder.read_json("arguments.json")
    if saved_arguments != arguments:
        raise ValueError(
            f"The output folder belongs to a job started with {saved_arguments}."
        )


def _list_builds(output_dir: Folder) -> list[int]:
    builds_dir = output_dir / "builds"
    build_numbers = (int(name) for name in builds_dir.names() if name.isdecimal())
    return sorted(
        number for number in build_numbers if (builds_dir / number).is_committed()
    )


def _resolve_build_number(output_dir: Folder, source_state: dict) -> int:
    """Return the latest build number if ``source_state`` matches it, or else start a new build."""
    builds_dir = output_dir / "builds"
    latest_build = max(_list_builds(output_dir), default=0)
    if (
        latest_build
        and (builds_dir / latest_build).read_json("source.json") == source_state
    ):
        return latest_build
    (builds_dir / (latest_build + 1)).write_json("source.json", source_state)
    (builds_dir / (latest_build + 1)).commit()
    return latest_build + 1


def _finalize_build(
    result_dir: Folder, registry: ModelVersions, runs: list[dict], best_version: int
) -> None:
    """Promote the best version once per build, so a rerun doesn't undo a later promotion."""
    if result_dir.is_committed():
        return
    if registry.current() != best_version:
        registry.promote(best_version)
    trained_versions = sorted(run["model_version"] for run in runs)
    result_dir.write_json(
        "result.json", {"versions": trained_versions, "winner": best_version}
    )
    result_dir.commit()


def _load_or_compute(folder: Folder, compute: Callable[[], DataFrame]) -> DataFrame:
    """Read the DataFrame in ``folder``, computing and writing it first if not yet committed."""
    if not folder.is_committed():
        folder.replace_rows(compute())
        folder.commit()
    return folder.read_rows()


def _load_or_fit_encoding(
    folder: Folder, train_df: DataFrame, exclude: Sequence[str]
) -> FeatureEncoder:
    if not folder.is_committed():
        FeatureEncoder.fit(train_df, exclude).save(folder)
        folder.commit()
    return FeatureEncoder.load(folder)
