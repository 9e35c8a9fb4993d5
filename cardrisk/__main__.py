"""Command-line interface. Run ``python -m cardrisk --help`` for usage."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from cardrisk.functions.draws import DEFAULT_SEED
from cardrisk.jobs.end_to_end import build_fraud_model, get_build_history
from cardrisk.jobs.loading import load_exports, load_flat_extract
from cardrisk.jobs.scoring import publish_predictions
from cardrisk.models.boosting import DEFAULT_BOOSTING_PARAMS, BoostingParams
from cardrisk.models.registry import ModelVersions
from cardrisk.plans import (
    evaluation,
    features,
    loading,
    modelling,
    profiling,
    rules,
    streams,
)
from cardrisk.session import build_session
from cardrisk.sources.exports import ExportFolder, normalize_extract
from cardrisk.sources.folders import Folder
from cardrisk.sources.tables import read_source

TOPICS = (loading, profiling, rules, features, modelling, evaluation, streams)
_SOURCE_HELP = "a catalog table, or a Parquet path if it holds a slash"
_EXPECT_HELP = "a SQL condition that every prediction must meet, or none is published"


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the predefined query functions, keyed by name."""
    return {
        name: query
        for module in TOPICS
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and inspect.getmodule(query) is module
        and name[0] != "_"
    }


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    result_df = get_named_queries()[options.query](spark, options.data_dir)
    return (
        Folder(spark, options.output).replace_rows(result_df)
        if options.output
        else result_df
    )


def _load(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    output_dir = Folder(spark, options.output)
    if options.flat_extract:
        money_type = DataType.fromDDL(options.money)
        location = output_dir / "transactions"
        return load_flat_extract(
            options.files, options.table, location, money_type, options.multi_line
        )
    return load_exports(
        ExportFolder(Folder(spark, options.files)), options.table, output_dir
    )


def _train(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    output_dir = Folder(spark, options.output)
    settings = BoostingParams(n_rounds=options.trees)
    return build_fraud_model(
        options.source,
        output_dir,
        options.seed,
        settings,
        options.exclude,
        _parse_expectation(options),
    )


def _history(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return get_build_history(Folder(spark, options.output))


def _parse_expectation(options: argparse.Namespace) -> Column | None:
    return F.expr(options.expect) if options.expect else None


def _score(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    registry = ModelVersions(Folder(spark, options.models))
    version = registry.current() if options.version is None else options.version
    if version is None:
        raise LookupError(f"No model is current in {options.models}.")
    transactions = normalize_extract(read_source(spark, options.source))
    output_dir = Folder(spark, options.output)
    if output_dir.uri == Folder(spark, options.source).uri:
        raise ValueError("The predictions would replace the transactions.")
    return publish_predictions(
        registry,
        version,
        transactions,
        output_dir,
        options.format,
        _parse_expectation(options),
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "cardrisk", description="Card-fraud analytics on Spark."
    )
    parser.add_argument("--master", help="a Spark master, such as local[8]")
    parser.add_argument("--conf", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument(
        "--show", type=int, default=20, help="how many result rows to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    subparsers.add_parser("list", help="list the ready-made queries").set_defaults(
        action=None
    )

    run = subparsers.add_parser("run", help="run a ready-made query")
    run.set_defaults(action=_run)
    run.add_argument("query", choices=get_named_queries(), metavar="query")
    run.add_argument("data_dir", help="the folder of the input tables")
    run.add_argument("--output", help="a folder to replace with the result")

    load = subparsers.add_parser("load", help="load CSV files into a transaction table")
    load.set_defaults(action=_load)
    load.add_argument("files", help="a CSV file or a folder of them")
    load.add_argument("output", help="the folder for the table and the rejected lines")
    load.add_argument(
        "--table", default="card_transactions", help="the name in the catalog"
    )
    load.add_argument(
        "--flat-extract", action="store_true", help="the rows have no id and time"
    )
    load.add_argument(
        "--multi-line", action="store_true", help="its values may hold line breaks"
    )
    load.add_argument(
        "--money", default="bigint", help="the SQL type of a flat extract's amounts"
    )

    train = subparsers.add_parser(
        "train", help="train, compare and store models; resumes if rerun"
    )
    train.set_defaults(action=_train)
    train.add_argument("source", help=_SOURCE_HELP)
    train.add_argument("output", help="the folder for reports, models and predictions")
    train.add_argument("--seed", type=int, default=DEFAULT_SEED)
    train.add_argument("--trees", type=int, default=DEFAULT_BOOSTING_PARAMS.n_rounds)
    train.add_argument(
        "--exclude", nargs="+", default=[], help="attributes not to learn from"
    )
    train.add_argument("--expect", help=_EXPECT_HELP)

    history = subparsers.add_parser(
        "history", help="list the models that training has stored"
    )
    history.set_defaults(action=_history)
    history.add_argument("output", help="the output folder of a training job")

    score = subparsers.add_parser(
        "score", help="score transactions with a stored model"
    )
    score.set_defaults(action=_score)
    score.add_argument("models", help="the models folder of a training job")
    score.add_argument("source", help=_SOURCE_HELP)
    score.add_argument("output", help="a folder to replace with the predictions")
    score.add_argument("--version", type=int, help="the current version by default")
    score.add_argument(
        "--format", default="parquet", help="any format that the session can write"
    )
    score.add_argument("--expect", help=_EXPECT_HELP)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.action is None:
        for name, query in get_named_queries().items():
            print(f"{name:<31} {query.__doc__}")
        return
    spark = build_session(
        options.master, dict(item.split("=", 1) for item in options.conf)
    )
    try:
        options.action(spark, options).show(options.show)
    except (AnalysisException, LookupError, ValueError) as error:
        raise SystemExit(f"cardrisk: {error}") from error


if __name__ == "__main__":
    main()
