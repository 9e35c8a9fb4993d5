"""Evaluate and compare models by their binary fraud predictions."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.functions import metrics
from cardrisk.functions.draws import DEFAULT_SEED
from cardrisk.functions.values import explode_records, sum_or_zero
from cardrisk.operators.cleaning import deduplicate_transactions
from cardrisk.operators.joins import broadcast_if_small
from cardrisk.schema import DOUBLE, TEXT_ATTRIBUTES, struct

CONFUSION_COLUMNS = ["tp", "fp", "tn", "fn"]
RANKING_DECIMALS = 9
BOOTSTRAP_RESAMPLES = 4000
# Percentile intervals are unreliable if either class has fewer rows than this.
BOOTSTRAP_MIN_CLASS_ROWS = 20


def get_labelled_decisions(score_log: DataFrame) -> DataFrame:
    """Return logged decisions with both a label and a prediction, one per run and transaction."""
    labelled_df = score_log.where(F.isnotnull("outcome") & F.isnotnull("prediction"))
    return labelled_df.select("run_id", "txn_id", "outcome", "prediction").distinct()


def with_numeric_labels(df: DataFrame) -> DataFrame:
    """Cast ``outcome`` to int and ``prediction`` to double, as MLlib expects."""
    return df.withColumns(
        {
            "outcome": F.col("outcome").cast("int"),
            "prediction": F.col("prediction").cast("double"),
        }
    )


def compute_confusion_counts(decisions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``tp``, ``fp``, ``tn`` and ``fn`` per group."""
    return decisions.groupBy(*keys).agg(*metrics.confusion_counts())


def compute_confusion_matrix(decisions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the confusion matrix in long format: four rows per group, including zero counts."""
    cell_labels = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
    cells = explode_records(
        {
            "true_label": F.lit(actual),
            "predicted_label": F.lit(predicted),
            "n_txns": F.col(cell),
        }
        for cell, (actual, predicted) in cell_labels.items()
    )
    return compute_confusion_counts(decisions, keys).select(*keys, cells)


def evaluate(decisions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall, AUROC and AUPRC per group."""
    return compute_confusion_counts(decisions, keys).withColumns(
        {
            "accuracy": metrics.accuracy(),
            "fraud_precision": metrics.precision(),
            "fraud_recall": metrics.recall(),
            "auroc": metrics.decision_auroc(),
            "auprc": metrics.decision_auprc(),
        }
    )


def rank_model_runs(decisions: DataFrame, runs: DataFrame) -> DataFrame:
    """Rank each experiment's runs by AUPRC, then AUROC, then ``run_id``, and flag the best."""
    run_metrics = evaluate(decisions, ["run_id"]).select(
        "run_id", metrics.total_count().alias("n_txns"), "auroc", "auprc"
    )
    sort_keys = [
        F.round(metric, RANKING_DECIMALS).desc_nulls_last()
        for metric in ("auprc", "auroc")
    ]
    rank_window = Window.partitionBy("experiment").orderBy(*sort_keys, "run_id")
    return (
        runs.select("run_id", "experiment", "run_name")
        .join(run_metrics, "run_id", "left")
        .fillna(0, "n_txns")
        .withColumn("run_rank", F.row_number().over(rank_window))
        .withColumn("is_best", (F.col("run_rank") == 1) & (F.col("n_txns") > 0))
    )


def compute_errors_by_level(decisions: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute confusion counts, recall and false positive rate per run and categorical level."""
    joined = decisions.join(
        deduplicate_transactions(transactions, *TEXT_ATTRIBUTES), "txn_id"
    )
    unpivoted = joined.unpivot(
        ["run_id", "outcome", "prediction"],
        TEXT_ATTRIBUTES,
        "column_name",
        "level_value",
    )
    return compute_confusion_counts(
        unpivoted, ["run_id", "column_name", "level_value"]
    ).withColumns(
        {
            "fraud_recall": metrics.recall(),
            "false_positive_rate": metrics.false_positive_rate(),
        }
    )


def compute_mcnemar_tests(decisions: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute McNemar's contingency table and statistic for each pair of runs in an experiment.

    Transactions are first grouped by which runs classified them correctly and incorrectly, so run
    pairs are expanded once per distinct pattern instead of once per transaction.
    """
    experiment_runs = runs.select("run_id", "experiment")
    run_result = F.struct(
        "run_id", (F.col("prediction") == F.col("outcome")).alias("is_right")
    )
    pattern_counts = (
        decisions.join(broadcast_if_small(experiment_runs), "run_id")
        .groupBy("experiment", "txn_id")
        .agg(F.sort_array(F.collect_list(run_result)).alias("results"))
        .groupBy("results")
        .count()
    )
    paired_results = (
        pattern_counts.withColumn("a", F.explode("results"))
        .withColumn(
            "b", F.explode(F.filter("results", lambda b: b.run_id > F.col("a.run_id")))
        )
        .select(
            F.col("a.run_id").alias("run_a"),
            F.col("b.run_id").alias("run_b"),
            F.col("a.is_right").alias("a_right"),
            F.col("b.is_right").alias("b_right"),
            "count",
        )
    )
    run_pairs = (
        experiment_runs.toDF("run_a", "experiment")
        .join(experiment_runs.toDF("run_b", "experiment"), "experiment")
        .where(F.col("run_a") < F.col("run_b"))
        .drop("experiment")
    )
    a_correct = F.col("a_right")
    b_correct = F.col("b_right")
    only_a = F.col("only_a_right")
    only_b = F.col("only_b_right")
    return (
        paired_results.unionByName(run_pairs, allowMissingColumns=True)
        .groupBy("run_a", "run_b")
        .agg(
            sum_or_zero("count", where=a_correct & b_correct).alias("both_right"),
            sum_or_zero("count", where=a_correct & ~b_correct).alias("only_a_right"),
            sum_or_zero("count", where=~a_correct & b_correct).alias("only_b_right"),
            sum_or_zero("count", where=~a_correct & ~b_correct).alias("both_wrong"),
        )
        .withColumn("mcnemar", F.try_divide(F.pow(only_a - only_b, 2), only_a + only_b))
    )


def bootstrap_auroc(
    decisions: DataFrame,
    n_resamples: int = BOOTSTRAP_RESAMPLES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute each run's AUROC with a 95% percentile bootstrap confidence interval.

    The AUROC of binary predictions depends only on the four confusion counts, which follow a
    multinomial distribution when rows are resampled with replacement. Sampling the counts directly
    is therefore equivalent, and needs only one pass over the log.
    """
    counts = compute_confusion_counts(decisions, ["run_id"]).where(
        F.least(metrics.positives(), metrics.negatives()) >= BOOTSTRAP_MIN_CLASS_ROWS
    )

    def compute_interval(run_id: int, cell_counts: np.ndarray) -> np.ndarray:
        rng = np.random.default_rng([seed % 2**64, run_id % 2**64])
        tp, fp, tn, fn = rng.multinomial(
            cell_counts.sum(), cell_counts / cell_counts.sum(), n_resamples
        ).T
        return np.nanpercentile((tp / (tp + fn) + tn / (tn + fp)) / 2, [2.5, 97.5])

    def add_intervals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            intervals = map(
                compute_interval,
                batch["run_id"].tolist(),
                batch[CONFUSION_COLUMNS].to_numpy(),
            )
            low, high = np.reshape(list(intervals), (-1, 2)).T
            yield batch.assign(auroc_low=low, auroc_high=high)

    output_schema = struct(*counts.schema, auroc_low=DOUBLE, auroc_high=DOUBLE)
    return counts.mapInPandas(add_intervals, output_schema).select(
        "run_id",
        metrics.positives().alias("n_fraud"),
        metrics.negatives().alias("n_no_fraud"),
        metrics.decision_auroc().alias("auroc"),
        "auroc_low",
        "auroc_high",
    )
