"""Queries that evaluate the models in the score log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardrisk.jobs.scoring import publish_logged_predictions
from cardrisk.models.training_sets import BALANCED, RAW
from cardrisk.operators import calibration, curves, decisions
from cardrisk.sources import tables
from cardrisk.sources.folders import Folder

RUN_KEYS = ["run_id"]
# Assumed cost, in minor currency units, of blocking and investigating a legitimate transaction.
FALSE_ALARM_COST = 50_000


def _load_labelled_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return decisions.get_labelled_decisions(tables.score_log(spark, data_dir))


def _load_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.get_labelled_scores(tables.score_log(spark, data_dir))


def cast_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled decisions with the label cast to 1 or 0 and the prediction to 1.0 or 0.0."""
    return decisions.with_numeric_labels(_load_labelled_decisions(spark, data_dir))


def overwrite_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the raw runs' predictions, then overwrite them with those of the balanced runs."""
    score_log = tables.score_log(spark, data_dir)
    runs = tables.model_runs(spark, data_dir)
    folder = Folder.new(spark, "predictions")
    publish_logged_predictions(score_log, runs, RAW, folder)
    return publish_logged_predictions(score_log, runs, BALANCED, folder)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's confusion matrix, by true and predicted label."""
    return decisions.compute_confusion_matrix(
        _load_labelled_decisions(spark, data_dir), RUN_KEYS
    )


def evaluate_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each run's decisions: confusion counts, accuracy, precision, recall and AUCs."""
    return decisions.evaluate(_load_labelled_decisions(spark, data_dir), RUN_KEYS)


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the runs of each experiment and flag the best one."""
    return decisions.rank_model_runs(
        _load_labelled_decisions(spark, data_dir), tables.model_runs(spark, data_dir)
    )


def metrics_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's error metrics for every level of every categorical attribute."""
    transactions = tables.transactions(spark, data_dir)
    return decisions.compute_errors_by_level(
        _load_labelled_decisions(spark, data_dir), transactions
    )


def paired_run_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of runs in an experiment with McNemar's test on shared transactions."""
    runs = tables.model_runs(spark, data_dir)
    return decisions.compute_mcnemar_tests(
        _load_labelled_decisions(spark, data_dir), runs
    )


def bootstrap_run_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for the AUROC of each run's decisions."""
    return decisions.bootstrap_auroc(_load_labelled_decisions(spark, data_dir))


def score_curve_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact areas under each run's ROC and precision-recall curves."""
    return curves.compute_curve_areas(_load_labelled_scores(spark, data_dir), RUN_KEYS)


def approx_curve_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's AUROC and AUPRC to within 0.005, from a histogram of its scores."""
    return curves.approximate_curve_areas(
        _load_labelled_scores(spark, data_dir), RUN_KEYS
    ).drop("n_fraud")


def score_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every point of each run's ROC and precision-recall curves."""
    return curves.compute_curve_points(_load_labelled_scores(spark, data_dir), RUN_KEYS)


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the decision threshold that maximizes each run's F1 score."""
    return curves.find_best_f1_thresholds(
        _load_labelled_scores(spark, data_dir), RUN_KEYS
    )


def cheapest_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that minimizes each run's cost of missed fraud and false positives."""
    scores = _load_labelled_scores(spark, data_dir)
    transactions = tables.transactions(spark, data_dir)
    return curves.find_min_cost_thresholds(
        scores, RUN_KEYS, transactions, FALSE_ALARM_COST
    )


def score_decile_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud count and amount captured by each score decile of each run."""
    transactions = tables.transactions(spark, data_dir)
    return curves.compute_decile_gains(
        _load_labelled_scores(spark, data_dir), RUN_KEYS, transactions
    )


def daily_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-scoring transactions per run and day."""
    transactions = tables.transactions(spark, data_dir)
    return curves.build_daily_review_queue(
        tables.score_log(spark, data_dir), transactions
    )


def score_calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's scores with the observed fraud rates in ten calibration bins."""
    return calibration.compute_reliability_bins(_load_labelled_scores(spark, data_dir))


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isotonic calibration from each run's scores to the observed fraud rates."""
    return calibration.fit_isotonic_calibration(_load_labelled_scores(spark, data_dir))
