"""Ranking metrics for model scores: ROC and precision-recall curves, thresholds and gains.

The metric functions expect non-null ``outcome`` and ``score`` columns and evaluate each group of
``keys`` independently. Tied scores are aggregated before sorting, and no group is sorted in a
single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.functions import metrics
from cardrisk.functions.values import sum_or_zero
from cardrisk.operators.cleaning import deduplicate_transactions
from cardrisk.operators.joins import broadcast_if_small
from cardrisk.operators.ordering import (
    top_n_per_group,
    add_row_numbers,
    add_running_totals,
)
from cardrisk.sources.workspace import materialize

AREA_TOLERANCE = 0.005
DECILES = 10
DEFAULT_QUEUE_LENGTH = 10
# Scores are binned by log-odds for finer resolution near 0 and 1, where they cluster. Clipping
# scores by this epsilon keeps the number of bins below 15,000.
_BINS_PER_LOG_ODDS = 256
_SCORE_EPSILON = 1e-12


def get_valid_scores(score_log: DataFrame, *columns: str | Column) -> DataFrame:
    """Return logged scores in [0, 1] and the given columns, with one row per run and transaction."""
    valid_df = score_log.filter(F.col("score").between(0.0, 1.0))
    return valid_df.select("run_id", "txn_id", "score", *columns).distinct()


def get_labelled_scores(score_log: DataFrame) -> DataFrame:
    """Return the valid scores that have a ground-truth label."""
    return get_valid_scores(score_log.filter(F.isnotnull("outcome")), "outcome")


def _outcome_counts() -> list[Column]:
    is_fraud = F.col("outcome").cast("boolean")
    return [F.count_if(is_fraud).alias("fraud"), F.count_if(~is_fraud).alias("honest")]


def _compute_cumulative_counts(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count ``fraud`` and ``honest`` rows per score, with running totals in descending score order."""
    counts = scores.groupBy(*keys, "score").agg(*_outcome_counts())
    return add_running_totals(counts, keys, [F.desc("score")], ["fraud", "honest"])


def compute_threshold_counts(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute confusion counts using each distinct score as an inclusive fraud threshold."""
    return _compute_cumulative_counts(scores, keys).select(
        *keys,
        F.col("score").alias("threshold"),
        F.col("running_fraud").alias("tp"),
        F.col("running_honest").alias("fp"),
        (F.col("total_honest") - F.col("running_honest")).alias("tn"),
        (F.col("total_fraud") - F.col("running_fraud")).alias("fn"),
    )


def compute_curve_points(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute every point on the ROC and precision-recall curves."""
    rates = {
        "fraud_precision": metrics.precision(),
        "fraud_recall": metrics.recall(),
        "false_positive_rate": metrics.false_positive_rate(),
    }
    return compute_threshold_counts(scores, keys).withColumns(rates).drop("tn", "fn")


def find_best_f1_thresholds(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find the threshold that maximizes F1 per group, breaking ties by highest threshold."""
    candidates = compute_threshold_counts(scores, keys).withColumn("f1", metrics.f1())
    return top_n_per_group(
        candidates, keys, [F.desc("f1"), F.desc("threshold")], 1
    ).drop("row_no")


def find_min_cost_thresholds(
    scores: DataFrame,
    keys: Sequence[str],
    transactions: DataFrame,
    false_alarm_cost: int,
) -> DataFrame:
    """Find the threshold that minimizes total cost per group, breaking ties by highest threshold.

    A false negative costs its amount, if non-null and positive; a false positive has a fixed cost.
    """
    amounts = deduplicate_transactions(
        transactions.filter(F.col("amount") > 0), "amount"
    )
    per_score = (
        scores.join(amounts, "txn_id", "left")
        .groupBy(*keys, "score")
        .agg(
            *_outcome_counts(),
            sum_or_zero("amount", where=F.col("outcome")).alias("loss"),
        )
    )
    missed_amount = F.col("total_loss") - F.col("running_loss")
    candidates = add_running_totals(
        per_score, keys, [F.desc("score")], ["honest", "loss"]
    ).select(
        *keys,
        F.col("score").alias("threshold"),
        F.col("running_honest").alias("false_alarms"),
        missed_amount.alias("missed_amount"),
        (missed_amount + false_alarm_cost * F.col("running_honest")).alias(
            "total_cost"
        ),
    )
    return top_n_per_group(
        candidates, keys, ["total_cost", F.desc("threshold")], 1
    ).drop("row_no")


def _trapezoid_area_aggregates() -> list[Column]:
    """Return aggregates over thresholds for the row counts and the trapezoidal AUROC and AUPRC."""
    positives = F.col("fraud")
    negatives = F.col("honest")
    tp = F.col("running_fraud")
    fp = F.col("running_honest")
    precision = tp / (tp + fp)
    previous_precision = F.coalesce(
        F.try_divide(tp - positives, tp - positives + fp - negatives), precision
    )
    return normalized_area_aggregates(
        negatives * (tp - positives / 2),
        positives * (precision + previous_precision) / 2,
    )


def normalized_area_aggregates(roc_area: Column, pr_area: Column) -> list[Column]:
    """Return aggregates that sum unscaled segment areas and normalize by ``fraud`` and ``honest`` counts."""
    n_positives = F.sum("fraud")
    n_negatives = F.sum("honest")
    auroc = F.sum(roc_area) / n_positives / n_negatives
    auprc = F.sum(pr_area) / n_positives
    return [
        (n_positives + n_negatives).alias("n_txns"),
        n_positives.alias("n_fraud"),
        metrics.area_or_default(auroc, n_positives, n_positives + n_negatives).alias(
            "auroc"
        ),
        metrics.area_or_default(auprc, n_positives, n_positives + n_negatives).alias(
            "auprc"
        ),
    ]


def compute_curve_areas(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n_txns``, ``n_fraud`` and the exact ``auroc`` and ``auprc`` per group."""
    return (
        _compute_cumulative_counts(scores, keys)
        .groupBy(*keys)
        .agg(*_trapezoid_area_aggregates())
    )


def _area_error_bound() -> Column:
    """Return an aggregate bounding the AUROC and AUPRC error due to unknown ordering within bins."""
    positives = F.col("fraud")
    negatives = F.col("honest")
    tp = F.col("running_fraud")
    fp = F.col("running_honest")
    best_precision = F.try_divide(tp, tp + fp - negatives)
    worst_precision = F.coalesce(
        F.try_divide(tp - positives, tp - positives + fp), F.lit(1.0)
    )
    unordered_positives = F.when(F.col("is_mixed"), positives.cast("double")).otherwise(
        0.0
    )
    roc_error = F.try_divide(
        F.sum(unordered_positives * negatives / 2), F.sum(negatives)
    )
    pr_error = F.sum(unordered_positives * (best_precision - worst_precision))
    return F.coalesce(
        F.try_divide(F.greatest(roc_error, pr_error), F.sum(positives)), F.lit(0.0)
    )


def approximate_curve_areas(
    scores: DataFrame, keys: Sequence[str], tolerance: float = AREA_TOLERANCE
) -> DataFrame:
    """Approximate ``compute_curve_areas`` within ``tolerance`` from a histogram of scores in [0, 1].

    The histogram also provides an error bound. Groups whose scores are so tightly clustered that
    the bound exceeds the tolerance fall back to the exact computation.
    """
    clipped = F.least(
        F.greatest("score", F.lit(_SCORE_EPSILON)), F.lit(1 - _SCORE_EPSILON)
    )
    bin_no = F.floor(_BINS_PER_LOG_ODDS * F.ln(clipped / (1 - clipped))).alias("bin_no")
    desc_window = Window.partitionBy(*keys).orderBy(F.desc("bin_no"))
    estimates = materialize(
        scores.groupBy(*keys, bin_no)
        .agg(*_outcome_counts(), (F.min("score") < F.max("score")).alias("is_mixed"))
        .withColumns(
            {
                f"running_{name}": F.sum(name).over(desc_window)
                for name in ("fraud", "honest")
            }
        )
        .groupBy(*keys)
        .agg(
            *_trapezoid_area_aggregates(),
            (_area_error_bound() <= tolerance).alias("is_close"),
        )
    )
    within_tolerance = estimates.filter("is_close").drop("is_close")
    fallback_keys = estimates.filter(~F.col("is_close")).select(*keys)
    if fallback_keys.isEmpty():
        return within_tolerance
    fallback_scores = scores.join(broadcast_if_small(fallback_keys), list(keys), "semi")
    return within_tolerance.unionByName(compute_curve_areas(fallback_scores, keys))


def compute_decile_gains(
    scores: DataFrame, keys: Sequence[str], transactions: DataFrame
) -> DataFrame:
    """Compute the fraud count, fraud amount and cumulative recall for each score decile."""
    ranked = add_row_numbers(scores, keys, [F.desc("score"), "txn_id"]).select(
        *keys,
        "txn_id",
        "outcome",
        F.expr(f"int({DECILES} * (row_no - 1) div n_rows) + 1").alias("decile"),
    )
    deciles = (
        ranked.join(deduplicate_transactions(transactions, "amount"), "txn_id", "left")
        .groupBy(*keys, "decile")
        .agg(
            F.count("*").alias("n_txns"),
            F.count_if("outcome").alias("n_fraud"),
            sum_or_zero("amount", where=F.col("outcome")).alias("fraud_amount"),
        )
    )
    group_window = Window.partitionBy(*keys)
    cumulative_fraud = F.sum("n_fraud").over(group_window.orderBy("decile"))
    return deciles.withColumn(
        "cumulative_recall",
        F.try_divide(cumulative_fraud, F.sum("n_fraud").over(group_window)),
    )


def build_daily_review_queue(
    score_log: DataFrame,
    transactions: DataFrame,
    queue_length: int = DEFAULT_QUEUE_LENGTH,
) -> DataFrame:
    """Return the top-scoring transactions per run and day, with their account and amount."""
    scores = get_valid_scores(score_log, F.to_date("scored_at").alias("score_day"))
    top_scores = top_n_per_group(
        scores, ["run_id", "score_day"], [F.desc("score"), "txn_id"], queue_length
    )
    queue = materialize(top_scores.withColumnRenamed("row_no", "queue_rank"))
    # Semi-join on the small set of queued IDs to avoid shuffling the full history.
    details = deduplicate_transactions(transactions, "account_number", "amount").join(
        broadcast_if_small(queue.select("txn_id")), "txn_id", "semi"
    )
    return queue.join(details, "txn_id", "left").select(
        "run_id",
        "score_day",
        "queue_rank",
        "txn_id",
        "score",
        "account_number",
        "amount",
    )
