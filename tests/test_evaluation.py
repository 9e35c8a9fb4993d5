import math

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from cardrisk.operators import curves, decisions
from cardrisk.operators.calibration import fit_isotonic_calibration
from cardrisk.plans import evaluation, evaluation_sql
from cardrisk.sources.tables import create_literal_df
from tests.comparing import assert_rows_equal, collect_sorted_rows, run_sql


def make_scores_df(spark, **runs):
    """Build a scores DataFrame with one run per keyword argument, each a (labels, scores) pair."""
    rows = [
        (run_id, bool(label), float(score))
        for run_id, (labels, scores) in enumerate(runs.values())
        for label, score in zip(labels, scores)
    ]
    return create_literal_df(
        spark, rows, "run_id bigint, outcome boolean, score double"
    )


def make_predictions_df(spark, tp, fp, tn, fn):
    counts = {
        (True, True): tp,
        (False, True): fp,
        (False, False): tn,
        (True, False): fn,
    }
    rows = [(-1, *pair) for pair, count in counts.items() for _ in range(count)]
    return create_literal_df(
        spark, rows, "run_id bigint, outcome boolean, prediction boolean"
    )


def compute_mllib_auc_metrics(df, score_col):
    numeric_df = df.select(
        F.col("outcome").cast("double"), F.col(score_col).cast("double")
    )
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=score_col, labelCol="outcome", numBins=0
    )
    metric_names = ("areaUnderROC", "areaUnderPR")
    return tuple(
        evaluator.setMetricName(name).evaluate(numeric_df) for name in metric_names
    )


def test_computes_classification_metrics(spark):
    metrics_df = decisions.evaluate(
        make_predictions_df(spark, tp=4, fp=1, tn=3, fn=2), []
    )
    assert_rows_equal(metrics_df, [(4, 1, 3, 2, 0.7, 0.8, 2 / 3, 17 / 24, 23 / 30)])


@pytest.mark.parametrize(
    "counts",
    [
        (4, 1, 3, 2),
        (0, 0, 1, 3),
        (3, 1, 0, 0),
        (0, 2, 1, 3),
        (2, 0, 0, 1),
        (0, 1, 2, 0),
    ],
)
def test_auc_from_predictions_matches_mllib(spark, counts):
    df = make_predictions_df(spark, *counts)
    auc_df = decisions.evaluate(df, []).select("auroc", "auprc")
    assert_rows_equal(auc_df, [compute_mllib_auc_metrics(df, "prediction")])


def test_auc_from_scores_matches_mllib(spark, like_a_cluster):
    rng = np.random.default_rng(0)
    scores = rng.random(3000).round(3)
    df = make_scores_df(spark, run=(rng.random(3000) < scores, scores))
    assert_rows_equal(
        curves.compute_curve_areas(df, []).select("auroc", "auprc"),
        [compute_mllib_auc_metrics(df, "score")],
    )


def test_approximate_auc_is_within_tolerance_across_score_distributions(spark):
    rng = np.random.default_rng(1)
    scores = rng.random(4000)
    labels = rng.random(4000) < scores
    df = make_scores_df(
        spark,
        even=(labels, scores),
        near_zero=(labels, scores * 1e-7),
        within_one_bin=(labels, 0.3 + scores * 1e-9),
        rare_fraud=(scores > 0.999, 0.6 + scores * 1e-2),
    )
    approx_auc = collect_sorted_rows(curves.approximate_curve_areas(df, ["run_id"]))
    assert np.allclose(
        approx_auc,
        collect_sorted_rows(curves.compute_curve_areas(df, ["run_id"])),
        0,
        0.005,
    )


def test_approximate_auc_is_within_tolerance_for_logged_runs(spark, data_dir):
    exact_auc = (
        run_sql(data_dir, evaluation_sql.CURVE_AREAS).drop("n_fraud").sort_by("run_id")
    )
    approx_auc = collect_sorted_rows(evaluation.approx_curve_areas(spark, data_dir))
    assert np.allclose(approx_auc, exact_auc.to_pandas(), 0, 0.005)


def test_bootstrap_interval_matches_row_level_resampling(spark):
    (interval,) = decisions.bootstrap_auroc(
        make_predictions_df(spark, tp=150, fp=30, tn=70, fn=50)
    ).collect()
    resamples = np.random.default_rng(2).choice(
        np.repeat(range(4), [150, 30, 70, 50]), (5000, 300)
    )
    tp, fp, tn, fn = ((resamples == cell).sum(axis=1) for cell in range(4))
    expected = np.percentile((tp / (tp + fn) + tn / (tn + fp)) / 2, [2.5, 97.5])
    assert [interval.auroc_low, interval.auroc_high] == pytest.approx(
        expected, abs=0.005
    )


def test_bootstrap_skips_runs_with_too_few_rows_in_a_class(spark):
    assert decisions.bootstrap_auroc(
        make_predictions_df(spark, tp=99, fp=9, tn=10, fn=99)
    ).isEmpty()


def test_bootstrap_intervals_for_logged_runs_are_plausible_and_deterministic(
    spark, data_dir
):
    intervals = collect_sorted_rows(evaluation.bootstrap_run_intervals(spark, data_dir))
    assert (
        collect_sorted_rows(evaluation.bootstrap_run_intervals(spark, data_dir))
        == intervals
    )
    eligible_runs_sql = f"FROM ({evaluation_sql.RUN_METRICS}) WHERE least(tp + fn, fp + tn) >= 20 ORDER BY 1"
    runs = run_sql(data_dir, eligible_runs_sql).to_pandas().itertuples()
    for (run_id, n_fraud, n_legit, auroc, low, high), run in zip(
        intervals, runs, strict=True
    ):
        assert (run_id, n_fraud, n_legit) == (
            run.run_id,
            run.tp + run.fn,
            run.fp + run.tn,
        )
        assert auroc == pytest.approx(run.auroc)
        std_error = (
            math.sqrt(run.tp * run.fn / n_fraud**3 + run.tn * run.fp / n_legit**3) / 2
        )
        assert std_error <= auroc - low <= 3 * std_error
        assert std_error <= high - auroc <= 3 * std_error


def brute_force_isotonic_fit(scores_pdf):
    """Compute a reference isotonic regression for each run using the max-min formula.

    Over the score ranges containing a score, its fitted value is the max over range starts
    of the min over range ends of the range's fraud rate.
    """
    expected = []
    for run_id, run in scores_pdf.groupby("run_id"):
        score_counts = run.groupby("score").outcome.agg(["size", "sum"])
        cum_txns, cum_fraud = (
            np.append(0, score_counts[name].cumsum()) for name in ("size", "sum")
        )
        for n, (score, n_txns, n_fraud) in enumerate(
            score_counts.itertuples(), start=1
        ):
            rates = (cum_fraud[n:] - cum_fraud[:n, None]) / (
                cum_txns[n:] - cum_txns[:n, None]
            )
            expected.append((run_id, score, n_txns, n_fraud, rates.min(axis=1).max()))
    return expected


def test_calibration_of_logged_runs_matches_reference_isotonic_fit(spark, data_dir):
    scores_pdf = run_sql(data_dir, evaluation_sql.LABELLED_SCORES).to_pandas()
    assert_rows_equal(
        evaluation.calibrate_scores(spark, data_dir),
        brute_force_isotonic_fit(scores_pdf),
    )


def test_calibration_is_exact_across_multiple_segments_and_merge_levels(
    spark, like_a_cluster
):
    rng = np.random.default_rng(3)
    scores = rng.random(1500).round(3)
    df = make_scores_df(
        spark,
        good=(rng.random(1500) < scores, scores),
        backwards=(rng.random(1500) > scores, scores),
        spoiled_at_the_top=(
            (rng.random(1500) < scores) & (scores < 0.7),
            scores.clip(max=0.7),
        ),
    )
    calibration_df = fit_isotonic_calibration(df, stretch_points=10)
    assert_rows_equal(calibration_df, brute_force_isotonic_fit(df.toPandas()))
