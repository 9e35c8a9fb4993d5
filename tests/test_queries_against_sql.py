"""Compare every query that has an exact result with its reference SQL, run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from unittest.mock import patch

import pytest

from cardrisk.operators import joins
from cardrisk.plans import (
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    loading,
    loading_sql,
    profiling,
    profiling_sql,
    rules,
    rules_sql,
    streams,
    streams_sql,
)
from cardrisk.session import changed_settings
from cardrisk.sources.workspace import materialize
from tests.builders import CLUSTER_LIKE_CONF
from tests.comparing import assert_matches_sql

REFERENCE_SQL = {
    loading.load_card_export: loading_sql.ACCEPTED_LINES,
    loading.rejected_export_lines: loading_sql.REJECTED_LINES,
    loading.merge_export_files: loading_sql.LATEST_LINES,
    loading.merge_outcome_reviews: loading_sql.LABEL_CHANGES,
    profiling.scan_table: profiling_sql.ALL_TRANSACTIONS,
    profiling.table_overview: profiling_sql.COLUMN_OVERVIEW,
    profiling.preview_transactions: profiling_sql.FIRST_TRANSACTIONS,
    profiling.fraud_transactions: profiling_sql.FRAUD_TRANSACTIONS,
    profiling.impute_mean: profiling_sql.IMPUTED_TRANSACTIONS,
    profiling.clean_transactions: profiling_sql.CLEAN_TRANSACTIONS,
    profiling.class_counts: profiling_sql.CLASS_COUNTS,
    profiling.class_shares: profiling_sql.CLASS_SHARES,
    profiling.box_summary: profiling_sql.BOX_SUMMARY,
    profiling.explore_transactions: profiling_sql.CLASS_PROFILE,
    profiling.describe_columns: profiling_sql.COLUMN_STATISTICS,
    profiling.amount_outliers: profiling_sql.AMOUNT_OUTLIERS,
    profiling.numeric_histograms: profiling_sql.HISTOGRAMS,
    profiling.numeric_correlations: profiling_sql.CORRELATIONS,
    profiling.fraud_share_by_level: profiling_sql.FRAUD_SHARE_BY_LEVEL,
    profiling.daily_fraud_trend: profiling_sql.DAILY_FRAUD_TREND,
    profiling.incoming_drift: profiling_sql.POPULATION_STABILITY,
    features.feature_layout: features_sql.FEATURE_LAYOUT,
    features.encode_transactions: features_sql.ENCODED_TRANSACTIONS,
    features.encode_incoming: features_sql.ENCODED_INCOMING,
    features.smote_neighbors: features_sql.MINORITY_NEIGHBORS,
    features.resample_counts: features_sql.BALANCED_CLASS_COUNTS,
    features.account_recent_activity: features_sql.RECENT_ACTIVITY,
    rules.rule_balance_mismatch: rules_sql.BALANCE_MISMATCHES,
    rules.rule_credit_over_limit: rules_sql.CREDITS_OVER_LIMIT,
    rules.rule_debit_over_income: rules_sql.DEBITS_OVER_INCOME,
    rules.rule_wrong_details: rules_sql.REPEATED_WRONG_DETAILS,
    rules.rule_repeated_over_limit: rules_sql.REPEATED_OVER_LIMIT,
    rules.rule_attempts_within_day: rules_sql.ATTEMPTS_WITHIN_DAY,
    rules.flag_transactions: rules_sql.TRANSACTION_FLAGS,
    rules.flag_incoming_batches: rules_sql.INCOMING_FLAGS,
    rules.rule_quality: rules_sql.RULE_QUALITY,
    rules.rule_attempt_limits: rules_sql.QUALITY_BY_ATTEMPT_LIMIT,
    rules.rule_overlap: rules_sql.RULE_OVERLAP,
    rules.account_risk_summary: rules_sql.ACCOUNT_RISK,
    rules.rules_versus_model: rules_sql.RULES_VERSUS_DECISIONS,
    rules.linked_account_rings: rules_sql.ACCOUNT_RINGS,
    evaluation.cast_predictions: evaluation_sql.NUMERIC_DECISIONS,
    evaluation.overwrite_predictions: evaluation_sql.BALANCED_RUN_PREDICTIONS,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRIX,
    evaluation.evaluate_runs: evaluation_sql.RUN_METRICS,
    evaluation.compare_runs: evaluation_sql.RUN_RANKING,
    evaluation.metrics_by_level: evaluation_sql.ERRORS_BY_LEVEL,
    evaluation.paired_run_disagreement: evaluation_sql.PAIRED_DISAGREEMENT,
    evaluation.score_curve_areas: evaluation_sql.CURVE_AREAS,
    evaluation.score_curve_points: evaluation_sql.CURVE_POINTS,
    evaluation.best_threshold: evaluation_sql.BEST_THRESHOLDS,
    evaluation.cheapest_threshold: evaluation_sql.CHEAPEST_THRESHOLDS,
    evaluation.score_decile_gains: evaluation_sql.DECILE_GAINS,
    evaluation.daily_review_queue: evaluation_sql.DAILY_QUEUE,
    evaluation.score_calibration_bins: evaluation_sql.RELIABILITY_BINS,
    streams.stream_load_export: streams_sql.FILE_TOTALS,
    streams.stream_rule_alerts: streams_sql.RULE_ALERTS,
    streams.stream_attempt_alerts: streams_sql.ATTEMPT_ALERTS,
    streams.stream_over_limit_bursts: streams_sql.OVER_LIMIT_BURSTS,
    streams.stream_hourly_activity: streams_sql.HOURLY_ACTIVITY,
    streams.stream_run_metrics: streams_sql.DAILY_RUN_METRICS,
    streams.stream_match_reviews: streams_sql.FRESH_LABELS,
}


@pytest.fixture(scope="module", params=["medium_dir", "awkward_dir", "empty_dir"])
def outcomes(request, spark):
    """Run all queries concurrently and return the data directory and a future for each query.

    The edge-case tables in `awkward_dir` use the large-table code paths and a time zone with
    daylight saving time.
    """
    data_dir = request.getfixturevalue(request.param)
    with ExitStack() as stack:
        if request.param == "awkward_dir":
            timezone_conf = {"spark.sql.session.timeZone": "America/New_York"}
            stack.enter_context(
                changed_settings(spark, CLUSTER_LIKE_CONF | timezone_conf)
            )
            stack.enter_context(
                patch.multiple(joins, SMALL_TABLE_ROWS=0, BROADCAST_ROWS=0)
            )
        pool = stack.enter_context(ThreadPoolExecutor(4))
        return data_dir, {
            query: pool.submit(computed, query, spark, data_dir)
            for query in REFERENCE_SQL
        }


def computed(query, spark, data_dir):
    return materialize(query(spark, data_dir))


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(outcomes, query):
    data_dir, futures = outcomes
    assert_matches_sql(futures[query].result(), data_dir, REFERENCE_SQL[query])
