"""Check physical plans for performance regressions that only appear at scale."""

import re

import pytest

from cardrisk.plans import evaluation, features, loading, profiling, rules
from tests.comparing import get_physical_plan


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (profiling.fraud_transactions, "EqualTo(outcome,true)"),
        (profiling.preview_transactions, "In(txn_id"),
        (rules.rule_credit_over_limit, "IsNotNull(credit_limit)"),
        (evaluation.score_calibration_bins, "LessThanOrEqual(score,1.0)"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, small_dir, query, pushed):
    assert (
        pushed
        in re.search("PushedFilters: .*", get_physical_plan(query(spark, small_dir)))[0]
    )


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (profiling.class_counts, ["outcome"]),
        (profiling.daily_fraud_trend, ["txn_id", "txn_ts", "amount", "outcome"]),
        (evaluation.evaluate_runs, ["txn_id", "run_id", "outcome", "prediction"]),
    ],
)
def test_unused_columns_are_pruned(spark, small_dir, query, columns):
    (read_schema,) = re.findall(
        "ReadSchema: (.*)", get_physical_plan(query(spark, small_dir))
    )
    assert re.findall(r"(\w+):", read_schema) == columns


@pytest.mark.parametrize(
    "query",
    [
        loading.merge_outcome_reviews,
        profiling.explore_transactions,
        profiling.daily_fraud_trend,
        profiling.incoming_drift,
        profiling.unusual_incoming_transactions,
        features.train_test_split,
        features.smote_samples,
        features.account_recent_activity,
        rules.flag_transactions,
        rules.rule_attempts_within_day,
        rules.linked_account_rings,
        evaluation.paired_run_disagreement,
        evaluation.score_curve_areas,
        evaluation.score_decile_gains,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_cross_join_single_partition_or_python_udf(spark, small_dir, query):
    plan = get_physical_plan(query(spark, small_dir))
    assert not re.findall(
        "CartesianProduct|NestedLoopJoin|SinglePartition|BatchEvalPython", plan
    )
