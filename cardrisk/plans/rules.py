"""Queries that apply the five fraud rules and report on them."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from cardrisk.functions.rules import FLAG_COLUMNS
from cardrisk.jobs.incoming_flags import IncomingFlags
from cardrisk.operators import rule_reports, rules
from cardrisk.operators.batching import split_by_time
from cardrisk.operators.decisions import get_labelled_decisions
from cardrisk.operators.rings import find_account_rings
from cardrisk.sources import tables
from cardrisk.sources.folders import Folder

INCOMING_BATCHES = 2


def _load_history_and_accounts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return tables.transactions(spark, data_dir), tables.read_accounts(spark, data_dir)


def rule_balance_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule A: list transactions whose new balance is not the old balance plus the amount."""
    return rules.balance_mismatches(tables.transactions(spark, data_dir))


def rule_credit_over_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule B: list credits above the credit limit."""
    return rules.find_credits_over_limit(tables.transactions(spark, data_dir))


def rule_debit_over_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule C: list debits above the cardholder's average income and expenditure."""
    return rules.find_debits_over_income(tables.transactions(spark, data_dir))


def rule_wrong_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule D: list attempts with wrong card details, excluding each account's first three."""
    return rules.find_repeated_wrong_details(
        *_load_history_and_accounts(spark, data_dir)
    )


def rule_repeated_over_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule E: list attempts above the credit limit, excluding each account's first three."""
    return rules.find_repeated_over_limit(tables.transactions(spark, data_dir))


def rule_attempts_within_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply rules D and E over a rolling 24-hour window, so that older attempts expire."""
    attempts_df = rules.find_attempts_by_rule(
        *_load_history_and_accounts(spark, data_dir)
    )
    return rules.find_repeated_attempts(
        attempts_df, ["account_number", "rule_code"], timedelta(hours=24)
    )


def flag_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all five rules to every historical transaction."""
    flags_df = rules.flag_transactions(*_load_history_and_accounts(spark, data_dir))
    return flags_df.select(
        "txn_id", "account_number", *FLAG_COLUMNS.values(), "flagged"
    )


def flag_incoming_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the feed in batches, carrying over historical attempt counts and handling late data."""
    folder = Folder.new(spark, "incoming-flags")
    job = IncomingFlags(folder, *_load_history_and_accounts(spark, data_dir))
    batches = split_by_time(
        tables.read_incoming(spark, data_dir), "received_at", INCOMING_BATCHES
    )
    for batch_id, batch_df in enumerate(batches):
        job.add_batch(batch_df, batch_id)
    return job.flags.read()


def rule_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each rule, and the combined any-rule flag, against the fraud label."""
    return rule_reports.evaluate_rules(*_load_history_and_accounts(spark, data_dir))


def rule_attempt_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate rules D and E at each attempt limit from 0 to 10 (the default is 3)."""
    return rule_reports.evaluate_attempt_limits(
        *_load_history_and_accounts(spark, data_dir)
    )


def rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions and fraud cases for each combination of triggered rules."""
    return rule_reports.compute_rule_overlap(
        *_load_history_and_accounts(spark, data_dir)
    )


def account_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise rule hits and known fraud per account."""
    return rule_reports.summarise_account_risk(
        *_load_history_and_accounts(spark, data_dir)
    )


def rules_versus_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fraud detected by the rules and by each model, including cases both miss."""
    decisions_df = get_labelled_decisions(tables.score_log(spark, data_dir))
    return rule_reports.compare_rules_with_decisions(
        *_load_history_and_accounts(spark, data_dir), decisions_df
    )


def linked_account_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of accounts linked by attempts with the same wrong card details."""
    return find_account_rings(*_load_history_and_accounts(spark, data_dir))
