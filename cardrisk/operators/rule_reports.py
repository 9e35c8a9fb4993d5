"""Performance and coverage reports for the fraud rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.functions import metrics
from cardrisk.functions.rules import FLAG_COLUMNS
from cardrisk.functions.values import explode_records, sum_or_zero
from cardrisk.operators.joins import HotKeys
from cardrisk.operators.rules import (
    ATTEMPT_SIGNALS,
    flag_transactions,
    get_earliest_attempts,
    compute_rule_signals,
)
from cardrisk.sources.workspace import materialize

MAX_ATTEMPT_LIMIT = 10


def evaluate_rules(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Evaluate each rule, and their union ``any``, as a classifier on the labelled transactions."""
    flags = flag_transactions(transactions, accounts, keep=["outcome"])
    counts = explode_records(
        {"rule_code": F.lit(code), "cells": F.struct(*metrics.confusion_counts(flag))}
        for code, flag in {**FLAG_COLUMNS, "any": "flagged"}.items()
    )
    return (
        flags.select(counts)
        .select("rule_code", "cells.*")
        .withColumns(
            {"fraud_precision": metrics.precision(), "fraud_recall": metrics.recall()}
        )
    )


def evaluate_attempt_limits(
    transactions: DataFrame, accounts: DataFrame, max_limit: int = MAX_ATTEMPT_LIMIT
) -> DataFrame:
    """Evaluate rules D and E at each number of allowed attempts from 0 to ``max_limit``.

    Limits are low, so each attempt only needs to be ranked against its account's earliest attempts.
    """
    hot_keys = HotKeys.measure(transactions, "account_number")
    signals = materialize(
        compute_rule_signals(transactions, accounts, hot_keys, keep=["outcome"])
    )
    timestamp_aggs = [
        F.collect_list(F.when(F.col("rule_code") == code, F.col("txn_ts"))).alias(code)
        for code in ATTEMPT_SIGNALS
    ]
    earliest_attempts = (
        get_earliest_attempts(signals, max_limit)
        .groupBy("account_number")
        .agg(*timestamp_aggs)
    )

    def count_attempts(code: str) -> Column:
        running_count = F.array_size(F.filter(code, lambda ts: ts <= F.col("txn_ts")))
        return F.coalesce(F.when(F.col(ATTEMPT_SIGNALS[code]), running_count), F.lit(0))

    attempts_per_rule = explode_records(
        {"rule_code": F.lit(code), "attempts": count_attempts(code)}
        for code in ATTEMPT_SIGNALS
    )
    is_flagged = F.col("attempts") > F.col("allowed_attempts")
    is_fraud = F.col("outcome")
    return (
        hot_keys.join(signals, earliest_attempts, "left", spread_by="txn_id")
        .select("outcome", attempts_per_rule)
        .groupBy("rule_code", "attempts", "outcome")
        .count()
        .withColumn("allowed_attempts", F.explode(F.lit(list(range(max_limit + 1)))))
        .groupBy("rule_code", "allowed_attempts")
        .agg(
            sum_or_zero("count", where=is_flagged & is_fraud).alias("tp"),
            sum_or_zero("count", where=is_flagged & ~is_fraud).alias("fp"),
            sum_or_zero("count", where=~is_flagged & ~is_fraud).alias("tn"),
            sum_or_zero("count", where=~is_flagged & is_fraud).alias("fn"),
        )
        .withColumns(
            {"fraud_precision": metrics.precision(), "fraud_recall": metrics.recall()}
        )
    )


def compute_rule_overlap(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Count transactions and fraud per combination of triggered rules, e.g. ``ACE`` or ``none``."""
    rule_codes = F.concat_ws(
        "", *(F.when(F.col(flag), code) for code, flag in FLAG_COLUMNS.items())
    )
    return (
        flag_transactions(transactions, accounts, keep=["outcome", "amount"])
        .groupBy(
            F.when(F.col("flagged"), rule_codes).otherwise("none").alias("rule_codes")
        )
        .agg(
            F.count("*").alias("n_txns"),
            F.count("outcome").alias("n_labelled"),
            F.count_if("outcome").alias("n_fraud"),
            sum_or_zero("amount", where=F.col("outcome")).alias("fraud_amount"),
        )
    )


def summarise_account_risk(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Summarise each account's known fraud and the count, amount and time range of flagged rows."""
    flagged_ts = F.when(F.col("flagged"), F.col("txn_ts"))
    return (
        flag_transactions(transactions, accounts, keep=["outcome", "amount"])
        .filter(F.isnotnull("account_number"))
        .groupBy("account_number", "known_account")
        .agg(
            F.count("*").alias("n_txns"),
            F.count_if("outcome").alias("n_fraud"),
            F.count_if("flagged").alias("n_flagged"),
            sum_or_zero("amount", where=F.col("flagged")).alias("flagged_amount"),
            F.min(flagged_ts).alias("first_flagged_ts"),
            F.max(flagged_ts).alias("last_flagged_ts"),
        )
    )


def compare_rules_with_decisions(
    transactions: DataFrame, accounts: DataFrame, decisions: DataFrame
) -> DataFrame:
    """Aggregate fraud by run, model prediction and whether any rule was triggered.

    ``decisions`` has one labelled row per run and transaction, and its label is the ground truth.
    """
    flags = flag_transactions(transactions, accounts, keep=["amount"])
    return (
        decisions.join(flags, "txn_id")
        .groupBy("run_id", "prediction", "flagged")
        .agg(
            F.count("*").alias("n_txns"),
            F.count_if("outcome").alias("n_fraud"),
            sum_or_zero("amount", where=F.col("outcome")).alias("fraud_amount"),
        )
    )
