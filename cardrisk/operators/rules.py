"""Apply the fraud rules to transactions. Duplicate transactions are counted once throughout.

Rules D and E count an account's earlier attempts, and the data can be heavily skewed toward one
pooled account. No step therefore moves all of an account's rows into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.functions import rules
from cardrisk.functions.rules import MAX_ALLOWED_ATTEMPTS, FLAG_COLUMNS
from cardrisk.functions.values import explode_records, explode_matching_conditions
from cardrisk.operators.cleaning import deduplicate_transactions
from cardrisk.operators.joins import HotKeys
from cardrisk.operators.ordering import top_n_per_group, add_running_totals
from cardrisk.schema import BIGINT, BOOLEAN, TIMESTAMP_NTZ, struct
from cardrisk.sources.workspace import materialize

SIGNALS_SCHEMA = struct(
    txn_id=BIGINT,
    txn_ts=TIMESTAMP_NTZ,
    account_number=BIGINT,
    known_account=BOOLEAN,
    rule_a=BOOLEAN,
    rule_b=BOOLEAN,
    rule_c=BOOLEAN,
    wrong_details=BOOLEAN,
    over_limit=BOOLEAN,
)
# Maps each count-based rule to the signal column that marks a transaction as an attempt.
ATTEMPT_SIGNALS = {"D": "wrong_details", "E": "over_limit"}


def balance_mismatches(
    transactions: DataFrame, subtract_debits: bool = False, tolerance: float = 0
) -> DataFrame:
    """Return rule A violations with the expected balance and the discrepancy (``gap``)."""
    return deduplicate_transactions(
        transactions.filter(rules.balance_mismatch(subtract_debits, tolerance)),
        "account_number",
        rules.expected_balance(subtract_debits).alias("expected_balance"),
        rules.balance_discrepancy(subtract_debits).alias("gap"),
    )


def find_credits_over_limit(transactions: DataFrame) -> DataFrame:
    """Return rule B violations with their excess over the credit limit."""
    return _select_with_excess(
        transactions.filter(rules.credit_over_limit()), "credit_limit"
    )


def find_debits_over_income(transactions: DataFrame) -> DataFrame:
    """Return rule C violations with their excess over the cardholder's average turnover."""
    return _select_with_excess(
        transactions.filter(rules.debit_over_income()), "average_income_expenditure"
    )


def _select_with_excess(violations: DataFrame, limit_column: str) -> DataFrame:
    deduplicated = deduplicate_transactions(
        violations, "account_number", "amount", limit_column
    )
    return deduplicated.withColumn("excess", F.try_subtract("amount", limit_column))


def validate_card_details(
    transactions: DataFrame, accounts: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Replace the entered card details with a validation failure ``reason``, null if valid."""
    expected_details = accounts.select(
        "account_number", F.struct("cvv", "card_information").alias("right")
    )
    reason = (
        F.when(F.isnull("right"), "unknown_account")
        .when(~F.col("cvv").eqNullSafe(F.col("right.cvv")), "cvv")
        .when(
            ~F.col("card_information").eqNullSafe(F.col("right.card_information")),
            "card_information",
        )
    )
    joined = hot_keys.join(transactions, expected_details, "left", spread_by="txn_id")
    return joined.withColumn("reason", reason).drop("right", "cvv", "card_information")


def compute_rule_signals(
    transactions: DataFrame,
    accounts: DataFrame,
    hot_keys: HotKeys,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return each transaction's row-level signals (``SIGNALS_SCHEMA``) and ``keep`` columns."""
    conditions = {
        FLAG_COLUMNS[code]: condition
        for code, condition in rules.get_row_level_rules().items()
    }
    conditions["over_limit"] = rules.over_limit()
    deduplicated = deduplicate_transactions(
        transactions,
        *("txn_ts", "account_number", "cvv", "card_information", *keep),
        *(
            condition.eqNullSafe(True).alias(name)
            for name, condition in conditions.items()
        ),
    )
    return (
        validate_card_details(deduplicated, accounts, hot_keys)
        .withColumn("wrong_details", F.isnotnull("reason"))
        .withColumn("known_account", ~F.col("reason").eqNullSafe("unknown_account"))
        .drop("reason")
    )


def explode_by_rule(signals: DataFrame) -> DataFrame:
    """Return one row per transaction and ``rule_code`` for which it is an attempt on an account."""
    conditions = {code: F.col(name) for code, name in ATTEMPT_SIGNALS.items()}
    return explode_matching_conditions(
        signals.filter(F.isnotnull("account_number")), "rule_code", conditions
    )


def get_earliest_attempts(
    signals: DataFrame, max_attempts: int = MAX_ALLOWED_ATTEMPTS
) -> DataFrame:
    """Return the first ``max_attempts + 1`` attempts per account and rule, numbered by time."""
    keys = ["account_number", "rule_code"]
    return top_n_per_group(
        explode_by_rule(signals), keys, ["txn_ts", "txn_id"], max_attempts + 1
    )


def flag_signals(signals: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Add ``rule_d``, ``rule_e`` and ``flagged`` to materialized ``compute_rule_signals`` output.

    An attempt is flagged if and only if it is no earlier than the account's fourth, so one cutoff
    timestamp per account and rule replaces a running count. As in ``find_repeated_attempts``,
    attempts with a null timestamp tie with each other and sort before all others.
    """
    # Wrap the timestamp in a struct so that null compares as the earliest value.
    event_time = F.struct("txn_ts")
    flagged_since = (
        get_earliest_attempts(signals)
        .filter(F.col("row_no") > MAX_ALLOWED_ATTEMPTS)
        .groupBy("account_number")
        .agg(
            *(
                F.min(F.when(F.col("rule_code") == code, event_time)).alias(
                    f"since_{name}"
                )
                for code, name in ATTEMPT_SIGNALS.items()
            )
        )
    )
    attempt_flags = [
        (F.col(name) & (event_time >= F.col(f"since_{name}")))
        .eqNullSafe(True)
        .alias(FLAG_COLUMNS[code])
        for code, name in ATTEMPT_SIGNALS.items()
    ]
    return (
        hot_keys.join(signals, flagged_since, "left", spread_by="txn_id")
        .select(*signals.columns, *attempt_flags)
        .withColumn("flagged", F.greatest(*FLAG_COLUMNS.values()))
    )


def flag_transactions(
    transactions: DataFrame, accounts: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per transaction with the five rule flags, ``flagged`` and ``keep`` columns."""
    hot_keys = HotKeys.measure(transactions, "account_number")
    return flag_signals(
        materialize(compute_rule_signals(transactions, accounts, hot_keys, keep)),
        hot_keys,
    )


def _validate_account_transactions(
    transactions: DataFrame, accounts: DataFrame, *columns: Column
) -> DataFrame:
    """Deduplicate transactions that have an account number and validate their card details."""
    deduplicated = deduplicate_transactions(
        transactions.filter(F.isnotnull("account_number")),
        *("account_number", "txn_ts", "cvv", "card_information", *columns),
    )
    return validate_card_details(
        deduplicated, accounts, HotKeys.measure(transactions, "account_number")
    )


def find_attempts_by_rule(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return every rule D or E attempt with its ``rule_code``, account and timestamp."""
    validated = _validate_account_transactions(
        transactions, accounts, rules.over_limit().alias("over_limit")
    )
    attempts = explode_by_rule(
        validated.withColumn("wrong_details", F.isnotnull("reason"))
    )
    return attempts.select("txn_id", "rule_code", "account_number", "txn_ts")


def find_repeated_attempts(
    attempts: DataFrame, keys: Sequence[str], lookback: timedelta | None = None
) -> DataFrame:
    """Return the attempts that exceed ``MAX_ALLOWED_ATTEMPTS``, with the count in ``attempts``.

    The count covers attempts in the same group at or before the current timestamp, over the full
    history or the ``lookback`` window, both bounds inclusive. It is a running total over an event
    timeline. At each timestamp, new attempts are added first, then they read the total, and then
    attempts leaving the window are subtracted. This stays linear however many attempts share a
    timestamp or a window, whereas a sliding window frame would be quadratic.
    """
    event_time = F.col("txn_ts")
    steps = [(event_time, 1), (event_time, 0)] + (
        [] if lookback is None else [(event_time + F.lit(lookback), -1)]
    )
    events = explode_records(
        {"instant": timestamp, "step": F.lit(step), "change": F.lit(delta)}
        for step, (timestamp, delta) in enumerate(steps)
    )
    timeline = attempts.select("*", events)
    return (
        add_running_totals(timeline, keys, ["instant", "step", "txn_id"], ["change"])
        .filter(
            (F.col("change") == 0) & (F.col("running_change") > MAX_ALLOWED_ATTEMPTS)
        )
        .select(*attempts.columns, F.col("running_change").alias("attempts"))
    )


def find_repeated_wrong_details(
    transactions: DataFrame, accounts: DataFrame, lookback: timedelta | None = None
) -> DataFrame:
    """Return rule D violations with the account's running attempt count and the failure reason."""
    failed_attempts = _validate_account_transactions(transactions, accounts).filter(
        F.isnotnull("reason")
    )
    violations = find_repeated_attempts(failed_attempts, ["account_number"], lookback)
    return violations.select("txn_id", "account_number", "txn_ts", "attempts", "reason")


def find_repeated_over_limit(
    transactions: DataFrame, lookback: timedelta | None = None
) -> DataFrame:
    """Return rule E violations with the account's running attempt count and the excess amount."""
    over_limit_attempts = deduplicate_transactions(
        transactions.filter(F.isnotnull("account_number") & rules.over_limit()),
        "account_number",
        "txn_ts",
        F.try_subtract("amount", "credit_limit").alias("excess"),
    )
    violations = find_repeated_attempts(
        over_limit_attempts, ["account_number"], lookback
    )
    return violations.select("txn_id", "account_number", "txn_ts", "attempts", "excess")
