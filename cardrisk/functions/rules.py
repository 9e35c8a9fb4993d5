"""Predicates for the five fraud rules. A null operand never makes a predicate true.

====  ========================================================================
Rule  A transaction is flagged when
====  ========================================================================
A     its new balance is not the old balance plus the amount
B     it is a credit above the credit limit
C     it is a debit above the cardholder's average income and expenditure
D     its card details are wrong and the account has over three such attempts
E     it exceeds the credit limit and the account has over three such attempts
====  ========================================================================
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_ALLOWED_ATTEMPTS = 3
FLAG_COLUMNS = {
    "A": "rule_a",
    "B": "rule_b",
    "C": "rule_c",
    "D": "rule_d",
    "E": "rule_e",
}


def is_of_type(transaction_type: str) -> Column:
    """Check whether the transaction has this type, ignoring ASCII case and surrounding spaces."""
    return F.col("transaction_type").rlike(rf"(?i)\A *{transaction_type} *\z")


def expected_balance(subtract_debits: bool = False) -> Column:
    """Return the old balance plus the amount; null if the result overflows the column type.

    Use ``subtract_debits`` for ledgers in which a debit's positive amount lowers the balance.
    """
    balance_plus_amount = F.try_add("old_balance", "amount")
    if not subtract_debits:
        return balance_plus_amount
    return F.when(
        is_of_type("debit"), F.try_subtract("old_balance", "amount")
    ).otherwise(balance_plus_amount)


def balance_discrepancy(subtract_debits: bool = False) -> Column:
    """Return the new balance minus the expected balance; null on overflow."""
    return F.try_subtract("new_balance", expected_balance(subtract_debits))


def balance_mismatch(subtract_debits: bool = False, tolerance: float = 0) -> Column:
    """Check whether the new balance differs from the expected balance (rule A).

    Amounts stored as doubles need a ``tolerance``, such as half a cent.
    """
    is_complete = (
        F.isnotnull("amount") & F.isnotnull("old_balance") & F.isnotnull("new_balance")
    )
    within_tolerance = balance_discrepancy(subtract_debits).between(
        -tolerance, tolerance
    )
    return is_complete & ~within_tolerance.eqNullSafe(True)


def over_limit() -> Column:
    """Check whether the amount exceeds the credit limit, regardless of transaction type."""
    return F.col("amount") > F.col("credit_limit")


def credit_over_limit() -> Column:
    """Check whether the transaction is a credit above the credit limit (rule B)."""
    return over_limit() & is_of_type("credit")


def debit_over_income() -> Column:
    """Check whether the transaction is a debit above average income and expenditure (rule C)."""
    return (F.col("amount") > F.col("average_income_expenditure")) & is_of_type("debit")


def get_row_level_rules() -> dict[str, Column]:
    """Return the rules that can be evaluated on a single row, keyed by rule code."""
    return {"A": balance_mismatch(), "B": credit_over_limit(), "C": debit_over_income()}
