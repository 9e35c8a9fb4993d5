"""DuckDB SQL for the rule queries."""

from cardrisk.plans.evaluation_sql import CONFUSION_COUNTS, LABELLED_DECISIONS


def checked_rows_sql(source: str) -> str:
    """Build SQL that deduplicates a transaction table and adds the row-level rule checks."""
    return f"""
    SELECT t.*, a.account_number IS NOT NULL AS known_account,
           coalesce(new_balance <> old_balance::HUGEINT + amount, false) AS rule_a,
           coalesce(amount > credit_limit, false) AS over_limit,
           translate(trim(transaction_type, ' '), 'BCDEIRT', 'bcdeirt') AS kind,
           coalesce(kind = 'credit' AND over_limit, false) AS rule_b,
           coalesce(kind = 'debit' AND amount > average_income_expenditure, false) AS rule_c,
           CASE WHEN a.account_number IS NULL THEN 'unknown_account'
                WHEN t.cvv IS DISTINCT FROM a.cvv THEN 'cvv'
                WHEN t.card_information IS DISTINCT FROM a.card_information THEN 'card_information'
           END AS reason
    FROM (SELECT DISTINCT * FROM {source}) t
    LEFT JOIN card_accounts a ON t.account_number = a.account_number"""


def attempts_by_rule_sql(source: str) -> str:
    return f"""
    WITH named AS (SELECT * FROM ({checked_rows_sql(source)}) WHERE account_number IS NOT NULL)
    SELECT txn_id, 'D' AS rule_code, account_number, txn_ts FROM named WHERE reason IS NOT NULL
    UNION ALL SELECT txn_id, 'E', account_number, txn_ts FROM named WHERE over_limit"""


def _flagged_rows_sql(source: str) -> str:
    return f"""
    SELECT *,
           account_number IS NOT NULL AND reason IS NOT NULL
               AND count(reason) OVER so_far > 3 AS rule_d,
           account_number IS NOT NULL AND over_limit
               AND sum(over_limit::INT) OVER so_far > 3 AS rule_e,
           rule_a OR rule_b OR rule_c OR rule_d OR rule_e AS flagged
    FROM ({checked_rows_sql(source)}) WINDOW so_far AS (PARTITION BY account_number ORDER BY txn_ts)"""


_CHECKED_ROWS = checked_rows_sql("card_transactions")
_FLAGGED_ROWS = _flagged_rows_sql("card_transactions")
_FLAG_COLUMNS = "rule_a, rule_b, rule_c, rule_d, rule_e, flagged"
_HISTORY_AND_FEED = """(
    SELECT * FROM card_transactions UNION ALL BY NAME
    SELECT * FROM incoming_transactions ANTI JOIN card_transactions USING (txn_id))"""

BALANCE_MISMATCHES = f"""
SELECT txn_id, account_number, old_balance + amount AS expected_balance,
       new_balance - expected_balance AS gap
FROM ({_CHECKED_ROWS}) WHERE rule_a
"""

CREDITS_OVER_LIMIT = f"""
SELECT txn_id, account_number, amount, credit_limit, amount - credit_limit AS excess
FROM ({_CHECKED_ROWS}) WHERE rule_b
"""

DEBITS_OVER_INCOME = f"""
SELECT txn_id, account_number, amount, average_income_expenditure,
       amount - average_income_expenditure AS excess
FROM ({_CHECKED_ROWS}) WHERE rule_c
"""

REPEATED_WRONG_DETAILS = f"""
SELECT txn_id, account_number, txn_ts,
       count(*) OVER (PARTITION BY account_number ORDER BY txn_ts) AS attempts, reason
FROM ({_CHECKED_ROWS}) WHERE account_number IS NOT NULL AND reason IS NOT NULL QUALIFY attempts > 3
"""

REPEATED_OVER_LIMIT = f"""
SELECT txn_id, account_number, txn_ts,
       count(*) OVER (PARTITION BY account_number ORDER BY txn_ts) AS attempts,
       amount - credit_limit AS excess
FROM ({_CHECKED_ROWS}) WHERE account_number IS NOT NULL AND over_limit QUALIFY attempts > 3
"""

ATTEMPTS_WITHIN_DAY = f"""
SELECT *, count(*) OVER (PARTITION BY account_number, rule_code ORDER BY txn_ts
                         RANGE INTERVAL 24 HOURS PRECEDING) AS attempts
FROM ({attempts_by_rule_sql("card_transactions")}) QUALIFY attempts > 3
"""

TRANSACTION_FLAGS = (
    f"SELECT txn_id, account_number, {_FLAG_COLUMNS} FROM ({_FLAGGED_ROWS})"
)

INCOMING_FLAGS = f"""
SELECT txn_id, {_FLAG_COLUMNS} FROM ({_flagged_rows_sql(_HISTORY_AND_FEED)}) WHERE received_at IS NOT NULL
"""

RULE_QUALITY = f"WITH flags AS ({_FLAGGED_ROWS})" + " UNION ALL ".join(
    f"""SELECT '{rule_code}' AS rule_code,
               count(*) FILTER ({flag_column} AND outcome) AS tp,
               count(*) FILTER ({flag_column} AND NOT outcome) AS fp,
               count(*) FILTER (NOT {flag_column} AND NOT outcome) AS tn,
               count(*) FILTER (NOT {flag_column} AND outcome) AS fn,
               tp / nullif(tp + fp, 0) AS fraud_precision, tp / nullif(tp + fn, 0) AS fraud_recall
        FROM flags"""
    for rule_code, flag_column in zip(
        ["A", "B", "C", "D", "E", "any"], _FLAG_COLUMNS.split(", ")
    )
)

QUALITY_BY_ATTEMPT_LIMIT = f"""
WITH counted AS (
    SELECT txn_id, rule_code,
           count(*) OVER (PARTITION BY account_number, rule_code ORDER BY txn_ts) AS attempts
    FROM ({attempts_by_rule_sql("card_transactions")})
), trials AS (
    SELECT *, unnest(range(11))::INT AS allowed_attempts
    FROM (SELECT DISTINCT txn_id, outcome, unnest(['D', 'E']) AS rule_code FROM card_transactions)
    LEFT JOIN counted USING (txn_id, rule_code)
)
SELECT rule_code, allowed_attempts, {CONFUSION_COUNTS},
       tp / nullif(tp + fp, 0) AS fraud_precision, tp / nullif(tp + fn, 0) AS fraud_recall
FROM (SELECT *, coalesce(attempts, 0) > allowed_attempts AS prediction FROM trials)
GROUP BY rule_code, allowed_attempts
"""

RULE_OVERLAP = f"""
SELECT if(flagged, concat(if(rule_a, 'A', ''), if(rule_b, 'B', ''), if(rule_c, 'C', ''),
                          if(rule_d, 'D', ''), if(rule_e, 'E', '')), 'none') AS rule_codes,
       count(*) AS n_txns, count(outcome) AS n_labelled, count(*) FILTER (outcome) AS n_fraud,
       coalesce(sum(amount) FILTER (outcome), 0)::BIGINT AS fraud_amount
FROM ({_FLAGGED_ROWS}) GROUP BY rule_codes
"""

ACCOUNT_RISK = f"""
SELECT account_number, known_account, count(*) AS n_txns, count(*) FILTER (outcome) AS n_fraud,
       count(*) FILTER (flagged) AS n_flagged,
       coalesce(sum(amount) FILTER (flagged), 0)::BIGINT AS flagged_amount,
       min(txn_ts) FILTER (flagged) AS first_flagged_ts,
       max(txn_ts) FILTER (flagged) AS last_flagged_ts
FROM ({_FLAGGED_ROWS}) WHERE account_number IS NOT NULL GROUP BY ALL
"""

RULES_VERSUS_DECISIONS = f"""
SELECT run_id, prediction, flagged, count(*) AS n_txns, count(*) FILTER (d.outcome) AS n_fraud,
       coalesce(sum(amount) FILTER (d.outcome), 0)::BIGINT AS fraud_amount
FROM ({LABELLED_DECISIONS}) d JOIN ({_FLAGGED_ROWS}) USING (txn_id) GROUP BY ALL
"""

ACCOUNT_RINGS = f"""
WITH RECURSIVE tried AS (
    SELECT DISTINCT account_number, cvv, card_information FROM ({_CHECKED_ROWS}) WHERE reason IS NOT NULL
), links AS (
    SELECT DISTINCT a.account_number AS source, b.account_number AS target
    FROM tried a JOIN tried b USING (cvv, card_information) WHERE source <> target
), reached AS (
    SELECT source, target FROM links
    UNION SELECT r.source, l.target FROM reached r JOIN links l ON r.target = l.source
)
SELECT source AS account_number, min(target) AS ring_id, count(*) AS ring_size
FROM reached GROUP BY source
"""
