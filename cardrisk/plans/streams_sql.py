"""DuckDB SQL for the expected output of the streaming jobs after all input is processed."""

from cardrisk.plans.evaluation_sql import CONFUSION_COUNTS, LABELLED_DECISIONS
from cardrisk.plans.loading_sql import PARSED_LINES
from cardrisk.plans.rules_sql import attempts_by_rule_sql, checked_rows_sql

FILE_TOTALS = f"""
SELECT file_name, count(*) - count(reason) AS n_accepted, count(reason) AS n_rejected,
       coalesce(sum(amount) FILTER (reason IS NULL), 0)::BIGINT AS total_amount,
       min(txn_ts) FILTER (reason IS NULL) AS first_txn_ts,
       max(txn_ts) FILTER (reason IS NULL) AS last_txn_ts
FROM ({PARSED_LINES}) GROUP BY file_name
"""

RULE_ALERTS = f"""
WITH feed AS ({checked_rows_sql("incoming_transactions")})
SELECT txn_id, 'A' AS rule_code, account_number, txn_ts, amount FROM feed WHERE rule_a
UNION ALL SELECT txn_id, 'B', account_number, txn_ts, amount FROM feed WHERE rule_b
UNION ALL SELECT txn_id, 'C', account_number, txn_ts, amount FROM feed WHERE rule_c
"""

ATTEMPT_ALERTS = f"""
SELECT account_number, rule_code, count(*) AS attempts,
       list(txn_ts ORDER BY txn_ts)[4] AS alert_ts, max(txn_ts) AS last_ts
FROM ({attempts_by_rule_sql("incoming_transactions")}) GROUP BY ALL HAVING attempts > 3
"""

OVER_LIMIT_BURSTS = """
WITH gaps AS (
    SELECT *, txn_ts > lag(txn_ts) OVER (PARTITION BY account_number ORDER BY txn_ts)
                       + INTERVAL 10 MINUTES AS starts_burst
    FROM (SELECT DISTINCT * FROM incoming_transactions)
    WHERE account_number IS NOT NULL AND amount > credit_limit
), numbered AS (
    SELECT *, count(*) FILTER (starts_burst) OVER (PARTITION BY account_number ORDER BY txn_ts)
                  AS burst_no
    FROM gaps
)
SELECT account_number, min(txn_ts) AS first_ts, max(txn_ts) AS last_ts, count(*) AS attempts,
       sum(amount)::BIGINT AS total_amount
FROM numbered GROUP BY account_number, burst_no HAVING attempts > 3
"""

HOURLY_ACTIVITY = """
SELECT date_trunc('hour', txn_ts) AS hour_start, count(*) AS n_txns,
       coalesce(sum(amount), 0)::BIGINT AS total_amount,
       count(*) FILTER (amount > credit_limit) AS n_over_limit,
       count(*) FILTER (received_at > txn_ts + INTERVAL 1 HOUR) AS n_late
FROM (SELECT DISTINCT * FROM incoming_transactions) GROUP BY hour_start
"""

DAILY_RUN_METRICS = f"""
SELECT run_id, scored_at::DATE AS score_day, {CONFUSION_COUNTS}, (tp + tn) / count(*) AS accuracy
FROM ({LABELLED_DECISIONS}) GROUP BY run_id, score_day
"""

FRESH_LABELS = """
SELECT DISTINCT review_id, txn_id, reviewed_at, outcome, txn_ts, account_number, amount
FROM outcome_reviews JOIN incoming_transactions USING (txn_id)
WHERE outcome IS NOT NULL AND reviewed_at BETWEEN txn_ts AND txn_ts + INTERVAL 7 DAYS
"""
