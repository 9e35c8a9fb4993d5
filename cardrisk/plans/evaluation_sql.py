"""DuckDB SQL for the evaluation queries."""

from cardrisk.plans.evaluation import FALSE_ALARM_COST
from cardrisk.plans.profiling_sql import union_all
from cardrisk.schema import TEXT_ATTRIBUTES

CONFUSION_COUNTS = """
    count(*) FILTER (prediction AND outcome) AS tp,
    count(*) FILTER (prediction AND NOT outcome) AS fp,
    count(*) FILTER (NOT prediction AND NOT outcome) AS tn,
    count(*) FILTER (NOT prediction AND outcome) AS fn"""

LABELLED_DECISIONS = """
SELECT DISTINCT * FROM score_log WHERE outcome IS NOT NULL AND prediction IS NOT NULL
"""

LABELLED_SCORES = """
SELECT DISTINCT * FROM score_log WHERE outcome IS NOT NULL AND score BETWEEN 0 AND 1
                                   AND NOT isnan(score)
"""

_NUMERIC_DECISION_COLUMNS = (
    "run_id, txn_id, outcome::INT AS outcome, prediction::DOUBLE AS prediction"
)

NUMERIC_DECISIONS = f"SELECT {_NUMERIC_DECISION_COLUMNS} FROM ({LABELLED_DECISIONS})"

BALANCED_RUN_PREDICTIONS = f"""
SELECT DISTINCT {_NUMERIC_DECISION_COLUMNS} FROM score_log JOIN model_runs USING (run_id)
WHERE run_name = 'smote_data'
"""

RUN_METRICS = f"""
SELECT run_id, tp, fp, tn, fn, (tp + tn) / (tp + fp + tn + fn) AS accuracy,
       p AS fraud_precision, r AS fraud_recall,
       if(s IN (0, 1), s, (r + tn / (tn + fp)) / 2) AS auroc,
       if(s IN (0, 1) OR p IS NULL, s, r * p + (1 - r) * (p + s) / 2) AS auprc
FROM (SELECT run_id, {CONFUSION_COUNTS}, avg(outcome::INT) AS s,
             tp / nullif(tp + fp, 0) AS p, tp / nullif(tp + fn, 0) AS r
      FROM ({LABELLED_DECISIONS}) GROUP BY run_id)
"""

CONFUSION_MATRIX = f"""
SELECT run_id, unnest([0, 0, 1, 1]) AS true_label, unnest([0, 1, 0, 1]) AS predicted_label,
       unnest([tn, fp, fn, tp]) AS n_txns
FROM ({RUN_METRICS})
"""

RUN_RANKING = f"""
SELECT run_id, experiment, run_name, coalesce(tp + fp + tn + fn, 0) AS n_txns, auroc, auprc,
       row_number() OVER (PARTITION BY experiment
                          ORDER BY round(auprc, 9) DESC NULLS LAST,
                                   round(auroc, 9) DESC NULLS LAST, run_id)::INT AS run_rank,
       run_rank = 1 AND n_txns > 0 AS is_best
FROM model_runs LEFT JOIN ({RUN_METRICS}) USING (run_id)
"""

ERRORS_BY_LEVEL = union_all(
    f"""SELECT run_id, '{name}' AS column_name, {name} AS level_value, {CONFUSION_COUNTS},
               tp / nullif(tp + fn, 0) AS fraud_recall,
               fp / nullif(fp + tn, 0) AS false_positive_rate
        FROM ({LABELLED_DECISIONS})
        JOIN (SELECT DISTINCT txn_id, {name} FROM card_transactions) USING (txn_id)
        GROUP BY run_id, {name}"""
    for name in TEXT_ATTRIBUTES
)

PAIRED_DISAGREEMENT = f"""
WITH results AS (SELECT run_id, txn_id, prediction = outcome AS ok FROM ({LABELLED_DECISIONS}))
SELECT ra.run_id AS run_a, rb.run_id AS run_b,
       count(*) FILTER (a.ok AND b.ok) AS both_right,
       count(*) FILTER (a.ok AND NOT b.ok) AS only_a_right,
       count(*) FILTER (NOT a.ok AND b.ok) AS only_b_right,
       count(*) FILTER (NOT a.ok AND NOT b.ok) AS both_wrong,
       pow(only_a_right - only_b_right, 2) / nullif(only_a_right + only_b_right, 0) AS mcnemar
FROM model_runs ra JOIN model_runs rb ON ra.experiment = rb.experiment AND ra.run_id < rb.run_id
LEFT JOIN results a ON a.run_id = ra.run_id
LEFT JOIN results b ON b.run_id = rb.run_id AND b.txn_id = a.txn_id
GROUP BY run_a, run_b
"""

_THRESHOLDS = f"""
SELECT DISTINCT run_id, score AS threshold,
       count(*) FILTER (outcome) OVER above AS tp, count(*) FILTER (NOT outcome) OVER above AS fp,
       count(*) FILTER (NOT outcome) OVER run - fp AS tn,
       count(*) FILTER (outcome) OVER run - tp AS fn
FROM ({LABELLED_SCORES})
WINDOW run AS (PARTITION BY run_id), above AS (PARTITION BY run_id ORDER BY score DESC)
"""

CURVE_POINTS = f"""
SELECT run_id, threshold, tp, fp, tp / (tp + fp) AS fraud_precision,
       tp / nullif(tp + fn, 0) AS fraud_recall, fp / nullif(fp + tn, 0) AS false_positive_rate
FROM ({_THRESHOLDS})
"""

CURVE_AREAS = f"""
WITH steps AS (
    SELECT run_id, tp, fp,
           (false_positive_rate - lag(false_positive_rate, 1, 0) OVER down)
               * (fraud_recall + lag(fraud_recall, 1, 0) OVER down) / 2 AS roc_step,
           (fraud_recall - lag(fraud_recall, 1, 0) OVER down)
               * (fraud_precision + lag(fraud_precision, 1, fraud_precision) OVER down)
               / 2 AS pr_step
    FROM ({CURVE_POINTS}) WINDOW down AS (PARTITION BY run_id ORDER BY threshold DESC)
)
SELECT run_id, max(tp + fp) AS n_txns, max(tp) AS n_fraud,
       CASE n_fraud WHEN 0 THEN 0 WHEN n_txns THEN 1 ELSE sum(roc_step) END AS auroc,
       CASE n_fraud WHEN 0 THEN 0 WHEN n_txns THEN 1 ELSE sum(pr_step) END AS auprc
FROM steps GROUP BY run_id
"""

BEST_THRESHOLDS = f"""
SELECT *, 2 * tp / (2 * tp + fp + fn) AS f1 FROM ({_THRESHOLDS})
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY f1 DESC, threshold DESC) = 1
"""

CHEAPEST_THRESHOLDS = f"""
WITH candidates AS (
    SELECT run_id, score AS threshold, count(*) FILTER (NOT outcome) OVER above AS false_alarms,
           coalesce(sum(amount) FILTER (outcome AND amount > 0) OVER below, 0)::BIGINT
               AS missed_amount
    FROM ({LABELLED_SCORES})
    LEFT JOIN (SELECT DISTINCT txn_id, amount FROM card_transactions) USING (txn_id)
    WINDOW above AS (PARTITION BY run_id ORDER BY score DESC),
           below AS (PARTITION BY run_id ORDER BY score RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
)
SELECT *, missed_amount + {FALSE_ALARM_COST} * false_alarms AS total_cost FROM candidates
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY total_cost, threshold DESC) = 1
"""

DECILE_GAINS = f"""
WITH ranked AS (
    SELECT *, (10 * (row_number() OVER (PARTITION BY run_id ORDER BY score DESC, txn_id) - 1)
               // count(*) OVER (PARTITION BY run_id) + 1)::INT AS decile
    FROM ({LABELLED_SCORES})
)
SELECT run_id, decile, count(*) AS n_txns, count(*) FILTER (outcome) AS n_fraud,
       coalesce(sum(amount) FILTER (outcome), 0)::BIGINT AS fraud_amount,
       sum(n_fraud) OVER (PARTITION BY run_id ORDER BY decile)
           / nullif(sum(n_fraud) OVER (PARTITION BY run_id), 0) AS cumulative_recall
FROM ranked LEFT JOIN (SELECT DISTINCT txn_id, amount FROM card_transactions) USING (txn_id)
GROUP BY run_id, decile
"""

DAILY_QUEUE = """
SELECT run_id, scored_at::DATE AS score_day,
       row_number() OVER (PARTITION BY run_id, score_day ORDER BY score DESC, txn_id)::INT
           AS queue_rank,
       txn_id, score, account_number, amount
FROM (SELECT DISTINCT * FROM score_log WHERE score BETWEEN 0 AND 1 AND NOT isnan(score))
LEFT JOIN (SELECT DISTINCT txn_id, account_number, amount FROM card_transactions) USING (txn_id)
QUALIFY queue_rank <= 10
"""

RELIABILITY_BINS = f"""
SELECT run_id, least(floor(10 * score), 9)::INT AS bin_no, count(*) AS n_txns,
       count(*) FILTER (outcome) AS n_fraud, avg(score) AS mean_score,
       n_fraud / n_txns AS fraud_share, avg(pow(score - outcome::INT, 2)) AS brier
FROM ({LABELLED_SCORES}) GROUP BY run_id, bin_no
"""
