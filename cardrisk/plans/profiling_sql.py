"""DuckDB SQL for the cleaning and profiling queries."""

from collections.abc import Iterable
from itertools import combinations

from cardrisk.schema import (
    AGE,
    ATTRIBUTES,
    NUMERIC_ATTRIBUTES,
    TEXT_ATTRIBUTES,
    TRANSACTIONS,
)


def union_all(queries: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


def _nan_to_null_sql(name: str) -> str:
    return f"if(isnan({name}), NULL, {name})" if name == AGE else name


ALL_TRANSACTIONS = "SELECT * FROM card_transactions"

FIRST_TRANSACTIONS = "SELECT DISTINCT * FROM card_transactions ORDER BY txn_id LIMIT 5"

FRAUD_TRANSACTIONS = "SELECT * FROM card_transactions WHERE outcome"

COLUMN_OVERVIEW = union_all(
    f"""SELECT '{field.name}' AS column_name, {index} AS column_index,
               '{field.dataType.simpleString()}' AS data_type, count(*) AS n_rows,
               count(DISTINCT txn_id) AS n_transactions,
               count(*) - count({_nan_to_null_sql(field.name)}) AS n_missing
        FROM card_transactions""" for index, field in enumerate(TRANSACTIONS)
)

IMPUTED_AGE = f"coalesce({_nan_to_null_sql(AGE)}, (SELECT avg({_nan_to_null_sql(AGE)}) FROM card_transactions))"

IMPUTED_TRANSACTIONS = (
    f"SELECT * REPLACE ({IMPUTED_AGE} AS {AGE}) FROM card_transactions"
)

CLEAN_TRANSACTIONS = (
    f"SELECT * REPLACE (round({IMPUTED_AGE}) AS {AGE}) FROM card_transactions"
)

CLASS_COUNTS = (
    "SELECT outcome, count(*) AS n_rows FROM card_transactions GROUP BY outcome"
)

CLASS_SHARES = f"""
SELECT *, round_even(n_rows * 10000 / sum(n_rows) OVER (), 0) / 100 AS share_pct
FROM ({CLASS_COUNTS})
"""

_FENCES = """
SELECT outcome, min(amount) AS amount_min, quantile_cont(amount, 0.25) AS q1,
       quantile_cont(amount, 0.5) AS q2, quantile_cont(amount, 0.75) AS q3,
       max(amount) AS amount_max, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
FROM card_transactions WHERE amount IS NOT NULL GROUP BY outcome
"""

BOX_SUMMARY = f"""
SELECT f.outcome, amount_min, q1, q2, q3, amount_max,
       min(amount) AS whisker_low, max(amount) AS whisker_high
FROM ({_FENCES}) f JOIN card_transactions t ON f.outcome IS NOT DISTINCT FROM t.outcome
WHERE amount BETWEEN low AND high GROUP BY ALL
"""

CLASS_PROFILE = f"""
SELECT s.*, mean_age, b.* EXCLUDE (outcome)
FROM ({CLASS_SHARES}) s
JOIN (SELECT outcome, avg({AGE}) AS mean_age FROM ({CLEAN_TRANSACTIONS}) GROUP BY outcome) a
  ON s.outcome IS NOT DISTINCT FROM a.outcome
LEFT JOIN ({BOX_SUMMARY}) b ON s.outcome IS NOT DISTINCT FROM b.outcome
"""

AMOUNT_OUTLIERS = f"""
SELECT txn_id, outcome, amount, if(amount < low, 'low', 'high') AS side,
       if(amount < low, low, high) AS fence
FROM card_transactions JOIN ({_FENCES}) USING (outcome) WHERE amount NOT BETWEEN low AND high
"""

COLUMN_STATISTICS = f"WITH clean AS ({CLEAN_TRANSACTIONS})" + union_all(
    (
        f"""SELECT '{name}', count({name}), NULL, NULL, NULL, NULL, min({name}), max({name})
        FROM clean"""
        if name in TEXT_ATTRIBUTES
        else f"""SELECT '{name}' AS column_name, count({name}) AS n_values, avg({name}) AS mean_value,
                    stddev_samp({name}) AS stddev_value, min({name})::DOUBLE AS min_value,
                    max({name})::DOUBLE AS max_value, NULL AS min_text, NULL AS max_text
             FROM clean"""
    )
    for name in ATTRIBUTES
)

HISTOGRAMS = union_all(f"""SELECT '{name}' AS column_name,
               CASE WHEN hi = lo THEN 0 WHEN v = hi THEN 9
                    ELSE floor(10 * (v - lo) / (hi - lo)) END::INT AS bin_no,
               min(v) AS min_value, max(v) AS max_value, count(*) AS n_rows,
               count(*) FILTER (outcome) AS n_fraud
        FROM (SELECT outcome, {_nan_to_null_sql(name)}::DOUBLE AS v, min(v) OVER () AS lo,
                     max(v) OVER () AS hi
              FROM card_transactions)
        WHERE v IS NOT NULL GROUP BY ALL""" for name in NUMERIC_ATTRIBUTES)

CORRELATIONS = union_all(
    f"""SELECT '{column_a}' AS column_a, '{column_b}' AS column_b, count(*) AS n_pairs,
               CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) END AS correlation
        FROM (SELECT {_nan_to_null_sql(column_a)}::DOUBLE AS x, x - min(x) OVER () AS a,
                     {_nan_to_null_sql(column_b)}::DOUBLE AS y, y - min(y) OVER () AS b
              FROM card_transactions)
        WHERE a IS NOT NULL AND b IS NOT NULL"""
    for column_a, column_b in combinations([*NUMERIC_ATTRIBUTES, "outcome"], 2)
)

FRAUD_SHARE_BY_LEVEL = """
WITH labelled AS (SELECT DISTINCT * FROM card_transactions WHERE outcome IS NOT NULL)
""" + union_all(
    f"""SELECT '{name}' AS column_name, {name} AS level_value, count(*) AS n_txns,
               count(*) FILTER (outcome) AS n_fraud, avg(outcome::INT) AS fraud_share,
               avg(outcome::INT) / (SELECT nullif(avg(outcome::INT), 0) FROM labelled) AS lift
        FROM labelled GROUP BY {name}""" for name in TEXT_ATTRIBUTES
)

DAILY_FRAUD_TREND = """
WITH days AS (
    SELECT txn_ts::DATE AS txn_day, count(*) AS n_txns, count(outcome) AS n_labelled,
           count(*) FILTER (outcome) AS n_fraud,
           coalesce(sum(amount) FILTER (outcome), 0)::BIGINT AS fraud_amount
    FROM (SELECT DISTINCT * FROM card_transactions) GROUP BY txn_day
)
SELECT *, n_fraud / nullif(n_labelled, 0) AS fraud_share,
       sum(n_fraud) OVER week / nullif(sum(n_labelled) OVER week, 0) AS fraud_share_7d
FROM days WINDOW week AS (ORDER BY txn_day RANGE INTERVAL 6 DAYS PRECEDING)
"""


def _drift_bins_sql(name: str) -> str:
    """Build SQL that bins the historical and incoming rows by the given attribute."""
    if name in TEXT_ATTRIBUTES:
        return f"SELECT is_new, {name} AS bin FROM both_tables"
    return f"""
        WITH numbers AS (SELECT is_new, {_nan_to_null_sql(name)} AS v FROM both_tables),
        ranked AS (SELECT v, count(*) OVER (ORDER BY v) AS at_or_below, count(*) OVER () AS n
                   FROM numbers WHERE NOT is_new AND v IS NOT NULL),
        cuts AS (SELECT min(v) AS cut FROM ranked JOIN range(1, 10) tenths(k)
                 ON 10 * at_or_below >= k * n GROUP BY k)
        SELECT is_new, if(v IS NULL, NULL, (SELECT count(*) FROM cuts WHERE cut < v)) AS bin
        FROM numbers"""


POPULATION_STABILITY = f"""
WITH both_tables AS (
    SELECT false AS is_new, txn_id, {", ".join(ATTRIBUTES)} FROM card_transactions
    UNION SELECT true, txn_id, {", ".join(ATTRIBUTES)} FROM incoming_transactions
)
""" + union_all(
    f"""SELECT '{name}' AS column_name, count(*) AS n_bins,
               CASE WHEN sum(n_old) > 0 AND sum(n_new) > 0 THEN sum((b - a) * ln(b / a)) END AS psi,
               coalesce(sum(n_new) FILTER (n_old = 0), 0)::BIGINT AS n_unseen
        FROM (SELECT count(*) FILTER (NOT is_new) AS n_old, count(*) FILTER (is_new) AS n_new,
                     greatest(n_old / sum(n_old) OVER (), 0.0001) AS a,
                     greatest(n_new / sum(n_new) OVER (), 0.0001) AS b
              FROM ({_drift_bins_sql(name)}) GROUP BY bin)""" for name in ATTRIBUTES
)
