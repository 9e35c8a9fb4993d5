"""DuckDB SQL for the encoding and balancing queries."""

from cardrisk.plans.profiling_sql import IMPUTED_AGE, union_all
from cardrisk.schema import AGE, ATTRIBUTES, NUMERIC_ATTRIBUTES, TEXT_ATTRIBUTES

_IS_COMPLETE = " AND ".join(
    f"{name} IS NOT NULL" for name in NUMERIC_ATTRIBUTES if name != AGE
)
_CLEANED_COLUMNS = f"* REPLACE (round({IMPUTED_AGE}) AS {AGE})"


def _levels_sql(name: str) -> str:
    return f"""(SELECT coalesce(list(DISTINCT {name} ORDER BY {name}), [])
                FROM card_transactions WHERE {name} IS NOT NULL)"""


_LEVEL_LISTS = ", ".join(
    f"{_levels_sql(name)} AS {name}_levels" for name in TEXT_ATTRIBUTES
)
_FEATURES = " || ".join(
    (
        f"[(level IS NOT DISTINCT FROM {name})::DOUBLE FOR level IN {name}_levels]"
        if name in TEXT_ATTRIBUTES
        else f"[{name}::DOUBLE]"
    )
    for name in ATTRIBUTES
)
_FEATURE_SLOTS = union_all(
    f"""SELECT {position} AS place, '{name}' AS column_name,
               {f"unnest({_levels_sql(name)})" if name in TEXT_ATTRIBUTES else "NULL"} AS level_value"""
    for position, name in enumerate(ATTRIBUTES)
)
_UNSEEN_LEVEL_COUNT = " + ".join(
    f"coalesce(NOT list_contains({name}_levels, {name}), false)::INT"
    for name in TEXT_ATTRIBUTES
)
_SQUARED_DISTANCE = " + ".join(
    (
        f"""if(a.{name} IS NOT DISTINCT FROM b.{name}, 0,
           (a.{name} IS NOT NULL)::INT + (b.{name} IS NOT NULL)::INT)"""
        if name in TEXT_ATTRIBUTES
        else f"pow(a.{name}::DOUBLE - b.{name}::DOUBLE, 2)"
    )
    for name in ATTRIBUTES
)

USABLE_TRANSACTIONS = f"""
SELECT DISTINCT {_CLEANED_COLUMNS} FROM card_transactions WHERE outcome IS NOT NULL AND {_IS_COMPLETE}
"""

FEATURE_LAYOUT = f"""
SELECT (row_number() OVER (ORDER BY place, level_value) - 1)::INT AS feature_index, column_name,
       level_value, concat_ws('_', column_name, level_value) AS feature_name
FROM ({_FEATURE_SLOTS})
"""

ENCODED_TRANSACTIONS = f"""
SELECT txn_id, outcome::INT AS outcome, {_FEATURES} AS features
FROM (SELECT *, {_LEVEL_LISTS} FROM ({USABLE_TRANSACTIONS}))
"""

ENCODED_INCOMING = f"""
SELECT txn_id, {_FEATURES} AS features, {_UNSEEN_LEVEL_COUNT} AS n_unseen
FROM (SELECT DISTINCT {_CLEANED_COLUMNS}, {_LEVEL_LISTS} FROM incoming_transactions WHERE {_IS_COMPLETE})
"""

MINORITY_NEIGHBORS = f"""
WITH usable AS ({USABLE_TRANSACTIONS}), minority AS (
    SELECT * FROM usable
    WHERE outcome = (SELECT 2 * count(*) FILTER (outcome) < count(*) FROM usable)
), nearest AS (
    SELECT a.txn_id, min({{'squared': {_SQUARED_DISTANCE}, 'txn_id': b.txn_id}}, 5) AS found
    FROM minority a JOIN minority b ON a.txn_id <> b.txn_id GROUP BY a.txn_id
)
SELECT txn_id, generate_subscripts(found, 1)::INT AS neighbor_rank,
       unnest(found).txn_id AS neighbor_txn_id, sqrt(unnest(found).squared) AS distance
FROM nearest
"""

BALANCED_CLASS_COUNTS = f"""
SELECT outcome::INT AS outcome, count(*) AS n_original,
       max(count(*)) OVER () - count(*) AS n_synthetic
FROM ({USABLE_TRANSACTIONS}) GROUP BY outcome
"""

RECENT_ACTIVITY = """
WITH txns AS (
    SELECT txn_id, account_number, txn_ts, amount FROM card_transactions
    UNION
    SELECT txn_id, account_number, txn_ts, amount
    FROM incoming_transactions ANTI JOIN card_transactions USING (txn_id)
), earlier AS (
    SELECT a.txn_id, a.txn_ts, b.txn_id AS earlier_id, b.txn_ts AS earlier_ts, b.amount,
           b.txn_ts >= a.txn_ts - INTERVAL 1 HOUR AS in_1h,
           b.txn_ts >= a.txn_ts - INTERVAL 24 HOUR AS in_24h,
           b.txn_ts >= a.txn_ts - INTERVAL 30 DAY AS in_30d
    FROM txns a JOIN txns b ON a.account_number = b.account_number AND b.txn_ts < a.txn_ts
), verdicts AS (
    SELECT e.txn_id, e.earlier_id, arg_max(r.outcome, (r.reviewed_at, r.review_id)) AS verdict
    FROM earlier e JOIN outcome_reviews r ON r.txn_id = e.earlier_id AND r.reviewed_at < e.txn_ts
    WHERE r.outcome IS NOT NULL GROUP BY ALL
)
SELECT txn_id, t.account_number, t.txn_ts,
       count(*) FILTER (in_1h) AS n_txns_1h,
       count(*) FILTER (in_24h) AS n_txns_24h,
       count(*) FILTER (in_30d) AS n_txns_30d,
       try_cast(coalesce(sum(e.amount) FILTER (in_24h), 0) AS BIGINT) AS amount_24h,
       avg(e.amount) FILTER (in_30d) AS mean_amount_30d,
       max(earlier_ts) AS previous_ts,
       count(*) FILTER (verdict) AS n_known_fraud
FROM txns t LEFT JOIN earlier e USING (txn_id) LEFT JOIN verdicts USING (txn_id, earlier_id)
GROUP BY ALL
"""
