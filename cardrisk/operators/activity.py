"""Point-in-time account activity features for each transaction.

Features are computed from running totals over an account's events: transaction arrivals and
verdict changes. A rolling aggregate is the running total minus the total that has expired from the
window. This is linear in the row count, whereas a sliding frame is quadratic for a busy account.

A regular account is sorted in a single task, with one row per event. A skewed account's timeline is
split into even slices, so no account, timestamp or heavily reviewed transaction overloads a task.
A slice cannot read earlier slices, so each transaction gets an explicit expiry row per window.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.functions.values import is_integer_column, explode_records, sum_or_zero
from cardrisk.operators.joins import HotKeys
from cardrisk.operators.ordering import aggregate_earlier
from cardrisk.session import get_shuffle_partitions
from cardrisk.sources.workspace import materialize, materialize_to_parquet

# Timeline event types. Feature reads sort first, so they exclude events with the same timestamp.
_READING, _ARRIVAL, _HOUR_OVER, _DAY_OVER, _MONTH_OVER, _CONFIRMED, _CLEARED = range(7)
_DELAYS = {
    _READING: timedelta(0),
    _ARRIVAL: timedelta(0),
    _HOUR_OVER: timedelta(hours=1),
    _DAY_OVER: timedelta(hours=24),
    _MONTH_OVER: timedelta(days=30),
}
_ACTIVITY_COLUMNS = ("account_number", "txn_ts", "amount")
# An account is skewed if its row count exceeds this fraction of an average shuffle partition.
_BUSY_SHARE = 0.25


def merge_history_and_incoming(history: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the account, timestamp and amount per ``txn_id``, preferring the history record."""
    combined = history.select(
        "txn_id", *_ACTIVITY_COLUMNS, F.lit(0).alias("origin")
    ).union(incoming.select("txn_id", *_ACTIVITY_COLUMNS, F.lit(1)))
    return combined.groupBy("txn_id").agg(
        *(F.min_by(name, "origin").alias(name) for name in _ACTIVITY_COLUMNS)
    )


def compute_recent_activity(transactions: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute features for each transaction from its account's strictly earlier transactions.

    ``transactions`` must be deduplicated. ``n_txns_1h``, ``n_txns_24h`` and ``n_txns_30d`` count
    the transactions in each lookback window, including its start. ``amount_24h`` and
    ``mean_amount_30d`` ignore null amounts and default to 0 and null respectively; a sum that
    overflows the amount type is null. ``previous_ts`` is the latest earlier timestamp.
    ``n_known_fraud`` counts the earlier transactions whose latest decided review, among those made
    strictly before this transaction, confirmed fraud.

    Events at or after a transaction's timestamp never affect its features, so they can be used for
    training without data leakage. A transaction with a null account or timestamp has no history and
    is excluded from the history of other transactions.
    """
    transactions = materialize_to_parquet(
        transactions.select("txn_id", *_ACTIVITY_COLUMNS), "activity"
    )
    valid_txns = transactions.filter(_has_account_and_time("txn_ts"))
    verdict_events = materialize_to_parquet(
        _build_verdict_events(valid_txns, reviews), "verdict-changes"
    )
    events = (
        transactions.withColumnRenamed("txn_ts", "instant")
        .withColumn("kind", F.lit(_ARRIVAL))
        .unionByName(verdict_events, allowMissingColumns=True)
    )

    # Use decimals to avoid overflow and floating-point error when expired amounts are subtracted.
    decimal_type = (
        "decimal(19,0)"
        if is_integer_column(transactions, "amount")
        else "decimal(28,6)"
    )
    amount = F.col("amount").try_cast(decimal_type)
    one = F.lit(1)
    rolling_specs = {
        "n_txns_1h": (one, _HOUR_OVER),
        "n_txns_24h": (one, _DAY_OVER),
        "n_txns_30d": (one, _MONTH_OVER),
        "amount_24h": (amount, _DAY_OVER),
        "amount_30d": (amount, _MONTH_OVER),
        "n_amounts_30d": (amount.isNotNull().cast("int"), _MONTH_OVER),
    }
    # Null accounts can also cause skew, so they are sliced along with the skewed accounts.
    is_regular = _has_account_and_time("instant") & ~F.col("account_number").isin(
        _find_skewed_accounts(valid_txns)
    )
    regular_features = _compute_features_by_account(
        events.filter(is_regular), rolling_specs
    )
    skewed_features = _compute_features_by_slice(
        materialize(events.filter(~is_regular)), rolling_specs
    )
    return regular_features.unionByName(skewed_features).select(
        "txn_id",
        "account_number",
        F.col("instant").alias("txn_ts"),
        *("n_txns_1h", "n_txns_24h", "n_txns_30d"),
        F.col("amount_24h")
        .try_cast(transactions.schema["amount"].dataType)
        .alias("amount_24h"),
        F.try_divide(F.col("amount_30d").cast("double"), "n_amounts_30d").alias(
            "mean_amount_30d"
        ),
        "previous_ts",
        "n_known_fraud",
    )


def _has_account_and_time(time_col: str) -> Column:
    return F.isnotnull("account_number") & F.isnotnull(time_col)


def _find_skewed_accounts(transactions: DataFrame) -> list[int]:
    """Return the accounts that would overload a task: fewer than four per shuffle partition."""
    account_counts = materialize(transactions.groupBy("account_number").count())
    (n_rows,) = account_counts.agg(sum_or_zero("count")).first()
    skew_threshold = (
        _BUSY_SHARE * n_rows / get_shuffle_partitions(transactions.sparkSession)
    )
    return [
        account
        for account, _ in account_counts.filter(
            F.col("count") > skew_threshold
        ).collect()
    ]


def _compute_features_by_account(
    events: DataFrame, rolling_specs: Mapping[str, tuple[Column, int]]
) -> DataFrame:
    """Compute each transaction's features using expanding windows partitioned by account.

    ``rolling_specs`` maps each rolling feature to its per-transaction value and expiry event type.
    """
    is_arrival = F.col("kind") == _ARRIVAL
    temp_cols = {
        f"_{name}": F.when(is_arrival, value)
        for name, (value, _) in rolling_specs.items()
    } | {
        "_fraud": _signed_delta(F.lit(1), _CONFIRMED, _CLEARED),
        "_arrived": F.when(is_arrival, F.col("instant")),
    }

    def running_total(name: str, lag: timedelta = timedelta(0)) -> Column:
        return F.coalesce(_aggregate_older_events(f"sum(_{name})", lag), F.lit(0))

    # Add the temporary columns after sorting, since they would triple the size of the sort.
    sorted_events = events.repartition("account_number").sortWithinPartitions(
        "account_number", "instant"
    )
    features = sorted_events.withColumns(temp_cols).withColumns(
        {
            name: running_total(name) - running_total(name, _DELAYS[expiry])
            for name, (_, expiry) in rolling_specs.items()
        }
        | {
            "n_known_fraud": running_total("fraud"),
            "previous_ts": _aggregate_older_events("max(_arrived)"),
        }
    )
    return features.filter(is_arrival).drop(*temp_cols)


def _aggregate_older_events(agg_expr: str, lag: timedelta = timedelta(0)) -> Column:
    """Apply a SQL aggregate to the account's events more than ``lag`` before the current row."""
    # An interval frame bound avoids time zone conversions, but is only available in SQL.
    frame_end = f"INTERVAL {lag // timedelta(microseconds=1) + 1} MICROSECONDS"
    return F.expr(
        f"{agg_expr} OVER (PARTITION BY account_number ORDER BY instant "
        f"RANGE BETWEEN UNBOUNDED PRECEDING AND {frame_end} PRECEDING)"
    )


def _compute_features_by_slice(
    events: DataFrame, rolling_specs: Mapping[str, tuple[Column, int]]
) -> DataFrame:
    """Skew-safe version of ``_compute_features_by_account``, at a cost of five rows per transaction."""
    is_arrival = F.col("kind") == _ARRIVAL
    exploded_events = explode_records(
        {"instant": F.col("instant") + F.lit(delay), "kind": F.lit(event_type)}
        for event_type, delay in _DELAYS.items()
    )
    timeline = (
        events.filter(is_arrival)
        .select("txn_id", "account_number", "amount", exploded_events)
        .filter(_has_account_and_time("instant") | (F.col("kind") == _READING))
        .unionByName(events.filter(~is_arrival))
    )
    deltas = {
        name: _signed_delta(value, _ARRIVAL, expiry)
        for name, (value, expiry) in rolling_specs.items()
    }
    features = aggregate_earlier(
        timeline,
        ["account_number"],
        ["instant", "kind", "txn_id"],
        sums=deltas | {"n_known_fraud": _signed_delta(F.lit(1), _CONFIRMED, _CLEARED)},
        maxima={"previous_ts": F.when(is_arrival, F.col("instant"))},
    )
    return features.filter(F.col("kind") == _READING)


def _signed_delta(value: Column, add_event: int, subtract_event: int) -> Column:
    return F.when(F.col("kind") == add_event, value).when(
        F.col("kind") == subtract_event, -value
    )


def _build_verdict_events(transactions: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return one event for each time a transaction's status changes to or from confirmed fraud."""
    decided_reviews = reviews.filter(F.isnotnull("outcome")).select(
        "txn_id", "review_id", "reviewed_at", "outcome"
    )
    joined = HotKeys.measure(decided_reviews, "txn_id").join(
        decided_reviews, transactions, "inner", "review_id"
    )
    # A review dated before its transaction takes effect at the transaction timestamp.
    effective_ts = F.greatest("txn_ts", "reviewed_at").alias("instant")
    latest_outcome = F.max_by("outcome", F.struct("reviewed_at", "review_id")).alias(
        "outcome"
    )
    # Materialize because slicing reads its input twice, and the join would sort all transactions each time.
    verdicts = materialize(
        joined.groupBy("txn_id", "account_number", effective_ts).agg(latest_outcome)
    )

    with_previous = aggregate_earlier(
        verdicts,
        ["txn_id"],
        ["instant"],
        sums={},
        maxima={"last": F.struct("instant", "outcome")},
    )
    changes = with_previous.filter(
        F.col("outcome") != F.col("last.outcome").eqNullSafe(True)
    )
    event_type = F.when(F.col("outcome"), _CONFIRMED).otherwise(_CLEARED).alias("kind")
    return changes.select("txn_id", "account_number", "instant", event_type)
