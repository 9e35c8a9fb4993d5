"""Builders for test rows. All accounts and card details in the tests are synthetic."""

from datetime import datetime, timedelta

from cardrisk import schema
from cardrisk.sources.tables import create_literal_df

# Force small tables onto the large-table code paths: many tasks and no automatic broadcast joins.
CLUSTER_LIKE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
}
# Daylight saving time starts in New York two hours after this, which must not affect any result.
BASE_TIME = datetime(2024, 3, 10)
TRANSACTION_DEFAULTS = {
    "account_number": 1,
    "cvv": 111,
    "card_information": 111111,
    "customer_age": 40.0,
    "gender": "Female",
    "marital_status": "Single",
    "cards": "Brand",
    "card_colour": "Gold",
    "card_type": "Chip",
    "transaction_type": "Debit",
    "txn_domain": "Local",
    "atm": 500,
    "pos_web_limit": 800,
    "credit_limit": 100,
    "amount": 10,
    "average_income_expenditure": 1000,
    "new_balance": 10,
    "old_balance": 0,
    "outcome": False,
}


def at(**offset):
    return BASE_TIME + timedelta(**offset)


def make_transaction(txn_id, **overrides):
    """Build a transaction that passes every rule by default, then apply ``overrides``."""
    txn_ts = overrides.get("txn_ts") or at(minutes=txn_id % 10_000)
    return {
        "txn_id": txn_id,
        "txn_ts": txn_ts,
        "received_at": txn_ts,
        **TRANSACTION_DEFAULTS,
        **overrides,
    }


def make_review(review_id, txn_id, outcome=True, note=None, **offset):
    return {
        "review_id": review_id,
        "txn_id": txn_id,
        "reviewed_at": at(**offset),
        "outcome": outcome,
        "note": note,
    }


def make_export_line(txn_id=1, **overrides):
    """Build a valid CSV line, replacing the raw text of any fields given in ``overrides``."""
    values = {**make_transaction(1), "txn_id": txn_id, **overrides}
    return ",".join(str(values[name]) for name in schema.TRANSACTIONS.names)


def make_df(spark, records, df_schema=schema.TRANSACTIONS):
    rows = ([record.get(name) for name in df_schema.names] for record in records)
    return create_literal_df(spark, rows, df_schema)
