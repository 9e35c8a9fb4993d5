"""Input table schemas and column groups."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
TEXT = StringType()
TIMESTAMP_NTZ = TimestampNTZType()


def struct(*fields: StructField, **types: DataType) -> StructType:
    """Build a schema from the given fields, followed by one nullable field per keyword argument."""
    return StructType(
        [*fields, *(StructField(name, data_type) for name, data_type in types.items())]
    )


TRANSACTIONS = struct(
    txn_id=BIGINT,
    txn_ts=TIMESTAMP_NTZ,
    account_number=BIGINT,
    cvv=BIGINT,
    card_information=BIGINT,
    customer_age=DOUBLE,
    gender=TEXT,
    marital_status=TEXT,
    cards=TEXT,
    card_colour=TEXT,
    card_type=TEXT,
    transaction_type=TEXT,
    txn_domain=TEXT,
    atm=BIGINT,
    pos_web_limit=BIGINT,
    credit_limit=BIGINT,
    amount=BIGINT,
    average_income_expenditure=BIGINT,
    new_balance=BIGINT,
    old_balance=BIGINT,
    outcome=BOOLEAN,
)
INCOMING = struct(
    *(field for field in TRANSACTIONS if field.name != "outcome"),
    received_at=TIMESTAMP_NTZ,
)
ACCOUNTS = struct(account_number=BIGINT, cvv=BIGINT, card_information=BIGINT)
EXPORT_LINES = struct(line_id=BIGINT, file_name=TEXT, line_text=TEXT)
REVIEWS = struct(
    review_id=BIGINT,
    txn_id=BIGINT,
    reviewed_at=TIMESTAMP_NTZ,
    outcome=BOOLEAN,
    note=TEXT,
)
SCORE_LOG = struct(
    txn_id=BIGINT,
    run_id=BIGINT,
    scored_at=TIMESTAMP_NTZ,
    outcome=BOOLEAN,
    prediction=BOOLEAN,
    score=DOUBLE,
)
MODEL_RUNS = struct(
    run_id=BIGINT, experiment=TEXT, run_name=TEXT, trained_at=TIMESTAMP_NTZ
)

# Attributes are all transaction columns except the primary key, timestamp and label.
ATTRIBUTES = [
    name for name in TRANSACTIONS.names if name not in ("txn_id", "txn_ts", "outcome")
]
TEXT_ATTRIBUTES = [name for name in ATTRIBUTES if TRANSACTIONS[name].dataType == TEXT]
NUMERIC_ATTRIBUTES = [name for name in ATTRIBUTES if name not in TEXT_ATTRIBUTES]
AGE = "customer_age"
# Identifiers are stored as numbers, but their magnitude is not meaningful.
IDENTIFIERS = ["account_number", "cvv", "card_information"]
MONEY_ATTRIBUTES = [
    name for name in NUMERIC_ATTRIBUTES if name not in (*IDENTIFIERS, AGE)
]


def require_transaction_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``ValueError`` unless ``df`` has the given transaction columns with compatible types.

    Numeric types are interchangeable, so monetary values can be minor units, decimals or doubles.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = []
    for name in columns:
        expected_type = TRANSACTIONS[name].dataType
        type_class = (
            NumericType
            if isinstance(expected_type, NumericType)
            else type(expected_type)
        )
        if name not in actual_types:
            errors.append(f"{name} is missing")
        elif not isinstance(actual_types[name], type_class):
            errors.append(
                f"{name} is {actual_types[name].simpleString()}, not {expected_type.simpleString()}"
            )
    if errors:
        raise ValueError("Not a transaction table: " + "; ".join(errors))
