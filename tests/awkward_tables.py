"""Small synthetic tables covering ties, nulls, duplicates, hot keys and malformed text."""

import random
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from cardrisk import schema
from tests.builders import at, make_export_line, make_review, make_transaction

SCHEMAS = {
    "card_transactions": schema.TRANSACTIONS,
    "incoming_transactions": schema.INCOMING,
    "card_accounts": schema.ACCOUNTS,
    "card_export_lines": schema.EXPORT_LINES,
    "outcome_reviews": schema.REVIEWS,
    "score_log": schema.SCORE_LOG,
    "model_runs": schema.MODEL_RUNS,
}
NAN = float("nan")
COLUMN_VALUE_CHOICES = {
    "account_number": [1] * 8 + [2, 3, 4, 5, 6, 7, -8, None],
    "cvv": [111] * 5 + [222, 333, None],
    "card_information": [111111] * 9 + [222222, None],
    "customer_age": [0.0, 20.5, 21.5, -0.5, 40.0, 123.0, NAN, None],
    "gender": ["Female", "female", "", " ", None],
    "marital_status": ["Séparé", "Se\u0301pare\u0301", "a, b", 'say "no"', "x" * 400],
    "cards": [
        "A.B",
        "`tick`",
        "it's",
        "\U0001f4b3",
        "\uff21",
        "back\\slash",
        "two\nlines",
    ],
    "card_colour": [None],
    "transaction_type": [
        "Credit",
        " credit ",
        "DEBIT",
        "Debit",
        "\tdebit",
        "CREDİT",
        None,
    ],
    "credit_limit": [100] * 6 + [0, None],
    "amount": [0, -50, 10, 100, 101, 101, 250, 1001, 10**12, None],
    "average_income_expenditure": [100] * 6 + [1000, None],
    "old_balance": [0] * 6 + [-20, None],
    "new_balance": [0, 10, 81, 100, 101, 250, None],
    "outcome": [True, True, True, False, False, None],
}
EDGE_CASE_FIELDS = {
    "txn_id": ["", '""', "x", "-0", "007", "1.0", "9223372036854775808"],
    "txn_ts": [
        "",
        "2023-02-29 00:00:00",
        "2024-02-29 23:59:59",
        "2024-03-10 02:30:00",
        "2024-1-1",
    ],
    "customer_age": ["", "41.25", "-3", "1e3", "NaN", ".5", "5.", "1" * 30 + ".5"],
    "gender": [
        '"a,b"',
        '"a""b"',
        '""""',
        'a"b',
        '"a"b',
        '"open',
        " x ",
        '"two\nlines"',
        "a\\",
    ],
    "amount": ["", '"12"', " 12", "+12", "١٢", "12,5", "-77"],
    "outcome": ["", "1", "0", "tRuE", '"FALSE"', "yes", "2", "1 ", "1\r"],
}
# The last file name is 250 bytes long.
FILE_NAMES = [
    "a.csv",
    "a.csv",
    "b/c=d%.csv",
    "金 1.csv",
    "007",
    "",
    "~",
    "я" * 123 + ".csv",
]
EDGE_CASE_LINES = [
    None,
    "",
    " ",
    ",",
    "txn_id",
    '"txn_id",broken"',
    "txn_id;txn_ts",
    "x" * 20_000,
]


def _write_tables(folder, tables):
    for name, table_schema in SCHEMAS.items():
        table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(table_schema)
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def write_empty_tables(folder):
    return _write_tables(folder, {})


def write_edge_case_tables(folder, seed=7):
    rng = random.Random(seed)

    def add_duplicates(rows):
        """Duplicate 10% of the rows, repeat the first to about a third of the result, and shuffle."""
        duplicated_rows = (
            rows + rng.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 2)
        )
        return rng.sample(duplicated_rows, len(duplicated_rows))

    def make_random_transaction(txn_id):
        txn_ts = at(days=rng.choice([0, 0, 1, 2, 9]), minutes=5 * rng.randrange(45))
        values = {
            name: rng.choice(choices) for name, choices in COLUMN_VALUE_CHOICES.items()
        }
        delay = timedelta(minutes=rng.choice([-1, 0, 60, 61, 20_000]))
        return make_transaction(
            txn_id, txn_ts=txn_ts, received_at=txn_ts + delay, **values
        )

    def make_random_review(review_id):
        txn_id = rng.choice([500, rng.randrange(300, 800)])
        verdict = rng.choice([True, False, None])
        note = rng.choice([None, "", "n" * 11_000])
        return make_review(
            review_id, txn_id, verdict, note, days=rng.choice([-1, 0, 2, 7, 9, 16])
        )

    def make_random_line(line_id):
        edge_case_cols = rng.sample(sorted(EDGE_CASE_FIELDS), rng.choice([0, 1, 1, 2]))
        overrides = {
            name: rng.choice(EDGE_CASE_FIELDS[name]) for name in edge_case_cols
        }
        text = make_export_line(
            **{"txn_id": rng.randrange(60), "atm": line_id, **overrides}
        )
        return {
            "line_id": line_id,
            "file_name": rng.choice(FILE_NAMES),
            "line_text": (
                EDGE_CASE_LINES[line_id] if line_id < len(EDGE_CASE_LINES) else text
            ),
        }

    def make_random_score(run_id, txn_id):
        """Build a score log row.

        Run 3 has only fraud labels and run 4 has none. Run 5 never predicts fraud and has a
        constant score.
        """
        scores = [
            0.0,
            0.1,
            0.3,
            0.7,
            1.0,
            rng.random(),
            rng.random(),
            1.5,
            -0.1,
            NAN,
            None,
        ]
        return {
            "run_id": run_id,
            "txn_id": txn_id,
            "scored_at": at(hours=rng.randrange(60)),
            "outcome": {3: True, 4: False}.get(
                run_id, rng.choice([True, True, False, None])
            ),
            "prediction": (
                False if run_id == 5 else rng.choice([True, True, False, None])
            ),
            "score": 0.5 if run_id == 5 else rng.choice(scores),
        }

    score_keys = [
        (run, txn) for run in (1, 2, 3, 4, 5, 9) for txn in rng.sample(range(450), 150)
    ]
    runs = zip(range(1, 8), "xxxxyXz", ["raw_data", "smote_data"] * 3 + ["SMOTE_DATA"])
    accounts = [
        (1, 111, 111111),
        (2, None, 111111),
        (3, 222, None),
        (4, 111, 111111),
        (99, 1, 1),
    ]
    tables = {
        "card_transactions": add_duplicates(
            [make_random_transaction(n) for n in range(400)]
        ),
        "incoming_transactions": add_duplicates(
            [make_random_transaction(n) for n in range(390, 790)]
        ),
        "card_accounts": [dict(zip(schema.ACCOUNTS.names, row)) for row in accounts],
        "card_export_lines": [make_random_line(n) for n in range(500)],
        "outcome_reviews": add_duplicates([make_random_review(n) for n in range(400)]),
        "score_log": add_duplicates([make_random_score(*key) for key in score_keys]),
        "model_runs": [dict(zip(schema.MODEL_RUNS.names, run)) for run in runs],
    }
    return _write_tables(folder, tables)
