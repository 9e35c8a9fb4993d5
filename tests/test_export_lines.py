"""Tests for export parsing. All input lines are synthetic, and many are deliberately corrupted."""

import random

import pytest

from cardrisk.functions.export_fields import split_fields
from cardrisk.operators.export_lines import select_accepted, parse_lines
from cardrisk.schema import DOUBLE, TRANSACTIONS
from cardrisk.sources.exports import (
    EXTRACT_COLUMN_MAPPING,
    ExportFolder,
    read_flat_extract,
)
from cardrisk.sources.tables import create_literal_df
from tests.builders import TRANSACTION_DEFAULTS, make_export_line, make_transaction
from tests.comparing import assert_rows_equal

INVALID_LINE_CASES = {
    make_export_line() + ",": ("malformed", None),
    make_export_line().rsplit(",", 1)[0]: ("malformed", None),
    make_export_line().replace(",", ";"): ("malformed", None),
    make_export_line(txn_id="", gender='5" pin'): ("malformed", None),
    make_export_line(gender='"a" '): ("malformed", None),
    make_export_line(outcome='"true'): ("malformed", None),
    make_export_line(txn_id='""', txn_ts=""): ("missing_key", "txn_id"),
    make_export_line(txn_id="x", txn_ts=""): ("missing_key", "txn_ts"),
    make_export_line(cvv="1 ", amount="x"): ("bad_value", "cvv"),
    make_export_line(amount=2**63): ("bad_value", "amount"),
    make_export_line(amount='"1""2"'): ("bad_value", "amount"),
    make_export_line(amount='"12\n"'): ("bad_value", "amount"),
    make_export_line(customer_age="Infinity"): ("bad_value", "customer_age"),
    make_export_line(txn_ts="2023-04-31 10:00:00"): ("bad_value", "txn_ts"),
    make_export_line(txn_ts="2023-04-30 24:00:00"): ("bad_value", "txn_ts"),
    make_export_line(txn_ts="2023-04-30 23:59:60"): ("bad_value", "txn_ts"),
    make_export_line(txn_ts="2023-04-30T10:00:00"): ("bad_value", "txn_ts"),
    make_export_line(txn_ts="0000-01-01 00:00:00"): ("bad_value", "txn_ts"),
    make_export_line(outcome="y"): ("bad_value", "outcome"),
}


def make_lines_df(spark, lines):
    return create_literal_df(spark, [(line,) for line in lines], "line_text string")


def test_invalid_line_reports_first_rejection_reason_and_column(spark):
    parsed_df = parse_lines(make_lines_df(spark, INVALID_LINE_CASES)).select(
        "line_text", "reason", "bad_column"
    )
    assert_rows_equal(
        parsed_df, [(line, *error) for line, error in INVALID_LINE_CASES.items()]
    )


def test_blank_lines_and_headers_are_skipped(spark):
    header = ",".join(TRANSACTIONS.names)
    assert parse_lines(
        make_lines_df(spark, [None, "", header, '"txn_id","x"', "txn_id"])
    ).isEmpty()


def test_valid_fields_are_cast_without_trimming(spark):
    long_text = 'a"b,' * 50_000
    fields = {
        "gender": (" x ", " x "),
        "cards": ('"' + long_text.replace('"', '""') + '"', long_text),
        "card_type": ('""', None),
        "customer_age": ('"-1.50"', -1.5),
        "atm": ("", None),
        "amount": (str(-(2**63)), -(2**63)),
        "old_balance": ("0" * 40 + "7", 7),
        "outcome": ("TRUE", True),
    }
    line = make_export_line(
        **{name: raw_value for name, (raw_value, _) in fields.items()}
    )
    expected = make_transaction(
        1, **{name: value for name, (_, value) in fields.items()}
    )
    expected_row = tuple(expected[name] for name in TRANSACTIONS.names)
    assert_rows_equal(
        select_accepted(parse_lines(make_lines_df(spark, [line]))), [expected_row]
    )


def reference_split_fields(line):
    """Split a CSV line character by character, returning None if it is malformed.

    Escaped quotes inside a field are left doubled.
    """
    fields, state = [""], "start"
    for character in line:
        if character == "," and state != "quoted":
            fields, state = [*fields, ""], "start"
        elif character != '"':
            if state == "closed":
                return None
            fields[-1] += character
            state = "quoted" if state == "quoted" else "plain"
        elif state == "plain":
            return None
        else:
            fields[-1] += '""' if state == "closed" else ""
            state = "closed" if state == "quoted" else "quoted"
    return None if state == "quoted" else fields


def test_split_fields_matches_reference_parser(spark):
    rng = random.Random(5)
    tokens = ['"', '""', ",", '","', "a", " ", "\n", "\\", "\uffff", "\U0001f4b3"]
    lines = {"".join(rng.choices(tokens, k=rng.randrange(9))) for _ in range(20_000)}
    lines_df = make_lines_df(spark, lines)
    split_df = lines_df.withColumn("fields", split_fields(lines_df.line_text))
    assert_rows_equal(
        split_df, [(line, reference_split_fields(line)) for line in lines]
    )


def test_lines_and_file_names_round_trip_through_part_files(spark, folder):
    lines = ["\ufeffmarked", "two\nlines", "return\r", "\x1bn", "\x1b", " padded ", ""]
    file_names = ["a b+c.csv", "_x/%=金", "007", "", "~a,b", "я" * 13, "я," * 200]
    rows = [(name, line) for name in file_names for line in lines]
    exports = ExportFolder(folder, in_parts=True)
    exports.add(create_literal_df(spark, rows, "file_name string, line_text string"))
    assert_rows_equal(exports.read(), rows)


def test_reading_plain_files_preserves_file_names(folder, tmp_path):
    (tmp_path / "may 1+2%.csv").write_bytes(b"one\r\ntwo\r\n")
    assert_rows_equal(
        ExportFolder(folder).read(), [("may 1+2%.csv", "one"), ("may 1+2%.csv", "two")]
    )


def write_extract(tmp_path, headers, *row_overrides):
    records = [{**TRANSACTION_DEFAULTS, **overrides} for overrides in row_overrides]
    data_lines = [
        ",".join(str(row[name]) for name in EXTRACT_COLUMN_MAPPING.values())
        for row in records
    ]
    (tmp_path / "extract.csv").write_text("\n".join([",".join(headers), *data_lines]))
    return str(tmp_path / "extract.csv")


def test_flat_extract_generates_keys_and_applies_schema(spark, tmp_path):
    path = write_extract(
        tmp_path, EXTRACT_COLUMN_MAPPING, {"outcome": 1, "customer_age": ""}, {}
    )
    df = read_flat_extract(spark, path)
    assert df.schema.simpleString() == TRANSACTIONS.simpleString()
    assert_rows_equal(
        df.select("txn_id", "customer_age", "outcome"),
        [(0, None, True), (1, 40, False)],
    )


def test_flat_extract_supports_fractional_amounts_and_nan(spark, tmp_path):
    path = write_extract(
        tmp_path, EXTRACT_COLUMN_MAPPING, {"amount": "10.25", "customer_age": "nan"}
    )
    df = read_flat_extract(spark, path, money=DOUBLE)
    assert_rows_equal(df.select("amount", "customer_age"), [(10.25, float("nan"))])


@pytest.mark.parametrize(
    ("headers", "change"),
    [(EXTRACT_COLUMN_MAPPING, {"amount": "ten"}), (sorted(EXTRACT_COLUMN_MAPPING), {})],
)
def test_malformed_flat_extract_is_rejected(spark, tmp_path, headers, change):
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_flat_extract(spark, write_extract(tmp_path, headers, change)).collect()
