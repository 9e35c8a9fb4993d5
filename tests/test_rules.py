from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from cardrisk.jobs.incoming_flags import IncomingFlags
from cardrisk.operators import rules
from cardrisk.operators.batching import split_by_time
from cardrisk.plans import rules_sql
from cardrisk.schema import ACCOUNTS, INCOMING
from cardrisk.sources import tables
from tests.builders import TRANSACTION_DEFAULTS, at, make_df, make_transaction
from tests.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    count_rows_per_partition,
)


@pytest.fixture
def accounts(spark):
    return make_df(spark, [TRANSACTION_DEFAULTS], ACCOUNTS)


def ids(df):
    return sorted(row.txn_id for row in df.collect())


def make_over_limit_transaction(txn_id, **offset):
    return make_transaction(txn_id, txn_ts=at(**offset), amount=101, new_balance=101)


def test_balance_check_subtracts_debits_only_when_enabled(spark):
    debit_df = make_df(
        spark, [make_transaction(1, amount=40, old_balance=1000, new_balance=960)]
    )
    assert_rows_equal(rules.balance_mismatches(debit_df), [(1, 1, 1040, -80)])
    assert rules.balance_mismatches(debit_df, subtract_debits=True).isEmpty()


def test_balance_check_needs_tolerance_for_doubles(spark):
    money_columns = {
        "old_balance": F.lit(0.1),
        "amount": F.lit(0.2),
        "new_balance": F.lit(0.3),
    }
    df = make_df(spark, [make_transaction(1)]).withColumns(money_columns)
    assert ids(rules.balance_mismatches(df)) == [1]
    assert ids(rules.balance_mismatches(df, tolerance=0.005)) == []


def test_balance_overflow_is_reported_as_mismatch(spark):
    df = make_df(
        spark,
        [make_transaction(1, amount=2**63 - 1, old_balance=1, new_balance=-(2**63))],
    )
    assert_rows_equal(rules.balance_mismatches(df), [(1, 1, None, None)])


def test_only_amounts_strictly_above_limit_are_flagged(spark):
    credits = [
        make_transaction(n, transaction_type=" cREDIT ", amount=amount)
        for n, amount in enumerate([100, 101, None])
    ]
    debits = [make_transaction(3, amount=1000), make_transaction(4, amount=1001)]
    df = make_df(spark, credits + debits)
    assert ids(rules.find_credits_over_limit(df)) == [1]
    assert ids(rules.find_debits_over_income(df)) == [4]


def test_correct_details_do_not_reset_failed_attempt_count(spark, accounts):
    cvvs = [222, None, 111, 222, 333, 111]
    df = make_df(spark, [make_transaction(n, cvv=cvv) for n, cvv in enumerate(cvvs)])
    assert_rows_equal(
        rules.find_repeated_wrong_details(df, accounts),
        [(4, 1, at(minutes=4), 4, "cvv")],
    )
    assert ids(rules.flag_transactions(df, accounts).filter("flagged")) == [4]


@pytest.mark.parametrize(("past_the_day", "expected"), [(0, [9]), (1, [])])
def test_lookback_window_boundary_is_inclusive(spark, past_the_day, expected):
    last_attempt = make_over_limit_transaction(9, hours=24, microseconds=past_the_day)
    df = make_df(
        spark,
        [
            *(make_over_limit_transaction(hour, hours=hour) for hour in range(3)),
            last_attempt,
        ],
    )
    assert ids(rules.find_repeated_over_limit(df)) == [9]
    assert ids(rules.find_repeated_over_limit(df, timedelta(hours=24))) == expected


def test_attempts_with_same_account_and_timestamp_are_counted_across_partitions(
    spark, like_a_cluster
):
    attempts = spark.range(20_000).selectExpr(
        "id AS txn_id", "1 AS account_number", "TIMESTAMP_NTZ'2024-01-01' AS txn_ts"
    )
    repeated_attempts = rules.find_repeated_attempts(attempts, ["account_number"])
    assert_rows_equal(repeated_attempts.groupBy("attempts").count(), [(20_000, 20_000)])
    assert len(count_rows_per_partition(repeated_attempts)) >= 4


def test_late_arriving_attempt_updates_stored_flags(spark, folder, accounts):
    job = IncomingFlags(
        folder, make_df(spark, [make_over_limit_transaction(1, hours=1)]), accounts
    )
    job.add_batch(
        make_df(
            spark,
            [
                make_over_limit_transaction(3, hours=3),
                make_over_limit_transaction(4, hours=4),
            ],
            INCOMING,
        ),
        0,
    )
    assert_rows_equal(
        job.flags.read().select("txn_id", "rule_e"), [(3, False), (4, False)]
    )

    duplicates = [
        make_over_limit_transaction(1, hours=1),
        make_over_limit_transaction(3, hours=3),
    ]
    job.add_batch(
        make_df(
            spark, [make_over_limit_transaction(2, hours=2), *duplicates], INCOMING
        ),
        1,
    )
    assert_rows_equal(
        job.flags.read().select("txn_id", "rule_e"), [(2, False), (3, False), (4, True)]
    )


def test_incoming_flags_handle_restarts_replays_and_out_of_order_batches(
    spark, folder, awkward_dir, stop_before
):
    history = tables.transactions(spark, awkward_dir)
    accounts = tables.read_accounts(spark, awkward_dir)
    batches = split_by_time(tables.read_incoming(spark, awkward_dir), "txn_ts", 3)[::-1]
    with stop_before("opening_attempts/_commits/batch=1"):
        for batch_id, batch in enumerate(batches):
            IncomingFlags(folder, history, accounts).add_batch(batch, batch_id)
    job = IncomingFlags(folder, history, accounts)
    for batch_id, batch in enumerate(batches):
        job.add_batch(batch, batch_id)
    assert_matches_sql(job.flags.read(), awkward_dir, rules_sql.INCOMING_FLAGS)


def test_flags_match_individual_rules_with_null_timestamps(spark, accounts):
    attempts = [
        make_transaction(n, account_number=1 + n // 5, cvv=9, amount=200)
        for n in range(13)
    ]
    df = make_df(spark, attempts).withColumn(
        "txn_ts", F.when(F.col("txn_id") > 6, F.col("txn_ts"))
    )
    flags = rules.flag_transactions(df, accounts)
    expected_ids = [0, 1, 2, 3, 4, 8, 9]
    assert (
        ids(flags.filter("rule_d"))
        == ids(rules.find_repeated_wrong_details(df, accounts))
        == expected_ids
    )
    assert (
        ids(flags.filter("rule_e"))
        == ids(rules.find_repeated_over_limit(df))
        == expected_ids
    )
