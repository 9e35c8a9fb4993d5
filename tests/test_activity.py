import random

import pytest
from pyspark.sql import functions as F

from cardrisk.operators.activity import (
    merge_history_and_incoming,
    compute_recent_activity,
)
from cardrisk.operators.ordering import aggregate_earlier
from cardrisk.schema import INCOMING, REVIEWS
from tests.builders import at, make_df, make_review, make_transaction
from tests.comparing import (
    assert_rows_equal,
    collect_sorted_rows,
    count_rows_per_partition,
)


def activity(spark, transactions, reviews=()):
    return compute_recent_activity(
        make_df(spark, transactions), make_df(spark, reviews, REVIEWS)
    )


def test_merge_prefers_history_over_incoming_even_for_null_values(spark):
    history_df = make_df(spark, [make_transaction(1, amount=None)] * 2)
    incoming_df = make_df(
        spark, [make_transaction(n, amount=7) for n in (1, 2, 2)], INCOMING
    )
    assert_rows_equal(
        merge_history_and_incoming(history_df, incoming_df).select("txn_id", "amount"),
        [(1, None), (2, 7)],
    )


def test_lookback_window_includes_start_and_excludes_current_timestamp(
    spark, like_a_cluster
):
    timestamps = [
        at(),
        at(),
        at(hours=1),
        at(hours=1, microseconds=1),
        at(days=30),
        at(days=90),
    ]
    result = activity(
        spark, [make_transaction(n, txn_ts=ts) for n, ts in enumerate(timestamps)]
    )
    assert_rows_equal(
        result.drop("account_number", "txn_ts", "n_known_fraud"),
        [
            (0, 0, 0, 0, 0, None, None),
            (1, 0, 0, 0, 0, None, None),
            (2, 2, 2, 2, 20, 10.0, timestamps[0]),
            (3, 1, 3, 3, 30, 10.0, timestamps[2]),
            (4, 0, 0, 4, 0, 10.0, timestamps[3]),
            (5, 0, 0, 0, 0, None, timestamps[4]),
        ],
    )


def test_known_fraud_count_uses_latest_review_as_of_transaction_time(
    spark, like_a_cluster
):
    transactions = [make_transaction(day, txn_ts=at(days=day)) for day in range(7)]
    reviews = [
        make_review(1, txn_id=0, days=1),
        make_review(2, txn_id=0, outcome=None, days=2),
        make_review(3, txn_id=0, days=3),
        make_review(4, txn_id=0, outcome=False, days=3),
        make_review(6, txn_id=5, outcome=False, days=0),
        make_review(5, txn_id=5, days=1),
        make_review(7, txn_id=99, days=0),
    ]
    result = activity(spark, transactions, reviews * 2)
    assert_rows_equal(
        result.select("txn_id", "n_known_fraud"), enumerate([0, 0, 1, 1, 0, 0, 1])
    )
    earlier_reviews = [
        review for review in reviews if review["reviewed_at"] < at(days=3)
    ]
    assert (
        collect_sorted_rows(activity(spark, transactions[:4], earlier_reviews))
        == collect_sorted_rows(result)[:4]
    )


def test_sum_overflow_does_not_affect_other_aggregates(spark):
    amounts = {1: 2**63 - 1, 2: 2**63 - 1, 3: None, 4: 1}
    result = activity(
        spark, [make_transaction(n, amount=amount) for n, amount in amounts.items()]
    )
    assert_rows_equal(
        result.select("txn_id", "amount_24h", "mean_amount_30d"),
        [(1, 0, None), (2, 2**63 - 1, 2.0**63), (3, None, 2.0**63), (4, None, 2.0**63)],
    )


def test_null_account_or_timestamp_is_excluded_from_aggregates(spark):
    transactions = [make_transaction(n, account_number=None) for n in (1, 2)]
    transactions += [make_transaction(3, txn_ts=None), make_transaction(4)]
    result = activity(spark, transactions, [make_review(n, txn_id=n) for n in (1, 3)])
    assert_rows_equal(
        result.select("n_txns_30d", "previous_ts", "n_known_fraud"), [(0, None, 0)] * 4
    )


def test_hot_account_is_spread_across_partitions(spark, like_a_cluster):
    result = activity(spark, [make_transaction(n) for n in range(4000)])
    assert max(count_rows_per_partition(result)) < 1000
    assert result.filter(F.col("n_txns_1h") != F.least("txn_id", F.lit(60))).isEmpty()


def test_only_hot_accounts_are_exploded_per_lookback_window(spark, monkeypatch):
    inputs_by_key = {}

    def spy_aggregate_earlier(df, keys, *args, **kwargs):
        inputs_by_key[keys[0]] = df
        return aggregate_earlier(df, keys, *args, **kwargs)

    monkeypatch.setattr(
        "cardrisk.operators.activity.aggregate_earlier", spy_aggregate_earlier
    )
    accounts = [-1] * 100 + [None] * 50 + [*range(100)] * 3
    result = activity(
        spark,
        [
            make_transaction(n, account_number=account)
            for n, account in enumerate(accounts)
        ],
    )
    counts_df = inputs_by_key["account_number"].groupBy("account_number").count()
    assert_rows_equal(counts_df, [(-1, 500), (None, 50)])
    assert result.count() == len(accounts)


@pytest.mark.parametrize("money", ["bigint", "double"])
def test_aggregates_match_with_and_without_skew_handling(
    spark, settings, monkeypatch, money
):
    settings({"spark.sql.session.timeZone": "America/New_York"})
    choice = random.Random(1).choice
    offsets = [
        {"hours": h, "microseconds": m}
        for h in (0, 1, 2, 3, 24, 26, 720)
        for m in (0, 1)
    ]
    transactions = [
        {
            "txn_id": choice([n] * 8 + [n - 1, None]),
            "account_number": choice([1, 2, 3, None]),
            "txn_ts": choice([None, *(at(**offset) for offset in offsets)]),
            "amount": choice([None, 2**63 - 1, *range(-5, 20)]),
        }
        for n in range(200)
    ]
    reviews = [
        make_review(
            n, choice(range(60)), choice([True, False, None]), **choice(offsets)
        )
        for n in range(150)
    ]
    df = make_df(spark, transactions).withColumn("amount", F.col("amount").cast(money))

    def collect_aggregates(busy_share):
        monkeypatch.setattr("cardrisk.operators.activity._BUSY_SHARE", busy_share)
        return collect_sorted_rows(
            compute_recent_activity(df, make_df(spark, reviews * 2, REVIEWS))
        )

    assert collect_aggregates(busy_share=1000) == collect_aggregates(busy_share=0)
