import random

from pyspark.sql import functions as F

from cardrisk.operators.novelty import ANOMALY_REASONS, rank_anomalies
from cardrisk.plans.profiling import unusual_incoming_transactions
from cardrisk.schema import INCOMING
from tests.builders import TRANSACTION_DEFAULTS, make_df, make_transaction
from tests.comparing import run_sql


def test_injected_anomalies_rank_first_with_expected_reason(spark):
    rng = random.Random(3)

    def make_typical_transaction(txn_id, **overrides):
        """Build a transaction of about 100 for account 0 or about 100,000 for account 1."""
        account = txn_id % 2
        defaults = {
            "account_number": account,
            "amount": rng.randrange(80, 125) * 1000**account,
        }
        return make_transaction(txn_id, **defaults | overrides)

    anomalies = {
        "old_balance": make_typical_transaction(5000, old_balance=10**12),
        "txn_domain": make_typical_transaction(5002, txn_domain="Orbit"),
        "customer_age": make_typical_transaction(5004, customer_age=None),
        "amount_for_account": make_typical_transaction(5006, amount=100_000),
        "new_account": make_typical_transaction(5008, account_number=77, amount=100),
    }
    history = make_df(spark, map(make_typical_transaction, range(1000)))
    incoming = [
        *map(make_typical_transaction, range(2000, 2200)),
        *anomalies.values(),
        *anomalies.values(),
    ]
    ranked = (
        rank_anomalies(history, make_df(spark, incoming, INCOMING))
        .orderBy("unusual_rank")
        .collect()
    )

    assert len(ranked) == 205
    top_ids_by_reason = {row.main_reason: row.txn_id for row in ranked[:5]}
    assert top_ids_by_reason == {
        reason: row["txn_id"] for reason, row in anomalies.items()
    }


def test_all_incoming_transactions_are_ranked_by_descending_score(spark, data_dir):
    ranked = (
        unusual_incoming_transactions(spark, data_dir)
        .toPandas()
        .sort_values("unusual_rank")
    )
    expected_ids = run_sql(
        data_dir, "SELECT DISTINCT txn_id FROM incoming_transactions"
    )["txn_id"]
    assert sorted(ranked.txn_id) == sorted(expected_ids.to_pylist())
    assert list(ranked.unusual_rank) == list(range(1, len(ranked) + 1))
    assert ranked.unusual_score.is_monotonic_decreasing
    assert ranked.main_reason.isin(ANOMALY_REASONS).all()


def test_unseen_category_outranks_rare_category_with_large_history(spark):
    default_columns = {
        name: F.lit(value) for name, value in TRANSACTION_DEFAULTS.items()
    }
    cards_col = F.when(F.col("txn_id") < 9, "Rare").otherwise(default_columns["cards"])
    history = (
        spark.range(1_000_000)
        .toDF("txn_id")
        .withColumns(default_columns | {"cards": cards_col})
    )
    incoming = make_df(
        spark,
        [make_transaction(1, cards="Rare"), make_transaction(2, cards="Unseen")],
        INCOMING,
    )
    unseen, rare = rank_anomalies(history, incoming).orderBy("unusual_rank").collect()
    assert (unseen.txn_id, rare.txn_id) == (2, 1)
    assert unseen.unusual_score > rare.unusual_score + 2


def test_reason_is_new_account_when_history_is_empty(spark):
    ranked = rank_anomalies(
        make_df(spark, []), make_df(spark, [make_transaction(1)], INCOMING)
    )
    assert [row.main_reason for row in ranked.collect()] == ["new_account"]
