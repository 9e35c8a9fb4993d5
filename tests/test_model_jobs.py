import pytest

from cardrisk.jobs.end_to_end import build_fraud_model, get_build_history
from cardrisk.jobs.retraining import get_newly_labelled_transactions
from cardrisk.models.boosting import BoostingParams
from cardrisk.schema import INCOMING, REVIEWS
from tests.builders import make_df, make_review, make_transaction
from tests.comparing import assert_rows_equal

TINY_BOOSTING_CONFIG = BoostingParams(n_rounds=2, max_leaves=4)


def test_build_rejects_table_without_usable_rows(spark, folder):
    make_df(spark, [make_transaction(1, outcome=None)]).createOrReplaceTempView(
        "unlabelled"
    )
    with pytest.raises(ValueError, match="no usable transactions"):
        build_fraud_model("unlabelled", folder)
    assert get_build_history(folder).isEmpty()


def test_build_validates_schema_before_writing(spark, folder):
    make_df(spark, [make_transaction(1)]).drop("cvv").createOrReplaceTempView(
        "without_cvv"
    )
    with pytest.raises(ValueError, match="cvv is missing"):
        build_fraud_model("without_cvv", folder)
    assert folder.names() == []


def test_newly_labelled_rows_are_complete_unseen_and_use_latest_label(spark):
    incoming = [make_transaction(n) for n in (1, 2, 2, 3, 4)] + [
        make_transaction(5, amount=None)
    ]
    reviews = [
        make_review(1, txn_id=1),
        make_review(2, txn_id=2, outcome=False, days=2),
        make_review(3, txn_id=2, outcome=True, days=2),
        make_review(4, txn_id=2, outcome=False, days=1),
        make_review(5, txn_id=2, outcome=None, days=3),
        make_review(6, txn_id=3, outcome=None),
        make_review(7, txn_id=5),
    ]
    history_df = make_df(spark, [make_transaction(1)])
    incoming_df = make_df(spark, incoming, INCOMING)
    actual = get_newly_labelled_transactions(
        history_df, incoming_df, make_df(spark, reviews, REVIEWS)
    )
    assert_rows_equal(actual.select("txn_id", "outcome"), [(2, True)])


def test_build_finishes_resampling_before_training_trees(spark, folder, fitting_steps):
    df = make_df(
        spark, [make_transaction(n, amount=n, outcome=n % 3 > 0) for n in range(150)]
    )
    df.createOrReplaceTempView("uneven_cards")
    build_fraud_model("uneven_cards", folder, settings=TINY_BOOSTING_CONFIG)
    assert fitting_steps == ["binned", "binned", "growing", "growing"]
