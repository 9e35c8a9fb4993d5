import math

import pytest
from cardrisk.plans.features import train_test_split
from tests.comparing import assert_matches_sql


def transactions(spark, size):
    return spark.range(size).toDF("txn_id")


def test_split_assigns_each_transaction_once_and_samples_uniformly(spark, data_dir):
    result = train_test_split(spark, data_dir)
    labels_sql = "SELECT DISTINCT txn_id, outcome FROM card_transactions"
    assert_matches_sql(result.select("txn_id", "outcome"), data_dir, labels_sql)

    split_pdf = result.orderBy("txn_id").toPandas()
    is_test = split_pdf.set_name == "test"
    assert set(split_pdf.n_test) == {is_test.sum()} == {math.ceil(len(split_pdf) / 5)}
    for group_key in (split_pdf.outcome, split_pdf.index // 200):
        for _, group in is_test.groupby(group_key):
            assert abs(group.sum() - len(group) / 5) <= 2 * math.sqrt(len(group))
