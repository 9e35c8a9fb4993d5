import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cardrisk.operators.ordering import (
    top_n_per_group,
    add_row_numbers,
    add_running_totals,
)
from cardrisk.sources.tables import create_literal_df
from tests.comparing import (
    assert_rows_equal,
    get_physical_plan,
    count_rows_per_partition,
)

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def test_running_totals_match_python_reference(spark):
    rng = random.Random(1)
    keys = ["hot"] * 6 + [None] * 3 + ["a", "b", "z"]
    rows = [
        (rng.choice(keys), position, rng.randrange(-5, 9)) for position in range(600)
    ]
    totals = Counter()
    running_totals = Counter()
    expected = []
    for key, _, value in rows:
        totals[key] += value
    for key, position, value in reversed(rows):
        running_totals[key] += value
        expected.append((key, position, value, running_totals[key], totals[key]))

    df = create_literal_df(spark, rows, "key string, position int, value int")
    assert_rows_equal(
        add_running_totals(df, ["key"], [F.desc("position")], ["value"]), expected
    )


def test_global_row_numbers_are_consecutive(spark):
    numbered_df = add_row_numbers(spark.range(1000), [], [F.desc("id")])
    assert_rows_equal(numbered_df, [(n, 1000 - n, 1000) for n in range(1000)])


def test_skewed_key_is_spread_across_partitions(spark):
    df = spark.range(40_000).withColumn("key", F.greatest("id", F.lit(30_000)))
    assert max(count_rows_per_partition(add_row_numbers(df, ["key"], ["id"]))) < 8_000


def test_top_n_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("key", F.col("id") < 2)
    top_df = top_n_per_group(df, ["key"], [F.desc("id")], 3)
    assert_rows_equal(
        top_df,
        [(99, False, 1), (98, False, 2), (97, False, 3), (1, True, 1), (0, True, 2)],
    )
    assert "3, Partial" in get_physical_plan(top_df)
