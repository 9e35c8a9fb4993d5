import pytest
from pyspark.sql import functions as F

from cardrisk.operators import joins
from cardrisk.operators.joins import HotKeys, broadcast_if_small
from tests.comparing import get_physical_plan, count_rows_per_partition

pytestmark = pytest.mark.usefixtures("like_a_cluster")
N_ROWS = 300_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with a skewed join key: one third 7, one third null, the rest uniform."""
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id") % 5000)
    return spark.range(N_ROWS).withColumn("key", key)


@pytest.fixture
def lookup(spark):
    return spark.range(3000).select(
        F.col("id").cast("int").alias("key"), F.col("id").alias("v")
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(skewed, lookup, how):
    salted_df = HotKeys.measure(skewed, "key").join(skewed, lookup, how, spread_by="id")
    expected_df = skewed.join(lookup, "key", how)
    assert salted_df.toArrow().sort_by("id") == expected_df.toArrow().sort_by("id")


def test_hot_and_null_keys_are_spread_across_partitions(skewed, lookup):
    hot_keys = HotKeys.measure(skewed, "key")
    assert len(hot_keys.lanes_by_hash) == 2
    assert (
        max(
            count_rows_per_partition(
                hot_keys.join(skewed, lookup, "left", spread_by="id")
            )
        )
        < N_ROWS / 5
    )


def test_uniform_keys_are_not_salted(spark):
    assert HotKeys.measure(spark.range(N_ROWS), "id").lanes_by_hash == {}


def test_broadcasts_only_within_row_threshold(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 10)
    for n_rows, expect_broadcast in [(10, True), (11, False)]:
        joined_df = spark.range(100).join(broadcast_if_small(spark.range(n_rows)), "id")
        assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == expect_broadcast
