from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from cardrisk.plans import evaluation, features, rules
from cardrisk.sources.tables import register_table
from cardrisk.sources.workspace import (
    materialize,
    new_scratch_path,
    get_checkpoint_root,
)
from tests.comparing import collect_sorted_rows


def make_session_stub(master, checkpoint_dir=None):
    set_dir_calls = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=set_dir_calls.append,
    )
    return (
        SimpleNamespace(
            sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
        ),
        set_dir_calls,
    )


def test_checkpoint_root_uses_session_conf():
    session, set_dir_calls = make_session_stub("yarn", "hdfs:///shared")
    assert get_checkpoint_root(session) == "hdfs:///shared"
    assert set_dir_calls == ["hdfs:///shared"]


def test_cluster_session_requires_checkpoint_dir():
    session, set_dir_calls = make_session_stub("yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(session)
    assert set_dir_calls == []


def test_local_session_falls_back_to_temp_dir():
    session, set_dir_calls = make_session_stub("local[2]")
    assert [get_checkpoint_root(session)] == set_dir_calls


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark, "job")
    second_path = new_scratch_path(spark, "job")
    assert first_path != second_path
    assert first_path.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_materialize_uses_reliable_checkpoint(spark):
    assert b"ReliableCheckpointRDD" in materialize(spark.range(5)).rdd.toDebugString()


def test_replace_rows_overwrites_all_existing_rows(spark, folder):
    folder.replace_rows(spark.range(100))
    assert folder.replace_rows(spark.range(0)).count() == 0
    assert folder.replace_rows(spark.range(3), "orc").count() == 3


def test_failed_write_preserves_existing_rows(spark, folder):
    predictions_dir = folder / "predictions"
    predictions_dir.replace_rows(spark.range(3))
    failing_expr = F.expr("if(id = 70, raise_error('stopped for the test'), id)")
    with pytest.raises(Exception, match="stopped for the test"):
        predictions_dir.replace_rows(spark.range(100).select(failing_expr.alias("id")))
    assert collect_sorted_rows(predictions_dir.read_rows()) == [(0,), (1,), (2,)]


def test_replace_rows_rejects_folder_with_unrelated_files(spark, folder, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(ValueError, match="notes.txt"):
        folder.replace_rows(spark.range(1))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_register_table_rejects_name_used_by_another_table(spark, folder):
    for name in ("first place", "second"):
        (folder / name).replace_rows(spark.range(3))
    register_table("registered_once", folder / "first place")
    assert register_table("registered_once", folder / "first place").count() == 3
    with pytest.raises(ValueError, match="another table"):
        register_table("registered_once", folder / "second")


def simulate_executor_loss(spark):
    """Drop all cached blocks and shuffle outputs, as if every executor had been replaced."""
    java_context = spark.sparkContext._jsc
    for cached_rdd in java_context.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@pytest.mark.parametrize(
    "query",
    [features.smote_samples, rules.linked_account_rings, evaluation.score_curve_points],
    ids=lambda query: query.__name__,
)
def test_results_are_unchanged_after_executor_loss(
    spark, small_dir, like_a_cluster, query
):
    result_df = query(spark, small_dir)
    expected_rows = collect_sorted_rows(result_df)
    simulate_executor_loss(spark)
    assert collect_sorted_rows(result_df) == expected_rows
