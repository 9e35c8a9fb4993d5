import pytest
from pyspark.sql import functions as F

from cardrisk import schema
from cardrisk.operators import joins
from cardrisk.plans import streams_sql
from cardrisk.sources import tables
from cardrisk.sources.exports import ExportFolder
from cardrisk.streaming import alerts, monitoring
from cardrisk.streaming.loading import build_export_loader_job
from cardrisk.streaming.runner import STATE_STORE_CONF, LandingZone
from cardrisk.streaming.verdicts import build_fresh_labels_job
from tests.builders import at, make_export_line, make_df, make_review, make_transaction
from tests.comparing import assert_matches_sql, assert_rows_equal


@pytest.fixture(autouse=True)
def few_state_stores(settings):
    settings({"spark.sql.shuffle.partitions": "2"})


@pytest.fixture
def feed(folder):
    return LandingZone(folder / "feed", schema.INCOMING)


@pytest.fixture
def deliver_roughly(tmp_path):
    """Deliver tables in three overlapping, out-of-order batches and return the job's result.

    The second batch's checkpoint commit is deleted to force a replay, simulating a crash between
    writing the output and committing the batch.
    """

    def deliver(build_job, *sources):
        for batch_id in range(3):
            for landing_zone, df in sources:
                landing_zone.add(
                    df.filter(F.pmod(F.hash(*df.columns), 4).isin(batch_id, 3))
                )
            build_job().catch_up()
            if batch_id == 1:
                for filename in ("1", ".1.crc"):
                    (tmp_path / "progress" / "commits" / filename).unlink()
                build_job().catch_up()
        return build_job().result()

    return deliver


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (alerts.rule_alerts, streams_sql.RULE_ALERTS),
        (alerts.over_limit_bursts, streams_sql.OVER_LIMIT_BURSTS),
        (monitoring.hourly_activity, streams_sql.HOURLY_ACTIVITY),
    ],
    ids=["rule alerts", "bursts", "hourly activity"],
)
def test_feed_jobs_match_sql(
    spark, folder, feed, awkward_dir, deliver_roughly, job, sql
):
    incoming_df = tables.read_incoming(spark, awkward_dir)
    result_df = deliver_roughly(lambda: job(feed.stream(), folder), (feed, incoming_df))
    assert_matches_sql(result_df, awkward_dir, sql)


def test_attempt_alerts_match_sql(spark, folder, feed, awkward_dir, deliver_roughly):
    accounts_df = tables.read_accounts(spark, awkward_dir)
    result_df = deliver_roughly(
        lambda: alerts.build_attempt_alerts_job(feed.stream(), accounts_df, folder),
        (feed, tables.read_incoming(spark, awkward_dir)),
    )
    assert_matches_sql(result_df, awkward_dir, streams_sql.ATTEMPT_ALERTS)


def test_daily_run_metrics_match_sql(spark, folder, awkward_dir, deliver_roughly):
    score_log_zone = LandingZone(folder / "log", schema.SCORE_LOG)
    result_df = deliver_roughly(
        lambda: monitoring.build_daily_run_metrics_job(score_log_zone.stream(), folder),
        (score_log_zone, tables.score_log(spark, awkward_dir)),
    )
    assert_matches_sql(result_df, awkward_dir, streams_sql.DAILY_RUN_METRICS)


def test_fresh_labels_match_sql_with_skewed_join_key(
    spark, folder, feed, awkward_dir, deliver_roughly, monkeypatch
):
    monkeypatch.setattr(joins, "SMALL_TABLE_ROWS", 0)
    reviews_zone = LandingZone(folder / "reviews", schema.REVIEWS)
    result_df = deliver_roughly(
        lambda: build_fresh_labels_job(feed, reviews_zone, folder),
        (feed, tables.read_incoming(spark, awkward_dir)),
        (reviews_zone, tables.read_reviews(spark, awkward_dir)),
    )
    assert_matches_sql(result_df, awkward_dir, streams_sql.FRESH_LABELS)


def test_hot_key_arriving_after_first_run_is_distributed_across_tasks(
    spark, folder, feed, like_a_cluster, settings
):
    settings({"spark.sql.shuffle.partitions": "8"})
    reviews_zone = LandingZone(folder / "reviews", schema.REVIEWS)
    job = build_fresh_labels_job(feed, reviews_zone, folder)
    job.catch_up()
    feed.add(make_df(spark, [make_transaction(1)], schema.INCOMING))
    review_df = make_df(spark, [make_review(0, txn_id=1, days=1)], schema.REVIEWS)
    review_ids = F.explode(F.sequence("review_id", F.lit(59_999)))
    reviews_zone.add(review_df.withColumn("review_id", review_ids))
    job.catch_up()
    files_df = job.result().select(F.input_file_name().alias("file"))
    rows_per_task = [n_rows for _, n_rows in files_df.groupBy("file").count().collect()]
    assert sum(rows_per_task) == 60_000 and max(rows_per_task) < 20_000


def test_most_duplicates_are_dropped_before_the_state_store(spark, folder, feed):
    feed.add(
        make_df(spark, [make_transaction(1, new_balance=0)] * 30_000, schema.INCOMING)
    )
    query = alerts.rule_alerts(feed.stream(), folder).start(availableNow=True)
    query.awaitTermination()
    (state_operator,) = query.recentProgress[0].stateOperators
    assert state_operator.numRowsUpdated == 1
    assert state_operator.customMetrics["numDroppedDuplicateRows"] < 300


def test_late_attempt_merges_two_bursts(spark, folder, feed):
    def process_attempts(*minutes):
        attempts = [make_transaction(minute, amount=200) for minute in minutes]
        feed.add(make_df(spark, attempts, schema.INCOMING))
        job = alerts.over_limit_bursts(feed.stream(), folder)
        job.catch_up()
        return job.result()

    def make_burst(start_minute, end_minute, n_attempts):
        return (
            1,
            at(minutes=start_minute),
            at(minutes=end_minute),
            n_attempts,
            200 * n_attempts,
        )

    assert_rows_equal(
        process_attempts(0, 1, 2, 12, 32, 33, 34, 35, 46),
        [make_burst(0, 12, 4), make_burst(32, 35, 4)],
    )
    assert_rows_equal(process_attempts(22), [make_burst(0, 35, 9)])
    assert_rows_equal(process_attempts(5, 40), [make_burst(0, 46, 12)])


def test_csv_files_are_loaded_exactly_once_after_a_crash(folder, tmp_path, stop_before):
    job = build_export_loader_job(ExportFolder(folder / "exports"), folder)
    (tmp_path / "exports" / "a.csv").write_text(
        f"txn_id\n{make_export_line()}\n{make_export_line()}\n"
    )
    job.catch_up()
    (tmp_path / "exports" / "b.csv").write_text(
        f"cut short\n{make_export_line(amount='')}\n"
    )
    with stop_before("quarantine/_commits/batch=1"):
        job.catch_up()
    job.catch_up()
    txn_time = at(minutes=1)
    assert_rows_equal(
        job.result(),
        [
            ("a.csv", 2, 0, 20, txn_time, txn_time),
            ("b.csv", 1, 1, 0, txn_time, txn_time),
        ],
    )


def test_running_job_uses_rocksdb_and_leaves_session_conf_unchanged(
    spark, folder, feed
):
    job = alerts.rule_alerts(feed.stream(), folder)
    query = job.start(processingTime="100 milliseconds")
    try:
        feed.add(make_df(spark, [make_transaction(1, new_balance=0)], schema.INCOMING))
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(job.result(), [(1, "A", 1, at(minutes=1), 10)])
    assert "rocksdb" in str(query.recentProgress)
    assert not any(spark.conf.get(key, None) for key in STATE_STORE_CONF)


@pytest.mark.parametrize("job", [alerts.rule_alerts, monitoring.hourly_activity])
def test_result_is_empty_before_first_batch(folder, feed, job):
    assert job(feed.stream(), folder).result().isEmpty()
