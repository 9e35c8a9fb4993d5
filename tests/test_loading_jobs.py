import pytest

from cardrisk.jobs.labels import LabelledTransactions
from cardrisk.jobs.loading import ExportMerge, load_exports, read_quarantined_lines
from cardrisk.operators.batching import split_by_file, split_by_time
from cardrisk.plans import loading_sql
from cardrisk.sources import tables
from cardrisk.sources.exports import ExportFolder
from tests.builders import make_export_line
from tests.comparing import assert_matches_sql, assert_rows_equal, collect_sorted_rows


@pytest.mark.parametrize("n_batches", [1, 2, 5])
def test_batch_splitting_preserves_row_count(spark, small_dir, n_batches):
    incoming = tables.read_incoming(spark, small_dir)
    lines = tables.read_export_lines(spark, small_dir)
    counts_by_time = [
        batch.count() for batch in split_by_time(incoming, "txn_ts", n_batches)
    ]
    counts_by_file = [batch.count() for batch in split_by_file(lines, n_batches)]
    assert (sum(counts_by_time), sum(counts_by_file)) == (
        incoming.count(),
        lines.count(),
    )
    assert len(counts_by_time) == n_batches
    assert all(counts_by_time + counts_by_file)


def test_reload_overwrites_table_and_quarantine(spark, folder, tmp_path):
    exports = ExportFolder(folder / "in")
    csv_path = tmp_path / "in" / "day.csv"
    exports.folder.create()
    for txn_id in (1, 2):
        csv_path.write_text(
            f"txn_id,txn_ts\n{make_export_line(txn_id)}\ncut short {txn_id}\n"
        )
        load_exports(exports, "reloaded_transactions", folder / "out")
    assert_rows_equal(spark.table("reloaded_transactions").select("txn_id"), [(2,)])
    assert_rows_equal(
        read_quarantined_lines(folder / "out"),
        [("day.csv", "cut short 2", "malformed", None)],
    )


def assert_fully_merged(merge_job, data_dir):
    assert_matches_sql(
        merge_job.transactions.read(), data_dir, loading_sql.LATEST_LINES
    )
    quarantined = merge_job.quarantine.read().drop("line_text")
    assert_matches_sql(quarantined, data_dir, loading_sql.REJECTED_LINES)


def test_export_merge_is_idempotent_and_order_independent(spark, folder, awkward_dir):
    first, second, third = split_by_file(
        tables.read_export_lines(spark, awkward_dir), 3
    )
    merge_job = ExportMerge(folder)
    for batch in (third, first, second, third):
        merge_job.merge(batch)
    assert_fully_merged(merge_job, awkward_dir)


@pytest.mark.parametrize("unfinished", ["quarantine", "merged_files"])
def test_export_merge_resumes_after_interruption(
    spark, folder, awkward_dir, stop_before, unfinished
):
    lines = tables.read_export_lines(spark, awkward_dir)
    with stop_before(f"{unfinished}/_commits/batch=1"):
        ExportMerge(folder).catch_up(lines)
    resumed_job = ExportMerge(folder)
    resumed_job.catch_up(lines)
    assert_fully_merged(resumed_job, awkward_dir)
    assert_rows_equal(
        resumed_job.merged_files.read(),
        collect_sorted_rows(lines.select("file_name").distinct()),
    )


def test_review_merge_is_idempotent_and_order_independent(spark, folder, awkward_dir):
    reviews = tables.read_reviews(spark, awkward_dir)
    early_reviews, late_reviews = split_by_time(reviews, "reviewed_at", 2)
    for batch in (late_reviews, early_reviews, reviews):
        labelled = LabelledTransactions(folder)
        labelled.start_from(tables.transactions(spark, awkward_dir))
        labelled.merge(batch)
    assert_matches_sql(labelled.changes(), awkward_dir, loading_sql.LABEL_CHANGES)
    assert (folder / "batch=3").read_rows().isEmpty()
