import pytest

from cardrisk.schema import BIGINT, TEXT, struct
from cardrisk.sources.batch_tables import BatchTable, UpsertTable
from cardrisk.sources.tables import create_literal_df
from tests.comparing import assert_rows_equal, get_physical_plan

KEY_VALUE_STRUCT = struct(key=TEXT, value=BIGINT)


def write(table, batch_id, *rows):
    table.write(create_literal_df(table.folder.spark, rows, KEY_VALUE_STRUCT), batch_id)


def test_append_is_idempotent_per_batch_id(folder):
    table = BatchTable(folder, KEY_VALUE_STRUCT)
    assert table.read().isEmpty()
    for batch_id in (0, 1, 1, 0):
        write(table, batch_id, ("a", batch_id))
    assert_rows_equal(table.read(), [("a", 0), ("a", 1)])


def test_uncommitted_batch_is_not_visible_and_can_be_retried(folder, stop_before):
    table = BatchTable(folder, KEY_VALUE_STRUCT)
    with stop_before("batch=0"):
        write(table, 0, ("lost", 1))
    assert table.read().isEmpty()
    write(table, 0, ("kept", 2))
    assert_rows_equal(table.read(), [("kept", 2)])


def test_appended_batches_are_compacted(folder, stop_before):
    table = BatchTable(folder, KEY_VALUE_STRUCT, compact_every=2)
    write(table, 0, ("a", 0))
    with stop_before("batches=0-1"):
        write(table, 1, ("a", 1))
    for batch_id in (1, 2, 3, 3, 4, 5, 6):
        write(table, batch_id, ("a", batch_id))
    assert_rows_equal(table.read(), [("a", n) for n in range(7)])
    batch_dirs = {path.split("/")[-2] for path in table.read().inputFiles()}
    assert batch_dirs == {"batches=0-3", "batches=4-5", "batch=6"}
    assert_rows_equal(table.read(before=3), [("a", n) for n in range(3)])


def test_upsert_replaces_all_rows_with_matching_keys(folder):
    table = UpsertTable(folder, KEY_VALUE_STRUCT, ["key"])
    write(table, 0, ("a", 1), ("a", 2), ("b", 3), (None, 4))
    write(table, 1, ("a", 5), ("c", 6), ("c", 7), (None, None))
    assert_rows_equal(
        table.read(), [("a", 5), ("b", 3), ("c", 6), ("c", 7), (None, None)]
    )
    assert_rows_equal(table.read(before=1), [("a", 1), ("a", 2), ("b", 3), (None, 4)])


def test_upsert_keeps_latest_row_regardless_of_batch_order(folder):
    table = UpsertTable(folder, KEY_VALUE_STRUCT, ["key"], newest_by=["value"])
    write(table, 0, ("a", 9), ("a", 3), ("b", 1))
    write(table, 1, ("a", 5), ("b", 2))
    write(table, 2, ("b", 2))
    assert_rows_equal(table.read(), [("a", 9), ("b", 2)])


def test_compaction_preserves_rows_and_avoids_scanning_old_batches(folder):
    table = UpsertTable(folder, KEY_VALUE_STRUCT, ["key"], compact_every=2)
    for batch_id in range(4):
        write(table, batch_id, ("latest", batch_id), (f"own {batch_id}", batch_id))
    assert_rows_equal(
        table.read(), [("latest", 3), *((f"own {n}", n) for n in range(4))]
    )
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "snapshot=2",
        "batch=3",
    }
    assert_rows_equal(table.read(before=2), [("latest", 1), ("own 0", 0), ("own 1", 1)])


def test_read_after_small_upsert_avoids_shuffle(folder):
    table = UpsertTable(folder, KEY_VALUE_STRUCT, ["key"])
    write(table, 0, ("a", 1), ("b", 2))
    write(table, 1, ("a", 3))
    assert "hashpartitioning" not in get_physical_plan(table.read())


def test_upsert_rejects_out_of_order_batch(folder):
    table = UpsertTable(folder, KEY_VALUE_STRUCT, ["key"])
    write(table, 5, ("a", 1))
    with pytest.raises(ValueError, match="can't follow"):
        write(table, 4, ("a", 2))
