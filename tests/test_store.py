"""Tests for stored tables: atomic commits, partition overwrites and compaction."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from msgledger.session import create_local_dataframe
from msgledger.sources.store import Store, Table
from msgledger.sources.versions import ConcurrentUpdateError, VersionedFolder
from msgledger.streaming.totals import keep_latest_per_key
from tests.comparing import get_physical_plan, collect_sorted_rows

NOTES = Table("notes", "part string, n bigint")
SUMS = Table(
    "sums",
    "part string, n bigint",
    partition="part",
    merge=lambda df: df.groupBy("part").agg(F.sum("n").alias("n")),
)


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_dataframe(
        spark, values, "part string, n bigint"
    )


@pytest.fixture
def open_store(spark, tmp_path):
    return lambda: Store(spark, str(tmp_path / "a store, with odd name"))


def test_new_store_has_empty_tables(open_store):
    assert open_store().read(SUMS).columns == ["part", "n"]
    assert open_store().read(SUMS).isEmpty()


def test_appends_are_merged_on_read(open_store, rows):
    open_store().commit(SUMS.append(rows(("a", 1), (None, 2))), origin="first")
    open_store().commit(SUMS.append(rows(("a", 10), ("b", 3))))
    assert collect_sorted_rows(open_store().read(SUMS)) == [
        (None, 2),
        ("a", 11),
        ("b", 3),
    ]
    assert collect_sorted_rows(open_store().read(SUMS, [None, "b"])) == [
        (None, 2),
        ("b", 3),
    ]
    assert open_store().notes["origin"] == "first"


def test_replace_overwrites_or_clears_only_listed_partitions(open_store, rows):
    store = open_store()
    store.commit(SUMS.append(rows(("a", 1), ("b", 2), ("c", 3))))
    untouched_folders = store.folders(SUMS, ["c"])
    store.commit(SUMS.replace(rows(("a", 7)), ["a", "b"]))
    assert collect_sorted_rows(store.read(SUMS)) == [("a", 7), ("c", 3)]
    assert store.folders(SUMS, ["c"]) == untouched_folders


def test_failed_commit_leaves_tables_unchanged_and_next_commit_succeeds(
    open_store, rows
):
    open_store().commit(SUMS.append(rows(("a", 1))))
    failing_df = rows(("a", 1)).withColumn("n", raise_error("stopped").cast("long"))
    with pytest.raises(Exception, match="stopped"):
        open_store().commit(SUMS.replace(rows(("a", 5))), NOTES.append(failing_df))
    assert collect_sorted_rows(open_store().read(SUMS)) == [("a", 1)]
    open_store().commit(SUMS.append(rows(("a", 2))))
    assert collect_sorted_rows(open_store().read(SUMS)) == [("a", 3)]


def test_reader_keeps_snapshot_when_table_is_overwritten(open_store, rows):
    open_store().commit(NOTES.append(rows(("a", 1))))
    snapshot_df = open_store().read(NOTES)
    open_store().commit(NOTES.replace(rows(("b", 2))))
    assert collect_sorted_rows(snapshot_df) == [("a", 1)]


def test_stale_writer_raises_concurrent_update_error(open_store, rows):
    stale_store = open_store()
    open_store().commit(NOTES.append(rows(("a", 1))))
    with pytest.raises(ConcurrentUpdateError):
        stale_store.commit(NOTES.append(rows(("b", 2))))


def test_concurrent_writer_that_commits_last_is_rejected(spark, tmp_path):
    with pytest.raises(ConcurrentUpdateError):
        with VersionedFolder(spark, str(tmp_path)).publish() as slow_writer:
            (slow_writer.folder / "data").create_text("slow")
            with VersionedFolder(spark, str(tmp_path)).publish() as fast_writer:
                fast_writer.notes["by"] = "quick"
    assert VersionedFolder(spark, str(tmp_path)).current.notes == {"by": "quick"}


def test_small_commits_preserve_base_and_keep_folder_count_bounded(open_store, rows):
    store = open_store()
    sums = replace(SUMS, max_folders=4)
    notes = replace(NOTES, max_folders=4)
    store.commit(
        sums.append(rows(("busy", 1), ("quiet", 1))), notes.append(rows(("a", 0)))
    )
    base_folders = {*store.folders(sums), *store.folders(notes)}
    for n in range(1, 9):
        store.commit(sums.append(rows(("busy", 1))), notes.append(rows(("a", n))))
        assert base_folders < {*store.folders(sums), *store.folders(notes)}
        assert max(len(store.folders(sums, ["busy"])), len(store.folders(notes))) < 4
    assert collect_sorted_rows(store.read(sums)) == [("busy", 9), ("quiet", 1)]
    assert collect_sorted_rows(store.read(notes)) == [("a", n) for n in range(9)]


def test_compaction_rewrites_only_partitions_with_increments(open_store, rows):
    store = open_store()
    store.commit(SUMS.append(rows(("busy", 1), ("quiet", 1))))
    quiet_folders = store.folders(SUMS, ["quiet"])
    store.commit(SUMS.append(rows(("busy", 2))))
    store.compact(SUMS)
    assert (
        len(store.folders(SUMS, ["busy"])) == 1
        and store.folders(SUMS, ["quiet"]) == quiet_folders
    )
    assert collect_sorted_rows(store.read(SUMS)) == [("busy", 3), ("quiet", 1)]


def test_empty_append_registers_no_folders(open_store, rows):
    open_store().commit(NOTES.append(rows()), SUMS.append(rows()))
    assert open_store().folders(NOTES) == open_store().folders(SUMS) == []


def test_small_increment_reaggregates_only_affected_keys(spark, open_store, rows):
    store = open_store()
    table = replace(SUMS, partition=None, key=("part",))
    base_df = spark.range(20_000).selectExpr(
        "nullif(string(id), '0') AS part", "1L AS n"
    )
    store.commit(table.append(base_df))
    store.commit(table.append(rows(("7", 5), (None, 2), ("new", 9))))
    merged_df = store.read(table)
    assert "LeftSemi" in get_physical_plan(merged_df) and merged_df.count() == 20_001
    assert collect_sorted_rows(merged_df.filter("n > 1")) == [
        (None, 3),
        ("7", 6),
        ("new", 9),
    ]


def test_keeps_latest_row_per_key_before_and_after_compaction(open_store, rows):
    store = open_store()
    table = replace(NOTES, merge=keep_latest_per_key("part"), max_folders=3)
    store.commit(table.append(rows(("kept", 1), (None, 100))))
    for n in (50, 60, 40, 30):
        store.commit(table.append(rows((None, n))))
        assert collect_sorted_rows(store.read(table)) == [(None, n), ("kept", 1)]
    store.compact(table)
    assert len(store.folders(table)) == 1
    assert collect_sorted_rows(store.read(table)) == [(None, 30), ("kept", 1)]
