"""Test exactly-once semantics of the batch jobs that write the ledger, using synthetic messages."""

import json
from datetime import date
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import monotonically_increasing_id, raise_error

from msgledger import schemas
from msgledger.operators.audits import reconcile_ledger
from msgledger.plans import intake
from msgledger.plans.ledger import (
    backfill_missing_entries,
    compact_ledger,
    import_ledger,
    read_ledger,
    rebuild_year,
)
from msgledger.plans.reporting import report_summary
from msgledger.plans.sync import (
    LedgerSync,
    advance_cursors,
    import_cursors,
    pack_uploads,
    read_cursors,
)
from msgledger.queries.ledger_sql import LEDGER_UPSERT, REBUILD_LEDGER, REPAIR_LEDGER
from msgledger.queries.shared_sql import (
    AMOUNT,
    FILE_RECORDS,
    INBOX,
    IS_TRANSACTION,
    total,
)
from msgledger.queries.streams_sql import ACCEPTED_MESSAGES
from msgledger.queries.sync_sql import SYNC_TO_LEDGER, UPLOADS_TO_LEDGER
from msgledger.queries.training import files_to_summary, train_model
from msgledger.session import create_local_dataframe
from msgledger.sources import stored_tables as stored
from msgledger.sources.store import Store
from tests.building import create_inbox_df, build_paths, utc
from tests.comparing import assert_matches_sql, get_physical_plan, collect_sorted_rows


@pytest.fixture
def ledger_path(odd, tmp_path) -> str:
    path = str(tmp_path / "ledger")
    import_ledger(odd.table("ledger_entries"), path)
    return path


def assert_ledger_matches_sql(odd, ledger_path: str, sql: str) -> None:
    entries = read_ledger(odd.spark, ledger_path).drop("n_merged", "month")
    assert_matches_sql(entries, odd.data_dir, sql)


def state(sync: LedgerSync) -> tuple[list, list]:
    """Return the per-user ledger totals in rupees and the sync cursors."""
    totals = sync.ledger.read(stored.LEDGER).groupBy("user_id").sum("amount")
    return collect_sorted_rows(totals), collect_sorted_rows(
        sync.cursors.read(stored.CURSORS)
    )


def test_sync_is_incremental_and_idempotent(spark, odd, tmp_path):
    ledger, cursors = build_paths(tmp_path, "ledger", "cursors")
    initial_cursors = [("ann", 100), ("early", -9), ("idle", 7)]
    import_cursors(
        create_local_dataframe(spark, initial_cursors, schemas.SYNC_CURSORS), cursors
    )
    rows = [
        ("ann", 99, 1, 0),
        ("ann", 100, 2, 0),
        ("ann", 101, 4, 0),
        ("ann", 101, 4, 0),
    ]
    messages = create_inbox_df(spark, *rows, ("early", -3, 32, 0), ("new", 0, 16, 0))
    for _ in range(2):
        LedgerSync(spark, ledger, cursors).run(messages, odd.live)
        totals, updated_cursors = state(LedgerSync(spark, ledger, cursors))
        assert totals == [("ann", 8), ("early", 32)]
        assert updated_cursors == [("ann", 101), ("early", -3), ("idle", 7), ("new", 0)]


def test_resync_with_new_messages_after_crash_before_cursor_write_adds_no_duplicates(
    spark, odd, tmp_path
):
    paths = build_paths(tmp_path, "ledger", "cursors")
    initial_messages = create_inbox_df(spark, ("ann", 10, 1, 0))
    interrupted_sync = LedgerSync(spark, *paths)
    interrupted_sync.write_ledger(
        interrupted_sync.categorize_new(initial_messages, odd.live)
    )
    assert state(LedgerSync(spark, *paths)) == ([("ann", 1)], [])
    LedgerSync(spark, *paths).run(
        create_inbox_df(spark, ("ann", 10, 1, 0), ("ann", 20, 2, 1)), odd.live
    )
    assert state(LedgerSync(spark, *paths)) == ([("ann", 3)], [("ann", 20)])


def test_failed_ledger_write_does_not_advance_cursors(spark, odd, tmp_path):
    paths = build_paths(tmp_path, "ledger", "cursors")
    messages = create_inbox_df(spark, ("ann", 10, 1, 0))
    failing_messages = messages.withColumn(
        "content", raise_error("unreadable").cast("string")
    )
    with pytest.raises(Exception, match="unreadable"):
        LedgerSync(spark, *paths).run(failing_messages, odd.live)
    assert state(LedgerSync(spark, *paths)) == ([], [])
    LedgerSync(spark, *paths).run(messages, odd.live)
    assert state(LedgerSync(spark, *paths)) == ([("ann", 1)], [("ann", 10)])


@pytest.mark.parametrize("n_syncs", [0, 1, 2])
def test_sync_rejects_mismatched_paths_without_writing(spark, odd, tmp_path, n_syncs):
    ledger, cursors, wrong_path = build_paths(tmp_path, "ledger", "cursors", "mistyped")
    import_ledger(odd.table("ledger_entries").limit(0), ledger)
    initial_cursors = create_local_dataframe(spark, [("ann", 5)], schemas.SYNC_CURSORS)
    import_cursors(initial_cursors, cursors, None if n_syncs else ledger)
    for i in range(n_syncs):
        LedgerSync(spark, ledger, cursors).run(
            create_inbox_df(spark, ("bob", i + 1, 1, 0)), odd.live
        )
    files_before = set(tmp_path.rglob("*"))
    for paths in ((ledger, wrong_path), (wrong_path, cursors)):
        with pytest.raises(ValueError, match="not the cursors"):
            LedgerSync(spark, *paths).run(
                create_inbox_df(spark, ("ann", 3, 1, 0)), odd.live
            )
    assert set(tmp_path.rglob("*")) == files_before


def test_rebuild_after_interrupted_sync_loses_no_data(spark, odd, tmp_path):
    ledger, cursors = build_paths(tmp_path, "ledger", "cursors")
    messages = create_inbox_df(spark, ("ann", 10, 1, 0), ("ann", 20, 100, 1))
    LedgerSync(spark, ledger, cursors).run(messages.filter("ts_ms = 10"), odd.live)
    interrupted_sync = LedgerSync(spark, ledger, cursors)
    interrupted_sync.write_ledger(interrupted_sync.categorize_new(messages, odd.live))
    rebuild_year(messages, read_cursors(spark, cursors, ledger), odd.live, ledger, 1970)
    LedgerSync(spark, ledger, cursors).run(messages, odd.live)
    assert state(LedgerSync(spark, ledger, cursors)) == ([("ann", 101)], [("ann", 20)])


def test_sync_recovers_when_every_first_task_attempt_fails(
    spark, odd, ledger_path, tmp_path
):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost for the test")

    messages = odd.messages()
    cursors = str(tmp_path / "cursors")
    import_cursors(odd.table("sync_cursors"), cursors)
    flaky_messages = messages.mapInArrow(fail_first_attempt, messages.schema)
    LedgerSync(spark, ledger_path, cursors).run(flaky_messages, odd.live)
    assert_ledger_matches_sql(odd, ledger_path, SYNC_TO_LEDGER)


def test_advance_cursors_is_idempotent(spark, tmp_path):
    messages = create_inbox_df(spark, ("ann", 5, 1, 0), ("ann", 9, 1, 0))
    path = str(tmp_path)
    assert collect_sorted_rows(advance_cursors(messages, path)) == [("ann", 0, 9, 2)]
    assert collect_sorted_rows(advance_cursors(messages, path)) == [("ann", 9, 9, 0)]


def test_cursors_advance_only_after_envelopes_are_written(spark, tmp_path):
    cursors, output = build_paths(tmp_path, "cursors", "envelopes")
    messages = create_inbox_df(
        spark, *(("ann", ts_ms, 1, 0) for ts_ms in (3, 1, 5, 2, 4))
    )
    with pytest.raises(Exception, match="already exists"):
        pack_uploads(messages, cursors, str(tmp_path))
    assert Store(spark, cursors).read(stored.CURSORS).isEmpty()
    pack_uploads(messages, cursors, output, part_size=2)
    lines = [
        line
        for file in Path(output).glob("part-*")
        for line in file.read_text().splitlines()
    ]
    timestamps = sorted(
        [sms["timestamp"] for sms in json.loads(line)["smsData"]] for line in lines
    )
    assert timestamps == [[1, 2], [3, 4], [5]]
    assert collect_sorted_rows(Store(spark, cursors).read(stored.CURSORS)) == [
        ("ann", 5)
    ]


@pytest.mark.parametrize("part_size", [None, 2])
def test_accepted_messages_round_trip_through_envelopes(odd, tmp_path, part_size):
    cursors, envelopes, received = build_paths(
        tmp_path, "cursors", "envelopes", "received"
    )
    import_cursors(odd.table("sync_cursors"), cursors)
    packed = pack_uploads(odd.messages(), cursors, envelopes, part_size)
    uploads = packed.select(monotonically_increasing_id(), "seen_at", "body")
    unpacked = intake.ingest_uploads(
        uploads.toDF("upload_id", "received_at", "body"), received
    )
    expected_sql = f"SELECT user_id, ts, sender, content FROM {ACCEPTED_MESSAGES}"
    assert_matches_sql(unpacked.drop("upload_id", "pos"), odd.data_dir, expected_sql)


def test_uploads_are_ingested_once_and_rejections_have_reasons(spark, odd, ledger_path):
    uploads = odd.table("sync_uploads")
    for batch in (uploads.filter("upload_id > 40"), uploads, uploads.limit(0), uploads):
        intake.book_uploads(batch, odd.live, ledger_path)
    assert_ledger_matches_sql(odd, ledger_path, UPLOADS_TO_LEDGER)
    store = Store(spark, ledger_path)
    receipts = store.read(stored.UPLOAD_RECEIPTS)
    rejected = store.read(stored.REJECTED_UPLOADS)
    assert collect_sorted_rows(receipts, "upload_id") == collect_sorted_rows(
        uploads.distinct(), "upload_id"
    )
    failed = collect_sorted_rows(
        receipts.filter("status = 'FAILED'"), "upload_id", "reason"
    )
    assert failed == collect_sorted_rows(rejected, "upload_id", "reason")
    assert {reason for _, reason in failed} == {
        "missing_body",
        "malformed_body",
        "no_message_list",
    }
    assert set(collect_sorted_rows(rejected, "upload_id", "body")) < set(
        collect_sorted_rows(uploads, "upload_id", "body")
    )
    assert set(collect_sorted_rows(store.read(stored.REJECTED_MESSAGES), "reason")) == {
        ("no_time",)
    }


def test_jobs_are_ingested_once_regardless_of_order(spark, odd, ledger_path):
    jobs = odd.table("scoring_jobs")
    for batch in (jobs.filter("job_id > 30"), jobs, jobs):
        intake.book_jobs(batch, ledger_path)
    assert_ledger_matches_sql(odd, ledger_path, LEDGER_UPSERT)
    rejected = collect_sorted_rows(
        Store(spark, ledger_path).read(stored.REJECTED_JOBS), "job_id", "reason"
    )
    assert len(rejected) == len(dict(rejected))
    assert {reason for _, reason in rejected} == {"exit_code", "payload", "timestamp"}


def test_running_job_is_ingested_only_after_completion(spark, tmp_path):
    for exit_code, expected in ((None, []), (0, [(5,)])):
        job = (
            1,
            "ann",
            utc(2024, 1, 1),
            None,
            exit_code,
            '[{"timestamp": 1, "amount": 5}]',
        )
        intake.book_jobs(
            create_local_dataframe(spark, [job], schemas.SCORING_JOBS), str(tmp_path)
        )
        assert (
            collect_sorted_rows(read_ledger(spark, str(tmp_path)), "amount") == expected
        )


def test_import_fails_if_ledger_exists(odd, ledger_path):
    with pytest.raises(FileExistsError):
        import_ledger(odd.table("ledger_entries"), ledger_path)


def test_compaction_preserves_entries_and_avoids_shuffle_on_read(
    spark, odd, ledger_path
):
    intake.book_jobs(odd.table("scoring_jobs"), ledger_path)
    for _ in range(2):
        compact_ledger(spark, ledger_path)
    assert_ledger_matches_sql(odd, ledger_path, LEDGER_UPSERT)
    assert "Exchange" not in get_physical_plan(read_ledger(spark, ledger_path))


def test_rebuild_is_idempotent_and_preserves_other_partitions(spark, odd, ledger_path):
    def list_other_partition_files() -> set[str]:
        files = read_ledger(spark, ledger_path).inputFiles()
        return {file for file in files if "=2023-" not in file}

    files_before = list_other_partition_files()
    for _ in range(2):
        rebuild_year(
            odd.messages(), odd.table("sync_cursors"), odd.live, ledger_path, 2023
        )
    assert_ledger_matches_sql(odd, ledger_path, REBUILD_LEDGER)
    assert list_other_partition_files() == files_before


def test_backfill_adds_all_missing_entries_and_is_idempotent(spark, odd, ledger_path):
    messages = odd.messages()
    cursors = odd.table("sync_cursors")
    for _ in range(2):
        backfill_missing_entries(messages, cursors, odd.live, ledger_path)
    assert_ledger_matches_sql(odd, ledger_path, REPAIR_LEDGER)
    audit = reconcile_ledger(messages, cursors, read_ledger(spark, ledger_path))
    assert set(collect_sorted_rows(audit, "n_missing")) == {(0,)}


def test_report_applies_time_zone_and_user_filter_and_counts_merged_rows_once(
    spark, tmp_path
):
    evening = utc(2024, 2, 29, 20)
    entries = [(1, "ann", evening, None, 10.0), (2, "ann", evening, None, 5.0)]
    entries += [(3, "bob", evening, "food", 1.0)]
    import_ledger(
        create_local_dataframe(spark, entries, schemas.LEDGER_ENTRIES), str(tmp_path)
    )

    def collect_weekly_report(**options) -> list[tuple]:
        report = report_summary(
            spark, str(tmp_path), "weekly", date(2024, 3, 8), **options
        )
        return collect_sorted_rows(report, "user_id", "total_sms", "category_amounts")

    assert collect_weekly_report() == [("ann", 0, []), ("bob", 0, [])]
    assert collect_weekly_report(zone="+05:30") == [
        ("ann", 1, [("null", 15)]),
        ("bob", 1, [("food", 1)]),
    ]
    assert collect_weekly_report(zone="+05:30", users=["ann", "eve"]) == [
        ("ann", 1, [("null", 15)]),
        ("eve", 0, []),
    ]


def test_training_keeps_every_exported_transaction(spark, odd_dir):
    clustered = train_model(spark, odd_dir)
    expected_sql = (
        f"SELECT *, {AMOUNT} AS amount FROM {FILE_RECORDS} WHERE {IS_TRANSACTION}"
    )
    assert_matches_sql(clustered.drop("cluster"), odd_dir, expected_sql)
    assignments = set(collect_sorted_rows(clustered, "sender", "content", "cluster"))
    assert len(assignments) == len({row[:2] for row in assignments})
    assert {row[2] for row in assignments} == set(range(10))


def test_setup_reports_yearly_totals_per_user_regardless_of_clustering(spark, odd_dir):
    report = files_to_summary(spark, odd_dir)
    year_filter = "ts >= '2023-03-31' AND ts < '2024-04-01'"
    expected_sql = f"""
        SELECT user_id, count(DISTINCT ts) FILTER ({year_filter}) AS n_instants,
            {total(AMOUNT, year_filter)} AS total_amount
        FROM {INBOX} GROUP BY user_id"""
    assert_matches_sql(
        report.drop("total_sms", "category_amounts"), odd_dir, expected_sql
    )
    for row in report.collect():
        assert row.total_sms >= row.n_instants
        assert row.category_amounts == sorted(row.category_amounts)
        assert sum(amount for _, amount in row.category_amounts) == row.total_amount
