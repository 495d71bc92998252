"""Queries for the incremental sync: cursors, envelopes, ledger writes and audits."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from msgledger.operators import audits, cursors
from msgledger.plans import sync
from msgledger.plans.intake import book_uploads
from msgledger.queries.inputs import Inputs, Workspace
from msgledger.session import run_in_parallel
from msgledger.sources.tables import table_path

MESSAGES_PER_ENVELOPE = 100

# Inbox snapshot cutoffs for the first two of three successive syncs.
SYNC_TIMES = (datetime(2023, 7, 1, tzinfo=UTC), datetime(2024, 1, 1, tzinfo=UTC))


def read_new_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages newer than each user's sync cursor."""
    inputs = Inputs(spark, data_dir)
    inbox = inputs.table("inbox_messages").drop("seen_at")
    return cursors.read_new_messages(inbox, inputs.table("sync_cursors"))


def advance_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance each user's stored cursor to their latest message and return the updates."""
    workspace = Workspace(spark, data_dir)
    return sync.advance_cursors(
        workspace.table("inbox_messages"), workspace.store_cursors()
    )


def pack_sync_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the JSON upload envelope for each inbox read."""
    workspace = Workspace(spark, data_dir)
    inbox = workspace.table("inbox_messages")
    return sync.pack_uploads(
        inbox, workspace.store_cursors(), workspace.path("envelopes")
    )


def pack_sync_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each inbox read's new messages into JSON envelopes with a capped message count."""
    workspace = Workspace(spark, data_dir)
    inbox = workspace.table("inbox_messages")
    output_path = workspace.path("envelopes")
    return sync.pack_uploads(
        inbox, workspace.store_cursors(), output_path, MESSAGES_PER_ENVELOPE
    )


def uploads_to_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger after categorizing and merging all valid uploads."""
    workspace = Workspace(spark, data_dir)
    book_uploads(
        workspace.table("sync_uploads"), workspace.live, workspace.store_ledger()
    )
    return workspace.stored_ledger()


def sync_to_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one incremental sync for all users and return the ledger."""
    workspace = Workspace(spark, data_dir)
    sync.sync_to_ledger(
        spark, table_path(data_dir, "inbox_messages"), *workspace.store_sync_state()
    )
    return workspace.stored_ledger()


def sync_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery by interrupting the second of three syncs over a growing inbox.

    Returns each user's final cursor, entry count and total, which match those of three
    uninterrupted syncs. Each run reloads the persisted state.
    """
    workspace = Workspace(spark, data_dir)
    state_paths = run_in_parallel(
        spark, workspace.store_ledger, workspace.store_cursors
    )
    inbox = workspace.messages()
    first_snapshot, second_snapshot = (
        inbox.filter(col("seen_at") < cutoff) for cutoff in SYNC_TIMES
    )

    sync.LedgerSync(spark, *state_paths).run(first_snapshot, workspace.live)
    interrupted_sync = sync.LedgerSync(spark, *state_paths)
    interrupted_sync.write_ledger(
        interrupted_sync.categorize_new(second_snapshot, workspace.live)
    )
    sync.LedgerSync(spark, *state_paths).run(second_snapshot, workspace.live)
    sync.LedgerSync(spark, *state_paths).run(inbox, workspace.live)

    final_cursors = sync.read_cursors(
        spark, workspace.path("cursors"), workspace.path("ledger")
    )
    return audits.get_sync_status(workspace.stored_ledger(), final_cursors)


def late_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving messages that the cursor filter permanently skips."""
    return audits.find_late_messages(Inputs(spark, data_dir).table("inbox_messages"))


def reconcile_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report discrepancies between synced messages and the ledger for each user."""
    inputs = Inputs(spark, data_dir)
    inbox = inputs.table("inbox_messages")
    stored_cursors = inputs.table("sync_cursors")
    return audits.reconcile_ledger(inbox, stored_cursors, inputs.entries())
