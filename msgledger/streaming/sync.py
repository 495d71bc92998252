"""Streaming sync of inbox messages.

Inbox reads must land atomically (one file or folder moved into place) and in ``seen_at`` order.

A watermark cannot replace the cursors: it is one threshold for all users, so one user's new
messages would expire another's backlog. Cursors are kept in a stored table rather than in per-key
streaming state, which would route all of a high-volume user's messages through one task.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from msgledger import schemas
from msgledger.operators.cursors import sync_read_by_read
from msgledger.plans.sync import LedgerSync
from msgledger.sources.models import load_labelled_model
from msgledger.sources.store import Store, Table
from msgledger.sources.stored_tables import CURSORS
from msgledger.sources.tables import stream_parquet
from msgledger.streaming.runner import start_foreach_batch

NEW_MESSAGES = Table("new_messages", schemas.INBOX_MESSAGES)


def stream_new_messages(
    spark: SparkSession,
    source_path: str,
    output_path: str,
    progress_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Commit the messages past each user's cursor, together with the updated cursors."""

    def process_batch(batch: DataFrame) -> None:
        store = Store(spark, output_path)
        sync_result = sync_read_by_read(batch, store.read(CURSORS))
        store.commit(
            NEW_MESSAGES.append(sync_result.messages), CURSORS.append(sync_result.moved)
        )

    messages = stream_parquet(spark, source_path, "inbox_messages")
    return start_foreach_batch(messages, progress_path, process_batch, interval)


def stream_sync_to_ledger(
    spark: SparkSession,
    source_path: str,
    model_path: str,
    labels_path: str,
    ledger_path: str,
    cursors_path: str,
    progress_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Run one sync per micro-batch. A replayed batch is behind the cursors and adds no entries."""
    labelled = load_labelled_model(spark, model_path, labels_path)

    def process_batch(batch: DataFrame) -> None:
        LedgerSync(spark, ledger_path, cursors_path).run(
            batch, labelled, sync_read_by_read
        )

    messages = stream_parquet(spark, source_path, "inbox_messages")
    return start_foreach_batch(messages, progress_path, process_batch, interval)
