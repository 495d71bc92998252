"""Exactly-once ingestion of uploads and scoring job output.

Results, receipts and rejected records are written in one commit, and input with a receipt is
skipped. Ingestion is therefore idempotent for reruns, replayed micro-batches and duplicate rows.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from msgledger.functions.money import total
from msgledger.operators.labels import LabelledModel, categorize, is_unlabelled
from msgledger.operators.partitioning import repartition_if_small
from msgledger.plans.ledger import upsert
from msgledger.session import cached
from msgledger.sources.envelopes import (
    parse_uploads,
    rejected_uploads,
    summarize_uploads,
    uploaded_messages,
)
from msgledger.sources.scoring_output import (
    extract_job_records,
    parse_jobs,
    rejected_jobs,
)
from msgledger.sources.store import Change, Store, Table
from msgledger.sources.stored_tables import (
    JOB_RECEIPTS,
    REJECTED_JOBS,
    REJECTED_MESSAGES,
    REJECTED_UPLOADS,
    SENDER_RECEIPTS,
    UPLOAD_RECEIPTS,
)

Handler = Callable[[DataFrame], list[Change]]

UPLOADED_MESSAGES = Table(
    "uploaded_messages",
    "upload_id bigint, pos int, user_id string, ts timestamp, sender string, content string",
)
SCORED_RECORDS = Table(
    "scored_records",
    "job_id bigint, pos int, user_id string, ts timestamp, category string, amount decimal(18,2)",
)


def process_new_uploads(uploads: DataFrame, store: Store, handler: Handler) -> None:
    """Apply ``handler`` to messages from valid, unprocessed uploads and commit the changes."""
    with cached(_parse_new_uploads(uploads, store)) as parsed:
        store.commit(
            *handler(uploaded_messages(parsed)), *_build_upload_audit_changes(parsed)
        )


def process_new_jobs(jobs: DataFrame, store: Store, handler: Handler) -> None:
    """Apply ``handler`` to records from completed, unprocessed jobs and commit the changes.

    A running job gets no receipt, so it is picked up by a later run once it has finished.
    """
    finished = jobs.filter(col("exit_code").isNotNull())
    unprocessed = _parse_unprocessed(finished, parse_jobs, store, JOB_RECEIPTS)
    with cached(_keep_raw_text_if_rejected(unprocessed, "payload")) as parsed:
        store.commit(
            *handler(extract_job_records(parsed)),
            JOB_RECEIPTS.append(parsed),
            REJECTED_JOBS.append(rejected_jobs(parsed)),
        )


def ingest_uploads(uploads: DataFrame, path: str) -> DataFrame:
    """Append messages from valid uploads and return all stored messages."""
    store = Store(uploads.sparkSession, path)
    process_new_uploads(
        uploads, store, lambda messages: [UPLOADED_MESSAGES.append(messages)]
    )
    return store.read(UPLOADED_MESSAGES)


def ingest_jobs(jobs: DataFrame, path: str) -> DataFrame:
    """Append typed records from completed jobs and return all stored records."""
    store = Store(jobs.sparkSession, path)
    process_new_jobs(jobs, store, lambda records: [SCORED_RECORDS.append(records)])
    return store.read(SCORED_RECORDS)


def book_uploads(
    uploads: DataFrame,
    labelled_model: LabelledModel,
    ledger_path: str,
    receipts_path: str | None = None,
) -> None:
    """Categorize and upsert uploaded messages into the ledger, rejecting those with no timestamp.

    If ``receipts_path`` is given, each upload's outcome is written there after the ledger commit.
    Receipts left unwritten by an interrupted run are recovered by the next run.
    """
    ledger = Store(uploads.sparkSession, ledger_path)
    with cached(_parse_new_uploads(uploads, ledger)) as parsed:
        messages = uploaded_messages(parsed)
        has_timestamp = col("ts").isNotNull()
        categorized = categorize(messages.filter(has_timestamp), labelled_model).drop(
            "sender", "content"
        )
        rejected = messages.filter(~has_timestamp).withColumn("reason", lit("no_time"))
        audit_changes = [
            REJECTED_MESSAGES.append(rejected),
            *_build_upload_audit_changes(parsed),
        ]
        if receipts_path is None:
            ledger.commit(upsert(categorized), *audit_changes)
            return
        receipts = Store(ledger.spark, receipts_path)
        _store_receipts(ledger, receipts)
        with cached(categorized):
            ledger.commit(
                upsert(categorized),
                *audit_changes,
                SENDER_RECEIPTS.replace(_build_sender_receipts(parsed, categorized)),
                intake_id=uuid.uuid4().hex,
                previous_intake_id=receipts.notes.get("intake_id"),
            )
        _store_receipts(ledger, receipts)


def book_jobs(jobs: DataFrame, ledger_path: str) -> None:
    """Upsert records from completed scoring jobs into the ledger."""
    process_new_jobs(
        jobs, Store(jobs.sparkSession, ledger_path), lambda records: [upsert(records)]
    )


def _build_sender_receipts(parsed: DataFrame, categorized: DataFrame) -> DataFrame:
    """Build a receipt per upload. Errors name only the invalid part: ``body`` or ``sms_data``."""
    counts = categorized.groupBy("upload_id").agg(
        count("*").alias("n_booked"),
        total().alias("booked_amount"),
        count_if(is_unlabelled()).alias("n_unlabelled"),
    )
    reason = col("reason")
    invalid_field = when(reason == "no_message_list", "sms_data").when(
        reason.isNotNull(), "body"
    )
    return (
        summarize_uploads(parsed)
        .join(counts, "upload_id", "left")
        .fillna(0, counts.columns[1:])
        .withColumns({"reason": invalid_field, "n_set_aside": col("n_untimed")})
    )


def _store_receipts(ledger: Store, receipts: Store) -> None:
    ledger_intake_id = ledger.notes.get("intake_id")
    receipts_intake_id = receipts.notes.get("intake_id")
    if ledger_intake_id == receipts_intake_id:
        return
    if receipts_intake_id != ledger.notes.get("previous_intake_id"):
        raise ValueError("these are not the receipts of this ledger")
    receipts.commit(
        SENDER_RECEIPTS.append(ledger.read(SENDER_RECEIPTS)), intake_id=ledger_intake_id
    )


def _parse_new_uploads(uploads: DataFrame, store: Store) -> DataFrame:
    return _keep_raw_text_if_rejected(
        _parse_unprocessed(uploads, parse_uploads, store, UPLOAD_RECEIPTS), "body"
    )


def _build_upload_audit_changes(parsed: DataFrame) -> list[Change]:
    return [
        UPLOAD_RECEIPTS.append(parsed),
        REJECTED_UPLOADS.append(rejected_uploads(parsed)),
    ]


def _keep_raw_text_if_rejected(parsed: DataFrame, raw_column: str) -> DataFrame:
    return parsed.withColumn(
        raw_column, when(col("reason").isNotNull(), col(raw_column))
    )


def _parse_unprocessed(
    batch: DataFrame,
    parse: Callable[[DataFrame], DataFrame],
    store: Store,
    receipts: Table,
) -> DataFrame:
    """Return parsed rows that have no receipt. The anti join reuses the deduplication shuffle."""
    key = receipts.columns[0]
    parsed = parse(repartition_if_small(batch, key))
    if not store.folders(receipts):
        return parsed
    # IDs mostly increase, so filtering on the batch's range lets Parquet skip nearly all receipts.
    min_id, max_id = batch.agg(F.min(key), F.max(key)).first()
    receipts_in_range = store.read(receipts).filter(col(key).between(min_id, max_id))
    return parsed.join(receipts_in_range, key, "left_anti")
