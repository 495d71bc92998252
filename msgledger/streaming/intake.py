"""Streaming ingestion of uploads and scoring output. Late data is never dropped."""

from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    timestamp_millis,
    unix_millis,
)
from pyspark.sql.streaming import StreamingQuery

from msgledger.functions.times import utc_month_start
from msgledger.operators.audits import MESSAGE_KEY
from msgledger.operators.labels import LabelledModel, categorize
from msgledger.operators.partitioning import lookup_join
from msgledger.plans.intake import book_jobs, book_uploads, process_new_uploads
from msgledger.sources.store import Change, Store, Table
from msgledger.sources.tables import MAX_BATCH_BYTES, stream_parquet
from msgledger.streaming.runner import start_foreach_batch

CATEGORIZED_MESSAGES = Table(
    "categorized_messages",
    "upload_id bigint, pos int, user_id string, ts timestamp, amount decimal(18,2), cluster int, "
    "category string",
)
MESSAGE_ARCHIVE = Table(
    "message_archive",
    "user_id string, ts timestamp, sender string, content string, month date",
    partition="month",
    order=("ts",),
)

MAX_BROADCAST_TIMESTAMPS = 1_000_000
MAX_PUSHDOWN_RANGES = 100


def stream_categorize(
    spark: SparkSession,
    source_path: str,
    labelled: LabelledModel,
    output_path: str,
    progress_path: str,
    interval: str | None = None,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> StreamingQuery:
    """Categorize messages from incoming uploads and append them to a stored table."""

    def append_categorized(messages: DataFrame) -> list[Change]:
        return [CATEGORIZED_MESSAGES.append(categorize(messages, labelled))]

    def process_batch(batch: DataFrame) -> None:
        process_new_uploads(batch, Store(spark, output_path), append_categorized)

    uploads = stream_parquet(spark, source_path, "sync_uploads", max_batch_bytes)
    return start_foreach_batch(uploads, progress_path, process_batch, interval)


def stream_distinct_messages(
    spark: SparkSession,
    source_path: str,
    archive_path: str,
    progress_path: str,
    interval: str | None = None,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> StreamingQuery:
    """Archive uploaded messages, dropping duplicates no matter how late they arrive.

    Messages are deduplicated against the archive itself, so there is no streaming state that could
    exhaust executor memory.
    """

    def append_new(messages: DataFrame) -> list[Change]:
        return [
            MESSAGE_ARCHIVE.append(
                deduplicate_against_archive(messages, Store(spark, archive_path))
            )
        ]

    def process_batch(batch: DataFrame) -> None:
        process_new_uploads(batch, Store(spark, archive_path), append_new)

    uploads = stream_parquet(spark, source_path, "sync_uploads", max_batch_bytes)
    return start_foreach_batch(uploads, progress_path, process_batch, interval)


def stream_uploads_to_ledger(
    spark: SparkSession,
    source_path: str,
    labelled: LabelledModel,
    ledger_path: str,
    progress_path: str,
    interval: str | None = None,
    max_batch_bytes: int = MAX_BATCH_BYTES,
    receipts_path: str | None = None,
) -> StreamingQuery:
    """Upsert uploaded messages into the ledger, optionally writing a receipt for each upload."""
    uploads = stream_parquet(spark, source_path, "sync_uploads", max_batch_bytes)

    def process_batch(batch: DataFrame) -> None:
        book_uploads(batch, labelled, ledger_path, receipts_path)

    return start_foreach_batch(uploads, progress_path, process_batch, interval)


def stream_ledger(
    spark: SparkSession,
    source_path: str,
    ledger_path: str,
    progress_path: str,
    interval: str | None = None,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> StreamingQuery:
    """Upsert records from incoming scoring jobs into the ledger."""
    jobs = stream_parquet(spark, source_path, "scoring_jobs", max_batch_bytes)
    return start_foreach_batch(
        jobs, progress_path, partial(book_jobs, ledger_path=ledger_path), interval
    )


def deduplicate_against_archive(messages: DataFrame, archive: Store) -> DataFrame:
    """Return the distinct messages that are not already in the archive.

    The archive scan is pruned to the batch's month partitions and, for up to
    ``MAX_PUSHDOWN_RANGES`` months, to its timestamp range in each. For small batches, a broadcast
    semi join also limits the shuffle to archived rows with matching timestamps.
    """
    incoming = messages.select(*MESSAGE_KEY, utc_month_start("ts").alias("month"))
    ts, ts_ms = col("ts"), unix_millis("ts")
    month_stats = (
        incoming.groupBy(col("month").cast("string").alias("name"))
        .agg(
            count("*").alias("n"),
            F.min(ts_ms).alias("first"),
            F.max(ts_ms).alias("last"),
        )
        .collect()
    )
    archived = archive.read(MESSAGE_ARCHIVE, {month.name for month in month_stats})
    if len(month_stats) <= MAX_PUSHDOWN_RANGES:
        range_filters = (
            ts.between(
                *(timestamp_millis(lit(bound)) for bound in (month.first, month.last))
            )
            for month in month_stats
            if month.name
        )
        archived = archived.filter(reduce(or_, range_filters, ts.isNull()))
    if sum(month.n for month in month_stats) <= MAX_BROADCAST_TIMESTAMPS:
        archived = lookup_join(
            archived, broadcast(incoming.select("ts")), ["ts"], "left_semi"
        )
    return lookup_join(incoming.distinct(), archived, MESSAGE_KEY, "left_anti")
