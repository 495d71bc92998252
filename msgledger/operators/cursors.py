"""Sync cursors: each user's latest synced message time in epoch milliseconds, initially 0.

A *read* is the set of messages from one inbox poll: those with the same user and ``seen_at``.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    floor,
    greatest,
    lit,
    shiftright,
    unix_micros,
    unix_millis,
)

from msgledger.functions.times import HOUR_MS
from msgledger.operators.partitioning import lookup_join, salted_lookup_join
from msgledger.session import materialize

READ_KEY = ("user_id", "seen_at")


@dataclass(frozen=True, eq=False)
class SyncBatch:
    """The messages accepted by a sync, and the cursors that it created or advanced."""

    messages: DataFrame
    moved: DataFrame


def sync_at_once(messages: DataFrame, cursors: DataFrame) -> SyncBatch:
    """Sync every message newer than its user's stored cursor."""
    return SyncBatch(
        read_new_messages(messages, cursors), get_advanced_cursors(messages, cursors)
    )


def sync_read_by_read(messages: DataFrame, cursors: DataFrame) -> SyncBatch:
    """Sync messages newer than their user's cursor, advancing the cursor after each read.

    The result does not depend on how successive reads are grouped into batches. A message at or
    before its stored cursor cannot be accepted or advance the cursor, so it is filtered out first.
    The rest are scanned twice: once for per-read timestamps and once to select the messages.
    """
    unsynced = (
        salted_lookup_join(
            messages, cursors.select("user_id", "cursor_ms"), "user_id", "ts_ms"
        )
        .filter("cursor_ms IS NULL OR ts_ms > cursor_ms")
        .fillna(0, "cursor_ms")
    )
    read_chunks = materialize(_aggregate_read_chunks(unsynced))
    accepted = (
        _with_chunk_cursor(unsynced, read_chunks)
        .filter("ts_ms > cursor_ms")
        .drop("cursor_ms")
    )
    advanced_cursors = read_chunks.withColumn(
        "cursor_ms", greatest("cursor_ms", "newest")
    )
    return SyncBatch(accepted, furthest_cursors(advanced_cursors))


def with_cursor(
    df: DataFrame, cursors: DataFrame, salt: str | None = "ts_ms"
) -> DataFrame:
    """Add the user's stored ``cursor_ms``. Salting is unnecessary with few rows per user."""
    joined = salted_lookup_join(
        df, cursors.select("user_id", "cursor_ms"), "user_id", salt
    )
    return joined.withColumn("cursor_ms", coalesce("cursor_ms", lit(0)))


def read_new_messages(messages: DataFrame, cursors: DataFrame) -> DataFrame:
    """Return the messages strictly after their user's stored cursor."""
    return with_cursor(messages, cursors).filter("ts_ms > cursor_ms").drop("cursor_ms")


def filter_synced_messages(messages: DataFrame, cursors: DataFrame) -> DataFrame:
    """Return the messages at or before their user's stored cursor."""
    return with_cursor(messages, cursors).filter("ts_ms <= cursor_ms").drop("cursor_ms")


def get_advanced_cursors(messages: DataFrame, cursors: DataFrame) -> DataFrame:
    """Return the cursors created or advanced by syncing all of ``messages``."""
    latest_per_user = messages.groupBy("user_id").agg(F.max("ts_ms").alias("newest"))
    new_cursor = greatest("newest", coalesce("cursor_ms", lit(0)))
    return (
        salted_lookup_join(latest_per_user, cursors, "user_id", salt=None)
        .filter("cursor_ms IS NULL OR newest > cursor_ms")
        .select("user_id", new_cursor.alias("cursor_ms"))
    )


def furthest_cursors(cursors: DataFrame) -> DataFrame:
    """Return the maximum cursor per user, so that a cursor never moves backwards."""
    return cursors.groupBy("user_id").agg(F.max("cursor_ms").alias("cursor_ms"))


def summarize_cursor_changes(messages: DataFrame, cursors: DataFrame) -> DataFrame:
    """Return ``user_id, old_cursor_ms, cursor_ms, n_new`` for every user in either table."""
    message_times = with_cursor(messages.select("user_id", "ts_ms"), cursors)
    return (
        message_times.unionByName(cursors, allowMissingColumns=True)
        .withColumnRenamed("cursor_ms", "old_cursor_ms")
        .groupBy("user_id", "old_cursor_ms")
        .agg(
            F.max(greatest("ts_ms", "old_cursor_ms")).alias("cursor_ms"),
            count_if(col("ts_ms") > col("old_cursor_ms")).alias("n_new"),
        )
    )


def compute_cursors_before_reads(reads: DataFrame) -> DataFrame:
    """Replace the stored ``cursor_ms`` with its value before each read, assuming all reads synced.

    ``reads`` has one or more rows per read, each with its latest timestamp in ``newest``. The
    running maximum is computed within each hour and then across hours. Both windows are bounded
    by elapsed time, regardless of how many messages a user has.
    """

    def preceding_max(*keys: str, order: Column) -> Column:
        window = Window.partitionBy(*keys).orderBy(order)
        return F.max("newest").over(window.rangeBetween(Window.unboundedPreceding, -1))

    bucketed = reads.withColumn("hour", floor(unix_millis("seen_at") / HOUR_MS))
    hourly = bucketed.groupBy("user_id", "hour", "cursor_ms").agg(
        F.max("newest").alias("newest")
    )
    # Each hour starts with a sentinel row that has a null seen_at and holds the initial cursor.
    hour_start_cursor = greatest(
        "cursor_ms", preceding_max("user_id", order=col("hour"))
    )
    sentinel_rows = hourly.select("user_id", "hour", hour_start_cursor.alias("newest"))
    return (
        bucketed.unionByName(sentinel_rows, allowMissingColumns=True)
        .withColumn(
            "cursor_ms", preceding_max("user_id", "hour", order=unix_micros("seen_at"))
        )
        .filter(col("seen_at").isNotNull())
        .drop("hour", "newest")
    )


def with_read_cursor(messages: DataFrame) -> DataFrame:
    """Add ``cursor_ms`` as of just before the message's read, with all cursors starting at 0."""
    initialized = messages.withColumn("cursor_ms", lit(0))
    return _with_chunk_cursor(initialized, _aggregate_read_chunks(initialized))


def _piece() -> Column:
    """Return a join salt that splits each read into up to 1,024 chunks.

    This limits skew from a first read, which contains a user's whole history. Contiguous ID ranges
    share a chunk, so a typical read is not split.
    """
    return F.hash(shiftright("msg_id", 12)).bitwiseAND(1023).alias("_piece")


def _aggregate_read_chunks(messages: DataFrame) -> DataFrame:
    return messages.groupBy(*READ_KEY, "cursor_ms", _piece()).agg(
        F.max("ts_ms").alias("newest")
    )


def _with_chunk_cursor(messages: DataFrame, chunks: DataFrame) -> DataFrame:
    salted = messages.drop("cursor_ms").select("*", _piece())
    return lookup_join(
        salted, compute_cursors_before_reads(chunks), [*READ_KEY, "_piece"]
    ).drop("_piece")
