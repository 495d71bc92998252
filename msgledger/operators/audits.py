"""Audits that detect missing, duplicated and misparsed transactions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    unix_millis,
    when,
)

from msgledger.functions.money import TOTAL_TYPE, extract_amount, total
from msgledger.functions.text import is_transaction
from msgledger.operators.cursors import with_cursor, with_read_cursor

MESSAGE_KEY = ("user_id", "ts", "sender", "content")


def get_sync_status(entries: DataFrame, cursors: DataFrame) -> DataFrame:
    """Return ``user_id, cursor_ms, n_entries, total_amount`` per user with an entry or a cursor."""
    return (
        entries.unionByName(cursors, allowMissingColumns=True)
        .filter(col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            coalesce(F.max("cursor_ms"), lit(0)).alias("cursor_ms"),
            count("amount").alias("n_entries"),
            total().alias("total_amount"),
        )
    )


def reconcile_ledger(
    messages: DataFrame, cursors: DataFrame, entries: DataFrame
) -> DataFrame:
    """Per user, count synced messages without an entry, and entries orphaned or past the cursor.

    Both sides are unioned and aggregated per user and millisecond, so duplicates cannot fan out.
    """
    from_inbox = messages.select(
        "user_id",
        "ts_ms",
        extract_amount().alias("amount"),
        lit(True).alias("is_message"),
    )
    from_ledger = entries.select(
        "user_id", unix_millis("ts").alias("ts_ms"), lit(False).alias("is_message")
    )
    per_timestamp = (
        from_inbox.unionByName(from_ledger, allowMissingColumns=True)
        .filter(col("user_id").isNotNull())
        .groupBy("user_id", "ts_ms")
        .agg(
            count_if("is_message").alias("messages"),
            count_if(~col("is_message")).alias("entries"),
            total().alias("amount"),
        )
    )

    def sum_if(col_name: str, condition: Column) -> Column:
        return F.sum(when(condition, col(col_name)).otherwise(0))

    is_synced = col("ts_ms").between(1, col("cursor_ms"))
    is_missing = is_synced & (col("entries") == 0)
    return (
        with_cursor(per_timestamp, cursors)
        .groupBy("user_id")
        .agg(
            sum_if("messages", is_synced).alias("n_synced"),
            sum_if("messages", is_missing).alias("n_missing"),
            total(when(is_missing, col("amount"))).alias("missing_amount"),
            F.sum("entries").alias("n_entries"),
            sum_if("entries", col("messages") == 0).alias("n_orphaned"),
            sum_if("entries", col("ts_ms") > col("cursor_ms")).alias("n_ahead"),
        )
    )


def find_late_messages(messages: DataFrame) -> DataFrame:
    """Return late messages that the cursor permanently skips because a newer one was read first."""
    return (
        with_read_cursor(messages.withColumn("amount", extract_amount()))
        .filter("ts_ms <= cursor_ms")
        .withColumn("behind_ms", col("cursor_ms") - col("ts_ms"))
        .select("msg_id", "user_id", "ts_ms", "cursor_ms", "behind_ms", "amount")
    )


def find_duplicate_uploads(uploaded: DataFrame) -> DataFrame:
    """Return messages that appear in multiple uploads, with the amount their duplicates add."""
    counts_per_upload = (
        uploaded.filter(col("ts").isNotNull())
        .groupBy(*MESSAGE_KEY, "received_at", "upload_id")
        .count()
    )
    extra_copies = col("copies") - col("first.count")
    return (
        counts_per_upload.groupBy(*MESSAGE_KEY)
        .agg(
            count("*").alias("n_uploads"),
            F.sum("count").alias("copies"),
            F.min(struct("received_at", "upload_id", "count")).alias("first"),
        )
        .filter("n_uploads > 1")
        .select(
            *MESSAGE_KEY,
            "n_uploads",
            col("first.upload_id").alias("first_upload_id"),
            extra_copies.alias("extra_copies"),
            (extra_copies * extract_amount()).cast(TOTAL_TYPE).alias("extra_amount"),
        )
    )


def audit_extraction_by_sender(messages: DataFrame) -> DataFrame:
    """Per sender, count messages the keyword filter or basic amount grammar misses or misparses."""
    parsed = messages.select(
        "sender",
        is_transaction().alias("kept"),
        is_transaction(ignore_case=True).alias("kept_in_any_case"),
        extract_amount().alias("basic"),
        extract_amount(grammar="grouped").alias("grouped"),
    )
    has_keyword = col("kept")
    basic_amount = col("basic")
    grouped_amount = col("grouped")
    return parsed.groupBy("sender").agg(
        count("*").alias("n_messages"),
        count_if(has_keyword).alias("n_transactions"),
        count_if(~has_keyword & col("kept_in_any_case")).alias("n_case_missed"),
        count_if(has_keyword & (basic_amount == 0)).alias("n_no_amount"),
        count_if(~has_keyword & (basic_amount > 0)).alias("n_no_keyword"),
        count_if(has_keyword & (basic_amount != grouped_amount)).alias("n_misread"),
        total(when(has_keyword, grouped_amount - basic_amount)).alias("amount_gap"),
    )
