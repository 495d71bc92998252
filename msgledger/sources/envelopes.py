"""Parse and build sync envelopes, the JSON payloads in which phones upload their messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    unix_millis,
    when,
)

from msgledger.functions.strict_json import (
    allow_duplicate_keys,
    integer_value,
    is_object_array,
    parse_strict_json,
)
from msgledger.functions.times import from_epoch_ms
from msgledger.operators.cursors import (
    READ_KEY,
    compute_cursors_before_reads,
    read_new_messages,
    sync_read_by_read,
    with_cursor,
)
from msgledger.operators.partitioning import add_group_row_number
from msgledger.operators.prepare import OLDEST_FIRST

# The timestamp is a variant so that a type mismatch invalidates only that value, not the upload.
ENVELOPE = (
    "struct<userId: string, "
    "smsData: array<struct<sender: string, timestamp: variant, content: string>>>"
)

_WRITE_OPTIONS = {"ignoreNullFields": "false"}


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Deduplicate by upload ID and add ``user_id``, ``messages``, ``status`` and ``reason``.

    An upload is valid if its body is a JSON object whose ``smsData`` is an array of objects.
    Invalid uploads have null ``messages``, and a ``user_id`` only if the body is a JSON object.
    """
    allow_duplicate_keys(uploads.sparkSession)
    envelope = col("_envelope")
    elements = col("_envelope.smsData")
    # Only bodies that fail to parse as an envelope are reparsed, to recover the user ID.
    user_only = parse_strict_json("body", "struct<userId: string>")
    header = when(envelope.isNull(), user_only).otherwise(
        envelope.dropFields("smsData")
    )
    reason = (
        when(col("body").isNull(), "missing_body")
        .when(col("_head").isNull(), "malformed_body")
        .when(col("messages").isNull(), "no_message_list")
    )

    def parse_message(element: Column) -> Column:
        return struct(
            from_epoch_ms(integer_value(element["timestamp"])).alias("ts"),
            element["sender"].alias("sender"),
            element["content"].alias("content"),
        )

    messages = when(is_object_array(elements), transform(elements, parse_message))
    return (
        uploads.dropDuplicates(["upload_id"])
        .withColumn("_envelope", parse_strict_json("body", ENVELOPE))
        .withColumns({"_head": header, "messages": messages})
        .withColumns({"user_id": col("_head.userId"), "reason": reason})
        .withColumn(
            "status", when(col("reason").isNull(), "COMPLETED").otherwise("FAILED")
        )
        .drop("_envelope", "_head")
    )


def uploaded_messages(parsed_df: DataFrame) -> DataFrame:
    """Explode valid uploads into ``upload_id, received_at, user_id, pos, ts, sender, content``."""
    # Without the coalesce, Spark would infer a filter and reparse each body to apply it.
    elements = posexplode(coalesce("messages", array()))
    keys = ("upload_id", "received_at", "user_id")
    return parsed_df.select(*keys, elements).select(*keys, "pos", "col.*")


def rejected_uploads(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed uploads that failed validation."""
    return parsed_df.filter(col("reason").isNotNull())


def summarize_uploads(parsed_df: DataFrame) -> DataFrame:
    """Return each upload's user, time, status and reason, with ``n_messages`` and ``n_untimed``."""
    missing_ts = F.filter("messages", lambda message: message["ts"].isNull())
    counts = (
        when(col("reason").isNull(), size(array_col))
        .otherwise(0)
        .cast("long")
        .alias(name)
        for name, array_col in {
            "n_messages": "messages",
            "n_untimed": missing_ts,
        }.items()
    )
    return parsed_df.select(
        "upload_id", "user_id", "received_at", "status", "reason", *counts
    )


def pack_envelopes(messages: DataFrame, cursors: DataFrame) -> DataFrame:
    """Build one envelope per read: ``user_id, seen_at, n_messages, first_ms, cursor_ms, envelope``.

    Each envelope contains all new messages from one inbox read. Use ``pack_envelope_parts`` if a
    read may be too large for a single request.
    """
    is_new = col("ts_ms") > col("cursor_ms")
    reads = messages.groupBy(*READ_KEY).agg(F.max("ts_ms").alias("newest"))
    prior_cursors = compute_cursors_before_reads(
        with_cursor(reads, cursors, salt="seen_at")
    )
    # Each read is aggregated into one row anyway, so the join and groupBy share a single shuffle.
    return (
        read_new_messages(messages, cursors)
        .join(prior_cursors, list(READ_KEY), "right")
        .groupBy(*READ_KEY)
        .agg(
            count_if(is_new).alias("n_messages"),
            F.min(when(is_new, col("ts_ms"))).alias("first_ms"),
            F.max(greatest("ts_ms", "cursor_ms")).alias("cursor_ms"),
            _envelope(is_new),
        )
    )


def pack_envelope_parts(
    messages: DataFrame, cursors: DataFrame, part_size: int
) -> DataFrame:
    """Split each read's new messages, oldest first, into envelopes of at most ``part_size``."""
    new_messages = sync_read_by_read(messages, cursors).messages
    numbered = add_group_row_number(new_messages, READ_KEY, OLDEST_FIRST, "seq")
    return numbered.groupBy(*READ_KEY, ceil(col("seq") / part_size).alias("part")).agg(
        count("*").alias("n_messages"),
        F.min("ts_ms").alias("first_ms"),
        F.max("ts_ms").alias("last_ms"),
        _envelope(lit(True)),
    )


def write_envelopes(envelopes: DataFrame, path: str) -> None:
    """Write a new folder of JSON files with one envelope per line."""
    envelopes.select("envelope.*").write.options(**_WRITE_OPTIONS).json(path)


def serialize_envelopes(envelopes: DataFrame) -> DataFrame:
    """Replace the ``envelope`` struct with a JSON string column named ``body``."""
    return envelopes.withColumn("body", to_json("envelope", _WRITE_OPTIONS)).drop(
        "envelope"
    )


def _envelope(condition: Column) -> Column:
    """Aggregate a group's messages that match ``condition`` into an envelope struct."""
    messages = collect_list(when(condition, struct(*OLDEST_FIRST, "sender", "content")))
    elements = transform(
        sort_array(messages),
        lambda message: struct(
            message["sender"].alias("sender"),
            message["ts_ms"].alias("timestamp"),
            message["content"].alias("content"),
        ),
    )
    return struct(
        col("user_id").alias("userId"),
        elements.alias("smsData"),
        unix_millis("seen_at").alias("lastTimestamp"),
    ).alias("envelope")
