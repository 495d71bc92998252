"""Parse the JSON arrays of categorized records output by scoring jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    posexplode,
    size,
    struct,
    transform,
    unix_millis,
    when,
)

from msgledger.functions.money import AMOUNT_TYPE, round_to_cents
from msgledger.functions.strict_json import (
    allow_duplicate_keys,
    integer_value,
    is_object_array,
    number_value,
    parse_strict_json,
)
from msgledger.functions.times import (
    from_epoch_ms,
    parse_iso_timestamp,
    parse_local_timestamp,
)

PAYLOAD = "array<struct<timestamp: variant, category: string, amount: variant>>"


def parse_jobs(jobs: DataFrame) -> DataFrame:
    """Deduplicate by job ID and add ``records``, ``status`` and a failure ``reason``.

    A job is STARTED while it has no exit code. It is COMPLETED if the exit code is 0 and its
    payload is a JSON array of objects that all have a valid timestamp, and FAILED otherwise.
    """
    allow_duplicate_keys(jobs.sparkSession)
    is_running = col("exit_code").isNull()
    reason = (
        when(is_running, None)
        .when(col("exit_code") != 0, "exit_code")
        .when(~is_object_array(col("_elements")), "payload")
        .when(exists("records", lambda record: record["ts"].isNull()), "timestamp")
    )
    status = when(is_running, "STARTED").when(col("reason").isNull(), "COMPLETED")
    return (
        jobs.dropDuplicates(["job_id"])
        .withColumn("_elements", parse_strict_json("payload", PAYLOAD))
        .withColumn("records", transform("_elements", _parse_record))
        .withColumn("reason", reason)
        .withColumn("status", status.otherwise("FAILED"))
        .drop("_elements")
    )


def extract_job_records(parsed_df: DataFrame) -> DataFrame:
    """Explode only completed jobs into ``job_id, pos, user_id, ts, category, amount``."""
    # A conditional expression parses each payload once; a separate filter would reparse it.
    records = posexplode(when(col("status") == "COMPLETED", col("records")))
    return parsed_df.select("job_id", "user_id", records).select(
        "job_id", "pos", "user_id", "col.*"
    )


def rejected_jobs(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed jobs that failed."""
    return parsed_df.filter(col("status") == "FAILED")


def summarize_jobs(parsed_df: DataFrame) -> DataFrame:
    """Summarize each job as ``job_id, user_id, status, reason, n_records, duration_ms``."""
    n_records = when(col("status") == "COMPLETED", size("records")).otherwise(0)
    return parsed_df.select(
        "job_id",
        "user_id",
        "status",
        "reason",
        n_records.cast("long").alias("n_records"),
        (unix_millis("ended_at") - unix_millis("started_at")).alias("duration_ms"),
    )


def _parse_record(element: Column) -> Column:
    raw_ts = element["timestamp"]
    text = raw_ts.cast("string")
    ts = coalesce(
        from_epoch_ms(integer_value(raw_ts)),
        parse_iso_timestamp(text),
        parse_local_timestamp(text),
    )
    return struct(
        ts.alias("ts"),
        element["category"].alias("category"),
        round_to_cents(number_value(element["amount"], AMOUNT_TYPE)).alias("amount"),
    )
