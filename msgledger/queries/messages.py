"""Queries that clean, filter and inspect raw messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from msgledger.functions import money
from msgledger.functions.text import is_transaction
from msgledger.operators import audits, prepare, sketches, trends
from msgledger.queries.inputs import PHONE_ZONE, Inputs
from msgledger.sources.csv_files import parse_message_files


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column before and after cleaning, to check data quality before training."""
    inbox = Inputs(spark, data_dir).table("inbox_messages")
    cleaned = prepare.filter_transactions(inbox).withColumn(
        "amount", money.extract_amount()
    )
    return prepare.profile_nulls(inbox, cleaned)


def fill_null_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's content, replacing nulls with empty strings."""
    inbox = Inputs(spark, data_dir).table("inbox_messages")
    return prepare.fill_null_content(inbox).select("msg_id", "content")


def filter_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages that contain a lowercase transaction keyword."""
    inbox = Inputs(spark, data_dir).table("inbox_messages")
    return prepare.filter_transactions(inbox).drop("seen_at")


def filter_transactions_any_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return case-insensitive keyword matches, flagging those that pass the default filter."""
    inbox = Inputs(spark, data_dir).table("inbox_messages")
    return prepare.filter_transactions(inbox, ignore_case=True).select(
        "msg_id", "user_id", "sender", "content", is_transaction().alias("exact_case")
    )


def extract_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each message's amount using the basic grammar."""
    inbox = Inputs(spark, data_dir).table("inbox_messages")
    return inbox.select("msg_id", money.extract_amount().alias("amount"))


def extract_amount_grouped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract amounts using the grouped grammar and flag mismatches with the basic grammar."""
    inbox = Inputs(spark, data_dir).messages()
    return inbox.withColumn("amount", money.extract_amount(grammar="grouped")).select(
        "msg_id", "amount", (col("amount") != money.extract_amount()).alias("differs")
    )


def normalize_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union phone messages and exported records after normalizing their timestamps."""
    inputs = Inputs(spark, data_dir)
    phone_messages = prepare.normalize_timestamp(inputs.table("inbox_messages"))
    records = parse_message_files(inputs.spread_table("message_files"))
    file_messages = prepare.normalize_timestamp(records, "time_text", PHONE_ZONE)
    return prepare.union_with_source(
        "source",
        {
            "phone": phone_messages.select(
                col("msg_id").alias("source_id"), "ts", "sender"
            ),
            "file": file_messages.select(
                col("file_id").alias("source_id"), "ts", "sender"
            ),
        },
    )


def order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each user's messages from oldest to newest."""
    inbox = Inputs(spark, data_dir).table("inbox_messages")
    return prepare.order_messages(inbox.select("msg_id", "user_id", "ts_ms"))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5 oldest rows of the training input and the 20 oldest of the scoring input."""
    inbox = Inputs(spark, data_dir).table("inbox_messages")
    stages = {
        "training": (prepare.filter_transactions(inbox), 5),
        "scoring": (inbox, 20),
    }
    amount = money.extract_amount().alias("amount")
    preview = prepare.preview_rows(stages)
    return preview.select(
        "stage", "seq", "msg_id", "ts_ms", "sender", "content", amount
    )


def sender_extraction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count keyword filter and amount extraction errors per sender."""
    return audits.audit_extraction_by_sender(Inputs(spark, data_dir).messages())


def recurring_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments recurring for 3+ consecutive months, such as instalments and subscriptions."""
    return trends.recurring_payments(Inputs(spark, data_dir).transactions())


def monthly_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's monthly inflow, outflow and running balance."""
    return trends.monthly_cash_flow(Inputs(spark, data_dir).transactions())


def approx_frequent_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which senders account for at least 1% of each month's messages."""
    return sketches.find_frequent_senders(
        Inputs(spark, data_dir).table("inbox_messages")
    )
