"""Cleaning, filtering and profiling of raw messages."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    inline,
    lit,
    row_number,
    struct,
    timestamp_millis,
)
from pyspark.sql.types import IntegralType, StringType

from msgledger.functions.money import round_to_cents
from msgledger.functions.text import TRANSACTION_KEYWORDS, is_transaction
from msgledger.functions.times import UTC, parse_local_timestamp
from msgledger.operators.partitioning import add_group_row_number

OLDEST_FIRST = ("ts_ms", "msg_id")


def fill_null_content(messages: DataFrame) -> DataFrame:
    """Replace null ``content`` with an empty string."""
    return messages.withColumn("content", coalesce("content", lit("")))


def fill_null_amount(df: DataFrame) -> DataFrame:
    """Round ``amount`` to exact cents, replacing null or invalid values with 0."""
    return df.withColumn("amount", round_to_cents("amount"))


def filter_transactions(
    messages: DataFrame,
    keywords: tuple[str, ...] = TRANSACTION_KEYWORDS,
    ignore_case: bool = False,
) -> DataFrame:
    """Return the messages whose content contains any of the ``keywords``."""
    return messages.filter(is_transaction("content", keywords, ignore_case))


def normalize_timestamp(
    messages: DataFrame, column: str = "ts_ms", zone: str = UTC
) -> DataFrame:
    """Add a ``ts`` timestamp from epoch milliseconds or a local time string in ``zone``."""
    data_type = messages.schema[column].dataType
    if isinstance(data_type, IntegralType):
        return messages.withColumn("ts", timestamp_millis(column))
    if isinstance(data_type, StringType):
        return messages.withColumn("ts", parse_local_timestamp(column, zone))
    raise TypeError(
        f"{column} is {data_type.simpleString()}; expected milliseconds or text"
    )


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute ``column_name, n_rows, n_nulls`` for each column in a single pass."""
    counts = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("n_rows"),
            (count("*") - count(name)).alias("n_nulls"),
        )
        for name in columns or df.columns
    ]
    return df.agg(array(*counts).alias("counts")).select(inline("counts"))


def union_with_source(column: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union ``tables``, tagging each row with its source name in a leading ``column``."""
    tagged = (df.select(lit(name).alias(column), "*") for name, df in tables.items())
    return reduce(DataFrame.unionByName, tagged)


def profile_nulls(messages: DataFrame, transactions: DataFrame) -> DataFrame:
    """Count nulls in every raw column and in the cleaned columns used for training."""
    clean_profile = null_profile(transactions, ["sender", "content", "amount"])
    return union_with_source(
        "stage", {"raw": null_profile(messages), "clean": clean_profile}
    )


def order_messages(messages: DataFrame) -> DataFrame:
    """Add ``seq``, a per-user row number ordered from oldest to newest."""
    return add_group_row_number(messages, ["user_id"], OLDEST_FIRST, "seq")


def preview_rows(stages: Mapping[str, tuple[DataFrame, int]]) -> DataFrame:
    """Return each stage's oldest messages. ``stages`` maps names to ``(messages, limit)``."""
    previews = {
        name: df.orderBy(*OLDEST_FIRST).limit(n) for name, (df, n) in stages.items()
    }
    seq = row_number().over(Window.partitionBy("stage").orderBy(*OLDEST_FIRST))
    return union_with_source("stage", previews).withColumn("seq", seq)
