"""The ledger: one amount per user, millisecond timestamp and category."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from msgledger.functions.money import TOTAL_TYPE, total
from msgledger.functions.periods import Period
from msgledger.functions.times import truncate_to_ms, utc_month_start
from msgledger.operators.partitioning import salted_lookup_join

LEDGER_KEY = ("user_id", "ts", "category")


def to_ledger_entries(transactions: DataFrame) -> DataFrame:
    """Convert rows with a ledger key and an exact amount to the ledger schema."""
    return transactions.select(
        "user_id",
        truncate_to_ms("ts").alias("ts"),
        "category",
        col("amount").cast(TOTAL_TYPE),
        lit(1).cast("long").alias("n_merged"),
        utc_month_start("ts").alias("month"),
    )


def merge_entries(entries: DataFrame) -> DataFrame:
    """Sum entries by ledger key. Also group by ``month`` so its filters push down to the scan."""
    merged = entries.groupBy(*LEDGER_KEY, "month").agg(
        total().alias("amount"), F.sum("n_merged").alias("n_merged")
    )
    return merged.select(*LEDGER_KEY, "amount", "n_merged", "month")


def filter_period(
    entries: DataFrame, period: Period, users: DataFrame | None = None
) -> DataFrame:
    """Return entries in ``period`` with a non-null user ID, optionally limited to ``users``."""
    entries = entries.filter(col("user_id").isNotNull() & period.holds("ts"))
    if "month" in entries.columns:
        # Filter on month for partition pruning; Spark cannot derive this from the ts filter.
        entries = entries.filter(
            col("month").between(period.first_month, period.last_month)
        )
    if users is None:
        return entries
    return salted_lookup_join(
        entries, users.select("user_id").distinct(), "user_id", "ts", "left_semi"
    )


def aggregate_category_totals(entries: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute ``total_amount`` and ``n_entries`` per user, category and any ``extra_keys``."""
    return entries.groupBy("user_id", *extra_keys, "category").agg(
        total().alias("total_amount"), count("*").alias("n_entries")
    )


def aggregate_message_totals(categorized: DataFrame) -> DataFrame:
    """Compute category totals directly from messages, with the resulting ledger entry count."""
    return (
        merge_entries(to_ledger_entries(categorized))
        .groupBy("user_id", "category")
        .agg(
            F.sum("n_merged").alias("n_messages"),
            count("*").alias("n_entries"),
            total().alias("total_amount"),
        )
    )
