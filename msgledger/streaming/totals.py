"""Running totals, computed by streaming aggregation and upserted into a stored table.

There is no watermark, because a message may be years late and must still count toward its event
date. The state has one row per total. Each batch writes only the totals it updated, and reads use
the latest version of each, so replaying a batch is idempotent.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by
from pyspark.sql.streaming import StreamingQuery

from msgledger.functions.periods import Period
from msgledger.operators.labels import LabelledModel, categorize
from msgledger.operators.prepare import fill_null_amount, normalize_timestamp
from msgledger.operators.summary import compute_period_totals
from msgledger.operators.trends import daily_totals
from msgledger.sources.store import Store, Table
from msgledger.sources.tables import MAX_BATCH_BYTES, stream_parquet
from msgledger.streaming.runner import start_foreach_batch


def keep_latest_per_key(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function that keeps the most recently committed row for each key."""

    def merge(df: DataFrame) -> DataFrame:
        value_cols = df.drop(*keys).columns
        return df.groupBy(*keys).agg(
            *(max_by(name, "version").alias(name) for name in value_cols)
        )

    return merge


USER_TOTALS = Table(
    "user_totals",
    "user_id string, period string, category string, n_entries bigint, total_amount decimal(38,2)",
    merge=keep_latest_per_key("user_id", "period", "category"),
    max_folders=16,
)
DAILY_TOTALS = Table(
    "daily_totals",
    "day date, category string, n_messages bigint, total_amount decimal(38,2), "
    "max_amount decimal(18,2)",
    merge=keep_latest_per_key("day", "category"),
    max_folders=16,
)


def stream_user_summary(
    spark: SparkSession,
    source_path: str,
    periods: Sequence[Period],
    output_path: str,
    progress_path: str,
    interval: str | None = None,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> StreamingQuery:
    """Update each user's category totals for ``periods`` as ledger entries arrive."""
    entries = stream_parquet(spark, source_path, "ledger_entries", max_batch_bytes)
    totals = compute_period_totals(fill_null_amount(entries), periods)
    return _start_upsert_stream(
        totals, USER_TOTALS, output_path, progress_path, interval
    )


def stream_daily_totals(
    spark: SparkSession,
    source_path: str,
    labelled: LabelledModel,
    output_path: str,
    progress_path: str,
    interval: str | None = None,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> StreamingQuery:
    """Update daily transaction totals per category, across all users, as messages arrive."""
    messages = stream_parquet(spark, source_path, "inbox_messages", max_batch_bytes)
    transactions = categorize(
        normalize_timestamp(messages), labelled, transactions_only=True
    )
    return _start_upsert_stream(
        daily_totals(transactions), DAILY_TOTALS, output_path, progress_path, interval
    )


def _start_upsert_stream(
    totals: DataFrame,
    table: Table,
    output_path: str,
    progress_path: str,
    interval: str | None,
) -> StreamingQuery:
    def upsert_batch(updated_totals: DataFrame) -> None:
        Store(totals.sparkSession, output_path).commit(table.append(updated_totals))

    return start_foreach_batch(totals, progress_path, upsert_batch, interval)
