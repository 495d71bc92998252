"""Jobs that score or export messages without accessing the ledger."""

from pyspark.sql import DataFrame, SparkSession

from msgledger.functions.times import UTC
from msgledger.operators.labels import categorize, project_results
from msgledger.operators.prepare import filter_transactions, normalize_timestamp
from msgledger.sources.csv_files import (
    KEEP_EMPTY_STRING_OPTIONS,
    publish_csv,
    read_csv,
    read_message_files,
    write_csv,
)
from msgledger.sources.models import load_labelled_model


def categorize_files(
    spark: SparkSession,
    messages_path: str,
    model_path: str,
    labels_path: str,
    output_path: str | None = None,
    zone: str = UTC,
    transactions_only: bool = False,
) -> DataFrame:
    """Extract an amount and assign a category for each record in a CSV directory.

    If ``output_path`` is set, the results are also written there as CSV.
    """
    labelled_model = load_labelled_model(spark, model_path, labels_path)
    # Each file is parsed by a single task regardless of size, so rebalance to parallelize the
    # more expensive scoring step.
    records = read_message_files(spark, messages_path).hint("rebalance")
    normalized = normalize_timestamp(records, "time_text", zone)
    results = project_results(
        categorize(normalized, labelled_model, transactions_only), "file_id"
    )
    if output_path is None:
        return results
    write_csv(results, output_path)
    return read_csv(spark, output_path, results.schema, **KEEP_EMPTY_STRING_OPTIONS)


def export_transactions(
    messages: DataFrame, path: str, overwrite: bool = False
) -> DataFrame:
    """Export the transactions as CSV and return a DataFrame read from the exported files."""
    transactions = filter_transactions(messages).drop("seen_at")
    output_dir = publish_csv(transactions, path, overwrite)
    return read_csv(messages.sparkSession, output_dir, transactions.schema)
