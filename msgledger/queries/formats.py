"""Queries that read and write CSV files and JSON logs."""

from pyspark.sql import DataFrame, SparkSession

from msgledger.operators.audits import find_duplicate_uploads
from msgledger.plans.intake import ingest_jobs, ingest_uploads
from msgledger.plans.scoring import export_transactions
from msgledger.queries.inputs import Inputs, Workspace
from msgledger.queries.scoring import categorize_messages
from msgledger.sources.csv_files import read_csv, read_message_files, write_csv
from msgledger.sources.envelopes import (
    parse_uploads,
    summarize_uploads,
    uploaded_messages,
)
from msgledger.sources.scoring_output import summarize_jobs, parse_jobs


def scan_csv_multiline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records from all exported CSV files as string columns."""
    return read_message_files(spark, Workspace(spark, data_dir).store_exports())


def export_transactions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the transactions as CSV and read them back."""
    workspace = Workspace(spark, data_dir)
    return export_transactions(workspace.messages(), workspace.path("transactions"))


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all categorized messages as CSV and read them back with the same schema."""
    path = Workspace(spark, data_dir).path("categorized")
    categorized = categorize_messages(spark, data_dir)
    write_csv(categorized, path)
    return read_csv(spark, path, categorized.schema)


def ingest_sync_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid uploads as one row per message. Invalid uploads are quarantined."""
    workspace = Workspace(spark, data_dir)
    return ingest_uploads(workspace.table("sync_uploads"), workspace.path("uploads"))


def upload_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload's user, receipt time, failure reason and count of missing timestamps."""
    uploads = Inputs(spark, data_dir).spread_table("sync_uploads")
    return summarize_uploads(parse_uploads(uploads))


def scan_categorized_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest completed scoring jobs as one row per record. Failed jobs are quarantined in full."""
    workspace = Workspace(spark, data_dir)
    return ingest_jobs(workspace.table("scoring_jobs"), workspace.path("jobs"))


def scoring_job_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of each scoring job: completed, failed or unfinished."""
    return summarize_jobs(
        parse_jobs(Inputs(spark, data_dir).spread_table("scoring_jobs"))
    )


def repeated_upload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages duplicated by upload retries and the resulting overcounted amounts."""
    uploads = Inputs(spark, data_dir).spread_table("sync_uploads")
    return find_duplicate_uploads(uploaded_messages(parse_uploads(uploads)))
