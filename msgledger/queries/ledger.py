"""Queries that update the ledger or analyse its full history."""

from pyspark.sql import DataFrame, SparkSession

from msgledger.operators import ledger, sketches, trends
from msgledger.plans.intake import book_jobs
from msgledger.plans.ledger import backfill_missing_entries, read_ledger, rebuild_year
from msgledger.queries.inputs import Inputs, Workspace

REBUILT_YEAR = 2023


def fill_null_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ledger entry's amount in exact cents, replacing null or invalid values with 0."""
    return Inputs(spark, data_dir).entries().select("entry_id", "amount")


def ledger_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the records from all completed scoring jobs and return the updated ledger."""
    workspace = Workspace(spark, data_dir)
    book_jobs(workspace.table("scoring_jobs"), workspace.store_ledger())
    return workspace.stored_ledger()


def compact_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge entries into one row per key, write them partitioned by month and read them back."""
    return read_ledger(spark, Workspace(spark, data_dir).store_ledger())


def rebuild_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild one year with the live model and labels, and return the updated ledger."""
    workspace = Workspace(spark, data_dir)
    cursors = workspace.table("sync_cursors")
    rebuild_year(
        workspace.messages(),
        cursors,
        workspace.live,
        workspace.store_ledger(),
        REBUILT_YEAR,
    )
    return workspace.stored_ledger()


def repair_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill synced messages that have no ledger entry and return the updated ledger."""
    workspace = Workspace(spark, data_dir)
    backfill_missing_entries(
        workspace.messages(),
        workspace.table("sync_cursors"),
        workspace.live,
        workspace.store_ledger(),
    )
    return workspace.stored_ledger()


def category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total amount and entry count per user and category over the whole ledger."""
    return ledger.aggregate_category_totals(Inputs(spark, data_dir).entries())


def monthly_category_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's monthly category totals, with their share and change over time."""
    return trends.monthly_category_trend(Inputs(spark, data_dir).entries())


def trailing_totals_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing week, month and year totals as of each day that has entries."""
    return trends.trailing_totals_history(Inputs(spark, data_dir).entries())


def unusual_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entries exceeding three times the user's category mean over the preceding year."""
    return trends.unusual_entries(Inputs(spark, data_dir).entries())


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals and approximate distinct user counts by month and category, with subtotals."""
    return sketches.estimate_active_users(Inputs(spark, data_dir).entries())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate amount quantiles for each category."""
    return sketches.estimate_amount_quantiles(Inputs(spark, data_dir).entries())
