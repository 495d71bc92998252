"""Queries that build users' spending summaries and return the underlying entries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_add, lit, to_json

from msgledger.functions import money
from msgledger.functions.periods import PERIODS, Period
from msgledger.functions.times import start_of_day
from msgledger.operators import summary, trends
from msgledger.operators.ledger import filter_period
from msgledger.plans.reporting import report, report_summary
from msgledger.queries.inputs import PHONE_ZONE, REPORT_DAY, Inputs, Workspace


def timeframe_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each summary request to a timestamp range using the phones' time zone."""
    requests = Inputs(spark, data_dir).table("summary_requests")
    resolved = summary.resolve_timeframes(requests, PHONE_ZONE)
    return resolved.select("request_id", "valid", "period", "start_ts", "end_ts")


def filter_user_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trailing month's entries for users who have requested a summary."""
    inputs = Inputs(spark, data_dir)
    month = Period.trailing("month", REPORT_DAY)
    return filter_period(inputs.entries(), month, inputs.table("summary_requests"))


def user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's entry count and category totals for the trailing week, month and year."""
    return _build_summaries(spark, data_dir, *PERIODS).drop("total_amount")


def stored_ledger_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's trailing month (phone time zone) from the stored, merged ledger."""
    ledger_path = Workspace(spark, data_dir).store_ledger()
    return report_summary(spark, ledger_path, "month", REPORT_DAY, PHONE_ZONE)


def summary_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's entry count for the trailing year, or 0 if there are no entries."""
    return _build_summaries(spark, data_dir, "year").select("user_id", "total_sms")


def category_amount_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's trailing-year totals as a JSON object keyed by category."""
    amounts = to_json(summary.category_amount_map()).alias("category_amounts")
    return _build_summaries(spark, data_dir, "year").select("user_id", amounts)


def summary_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's monthly summary as JSON, timestamped at the end of the report day."""
    response = summary.summary_json(start_of_day(date_add(lit(REPORT_DAY), 1)))
    return _build_summaries(spark, data_dir, "month").select(
        "user_id", response.alias("reply")
    )


def summary_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's monthly summary as one report row per category."""
    month = Period.trailing("month", REPORT_DAY)
    return summary.summary_rows(Inputs(spark, data_dir).entries(), month)


def format_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each ledger entry's amount for display in reports."""
    entries = Inputs(spark, data_dir).entries()
    return entries.select("entry_id", money.format_amount().alias("amount_text"))


def answer_summary_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the response to each logged summary request."""
    inputs = Inputs(spark, data_dir)
    return summary.summarize_requests(
        inputs.table("summary_requests"), inputs.entries()
    )


def largest_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top five entries by amount for the trailing year."""
    year = Period.trailing("year", REPORT_DAY)
    top_entries = trends.largest_entries(Inputs(spark, data_dir).entries(), year)
    return top_entries.select(
        "user_id", "place", "entry_id", "ts", "category", "amount"
    )


def _build_summaries(spark: SparkSession, data_dir: str, *timeframes: str) -> DataFrame:
    """Build summaries for all users with a ledger entry or a cursor."""
    inputs = Inputs(spark, data_dir)
    return report(
        inputs.entries(), timeframes, REPORT_DAY, cursors=inputs.table("sync_cursors")
    )
