"""Queries that replay a table through a streaming job and return its stored output.

The table is replayed in three batches, and the job stops and resumes between them.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from msgledger.functions.periods import PERIODS, Period
from msgledger.queries.inputs import REPORT_DAY, Workspace
from msgledger.session import run_in_parallel
from msgledger.sources.models import load_labelled_model, publish_release
from msgledger.sources.store import Store
from msgledger.sources.stored_tables import SENDER_RECEIPTS
from msgledger.streaming import intake, model_swap, sync, totals
from msgledger.streaming.runner import replay

# The column that determines the arrival order of each table's rows.
ARRIVAL = {
    "inbox_messages": "seen_at",
    "sync_uploads": "received_at",
    "scoring_jobs": "started_at",
    "ledger_entries": "entry_id",
}


def stream_new_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream inbox reads and return the messages newer than their user's cursor on arrival."""
    workspace = Workspace(spark, data_dir)
    output_path = workspace.store_cursors()
    _run_streaming_job(
        workspace, "inbox_messages", sync.stream_new_messages, output_path
    )
    return Store(spark, output_path).read(sync.NEW_MESSAGES)


def stream_sync_to_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end sync on the message stream and return the ledger."""
    workspace = Workspace(spark, data_dir)
    _run_streaming_job(
        workspace,
        "inbox_messages",
        sync.stream_sync_to_ledger,
        *workspace.store_sync_state()
    )
    return workspace.stored_ledger()


def stream_categorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorize the messages in the upload stream."""
    workspace = Workspace(spark, data_dir)
    _run_streaming_job(
        workspace,
        "sync_uploads",
        intake.stream_categorize,
        workspace.live,
        workspace.path("output"),
    )
    return Store(spark, workspace.path("output")).read(intake.CATEGORIZED_MESSAGES)


def stream_distinct_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the messages in the upload stream and return the archive."""
    workspace = Workspace(spark, data_dir)
    _run_streaming_job(
        workspace,
        "sync_uploads",
        intake.stream_distinct_messages,
        workspace.path("archive"),
    )
    return (
        Store(spark, workspace.path("archive"))
        .read(intake.MESSAGE_ARCHIVE)
        .drop("month")
    )


def stream_uploads_to_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger after categorizing and merging the upload stream."""
    workspace = Workspace(spark, data_dir)
    _run_streaming_job(
        workspace,
        "sync_uploads",
        intake.stream_uploads_to_ledger,
        workspace.live,
        workspace.store_ledger(),
    )
    return workspace.stored_ledger()


def stream_upload_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a receipt per streamed upload with its user and ledger totals or rejection reason."""
    workspace = Workspace(spark, data_dir)
    labelled_model = load_labelled_model(
        spark, *run_in_parallel(spark, workspace.store_model, workspace.store_labels)
    )
    job = partial(
        intake.stream_uploads_to_ledger, receipts_path=workspace.path("receipts")
    )
    _run_streaming_job(
        workspace, "sync_uploads", job, labelled_model, workspace.store_ledger()
    )
    return Store(spark, workspace.path("receipts")).read(SENDER_RECEIPTS)


def stream_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger after upserting records from the scoring job stream."""
    workspace = Workspace(spark, data_dir)
    _run_streaming_job(
        workspace, "scoring_jobs", intake.stream_ledger, workspace.store_ledger()
    )
    return workspace.stored_ledger()


def stream_user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute each user's week, month and year totals from the entry stream."""
    workspace = Workspace(spark, data_dir)
    periods = [Period.trailing(name, REPORT_DAY) for name in PERIODS]
    _run_streaming_job(
        workspace,
        "ledger_entries",
        totals.stream_user_summary,
        periods,
        workspace.path("totals"),
    )
    return Store(spark, workspace.path("totals")).read(totals.USER_TOTALS)


def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute daily totals per category from the message stream."""
    workspace = Workspace(spark, data_dir)
    _run_streaming_job(
        workspace,
        "inbox_messages",
        totals.stream_daily_totals,
        workspace.live,
        workspace.path("totals"),
    )
    return Store(spark, workspace.path("totals")).read(totals.DAILY_TOTALS)


def stream_model_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync with periodic retraining and return each synced message with the release that scored it.

    The live model is release 1, and each release scores two batches.
    """
    workspace = Workspace(spark, data_dir)
    releases_path = workspace.path("releases")
    publish_first_release = partial(publish_release, workspace.live, releases_path)
    ledger_path, cursors_path, _ = run_in_parallel(
        spark, workspace.store_ledger, workspace.store_cursors, publish_first_release
    )
    job = partial(model_swap.stream_sync_with_retraining, batches_per_release=2)
    _run_streaming_job(
        workspace, "inbox_messages", job, releases_path, ledger_path, cursors_path
    )
    return (
        Store(spark, ledger_path)
        .read(model_swap.BOOKED_MESSAGES)
        .drop("sender", "content")
    )


def _run_streaming_job(
    workspace: Workspace, table: str, job: Callable[..., StreamingQuery], *job_args
) -> None:
    """Replay a table through ``job(spark, source, *job_args, progress)``."""
    replay(
        workspace.spread_table(table),
        ARRIVAL[table],
        lambda source: job(
            workspace.spark, source, *job_args, workspace.path("progress")
        ),
    )
