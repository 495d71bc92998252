"""Command-line interface. Each subcommand is a function whose parameters define its options."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import now

from msgledger.commands import build_parser, run_command
from msgledger.functions.times import UTC
from msgledger.operators.clustering import DEFAULT_KMEANS, WORD_KMEANS
from msgledger.operators.features import DEFAULT_FEATURES, WORD_FEATURES
from msgledger.operators.summary import summary_json
from msgledger.plans import first_run, intake, labelling, reporting, scoring, training
from msgledger.plans import ledger as ledger_jobs
from msgledger.plans import sync as sync_jobs
from msgledger.queries.catalog import discover_queries
from msgledger.sources.csv_files import read_csv_in_order
from msgledger.sources.models import load_labelled_model, load_model, read_label_lines
from msgledger.sources.tables import MAX_BATCH_BYTES, read_parquet
from msgledger.streaming.intake import stream_ledger, stream_uploads_to_ledger
from msgledger.streaming.sync import stream_sync_to_ledger

FEATURE_SETS = {
    "separators": (DEFAULT_FEATURES, DEFAULT_KMEANS),
    "words": (WORD_FEATURES, WORD_KMEANS),
}

OPTIONS = {
    "answers": {"help": "CSV file of cluster,answer in the order typed"},
    "as_of": {
        "help": "last day of the period, as YYYY-MM-DD",
        "type": date.fromisoformat,
    },
    "batch_bytes": {
        "help": "most input bytes in one batch; the rest waits",
        "type": int,
    },
    "clusters": {"help": "number of clusters", "type": int},
    "cursors": {"help": "folder of the stored cursors"},
    "data": {"help": "folder of <table>.parquet input tables"},
    "exports": {"help": "folder of timestamp,sender,content CSV files"},
    "features": {"help": "feature set", "choices": list(FEATURE_SETS)},
    "interval": {
        "help": "keep running, with a batch every so often, such as '1 minute'"
    },
    "jobs": {"help": "Parquet log of scoring jobs"},
    "labels": {"help": "folder of saved labels, or a cluster,label CSV file"},
    "ledger": {"help": "folder of the stored ledger"},
    "messages": {"help": "Parquet inbox messages"},
    "model": {"help": "folder of a saved model"},
    "name": {
        "help": "the query",
        "choices": sorted(discover_queries()),
        "metavar": "NAME",
    },
    "output": {"help": "new folder for the results"},
    "part_size": {"help": "most messages in one envelope", "type": int},
    "progress": {"help": "folder in which the stream keeps its progress"},
    "receipts": {"help": "folder in which to store what became of each upload"},
    "representatives": {"help": "CSV folder of cluster representatives"},
    "seed": {"help": "seed of the fit", "type": int},
    "table": {"help": "Parquet table to import"},
    "timeframe": {"help": "week, month or year"},
    "transactions_only": {
        "help": "skip messages without a keyword",
        "action": "store_true",
    },
    "uploads": {"help": "Parquet log of uploads"},
    "users": {
        "help": "user ids; by default everyone with an entry or a cursor",
        "nargs": "+",
    },
    "year": {"help": "calendar year, in UTC", "type": int},
    "zone": {"help": "time zone, such as +05:30 or Asia/Kolkata"},
}


def train(spark, exports, output, features="separators", clusters=10, seed=1):
    """Train a model on CSV exports and write cluster representatives for labelling."""
    feature_config, kmeans_config = FEATURE_SETS[features]
    kmeans_config = replace(kmeans_config, k=clusters, seed=seed)
    training.train_from_files(spark, exports, output, feature_config, kmeans_config)


def label(spark, model, representatives, answers, labels):
    """Replace a model's labels with manually entered answers."""
    answers_df = read_csv_in_order(
        spark, answers, "cluster int, answer string", "answer_no"
    )
    _show_rows(
        labelling.apply_answers(
            answers_df, load_model(spark, model), representatives, labels
        )
    )


def categorize(
    spark, exports, model, labels, output=None, zone=UTC, transactions_only=False
):
    """Extract an amount and assign a category for each record in the CSV exports."""
    _show_rows(
        scoring.categorize_files(
            spark, exports, model, labels, output, zone, transactions_only
        )
    )


def set_up(spark, exports, labels, messages, output, as_of):
    """Train and label a model, sync into an empty ledger and report a yearly summary per user."""
    inbox_df = read_parquet(spark, messages, "inbox_messages")
    _show_rows(
        first_run.set_up(
            spark, exports, read_label_lines(spark, labels), inbox_df, output, as_of
        )
    )


def import_ledger(spark, table, ledger):
    """Initialize the stored ledger from a table of entries."""
    ledger_jobs.import_ledger(read_parquet(spark, table, "ledger_entries"), ledger)


def import_cursors(spark, table, cursors, ledger=None):
    """Import a table of cursors into the cursor store and link them to their ledger."""
    sync_jobs.import_cursors(
        read_parquet(spark, table, "sync_cursors"), cursors, ledger
    )


def sync(spark, messages, model, labels, ledger, cursors):
    """Ingest messages after each user's cursor into the ledger, then advance the cursors."""
    sync_jobs.sync_to_ledger(spark, messages, model, labels, ledger, cursors)


def stream_sync(
    spark, messages, model, labels, ledger, cursors, progress, interval=None
):
    """Sync message files as they arrive in a directory."""
    paths = (messages, model, labels, ledger, cursors, progress)
    stream_sync_to_ledger(spark, *paths, interval).awaitTermination()


def pack(spark, messages, cursors, output, part_size=None):
    """Write new messages as JSON envelopes, then advance the cursors."""
    inbox_df = read_parquet(spark, messages, "inbox_messages")
    sync_jobs.pack_uploads(inbox_df, cursors, output, part_size)


def book_uploads(spark, uploads, model, labels, ledger, receipts=None):
    """Categorize the messages in uploaded envelopes and add them to the ledger."""
    labelled_model = load_labelled_model(spark, model, labels)
    intake.book_uploads(
        read_parquet(spark, uploads, "sync_uploads"), labelled_model, ledger, receipts
    )


def book_jobs(spark, jobs, ledger):
    """Ingest scoring job output into the ledger."""
    intake.book_jobs(read_parquet(spark, jobs, "scoring_jobs"), ledger)


def stream_uploads(
    spark,
    uploads,
    model,
    labels,
    ledger,
    progress,
    receipts=None,
    interval=None,
    batch_bytes=MAX_BATCH_BYTES,
):
    """Stream uploaded envelopes into the ledger as files arrive in a directory."""
    labelled_model = load_labelled_model(spark, model, labels)
    stream_uploads_to_ledger(
        spark,
        uploads,
        labelled_model,
        ledger,
        progress,
        interval,
        batch_bytes,
        receipts,
    ).awaitTermination()


def stream_jobs(
    spark, jobs, ledger, progress, interval=None, batch_bytes=MAX_BATCH_BYTES
):
    """Stream scoring job output into the ledger as files arrive in a directory."""
    stream_ledger(
        spark, jobs, ledger, progress, interval, batch_bytes
    ).awaitTermination()


def rebuild(spark, messages, model, labels, ledger, cursors, year):
    """Rebuild one year of the ledger by reprocessing its synced messages."""
    inbox_df = read_parquet(spark, messages, "inbox_messages")
    labelled_model = load_labelled_model(spark, model, labels)
    cursors_df = sync_jobs.read_cursors(spark, cursors, ledger)
    ledger_jobs.rebuild_year(inbox_df, cursors_df, labelled_model, ledger, year)


def repair(spark, messages, model, labels, ledger, cursors):
    """Backfill synced messages that are missing from the ledger."""
    inbox_df = read_parquet(spark, messages, "inbox_messages")
    labelled_model = load_labelled_model(spark, model, labels)
    cursors_df = sync_jobs.read_cursors(spark, cursors, ledger)
    ledger_jobs.backfill_missing_entries(inbox_df, cursors_df, labelled_model, ledger)


def compact(spark, ledger):
    """Rewrite the stored ledger with one row per key."""
    ledger_jobs.compact_ledger(spark, ledger)


def summary(
    spark, ledger, timeframe, as_of, zone=UTC, users=None, cursors=None, output=None
):
    """Report amounts by category for a trailing period, as one JSON response per user."""
    summary_df = reporting.report_summary(
        spark, ledger, timeframe, as_of, zone, users, cursors
    )
    _write_or_show(
        summary_df.select("user_id", summary_json(now()).alias("reply")), output
    )


def query(spark, name, data, output=None):
    """Run a predefined query on a directory of input tables."""
    _write_or_show(discover_queries()[name](spark, data), output)


COMMANDS = (
    train,
    label,
    categorize,
    set_up,
    import_ledger,
    import_cursors,
    sync,
    stream_sync,
    pack,
    book_uploads,
    book_jobs,
    stream_uploads,
    stream_jobs,
    rebuild,
    repair,
    compact,
    summary,
    query,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code: 0 on success, 1 on failure."""
    return run_command(build_parser("msgledger", COMMANDS, OPTIONS), argv)


def _show_rows(df: DataFrame) -> None:
    df.show(truncate=False)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    """Write ``df`` as Parquet, or show its first rows if no output path is given."""
    if output_path:
        df.write.parquet(output_path)
    else:
        _show_rows(df)
