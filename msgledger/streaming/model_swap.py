"""A streaming sync that periodically retrains its model.

Each batch is scored with exactly one release (a model and its labels, published together), and
releases change only between batches. The cursors alone determine which messages are written to the
ledger, so a model swap cannot drop or duplicate any. A candidate model is published only if it
agrees closely enough with the current categories, and every attempt is recorded.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from msgledger.operators.cursors import sync_read_by_read
from msgledger.operators.retraining import RetrainingPolicy, propose_candidate_model
from msgledger.plans.sync import LedgerSync
from msgledger.session import cached, create_local_dataframe
from msgledger.sources.models import load_release, publish_release
from msgledger.sources.store import Store, Table
from msgledger.sources.tables import stream_parquet
from msgledger.streaming.runner import start_foreach_batch
from msgledger.streaming.totals import keep_latest_per_key

# Stored alongside the ledger: every message written to it, with the release that scored it.
BOOKED_MESSAGES = Table(
    "booked_messages",
    "msg_id bigint, user_id string, ts timestamp, sender string, content string, "
    "amount decimal(18,2), cluster int, category string, release int",
    partition="release",
)

# Retraining attempts, keyed by release and number of batches served. A null reason means the
# attempt succeeded.
RETRAINING_RUNS = Table(
    "retrainings",
    "release int, served int, reason string, n_transactions bigint, steps array<double>, "
    "agreement double, lost_labels array<string>",
    merge=keep_latest_per_key("release", "served"),
)


def stream_sync_with_retraining(
    spark: SparkSession,
    source_path: str,
    releases_path: str,
    ledger_path: str,
    cursors_path: str,
    progress_path: str,
    batches_per_release: int,
    policy: RetrainingPolicy = RetrainingPolicy(),
    interval: str | None = None,
) -> StreamingQuery:
    """Sync each micro-batch using the current release, retraining first when due.

    Retraining runs after every ``batches_per_release`` batches a release serves. That count is
    stored with the ledger, so a restart neither skips nor repeats a model swap. Externally
    published releases are also picked up at the next batch.
    """

    def process_batch(messages: DataFrame) -> None:
        sync = LedgerSync(spark, ledger_path, cursors_path)
        release, labelled = load_release(spark, releases_path)
        batches_served = _get_batches_served(sync.ledger, release)
        if batches_served and batches_served % batches_per_release == 0:
            retrain(sync.ledger, releases_path, policy)
            release, labelled = load_release(spark, releases_path)
        progress = {
            "release": release,
            "served": _get_batches_served(sync.ledger, release) + 1,
        }
        batch = sync.categorize_new(messages, labelled, sync_read_by_read)
        with cached(batch.messages) as categorized:
            change = BOOKED_MESSAGES.append(
                categorized.withColumn("release", lit(release))
            )
            sync.write_ledger(batch, change, **progress)
        sync.write_cursors()

    inbox_stream = stream_parquet(spark, source_path, "inbox_messages")
    return start_foreach_batch(inbox_stream, progress_path, process_batch, interval)


def retrain(ledger: Store, releases_path: str, policy: RetrainingPolicy) -> None:
    """Retrain the current model on all recorded transactions; publish it if it passes ``policy``."""
    release, current_model = load_release(ledger.spark, releases_path)
    messages = ledger.read(BOOKED_MESSAGES).select("sender", "content")
    proposal = propose_candidate_model(messages, current_model, policy)
    run_info = vars(proposal) | {
        "release": release,
        "served": _get_batches_served(ledger, release),
    }
    record = tuple(run_info[name] for name in RETRAINING_RUNS.columns)
    ledger.commit(
        RETRAINING_RUNS.append(
            create_local_dataframe(ledger.spark, [record], RETRAINING_RUNS.schema)
        )
    )
    if proposal.successor:
        publish_release(proposal.successor, releases_path)


def _get_batches_served(ledger: Store, release: int) -> int:
    return ledger.notes["served"] if ledger.notes.get("release") == release else 0
