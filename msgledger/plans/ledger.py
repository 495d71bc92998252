"""Read, import and maintain the stored ledger."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from msgledger.functions.periods import Period
from msgledger.operators.cursors import furthest_cursors, filter_synced_messages
from msgledger.operators.labels import LabelledModel, categorize
from msgledger.operators.ledger import to_ledger_entries
from msgledger.operators.partitioning import lookup_join
from msgledger.operators.prepare import fill_null_amount, normalize_timestamp
from msgledger.sources.store import Change, Store
from msgledger.sources.stored_tables import COMMITTED_CURSORS, LEDGER


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Read the ledger, with one row per user, millisecond timestamp and category."""
    return Store.existing(spark, ledger_path).read(LEDGER)


def upsert(records: DataFrame) -> Change:
    """Build a change that adds each amount to the row matching its key, or inserts a new row."""
    return LEDGER.append(to_ledger_entries(records))


def import_ledger(entries: DataFrame, ledger_path: str) -> None:
    """Initialize a ledger from external entries.

    Amounts are stored in exact cents, aggregated by key and partitioned by month.
    """
    store = Store(entries.sparkSession, ledger_path)
    if store.version:
        raise FileExistsError(f"{ledger_path} already holds a ledger")
    store.commit(LEDGER.append(to_ledger_entries(fill_null_amount(entries))))


def compact_ledger(spark: SparkSession, ledger_path: str) -> None:
    """Compact all incremental writes into their monthly partitions to avoid merging on read."""
    Store.existing(spark, ledger_path).compact(LEDGER)


def backfill_missing_entries(
    messages: DataFrame,
    cursors: DataFrame,
    labelled_model: LabelledModel,
    ledger_path: str,
) -> None:
    """Backfill synced messages that have no ledger entry for their user and timestamp.

    This covers lost uploads and late-arriving messages, which incremental syncs skip. The backfill
    is idempotent because the anti join excludes any messages it has already written.
    """
    store = Store.existing(messages.sparkSession, ledger_path)
    synced = _filter_synced_messages(messages.filter("ts_ms > 0"), cursors, store)
    join_keys = ["user_id", "ts"]
    missing = lookup_join(
        synced, store.read(LEDGER).select(join_keys), join_keys, "left_anti"
    )
    store.commit(upsert(categorize(missing, labelled_model)))


def rebuild_year(
    messages: DataFrame,
    cursors: DataFrame,
    labelled_model: LabelledModel,
    ledger_path: str,
    year: int,
) -> None:
    """Rebuild a UTC year's partitions from synced messages without reading other partitions."""
    store = Store.existing(messages.sparkSession, ledger_path)
    year_messages = messages.filter(Period.calendar_year(year).holds_ms("ts_ms"))
    categorized = categorize(
        _filter_synced_messages(year_messages, cursors, store), labelled_model
    )
    months = [date(year, month, 1).isoformat() for month in range(1, 13)]
    store.commit(LEDGER.replace(to_ledger_entries(categorized), months))


def _filter_synced_messages(
    messages: DataFrame, cursors: DataFrame, ledger_store: Store
) -> DataFrame:
    """Return the messages already covered by a cursor, which future syncs will skip.

    Also uses the ledger's committed cursors, in case the last sync failed before its cursor write.
    """
    all_cursors = cursors.select("user_id", "cursor_ms").union(
        ledger_store.read(COMMITTED_CURSORS)
    )
    return normalize_timestamp(
        filter_synced_messages(messages, furthest_cursors(all_cursors))
    )
