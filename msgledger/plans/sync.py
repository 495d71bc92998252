"""Incremental sync of all users' inboxes into the ledger.

Cursors are committed after the ledger, so an interrupted run never loses messages. The ledger
commit also records its cursor positions, and the next run first advances the cursors to match, so a
failure between the two writes never creates duplicates. A ledger and its cursor store share a
``pair_id``, which guards against mismatched stores and mistyped paths.
"""

import uuid
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from msgledger.operators.cursors import (
    SyncBatch,
    summarize_cursor_changes,
    get_advanced_cursors,
    sync_at_once,
)
from msgledger.operators.labels import LabelledModel, categorize
from msgledger.operators.partitioning import repartition_if_small
from msgledger.operators.prepare import normalize_timestamp
from msgledger.plans.ledger import upsert
from msgledger.session import materialize
from msgledger.sources.envelopes import (
    pack_envelope_parts,
    pack_envelopes,
    serialize_envelopes,
    write_envelopes,
)
from msgledger.sources.models import load_labelled_model
from msgledger.sources.store import Change, Store
from msgledger.sources.stored_tables import COMMITTED_CURSORS, CURSORS
from msgledger.sources.tables import read_parquet

SelectNew = Callable[[DataFrame, DataFrame], SyncBatch]


class LedgerSync:
    """Coordinates incremental updates to a ledger and its cursor store."""

    def __init__(self, spark: SparkSession, ledger_path: str, cursors_path: str):
        self.ledger = Store(spark, ledger_path)
        self.cursors = Store(spark, cursors_path)
        if not self._belong_together():
            raise ValueError(
                f"{cursors_path} is not the cursors of the ledger in {ledger_path}"
            )

    def pair(self) -> None:
        """Permanently link the stores by ``pair_id``. Both remain usable if any step fails."""
        if "pair_id" not in self.cursors.notes:
            self.cursors.commit(pair_id=uuid.uuid4().hex)
        if "pair_id" not in self.ledger.notes:
            self.ledger.commit(pair_id=self.cursors.notes["pair_id"])
        if "is_paired" not in self.cursors.notes:
            self.cursors.commit(is_paired=True)

    def run(
        self,
        messages: DataFrame,
        labelled_model: LabelledModel,
        select_new: SelectNew = sync_at_once,
    ) -> None:
        """Upsert the new messages returned by ``select_new``, then advance the cursors."""
        self.write_ledger(self.categorize_new(messages, labelled_model, select_new))
        self.write_cursors()

    def categorize_new(
        self,
        messages: DataFrame,
        labelled_model: LabelledModel,
        select_new: SelectNew = sync_at_once,
    ) -> SyncBatch:
        """Recover from any interrupted run, then return a categorized batch of new messages."""
        self.write_cursors()
        batch = select_new(messages, self.cursors.read(CURSORS))
        return replace(
            batch,
            messages=categorize(normalize_timestamp(batch.messages), labelled_model),
        )

    def write_ledger(
        self, batch: SyncBatch, *extra_changes: Change, **metadata
    ) -> None:
        """Upsert a categorized batch and record its cursor positions in a single commit."""
        self.pair()
        self.ledger.commit(
            upsert(batch.messages),
            COMMITTED_CURSORS.replace(batch.moved),
            *extra_changes,
            sync_id=uuid.uuid4().hex,
            previous_sync_id=self.cursors.notes.get("sync_id"),
            **metadata,
        )

    def write_cursors(self) -> None:
        """Advance the cursors to the ledger's latest sync if they are behind."""
        ledger_sync_id = self.ledger.notes.get("sync_id")
        if ledger_sync_id != self.cursors.notes.get("sync_id"):
            self.cursors.commit(
                CURSORS.append(self.ledger.read(COMMITTED_CURSORS)),
                sync_id=ledger_sync_id,
            )

    def _belong_together(self) -> bool:
        ledger_meta = self.ledger.notes
        cursor_meta = self.cursors.notes
        is_paired = "pair_id" in ledger_meta or "is_paired" in cursor_meta
        if is_paired and ledger_meta.get("pair_id") != cursor_meta.get("pair_id"):
            return False
        return cursor_meta.get("sync_id") in (
            ledger_meta.get("sync_id"),
            ledger_meta.get("previous_sync_id"),
        )


def sync_to_ledger(
    spark: SparkSession,
    messages_path: str,
    model_path: str,
    labels_path: str,
    ledger_path: str,
    cursors_path: str,
) -> None:
    """Upsert messages newer than each user's cursor into the ledger, then advance the cursors."""
    messages = repartition_if_small(
        read_parquet(spark, messages_path, "inbox_messages"), "msg_id"
    )
    labelled_model = load_labelled_model(spark, model_path, labels_path)
    LedgerSync(spark, ledger_path, cursors_path).run(messages, labelled_model)


def read_cursors(spark: SparkSession, cursors_path: str, ledger_path: str) -> DataFrame:
    """Read the cursors, one row per user, validating that they belong to the given ledger."""
    Store.existing(spark, cursors_path)
    return LedgerSync(spark, ledger_path, cursors_path).cursors.read(CURSORS)


def import_cursors(
    cursors: DataFrame, cursors_path: str, ledger_path: str | None = None
) -> None:
    """Import external cursors without rewinding any existing cursor.

    The store is paired with the ledger at ``ledger_path`` if given, otherwise on its first sync.
    """
    if ledger_path:
        Store.existing(cursors.sparkSession, ledger_path)
        LedgerSync(cursors.sparkSession, ledger_path, cursors_path).pair()
    Store(cursors.sparkSession, cursors_path).commit(CURSORS.append(cursors))


def advance_cursors(messages: DataFrame, cursors_path: str) -> DataFrame:
    """Advance the cursors past ``messages`` without updating the ledger, and return the changes."""
    store = Store(messages.sparkSession, cursors_path)
    cursor_changes = materialize(
        summarize_cursor_changes(messages, store.read(CURSORS))
    )
    store.commit(CURSORS.replace(cursor_changes))
    return cursor_changes


def pack_uploads(
    messages: DataFrame,
    cursors_path: str,
    output_path: str,
    part_size: int | None = None,
) -> DataFrame:
    """Run a client-side sync: write new messages as JSON envelopes, then advance the cursors.

    Each inbox read produces one envelope or, if ``part_size`` is set, as many as are needed to
    hold its new messages.
    """
    store = Store(messages.sparkSession, cursors_path)
    cursors = store.read(CURSORS)
    envelopes = materialize(
        pack_envelope_parts(messages, cursors, part_size)
        if part_size
        else pack_envelopes(messages, cursors)
    )
    write_envelopes(envelopes, output_path)
    store.commit(CURSORS.append(get_advanced_cursors(messages, cursors)))
    return serialize_envelopes(envelopes)
