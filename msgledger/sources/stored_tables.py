"""Definitions of the tables that jobs persist between runs."""

from msgledger import schemas
from msgledger.operators.cursors import furthest_cursors
from msgledger.operators.ledger import LEDGER_KEY, merge_entries
from msgledger.sources.store import Table

# Merge-on-read: an upsert appends deltas and readers sum them, so its cost scales with the batch
# size rather than the ledger size. Compaction merges the deltas.
LEDGER = Table(
    "ledger",
    "user_id string, ts timestamp, category string, amount decimal(38,2), n_merged bigint, "
    "month date",
    partition="month",
    order=("user_id", "ts"),
    key=LEDGER_KEY,
    merge=merge_entries,
)

CURSORS = Table("cursors", schemas.SYNC_CURSORS, merge=furthest_cursors, max_folders=16)

# The latest sync's cursors, committed with its entries for recovery if the cursor write fails.
COMMITTED_CURSORS = Table("booked_cursors", schemas.SYNC_CURSORS)

# Receipts record every processed upload or scoring job, so that none is applied twice.
UPLOAD_RECEIPTS = Table(
    "upload_receipts", "upload_id bigint, status string, reason string"
)
JOB_RECEIPTS = Table("job_receipts", "job_id bigint, status string, reason string")

# Upload results reported to senders. The ledger also stores the latest batch's receipts, for
# recovery if the write to the receipt store fails.
SENDER_RECEIPTS = Table(
    "sender_receipts",
    "upload_id bigint, user_id string, received_at timestamp, status string, reason string, "
    "n_booked bigint, booked_amount decimal(38,2), n_unlabelled bigint, n_set_aside bigint",
)

# Quarantine tables: rejected input and the rejection reason.
REJECTED_UPLOADS = Table(
    "rejected_uploads",
    "upload_id bigint, received_at timestamp, body string, reason string",
)
REJECTED_MESSAGES = Table(
    "rejected_messages",
    "upload_id bigint, pos int, user_id string, sender string, content string, reason string",
)
REJECTED_JOBS = Table(
    "rejected_jobs",
    "job_id bigint, user_id string, exit_code int, payload string, reason string",
)
