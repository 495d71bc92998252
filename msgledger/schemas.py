"""Input table schemas, as DDL strings."""

INBOX_MESSAGES = "msg_id bigint, user_id string, ts_ms bigint, sender string, content string, seen_at timestamp"
SYNC_CURSORS = "user_id string, cursor_ms bigint"
SYNC_UPLOADS = "upload_id bigint, received_at timestamp, body string"
SCORING_JOBS = (
    "job_id bigint, user_id string, started_at timestamp, ended_at timestamp, "
    "exit_code int, payload string"
)
LEDGER_ENTRIES = (
    "entry_id bigint, user_id string, ts timestamp, category string, amount double"
)
MESSAGE_FILES = "file_id bigint, body string"
SUMMARY_REQUESTS = (
    "request_id bigint, user_id string, timeframe string, requested_at timestamp"
)
SAVED_MODELS = (
    "model_name string, token_mode string, senders array<string>, "
    "terms array<struct<term: string, idf: double>>, scales array<double>, "
    "centres array<array<double>>"
)
CLUSTER_LABELS = "line_no bigint, cluster int, label string"
LABEL_ANSWERS = "answer_no bigint, cluster int, answer string"

TABLES = {
    "inbox_messages": INBOX_MESSAGES,
    "sync_cursors": SYNC_CURSORS,
    "sync_uploads": SYNC_UPLOADS,
    "scoring_jobs": SCORING_JOBS,
    "ledger_entries": LEDGER_ENTRIES,
    "message_files": MESSAGE_FILES,
    "summary_requests": SUMMARY_REQUESTS,
    "saved_models": SAVED_MODELS,
    "cluster_labels": CLUSTER_LABELS,
    "label_answers": LABEL_ANSWERS,
}
