"""DuckDB reference SQL for the CSV and JSON queries."""

from msgledger.queries.scoring_sql import CATEGORIZE_MESSAGES
from msgledger.queries.shared_sql import (
    AMOUNT,
    FILE_RECORDS,
    JOB_RECORDS,
    PARSED_JOBS,
    PARSED_UPLOADS,
    TRANSACTIONS,
    UPLOAD_MESSAGES,
    utc,
)

SCAN_CSV_MULTILINE = f"SELECT * FROM {FILE_RECORDS}"

EXPORT_TRANSACTIONS_CSV = f"""
SELECT msg_id, nullif(user_id, '') AS user_id, ts_ms, nullif(sender, '') AS sender, content
FROM {TRANSACTIONS}"""

SINK_CSV = f"""
SELECT msg_id, nullif(user_id, '') AS user_id, ts, nullif(sender, '') AS sender,
    nullif(content, '') AS content, amount, cluster, nullif(category, '') AS category
FROM ({CATEGORIZE_MESSAGES})"""

INGEST_SYNC_JSON = (
    f"SELECT upload_id, pos, user_id, ts, sender, content FROM {UPLOAD_MESSAGES}"
)

UPLOAD_OUTCOMES = f"""
SELECT upload_id, envelope ->> 'userId' AS user_id, {utc("p.received_at")} AS received_at,
    if(elements IS NULL, 'FAILED', 'COMPLETED') AS status,
    CASE WHEN upload_id IN (SELECT upload_id FROM sync_uploads WHERE body IS NULL)
            THEN 'missing_body'
        WHEN json_type(envelope) IS DISTINCT FROM 'OBJECT' THEN 'malformed_body'
        WHEN elements IS NULL THEN 'no_message_list' END AS reason,
    coalesce(n_messages, 0) AS n_messages, coalesce(n_untimed, 0) AS n_untimed
FROM {PARSED_UPLOADS} p LEFT JOIN (
    SELECT upload_id, count(*) AS n_messages, count(*) - count(ts) AS n_untimed
    FROM {UPLOAD_MESSAGES} GROUP BY upload_id) USING (upload_id)"""

SCAN_CATEGORIZED_JSON = f"SELECT * FROM {JOB_RECORDS}"

SCORING_JOB_OUTCOMES = f"""
WITH checked AS (
    SELECT *, CASE
        WHEN exit_code IS NULL THEN NULL
        WHEN exit_code <> 0 THEN 'exit_code'
        WHEN elements IS NULL THEN 'payload'
        WHEN list_count(times) < len(elements) THEN 'timestamp' END AS reason
    FROM {PARSED_JOBS})
SELECT job_id, user_id,
    CASE WHEN exit_code IS NULL THEN 'STARTED' WHEN reason IS NULL THEN 'COMPLETED'
        ELSE 'FAILED' END AS status,
    reason, if(status = 'COMPLETED', len(elements), 0) AS n_records,
    epoch_ms(ended_at) - epoch_ms(started_at) AS duration_ms
FROM checked"""

REPEATED_UPLOAD_AUDIT = f"""
WITH copies AS (
    SELECT *, first_value(upload_id) OVER (
        PARTITION BY user_id, ts, sender, content ORDER BY received_at, upload_id
    ) AS first_upload_id
    FROM {UPLOAD_MESSAGES}
    WHERE ts IS NOT NULL)
SELECT user_id, ts, sender, content, count(DISTINCT upload_id) AS n_uploads, first_upload_id,
    count(*) FILTER (upload_id <> first_upload_id) AS extra_copies,
    (extra_copies * {AMOUNT})::DECIMAL(38,2) AS extra_amount
FROM copies
GROUP BY user_id, ts, sender, content, first_upload_id
HAVING n_uploads > 1"""
