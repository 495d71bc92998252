"""DuckDB reference SQL for the sync queries."""

from msgledger.queries.shared_sql import (
    AMOUNT,
    ENTRIES,
    INBOX,
    INBOX_WITH_CURSOR,
    INBOX_WITH_READ_CURSOR,
    PREVIOUS_READS_MAX_TS,
    UPLOAD_MESSAGES,
    categorized,
    merged_ledger_sql,
    total,
)

_ENVELOPE = """to_json({
    'userId': user_id,
    'smsData': coalesce(
        list({'sender': sender, 'timestamp': ts_ms, 'content': content} ORDER BY ts_ms, msg_id)
        FILTER (ts_ms > cursor_ms), []),
    'lastTimestamp': epoch_ms(seen_at)})::VARCHAR"""

READ_NEW_MESSAGES = f"""
SELECT msg_id, user_id, ts_ms, sender, content FROM {INBOX_WITH_CURSOR} WHERE ts_ms > cursor_ms"""

ADVANCE_CURSOR = """
SELECT user_id, coalesce(c.cursor_ms, 0) AS old_cursor_ms,
    greatest(max(ts_ms), old_cursor_ms) AS cursor_ms,
    count(*) FILTER (ts_ms > coalesce(c.cursor_ms, 0)) AS n_new
FROM inbox_messages FULL JOIN sync_cursors c USING (user_id)
GROUP BY 1, 2"""

PACK_SYNC_JSON = f"""
SELECT user_id, seen_at, count(*) FILTER (ts_ms > cursor_ms) AS n_messages,
    min(ts_ms) FILTER (ts_ms > cursor_ms) AS first_ms, max(greatest(ts_ms, cursor_ms)) AS cursor_ms,
    {_ENVELOPE} AS body
FROM {INBOX_WITH_READ_CURSOR}
GROUP BY user_id, seen_at"""

PACK_SYNC_PARTS = f"""
SELECT user_id, seen_at, (seq + 99) // 100 AS part, count(*) AS n_messages, min(ts_ms) AS first_ms,
    max(ts_ms) AS last_ms, {_ENVELOPE} AS body
FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, seen_at ORDER BY ts_ms, msg_id) AS seq
    FROM {INBOX_WITH_READ_CURSOR}
    WHERE ts_ms > cursor_ms)
GROUP BY user_id, seen_at, part"""

UPLOADS_TO_LEDGER = merged_ledger_sql(
    categorized(f"(SELECT * FROM {UPLOAD_MESSAGES} WHERE ts IS NOT NULL)")
)

SYNC_TO_LEDGER = merged_ledger_sql(
    categorized(f"(SELECT * FROM {INBOX_WITH_CURSOR} WHERE ts_ms > cursor_ms)")
)

# A message is either ingested by the first sync that reads it or permanently skipped.
_THREE_SYNC_MESSAGES = f"""(
    SELECT * FROM {INBOX_WITH_CURSOR}
    QUALIFY ts_ms > greatest(cursor_ms, max(ts_ms) OVER (
        PARTITION BY user_id
        ORDER BY (seen_at >= '2023-07-01')::INT + (seen_at >= '2024-01-01')::INT
        GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)))"""

SYNC_RESUME_AFTER_STOP = f"""
SELECT user_id, coalesce(cursor_ms, 0) AS cursor_ms, count(amount) AS n_entries,
    {total()} AS total_amount
FROM ({merged_ledger_sql(categorized(_THREE_SYNC_MESSAGES))})
FULL JOIN ({ADVANCE_CURSOR}) USING (user_id)
WHERE user_id IS NOT NULL
GROUP BY 1, 2"""

LATE_MESSAGE_AUDIT = f"""
SELECT msg_id, user_id, ts_ms, greatest(0, {PREVIOUS_READS_MAX_TS}) AS cursor_ms,
    cursor_ms - ts_ms AS behind_ms, {AMOUNT} AS amount
FROM inbox_messages
QUALIFY ts_ms <= cursor_ms"""

RECONCILE_LEDGER = f"""
WITH entries AS (SELECT user_id, date_trunc('millisecond', ts) AS ts FROM {ENTRIES}),
from_inbox AS (
    SELECT user_id, count(*) FILTER (synced) AS n_synced,
        count(*) FILTER (synced AND NOT booked) AS n_missing,
        {total(AMOUNT, "synced AND NOT booked")} AS missing_amount
    FROM (
        SELECT *, ts_ms > 0 AND ts_ms <= cursor_ms AS synced,
            EXISTS (FROM entries e WHERE e.user_id = m.user_id AND e.ts = m.ts) AS booked
        FROM {INBOX_WITH_CURSOR} m)
    GROUP BY user_id),
from_ledger AS (
    SELECT user_id, count(*) AS n_entries, count(*) FILTER (NOT sent) AS n_orphaned,
        count(*) FILTER (epoch_ms(ts) > coalesce(cursor_ms, 0)) AS n_ahead
    FROM (
        SELECT *,
            EXISTS (FROM {INBOX} m WHERE e.user_id = m.user_id AND e.ts = m.ts) AS sent
        FROM entries e)
    LEFT JOIN sync_cursors USING (user_id)
    WHERE user_id IS NOT NULL
    GROUP BY user_id)
SELECT user_id, coalesce(COLUMNS(* EXCLUDE (user_id)), 0)
FROM (SELECT * FROM from_inbox FULL JOIN from_ledger USING (user_id))"""
