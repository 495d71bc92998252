"""DuckDB reference SQL for the streaming queries' output after all input is processed."""

from msgledger.queries.formats_sql import UPLOAD_OUTCOMES
from msgledger.queries.ledger_sql import LEDGER_UPSERT
from msgledger.queries.shared_sql import (
    INBOX_WITH_READ_CURSOR,
    TRANSACTIONS,
    UPLOAD_MESSAGES,
    categorized,
    merged_ledger_sql,
    total,
)
from msgledger.queries.summaries_sql import PERIOD_TOTALS
from msgledger.queries.sync_sql import UPLOADS_TO_LEDGER

ACCEPTED_MESSAGES = f"(SELECT * FROM {INBOX_WITH_READ_CURSOR} WHERE ts_ms > cursor_ms)"

STREAM_NEW_MESSAGES = f"""
SELECT msg_id, user_id, ts_ms, sender, content, seen_at FROM {ACCEPTED_MESSAGES}"""

STREAM_SYNC_TO_LEDGER = merged_ledger_sql(categorized(ACCEPTED_MESSAGES))

STREAM_CATEGORIZE = f"""
SELECT upload_id, pos, user_id, ts, amount, cluster, category FROM {categorized(UPLOAD_MESSAGES)}"""

STREAM_DISTINCT_MESSAGES = (
    f"SELECT DISTINCT user_id, ts, sender, content FROM {UPLOAD_MESSAGES}"
)

STREAM_UPLOADS_TO_LEDGER = UPLOADS_TO_LEDGER

STREAM_LEDGER = LEDGER_UPSERT

STREAM_USER_SUMMARY = PERIOD_TOTALS

STREAM_DAILY_TOTALS = f"""
SELECT epoch_ms(ts_ms)::DATE AS day, category, count(*) AS n_messages, {total()} AS total_amount,
    max(amount) AS max_amount
FROM {categorized(TRANSACTIONS)}
GROUP BY ALL"""

STREAM_UPLOAD_RECEIPTS = f"""
SELECT upload_id, o.user_id, o.received_at, status,
    CASE WHEN reason = 'no_message_list' THEN 'sms_data' WHEN reason NOTNULL THEN 'body' END
        AS reason,
    count(ts) AS n_booked, {total("amount", "ts NOTNULL")} AS booked_amount,
    count(ts) FILTER (coalesce(category, 'Unknown') = 'Unknown') AS n_unlabelled,
    count(pos) - count(ts) AS n_set_aside
FROM ({UPLOAD_OUTCOMES}) o LEFT JOIN {categorized(UPLOAD_MESSAGES)} USING (upload_id)
GROUP BY ALL"""
