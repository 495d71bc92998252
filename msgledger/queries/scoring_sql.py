"""DuckDB reference SQL for the scoring queries."""

from msgledger.queries.shared_sql import (
    FILE_RECORDS,
    INBOX,
    TRANSACTIONS,
    with_clusters,
    categorized,
    total,
    local_timestamp_sql,
)

KMEANS_ASSIGN = f"SELECT msg_id, cluster, distance FROM {with_clusters('inbox_messages', 'candidate')}"

PROJECT_RESULTS = f"""
SELECT msg_id, epoch_ms(ts_ms) AS ts, sender, content, amount, cluster
FROM {with_clusters(TRANSACTIONS, "live")}"""

LABEL_LOOKUP = f"SELECT msg_id, cluster, category FROM {categorized(TRANSACTIONS)}"

CATEGORIZE_MESSAGES = f"""
SELECT msg_id, user_id, ts, sender, coalesce(content, '') AS content, amount, cluster, category
FROM {categorized(INBOX)}"""

CATEGORIZE_MESSAGE_FILES = f"""
SELECT file_id, {local_timestamp_sql("time_text")} AS ts, sender, coalesce(content, '') AS content,
    amount, cluster, category
FROM {categorized(FILE_RECORDS)}"""

TRANSACTION_YEAR_TOTALS = f"""
SELECT user_id, category, count(*) AS n_messages, count(DISTINCT ts_ms) AS n_entries,
    {total()} AS total_amount
FROM {categorized(TRANSACTIONS)}
WHERE epoch_ms(ts_ms) >= '2023-03-31' AND epoch_ms(ts_ms) < '2024-04-01'
GROUP BY ALL"""
