"""DuckDB reference SQL for the message queries."""

from string import ascii_lowercase, ascii_uppercase

from msgledger.queries.shared_sql import (
    AMOUNT,
    FILE_RECORDS,
    GROUPED_AMOUNT,
    IS_TRANSACTION,
    KEYWORD_PATTERN,
    TRANSACTIONS,
    month,
    total,
    local_timestamp_sql,
)

_IS_TRANSACTION_ANY_CASE = (
    f"regexp_matches(translate(content, '{ascii_uppercase}', '{ascii_lowercase}'), "
    f"'{KEYWORD_PATTERN}')"
)

_CLEANED_TRANSACTIONS = f"(SELECT *, {AMOUNT} AS amount FROM {TRANSACTIONS})"
_PROFILED_COLUMNS = {
    ("raw", "inbox_messages"): (
        "msg_id",
        "user_id",
        "ts_ms",
        "sender",
        "content",
        "seen_at",
    ),
    ("clean", _CLEANED_TRANSACTIONS): ("sender", "content", "amount"),
}

NULL_PROFILE = " UNION ALL ".join(
    f"""
SELECT '{stage}' AS stage, '{column}' AS column_name, count(*) AS n_rows,
    count(*) - count({column}) AS n_nulls
FROM {relation}"""
    for (stage, relation), columns in _PROFILED_COLUMNS.items()
    for column in columns
)

FILL_NULL_CONTENT = (
    "SELECT msg_id, coalesce(content, '') AS content FROM inbox_messages"
)

FILTER_TRANSACTIONS = (
    f"SELECT msg_id, user_id, ts_ms, sender, content FROM {TRANSACTIONS}"
)

FILTER_TRANSACTIONS_ANY_CASE = f"""
SELECT msg_id, user_id, sender, content, {IS_TRANSACTION} AS exact_case
FROM inbox_messages
WHERE {_IS_TRANSACTION_ANY_CASE}"""

EXTRACT_AMOUNT = f"SELECT msg_id, {AMOUNT} AS amount FROM inbox_messages"

EXTRACT_AMOUNT_GROUPED = f"""
SELECT msg_id, {GROUPED_AMOUNT} AS amount, amount <> {AMOUNT} AS differs FROM inbox_messages"""

NORMALIZE_TIMESTAMP = f"""
SELECT 'phone' AS source, msg_id AS source_id, epoch_ms(ts_ms) AS ts, sender FROM inbox_messages
UNION ALL
SELECT 'file', file_id, {local_timestamp_sql("time_text")} - INTERVAL 330 MINUTE, sender
FROM {FILE_RECORDS}"""

ORDER_MESSAGES = """
SELECT msg_id, user_id, ts_ms,
    row_number() OVER (PARTITION BY user_id ORDER BY ts_ms, msg_id) AS seq
FROM inbox_messages"""

PREVIEW_ROWS = f"""
SELECT stage, row_number() OVER (PARTITION BY stage ORDER BY ts_ms, msg_id)::INT AS seq,
    msg_id, ts_ms, sender, content, {AMOUNT} AS amount
FROM (
    SELECT 'training' AS stage, 5 AS shown, * FROM {TRANSACTIONS}
    UNION ALL
    SELECT 'scoring', 20, * FROM inbox_messages)
QUALIFY seq <= shown"""

SENDER_EXTRACTION_AUDIT = f"""
SELECT sender, count(*) AS n_messages,
    count(*) FILTER (kept) AS n_transactions,
    count(*) FILTER (NOT kept AND {_IS_TRANSACTION_ANY_CASE}) AS n_case_missed,
    count(*) FILTER (kept AND basic = 0) AS n_no_amount,
    count(*) FILTER (NOT kept AND basic > 0) AS n_no_keyword,
    count(*) FILTER (kept AND basic <> grouped) AS n_misread,
    {total("grouped - basic", "kept")} AS amount_gap
FROM (
    SELECT *, {IS_TRANSACTION} AS kept, {AMOUNT} AS basic, {GROUPED_AMOUNT} AS grouped
    FROM inbox_messages)
GROUP BY sender"""

RECURRING_PAYMENTS = f"""
WITH monthly AS (
    SELECT user_id, sender, {AMOUNT} AS amount, {month("epoch_ms(ts_ms)")} AS month, count(*) AS n
    FROM {TRANSACTIONS}
    WHERE sender IS NOT NULL AND amount > 0
    GROUP BY ALL),
marked AS (
    SELECT *, lag(month) OVER (PARTITION BY user_id, sender, amount ORDER BY month)
        IS DISTINCT FROM month - INTERVAL 1 MONTH AS starts
    FROM monthly),
runs AS (
    SELECT *, count_if(starts) OVER (PARTITION BY user_id, sender, amount ORDER BY month) AS run
    FROM marked)
SELECT user_id, sender, amount, min(month) AS first_month, max(month) AS last_month,
    count(*)::INT AS n_months, sum(n)::BIGINT AS n_messages
FROM runs
GROUP BY user_id, sender, amount, run
HAVING count(*) >= 3"""

MONTHLY_CASH_FLOW = f"""
WITH flows AS (
    SELECT user_id, {month("epoch_ms(ts_ms)")} AS month, {AMOUNT} AS amount,
        regexp_extract(content, '{KEYWORD_PATTERN}') IN ('credited', 'received') AS incoming
    FROM {TRANSACTIONS}),
months AS (
    SELECT user_id, month, count(*) FILTER (incoming) AS n_in,
        count(*) FILTER (NOT incoming) AS n_out, {total("amount", "incoming")} AS amount_in,
        {total("amount", "NOT incoming")} AS amount_out, amount_in - amount_out AS net_amount
    FROM flows
    GROUP BY user_id, month)
SELECT *, sum(net_amount) OVER (PARTITION BY user_id ORDER BY month) AS running_net FROM months"""
