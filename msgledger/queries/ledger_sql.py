"""DuckDB reference SQL for the ledger queries."""

from msgledger.queries.shared_sql import (
    ENTRIES,
    INBOX_WITH_CURSOR,
    JOB_RECORDS,
    categorized,
    merged_ledger_sql,
    month,
    total,
)

_DATED_ENTRIES = f"(SELECT *, ts::DATE AS day FROM {ENTRIES} WHERE user_id IS NOT NULL AND ts IS NOT NULL)"

FILL_NULL_AMOUNT = f"SELECT entry_id, amount FROM {ENTRIES}"

LEDGER_UPSERT = merged_ledger_sql(JOB_RECORDS)

COMPACT_LEDGER = f"""
SELECT user_id, date_trunc('millisecond', ts) AS ts, category, {total()} AS amount,
    count(*) AS n_merged, {month("ts")} AS month
FROM {ENTRIES}
GROUP BY ALL"""

_REPROCESSED_MESSAGES = (
    f"(SELECT * FROM {INBOX_WITH_CURSOR} WHERE year(ts) = 2023 AND ts_ms <= cursor_ms)"
)

REBUILD_LEDGER = merged_ledger_sql(
    categorized(_REPROCESSED_MESSAGES), kept="year(ts) IS DISTINCT FROM 2023"
)

_MISSING_MESSAGES = f"""(
    SELECT * FROM {INBOX_WITH_CURSOR} m
    WHERE ts_ms > 0 AND ts_ms <= cursor_ms AND NOT EXISTS (
        FROM {ENTRIES} e WHERE e.user_id = m.user_id AND date_trunc('millisecond', e.ts) = m.ts))"""

REPAIR_LEDGER = merged_ledger_sql(categorized(_MISSING_MESSAGES))

CATEGORY_TOTALS = f"""
SELECT user_id, category, {total()} AS total_amount, count(*) AS n_entries
FROM {ENTRIES}
GROUP BY ALL"""

MONTHLY_CATEGORY_TREND = f"""
WITH totals AS (
    SELECT user_id, {month("ts")} AS month, category, count(*) AS n_entries,
        {total()} AS total_amount
    FROM {_DATED_ENTRIES}
    GROUP BY ALL)
SELECT t.*,
    t.total_amount / nullif(sum(t.total_amount) OVER (PARTITION BY t.user_id, t.month), 0) AS share,
    t.total_amount - coalesce(earlier.total_amount, 0) AS change_amount
FROM totals t
LEFT JOIN totals earlier
    ON earlier.user_id = t.user_id
    AND earlier.category IS NOT DISTINCT FROM t.category
    AND earlier.month = t.month - INTERVAL 1 MONTH"""

TRAILING_TOTALS_HISTORY = f"""
SELECT d.user_id, d.category, as_of,
    {total(only="day >= as_of - 7")} AS week_amount,
    {total(only="day >= as_of - INTERVAL 1 MONTH")} AS month_amount,
    {total()} AS year_amount,
    count(*) FILTER (day >= as_of - 7) AS week_entries,
    count(*) FILTER (day >= as_of - INTERVAL 1 MONTH) AS month_entries,
    count(*) AS year_entries
FROM (SELECT DISTINCT user_id, category, day AS as_of FROM {_DATED_ENTRIES}) d
JOIN {_DATED_ENTRIES} e
    ON e.user_id = d.user_id
    AND e.category IS NOT DISTINCT FROM d.category
    AND day BETWEEN as_of - INTERVAL 1 YEAR AND as_of
GROUP BY d.user_id, d.category, as_of"""

UNUSUAL_ENTRIES = f"""
SELECT entry_id, user_id, ts, category, amount, count(*) OVER history AS n_history,
    sum(amount) OVER history AS history_amount
FROM {ENTRIES}
WHERE user_id IS NOT NULL AND ts IS NOT NULL AND amount > 0
WINDOW history AS (
    PARTITION BY user_id, category ORDER BY ts::DATE - DATE '1970-01-01'
    RANGE BETWEEN 365 PRECEDING AND 1 PRECEDING)
QUALIFY n_history >= 5 AND amount::DECIMAL(38,2) * n_history > 3 * history_amount"""
