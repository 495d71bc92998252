"""DuckDB reference SQL for the summary queries."""

from msgledger.queries.ledger_sql import COMPACT_LEDGER
from msgledger.queries.shared_sql import ENTRIES, total, utc

_NAMED_ENTRIES = (
    f"(SELECT * REPLACE (coalesce(category, 'null') AS category) FROM {ENTRIES})"
)

_PERIOD = """CASE
    WHEN lower(timeframe) IN ('week', 'weekly') THEN 'week'
    WHEN lower(timeframe) IN ('month', 'monthly') THEN 'month'
    WHEN lower(timeframe) IN ('year', 'yearly') THEN 'year' END"""

_PERIOD_INTERVAL = "('1 ' || period)::INTERVAL"
_ALL_PERIODS = "unnest(['week', 'month', 'year']) AS period"

_AMOUNT_LIST = """coalesce(list({'category': category, 'amount': total_amount} ORDER BY category)
    FILTER (category IS NOT NULL), [])"""

_AMOUNT_OBJECT = """'{' || coalesce(
    string_agg(to_json(category) || ':' || total_amount, ',' ORDER BY category), '') || '}'"""


def _response_json_sql(timestamp: str) -> str:
    return f"""'{{"totalSMS":' || total_sms
    || ',"lastUpdated":"' || strftime({timestamp}, '%Y-%m-%dT%H:%M:%S.%gZ')
    || '","aggregate":{{"period":"' || period || '","totalSMS":' || total_sms
    || ',"categoryAmounts":' || amount_object || '}}}}'"""


PERIOD_TOTALS = f"""
SELECT user_id, period, category, count(*) AS n_entries, {total()} AS total_amount
FROM (SELECT *, {_ALL_PERIODS} FROM {_NAMED_ENTRIES})
WHERE user_id IS NOT NULL AND ts >= DATE '2024-03-31' - {_PERIOD_INTERVAL} AND ts < '2024-04-01'
GROUP BY ALL"""

_SUMMARIES = f"""(
    SELECT user_id, period, coalesce(sum(n_entries), 0)::BIGINT AS total_sms,
        {_AMOUNT_LIST} AS category_amounts,
        {_AMOUNT_OBJECT} AS amount_object
    FROM (
        SELECT user_id, {_ALL_PERIODS}
        FROM (SELECT user_id FROM ledger_entries UNION SELECT user_id FROM sync_cursors)
        WHERE user_id IS NOT NULL)
    LEFT JOIN ({PERIOD_TOTALS}) USING (user_id, period)
    GROUP BY user_id, period)"""

TIMEFRAME_RANGE = f"""
SELECT request_id, period IS NOT NULL AS valid, period,
    today - {_PERIOD_INTERVAL} - INTERVAL 330 MINUTE AS start_ts,
    CASE WHEN valid THEN today + 1 - INTERVAL 330 MINUTE END AS end_ts
FROM (
    SELECT *, {_PERIOD} AS period, ({utc("requested_at")} + INTERVAL 330 MINUTE)::DATE AS today
    FROM summary_requests)"""

FILTER_USER_PERIOD = f"""
SELECT * FROM {ENTRIES}
WHERE user_id IN (SELECT user_id FROM summary_requests)
    AND ts >= '2024-02-29' AND ts < '2024-04-01'"""

USER_SUMMARY = f"SELECT user_id, period, total_sms, category_amounts FROM {_SUMMARIES}"

STORED_LEDGER_SUMMARY = f"""
WITH totals AS (
    SELECT user_id, coalesce(category, 'null') AS category, count(*) AS n_entries,
        {total()} AS total_amount
    FROM ({COMPACT_LEDGER})
    WHERE (ts + INTERVAL 330 MINUTE)::DATE BETWEEN '2024-02-29' AND '2024-03-31'
    GROUP BY 1, 2)
SELECT user_id, 'month' AS period, coalesce(sum(n_entries), 0)::BIGINT AS total_sms,
    {total("total_amount")} AS total_amount, {_AMOUNT_LIST} AS category_amounts
FROM (SELECT DISTINCT user_id FROM ledger_entries) LEFT JOIN totals USING (user_id)
WHERE user_id IS NOT NULL
GROUP BY user_id"""

SUMMARY_TOTAL = f"SELECT user_id, total_sms FROM {_SUMMARIES} WHERE period = 'year'"

CATEGORY_AMOUNT_MAP = f"""
SELECT user_id, amount_object AS category_amounts FROM {_SUMMARIES} WHERE period = 'year'"""

SUMMARY_JSON = f"""
SELECT user_id, {_response_json_sql("TIMESTAMP '2024-04-01'")} AS reply
FROM {_SUMMARIES}
WHERE period = 'month'"""

SUMMARY_ROWS = f"""
SELECT user_id, category, total_amount AS amount, 'Amount: $' || total_amount AS amount_text
FROM ({PERIOD_TOTALS})
WHERE period = 'month'"""

FORMAT_AMOUNT = f"SELECT entry_id, 'Amount: $' || amount AS amount_text FROM {ENTRIES}"

ANSWER_SUMMARY_REQUESTS = f"""
WITH asked AS (
    SELECT request_id, user_id, {_PERIOD} AS period, {utc("requested_at")} AS asked_at
    FROM summary_requests),
totals AS (
    SELECT request_id, category, count(*) AS n_entries, {total()} AS total_amount
    FROM asked JOIN {_NAMED_ENTRIES} USING (user_id)
    WHERE ts >= asked_at::DATE - {_PERIOD_INTERVAL} AND ts < asked_at::DATE + 1
    GROUP BY ALL),
answers AS (
    SELECT request_id, coalesce(sum(n_entries), 0)::BIGINT AS total_sms,
        count(category) AS n_categories, {total("total_amount")} AS total_amount,
        {_AMOUNT_OBJECT} AS amount_object
    FROM asked LEFT JOIN totals USING (request_id)
    WHERE period IS NOT NULL
    GROUP BY request_id)
SELECT request_id, user_id, if(period IS NULL, 'error', 'ok') AS status, period, total_sms,
    n_categories, total_amount, {_response_json_sql("asked_at")} AS reply
FROM asked LEFT JOIN answers USING (request_id)"""

LARGEST_ENTRIES = f"""
SELECT user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY amount DESC, entry_id)::INT AS place,
    entry_id, ts, category, amount
FROM {ENTRIES}
WHERE user_id IS NOT NULL AND ts >= '2023-03-31' AND ts < '2024-04-01'
QUALIFY place <= 5"""
