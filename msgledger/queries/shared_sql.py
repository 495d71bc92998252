"""DuckDB SQL fragments shared by the reference queries. Timestamps are returned in UTC."""

from msgledger.functions.text import STOP_WORDS, TRANSACTION_KEYWORDS

KEYWORD_PATTERN = "|".join(TRANSACTION_KEYWORDS)
IS_TRANSACTION = f"regexp_matches(content, '{KEYWORD_PATTERN}')"
TRANSACTIONS = f"(SELECT * FROM inbox_messages WHERE {IS_TRANSACTION})"

_WHITESPACE_PATTERN = r"[\s\x0b\x85\p{Z}]*"
_BASIC_NUMBER = rf"regexp_extract(content, '(?i)(?:rs\.?|inr){_WHITESPACE_PATTERN}(\p{{Nd}}+(?:[.,]\p{{Nd}}+)?)', 1)"
_GROUPED_NUMBER = (
    r"regexp_extract(content, '(?i)(?:^|[^\pL\pM\p{Nd}\p{Pc}])(?:inr|rs)\.?"
    rf"{_WHITESPACE_PATTERN}([0-9]+(?:,[0-9]+)*(?:\.[0-9]+)?)', 1)"
)


def cents(text: str) -> str:
    return f"coalesce(TRY_CAST({text} AS DECIMAL(18,2)), 0)"


def total(amount: str = "amount", only: str = "true") -> str:
    return f"coalesce(sum({amount}) FILTER ({only}), 0)::DECIMAL(38,2)"


def utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def month(timestamp: str) -> str:
    return f"date_trunc('month', {timestamp})::DATE"


AMOUNT = cents(f"translate({_BASIC_NUMBER}, '०१२३४५६७८९,', '0123456789')")
GROUPED_AMOUNT = cents(f"replace({_GROUPED_NUMBER}, ',', '')")

# Preserve the combining dot that Unicode lowercasing gives a dotted capital I; DuckDB drops it.
_NORMALIZED_TEXT = (
    "lower(replace(coalesce(content, ''), 'İ', 'i\N{COMBINING DOT ABOVE}'))"
)
_STOP_LIST = ", ".join("'{}'".format(word.replace("'", "''")) for word in STOP_WORDS)
SEPARATOR_TOKENS = rf"regexp_extract_all({_NORMALIZED_TEXT}, '[\s\x0b]+|[^\w]+')"
WORD_TOKENS = rf"regexp_extract_all({_NORMALIZED_TEXT}, '\w+')"
WORDS = (
    f"list_filter({WORD_TOKENS}, lambda word: NOT list_contains([{_STOP_LIST}], word))"
)

INBOX = f"""(
    SELECT * REPLACE ({utc("seen_at")} AS seen_at), epoch_ms(ts_ms) AS ts FROM inbox_messages)"""

INBOX_WITH_CURSOR = f"""(
    SELECT m.*, coalesce(c.cursor_ms, 0) AS cursor_ms
    FROM {INBOX} m LEFT JOIN sync_cursors c USING (user_id))"""

PREVIOUS_READS_MAX_TS = """max(ts_ms) OVER (
    PARTITION BY user_id ORDER BY seen_at GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

INBOX_WITH_READ_CURSOR = f"""(
    SELECT * REPLACE (greatest(cursor_ms, {PREVIOUS_READS_MAX_TS}) AS cursor_ms)
    FROM {INBOX_WITH_CURSOR})"""

ENTRIES = f"""(
    SELECT entry_id, user_id, {utc("ts")} AS ts, category, {cents("amount::VARCHAR")} AS amount
    FROM ledger_entries)"""

LIVE_LABELS = """(
    SELECT cluster, arg_max_null(label, line_no) AS label FROM cluster_labels GROUP BY cluster)"""


def with_clusters(relation: str, model_name: str) -> str:
    """Build SQL adding amount, cluster and distance to ``relation`` using dense feature vectors."""
    tokens = SEPARATOR_TOKENS if model_name == "live" else WORD_TOKENS
    return f"""(
    WITH model AS (SELECT * FROM saved_models WHERE model_name = '{model_name}'),
    parsed AS (SELECT *, {AMOUNT} AS amount, {tokens} AS tokens FROM {relation}),
    featured AS (
        SELECT parsed.*, centres, list_transform(
            [coalesce(list_position(senders, sender) - 1, len(senders))::DOUBLE]
            || list_transform(terms,
                lambda t: t.idf * len(list_filter(tokens, lambda x: x = t.term)))
            || [amount::DOUBLE],
            lambda value, i: value * scales[i]) AS features
        FROM parsed JOIN model ON model_name = '{model_name}'),
    measured AS (
        SELECT * EXCLUDE (tokens, centres, features),
            list_transform(centres, lambda centre: list_distance(features, centre)) AS distances
        FROM featured)
    SELECT * EXCLUDE (distances),
        (list_position(distances, list_min(distances)) - 1)::INT AS cluster,
        list_min(distances) AS distance
    FROM measured)"""


def categorized(relation: str) -> str:
    """Build SQL adding amount, cluster and category to ``relation`` using the live model."""
    return f"""(
    SELECT a.*, CASE WHEN l.cluster IS NULL THEN 'Unknown' ELSE l.label END AS category
    FROM {with_clusters(relation, "live")} a LEFT JOIN {LIVE_LABELS} l ON a.cluster = l.cluster)"""


def merged_ledger_sql(new_entries: str, kept: str = "true") -> str:
    """Build SQL merging ``new_entries`` with the ledger entries matching the ``kept`` predicate."""
    return f"""
SELECT user_id, date_trunc('millisecond', ts) AS ts, category, {total()} AS amount
FROM (
    SELECT user_id, ts, category, amount FROM {ENTRIES} WHERE {kept}
    UNION ALL
    SELECT user_id, ts, category, amount FROM {new_entries})
GROUP BY ALL"""


def local_timestamp_sql(text: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN TRY_CAST({text} AS TIMESTAMP) END"


def _object_array_sql(value: str) -> str:
    """Build SQL converting a JSON array of objects to a list, and any other value to null."""
    return f"""CASE WHEN json_type({value}) = 'ARRAY'
        AND len(list_filter(json_type({value}, '$[*]'), lambda t: t <> 'OBJECT')) = 0
        THEN json_extract({value}, '$[*]') END"""


_EPOCH_TIME = """CASE WHEN json_type(element, '$.timestamp') IN ('BIGINT', 'UBIGINT')
    AND TRY_CAST(element ->> 'timestamp' AS BIGINT) BETWEEN -62135596800000 AND 253402300799999
    THEN epoch_ms(TRY_CAST(element ->> 'timestamp' AS BIGINT)) END"""

PARSED_UPLOADS = f"""(
    SELECT *, {_object_array_sql("json_extract(envelope, '$.smsData')")} AS elements
    FROM (
        SELECT upload_id, received_at, TRY_CAST(body AS JSON) AS envelope
        FROM (SELECT DISTINCT * FROM sync_uploads)))"""

UPLOAD_MESSAGES = f"""(
    SELECT upload_id, received_at, (place - 1)::INT AS pos, envelope ->> 'userId' AS user_id,
        {_EPOCH_TIME} AS ts, element ->> 'sender' AS sender, element ->> 'content' AS content
    FROM (
        SELECT *, unnest(elements) AS element, generate_subscripts(elements, 1) AS place
        FROM {PARSED_UPLOADS}))"""

_RECORD_TIME = rf"""coalesce({_EPOCH_TIME}, {local_timestamp_sql("(element ->> 'timestamp')")},
    CASE WHEN regexp_full_match(element ->> 'timestamp', '[\d-]{{10}}T[\d:.]+(Z|[+-][\d:]+)')
    THEN date_trunc('millisecond', {utc("TRY_CAST(element ->> 'timestamp' AS TIMESTAMPTZ)")})
    END)"""

PARSED_JOBS = f"""(
    SELECT *, list_transform(elements, lambda element: {_RECORD_TIME}) AS times
    FROM (
        SELECT *, {_object_array_sql("TRY_CAST(payload AS JSON)")} AS elements
        FROM (SELECT DISTINCT * FROM scoring_jobs)))"""

JOB_RECORDS = f"""(
    SELECT job_id, (place - 1)::INT AS pos, user_id, ts, element ->> 'category' AS category,
        {cents("json_extract(element, '$.amount')::VARCHAR")} AS amount
    FROM (
        SELECT job_id, user_id, unnest(elements) AS element, unnest(times) AS ts,
            generate_subscripts(elements, 1) AS place
        FROM {PARSED_JOBS}
        WHERE exit_code = 0 AND list_count(times) = len(elements)))"""

FILE_RECORDS = r"""(
    WITH lines AS (
        SELECT file_id, unnest(regexp_extract_all(body, '(?:"[^"]*"|[^"\r\n])+')[2:]) AS line
        FROM message_files),
    split AS (
        SELECT file_id, list_transform(
            regexp_extract_all(',' || line, ',((?:"[^"]*")+|[^,]*)', 1),
            lambda f: nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')) AS fields
        FROM lines)
    SELECT file_id, fields[1] AS time_text, fields[2] AS sender, fields[3] AS content FROM split)"""
