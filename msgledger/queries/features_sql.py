"""DuckDB reference SQL for the feature queries."""

from msgledger.queries.shared_sql import (
    AMOUNT,
    GROUPED_AMOUNT,
    SEPARATOR_TOKENS,
    TRANSACTIONS,
    WORD_TOKENS,
    WORDS,
)

_CORPUS_SIZE = f"(SELECT count(*) FROM {TRANSACTIONS})"


def _counts(relation: str, tokens_expr: str) -> str:
    return f"""(
    SELECT msg_id, term, count(*)::INT AS n
    FROM (SELECT msg_id, unnest({tokens_expr}) AS term FROM {relation})
    GROUP BY ALL)"""


def _vocabulary_sql(tokens_expr: str, min_doc_percent: int = 0) -> str:
    return f"""(
    SELECT term, (row_number() OVER (ORDER BY sum(n) DESC, term) - 1)::INT AS term_index,
        sum(n)::BIGINT AS n_occurrences, count(*) AS n_messages,
        ln(({_CORPUS_SIZE} + 1) / (count(*) + 1)) AS idf
    FROM {_counts(TRANSACTIONS, tokens_expr)}
    GROUP BY term
    HAVING count(*) >= 2 AND 100 * count(*) >= {min_doc_percent} * {_CORPUS_SIZE}
    QUALIFY term_index < 262144)"""


def _tfidf_weights_sql(tokens_expr: str, min_doc_percent: int = 0) -> str:
    return f"""(
    SELECT *, n * idf AS weight
    FROM {_counts(TRANSACTIONS, tokens_expr)} JOIN {_vocabulary_sql(tokens_expr, min_doc_percent)} USING (term))"""


def _with_sender_index(relation: str) -> str:
    return f"""(
    WITH ranked AS (
        SELECT sender, row_number() OVER (ORDER BY count(*) DESC, sender) - 1 AS place
        FROM {TRANSACTIONS}
        WHERE sender IS NOT NULL
        GROUP BY sender)
    SELECT msg_id, sender, coalesce(place, (SELECT count(*) FROM ranked))::INT AS sender_index
    FROM {relation} LEFT JOIN ranked USING (sender))"""


TOKENIZE = f"""
SELECT msg_id, {SEPARATOR_TOKENS} AS tokens, len(tokens)::INT AS n_tokens FROM inbox_messages"""

REMOVE_STOPWORDS = f"""
SELECT msg_id, len({WORD_TOKENS})::INT AS n_tokens, {WORDS} AS words FROM inbox_messages"""

FIT_VOCABULARY = f"SELECT * EXCLUDE (idf) FROM {_vocabulary_sql(WORDS)}"

TERM_COUNTS = f"""
SELECT msg_id, term, n
FROM {_counts("inbox_messages", WORDS)} JOIN {_vocabulary_sql(WORDS)} USING (term)"""

TFIDF = f"SELECT msg_id, term, idf, weight FROM {_tfidf_weights_sql(WORDS)}"

INDEX_SENDER = f"SELECT * FROM {_with_sender_index('inbox_messages')}"

ASSEMBLE_FEATURES = f"""
SELECT msg_id, 'sender' AS feature, 0 AS slot, sender_index::DOUBLE AS value
FROM {_with_sender_index(TRANSACTIONS)}
UNION ALL
SELECT msg_id, 'term:' || term, term_index + 1, weight FROM {_tfidf_weights_sql(SEPARATOR_TOKENS)}
UNION ALL
SELECT msg_id, 'amount', (SELECT count(*)::INT + 1 FROM {_vocabulary_sql(SEPARATOR_TOKENS)}), {AMOUNT}
FROM {TRANSACTIONS}"""

SCALE_FEATURES = f"""
WITH raw AS (
    SELECT msg_id, 'sender' AS feature, sender_index::DOUBLE AS value
    FROM {_with_sender_index(TRANSACTIONS)}
    UNION ALL
    SELECT msg_id, 'term:' || term, weight FROM {_tfidf_weights_sql(WORDS, 1)}
    UNION ALL
    SELECT msg_id, 'amount', {GROUPED_AMOUNT} FROM {TRANSACTIONS}),
centred AS (
    SELECT *, {_CORPUS_SIZE} AS size,
        sum(value) OVER (PARTITION BY feature) / {_CORPUS_SIZE} AS mean
    FROM raw),
spread AS (
    SELECT feature, sqrt((sum((value - mean) ** 2) + (size - count(*)) * mean ** 2)
        / nullif(size - 1, 0)) AS deviation
    FROM centred
    GROUP BY feature, size, mean)
SELECT msg_id, feature, if(deviation > 0, value / deviation, 0) AS value
FROM raw JOIN spread USING (feature)"""
