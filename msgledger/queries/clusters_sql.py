"""DuckDB reference SQL for the cluster and label queries."""

from msgledger.queries.shared_sql import (
    INBOX,
    LIVE_LABELS,
    SEPARATOR_TOKENS,
    TRANSACTIONS,
    WORDS,
    with_clusters,
    categorized,
    month,
    total,
)


def _cluster_ids_sql(model_name: str) -> str:
    return f"""(
    SELECT unnest(range(len(centres)))::INT AS cluster
    FROM saved_models
    WHERE model_name = '{model_name}')"""


CLUSTER_REPRESENTATIVES = f"""
SELECT cluster, msg_id, sender, content, amount
FROM {with_clusters(TRANSACTIONS, "live")}
QUALIFY msg_id = min(msg_id) OVER (PARTITION BY cluster)"""

LABEL_CLUSTERS = f"""
WITH typed AS (
    SELECT * FROM label_answers
    QUALIFY count(*) FILTER (answer IN ('q', 'Q')) OVER (ORDER BY answer_no) = 0),
last_answers AS (
    SELECT cluster, nullif(arg_max_null(answer, answer_no), '') AS label
    FROM typed
    GROUP BY cluster)
SELECT * FROM last_answers JOIN ({CLUSTER_REPRESENTATIVES}) USING (cluster)"""

LABEL_LAST_WINS = f"""
SELECT cluster, label, count(msg_id) AS n_messages
FROM {LIVE_LABELS} LEFT JOIN {with_clusters("inbox_messages", "live")} USING (cluster)
WHERE cluster IS NOT NULL
GROUP BY ALL"""

CARRY_LABELS_FORWARD = f"""
WITH ballots AS (
    SELECT new.cluster, old.category
    FROM {categorized(TRANSACTIONS)} old
    JOIN {with_clusters(TRANSACTIONS, "candidate")} new USING (msg_id)),
sizes AS (SELECT cluster, count(*) AS size FROM ballots GROUP BY cluster),
winners AS (
    SELECT cluster, category AS label, count(*) AS votes
    FROM ballots
    WHERE category <> 'Unknown'
    GROUP BY cluster, category
    QUALIFY row_number() OVER (PARTITION BY cluster ORDER BY votes DESC, category) = 1)
SELECT cluster, label, coalesce(size, 0) AS n_messages, coalesce(votes, 0) AS n_votes,
    n_votes / size AS agreement
FROM {_cluster_ids_sql("candidate")} LEFT JOIN sizes USING (cluster) LEFT JOIN winners USING (cluster)"""

RELABEL_IMPACT = f"""
SELECT user_id, category AS old_category,
    CASE WHEN new.cluster IS NULL THEN 'Unknown' ELSE new.label END AS new_category,
    count(*) AS n_messages, {total("old.amount")} AS moved_amount
FROM {categorized("inbox_messages")} old
LEFT JOIN ({LABEL_CLUSTERS}) new ON old.cluster = new.cluster
WHERE old_category IS DISTINCT FROM new_category
GROUP BY ALL"""

CLUSTER_PROFILE = f"""
WITH members AS {with_clusters("inbox_messages", "live")},
measures AS (
    SELECT cluster, count(msg_id) AS n_messages, count(DISTINCT user_id) AS n_users,
        {total()} AS total_amount, min(amount) AS min_amount,
        list(amount ORDER BY amount)[(count(*) + 1) // 2] AS median_amount,
        max(amount) AS max_amount
    FROM {_cluster_ids_sql("live")} LEFT JOIN members USING (cluster)
    GROUP BY cluster),
top_senders AS (
    SELECT cluster, sender
    FROM members
    WHERE sender IS NOT NULL
    GROUP BY cluster, sender
    QUALIFY row_number() OVER (PARTITION BY cluster ORDER BY count(*) DESC, sender) = 1)
SELECT m.cluster, CASE WHEN l.cluster IS NULL THEN 'Unknown' ELSE l.label END AS category,
    m.* EXCLUDE (cluster), sender AS top_sender
FROM measures m
LEFT JOIN {LIVE_LABELS} l ON m.cluster = l.cluster
LEFT JOIN top_senders t ON m.cluster = t.cluster"""

CLUSTER_TOP_TERMS = f"""
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY cluster) AS size, count(*) OVER () AS corpus_size
    FROM {with_clusters(TRANSACTIONS, "candidate")}),
counts AS (
    SELECT cluster, size, corpus_size, term, count(*) AS n_messages
    FROM (SELECT *, unnest(list_distinct({WORDS})) AS term FROM members)
    GROUP BY ALL)
SELECT cluster,
    row_number() OVER (PARTITION BY cluster ORDER BY n_messages DESC, term)::INT AS place,
    term, n_messages,
    (n_messages / size) / (sum(n_messages) OVER (PARTITION BY term) / corpus_size) AS lift
FROM counts
QUALIFY place <= 10"""

CLUSTER_REVIEW_EXAMPLES = f"""
WITH examples AS (
    SELECT cluster, msg_id, sender, content, distance
    FROM {with_clusters(TRANSACTIONS, "candidate")}
    QUALIFY msg_id = min(msg_id) OVER (PARTITION BY sender, content)),
listed AS (
    SELECT *, 'nearest' AS kind, round(distance, 6) AS standing FROM examples
    UNION ALL
    SELECT *, 'farthest', -round(distance, 6) FROM examples)
SELECT cluster, kind,
    row_number() OVER (PARTITION BY cluster, kind ORDER BY standing, msg_id)::INT AS place,
    msg_id, sender, content, distance
FROM listed
QUALIFY place <= 5"""

MODEL_DRIFT_BY_MONTH = f"""
SELECT {month("seen_at")} AS month, count(*) AS n_messages,
    count(*) FILTER (NOT coalesce(list_contains(senders, sender), false)) AS n_unseen_sender,
    sum(len(tokens))::BIGINT AS n_tokens,
    sum(len(list_filter(tokens, lambda t: NOT list_contains(known, t))))::BIGINT
        AS n_unknown_tokens,
    count(*) FILTER (category IS NULL OR category = 'Unknown') AS n_unlabelled,
    avg(distance) AS mean_distance
FROM (SELECT *, {SEPARATOR_TOKENS} AS tokens, 'live' AS model_name FROM {categorized(INBOX)})
JOIN (SELECT *, list_transform(terms, lambda t: t.term) AS known FROM saved_models)
    USING (model_name)
GROUP BY 1"""

COMPARE_MODELS = f"""
SELECT live.cluster AS live_cluster, candidate.cluster AS candidate_cluster, count(*) AS n_messages,
    {total("live.amount")} AS total_amount,
    count(*) / sum(count(*)) OVER (PARTITION BY live.cluster) AS share
FROM {with_clusters("inbox_messages", "live")} live
JOIN {with_clusters("inbox_messages", "candidate")} candidate USING (msg_id)
GROUP BY live.cluster, candidate.cluster"""
