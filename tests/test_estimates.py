"""Check that sketches and samples stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, when

from msgledger.operators import sketches
from msgledger.operators.cluster_reports import sample_for_labelling
from msgledger.queries import clusters, ledger, messages
from msgledger.queries.scoring_sql import LABEL_LOOKUP
from msgledger.queries.shared_sql import ENTRIES, INBOX, month
from tests.building import utc
from tests.comparing import collect_sorted_rows, fetch_sql_rows


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_active_users(spark, data_dir):
    exact = fetch_sql_rows(
        data_dir,
        f"""SELECT {month("ts")} AS month, coalesce(category, 'null') AS name, count(*) AS n,
            sum(amount) AS amount, count(DISTINCT user_id) AS users
        FROM {ENTRIES} WHERE ts IS NOT NULL GROUP BY CUBE (month, name)""",
    )
    rows = ledger.approx_active_users(spark, data_dir).collect()
    estimates = {(row.month, row.category): row for row in rows}
    assert len(estimates) == len(exact)
    for group in exact:
        row = estimates[group["month"], group["name"]]
        assert (row.n_entries, row.total_amount) == (group["n"], group["amount"])
        assert row.n_users == pytest.approx(group["users"], rel=0.05, abs=2)


def test_amount_quantiles(spark, data_dir):
    sql = f"SELECT category, list(amount ORDER BY amount) AS a FROM {ENTRIES} WHERE amount > 0"
    exact = {
        group["category"]: group["a"]
        for group in fetch_sql_rows(data_dir, f"{sql} GROUP BY 1")
    }
    rows = ledger.approx_amount_quantiles(spark, data_dir).collect()
    assert {row.category: row.n_entries for row in rows} == {
        c: len(a) for c, a in exact.items()
    }
    for row in rows:
        amounts = exact[row.category]
        tolerance = 0.001 * row.n_entries + 1
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = bisect_left(amounts, value) + 1
            max_rank = bisect_right(amounts, value)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * row.n_entries <= max_rank + tolerance
            )


def test_frequent_senders(spark, data_dir):
    sql = f"SELECT {month('seen_at')} AS month, list(sender) AS senders FROM {INBOX}"
    exact = fetch_sql_rows(data_dir, f"{sql} WHERE sender IS NOT NULL GROUP BY 1")
    estimates = {
        row.month: row
        for row in messages.approx_frequent_senders(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact)
    for group in exact:
        assert_frequent_sender_estimates(
            estimates[group["month"]], Counter(group["senders"])
        )


def test_frequent_senders_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    sender = when(row_id % 100 == 0, "edge").when(row_id % 130 == 1, "below")
    df = spark.range(200_000).select(
        sender.otherwise(row_id.cast("string")).alias("sender"),
        lit(utc(2024, 1, 1)).alias("seen_at"),
    )
    (row,) = sketches.find_frequent_senders(df).collect()
    assert_frequent_sender_estimates(
        row, Counter(df.toArrow().column("sender").to_pylist())
    )


def assert_frequent_sender_estimates(row, exact_counts: Counter) -> None:
    total = exact_counts.total()
    reported_senders = [entry.sender for entry in row.senders]
    assert row.month_messages == total
    assert reported_senders == sorted(set(reported_senders))
    assert {
        sender for sender, count in exact_counts.items() if count >= 0.01 * total
    } <= set(reported_senders)
    for sender, estimate in row.senders:
        assert exact_counts[sender] >= 0.008 * total
        assert abs(estimate - exact_counts[sender]) <= 0.002 * total


def test_sample_covers_every_cluster_and_is_unbiased(spark, data_dir):
    ids_by_cluster = {}
    for row in fetch_sql_rows(data_dir, f"{LABEL_LOOKUP} ORDER BY msg_id"):
        ids_by_cluster.setdefault((row["cluster"], row["category"]), []).append(
            row["msg_id"]
        )
    sample = clusters.sample_for_labelling(spark, data_dir).orderBy("msg_id").collect()
    ranks = []
    for key, ids in ids_by_cluster.items():
        cluster_sample = [row for row in sample if (row.cluster, row.category) == key]
        assert [row.draw_no for row in cluster_sample] == list(
            range(1, min(20, len(ids)) + 1)
        )
        assert {row.cluster_size for row in cluster_sample} == {len(ids)}
        ranks += [(ids.index(row.msg_id) + 0.5) / len(ids) for row in cluster_sample]
    assert len(ranks) == len(sample)
    assert sum(ranks) / len(ranks) == pytest.approx(
        0.5, abs=5 / math.sqrt(12 * len(ranks))
    )


def test_sample_depends_on_seed_but_not_on_partitioning(odd):
    def collect_sample(num_partitions: int, seed: int) -> list[tuple]:
        transactions = odd.transactions().repartition(num_partitions)
        return collect_sorted_rows(
            sample_for_labelling(transactions, odd.live, seed=seed)
        )

    assert (
        collect_sample(1, seed=1)
        == collect_sample(5, seed=1)
        != collect_sample(5, seed=2)
    )
