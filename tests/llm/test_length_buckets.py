from collections import Counter, defaultdict
from itertools import combinations

from hypothesis import given, settings
from hypothesis import strategies as st

from msgledger.llm import length_buckets
from msgledger.llm.length_buckets import (
    build_padded_batches,
    compute_optimal_buckets,
    plan_batches,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.llm.test_token_store import ids_of


@settings(deadline=None)
@given(
    histogram=st.dictionaries(
        st.integers(1, 60), st.integers(1, 10**12), min_size=1, max_size=9
    ),
    n_buckets=st.integers(1, 5),
)
def test_optimal_buckets_minimize_padding(histogram, n_buckets):
    def padded_size(bounds):
        return sum(
            n * min(bound for bound in bounds if bound >= size)
            for size, n in histogram.items()
        )

    *shorter, longest = sorted(histogram)
    candidates = [
        (*subset, longest)
        for n in range(n_buckets)
        for subset in combinations(shorter, n)
    ]
    optimal = compute_optimal_buckets(histogram, n_buckets)
    assert len(optimal) <= n_buckets and padded_size(optimal) == min(
        map(padded_size, candidates)
    )


def test_batches_are_full_within_budget_and_deterministic(
    spark, nothing_is_small, monkeypatch
):
    monkeypatch.setattr(length_buckets, "SEQUENCES_PER_CELL", 16)
    texts = [generate_text(n, n % 70) for n in range(400)] + ["many equal texts"] * 200
    docs = documents(spark, texts)
    options = {"max_length": 64, "n_buckets": 4, "token_budget": 256}
    plan = plan_batches(docs, **options)
    batches = defaultdict(list)
    token_counts = Counter()
    for row in plan.collect():
        batches[row.batch_id].append(row)
        token_counts[row.doc_id] += row.n_tokens
    assert token_counts == {n: len(ids_of(text)) for n, text in enumerate(texts)}
    assert sorted(batches) == list(range(len(batches)))
    for rows in batches.values():
        (length,) = {row.padded_length for row in rows}
        assert max(row.n_tokens for row in rows) <= length <= 256 / len(rows)
        assert sorted(row.batch_row for row in rows) == list(range(len(rows)))
    assert (
        sum(len(rows) < 256 // rows[0].padded_length for rows in batches.values()) <= 4
    )
    assert collect_sorted_rows(
        plan_batches(docs.repartition(3), **options)
    ) == collect_sorted_rows(plan)


def test_padded_batches_preserve_all_tokens_for_edge_case_rows(odd_docs):
    sequences = Counter()
    for batch in build_padded_batches(
        plan_batches(odd_docs, n_buckets=2), odd_docs, pad_id=-1
    ).collect():
        assert len(set(map(len, batch.ids))) == 1
        for length, ids in zip(batch.lengths, batch.ids):
            sequences[tuple(ids[:length])] += 1
            assert set(ids[length:]) <= {-1}
    token_ids = [ids_of(row[1]) for row in EDGE_CASE_ROWS]
    expected = (
        tuple(ids[n : n + 4096]) for ids in token_ids for n in range(0, len(ids), 4096)
    )
    assert sequences == Counter(expected)


def test_empty_input_produces_no_batches(no_docs):
    assert plan_batches(no_docs).isEmpty()
