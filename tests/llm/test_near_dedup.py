import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from msgledger.llm import near_dedup
from msgledger.llm.components import connected_components
from msgledger.llm.near_dedup import drop_near_duplicates, find_duplicate_clusters
from msgledger.llm.queries import near_dedup as near_dedup_query
from msgledger.llm.runtime import keep
from msgledger.llm.weighted_sampling import WeightedMinHashSampler
from msgledger.session import create_local_dataframe
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    collect_row_counts,
    documents,
    replace_random_words,
    generate_text,
    split_words,
)


def brute_force_duplicate_classes(texts):
    """Cluster texts by all-pairs weighted Jaccard similarity and return ``(doc_id, class_id)`` pairs."""

    def count_shingles(text):
        words = split_words(text.lower())
        return Counter(tuple(words[n : n + 5]) for n in range(max(1, len(words) - 4)))

    counts = {text: count_shingles(text) for text in texts}
    doc_freq = Counter(
        shingle for doc_shingles in counts.values() for shingle in doc_shingles
    )
    idf = {
        shingle: math.log(math.e + math.log(len(counts) / n))
        for shingle, n in doc_freq.items()
    }
    vectors = [
        {s: (1 + math.log(n)) * idf[s] for s, n in counts[text].items()}
        for text in texts
    ]
    totals, cluster_ids = [sum(vector.values()) for vector in vectors], list(
        range(len(texts))
    )
    for a, b in combinations(range(len(texts)), 2):
        shared = vectors[a].keys() & vectors[b].keys()
        overlap = sum(
            min(vectors[a][shingle], vectors[b][shingle]) for shingle in shared
        )
        if overlap >= 0.8 * (totals[a] + totals[b] - overlap) - 1e-9:
            min_id, max_id = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return list(enumerate(cluster_ids))


@pytest.mark.parametrize("size", [3, 200, 3000])
def test_minhash_collision_rate_approximates_weighted_jaccard(size):
    rng = np.random.default_rng(size)
    sampler = WeightedMinHashSampler(2000, seed=0)
    elements = rng.integers(2**63, size=size).astype(np.uint64)
    weights_a, weights_b = rng.uniform(0.2, 9, (2, size))
    collision_rate = np.mean(
        sampler.sample(elements, weights_a)
        == sampler.sample(elements[1:], weights_b[1:])
    )
    weights_b[0] = 0
    similarity = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert collision_rate == pytest.approx(similarity, abs=0.04)


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [*zip(chain, chain[1:]), *((200, leaf) for leaf in range(100, 150))]
    roots = connected_components(
        create_local_dataframe(spark, edges, "node long, other long"), keep
    )
    star = [(node, 100) for node in (*range(101, 150), 200)]
    assert (
        collect_sorted_rows(roots, "node", "root")
        == [(node, 0) for node in range(1, 40)] + star
    )


def test_matches_brute_force_across_many_blocks(spark, nothing_is_small, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(near_dedup, "TEXT_BYTES_PER_SLICE", 30_000)
    base_words = generate_text(1, 600).split()
    texts = [" ".join(base_words[start : start + 200]) for start in range(0, 400, 17)]
    texts += [replace_random_words(generate_text(2, 200), n, n % 7) for n in range(120)]
    texts += [
        f"{generate_text(3, 80)} {generate_text(100 + n, 5 + n)}" for n in range(60)
    ]
    texts += [
        generate_text(4, 50),
        generate_text(4, 50).upper(),
        "too short",
        "Too  short",
        "short too",
        "a " * 99,
    ]
    random.Random(0).shuffle(texts)
    clusters = find_duplicate_clusters(documents(spark, texts))
    expected = brute_force_duplicate_classes(texts)
    sizes = Counter(cluster_id for _, cluster_id in expected)
    assert collect_sorted_rows(clusters) == [
        (n, cluster_id, sizes[cluster_id]) for n, cluster_id in expected
    ]


def test_query_matches_brute_force(spark, small_dir):
    texts = (
        pq.read_table(f"{small_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    assert collect_sorted_rows(
        near_dedup_query(spark, small_dir), "doc_id", "class_id"
    ) == brute_force_duplicate_classes(texts)


def test_deduplicates_edge_case_rows(odd_docs):
    result = drop_near_duplicates(odd_docs)
    expected = {row[:2] for row in EDGE_CASE_ROWS} - {(2, ""), (None, None)}
    assert collect_row_counts(result, "doc_id", "text") == Counter(expected)
    assert_columns_preserved(result, odd_docs)


def test_empty_input_returns_no_rows(no_docs):
    assert find_duplicate_clusters(no_docs).isEmpty()
