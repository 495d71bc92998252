from collections import Counter

import numpy as np
import pytest

from msgledger.llm.mixing import (
    MixSettings,
    sample_shard_counts,
    mix_sources,
    permute_indices,
    compute_source_targets,
)
from msgledger.llm.queries import repeating_weights
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    collect_row_counts,
    documents,
    split_words,
)


@pytest.mark.parametrize(
    "sizes, weights, expected",
    [
        ([100, 100, 40], [5, 2, 1], [150, 60, 30]),
        ([10, 50, 340], [5, 2, 1], [30, 150, 220]),
        ([0, 90, 10], [5, 1, 0], [0, 100, 0]),
        ([1, 99], [1, 0], [3, 0]),
    ],
)
def test_excess_over_three_epochs_is_redistributed(sizes, weights, expected):
    assert compute_source_targets(sizes, weights, 1.0, 3) == expected


@pytest.mark.parametrize("size", [1, 2, 5, 64, 1000])
def test_different_keys_produce_different_permutations(size):
    indices = np.arange(size)
    first, second = (
        permute_indices(indices, np.full(size, size), np.full(size, k, "u8"))
        for k in (1, 2)
    )
    assert sorted(first) == sorted(second) == list(indices)
    assert size < 64 or (
        np.mean(first == second) < 0.1 and np.mean(first == indices) < 0.1
    )


def test_shard_counts_are_multinomial():
    rng = np.random.default_rng(0)
    remaining = np.array([10**12, 3 * 10**12])
    first_source_counts = [
        sample_shard_counts(rng, remaining, 400)[0] for _ in range(3000)
    ]
    assert (np.mean(first_source_counts), np.var(first_source_counts)) == pytest.approx(
        (100, 75), rel=0.1
    )
    assert sample_shard_counts(rng, np.array([3, 0, 1]), 4).tolist() == [3, 0, 1]


def test_blocks_meet_source_targets_and_sample_words_evenly(
    spark, nothing_is_small, tmp_path
):
    sources = ["hot"] * 200 + ["mid"] * 80 + ["rare"] * 5
    rows = [
        (
            n,
            " ".join(f"{source}:{n}:{position}" for position in range(n % 23)),
            "en",
            source,
        )
        for n, source in enumerate(sources)
    ]
    docs = documents(spark, rows)
    weights = {"hot": 1, "mid": 2, "rare": 5}
    settings = MixSettings(block_words=8, shard_blocks=4, cells=7)
    mix = mix_sources(docs, weights, settings)
    mix.write_shards(f"{tmp_path}/mix")
    blocks = spark.read.parquet(f"{tmp_path}/mix").collect()
    usage = mix.usage().collect()

    word_counts = Counter()
    for block in blocks:
        words = [word for piece in block.pieces for word in piece.text.split()]
        assert len(words) == block.n_words and all(
            word.startswith(block.source) for word in words
        )
        word_counts.update(words)
    assert len({(block.shard, block.slot) for block in blocks}) == len(blocks)
    assert sum(block.n_words != 8 for block in blocks) <= 6
    assert set(Counter(block.shard for block in blocks).values()) <= {3, 4, 5}
    for source, epochs in (("hot", {0, 1}), ("mid", {2, 3}), ("rare", {3})):
        counts = [
            word_counts[word]
            for row in rows
            if row[3] == source
            for word in row[1].split()
        ]
        (target,) = {row.target for row in usage if row.source == source}
        assert set(counts) == epochs and sum(counts) == round(target)
    expected_usage = {
        doc_id: sum(word_counts[word] for word in text.split())
        for doc_id, text, *_ in rows
    }
    assert {row.doc_id: row.taken for row in usage} == expected_usage
    repartitioned_mix = mix_sources(docs.repartition(3), weights, settings)
    assert collect_sorted_rows(repartitioned_mix.usage()) == collect_sorted_rows(
        mix.usage()
    )


def test_usage_includes_all_edge_case_rows(odd_docs):
    mix = mix_sources(odd_docs, repeating_weights)
    usage = mix.usage()
    assert collect_row_counts(usage, "doc_id", "size") == Counter(
        (r[0], len(split_words(r[1]))) for r in EDGE_CASE_ROWS
    )
    assert usage.filter("not source <=> 'a' and taken <> 3 * size").isEmpty()
    assert len(set(usage.selectExpr("sum(size)", "sum(taken)").first())) == 1
    assert_columns_preserved(mix.documents(), odd_docs)
    assert collect_row_counts(mix.documents().filter("doc_id = -7"), "text") == {
        (EDGE_CASE_ROWS[9][1],): 3
    }


def test_empty_input_produces_empty_mix(no_docs):
    mix = mix_sources(no_docs, repeating_weights)
    assert mix.usage().isEmpty() and mix.blocks().isEmpty()
