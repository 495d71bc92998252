import random
from collections import Counter
from fractions import Fraction

import pyarrow.parquet as pq
import pytest

from msgledger.llm.line_dedup import deduplicate_lines, drop_repeated_lines
from msgledger.llm.queries import line_dedup
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    collect_row_counts,
    documents,
    replace_random_words,
    generate_text,
    split_words,
    with_conflicting_columns,
)


def brute_force_line_dedup(texts, threshold):
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    seen_word_sets, results = [], []
    for doc_id, text in enumerate(texts):
        lines, retained_lines = text.split("\n"), []
        for line in lines:
            words = set(split_words(line))
            matches = (
                denominator * len(words & seen) >= numerator * len(words | seen)
                for seen in seen_word_sets
            )
            if not words or not any(matches):
                retained_lines.append(line)
            seen_word_sets.append(words)
        results.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return results


def generate_near_duplicate_texts():
    """Generate texts with variable-length lines near the similarity threshold and one large near-duplicate cluster."""
    rng = random.Random(1)
    lines = [generate_text(n, rng.randint(0, 12), 16) for n in range(400)]
    for n, size in enumerate([9, 20, 63, 64, 130, 300, 700]):
        base = generate_text(n, size, 3000)
        lines += [
            replace_random_words(base, 100 * n + k, rng.randint(0, size // 5))
            for k in range(12)
        ]
        lines += [" ".join(base.split()[: size * 4 // 5 + k]) for k in (-1, 0, 1)]
    lines += [
        replace_random_words(generate_text(99, 25), 1000 + k, rng.randint(0, 3))
        for k in range(300)
    ]
    rng.shuffle(lines)
    return ["\n".join(lines[start : start + 4]) for start in range(0, len(lines), 4)]


@pytest.mark.parametrize("threshold", [0.5, 1.0])
def test_matches_brute_force(spark, threshold):
    texts = generate_near_duplicate_texts()
    result = deduplicate_lines(documents(spark, texts), threshold)
    assert collect_sorted_rows(result) == brute_force_line_dedup(texts, threshold)


def test_matches_brute_force_without_broadcast_joins(spark, nothing_is_small):
    texts = generate_near_duplicate_texts()
    assert collect_sorted_rows(
        deduplicate_lines(documents(spark, texts))
    ) == brute_force_line_dedup(texts, 0.8)


def test_query_matches_brute_force(spark, small_dir):
    texts = (
        pq.read_table(f"{small_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    assert collect_sorted_rows(line_dedup(spark, small_dir)) == brute_force_line_dedup(
        texts, 0.8
    )


def test_preserves_edge_case_rows_and_drops_emptied_documents(spark):
    duplicate_line_rows = [
        (8, "one\n", "en", "a"),
        (None, "one\n\nnew\nnew", "en", "a"),
    ]
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS + duplicate_line_rows)
    )
    result = drop_repeated_lines(docs)
    assert collect_row_counts(result, "doc_id", "text") == Counter(
        [*(r[:2] for r in EDGE_CASE_ROWS), (None, "\nnew")]
    )
    assert_columns_preserved(result, docs)


def test_empty_input_returns_no_rows(no_docs):
    assert deduplicate_lines(no_docs).isEmpty()
