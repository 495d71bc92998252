import math
import random
from collections import Counter

import pytest

from msgledger.llm.quality import QualitySettings, assess_quality, drop_low_quality
from msgledger.llm.queries import quality_verdicts, read
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    collect_row_counts,
    documents,
    generate_text,
    split_words,
    with_conflicting_columns,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        n + k for n, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def generate_sentences(seed, n_words, common_words):
    rng = random.Random(seed)
    rare_words = ("".join(rng.choices("abcdefghij", k=6)) for _ in range(n_words))
    return " ".join(
        rng.choice(common_words) if common_words and rng.random() < 0.4 else w
        for w in rare_words
    )


def test_base_metrics_match_brute_force(spark):
    texts = [generate_text(n, n, 2) for n in range(90)]
    texts += [
        "a\n\n \n \na\na \n#*$%&|<> ^",
        "x " * 30_000,
        f"{generate_text(1, 9)}\t" * 2 + generate_text(2, 42),
    ]
    rows = EDGE_CASE_ROWS + [(100 + n, text, "en", "a") for n, text in enumerate(texts)]
    result = assess_quality(with_conflicting_columns(documents(spark, rows)))
    assert collect_row_counts(result, "doc_id", *METRIC_COLUMNS) == Counter(
        (r[0], *compute_quality_metrics(r[1])) for r in rows
    )
    assert result.filter("kept is null or (kept and base_failed)").isEmpty()


def test_documents_are_compared_to_their_language_profile(spark, nothing_is_small):
    english = ["the", "of", "and", "to"]
    german = ["der", "die", "und", "zu"]
    rows = [(n, generate_sentences(n, 300, english), "en", "a") for n in range(40)]
    rows += [(n, generate_sentences(n, 300, german), "de", "a") for n in range(40, 60)]
    rows += [
        (60, generate_sentences(60, 25, []), "en", "a"),
        (61, generate_sentences(61, 300, []), None, "a"),
        (62, generate_sentences(62, 300, []), "rare", "a"),
        (100, generate_sentences(100, 300, german), "en", "a"),
        (101, generate_sentences(101, 300, []), "en", "a"),
        (102, generate_sentences(102, 30, english).upper(), "en", "a"),
        (103, generate_sentences(103, 300, english).replace(" ", "### "), None, "a"),
    ]
    rejected_df = assess_quality(documents(spark, rows)).filter("not kept")
    assert set(collect_row_counts(rejected_df, "doc_id", "base_failed")) == {
        (n, False) for n in range(100, 104)
    }


def test_duplicate_texts_do_not_skew_language_profile(spark):
    valid_texts = [
        generate_sentences(n, 300, ["the", "of", "and", "to"]) for n in range(40)
    ]
    spam_text = generate_sentences(99, 300, ["buy", "now", "cheap"]).upper()
    accepted_df = assess_quality(
        documents(spark, valid_texts + [spam_text] * 60)
    ).filter("kept")
    assert set(collect_row_counts(accepted_df, "doc_id")) == {(n,) for n in range(40)}


def test_filters_each_row_by_its_text_and_language(spark):
    valid_rows = [
        (n % 7 or None, generate_sentences(n % 30, 300, ["the", "of"]), "en", "a")
        for n in range(35)
    ]
    german_text = generate_sentences(50, 300, ["der", "die"])
    valid_rows.append((1, german_text, None, None))
    short_rows = [row for row in EDGE_CASE_ROWS if compute_quality_metrics(row[1])[-1]]
    docs = with_conflicting_columns(
        documents(spark, [*valid_rows, *short_rows, (1, german_text, "en", "a")])
    )
    result = drop_low_quality(docs)
    assert collect_row_counts(result, "doc_id", "text", "lang", "source") == Counter(
        valid_rows
    )
    assert_columns_preserved(result, docs)


def test_common_words_can_contain_commas(spark):
    with_commas = ["so,", "a,b", "well,"]
    without_commas = ["so", "a", "b", "well"]
    texts = [generate_sentences(n, 300, with_commas) for n in range(30)] + [
        generate_sentences(30, 300, without_commas)
    ]
    result = assess_quality(documents(spark, texts), QualitySettings(common_words=3))
    assert set(
        collect_row_counts(result.filter("word_distance > 0.2"), "doc_id", "kept")
    ) == {(30, False)}


def test_char_distance_is_jensen_shannon(spark):
    words = [first + second for first in "abcde" for second in "abcd"]
    texts = [" ".join(words) + " ", " ".join(words).upper() + " "]
    result = assess_quality(
        documents(spark, texts), QualitySettings(max_char_distance=1)
    )
    divergence = 2 / 3 * math.log2(4 / 3) + 1 / 3 * math.log2(2 / 3) + 1 / 3
    distances = [row.char_distance for row in result.collect()]
    assert distances == pytest.approx([math.sqrt(divergence / 2)] * 2)


@pytest.mark.parametrize("texts", [[], ["too short", None]])
def test_handles_input_without_valid_documents(spark, texts):
    rows = assess_quality(documents(spark, texts)).collect()
    assert [row.kept for row in rows] == [False] * len(texts)


def test_quality_predictions_match_labels(spark, medium_dir):
    predictions_df = quality_verdicts(spark, medium_dir).join(
        read(spark, medium_dir, "labels"), "doc_id"
    )
    confusion = collect_row_counts(
        predictions_df.filter("not base_failed"), "quality", "kept"
    )
    assert confusion[1, False] <= 0.01 * confusion[1, True]
    assert confusion[0, True] <= 0.1 * confusion[0, False]
