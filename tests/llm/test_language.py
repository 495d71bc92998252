import math
import random
from collections import Counter

import numpy as np
import pytest

from msgledger.llm.documents import text_hash
from msgledger.llm.language import fit_language_identifier, identify_languages
from msgledger.llm.queries import language_predictions, read
from tests.llm.corpus import EDGE_CASE_ROWS, collect_row_counts, documents

SYLLABLES = {
    "ka": "ka ri mo tu ne",
    "sch": "sch ein ung ber ach",
    "unseen": "zyx qwo vif juk",
}


def generate_language_text(language, seed, n_words=40):
    rng = random.Random(seed)
    syllables = SYLLABLES[language].split()
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n_words))


def two_language_docs(spark):
    rows = [
        (n, generate_language_text(lang, n), lang, "a")
        for n, lang in enumerate(["ka", "ka", "sch"] * 100)
    ]
    return documents(spark, rows)


def kneser_ney_bits(train_texts, text):
    def extract_ngrams(doc):
        return [f"   {doc} "[n : n + 4] for n in range(len(doc) + 1)]

    counts = {4: Counter(ngram for doc in train_texts for ngram in extract_ngrams(doc))}
    for order in (3, 2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def probability(ngram):
        if not ngram:
            return 2**-16
        order_counts = counts[len(ngram)]
        backoff_prob = probability(ngram[1:])
        context_counts = [
            n for other, n in order_counts.items() if other[:-1] == ngram[:-1]
        ]
        n1, n2 = (1 + list(order_counts.values()).count(n) for n in (1, 2))
        discount = n1 / (n1 + 2 * n2)
        discounted = max(order_counts[ngram] - discount, 0)
        if not context_counts:
            return backoff_prob
        return (discounted + discount * len(context_counts) * backoff_prob) / sum(
            context_counts
        )

    return np.mean([-math.log2(probability(ngram)) for ngram in extract_ngrams(text)])


def test_cross_entropy_matches_kneser_ney_reference(spark):
    train_texts = [generate_language_text("ka", n, 6) + " 語言語言" for n in range(30)]
    texts = [
        generate_language_text("ka", 99),
        generate_language_text("sch", 1, 5),
        "a",
        "語言語言 語",
    ]
    identifier = fit_language_identifier(documents(spark, train_texts))
    unnormalized_docs = documents(
        spark, [f"  {text.upper().replace(' ', ', ')}!" for text in texts]
    )
    rows = identify_languages(unnormalized_docs, identifier).orderBy("doc_id").collect()
    bits = [row.bits_per_char for row in rows]
    assert bits == pytest.approx(
        [kneser_ney_bits(train_texts, text) for text in texts], rel=1e-5
    )


def test_pruned_model_respects_size_limit_and_stays_normalized(spark):
    identifier = fit_language_identifier(two_language_docs(spark), max_ngrams=200)
    for model in identifier.models.values():
        assert 20 < len(model.shares.hashes) <= 100
        for context in (" ka", "sch", "???"):
            packed = int.from_bytes(context.encode("utf-16-be")) << 16
            ngrams = np.arange(1, 1 << 16, dtype=np.uint64) + np.uint64(packed)
            assert model.probabilities(ngrams).sum() == pytest.approx(1, abs=1e-4)


def test_rejects_unknown_language(spark, nothing_is_small):
    true_langs = ["ka", "sch", "unseen"] * 30
    mislabelled = [
        (n, generate_language_text(lang, 1000 + n), "wrong", "a")
        for n, lang in enumerate(true_langs)
    ]
    docs = documents(spark, mislabelled)
    rows = identify_languages(
        docs, fit_language_identifier(two_language_docs(spark))
    ).collect()
    known = [row for row in rows if true_langs[row.doc_id] != "unseen"]
    assert all(
        row.language == true_langs[row.doc_id] and row.confidence > 0.9 for row in known
    )
    assert sum(row.rejected for row in known) <= 6
    assert all(row.rejected for row in rows if row not in known)


def test_duplicates_do_not_skew_rejection_threshold(spark):
    unseen_docs = documents(
        spark, [generate_language_text("unseen", n) for n in range(60)]
    )
    calibration_text = unseen_docs.filter(text_hash() % 10 == 0).first().text
    duplicates = documents(spark, [(None, calibration_text, "ka", "a")] * 150)
    baseline = fit_language_identifier(two_language_docs(spark), rejection_rate=0.2)
    with_duplicates = fit_language_identifier(
        two_language_docs(spark).union(duplicates), rejection_rate=0.2
    )
    assert with_duplicates.usual_bits == pytest.approx(baseline.usual_bits, abs=0.05)
    assert with_duplicates.max_excess == pytest.approx(baseline.max_excess, abs=0.05)


def test_handles_edge_case_rows(odd_docs):
    result = identify_languages(odd_docs, fit_language_identifier(odd_docs))
    assert result.filter("confidence between 0 and 1").count() == len(EDGE_CASE_ROWS)
    assert set(collect_row_counts(result.filter("language = 'und'"), "doc_id")) == {
        (1,),
        (2,),
        (3,),
        (None,),
    }


def test_breaks_ties_alphabetically(spark):
    docs = documents(spark, [(1, "same", "b", "a"), (2, "same", "a", "a")])
    result = identify_languages(docs, fit_language_identifier(docs))
    assert collect_row_counts(result, "language", "confidence") == {("a", 0.5): 2}


def test_empty_training_set_yields_undetermined_language(spark, no_docs):
    identifier = fit_language_identifier(no_docs)
    assert identify_languages(no_docs, identifier).isEmpty()
    assert (
        identify_languages(documents(spark, ["word"]), identifier).first().language
        == "und"
    )


def test_held_out_accuracy(spark, medium_dir):
    predictions = language_predictions(spark, medium_dir).join(
        read(spark, medium_dir), "doc_id"
    )
    assert (
        predictions.filter("held_out")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        >= 0.98
    )
