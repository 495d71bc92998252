"""All names, addresses, numbers and credentials in this module are synthetic test data."""

import hashlib
import random
import re

import numpy as np
import pytest

from msgledger.llm.personal_data import (
    estimate_reliabilities,
    find_personal_data,
    fit_span_classifier,
    redact,
)
from msgledger.llm.queries import personal_data_spans
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    collect_row_counts,
    documents,
    with_conflicting_columns,
)


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def passes_luhn(text):
    doubled = (
        digit * (1 + n % 2) for n, digit in enumerate(reversed(extract_digits(text)))
    )
    return (
        14 <= len(extract_digits(text)) <= 19
        and sum(sum(divmod(d, 10)) for d in doubled) % 10 == 0
    )


HIGH_CONFIDENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([\x20-]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def find_high_confidence_spans(text):
    matches = sorted(
        (match.start(), rule_index, f"{pii_type}:{match.start()}:{match.end()}")
        for rule_index, (pii_type, (pattern, is_valid)) in enumerate(
            HIGH_CONFIDENCE_PII_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    return [span for *_, span in matches]


def test_high_confidence_spans_match_reference_regexes(spark, tmp_path):
    fragments = [*"@..--  +()\n😀é", "a", "b.c", "a@b.io"]
    fragments += ["1.2", "255.0", "256", "007", "+1 415", "5550123"]
    fragments += ["4111 1111 1111 1111", "4111111111111112", "10.0.0.1", "000000000001"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=n % 40)) for n in range(600)]
    texts += [None, "a@b.cd " * 3000, "4111111111111111@example.org"]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = personal_data_spans(spark, str(tmp_path)).orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        spans = find_high_confidence_spans(text)
        assert (
            row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        ), text
        assert all(
            row[f"n_{pii_type}"] == sum(s.startswith(pii_type) for s in spans)
            for pii_type in HIGH_CONFIDENCE_PII_RULES
        )
        assert set(spans) <= set(row.spans.split(","))


def test_estimates_reliabilities_without_labels():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.85, 0.7, 0.6, 0.9])
    true_labels = rng.choice([-1, 1], (40_000, 1))
    votes = np.where(
        rng.random((40_000, 5)) < true_reliabilities, true_labels, -true_labels
    )
    votes *= rng.random((40_000, 5)) < 0.6
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    assert estimate_reliabilities(patterns, counts) == pytest.approx(
        true_reliabilities, abs=0.02
    )


def test_classifier_redacts_additional_spans_supported_by_labelers(spark):
    expected_redactions = {
        "😀 write to jo@example.org today": "😀 write to [EMAIL] today",
        "mail jo [at] example [dot] org": "mail [SPELLED_EMAIL]",
        "call (415) 555-0123 or +1 (415) 555-0199.": "call [LOCAL_PHONE] or [PHONE].",
        "SSN: 123-45-6789": "SSN: [NATIONAL_ID]",
        'token = "0a1b2c3d4e5f6a7b8c9d0e1f"': 'token = "[SECRET]"',
        "ask Maria Garcia, who lives at 12 Elm Street": "ask [NAME], who lives at [STREET_ADDRESS]",
        "4111111111111111@example.org!": "[EMAIL][CARD]!",
    }
    non_pii_texts = [
        "the General Public License, version 3.10.999.1",
        "commit 0a1b2c3d4e5f6a7b8c9d0e1f of 2021, order 415-555-0123",
        "the Northern Lights shone on 1234 nights",
    ]
    docs = documents(spark, [*expected_redactions, *non_pii_texts])
    result = redact(docs, fit_span_classifier(docs)).orderBy("doc_id")
    assert [row.text for row in result.collect()] == [
        *expected_redactions.values(),
        *non_pii_texts,
    ]


def test_detects_no_pii_in_edge_case_rows_or_long_character_runs(spark):
    long_runs = [
        "1" * 200_000,
        "a" * 200_000 + "@",
        "1 " * 100_000,
        "+" + "1" * 100_000,
    ]
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS + [(9, text, "en", "a") for text in long_runs])
    )
    assert [row.spans for row in find_personal_data(docs).collect()] == [
        []
    ] * docs.count()
    result = redact(docs, fit_span_classifier(docs))
    assert collect_row_counts(result, "doc_id", "text") == collect_row_counts(
        docs, "doc_id", "text"
    )
    assert_columns_preserved(result, docs)


def test_empty_input_returns_no_rows(no_docs):
    assert find_personal_data(no_docs).isEmpty()
