"""Tests for the money, text, time and period column expressions. All message text is synthetic."""

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import RegexTokenizer, StopWordsRemover
from pyspark.sql.functions import array, col

from msgledger.functions import money, text, times
from msgledger.functions.periods import Period, timeframe_to_period
from tests import brute_force
from tests.building import evaluate_expression, texts, utc
from tests.odd_tables import TEXTS

FRAGMENTS = [*"Rs rs. INR hours , . - 1 005 99999999 ५".split(), " ", "\u00a0", "\n"]
message_lists = st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=30)
few_examples = settings(max_examples=10, deadline=None, database=None, derandomize=True)


@pytest.mark.parametrize(
    ("content", "basic", "grouped"),
    [
        ("Rs 1,299.50", "1299", "1299.50"),
        ("INR 1,00,000", "100", "100000"),
        ("Rs 12,50", "1250", "1250"),
        ("open hours 10", "10", "0"),
        ("INR. 500", "0", "500"),
        ("rs.75.25 then INR 900", "75.25", "75.25"),
        ("500 INR", "0", "0"),
        ("INR -20", "0", "0"),
        ("Rs\u00a07.005", "7.01", "7.01"),
        ("Rs १२३", "123", "0"),
        ("Rs 𝟓𝟎", "50", "0"),
        ("Rs 131072.01", "131072.01", "131072.01"),
        ("Rs 9999999999999999.995 or Rs 1", "0", "0"),
        (None, "0", "0"),
    ],
)
def test_amount_grammars(spark, content, basic, grouped):
    amounts = array(
        money.extract_amount("value"), money.extract_amount("value", "grouped")
    )
    assert evaluate_expression(spark, amounts, [content]) == [
        [Decimal(basic), Decimal(grouped)]
    ]


@pytest.mark.parametrize("grammar", money.AMOUNT_GRAMMARS)
@few_examples
@given(contents=message_lists)
def test_amounts_match_python_reference(spark, grammar, contents):
    expected = [brute_force.amount(content, grammar) for content in contents]
    assert (
        evaluate_expression(spark, money.extract_amount("value", grammar), contents)
        == expected
    )


@pytest.mark.parametrize("grammar", money.AMOUNT_GRAMMARS)
def test_very_long_texts_and_numbers_are_not_truncated(spark, grammar):
    contents = ["x " * 500_000 + "Rs 7", "Rs 0" + ",0" * 50_000, "Rs 2." + "9" * 5_000]
    assert evaluate_expression(
        spark, money.extract_amount("value", grammar), contents
    ) == [7, 0, 3]


def test_stored_amounts_are_rounded_to_cents(spark):
    values = [
        1.005,
        -0.005,
        130.75999450683594,
        None,
        float("nan"),
        float("-inf"),
        1e16,
    ]
    expected = ["1.01", "-0.01", "130.76", "0", "0", "0", "0"]
    assert evaluate_expression(
        spark, money.round_to_cents("value"), values, "double"
    ) == [*map(Decimal, expected)]


def test_formatted_amount_has_two_decimals_and_no_thousands_separator(spark):
    values = [Decimal(0), Decimal("1234567.5"), Decimal("-0.01")]
    formatted = evaluate_expression(
        spark, money.format_amount("value"), values, money.AMOUNT_TYPE
    )
    assert formatted == ["Amount: $0.00", "Amount: $1234567.50", "Amount: $-0.01"]


def test_rejects_unknown_grammar_and_token_mode(spark):
    with pytest.raises(ValueError, match="grammar"):
        money.extract_amount(grammar="roman")
    with pytest.raises(ValueError, match="token mode"):
        text.tokenize(mode="letters")


def test_keywords_match_substrings_and_ignore_case_is_ascii_only(spark):
    contents = ["prepaid plan", "Paid Rs 5", "ſpent", "", None]
    case_sensitive = evaluate_expression(spark, text.is_transaction("value"), contents)
    case_insensitive = evaluate_expression(
        spark, text.is_transaction("value", ignore_case=True), contents
    )
    assert case_sensitive == [True, False, False, False, None]
    assert case_insensitive == [True, True, False, False, None]


def test_tokenize_returns_separators_by_default_and_words_in_words_mode(spark):
    contents = ["Paid Rs. 50, thanks", "a - b", None]
    assert evaluate_expression(spark, text.tokenize("value"), contents) == [
        [" ", ". ", ", "],
        [" ", "- "],
        [],
    ]
    words = evaluate_expression(
        spark, text.remove_stop_words(text.tokenize("value", "words")), contents
    )
    assert words == [["paid", "rs", "50", "thanks"], ["b"], []]


@pytest.mark.parametrize("mode", text.TOKEN_PATTERNS)
def test_tokens_match_mllib(spark, mode):
    messages = texts(spark, [(None, content or "") for content in TEXTS])
    tokenizer = RegexTokenizer(
        inputCol="content",
        outputCol="theirs",
        pattern=text.TOKEN_PATTERNS[mode],
        gaps=False,
    )
    tokenized_df = tokenizer.transform(messages)
    assert tokenized_df.filter(col("theirs") != text.tokenize(mode=mode)).isEmpty()


def test_stop_words_match_mllib(spark):
    assert list(text.STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")


@few_examples
@given(token_lists=st.lists(st.lists(st.sampled_from(FRAGMENTS)), min_size=10))
def test_term_counts_match_python_reference(spark, token_lists):
    term_counts = evaluate_expression(
        spark, text.count_terms("value"), token_lists, "array<string>"
    )
    actual = [
        [(entry["term"], entry["n"]) for entry in entries] for entries in term_counts
    ]
    assert actual == [sorted(Counter(tokens).items()) for tokens in token_lists]


def test_local_timestamp_parsing_is_strict(spark):
    invalid = [
        "2023-02-29 10:00:00",
        "2023-3-1 1:00:00",
        "2023-03-01 10:00:00\n",
        "2023-03-01",
        "",
    ]
    invalid += [
        "2023-03-01 10:00:60",
        "0000-01-01 00:00:00",
        "२०२३-03-01 10:00:00",
        None,
    ]
    valid = "2024-02-29 05:29:59"
    parsed = evaluate_expression(
        spark, times.parse_local_timestamp("value", "+05:30"), [valid, *invalid]
    )
    assert parsed == [utc(2024, 2, 28, 23, 59, 59)] + [None] * len(invalid)


@pytest.mark.parametrize(
    ("written", "instant"),
    [
        ("2024-01-02T03:04:05Z", utc(2024, 1, 2, 3, 4, 5)),
        ("2024-01-02T03:04:05.6789012345+05:30", utc(2024, 1, 1, 21, 34, 5, 678_000)),
        ("2024-01-02T03:04:05,5-0800", utc(2024, 1, 2, 11, 4, 5, 500_000)),
        ("2024-01-02T03:04+01", utc(2024, 1, 2, 2, 4)),
        ("2024-01-02T03:04:05", None),
        ("9999-12-31T23:59:59-01:00", None),
    ],
)
def test_iso_timestamp_parsing(spark, written, instant):
    assert evaluate_expression(
        spark, times.parse_iso_timestamp("value"), [written]
    ) == [instant]


@pytest.mark.parametrize(
    ("timeframe", "as_of", "zone", "start", "end"),
    [
        ("week", date(2024, 3, 31), "UTC", utc(2024, 3, 24), utc(2024, 4, 1)),
        ("Monthly", date(2024, 3, 31), "UTC", utc(2024, 2, 29), utc(2024, 4, 1)),
        ("month", date(2023, 2, 28), "UTC", utc(2023, 1, 28), utc(2023, 3, 1)),
        ("year", date(2024, 2, 29), "UTC", utc(2023, 2, 28), utc(2024, 3, 1)),
        (
            "week",
            date(2024, 3, 31),
            "Europe/Berlin",
            utc(2024, 3, 23, 23),
            utc(2024, 3, 31, 22),
        ),
    ],
)
def test_trailing_periods_include_first_and_last_day(
    spark, timeframe, as_of, zone, start, end
):
    period = Period.trailing(timeframe, as_of, zone)
    assert evaluate_expression(spark, array(period.start, period.end), [""]) == [
        [start, end]
    ]


def test_rejects_unsupported_timeframes(spark):
    assert (
        evaluate_expression(
            spark, timeframe_to_period("value"), ["day", " week", "", None]
        )
        == [None] * 4
    )
    with pytest.raises(ValueError, match="timeframe"):
        Period.trailing("day", date(2024, 1, 1))
