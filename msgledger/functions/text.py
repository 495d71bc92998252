"""Message text processing: transaction detection, tokenization and stop word removal."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    get,
    lit,
    lower,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    when,
)

from msgledger.functions.columns import ColumnOrName, as_column, bind_once

# A message is a transaction when its text contains one of these keywords.
TRANSACTION_KEYWORDS = (
    "paid",
    "debited",
    "credited",
    "transferred",
    "spent",
    "received",
)

# Token pattern per mode: the whitespace and punctuation between words, or the words themselves.
TOKEN_PATTERNS = {"separators": r"\s+|[^\w]+", "words": r"\w+"}

# MLlib's English stop words, pinned so that a Spark upgrade cannot change a vocabulary.
STOP_WORDS = tuple("""
    i me my myself we our ours ourselves you your yours yourself yourselves he him his himself she
    her hers herself it its itself they them their theirs themselves what which who whom this that
    these those am is are was were be been being have has had having do does did doing a an the
    and but if or because as until while of at by for with about against between into through
    during before after above below to from up down in out on off over under again further then
    once here there when where why how all any both each few more most other some such no nor not
    only own same so than too very s t can will just don should now i'll you'll he'll she'll we'll
    they'll i'd you'd he'd she'd we'd they'd i'm you're he's she's it's we're they're i've we've
    you've they've isn't aren't wasn't weren't haven't hasn't hadn't don't doesn't didn't won't
    wouldn't shan't shouldn't mustn't can't couldn't cannot could here's how's let's ought that's
    there's what's when's where's who's why's would
    """.split())


def is_transaction(
    content: ColumnOrName = "content",
    keywords: tuple[str, ...] = TRANSACTION_KEYWORDS,
    ignore_case: bool = False,
) -> Column:
    """Check whether the text contains any keyword, returning null for null text.

    ``ignore_case`` applies to ASCII letters only.
    """
    text = as_column(content)
    if ignore_case:
        return text.rlike("(?i)" + "|".join(rf"\Q{keyword}\E" for keyword in keywords))
    return reduce(or_, (text.contains(keyword) for keyword in keywords))


def tokenize(content: ColumnOrName = "content", mode: str = "separators") -> Column:
    """Lowercase the text and return its tokens in order, or an empty array for null text."""
    if mode not in TOKEN_PATTERNS:
        raise ValueError(f"unknown token mode {mode!r}")
    text = lower(coalesce(content, lit("")))
    return regexp_extract_all(text, lit(TOKEN_PATTERNS[mode]), 0)


def is_stop_word(token: ColumnOrName) -> Column:
    return as_column(token).isin(*STOP_WORDS)


def remove_stop_words(tokens: ColumnOrName) -> Column:
    """Remove stop words from lowercase tokens, preserving order and duplicates."""
    return F.filter(tokens, lambda token: ~is_stop_word(token))


def count_terms(tokens: ColumnOrName) -> Column:
    """Return term frequencies as one ``(term, n)`` struct per distinct token.

    Counts come from run-length encoding the sorted array, which avoids a shuffle and stays cheap
    for very long texts.
    """

    def run_length_encode(sorted_tokens: Column) -> Column:
        end_markers = transform(
            sorted_tokens,
            lambda token, i: when(~token.eqNullSafe(get(sorted_tokens, i + 1)), i),
        )
        return bind_once(
            array_compact(end_markers), lambda ends: build_counts(sorted_tokens, ends)
        )

    def build_counts(sorted_tokens: Column, run_ends: Column) -> Column:
        return transform(
            run_ends,
            lambda end, i: struct(
                sorted_tokens[end].alias("term"),
                (end - coalesce(get(run_ends, i - 1), lit(-1))).alias("n"),
            ),
        )

    return bind_once(sort_array(tokens), run_length_encode)
