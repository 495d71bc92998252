"""Quality rules that compare each document with what is usual for its language.

A document has two histograms: of character classes, and of its language's commonest words, with one
more bin for all other words. A language's profile is the mean of those histograms over all its
documents that pass the base rules, taken a second time without those that lie too far from the
first. A document too far from it, by Jensen-Shannon distance, is rejected. Copies of a very common
text weigh less, or that text would become the profile. Everything runs in built-in functions.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    explode,
    find_in_set,
    get,
    greatest,
    grouping,
    least,
    lit,
    log2,
    octet_length,
    regexp_replace,
    replace,
    shiftleft,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from msgledger.functions.columns import array_literal, bind_once, with_pushdown_barrier
from msgledger.llm.documents import (
    doc_id,
    split_on_spaces,
    text_hash,
    row_as_struct,
    text_or_empty,
    normalize_whitespace,
    words,
)
from msgledger.llm.runtime import adaptive_join, keep
from msgledger.operators.partitioning import (
    lookup_join,
    repartition_if_small,
    top_n_per_group,
)

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
_WINDOW_DOUBLINGS = 3
WINDOW_WORDS = 1 << _WINDOW_DOUBLINGS
SYMBOLS = "#*$%&|<>"

# Classes of characters besides white space, plain letters and all the rest.
CAPITALS = r"\p{Lu}\p{Lt}"
DIGITS = r"\p{N}"
PUNCTUATION = r".,;:'\x22()\-’“”、。，"
_CHAR_BINS = 6

# Common words are coded as one ASCII character each, from 1.
_MAX_COMMON_WORDS = 127

MAX_TEXT_SHARE = 0.001
# Weights are whole numbers, so that their sums and ties do not depend on the order of adding.
_FULL_WEIGHT = 1 << 20

_TEXT_KEY = ("lang", "text_hash")


@dataclass(frozen=True)
class QualitySettings:
    """Distances lie between 0 and 1.

    Short texts differ from any profile by chance, and three guards allow for that. A limit grows by
    ``noise_allowance`` times the divergence expected of a sample of the text's size. Words are
    compared only in texts of ``min_compared_words`` or more. A language with fewer than
    ``min_profile_documents`` has no profile of its own.
    """

    max_char_distance: float = 0.25
    max_word_distance: float = 0.2
    noise_allowance: float = 1.0
    min_compared_words: int = 50
    min_profile_documents: int = 10
    common_words: int = 24

    def __post_init__(self):
        if not 1 <= self.common_words <= _MAX_COMMON_WORDS:
            raise ValueError(f"common_words must lie between 1 and {_MAX_COMMON_WORDS}")


def assess_quality(
    docs: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """One row of measures and a verdict for every row of ``docs``, which also needs ``lang``.

    - ``n_words``, and ``word_chars``, the code points in them;
    - ``n_symbols``: characters out of ``SYMBOLS``;
    - ``n_dup_lines``: lines with a word that equal an earlier line;
    - ``n_repeat_words``: words inside an eight-word window that occurs more than once;
    - ``base_failed``: under 20 words, or over 30% of them repeated;
    - ``kept``: neither that, nor too large a ``char_distance`` or ``word_distance``.

    Null and empty texts count zeros, have null distances and fail. A document whose language is
    null or has no profile is compared with the whole corpus, by its characters only. Null ids are
    kept, and equally common words are taken in code-point order. Repeated texts each count, but
    together for no more than ``MAX_TEXT_SHARE`` of their language, or one document if that is more.
    """
    return _evaluate_quality(docs, settings).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "char_distance",
        "word_distance",
    )


def drop_low_quality(
    docs: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """The rows of ``docs`` that ``assess_quality`` keeps."""
    rejected = keep(
        _evaluate_quality(docs, settings)
        .filter(~col("kept"))
        .select(*_TEXT_KEY)
        .distinct()
    )
    rows = docs.select(row_as_struct(), _language_column(), text_hash())
    return adaptive_join(rows, rejected, _TEXT_KEY, "left_anti").select("doc.*")


def _language_column() -> Column:
    return col("lang").cast("string").alias("lang")


def _evaluate_quality(docs: DataFrame, settings: QualitySettings) -> DataFrame:
    rows = _with_weights(
        repartition_if_small(
            docs.select(doc_id(), _language_column(), text_hash(), text_or_empty())
        )
    )
    common = keep(_find_common_words(rows, settings.common_words))
    measured = keep(
        _compute_quality_metrics(
            adaptive_join(rows, common, ["lang"]), settings.common_words
        )
    )

    first_look = _score_against_profiles(
        measured, measured.filter(~col("base_failed")), settings
    )
    return _score_against_profiles(measured, first_look.filter("kept"), settings)


def _with_weights(rows: DataFrame) -> DataFrame:
    """Add ``weight``. Under ``1 / MAX_TEXT_SHARE`` texts of a language lack the full one."""
    totals = rows.groupBy("lang").agg(F.count("*").alias("total"))
    copied = (
        rows.groupBy(*_TEXT_KEY).agg(F.count("*").alias("copies")).filter("copies > 1")
    )
    allowed = greatest(col("total") * MAX_TEXT_SHARE, lit(1.0))
    reduced = (
        lookup_join(copied, totals, ["lang"], "inner")
        .filter(col("copies") > allowed)
        .select(
            *_TEXT_KEY, ceil(_FULL_WEIGHT * allowed / col("copies")).alias("weight")
        )
    )
    return adaptive_join(rows, keep(reduced), _TEXT_KEY).fillna(
        {"weight": _FULL_WEIGHT}
    )


def _score_against_profiles(
    measured: DataFrame, typical: DataFrame, settings: QualitySettings
) -> DataFrame:
    """Add both distances from the profiles of the ``typical`` documents, and ``kept``."""
    n_chars = col("n_chars")
    n_words = col("n_words")
    profiles = keep(
        typical.rollup("lang").agg(
            _weighted_mean_proportions("char_counts", _CHAR_BINS, n_chars).alias(
                "usual_chars"
            ),
            _weighted_mean_proportions(
                "word_counts", settings.common_words + 1, n_words
            ).alias("usual_words"),
            (F.sum("weight") >= settings.min_profile_documents * _FULL_WEIGHT).alias(
                "is_reliable"
            ),
            (grouping("lang") == 1).alias("is_corpus"),
        )
    )
    of_languages = profiles.filter(col("lang").isNotNull() & col("is_reliable"))
    of_corpus = profiles.filter("is_corpus").select("usual_chars").scalar()
    enough_words = n_words >= max(settings.min_compared_words, 1)
    compared = (
        adaptive_join(measured, of_languages, ["lang"])
        .withColumn("usual_chars", coalesce("usual_chars", of_corpus))
        .select(
            *measured.columns,
            when(n_chars > 0, _distance("char", n_chars)).alias("char_distance"),
            when(enough_words, _distance("word", n_words)).alias("word_distance"),
        )
    )

    def too_far(unit: str, limit: float, total: Column) -> Column:
        by_chance = try_divide(size(f"{unit}_counts") - 1, 8 * math.log(2) * total)
        allowed = limit**2 + settings.noise_allowance * by_chance
        return coalesce(col(f"{unit}_distance") ** 2 > allowed, lit(False))

    rejected = (
        col("base_failed")
        | too_far("char", settings.max_char_distance, n_chars)
        | too_far("word", settings.max_word_distance, n_words)
    )
    return compared.withColumn("kept", ~rejected)


def _find_common_words(rows: DataFrame, n: int) -> DataFrame:
    """``lang, common``: the ``n`` words in most of the language's documents, joined by commas."""
    counts = (
        rows.filter(col("lang").isNotNull())
        .select(
            "lang", "weight", explode(array_distinct(words(col("text")))).alias("word")
        )
        .groupBy("lang", "word")
        .agg(F.sum("weight").alias("weight"))
    )
    top = top_n_per_group(counts, ["lang"], [desc("weight"), "word"], n)
    listed = _escape_commas(col("word"))
    ranked = sort_array(collect_list(struct("place", listed.alias("word"))))
    return top.groupBy("lang").agg(array_join(ranked["word"], ",").alias("common"))


def _escape_commas(text: Column) -> Column:
    """Commas separate the common words, so a tab, which no word holds, stands in for them."""
    return replace(text, lit(","), lit("\t"))


def _compute_quality_metrics(rows: DataFrame, n_common: int) -> DataFrame:
    text, unusual = col("text"), col("unusual")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    code_at = array_literal([None, *map(chr, range(1, n_common + 1))], "array<string>")
    codes = transform("words", lambda word: code_at[find_in_set(word, "common")])
    own_words = split_on_spaces(_escape_commas(normalize_whitespace(text)))
    rows = (
        rows.withColumn("words", with_pushdown_barrier(own_words))
        .select(
            "doc_id",
            *_TEXT_KEY,
            "weight",
            F.length(text).cast("long").alias("n_chars"),
            size("words").cast("long").alias("n_words"),
            F.length(concat_ws("", "words")).cast("long").alias("word_chars"),
            bind_once(lines, lambda it: size(it) - size(array_distinct(it))).alias(
                "n_dup_lines"
            ),
            regexp_replace(text, r"[a-z\s\p{Ll}\p{Lo}\p{Lm}\p{M}]+", "").alias(
                "unusual"
            ),
            concat_ws("", codes).alias("codes"),
            with_pushdown_barrier(_window_hashes(col("words"))).alias("windows"),
        )
        .withColumn(
            "n_repeat_words",
            with_pushdown_barrier(_count_repeated_words(col("windows"))),
        )
    )

    def n_unusual(pattern: str) -> Column:
        return F.length(unusual) - F.length(
            regexp_replace(unusual, f"[{pattern}]+", "")
        )

    def n_coded(code: int) -> Column:
        return octet_length("codes") - octet_length(replace("codes", lit(chr(code))))

    n_words = col("n_words")
    classes = (CAPITALS, DIGITS, PUNCTUATION)
    n_other_words = n_words.cast("int") - octet_length("codes")
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    return rows.select(
        "doc_id",
        *_TEXT_KEY,
        "weight",
        "n_chars",
        "n_words",
        "word_chars",
        n_unusual(SYMBOLS).cast("long").alias("n_symbols"),
        col("n_dup_lines").cast("long"),
        "n_repeat_words",
        ((n_words < MIN_WORDS) | too_repetitive).alias("base_failed"),
        array(
            col("n_chars") - col("word_chars"),
            col("word_chars") - F.length(unusual),
            *map(n_unusual, classes),
            n_unusual("^" + "".join(classes)),
        ).alias("char_counts"),
        array(n_other_words, *map(n_coded, range(1, n_common + 1))).alias(
            "word_counts"
        ),
    )


def _window_hashes(text_words: Column) -> Column:
    """A 64-bit hash of every run of ``WINDOW_WORDS`` words, from runs of doubling length.

    It is the XOR of the words' hashes, each shifted left by the number of words that follow it.
    """

    def doubled(length: int) -> Callable[[Column], Column]:
        return lambda runs: zip_with(
            runs,
            F.slice(runs, length + 1, size(runs)),
            lambda first, second: shiftleft(first, length).bitwiseXOR(second),
        )

    runs = transform(text_words, lambda word: xxhash64(word))
    for step in range(_WINDOW_DOUBLINGS):
        runs = bind_once(runs, doubled(1 << step))
    return F.slice(runs, 1, greatest(size(text_words) - (WINDOW_WORDS - 1), lit(0)))


def _count_repeated_words(windows: Column) -> Column:
    """The words covered by windows that occur twice. Sorting keeps it from being quadratic."""

    def starts_of_repeats(ordered: Column) -> Column:
        def has_twin(one: Column, place: Column) -> Column:
            neighbours = (get(ordered, place - 1), get(ordered, place + 1))
            return (one.hash == neighbours[0].hash) | (one.hash == neighbours[1].hash)

        return sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        def own_words(start: Column, place: Column) -> Column:
            return least(get(starts, place + 1) - start, lit(WINDOW_WORDS))

        return _array_sum(transform(starts, own_words), "long")

    numbered = transform(
        windows, lambda one, n: struct(one.alias("hash"), n.alias("start"))
    )
    repeated = bind_once(bind_once(sort_array(numbered), starts_of_repeats), covered)
    return when(size(array_distinct(windows)) < size(windows), repeated).otherwise(0)


def _weighted_mean_proportions(counts: str, bins: int, total: Column) -> Column:
    shares = (col(counts)[place] / total for place in range(bins))
    return array(*(F.sum(share * col("weight")) / F.sum("weight") for share in shares))


def _distance(unit: str, total: Column) -> Column:
    """The Jensen-Shannon distance, in base 2, of the char or word histogram from the usual one."""

    def divergence(count: Column, expected: Column) -> Column:
        shares = (count / total, expected)
        middle = sum(shares) / 2
        return (
            sum(when(p == 0, 0.0).otherwise(p * log2(p / middle)) for p in shares) / 2
        )

    terms = zip_with(f"{unit}_counts", f"usual_{unit}s", divergence)
    return sqrt(F.abs(_array_sum(terms, "double")))


def _array_sum(values: Column, data_type: str) -> Column:
    return aggregate(
        values, lit(0).cast(data_type), lambda so_far, value: so_far + value
    )
