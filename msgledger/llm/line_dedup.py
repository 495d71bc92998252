"""Removes exact and near-duplicate lines across the corpus.

Text is split on line feeds, and a line's tokens are its distinct words, without normalization. A
line is removed if the Jaccard similarity of its tokens to those of any earlier line, removed or
not, is at least the threshold. Lines are ordered by ``doc_id`` (nulls last), then by a hash of the
document's text, then by line number. Blank lines are kept. Rows with the same id and text are
treated as one document and get the same result, and null text stays null.

Matching uses an exact set-similarity join with only built-in functions; see ``set_join``. Words are
compared by their 64-bit hashes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode_outer,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from msgledger.functions.columns import bind_once, with_pushdown_barrier
from msgledger.llm.documents import (
    DOCUMENT_KEY,
    WORD_PATTERN,
    doc_id,
    split_line,
    text_hash,
    row_as_struct,
    text_or_empty,
    replace_text,
)
from msgledger.llm.runtime import (
    Store,
    adaptive_join,
    keep,
    estimate_partition_count,
    scratch,
)
from msgledger.llm.set_join import SET_KEY, Rarity, SetJoin, join_by_id
from msgledger.operators.partitioning import estimated_bytes, repartition_if_small

_INPUT_BYTES_PER_DISTINCT_WORD = 512
_COUNT_PARTITION_BYTES = 128 << 20
_LINE_KEY = (*DOCUMENT_KEY, "line_no")


def deduplicate_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Remove duplicate lines and return ``doc_id, text, n_lines, n_removed`` for every row."""
    return _with_cleaned_text(docs.select("doc_id", "text"), threshold).select(
        "doc_id",
        col("cleaned").alias("text"),
        coalesce(array_size(_split_lines()), lit(0)).cast("long").alias("n_lines"),
        coalesce(array_size("removed"), lit(0)).cast("long").alias("n_removed"),
    )


def drop_repeated_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Remove duplicate lines from ``docs`` and drop documents that become blank as a result."""
    cleaned = _with_cleaned_text(docs, threshold)
    retained_docs = cleaned.filter(
        col("removed").isNull() | col("cleaned").rlike(WORD_PATTERN)
    )
    return replace_text(retained_docs, col("cleaned"))


def find_repeated_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return the zero-based numbers of duplicate lines as ``doc_id, text_hash, removed``."""
    set_join = SetJoin.at(threshold)
    texts = docs.select(doc_id(), text_hash(), text_or_empty())
    with scratch(docs.sparkSession) as store:
        signatures = set_join.signatures(
            _explode_numbered_lines(repartition_if_small(texts)),
            _estimate_token_frequencies(docs),
        )
        lines = store(
            signatures.withColumn("id", monotonically_increasing_id())
        ).filter("size > 0")
        exact_matches = store(_find_exact_duplicate_lines(lines, store))

        distinct_sets = (
            join_by_id(
                lines, exact_matches.select("id", "copies", "stands_for_all"), "left"
            )
            .filter("stands_for_all IS NOT FALSE")
            .withColumn("era", coalesce("doc_id", lit(2**63 - 1)))
        )
        near_duplicates = set_join.later_matches(
            distinct_sets,
            lambda ids: _load_line_tokens(ids, lines, texts, store),
            store,
        )

        exact_duplicates = exact_matches.filter("is_later").select(*_LINE_KEY)
        duplicates = exact_duplicates.unionByName(
            near_duplicates.select("place.*").select(*_LINE_KEY)
        )
        line_numbers = sort_array(collect_set("line_no")).alias("removed")
        return keep(duplicates.groupBy(*DOCUMENT_KEY).agg(line_numbers))


def _find_exact_duplicate_lines(lines: DataFrame, store: Store) -> DataFrame:
    """Return the lines whose token set occurs more than once, with the count in ``copies``.

    ``stands_for_all`` marks the first occurrence as the group's representative. Duplicate input
    rows produce lines with the same sort key; those tied with the first are not ``is_later``.
    """
    first_occurrence = F.min(struct(_line_sort_key().alias("place"), "id")).alias(
        "first"
    )
    duplicate_groups = (
        lines.groupBy(*SET_KEY)
        .agg(first_occurrence, count("*").alias("copies"))
        .filter("copies > 1")
    )
    return adaptive_join(lines, store(duplicate_groups), SET_KEY, "inner").select(
        "id",
        *_LINE_KEY,
        "copies",
        (col("id") == col("first.id")).alias("stands_for_all"),
        (_line_sort_key() != col("first.place")).alias("is_later"),
    )


def _with_cleaned_text(docs: DataFrame, threshold: float) -> DataFrame:
    def concat_retained_lines(lines: Column) -> Column:
        line_numbers = array_except(sequence(lit(0), size(lines) - 1), "removed")
        return array_join(transform(line_numbers, lambda line_no: lines[line_no]), "\n")

    df = docs.select(row_as_struct(), doc_id(), text_hash())
    df = adaptive_join(df, find_repeated_lines(docs, threshold), DOCUMENT_KEY)
    cleaned_text = when(col("removed").isNull(), col("text")).otherwise(
        bind_once(_split_lines(), concat_retained_lines)
    )
    return df.withColumn("text", col("doc.text")).withColumn(
        "cleaned", with_pushdown_barrier(cleaned_text)
    )


def _split_lines() -> Column:
    return split("text", "\n")


def _estimate_token_frequencies(docs: DataFrame) -> Rarity:
    # Each task emits a count for most hash buckets, so fewer, larger tasks shuffle much less data.
    texts = repartition_if_small(docs.select("text")).coalesce(
        estimate_partition_count(docs, _COUNT_PARTITION_BYTES)
    )
    # With a plain explode, Spark would infer a non-empty filter that splits each text again.
    lines = texts.select(explode_outer(_split_lines()).alias("line"))
    occurrences = lines.select(explode_outer(split_line(col("line"))).alias("token"))
    return Rarity.count(
        occurrences, estimated_bytes(docs) // _INPUT_BYTES_PER_DISTINCT_WORD
    )


def _line_tokens() -> Column:
    return array_remove(split_line(col("line")), "")


def _line_sort_key() -> Column:
    return struct(col("doc_id").isNull().alias("lacks_id"), *_LINE_KEY)


def _explode_numbered_lines(texts: DataFrame) -> DataFrame:
    # Without the barrier, codegen would rehash the whole text for each of its lines.
    hashed = texts.withColumn("text_hash", with_pushdown_barrier(col("text_hash")))
    lines = hashed.select(
        *DOCUMENT_KEY, posexplode(_split_lines()).alias("line_no", "line")
    )
    return lines.select(*_LINE_KEY, _line_tokens().alias("tokens"))


def _load_line_tokens(
    ids: DataFrame, lines: DataFrame, texts: DataFrame, store: Store
) -> DataFrame:
    """Reread the lines in ``ids`` from their documents and return ``id, place, tokens``."""
    line_refs = (
        join_by_id(lines, ids, "left_semi")
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_list(struct("id", "line_no")).alias("wanted"))
    )

    def extract_lines(doc_lines: Column) -> Column:
        return transform(
            "wanted", lambda ref: ref.withField("line", doc_lines[ref.line_no])
        )

    selected = adaptive_join(texts, store(line_refs), DOCUMENT_KEY, "inner")
    selected = store(
        selected.select(
            *DOCUMENT_KEY, inline(bind_once(_split_lines(), extract_lines))
        ).distinct()
    )
    tokens = array_distinct(transform(_line_tokens(), lambda word: xxhash64(word)))
    return selected.select(
        "id", _line_sort_key().alias("place"), tokens.alias("tokens")
    )
