"""Column expressions for documents and word tokenization."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    length,
    lit,
    regexp_replace,
    replace,
    split,
    struct,
    when,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_RARE_WHITESPACE = "\t\v\f\r"

# Composite key that identifies a document even when ids are null or not unique.
# Rows that match on both columns are duplicates.
DOCUMENT_KEY = ("doc_id", "text_hash")


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    return coalesce("text", lit("")).alias("text")


def text_hash() -> Column:
    return xxhash64(text_or_empty()).alias("text_hash")


def row_as_struct() -> Column:
    """Pack all columns into a ``doc`` struct to avoid name collisions with intermediate columns."""
    return struct("*").alias("doc")


def words(text: Column) -> Column:
    """Split ``text`` into words on ASCII whitespace."""
    return split_on_spaces(normalize_whitespace(text))


def normalize_whitespace(text: Column) -> Column:
    """Replace each ASCII whitespace character in ``text`` with a space."""
    return replace(_replace_rare_whitespace(text), lit("\n"), lit(" "))


def split_on_spaces(text: Column) -> Column:
    # Splitting on a single literal character bypasses the regex engine.
    return array_remove(split(text, " "), "")


def split_line(line: Column) -> Column:
    """Split a line into words, keeping empty tokens. Cheap if it has only plain spaces."""
    return split(_replace_rare_whitespace(line), " ")


def replace_text(df: DataFrame, text: Column) -> DataFrame:
    """Flatten the ``doc`` struct, replacing its text and recomputing ``n_chars`` if present."""
    doc = col("doc").withField("text", text)
    doc_schema = df.schema["doc"].dataType
    if "n_chars" in doc_schema.names:
        doc = doc.withField(
            "n_chars", length(text).cast(doc_schema["n_chars"].dataType)
        )
    return df.select(doc.alias("doc")).select("doc.*")


def _replace_rare_whitespace(text: Column) -> Column:
    has_rare_whitespace = reduce(or_, map(text.contains, _RARE_WHITESPACE))
    return when(
        has_rare_whitespace, regexp_replace(text, f"[{_RARE_WHITESPACE}]", " ")
    ).otherwise(text)
