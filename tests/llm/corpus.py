"""Small test corpora. All texts, names, numbers and credentials in them are synthetic."""

import random
import re
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from msgledger.session import create_local_dataframe

SCHEMA = "doc_id long, text string, lang string, source string"

# The operators' intermediate and output column names, which could collide with input columns.
CONFLICTING_COLUMNS = (
    "id doc size count score block cell offset draw node root line place removed cleaned tokens "
    "text_hash fingerprint class_id words toxic clauses features spans candidates bits kept start "
    "position n_words part"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def generate_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    randrange = random.Random(seed).randrange
    return " ".join(f"w{randrange(vocab_size)}" for _ in range(n_words))


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` random words in ``text`` with words unique to the seed and position."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None, "en", "a"),
    (2, "", None, None),
    (3, " \t\r\n\n\x0b\x0c ", "en", "a"),
    (4, "one", "en", None),
    (None, "a row without an id\nwith two lines", "en", "b"),
    (5, "the very same row twice over", "en", "b"),
    (5, "the very same row twice over", "en", "b"),
    (6, "one id with a first text", "de", "B"),
    (6, "and the same id with another", "de", "é"),
    (-7, "Ünïcödé 😀 नमस्ते 世界 no-break \x00 nul\r\nΣΊΣΥΦΟΣ  İ", "xx", ""),
    (2**62, generate_text(0, 60_000, 10**6), "en", "a"),
    (None, None, None, None),
]


def documents(spark: SparkSession, rows: list) -> DataFrame:
    """Create a DataFrame of documents from full rows or from texts, which are numbered from 0."""
    records = [
        row if isinstance(row, tuple) else (n, row, "en", "a")
        for n, row in enumerate(rows)
    ]
    return create_local_dataframe(spark, records, SCHEMA)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    extra_cols = [
        lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, "dotted.name")
    ]
    return docs.select("*", *extra_cols)


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))


def assert_columns_preserved(result: DataFrame, docs: DataFrame) -> None:
    assert result.dtypes == docs.dtypes
    assert set(collect_row_counts(result, *CONFLICTING_COLUMNS)) == {
        tuple(CONFLICTING_COLUMNS)
    }
