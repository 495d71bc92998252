"""Message features: sender frequency rank, a TF-IDF weight per term, and amount.

The vocabulary and sender ranks are fitted as DataFrames. The equivalent MLlib estimators break
frequency ties arbitrarily and collect every distinct sender in one process, and senders include
an unbounded long tail of phone numbers.
"""

import math
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import cached_property

import numpy as np
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    desc,
    inline,
    lit,
    log,
    octet_length,
    sqrt,
    stddev_samp,
    unwrap_udt,
    when,
)

from msgledger.functions.columns import ColumnOrName, array_literal
from msgledger.functions.money import extract_amount
from msgledger.functions.text import count_terms, is_stop_word, tokenize
from msgledger.operators.partitioning import (
    repartition_by_size,
    find_hot_keys,
    add_global_index,
    lookup_join,
    repartition_if_oversized,
    task_count,
)
from msgledger.session import run_in_parallel

MAX_TERMS = 262_144
MAX_BROADCAST_SENDERS = 1_000_000

# An encoded message's intermediate columns, and its feature input columns in slot order.
ENCODED_COLUMNS = ("sender_index", "tokens", "term_counts")
POINT_COLUMNS = ("sender_index", "term_counts", "amount")

# Approximate size of a vector excluding its terms, whose count scales with text length.
_VECTOR_BYTES = 100


@dataclass(frozen=True)
class FeatureOptions:
    """Feature extraction options.

    A term must occur in at least ``min_messages`` messages and ``min_share`` of all messages to
    enter the vocabulary. ``scale`` divides each feature by its standard deviation; without it the
    amount dominates the other features and clusters become amount ranges.
    """

    tokens: str = "separators"
    grammar: str = "basic"
    min_messages: int = 2
    min_share: float = 0.0
    max_terms: int = MAX_TERMS
    scale: bool = False

    def __post_init__(self):
        if not 0 < self.max_terms <= MAX_TERMS:
            raise ValueError(
                f"max_terms must be 1 to {MAX_TERMS}: the vocabulary is broadcast"
            )


DEFAULT_FEATURES = FeatureOptions()
WORD_FEATURES = FeatureOptions(
    tokens="words", grammar="grouped", min_share=0.01, scale=True
)


@dataclass(frozen=True, eq=False)
class SenderIndex:
    """A ``sender, sender_index`` lookup table and its row count."""

    table: DataFrame
    size: int

    @classmethod
    def fit(cls, messages: DataFrame) -> "SenderIndex":
        """Index senders from 0 by descending message count, breaking ties in code-point order."""
        counts = messages.filter(col("sender").isNotNull()).groupBy("sender").count()
        ranked, size = add_global_index(
            counts, [desc("count"), "sender"], "sender_index"
        )
        return cls(ranked.drop("count"), size)

    @property
    def needs_shuffle(self) -> bool:
        """Whether there are too many senders to broadcast them all."""
        return self.size > MAX_BROADCAST_SENDERS

    def apply(self, messages: DataFrame) -> DataFrame:
        """Add ``sender_index``. Null and unseen senders share the next unused index.

        The most frequent senders are broadcast. If there are more, the unmatched messages are
        sized eagerly and joined to the remaining senders in partitions of bounded size.
        """
        frequent = self.table.filter(col("sender_index") < MAX_BROADCAST_SENDERS)
        if self.needs_shuffle:
            return self._number_unlisted(self._look_up_all(messages, frequent))
        return self._number_unlisted(
            lookup_join(messages, broadcast(frequent), ["sender"])
        )

    def _look_up_all(self, messages: DataFrame, frequent: DataFrame) -> DataFrame:
        resolved, unresolved = _resolve_senders(messages, frequent)
        if messages.isStreaming:
            # A streaming DataFrame cannot be sized before its micro-batches run.
            return resolved.unionByName(lookup_join(unresolved, self.table, ["sender"]))
        # A sender that was rare or absent in training, such as an advertiser, can be a hot key.
        hot_keys, unresolved_bytes = find_hot_keys(unresolved, "sender")
        known_hot = lookup_join(
            self.table, broadcast(hot_keys), ["sender"], "left_semi"
        )
        hot_index = self._number_unlisted(
            lookup_join(hot_keys, broadcast(known_hot), ["sender"])
        )
        resolved, unresolved = _resolve_senders(
            messages, frequent.unionByName(hot_index)
        )
        repartitioned = unresolved.repartition(
            task_count(unresolved, unresolved_bytes), "sender"
        )
        return resolved.unionByName(repartitioned.join(self.table, "sender", "left"))

    def _number_unlisted(self, df: DataFrame) -> DataFrame:
        return df.withColumn("sender_index", coalesce("sender_index", lit(self.size)))


def _resolve_senders(
    messages: DataFrame, sender_lookup: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Broadcast-join ``sender_lookup`` and split messages into resolved and unresolved rows."""
    indexed = lookup_join(messages, broadcast(sender_lookup), ["sender"])
    is_resolved = col("sender_index").isNotNull() | col("sender").isNull()
    return indexed.filter(is_resolved), indexed.filter(~is_resolved).drop(
        "sender_index"
    )


def fit_vocabulary(messages: DataFrame, options: FeatureOptions) -> DataFrame:
    """Build a vocabulary of up to ``max_terms`` rows.

    The columns are ``term, term_index, n_occurrences, n_messages, idf, deviation``. Stop words are
    excluded. Terms are indexed by descending occurrence count, breaking ties in code-point order.
    ``deviation`` is the sample standard deviation of the term's weight over all messages.
    """
    n_docs = messages.count()
    min_doc_freq = max(
        options.min_messages, math.ceil(Fraction(str(options.min_share)) * n_docs)
    )
    term_freq = col("n").cast("long")
    counts = (
        messages.select(inline(count_terms(tokenize("content", options.tokens))))
        .filter(~is_stop_word("term"))
        .groupBy("term")
        .agg(
            F.sum(term_freq).alias("n_occurrences"),
            count("*").alias("n_messages"),
            F.sum(term_freq * term_freq).alias("squares"),
        )
        .filter(col("n_messages") >= min_doc_freq)
    )
    ranked, _ = add_global_index(counts, [desc("n_occurrences"), "term"], "term_index")
    occurrences = col("n_occurrences")
    idf = log((n_docs + 1) / (col("n_messages") + 1))
    variance = (col("squares") - occurrences / n_docs * occurrences) / max(
        n_docs - 1, 1
    )
    return ranked.filter(col("term_index") < options.max_terms).select(
        "term",
        col("term_index").cast("int"),
        "n_occurrences",
        "n_messages",
        idf.alias("idf"),
        (idf * sqrt(variance)).alias("deviation"),
    )


def term_counts(messages: DataFrame, vocabulary: DataFrame, tokens: str) -> DataFrame:
    """Replace ``content`` with one row per vocabulary term in the message, with its count ``n``."""
    other_columns = [name for name in messages.columns if name != "content"]
    exploded = messages.select(
        *other_columns, inline(count_terms(tokenize("content", tokens)))
    )
    return exploded.join(broadcast(vocabulary), "term")


def tfidf(messages: DataFrame, vocabulary: DataFrame, tokens: str) -> DataFrame:
    """Return term counts with an unnormalized TF-IDF ``weight``: count times ``idf``."""
    return term_counts(messages, vocabulary, tokens).withColumn(
        "weight", col("n") * col("idf")
    )


@dataclass(frozen=True, eq=False)
class FeatureSpace:
    """The fitted state needed to convert a message to a feature vector.

    Slot 0 is the sender, the terms follow in order, and the amount is last. ``scales`` has one
    multiplier per slot.
    """

    options: FeatureOptions
    senders: SenderIndex
    terms: list[str]
    idf: np.ndarray
    scales: np.ndarray

    @classmethod
    def fit(
        cls, messages: DataFrame, options: FeatureOptions = DEFAULT_FEATURES
    ) -> "FeatureSpace":
        """Fit on all of ``messages``. Only the bounded vocabulary is collected to the driver."""
        vocabulary, senders = run_in_parallel(
            messages.sparkSession,
            lambda: fit_vocabulary(messages, options).collect(),
            lambda: SenderIndex.fit(messages),
        )
        vocabulary.sort(key=lambda row: row.term_index)
        space = cls(
            options,
            senders,
            [row.term for row in vocabulary],
            np.array([row.idf for row in vocabulary]),
            np.ones(len(vocabulary) + 2),
        )
        if not options.scale:
            return space
        sender_stddev, amount_stddev = space._sender_and_amount_deviations(messages)
        stddevs = [sender_stddev, *(row.deviation for row in vocabulary), amount_stddev]
        return replace(
            space, scales=np.array([1 / std if std else 0.0 for std in stddevs])
        )

    @property
    def size(self) -> int:
        return len(self.terms) + 2

    @property
    def multipliers(self) -> np.ndarray:
        """Per-slot factors that convert raw values (rank, count or amount) to feature values."""
        return np.concatenate([[1.0], self.idf, [1.0]]) * self.scales

    def encode(self, messages: DataFrame) -> DataFrame:
        """Add the raw values: ``sender_index``, ``amount``, ``tokens`` and ``term_counts``."""
        return self.encode_terms(self.encode_sender_and_amount(messages))

    def encode_sender_and_amount(self, messages: DataFrame) -> DataFrame:
        amount = extract_amount("content", self.options.grammar)
        return self.senders.apply(messages).withColumn("amount", amount)

    def encode_terms(
        self, messages: DataFrame, text: ColumnOrName = "content"
    ) -> DataFrame:
        tokens = tokenize(text, self.options.tokens)
        return self._term_counter.transform(messages.withColumn("tokens", tokens))

    def vectors(self, messages: DataFrame) -> DataFrame:
        """Return each message's ``features`` as an MLlib vector, in partitions of bounded size."""
        encoded = self._encode_in_bounded_tasks(messages.select("sender", "content"))
        columns = [
            name for name in POINT_COLUMNS if self.terms or name != "term_counts"
        ]
        assembler = VectorAssembler(inputCols=columns, outputCol="_raw")
        scaler = ElementwiseProduct(
            scalingVec=Vectors.dense(self.multipliers),
            inputCol="_raw",
            outputCol="features",
        )
        return scaler.transform(assembler.transform(encoded)).select("features")

    def sender_value(self) -> Column:
        return col("sender_index") * float(self.scales[0])

    def amount_value(self) -> Column:
        return col("amount").cast("double") * float(self.scales[-1])

    def slot_rows(self, encoded: DataFrame, *kept: str) -> DataFrame:
        """Explode encoded messages to ``slot, value`` rows: sender, each term present, amount."""
        counts = unwrap_udt("term_counts")
        # Relative to the term indices, the sender is at -1 and the amount follows the last term.
        indices = concat(lit([-1]), counts["indices"], lit([len(self.terms)]))
        sender, amount = (
            array(col(c).cast("double")) for c in ("sender_index", "amount")
        )
        raw = concat(sender, counts["values"], amount)
        exploded = encoded.select(
            *kept, inline(arrays_zip(indices, raw)).alias("index", "raw")
        )
        slot = col("index") + 1
        value = (
            col("raw") * array_literal(self.multipliers.tolist(), "array<double>")[slot]
        )
        return exploded.select(*kept, slot.alias("slot"), value.alias("value"))

    def feature_rows(self, messages: DataFrame, key: str) -> DataFrame:
        """Return features in long format, for inspection: ``key, feature, slot, value``."""
        feature_names = ["sender", *(f"term:{term}" for term in self.terms), "amount"]
        feature = array_literal(feature_names, "array<string>")[col("slot")]
        exploded = self.slot_rows(self.encode(messages), key)
        return exploded.select(key, feature.alias("feature"), "slot", "value")

    @cached_property
    def _term_counter(self) -> CountVectorizerModel:
        # MLlib rejects an empty vocabulary; "" is a safe placeholder as tokens are never empty.
        return CountVectorizerModel.from_vocabulary(
            self.terms or [""], "tokens", "term_counts"
        )

    def _encode_in_bounded_tasks(self, messages: DataFrame) -> DataFrame:
        row_bytes = coalesce(octet_length("content"), lit(0)) + _VECTOR_BYTES
        if not self.senders.needs_shuffle:
            return self.encode(repartition_if_oversized(messages, row_bytes))
        # The join for rare senders shuffles their messages, so repartition only after it.
        [total_bytes] = messages.agg(F.sum(row_bytes)).first()
        joined = self.encode_sender_and_amount(messages).drop("sender")
        return self.encode_terms(repartition_by_size(joined, total_bytes or 0))

    def _sender_and_amount_deviations(self, messages: DataFrame) -> Row:
        """Return the sample standard deviations of sender index and amount.

        A constant column yields null, since rounding could otherwise leave a tiny nonzero value.
        """
        stddevs = (
            when(F.min(name) < F.max(name), stddev_samp(name))
            for name in ("sender_index", "amount")
        )
        return self.encode_sender_and_amount(messages).agg(*stddevs).first()
