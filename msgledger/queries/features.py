"""Queries that expose each stage of the feature extraction pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from msgledger.functions import text
from msgledger.operators import features
from msgledger.operators.features import (
    WORD_FEATURES,
    FeatureOptions,
    FeatureSpace,
    SenderIndex,
)
from msgledger.operators.prepare import filter_transactions
from msgledger.queries.inputs import Inputs

ALL_WORDS = FeatureOptions(tokens="words")


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize messages in the default mode, which emits inter-word whitespace and punctuation."""
    tokenized = (
        Inputs(spark, data_dir)
        .messages()
        .select("msg_id", text.tokenize().alias("tokens"))
    )
    return tokenized.withColumn("n_tokens", size("tokens"))


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's original word count and its words with English stop words removed."""
    tokenized = (
        Inputs(spark, data_dir)
        .messages()
        .withColumn("tokens", text.tokenize(mode="words"))
    )
    words = text.remove_stop_words("tokens")
    return tokenized.select(
        "msg_id", size("tokens").alias("n_tokens"), words.alias("words")
    )


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a word vocabulary on the transactions, indexed by descending frequency."""
    vocabulary = features.fit_vocabulary(
        Inputs(spark, data_dir).transactions(), ALL_WORDS
    )
    return vocabulary.drop("idf", "deviation")


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute term frequencies per message, using a vocabulary fitted on the transactions."""
    inputs = Inputs(spark, data_dir)
    vocabulary = features.fit_vocabulary(inputs.transactions(), ALL_WORDS)
    counts = features.term_counts(inputs.messages(), vocabulary, ALL_WORDS.tokens)
    return counts.select("msg_id", "term", "n")


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for the words in each transaction."""
    transactions = Inputs(spark, data_dir).transactions()
    vocabulary = features.fit_vocabulary(transactions, ALL_WORDS)
    weights = features.tfidf(transactions, vocabulary, ALL_WORDS.tokens)
    return weights.select("msg_id", "term", "idf", "weight")


def index_sender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each message's sender as an index, ordered by descending transaction count."""
    inbox = Inputs(spark, data_dir).table("inbox_messages")
    indexed = SenderIndex.fit(filter_transactions(inbox)).apply(inbox)
    return indexed.select("msg_id", "sender", col("sender_index").cast("int"))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the default, unscaled features for each transaction."""
    transactions = Inputs(spark, data_dir).transactions()
    return FeatureSpace.fit(transactions).feature_rows(transactions, "msg_id")


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each transaction's word-based features so the amount does not dominate the text."""
    transactions = Inputs(spark, data_dir).transactions()
    feature_space = FeatureSpace.fit(transactions, WORD_FEATURES)
    return feature_space.feature_rows(transactions, "msg_id").drop("slot")
