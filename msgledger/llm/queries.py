"""Predefined queries that apply each corpus operator to a directory of tables."""

from collections.abc import Sequence
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from msgledger.llm.language import fit_language_identifier, identify_languages
from msgledger.llm.length_buckets import plan_batches
from msgledger.llm.line_dedup import deduplicate_lines
from msgledger.llm.mixing import Source, mix_sources
from msgledger.llm.near_dedup import find_duplicate_clusters
from msgledger.llm.neighbours import nearest_neighbours
from msgledger.llm.personal_data import find_personal_data
from msgledger.llm.quality import assess_quality
from msgledger.llm.span_labelers import SPAN_KINDS
from msgledger.llm.token_store import write_token_store
from msgledger.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
)
from msgledger.session import create_work_folder
from msgledger.sources.tables import table_path

QUERY_SAMPLE_INTERVAL = 20
SOURCE_WEIGHTS = (5, 2, 1)


def read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def held_out() -> Column:
    """Flag the 25% holdout split, whose labels are excluded from model training."""
    bucket = crc32(col("doc_id").cast("string").cast("binary")) % 4
    return bucket.eqNullSafe(2).alias("held_out")


def repeating_weights(sources: Sequence[Source]) -> list[int]:
    return list(islice(cycle(SOURCE_WEIGHTS), len(sources)))


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the labelled documents, excluding the holdout split."""
    return fit_toxicity(
        read(spark, data_dir), read(spark, data_dir, "labels").filter(~held_out())
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every twentieth embedding."""
    embeddings = read(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), embeddings
    )


def length_bucket_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each token sequence a length bucket and a position in a batch."""
    return plan_batches(read(spark, data_dir))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with near duplicates of earlier lines removed."""
    return deduplicate_lines(read(spark, data_dir))


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag each cluster's representative."""
    clusters = find_duplicate_clusters(read(spark, data_dir))
    return clusters.withColumn("kept", col("doc_id").eqNullSafe(col("class_id")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic."""
    return score_toxicity(
        read(spark, data_dir), toxicity_model(spark, data_dir)
    ).select(
        "doc_id",
        held_out(),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        size("clauses").alias("n_clauses"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words used from each document in a mix whose source weights cycle through 5, 2, 1."""
    return mix_sources(read(spark, data_dir), repeating_weights).usage()


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    return assess_quality(read(spark, data_dir))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those flagged ``certain``."""

    def serialize_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(span_strings, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter(certain_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    certain_spans = F.filter("spans", lambda span: span["certain"])
    return find_personal_data(read(spark, data_dir)).select(
        "doc_id",
        *(
            count_spans(kind.name).alias(f"n_{kind.name}")
            for kind in SPAN_KINDS
            if kind.certain
        ),
        sha2(serialize_spans(certain_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using models fitted on the training split."""
    docs = read(spark, data_dir)
    return identify_languages(
        docs, fit_language_identifier(docs.filter(~held_out()))
    ).select(
        "doc_id",
        held_out(),
        col("language").alias("lang_pred"),
        col("confidence").alias("score"),
        "bits_per_char",
        col("rejected").alias("poor_fit"),
    )


def token_store_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids as wavelet matrices, then read back and checksum each document."""
    store = write_token_store(
        read(spark, data_dir), f"{create_work_folder(spark)}/tokens"
    )
    return store.documents().withColumn("ids_crc32", crc32("ids")).drop("ids")
