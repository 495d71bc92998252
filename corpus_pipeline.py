"""Pipeline from raw documents to training batches: filter, deduplicate, mix and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of input tables. Every
stage except the last returns the same columns as ``docs``.
"""

from pyspark.sql import DataFrame, SparkSession

from msgledger.llm.length_buckets import plan_batches
from msgledger.llm.line_dedup import drop_repeated_lines
from msgledger.llm.mixing import mix_sources
from msgledger.llm.near_dedup import drop_near_duplicates
from msgledger.llm.queries import read, repeating_weights, toxicity_model
from msgledger.llm.runtime import keep
from msgledger.llm.toxicity import drop_toxic


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates of earlier lines, and any documents left without words."""
    return drop_repeated_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document from each group of near duplicates."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix sources with cyclic weights 5, 2, 1. Each row is a document's span in a sampled block."""
    return mix_sources(docs, repeating_weights).documents()


def pack_into_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each token sequence a length bucket and a position in a batch."""
    return plan_batches(docs)


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_to_weights),
    ("packing", pack_into_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read(spark, sf_dir)
    for _, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir))
    return docs
