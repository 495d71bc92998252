"""Builds training batches using length buckets that minimize padding."""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    concat,
    explode,
    expr,
    least,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from msgledger.functions.columns import array_literal
from msgledger.llm.arrays import lengths_to_offsets, slice_text_batches
from msgledger.llm.documents import DOCUMENT_KEY, doc_id, text_hash, text_or_empty
from msgledger.llm.offsets import sum_cell_sizes, with_offsets
from msgledger.llm.runtime import keep
from msgledger.llm.tokenizing import ENCODING_BYTES, END_ID, broadcast_encoder
from msgledger.operators.partitioning import lookup_join, repartition_if_small

SEQUENCES_PER_CELL = 1 << 12
MAX_CELLS = 1 << 16


def plan_batches(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    max_length: int = 4096,
    n_buckets: int = 16,
    token_budget: int = 65536,
    seed: int = 0,
) -> DataFrame:
    """Split documents into token sequences and assign each sequence to a batch.

    A document's token ids, including an end token, are split into sequences of at most
    ``max_length``, so long texts are never truncated and a null or empty text yields a single
    one-token sequence. Sequences are padded to their bucket's length. Each bucket is shuffled using
    ``seed`` and split into batches of as many padded sequences as fit ``token_budget``; only a
    bucket's last batch may be partial.

    Returns one row per sequence: ``doc_id, text_hash, start, n_tokens, bucket, padded_length,
    batch_id, batch_row``. Null ids are preserved, and duplicate rows get separate batch positions.
    """
    if not 1 <= max_length <= token_budget:
        raise ValueError("max_length must lie between 1 and token_budget")
    lengths = keep(_tokenize_documents(docs, tokenizer_path, with_ids=False))
    starts = F.sequence(lit(0), col("length") - 1, lit(max_length))
    sequences = lengths.withColumn("start", explode(starts)).select(
        *DOCUMENT_KEY,
        "start",
        least(col("length") - col("start"), lit(max_length)).alias("n_tokens"),
    )
    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    boundaries = compute_optimal_buckets(histogram, n_buckets) or [max_length]

    bucket_sizes = np.zeros(len(boundaries), np.int64)
    np.add.at(
        bucket_sizes,
        np.searchsorted(boundaries, list(histogram)),
        list(histogram.values()),
    )
    batch_sizes = token_budget // np.array(boundaries)
    batch_id_offsets = lengths_to_offsets(-(-bucket_sizes // batch_sizes))
    cell_counts = np.minimum(1 + bucket_sizes // SEQUENCES_PER_CELL, MAX_CELLS)

    def lookup_by_bucket(values):
        return array_literal([int(value) for value in values], "array<long>")[
            col("bucket")
        ]

    bucket = sum((col("n_tokens") > boundary).cast("int") for boundary in boundaries)
    shuffle_key = xxhash64(lit(seed), *DOCUMENT_KEY, "start")
    bucketed = sequences.withColumns(
        {"bucket": bucket, "draw": shuffle_key, "size": lit(1)}
    )
    bucketed = bucketed.withColumn("cell", pmod("draw", lookup_by_bucket(cell_counts)))
    sort_columns = ["draw", *DOCUMENT_KEY, "start"]
    indexed = with_offsets(
        bucketed, sum_cell_sizes(bucketed, "bucket"), "bucket", sort_columns
    )
    return indexed.withColumn("capacity", lookup_by_bucket(batch_sizes)).select(
        *sequences.columns,
        "bucket",
        lookup_by_bucket(boundaries).alias("padded_length"),
        (lookup_by_bucket(batch_id_offsets) + expr("offset div capacity")).alias(
            "batch_id"
        ),
        (col("offset") % col("capacity")).alias("batch_row"),
    )


def build_padded_batches(
    plan: DataFrame,
    docs: DataFrame,
    tokenizer_path: str | None = None,
    pad_id: int = END_ID,
) -> DataFrame:
    """Batch ``docs`` by ``plan``, returning ``batch_id``, unpadded ``lengths`` and padded ``ids``."""
    texts = docs.select(doc_id(), text_or_empty()).distinct()
    encoded = _tokenize_documents(texts, tokenizer_path, with_ids=True)
    padding = array_repeat(lit(pad_id), expr("int(padded_length - n_tokens)"))
    padded_ids = concat(F.slice("ids", col("start") + 1, col("n_tokens")), padding)
    sequence = struct("batch_row", "n_tokens", padded_ids.alias("ids"))
    return (
        lookup_join(plan, encoded, DOCUMENT_KEY, "inner")
        .groupBy("batch_id")
        .agg(sort_array(collect_list(sequence)).alias("rows"))
        .select("batch_id", col("rows.n_tokens").alias("lengths"), "rows.ids")
    )


def compute_optimal_buckets(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Return ascending bucket boundaries that minimize padding for a sequence length histogram."""
    if n_buckets < 1:
        raise ValueError("n_buckets must be positive")
    lengths = sorted(histogram)
    n_buckets = min(n_buckets, len(lengths))
    prefix_counts = lengths_to_offsets([histogram[length] for length in lengths])
    # min_cost[b, j]: the minimum total padded size of the j shortest lengths in b buckets.
    min_cost = np.full((n_buckets + 1, len(lengths) + 1), np.iinfo(np.int64).max // 2)
    min_cost[0, 0] = 0
    best_split = np.zeros_like(min_cost)
    for end, length in enumerate(lengths, 1):
        candidate_costs = min_cost[:-1, :end] + length * (
            prefix_counts[end] - prefix_counts[:end]
        )
        best_split[1:, end] = candidate_costs.argmin(axis=1)
        min_cost[1:, end] = candidate_costs[np.arange(n_buckets), best_split[1:, end]]
    boundaries, end = [], len(lengths)
    for bucket in range(n_buckets, 0, -1):
        boundaries.append(lengths[end - 1])
        end = best_split[bucket, end]
    return boundaries[::-1]


def _tokenize_documents(
    docs: DataFrame, tokenizer_path: str | None, with_ids: bool
) -> DataFrame:
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, ENCODING_BYTES):
            ids, offsets = get_encoder().encode(batch["text"])
            encoded = batch.select(DOCUMENT_KEY).append_column(
                "length", pa.array(np.diff(offsets))
            )
            if with_ids:
                encoded = encoded.append_column(
                    "ids", pa.ListArray.from_arrays(offsets, ids.view("i4"))
                )
            yield encoded

    schema = "doc_id long, text_hash long, length long" + (
        ", ids array<int>" if with_ids else ""
    )
    return repartition_if_small(
        docs.select(doc_id(), text_hash(), text_or_empty())
    ).mapInArrow(encode_partition, schema)
