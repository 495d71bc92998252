"""Mixes sources to target weights in fixed-length blocks of words.

Each source's documents are shuffled with a seed, concatenated and split into blocks. Every output
shard samples its slot count per source from a multinomial distribution. A source's n-th slot gets
the n-th block of a pseudorandom permutation, with a new permutation for each epoch, so blocks are
sampled without replacement within an epoch. Slots and blocks are then joined by index.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode_outer,
    regexp_substr,
    sort_array,
    struct,
    when,
    xxhash64,
)

from msgledger.llm import arrays
from msgledger.llm.documents import (
    WORD_PATTERN,
    doc_id,
    text_hash,
    text_or_empty,
    replace_text,
)
from msgledger.llm.offsets import sum_cell_sizes, with_offsets
from msgledger.llm.runtime import MAX_PARTS, adaptive_join, keep, ship_library
from msgledger.operators.partitioning import lookup_join
from msgledger.session import create_local_dataframe

MAX_SOURCES = 100_000
SHARDS_PER_RUN = 64
MIN_CELLS = 4096
DOCUMENTS_PER_CELL = 16384

_FEISTEL_ROUNDS = 6

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Sequence[float]]


@dataclass(frozen=True)
class MixSettings:
    """Configuration for source mixing.

    ``share`` is the size of the mix relative to the corpus, and ``max_epochs`` caps how many times
    a word can be sampled. Each source is hashed into ``cells`` independently ordered partitions; by
    default their number grows with the document count.
    """

    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 2048
    shard_blocks: int = 1024
    cells: int | None = None
    seed: int = 0

    def __post_init__(self):
        counts = (self.max_epochs, self.block_words, self.shard_blocks, self.cells or 1)
        if self.share < 0 or self.seed < 0 or min(counts) < 1:
            raise ValueError(
                "share and seed must not be negative, and all counts must be positive"
            )


@dataclass(frozen=True)
class Mix:
    """A sampled mix, which can be read as blocks, as documents or as a usage report.

    ``pieces`` holds segments, each the part of one document that falls in one block. A segment has
    one row per slot that sampled its block, or a single row with null ``shard``, ``slot`` and
    ``text`` if the block was not sampled.
    """

    docs: DataFrame
    sources: DataFrame
    pieces: DataFrame

    def blocks(self) -> DataFrame:
        """Return the sampled blocks as ``shard, slot, source, n_words, pieces``.

        Each segment in ``pieces`` includes its ``doc_id`` and ``text``. All blocks are full except
        a source's last block and the one in which it reaches its target.
        """
        segment = struct("position", "doc_id", "text")
        return (
            self._drawn()
            .groupBy("shard", "slot", "source")
            .agg(
                F.max("n_words").alias("n_words"), collect_list(segment).alias("pieces")
            )
            .withColumn("pieces", sort_array("pieces"))
        )

    def write_shards(self, folder: str) -> None:
        """Write the blocks to a new ``folder`` as one Parquet file per shard, sorted by slot."""
        sorted_blocks = (
            self.blocks().repartition("shard").sortWithinPartitions("shard", "slot")
        )
        sorted_blocks.write.partitionBy("shard").parquet(folder)

    def documents(self) -> DataFrame:
        """Return the mix in the input schema, with one row each time a segment was sampled."""
        return replace_text(self._drawn(), col("text"))

    def usage(self) -> DataFrame:
        """Return ``doc_id, size, source_size, target, taken, source`` for every input row.

        ``taken`` is the number of words sampled from the row, including repeats.
        """
        sampled_counts = (
            self.pieces.withColumn("taken", _word_count(text_or_empty()))
            .groupBy("source", "offset", "doc_id", "size")
            .agg(F.sum("taken").alias("taken"))
            .drop("offset")
        )
        blank_docs = self.docs.filter(~text_or_empty().rlike(WORD_PATTERN)).select(
            _source_column(), doc_id(), lit(0).alias("size"), lit(0).alias("taken")
        )
        report = lookup_join(
            sampled_counts.unionByName(blank_docs), broadcast(self.sources), ["source"]
        )
        return report.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def _drawn(self) -> DataFrame:
        return self.pieces.filter(col("position") < col("n_words"))


def mix_sources(
    docs: DataFrame, weights: Weights, settings: MixSettings = MixSettings()
) -> Mix:
    """Sample a mix in which every source meets its target word count, to the nearest word.

    ``weights`` maps sources to weights, with missing sources defaulting to 0. It may also be a
    function that takes the sources, in code-point order with null last, and returns their weights.
    Null is treated as a regular source; more than ``MAX_SOURCES`` sources raise ``ValueError``.
    Blank texts are skipped, long texts span multiple blocks, and duplicate rows count as separate
    documents. The result is deterministic for the same rows and settings, regardless of input order
    or partitioning.
    """
    spark = docs.sparkSession
    ship_library(spark)
    n_cells = settings.cells or min(
        max(docs.count() // DOCUMENTS_PER_CELL, MIN_CELLS), MAX_PARTS
    )
    shuffle_key = xxhash64(lit(settings.seed), doc_id(), text_hash())
    df = docs.select(
        struct("*").withField("text", lit("")).alias("doc"),
        doc_id(),
        _source_column(),
        text_or_empty(),
        _word_count(text_or_empty()).alias("size"),
        shuffle_key.alias("draw"),
        pmod(shuffle_key, lit(n_cells)).alias("cell"),
    )
    cell_sizes = keep(sum_cell_sizes(df, "source"))
    size_by_source = dict(
        cell_sizes.groupBy("source").agg(F.sum("size")).take(MAX_SOURCES + 1)
    )
    if len(size_by_source) > MAX_SOURCES:
        raise ValueError(f"cannot mix more than {MAX_SOURCES} sources")
    names = sorted(size_by_source, key=lambda name: (name is None, name))
    sizes = [size_by_source[name] for name in names]
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    targets = compute_source_targets(
        sizes, source_weights, settings.share, settings.max_epochs
    )
    sources = create_local_dataframe(
        spark,
        list(zip(names, range(len(names)), sizes, map(float, targets))),
        "source string, source_no int, source_size long, target double",
    )

    docs_with_offsets = with_offsets(
        df, cell_sizes, "source", ["draw", "doc_id"]
    ).filter(col("size") > 0)
    indexed_docs = lookup_join(
        docs_with_offsets, broadcast(sources.select("source", "source_no")), ["source"]
    )
    slots = keep(
        _allocate_slots(spark, sizes, [round(target) for target in targets], settings)
    )
    segments = adaptive_join(
        _split_into_segments(indexed_docs, settings.block_words),
        slots,
        ["source_no", "block"],
    )
    return Mix(docs, sources, segments.withColumn("text", _truncate_text_to_slot()))


def compute_source_targets(
    sizes: Sequence[int],
    weights: Sequence[float],
    corpus_fraction: float,
    max_epochs: int,
) -> list[Fraction]:
    """Allocate ``corpus_fraction`` of all words across sources in proportion to their weights.

    Each source is capped at ``max_epochs`` times its size; the excess is redistributed to the rest.
    """
    if len(weights) != len(sizes) or any(weight < 0 for weight in weights):
        raise ValueError("every source needs a weight that is not negative")
    weights = list(map(Fraction, weights))
    remaining_words = Fraction(corpus_fraction) * sum(sizes)
    remaining_weight = sum(weights)
    targets = [Fraction(0)] * len(sizes)
    active_sources = (source for source, weight in enumerate(weights) if weight)
    for source in sorted(
        active_sources, key=lambda source: sizes[source] / weights[source]
    ):
        uncapped_target = remaining_words * weights[source] / remaining_weight
        targets[source] = min(uncapped_target, Fraction(max_epochs * sizes[source]))
        remaining_words -= targets[source]
        remaining_weight -= weights[source]
    return targets


def permute_indices(
    indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through the pseudorandom permutation of ``range(size)`` given by its key.

    A Feistel network permutes the enclosing power of four, and is reapplied to out-of-range values
    (cycle walking). The full permutation is never materialized.
    """
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    values = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = values[pending] >> bits
        right = values[pending] & mask
        key = keys[pending]
        for _ in range(_FEISTEL_ROUNDS):
            key = arrays.mix64(key)
            left, right = right, left ^ (arrays.mix64(right ^ key) & mask)
        values[pending] = (left << bits) | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


def sample_shard_counts(
    rng: np.random.Generator, block_quotas: np.ndarray, n_slots: int
) -> np.ndarray:
    """Sample slot counts per source from a multinomial weighted by the remaining ``block_quotas``.

    Slots that exceed a source's quota are resampled.
    """
    counts = np.zeros_like(block_quotas)
    while n_unfilled := n_slots - counts.sum():
        remaining = block_quotas - counts
        counts += np.minimum(
            rng.multinomial(n_unfilled, remaining / remaining.sum()), remaining
        )
    return counts


def _allocate_slots(
    spark: SparkSession,
    source_sizes: list[int],
    word_quotas: list[int],
    settings: MixSettings,
) -> DataFrame:
    """Assign blocks to shard slots, returning ``shard, slot, source_no, block, n_words``.

    Each group of ``SHARDS_PER_RUN`` consecutive shards is sampled independently.
    """
    block_size = settings.block_words
    sizes = np.maximum(np.array(source_sizes, np.int64), 1)
    quotas = np.array(word_quotas, np.int64)
    blocks_per_epoch = -(-sizes // block_size)
    sample_counts = (
        quotas // sizes * blocks_per_epoch + -(-(quotas % sizes) // block_size)
    ).tolist()
    n_shards = -(-sum(sample_counts) // settings.shard_blocks)

    def count_samples_before(shard: int) -> np.ndarray:
        return np.array(
            [count * shard // n_shards for count in sample_counts], np.int64
        )

    def assign_blocks(source: np.ndarray, sample_index: np.ndarray) -> dict:
        epoch, position = np.divmod(sample_index, blocks_per_epoch[source])
        full_blocks = sizes[source] // block_size
        keys = arrays.mix64(
            arrays.mix64(source + (settings.seed << 20)) ^ epoch.astype(np.uint64)
        )
        # Keep a partial final block last, so the cumulative word count depends only on position.
        block = position.copy()
        is_full = position < full_blocks
        block[is_full] = permute_indices(
            position[is_full], full_blocks[is_full], keys[is_full]
        )
        epoch_words = np.minimum(sizes[source], quotas[source] - epoch * sizes[source])
        return {
            "block": block,
            "n_words": np.minimum(block_size, epoch_words - position * block_size),
        }

    def sample_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for start in (start for batch in batches for start in batch["id"].to_pylist()):
            end = min(start + SHARDS_PER_RUN, n_shards)
            rng = np.random.default_rng([settings.seed, start])
            sampled = count_samples_before(start)
            targets = count_samples_before(end)
            for shard in range(start, end):
                counts = sample_shard_counts(
                    rng, targets - sampled, (targets - sampled).sum() // (end - shard)
                )
                offsets = arrays.lengths_to_offsets(counts)
                source = arrays.offsets_to_row_indices(offsets)
                slots = {
                    "shard": np.full(len(source), shard),
                    "slot": rng.permutation(len(source)),
                    "source_no": source.astype(np.int32),
                }
                sample_index = (
                    sampled[source] + np.arange(len(source)) - offsets[source]
                )
                yield pa.record_batch(slots | assign_blocks(source, sample_index))
                sampled += counts

    schema = "shard long, slot long, source_no int, block long, n_words long"
    return spark.range(0, n_shards, SHARDS_PER_RUN).mapInArrow(sample_shards, schema)


def _split_into_segments(df: DataFrame, block_size: int) -> DataFrame:
    """Split texts at block boundaries. ``position`` is a segment's word offset within its block."""
    split_udf = arrow_udf(
        lambda texts, offsets: _split_at_block_boundaries(texts, offsets, block_size),
        "array<string>",
    )
    passthrough_columns = [name for name in df.columns if name not in ("text", "draw")]
    segments = df.select(
        *passthrough_columns,
        posexplode_outer(split_udf("text", "offset")).alias("piece", "text"),
    )
    block = expr(f"offset div {block_size}") + col("piece")
    start_in_block = col("offset") - block * block_size
    position = greatest(start_in_block, lit(0))
    end = least(start_in_block + col("size"), lit(block_size))
    return segments.withColumns(
        {"block": block, "position": position, "end": end}
    ).drop("piece")


def _split_at_block_boundaries(
    texts: pa.Array, offsets: pa.Array, block_size: int
) -> pa.Array:
    """Split each text into segments, preserving whitespace so they concatenate to the original."""
    chunks = []
    for batch in arrays.slice_text_batches(
        [pa.record_batch({"text": texts, "offset": offsets})]
    ):
        data, text_offsets = arrays.flatten_column(batch["text"])
        word_starts, word_offsets = arrays.find_word_starts(data, text_offsets)
        doc_index = arrays.offsets_to_row_indices(word_offsets)
        word_index = np.arange(len(word_starts)) - word_offsets[doc_index]
        is_block_start = (word_index > 0) & (
            (batch["offset"].to_numpy()[doc_index] + word_index) % block_size == 0
        )
        split_points = np.union1d(word_starts[is_block_start], text_offsets)
        segments = arrays.pack(data, split_points).cast(pa.string())
        chunks.append(
            pa.ListArray.from_arrays(
                np.searchsorted(split_points, text_offsets), segments
            )
        )
    return pa.concat_arrays(chunks)


def _truncate_text_to_slot() -> Column:
    """Return a segment's text, truncated if the source reaches its word target in this slot."""
    max_words = col("n_words") - col("position")
    prefix_pattern = concat(lit(r"^(?:\s*+\S++){"), max_words.cast("string"), lit("}+"))
    full_text = when(col("end") <= col("n_words"), col("text"))
    return full_text.when(max_words > 0, regexp_substr("text", prefix_pattern))


def _word_count(text: Column) -> Column:
    return arrow_udf(arrays.word_counts, "long")(text)


def _source_column() -> Column:
    return col("source").cast("string").alias("source")
