"""Word shingles and their exact document frequencies."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from msgledger.llm.arrays import (
    lengths_to_offsets,
    mix64,
    offsets_to_row_indices,
    pack,
    slice_text_batches,
    flatten_column,
)

COUNT_PARTITION_BYTES = 8 << 20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def count_shingles(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes (ascending), their counts, and per-text offsets.

    Words are lowercased before hashing. A text with fewer than ``width`` words produces one
    shingle, and a text with no words produces none.
    """
    word_hashes, word_offsets = _hash_words(texts)
    text_indices = offsets_to_row_indices(word_offsets)
    remaining_words = word_offsets[1:][text_indices] - np.arange(len(word_hashes))
    padded = np.pad(word_hashes, (0, width))
    hashes = np.zeros_like(word_hashes)
    for shift in range(width):
        hashes = hashes * _HASH_MULTIPLIER + padded[shift : shift + len(hashes)] * (
            remaining_words > shift
        )
    is_shingle_start = (
        remaining_words >= np.minimum(width, np.diff(word_offsets))[text_indices]
    )
    hashes = mix64(hashes[is_shingle_start])
    offsets = lengths_to_offsets(is_shingle_start)[word_offsets]

    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    is_run_start = np.ones(len(hashes) + 1, bool)
    is_run_start[1:-1] = hashes[1:] != hashes[:-1]
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    return (
        hashes[run_starts[:-1]],
        np.diff(run_starts),
        np.searchsorted(run_starts, offsets),
    )


def find_shared_shingles(texts: DataFrame, width: int, n_buckets: int) -> DataFrame:
    """Find the shingles in each ``block`` that occur in at least two texts across all blocks.

    Returns rows of ``block, hashes, counts``, the last two as packed 64-bit arrays. Counts are
    pre-aggregated per block, packed, and shuffled into ``n_buckets`` hash ranges to be summed.
    A very common shingle therefore costs only one entry per block.
    """
    bucket_width = np.uint64((2**64 - 1) // n_buckets)

    def count_block_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, COUNT_PARTITION_BYTES):
            for block in batch["block"].unique():
                block_texts = batch["text"].filter(pc.equal(batch["block"], block))
                block_hashes, _, _ = count_shingles(block_texts, width)
                hashes, counts = np.unique(block_hashes, return_counts=True)
                buckets = (hashes // bucket_width).astype(np.int64)
                starts = np.flatnonzero(np.diff(buckets, prepend=-1))
                offsets = np.append(starts, len(hashes))
                yield pa.record_batch(
                    {
                        "slice": buckets[starts],
                        "block": pa.repeat(block, len(starts)),
                        "hashes": pack(hashes, offsets),
                        "counts": pack(counts.astype(np.int32), offsets),
                    }
                )

    return (
        texts.select("block", "text")
        .mapInArrow(
            count_block_shingles, "slice long, block long, hashes binary, counts binary"
        )
        .groupBy("slice")
        .applyInArrow(_merge_shingle_counts, "block long, hashes binary, counts binary")
    )


def _merge_shingle_counts(parts: pa.Table) -> pa.Table:
    hashes, offsets = flatten_column(parts["hashes"], np.uint64)
    _, shingle_ids = np.unique(hashes, return_inverse=True)
    totals = np.bincount(
        shingle_ids, flatten_column(parts["counts"], np.int32)[0]
    ).astype(np.int64)[shingle_ids]
    is_shared = totals > 1
    offsets = lengths_to_offsets(is_shared)[offsets]
    columns = {
        "block": parts["block"],
        "hashes": pack(hashes[is_shared], offsets),
        "counts": pack(totals[is_shared], offsets),
    }
    return pa.table(columns).filter(np.diff(offsets) > 0)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    word_lists = pc.ascii_split_whitespace(pc.utf8_lower(texts))
    words = word_lists.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    encoded = words.cast(pa.binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return (
        hashes[encoded.indices.to_numpy()[is_nonempty]],
        lengths_to_offsets(is_nonempty)[word_lists.offsets.to_numpy()],
    )
