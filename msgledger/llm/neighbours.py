"""Maximum inner product search (MIPS) as a block matrix join over int8 codes.

Both sides are hash-partitioned into blocks and quantised. Each task takes one block from each side
and multiplies their codes tile by tile. The quantisation error of each product is bounded, so a
pair is pruned only if it cannot be in the top k. The remaining pairs are rescored in double
precision and merged into one heap per query. The result therefore matches brute force: recall is 1.
"""

import heapq
import io
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
)

from msgledger.llm.runtime import keep, scratch, ship_library
from msgledger.operators.partitioning import top_n_per_group

MAX_BLOCK_VALUES = 1 << 23
TILE_QUERIES = 256
TILE_CANDIDATES = 2048

# Relative tolerance for floating-point error in the bounds themselves.
_BOUND_TOLERANCE = 1e-9
# Sums of this many int8 products are exact in float32, which has fast matrix routines.
_EXACT_FLOAT32_WIDTH = (1 << 24) // (127 * 127)

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int = 20, block_rows: int = 16384
) -> DataFrame:
    """Return the top ``k`` candidates for each query as ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query never matches
    its own id, and ties go to the smaller id. Rows with a null id are dropped, as are vectors that
    are null, empty or all zero, or that contain a null or non-finite component. Duplicate ids keep
    their lexicographically largest vector. Shorter vectors are zero-padded. If either input is
    empty, the result is empty.
    """
    if k < 1 or block_rows < 1:
        raise ValueError("k and block_rows must be positive")
    ship_library(queries.sparkSession)
    query_blocks, n_query_blocks = _blocks(queries, block_rows, max_copies=None)
    # Ties go to the smaller id, so further duplicates of a vector can never be in the top k.
    candidate_blocks, n_candidate_blocks = _blocks(
        candidates, block_rows, max_copies=k + 1
    )

    def group_by_block_pair(
        blocks: DataFrame, axis: str, other_axis: str, n_other_blocks: int
    ):
        other_block_id = explode(sequence(lit(0), lit(n_other_blocks - 1))).alias(
            other_axis
        )
        return blocks.select(
            col("block").alias(axis), other_block_id, "content"
        ).groupBy("row", "column")

    matches = (
        group_by_block_pair(query_blocks, "row", "column", n_candidate_blocks)
        .cogroup(group_by_block_pair(candidate_blocks, "column", "row", n_query_blocks))
        .applyInArrow(
            lambda left, right: _search_block_pair(left, right, k),
            "query_id long, vec_id long, score double",
        )
    )
    top_k = top_n_per_group(matches, ["query_id"], [desc("score"), "vec_id"], k, "rank")
    return top_k.select("query_id", "rank", "vec_id", "score")


@dataclass(frozen=True)
class Block:
    """Vectors and their int8 approximation ``scales * codes``, with residual norms in ``errors``."""

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    norms: np.ndarray
    errors: np.ndarray

    @classmethod
    def quantise(cls, ids: np.ndarray, vectors: np.ndarray) -> "Block":
        vectors_f64 = vectors.astype(np.float64)
        scales = np.abs(vectors_f64).max(axis=1) / 127
        scaled = vectors_f64 / scales[:, None]
        codes = np.rint(scaled)
        norms, errors = (
            scales * np.linalg.norm(matrix, axis=1)
            for matrix in (scaled, scaled - codes)
        )
        return cls(
            ids,
            vectors,
            codes.astype(np.int8),
            scales,
            norms,
            errors + _BOUND_TOLERANCE * norms,
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> "Block":
        return cls(**np.load(io.BytesIO(content)))

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self))
        return buffer.getvalue()

    def tiles(self, tile_rows: int) -> list["Block"]:
        return [
            Block(
                **{
                    name: array[start : start + tile_rows]
                    for name, array in vars(self).items()
                }
            )
            for start in range(0, len(self.ids), tile_rows)
        ]


def inner_product_bounds(
    queries: Block, candidates: Block
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on all inner products, using the codes and Cauchy-Schwarz."""
    dim = min(queries.codes.shape[1], candidates.codes.shape[1])
    exact_dtype = np.float32 if dim <= _EXACT_FLOAT32_WIDTH else np.float64
    left, right = (
        block.codes[:, :dim].astype(exact_dtype) for block in (queries, candidates)
    )
    estimate = (left @ right.T) * np.outer(queries.scales, candidates.scales)
    error = np.outer(queries.errors, candidates.norms)
    error += np.outer(queries.norms + queries.errors, candidates.errors)
    return estimate - error, estimate + error


def _blocks(
    df: DataFrame, block_rows: int, max_copies: int | None
) -> tuple[DataFrame, int]:
    """Return the valid vectors as materialised ``block, content`` rows, and the block count."""
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists("embedding", lambda value: value != 0)
    valid_vectors = (
        df.select(col("vec_id").cast("long"), "embedding")
        .filter(col("vec_id").isNotNull() & is_finite & is_nonzero)
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
    )
    with scratch(df.sparkSession) as store:
        vectors = store(valid_vectors)
        n_vectors, max_dim = vectors.agg(count("*"), F.max(size("embedding"))).first()
        n_blocks = 1 + n_vectors // max(
            1, min(block_rows, MAX_BLOCK_VALUES // (max_dim or 1))
        )
        quantise = partial(_quantise_block, max_copies=max_copies)
        blocks = (
            vectors.withColumn("block", pmod(F.hash("vec_id"), lit(n_blocks)))
            .groupBy("block")
            .applyInArrow(lambda table: quantise(table), "block int, content binary")
        )
        return keep(blocks), n_blocks


def _quantise_block(table: pa.Table, max_copies: int | None) -> pa.Table:
    table = table.sort_by("vec_id")
    ids = table["vec_id"].to_numpy()
    embeddings = table["embedding"].combine_chunks()
    values = embeddings.flatten().to_numpy()
    dims = embeddings.value_lengths().to_numpy()
    vectors = np.zeros((len(ids), dims.max()), values.dtype)
    vectors[np.arange(dims.max()) < dims[:, None]] = values
    if max_copies:
        _, group_ids = np.unique(
            vectors.view(f"V{vectors.strides[0]}").ravel(), return_inverse=True
        )
        order = np.argsort(group_ids, kind="stable")
        duplicate_rank = np.arange(len(ids)) - np.searchsorted(
            group_ids[order], group_ids[order]
        )
        keep_indices = np.sort(order[duplicate_rank < max_copies])
        ids = ids[keep_indices]
        vectors = vectors[keep_indices]
    content = Block.quantise(ids, vectors).to_bytes()
    return pa.table({"block": table["block"][:1], "content": [content]})


def _search_block_pair(
    query_block: pa.Table, candidate_block: pa.Table, k: int
) -> pa.Table:
    if not query_block or not candidate_block:
        return _RESULT_SCHEMA.empty_table()
    candidate_tiles = Block.from_bytes(candidate_block["content"][0].as_py()).tiles(
        TILE_CANDIDATES
    )
    matches = {name: [] for name in _RESULT_SCHEMA.names}
    for queries in Block.from_bytes(query_block["content"][0].as_py()).tiles(
        TILE_QUERIES
    ):
        heaps = [[] for _ in queries.ids]
        for candidates in candidate_tiles:
            _merge_tile(queries, candidates, heaps, k)
        for query_id, heap in zip(queries.ids.tolist(), heaps):
            matches["query_id"] += [query_id] * len(heap)
            matches["vec_id"] += [-negated_id for _, negated_id in heap]
            matches["score"] += [score for score, _ in heap]
    return pa.table(matches, _RESULT_SCHEMA)


def _merge_tile(queries: Block, candidates: Block, heaps: list[list], k: int) -> None:
    """Rescore a tile's unpruned pairs and add them to per-query min-heaps of ``(score, -id)``."""
    lower, upper = inner_product_bounds(queries, candidates)
    is_self_match = queries.ids[:, None] == candidates.ids
    lower[is_self_match] = -np.inf
    thresholds = np.array([heap[0][0] if len(heap) == k else -np.inf for heap in heaps])
    if lower.shape[1] >= k:
        thresholds = np.maximum(thresholds, np.partition(lower, -k, axis=1)[:, -k])
    rescore_mask = (upper >= thresholds[:, None]) & ~is_self_match
    dim = min(queries.vectors.shape[1], candidates.vectors.shape[1])
    for row in np.flatnonzero(rescore_mask.any(axis=1)):
        query, heap = queries.vectors[row, :dim].astype(np.float64), heaps[row]
        scores = (candidates.vectors[rescore_mask[row], :dim] * query).cumsum(axis=1)[
            :, -1
        ]
        for score, vec_id in zip(
            scores.tolist(), candidates.ids[rescore_mask[row]].tolist()
        ):
            (heapq.heappush if len(heap) < k else heapq.heappushpop)(
                heap, (score, -vec_id)
            )
