"""A tokenized corpus stored as wavelet matrices, one compressed file per shard.

``<folder>/shards`` holds one Zstandard-compressed Parquet file per shard. Each file has a single
row with everything needed to read, count and locate tokens: the alphabet, the bit planes, and the
document ids and lengths. Shards are written in range partitions of ``doc_id``, identified by
``part``. ``<folder>/parts`` is written last and records each partition's start offset in the corpus.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    asc_nulls_last,
    broadcast,
    col,
    spark_partition_id,
)
from pyspark.sql.pandas.types import from_arrow_schema

from msgledger.llm.arrays import lengths_to_offsets, pack, slice_text_batches
from msgledger.llm.documents import doc_id, text_hash, text_or_empty
from msgledger.llm.runtime import estimate_partition_count, ship_library
from msgledger.llm.tokenizing import ENCODING_BYTES, END_ID, broadcast_encoder
from msgledger.llm.wavelet import BitPlane, WaveletMatrix

PARTITION_BYTES = 16 << 20

SHARD_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "start_in_part": pa.int64(),
        "n_tokens": pa.int64(),
        "alphabet": pa.list_(pa.int64()),
        "planes": pa.list_(pa.binary()),
        "doc_ids": pa.list_(pa.int64()),
        "doc_lengths": pa.list_(pa.int64()),
    }
)


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str | None = None,
    end_id: int = END_ID,
    shard_bytes: int = ENCODING_BYTES,
) -> "TokenStore":
    """Tokenize each text, append ``end_id``, and write the ids to a new ``folder`` in ``doc_id`` order.

    A shard holds up to about ``shard_bytes`` of text. Documents are never split, so a longer text
    produces a larger shard. A null or empty text encodes to just ``end_id``. Rows are not
    deduplicated. Ties on ``doc_id`` are broken by text hash, and null ids sort last.
    """
    spark = docs.sparkSession
    get_encoder = broadcast_encoder(spark, tokenizer_path)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = 0
        for batch in slice_text_batches(batches, shard_bytes):
            ids, offsets = get_encoder().encode(batch["text"], end_id)
            matrix = WaveletMatrix.build(ids)
            shard = {
                "part": batch["part"][0].as_py(),
                "start_in_part": start,
                "n_tokens": len(ids),
                "alphabet": matrix.alphabet.tolist(),
                "planes": [plane.content for plane in matrix.planes],
                "doc_ids": batch["doc_id"].to_pylist(),
                "doc_lengths": np.diff(offsets),
            }
            yield pa.RecordBatch.from_pylist([shard], SHARD_SCHEMA)
            start += len(ids)

    sort_keys = [asc_nulls_last("doc_id"), "text_hash"]
    shards = (
        docs.select(doc_id(), text_hash(), text_or_empty())
        .repartitionByRange(estimate_partition_count(docs, PARTITION_BYTES), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text", spark_partition_id().alias("part"))
        .mapInArrow(encode_partition, from_arrow_schema(SHARD_SCHEMA))
    )
    store = TokenStore(spark, folder)
    writer = shards.write.option("maxRecordsPerFile", 1).option(
        "parquet.enable.dictionary", False
    )
    writer.parquet(f"{folder}/shards", compression="zstd")

    # One row per partition, so the global window processes at most MAX_PARTS rows.
    partition_sizes = (
        store.shard_files().groupBy("part").agg(F.sum("n_tokens").alias("size"))
    )
    start = F.sum("size").over(Window.orderBy("part")) - col("size")
    partition_sizes.select("part", start.alias("part_start")).write.parquet(
        f"{folder}/parts"
    )
    return store


@dataclass(frozen=True)
class Shard:
    """The contents of one shard file."""

    matrix: WaveletMatrix
    doc_ids: pa.Array
    doc_bounds: np.ndarray

    @classmethod
    def from_row(cls, batch: pa.RecordBatch | pa.Table, index: int = 0) -> "Shard":
        """Load a shard. Also works without Spark: ``Shard.from_row(pyarrow.parquet.read_table(path))``."""
        matrix = WaveletMatrix(
            batch["n_tokens"][index].as_py(),
            batch["alphabet"][index].values.to_numpy().astype("<u4"),
            tuple(map(BitPlane, batch["planes"][index].as_py())),
        )
        lengths = batch["doc_lengths"][index].values.to_numpy()
        return cls(matrix, batch["doc_ids"][index].values, lengths_to_offsets(lengths))


@dataclass(frozen=True)
class TokenStore:
    """Reader for ``write_token_store`` output. Positions are zero-based token offsets in the corpus."""

    spark: SparkSession
    folder: str

    def documents(self) -> DataFrame:
        """Return ``doc_id, start, n_tokens, ids``, with ``ids`` packed as little-endian uint32."""

        def decode_shard(shard: Shard, shard_start: int) -> dict:
            return {
                "doc_id": shard.doc_ids,
                "start": shard_start + shard.doc_bounds[:-1],
                "n_tokens": np.diff(shard.doc_bounds),
                "ids": pack(shard.matrix.tokens(), shard.doc_bounds),
            }

        schema = "doc_id long, start long, n_tokens long, ids binary"
        return _map_shards(self._shards(), decode_shard, schema)

    def tokens_between(self, start: int, end: int) -> DataFrame:
        """Return ``position, token`` for positions in ``[start, end)``, decoding only that range."""

        def read_range(shard: Shard, shard_start: int) -> dict:
            positions = np.arange(
                max(start, shard_start), min(end, shard_start + shard.matrix.length)
            )
            tokens = shard.matrix.access(positions - shard_start)
            return {"position": positions, "token": tokens.astype(np.int64)}

        overlaps = (col("start") < end) & (col("start") + col("n_tokens") > start)
        return _map_shards(
            self._shards().where(overlaps), read_range, "position long, token long"
        )

    def count(self, token: int) -> int:
        """Count the occurrences of ``token`` in the corpus."""
        shards = self._shards().where(array_contains("alphabet", token))
        counts = _map_shards(
            shards, lambda shard, _: {"n": [shard.matrix.count(token)]}, "n long"
        )
        return counts.agg(F.sum("n")).first()[0] or 0

    def occurrences(self, token: int) -> DataFrame:
        """Return ``doc_id, position_in_doc, position`` for each occurrence of ``token``."""

        def find_occurrences(shard: Shard, shard_start: int) -> dict:
            positions = shard.matrix.occurrences(token)
            doc_indices = np.searchsorted(shard.doc_bounds, positions, side="right") - 1
            return {
                "doc_id": shard.doc_ids.take(doc_indices),
                "position_in_doc": positions - shard.doc_bounds[doc_indices],
                "position": shard_start + positions,
            }

        shards = self._shards().where(array_contains("alphabet", token))
        return _map_shards(
            shards, find_occurrences, "doc_id long, position_in_doc long, position long"
        )

    def shard_files(self) -> DataFrame:
        """Read the stored shards, one row per shard."""
        reader = self.spark.read.schema(from_arrow_schema(SHARD_SCHEMA))
        return reader.parquet(f"{self.folder}/shards")

    def _shards(self) -> DataFrame:
        partition_offsets = self.spark.read.schema("part int, part_start long").parquet(
            f"{self.folder}/parts"
        )
        shards = self.shard_files().join(broadcast(partition_offsets), "part")
        return shards.withColumn("start", col("part_start") + col("start_in_part"))


def _map_shards(
    shards: DataFrame, read_shard: Callable[[Shard, int], dict], schema: str
) -> DataFrame:
    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, shard_start in enumerate(batch["start"].to_pylist()):
                yield pa.record_batch(
                    read_shard(Shard.from_row(batch, index), shard_start)
                )

    ship_library(shards.sparkSession)
    return shards.mapInArrow(read_partition, schema)
