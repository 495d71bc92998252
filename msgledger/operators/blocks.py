"""Feature vectors packed into arrays, for algorithms that make many passes over all messages.

The expressions in ``distances`` suit a single pass, but Spark interprets them term by term and
centre by centre. Here each task vectorises the same arithmetic over blocks of messages, for several
sets of centres at once, and Spark aggregates the partial sums.
"""

import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, sequence, unwrap_udt

from msgledger.session import ship_library

# Small enough for a block's scores against a hundred centres to fit in the CPU cache.
FEATURES_PER_BLOCK = 8_192


@dataclass(frozen=True, eq=False)
class Block:
    """A batch of messages with the same number of terms.

    ``terms`` has one column per message and is dictionary-encoded: its entries index into ``slots``
    and ``weights``, which hold the block's distinct (slot, weight) pairs.
    """

    senders: np.ndarray
    amounts: np.ndarray
    terms: np.ndarray
    slots: np.ndarray
    weights: np.ndarray

    def squared_term_norms(self) -> np.ndarray:
        """Return each message's squared term norm; add it to a score to get a squared distance."""
        return (self.weights**2).take(self.terms).sum(axis=0)


class CentreSets:
    """Several sets of centres, indexed consecutively. ``spans`` holds each set's index range."""

    def __init__(self, centre_sets: Sequence[np.ndarray]):
        centres = np.vstack(centre_sets)
        self.spans = [
            slice(*bounds)
            for bounds in pairwise(accumulate(map(len, centre_sets), initial=0))
        ]
        self.count, self.n_slots = centres.shape
        self._senders = centres[:, 0].copy()
        self._amounts = centres[:, -1].copy()
        self._term_norms = (centres[:, 1:-1] ** 2).sum(axis=1)
        self._corrections = np.ascontiguousarray(-2.0 * centres.T)

    def scores(self, block: Block) -> np.ndarray:
        """Return a message-by-centre matrix of scores, as defined in ``distances``."""
        scores = (block.senders[:, None] - self._senders) ** 2
        buffer = (block.amounts[:, None] - self._amounts) ** 2
        scores += buffer
        scores += self._term_norms
        corrections = self._corrections[block.slots] * block.weights[:, None]
        for terms in block.terms:
            # mode="clip" avoids the extra output buffering that ``take`` does by default.
            scores += corrections.take(terms, axis=0, out=buffer, mode="clip")
        return scores

    def nearest(self, scores: np.ndarray) -> np.ndarray:
        """Return each message's nearest centre, one row per set. Ties go to the lowest index."""
        return np.array(
            [scores[:, span].argmin(axis=1) + span.start for span in self.spans]
        )


def pack(vectors: DataFrame, n_slots: int) -> DataFrame:
    """Pack ``features`` into one row per block, ready to be cached for ``sum_over_blocks``."""
    ship_library(vectors.sparkSession)
    vector = unwrap_udt("features")
    # Dense vectors have null indices.
    slots = coalesce(vector["indices"], sequence(lit(0), F.size(vector["values"]) - 1))
    entries = vectors.select(slots.alias("slots"), vector["values"].alias("values"))
    return entries.mapInArrow(partial(_pack_partition, n_slots), "block binary")


def sum_over_blocks(
    blocks: DataFrame,
    size: int,
    shares: Callable[[Block], Iterator[tuple[np.ndarray, np.ndarray]]],
) -> np.ndarray:
    """Compute ``size`` totals in one pass. ``shares`` yields (indices, values) to add per block."""
    per_task = blocks.mapInArrow(
        partial(_sum_partition, size, shares), "place bigint, total double"
    )
    indices, sums = per_task.groupBy("place").sum("total").toArrow().columns
    totals = np.zeros(size)
    totals[indices.to_numpy()] = sums.to_numpy()
    return totals


def _pack_partition(
    n_slots: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        blocks = [pickle.dumps(block) for block in _split_into_blocks(batch, n_slots)]
        yield pa.RecordBatch.from_pydict({"block": blocks})


def _split_into_blocks(batch: pa.RecordBatch, n_slots: int) -> Iterator[Block]:
    n, last = len(batch), n_slots - 1
    slots, values = (column.flatten().to_numpy() for column in batch.columns)
    row_ids = np.repeat(np.arange(n), batch["slots"].value_lengths().to_numpy())
    senders, amounts = (
        np.bincount(row_ids[slots == s], values[slots == s], n) for s in (0, last)
    )
    terms = np.flatnonzero((slots > 0) & (slots < last))
    lengths = np.bincount(row_ids[terms], minlength=n)
    starts = lengths.cumsum() - lengths
    for length in np.unique(lengths):
        matching_rows = np.flatnonzero(lengths == length)
        max_rows = max(FEATURES_PER_BLOCK // (length + 2), 1)
        for rows in np.split(
            matching_rows, range(max_rows, len(matching_rows), max_rows)
        ):
            indices = terms[starts[rows] + np.arange(length)[:, None]]
            # Encode (slot, weight) pairs as complex numbers to deduplicate them in one call.
            pairs, codes = np.unique(
                slots[indices] + 1j * values[indices], return_inverse=True
            )
            codes = codes.reshape(indices.shape).astype(np.min_scalar_type(len(pairs)))
            yield Block(
                senders[rows], amounts[rows], codes, pairs.real.astype(int), pairs.imag
            )


def _sum_partition(
    size: int, shares: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(size)
    for batch in batches:
        for block in batch["block"]:
            for indices, values in shares(pickle.loads(block.as_py())):
                # Unpickled arrays have their own dtype instance, which slows down ``np.add.at``.
                np.add.at(totals, indices.ravel(), values.ravel().astype(totals.dtype))
    indices = np.flatnonzero(totals)
    yield pa.RecordBatch.from_pydict({"place": indices, "total": totals[indices]})
