"""Character n-gram extraction and a language model backed by sorted hash arrays.

Text is lowercased, and each run of characters other than letters and marks collapses to one space.
Characters are encoded as 16-bit symbols, so an n-gram packs into one integer with its last
character in the lowest bits. No symbol is 0, so n-grams of different lengths cannot collide.
"""

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from msgledger.llm.arrays import lengths_to_offsets, mix64

ORDER = 4
SYMBOL_BITS = 16

_SPACE = ord(" ")
# Letters that do not fit in 16 bits share the surrogate range, which valid text never uses.
_SURROGATE_CODE_POINTS = range(0xD800, 0xE000)


@dataclass(frozen=True)
class HashTable:
    """A lookup table that uses binary search over sorted key hashes."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> "HashTable":
        hashes = mix64(keys)
        order = np.argsort(hashes)
        return cls(hashes[order], values[order].astype(np.float32))

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        if not len(self.hashes):
            return np.full(len(keys), default)
        key_hashes = mix64(keys)
        indices = np.minimum(
            np.searchsorted(self.hashes, key_hashes), len(self.hashes) - 1
        )
        return np.where(
            self.hashes[indices] == key_hashes, self.values[indices], default
        )


@dataclass(frozen=True)
class CharModel:
    """An interpolated n-gram model: ``P(c | h) = shares[hc] + backoffs[h] * P(c | h[1:])``."""

    shares: HashTable
    backoffs: HashTable

    @classmethod
    def of(cls, ngrams: np.ndarray, discounted_probs: np.ndarray) -> "CharModel":
        """Build a model from the discounted probabilities of n-grams of all orders.

        Each context's remaining probability mass becomes its backoff weight.
        """
        contexts, context_ids = np.unique(
            ngrams >> np.uint64(SYMBOL_BITS), return_inverse=True
        )
        backoffs = np.maximum(
            1 - np.bincount(context_ids, discounted_probs), np.finfo(float).eps
        )
        return cls(
            HashTable.of(ngrams, discounted_probs), HashTable.of(contexts, backoffs)
        )

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each full-length n-gram's last character given its context."""
        probability = np.full(len(ngrams), 0.5**SYMBOL_BITS)
        for length in range(1, ORDER + 1):
            suffix = ngrams & np.uint64((1 << SYMBOL_BITS * length) - 1)
            backoff = self.backoffs.get(suffix >> np.uint64(SYMBOL_BITS), 1.0)
            probability = self.shares.get(suffix, 0.0) + backoff * probability
        return probability


def extract_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return distinct n-grams, the index of the one ending at each character, and row offsets."""
    padded = [f"{' ' * (ORDER - 1)}{text} " for text in texts.to_pylist()]
    starts = lengths_to_offsets(list(map(len, padded)))
    symbols = _build_symbol_table().take(
        np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    )
    pad_indices = (starts[:-1, None] + np.arange(ORDER - 1)).ravel()
    keep_mask = symbols != _SPACE
    keep_mask[1:] |= symbols[:-1] != _SPACE
    keep_mask[pad_indices] = True
    keep_indices = np.flatnonzero(keep_mask)
    symbols = symbols.take(keep_indices)

    packed = np.zeros((len(symbols), 4), "<u2")
    for lag in range(ORDER):
        packed[lag:, lag] = symbols[: len(symbols) - lag]
    ngrams = np.delete(
        packed.view("<u8").ravel(), np.searchsorted(keep_indices, pad_indices)
    )
    encoded = pa.array(ngrams).dictionary_encode()
    offsets = np.searchsorted(keep_indices, starts) - (ORDER - 1) * np.arange(
        len(starts)
    )
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy(), offsets


@cache
def _build_symbol_table() -> np.ndarray:
    table = np.full(sys.maxunicode + 1, _SPACE, np.uint16)
    for code_point in range(len(table)):
        if unicodedata.category(chr(code_point))[0] in "LM":
            lower = ord(chr(code_point).lower()[0])
            is_bmp = lower < 1 << SYMBOL_BITS
            table[code_point] = (
                lower
                if is_bmp
                else _SURROGATE_CODE_POINTS[lower % len(_SURROGATE_CODE_POINTS)]
            )
    return table
