"""A wavelet matrix (Claude, Navarro and Ordonez, 2015) over one shard of token ids."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from msgledger.llm.arrays import lengths_to_offsets

_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS
_SELECT_BATCH_SIZE = 1 << 14


@dataclass(frozen=True)
class BitPlane:
    """A bit vector in little-endian 64-bit words, with a rank/select count every 512 bits."""

    content: bytes

    @classmethod
    def from_bits(cls, bits: np.ndarray) -> "BitPlane":
        padded_bytes = (len(bits) // _BLOCK_BITS + 1) * _BLOCK_BITS // 8
        return cls(
            np.packbits(bits, bitorder="little").tobytes().ljust(padded_bytes, b"\0")
        )

    def bits(self, length: int) -> np.ndarray:
        packed = np.frombuffer(self.content, np.uint8)
        return np.unpackbits(packed, count=length, bitorder="little").view(bool)

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            np.frombuffer(self.content, np.uint8)[positions >> 3] >> (positions & 7)
        ) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        block, offset = np.divmod(positions, _BLOCK_BITS)
        n_bits = np.clip(offset[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64).astype(
            np.uint64
        )
        prefix_bits = self._blocks[block] << (np.uint64(64) - n_bits)
        return self._ones_before[block] + np.bitwise_count(prefix_bits).sum(
            axis=1, dtype=np.int64
        )

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the n-th ``bit`` for each zero-based n in ``ranks``."""
        block_ranks = self._ones_before
        if not bit:
            block_ranks = _BLOCK_BITS * np.arange(len(block_ranks)) - block_ranks
        block = np.searchsorted(block_ranks, ranks, side="right") - 1
        bits = np.unpackbits(
            self._blocks[block].view(np.uint8), axis=1, bitorder="little"
        )
        counts = np.cumsum(bits == bit, axis=1, dtype=np.int16)
        return block * _BLOCK_BITS + (
            counts <= (ranks - block_ranks[block])[:, None]
        ).sum(axis=1)

    @property
    def ones(self) -> int:
        return int(self._ones_before[-1])

    @cached_property
    def _blocks(self) -> np.ndarray:
        return np.frombuffer(self.content, "<u8").reshape(-1, _BLOCK_WORDS)

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return lengths_to_offsets(np.bitwise_count(self._blocks).sum(axis=1))


@dataclass(frozen=True)
class WaveletMatrix:
    """A token sequence stored as bit-planes, each ordered by the bits of the planes above it.

    A token's code is its index in ``alphabet``, which is sorted by descending frequency. This
    minimises the number of planes and keeps the upper ones sparse, so they compress well.
    """

    length: int
    alphabet: np.ndarray
    planes: tuple[BitPlane, ...]

    @classmethod
    def build(cls, tokens: np.ndarray) -> "WaveletMatrix":
        counts = np.bincount(tokens)
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        token_to_code = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        token_to_code[alphabet] = np.arange(len(alphabet))
        codes, planes = token_to_code[tokens], []
        for shift in reversed(range(max(len(alphabet) - 1, 0).bit_length())):
            bits = (codes & (1 << shift)) != 0
            planes.append(BitPlane.from_bits(bits))
            codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])
        return cls(len(tokens), alphabet.astype(np.uint32), tuple(planes))

    def tokens(self) -> np.ndarray:
        """Decode the full sequence by inverting each plane's permutation, bottom-up."""
        codes = np.zeros(self.length, np.min_scalar_type(len(self.alphabet)))
        for shift, plane in enumerate(reversed(self.planes)):
            bits = plane.bits(self.length)
            n_zeros = self.length - plane.ones
            parent_codes = np.empty_like(codes)
            parent_codes[np.flatnonzero(~bits)] = codes[:n_zeros]
            parent_codes[np.flatnonzero(bits)] = codes[n_zeros:] | (1 << shift)
            codes = parent_codes
        return self.alphabet[codes]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the tokens at ``positions``."""
        if np.any((positions < 0) | (positions >= self.length)):
            raise IndexError(f"positions must lie in [0, {self.length})")
        codes = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.get(positions)
            codes = 2 * codes + bits
            positions = self._descend(plane, positions, bits)
        return self.alphabet[codes]

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of ``token`` in ``[start, end)``."""
        low, high, _ = self._final_range(
            token, start, self.length if end is None else end
        )
        return high - low

    def occurrences(self, token: int) -> np.ndarray:
        """Return all positions of ``token`` in ascending order."""
        low, high, code = self._final_range(token, 0, self.length)
        result = np.arange(low, high)
        for start in range(0, len(result), _SELECT_BATCH_SIZE):
            positions = result[start : start + _SELECT_BATCH_SIZE]
            for shift, plane in enumerate(reversed(self.planes)):
                bit = code >> shift & 1
                positions[:] = plane.select(
                    bit, positions - bit * (self.length - plane.ones)
                )
        return result

    def _final_range(self, token: int, start: int, end: int) -> tuple[int, int, int]:
        """Return the leaf-level bounds of ``token``'s occurrences in a range, and its code."""
        codes = np.flatnonzero(self.alphabet == token)
        if not len(codes):
            return 0, 0, 0
        code = int(codes[0])
        bounds = np.array([start, end])
        for level, plane in enumerate(self.planes, 1):
            bounds = self._descend(
                plane, bounds, code >> (len(self.planes) - level) & 1
            )
        return int(bounds[0]), int(bounds[1]), code

    def _descend(self, plane: BitPlane, positions: np.ndarray, bits) -> np.ndarray:
        ones_before = plane.rank(positions)
        return np.where(
            bits, self.length - plane.ones + ones_before, positions - ones_before
        )
