"""Improved consistent weighted sampling (Ioffe, 2010)."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from msgledger.llm.arrays import mix64

_POOL_BITS = 16
_ELEMENT_BATCH_SIZE = 1024


class WeightedMinHashSampler:
    """Draws samples whose collision probability is the weighted Jaccard similarity of two sets.

    Each element needs three random numbers per sample that are consistent across sets. They are
    read from three seeded pools, at three offsets derived from the element's hash.
    """

    def __init__(self, n_samples: int, seed: int):
        rng = np.random.default_rng(seed)
        size = (1 << _POOL_BITS) + n_samples - 1
        r, c = rng.gamma(2, size=(2, size))
        pools = (r, np.log(c), rng.random(size))
        self._pools = [
            sliding_window_view(pool.astype(np.float32), n_samples) for pool in pools
        ]
        self._samples = np.arange(n_samples)

    def sample(self, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return a hash of the selected element and its quantised weight for each sample."""
        min_log_a = np.full(len(self._samples), np.inf)
        signature = np.zeros(len(self._samples), np.uint64)
        for start in range(0, len(elements), _ELEMENT_BATCH_SIZE):
            batch = slice(start, start + _ELEMENT_BATCH_SIZE)
            hashes = mix64(elements[batch])
            r, log_c, beta = (
                pool[(hashes >> np.uint64(_POOL_BITS * i)) % np.uint64(len(pool))]
                for i, pool in enumerate(self._pools)
            )
            t = np.floor(np.log(weights[batch], dtype=np.float32)[:, None] / r + beta)
            log_a = log_c - r * (t - beta + 1)
            min_rows = log_a.argmin(axis=0)
            min_indices = (min_rows, self._samples)
            candidates = mix64(
                hashes[min_rows] + t[min_indices].astype(np.int64).view(np.uint64)
            )
            signature = np.where(log_a[min_indices] < min_log_a, candidates, signature)
            min_log_a = np.minimum(min_log_a, log_a[min_indices])
        return signature

    def band_keys(
        self, elements: np.ndarray, weights: np.ndarray, n_bands: int
    ) -> np.ndarray:
        """Return one hash per LSH band of consecutive samples."""
        salted_hashes = mix64(
            self.sample(elements, weights) + self._samples.astype(np.uint64)
        )
        return salted_hashes.reshape(n_bands, -1).sum(axis=1).view(np.int64)
