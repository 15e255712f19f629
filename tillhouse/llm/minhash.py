"""Word shingles and their circulant MinHash signatures (Li and Li, "C-MinHash", 2022)."""

import math

import numpy as np
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

_UNIVERSE_SIZE = 1 << 20
_SHINGLE_BATCH_SIZE = 1024
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return the distinct shingles of ``width`` words as sorted 64-bit hashes.

    Text with fewer words yields one shingle, or none if it has no words.
    Words are split on ASCII whitespace, and only A-Z are lowercased.
    """
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
    )
    hashes = word_hashes[: max(1, len(word_hashes) - width + 1)]
    for shift in range(1, min(width, len(word_hashes))):
        hashes = (hashes ^ (hashes >> np.uint64(29))) * _HASH_MULTIPLIER + word_hashes[
            shift : shift + len(hashes)
        ]
    hashes = np.sort(hashes)
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def bands_needed(similarity: float, band_rows: int, false_negative_rate: float) -> int:
    """Return the number of LSH bands needed to stay within ``false_negative_rate`` for pairs at this similarity."""
    return (
        math.ceil(math.log(false_negative_rate) / math.log1p(-(similarity**band_rows)))
        if similarity < 1
        else 1
    )


class CirculantMinHash:
    """Compute MinHash signatures using only two permutations.

    The first permutes the set's elements across the universe. Signature value k is the minimum of the
    second, circularly shifted by k, over the permuted set. An element's values for all shifts are
    contiguous in the second permutation, so they can be read as one slice without rehashing.
    """

    def __init__(self, num_bands: int, band_rows: int, seed: int):
        # RandomState is stable across NumPy versions, so all executors generate the same permutations.
        rng = np.random.RandomState(seed)
        self.scatter, self.shifted = (
            rng.permutation(_UNIVERSE_SIZE).astype(np.int32) for _ in range(2)
        )
        size = num_bands * band_rows
        self._shifts = sliding_window_view(
            np.concatenate([self.shifted, self.shifted[: size - 1]]), size
        )
        self._mixers = rng.randint(
            0, 1 << 64, (num_bands, band_rows), np.uint64
        ) | np.uint64(1)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the full MinHash signature of a non-empty shingle set."""
        indices = self.scatter[shingles % np.uint64(_UNIVERSE_SIZE)]
        starts = range(0, len(indices), _SHINGLE_BATCH_SIZE)
        return np.min(
            [
                self._shifts[indices[start : start + _SHINGLE_BATCH_SIZE]].min(axis=0)
                for start in starts
            ],
            axis=0,
        )

    def band_keys(self, shingles: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per band, using a different hash for each band. An empty set has no keys."""
        if not len(shingles):
            return np.empty(0, np.int64)
        bands = (
            (self.signature(shingles) + 1).astype(np.uint64).reshape(self._mixers.shape)
        )
        return (bands * self._mixers).sum(axis=1).view(np.int64)
