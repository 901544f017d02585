"""Shingling, circulant MinHash signatures, and exact Jaccard comparison for batches of a few hundred sets."""

from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest

# Bit width of the shingle hashes, which defines the domain of both permutations.
DOMAIN_BITS = 20

_SHINGLES_PER_STEP = 256


def words_of(text: bytes) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return text.lower().split()


def build_shingles(words: Sequence[bytes], size: int) -> set[bytes]:
    """Return the distinct `size`-word shingles. Shorter input yields one shingle, and empty input yields none."""
    return set(
        map(
            b" ".join, zip(*(words[offset:] for offset in range(min(size, len(words)))))
        )
    )


class CirculantMinHash:
    """MinHash that derives the full signature from two permutations (Li and Li, "C-MinHash", 2022).

    The first permutation randomizes the set's elements. Coordinate k is the set's minimum under the second
    permutation circularly shifted by k, so an element's values for all coordinates are contiguous in one array.
    """

    def __init__(self, n_bands: int, band_rows: int, seed: int):
        rng = np.random.RandomState(seed)
        self.scatter = rng.permutation(1 << DOMAIN_BITS).astype(np.int32)
        self.ranks = rng.permutation(1 << DOMAIN_BITS).astype(np.int32)
        n_hashes = n_bands * band_rows
        self._shifted = sliding_window_view(
            np.concatenate([self.ranks, self.ranks[: n_hashes - 1]]), n_hashes
        )
        self._band_factors = (
            rng.randint(0, 2**63, (n_bands, band_rows), np.int64) * 2 + 1
        )

    def signature(self, elements: np.ndarray) -> np.ndarray:
        """Compute the signature of a non-empty set of integers in the hash domain."""
        indices = self.scatter[elements]
        min_hashes = self._shifted[indices[0]].copy()
        for start in range(0, len(indices), _SHINGLES_PER_STEP):
            np.minimum(
                min_hashes,
                self._shifted[indices[start : start + _SHINGLES_PER_STEP]].min(axis=0),
                out=min_hashes,
            )
        return min_hashes

    def band_keys(self, shingles: set[bytes]) -> np.ndarray:
        """Return a 64-bit key per LSH band, or no keys for an empty set. Each band uses its own hash function."""
        if not shingles:
            return np.zeros(0, np.int64)
        hashes = np.fromiter(map(xxh3_64_intdigest, shingles), np.uint64, len(shingles))
        signature = self.signature(
            (hashes >> np.uint64(64 - DOMAIN_BITS)).view(np.int64)
        )
        return (
            (signature.reshape(self._band_factors.shape) + 1) * self._band_factors
        ).sum(axis=1)


def find_spanning_edges(
    shingle_sets: Sequence[set[bytes]],
    labels: Sequence[int],
    is_probe: Sequence[bool],
    min_percent: int,
) -> Iterator[tuple[int, int]]:
    """Compare each probe with all sets by exact Jaccard similarity and yield spanning forest edges as label pairs.

    Each set is encoded as a bitmap over the shingles found in multiple sets, so intersection size is a popcount.
    """
    sizes = np.array(list(map(len, shingle_sets)))
    labels = np.array(labels)
    codes = (
        pa.array(list(chain.from_iterable(shingle_sets)), pa.large_binary())
        .dictionary_encode()
        .indices.to_numpy()
    )
    is_shared = np.bincount(codes) > 1
    mask = is_shared[codes]
    set_indices = np.repeat(np.arange(len(shingle_sets)), sizes)[mask]
    bits = (np.cumsum(is_shared) - 1)[codes[mask]]
    bitmaps = np.zeros((len(shingle_sets), is_shared.sum() // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitmaps,
        (set_indices, bits // 64),
        np.uint64(1) << (bits % 64).astype(np.uint64),
    )

    for probe in np.flatnonzero(is_probe):
        candidates = np.flatnonzero(labels != labels[probe])
        overlap = np.bitwise_count(bitmaps[candidates] & bitmaps[probe]).sum(
            axis=1, dtype=np.int64
        )
        is_similar = (overlap > 0) & (
            100 * overlap >= min_percent * (sizes[candidates] + sizes[probe] - overlap)
        )
        for label in set(labels[candidates[is_similar]].tolist()):
            yield int(labels[probe]), label
            labels[labels == label] = labels[probe]
