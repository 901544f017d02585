"""Minimizer sampling: select the few suffixes that must be sorted to find all repeated substrings of a given length.

A window is a substring of that length, and a seed is a shorter substring within it. The window's anchor is the
start of its minimizer, the seed with the smallest hash (Roberts et al., 2004). This depends only on the window's
bytes, so identical windows have their anchors at the same offset. Adjacent windows usually share an anchor:
200-byte windows produce about one anchor per 70 bytes.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Windows per chunk. Chunking keeps the working arrays in the CPU cache regardless of text length.
_STEP = 1 << 15
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64(0xFFFFF)


class Anchors(NamedTuple):
    """Parallel arrays of each anchor's text index, position in that text, seed hash and window extent on each side."""

    text_no: np.ndarray
    position: np.ndarray
    seed: np.ndarray
    before: np.ndarray
    after: np.ndarray


def seed_length(window_size: int) -> int:
    """Return the largest power of two that is at most a third of the window size (minimum 1)."""
    return 1 << max(1, window_size // 3).bit_length() - 1


def find_anchors(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> Iterator[Anchors]:
    """Yield the anchors of the texts concatenated in `data`. Each window within a text maps to exactly one anchor."""
    for base in range(0, len(data) - window_size + 1, _STEP):
        hashes = _seed_hashes(
            data[base : base + _STEP + window_size - 1], seed_length(window_size)
        )
        minimizers = _sliding_argmin(hashes, window_size - seed_length(window_size) + 1)
        boundary_range = np.searchsorted(
            offsets, [base + 1, base + len(minimizers) + window_size]
        )
        for boundary in (offsets[slice(*boundary_range)] - base).tolist():
            minimizers[max(0, boundary - window_size + 1) : boundary] = -1

        run_bounds = np.concatenate(
            [
                [0],
                np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1,
                [len(minimizers)],
            ]
        )
        in_text = minimizers[run_bounds[:-1]] >= 0
        first_window = run_bounds[:-1][in_text]
        last_window = run_bounds[1:][in_text] - 1
        positions = minimizers[first_window]
        text_no = np.searchsorted(offsets, base + positions, side="right") - 1
        yield Anchors(
            text_no,
            base + positions - offsets[text_no],
            hashes[positions],
            positions - first_window,
            last_window + window_size - positions,
        )


def _seed_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the `length` bytes at each position, doubling the hashed span on each iteration."""
    hashes = data.astype(np.uint64) + np.uint64(1)
    for bit in range(length.bit_length() - 1):
        left = hashes[: -(1 << bit)] * _MULTIPLIER
        left ^= left >> np.uint64(29)
        left += hashes[1 << bit :]
        hashes = left
        hashes *= _MULTIPLIER
    return hashes * _MULTIPLIER


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the argmin of each window of `width` hashes, comparing high bits and taking the leftmost on ties."""
    minima = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < width:
        shift = min(span, width - span)
        minima = np.minimum(minima[:-shift], minima[shift:])
        span += shift
    return (minima & _POSITION_MASK).view(np.int64)
