"""Pack documents into training sequences with Sum-of-Squares bin packing (Csirik et al., 2006).

A histogram tracks the number of partially filled windows at each fill level. Each document is assigned to the
level that minimizes the sum of squared counts. This keeps gaps of every size available, so most windows are
closed by an exact fit. The algorithm is online: each partition is tokenized and packed as a single stream,
without a shuffle.
"""

from collections import deque
from collections.abc import Iterable, Iterator
from itertools import accumulate, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflake.llm.columns import select_id_and_text
from shelflake.llm.tokenization import ID_TYPE, Vocabulary
from shelflake.llm.workers import Batches, split_batches, map_batches

_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_PIECES_TYPE = pa.list_(pa.struct({name: pa.int64() for name in _PIECE_FIELDS}))
_PIECES_DDL = f"array<struct<{', '.join(f'{name}: long' for name in _PIECE_FIELDS)}>>"
# Flush open windows once their total capacity exceeds this many token IDs, to bound task memory.
_MAX_OPEN_IDS = 1 << 24
_IDS_PER_BATCH = 1 << 20


class Piece(NamedTuple):
    """A contiguous slice of a document's token IDs, beginning at token offset `start`."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def split(self, length: int) -> tuple["Piece", "Piece"]:
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


Window = list[Piece]


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 2048,
    *,
    max_padding: int = 32,
) -> DataFrame:
    """Pack documents into rows of at most `capacity` tokens: `sequence_id`, `n_tokens`, `ids` and `pieces`.

    `ids` holds little-endian unsigned 32-bit integers, without padding. Each piece records its `doc_id`, its
    `start` in that document, its `length`, the document's `doc_tokens` and its `offset` in the sequence. The
    upper 32 bits of `sequence_id` are the partition ID, so the output depends on how `documents` is partitioned.

    A document longer than `capacity` is split into full sequences, and the remainder is packed. At the end of a
    stream, windows with more than `max_padding` unused tokens are filled from the emptiest windows, at the cost
    of one split each. With `max_padding=capacity`, a document that fits in one sequence is never split.

    Null text is treated as empty and yields only the end token, if there is one. Rows with null or duplicate IDs
    are still packed. Other columns are ignored, and empty input produces no sequences.
    """
    if capacity < 1 or max_padding < 0:
        raise ValueError(
            "capacity must be positive and max_padding must not be negative."
        )
    schema = f"sequence_id long, n_tokens long, ids binary, pieces {_PIECES_DDL}"
    return map_batches(
        select_id_and_text(documents),
        _pack_partition,
        schema,
        vocabulary,
        capacity,
        max_padding,
    )


def unpack_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its `sequence_id` and its slice of `ids`."""
    id_bytes = ID_TYPE.itemsize
    pieces = sequences.select("sequence_id", "ids", F.inline("pieces"))
    return pieces.withColumn(
        "ids",
        F.expr(
            f"substring(ids, int(offset * {id_bytes} + 1), int(length * {id_bytes}))"
        ),
    )


class SumOfSquaresPacker:
    """Online bin packer that tracks the open windows of one stream."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.n_open = 0
        self._counts = np.zeros(capacity, np.int32)
        self._windows: list[list[Window]] = [[] for _ in range(capacity)]

    def best_level(self, size: int) -> int:
        """Return the fill level where adding `size` tokens minimizes the sum of squares; 0 opens a new window.

        Removing a window from a level with n windows changes the sum by 1 - 2n, and adding one by 1 + 2n. Empty
        and full windows are not counted. Ties go to the highest fill level.
        """
        counts = self._counts
        exact_fit = self.capacity - size
        source_counts = counts[: exact_fit + 1]
        delta = np.where(
            source_counts > 0, 1 - 2 * source_counts, np.iinfo(np.int32).max // 2
        )
        delta[0] = 0
        delta[:exact_fit] += 1 + 2 * counts[size:]
        return exact_fit - int(delta[::-1].argmin())

    def add(self, piece: Piece) -> Window | None:
        """Add a piece to the best window, and return that window if it is now full."""
        level = self.best_level(len(piece.ids))
        window = self._take(level) if level else []
        window.append(piece)
        level += len(piece.ids)
        if level == self.capacity:
            return window
        self._windows[level].append(window)
        self._counts[level] += 1
        self.n_open += 1
        return None

    def close_all(self, max_padding: int) -> Iterator[Window]:
        """Flush open windows, fullest first, filling gaps larger than `max_padding` from the emptiest windows."""
        levels = np.repeat(np.arange(self.capacity), self._counts)
        windows = deque(self._take(level) for level in levels)
        while windows:
            window = windows.pop()
            gap = self.capacity - sum(len(piece.ids) for piece in window)
            while gap > max_padding and windows:
                piece = windows[0].pop()
                if len(piece.ids) > gap:
                    piece, remainder = piece.split(gap)
                    windows[0].append(remainder)
                if not windows[0]:
                    windows.popleft()
                window.append(piece)
                gap -= len(piece.ids)
            yield window

    def _take(self, level: int) -> Window:
        self._counts[level] -= 1
        self.n_open -= 1
        return self._windows[level].pop()


def _pack_partition(
    batches: Batches, vocabulary: Vocabulary, capacity: int, max_padding: int
) -> Batches:
    windows = _pack_stream(
        _split_into_pieces(batches, vocabulary, capacity), capacity, max_padding
    )
    next_id = TaskContext.get().partitionId() << 32
    while closed_windows := list(islice(windows, max(1, _IDS_PER_BATCH // capacity))):
        ids = [b"".join(piece.ids for piece in window) for window in closed_windows]
        yield pa.record_batch(
            {
                "sequence_id": np.arange(next_id, next_id + len(closed_windows)),
                "n_tokens": [len(sequence) // ID_TYPE.itemsize for sequence in ids],
                "ids": ids,
                "pieces": pa.array(
                    map(_build_piece_metadata, closed_windows), _PIECES_TYPE
                ),
            }
        )
        next_id += len(closed_windows)


def _split_into_pieces(
    batches: Batches, vocabulary: Vocabulary, capacity: int
) -> Iterator[Piece]:
    for batch in split_batches(batches, "text"):
        ids, offsets = vocabulary.encode(batch["text"])
        for doc_id, (begin, end) in zip(
            batch["doc_id"].to_pylist(), pairwise(offsets.tolist())
        ):
            for start in range(begin, end, capacity):
                # Copy the slice: a view would keep the whole batch in memory while the piece's window is open.
                yield Piece(
                    doc_id,
                    end - begin,
                    start - begin,
                    ids[start : min(end, start + capacity)].copy(),
                )


def _pack_stream(
    pieces: Iterable[Piece], capacity: int, max_padding: int
) -> Iterator[Window]:
    packer = SumOfSquaresPacker(capacity)
    for piece in pieces:
        if window := packer.add(piece):
            yield window
        if packer.n_open * capacity > _MAX_OPEN_IDS:
            yield from packer.close_all(max_padding)
    yield from packer.close_all(max_padding)


def _build_piece_metadata(window: Window) -> list[tuple]:
    offsets = accumulate((len(piece.ids) for piece in window), initial=0)
    return [
        (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, pos)
        for piece, pos in zip(window, offsets)
    ]
