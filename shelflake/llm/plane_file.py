"""A compressed file format that stores token IDs as byte planes or bit planes.

IDs are split into fixed-size chunks. Each chunk is transposed so that the same byte or bit of every ID is stored
contiguously, and each resulting plane is compressed as one zstandard frame. With a frequency-sorted vocabulary,
high-order planes compress far better than low-order ones. Byte planes usually give smaller files than bit planes.

    planes           chunk 0's planes, least significant first, then chunk 1's, ...
    chunk index      the offset of every plane and the end of the last, as little-endian 64-bit integers
    document index   an Arrow stream of `doc_id` and `n_tokens`, in storage order
    trailer          JSON: the layout, the number of IDs and the offsets of both indexes
    footer           the trailer length as a little-endian 32-bit integer, followed by `MAGIC`
"""

import json
import struct
from dataclasses import asdict, dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from shelflake.llm.tokenization import ID_TYPE

MAGIC = b"PLANES01"

_FOOTER = struct.Struct(f"<I{len(MAGIC)}s")
_DOCUMENT_INDEX = pa.schema({"doc_id": pa.int64(), "n_tokens": pa.int64()})


@dataclass(frozen=True)
class PlaneLayout:
    """Storage layout: bytes per ID, IDs per chunk, and whether to use bit planes instead of byte planes."""

    id_bytes: int
    chunk_ids: int
    bit_planes: bool

    @property
    def n_planes(self) -> int:
        return self.id_bytes * (8 if self.bit_planes else 1)

    def to_planes(self, ids: np.ndarray) -> list[np.ndarray]:
        planes = [(ids >> 8 * byte).astype(np.uint8) for byte in range(self.id_bytes)]
        if self.bit_planes:
            return [
                np.packbits(plane & (1 << bit)) for plane in planes for bit in range(8)
            ]
        return planes

    def from_planes(self, planes: list[np.ndarray], count: int) -> np.ndarray:
        ids = np.zeros(count, ID_TYPE)
        for plane in reversed(planes):
            ids <<= 1 if self.bit_planes else 8
            ids |= np.unpackbits(plane, count=count) if self.bit_planes else plane
        return ids


class PlaneWriter:
    """Writes documents sequentially, buffering only the indexes and less than one chunk of IDs."""

    def __init__(self, stream: pa.NativeFile, layout: PlaneLayout, level: int):
        self.n_ids = 0
        self._stream, self._layout = stream, layout
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._pending = np.zeros(0, ID_TYPE)
        self._plane_offsets = [0]
        self._documents: list[pa.RecordBatch] = []

    def append(
        self, doc_ids: list[int | None], lengths: np.ndarray, ids: np.ndarray
    ) -> None:
        self._documents.append(
            pa.record_batch([doc_ids, lengths], schema=_DOCUMENT_INDEX)
        )
        self.n_ids += len(ids)
        self._pending = np.concatenate([self._pending, ids])
        while len(self._pending) >= self._layout.chunk_ids:
            self._write_chunk()

    def finish(self) -> None:
        if len(self._pending):
            self._write_chunk()
        stream = self._stream
        trailer = {
            "layout": asdict(self._layout),
            "n_ids": self.n_ids,
            "chunk_index": stream.tell(),
        }
        stream.write(np.array(self._plane_offsets, "<i8").tobytes())
        trailer["document_index"] = stream.tell()
        with pa.ipc.new_stream(
            stream, _DOCUMENT_INDEX, options=pa.ipc.IpcWriteOptions(compression="zstd")
        ) as writer:
            writer.write_table(
                pa.Table.from_batches(self._documents, _DOCUMENT_INDEX).combine_chunks()
            )
        trailer_bytes = json.dumps(trailer).encode()
        stream.write(trailer_bytes + _FOOTER.pack(len(trailer_bytes), MAGIC))

    def _write_chunk(self) -> None:
        chunk, self._pending = np.split(self._pending, [self._layout.chunk_ids])
        for plane in self._layout.to_planes(chunk):
            self._stream.write(self._compressor.compress(plane))
            self._plane_offsets.append(self._stream.tell())


class PlaneReader:
    """Random-access reader that loads only the chunks covering the requested range of IDs."""

    def __init__(self, file: pa.NativeFile):
        footer_start = file.size() - _FOOTER.size
        if footer_start < 0 or not (
            footer := file.read_at(_FOOTER.size, footer_start)
        ).endswith(MAGIC):
            raise ValueError("This is not a whole file of token planes.")
        trailer_length = _FOOTER.unpack(footer)[0]
        trailer = json.loads(
            file.read_at(trailer_length, footer_start - trailer_length)
        )
        self._file = file
        self.layout = PlaneLayout(**trailer["layout"])
        self.n_ids = trailer["n_ids"]
        self._plane_offsets = np.frombuffer(
            self._bytes(trailer["chunk_index"], trailer["document_index"]), "<i8"
        )
        self._document_index = (
            trailer["document_index"],
            footer_start - trailer_length,
        )
        self._decompressor = zstandard.ZstdDecompressor()

    def documents(self) -> pa.Table:
        """Return the `doc_id` and `n_tokens` of each document, in storage order."""
        return pa.ipc.open_stream(self._bytes(*self._document_index)).read_all()

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token IDs at positions [`start`, `stop`), counted from the beginning of the file."""
        if not 0 <= start <= stop <= self.n_ids:
            raise IndexError(
                f"The file has {self.n_ids} ids, not those from {start} to {stop}."
            )
        first_chunk, offset = divmod(start, self.layout.chunk_ids)
        chunks = [
            self._chunk(chunk_idx)
            for chunk_idx in range(first_chunk, -(-stop // self.layout.chunk_ids))
        ]
        return np.concatenate([np.zeros(0, ID_TYPE), *chunks])[
            offset : offset + stop - start
        ]

    def _chunk(self, chunk_idx: int) -> np.ndarray:
        layout = self.layout
        offsets = self._plane_offsets[
            chunk_idx * layout.n_planes : (chunk_idx + 1) * layout.n_planes + 1
        ]
        compressed = self._bytes(offsets[0], offsets[-1])
        frames = (
            compressed[start:stop] for start, stop in pairwise(offsets - offsets[0])
        )
        planes = [
            np.frombuffer(self._decompressor.decompress(frame), np.uint8)
            for frame in frames
        ]
        return layout.from_planes(
            planes, min(layout.chunk_ids, self.n_ids - chunk_idx * layout.chunk_ids)
        )

    def _bytes(self, start: int, stop: int) -> bytes:
        return self._file.read_at(stop - start, start)
