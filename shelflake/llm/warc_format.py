"""Read and write WARC 1.1 records in chunks to avoid loading entire records into memory."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD_END = b"\r\n\r\n"
_MAX_HEADER_BYTES = 1 << 24
_GZIP_FRAMING = 16 + zlib.MAX_WBITS
_CONTROL_CHARACTER = re.compile(r"[\x00-\x1f\x7f]")


class Chunk(NamedTuple):
    """Part of a record's payload. `digest` is the base32 SHA-1 of the payload up to the end of this chunk."""

    headers: dict[str, str]
    number: int
    offset: int
    data: bytes
    digest: str
    is_last: bool


class RecordWriter:
    """Writes one record as a separate gzip member. `content_length` is the total size of the data to be written."""

    def __init__(
        self,
        stream: BinaryIO,
        headers: Mapping[str, object],
        content_length: int,
        level: int,
    ):
        self._stream = stream
        self._compressor = zlib.compressobj(level, wbits=_GZIP_FRAMING)
        self.write(
            format_headers("WARC/1.1", {**headers, "Content-Length": content_length})
        )

    def write(self, data: bytes) -> None:
        self._stream.write(self._compressor.compress(data))

    def finish(self) -> None:
        self._stream.write(
            self._compressor.compress(_RECORD_END) + self._compressor.flush()
        )


def format_headers(start_line: str, headers: Mapping[str, object]) -> bytes:
    """Serialize a WARC or HTTP header block, omitting null fields and percent-encoding control characters."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    escaped_lines = (
        _CONTROL_CHARACTER.sub(lambda match: quote(match[0]), line) for line in lines
    )
    return "\r\n".join([start_line, *escaped_lines, "", ""]).encode()


def base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def read_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    """Yield the payload chunks of every record in an uncompressed archive, with lowercased header names.

    The payload of an HTTP record is its body as stored. An empty payload yields one empty chunk.
    """
    while line := stream.readline(_MAX_HEADER_BYTES):
        if line.isspace():
            continue
        headers, _ = _read_headers(stream, _MAX_HEADER_BYTES)
        if (
            not line.startswith(b"WARC/")
            or not headers.get("content-length", "").isdecimal()
        ):
            raise ValueError(f"No WARC record begins at {line[:40]!r}.")
        length = int(headers["content-length"])
        if headers.get("content-type", "").lower().startswith("application/http"):
            length -= _read_headers(stream, min(length, _MAX_HEADER_BYTES))[1]

        hasher = hashlib.sha1()
        for chunk_no, offset in enumerate(range(0, max(length, 1), chunk_bytes)):
            size = min(chunk_bytes, length - offset)
            data = stream.read(size)
            if len(data) < size:
                raise ValueError("The archive ends inside a payload.")
            hasher.update(data)
            yield Chunk(
                headers,
                chunk_no,
                offset,
                data,
                base32(hasher.digest()),
                offset + size == length,
            )
        if stream.read(len(_RECORD_END)) != _RECORD_END:
            raise ValueError("A record does not end where its Content-Length says.")


def _read_headers(stream: BinaryIO, max_bytes: int) -> tuple[dict[str, str], int]:
    """Parse headers up to the next empty line; return them and the number of bytes read, at most `max_bytes`."""
    headers, bytes_read, name = {}, 0, ""
    while line := stream.readline(max_bytes - bytes_read):
        bytes_read += len(line)
        text = line.decode(errors="replace").rstrip("\r\n")
        if not text:
            break
        if text[0] in " \t" and name:
            headers[name] += f" {text.strip()}"
        else:
            name, _, value = text.partition(":")
            name = name.lower()
            headers[name] = value.strip()
    return headers, bytes_read
