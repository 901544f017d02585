"""Round-trip tests for WARC archives. The pages and corrupt archives are synthetic."""

import base64
import gzip
import hashlib
import io
import tracemalloc
from collections import Counter, defaultdict
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pytest

from shelflake.llm.warc import read_archives, resolve_records, write_archives
from shelflake.llm.warc_format import RecordWriter, read_chunks
from tests.llm.corpus import generate_text, with_clashing_columns
from tests.support import collect_sorted_rows

INJECTED_WARC_HEADER = "ž\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
LONG_TEXT = generate_text(1, 40_000)
PAGES = [
    *(
        (page_id, f"https://shop.example/{page_id}", LONG_TEXT)
        for page_id in (1, 9, 4, None)
    ),
    (10, None, None),
    (11, "https://shop.example/a\r\nWARC-Type: forged", ""),
    (-12, "https://shop.example/ž", INJECTED_WARC_HEADER),
    *[(13, "https://shop.example/twice", "x" * 2000)] * 2,
    (13, "https://shop.example/same-id", "other"),
]


def make_pages_df(spark, rows: list[tuple]):
    types = {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    columns = {
        name: pa.array([row[i] for row in rows], dtype)
        for i, (name, dtype) in enumerate(types.items())
    }
    return with_clashing_columns(spark, columns)


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@pytest.fixture(scope="module")
def archive(cluster_like, tmp_path_factory) -> str:
    archive_dir = str(tmp_path_factory.mktemp("warc") / "with blank")
    captured_at = datetime(2026, 5, 1, tzinfo=UTC)
    assert write_archives(
        make_pages_df(cluster_like, PAGES),
        archive_dir,
        captured_at=captured_at,
        chunk_bytes=1000,
    ) == len(PAGES)
    return archive_dir


def test_duplicate_payloads_become_revisits_of_highest_page_id(spark, archive):
    def make_row(page_id: int | None, html: str, refers_to: int | None = None) -> tuple:
        return (
            page_id,
            "revisit" if refers_to else "response",
            len(html.encode()),
            digest(html.encode()),
            refers_to,
        )

    records_df = resolve_records(read_archives(spark, archive))
    actual_df = records_df.select(
        "page_id", "record_type", "payload_bytes", "payload_digest", "refers_to_page"
    )
    assert Counter(collect_sorted_rows(actual_df)) == Counter(
        [
            *(
                make_row(9, LONG_TEXT),
                make_row(1, LONG_TEXT, 9),
                make_row(4, LONG_TEXT, 9),
                make_row(None, LONG_TEXT, 9),
            ),
            *(
                make_row(11, ""),
                make_row(10, "", 11),
                make_row(-12, INJECTED_WARC_HEADER),
            ),
            *(
                make_row(13, "x" * 2000),
                make_row(13, "x" * 2000, 13),
                make_row(13, "other"),
            ),
        ]
    )
    record_ids, urls, is_intact = zip(
        *collect_sorted_rows(records_df.select("record_id", "url", "is_intact"))
    )
    assert len(set(record_ids)) == len(PAGES) and all(is_intact)
    assert {
        "about:blank",
        "https://shop.example/ž",
        "https://shop.example/a%0D%0AWARC-Type: forged",
    } <= set(urls)


def test_chunks_reassemble_into_payload_with_running_digest(spark, archive):
    payloads = defaultdict(bytes)
    for chunk in sorted(
        read_archives(spark, archive, chunk_bytes=4096).collect(),
        key=lambda row: row.chunk_no,
    ):
        assert (
            chunk.chunk_offset
            == 4096 * chunk.chunk_no
            == len(payloads[chunk.record_id])
        )
        payloads[chunk.record_id] += chunk.data
        assert (chunk.running_digest, chunk.captured_at) == (
            digest(payloads[chunk.record_id]),
            "2026-05-01T00:00:00Z",
        )
    assert sorted(filter(None, payloads.values())) == sorted(
        map(str.encode, [LONG_TEXT, INJECTED_WARC_HEADER, "x" * 2000, "other"])
    )


def test_written_archives_follow_warc_format(archive):
    n_records = 0
    for path in Path(archive).glob("*.warc.gz"):
        rest = gzip.decompress(path.read_bytes())
        while rest:
            header, _, rest = rest.partition(b"\r\n\r\n")
            version, *fields = header.decode().split("\r\n")
            length = int(
                dict(field.split(": ", 1) for field in fields)["Content-Length"]
            )
            assert (
                version == "WARC/1.1"
                and rest.startswith(b"HTTP/1.1 200 OK")
                and rest[length:][:4] == b"\r\n\r\n"
            )
            rest = rest[length + 4 :]
            n_records = n_records + 1
    assert n_records == len(PAGES)


def test_reads_third_party_archives(spark, tmp_path):
    (tmp_path / "foreign.warc").write_bytes(
        b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 4\r\n\r\ninfo\r\n\r\n"
        b"WARC/1.0\r\nwarc-type: response\r\nWARC-Record-ID: <a>\r\nWARC-Payload-Digest: sha1:WRONG\r\n"
        b"Content-Type: application/http;\r\n msgtype=response\r\nContent-Length: 21\r\n\r\n"
        b"HTTP/1.0 200 OK\r\n\r\nhi\r\n\r\n"
        b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Refers-To: <elsewhere>\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    )
    records_df = resolve_records(read_archives(spark, str(tmp_path))).select(
        "record_type", "payload_digest", "is_intact"
    )
    assert collect_sorted_rows(records_df) == [
        ("response", digest(b"hi"), False),
        ("revisit", None, None),
    ]


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, output_dir):
    write_archives(make_pages_df(spark, PAGES), output_dir, min_revisit_bytes=2000)
    revisits_df = read_archives(spark, output_dir).filter("record_type = 'revisit'")
    assert collect_sorted_rows(revisits_df.select("page_id")) == [
        (1,),
        (4,),
        (13,),
        (None,),
    ]


def test_large_record_is_streamed_with_bounded_memory():
    stream, megabyte = io.BytesIO(), bytes(1 << 20)
    tracemalloc.start()
    writer = RecordWriter(
        stream, {"WARC-Type": "resource"}, 64 * len(megabyte), level=1
    )
    for _ in range(64):
        writer.write(megabyte)
    writer.finish()
    stream.seek(0)
    bytes_read = sum(
        len(chunk.data) for chunk in read_chunks(gzip.GzipFile(fileobj=stream), 1 << 16)
    )
    peak_memory = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert bytes_read == 64 << 20 and peak_memory < 2 << 20


@pytest.mark.parametrize(
    "damaged",
    [
        b"<html>",
        b"WARC/1.1\r\n\r\n",
        *(
            b"WARC/1.1\r\nContent-Length: 5\r\n\r\n" + body
            for body in (b"ab", b"abc" * 3)
        ),
    ],
)
def test_rejects_corrupt_archive(damaged):
    with pytest.raises(ValueError):
        list(read_chunks(io.BytesIO(damaged), 4))


def test_empty_input_writes_no_records(spark, output_dir):
    assert write_archives(make_pages_df(spark, []), output_dir) == 0
    assert resolve_records(read_archives(spark, output_dir)).collect() == []
