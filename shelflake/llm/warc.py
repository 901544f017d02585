"""Read and write WARC archives as DataFrames of payload chunks.

Payloads are streamed to and from the files as rows keyed by record id and chunk number, so worker memory usage
is independent of record size.
"""

import gzip
import io
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelflake.functions.binding import evaluate_once
from shelflake.llm import files
from shelflake.llm.columns import text_or_empty
from shelflake.llm.warc_format import (
    REVISIT_PROFILE,
    RecordWriter,
    base32,
    format_headers,
    read_chunks,
)
from shelflake.llm.workers import Batches, iter_tuples, split_batches, map_batches
from shelflake.operators.joins import lookup_join
from shelflake.sources import filesystem
from shelflake.sources.scratch import materialize

CHUNK_BYTES = 1 << 16

_CHUNK_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, captured_at string, refers_to string, "
    "declared_digest string, chunk_no long, chunk_offset long, data binary, running_digest string, is_last boolean"
)
_BYTES_PER_BATCH = 1 << 24
_MAX_CHUNKS_PER_BATCH = 4096


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
    level: int = 3,
) -> int:
    """Write one record per row (`page_id`, `url`, `html`) to `.warc.gz` files in a new directory; return the count.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id gets the
    response record and the others get revisit records that refer to it. Records are timestamped with
    `captured_at`, which defaults to now. A `_SUCCESS` marker is written on completion.

    Null html is treated as empty, a null url becomes `about:blank`, and null ids sort first. Duplicate rows each
    get a record, at most one of which is the response. Other columns are ignored. Empty input produces no archives.
    """
    if chunk_bytes < 1:
        raise ValueError("chunk_bytes must be positive.")
    spark = pages.sparkSession
    folder = filesystem.qualify_path(spark, folder)
    files.create_output_dir(spark, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    stored_payload = F.when(F.isnull("refers_to"), F.col("payload")).otherwise(
        F.lit(b"")
    )
    chunks = (
        _build_records(pages, min_revisit_bytes)
        .withColumns(
            {"payload_bytes": F.length("payload"), "sha1": F.unhex(F.sha1("payload"))}
        )
        .withColumn(
            "payload",
            evaluate_once(
                stored_payload, lambda payload: _split_payload(payload, chunk_bytes)
            ),
        )
        .selectExpr(
            "* EXCEPT (payload)",
            "size(payload) AS n_chunks",
            "posexplode_outer(payload) AS (chunk_no, data)",
        )
    )
    counts = map_batches(chunks, _write_archive, "n_records long", folder, date, level)
    n_records = counts.agg(F.sum("n_records")).first()[0] or 0
    filesystem.touch(spark, f"{folder}/_SUCCESS")
    return n_records


def read_archives(
    spark: SparkSession, path: str, *, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read the `.warc` and `.warc.gz` files at `path` as one row per payload chunk.

    Each row has the record-level columns `record_id`, `record_type`, `page_id`, `url`, `captured_at`, `refers_to`
    and `declared_digest`, which are null if the header is missing. The chunk-level columns are `chunk_no`,
    `chunk_offset`, `data`, `is_last` and `running_digest` (the base32 SHA-1 of the payload so far). A record with
    no payload, such as a revisit, has one empty chunk. A corrupt archive fails the job with its path in the error.
    """
    if chunk_bytes < 1:
        raise ValueError("chunk_bytes must be positive.")
    archives = spark.read.format("binaryFile").load(
        path, pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    schema = to_arrow_schema(StructType.fromDDL(_CHUNK_SCHEMA))
    return map_batches(
        archives.select("path"), _read_archives, _CHUNK_SCHEMA, schema, chunk_bytes
    )


def resolve_records(chunks: DataFrame) -> DataFrame:
    """Return one row per response or revisit record in the output of `read_archives`.

    `payload_bytes` and `payload_digest` are computed from the stored payload. For a revisit they come from the
    referenced response, whose page id is `refers_to_page`, and are null if that response is missing. `is_intact`
    indicates whether the computed digest matches the declared one, and is null unless a SHA-1 is declared.
    """
    records = materialize(
        chunks.where("is_last AND record_type IN ('response', 'revisit')").selectExpr(
            *("record_id", "record_type", "page_id", "url", "declared_digest"),
            "if(record_type = 'revisit', refers_to, record_id) AS response_id",
            "struct(page_id, chunk_offset + length(data) AS bytes, running_digest AS digest) AS stored",
        )
    )
    responses = records.where(
        "record_type = 'response' AND record_id IS NOT NULL"
    ).groupBy("response_id")
    return lookup_join(
        records.drop("stored"),
        responses.agg(F.max("stored").alias("stored")),
        ["response_id"],
    ).selectExpr(
        *("record_id", "record_type", "page_id", "url"),
        "stored.bytes AS payload_bytes",
        "stored.digest AS payload_digest",
        "if(record_type = 'revisit', stored.page_id, NULL) AS refers_to_page",
        "if(declared_digest ILIKE 'sha1:%', upper(substring(declared_digest, 6)) = stored.digest, NULL) AS is_intact",
    )


def _build_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Assign each page a `record_id` and, for revisits, `refers_to` and `refers_to_url`.

    Response records are selected using only the digests. Payloads are shuffled once, keyed by page, so a payload
    shared by many pages does not cause partition skew.
    """
    captures = (
        pages.select(
            F.col("page_id").cast("long").alias("page_id"),
            F.coalesce("url", F.lit("about:blank")).alias("url"),
            text_or_empty("html").cast("binary").alias("payload"),
        )
        # Deduplicate on SHA-256 because SHA-1 collisions can be crafted.
        .withColumn("content", F.expr("unhex(sha2(payload, 256))")).withColumn(
            "capture",
            F.expr(
                "unhex(md5(concat_ws(' ', hex(content), ifnull(string(page_id), ''), url)))"
            ),
        )
    )
    digests = materialize(
        captures.where(F.length("payload") >= min_revisit_bytes).drop("payload")
    )
    content_groups = digests.groupBy("content").agg(
        F.expr("max(struct(page_id, url, capture)) AS owner"), F.expr("count(*) n")
    )
    response_lookup = (
        lookup_join(digests, content_groups.where("n > 1"), ["content"], "inner")
        .select("capture", "owner")
        .distinct()
    )

    copy_no = F.row_number().over(Window.partitionBy("capture").orderBy("capture"))
    is_revisit = F.expr(
        "owner IS NOT NULL AND (owner.capture != capture OR copy_no > 1)"
    )
    return (
        captures.join(response_lookup, "capture", "left")
        .withColumn("copy_no", copy_no)
        .select(
            *("page_id", "url", "payload"),
            _record_id(F.col("capture"), F.col("copy_no")).alias("record_id"),
            F.when(is_revisit, _record_id(F.col("owner.capture"), F.lit(1))).alias(
                "refers_to"
            ),
            F.when(is_revisit, F.col("owner.url")).alias("refers_to_url"),
        )
    )


def _record_id(capture_hash: Column, copy_no: Column) -> Column:
    """Build a deterministic, name-based UUID so that a retried task writes the same records."""
    hex_digest = F.md5(F.concat_ws(" ", F.hex(capture_hash), copy_no.cast("string")))
    return F.regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _split_payload(payload: Column, chunk_bytes: int) -> Column:
    starts = F.sequence(
        F.lit(1), F.greatest(F.length(payload), F.lit(1)), F.lit(chunk_bytes)
    )
    return F.transform(starts, lambda start: F.substring(payload, start, chunk_bytes))


def _write_archive(batches: Batches, folder: str, date: str, level: int) -> Batches:
    chunks = chain.from_iterable(
        batch.to_pylist() for batch in split_batches(batches, "data")
    )
    first_chunk = next(chunks, None)
    if first_chunk is None:
        return
    n_records = 0
    with files.create(
        f"{folder}/part-{TaskContext.get().partitionId():08d}.warc.gz"
    ) as stream:
        for chunk in chain([first_chunk], chunks):
            if chunk["chunk_no"] == 0:
                writer = _begin_record(stream, chunk, date, level)
            writer.write(chunk["data"])
            if chunk["chunk_no"] == chunk["n_chunks"] - 1:
                writer.finish()
                n_records += 1
    yield pa.record_batch({"n_records": [n_records]})


def _begin_record(
    stream: pa.NativeFile, page: dict, date: str, level: int
) -> RecordWriter:
    is_revisit = page["refers_to"] is not None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": page["url"],
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{base32(page['sha1'])}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": page["refers_to"],
        "WARC-Refers-To-Target-URI": page["refers_to_url"],
        "WARC-Refers-To-Date": date if is_revisit else None,
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["payload_bytes"],
    }
    http_header_block = format_headers("HTTP/1.1 200 OK", http_headers)
    writer = RecordWriter(
        stream,
        headers,
        len(http_header_block) + (0 if is_revisit else page["payload_bytes"]),
        level,
    )
    writer.write(http_header_block)
    return writer


def _read_archives(batches: Batches, schema: pa.Schema, chunk_bytes: int) -> Batches:
    batch_size = min(_MAX_CHUNKS_PER_BATCH, max(1, _BYTES_PER_BATCH // chunk_bytes))
    for (path,) in iter_tuples(batches, "path"):
        rows = _read_chunk_rows(path, chunk_bytes)
        try:
            while batch_rows := list(islice(rows, batch_size)):
                yield pa.record_batch(list(zip(*batch_rows)), schema=schema)
        except Exception as error:
            error.add_note(f"While reading {path}")
            raise


def _read_chunk_rows(path: str, chunk_bytes: int) -> Iterator[tuple]:
    with files.open_file(path) as file:
        stream = (
            gzip.GzipFile(fileobj=file, mode="rb") if path.endswith(".gz") else file
        )
        for headers, *chunk in read_chunks(
            io.BufferedReader(stream, CHUNK_BYTES), chunk_bytes
        ):
            page_id = headers.get("warc-page-id", "")
            yield (
                headers.get("warc-record-id"),
                headers.get("warc-type"),
                int(page_id) if page_id.removeprefix("-").isdecimal() else None,
                *map(
                    headers.get,
                    (
                        "warc-target-uri",
                        "warc-date",
                        "warc-refers-to",
                        "warc-payload-digest",
                    ),
                ),
                *chunk,
            )
