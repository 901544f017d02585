"""Store a tokenized corpus as one stream of token ids, sharded across compressed plane files (see `plane_file`).

A store is a directory of files, each holding a range of documents, plus a Parquet `manifest` table that lists
them. The manifest is committed last, so its presence marks the store as complete.
"""

from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelflake.llm import files
from shelflake.llm.columns import select_id_and_text
from shelflake.llm.plane_file import PlaneLayout, PlaneReader, PlaneWriter
from shelflake.llm.tokenization import ID_TYPE, Vocabulary
from shelflake.llm.workers import Batches, unflatten_bytes, split_batches, map_batches
from shelflake.sources import filesystem

_MANIFEST_SCHEMA = "file string, n_ids long, stored_bytes long"
_IDS_PER_BATCH = 1 << 20


def write_token_store(
    documents: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    *,
    chunk_ids: int = 1 << 16,
    bit_planes: bool = False,
    level: int = 3,
) -> None:
    """Tokenize `text` and write the token ids to a new directory, in ascending `doc_id` order.

    Null text is treated as empty. Null ids sort first, ties are broken by text, and rows are not deduplicated.
    A document may span any number of chunks. Other columns are ignored, and empty input produces an empty
    store.
    """
    if chunk_ids < 1:
        raise ValueError("chunk_ids must be positive.")
    folder = filesystem.qualify_path(documents.sparkSession, folder)
    files.create_output_dir(documents.sparkSession, folder)
    sorted_documents = (
        select_id_and_text(documents)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    manifest = map_batches(
        sorted_documents,
        _write_file,
        _MANIFEST_SCHEMA,
        folder,
        vocabulary,
        chunk_ids,
        bit_planes,
        level,
    )
    manifest.write.parquet(f"{folder}/manifest")


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Read a token store as one row per document, with `doc_id`, `start`, `n_tokens` and `ids`.

    `start` is the document's token offset in the corpus. `ids` holds little-endian unsigned 32-bit integers.
    """
    folder = filesystem.qualify_path(spark, folder)
    if not filesystem.exists(spark, f"{folder}/manifest/_SUCCESS"):
        raise FileNotFoundError(f"{folder} holds no finished token store.")
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    # An unpartitioned window is safe here because the manifest has only one row per file.
    token_offset = F.sum("n_ids").over(Window.orderBy("file")) - F.col("n_ids")
    tasks = manifest.select("file", token_offset.alias("first_id")).repartition(
        max(1, manifest.count())
    )
    return map_batches(
        tasks, _read_files, "doc_id long, start long, n_tokens long, ids binary", folder
    )


def _write_file(
    batches: Batches,
    folder: str,
    vocabulary: Vocabulary,
    chunk_ids: int,
    bit_planes: bool,
    level: int,
) -> Batches:
    sub_batches = split_batches(batches, "text")
    first_batch = next(sub_batches, None)
    if first_batch is None:
        return
    file_name = f"part-{TaskContext.get().partitionId():08d}.planes"
    with files.create(f"{folder}/{file_name}") as stream:
        writer = PlaneWriter(
            stream, PlaneLayout(vocabulary.id_bytes(), chunk_ids, bit_planes), level
        )
        for batch in chain([first_batch], sub_batches):
            ids, offsets = vocabulary.encode(batch["text"])
            writer.append(batch["doc_id"].to_pylist(), np.diff(offsets), ids)
        writer.finish()
        stored_bytes = stream.tell()
    yield pa.record_batch(
        {"file": [file_name], "n_ids": [writer.n_ids], "stored_bytes": [stored_bytes]}
    )


def _read_files(batches: Batches, folder: str) -> Batches:
    for task in chain.from_iterable(batch.to_pylist() for batch in batches):
        with files.open_file(f"{folder}/{task['file']}") as file:
            yield from _read_documents(PlaneReader(file), task["first_id"])


def _read_documents(reader: PlaneReader, token_offset: int) -> Batches:
    index = reader.documents()
    doc_offsets = np.concatenate([[0], np.cumsum(index["n_tokens"].to_numpy())])
    batch_boundaries = np.searchsorted(
        doc_offsets, np.arange(0, reader.n_ids, _IDS_PER_BATCH)
    )
    for start, stop in pairwise(sorted({0, *batch_boundaries, len(index)})):
        offsets = doc_offsets[start : stop + 1]
        ids = unflatten_bytes(
            reader.ids(offsets[0], offsets[-1]),
            (offsets - offsets[0]) * ID_TYPE.itemsize,
        )
        yield pa.record_batch(
            {
                "doc_id": index["doc_id"][start:stop].combine_chunks(),
                "start": offsets[:-1] + token_offset,
                "n_tokens": np.diff(offsets),
                "ids": ids.cast(pa.binary()),
            }
        )
