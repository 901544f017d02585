"""Round-trip tests for token IDs stored in plane files."""

from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from shelflake.llm import files
from shelflake.llm.jobs import WORD_TOKENIZER
from shelflake.llm.plane_file import PlaneLayout, PlaneReader, PlaneWriter
from shelflake.llm.token_store import read_token_store, write_token_store
from shelflake.llm.tokenization import ID_TYPE, Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    generate_text,
)


def encode_byte_planes(ids: np.ndarray, layout: PlaneLayout) -> bytes:
    stream = pa.BufferOutputStream()
    writer = PlaneWriter(stream, layout, level=3)
    for doc_id, doc_tokens in enumerate(np.array_split(ids, 3)):
        writer.append([doc_id], np.array([len(doc_tokens)]), doc_tokens)
    writer.finish()
    return stream.getvalue().to_pybytes()


def test_planes_are_transposed_ids():
    ids = np.array([0x0102, 0x0304, 0x0001], ID_TYPE)
    assert [plane.tolist() for plane in PlaneLayout(2, 8, False).to_planes(ids)] == [
        [2, 4, 1],
        [1, 3, 0],
    ]
    bits = [plane.tolist() for plane in PlaneLayout(2, 8, True).to_planes(ids)]
    assert (bits[:3], bits[8:10]) == (
        [[0b00100000], [0b10000000], [0b01000000]],
        [[0b11000000], [0b01000000]],
    )


@pytest.mark.parametrize("bit_planes", [False, True])
@pytest.mark.parametrize("id_bytes", [1, 2, 3, 4])
@pytest.mark.parametrize("count", [0, 1, 26, 100])
def test_reader_supports_arbitrary_range_reads(bit_planes, id_bytes, count):
    ids = np.random.default_rng(count).integers(0, 256**id_bytes, count).astype(ID_TYPE)
    reader = PlaneReader(
        pa.BufferReader(encode_byte_planes(ids, PlaneLayout(id_bytes, 13, bit_planes)))
    )
    assert sum(reader.documents()["n_tokens"].to_pylist()) == reader.n_ids == count
    for start in range(count + 1):
        for stop in {start, min(start + 14, count), count}:
            assert reader.ids(start, stop).tolist() == ids[start:stop].tolist()
    with pytest.raises(IndexError):
        reader.ids(0, count + 1)


def test_corruption_is_detected_and_isolated_to_its_chunk():
    ids = np.arange(300, dtype=ID_TYPE)
    encoded = encode_byte_planes(ids, PlaneLayout(2, 100, False))
    # Corrupt one byte of the first plane.
    reader = PlaneReader(
        pa.BufferReader(encoded[:30] + bytes([encoded[30] ^ 1]) + encoded[31:])
    )
    assert reader.ids(100, 300).tolist() == ids[100:].tolist()
    with pytest.raises(zstandard.ZstdError):
        reader.ids(0, 1)
    with pytest.raises(ValueError, match="not a whole file"):
        PlaneReader(pa.BufferReader(encoded[:-1]))


@pytest.mark.parametrize("bit_planes", [False, True])
def test_store_round_trips_all_documents_in_order(cluster_like, output_dir, bit_planes):
    corpus = [
        *EDGE_CASE_ROWS,
        *((doc_id, generate_text(doc_id, 30)) for doc_id in range(40, 0, -1)),
    ]
    vocabulary = Vocabulary.load(WORD_TOKENIZER, end_id=1)
    write_token_store(
        documents(cluster_like, corpus),
        output_dir,
        vocabulary,
        chunk_ids=500,
        bit_planes=bit_planes,
    )

    doc_ids, texts = zip(
        *sorted(corpus, key=lambda row: (row[0] is not None, row[0] or 0, row[1] or ""))
    )
    ids = [
        [*doc_tokens, 1] for doc_tokens in reference_token_ids(WORD_TOKENIZER, texts)
    ]
    stored = sorted(
        read_token_store(cluster_like, output_dir).collect(), key=lambda row: row.start
    )
    assert [
        (row.doc_id, row.start, row.n_tokens, np.frombuffer(row.ids, ID_TYPE).tolist())
        for row in stored
    ] == list(zip(doc_ids, accumulate(map(len, ids), initial=0), map(len, ids), ids))
    assert len(list(Path(output_dir).glob("*.planes"))) > 1


def test_empty_input_writes_empty_store_that_cannot_be_overwritten(spark, output_dir):
    vocabulary = Vocabulary.load(WORD_TOKENIZER)
    with pytest.raises(FileNotFoundError):
        read_token_store(spark, output_dir)
    write_token_store(documents(spark, []), output_dir, vocabulary)
    assert read_token_store(spark, output_dir).collect() == []
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, []), output_dir, vocabulary)


def test_file_creation_is_atomic_and_idempotent(tmp_path):
    path = tmp_path / "part one"
    with pytest.raises(InterruptedError), files.create(str(path)) as stream:
        stream.write(b"half")
        raise InterruptedError
    assert not path.exists()
    with files.create(f"file:{path}") as first, files.create(
        f"file://{path}"
    ) as second:
        first.write(b"whole")
        second.write(b"whole")
    assert path.read_bytes() == b"whole"
