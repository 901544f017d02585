"""Tests that sequence packing follows the sum-of-squares heuristic and preserves every token."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from shelflake.llm import packing
from shelflake.llm.jobs import BYTE_TOKENIZER
from shelflake.llm.packing import (
    Piece,
    SumOfSquaresPacker,
    pack_documents,
    unpack_pieces,
)
from shelflake.llm.tokenization import ID_TYPE, Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    get_executed_plan,
    generate_text,
)


def make_piece(size: int) -> Piece:
    return Piece(0, size, 0, np.zeros(size, ID_TYPE))


def fill(window: list[Piece]) -> int:
    return sum(len(piece.ids) for piece in window)


def test_piece_placement_minimizes_sum_of_squares():
    capacity, rng = 20, random.Random(1)
    packer, level_counts = SumOfSquaresPacker(capacity), Counter()

    def simulate_placement(level: int, size: int) -> Counter:
        updated_counts = level_counts - Counter([level]) + Counter([level + size])
        return Counter(
            {
                fill_level: count
                for fill_level, count in updated_counts.items()
                if fill_level < capacity
            }
        )

    for size in rng.choices(range(1, capacity + 1), k=2000):
        levels = [level for level in (0, *level_counts) if level + size <= capacity]
        best_level = min(
            levels,
            key=lambda level: (
                sum(n * n for n in simulate_placement(level, size).values()),
                -level,
            ),
        )
        assert packer.best_level(size) == best_level
        assert (packer.add(make_piece(size)) is not None) == (
            best_level + size == capacity
        )
        level_counts = simulate_placement(best_level, size)
    assert sorted(map(fill, packer.close_all(capacity))) == sorted(
        level_counts.elements()
    )


def test_flushes_open_windows_at_buffer_limit(monkeypatch):
    monkeypatch.setattr(packing, "_MAX_OPEN_IDS", 190)
    pieces = iter([make_piece(6)] * 100)
    windows = packing._pack_stream(pieces, capacity=10, max_padding=0)
    first_window = next(windows)
    assert pieces.__length_hint__() == 80
    assert [fill(window) for window in (first_window, *windows)] == [10] * 60


@pytest.mark.parametrize("max_padding", [0, 256])
def test_every_token_is_packed_exactly_once(spark, max_padding):
    corpus = [
        *EDGE_CASE_ROWS,
        *((doc_id, generate_text(doc_id, doc_id % 70)) for doc_id in range(200)),
    ]
    vocabulary = Vocabulary.load(BYTE_TOKENIZER, end_id=1)
    sequences_df = pack_documents(
        documents(spark, corpus), vocabulary, 256, max_padding=max_padding
    )
    pieces = sorted(unpack_pieces(sequences_df).collect(), key=lambda row: row.offset)

    actual = Counter()
    sequence_lengths = defaultdict(int)
    for row in pieces:
        assert (
            row.offset == sequence_lengths[row.sequence_id]
            and len(row.ids) == 4 * row.length > 0
        )
        sequence_lengths[row.sequence_id] += row.length
        ids = np.frombuffer(row.ids, ID_TYPE).tolist()
        actual.update(
            (row.doc_id, row.doc_tokens, *token) for token in enumerate(ids, row.start)
        )
    expected = zip(
        corpus, reference_token_ids(BYTE_TOKENIZER, [text for _, text in corpus])
    )
    assert actual == Counter(
        (row[0], len(ids) + 1, *token)
        for row, ids in expected
        for token in enumerate([*ids, 1])
    )
    assert max(sequence_lengths.values()) == 256
    if max_padding:
        assert all(
            row.length == row.doc_tokens for row in pieces if row.doc_tokens <= 256
        )
    else:
        assert sum(length < 256 for length in sequence_lengths.values()) <= 3


def test_packing_needs_no_shuffle(spark, tiny_dir):
    sequences_df = pack_documents(
        spark.read.parquet(f"{tiny_dir}/documents.parquet"),
        Vocabulary.load(BYTE_TOKENIZER),
    )
    assert "Exchange" not in get_executed_plan(sequences_df)


@pytest.mark.parametrize("corpus", [[], [(1, None), (2, "")]])
def test_input_without_tokens_returns_no_sequences(spark, corpus):
    assert (
        pack_documents(
            documents(spark, corpus), Vocabulary.load(BYTE_TOKENIZER)
        ).collect()
        == []
    )
