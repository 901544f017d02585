"""Tests that statistics derived from the length histogram match per-document token counts."""

import math

import pytest

from shelflake.llm.jobs import BYTE_TOKENIZER
from shelflake.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncation_stats,
)
from shelflake.llm.tokenization import Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    generate_text,
)
from tests.support import collect_sorted_rows

CORPUS = [
    *EDGE_CASE_ROWS,
    *((doc_id, generate_text(doc_id % 30, doc_id % 30)) for doc_id in range(88)),
]


@pytest.fixture(scope="module")
def lengths() -> list[int]:
    return sorted(
        map(len, reference_token_ids(BYTE_TOKENIZER, [text for _, text in CORPUS]))
    )


@pytest.fixture(scope="module")
def histogram(cluster_like):
    return length_histogram(
        documents(cluster_like, CORPUS), Vocabulary.load(BYTE_TOKENIZER)
    )


def test_histogram_has_correct_aggregates_for_each_length(histogram, lengths):
    def build_expected_row(limit: int) -> tuple:
        longer = [length for length in lengths if length > limit]
        kept_tokens = sum(min(length, limit) for length in lengths)
        quantile = (len(lengths) - len(longer)) / len(lengths)
        return (
            limit,
            lengths.count(limit),
            len(longer),
            sum(longer),
            len(lengths),
            sum(lengths),
            kept_tokens,
            quantile,
        )

    assert collect_sorted_rows(histogram) == [
        build_expected_row(limit) for limit in sorted(set(lengths))
    ]


def test_truncation_stats_support_arbitrary_context_limits(histogram, lengths):
    limits = [0, 1, 7, lengths[50], 2048, lengths[-1], 10**10]
    assert collect_sorted_rows(truncation_stats(histogram, limits)) == [
        (
            limit,
            sum(length > limit for length in lengths),
            kept_tokens,
            sum(lengths) - kept_tokens,
        )
        for limit in limits
        for kept_tokens in [sum(min(length, limit) for length in lengths)]
    ]


def test_quantiles_are_exact(histogram, lengths):
    percents = [0, 7, 50, 99, 100]
    expected = [
        (percent / 100, lengths[max(0, math.ceil(percent * len(lengths) / 100) - 1)])
        for percent in percents
    ]
    assert (
        sorted(
            collect_sorted_rows(
                length_quantiles(histogram, [percent / 100 for percent in percents])
            )
        )
        == expected
    )


def test_empty_input_returns_empty_statistics(spark):
    histogram = length_histogram(documents(spark, []), Vocabulary.load(BYTE_TOKENIZER))
    assert (
        collect_sorted_rows(histogram)
        == collect_sorted_rows(truncation_stats(histogram, [8]))
        == collect_sorted_rows(length_quantiles(histogram, [0.5]))
        == []
    )
