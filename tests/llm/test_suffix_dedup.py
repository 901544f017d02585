"""Tests for repeated substring detection and run merging, checked against brute force and a plain sort."""

import os
import random
from collections import Counter
from itertools import accumulate, chain, groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelflake.llm import anchors, suffix_runs
from shelflake.llm.suffix_dedup import mark_repeats, remove_repeats
from shelflake.llm.suffix_runs import front_code, merge_runs
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    Rows,
    documents,
    get_executed_plan,
    generate_text,
)
from tests.support import collect_sorted_rows

BYTE_STRINGS = st.lists(st.sampled_from(b"\x00ab\xff"), max_size=6).map(bytes)


def find_repeats_brute_force(corpus: Rows, window: int) -> Counter:
    texts = [(text or "").encode() for _, text in corpus]
    counts = Counter(
        text[pos : pos + window]
        for text in texts
        for pos in range(len(text) - window + 1)
    )
    repeats = Counter()
    for (doc_id, _), text in zip(corpus, texts):
        covered = bytearray(len(text))
        for pos in range(len(text) - window + 1):
            if counts[text[pos : pos + window]] > 1:
                covered[pos : pos + window] = b"\1" * window
        runs = [
            list(run)
            for is_covered, run in groupby(range(len(text)), covered.__getitem__)
            if is_covered
        ]
        repeats[doc_id, tuple((run[0], run[-1] + 1) for run in runs)] += 1
    return repeats


def find_repeats_with_spark(spark, corpus: Rows, window: int, **options) -> Counter:
    rows = mark_repeats(documents(spark, corpus), window, **options).collect()
    return Counter((row.doc_id, tuple(map(tuple, row.repeats))) for row in rows)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(BYTE_STRINGS, max_size=8), max_size=7))
def test_merge_runs_returns_sorted_strings_with_common_prefix_lengths(runs):
    merged = list(
        merge_runs(
            [front_code((string, string) for string in sorted(run)) for run in runs]
        )
    )
    sorted_strings = sorted(chain.from_iterable(runs))
    prefix_lengths = [
        len(os.path.commonprefix(pair))
        for pair in zip([b"", *sorted_strings], sorted_strings)
    ]
    assert merged == list(zip(prefix_lengths, sorted_strings, sorted_strings))


def test_common_prefixes_are_front_coded_and_not_compared_again(monkeypatch):
    prefix, rng = b"x" * 1000, random.Random(2)
    runs = [
        front_code(sorted((prefix + rng.randbytes(3), None) for _ in range(50)))
        for _ in range(8)
    ]
    assert all(len(tail) <= 3 for run in runs for _, tail, _ in run[1:])

    compare, starts = suffix_runs.common_prefix, []
    monkeypatch.setattr(
        suffix_runs,
        "common_prefix",
        lambda *args: starts.append(args[2]) or compare(*args),
    )
    assert len(list(merge_runs(runs))) == 400
    assert sum(start < len(prefix) for start in starts) == len(runs) - 1


@pytest.mark.parametrize("window", [1, 2, 7, 24])
def test_each_window_has_one_content_defined_anchor(monkeypatch, window):
    monkeypatch.setattr(anchors, "_STEP", 50)
    rng = random.Random(window)
    texts = [bytes(rng.choices(b"ab", k=rng.randrange(80))) for _ in range(30)] * 2
    offsets = np.array(list(accumulate(map(len, texts), initial=0)))
    anchored_windows, anchor_offsets = [], {}
    for batch in anchors.find_anchors(
        np.frombuffer(b"".join(texts), np.uint8), offsets, window
    ):
        for text_idx, position, _, before, after in zip(*batch):
            for start in range(position - before, position + after - window + 1):
                anchored_windows.append((text_idx, start))
                assert (
                    anchor_offsets.setdefault(
                        texts[text_idx][start:][:window], position - start
                    )
                    == position - start
                )
    assert anchored_windows == [
        (i, start)
        for i, text in enumerate(texts)
        for start in range(len(text) - window + 1)
    ]


@pytest.mark.parametrize(
    ("window", "crowded_above"), [(14, 10_000), (14, 400), (1, 10_000)]
)
def test_dense_repeats_match_brute_force(cluster_like, window, crowded_above):
    rng = random.Random(7)
    corpus = [
        (i % 70, "".join(rng.choices("a\0é", [6, 6, 1], k=rng.randrange(150))))
        for i in range(80)
    ]
    assert find_repeats_with_spark(
        cluster_like, corpus, window, crowded_above=crowded_above
    ) == find_repeats_brute_force(corpus, window)


@pytest.mark.parametrize("crowded_above", [10_000, 5])
def test_repeated_passages_have_exact_byte_offsets(spark, crowded_above):
    passage = generate_text(0, 80)
    letters = "".join(random.Random(1).choices("abcdefgh", k=900))
    corpus = [
        *EDGE_CASE_ROWS,
        *(
            (
                doc_id,
                f"{generate_text(doc_id, 20)} {passage} {generate_text(-doc_id - 100, 20)}",
            )
            for doc_id in range(1, 30)
        ),
        (30, f"1{letters[:200]}2 3{letters[200:399]}4"),
        (31, f"5{letters[:200]}6 7{letters[200:399]}8"),
        *((32, letters[400:550]), (33, letters[550:700]), (34, letters[400:700])),
        *((35, "z" * 200), (36, "y" * 201), (37, f"start {'ha ' * 30_000}end")),
    ]
    assert find_repeats_with_spark(
        spark, corpus, 200, crowded_above=crowded_above
    ) == find_repeats_brute_force(corpus, 200)


def test_remove_repeats_preserves_utf8_boundaries_and_other_columns(cluster_like):
    passage = generate_text(0, 60)
    # The characters around the passage differ, but those before it share their last byte and those after it their first.
    corpus = [
        (1, f"aé{passage}čb"),
        (2, f"cũ{passage}ďd"),
        (3, f" {passage}\n"),
        (4, None),
        (5, ""),
        (None, "own"),
    ]
    deduped_df = remove_repeats(documents(cluster_like, corpus))
    assert collect_sorted_rows(deduped_df) == collect_sorted_rows(
        documents(cluster_like, [(1, "ab"), (2, "cd"), *corpus[3:]])
    )


def test_texts_are_shuffled_once(cluster_like, tiny_dir):
    deduped_df = remove_repeats(
        cluster_like.read.parquet(f"{tiny_dir}/documents.parquet")
    )
    deduped_df.collect()
    assert any(
        "ReusedExchange" in line and "tag" in line
        for line in get_executed_plan(deduped_df).splitlines()
    )


def test_remove_repeats_handles_empty_input(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
