"""Tests for SimHash and benchmark leak detection against brute-force references. All benchmark items are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from shelflake.llm import decontamination, simhash
from shelflake.llm.decontamination import drop_contaminated, find_leaks
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    Rows,
    assert_runs_in_the_jvm,
    documents,
    generate_text,
)
from tests.support import make_df, collect_sorted_rows

WINDOW_SIZES = (1, 3, 5, 7, 11, 15, 23, 31, 47)


def make_benchmark_df(spark, items: Rows):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def signed(number: int) -> int:
    return number - (number >> 63 << 64)


def weighted_similarity(left: list[str], right: list[str]) -> float:
    left_shingles, right_shingles = (
        {" ".join(words[i : i + 3]) for i in range(len(words) - 2)}
        for words in (left, right)
    )
    return sum(map(len, left_shingles & right_shingles)) / sum(
        map(len, left_shingles | right_shingles)
    )


def find_best_span(
    words: list[str], targets: list[list[str]]
) -> tuple[float, int] | None:
    """Return the similarity and start offset of the best-matching span, or None if it scores below 0.5."""
    similarity, negated_start = max(
        (
            weighted_similarity(target, words[max(start, 0) : start + len(target)]),
            -max(start, 0),
        )
        for target in targets
        for start in range(1 - len(target), len(words))
    )
    return (similarity, -negated_start) if similarity >= 0.5 else None


def test_fingerprint_is_bitwise_majority_of_hashes(spark):
    rng = random.Random(4)
    hashes = [signed(rng.getrandbits(64)) for _ in range(70)]

    def compute_bitwise_majority(window: list[int]) -> int:
        return signed(
            sum(
                (2 * sum(value >> bit & 1 for value in window) > len(window)) << bit
                for bit in range(64)
            )
        )

    fingerprints_df = simhash.with_fingerprints(
        make_df(spark, hashes=[hashes] * 20, start=list(range(20))), WINDOW_SIZES
    )
    assert collect_sorted_rows(fingerprints_df) == [
        (i, size, compute_bitwise_majority(hashes[i : i + size]))
        for i in range(20)
        for size in WINDOW_SIZES
    ]


@pytest.mark.parametrize("radius", [3, 7, 11])
def test_block_keys_match_all_fingerprints_within_hamming_radius(spark, radius):
    rng = random.Random(radius)
    indexed = [rng.getrandbits(64) for _ in range(300)]
    probes = [
        fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), radius))
        for fingerprint in indexed
    ]

    def make_block_keys_df(fingerprints: list[int]):
        df = make_df(
            spark, pair=list(range(300)), fingerprint=list(map(signed, fingerprints))
        )
        return simhash.with_block_keys(df.withColumn("size", F.lit(7)))

    variants_df = make_block_keys_df(indexed).withColumn(
        "variant", F.explode(simhash.block_variants(radius))
    )
    index_df = variants_df.selectExpr("pair", "block_key ^ variant AS block_key")
    assert (
        make_block_keys_df(probes)
        .join(index_df, ["pair", "block_key"])
        .select("pair")
        .distinct()
        .count()
        == 300
    )


@pytest.mark.parametrize("shortest", [5, 12])
def test_finds_exact_leaks_at_every_length_and_offset(cluster_like, shortest):
    items = [
        (length, generate_text(length, length))
        for length in (*range(shortest, 56), 300)
    ]
    injected = {
        10 * item_id + offset: (item_id, offset, text)
        for item_id, text in items
        for offset in range(5)
    }
    corpus = [
        (
            doc_id,
            f"{generate_text(-doc_id, offset)} {text} {generate_text(doc_id + 5000, doc_id % 3)}",
        )
        for doc_id, (_, offset, text) in injected.items()
    ]
    clean_docs = [(doc_id, generate_text(doc_id, 200)) for doc_id in range(9000, 9030)]
    leaks_df = find_leaks(
        documents(cluster_like, corpus + clean_docs),
        make_benchmark_df(cluster_like, items),
    )
    assert_runs_in_the_jvm(leaks_df)
    assert collect_sorted_rows(leaks_df) == [
        (doc_id, item_id, 1.0, offset)
        for doc_id, (item_id, offset, _) in injected.items()
    ]


def test_finds_all_edited_leaks_detected_by_brute_force(cluster_like):
    # Generate synthetic edits by replacing, inserting or deleting words at random.
    rng = random.Random(6)
    items = [(length, generate_text(length, length)) for length in (*range(5, 61), 150)]
    corpus, expected = [], set()
    for item_id, text in items:
        for doc_id in range(100 * item_id, 100 * item_id + 12):
            words = text.split()
            for _ in range(1 + doc_id % 4):
                pos, (n_removed, n_added) = rng.randrange(len(words)), rng.choice(
                    [(1, 1), (0, 1), (1, 0)]
                )
                words[pos : pos + n_removed] = ["edited"] * n_added
            words = [
                *generate_text(doc_id, rng.choice([0, 1, 30, 71])).split(),
                *words,
                *generate_text(doc_id + 50, doc_id % 3).split(),
            ]
            corpus.append((doc_id, " ".join(words)))
            if best_span := find_best_span(words, [text.split()]):
                expected.add((doc_id, item_id, *best_span))
    actual = set(
        collect_sorted_rows(
            find_leaks(
                documents(cluster_like, corpus), make_benchmark_df(cluster_like, items)
            )
        )
    )
    assert len(expected) > 400
    assert (
        not expected - actual
    ), f"{len(expected - actual)} of {len(expected)} are missed or scored differently"


def test_partial_leaks_match_brute_force(cluster_like):
    rng = random.Random(7)
    items = [
        (length, generate_text(length, length)) for length in (*range(5, 61, 3), 120)
    ]
    corpus, expected = [], set()
    for item_length, text in items:
        item_words, window_size = text.split(), min(
            max(item_length // 2, 11), 47, item_length
        )
        windows = [
            item_words[start : start + window_size]
            for start in range(item_length - window_size + 1)
        ]
        for percent in (20, 30, 40, 50, 60, 80):
            doc_id = 100 * item_length + percent
            n_copied = item_length * percent // 100
            start = rng.randint(0, item_length - n_copied)
            words = [
                *generate_text(doc_id, rng.choice([0, 40])).split(),
                *item_words[start : start + n_copied],
                *generate_text(doc_id + 1, 40).split(),
            ]
            corpus.append((doc_id, " ".join(words)))
            if best_span := find_best_span(words, [item_words]) or find_best_span(
                words, windows
            ):
                expected.add((doc_id, item_length, *best_span))
    actual = collect_sorted_rows(
        find_leaks(
            documents(cluster_like, corpus), make_benchmark_df(cluster_like, items)
        )
    )
    assert {
        100 * item_length + 50 for item_length, _ in items if item_length >= 20
    } <= {row[0] for row in actual}
    assert actual == sorted(expected)


def test_finds_item_shorter_than_shingle_size(spark):
    corpus = [
        (1, f"{generate_text(1, 9)} red fox {generate_text(2, 9)}"),
        (2, "red hen"),
    ]
    items = [(1, "Red fox"), (2, generate_text(2, 9))]
    leaks_df = find_leaks(
        documents(spark, corpus), make_benchmark_df(spark, items), min_item_words=2
    )
    assert collect_sorted_rows(leaks_df) == [(1, 1, 1.0, 9), (1, 2, 1.0, 11)]


@pytest.fixture(scope="module")
def awkward() -> tuple[Rows, Rows]:
    item_text = generate_text(1, 58)
    words = generate_text(1, 58).split()
    items = [
        (1, item_text),
        (1, item_text),
        (None, generate_text(2, 20)),
        (3, None),
        (4, ""),
        (5, "one"),
    ]
    corpus = [
        *EDGE_CASE_ROWS,
        (10, " ".join(random.Random(1).sample(words, len(words)))),
        (11, f"{' '.join(words[:12])} {generate_text(3, 60)}"),
        (11, "Quiz:\n" + ",\n".join(word.replace("a", "A") for word in words) + "?"),
        (12, " ".join([*words[:30], "changed", *words[31:]])),
        *[(13, f"{item_text} {item_text}")] * 2,
        (None, f"{generate_text(4, 30_000)} {generate_text(2, 20)}"),
    ]
    return corpus, items


def test_verifies_candidates_with_weighted_jaccard_similarity(spark, awkward):
    corpus, items = awkward
    edited_similarity = weighted_similarity(
        items[0][1].split(), dict(corpus)[12].split()
    )
    assert set(
        collect_sorted_rows(
            find_leaks(documents(spark, corpus), make_benchmark_df(spark, items))
        )
    ) == {
        *(
            (11, 1, 1.0, 1),
            (12, 1, edited_similarity, 0),
            (13, 1, 1.0, 0),
            (None, None, 1.0, 30_000),
        )
    }


def test_drops_only_contaminated_rows_without_broadcast_joins(
    cluster_like, awkward, monkeypatch
):
    monkeypatch.setattr(decontamination, "broadcast_if_small", lambda df: df)
    corpus, items = awkward
    clean_df = drop_contaminated(
        documents(cluster_like, corpus), make_benchmark_df(cluster_like, items)
    )
    assert collect_sorted_rows(clean_df) == collect_sorted_rows(
        documents(cluster_like, corpus[: len(EDGE_CASE_ROWS) + 2])
    )


@pytest.mark.parametrize(
    ("corpus", "items"),
    [([], [(1, generate_text(1, 20))]), ([(1, generate_text(1, 20))], [])],
)
def test_empty_input_returns_no_leaks(spark, corpus, items):
    assert (
        find_leaks(documents(spark, corpus), make_benchmark_df(spark, items)).collect()
        == []
    )


def test_codegen_methods_stay_below_jit_size_limit(spark, tiny_dir, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    texts_df = session.read.parquet(f"{tiny_dir}/documents.parquet").selectExpr(
        "doc_id AS tag", "text"
    )
    items_df = make_df(
        session,
        item=list(range(5, 60)),
        words=[generate_text(length, length).split() for length in range(5, 60)],
    )
    decontamination._find_candidate_regions(texts_df, items_df, 3, 0.5).explain(
        "codegen"
    )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )
