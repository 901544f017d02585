"""Tests comparing sketch estimates with exact results, on inputs large enough to force approximation."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import islice, product
from string import ascii_lowercase

import pytest

from shelflake.plans import bronze, profile, reviews
from tests.support import (
    day,
    detail,
    make_response,
    review,
    collect_sorted_rows,
    write_tables,
)


def within_tolerance(exact: int):
    return pytest.approx(exact, rel=0.03, abs=1)


def test_price_quantiles_are_observed_values_within_rank_tolerance(spark, tmp_path):
    rng = random.Random(5)
    prices = {
        "Large": sorted(
            round(rng.lognormvariate(6, 2), 2) + 0.01 for _ in range(20_000)
        ),
        "Mostly equal": [1.0] + [9.9] * 500 + [50.0] * 10,
        "": [3.0],
    }
    bodies = [
        detail(price, section)
        for section, section_prices in prices.items()
        for price in section_prices
    ]
    bodies += [detail(0, "Large"), detail("n/a", "Large"), detail(5)]
    responses = [
        make_response(i, i, "productDetail", body) for i, body in enumerate(bodies)
    ]
    actual = collect_sorted_rows(
        profile.approx_price_quantiles(
            spark, write_tables(tmp_path, bronze_raw_responses=responses)
        )
    )

    assert [row[:2] for row in actual] == list(
        product(sorted(prices), (1, 5, 25, 50, 75, 95, 99))
    )
    for section, pct, count, estimate in actual:
        min_rank = bisect_left(prices[section], estimate) + 1
        max_rank = bisect_right(prices[section], estimate)
        tolerance = 0.0005 * count + 1
        assert count == len(prices[section])
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= pct / 100 * count <= max_rank + tolerance
        )


def test_crawl_coverage_counts_calendar_days_in_utc(cluster_like, tmp_path):
    ids_by_time = {
        0.01: range(30_000),
        1.99: [1, 1, 2**40],
        6.5: range(20_000, 45_000),
        7.0: [5],
        30.0: [5, 6],
    }
    visits = [(at, product_id) for at, ids in ids_by_time.items() for product_id in ids]
    responses = [
        make_response(i, product_id, "productDetail", "{}", at)
        for i, (at, product_id) in enumerate(visits)
    ]
    responses += [
        make_response(-1, 7, "productDetail", None, 3),
        make_response(-2, 7, "reviewStats", "{}", 30),
    ]
    actual = collect_sorted_rows(
        bronze.approx_crawl_coverage(
            cluster_like, write_tables(tmp_path, bronze_raw_responses=responses)
        )
    )

    def expected_distinct(window_end: float, days: int):
        window = timedelta(days=days)
        ids_in_window = [
            ids
            for at, ids in ids_by_time.items()
            if timedelta(0) <= day(window_end).date() - day(at).date() < window
        ]
        return within_tolerance(len(set().union(*ids_in_window)))

    assert actual == [
        (
            day(at).date(),
            len(ids),
            expected_distinct(at, 1),
            expected_distinct(at, 7),
            expected_distinct(at, 99),
        )
        for at, ids in ids_by_time.items()
    ]


def test_counts_distinct_reviewers_per_section(spark, tmp_path):
    sections = {1: "Home", 2: "Home", 3: None, 4: "Toys"}
    authors = {
        1: [f"author {i}" for i in range(30_000)],
        2: [f"author {i}" for i in range(20_000, 40_000)],
        3: ["Ana", "ana", "Ana ", "Ana"],
        4: ["", None],
        5: ["Ana", "Bo"],
    }
    responses = [
        make_response(product_id, product_id, "productDetail", detail(1, section))
        for product_id, section in sections.items()
    ]
    responses += [
        make_response(
            -product_id,
            product_id,
            "reviews",
            {"value": list(map(review, authors[product_id]))},
        )
        for product_id in authors
    ]
    authors_by_section = defaultdict(list)
    for product_id, names in authors.items():
        authors_by_section[sections.get(product_id)] += filter(None, names)

    actual_df = reviews.approx_distinct_reviewers(
        spark, write_tables(tmp_path, bronze_raw_responses=responses)
    )
    assert {section: counts for section, *counts in collect_sorted_rows(actual_df)} == {
        section: [len(names), within_tolerance(len(set(names)))]
        for section, names in authors_by_section.items()
        if names
    }


def test_finds_frequent_words_in_large_vocabulary(cluster_like, tmp_path):
    words = [
        "".join(letters)
        for letters in islice(product(ascii_lowercase, repeat=4), 70_000)
    ]
    words += (
        ["dobrý"] * 15_000
        + ["DOBRÝ"] * 14_000
        + ["just"] * 201
        + ["under"] * 98
        + ["between"] * 150
    )
    random.Random(6).shuffle(words)
    page = [
        review(str(start), text=", 7".join(words[start : start + 500]))
        for start in range(0, len(words), 500)
    ]
    responses = [
        make_response(
            response_id, 1, "reviews", {"value": [*page, review("x", text=None)]}
        )
        for response_id in (1, 2)
    ]
    source_dir = write_tables(tmp_path, bronze_raw_responses=responses)
    actual = collect_sorted_rows(
        reviews.approx_frequent_review_words(cluster_like, source_dir)
    )

    exact_counts = Counter(word.lower() for word in words)
    assert {word for word, _, _ in actual} - {"between"} == {"dobrý", "just"}
    assert all(
        total == len(words) and abs(count - exact_counts[word]) <= total / 1000
        for word, count, total in actual
    )


@pytest.mark.parametrize(
    "job",
    [
        profile.approx_price_quantiles,
        bronze.approx_crawl_coverage,
        reviews.approx_distinct_reviewers,
        reviews.approx_frequent_review_words,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert collect_sorted_rows(job(spark, empty_dir)) == []
