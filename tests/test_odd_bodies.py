"""Tests that all layers handle schema mismatches and duplicate keys alike. Bodies are synthetic, some adversarial."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelflake.functions.json_text import is_json, parse_object
from shelflake.plans import bronze, dumps, gold, ingest, silver
from tests.support import (
    make_attempt,
    detail,
    evaluate,
    make_queue_row,
    make_response,
    collect_sorted_rows,
    write_tables,
)

IRREGULAR_DETAIL = (
    '{"data": {"id": 1, "gaPrice": 99, "sales": 5.0, "breadcrumb": [{"category": {"name": "Home"}}],'
    ' "parameterGroups": "n/a", "x": 1, "x": 2}}'
)
IRREGULAR_STATS = '{"reviewCount": 5.0, "ratingAverage": 4.5, "ratings": [7, {"value": 5, "count": 2}], "x": 1, "x": 2}'
IRREGULAR_PAGE = '{"value": [{"name": "Ana", "rating": 4, "likeCount": 5.0, "positives": "none"}], "x": 1, "x": 2}'
DUPLICATE_KEY_LIST = '[{"a":1,"a":2}]'
INJECTED_SENTINEL_BODY = json.dumps(detail(1, "Home")) + ',{"end_of_text":true}]} junk'

VALUES = st.recursive(
    st.sampled_from([None, True, 5, 5.0, "", "ž", '{"id": 1}', '["x"]', 'say "{"']),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.sampled_from(["id", "tags", "items"]), children),
    max_leaves=10,
)


@pytest.fixture(scope="module")
def plain(spark, tmp_path_factory) -> tuple:
    """Return a session without the library's config and a source directory with the irregular response bodies."""
    bodies = [
        *(
            ("productDetail", body)
            for body in (detail(10, "Home"), IRREGULAR_DETAIL, INJECTED_SENTINEL_BODY)
        ),
        *(("reviewStats", IRREGULAR_STATS), ("reviews", IRREGULAR_PAGE)),
    ]
    return spark.newSession(), write_tables(
        tmp_path_factory.mktemp("odd"),
        bronze_raw_responses=[
            make_response(i, 1, *endpoint_and_body, at=i)
            for i, endpoint_and_body in enumerate(bodies)
        ],
        product_detail_lines=[{"line_no": 1, "line": IRREGULAR_DETAIL}],
        fetch_attempts=[make_attempt(1, 1, "/a", "productDetail", DUPLICATE_KEY_LIST)],
        url_queue=[make_queue_row("/a")],
    )


def test_validation_silver_gold_and_cast_audit_are_consistent(plain):
    validation_df = bronze.bronze_validation(*plain).select("response_id", "verdict")
    assert collect_sorted_rows(validation_df) == [
        (0, "ok"),
        (1, "ok"),
        (2, "bad_json"),
        (3, "ok"),
        (4, "ok"),
    ]
    assert collect_sorted_rows(
        silver.silver_product(*plain).select("price", "sales", "specs")
    ) == [(99, None, None)]
    assert collect_sorted_rows(
        silver.silver_review_stats(*plain).select(
            "review_count", "avg_rating", "stars_5"
        )
    ) == [(None, 4.5, 2)]
    assert collect_sorted_rows(
        silver.silver_review(*plain).select("author", "like_count", "pros")
    ) == [("Ana", None, None)]
    assert collect_sorted_rows(
        gold.gold_ml_price_features(*plain).select("price", "sales", "review_count")
    ) == [(99, None, None)]
    cast_failures_df = (
        bronze.cast_failure_audit(*plain)
        .filter("unfit_count > 0")
        .select("field", "unfit_count")
    )
    assert collect_sorted_rows(cast_failures_df) == [
        ("likeCount", 1),
        ("reviewCount", 1),
        ("sales", 1),
    ]


def test_crawl_log_and_dump_jobs_accept_irregular_bodies(plain):
    assert collect_sorted_rows(
        ingest.bronze_ingest(*plain).select("http_status", "raw_response")
    ) == [(200, DUPLICATE_KEY_LIST)]
    assert collect_sorted_rows(ingest.fetch_outcomes(*plain).select("outcome")) == [
        ("ok",)
    ]
    assert collect_sorted_rows(dumps.jsonl_silver_run(*plain))[0] == (
        "products",
        1,
        0,
        1,
    )


def test_is_json_rejects_envelope_injection(spark):
    assert (
        evaluate(
            spark,
            is_json,
            [INJECTED_SENTINEL_BODY, '{}],"items":[{}', '{}],"error":null,"x":[{}'],
        )
        == [False] * 3
    )


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(VALUES, max_size=3) | VALUES, min_size=40, max_size=40))
def test_parse_object_matches_python_on_arbitrary_json(spark, values):
    def to_string(value):
        is_null_or_string = value is None or isinstance(value, str)
        return (
            value
            if is_null_or_string
            else json.dumps(value, separators=(",", ":"), ensure_ascii=False)
        )

    def to_list(value, convert_element):
        return list(map(convert_element, value)) if isinstance(value, list) else None

    def to_item(value):
        is_object = isinstance(value, dict)
        return (
            {
                "id": to_string(value.get("id")),
                "tags": to_list(value.get("tags"), to_string),
            }
            if is_object
            else None
        )

    def parse_items(text):
        return parse_object(text, "items array<struct<id string, tags array<string>>>")[
            "items"
        ]

    texts = [json.dumps({"items": value}) for value in values]
    assert evaluate(spark, parse_items, texts) == [
        to_list(value, to_item) for value in values
    ]
