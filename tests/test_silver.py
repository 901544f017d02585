"""Tests for silver and gold transformation rules against hand-computed results. Malformed bodies are synthetic."""

from shelflake.plans import catalog, gold, silver
from tests.support import (
    detail,
    make_response,
    review,
    collect_sorted_rows,
    write_tables,
)


def parameter(name: str | None, *values: str | None) -> dict:
    return {"name": name, "values": [{"desc": value} for value in values]}


def test_keeps_latest_valid_response_per_product(spark, tmp_path):
    bronze = [
        make_response(9, 1, "productDetail", detail(5), at=1),
        make_response(1, 1, "productDetail", detail(10), at=2),
        make_response(2, 1, "productDetail", detail(20), at=2),
        make_response(3, 1, "productDetail", detail(30), at=3, http_status=503),
        make_response(4, 1, "productDetail", None, at=4),
        make_response(
            5, 1, "productDetail", '{"data": {"gaPrice": 50}} trailing', at=5
        ),
        make_response(6, 2, "productDetail", detail(60), at=1),
        make_response(7, 2, "productDetail", {"data": None}, at=2),
    ]
    products_df = silver.silver_product(
        spark, write_tables(tmp_path, bronze_raw_responses=bronze)
    )
    assert collect_sorted_rows(products_df.select("product_id", "price")) == [
        (1, 20.0),
        (2, None),
    ]


def test_product_columns(spark, tmp_path):
    groups = [
        {
            "params": [
                parameter("Size"),
                parameter("Colour", None, "red"),
                parameter(None, "x"),
                None,
            ]
        },
        {"params": None},
        {
            "params": [
                parameter("Size", "L", "XL"),
                parameter("size", "S"),
                parameter("Size", "M"),
            ]
        },
    ]
    body = detail(
        "75",
        "Home",
        None,
        "Kettles",
        "Red",
        cpriceNoCurrency=100,
        code=123,
        sales="50+",
    )
    body["data"]["parameterGroups"] = groups
    source_dir = write_tables(
        tmp_path, bronze_raw_responses=[make_response(1, 2**40, "productDetail", body)]
    )
    product = silver.silver_product(spark, source_dir).first().asDict()
    assert {name: value for name, value in product.items() if value is not None} == {
        "product_id": 2**40,
        "code": "123",
        "price": 75.0,
        "original_price": 100.0,
        "discount_pct": 25.0,
        "breadcrumb_section": "Home",
        "breadcrumb_subcategory": "Kettles",
        "specs": {"Size": "L", "size": "S"},
    }


def test_repeated_scrapes_do_not_inflate_star_counts_or_duplicate_gold_rows(
    spark, tmp_path
):
    star_counts = [(5, 2**31 - 1), ("5", 1), (4, 0), (3, None), (6, 9)]
    stats = {
        "reviewCount": 3,
        "ratings": [{"value": star, "count": count} for star, count in star_counts],
    }
    bronze = [make_response(i, 1, "reviewStats", stats, at=i) for i in range(3)]
    bronze += [
        make_response(10 + i, 1 + i % 2, "productDetail", detail(9, "Home"))
        for i in range(4)
    ]
    source_dir = write_tables(tmp_path, bronze_raw_responses=bronze)
    assert collect_sorted_rows(silver.silver_review_stats(spark, source_dir))[0][
        -5:
    ] == (None, None, None, 0, 2**31)
    features_df = gold.gold_ml_price_features(spark, source_dir)
    assert collect_sorted_rows(features_df.select("product_id", "review_count")) == [
        (1, 3),
        (2, None),
    ]


def test_deduplicates_reviews_across_pages_and_variants(spark, tmp_path):
    newer_reviews = [
        review(None, text=" very\n good ", likeCount=2, positives=["a", None, "b"]),
        review(None, likeCount=9),
    ]
    bronze = [
        make_response(
            1,
            1,
            "reviews",
            {"value": [review(None, likeCount=1), review("Ana", likeCount=1)]},
            at=1,
        ),
        make_response(2, 2, "reviews", {"value": newer_reviews}, at=2),
        make_response(3, 1, "reviews", {"value": None}, at=3),
    ]
    reviews_df = silver.silver_review(
        spark, write_tables(tmp_path, bronze_raw_responses=bronze)
    )
    assert collect_sorted_rows(
        reviews_df.select(
            "product_id", "author", "like_count", "review_text", "pros_text"
        )
    ) == [
        (1, "Ana", 1, "", ""),
        (2, None, 2, "very good", "a; b"),
    ]


def test_discount_audit_uses_prices_in_lookback_window(spark, tmp_path):
    prior_prices = {1: (100, 10), 2: (90, 10), 3: (70, 39), 4: (100, 9.99), 5: (80, 20)}
    bronze = [
        make_response(product_id, product_id, "productDetail", detail(price), at)
        for product_id, (price, at) in prior_prices.items()
    ]
    bronze += [
        make_response(
            10 + product_id,
            product_id,
            "productDetail",
            detail(80, cpriceNoCurrency=100),
            40,
        )
        for product_id in prior_prices
    ]
    audit_df = catalog.discount_audit(
        spark, write_tables(tmp_path, bronze_raw_responses=bronze)
    )
    verdicts = [
        verdict
        for _, verdict in collect_sorted_rows(audit_df.select("product_id", "verdict"))
    ]
    assert verdicts == [
        "confirmed",
        "overstated",
        "price_raised",
        "unverified",
        "unverified",
    ]


def test_parses_large_arrays_without_truncation(spark, tmp_path):
    size = 100_000
    related = [
        {"id": related_id, "price": price}
        for price in (1, 2)
        for related_id in range(size, 0, -1)
    ]
    params = [
        parameter(f"p{i}", value) for value in ("first", "second") for i in range(size)
    ]
    body = detail(1, related_commodity=related, parameterGroups=[{"params": params}])
    source_dir = write_tables(
        tmp_path, bronze_raw_responses=[make_response(1, 0, "productDetail", body)]
    )
    links_df = catalog.related_product_rows(spark, source_dir).select(
        "place", "related_id", "listed_price"
    )
    assert collect_sorted_rows(links_df) == [
        (position, size + 1 - position, 1.0) for position in range(1, size + 1)
    ]
    assert silver.silver_product(spark, source_dir).first().specs == {
        f"p{i}": "first" for i in range(size)
    }
