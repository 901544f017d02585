"""Tests for jobs against hand-computed results. The shop data, fetch log and malformed bodies are synthetic."""

import json
from datetime import date

import pytest

from shelflake.lake import Lake
from shelflake.plans import (
    bronze,
    catalog,
    discovery,
    dumps,
    gold,
    ingest,
    pricing,
    silver,
)
from tests.support import (
    make_attempt,
    day,
    detail,
    make_queue_row,
    make_response,
    review,
    collect_sorted_rows,
    sitemap,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path, output_dir):
    """Return a function that runs a job on the given bronze rows and other raw tables."""

    def run_job(job, *responses: dict, **tables: list[dict]):
        return job(
            spark,
            write_tables(
                tmp_path / "raw", bronze_raw_responses=list(responses), **tables
            ),
            output_dir,
        )

    return run_job


@pytest.fixture
def stored(spark, output_dir):
    return Lake(spark, output_dir, output_dir).published


def make_detail_response(
    response_id: int, product_id: int, at: float, price, *breadcrumbs: str, **fields
) -> dict:
    return make_response(
        response_id,
        product_id,
        "productDetail",
        detail(price, *breadcrumbs, **fields),
        at,
    )


def page(
    response_id: int, product_id: int, offset: int, body, at: float = 0, **columns
) -> dict:
    return make_response(
        response_id,
        product_id,
        "reviews",
        body,
        at,
        request_params=f'{{"offset":{offset}}}',
        **columns,
    )


def make_body_with_self_link(product_id, **fields) -> dict:
    return {"self": {"href": f"/commodities/{product_id}/reviews"}, **fields}


def test_bronze_validation(run, stored):
    verdicts_df = run(
        bronze.bronze_validation,
        make_response(1, 1, "search", None, http_status=None),
        make_response(2, 1, "reviews", None, http_status=None),
        make_response(3, 1, "reviews", None, http_status=404),
        make_response(4, 1, "reviews", None),
        make_response(5, 1, "reviews", '{"cut'),
        make_response(6, 1, "reviews", "[]"),
        make_response(7, 1, "reviewStats", "{}"),
    )
    expected_verdicts = [
        "unknown_endpoint",
        "no_status",
        "bad_status",
        "no_body",
        "bad_json",
        "ok",
        "ok",
    ]
    assert collect_sorted_rows(verdicts_df.select("response_id", "verdict")) == list(
        enumerate(expected_verdicts, 1)
    )
    assert collect_sorted_rows(
        stored("bronze_validated").select("id", "destination", "raw_response")
    ) == [
        *((response_id, "quarantine", None) for response_id in range(1, 5)),
        *((5, "quarantine", '{"cut'), (6, "reviews", "[]"), (7, "reviewStats", "{}")),
    ]


def test_fetch_outcomes(run):
    bodies = [None, " \n", "<html>", " null", "{}", "{}", "{}"]
    attempts = [
        make_attempt(i, 1, "/a", "reviews", body) for i, body in enumerate(bodies)
    ]
    attempts[3]["http_status"] = attempts[4]["http_status"] = 500
    attempts[6]["attempt_no"] = 2
    assert collect_sorted_rows(
        run(ingest.fetch_outcomes, fetch_attempts=[*attempts, attempts[6]]).drop(
            "session_id", "endpoint"
        )
    ) == [
        *(
            (outcome, 1, 0)
            for outcome in (
                "bad_json",
                "empty",
                "http_error",
                "json_null",
                "network_error",
            )
        ),
        ("ok", 2, 1),
    ]


def test_cast_failure_audit(run):
    sales = [7, "7", "50+", 1.5, 2**31, None]
    details = [
        make_detail_response(i, 1, 0, "n/a", sales=value)
        for i, value in enumerate(sales)
    ]
    audit_df = run(
        bronze.cast_failure_audit,
        *details,
        make_response(9, 1, "productDetail", detail(1), http_status=500),
    )
    assert collect_sorted_rows(
        audit_df.filter("field IN ('gaPrice', 'sales', 'likeCount')")
    ) == [
        ("productDetail", "gaPrice", 0, 0, 6),
        ("productDetail", "sales", 1, 2, 3),
        ("reviews", "likeCount", 0, 0, 0),
    ]


def test_review_page_gaps(run):
    gaps_df = run(
        bronze.review_page_gaps,
        page(1, 1, 200, {"paging": {"size": 900}}, at=0),
        page(2, 1, 0, {"paging": {"size": 301}}, at=1),
        page(3, 1, 100, {"paging": {"size": 5}}, at=2, http_status=500),
        page(4, 2, 0, {"paging": {"size": 100}}),
        make_detail_response(5, 3, 0, 10),
    )
    assert collect_sorted_rows(gaps_df) == [(1, 100, 301), (1, 300, 301), (3, 0, 0)]


def test_bronze_compaction(run, stored):
    bodies = ["[1]", "[1]", "cut", "[1]", "[2]", "[1]"]
    pages = [page(10 - at, 1, 0, body, at) for at, body in enumerate(bodies)]
    runs_df = run(bronze.bronze_compaction, *pages, page(20, 1, 100, "[1]", at=1))
    assert collect_sorted_rows(runs_df.drop("commodity_id", "endpoint")) == [
        (5, 0, 1, day(5), day(5)),
        (6, 0, 1, day(4), day(4)),
        (10, 0, 3, day(0), day(3)),
        (20, 100, 1, day(1), day(1)),
    ]
    compacted_df = stored("bronze_compact").select("id", "raw_response")
    assert collect_sorted_rows(compacted_df) == [
        (5, "[1]"),
        (6, "[2]"),
        (10, "[1]"),
        (20, "[1]"),
    ]


def test_jsonl_silver_run(run):
    def make_jsonl_rows(*lines) -> list[dict]:
        texts = (json.dumps(line) if isinstance(line, dict) else line for line in lines)
        return [
            {"line_no": line_no, "line": text} for line_no, text in enumerate(texts)
        ]

    report_df = run(
        dumps.jsonl_silver_run,
        product_detail_lines=make_jsonl_rows(
            detail(1, id=1),
            detail(2, id="1"),
            detail(3, id="n/a"),
            None,
            "",
            "null",
            "[]",
            "{",
        ),
        review_stats_lines=make_jsonl_rows(
            make_body_with_self_link(1),
            make_body_with_self_link(2),
            make_body_with_self_link("none"),
        ),
        review_page_lines=make_jsonl_rows(
            {"value": [review("Ana"), review(None)]}, {"value": [review(None)]}, "\\N"
        ),
    )
    assert collect_sorted_rows(report_df) == [
        ("products", 8, 5, 1),
        ("review_stats", 3, 0, 2),
        ("reviews", 3, 1, 2),
    ]


def test_bronze_export_to_silver(run, spark, output_dir):
    summary_df = run(
        dumps.bronze_export_to_silver,
        make_detail_response(1, 100, 9, 30, id=1, name="latest"),
        *(make_detail_response(i, 100, 9 - i, 10, id=1) for i in range(2, 8)),
        make_response(8, 1, "productDetail", detail(5, id=1), at=20, http_status=500),
        page(
            9,
            100,
            0,
            make_body_with_self_link(
                2, value=[review("Ana", likeCount=3), review("Bo")]
            ),
            at=2,
        ),
        page(
            10,
            100,
            0,
            make_body_with_self_link(2, value=[review("Ana", likeCount=1)]),
            at=1,
        ),
        page(11, 100, 0, {"value": [review("Cy")]}),
    )
    assert collect_sorted_rows(summary_df) == [
        (1, True, False, "latest", 30, None, None, 0, 0),
        (2, False, False, None, None, None, None, 2, 3),
        (None, False, False, None, None, None, None, 1, 0),
    ]
    report_df = dumps.jsonl_silver_run(spark, output_dir)
    assert collect_sorted_rows(report_df) == [
        ("products", 7, 0, 1),
        ("review_stats", 0, 0, 0),
        ("reviews", 3, 0, 3),
    ]


def test_sitemap_expand(run):
    documents = [
        sitemap(
            "index.xml",
            "sitemapindex",
            "a.xml",
            "a.xml",
            "deep.xml",
            "lost.xml",
            is_entry=True,
        ),
        sitemap("direct.xml", "urlset", "/one", "b.xml", is_entry=True),
        sitemap("a.xml", "urlset", "/one", "/two"),
        sitemap("deep.xml", "sitemapindex", "b.xml"),
        sitemap("b.xml", "urlset", "/too-deep"),
    ]
    assert collect_sorted_rows(
        run(discovery.sitemap_expand, sitemap_documents=documents)
    ) == [("/one", 3), ("/two", 2), ("b.xml", 2)]


def test_sitemap_health(run):
    contents = {
        "bare": "<urlset/>",
        "blank": " ",
        "cut": "<urlset><url><loc>a</loc></url><ur",
        "html": "<html></html>",
        "no-pages": '<urlset xmlns="http://example.org/ns"/>',
        "trailing": "<urlset><url><loc>a</loc></url></urlset><url><loc>outside</loc></url>",
    }
    documents = [
        {**sitemap(url, "urlset"), "content": content}
        for url, content in contents.items()
    ]
    index = sitemap("index", "sitemapindex", "cut", "cut", "lost", is_entry=True)
    assert collect_sorted_rows(
        run(discovery.sitemap_health, sitemap_documents=[*documents, index])
    ) == [
        ("bare", False, "ok", 0, 0),
        ("blank", False, "empty", 0, 0),
        ("cut", False, "cut_off", 1, 1),
        ("html", False, "foreign", 0, 0),
        ("index", True, "ok", 3, 0),
        ("lost", False, "not_fetched", None, 1),
        ("no-pages", False, "ok", 0, 0),
        ("trailing", False, "ok", 1, 0),
    ]


def test_queue_progress(run):
    states = [(True, 1), (True, None), (False, 1), (False, 2), (False, None), (None, 3)]
    queue = [
        *(make_queue_row(str(i), *state) for i, state in enumerate(states)),
        {"url": "undated"},
    ]
    assert collect_sorted_rows(run(discovery.queue_progress, url_queue=queue)) == [
        (date(2026, 1, 1), 6, 2, 2, 1, 1, 2, 3),
        (None, 1, 0, 0, 0, 1, 1, 0),
    ]


def test_gold_product(run):
    reviews = [
        review("Ana", 5, likeCount=2, reviewDate="2026-01-03T02:00:00+02:00"),
        review("Bo", 2, reviewDate="unreadable"),
    ]
    products_df = run(
        gold.gold_product,
        *(
            make_detail_response(1, 1, 0, 10, "Home", name="Kettle"),
            make_detail_response(2, 2, 0, 0),
        ),
        make_response(
            3,
            1,
            "reviewStats",
            {"ratingAverage": 4, "reviewCount": 9, "complaint": {"rate": 0.5}},
        ),
        *(page(4, 1, 0, {"value": reviews}), page(5, 1, 0, {"value": reviews})),
        page(6, 3, 0, {"value": [review("Cy")]}),
    )
    assert collect_sorted_rows(products_df) == [
        (1, "Kettle", 10, "Home", 4, 9, 0.5, 2, 2, 3.5, day(2)),
        (2, None, 0, None, None, None, None, 0, 0, None, None),
    ]


def test_gold_category_stats(run):
    stats_df = run(
        gold.gold_category_stats,
        make_detail_response(
            1, 1, 0, 10, "Home", "Pots", producerId=1, sales=5, is_in_stock=True
        ),
        make_detail_response(2, 2, 0, 20, "Home", producerId=1, sales=1),
        make_detail_response(3, 3, 0, 60, "Yard", "Pots", producerId=2),
        make_detail_response(4, 4, 0, -1, "Yard"),
    )
    assert collect_sorted_rows(
        stats_df.filter("depth < 3").drop("breadcrumb_subcategory")
    ) == [
        (0, None, None, 3, 1, 2, 30, 20, 6),
        (1, "Home", None, 2, 1, 1, 15, 15, 6),
        (1, "Yard", None, 1, 0, 1, 60, 60, 0),
        (2, "Home", "Pots", 1, 1, 1, 10, 10, 5),
        (2, "Home", None, 1, 0, 1, 20, 20, 1),
        (2, "Yard", "Pots", 1, 0, 1, 60, 60, 0),
    ]


def test_product_price_history(run):
    prices = [10, 10, None, None, 10]
    history_df = run(
        catalog.product_price_history,
        *(
            make_detail_response(9 - at, 1, at, price)
            for at, price in enumerate(prices)
        ),
    )
    assert collect_sorted_rows(
        history_df.select(
            "version_no", "price", "valid_from", "valid_to", "observation_count"
        )
    ) == [
        (1, 10, day(0), day(2), 2),
        (2, None, day(2), day(4), 2),
        (3, 10, day(4), None, 1),
    ]


def test_catalog_month_end_snapshots(run):
    snapshots_df = run(
        catalog.catalog_month_end_snapshots,
        *(
            make_detail_response(1, 1, 0, 99, "Home"),
            make_detail_response(2, 1, 30.9, 10, "Home", is_in_stock=True),
        ),
        *(
            make_detail_response(3, 2, 5, 30, "Home"),
            make_detail_response(4, 2, 60, 0, "Home"),
        ),
        make_detail_response(5, 3, 61, 50, "Home"),
    )
    assert collect_sorted_rows(snapshots_df) == [
        (date(2026, 1, 1), "Home", 2, 1, 2, 20),
        (date(2026, 3, 1), "Home", 2, 1, 1, 30),
    ]


def test_product_sales_velocity(run):
    observations = [
        (1, 0, 10),
        (1, 1, 99),
        (1, 4, 20),
        (1, 9, "50+"),
        (2, 0, 1),
        (2, 0.9, 5),
        (3, 0, 5),
        (3, 1, 2),
    ]
    responses = (
        make_detail_response(i, product_id, at, 1, sales=sales)
        for i, (product_id, at, sales) in enumerate(observations)
    )
    velocity_df = run(catalog.product_sales_velocity, *responses)
    assert collect_sorted_rows(velocity_df) == [
        (1, day(0), day(4), 3, 10, 2.5),
        (3, day(0), day(1), 2, -3, -3),
    ]


def test_recrawl_priority(run):
    observations = [(1, 0, 10), (1, 10, 20), (2, 0, 10), (2, 10, 10), (3, 50, 10)]
    priority_df = run(
        catalog.recrawl_priority,
        *(
            make_detail_response(i, *observation)
            for i, observation in enumerate(observations)
        ),
    )
    assert collect_sorted_rows(priority_df) == [
        (1, day(10), 1, 2, 1),
        (2, day(10), 0, 1, 2),
        (3, day(50), 0, 0, 3),
    ]


def test_price_feature_matrix(run):
    products = [
        (1, 10, "Home"),
        (6, 1000, "Home"),
        (2, 10_000, "Home"),
        (3, 10, "Yard"),
        (5, 10**9, "Yard"),
    ]
    responses = (
        make_detail_response(product_id, product_id, 0, price, section)
        for product_id, price, section in products
    )
    matrix_df = run(pricing.price_feature_matrix, *responses).select(
        "product_id", "fold_no", "log_price", "section_mean"
    )
    assert collect_sorted_rows(matrix_df) == [
        (1, 1, 1, 4),
        (2, 2, 4, 2),
        (3, 3, 1, 8 / 3),
        (5, 0, 9, 1),
        (6, 1, 3, 4),
    ]


def test_silver_quality_checks(run):
    checks_df = run(
        silver.silver_quality_checks,
        *(
            make_detail_response(1, 1, 0, 10, "Home", name="Kettle", rating=5.5),
            make_detail_response(2, 2, 0, 9, name=" ", cpriceNoCurrency=8),
        ),
        make_response(
            3,
            3,
            "reviewStats",
            {
                "ratingCount": 3,
                "ratings": [{"value": 5, "count": 2}],
                "ratingAverage": 5,
            },
        ),
        page(
            4,
            1,
            0,
            {"value": [review("Ana", 0), review("Bo", None, reviewDate="soon")]},
        ),
    )
    assert collect_sorted_rows(checks_df.filter("failed_rows > 0")) == [
        ("silver_product", "discount_is_not_negative", 1, 1, 1),
        ("silver_product", "has_name", 2, 1, 0.5),
        ("silver_product", "has_section", 2, 1, 0.5),
        ("silver_product", "rating_is_0_to_5", 1, 1, 1),
        ("silver_review", "has_readable_date", 2, 1, 0.5),
        ("silver_review", "rating_is_1_to_5", 1, 1, 1),
        ("silver_review_stats", "product_is_known", 1, 1, 1),
        ("silver_review_stats", "stars_add_up_to_rating_count", 1, 1, 1),
    ]


def test_silver_product_extras(run):
    extras_df = run(
        silver.silver_product_extras,
        make_detail_response(
            1,
            1,
            0,
            1,
            imgs=[{"url": "a"}, {}],
            priceInfo={"vatRate": "21"},
            discussionPostCount="50+",
        ),
        make_detail_response(
            2,
            2,
            0,
            1,
            priceInfoV2={"vatRate": 21, "instalments": True},
            priceInfoV3={"vatRate": 12},
        ),
    )
    assert collect_sorted_rows(extras_df) == [
        (1, ["a"], 21, None, None),
        (2, None, 12, True, None),
    ]


def test_point_in_time_training_set(cluster_like, tmp_path):
    stats_by_response_id = {50: (2, 1), 49: (2, 7), 51: (30, None), 52: (99, 9)}
    responses = [
        *(make_detail_response(at, 1, at, 10, "Home") for at in range(1, 41)),
        *(
            make_response(response_id, 1, "reviewStats", {"reviewCount": count}, at)
            for response_id, (at, count) in stats_by_response_id.items()
        ),
        make_response(53, 1, "reviewStats", {"reviewCount": 8}, at=5, http_status=500),
        *(
            make_detail_response(60, 1, 50, 0, "Home"),
            make_detail_response(61, 2, 50, 10, "Home"),
        ),
    ]
    training_df = gold.point_in_time_training_set(
        cluster_like, write_tables(tmp_path, bronze_raw_responses=responses)
    )
    assert collect_sorted_rows(
        training_df.select(
            "response_id", "review_count", "stats_response_id", "stats_scraped_at"
        )
    ) == [
        (1, None, None, None),
        *((at, 1, 50, day(2)) for at in range(2, 30)),
        *((at, None, 51, day(30)) for at in range(30, 41)),
        (61, None, None, None),
    ]


def test_product_coverage_trace(run):
    trace_df = run(
        gold.product_coverage_trace,
        make_response(1, 3, "productDetail", detail(10, "Home"), http_status=500),
        *(
            make_detail_response(2, 4, 0, 10, "Home"),
            make_response(3, 4, "productDetail", {"data": None}, at=1),
        ),
        *(
            make_response(4, 5, "productDetail", {"data": {}}),
            make_detail_response(5, 6, 0, 10),
            make_detail_response(6, 7, 0, 10, "Home"),
        ),
        sitemap_documents=[
            sitemap("a", "urlset", "/a-d1.htm", "?dq=7", "/faq"),
            sitemap("b", "sitemapindex", "?dq=9"),
        ],
        url_queue=[
            make_queue_row("/b-d2.htm", True, None),
            make_queue_row("/c-d8.htm", False, 3),
        ],
    )
    assert collect_sorted_rows(trace_df) == [
        (1, True, False, None, "not_queued"),
        (2, False, True, None, "not_scraped"),
        (3, False, True, None, "no_detail"),
        (4, False, False, day(1), "withdrawn"),
        (5, False, False, day(0), "no_price"),
        (6, False, False, day(0), "no_section"),
        (7, True, False, day(0), "in_gold"),
    ]
