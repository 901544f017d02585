"""End-to-end test of URL discovery, daily crawls, loads and a retry on a new lake, using synthetic shop data."""

import json
from itertools import count

from shelflake.plans import discovery, loads
from tests.support import (
    make_attempt,
    day,
    append_source_file,
    detail,
    review,
    collect_sorted_rows,
    sitemap,
)


def test_failed_product_is_retried_with_append_only_crawl_log(
    spark, tmp_path, output_dir
):
    job_args = (spark, str(tmp_path), output_dir)
    attempt_ids = count(1)

    def crawl_and_load(run_id: int, prices: dict[int, float]) -> list[tuple]:
        """Simulate crawling the next queue batch and load it to gold. Detail requests fail for products not in `prices`."""
        attempts = []
        for url, product_id, _ in collect_sorted_rows(
            discovery.queue_next_batch(*job_args)
        ):
            bodies = {
                "reviewStats": json.dumps({"reviewCount": run_id}),
                "reviews": json.dumps({"value": [review(f"Ana {product_id}")]}),
                "productDetail": (
                    json.dumps(detail(prices[product_id], "Home"))
                    if product_id in prices
                    else None
                ),
            }
            attempts += [
                make_attempt(
                    next(attempt_ids),
                    run_id,
                    url,
                    endpoint,
                    body,
                    commodity_id=product_id,
                    fetched_at=day(run_id),
                )
                for endpoint, body in bodies.items()
            ]
        append_source_file(
            tmp_path,
            "crawl_sessions",
            [{"session_id": run_id, "started_at": day(run_id)}],
        )
        append_source_file(tmp_path, "fetch_attempts", attempts)
        return collect_sorted_rows(
            loads.crawl_to_gold(*job_args).select("product_id", "price", "review_count")
        )

    append_source_file(
        tmp_path,
        "sitemap_documents",
        [sitemap("a.xml", "urlset", "/a-d1.htm", "/b-d2.htm", is_entry=True)],
    )
    discovery.collect_urls(*job_args)
    assert crawl_and_load(1, {1: 10}) == [(1, 10, 1)]

    append_source_file(
        tmp_path,
        "sitemap_documents",
        [sitemap("b.xml", "urlset", "/c-d3.htm", is_entry=True)],
    )
    discovery.collect_urls(*job_args)
    assert collect_sorted_rows(
        discovery.queue_retry_failed(*job_args).select("url")
    ) == [("/b-d2.htm",)]
    assert crawl_and_load(2, {1: 11, 2: 20, 3: 30}) == [
        (1, 10, 1),
        (2, 20, 2),
        (3, 30, 2),
    ]
    assert collect_sorted_rows(discovery.queue_next_batch(*job_args)) == []
