"""Tests that streaming jobs converge to the batch result regardless of arrival order or restarts."""

import json
import random
from pathlib import Path

import pytest

from shelflake.plans import ingest, silver
from shelflake.streaming import crawl, layers
from tests.support import (
    assert_results_equal,
    make_attempt,
    day,
    append_source_file,
    detail,
    run_reference_query,
    make_queue_row,
    make_response,
    collect_sorted_rows,
    stopping_at,
    write_parquet_file,
    write_tables,
)

BRONZE = "bronze_raw_responses"

# Maps each streaming job to its source table and the last table it writes in a micro-batch.
STREAMS = {
    crawl.stream_queue_upsert: ("sitemap_documents", "url_queue"),
    crawl.stream_bronze_landing: ("fetch_attempts", BRONZE),
    crawl.stream_visit_completion: ("fetch_attempts", "visits"),
    crawl.stream_crawl_health: (BRONZE, "crawl_health"),
    layers.stream_silver_product: (BRONZE, "silver_product"),
    layers.stream_silver_review: (BRONZE, "silver_review"),
    layers.stream_gold_features: (BRONZE, "gold_ml_price_features"),
    layers.stream_price_changes: (BRONZE, "price_changes"),
}


def test_single_file_source_is_processed_exactly_once_in_multiple_batches(
    spark, awkward_dir, output_dir
):
    def count_batches() -> int:
        return len(list(Path(output_dir).glob("checkpoints/*/commits/[0-9]*")))

    first_run_rows = collect_sorted_rows(
        crawl.stream_crawl_health(spark, awkward_dir, output_dir)
    )
    batch_count = count_batches()
    assert batch_count > 1
    assert (
        collect_sorted_rows(crawl.stream_crawl_health(spark, awkward_dir, output_dir)),
        count_batches(),
    ) == (first_run_rows, batch_count)


def test_rejects_modified_single_file_source(spark, tmp_path, output_dir):
    responses = [make_response(i, 1, "reviews", {}) for i in range(2)]
    crawl.stream_crawl_health(
        spark, write_tables(tmp_path, bronze_raw_responses=responses[:1]), output_dir
    )
    with pytest.raises(RuntimeError, match="has changed"):
        crawl.stream_crawl_health(
            spark, write_tables(tmp_path, bronze_raw_responses=responses), output_dir
        )


def test_reads_bronze_source_partitioned_by_endpoint(
    spark, awkward_dir, tmp_path, output_dir
):
    bronze_df = spark.read.parquet(f"{awkward_dir}/{BRONZE}.parquet")
    bronze_df.write.partitionBy("endpoint").parquet(str(tmp_path / f"{BRONZE}.parquet"))
    assert_results_equal(
        silver.silver_review(spark, str(tmp_path)),
        run_reference_query("silver_review", awkward_dir),
    )
    for job in (layers.stream_silver_review, crawl.stream_crawl_health):
        assert_results_equal(
            job(spark, f"{tmp_path}/", f"{output_dir}/"),
            run_reference_query(job.__name__, awkward_dir),
        )


def test_late_arriving_price_corrects_next_price_change(spark, tmp_path, output_dir):
    def ingest_and_collect_changes(*observations: tuple[int, float]) -> list[tuple]:
        append_source_file(
            tmp_path,
            BRONZE,
            [
                make_response(at, 1, "productDetail", detail(price), at)
                for at, price in observations
            ],
        )
        changes_df = layers.stream_price_changes(spark, str(tmp_path), output_dir)
        return collect_sorted_rows(
            changes_df.select("response_id", "old_price", "new_price")
        )

    assert ingest_and_collect_changes((1, 10), (2, 10), (5, 20)) == [(5, 10, 20)]
    assert ingest_and_collect_changes((3, 20)) == [(3, 10, 20)]
    assert ingest_and_collect_changes((0, 5), (4, 30)) == [
        (1, 5, 10),
        (3, 10, 20),
        (4, 20, 30),
        (5, 30, 20),
    ]


def test_in_order_prices_skip_history_scan(spark, tmp_path, output_dir):
    for at in (1, 2):
        append_source_file(
            tmp_path,
            BRONZE,
            [make_response(at, 1, "productDetail", detail(10 * at), at)],
        )
        changes_df = layers.stream_price_changes(spark, str(tmp_path), output_dir)
        for file in Path(output_dir, "price_observations").rglob("*.parquet"):
            file.write_bytes(b"corrupted on purpose")
    assert collect_sorted_rows(changes_df.select("old_price", "new_price")) == [
        (10, 20)
    ]


def test_late_arriving_detail_does_not_restore_deleted_product(
    spark, tmp_path, output_dir
):
    def ingest_and_collect_features(*responses: dict) -> list[tuple]:
        append_source_file(tmp_path, BRONZE, list(responses))
        return collect_sorted_rows(
            layers.stream_gold_features(spark, str(tmp_path), output_dir).select(
                "price", "review_count"
            )
        )

    assert (
        ingest_and_collect_features(
            make_response(1, 1, "reviewStats", {"reviewCount": 4})
        )
        == []
    )
    assert ingest_and_collect_features(
        make_response(2, 1, "productDetail", detail(10, "Home"), at=1)
    ) == [(10, 4)]
    assert (
        ingest_and_collect_features(
            make_response(3, 1, "productDetail", detail(0, "Home"), at=3)
        )
        == []
    )
    assert (
        ingest_and_collect_features(
            make_response(4, 1, "productDetail", detail(20, "Home"), at=2)
        )
        == []
    )


def test_streams_can_be_chained_in_a_new_lake(spark, tmp_path, output_dir):
    write_parquet_file(tmp_path / "crawl_sessions.parquet", "crawl_sessions", [])
    for price in (10, 20):
        attempt = make_attempt(
            price,
            1,
            "/a",
            "productDetail",
            json.dumps(detail(price)),
            fetched_at=day(price),
        )
        append_source_file(tmp_path, "fetch_attempts", [attempt])
        crawl.stream_bronze_landing(spark, str(tmp_path), output_dir)
        assert collect_sorted_rows(
            layers.stream_silver_product(spark, str(tmp_path), output_dir).select(
                "price"
            )
        ) == [(price,)]


def test_uncommitted_rows_from_interrupted_load_are_not_streamed(
    spark, tmp_path, output_dir
):
    source_dir = write_tables(
        tmp_path,
        bronze_raw_responses=[make_response(1, 1, "reviews", {})],
        fetch_attempts=[make_attempt(1, 1, "/a", "productDetail")],
        url_queue=[make_queue_row("/a")],
    )

    def stream_and_collect_counts() -> list[tuple]:
        return collect_sorted_rows(
            crawl.stream_crawl_health(spark, source_dir, output_dir).select(
                "endpoint", "response_count"
            )
        )

    assert stream_and_collect_counts() == [("reviews", 1)]
    with stopping_at(BRONZE):
        ingest.bronze_ingest(spark, source_dir, output_dir)
    with pytest.raises(RuntimeError, match="has not finished"):
        stream_and_collect_counts()
    ingest.bronze_ingest(spark, source_dir, output_dir)
    assert stream_and_collect_counts() == [("productDetail", 1), ("reviews", 1)]
