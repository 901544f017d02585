"""Tests that full and incremental refreshes produce the same tables, regardless of interruptions and reruns."""

from pathlib import Path

import pytest

from shelflake.lake import Lake
from shelflake.operators.crawl_log import LANDED_COLUMNS
from shelflake.plans import loads
from shelflake.refresh import LAYER_TABLES
from shelflake.sources.schemas import (
    BRONZE,
    GOLD_PRICE_FEATURES,
    SILVER_PRODUCT,
    SILVER_REVIEW,
)
from tests import awkward_data
from tests.support import (
    assert_results_equal,
    detail,
    run_reference_query,
    make_response,
    collect_sorted_rows,
    stopping_at,
    write_parquet_file,
    write_tables,
)


def assert_matches_full_rebuild(lake: Lake, *specs) -> None:
    for spec in specs:
        assert_results_equal(
            lake.table(spec).read(spec.data_columns),
            run_reference_query(spec.name, lake.source_dir),
        )


def test_full_refresh_overwrites_previous_runs(
    spark, tiny_dir, awkward_dir, output_dir
):
    loads.medallion_full_refresh(spark, tiny_dir, output_dir)
    with stopping_at("silver_review_stats"):
        loads.medallion_full_refresh(spark, awkward_dir, output_dir)
    loads.medallion_full_refresh(spark, awkward_dir, output_dir)
    assert_matches_full_rebuild(Lake(spark, awkward_dir, output_dir), *LAYER_TABLES)


@pytest.mark.parametrize(
    ("job", "spec"),
    [
        (loads.silver_product_merge, SILVER_PRODUCT),
        (loads.silver_review_merge, SILVER_REVIEW),
        (loads.gold_incremental_refresh, GOLD_PRICE_FEATURES),
    ],
    ids=["products", "reviews", "features"],
)
def test_incremental_load_handles_restarts_and_overlapping_windows(
    spark, awkward_dir, output_dir, job, spec
):
    with stopping_at(spec.name, write_no=2):
        job(spark, awkward_dir, output_dir)
    job(spark, awkward_dir, output_dir)
    assert_matches_full_rebuild(Lake(spark, awkward_dir, output_dir), spec)
    job(spark, awkward_dir, output_dir, since="2000-01-01")
    assert_matches_full_rebuild(Lake(spark, awkward_dir, output_dir), spec)


def test_merge_requires_only_increment_and_preserves_newer_rows(
    spark, tmp_path, output_dir
):
    base_responses = [
        make_response(product_id, product_id, "productDetail", detail(10), at=50)
        for product_id in (1, 2, 3, 4)
    ]
    loads.silver_product_merge(
        spark,
        write_tables(tmp_path / "base", bronze_raw_responses=base_responses),
        output_dir,
    )
    incremental_responses = [
        make_response(11, 1, "productDetail", detail(None), at=60),
        make_response(12, 2, "productDetail", detail(20), at=40),
        make_response(13, 3, "productDetail", detail(20), at=60, http_status=500),
        make_response(15, 5, "productDetail", detail(20), at=40),
    ]
    source_dir = write_tables(
        tmp_path / "increment", bronze_raw_responses=incremental_responses
    )
    merged_df = loads.silver_product_merge(
        spark, source_dir, output_dir, since="2026-01-01"
    )
    assert collect_sorted_rows(merged_df.select("product_id", "price")) == [
        (1, None),
        (2, 10.0),
        (3, 10.0),
        (4, 10.0),
        (5, 20.0),
    ]
    assert_results_equal(
        merged_df.drop("merge_action"), Lake(spark, source_dir, output_dir).products()
    )


def test_crawl_to_gold_is_resumable_and_idempotent(spark, awkward_dir, output_dir):
    expected = run_reference_query("crawl_to_gold", awkward_dir)
    with stopping_at("gold_ml_price_features"):
        loads.crawl_to_gold(spark, awkward_dir, output_dir)
    assert_results_equal(loads.crawl_to_gold(spark, awkward_dir, output_dir), expected)
    appended_df = (
        Lake(spark, awkward_dir, output_dir).table(BRONZE).read(LANDED_COLUMNS)
    )
    assert_results_equal(appended_df, run_reference_query("bronze_ingest", awkward_dir))

    files_before_rerun = set(Path(output_dir).rglob("*"))
    assert_results_equal(loads.crawl_to_gold(spark, awkward_dir, output_dir), expected)
    assert set(Path(output_dir).rglob("*")) == files_before_rerun


def test_subsequent_crawl_to_gold_runs_apply_only_new_data(spark, tmp_path, output_dir):
    responses = awkward_data.generate_tables()["bronze_raw_responses"]
    source_dir = write_tables(tmp_path, bronze_raw_responses=responses[:-30])
    loads.crawl_to_gold(spark, source_dir, output_dir)

    write_parquet_file(
        Path(source_dir, "bronze_raw_responses.parquet"), BRONZE.name, responses
    )
    with stopping_at("gold_ml_price_features"):
        loads.crawl_to_gold(spark, source_dir, output_dir)
    loads.crawl_to_gold(spark, source_dir, output_dir)

    lake = Lake(spark, source_dir, output_dir)
    assert_matches_full_rebuild(lake, *LAYER_TABLES)
    assert 0 < lake.published(SILVER_PRODUCT.name).count() < 30
