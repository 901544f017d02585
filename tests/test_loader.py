"""Tests for exactly-once ingestion of the crawl log into bronze. The log and its malformed bodies are synthetic."""

import pytest

from shelflake.lake import Lake
from shelflake.operators.crawl_log import LANDED_COLUMNS
from shelflake.plans import ingest
from shelflake.sources.schemas import BRONZE
from tests.support import (
    assert_results_equal,
    make_attempt,
    run_reference_query,
    make_queue_row,
    make_response,
    collect_sorted_rows,
    stopping_at,
    write_tables,
)


@pytest.mark.parametrize("output", ["bronze_raw_responses", "url_queue"])
def test_rerun_completes_interrupted_load(spark, awkward_dir, output_dir, output):
    with stopping_at(output):
        ingest.bronze_ingest(spark, awkward_dir, output_dir)
    ingest.bronze_ingest(spark, awkward_dir, output_dir)
    assert ingest.bronze_ingest(spark, awkward_dir, output_dir).isEmpty()

    lake = Lake(spark, awkward_dir, output_dir)
    expected = run_reference_query("bronze_ingest", awkward_dir)
    assert_results_equal(lake.table(BRONZE).read(LANDED_COLUMNS), expected)
    processed_by_url = dict(
        collect_sorted_rows(lake.queue().select("url", "processed"))
    )
    assert all(processed_by_url[url] for url in expected["source_url"].to_pylist())


@pytest.mark.parametrize("stop_at", [0.0, 1.0])
def test_restart_result_is_independent_of_interruption_point(
    spark, awkward_dir, stop_at
):
    restarted_df = ingest.bronze_ingest_restart(spark, awkward_dir, stop_at=stop_at)
    assert_results_equal(
        restarted_df, run_reference_query("bronze_ingest_restart", awkward_dir)
    )


@pytest.mark.parametrize(
    "attempt_ids", [(1, 2, 9), (-(2**63), 0, 2**63 - 1)], ids=["close", "far apart"]
)
def test_new_ids_exceed_existing_ids_and_follow_attempt_order(
    spark, tmp_path, output_dir, attempt_ids
):
    endpoints = ("reviewStats", "reviews", "productDetail")
    attempts = [
        make_attempt(attempt_id, 1, "/a", endpoint)
        for attempt_id, endpoint in zip(attempt_ids, endpoints)
    ]
    source_dir = write_tables(
        tmp_path,
        bronze_raw_responses=[make_response(500, 1, "productDetail", {})],
        fetch_attempts=attempts[::-1] + attempts,
        url_queue=[make_queue_row("/a")],
    )
    ingest.bronze_ingest(spark, source_dir, output_dir)
    response_ids, loaded_attempt_ids = zip(
        *collect_sorted_rows(
            Lake(spark, source_dir, output_dir).bronze().select("id", "attempt_id")
        )
    )
    assert loaded_attempt_ids == (None, *attempt_ids)
    assert response_ids[0] == 500 and len(set(response_ids)) == 4


def test_failed_requests_mark_url_processed_but_incomplete_visit_does_not(
    spark, tmp_path, output_dir, caplog
):
    attempts = [
        make_attempt(1, 1, "/failed", "reviewStats", " ", http_status=204),
        make_attempt(2, 1, "/failed", "reviews", ""),
        make_attempt(3, 1, "/failed", "productDetail", "<html>"),
        make_attempt(4, 1, "/broken-off", "reviewStats"),
    ]
    source_dir = write_tables(
        tmp_path,
        fetch_attempts=attempts,
        url_queue=[make_queue_row("/failed"), make_queue_row("/broken-off")],
    )
    with caplog.at_level("INFO", "shelflake"):
        loaded_df = ingest.bronze_ingest(spark, source_dir, output_dir)
    assert collect_sorted_rows(
        loaded_df.select("attempt_id", "http_status", "raw_response")
    ) == [(1, 204, None), (3, None, None)]
    queue_df = Lake(spark, source_dir, output_dir).queue()
    assert dict(collect_sorted_rows(queue_df.select("url", "processed"))) == {
        "/failed": True,
        "/broken-off": False,
    }
    assert "Appended 1 statistics responses and 0 review pages." in caplog.messages
