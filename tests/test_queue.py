"""Tests for the URL queue state that the queue jobs persist. All URLs are synthetic."""

from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelflake.lake import Lake
from shelflake.operators import url_queue
from shelflake.plans import discovery, housekeeping
from tests.support import (
    make_df,
    make_queue_row,
    make_response,
    collect_sorted_rows,
    sitemap,
    write_parquet_file,
    write_tables,
)

ENTRY_SITEMAP = sitemap(
    "entry.xml",
    "urlset",
    "/old-d1.htm",
    "/new-d2.htm",
    "/new-d2.htm",
    "/about",
    is_entry=True,
)


def stored_queue(spark, source_dir, output_dir) -> dict:
    return {
        row.url: row
        for row in Lake(spark, str(source_dir), output_dir).queue().collect()
    }


@pytest.mark.parametrize(
    "job",
    [
        discovery.collect_urls,
        discovery.queue_fill_ids,
        discovery.queue_mark_processed,
        discovery.queue_retry_failed,
    ],
)
def test_queue_jobs_are_idempotent(spark, awkward_dir, output_dir, job):
    initial_queue = stored_queue(spark, awkward_dir, output_dir)
    job(spark, awkward_dir, output_dir)
    first_run_queue = stored_queue(spark, awkward_dir, output_dir)
    job(spark, awkward_dir, output_dir)
    assert (
        initial_queue != first_run_queue == stored_queue(spark, awkward_dir, output_dir)
    )
    assert (
        Lake(spark, awkward_dir, output_dir).queue().count()
        == len(first_run_queue)
        >= len(initial_queue)
    )


def test_created_at_is_set_only_for_new_urls(
    cluster_like, tmp_path, output_dir, caplog
):
    source_dir = write_tables(
        tmp_path,
        sitemap_documents=[ENTRY_SITEMAP],
        url_queue=[make_queue_row("/old-d1.htm", None, None)],
    )
    with caplog.at_level("INFO", "shelflake"):
        discovery.collect_urls(cluster_like, source_dir, output_dir)
    queue = stored_queue(cluster_like, source_dir, output_dir)
    assert tuple(queue["/old-d1.htm"]) == (
        "/old-d1.htm",
        None,
        datetime(2026, 1, 1),
        1,
        None,
    )
    age = datetime.now(timezone.utc) - queue["/new-d2.htm"].created_at.replace(
        tzinfo=timezone.utc
    )
    assert timedelta(0) < age < timedelta(minutes=10)
    assert (
        "Discovered 3 addresses and inserted 2; 1 still lack an id." in caplog.messages
    )


def test_creates_queue_if_missing(spark, tmp_path, output_dir):
    write_parquet_file(
        tmp_path / "sitemap_documents.parquet", "sitemap_documents", [ENTRY_SITEMAP]
    )
    discovery.collect_urls(spark, str(tmp_path), output_dir)
    ids_by_url = {
        url: row.commodity_id
        for url, row in stored_queue(spark, tmp_path, output_dir).items()
    }
    assert ids_by_url == {"/old-d1.htm": 1, "/new-d2.htm": 2, "/about": None}


def test_backfills_missing_commodity_id_column(spark, tmp_path, output_dir):
    pq.write_table(
        pa.table({"url": ["/x-d5.htm"], "processed": [False]}),
        tmp_path / "url_queue.parquet",
    )
    discovery.queue_fill_ids(spark, str(tmp_path), output_dir)
    assert stored_queue(spark, tmp_path, output_dir)["/x-d5.htm"].commodity_id == 5
    assert collect_sorted_rows(
        url_queue.fill_missing_ids(make_df(spark, url=["/x-d5.htm"]))
    ) == [("/x-d5.htm", 5, True)]


def test_retry_requeues_only_urls_of_incomplete_products(spark, tmp_path, output_dir):
    endpoints = ("productDetail", "reviewStats", "reviews")
    responses = [
        make_response(i, 1, endpoint, {}) for i, endpoint in enumerate(endpoints)
    ]
    responses += [
        make_response(10 + i, 2, endpoint, {})
        for i, endpoint in enumerate(endpoints[:2])
    ]
    queue_rows = [
        make_queue_row("whole", True, 1),
        make_queue_row("lacking", True, 2),
        make_queue_row("no id", True, None),
        make_queue_row("?", None, 2),
    ]
    source_dir = write_tables(
        tmp_path, bronze_raw_responses=responses, url_queue=queue_rows
    )
    discovery.queue_retry_failed(spark, source_dir, output_dir)
    processed_by_url = {
        url: row.processed
        for url, row in stored_queue(spark, source_dir, output_dir).items()
    }
    assert processed_by_url == {
        "whole": True,
        "lacking": False,
        "no id": True,
        "?": None,
    }
    assert collect_sorted_rows(
        discovery.queue_next_batch(spark, source_dir, output_dir)
    ) == [("lacking", 2, 1)]


def test_requeued_url_is_not_marked_processed_by_earlier_failed_visit(
    spark, tmp_path, output_dir
):
    failed_response = make_response(
        1, 1, "productDetail", None, source_url="/a", session_id=7
    )
    source_dir = write_tables(
        tmp_path,
        bronze_raw_responses=[failed_response],
        url_queue=[make_queue_row("/a")],
    )
    processed_flags = []
    for job in (
        discovery.queue_mark_processed,
        discovery.queue_retry_failed,
        discovery.queue_mark_processed,
    ):
        job(spark, source_dir, output_dir)
        processed_flags.append(
            stored_queue(spark, source_dir, output_dir)["/a"].processed
        )
    assert processed_flags == [True, False, False]


def test_urls_can_be_added_and_skipped_manually(spark, tmp_path, output_dir):
    source_dir = write_tables(
        tmp_path, url_queue=[make_queue_row("/known"), make_queue_row("/other")]
    )
    urls_path = tmp_path / "urls.txt"
    urls_path.write_text("/known\n\n /new-d2.htm\r\n/new-d2.htm\n")
    added_df = housekeeping.queue_add_urls(
        spark, source_dir, output_dir, urls_path=str(urls_path)
    )
    assert collect_sorted_rows(added_df.select("url", "processed", "commodity_id")) == [
        ("/new-d2.htm", False, 2)
    ]
    housekeeping.queue_skip_urls(
        spark, source_dir, output_dir, urls_path=str(urls_path)
    )
    processed_by_url = {
        url: row.processed
        for url, row in stored_queue(spark, source_dir, output_dir).items()
    }
    assert processed_by_url == {"/known": True, "/new-d2.htm": True, "/other": False}
