"""Tests that incremental reads and writes scale with the increment, not the table size. All data is synthetic."""

import json
from hashlib import sha256
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelflake.lake import Lake
from shelflake.operators import silver
from shelflake.plans import loads
from shelflake.sources.schemas import (
    BRONZE,
    SILVER_PRODUCT,
    URL_QUEUE,
    VISIT_STEPS,
    TableSpec,
)
from shelflake.sources.tables import VersionedOutput, Table
from shelflake.streaming import crawl, runner
from tests.support import (
    assert_results_equal,
    make_attempt,
    day,
    append_source_file,
    detail,
    make_queue_row,
    make_response,
    collect_sorted_rows,
    stopping_at,
    write_tables,
)
from tests.test_scaling import get_final_plan

FIELDS = {"id": "bigint", "noise": "bigint"}


def make_noise_df(spark, start: int, stop: int):
    return spark.range(start, stop, numPartitions=1).withColumn(
        "noise", F.xxhash64("id")
    )


def count_rows_per_commit(table_dir: str) -> list[int]:
    commits = sorted(Path(table_dir).glob("commit=*"))
    return [
        sum(pq.read_metadata(file).num_rows for file in commit.glob("*.parquet"))
        for commit in commits
    ]


@pytest.mark.parametrize("key", [(), ("id",)], ids=["appended", "keyed"])
def test_small_appends_do_not_rewrite_history(spark, output_dir, key):
    table = Table(
        VersionedOutput(spark, output_dir),
        TableSpec("history", FIELDS, key=key, max_deltas=3),
    )
    table.replace(make_noise_df(spark, 100, 50_000))
    for batch in range(7):
        table.append(make_noise_df(spark, batch, batch + 1))
    assert count_rows_per_commit(output_dir) == [49_900, 1, 1, 1, 3, 1, 1, 1, 3, 1]
    assert len(table.folder.current()) == 4
    assert collect_sorted_rows(table.read(["id"]).filter("id <= 100")) == [
        (i,) for i in (*range(7), 100)
    ]


def test_micro_batches_do_not_rewrite_history(spark, tmp_path, output_dir, monkeypatch):
    monkeypatch.setattr(runner, "_MAX_FILES_PER_BATCH", 1)
    history = [
        make_attempt(i, 1, f"/{sha256(bytes(i)).hexdigest()}", "reviews")
        for i in range(9000)
    ]
    append_source_file(tmp_path, "fetch_attempts", history)
    crawl.stream_visit_completion(spark, str(tmp_path), output_dir)
    steps_table = Lake(spark, str(tmp_path), output_dir).table(VISIT_STEPS)
    steps_table.replace(steps_table.read())
    for i in range(34):
        append_source_file(
            tmp_path,
            "fetch_attempts",
            [make_attempt(10_000 + i, 2, f"/{i}", "productDetail")],
        )
    assert (
        crawl.stream_visit_completion(spark, str(tmp_path), output_dir).count() == 9034
    )
    for table_name in ("visit_steps", "visits"):
        assert count_rows_per_commit(f"{output_dir}/{table_name}")[-36:] == [
            9000,
            *[1] * 32,
            32,
            1,
            1,
        ]


def test_delta_compaction_preserves_deletes(spark, output_dir):
    table = Table(
        VersionedOutput(spark, output_dir),
        TableSpec("history", FIELDS, key=("id",), max_deltas=2),
    )
    table.replace(make_noise_df(spark, 0, 50_000))
    table.upsert(make_noise_df(spark, 0, 2), delete_if=F.lit(True))
    table.upsert(make_noise_df(spark, 1, 2))
    assert table.folder.latest().endswith("fold") and collect_sorted_rows(
        table.read(["id"]).filter("id < 3")
    ) == [(1,), (2,)]


def test_key_lookup_avoids_full_scan_and_shuffle(cluster_like, output_dir):
    session = cluster_like.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    table = Table(
        VersionedOutput(session, output_dir), TableSpec("products", FIELDS, key=("id",))
    )
    table.replace(make_noise_df(session, 0, 600_000).orderBy("noise").coalesce(1))

    matched_df = table.read(["id"], keys=session.range(5, 600_000, 550_000))
    assert "Exchange hashpartitioning" not in get_final_plan(matched_df)
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() < 60_000
    assert collect_sorted_rows(matched_df) == [(5,), (550_005,)]


def test_next_day_load_is_incremental_resumable_and_idempotent(
    spark, tmp_path, output_dir
):
    visits = [(1, 2, 20), (2, 2, 99), (2, 3, 31), (2, 4, 40), (2, 5, 0), (7, 6, 60)]
    attempts = [
        make_attempt(
            attempt_id,
            session_id,
            f"/{product_id}",
            "productDetail",
            json.dumps(detail(price, "Home")),
            commodity_id=product_id,
        )
        for attempt_id, (session_id, product_id, price) in enumerate(visits)
    ]
    source_dir = write_tables(
        tmp_path / "raw",
        bronze_raw_responses=[
            make_response(
                product_id, product_id, "productDetail", detail(10 * product_id, "Home")
            )
            for product_id in (1, 3, 4, 5)
        ],
        crawl_sessions=[
            {"session_id": 1, "started_at": day(120)},
            {"session_id": 2, "started_at": day(130)},
        ],
        fetch_attempts=attempts,
        url_queue=[
            make_queue_row(f"/{product_id}", commodity_id=product_id)
            for product_id in range(1, 21)
        ],
    )
    with stopping_at("gold_ml_price_features", write_no=2, committed=True):
        loads.crawl_to_gold_next_day(spark, source_dir, output_dir)
    expected = [
        (1, 10, 0, "kept"),
        (2, 20, 1, "kept"),
        (3, 31, 2, "update"),
        (4, 40, 2, "kept"),
        (6, 60, 2, "insert"),
    ]
    file_listings = []
    for _ in range(2):
        features_df = loads.crawl_to_gold_next_day(spark, source_dir, output_dir)
        assert (
            collect_sorted_rows(
                features_df.select("product_id", "price", "load_no", "change_type")
            )
            == expected
        )
        file_listings.append(set(Path(output_dir).rglob("*")))
    assert file_listings[0] == file_listings[1]

    lake = Lake(spark, source_dir, output_dir)
    assert count_rows_per_commit(lake.folder(URL_QUEUE.name).path) == [20, 4]
    assert collect_sorted_rows(lake.table(BRONZE).read(("id", "attempt_id"))) == [
        (6, 0),
        (7, 2),
        (8, 3),
        (9, 4),
        (10, 5),
    ]
    assert_results_equal(
        lake.table(SILVER_PRODUCT).read(),
        silver.products(lake.bronze()).select(*SILVER_PRODUCT.columns),
    )


@pytest.mark.parametrize(
    ("job", "column", "wanted"),
    [
        (
            loads.silver_product_merge,
            "merge_action",
            [(1, "kept"), (2, "updated"), (3, "inserted")],
        ),
        (loads.gold_incremental_refresh, "change_type", [(2, "update"), (3, "insert")]),
    ],
    ids=["merge", "refresh"],
)
def test_incremental_rerun_reports_same_changes(
    spark, tmp_path, output_dir, job, column, wanted
):
    scrapes = [(1, 0), (2, 1), (2, 100), (3, 101)]
    responses = [
        make_response(
            scraped_at,
            product_id,
            "productDetail",
            detail(scraped_at + 1, "Home"),
            scraped_at,
        )
        for product_id, scraped_at in scrapes
    ]
    source_dir = write_tables(tmp_path / "raw", bronze_raw_responses=responses)
    for _ in range(2):
        assert (
            collect_sorted_rows(
                job(spark, source_dir, output_dir).select("product_id", column)
            )
            == wanted
        )
