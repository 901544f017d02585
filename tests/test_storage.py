"""Tests for table storage, CSV and JSON Lines I/O, and the scratch directory."""

import csv
import gzip
import json
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from shelflake.lake import Lake
from shelflake.plans import bronze, dumps, housekeeping
from shelflake.sources import scratch, text_files
from shelflake.sources.schemas import TableSpec
from shelflake.sources.tables import VersionedOutput, Table
from tests.support import (
    assert_results_equal,
    detail,
    make_df,
    make_response,
    collect_sorted_rows,
    stopping_at,
    write_tables,
)

PRICES = TableSpec("prices", {"item": "string", "price": "bigint"}, key=("item",))
DATED_PRICES = TableSpec(
    "prices", {**PRICES.fields, "day": "bigint"}, key=("item",), recency=("day",)
)


@pytest.fixture
def folder(spark, output_dir) -> VersionedOutput:
    return VersionedOutput(spark, f"{output_dir}/prices")


def test_missing_table_reads_as_empty_with_schema(folder):
    table = Table(folder, PRICES)
    assert not table.exists()
    assert (table.read().dtypes, table.read().count()) == (
        [("item", "string"), ("price", "bigint")],
        0,
    )
    with pytest.raises(FileNotFoundError):
        folder.latest()


def test_replace_can_read_from_target_table(spark, folder):
    table = Table(folder, PRICES)
    original_df = table.replace(make_df(spark, item=["a", "b"], price=[1, 2]))
    table.replace(
        table.read().filter("item = 'a'").withColumn("price", F.col("price") * 10)
    )
    assert collect_sorted_rows(table.read()) == [("a", 10)]
    assert collect_sorted_rows(original_df) == [("a", 1), ("b", 2)]


def test_uncommitted_write_is_not_visible(spark, folder, output_dir):
    table = Table(folder, PRICES)
    table.replace(make_df(spark, item=["a"], price=[1]))
    with stopping_at("prices"):
        table.replace(make_df(spark, item=["lost"], price=[2]))
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    assert (len(folder.unfinished()), folder.superseded()) == (1, [])

    table.upsert(make_df(spark, item=["b"], price=[3]))
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 3)]
    superseded_df = housekeeping.superseded_folders(spark, output_dir, output_dir)
    assert [Path(row.folder).name for row in superseded_df.collect()] == [
        "commit=00000002-snapshot"
    ]


@pytest.mark.parametrize("max_deltas", [2, 32])
def test_upserts_insert_update_and_delete(spark, folder, max_deltas):
    table = Table(folder, replace(PRICES, max_deltas=max_deltas))
    table.replace(
        make_df(spark, item=["kept", "gone", "back", None], price=[1, 2, 3, 4])
    )
    table.upsert(
        make_df(spark, item=["gone", "back", None], price=[0, 0, 5]),
        delete_if=F.col("price") == 0,
    )
    table.upsert(make_df(spark, item=["back", "new"], price=[6, 7]))
    assert dict(collect_sorted_rows(table.read())) == {
        "kept": 1,
        None: 5,
        "back": 6,
        "new": 7,
    }
    assert collect_sorted_rows(
        table.read(["price"], keys=make_df(spark, item=["gone", "back"]))
    ) == [(6,)]
    assert len(folder.current()) <= max_deltas


@pytest.mark.parametrize(("max_deltas", "parts"), [(2, 1), (None, 3)])
def test_compaction_preserves_all_appended_rows(spark, folder, max_deltas, parts):
    table = Table(folder, replace(PRICES, key=(), max_deltas=max_deltas))
    for _ in range(3):
        assert collect_sorted_rows(
            table.append(make_df(spark, item=["a"], price=[1]))
        ) == [("a", 1)]
    assert (collect_sorted_rows(table.read()), len(folder.current())) == (
        [("a", 1)] * 3,
        parts,
    )


def test_upsert_does_not_overwrite_newer_rows(spark, folder):
    table = Table(folder, DATED_PRICES)
    table.replace(make_df(spark, item=["a", "b"], price=[1, 1], day=[5, 5]))
    table.upsert(make_df(spark, item=["a", "b"], price=[2, 2], day=[4, 6]))
    assert collect_sorted_rows(table.read(["item", "price"])) == [("a", 1), ("b", 2)]


def test_published_rows_can_be_read_by_name(spark, output_dir):
    for prices in ([1, 2], [3]):
        Lake(spark, output_dir, output_dir).publish(
            "reports/prices", make_df(spark, price=prices)
        )
    assert collect_sorted_rows(
        Lake(spark, output_dir, output_dir).published("reports/prices")
    ) == [(3,)]


def test_csv_round_trip_preserves_values(spark, output_dir):
    texts = [
        None,
        "",
        " ",
        "NA",
        "null",
        "\\N",
        '"',
        '""',
        'a,"b"\\',
        "#x",
        " x ",
        "a\r\nb\rc\n",
        "ž😀\xa0",
    ]
    texts.append("x" * 10**6)
    df = make_df(spark, text=texts, number=[0.1 + 0.2, None] * 7, again=texts)
    text_files.write_csv(df, output_dir)
    assert_results_equal(
        text_files.read_csv(
            spark, output_dir, "text string, number double, again string"
        ),
        df,
    )


def test_csv_can_be_read_by_other_tools(spark, output_dir):
    texts = ['say "x", y\\', "a\r\nb"]
    text_files.write_csv(make_df(spark, text=texts).coalesce(1), output_dir)
    with next(Path(output_dir).glob("*.csv")).open(
        newline="", encoding="utf-8"
    ) as file:
        assert [row["text"] for row in csv.DictReader(file)] == texts


def test_jsonl_export_preserves_bodies_and_loads_into_silver(
    spark, tmp_path, output_dir
):
    bodies = [
        detail(price, "Home", id=7, name="two\nlines \u2028ž") for price in (10, 20)
    ]
    responses = [
        make_response(
            1, 7, "productDetail", json.dumps(bodies[0], indent=2).replace("\n", "\r\n")
        ),
        make_response(2, 7, "productDetail", bodies[1]),
        make_response(3, 7, "productDetail", detail(30), http_status=500),
    ]
    bronze.bronze_jsonl_export(
        spark,
        write_tables(tmp_path / "raw", bronze_raw_responses=responses),
        output_dir,
    )
    (export_file,) = Path(output_dir).glob(
        "bronze_jsonl/*/endpoint=productDetail/part-*"
    )
    assert list(map(json.loads, export_file.read_bytes().splitlines())) == bodies

    # The last line is intentionally truncated.
    (tmp_path / "product_detail_lines.jsonl").write_bytes(
        export_file.read_bytes() + b'{"data": {"id": 7'
    )
    assert collect_sorted_rows(
        dumps.jsonl_silver_products(spark, str(tmp_path)).select("product_id", "price")
    ) == [(7, 20.0)]


def test_export_to_silver_is_compressed_and_sorted_by_timestamp(
    spark, tmp_path, output_dir
):
    bodies = [
        detail(price, "Home", id=7, spec="steel, 2 l, ž " * 1000) for price in range(30)
    ]
    responses = [
        make_response(30 - at, 7, "productDetail", body, at)
        for at, body in enumerate(bodies)
    ]
    source_dir = write_tables(tmp_path / "raw", bronze_raw_responses=responses[::-1])
    assert collect_sorted_rows(
        dumps.bronze_export_to_silver(spark, source_dir, output_dir).select(
            "product_id", "price"
        )
    ) == [(7, 29.0)]
    compressed = b"".join(
        part.read_bytes()
        for part in sorted(Path(output_dir).glob("bronze_jsonl/*/*/part-*"))
    )
    assert len(compressed) < len(json.dumps(bodies)) / 10
    assert list(map(json.loads, gzip.decompress(compressed).splitlines())) == bodies


def test_jsonl_sort_partitions_scale_with_data_size(
    cluster_like, output_dir, monkeypatch
):
    monkeypatch.setattr(text_files, "_SORTED_BYTES_PER_TASK", 1000)
    df = cluster_like.range(10_000, 16_000).selectExpr(
        "id", "string(id) AS body", "'a' AS kind"
    )
    text_files.write_json_lines(df, "body", "kind", output_dir, ["id"])
    parts = [
        part.read_text() for part in sorted(Path(output_dir).glob("kind=a/part-*"))
    ]
    assert max(map(len, parts)) < 2500
    assert list(map(int, "".join(parts).split())) == list(range(10_000, 16_000))


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get(scratch.CHECKPOINT_DIR, None)
        or spark.sparkContext.getCheckpointDir()
    )
    materialized_df = scratch.materialize(spark.range(3))
    assert collect_sorted_rows(materialized_df) == [(0,), (1,), (2,)]
    assert all(
        checkpoint_dir.removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR):
        scratch.create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=context), "test"
        )
