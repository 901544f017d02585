"""Test helpers for building small raw tables, simulating job crashes and comparing results."""

import itertools
import json
import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflake import expected_sql
from shelflake.sources import schemas
from shelflake.sources.tables import VersionedOutput

RAW_TABLES = {
    spec.name: spec
    for spec in (
        schemas.SITEMAP_DOCUMENTS,
        schemas.URL_QUEUE,
        schemas.CRAWL_SESSIONS,
        schemas.FETCH_ATTEMPTS,
        schemas.BRONZE,
        schemas.PRODUCT_DETAIL_LINES,
        schemas.REVIEW_STATS_LINES,
        schemas.REVIEW_PAGE_LINES,
    )
}

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}


def day(offset: float) -> datetime:
    """Return the UTC timestamp `offset` days after the start of 2026."""
    return datetime(2026, 1, 1, tzinfo=timezone.utc) + timedelta(days=offset)


def make_response(
    response_id: int, product_id: int, endpoint: str, body, at: float = 0, **columns
) -> dict:
    """Build a bronze row, serializing `body` as JSON unless it is a string or None."""
    return {
        "id": response_id,
        "commodity_id": product_id,
        "source_url": f"https://shop.example/item-d{product_id}.htm",
        "endpoint": endpoint,
        "request_params": "{}",
        "http_status": 200,
        "raw_response": (
            body
            if body is None or isinstance(body, str)
            else json.dumps(body, ensure_ascii=False)
        ),
        "scraped_at": day(at),
        **columns,
    }


def detail(price, *path: str, **fields) -> dict:
    """Build a productDetail response body."""
    return {
        "data": {
            "gaPrice": price,
            "breadcrumb": [{"category": {"name": name}} for name in path],
            **fields,
        }
    }


def review(author: str | None, rating=5, text: str | None = "", **fields) -> dict:
    """Build a single entry for a page of reviews."""
    defaults = {"reviewDate": "2025-01-01T00:00:00Z", "commodityName": "Kettle"}
    return {"name": author, "rating": rating, "description": text, **defaults, **fields}


def make_queue_row(
    url: str, processed: bool | None = False, commodity_id: int | None = 1
) -> dict:
    """Build a URL queue row."""
    return {
        "url": url,
        "processed": processed,
        "created_at": datetime(2026, 1, 1),
        "commodity_id": commodity_id,
    }


def sitemap(url: str, root: str, *locs: str, is_entry: bool = False) -> dict:
    """Build a row for a fetched sitemap document."""
    child = "url" if root == "urlset" else "sitemap"
    entries = "".join(f"<{child}><loc>{loc}</loc></{child}>" for loc in locs)
    return {
        "sitemap_url": url,
        "is_entry": is_entry,
        "fetched_at": day(0),
        "content": f"<{root}>{entries}</{root}>",
    }


def make_attempt(
    attempt_id: int,
    session_id: int,
    url: str,
    endpoint: str,
    body: str | None = "{}",
    **columns,
) -> dict:
    """Build a fetch attempt row for the crawler log."""
    return {
        "attempt_id": attempt_id,
        "session_id": session_id,
        "source_url": url,
        "commodity_id": 1,
        "endpoint": endpoint,
        "attempt_no": 1,
        "http_status": 200,
        "body": body,
        "fetched_at": day(120),
        **columns,
    }


def write_parquet_file(path: Path, table_name: str, rows: list[dict]) -> None:
    schema = pa.schema(
        {
            name: _ARROW_TYPES[dtype]
            for name, dtype in RAW_TABLES[table_name].fields.items()
        }
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(source_dir: Path, **tables: list[dict]) -> str:
    """Write all raw tables to `source_dir`. Tables that are not provided are written empty."""
    for name in RAW_TABLES:
        write_parquet_file(source_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(source_dir)


def append_source_file(source_dir: Path, table_name: str, rows: list[dict]) -> None:
    """Append one Parquet file to a raw table stored as a directory."""
    table_dir = source_dir / f"{table_name}.parquet"
    write_parquet_file(
        table_dir / f"{len(list(table_dir.glob('*')))}.parquet", table_name, rows
    )


def make_df(spark: SparkSession, **columns: list) -> DataFrame:
    """Create a small DataFrame from column lists, using Arrow to avoid starting a Python worker."""
    return spark.createDataFrame(pa.table(columns))


def evaluate(
    spark: SparkSession, column_fn: Callable[[Column], Column], values: list
) -> list:
    """Apply a column function to `values` and return the results in input order."""
    return (
        make_df(spark, value=values)
        .select(column_fn(F.col("value")))
        .toArrow()
        .column(0)
        .to_pylist()
    )


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the entire application."""


@contextmanager
def stopping_at(
    output: str, write_no: int = 1, committed: bool = False
) -> Iterator[None]:
    """Simulate a crash just before or after a write to `output` commits, and assert that the enclosed job fails."""
    original_commit = VersionedOutput.commit
    write_counter = itertools.count(1)

    @contextmanager
    def commit_with_crash(self: VersionedOutput, *args) -> Iterator[str]:
        with original_commit(self, *args) as version_dir:
            yield version_dir
        if (
            self.path.endswith(f"/{output}")
            and "/landing/" not in self.path
            and next(write_counter) == write_no
        ):
            if not committed:
                Path(version_dir, "_SUCCESS").unlink()
            raise SimulatedCrash("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(VersionedOutput, "commit", commit_with_crash)
        yield


def run_reference_query(name: str, source_dir: str) -> pa.Table:
    """Run one of the library's DuckDB reference queries on the tables in `source_dir`."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(source_dir).glob("*.parquet"):
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(path.stem)
        return connection.sql(expected_sql.build_statement(name)).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as sorted tuples. Floats are compared last so that rounding errors do not affect the order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted((tuple(row.values()) for row in table.to_pylist()), key=_sort_key)


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats with a tolerance."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _sort_key(row: tuple) -> tuple:
    key_parts = [
        (value is None, value if isinstance(value, (int, str)) else str(value))
        for value in row
    ]
    float_mask = [isinstance(value, float) for value in row]
    return (
        [
            (False, "") if is_float else part
            for part, is_float in zip(key_parts, float_mask)
        ],
        [value for value, is_float in zip(row, float_mask) if is_float],
    )


def _is_close(got, want) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9)
    return got == want
