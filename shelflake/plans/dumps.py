"""Jobs that build silver from JSON Lines dumps of response bodies instead of from bronze.

A dump is either a text file or directory `<name>.jsonl`, or a table `<name>.parquet` of numbered lines. If the
source has neither, the jobs fall back to the latest `bronze_jsonl_export` in the source or output directory.
"""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflake.lake import Lake
from shelflake.operators import dumps
from shelflake.plans.bronze import SORTED_MARKER, JSON_LINES_EXPORT, bronze_jsonl_export
from shelflake.session import run_concurrently
from shelflake.sources import filesystem, schemas, text_files
from shelflake.sources.tables import VersionedOutput

log = logging.getLogger(__name__)

_TABLES = {
    "products": (schemas.PRODUCT_DETAIL_LINES, schemas.PRODUCT_DETAIL, dumps.products),
    "review_stats": (
        schemas.REVIEW_STATS_LINES,
        schemas.REVIEW_STATS,
        dumps.review_stats,
    ),
    "reviews": (schemas.REVIEW_PAGE_LINES, schemas.REVIEWS, dumps.reviews),
}


def jsonl_silver_products(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the product table from the dump of detail responses, skipping malformed lines.

    Overwrites jsonl_silver_products, deduplicating on the id in the body and keeping the last line. The schema
    matches `silver_product`, except that two columns are renamed to `is_in_stock` and `availability_text`.
    """
    return _rebuild_table(Lake(spark, source_dir, output_dir), "products")[0]


def jsonl_silver_review_stats(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the review statistics from the dump of statistics responses, skipping malformed lines.

    Overwrites jsonl_silver_review_stats, keeping the last line per product. The schema matches
    `silver_review_stats`. The product id is parsed from the link in the body; lines without one are dropped.
    """
    return _rebuild_table(Lake(spark, source_dir, output_dir), "review_stats")[0]


def jsonl_silver_reviews(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the review table from the dump of review pages, skipping malformed lines.

    Overwrites jsonl_silver_reviews, deduplicating on author, date and product name and keeping the review from the
    last line that contains it. Whitespace in the text is collapsed, and pros and cons are joined with '; '. A
    review is kept even if its page has no product link.
    """
    return _rebuild_table(Lake(spark, source_dir, output_dir), "reviews")[0]


def jsonl_silver_run(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build all three tables from their dumps, and report lines read, lines rejected and rows written.

    The tables are built concurrently, with the same logic as their individual jobs. Lines that are not JSON
    objects are counted as rejected and never fail the run. Returns one row per table.
    """
    lake = Lake(spark, source_dir, output_dir)

    def build_and_report(name: str) -> DataFrame:
        _, row_count = _rebuild_table(lake, name)
        return dumps.line_counts(_read_dump_lines(lake, name)).select(
            F.lit(name).alias("table_name"),
            "*",
            F.lit(row_count).cast("bigint").alias("row_count"),
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(spark, *(partial(build_and_report, n) for n in _TABLES)),
    )


def bronze_export_to_silver(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export bronze as JSON Lines, build the three file-based tables from it, and summarize them by product.

    The export is gzipped and sorted by scrape time, so deduplication keeps the latest scrape. Returns one row per
    product id in the bodies, with flags for whether it has details and statistics, their key metrics, and its review
    and like counts. Reviews whose page has no product id are grouped into one row with a null id.
    """
    lake = Lake(spark, source_dir, output_dir)
    bronze_jsonl_export(
        spark, source_dir, lake.output_dir, in_order=True, compress=True
    )
    export = lake.folder(JSON_LINES_EXPORT).latest()
    build_tasks = (
        partial(_rebuild_table, lake, name, _read_exported_lines(spark, export, name))
        for name in _TABLES
    )
    return dumps.product_summary(
        *(stored for stored, _ in run_concurrently(spark, *build_tasks))
    )


def _read_dump_lines(lake: Lake, name: str) -> DataFrame:
    spec, *_ = _TABLES[name]
    if lake.has_source(spec):
        return lake.source(spec)
    text_path = f"{lake.source_dir}/{spec.name}.jsonl"
    if not filesystem.exists(lake.spark, text_path):
        for root in (lake.source_dir, lake.output_dir):
            if exports := VersionedOutput(
                lake.spark, f"{root}/{JSON_LINES_EXPORT}"
            ).current():
                return _read_exported_lines(lake.spark, exports[-1], name)
    return text_files.read_json_lines(lake.spark, text_path)


def _read_exported_lines(spark: SparkSession, export: str, name: str) -> DataFrame:
    _, endpoint, _ = _TABLES[name]
    if not filesystem.exists(spark, f"{export}/{SORTED_MARKER}"):
        log.warning(
            "%s was not exported in order, so a product's last line need not be its latest scrape.",
            export,
        )
    return text_files.read_json_lines(spark, f"{export}/endpoint={endpoint}")


def _rebuild_table(
    lake: Lake, name: str, lines: DataFrame | None = None
) -> tuple[DataFrame, int]:
    """Overwrite a table from `lines` (by default, its dump) and return the stored table and its row count."""
    *_, transform = _TABLES[name]
    stored = lake.publish(
        f"jsonl_silver_{name}",
        transform(_read_dump_lines(lake, name) if lines is None else lines),
    )
    row_count = stored.count()
    log.info("Wrote %d rows to jsonl_silver_%s.", row_count, name)
    return stored, row_count
