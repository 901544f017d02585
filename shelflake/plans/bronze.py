"""Jobs that validate, profile, export and compact the bronze table without modifying it.

A response is valid if it has status 200 and its body is well-formed JSON.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflake.lake import Lake
from shelflake.operators import audit, bronze, silver, sketches
from shelflake.sources import filesystem, text_files
from shelflake.sources.literals import create_literal_table
from shelflake.sources.schemas import ENDPOINTS

JSON_LINES_EXPORT = "bronze_jsonl"
SORTED_MARKER = "_IN_ORDER"


def bronze_validation(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split bronze into valid and quarantined rows, and return each row's validation result.

    `verdict` is 'ok' or the first match among 'unknown_endpoint', 'no_status', 'bad_status', 'no_body' and
    'bad_json'. All rows are written to bronze_validated in one pass: valid rows to the `destination=<endpoint>`
    partitions, and rejected rows, with their verdict, to `destination=quarantine`.
    """
    lake = Lake(spark, source_dir, output_dir)
    destination = F.expr("if(verdict = 'ok', endpoint, 'quarantine')")
    validated = bronze.with_verdict(lake.bronze()).withColumn(
        "destination", destination
    )
    stored = lake.folder("bronze_validated").write(
        validated, partition_by=["destination"]
    )
    return stored.selectExpr(
        "id AS response_id", "commodity_id AS product_id", "endpoint", "verdict"
    )


def bronze_jsonl_export(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    in_order: bool = False,
    compress: bool = False,
) -> DataFrame:
    """Export valid response bodies as JSON Lines partitioned by endpoint, and count lines and skipped rows.

    The export is for tools that cannot read the lake, and uses the input format of `jsonl_silver_run`.
    Overwrites bronze_jsonl, with one `endpoint=<name>` partition per endpoint. Returns one row per endpoint,
    with the line count of the written files and the number of bronze rows skipped.

    Lines have no timestamp, so a reader can identify a product's latest scrape only if `in_order` is set, which
    writes them oldest first at the cost of sorting all bodies. Uncompressed output is several times the size of
    bronze; `compress` writes gzip files instead.
    """
    lake = Lake(spark, source_dir, output_dir)
    responses = lake.bronze().filter(F.col("endpoint").isin(*ENDPOINTS))
    sort_columns = ("scraped_at", "id") if in_order else ()
    with lake.folder(JSON_LINES_EXPORT).commit() as export_dir:
        text_files.write_json_lines(
            responses,
            "raw_response",
            "endpoint",
            export_dir,
            sort_columns,
            keep=bronze.is_usable(),
            compress=compress,
        )
        for endpoint in ENDPOINTS:
            filesystem.make_folder(spark, f"{export_dir}/endpoint={endpoint}")
        if in_order:
            filesystem.touch(spark, f"{export_dir}/{SORTED_MARKER}")
    return (
        create_literal_table(
            spark, [(endpoint,) for endpoint in ENDPOINTS], "endpoint string"
        )
        .join(
            F.broadcast(text_files.count_json_lines(spark, export_dir, "endpoint")),
            "endpoint",
            "left",
        )
        .join(F.broadcast(responses.groupBy("endpoint").count()), "endpoint", "left")
        .fillna(0)
        .selectExpr("endpoint", "line_count", "count - line_count AS skipped_rows")
    )


def bronze_compaction(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a copy of bronze with consecutive duplicate responses collapsed, and return one row per run.

    Frequently scraped products mostly return the same response. For each product, endpoint and page, consecutive
    valid responses with identical bodies form a run. The first of each run is written to bronze_compact with its
    body, the run length and the first and last timestamps, so every change is preserved.
    """
    lake = Lake(spark, source_dir, output_dir)
    return lake.publish(
        "bronze_compact", bronze.compact_responses(lake.bronze())
    ).selectExpr(
        "id AS response_id",
        "commodity_id",
        "endpoint",
        "page_offset",
        "response_count",
        "first_seen",
        "last_seen",
    )


def batch_report(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize the responses, failures and products stored for each crawl session.

    Returns one row per batch id and endpoint, with counts of responses (pages, for reviews), valid responses,
    requests without a status and distinct products, plus the session's time range. Rows without a batch id
    are grouped as one session.
    """
    return bronze.batch_summary(Lake(spark, source_dir, output_dir).bronze())


def response_labels(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label each detail and statistics response with its product name, to make bronze easier to browse.

    Includes failed and duplicate responses. `label` is '?' if the body cannot be parsed or has no name.
    """
    return bronze.response_labels(Lake(spark, source_dir, output_dir).bronze())


def cast_failure_audit(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the values of each typed field that fail to cast and become null in silver.

    Silver silently nulls values such as "n/a" or "50+", and this audit exposes that data loss. Returns one row
    per endpoint and JSON field, with counts of missing, castable and uncastable values across all valid responses.
    """
    return audit.cast_failures(Lake(spark, source_dir, output_dir).bronze())


def product_key_mismatches(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List responses where the product id in the body is missing or differs from the requested id.

    Tables built from bronze are keyed on the requested id, while tables built from dumps use the id in the body,
    so they disagree on these responses. `problem` is 'missing' or 'different'.
    """
    return audit.key_mismatches(Lake(spark, source_dir, output_dir).bronze())


def bronze_schema_drift(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report when each field and JSON type was first and last seen, to detect schema drift in the shop's API.

    Covers every top-level key of a valid body and every key in its `data` object, whether or not silver reads it.
    Returns one row per endpoint, field and type, with the body count and the first and last timestamps. A quoted
    number counts as a string.
    """
    return audit.schema_drift(Lake(spark, source_dir, output_dir).bronze())


def review_page_gaps(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the review pages that the crawler still has to fetch.

    A product needs its first page, plus one for every additional 100 reviews reported by its latest valid page.
    Returns each expected `page_offset` that has no valid stored response, with the reported `review_total`.
    """
    return audit.missing_review_pages(Lake(spark, source_dir, output_dir).bronze())


def approx_crawl_coverage(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the daily, trailing-week and cumulative counts of distinct products scraped.

    Returns one row per UTC day with valid detail responses. `response_count` is exact; the three product counts
    come from HyperLogLog sketches and are typically within 1%.
    """
    return sketches.crawl_coverage(
        silver.parse_product_scrapes(Lake(spark, source_dir, output_dir).bronze(), ())
    )
