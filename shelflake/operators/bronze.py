"""Bronze layer: validation, aggregation and compaction of raw API responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflake.functions.identifiers import page_offset
from shelflake.functions.json_text import is_json, parse_object
from shelflake.operators.sequences import with_consecutive_runs
from shelflake.sources.schemas import ENDPOINTS, PRODUCT_DETAIL, REVIEW_STATS


def is_usable() -> Column:
    """Return whether a bronze row has status 200 and a valid JSON body."""
    return (F.col("http_status") == 200) & is_json(F.col("raw_response"))


def with_verdict(bronze: DataFrame) -> DataFrame:
    """Add `verdict`: 'ok', or the first failed check that excludes the row from silver."""
    verdict = (
        F.when(~F.col("endpoint").isin(*ENDPOINTS), "unknown_endpoint")
        .when(F.isnull("http_status"), "no_status")
        .when(F.col("http_status") != 200, "bad_status")
        .when(F.isnull("raw_response"), "no_body")
        .when(~is_json(F.col("raw_response")), "bad_json")
        .otherwise("ok")
    )
    return bronze.withColumn("verdict", verdict)


def batch_summary(bronze: DataFrame) -> DataFrame:
    """Summarize the stored responses per crawl batch and endpoint."""
    return (
        bronze.withColumn("is_usable", is_usable())
        .groupBy("batch_id", "endpoint")
        .agg(
            F.expr("count(*) AS response_count"),
            F.expr("count_if(is_usable) AS usable_count"),
            F.expr("count_if(http_status IS NULL) AS no_status_count"),
            F.expr("count(DISTINCT commodity_id) AS product_count"),
            F.expr("min(scraped_at) AS first_scraped_at"),
            F.expr("max(scraped_at) AS last_scraped_at"),
        )
    )


def hourly_health(bronze: DataFrame) -> DataFrame:
    """Count responses, failures and throttled requests per endpoint and UTC hour. Supports streaming input."""
    return (
        bronze.groupBy(
            F.window("scraped_at", "1 hour")["start"].alias("hour_start"), "endpoint"
        )
        .agg(
            F.expr("count(*) AS response_count"),
            F.expr(
                "count_if(http_status IS DISTINCT FROM 200 OR raw_response IS NULL) AS failed_count"
            ),
            F.expr("count_if(http_status = 429) AS throttled_count"),
        )
        .withColumn("failure_rate", F.expr("failed_count / response_count"))
    )


def response_labels(bronze: DataFrame) -> DataFrame:
    """Extract the product name from each detail and statistics response, defaulting to '?'."""
    body = F.col("raw_response")
    name = F.when(
        F.col("endpoint") == REVIEW_STATS, parse_object(body, "name string")["name"]
    ).otherwise(parse_object(body, "data struct<name string>")["data"]["name"])
    return bronze.filter(F.col("endpoint").isin(PRODUCT_DETAIL, REVIEW_STATS)).select(
        F.expr("id AS response_id"),
        F.expr("commodity_id AS product_id"),
        "endpoint",
        F.coalesce(name, F.lit("?")).alias("label"),
    )


def compact_responses(bronze: DataFrame) -> DataFrame:
    """Keep the first row of each run of identical usable responses per request, with its count and time range.

    Consecutive duplicates are detected by SHA-256 digest. Bodies are joined back on their unique id with a
    shuffle hash join built on the runs, which avoids sorting them and prevents skew from hot products.
    """
    request_key = ("commodity_id", "endpoint", "page_offset")
    digests = bronze.filter(is_usable()).select(
        "id",
        "commodity_id",
        "endpoint",
        F.coalesce(page_offset(F.col("request_params")), F.lit(0)).alias("page_offset"),
        "scraped_at",
        F.unhex(F.sha2("raw_response", 256)).alias("digest"),
    )
    runs = (
        with_consecutive_runs(digests, request_key, ("scraped_at", "id"), ("digest",))
        .groupBy(*request_key, "run_no")
        .agg(
            F.expr("max(id) FILTER (WHERE starts_run) AS id"),
            F.expr("count(*) AS response_count"),
            F.expr("min(scraped_at) AS first_seen"),
            F.expr("max(scraped_at) AS last_seen"),
        )
    )
    run_starts = runs.drop("commodity_id", "endpoint", "run_no").hint("shuffle_hash")
    return bronze.filter("http_status = 200").join(run_starts, "id")
