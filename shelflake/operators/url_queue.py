"""The crawl queue: one row per known URL, with its product ID and processing status."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflake.functions.identifiers import product_id_from_url
from shelflake.operators.bronze import is_usable
from shelflake.operators.joins import lookup_join
from shelflake.operators.ranking import get_top_n
from shelflake.sources.schemas import PRODUCT_DETAIL, REVIEW_STATS, REVIEWS

MISSING_ENDPOINT_FLAGS = {
    "lacks_detail": PRODUCT_DETAIL,
    "lacks_stats": REVIEW_STATS,
    "lacks_reviews": REVIEWS,
}

_READY_CONDITION = "processed = false AND commodity_id IS NOT NULL"


def filter_ready(queue: DataFrame) -> DataFrame:
    """Return the entries that are ready to crawl: unprocessed and with a product ID."""
    return queue.filter(_READY_CONDITION)


def get_oldest_entries(queue: DataFrame, n: int) -> DataFrame:
    """Return the `n` oldest entries, ranked in `place`. A batch shares one timestamp, so `url` breaks ties."""
    return get_top_n(queue, (F.asc_nulls_last("created_at"), F.asc("url")), n)


def fill_missing_ids(queue: DataFrame) -> DataFrame:
    """Backfill missing product IDs from URLs, adding the column if needed, and flag them with `was_filled`."""
    if "commodity_id" not in queue.columns:
        queue = queue.withColumn("commodity_id", F.lit(None).cast("bigint"))
    resolved_id = F.coalesce("commodity_id", product_id_from_url(F.col("url")))
    was_filled = F.isnull("commodity_id") & F.isnotnull(resolved_id)
    return queue.withColumns({"commodity_id": resolved_id, "was_filled": was_filled})


def build_new_entries(
    urls: DataFrame, queue: DataFrame, queued_at: datetime
) -> DataFrame:
    """Build a queue entry for each distinct `url` that is not already queued."""
    queued_at_utc = queued_at.astimezone(timezone.utc).replace(tzinfo=None)
    new_urls = urls.select("url").distinct().join(queue, "url", "left_anti")
    return new_urls.select(
        "url",
        F.lit(False).alias("processed"),
        F.lit(queued_at_utc.isoformat()).cast("timestamp_ntz").alias("created_at"),
        product_id_from_url(F.col("url")).alias("commodity_id"),
        F.lit(None).cast("bigint").alias("loaded_session_id"),
    )


def mark_processed(queue: DataFrame, visits: DataFrame) -> DataFrame:
    """Set `processed` for every `source_url` in `visits`, and flag changed rows with `was_marked`.

    Each URL stores its highest `session_id` as a high-water mark, so the same visit cannot mark it as
    processed again after it has been requeued.
    """
    visited = visits.groupBy(F.expr("source_url AS url")).agg(
        F.max("session_id").alias("session_id"), F.lit(True).alias("visited")
    )
    has_new_visit = "visited IS TRUE AND (session_id <= loaded_session_id) IS NOT TRUE"
    updates = {
        "processed": F.expr(f"processed OR ({has_new_visit})"),
        "loaded_session_id": F.greatest("loaded_session_id", "session_id"),
        "was_marked": F.expr(f"processed IS NOT TRUE AND {has_new_visit}"),
    }
    return (
        queue.join(visited, "url", "left")
        .withColumns(updates)
        .drop("visited", "session_id")
    )


def requeue_failed(queue: DataFrame, bronze: DataFrame) -> DataFrame:
    """Reset `processed` and set `was_reopened` if at least one endpoint has no usable response for the product."""
    missing_flags = (
        F.every(F.col("endpoint") != endpoint).alias(name)
        for name, endpoint in MISSING_ENDPOINT_FLAGS.items()
    )
    coverage = bronze.filter(is_usable()).groupBy("commodity_id").agg(*missing_flags)
    should_requeue = f"processed IS TRUE AND commodity_id IS NOT NULL AND ({' OR '.join(MISSING_ENDPOINT_FLAGS)})"
    return (
        lookup_join(queue, coverage, ["commodity_id"])
        .fillna(True, list(MISSING_ENDPOINT_FLAGS))
        .withColumn("was_reopened", F.expr(should_requeue))
        .withColumn("processed", F.expr("processed AND NOT was_reopened"))
    )


def summarize_progress(queue: DataFrame) -> DataFrame:
    """Summarize URL processing status by enqueue date."""
    return queue.groupBy(F.to_date("created_at").alias("queued_on")).agg(
        F.expr("count(*) AS url_count"),
        F.expr("count_if(processed) AS processed_count"),
        F.expr(f"count_if({_READY_CONDITION}) AS ready_count"),
        F.expr("count_if(NOT processed AND commodity_id IS NULL) AS blocked_count"),
        F.expr("count_if(processed IS NULL) AS unknown_count"),
        F.expr("count_if(commodity_id IS NULL) AS missing_id_count"),
        F.expr("count(DISTINCT commodity_id) AS product_count"),
    )
