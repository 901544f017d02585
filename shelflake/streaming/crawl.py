"""Streaming jobs that track the crawler's sitemaps, fetch attempts and request health."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflake.lake import Lake
from shelflake.loader import BronzeLoader
from shelflake.operators import bronze, crawl_log, sitemaps, url_queue
from shelflake.sources.schemas import (
    CRAWL_HEALTH,
    FETCH_ATTEMPTS,
    SITEMAP_DOCUMENTS,
    URL_QUEUE,
    VISIT_KEY,
    VISIT_STEPS,
    VISITS,
)
from shelflake.sources.scratch import materialize
from shelflake.streaming.runner import (
    process_available,
    read_bronze_stream,
    read_stream,
)


def stream_queue_upsert(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enqueue the page URLs of each sitemap as it arrives.

    Every urlset document is processed, even if unreachable from an entry sitemap. URLs missing from url_queue
    are appended as unprocessed, with the product id parsed from the URL; existing rows are never updated.
    Returns the full queue, with `is_new` flagging the URLs that were not in the source queue.
    """
    lake = Lake(spark, source_dir, output_dir)
    queue = lake.stored_queue()

    def enqueue_new_urls(batch_df: DataFrame) -> None:
        urls_df = materialize(batch_df.distinct())
        queue.append(
            url_queue.build_new_entries(
                urls_df, queue.read(("url",), keys=urls_df), datetime.now(timezone.utc)
            )
        )

    process_available(
        lake,
        "stream_queue_upsert",
        sitemaps.extract_page_urls(read_stream(lake, SITEMAP_DOCUMENTS)),
        enqueue_new_urls,
    )
    source_urls_df = lake.source_or_empty(URL_QUEUE).select(
        "url", F.lit(False).alias("is_new")
    )
    return (
        queue.read(("url", "processed", "commodity_id"))
        .join(source_urls_df, "url", "left")
        .fillna(True, "is_new")
    )


def stream_bronze_landing(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append each logged response to bronze exactly once, without waiting for its visit to end.

    Rows are built as in `bronze_ingest`, but the queue is neither read nor updated, and `scraped_at` is each
    attempt's own timestamp. Returns all rows that have been appended to bronze_raw_responses.
    """
    lake = Lake(spark, source_dir, output_dir)
    loader = BronzeLoader(lake)
    process_available(
        lake,
        "stream_bronze_landing",
        read_stream(lake, FETCH_ATTEMPTS),
        loader.append_all,
    )
    return loader.table.read(crawl_log.LANDED_COLUMNS)


def stream_visit_completion(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table that tracks which visits completed and which were interrupted.

    The visits table has one row per session and URL, with its attempt count, valid review page count, start and
    end times, and whether it reached the final productDetail request.

    Past attempts are stored without their bodies in a table, because streaming state would grow without
    bound. Each micro-batch recomputes only the affected visits.
    """
    lake = Lake(spark, source_dir, output_dir)
    steps = lake.table(VISIT_STEPS)
    visits = lake.table(VISITS)

    def upsert_visits(batch_df: DataFrame) -> None:
        affected_keys_df = steps.append(batch_df).select(*VISIT_KEY)
        visits.upsert(crawl_log.visit_progress(steps.read(keys=affected_keys_df)))

    process_available(
        lake,
        "stream_visit_completion",
        crawl_log.visit_steps(read_stream(lake, FETCH_ATTEMPTS)),
        upsert_visits,
    )
    return visits.read()


def stream_crawl_health(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain hourly failure rates per endpoint to detect throttling by the shop early.

    Both the crawl_health table and the streaming state have one row per endpoint and UTC hour. A request counts
    as failed unless it has status 200 and a body, and as throttled if its status is 429.
    """
    lake = Lake(spark, source_dir, output_dir)
    health = lake.table(CRAWL_HEALTH)
    process_available(
        lake,
        "stream_crawl_health",
        bronze.hourly_health(read_bronze_stream(lake)),
        health.upsert,
        "update",
    )
    return health.read()
