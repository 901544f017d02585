"""Jobs that discover URLs in sitemaps and maintain the crawl queue."""

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflake.lake import Lake
from shelflake.operators import sitemaps, url_queue
from shelflake.session import run_concurrently
from shelflake.sources.schemas import PRODUCT_DETAIL, SITEMAP_DOCUMENTS, URL_QUEUE
from shelflake.sources.scratch import materialize

log = logging.getLogger(__name__)


def sitemap_locs(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the URLs from every sitemap, including sitemaps with malformed XML.

    Returns one row per URL, numbered within its document, with the document's `kind`: 'urlset' for pages or
    'sitemapindex' for child sitemaps. URLs are trimmed and XML-unescaped. A truncated download still yields
    its complete URLs, and a document that is not a sitemap yields none.
    """
    return sitemaps.explode_locs(
        Lake(spark, source_dir, output_dir).source(SITEMAP_DOCUMENTS)
    )


def sitemap_expand(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Expand the root sitemaps by one level and return the URLs to enqueue.

    A root sitemap whose first URL ends in '.xml' is replaced by the contents of its child sitemaps; any other
    root lists pages directly. Returns each distinct `url` with `times_listed`.
    """
    return sitemaps.expand_one_level(
        Lake(spark, source_dir, output_dir).source(SITEMAP_DOCUMENTS)
    )


def sitemap_full_depth(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Expand the root sitemaps recursively, to reveal pages that a one-level expansion misses.

    Indexes are followed until nothing new is found, so cycles are safe. Returns each page's `url`, the minimum
    `depth` at which it is listed (0 in a root sitemap) and the number of reachable sitemaps that list it.
    """
    return sitemaps.expand_recursively(
        Lake(spark, source_dir, output_dir).source(SITEMAP_DOCUMENTS)
    )


def sitemap_health(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report which sitemaps need to be refetched so that their pages are not missing from the queue.

    Returns one row per sitemap that was fetched or is referenced by an index. `status` is 'ok', 'cut_off',
    'foreign' (an error page or other document), 'empty' or 'not_fetched'. `loc_count` is the number of URLs
    parsed, and `index_count` is the number of indexes that reference the sitemap.
    """
    return sitemaps.check_health(
        Lake(spark, source_dir, output_dir).source(SITEMAP_DOCUMENTS)
    )


def collect_urls(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enqueue newly discovered URLs and backfill missing product ids.

    URLs are discovered as in `sitemap_expand`. New URLs are inserted into url_queue as unprocessed, with the
    run's timestamp. Existing rows keep their flag and timestamp, so the job is idempotent. The queue is created
    if it does not exist.

    Returns the full queue, with `is_new` set on the rows inserted by this run.
    """
    lake = Lake(spark, source_dir, output_dir)
    table = lake.table(URL_QUEUE)
    existing, discovered = run_concurrently(
        spark,
        lambda: table.replace(url_queue.fill_missing_ids(lake.queue())),
        lambda: materialize(sitemaps.expand_one_level(lake.source(SITEMAP_DOCUMENTS))),
    )
    inserted = table.append(
        url_queue.build_new_entries(discovered, existing, datetime.now(timezone.utc))
    )
    queue = existing.withColumn("is_new", F.lit(False)).unionByName(
        inserted.withColumn("is_new", F.lit(True))
    )
    counts = queue.selectExpr(
        "count_if(is_new)", "count_if(commodity_id IS NULL)"
    ).first()
    log.info(
        "Discovered %d addresses and inserted %d; %d still lack an id.",
        discovered.count(),
        *counts,
    )
    return queue.select("url", "processed", "commodity_id", "is_new")


def queue_fill_ids(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill missing product ids in the queue by parsing them from the URLs.

    The crawler can only visit a URL with a known product id. The id is extracted from '-d<digits>.htm', falling
    back to 'dq=<digits>'; existing ids are preserved. Writes url_queue, adding the column if an older queue
    lacks it, and returns all rows with `was_filled`.
    """
    lake = Lake(spark, source_dir, output_dir)
    backfilled = lake.table(URL_QUEUE).replace(
        url_queue.fill_missing_ids(lake.queue()), notes=["was_filled"]
    )
    log.info(
        "%d queued addresses still lack an id.",
        backfilled.filter("commodity_id IS NULL").count(),
    )
    return backfilled.drop("loaded_session_id")


def queue_next_batch(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    size: int = 20_000,
) -> DataFrame:
    """Select the oldest unprocessed URLs with a product id for the next crawl session.

    Returns up to `size` URLs, with their queue position as `place`. Ties on the enqueue timestamp are broken by
    URL, and null timestamps sort last. The queue is not modified.
    """
    ready = url_queue.filter_ready(Lake(spark, source_dir, output_dir).queue())
    return url_queue.get_oldest_entries(ready, size).select(
        "url", "commodity_id", "place"
    )


def queue_oldest_unprocessed(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    size: int = 50,
) -> DataFrame:
    """List the oldest unprocessed URLs in the queue, with or without a product id.

    A URL that stays on this list across runs is stuck, usually because no id can be parsed from it.
    Returns up to `size` rows, with their rank as `place`.
    """
    unprocessed = (
        Lake(spark, source_dir, output_dir).queue().filter("processed = false")
    )
    return url_queue.get_oldest_entries(unprocessed, size).select(
        "url", "created_at", "place"
    )


def queue_mark_processed(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Mark URLs as processed if their visit is in bronze, whether or not its requests succeeded.

    This reconciles a queue that lags behind bronze. A visit ends with its productDetail request, so any such
    row counts. Writes url_queue and returns all rows, with `was_marked` set where the flag changed.

    A URL requeued by `queue_retry_failed` stays unprocessed if its failed visit was loaded from the crawl log.
    Rows in a source bronze table have no crawl session, so this job marks their URLs as processed again. Run it
    before `queue_retry_failed`, not between that job and the crawl.
    """
    lake = Lake(spark, source_dir, output_dir)
    visits = lake.bronze().filter(F.col("endpoint") == PRODUCT_DETAIL)
    marked = lake.table(URL_QUEUE).replace(
        url_queue.mark_processed(lake.queue(), visits), notes=["was_marked"]
    )
    return marked.drop("loaded_session_id")


def queue_retry_failed(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Requeue and return processed URLs whose product is still missing a valid response.

    A visit is marked processed even if its requests failed, so these products would otherwise never be retried.
    A valid response from any of the product's URLs counts. Writes url_queue and returns the requeued URLs, with
    a flag for each missing endpoint.
    """
    lake = Lake(spark, source_dir, output_dir)
    updated_queue = url_queue.requeue_failed(lake.queue(), lake.bronze())
    stored = lake.table(URL_QUEUE).replace(
        updated_queue, notes=["was_reopened", *url_queue.MISSING_ENDPOINT_FLAGS]
    )
    return stored.filter("was_reopened").select(
        "url", "commodity_id", *url_queue.MISSING_ENDPOINT_FLAGS
    )


def queue_progress(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count processed, ready and blocked URLs by enqueue date.

    Unprocessed URLs are ready if they have a product id and blocked otherwise. URLs with a null `processed` flag
    are counted as unknown. `product_count` is the number of distinct products among that day's URLs.
    """
    return url_queue.summarize_progress(Lake(spark, source_dir, output_dir).queue())
