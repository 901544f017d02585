"""Jobs that ingest the crawl log into bronze."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflake.lake import Lake
from shelflake.loader import BronzeLoader
from shelflake.operators import crawl_log, url_queue
from shelflake.sources.schemas import CRAWL_SESSIONS, FETCH_ATTEMPTS


def session_tokens(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive each crawl session's batch id and extract the request tokens from the home page it fetched.

    The batch id is the session's UTC start time, such as 20260501T093005Z. `ucik` and `pgrik` are the first
    matching tokens on the page, or '' if absent. Loads store all three with the session's responses.
    """
    return crawl_log.session_tokens(
        Lake(spark, source_dir, output_dir).source(CRAWL_SESSIONS)
    )


def fetch_outcomes(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count successful, empty, malformed and failed fetch attempts per crawl session and endpoint.

    `outcome` is the first match among 'network_error', 'empty', 'bad_json', 'json_null', 'http_error' and
    'ok'. Duplicate log entries for an attempt count once, and `retry_count` is the number of attempts that were
    retries. Use this to check whether a session is worth loading or was blocked by the shop.
    """
    return crawl_log.outcome_counts(
        Lake(spark, source_dir, output_dir).source(FETCH_ATTEMPTS)
    )


def bronze_ingest(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load complete visits from the crawl log into bronze, mark their URLs as processed and return the new rows.

    For each ready URL in the queue, the complete visit from the earliest session is appended to
    bronze_raw_responses, with its request parameters, batch id and one shared `scraped_at`. Failed detail and
    statistics requests are stored with a null body; review pages without valid JSON are dropped. Incomplete
    visits stay in the log and their URLs remain unprocessed.

    An interrupted load is safe to rerun: visits are never partially written or duplicated.
    """
    return (
        BronzeLoader(Lake(spark, source_dir, output_dir))
        .load()
        .select(*crawl_log.LANDED_COLUMNS)
    )


def bronze_ingest_restart(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    stop_at: float = 0.5
) -> DataFrame:
    """Simulate failure recovery: interrupt a bronze load, restart it and report what is stored for each URL.

    The first attempt appends roughly a `stop_at` fraction of the visits and stops before marking any URL as
    processed. The second recovers from the stored tables alone and produces the same result as `bronze_ingest`.

    Returns each URL that was ready at the start, with its `processed` flag, the session id and count of its
    bronze rows, and its number of incomplete visits.
    """
    lake = Lake(spark, source_dir, output_dir)
    ready_urls = url_queue.filter_ready(lake.queue()).select("url")
    partial_loader = BronzeLoader(lake)
    is_sampled = F.pmod(F.xxhash64("source_url"), F.lit(1000)) < stop_at * 1000
    partial_loader.append_chosen(partial_loader.choose().filter(is_sampled))

    BronzeLoader(Lake(spark, source_dir, lake.output_dir)).load()

    stored = partial_loader.table.read().groupBy(F.expr("source_url AS url"))
    incomplete = (
        crawl_log.summarize_visits(partial_loader.attempts)
        .filter("NOT is_complete")
        .groupBy(F.expr("source_url AS url"))
    )
    return (
        ready_urls.join(lake.queue().select("url", "processed"), "url")
        .join(
            stored.agg(
                F.expr("max(session_id) AS session_id"),
                F.expr("count(*) AS bronze_rows"),
            ),
            "url",
            "left",
        )
        .join(incomplete.agg(F.expr("count(*) AS incomplete_visits")), "url", "left")
        .fillna(0, ["bronze_rows", "incomplete_visits"])
    )
