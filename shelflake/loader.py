"""Load the crawl log into the bronze table."""

import logging
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflake.lake import Lake
from shelflake.operators import crawl_log, url_queue
from shelflake.operators.joins import MAX_BROADCAST_ROWS
from shelflake.operators.sequences import with_row_numbers
from shelflake.session import run_concurrently
from shelflake.sources.schemas import (
    BRONZE,
    CRAWL_SESSIONS,
    FETCH_ATTEMPTS,
    REVIEW_STATS,
    REVIEWS,
    URL_QUEUE,
)
from shelflake.sources.scratch import materialize

log = logging.getLogger(__name__)


class BronzeLoader:
    """Appends fetch attempts to bronze idempotently, so interrupted or repeated loads never create duplicates.

    Every bronze row stores its `attempt_id`, so the table itself tracks which attempts are already loaded.
    If `attempts` is omitted, the loader reads the lake's full crawl log.
    """

    def __init__(self, lake: Lake, attempts: DataFrame | None = None):
        self.lake = lake
        self.table = lake.table(BRONZE)
        self._given_attempts = attempts
        self._last_id: int | None = None

    @cached_property
    def attempts(self) -> DataFrame:
        """A snapshot of the crawl log taken on first access, so every step of a load reads the same files."""
        return (
            self.lake.source(FETCH_ATTEMPTS)
            if self._given_attempts is None
            else self._given_attempts
        )

    def load(self) -> DataFrame:
        """Append the visits for pending URLs in the queue, mark those URLs as processed, and return the new rows.

        Each of the two writes is atomic. If a load is interrupted between them, the next one selects the same
        visits, skips the attempts already stored, and only updates the queue.
        """
        selected_attempts = self.choose()
        if self.lake.is_stored(BRONZE, URL_QUEUE) and selected_attempts.isEmpty():
            log.info("No complete visit is waiting to be loaded.")
            return self.table.read().limit(0)
        appended_rows = self.append_chosen(selected_attempts)
        self._mark(selected_attempts)
        if log.isEnabledFor(logging.INFO):
            counts = (
                F.count_if(F.col("endpoint") == endpoint)
                for endpoint in (REVIEW_STATS, REVIEWS)
            )
            log.info(
                "Appended %d statistics responses and %d review pages.",
                *appended_rows.agg(*counts).first()
            )
        return appended_rows

    def choose(self) -> DataFrame:
        """Select the attempt ids of the visits to load for pending URLs in the queue."""
        return materialize(
            crawl_log.select_attempts_to_load(self.attempts, self.lake.queue())
        )

    def append_chosen(self, selected_attempts: DataFrame) -> DataFrame:
        """Append the attempts selected by `choose`."""
        return self._append(
            self.attempts,
            selected_attempts.select("attempt_id", "scraped_at", "copies"),
        )

    def append_all(self, attempts: DataFrame) -> DataFrame:
        """Append the given attempts, including those from incomplete visits, using `fetched_at` as `scraped_at`."""
        grouped_attempts = attempts.groupBy(
            "attempt_id", F.expr("fetched_at AS scraped_at")
        )
        return self._append(
            attempts, materialize(grouped_attempts.agg(F.expr("count(*) AS copies")))
        )

    def _append(self, attempts: DataFrame, selected_attempts: DataFrame) -> DataFrame:
        """Append the selected attempts, assigning ids above the current maximum in `attempt_id` order.

        Ids are assigned before joining the response bodies, so bodies are never sorted and are shuffled at most once.
        """
        id_range, last_id = run_concurrently(
            selected_attempts.sparkSession,
            lambda: crawl_log.get_id_range(selected_attempts),
            lambda: (
                self.lake.last_response_id() if self._last_id is None else self._last_id
            ),
        )
        new_attempts, row_count = with_row_numbers(
            crawl_log.exclude_stored_attempts(
                selected_attempts, self.table.read(), id_range
            ),
            "attempt_id",
            "id",
        )
        self._last_id = last_id + row_count
        id_mapping = new_attempts.withColumn("id", F.col("id") + last_id)
        attempts_in_range = attempts.filter(F.col("attempt_id").between(*id_range))
        joined = attempts_in_range.join(
            id_mapping.hint(
                "broadcast" if row_count <= MAX_BROADCAST_ROWS else "shuffle_hash"
            ),
            "attempt_id",
        )
        sessions = self.lake.source(CRAWL_SESSIONS)
        return self.table.append(
            crawl_log.build_bronze_rows(
                crawl_log.deduplicate_attempts(joined), sessions
            )
        )

    def _mark(self, selected_attempts: DataFrame) -> None:
        """Mark the visited URLs as processed. If the queue table exists, write only the affected rows."""
        queue = self.lake.table(URL_QUEUE)
        if queue.exists():
            visited_urls = queue.read(
                keys=selected_attempts.selectExpr("source_url AS url")
            )
            queue.append(url_queue.mark_processed(visited_urls, selected_attempts))
        else:
            queue.replace(
                url_queue.mark_processed(self.lake.queue(), selected_attempts)
            )
