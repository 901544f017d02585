"""Summarize the crawler's HTTP attempt log and convert it to bronze rows.

A visit is the set of attempts for one URL in one crawl session. It requests the review statistics, the review
pages and finally the product detail, so it is complete once it has a productDetail attempt. The log has
at-least-once delivery and may contain duplicate rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflake.functions.identifiers import REQUEST_TOKENS, extract_request_token
from shelflake.functions.json_text import is_json
from shelflake.functions.text import strip_space
from shelflake.functions.times import batch_id
from shelflake.operators import url_queue
from shelflake.operators.joins import broadcast_if_small, lookup_join
from shelflake.sources.schemas import (
    PRODUCT_DETAIL,
    REVIEW_STATS,
    REVIEWS,
    REVIEWS_PER_PAGE,
    VISIT_KEY,
)

LANDED_COLUMNS = (
    "attempt_id",
    "commodity_id",
    "source_url",
    "endpoint",
    "request_params",
    "http_status",
    "raw_response",
    "scraped_at",
    "batch_id",
)

_IS_COMPLETE = f"some(endpoint = '{PRODUCT_DETAIL}') AS is_complete"


def session_tokens(sessions: DataFrame) -> DataFrame:
    """Return the batch id and request tokens of each crawl session."""
    tokens = (
        extract_request_token(F.col("home_html"), name).alias(name)
        for name in REQUEST_TOKENS
    )
    return sessions.select(
        "session_id", batch_id(F.col("started_at")).alias("batch_id"), *tokens
    )


def outcome_counts(attempts: DataFrame) -> DataFrame:
    """Count attempts by session, endpoint and outcome. Bodies are classified first to avoid shuffling them."""
    body = F.col("body")
    outcome = (
        F.when(F.isnull(body), "network_error")
        .when(body == "", "empty")
        .when(~is_json(body), "bad_json")
        .when(body == "null", "json_null")
        .when(F.expr("http_status IS DISTINCT FROM 200"), "http_error")
        .otherwise("ok")
    )
    return (
        attempts.withColumn("body", strip_space(body))
        .select(
            "attempt_id",
            "session_id",
            "endpoint",
            "attempt_no",
            outcome.alias("outcome"),
        )
        .distinct()
        .groupBy("session_id", "endpoint", "outcome")
        .agg(
            F.expr("count(*) AS attempt_count"),
            F.expr("count_if(attempt_no > 1) AS retry_count"),
        )
    )


def summarize_visits(attempts: DataFrame) -> DataFrame:
    """Return one row per visit with `started_at` and `is_complete`."""
    return attempts.groupBy(*VISIT_KEY).agg(
        F.min("fetched_at").alias("started_at"), F.expr(_IS_COMPLETE)
    )


def select_attempts_to_load(attempts: DataFrame, queue: DataFrame) -> DataFrame:
    """Select the complete visit from the earliest session for each ready URL in the queue.

    Returns one row per `attempt_id` in those visits, with the visit key, its start time as `scraped_at`, and the
    number of `copies` in the log. Sessions up to and including the last one loaded for a URL are skipped.
    Response bodies are not read.
    """
    ready_urls = url_queue.filter_ready(queue).selectExpr(
        "url AS source_url", "loaded_session_id"
    )
    # When the ready URLs fit in a broadcast, ineligible attempts are filtered out in the scan stage.
    pending = lookup_join(
        attempts, broadcast_if_small(ready_urls), ["source_url"], "inner"
    ).filter("loaded_session_id IS NULL OR session_id > loaded_session_id")
    earliest_visits = (
        summarize_visits(pending)
        .filter("is_complete")
        .groupBy("source_url")
        .agg(
            F.expr("min(session_id) AS session_id"),
            F.expr("min_by(started_at, session_id) AS scraped_at"),
        )
    )
    visit_attempts = lookup_join(pending, earliest_visits, VISIT_KEY, "inner")
    return visit_attempts.groupBy("attempt_id", *VISIT_KEY, "scraped_at").agg(
        F.expr("count(*) AS copies")
    )


def deduplicate_attempts(attempts: DataFrame) -> DataFrame:
    """Deduplicate attempts, shuffling only the few rows with `copies` > 1."""
    return attempts.filter("copies = 1").unionByName(
        attempts.filter("copies > 1").distinct()
    )


def build_bronze_rows(attempts: DataFrame, sessions: DataFrame) -> DataFrame:
    """Convert deduplicated attempts, each with an `id` and `scraped_at`, to bronze rows.

    A blank body or JSON null is stored as null and keeps its status. A malformed body counts as a failed
    request, so its status is also set to null. Review pages are retried, so those without valid JSON are dropped.
    """
    body = F.col("body")
    is_review_page = F.col("endpoint") == REVIEWS
    page_params = F.struct(
        F.lit(REVIEWS_PER_PAGE).alias("limit"),
        F.expr("coalesce(page_offset, 0) AS offset"),
    )
    tokens = F.struct(
        *(F.coalesce(name, F.lit("")).alias(name) for name in REQUEST_TOKENS)
    )
    request_params = (
        F.when(is_review_page, F.to_json(page_params))
        .when(F.col("endpoint") == REVIEW_STATS, F.to_json(tokens))
        .otherwise("{}")
    )
    # Review pages are parsed in the filter and other bodies in the projection, so each is parsed only once.
    is_valid = is_json(body)
    trimmed = attempts.withColumn("body", strip_space(body))
    validated = trimmed.filter(~is_review_page | is_valid).withColumn(
        "is_valid", is_review_page | is_valid
    )
    return lookup_join(validated, session_tokens(sessions), ["session_id"]).select(
        "id",
        "attempt_id",
        "session_id",
        "commodity_id",
        "source_url",
        "endpoint",
        request_params.alias("request_params"),
        F.expr("if(is_valid OR body = '', http_status, NULL) AS http_status"),
        F.expr("if(is_valid AND body != 'null', body, NULL) AS raw_response"),
        "scraped_at",
        "batch_id",
    )


def get_id_range(df: DataFrame, column: str = "attempt_id") -> tuple[int, int]:
    """Return the minimum and maximum id in `column`, or (0, 0) if `df` is empty."""
    return tuple(
        df.selectExpr(
            f"coalesce(min({column}), 0)", f"coalesce(max({column}), 0)"
        ).first()
    )


def exclude_stored_attempts(
    attempts: DataFrame, existing: DataFrame, id_range: tuple[int, int]
) -> DataFrame:
    """Return attempts not in `existing`. Filtering on their `id_range` lets Parquet skip files from other periods."""
    return attempts.join(
        existing.filter(F.col("attempt_id").between(*id_range)),
        "attempt_id",
        "left_anti",
    )


def visit_steps(attempts: DataFrame) -> DataFrame:
    """Return attempts without their bodies, setting `good_page_offset` for successfully fetched review pages."""
    is_valid_page = F.expr(f"endpoint = '{REVIEWS}' AND http_status = 200") & is_json(
        strip_space(F.col("body"))
    )
    good_page_offset = F.when(is_valid_page, F.col("page_offset")).alias(
        "good_page_offset"
    )
    return attempts.select(
        "attempt_id", *VISIT_KEY, "endpoint", good_page_offset, "fetched_at"
    )


def visit_progress(steps: DataFrame) -> DataFrame:
    """Aggregate `visit_steps` output into progress metrics per visit. Duplicate attempts are counted once."""
    return (
        steps.distinct()
        .groupBy(*VISIT_KEY)
        .agg(
            F.expr("count(*) AS attempt_count"),
            F.expr("count(DISTINCT good_page_offset) AS review_pages"),
            F.expr(_IS_COMPLETE),
            F.expr("min(fetched_at) AS started_at"),
            F.expr("max(fetched_at) AS ended_at"),
        )
    )
