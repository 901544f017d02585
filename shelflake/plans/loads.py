"""Jobs that run full or incremental loads across multiple layers.

`crawl_to_gold` is the job to schedule; it tracks its own checkpoint. The jobs with a `since` option process
a chosen time range: their increment is the bronze rows scraped at or after that cutoff. Reprocessing a row
is idempotent, so set the cutoff early enough to cover late-arriving responses. If the target table does not
exist yet, they first bootstrap it from the rows before the cutoff. Each increment's changes are recorded
under `receipts/`, so a rerun with the same increment returns the same result.
"""

import re
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflake import refresh
from shelflake.functions.times import utc_timestamp_literal
from shelflake.lake import Lake
from shelflake.loader import BronzeLoader
from shelflake.operators import silver
from shelflake.operators.joins import lookup_join
from shelflake.sources import filesystem
from shelflake.sources.schemas import (
    BRONZE,
    CRAWL_SESSIONS,
    FETCH_ATTEMPTS,
    GOLD_PRICE_FEATURES,
    SILVER_PRODUCT,
    SILVER_REVIEW,
    SILVER_REVIEW_STATS,
    TableSpec,
)

DEFAULT_SINCE = "2026-04-01"


def medallion_full_refresh(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild silver and the feature table from all of bronze, and report the resulting row counts.

    Use this after changing the response parsing logic. Overwrites silver_product, silver_review_stats and
    silver_review, then rebuilds gold_ml_price_features from the written tables. Returns one row per table, with
    its row count and distinct product count.
    """
    lake = Lake(spark, source_dir, output_dir)
    refresh.rebuild_all(lake, lake.bronze())
    table_counts = (
        lake.table(spec)
        .read()
        .selectExpr(
            f"'{spec.name}' AS table_name",
            "count(*) AS row_count",
            "count(DISTINCT product_id) AS product_count",
        )
        for spec in refresh.LAYER_TABLES
    )
    return reduce(DataFrame.unionByName, table_counts)


def crawl_to_gold(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the scheduled load: ingest the crawl log into bronze, then refresh silver and the feature table.

    The first run builds the three silver tables and gold_ml_price_features from all of bronze. Later runs process
    only new responses, so their cost scales with the size of the day's crawl. A run interrupted at any point is
    safe to rerun.

    Returns the feature table, with `is_fresh` set where a product's detail response came from the crawl log
    rather than from the source bronze table.
    """
    lake = Lake(spark, source_dir, output_dir)
    BronzeLoader(lake).load()
    refresh.refresh_incrementally(lake)
    first_appended_id = lake.table(BRONZE).read().agg(F.min("id")).scalar()
    is_fresh = F.coalesce(
        F.col("response_id") >= first_appended_id, F.lit(False)
    ).alias("is_fresh")
    freshness = (
        lake.table(SILVER_PRODUCT)
        .read(("product_id", "response_id"))
        .select("product_id", is_fresh)
    )
    return lake.table(GOLD_PRICE_FEATURES).read().join(freshness, "product_id")


def crawl_to_gold_next_day(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    day_start: str = "2026-05-09 20:00",
) -> DataFrame:
    """Incrementally load the crawl sessions from `day_start` onward, and report the change to each product.

    Earlier sessions are loaded first, unless this job has already done so. The incremental load then uses only
    the stored tables and that day's log. It writes only the new responses and the affected queue, silver and
    gold rows. The job is safe to interrupt and rerun.

    Returns the feature table. `load_no` is the load (1 or 2) that ingested a product's detail response, or 0 for
    neither. `change_type` is 'insert', 'update' or 'kept', relative to the table after the first load.
    """
    lake = Lake(spark, source_dir, output_dir)
    attempts = lake.source(FETCH_ATTEMPTS)
    prior_sessions = (
        lake.source(CRAWL_SESSIONS)
        .filter(F.col("started_at") < utc_timestamp_literal(day_start))
        .select("session_id")
    )
    change_log_name = f"receipts/day-from-{re.sub('[^0-9]+', '-', day_start)}"
    if not filesystem.exists(spark, lake.folder(change_log_name).path):
        BronzeLoader(
            lake, attempts.join(prior_sessions, "session_id", "left_semi")
        ).load()
        refresh.refresh_incrementally(lake)
        filesystem.make_folder(spark, lake.folder(change_log_name).path)
    BronzeLoader(lake, attempts.join(prior_sessions, "session_id", "left_anti")).load()
    refresh.refresh_incrementally(lake, change_log_name)

    response_loads = (
        lake.table(BRONZE)
        .read(("id", "session_id"))
        .join(prior_sessions.withColumn("load_no", F.lit(1)), "session_id", "left")
        .selectExpr("id AS response_id", "coalesce(load_no, 2) AS load_no")
    )
    product_loads = (
        lake.table(SILVER_PRODUCT)
        .read(("product_id", "response_id"))
        .join(response_loads, "response_id")
    )
    features = (
        lake.table(GOLD_PRICE_FEATURES)
        .read()
        .join(product_loads.drop("response_id"), "product_id", "left")
    )
    if not lake.folder(change_log_name).current():
        return features.fillna(0, "load_no").withColumn("change_type", F.lit("kept"))
    changes = lake.published(change_log_name).select("product_id", "change_type")
    return features.join(changes, "product_id", "left").fillna(
        {"load_no": 0, "change_type": "kept"}
    )


def silver_product_merge(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    since: str = DEFAULT_SINCE,
) -> DataFrame:
    """Upsert recent detail responses into the product table, and report the merge action for each product.

    A newer valid response overwrites all columns of its product in silver_product; older or failed responses are
    ignored. Returns the full table, with `merge_action` 'inserted', 'updated' (scraped again) or 'kept'.
    """
    return _merge_increment(
        Lake(spark, source_dir, output_dir), SILVER_PRODUCT, silver.products, since
    )


def silver_review_merge(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    since: str = DEFAULT_SINCE,
) -> DataFrame:
    """Upsert recent review pages into the review table, and report the merge action for each review.

    New reviews are inserted into silver_review and existing ones are updated to their latest state. Reviews
    missing from newer pages are retained. Returns the full table, with `merge_action` 'inserted', 'updated'
    (seen again) or 'kept'.
    """
    return _merge_increment(
        Lake(spark, source_dir, output_dir), SILVER_REVIEW, silver.reviews, since
    )


def gold_incremental_refresh(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    since: str = DEFAULT_SINCE,
) -> DataFrame:
    """Apply recent responses to the feature table, and return the inserted, updated and deleted rows.

    Updates silver products and statistics first, then refreshes only the affected products in
    gold_ml_price_features. A product that no longer has a price or section is deleted. Returns a change feed for
    downstream systems: one row per change, with `change_type` and the new values, or the old values for a delete.
    """
    lake = Lake(spark, source_dir, output_dir)
    base, increment = _split_by_cutoff(lake.bronze(), since)
    if not lake.is_stored(SILVER_PRODUCT, SILVER_REVIEW_STATS, GOLD_PRICE_FEATURES):
        refresh.rebuild_features(lake, base)
    change_log_name = _idempotency_key(GOLD_PRICE_FEATURES, increment)
    refresh.upsert_features(lake, increment, change_log_name)
    return lake.published(change_log_name)


def _merge_increment(
    lake: Lake, spec: TableSpec, transform: Callable[[DataFrame], DataFrame], since: str
) -> DataFrame:
    base, increment = _split_by_cutoff(lake.bronze(), since)
    table = lake.table(spec)
    existing = table.read() if table.exists() else table.replace(transform(base))
    changes = silver.with_merge_action(
        transform(increment).select(*spec.columns), existing, spec.key
    )
    staged = lake.publish_once(_idempotency_key(spec, increment), changes)
    table.upsert(staged.drop("merge_action"))
    merged = lookup_join(
        table.read(spec.data_columns),
        staged.select(*spec.key, "merge_action"),
        spec.key,
    )
    return merged.fillna("kept", "merge_action")


def _idempotency_key(spec: TableSpec, increment: DataFrame) -> str:
    """Return a deterministic change log name derived from the table name and the increment's response ids."""
    count, digest = increment.selectExpr(
        "count(*)", "hex(coalesce(bit_xor(xxhash64(id)), 0))"
    ).first()
    return f"receipts/{spec.name}-{count}-{digest}"


def _split_by_cutoff(bronze: DataFrame, since: str) -> tuple[DataFrame, DataFrame]:
    is_recent = F.col("scraped_at") >= utc_timestamp_literal(since)
    return bronze.filter(~is_recent), bronze.filter(is_recent)
