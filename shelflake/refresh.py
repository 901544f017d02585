"""Full and incremental refreshes of the stored silver and gold tables from bronze.

All functions are idempotent and safe to rerun after an interruption.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflake.lake import Lake
from shelflake.operators import gold, silver
from shelflake.operators.joins import KeySet
from shelflake.session import run_concurrently
from shelflake.sources.schemas import (
    GOLD_PRICE_FEATURES,
    REFRESH_WATERMARK,
    SILVER_PRODUCT,
    SILVER_REVIEW,
    SILVER_REVIEW_STATS,
)

log = logging.getLogger(__name__)

LAYER_TABLES = (SILVER_PRODUCT, SILVER_REVIEW_STATS, SILVER_REVIEW, GOLD_PRICE_FEATURES)


def refresh_incrementally(lake: Lake, changelog_name: str | None = None) -> None:
    """Apply the responses ingested into bronze since the last refresh; the first call does a full rebuild.

    Bronze ids increase in ingestion order, so the highest processed id serves as the watermark and late-arriving
    responses are not missed. The watermark advances only after all tables are written. For `changelog_name`,
    see `upsert_features`.
    """
    bronze = lake.bronze()
    watermark_table = lake.table(REFRESH_WATERMARK)
    watermark = (
        watermark_table.read().first().last_response_id
        if lake.is_stored(REFRESH_WATERMARK, *LAYER_TABLES)
        else None
    )
    pending = bronze if watermark is None else bronze.filter(F.col("id") > watermark)
    if watermark is None:
        log.info("Building silver and gold from all of bronze.")
        rebuild_all(lake, pending)
    elif pending.isEmpty():
        log.info("Silver and gold are up to date.")
        return
    else:
        log.info("Applying the responses after id %d to silver and gold.", watermark)
        upsert_all(lake, pending, changelog_name)
    watermark_table.replace(
        pending.selectExpr(f"coalesce(max(id), {-(2**63)}L) AS last_response_id")
    )


def rebuild_all(lake: Lake, bronze: DataFrame) -> None:
    """Rebuild the three silver tables and the feature table."""
    run_concurrently(
        lake.spark,
        lambda: rebuild_features(lake, bronze),
        lambda: lake.table(SILVER_REVIEW).replace(silver.reviews(bronze)),
    )


def rebuild_features(lake: Lake, bronze: DataFrame) -> None:
    """Overwrite silver products and review statistics, then rebuild the feature table from the written data."""
    products, review_stats = run_concurrently(
        lake.spark,
        lambda: lake.table(SILVER_PRODUCT).replace(silver.products(bronze)),
        lambda: lake.table(SILVER_REVIEW_STATS).replace(silver.review_stats(bronze)),
    )
    lake.table(GOLD_PRICE_FEATURES).replace(gold.price_features(products, review_stats))


def upsert_all(
    lake: Lake, bronze_batch: DataFrame, changelog_name: str | None = None
) -> None:
    """Upsert a batch of bronze rows into the three silver tables, and update the feature table."""
    run_concurrently(
        lake.spark,
        lambda: upsert_features(lake, bronze_batch, changelog_name),
        lambda: lake.table(SILVER_REVIEW).upsert(silver.reviews(bronze_batch)),
    )


def upsert_features(
    lake: Lake, bronze_batch: DataFrame, changelog_name: str | None = None
) -> None:
    """Upsert a batch of bronze rows into silver products and review statistics, and update the feature table.

    Only the products affected by the batch are compared and written. Silver also retains ineligible products,
    so a stale, late-arriving detail response cannot restore a product deleted from gold.

    If `changelog_name` is set, the changes to gold are published under that name before they are applied, unless
    that output already exists. This keeps them available after a rerun, which produces an empty diff.
    """
    product_table = lake.table(SILVER_PRODUCT)
    stats_table = lake.table(SILVER_REVIEW_STATS)
    feature_table = lake.table(GOLD_PRICE_FEATURES)
    new_products, new_stats = run_concurrently(
        lake.spark,
        lambda: product_table.upsert(silver.products(bronze_batch)),
        lambda: stats_table.upsert(silver.review_stats(bronze_batch)),
    )
    affected_keys = KeySet(
        new_products.select("product_id").unionByName(new_stats.select("product_id"))
    )
    refreshed_features = gold.price_features(
        product_table.read(gold.PRODUCT_FEATURES, affected_keys),
        stats_table.read(("product_id", *gold.STATS_FEATURES), affected_keys),
    )
    changes = gold.diff_features(
        feature_table.read(keys=affected_keys), refreshed_features
    )
    if changelog_name and not lake.folder(changelog_name).current():
        changes = lake.publish(changelog_name, changes)
    feature_table.upsert(changes, delete_if=F.col("change_type") == "delete")
