"""Streaming jobs that incrementally update silver and gold as responses land in bronze."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflake import refresh
from shelflake.lake import Lake
from shelflake.operators import history, silver
from shelflake.operators.ranking import get_latest_per_key
from shelflake.sources import schemas
from shelflake.sources.scratch import materialize
from shelflake.streaming.runner import process_available, read_bronze_stream


def stream_silver_product(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming detail responses into the product table. Late-arriving responses never overwrite newer data.

    Once caught up, silver_product matches the output of the `silver_product` batch job. Returns the table with
    the `response_id` and `scraped_at` of each row's source response.
    """
    lake = Lake(spark, source_dir, output_dir)
    products = lake.table(schemas.SILVER_PRODUCT)
    details_df = _read_response_stream(lake, schemas.PRODUCT_DETAIL)
    process_available(
        lake,
        "stream_silver_product",
        details_df,
        lambda batch_df: products.upsert(silver.products(batch_df)),
    )
    return products.read()


def stream_silver_review(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming review pages into the review table, deduplicating against the full history.

    Once caught up, silver_review matches the output of the `silver_review` batch job: the latest version of a
    review is chosen by scrape time, not arrival order.
    """
    lake = Lake(spark, source_dir, output_dir)
    reviews = lake.table(schemas.SILVER_REVIEW)
    pages_df = _read_response_stream(lake, schemas.REVIEWS)
    process_available(
        lake,
        "stream_silver_review",
        pages_df,
        lambda batch_df: reviews.upsert(silver.reviews(batch_df)),
    )
    return reviews.read(schemas.SILVER_REVIEW.data_columns)


def stream_gold_features(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert, update and delete feature rows as product details and review stats arrive, in any order.

    The silver product and review stats tables are also updated and serve as the stream's state. Once caught
    up, gold_ml_price_features matches a full rebuild.
    """
    lake = Lake(spark, source_dir, output_dir)
    responses_df = _read_response_stream(
        lake, schemas.PRODUCT_DETAIL, schemas.REVIEW_STATS
    )
    process_available(
        lake,
        "stream_gold_features",
        responses_df,
        lambda batch_df: refresh.upsert_features(lake, batch_df),
    )
    return lake.table(schemas.GOLD_PRICE_FEATURES).read()


def stream_price_changes(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of all price changes, correcting it for late-arriving observations.

    The price_changes table has one row per detail response whose positive price differs from the product's
    previous positive price, with both prices and `change_pct`. A late response is ordered by event time, which
    can insert, update or delete the change that follows it.

    Each micro-batch is compared with latest_prices. The history is read only for products with a late response.
    """
    lake = Lake(spark, source_dir, output_dir)
    observations = lake.table(schemas.PRICE_OBSERVATIONS)
    changes = lake.table(schemas.PRICE_CHANGES)
    latest_prices = lake.table(schemas.LATEST_PRICES)
    if observations.exists() and not latest_prices.exists():
        latest_prices.replace(
            get_latest_per_key(
                observations.read(), schemas.PRODUCT_KEY, schemas.RECENCY_COLUMNS
            )
        )

    def update_price_tables(batch_df: DataFrame) -> None:
        incoming_df = observations.append(batch_df)
        last_known_df = materialize(
            latest_prices.read(keys=incoming_df.select("product_id"))
        )
        history_df = last_known_df.unionByName(
            observations.read(
                keys=materialize(
                    history.find_late_arriving_products(incoming_df, last_known_df)
                )
            )
        )
        changes.upsert(
            history.compute_price_changes(incoming_df, history_df),
            delete_if=F.col("new_price") == F.col("old_price"),
        )
        latest_prices.upsert(
            get_latest_per_key(
                incoming_df, schemas.PRODUCT_KEY, schemas.RECENCY_COLUMNS
            )
        )

    prices_df = silver.parse_product_scrapes(
        read_bronze_stream(lake), ("price",)
    ).filter("price > 0")
    process_available(lake, "stream_price_changes", prices_df, update_price_tables)
    return changes.read()


def _read_response_stream(lake: Lake, *endpoints: str) -> DataFrame:
    """Stream bronze, filtering and projecting up front because neither is pushed down from inside `foreachBatch`."""
    return (
        read_bronze_stream(lake)
        .filter(F.col("endpoint").isin(*endpoints))
        .select(
            "id",
            "commodity_id",
            "endpoint",
            "http_status",
            "raw_response",
            "scraped_at",
        )
    )
