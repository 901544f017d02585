"""Jobs that build and export the gold tables."""

from pyspark.sql import DataFrame, SparkSession

from shelflake.lake import Lake
from shelflake.operators import coverage, gold, history, silver, sitemaps, url_queue
from shelflake.sources import text_files
from shelflake.sources.schemas import GOLD_PRICE_FEATURES, SITEMAP_DOCUMENTS


def gold_ml_price_features(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the feature table for price prediction from silver products and review statistics.

    Overwrites gold_ml_price_features with one row per product that currently has a positive price and a section.
    The four review metrics are null for products without statistics. The profiling and price jobs all read from
    this table.
    """
    lake = Lake(spark, source_dir, output_dir)
    products = lake.products(*gold.PRODUCT_FEATURES)
    features = gold.price_features(products, lake.review_stats(*gold.STATS_FEATURES))
    return lake.table(GOLD_PRICE_FEATURES).replace(features)


def gold_csv_roundtrip(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the feature table as CSV and read it back to show that the round trip is lossless.

    Overwrites gold_ml_price_features_csv with UTF-8 files that have a header and use RFC 4180 quoting, for
    notebooks and spreadsheets. Line breaks and leading and trailing whitespace in values are preserved, and null
    (an empty field) remains distinct from the empty string (a pair of quotes).
    """
    lake = Lake(spark, source_dir, output_dir)
    with lake.folder("gold_ml_price_features_csv").commit() as export_dir:
        text_files.write_csv(lake.price_features(), export_dir)
    return text_files.read_csv(spark, export_dir, GOLD_PRICE_FEATURES.ddl)


def gold_product(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the product overview by joining all three silver tables.

    Overwrites gold_product with one row per product, regardless of price. Each row has the rating and counts
    reported by the shop, plus the count, likes, mean rating and latest date of the scraped reviews.
    """
    lake = Lake(spark, source_dir, output_dir)
    overview = gold.product_overview(
        lake.products("name", "price", "breadcrumb_section"),
        lake.review_stats("avg_rating", "review_count", "complaint_rate"),
        lake.reviews("product_id", "rating", "like_count"),
    )
    return lake.publish("gold_product", overview)


def gold_category_stats(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the rollup for the whole shop and for every section, category and subcategory.

    Overwrites gold_category_stats with one row per node of the category tree, from `depth` 0 (the whole shop)
    to 3. Each row has product, in-stock and producer counts, mean and exact median price, and units sold. Products
    with no name at a level of the tree are grouped into a separate node at that level.
    """
    lake = Lake(spark, source_dir, output_dir)
    features = lake.price_features(
        *gold.CATEGORY_PATH, "price", "in_stock", "producer_id", "sales"
    )
    return lake.publish("gold_category_stats", gold.category_stats(features))


def gold_top_product(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    size: int = 10
) -> DataFrame:
    """Rebuild the list of each category's best sellers.

    Overwrites gold_top_product with up to `size` products per section and category, ranked by units sold and then
    by id, with their rank as `place`. Products with null sales are excluded.
    """
    lake = Lake(spark, source_dir, output_dir)
    features = lake.price_features(
        *gold.CATEGORY, "name", "price", "sales", "avg_rating"
    )
    return lake.publish("gold_top_product", gold.best_sellers(features, size))


def point_in_time_training_set(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the training set with a point-in-time join of all observed prices to review statistics.

    The feature table holds only each product's current state, so joining historical prices to it would leak future
    data into a model. Overwrites price_training_set with one row per valid detail response that has a positive
    price and a section. Review metrics come from the product's latest valid statistics response as of that
    time, identified by `stats_response_id` and `stats_scraped_at`. They are null if there is no such response.
    """
    lake = Lake(spark, source_dir, output_dir)
    observations = silver.parse_product_scrapes(lake.bronze(), gold.PRODUCT_FEATURES)
    stats = silver.parse_review_stats_scrapes(lake.bronze(), gold.STATS_FEATURES)
    return lake.publish(
        "price_training_set", history.build_point_in_time_features(observations, stats)
    )


def product_coverage_trace(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report whether each known product reaches the feature table and, if not, at which stage it is dropped.

    Returns one row per product found in a sitemap, the queue or bronze. Without a valid detail response,
    `verdict` is 'not_queued', 'not_scraped' or 'no_detail' (scraped unsuccessfully). Otherwise it is 'withdrawn',
    'no_price', 'no_section' or 'in_gold', based on the latest valid detail response.
    """
    lake = Lake(spark, source_dir, output_dir)
    page_urls = sitemaps.extract_page_urls(lake.source(SITEMAP_DOCUMENTS))
    return coverage.trace_product_coverage(
        page_urls, url_queue.fill_missing_ids(lake.queue()), lake.bronze()
    )
