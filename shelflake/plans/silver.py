"""Jobs that fully rebuild individual silver tables from bronze, and data quality checks on the results.

Silver reads only usable responses: those with status 200 and valid JSON. The latest response is determined by
`scraped_at`, with ties broken by the higher id. Numbers and booleans are parsed whether quoted or not, and
values that fail to cast become null; `cast_failure_audit` counts those.
"""

from pyspark.sql import DataFrame, SparkSession

from shelflake.lake import Lake
from shelflake.operators import documents, quality, silver
from shelflake.operators.gold import CATEGORY_PATH
from shelflake.sources.schemas import (
    RECENCY_COLUMNS,
    SILVER_PRODUCT,
    SILVER_REVIEW,
    SILVER_REVIEW_STATS,
)

_PRODUCT_SCRAPE_COLUMNS = (
    "name",
    "code",
    "price",
    "original_price",
    "category",
    "parent_category",
    "rating",
    "sales",
    "warranty",
    "in_stock",
    "availability",
    "spec_summary",
    "eshop",
    "producer_id",
    "category_id",
    *CATEGORY_PATH,
)
_STATS_SCRAPE_COLUMNS = (
    "name",
    "avg_rating",
    "rating_count",
    "review_count",
    "recommendation_rate",
    "purchase_count_text",
    "complaint_rate",
    "complaint_description",
)


def silver_product(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the table of current products, with discount, breadcrumb levels and specifications.

    Overwrites silver_product with one row per product, from its latest usable detail response. A delisted product
    keeps a row of nulls. `discount_pct` is set where the original price is positive, and can be negative.
    `specs` maps each parameter to its first value; for duplicate names, the first occurrence is kept.
    """
    lake = Lake(spark, source_dir, output_dir)
    return (
        lake.table(SILVER_PRODUCT)
        .replace(silver.products(lake.bronze()))
        .drop(*RECENCY_COLUMNS)
    )


def silver_review_stats(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the table of current review statistics, with a count for each star rating.

    Overwrites silver_review_stats with one row per product, from only its latest usable statistics response, so
    repeated scrapes are not double-counted. A missing star count is null rather than 0.
    """
    lake = Lake(spark, source_dir, output_dir)
    return (
        lake.table(SILVER_REVIEW_STATS)
        .replace(silver.review_stats(lake.bronze()))
        .drop(*RECENCY_COLUMNS)
    )


def silver_review(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the table of cleaned, deduplicated reviews, keeping the latest version of each.

    Reviews have no id and recur across scrapes and product variants, so they are deduplicated on author, date and
    product name, keeping the record from the latest page. Overwrites silver_review.
    Whitespace in the text is collapsed; pros and cons are stored both as arrays and joined with '; '.
    """
    lake = Lake(spark, source_dir, output_dir)
    return (
        lake.table(SILVER_REVIEW)
        .replace(silver.reviews(lake.bronze()))
        .drop(*RECENCY_COLUMNS)
    )


def silver_product_extras(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the table of product attributes not included in the main product table.

    Overwrites silver_product_extras with one row per product: its image URLs, VAT rate, whether it can be paid
    in instalments, and its discussion post count. The payment terms are read from whichever field name the
    shop's API used at scrape time.
    """
    lake = Lake(spark, source_dir, output_dir)
    extras = silver.products(
        lake.bronze(), ("image_urls", "vat_rate", "has_instalments", "discussion_posts")
    )
    return lake.publish("silver_product_extras", extras.drop(*RECENCY_COLUMNS))


def silver_product_all_scrapes(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten every usable detail response, keeping each product's full scrape history.

    Use this rather than `silver_product` to see earlier versions of a product. Overwrites
    silver_product_all_scrapes with one row per `response_id`, which is the id in bronze.
    """
    lake = Lake(spark, source_dir, output_dir)
    scrapes = silver.parse_product_scrapes(lake.bronze(), _PRODUCT_SCRAPE_COLUMNS)
    return lake.publish(
        "silver_product_all_scrapes",
        scrapes.select("response_id", "product_id", *_PRODUCT_SCRAPE_COLUMNS),
    )


def silver_review_stats_all_scrapes(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten every usable statistics response, keeping each product's full scrape history.

    Overwrites silver_review_stats_all_scrapes with one row per `response_id`, which is the id in bronze.
    `product_id` comes from the request, regardless of which product the response body links to.
    """
    lake = Lake(spark, source_dir, output_dir)
    scrapes = silver.parse_review_stats_scrapes(lake.bronze(), _STATS_SCRAPE_COLUMNS)
    return lake.publish(
        "silver_review_stats_all_scrapes",
        scrapes.select("response_id", "product_id", *_STATS_SCRAPE_COLUMNS),
    )


def silver_review_all_scrapes(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Explode every usable review page into its reviews, keeping duplicates and the raw text.

    Overwrites silver_review_all_scrapes with one row per `response_id` and `review_no` (position on the page).
    This preserves the history of edits and like counts, which `silver_review` does not keep.
    """
    lake = Lake(spark, source_dir, output_dir)
    scrapes = silver.parse_review_scrapes(lake.bronze(), tuple(documents.REVIEW))
    return lake.publish(
        "silver_review_all_scrapes",
        scrapes.select("response_id", "review_no", "product_id", *documents.REVIEW),
    )


def silver_quality_checks(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the silver rows that fail a data quality rule, such as an out-of-range rating or an unknown product.

    Returns one row per table and rule, with the number of rows checked, the failure count and the failure rate.
    The rules are defined in `shelflake.operators.quality`.
    """
    lake = Lake(spark, source_dir, output_dir)
    return quality.check_silver(
        lake.products("name", "price", "discount_pct", "rating", "breadcrumb_section"),
        lake.review_stats(
            "avg_rating", "recommendation_rate", "rating_count", *silver.STAR_COLUMNS
        ),
        lake.reviews("product_id", "rating"),
    )
