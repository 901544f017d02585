"""Catalog jobs: specifications, product relationships and product history."""

from pyspark.sql import DataFrame, SparkSession

from shelflake.lake import Lake
from shelflake.operators import catalog, history, silver
from shelflake.operators.gold import CATEGORY


def product_spec_rows(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Explode the specifications of current products into one row per parameter, keeping duplicate names.

    Unlike the `specs` map in silver, this preserves the shop's order as `group_no` and `param_no`. Only the first
    value of each parameter is used; parameters without a name or a first value are dropped.
    """
    products = silver.products(
        Lake(spark, source_dir, output_dir).bronze(), ("spec_entries",)
    )
    return catalog.explode_specs(products)


def spec_coverage(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute specification coverage per category, to identify candidate filters and model features.

    Returns one row per section, category and parameter, with the number of products that have it, their share of
    the category as `coverage`, the distinct value count and the most frequent value.
    """
    return catalog.spec_coverage(
        Lake(spark, source_dir, output_dir).products(*CATEGORY, "specs")
    )


def related_product_rows(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List each product's recommendations with their listed and current prices.

    Returns one row per product and recommended id, with its first position in the list as `place`.
    Self-recommendations are excluded. If the recommended product has not been scraped, `is_scraped` is false and
    the current price and section are null.
    """
    bronze = Lake(spark, source_dir, output_dir).bronze()
    return catalog.explode_recommendations(
        silver.products(bronze, ("recommendations", "price", "breadcrumb_section"))
    )


def related_product_rank(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score products by PageRank over the recommendation graph, to prioritize scraping.

    Returns one row per scraped or recommended product, with the number of products that recommend it. The
    damping factor is 0.85, the scores sum to 1, and each is within 0.1% of its exact value.
    """
    bronze = Lake(spark, source_dir, output_dir).bronze()
    return catalog.recommendation_rank(silver.products(bronze, ("recommendations",)))


def variant_families(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group color and size variants into families, the connected components of the variant graph.

    Product pages often list only some of their variants, so links are undirected and may pass through ids that
    were never scraped. Returns one row per product: `family_id` is the minimum id in its family, and
    `family_size` is the number of scraped products in it.
    """
    bronze = Lake(spark, source_dir, output_dir).bronze()
    return catalog.variant_families(silver.products(bronze, ("variant_ids",)))


def product_price_history(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild each product's price and stock history as an SCD Type 2 table.

    Overwrites product_price_history. A new version starts whenever price, original price or stock differs from
    the previous scrape. It is valid from that scrape until the next version starts; `valid_to` is null for the
    current version.
    """
    lake = Lake(spark, source_dir, output_dir)
    observations = silver.parse_product_scrapes(
        lake.bronze(), history.VERSIONED_COLUMNS
    )
    return lake.publish(
        "product_price_history", history.build_price_history(observations)
    )


def catalog_month_end_snapshots(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each section's product count, stock and median price as of every month end.

    Uses each product's latest scrape as of the end of the UTC month, regardless of age, provided that scrape has
    a positive price and a section. `refreshed_count` measures freshness as the number of products scraped within
    the month. Months without any scrapes are omitted.
    """
    bronze = Lake(spark, source_dir, output_dir).bronze()
    return history.build_month_end_snapshots(
        silver.parse_product_scrapes(
            bronze, ("price", "breadcrumb_section", "in_stock")
        )
    )


def product_sales_velocity(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each product's daily sales from the change in its sales counter between scrapes.

    Returns one row per product whose first and last sales observations are at least 24 hours apart. The shop
    sometimes lowers a counter, so `units_sold` can be negative.
    """
    bronze = Lake(spark, source_dir, output_dir).bronze()
    return history.compute_sales_velocity(
        silver.parse_product_scrapes(bronze, ("sales",))
    )


def discount_audit(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    days: int = 30,
) -> DataFrame:
    """Validate each advertised discount against the product's price history.

    Returns one row per product whose latest scrape has an original price above its price. `lowest_prior_price` is
    the lowest other price seen in the `days` up to that scrape. `verdict` is 'confirmed' if it is at least the
    original price, 'overstated' if it is between the two, 'price_raised' if it is below the current price,
    and 'unverified' if no other price was seen.
    """
    bronze = Lake(spark, source_dir, output_dir).bronze()
    return history.classify_discounts(
        silver.parse_product_scrapes(bronze, ("price", "original_price")), days
    )


def recrawl_priority(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    size: int = 20_000,
) -> DataFrame:
    """Rank products for recrawling by how likely their stored price or stock is to be stale.

    `expected_changes` is a product's change rate, smoothed towards once a month, multiplied by the time from its
    last scrape to the latest scrape of any product. Returns the top `size` products, with their rank as `place`.
    """
    bronze = Lake(spark, source_dir, output_dir).bronze()
    return history.get_stalest_products(
        silver.parse_product_scrapes(bronze, history.VERSIONED_COLUMNS), size
    )
