"""Gold layer: the price prediction feature table and related product and category tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflake.functions.times import parse_iso_time
from shelflake.operators.quantiles import MEDIAN, summarize
from shelflake.operators.ranking import get_top_n_per_group
from shelflake.sources.schemas import GOLD_PRICE_FEATURES

CATEGORY_PATH = ("breadcrumb_section", "breadcrumb_category", "breadcrumb_subcategory")
# Category names are not unique across sections, so the category key includes the section.
CATEGORY = CATEGORY_PATH[:2]
CATEGORY_NODE = ("depth", *CATEGORY_PATH)
ELIGIBILITY_COLUMNS = ("price", "breadcrumb_section")
STATS_FEATURES = ("review_count", "avg_rating", "recommendation_rate", "complaint_rate")
PRODUCT_FEATURES = tuple(
    name for name in GOLD_PRICE_FEATURES.columns if name not in STATS_FEATURES
)


def filter_eligible_products(products: DataFrame) -> DataFrame:
    """Keep products eligible for price model training: those with a positive price and a non-null section."""
    return products.filter("price > 0 AND breadcrumb_section IS NOT NULL")


def price_features(products: DataFrame, review_stats: DataFrame) -> DataFrame:
    """Left join eligible products to their review statistics and select the feature columns present in the inputs."""
    stats = review_stats.select(
        "product_id", *(c for c in STATS_FEATURES if c in review_stats.columns)
    )
    joined = filter_eligible_products(products).join(stats, "product_id", "left")
    return joined.select(
        *(name for name in GOLD_PRICE_FEATURES.columns if name in joined.columns)
    )


def diff_features(old_features: DataFrame, new_features: DataFrame) -> DataFrame:
    """Return changed rows with their `change_type`: new values for inserts and updates, old values for deletes."""
    before = old_features.selectExpr("product_id", "struct(*) AS before")
    after = new_features.selectExpr("product_id", "struct(*) AS after")
    change_type = "CASE WHEN before IS NULL THEN 'insert' WHEN after IS NULL THEN 'delete' ELSE 'update' END"
    return (
        before.join(after, "product_id", "full")
        .filter("before IS DISTINCT FROM after")
        .selectExpr(
            "coalesce(after, before) AS changed", f"{change_type} AS change_type"
        )
        .select("changed.*", "change_type")
    )


def product_overview(
    products: DataFrame, review_stats: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return one row per product, with shop-reported statistics and aggregates of its collected reviews."""
    review_aggregates = reviews.groupBy("product_id").agg(
        F.count("*").alias("collected_reviews"),
        F.sum("like_count").alias("total_likes"),
        F.avg("rating").alias("collected_avg_rating"),
        F.max(parse_iso_time(F.col("review_date"))).alias("last_review_at"),
    )
    reported_stats = review_stats.select(
        "product_id", "avg_rating", "review_count", "complaint_rate"
    )
    return (
        products.select("product_id", "name", "price", "breadcrumb_section")
        .join(reported_stats, "product_id", "left")
        .join(review_aggregates, "product_id", "left")
        .fillna(0, ["collected_reviews", "total_likes"])
    )


def explode_category_levels(df: DataFrame) -> DataFrame:
    """Explode each row into one per `depth`, from 0 (the whole shop) to 3, setting deeper path levels to null."""
    exploded = df.selectExpr(
        "*", f"explode(sequence(0, {len(CATEGORY_PATH)})) AS depth"
    )
    return exploded.withColumns(
        {
            name: F.expr(f"if(depth > {level}, {name}, NULL)")
            for level, name in enumerate(CATEGORY_PATH)
        }
    )


def category_stats(features: DataFrame) -> DataFrame:
    """Aggregate assortment, price, stock and sales metrics for every node of the category tree.

    Products are pre-aggregated to the distinct prices and producers of each leaf before the rollup.
    """
    prices = features.groupBy(*CATEGORY_PATH, "price").agg(
        F.count("price").alias("products"),
        F.count_if("in_stock").alias("stocked"),
        F.sum("sales").alias("sales"),
    )
    producers = features.select(*CATEGORY_PATH, "producer_id").distinct()
    return summarize(
        explode_category_levels(
            prices.unionByName(producers, allowMissingColumns=True)
        ),
        CATEGORY_NODE,
        "price",
        MEDIAN,
        F.sum("products").alias("product_count"),
        F.sum("stocked").alias("in_stock_count"),
        F.count_distinct("producer_id").alias("producer_count"),
        F.expr("try_divide(sum(price * products), sum(products)) AS mean_price"),
        F.coalesce(F.sum("sales"), F.lit(0)).alias("total_sales"),
        frequency="products",
    ).selectExpr("* EXCEPT (total_sales)", "total_sales")


def best_sellers(features: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` products by sales in each category."""
    ranked = get_top_n_per_group(
        features.filter("sales IS NOT NULL"),
        CATEGORY,
        (F.desc("sales"), F.asc("product_id")),
        top_n,
    )
    return ranked.select(
        "product_id", *CATEGORY, "place", "name", "price", "sales", "avg_rating"
    )
