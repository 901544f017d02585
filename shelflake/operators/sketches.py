"""Sketch-based approximate aggregations with a single pass, fixed memory per group and known error bounds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelflake.functions.text import words
from shelflake.functions.times import utc_date
from shelflake.operators.reviews import with_section

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# Distinct counts use 2 ** 14 HyperLogLog registers, for a standard error of 0.8%.
_HLL_BITS = 14
# Tracking this many words bounds the count error at 0.022% of all word occurrences.
_TRACKED_WORDS = 10_000
# The threshold is midway between the frequency that must be reported (0.2%) and the one that must not (0.1%).
_FREQUENT_SHARE = 0.0015
_MAX_FREQUENT_WORDS = 1000


def price_quantiles(
    features: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate price percentiles per section. Each estimate is an actual price from that section."""
    estimates = F.percentile_approx(
        "price", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return (
        features.groupBy("breadcrumb_section")
        .agg(F.count("*").alias("product_count"), estimates.alias("approx_price"))
        .withColumn("pct", F.lit(list(percentiles)))
        .selectExpr(
            "breadcrumb_section",
            "product_count",
            "inline(arrays_zip(pct, approx_price))",
        )
        .select("breadcrumb_section", "pct", "product_count", "approx_price")
    )


def approx_distinct_authors(
    review_scrapes: DataFrame, products: DataFrame
) -> DataFrame:
    """Estimate the number of distinct review authors per section. Only sketches are shuffled, never names."""
    per_product = (
        review_scrapes.filter("author != ''")
        .groupBy("product_id")
        .agg(
            F.count("*").alias("element_count"),
            F.hll_sketch_agg("author", _HLL_BITS).alias("authors"),
        )
    )
    return (
        with_section(per_product, products)
        .groupBy("breadcrumb_section")
        .agg(
            F.sum("element_count").alias("element_count"),
            F.hll_sketch_estimate(F.hll_union_agg("authors")).alias("approx_reviewers"),
        )
    )


def crawl_coverage(observations: DataFrame) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative counts of distinct products crawled.

    Each day's sketch is built once, so the windows merge only one sketch per calendar day.
    """
    daily_sketches = observations.groupBy(
        utc_date(F.col("scraped_at")).alias("scraped_on")
    ).agg(
        F.count("*").alias("response_count"),
        F.hll_sketch_agg("product_id", _HLL_BITS).alias("products"),
    )
    date_window = Window.orderBy(F.unix_date("scraped_on"))
    merged_sketch = F.hll_union_agg("products")
    return daily_sketches.select(
        "scraped_on",
        "response_count",
        F.hll_sketch_estimate("products").alias("products_day"),
        F.hll_sketch_estimate(
            merged_sketch.over(date_window.rangeBetween(-6, 0))
        ).alias("products_week"),
        F.hll_sketch_estimate(merged_sketch.over(date_window)).alias("products_so_far"),
    )


def approx_frequent_words(reviews: DataFrame) -> DataFrame:
    """Find heavy hitters in review text: all words with at least 0.2% of occurrences, and none below 0.1%."""
    return (
        reviews.select(F.explode(words(F.col("review_text"))).alias("word"))
        .selectExpr(
            f"approx_top_k(word, {_MAX_FREQUENT_WORDS}, {_TRACKED_WORDS}) AS top",
            "count(*) AS total_words",
        )
        .selectExpr("inline(top) AS (word, approx_occurrences)", "total_words")
        .filter(F.col("approx_occurrences") >= F.col("total_words") * _FREQUENT_SHARE)
    )
