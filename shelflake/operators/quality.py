"""Data quality rules and failure counts for the silver tables.

Silver stores the shop's data without correcting it. These rules measure its reliability, and a spike in a
failure rate is usually the first sign of an upstream change.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflake.functions.times import parse_iso_time
from shelflake.operators.silver import STAR_COLUMNS
from shelflake.sources.schemas import SILVER_PRODUCT, SILVER_REVIEW, SILVER_REVIEW_STATS
from shelflake.sources.scratch import materialize

# Each rule is a SQL predicate. Rows for which it evaluates to null are skipped.
PRODUCT_RULES = {
    "has_name": "coalesce(trim(name), '') != ''",
    "has_section": "breadcrumb_section IS NOT NULL",
    "has_positive_price": "coalesce(price, 0) > 0",
    "discount_is_not_negative": "discount_pct >= 0",
    "rating_is_0_to_5": "rating BETWEEN 0 AND 5",
}
STATS_RULES = {
    "rating_is_0_to_5": "avg_rating BETWEEN 0 AND 5",
    "recommendation_rate_is_0_to_1": "recommendation_rate BETWEEN 0 AND 1",
    "stars_add_up_to_rating_count": " + ".join(
        f"coalesce({name}, 0)" for name in STAR_COLUMNS
    )
    + " = rating_count",
}
REVIEW_RULES = {
    "rating_is_1_to_5": "rating BETWEEN 1 AND 5",
    "has_readable_date": "written_at IS NOT NULL",
}


def check_silver(
    products: DataFrame, review_stats: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return the checked and failed row counts and the failure rate for each table and rule."""
    products = materialize(products)
    review_stats = materialize(review_stats)
    parsed_reviews = reviews.withColumn(
        "written_at", parse_iso_time(F.col("review_date"))
    )
    checks = {
        SILVER_PRODUCT.name: check_rules(products, PRODUCT_RULES),
        SILVER_REVIEW_STATS.name: check_rules(review_stats, STATS_RULES).unionByName(
            _check_referential_integrity(review_stats, products)
        ),
        SILVER_REVIEW.name: check_rules(parsed_reviews, REVIEW_RULES).unionByName(
            _check_referential_integrity(reviews, products)
        ),
    }
    results = (
        counts.select(F.lit(name).alias("table_name"), "*")
        for name, counts in checks.items()
    )
    return reduce(DataFrame.unionByName, results).withColumn(
        "failure_rate", F.try_divide("failed_rows", "checked_rows")
    )


def check_rules(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Count the checked and failed rows for all `rules` in one pass."""
    rule_results = (
        F.struct(
            F.lit(rule).alias("rule"),
            F.count(F.expr(condition)).alias("checked_rows"),
            F.count_if(~F.expr(condition)).alias("failed_rows"),
        )
        for rule, condition in rules.items()
    )
    return df.agg(F.array(*rule_results).alias("outcomes")).select(F.inline("outcomes"))


def _check_referential_integrity(df: DataFrame, products: DataFrame) -> DataFrame:
    """Check that each row references an existing product. Rows are pre-aggregated to avoid join skew."""
    known_products = products.select("product_id", F.lit(True).alias("is_known"))
    counts = df.groupBy("product_id").count()
    return counts.join(known_products, "product_id", "left").selectExpr(
        "'product_is_known' AS rule",
        "coalesce(sum(count), 0) AS checked_rows",
        "coalesce(sum(count) FILTER (WHERE is_known IS NULL), 0) AS failed_rows",
    )
