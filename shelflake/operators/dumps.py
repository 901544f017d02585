"""Build silver tables from JSON Lines dumps, which contain response bodies without metadata.

The product id is therefore extracted from the body, and records are ordered by line number instead of timestamp.
The `lines` argument holds the `line_no` and `line` columns of a single dump.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflake.functions.json_text import is_json_object
from shelflake.functions.text import collapse_space, join_items
from shelflake.operators import documents, silver
from shelflake.operators.documents import (
    DETAIL,
    REVIEW,
    REVIEW_PAGE,
    STATS,
    FieldExtractors,
    pick,
)
from shelflake.sources.schemas import PRODUCT_KEY, SILVER_PRODUCT, SILVER_REVIEW_STATS

# Consumers of the file-based tables expect different names for these two product columns.
_PRODUCT_COLUMN_RENAMES = {
    "in_stock": "is_in_stock",
    "availability": "availability_text",
}


def products(lines: DataFrame) -> DataFrame:
    """Return the latest record per product id from a product details dump."""
    columns = SILVER_PRODUCT.data_columns
    extracts = pick(
        DETAIL,
        ("body_product_id", *(name for name in columns if name not in PRODUCT_KEY)),
    )
    latest = _get_latest_per_product(
        documents.parse_details(_select_bodies(lines), extracts), extracts
    )
    return latest.select(*columns).withColumnsRenamed(_PRODUCT_COLUMN_RENAMES)


def review_stats(lines: DataFrame) -> DataFrame:
    """Return the latest record per product id from a review statistics dump."""
    latest = _get_latest_per_product(
        documents.parse(_select_bodies(lines), STATS), STATS
    )
    return silver.pivot_stars(latest).select(*SILVER_REVIEW_STATS.data_columns)


def reviews(lines: DataFrame) -> DataFrame:
    """Return deduplicated reviews from a dump of review pages, with normalized text and pros and cons as strings."""
    parsed = documents.parse_reviews(
        _select_bodies(lines), REVIEW, {"product_id": REVIEW_PAGE["body_product_id"]}
    )
    return silver.deduplicate_reviews(
        documents.unpack(parsed, REVIEW), ("line_no",)
    ).select(
        "product_id",
        "author",
        "rating",
        collapse_space(F.col("review_text")).alias("review_text"),
        join_items(F.col("pros")).alias("pros"),
        join_items(F.col("cons")).alias("cons"),
        "review_date",
        "like_count",
        "is_translated",
        "product_name",
    )


def product_summary(
    products: DataFrame, review_stats: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Summarize each product id found in any input, using a union and one aggregation instead of two outer joins."""
    projections = (
        products.selectExpr("product_id", "true AS is_detail", "name", "price"),
        review_stats.selectExpr(
            "product_id", "true AS is_stats", "avg_rating", "review_count"
        ),
        reviews.selectExpr("product_id", "true AS is_review", "like_count"),
    )
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), projections)
        .groupBy("product_id")
        .agg(
            F.expr("count(is_detail) > 0 AS has_detail"),
            F.expr("count(is_stats) > 0 AS has_stats"),
            *(
                F.max(name).alias(name)
                for name in ("name", "price", "avg_rating", "review_count")
            ),
            F.expr("count(is_review) AS collected_reviews"),
            F.expr("coalesce(sum(like_count), 0) AS total_likes"),
        )
    )


def line_counts(lines: DataFrame) -> DataFrame:
    """Return a single row counting a dump's `input_lines` and `rejected_lines` (those that are not JSON objects)."""
    rejected_count = F.count_if(~is_json_object(F.col("line")))
    return lines.agg(
        F.count("*").alias("input_lines"), rejected_count.alias("rejected_lines")
    )


def _select_bodies(lines: DataFrame) -> DataFrame:
    return lines.selectExpr("line_no", "line AS body")


def _get_latest_per_product(parsed: DataFrame, extracts: FieldExtractors) -> DataFrame:
    keyed = parsed.withColumn(
        "product_id", documents.column(extracts["body_product_id"])
    )
    return documents.unpack_latest(
        keyed.filter("product_id IS NOT NULL"), extracts, PRODUCT_KEY, ("line_no",)
    )
