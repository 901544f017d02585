"""Analyses of silver reviews.

Reviews are pre-aggregated per product before the section lookup, so review text is not shuffled for the join
and heavily reviewed products contribute few rows to it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflake.functions.text import strip_space, words
from shelflake.functions.times import parse_iso_time, utc_month
from shelflake.operators.joins import lookup_join
from shelflake.operators.ranking import get_top_n_per_group
from shelflake.sources.schemas import PRODUCT_KEY

TEXT_COLUMNS = ("review_text", "pros", "cons")


def combined_text() -> Column:
    """Concatenate a review's text, pros and cons."""
    return F.concat_ws(" ", *TEXT_COLUMNS)


def filter_reviews_with_text(reviews: DataFrame) -> DataFrame:
    """Keep reviews containing at least one letter, which excludes rating-only and emoji-only reviews."""
    return reviews.filter(combined_text().rlike(r"\p{L}"))


def sentiment_label() -> Column:
    """Return 1 for ratings of at least four stars, 0 for at most two, and null otherwise."""
    return F.expr("CASE WHEN rating >= 4 THEN 1 WHEN rating <= 2 THEN 0 END")


def with_section(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add the `breadcrumb_section` of each row's product, or null if the product is unknown."""
    return lookup_join(
        df, products.select("product_id", "breadcrumb_section"), PRODUCT_KEY
    )


def reconcile_review_stats(review_stats: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compare each product's collected review count and mean rating with the shop's reported statistics."""
    reported = review_stats.selectExpr(
        "product_id",
        "review_count AS reported_reviews",
        "avg_rating AS reported_rating",
    )
    collected = reviews.groupBy("product_id").agg(
        F.expr("count(*) AS collected_reviews"),
        F.expr("avg(rating) AS collected_rating"),
    )
    verdict = """CASE WHEN reported_reviews IS NULL THEN 'unknown'
                      WHEN collected_reviews < reported_reviews THEN 'short'
                      WHEN collected_reviews = reported_reviews THEN 'complete'
                      ELSE 'surplus' END"""
    joined = reported.join(collected, "product_id", "full").fillna(
        0, "collected_reviews"
    )
    return joined.withColumn("verdict", F.expr(verdict))


def compute_monthly_trend(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Compute review counts and mean rating by section and UTC month of the review date."""
    month = utc_month(parse_iso_time(F.col("review_date"))).alias("month_start")
    per_product = reviews.groupBy("product_id", month).agg(
        F.expr("count(*) AS review_count"),
        F.expr("count_if(review_text != '') AS text_count"),
        F.expr("count_if(is_translated) AS translated_count"),
        F.expr("sum(rating) AS rating_sum"),
        F.expr("count(rating) AS rating_count"),
    )
    return (
        with_section(per_product, products)
        .groupBy("breadcrumb_section", "month_start")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("review_count", "text_count", "translated_count")
            ),
            F.expr("try_divide(sum(rating_sum), sum(rating_count)) AS mean_rating"),
        )
    )


def count_words(reviews: DataFrame) -> DataFrame:
    """Count each word's occurrences in review text and the number of reviews containing it."""
    # Stack each review's full and distinct word arrays to get both counts from a single shuffle.
    stack_sql = (
        "stack(2, false, words, true, array_distinct(words)) AS (is_distinct, words)"
    )
    return (
        reviews.select(words(F.col("review_text")).alias("words"))
        .selectExpr(stack_sql)
        .selectExpr("explode(words) AS word", "is_distinct")
        .groupBy("word")
        .agg(
            F.expr("count_if(NOT is_distinct) AS occurrences"),
            F.expr("count_if(is_distinct) AS review_count"),
        )
    )


def get_top_pros_and_cons(reviews: DataFrame, products: DataFrame, n: int) -> DataFrame:
    """Return the top `n` pros and top `n` cons per section, ranked by the number of reviews listing them."""
    phrases = F.array_distinct(
        F.transform("items", lambda item: F.lower(strip_space(item)))
    )
    per_product = (
        reviews.selectExpr(
            "product_id", "stack(2, 'pro', pros, 'con', cons) AS (side, items)"
        )
        .select("product_id", "side", F.explode(phrases).alias("phrase"))
        .filter("phrase != ''")
        .groupBy("product_id", "side", "phrase")
        .agg(F.expr("count(*) AS review_count"))
    )
    per_section = (
        with_section(per_product, products)
        .groupBy("breadcrumb_section", "side", "phrase")
        .agg(F.expr("sum(review_count) AS review_count"))
    )
    group_cols = ("breadcrumb_section", "side")
    ranked = get_top_n_per_group(
        per_section, group_cols, (F.desc("review_count"), F.asc("phrase")), n
    )
    return ranked.select(*group_cols, "place", "phrase", "review_count")


def get_most_helpful(reviews: DataFrame, n: int) -> DataFrame:
    """Return the `n` most liked reviews with non-empty text for each product."""
    tiebreakers = map(F.asc_nulls_last, ("review_date", "author", "product_name"))
    order_by = (F.desc_nulls_last("like_count"), *tiebreakers)
    return get_top_n_per_group(
        reviews.filter("review_text != ''"), PRODUCT_KEY, order_by, n
    ).select(
        "product_id",
        "place",
        "author",
        "review_date",
        "product_name",
        "rating",
        "like_count",
        "review_text",
    )


def score_sentiment_terms(reviews: DataFrame, min_reviews: int) -> DataFrame:
    """Score each word by the smoothed log ratio of its relative frequency in positive vs. negative reviews."""
    labelled = reviews.withColumn("label", sentiment_label()).filter(
        "label IS NOT NULL"
    )
    counts = (
        F.expr("count_if(label = 1) AS positive_reviews"),
        F.expr("count_if(label = 0) AS negative_reviews"),
    )
    log_ratio = """ln(((positive_reviews + 1) / (totals.positive_reviews + 2))
                      / ((negative_reviews + 1) / (totals.negative_reviews + 2)))"""
    return (
        labelled.select(
            "label", F.explode(F.array_distinct(words(combined_text()))).alias("word")
        )
        .groupBy("word")
        .agg(*counts)
        .filter(F.expr("positive_reviews + negative_reviews") >= min_reviews)
        .withColumn("totals", labelled.agg(F.struct(*counts)).scalar())
        .selectExpr("* EXCEPT (totals)", f"{log_ratio} AS log_ratio")
    )
