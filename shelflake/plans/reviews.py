"""Jobs that analyse the scraped reviews.

Text is tokenized into lowercase words, each a sequence of Unicode letters. A review inherits its product's
section; reviews of products that are unknown or have no section are reported under a null section.
"""

from pyspark.sql import DataFrame, SparkSession

from shelflake.lake import Lake
from shelflake.operators import reviews, silver, sketches


def review_stats_reconciliation(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile each product's scraped review count with the count reported by the shop.

    Returns one row per product with statistics or reviews, with the count and mean rating from both sources.
    `verdict` is 'short', 'complete' or 'surplus', or 'unknown' if the shop reported no count.
    """
    lake = Lake(spark, source_dir, output_dir)
    return reviews.reconcile_review_stats(
        lake.review_stats("review_count", "avg_rating"),
        lake.reviews("product_id", "rating"),
    )


def review_monthly_trend(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate review counts and ratings by section and month.

    Returns one row per section and UTC month of the review date, with the mean rating and counts of all reviews,
    reviews with text and translated reviews. Reviews with an unparseable date have a null month.
    """
    lake = Lake(spark, source_dir, output_dir)
    reviews_df = lake.reviews("product_id", "rating", "review_text", "is_translated")
    return reviews.compute_monthly_trend(
        reviews_df, lake.products("breadcrumb_section")
    )


def review_word_counts(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute word frequencies in the review texts, as input for a word cloud.

    Returns one row per word, with its total `occurrences` and the number of reviews that contain it. Stop words
    are not removed, and pros and cons are excluded.
    """
    return reviews.count_words(
        Lake(spark, source_dir, output_dir).reviews("review_text")
    )


def review_top_pros_cons(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    size: int = 10
) -> DataFrame:
    """List the most frequent pros and cons in each section.

    Returns the top `size` phrases by review count per section and `side` ('pro' or 'con'), ranked by `place`.
    Phrases are trimmed, compared case-insensitively and counted once per review.
    """
    lake = Lake(spark, source_dir, output_dir)
    reviews_df = lake.reviews("product_id", "pros", "cons")
    return reviews.get_top_pros_and_cons(
        reviews_df, lake.products("breadcrumb_section"), size
    )


def most_helpful_reviews(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    size: int = 3
) -> DataFrame:
    """Select the most-liked text reviews for each product.

    Returns up to `size` reviews per product, ranked by `place`. Reviews without text are excluded. Ties are
    broken by date, author and product name.
    """
    reviews_df = Lake(spark, source_dir, output_dir).reviews(
        "product_id", "rating", "like_count", "review_text"
    )
    return reviews.get_most_helpful(reviews_df, size)


def review_sentiment_terms(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    min_reviews: int = 5
) -> DataFrame:
    """Score each word's association with positive or negative reviews.

    Positive reviews have at least four stars and negative ones at most two. Returns one row per word found in the
    text, pros or cons of at least `min_reviews` of them. `log_ratio` compares the word's smoothed relative
    frequencies in the two classes, and is above zero for words associated with positive reviews.
    """
    reviews_df = Lake(spark, source_dir, output_dir).reviews(
        "rating", *reviews.TEXT_COLUMNS
    )
    return reviews.score_sentiment_terms(reviews_df, min_reviews)


def approx_distinct_reviewers(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct review authors per section, without deduplicating reviews first.

    `element_count` is the exact number of reviews with an author on the stored pages, including duplicates.
    `approx_reviewers` comes from HyperLogLog sketches and is typically within 1%.
    """
    lake = Lake(spark, source_dir, output_dir)
    scrapes = silver.parse_review_scrapes(lake.bronze(), ("author",))
    return sketches.approx_distinct_authors(
        scrapes, lake.products("breadcrumb_section")
    )


def approx_frequent_review_words(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find the most frequent words (heavy hitters) in review texts, in fixed memory and without shuffling words.

    Reports every word that accounts for at least 0.2% of all occurrences, and none below 0.1%. The error in each
    count is less than 0.1% of `total_words`, which is exact.
    """
    return sketches.approx_frequent_words(
        Lake(spark, source_dir, output_dir).reviews("review_text")
    )
