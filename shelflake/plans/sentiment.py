"""Jobs that score review sentiment from 0 (negative) to 1 (positive).

Scores are based on a review's combined text, pros and cons. Reviews with no letters in these are not scored.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from shelflake.lake import Lake
from shelflake.models import pretrained, sentiment, store
from shelflake.operators.reviews import (
    TEXT_COLUMNS,
    filter_reviews_with_text,
    combined_text,
)
from shelflake.sources.schemas import REVIEW_KEY
from shelflake.sources.scratch import materialize

log = logging.getLogger(__name__)

MODEL_FOLDER = "models/sentiment"


def review_sentiment_model(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    retrain: bool = True,
    hash_slots: int = sentiment.N_HASH_FEATURES,
) -> DataFrame:
    """Train and save a sentiment model with star ratings as labels, then score every review with text.

    `label` is 1 for at least four stars and 0 for at most two. Reviews of products whose id is divisible by 5 are
    held out as the test set, and the test AUC is logged. The model is saved to models/sentiment and reloaded for
    scoring. If `retrain` is False, an existing model is reused. Overwrites review_sentiment.

    Words are hashed into `hash_slots` features. Increase it if the vocabulary is much larger.
    """
    lake = Lake(spark, source_dir, output_dir)
    scored = _score_reviews(lake, retrain, hash_slots)
    predictions = lake.publish(
        "review_sentiment",
        scored.select(*REVIEW_KEY, "product_id", "label", "is_test", "positive_score"),
    )
    log.info(
        "On %d labelled test reviews the area under the curve is %s.",
        *sentiment.held_out_metrics(predictions),
    )
    return predictions


def product_sentiment_scores(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each product's mean sentiment score alongside its mean star rating.

    A gap between the two indicates that the review text disagrees with the ratings. Overwrites product_sentiment.
    Uses the saved sentiment model if one exists; otherwise trains one first.
    """
    lake = Lake(spark, source_dir, output_dir)
    return lake.publish(
        "product_sentiment",
        sentiment.product_scores(_score_reviews(lake, retrain=False)),
    )


def review_sentiment_pretrained(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str,
    max_tokens: int = 512,
) -> DataFrame:
    """Score every review with text using a pretrained language model, which needs no star ratings.

    `model_dir` holds a text classifier as `model.onnx` and `tokenizer.json`; see `shelflake.models.pretrained`.
    Reviews longer than `max_tokens` are scored in multiple windows rather than truncated. Overwrites
    review_sentiment_pretrained with one row per review, including its `positive_score` and star rating.
    """
    lake = Lake(spark, source_dir, output_dir)
    text_reviews = filter_reviews_with_text(
        lake.reviews("product_id", "rating", *TEXT_COLUMNS)
    )
    score = pretrained.positive_score(
        spark, combined_text(), model_dir, max_tokens
    ).alias("positive_score")
    return lake.publish(
        "review_sentiment_pretrained",
        text_reviews.select(*REVIEW_KEY, "product_id", "rating", score),
    )


def _score_reviews(
    lake: Lake, retrain: bool, hash_slots: int = sentiment.N_HASH_FEATURES
) -> DataFrame:
    model_folder = lake.folder(MODEL_FOLDER)
    prepared_reviews = sentiment.prepare_reviews(
        lake.reviews("product_id", "rating", *TEXT_COLUMNS)
    )
    if retrain or not model_folder.current():
        prepared_reviews = materialize(prepared_reviews)
        store.save(sentiment.fit(prepared_reviews, hash_slots), model_folder)
    return sentiment.score(store.load(model_folder), prepared_reviews)
