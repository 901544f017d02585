"""Review sentiment model: a bag-of-words logistic regression with labels derived from star ratings."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from shelflake.functions.text import words
from shelflake.models.convergence import CONVERGENCE_PARAMS, require_converged
from shelflake.models.folds import is_test
from shelflake.operators.reviews import (
    TEXT_COLUMNS,
    sentiment_label,
    filter_reviews_with_text,
    combined_text,
)
from shelflake.sources.literals import create_literal_table

# Words that hash to the same bucket share a weight.
N_HASH_FEATURES = 2**20

# L2 penalty, acting roughly as a pseudo-count of reviews that shrinks each word's weight.
_PENALTY = 4.0
_SCORE_BINS = 10_000


def prepare_reviews(reviews: DataFrame) -> DataFrame:
    """Keep reviews with text, replace the text with its distinct `words`, and add `label` and `is_test`."""
    columns = {
        "words": F.array_distinct(words(combined_text())),
        "label": sentiment_label(),
        "is_test": is_test(),
    }
    return filter_reviews_with_text(reviews).withColumns(columns).drop(*TEXT_COLUMNS)


def fit(prepared: DataFrame, hash_slots: int = N_HASH_FEATURES) -> PipelineModel:
    """Fit word weights on the labelled reviews of products outside the test fold.

    Words are hashed into buckets, and every non-empty bucket gets a weight. This retains rare words while
    capping the model at `hash_slots` weights regardless of the number of reviews.
    """
    buckets_expr = (
        f"transform(words, word -> string(pmod(xxhash64(word), {hash_slots})))"
    )
    # One empty review per class smooths the prior and keeps the fit well defined when a class is missing.
    dummy_rows = create_literal_table(
        prepared.sparkSession, [([""], 0), ([""], 1)], "words array<string>, label int"
    )
    train_df = (
        prepared.filter("label IS NOT NULL AND NOT is_test")
        .select("words", "label")
        .unionByName(dummy_rows)
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {buckets_expr} AS slots FROM __THIS__"),
        CountVectorizer(
            inputCol="slots", outputCol="features", vocabSize=hash_slots, binary=True
        ),
        LogisticRegression(
            regParam=_PENALTY / train_df.count(),
            standardization=False,
            **CONVERGENCE_PARAMS,
        ),
    ]
    return require_converged(Pipeline(stages=stages).fit(train_df))


def score(model: PipelineModel, prepared: DataFrame) -> DataFrame:
    """Replace `words` with `positive_score`, the predicted probability of the positive class."""
    positive_score = vector_to_array(F.col("probability"))[1].alias("positive_score")
    return (
        model.transform(prepared)
        .select(*prepared.columns, positive_score)
        .drop("words")
    )


def held_out_metrics(predictions: DataFrame) -> Row:
    """Return the number of labelled test `reviews` and their `auc` (area under the ROC curve).

    Scores are binned first, so the cumulative sum runs over a bounded number of rows.
    """
    score_bins = (
        predictions.filter("is_test AND label IS NOT NULL")
        .groupBy(F.floor(F.col("positive_score") * _SCORE_BINS).alias("step"))
        .agg(
            F.expr("double(count_if(label = 1)) AS positives"),
            F.expr("count_if(label = 0) AS negatives"),
        )
        .withColumn(
            "beaten",
            F.sum("negatives").over(Window.orderBy("step")) - F.col("negatives") / 2,
        )
    )
    return score_bins.selectExpr(
        "bigint(coalesce(sum(positives + negatives), 0)) AS reviews",
        "try_divide(sum(positives * beaten), sum(positives) * sum(negatives)) AS auc",
    ).first()


def product_scores(predictions: DataFrame) -> DataFrame:
    """Aggregate scored reviews into a count, mean star rating and mean sentiment per product."""
    return predictions.groupBy("product_id").agg(
        F.count("*").alias("scored_reviews"),
        F.avg("rating").alias("mean_rating"),
        F.avg("positive_score").alias("mean_sentiment"),
    )
