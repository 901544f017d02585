"""Price model evaluation: cross-validation, model selection and feature importance."""

import math
from functools import partial, reduce
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelflake.models import price
from shelflake.models.folds import N_FOLDS, VALIDATION_FOLD, fold_no
from shelflake.operators.ranking import rank_report_rows
from shelflake.session import run_concurrently
from shelflake.sources.schemas import GOLD_PRICE_FEATURES

FEATURES = tuple(
    name for name in GOLD_PRICE_FEATURES.columns if name not in ("product_id", "price")
)

_ROWS_PER_SHUFFLE_GROUP = 1000


class Candidate(NamedTuple):
    model_type: str
    setting: str
    recipe: price.StageFactory


CANDIDATES = (
    *(
        Candidate("ridge", f"penalty={penalty}", partial(price.ridge, penalty=penalty))
        for penalty in (0.2, 1.0, 5.0)
    ),
    *(
        Candidate("forest", f"depth={depth}", partial(price.forest, depth=depth))
        for depth in (4, 7)
    ),
)


def out_of_fold_predictions(features: DataFrame) -> DataFrame:
    """Predict each fold with a model fitted on all other folds."""
    with_folds = features.withColumn("fold_no", fold_no())

    def predict_fold(fold: int) -> DataFrame:
        in_fold = F.col("fold_no") == fold
        return price.predict(
            price.fit(with_folds.filter(~in_fold)), with_folds.filter(in_fold)
        )

    predictions = run_concurrently(
        features.sparkSession, *(partial(predict_fold, fold) for fold in range(N_FOLDS))
    )
    return reduce(DataFrame.unionByName, predictions).select(
        "product_id",
        "fold_no",
        "price",
        "predicted_price",
        price.log_residual().alias("log_residual"),
    )


def rank_candidates(train_df: DataFrame) -> list[tuple[Candidate, float | None]]:
    """Fit each candidate with the validation fold held out and return (candidate, error) pairs, best first."""
    is_validation = fold_no() == VALIDATION_FOLD

    def evaluate(candidate: Candidate) -> float | None:
        model = price.fit(train_df.filter(~is_validation), candidate.recipe)
        return (
            price.predict(model, train_df.filter(is_validation))
            .agg(price.log_rmse())
            .first()[0]
        )

    errors = run_concurrently(
        train_df.sparkSession,
        *(partial(evaluate, candidate) for candidate in CANDIDATES),
    )
    return sorted(
        zip(CANDIDATES, errors),
        key=lambda result: math.inf if result[1] is None else result[1],
    )


def permutation_importance(model: PipelineModel, holdout_df: DataFrame) -> DataFrame:
    """Compute the increase in error on `holdout_df` when each feature's values are permuted.

    Rows are hashed into small buckets and each takes its values from the next row in its bucket. This cyclic
    shift gives a permutation without a global sort. All variants of a row are then scored in a single pass.
    """
    n_buckets = holdout_df.count() // _ROWS_PER_SHUFFLE_GROUP + 1
    window = Window.partitionBy(F.pmod(F.hash("product_id"), F.lit(n_buckets))).orderBy(
        F.xxhash64("product_id")
    )
    values = F.struct(*FEATURES)
    permuted = (
        holdout_df.withColumn(
            "donor",
            F.coalesce(F.lead(values).over(window), F.first(values).over(window)),
        )
        .withColumn("feature", F.explode(F.lit([None, *FEATURES])))
        .withColumns(
            {
                name: F.expr(f"if(feature = '{name}', donor.{name}, {name})")
                for name in FEATURES
            }
        )
        .drop("donor")
    )
    errors = (
        price.predict(model, permuted)
        .groupBy("feature")
        .agg(price.log_rmse().alias("shuffled_error"))
    )
    report = (
        errors.selectExpr(
            "*", "max(if(feature IS NULL, shuffled_error, NULL)) OVER () AS model_error"
        )
        .filter("feature IS NOT NULL")
        .selectExpr(
            "feature",
            "model_error",
            "shuffled_error",
            "shuffled_error - model_error AS importance",
        )
    )
    return rank_report_rows(
        report, (F.desc("importance"), F.asc("feature")), "importance_rank"
    )
