"""Jobs that train, apply and evaluate price models on the gold feature table.

Products are split into five folds by id modulo 5, with fold 0 held out as the test set. Errors are reported as
RMSE on log10(price), so 0.3 means that predictions are typically off by a factor of two.
"""

import logging
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflake.lake import Lake
from shelflake.models import (
    least_squares,
    price,
    price_baselines,
    price_evaluation,
    store,
)
from shelflake.models.folds import is_test
from shelflake.operators.gold import CATEGORY, CATEGORY_PATH
from shelflake.operators.profile import NUMERIC_COLUMNS
from shelflake.sources.literals import create_literal_table

log = logging.getLogger(__name__)

MODEL_FOLDER = "models/price"


def price_model(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    retrain: bool = True,
    hash_slots: int = price.N_HASH_FEATURES,
) -> DataFrame:
    """Fit the price model on the training folds, save it, and predict the price of every product.

    The model is saved to models/price and reloaded for scoring. If `retrain` is False, an existing model is
    reused. Overwrites price_predictions and logs the test RMSE alongside that of a mean baseline.

    Brands, producers and categories are hashed into `hash_slots` features. Increase it for higher cardinality.
    """
    lake = Lake(spark, source_dir, output_dir)
    features = lake.stored_price_features()
    model_folder = lake.folder(MODEL_FOLDER)
    stage_factory = partial(price.ridge, hash_slots=hash_slots)
    model = (
        _train_and_save(lake, features, stage_factory)
        if retrain or not model_folder.current()
        else store.load(model_folder)
    )
    scored = price.predict(model, features)
    predictions = lake.publish(
        "price_predictions",
        scored.select(
            "product_id", is_test().alias("is_test"), "price", "predicted_price"
        ),
    )
    log.info(
        "Test error %s, against %s for a constant prediction.",
        *price.held_out_errors(predictions),
    )
    return predictions


def price_model_cross_validation(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute out-of-fold price predictions; large residuals may indicate mispriced products.

    For each fold, preprocessing and the model are refitted on the other four. Overwrites
    price_cross_validation with one row per product, where `log_residual` is log10(price / prediction), and logs
    the RMSE per fold to show how stable the model is.
    """
    lake = Lake(spark, source_dir, output_dir)
    predictions = lake.publish(
        "price_cross_validation",
        price_evaluation.out_of_fold_predictions(lake.stored_price_features()),
    )
    for fold, rmse in sorted(
        predictions.groupBy("fold_no").agg(price.log_rmse()).collect()
    ):
        log.info("Fold %d has error %s.", fold, rmse)
    return predictions


def price_model_tuning(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare model types and hyperparameters on a validation fold, and save the best as the price model.

    Returns one row per ridge regression or random forest candidate, ranked by `place`. The best is refitted on
    the full training set and saved to models/price. Only that candidate gets a `test_error`, so the test fold
    does not influence model selection.
    """
    lake = Lake(spark, source_dir, output_dir)
    features = lake.stored_price_features()
    ranked_candidates = price_evaluation.rank_candidates(features.filter(~is_test()))
    best, _ = ranked_candidates[0]
    scored = price.predict(
        _train_and_save(lake, features, best.recipe), features.filter(is_test())
    )
    test_rmse = scored.agg(price.log_rmse()).first()[0]
    log.info(
        "Kept %s with %s; its test error is %s.",
        best.model_type,
        best.setting,
        test_rmse,
    )
    rows = [
        (
            rank,
            candidate.model_type,
            candidate.setting,
            rmse,
            candidate is best,
            test_rmse if candidate is best else None,
        )
        for rank, (candidate, rmse) in enumerate(ranked_candidates, start=1)
    ]
    return create_literal_table(
        spark,
        rows,
        "place int, model_type string, setting string, validation_error double, is_best boolean, "
        "test_error double",
    )


def price_feature_importance(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank features by permutation importance: the increase in test RMSE when a feature is permuted.

    Returns one row per gold feature. An `importance` near zero means that the model does not rely on it. Uses
    the saved price model if one exists; otherwise trains one first.
    """
    lake = Lake(spark, source_dir, output_dir)
    features = lake.stored_price_features()
    model_folder = lake.folder(MODEL_FOLDER)
    model = (
        store.load(model_folder)
        if model_folder.current()
        else price.fit(features.filter(~is_test()))
    )
    return price_evaluation.permutation_importance(model, features.filter(is_test()))


def price_linear_fit(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Regress log10(price) on the numeric features to get interpretable coefficients.

    Fits ordinary least squares, without scaling or regularization, on products with all six features non-null.
    Returns one row per feature and one for the intercept, each with the sample size and R squared. The
    coefficients are null if there is no unique solution.
    """
    features = Lake(spark, source_dir, output_dir).price_features(*NUMERIC_COLUMNS)
    return least_squares.fit(
        features,
        [name for name in NUMERIC_COLUMNS if name != "price"],
        F.log10("price"),
    )


def price_category_baseline(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each price as its category median, as a baseline for other models.

    Uses the training products in the same subcategory. With fewer than five, falls back to the category, section
    or global median; `depth` records the level used, from 3 down to 0. Returns one row per product.
    """
    features = Lake(spark, source_dir, output_dir).price_features(
        "price", *CATEGORY_PATH
    )
    return price_baselines.predict_category_medians(features)


def price_feature_matrix(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the strongest price predictors as a leakage-free numeric feature matrix for use in any model.

    Overwrites price_feature_matrix. Section, category, producer and sub-store are target-encoded as mean
    log10(price), excluding the row's own fold and the test fold. Values unseen in the remaining folds fall back
    to the global mean. The warranty is converted to months.
    """
    lake = Lake(spark, source_dir, output_dir)
    features = lake.price_features(
        "price", *CATEGORY, "producer_id", "eshop", "warranty", "sales"
    )
    return lake.publish(
        "price_feature_matrix", price_baselines.build_feature_matrix(features)
    )


def _train_and_save(
    lake: Lake, features: DataFrame, stage_factory: price.StageFactory
) -> PipelineModel:
    """Fit, save and reload a model, so that evaluation uses the same artifact as downstream consumers."""
    model_folder = lake.folder(MODEL_FOLDER)
    store.save(price.fit(features.filter(~is_test()), stage_factory), model_folder)
    return store.load(model_folder)
