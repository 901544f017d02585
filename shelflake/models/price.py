"""Price model: a ridge regression of log10(price) on hashed gold features.

Feature hashing needs no vocabulary, so model size is independent of producer and category cardinality, and
unseen values need no special handling. Feature preparation is a pipeline stage, so a loaded model can
score gold rows directly.
"""

from collections.abc import Callable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shelflake.models.convergence import CONVERGENCE_PARAMS, require_converged
from shelflake.models.folds import is_test
from shelflake.sources.literals import create_literal_table

# Builds unfitted pipeline stages given the training row count.
StageFactory = Callable[[int], list]

# Colliding values share a weight, so this should somewhat exceed the number of brands, producers and categories.
N_HASH_FEATURES = 2**15

# Encoded as JSON arrays so null is a distinct value and identical names under different parents stay distinct.
_CATEGORICAL_FEATURES = {
    "_section": "breadcrumb_section",
    "_category": "breadcrumb_section, breadcrumb_category",
    "_subcategory": "breadcrumb_section, breadcrumb_category, breadcrumb_subcategory",
    "_producer": "producer_id",
    "_brand": "substring_index(trim(name), ' ', 1)",
    "_eshop": "eshop",
    "_warranty": "trim(warranty)",
    "_in_stock": "in_stock",
    "_known_figures": "rating > 0, sales >= 0, recommendation_rate >= 0, complaint_rate >= 0",
}
# Scale numeric features to roughly [0, 1] so outliers cannot produce extreme predictions.
# `greatest` skips nulls, so missing values become 0.
_NUMERIC_FEATURES = {
    "_sales": "log1p(greatest(sales, 0)) / 10",
    "_reviews": "log1p(greatest(review_count, 0)) / 10",
    "_spec_length": "log1p(greatest(length(spec_summary), 0)) / 10",
    "_rating": "least(greatest(rating, 0), 5) / 5",
    "_avg_rating": "least(greatest(avg_rating, 0), 5) / 5",
    "_recommended": "least(greatest(recommendation_rate, 0), 1)",
    "_complaints": "least(greatest(complaint_rate, 0), 1)",
}


def ridge(
    row_count: int,
    penalty: float = 1.0,
    prediction: str = "_log_prediction",
    hash_slots: int = N_HASH_FEATURES,
) -> list:
    """Build ridge regression stages. `penalty` acts roughly as a pseudo-count shrinking each category's weight."""
    feature_exprs = [
        f"to_json(array({expr})) AS {name}"
        for name, expr in _CATEGORICAL_FEATURES.items()
    ]
    feature_exprs += [f"{expr} AS {name}" for name, expr in _NUMERIC_FEATURES.items()]
    return [
        SQLTransformer(statement=f"SELECT *, {', '.join(feature_exprs)} FROM __THIS__"),
        FeatureHasher(
            inputCols=[*_CATEGORICAL_FEATURES, *_NUMERIC_FEATURES],
            outputCol="_hashed",
            numFeatures=hash_slots,
        ),
        LinearRegression(
            featuresCol="_hashed",
            labelCol="_log_price",
            predictionCol=prediction,
            regParam=penalty / row_count,
            standardization=False,
            solver="l-bfgs",
            **CONVERGENCE_PARAMS,
        ),
    ]


def forest(row_count: int, depth: int) -> list:
    """Build random forest stages on the numeric features, with the ridge prediction encoding the categorical ones."""
    return [
        *ridge(row_count, prediction="_ridge"),
        VectorAssembler(inputCols=["_ridge", *_NUMERIC_FEATURES], outputCol="_dense"),
        RandomForestRegressor(
            featuresCol="_dense",
            labelCol="_log_price",
            predictionCol="_log_prediction",
            numTrees=16,
            maxDepth=depth,
            maxBins=64,
            featureSubsetStrategy="all",
            seed=0,
        ),
    ]


def fit(train_df: DataFrame, stage_factory: StageFactory = ridge) -> PipelineModel:
    """Fit a model on gold rows. If the input is empty, the model predicts a price of 1."""
    row_count = train_df.count()
    if not row_count:
        placeholder = create_literal_table(
            train_df.sparkSession, [(1.0,)], "price double"
        )
        train_df = train_df.unionByName(placeholder, allowMissingColumns=True)
        row_count = 1
    labelled = train_df.withColumn("_log_price", F.log10("price"))
    return require_converged(Pipeline(stages=stage_factory(row_count)).fit(labelled))


def predict(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add `predicted_price` to gold rows."""
    predicted_price = F.expr(
        "power(10, least(greatest(_log_prediction, -300), 300)) AS predicted_price"
    )
    return model.transform(features).select(*features.columns, predicted_price)


def log_residual() -> Column:
    """Return the residual in log10 space (actual minus predicted)."""
    return F.log10("price") - F.log10("predicted_price")


def log_rmse() -> Column:
    """Return an aggregate expression for the root mean square of `log_residual`."""
    return F.sqrt(F.avg(F.pow(log_residual(), 2)))


def held_out_errors(predictions: DataFrame) -> Row:
    """Return the test log RMSE of the `model` and of a `constant` baseline that predicts the training mean."""
    mean_log_price = (
        predictions.filter(~is_test()).agg(F.avg(F.log10("price"))).scalar()
    )
    test_df = predictions.filter(is_test()).withColumn(
        "deviation", F.log10("price") - mean_log_price
    )
    return test_df.agg(
        log_rmse().alias("model"),
        F.expr("sqrt(avg(deviation * deviation)) AS constant"),
    ).first()
