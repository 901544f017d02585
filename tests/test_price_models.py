"""Tests for the price models: held-out accuracy, no target leakage, and exact coefficients where they are defined."""

import math
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelflake.lake import Lake
from shelflake.models import convergence, least_squares
from shelflake.models.price_evaluation import CANDIDATES, FEATURES
from shelflake.operators.profile import NUMERIC_COLUMNS
from shelflake.plans import pricing
from tests.support import (
    detail,
    run_reference_query,
    make_df,
    make_response,
    collect_sorted_rows,
    write_tables,
)

EDGE_CASE_PRODUCTS = {
    -5: detail(1e9, "Never seen", None, "Nor this"),
    2**40 + 4: detail(0.01, "", sales=-7, rating=1e300, name="", producerId=2**31 - 1),
    2**40: detail(50, "Home", sales=2**31 - 1, rating=-1),
}


def write_synthetic_products(source_dir: Path, test_price_factor: float = 1) -> str:
    """Write synthetic products for which section and producer are the only features that predict price."""
    rng = random.Random(8)
    bodies = dict(EDGE_CASE_PRODUCTS)
    for product_id in range(1, 801):
        (section, base_log_price), producer_id = rng.choice(
            [("Home", 1), ("Toys", 2), ("Cars", 4)]
        ), rng.randrange(6)
        price = 10 ** (base_log_price + producer_id / 5 + rng.gauss(0, 0.05)) * (
            1 if product_id % 5 else test_price_factor
        )
        bodies[product_id] = detail(
            price, section, producerId=producer_id, eshop=rng.choice(["A", "B", None])
        )
    responses = [
        make_response(product_id, product_id, "productDetail", body)
        for product_id, body in bodies.items()
    ]
    return write_tables(source_dir, bronze_raw_responses=responses)


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory) -> str:
    return write_synthetic_products(tmp_path_factory.mktemp("shop"))


def root_mean_square(values) -> float:
    return math.sqrt(np.mean(np.square(values)))


def collect_predictions(predictions_df) -> dict:
    return dict(
        collect_sorted_rows(predictions_df.select("product_id", "predicted_price"))
    )


def test_model_beats_constant_baseline_on_test_set(spark, sample_dir, caplog):
    with caplog.at_level("INFO", "shelflake"):
        predictions_pdf = pricing.price_model(spark, sample_dir).toArrow().to_pandas()
    assert sorted(predictions_pdf.product_id) == sorted(
        run_reference_query("gold_ml_price_features", sample_dir)[
            "product_id"
        ].to_pylist()
    )
    assert list(predictions_pdf.is_test) == list(predictions_pdf.product_id % 5 == 0)

    test_pdf = predictions_pdf[predictions_pdf.is_test]
    mean_log_price = np.log10(predictions_pdf.price[~predictions_pdf.is_test]).mean()
    model_rmse = root_mean_square(np.log10(test_pdf.predicted_price / test_pdf.price))
    baseline_rmse = root_mean_square(np.log10(test_pdf.price) - mean_log_price)
    assert model_rmse < 0.5 * baseline_rmse
    assert caplog.records[-1].args == pytest.approx((model_rmse, baseline_rmse))


def test_cross_validation_beats_constant_baseline_in_every_fold(spark, sample_dir):
    predictions_pdf = (
        pricing.price_model_cross_validation(spark, sample_dir).toArrow().to_pandas()
    )
    assert (
        list(predictions_pdf.fold_no) == list(predictions_pdf.product_id % 5)
        and predictions_pdf.product_id.is_unique
    )
    assert list(predictions_pdf.log_residual) == pytest.approx(
        list(np.log10(predictions_pdf.price / predictions_pdf.predicted_price))
    )
    for _, fold_pdf in predictions_pdf.groupby("fold_no"):
        assert (
            root_mean_square(fold_pdf.log_residual)
            < 0.6 * np.log10(fold_pdf.price).std()
        )


@pytest.mark.parametrize(
    ("job", "unaffected"),
    [
        (pricing.price_model, "true"),
        (pricing.price_model_cross_validation, "fold_no = 0"),
    ],
)
def test_held_out_prices_do_not_leak(spark, shop_dir, tmp_path, job, unaffected):
    original_df = job(spark, shop_dir)
    perturbed_df = job(
        spark, write_synthetic_products(tmp_path, test_price_factor=1000)
    )
    assert collect_predictions(perturbed_df.where(unaffected)) == pytest.approx(
        collect_predictions(original_df.where(unaffected)), rel=1e-6
    )
    assert all(
        0 < collect_predictions(original_df)[product_id] < math.inf
        for product_id in EDGE_CASE_PRODUCTS
    )


def test_tuning_saves_candidate_with_lowest_validation_error(
    spark, shop_dir, output_dir
):
    ranked = sorted(pricing.price_model_tuning(spark, shop_dir, output_dir).collect())
    assert {(row.model_type, row.setting) for row in ranked} == {
        candidate[:2] for candidate in CANDIDATES
    }
    assert [row.validation_error for row in ranked] == sorted(
        row.validation_error for row in ranked
    )
    assert [
        row.place for row in ranked if row.is_best or row.test_error is not None
    ] == [1]

    test_pdf = (
        pricing.price_model(spark, shop_dir, output_dir, retrain=False)
        .where("is_test")
        .toArrow()
        .to_pandas()
    )
    assert root_mean_square(
        np.log10(test_pdf.price / test_pdf.predicted_price)
    ) == pytest.approx(ranked[0].test_error)
    assert (
        Lake(spark, shop_dir, output_dir).folder(pricing.MODEL_FOLDER).superseded()
        == []
    )


def test_feature_importance_identifies_predictive_features(spark, shop_dir):
    ranked = collect_sorted_rows(
        pricing.price_feature_importance(spark, shop_dir).select(
            "importance_rank", "feature", "importance"
        )
    )
    assert {feature for _, feature, _ in ranked} == set(FEATURES)
    assert [feature for _, feature, importance in ranked if importance > 0.05] == [
        "breadcrumb_section",
        "producer_id",
    ]


@pytest.mark.parametrize(
    "job", [pricing.price_model, pricing.price_model_cross_validation]
)
@pytest.mark.parametrize(
    "products", [(), (5,), (5, 6)], ids=["none", "test only", "one each"]
)
def test_predicts_every_product_with_insufficient_training_data(
    spark, tmp_path, job, products
):
    responses = [
        make_response(product_id, product_id, "productDetail", detail(20, "Home"))
        for product_id in products
    ]
    predictions = collect_predictions(
        job(spark, write_tables(tmp_path, bronze_raw_responses=responses))
    )
    assert tuple(predictions) == products and all(
        0 < price < math.inf for price in predictions.values()
    )


def test_linear_fit_matches_numpy(spark, sample_dir):
    complete_pdf = (
        run_reference_query("gold_ml_price_features", sample_dir)
        .to_pandas()[list(NUMERIC_COLUMNS)]
        .dropna()
    )
    target = np.log10(complete_pdf.price)
    design_matrix = complete_pdf.drop(columns="price").assign(intercept=1.0)
    coefficients, (residual_sum_squares,), *_ = np.linalg.lstsq(design_matrix, target)
    r_squared = 1 - residual_sum_squares / ((target - target.mean()) ** 2).sum()
    assert {
        term: stats
        for term, *stats in collect_sorted_rows(
            pricing.price_linear_fit(spark, sample_dir)
        )
    } == {
        term: pytest.approx([coefficient, len(complete_pdf), r_squared], rel=1e-7)
        for term, coefficient in zip(design_matrix.columns, coefficients)
    }


@pytest.mark.parametrize(
    ("b", "y", "wanted"),
    [
        ([0, 0, 1, 5], [3, 5, 6, 4], [2, -1, 1, 1]),
        ([0, 0, 1, 5], [7, 7, 7, 7], [0, 0, 7, None]),
        ([3, 5, 7, 9], [3, 5, 6, 4], [None] * 4),
        ([1, 1, 1, 1], [3, 5, 6, 4], [None] * 4),
        ([0, None, None, 5], [3, 5, 6, 4], [None] * 4),
    ],
    ids=["exact", "constant target", "collinear", "constant predictor", "too few rows"],
)
def test_linear_fit_returns_coefficients_only_for_unique_solution(spark, b, y, wanted):
    fit_rows = collect_sorted_rows(
        least_squares.fit(
            make_df(spark, a=[1, 2, 3, 4], b=b, y=y), ["a", "b"], F.col("y")
        )
    )
    assert [
        *(coefficient for _, coefficient, _, _ in fit_rows),
        fit_rows[0][-1],
    ] == pytest.approx(wanted, abs=1e-9)


def test_fit_raises_when_not_converged(spark, shop_dir, monkeypatch):
    monkeypatch.setitem(convergence.CONVERGENCE_PARAMS, "maxIter", 2)
    with pytest.raises(RuntimeError, match="did not converge"):
        pricing.price_model(spark, shop_dir)
