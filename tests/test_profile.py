"""Tests for feature table profiling against pandas, which analysts use to compute the same statistics."""

import numpy as np
import pandas as pd
import pytest

from shelflake.lake import Lake
from shelflake.operators import profile as figures
from shelflake.operators.profile import NUMERIC_COLUMNS, RATING_EDGES
from shelflake.plans import profile
from tests.support import make_df, collect_sorted_rows


@pytest.fixture(scope="module")
def lake(spark, sample_dir, tmp_path_factory) -> Lake:
    output_dir = str(tmp_path_factory.mktemp("profile"))
    profile.gold_profile_report(spark, sample_dir, output_dir)
    return Lake(spark, sample_dir, output_dir)


@pytest.fixture(scope="module")
def features(lake) -> pd.DataFrame:
    return lake.price_features().toArrow().to_pandas()


def read_profile_report(lake: Lake, name: str, *sort_columns: str) -> pd.DataFrame:
    return (
        lake.published(f"profile/{name}")
        .toArrow()
        .to_pandas()
        .sort_values(list(sort_columns))
    )


def test_preview_and_null_counts(lake, features):
    assert (
        list(read_profile_report(lake, "preview", "product_id").product_id)
        == sorted(features.product_id)[:5]
    )
    null_counts = (
        read_profile_report(lake, "profile_columns").set_index("column_name").null_count
    )
    assert null_counts.to_dict() == features.isna().sum().to_dict()


def test_price_summary_statistics(lake, features):
    assert list(
        read_profile_report(lake, "profile_price_describe").iloc[0]
    ) == pytest.approx(list(features.price.describe()))


@pytest.mark.parametrize(
    ("name", "scale"),
    [("profile_price_hist", np.abs), ("profile_logprice_hist", np.log10)],
)
def test_histograms(lake, features, name, scale):
    counts, edges = np.histogram(scale(features.price), bins=50)
    histogram_pdf = read_profile_report(lake, name, "bin_no")
    assert list(histogram_pdf.product_count) == list(counts)
    assert [
        *histogram_pdf.lower_edge,
        histogram_pdf.upper_edge.iloc[-1],
    ] == pytest.approx(edges)


def test_correlations(lake, features):
    matrix = read_profile_report(lake, "corr_matrix").pivot(
        index="column_a", columns="column_b", values="correlation"
    )
    assert matrix.to_numpy() == pytest.approx(
        features[sorted(NUMERIC_COLUMNS)].corr().to_numpy()
    )


def test_grouped_medians(lake, features):
    for name, group_column in (
        ("price_by_section", "breadcrumb_section"),
        ("price_by_eshop", "eshop"),
    ):
        medians = read_profile_report(lake, name).set_index(group_column).median_price
        assert medians.to_dict() == pytest.approx(
            features.groupby(group_column).price.median().to_dict()
        )


def test_rating_buckets(lake, features):
    buckets = features.price.groupby(
        pd.cut(features.rating, RATING_EDGES), observed=False
    )
    boxplot_pdf = read_profile_report(lake, "price_by_rating_box", "rating_bucket")
    assert list(boxplot_pdf.product_count) == list(buckets.count())
    assert list(boxplot_pdf.q3_price) == pytest.approx(
        list(buckets.quantile(0.75)), nan_ok=True
    )


def test_histogram_puts_constant_values_in_middle_bin(spark):
    df = make_df(spark, price=[7.0, 7.0])
    assert collect_sorted_rows(figures.compute_histogram(df, df.price, bins=2)) == [
        (0, 6.5, 7.0, 0),
        (1, 7.0, 7.5, 2),
    ]


def test_correlation_is_null_for_constant_column_or_single_pair(cluster_like):
    df = make_df(
        cluster_like, a=[1.0, 2.0, 4.0], constant=[0.1] * 3, sparse=[None, None, 1.0]
    ).repartition(3)
    correlations = collect_sorted_rows(
        figures.compute_correlations(df, df.columns).where("column_a = 'a'")
    )
    assert correlations == [
        ("a", "a", 3, 1.0),
        ("a", "constant", 3, None),
        ("a", "sparse", 1, None),
    ]
