"""Jobs that profile the gold feature table for exploratory analysis before training a price model.

Unless a job is described as approximate, quantiles are exact and use linear interpolation, as in pandas.
Ranking ties are broken by name.
"""

import logging
from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflake.lake import Lake
from shelflake.operators import profile, sketches
from shelflake.operators.gold import CATEGORY
from shelflake.session import run_concurrently

log = logging.getLogger(__name__)


def gold_preview(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    size: int = 5,
) -> DataFrame:
    """Preview the first rows of the feature table.

    Returns the `size` products with the lowest ids, so the sample is deterministic.
    """
    return profile.preview(Lake(spark, source_dir, output_dir).price_features(), size)


def profile_columns(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each feature's data type and null frequency.

    Returns one row per column of the feature table. `null_rank` 1 is the column with the most nulls, and so the
    first candidate for imputing or dropping. Empty strings count as non-null.
    """
    return profile.summarize_columns(
        Lake(spark, source_dir, output_dir).price_features()
    )


def profile_price_describe(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute price summary statistics: count, mean, standard deviation, min, max and exact quartiles.

    Always returns one row. Uses the sample standard deviation, which requires at least two prices.
    """
    return profile.describe_price(
        Lake(spark, source_dir, output_dir).price_features("price")
    )


def profile_price_hist(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute a histogram of prices.

    Returns 50 equal-width bins from the minimum to the maximum price, with their edges and `product_count`.
    Empty bins are included, and the maximum price falls into the last bin.
    """
    return profile.compute_histogram(
        Lake(spark, source_dir, output_dir).price_features("price"), F.col("price")
    )


def profile_logprice_hist(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute a histogram of log10(price), so that the long tail does not dominate the range.

    Uses the same binning as `profile_price_hist`, with the edges on the log scale.
    """
    return profile.compute_histogram(
        Lake(spark, source_dir, output_dir).price_features("price"), F.log10("price")
    )


def corr_matrix(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the correlation matrix of the price and the numeric features.

    Returns all 49 cells, ready for a heatmap. Each is the Pearson coefficient over the `pair_count` rows where
    both columns are non-null, or null if either column has zero variance in those rows.
    """
    return profile.compute_correlations(
        Lake(spark, source_dir, output_dir).price_features(*profile.NUMERIC_COLUMNS)
    )


def price_by_section(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the shop's sections by mean price, with their exact medians.

    Returns one row per section; `price_rank` 1 is the most expensive. A mean far above the median indicates a
    few very expensive products.
    """
    features = Lake(spark, source_dir, output_dir).price_features(
        "price", "breadcrumb_section"
    )
    return profile.price_by_section(features)


def price_by_eshop(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the sub-stores by exact median price.

    Returns one row per sub-store; `price_rank` 1 is the most expensive. Products without one are excluded.
    """
    return profile.price_by_eshop(
        Lake(spark, source_dir, output_dir).price_features("price", "eshop")
    )


def price_by_rating_box(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute price quartiles, whiskers and outlier counts for each rating bucket.

    These box plot statistics show whether higher-rated products cost more. There are always five buckets, from
    (0, 2] to (4.5, 5]; unrated products are excluded. The whiskers extend to the most extreme prices within
    1.5 * IQR of the quartiles.
    """
    return profile.price_by_rating(
        Lake(spark, source_dir, output_dir).price_features("price", "rating")
    )


def warranty_top10(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the ten most frequent warranty values.

    Values are not normalized, which also shows the spelling variants that a derived feature has to handle.
    """
    return profile.get_most_frequent_values(
        Lake(spark, source_dir, output_dir).price_features("warranty"), "warranty", 10
    )


def price_outliers(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find price outliers within each category that may distort a model.

    An outlier lies more than 1.5 * IQR outside the quartiles of its section and category. Returns those
    products with both quartiles and the `side`, 'low' or 'high'.
    """
    return profile.find_price_outliers(
        Lake(spark, source_dir, output_dir).price_features("price", *CATEGORY)
    )


def approx_price_quantiles(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute seven approximate price quantiles for each section in a single pass.

    Returns one row per section and `pct` (1, 5, 25, 50, 75, 95 and 99). Each estimate is an observed price in
    the section, with a rank error of at most 0.05% of the section's product count.
    """
    features = Lake(spark, source_dir, output_dir).price_features(
        "price", "breadcrumb_section"
    )
    return sketches.price_quantiles(features)


class _Report(NamedTuple):
    job: Callable[[SparkSession, str, str], DataFrame]
    key: tuple[str, ...]


_REPORTS = {
    "profile_columns": _Report(profile_columns, ("column_name",)),
    "profile_price_describe": _Report(profile_price_describe, ()),
    "profile_price_hist": _Report(profile_price_hist, ("bin_no",)),
    "profile_logprice_hist": _Report(profile_logprice_hist, ("bin_no",)),
    "corr_matrix": _Report(corr_matrix, ("column_a", "column_b")),
    "price_by_section": _Report(price_by_section, ("breadcrumb_section",)),
    "price_by_eshop": _Report(price_by_eshop, ("eshop",)),
    "price_by_rating_box": _Report(price_by_rating_box, ("rating_bucket",)),
    "warranty_top10": _Report(warranty_top10, ("warranty",)),
}


def gold_profile_report(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a preview and all nine profile reports under `profile/`, and return their metrics in long format.

    Each row holds one metric: its `report`, the `item` (the source row's key values, joined by '|'), the
    `measure` and its `amount`. The feature table is materialized first if missing, so that all reports describe
    the same rows and bronze is parsed only once.
    """
    lake = Lake(spark, source_dir, output_dir)
    features = lake.stored_price_features()

    def publish_preview() -> None:
        log.info(
            "The feature table has %d rows and %d columns.",
            features.count(),
            len(features.columns),
        )
        lake.publish(
            "profile/preview", gold_preview(spark, source_dir, lake.output_dir)
        )

    def publish_report(name: str, report: _Report) -> DataFrame:
        report_df = lake.publish(
            f"profile/{name}", report.job(spark, source_dir, lake.output_dir)
        )
        return profile.unpivot_measures(report_df, name, report.key)

    _, *metric_dfs = run_concurrently(
        spark,
        publish_preview,
        *(partial(publish_report, *item) for item in _REPORTS.items()),
    )
    return reduce(DataFrame.unionByName, metric_dfs)
