"""Exact quantiles for arbitrarily large groups.

Spark's `percentile` holds all distinct values of a group in one task's memory. This module instead counts
each distinct value and assigns it to a narrow logarithmic bucket (the `band` column). The bucket counts
identify which bucket contains a target rank, and only that bucket's distinct values are sorted.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUARTILES = {"q1_price": 0.25, "median_price": 0.5, "q3_price": 0.75}
MEDIAN = {"median_price": 0.5}

# Each bucket is 0.4% wide. Values up to ten million span about 4,000 buckets, regardless of row count.
_BUCKETS_PER_LOG_UNIT = 256


def summarize(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    *aggregates: Column,
    frequency: str | None = None,
) -> DataFrame:
    """Return one row per group with `aggregates` and the named quantiles of the finite numbers in `value_col`.

    Quantile q is linearly interpolated at index q * (n - 1) of the n sorted non-null values. To avoid a join,
    the quantiles are unioned into the final aggregation as extra rows with nulls in all other columns, so
    `aggregates` must ignore nulls: count a column, not `*`. For pre-aggregated input, `frequency` names the
    column holding the number of observations each row represents.
    """
    contributions = _compute_quantile_contributions(
        df,
        group_cols,
        value_col,
        quantiles,
        F.sum(frequency) if frequency else F.count("*"),
    )
    return (
        df.unionByName(contributions, allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(*aggregates, *(F.sum(name).alias(name) for name in quantiles))
    )


def _compute_quantile_contributions(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    count_expr: Column,
) -> DataFrame:
    """Return the one or two weighted values per group that sum to each quantile."""
    bucket = F.floor(
        F.signum("value") * F.log1p(F.abs("value")) * _BUCKETS_PER_LOG_UNIT
    )
    value_counts = (
        df.filter(F.isnotnull(value_col))
        .groupBy(
            F.struct(*group_cols).alias("group"),
            F.col(value_col).cast("double").alias("value"),
        )
        .agg(count_expr.alias("size"))
        .withColumn("band", bucket)
    )
    weights = {
        name: _interpolation_weight(quantile) for name, quantile in quantiles.items()
    }
    has_target_rank = F.greatest(F.lit(0.0), *weights.values()) > 0

    bucket_window = Window.partitionBy("group").orderBy("band")
    group_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    target_buckets = (
        value_counts.groupBy("group", "band")
        .agg(F.sum("size").alias("size"))
        .withColumns(
            {
                "end": F.sum("size").over(bucket_window),
                "total": F.sum("size").over(group_window),
            }
        )
        .filter(has_target_rank)
        .selectExpr("group", "band", "total", "end - size AS below_band")
    )
    value_window = Window.partitionBy("group", "band").orderBy("value")
    return (
        value_counts.join(target_buckets, ["group", "band"])
        .withColumn("end", F.col("below_band") + F.sum("size").over(value_window))
        .filter(has_target_rank)
        .select(
            "group.*",
            *(
                (weight * F.col("value")).alias(name)
                for name, weight in weights.items()
            ),
        )
    )


def _interpolation_weight(quantile: float) -> Column:
    """Return the weight that ranks in [`end - size`, `end`), out of `total`, contribute to a quantile."""
    target_rank = f"{quantile}D * (total - 1)"
    return F.expr(
        f"greatest(0D, least(1D, end - {target_rank}, {target_rank} + 1 - (end - size)))"
    )
