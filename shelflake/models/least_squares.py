"""Ordinary least squares in a single distributed pass.

Spark aggregates the means and covariances into one row, whose size depends only on the number of columns. That
row is collected and the system is solved on the driver. MLlib's solver is not used because it returns an
arbitrary solution when there is no unique one, and these coefficients are meant to be interpreted.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shelflake.sources.literals import create_literal_table

# A correlation matrix with an eigenvalue below this threshold is singular up to floating-point error.
_SINGULARITY_TOLERANCE = 1e-12


def fit(df: DataFrame, predictors: Sequence[str], target: Column) -> DataFrame:
    """Fit OLS on rows with no null predictor or target; return one row per predictor and one for the intercept.

    Coefficients and `r_squared` are null if the solution is not unique. `r_squared` is also null if the target
    is constant.
    """
    complete_cases = df.select(
        *(F.col(name).cast("double") for name in predictors), target.alias("target")
    ).dropna()
    columns = complete_cases.columns
    moments = complete_cases.agg(
        F.count("*").alias("row_count"),
        F.array(*map(F.avg, columns)).alias("means"),
        F.array(*(F.expr(f"min({name}) < max({name})") for name in columns)).alias(
            "varies"
        ),
        F.array(
            *(F.covar_pop(a, b) for a, b in combinations_with_replacement(columns, 2))
        ).alias("covariances"),
    ).first()
    coefficients, r_squared = _solve(moments) or ([None] * len(columns), None)
    terms = zip((*predictors, "intercept"), coefficients)
    return create_literal_table(
        df.sparkSession,
        [
            (term, coefficient, moments.row_count, r_squared)
            for term, coefficient in terms
        ],
        "term string, coefficient double, row_count bigint, r_squared double",
    )


def _solve(moments: Row) -> tuple[list[float], float | None] | None:
    """Return the coefficients (slopes, then intercept) and R squared, or None if the solution is not unique."""
    n_columns = len(moments.means)
    if moments.row_count < n_columns or not all(moments.varies[:-1]):
        return None
    upper_triangle = np.zeros((n_columns, n_columns))
    upper_triangle[np.triu_indices(n_columns)] = moments.covariances
    covariance = upper_triangle + np.triu(upper_triangle, 1).T
    cov_xx = covariance[:-1, :-1]
    cov_xy = covariance[:-1, -1]

    # Sales and rates differ by many orders of magnitude, so standardize the predictors before solving.
    std_devs = np.sqrt(np.diag(cov_xx))
    correlation = cov_xx / np.outer(std_devs, std_devs)
    if np.linalg.eigvalsh(correlation)[0] < _SINGULARITY_TOLERANCE:
        return None
    slopes = np.linalg.solve(correlation, cov_xy / std_devs) / std_devs
    intercept = moments.means[-1] - slopes @ moments.means[:-1]
    r_squared = (
        float(slopes @ cov_xy / covariance[-1, -1]) if moments.varies[-1] else None
    )
    return [*slopes.tolist(), float(intercept)], r_squared
