"""Reuse an expensive subexpression within a column expression without recomputing it."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Spark does not reuse subexpressions across branches or lambdas."""
    return F.get(F.transform(F.array(value), lambda bound: func(bound)), 0)
