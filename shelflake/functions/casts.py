"""Strict casts for JSON scalars that were read as strings.

The shop sends numbers and booleans quoted or unquoted, and occasionally sends text such as "n/a" or "50+"
instead. A value that is invalid for its type becomes null instead of failing the job. Spark's built-in casts
are too lenient for this: they would accept "NaN", " 12 ", "1d" and "yes".
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_JSON_NUMBER = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
_INTEGER_PATTERN = r"\A-?[0-9]+\z"


def as_double(text: Column) -> Column:
    """Cast a finite JSON number to a double. Anything else becomes null."""
    number = text.try_cast("double")
    return F.when(text.rlike(_JSON_NUMBER) & (F.abs(number) < math.inf), number)


def as_int(text: Column) -> Column:
    """Cast digits with an optional minus sign to a 32-bit integer, or null if invalid or out of range."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def as_bigint(text: Column) -> Column:
    """Cast digits with an optional minus sign to a 64-bit integer, or null if invalid or out of range."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def as_boolean(text: Column) -> Column:
    """Cast exactly `true` or `false` to a boolean. Anything else becomes null."""
    return F.when(text.isin("true", "false"), text == "true")
