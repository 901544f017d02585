"""Small DataFrames built from literals, such as report labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def create_literal_table(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Inline a small table in the query plan, so the optimizer knows its size and no Python worker starts."""
    records = F.array(
        *(F.struct(*map(F.lit, row)).cast(f"struct<{schema}>") for row in rows)
    )
    return (
        spark.sql("SELECT 1")
        .select(F.inline(records.cast(f"array<struct<{schema}>>")))
        .limit(len(rows))
    )
