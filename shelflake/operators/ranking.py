"""Latest-record and top-N selection without shuffling an entire group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# In a global top-N, every task sends its local top rows to a single final task, so cap the task count.
_MAX_TOP_TASKS = 1024


def get_latest_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str | Column],
    *aggregates: Column
) -> DataFrame:
    """Return the row with the greatest `order_by` per key, plus any `aggregates`. Null keys compare equal.

    Partial aggregation runs before the shuffle, so a hot key shuffles only one row per task.
    """
    values = F.struct(*(name for name in df.columns if name not in key_cols))
    latest = df.groupBy(*key_cols).agg(
        F.max_by(values, F.struct(*order_by)).alias("_latest"), *aggregates
    )
    return latest.select("*", "_latest.*").drop("_latest")


def get_top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top `n` rows per group, with their 1-based rank in `place`.

    Spark pushes a `row_number` limit of up to 1,000 into each task before the shuffle, so a hot group
    shuffles only `n` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= n)


def get_top_n(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the top `n` rows, with their 1-based rank in `place`. Per-task heaps avoid a full sort."""
    return rank_report_rows(
        df.coalesce(_MAX_TOP_TASKS).orderBy(*order_by).limit(n), order_by, "place"
    )


def rank_report_rows(
    report: DataFrame, order_by: Sequence[Column], rank_col: str
) -> DataFrame:
    """Add a 1-based row number. Runs in a single task, so use it only on limited or aggregated reports."""
    return report.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
