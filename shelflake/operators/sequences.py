"""Skew-resistant window operations over each key's ordered rows.

A window partitioned by key alone would send all rows of a hot key to one task. This module instead
range-partitions the table evenly by key and sort order, so a hot key spans many partitions, and evaluates
windows within each partition. When a key crosses into the next partition, one small boundary row carries
over the state from the preceding partitions.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelflake.operators.joins import lookup_join
from shelflake.sources.scratch import materialize

# Number of low bits in `monotonically_increasing_id` that hold the row index within a partition.
_ROW_ID_BITS = 33


def with_consecutive_runs(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Identify each key's runs of consecutive rows with equal `columns`, using null-safe equality.

    Adds `previous`, a struct of `columns` from the key's previous row (null for its first row), `starts_run`,
    and `run_no`, the 1-based run number within the key. `order_by` must be unique within each key.
    """
    values = F.struct(*columns)

    def find_runs(partitioned_df: DataFrame, window: WindowSpec) -> DataFrame:
        run_no = F.count_if(~F.equal_null("previous", values)).over(
            _cumulative_window(window)
        )
        return partitioned_df.withColumn(
            "previous", F.lag(values).over(window)
        ).withColumn("run_no", run_no)

    local_runs = _apply_within_range_partitions(df, key_cols, order_by, find_runs)
    # Safe to broadcast: there is at most one boundary row per shuffle partition, regardless of table size.
    boundaries = F.broadcast(
        _get_partition_boundaries(local_runs, key_cols, order_by, values)
    )
    return (
        lookup_join(local_runs, boundaries, [*key_cols, "_slice"])
        .withColumn("previous", F.coalesce("previous", "_previous_at_seam"))
        .withColumn("starts_run", ~F.equal_null("previous", values))
        .withColumn("run_no", F.expr("run_no + coalesce(_runs_before_seam, 0)"))
        .drop("_slice", "_previous_at_seam", "_runs_before_seam")
    )


def forward_fill(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str], column: str
) -> DataFrame:
    """Replace each null in `column` with the last preceding non-null value for the same key."""

    def fill_nulls(input_df: DataFrame, window: WindowSpec) -> DataFrame:
        return input_df.withColumn(
            column, F.last(column, ignorenulls=True).over(_cumulative_window(window))
        )

    locally_filled = _apply_within_range_partitions(df, key_cols, order_by, fill_nulls)
    last_row = F.max_by(
        F.struct(F.struct(*key_cols).alias("key"), column),
        F.struct(*key_cols, *order_by),
    )
    boundaries = (
        locally_filled.groupBy("_slice")
        .agg(last_row.alias("tail"))
        .select("_slice", "tail.*")
        .transform(fill_nulls, Window.partitionBy("key").orderBy("_slice"))
        .select(
            "key.*",
            F.lead("_slice").over(Window.orderBy("_slice")).alias("_slice"),
            F.col(column).alias("_carry"),
        )
    )
    joined = lookup_join(locally_filled, F.broadcast(boundaries), [*key_cols, "_slice"])
    return joined.withColumn(column, F.coalesce(column, "_carry")).drop(
        "_slice", "_carry"
    )


def with_row_numbers(
    df: DataFrame, order_by: str, output_col: str
) -> tuple[DataFrame, int]:
    """Add global 1-based row numbers ordered by a unique column, and return the result with its row count."""
    # The ID's low bits give the row index within a partition, avoiding the extra shuffle a window would need.
    local_row_number = F.monotonically_increasing_id() % 2**_ROW_ID_BITS + 1
    ordered = df.repartitionByRange(order_by).sortWithinPartitions(order_by)
    partitioned = materialize(
        ordered.withColumns(
            {"_slice": F.spark_partition_id(), output_col: local_row_number}
        )
    )
    sizes = dict(partitioned.groupBy("_slice").count().collect())
    offsets = list(
        accumulate(
            (sizes.get(index, 0) for index in range(max(sizes, default=0) + 1)),
            initial=0,
        )
    )
    partition_offset = F.from_json(F.lit(str(offsets)), "array<long>")[F.col("_slice")]
    return (
        partitioned.withColumn(output_col, partition_offset + F.col(output_col)).drop(
            "_slice"
        ),
        offsets[-1],
    )


def _apply_within_range_partitions(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    func: Callable[[DataFrame, WindowSpec], DataFrame],
) -> DataFrame:
    """Add the range partition ID as `_slice` and apply `func` within each partition.

    Range boundaries are sampled, so the result is materialized to keep them stable.
    """
    # Sampling takes a separate pass; caching avoids recomputing `df` for the shuffle.
    cached = df.withColumn("_slice", F.lit(0)).persist()
    try:
        partitioned = cached.repartitionByRange(*key_cols, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
        return materialize(
            func(
                partitioned, Window.partitionBy(*key_cols, "_slice").orderBy(*order_by)
            )
        )
    finally:
        cached.unpersist()


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _get_partition_boundaries(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str], values: Column
) -> DataFrame:
    """Return one boundary row for each partition whose first key continues from an earlier partition."""
    run_state = F.struct(
        F.struct(*key_cols).alias("key"), values.alias("values"), "run_no"
    )
    sort_key = F.struct(*key_cols, *order_by)
    # A run that crosses the boundary was counted in both partitions, so subtract it once.
    completed_runs = F.expr("before.run_no - int(before.values <=> head.values)")
    return (
        df.groupBy("_slice")
        .agg(
            F.min_by(run_state, sort_key).alias("head"),
            F.max_by(run_state, sort_key).alias("tail"),
        )
        .withColumn("before", F.lag("tail").over(Window.orderBy("_slice")))
        .filter("head.key <=> before.key")
        .withColumn(
            "_runs_before_seam",
            F.sum(completed_runs).over(
                Window.partitionBy("head.key").orderBy("_slice")
            ),
        )
        .selectExpr(
            "head.key.*",
            "_slice",
            "before.values AS _previous_at_seam",
            "_runs_before_seam",
        )
    )
