"""Global running totals that avoid a single-partition window."""

from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKETS_PER_PARTITION = 4
# A hot key with more rows than one bucket is split into 2 ** _HOT_KEY_BITS sub-buckets.
_HOT_KEY_BITS = 10


def with_prefix_sums(
    df: DataFrame,
    key: Column,
    amounts: Mapping[str, Column],
    tiebreaker: Column | None = None,
) -> tuple[DataFrame, dict[str, int]]:
    """Add exclusive prefix sums of the integer `amounts`, and return the result with the grand totals.

    Rows are ordered by the integer `key`, nulls first, then by the 64-bit hash `tiebreaker`, and split into evenly
    sized range buckets. Only bucket totals are collected; a window computes the sums within each bucket.
    Bucket boundaries affect load balancing, never the result. `df` is scanned three times.
    """
    key = F.coalesce(key.cast("long"), F.lit(-(2**63)))
    tiebreaker = F.lit(0).cast("long") if tiebreaker is None else tiebreaker
    bucket_id = _range_bucket_id(df, key, tiebreaker)
    sums = [F.sum(amount).alias(name) for name, amount in amounts.items()]
    bucket_totals = sorted(df.groupBy(bucket_id.alias("slice_no")).agg(*sums).collect())
    offsets = {
        name: [0, *accumulate(row[name] for row in bucket_totals)] for name in amounts
    }

    index = _count_below([row.slice_no for row in bucket_totals], bucket_id)
    w = (
        Window.partitionBy(bucket_id)
        .orderBy(key, tiebreaker)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    prefix_sums = {
        name: _long_array(offsets[name])[index] + F.sum(amount).over(w) - amount
        for name, amount in amounts.items()
    }
    return df.withColumns(prefix_sums), {name: offsets[name][-1] for name in amounts}


def _range_bucket_id(df: DataFrame, key: Column, tiebreaker: Column) -> Column:
    """Return a bucket ID that is non-decreasing in sort order, with roughly equal row counts per bucket."""
    n_buckets = _BUCKETS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    quantiles = F.expr(
        f"array({', '.join(f'{i / n_buckets}D' for i in range(1, n_buckets))})"
    )
    boundaries = Counter(
        df.agg(F.percentile_approx(key, quantiles, 10 * n_buckets)).first()[0] or []
    )
    bucket_id = F.shiftleft(
        _count_below(sorted(boundaries), key).cast("long"), _HOT_KEY_BITS + 1
    )
    hot_keys = [boundary for boundary, count in boundaries.items() if count > 1]
    if not hot_keys:
        return bucket_id
    # A hot key is a bucket boundary, so it is the last key in its bucket.
    sub_bucket = F.shiftright(tiebreaker, 64 - _HOT_KEY_BITS) + 2**_HOT_KEY_BITS
    return bucket_id + F.when(
        F.array_contains(_long_array(hot_keys), key), sub_bucket
    ).otherwise(0)


def _count_below(sorted_values: Sequence[int], value: Column) -> Column:
    """Count the elements of `sorted_values` that are less than `value`, using binary search."""
    values = _long_array(sorted_values)
    steps = F.lit([1 << bit for bit in range(len(sorted_values).bit_length(), -1, -1)])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda count, step: count
        + F.when(F.get(values, count + step - 1) < value, step).otherwise(0),
    )


def _long_array(values: Sequence[int]) -> Column:
    return F.from_json(F.lit(str(list(values))), "array<long>")
