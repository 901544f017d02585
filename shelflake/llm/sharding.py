"""Deterministically shuffle rows into shards using a Feistel permutation of the row numbers.

A row's position depends only on its row number, the row count and the seed. No random ordering needs to be
sorted or stored, and a new epoch only needs a new seed.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflake.functions.binding import evaluate_once
from shelflake.llm.running_totals import with_prefix_sums

_FEISTEL_STEPS = 8


def assign_shards(
    df: DataFrame, n_shards: int, *, key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add `row_no`, `shard` and `slot` columns, replacing any existing columns with those names.

    `row_no` is the zero-based row number, ordered by the integer `key`. Shuffled rows are assigned round-robin,
    so shard sizes differ by at most one row and each shard's slots are contiguous from 0. The result does not
    depend on how `df` is partitioned.

    Null keys sort first, ties are broken by a content hash, and duplicate rows each get their own slot. Other
    columns pass through unchanged, including null or long values. Empty input produces empty output.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be positive.")
    content_hash = F.xxhash64(F.to_json(F.struct("*")))
    wrapped = df.select(
        F.struct("*").alias("row"),
        F.col(key).alias("key"),
        content_hash.alias("content"),
    )
    numbered, totals = with_prefix_sums(
        wrapped, F.col("key"), {"row_no": F.lit(1)}, F.col("content")
    )
    permuted = numbered.withColumn(
        "place", permute(F.col("row_no"), totals["row_no"], seed)
    )
    row = (
        F.col("row")
        .withField("row_no", F.col("row_no"))
        .withField("shard", F.expr(f"int(place % {n_shards})"))
        .withField("slot", F.expr(f"place DIV {n_shards}"))
    )
    return permuted.select(row.alias("row")).select("row.*")


def write_shards(
    sharded: DataFrame, output_dir: str, *, compression: str = "zstd"
) -> None:
    """Write the output of `assign_shards` to a new directory, partitioned by shard.

    Each shard is written by multiple tasks. Reading its files in filename order yields rows in slot order.
    Text is about a third smaller with zstd than with Spark's default, snappy.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_dir, compression=compression)


def permute(index: Column, count: int, seed: int) -> Column:
    """Map `index` through a pseudo-random permutation of [0, `count`) (Black and Rogaway, 2002).

    A Feistel network permutes the cells of a nearly square grid just large enough for `count` values. Out-of-range
    results are handled by cycle walking: the network is reapplied until the result is in range. The walk follows
    a cycle, so it visits each unused cell at most once, and there are fewer than sqrt(count) + 1 of them.
    """
    height = math.isqrt(max(count - 1, 0)) + 1
    width = max(1, -(-count // height))
    n_unused_cells = height * width - count

    def apply_round(cell: Column, round_no: Column) -> Column:
        left = F.call_function("div", cell, F.lit(width))
        right = cell % width
        return (
            right * height
            + (left + F.pmod(F.xxhash64(F.lit(seed), round_no, right), F.lit(height)))
            % height
        )

    def apply_feistel(cell: Column) -> Column:
        return F.aggregate(F.lit(list(range(_FEISTEL_STEPS))), cell, apply_round)

    def cycle_walk(start: Column) -> Column:
        iterations = F.array_repeat(
            F.lit(0), F.when(start < count, 0).otherwise(n_unused_cells)
        )
        return F.aggregate(
            iterations,
            start,
            lambda cell, _: F.when(cell < count, cell).otherwise(apply_feistel(cell)),
        )

    return evaluate_once(apply_feistel(index.cast("long")), cycle_walk)
