"""Tests that shard assignment is a reproducible permutation and handles skewed keys."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelflake.llm import running_totals
from shelflake.llm.sharding import assign_shards, permute, write_shards
from tests.llm.corpus import EDGE_CASE_ROWS, assert_runs_in_the_jvm, documents
from tests.support import collect_sorted_rows

CORPUS = [
    *EDGE_CASE_ROWS,
    *((doc_id * 7, f"text {doc_id}") for doc_id in range(100)),
    *((3, str(n)) for n in range(60)),
]


def test_permute_is_bijective_and_uncorrelated(spark):
    counts = [1, 2, 3, 5, 10, 17, 64, 65, 997, 1001]
    columns = (
        F.when(F.col("id") < count, permute(F.col("id"), count, 3)).alias(str(count))
        for count in counts
    )
    table = spark.range(max(counts)).select(*columns).toArrow()
    for count in counts:
        assert sorted(table[str(count)].drop_null().to_pylist()) == list(range(count))
    positions = table["1001"].to_numpy()
    assert (
        abs(np.corrcoef(positions, np.arange(1001))[0, 1])
        < 0.1
        > abs(np.corrcoef(positions[1:], positions[:-1])[0, 1])
    )


def test_large_counts_do_not_overflow(spark):
    count = 2**62 + 12345
    positions = {
        pos
        for (pos,) in spark.range(count - 50, count)
        .select(permute(F.col("id"), count, 0))
        .collect()
    }
    assert len(positions) == 50 and 0 <= min(positions) and max(positions) < count


def test_shards_are_balanced_contiguous_and_preserve_all_rows(cluster_like):
    docs_df = documents(cluster_like, CORPUS)
    sharded_df = assign_shards(docs_df.withColumn("slot", F.lit("replaced")), 7)
    assert_runs_in_the_jvm(sharded_df)
    rows = sorted(sharded_df.collect(), key=lambda row: row.row_no)
    assert [row.row_no for row in rows] == list(range(len(CORPUS)))
    assert sorted(row.slot * 7 + row.shard for row in rows) == list(range(len(CORPUS)))
    assert [row.doc_id for row in rows] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in CORPUS if doc_id is not None),
    ]
    assert Counter(row[: len(docs_df.columns)] for row in rows) == Counter(
        map(tuple, docs_df.collect())
    )


def test_shard_assignment_depends_on_seed_not_input_order_or_partitioning(
    spark, cluster_like
):
    def collect_assignments(df, seed: int) -> list[tuple]:
        return collect_sorted_rows(
            assign_shards(df, 7, seed=seed).select("doc_id", "text", "shard", "slot")
        )

    baseline = collect_assignments(documents(spark, CORPUS), 1)
    assert baseline == collect_assignments(
        documents(cluster_like, CORPUS[::-1]).repartition(5), 1
    )
    assert baseline != collect_assignments(documents(spark, CORPUS), 2)


def test_hot_key_is_split_across_range_buckets(spark):
    skewed_df = spark.range(30_000).selectExpr(
        "if(id % 2 = 0, id, 7) AS key", "xxhash64(id) AS tie"
    )
    bucket_sizes_df = skewed_df.groupBy(
        running_totals._range_bucket_id(skewed_df, F.col("key"), F.col("tie"))
    ).count()
    assert max(size for _, size in bucket_sizes_df.collect()) < 3000


def test_written_shards_are_sorted_by_slot(cluster_like, tmp_path):
    write_shards(
        assign_shards(cluster_like.range(90), 2, key="id"), str(tmp_path / "shards")
    )
    part_files = sorted(map(str, (tmp_path / "shards" / "shard=1").glob("*.parquet")))
    assert len(part_files) > 1
    assert [
        row.slot
        for path in part_files
        for row in cluster_like.read.parquet(path).collect()
    ] == list(range(45))


def test_written_shards_compress_better_than_default_codec(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.parquet.compression.codec", "snappy")
    words_expr = (
        "transform(sequence(1, 2000), n -> concat('word', pmod(hash(id, n), 5000)))"
    )
    docs_df = session.range(100, numPartitions=2).selectExpr(
        "id AS doc_id", f"array_join({words_expr}, ' ') AS text"
    )
    docs_df.write.parquet(str(tmp_path / "plain"))
    write_shards(assign_shards(docs_df, 2), str(tmp_path / "shards"))
    sizes = {
        directory.name: sum(path.stat().st_size for path in directory.rglob("part-*"))
        for directory in tmp_path.iterdir()
    }
    assert sizes["shards"] < 0.75 * sizes["plain"]
    assert collect_sorted_rows(
        session.read.parquet(str(tmp_path / "shards")).select("doc_id", "text")
    ) == collect_sorted_rows(docs_df)


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(documents(spark, []), 3).collect() == []
    with pytest.raises(ValueError):
        assign_shards(documents(spark, []), 0)
