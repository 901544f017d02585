"""Tests that jobs scale to large clusters: plans are efficient and no single task processes all rows of a hot key."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflake.lake import Lake
from shelflake.operators import silver
from shelflake.operators.bronze import compact_responses
from shelflake.operators.joins import lookup_join
from shelflake.operators.ranking import get_latest_per_key, get_top_n_per_group
from shelflake.operators.sequences import with_consecutive_runs
from shelflake.plans import (
    bronze,
    catalog,
    discovery,
    ingest,
    loads,
    pricing,
    profile,
    reviews,
)
from shelflake.sources.schemas import BRONZE, ENDPOINTS
from tests.support import make_response, write_tables

# Jobs that run as a single query plan, mapped to the number of endpoints they read.
ENDPOINTS_READ = {
    bronze.batch_report: 1,
    bronze.product_key_mismatches: 1,
    profile.price_by_section: 1,
    profile.price_by_rating_box: 1,
    profile.profile_price_hist: 1,
    profile.price_outliers: 1,
    profile.corr_matrix: 2,
    catalog.spec_coverage: 1,
    catalog.related_product_rows: 1,
    pricing.price_category_baseline: 1,
    reviews.review_sentiment_terms: 1,
    reviews.review_top_pros_cons: 2,
}


def get_final_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan, excluding the initial plan nodes that AQE replaced."""
    df.collect()
    plan_tree = df._jdf.queryExecution().executedPlan().toString()
    final_nodes, max_indent = [], math.inf
    for indent, node in re.findall(r"^([ :]*)[+:]- (.*)", plan_tree, re.MULTILINE):
        if len(indent) <= max_indent:
            max_indent = len(indent) if node == "== Initial Plan ==" else math.inf
            final_nodes.append(node)
    return "\n".join(final_nodes)


def largest_share(df: DataFrame, partition_expr: Column) -> float:
    """Return the fraction of rows in the largest partition, as identified by `partition_expr`."""
    partition_ids = df.withColumn("part", partition_expr).toArrow()["part"].to_pylist()
    return max(Counter(partition_ids).values()) / len(partition_ids)


@pytest.fixture(scope="module")
def skewed(spark) -> DataFrame:
    """Return a DataFrame where two thirds of the rows share a key, in a session with a 20 KB skew threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    return session.range(120_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, id, -1) AS key", "id"
    )


@pytest.mark.parametrize("job", ENDPOINTS_READ, ids=lambda job: job.__name__)
def test_scans_each_endpoint_once_without_python_udfs_or_cross_joins(
    cluster_like, tiny_dir, job
):
    plan = get_final_plan(job(cluster_like, tiny_dir))
    assert plan.count("FileScan") == ENDPOINTS_READ[job]
    assert not re.search("Python|CartesianProduct|NestedLoopJoin", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, tiny_dir, output_dir, capsys
):
    ingest.bronze_ingest(spark, tiny_dir, output_dir)
    silver.products(Lake(spark, tiny_dir, output_dir).bronze(), ["price"]).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert re.search(
        r"PushedFilters: .*EqualTo\(endpoint,productDetail\).*EqualTo\(http_status,200\)",
        plan,
    )
    assert re.search(r"PartitionFilters: .*= productDetail", plan)
    assert not any(
        unused_field in plan
        for unused_field in ("source_url", "request_params", "parameterGroups")
    )


def test_next_batch_avoids_full_queue_sort(cluster_like, tiny_dir):
    plan = get_final_plan(discovery.queue_next_batch(cluster_like, tiny_dir))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_compaction_does_not_sort_response_bodies(cluster_like, tiny_dir):
    plan = get_final_plan(compact_responses(Lake(cluster_like, tiny_dir).bronze()))
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
    assert not any(
        "Sort" in node and "raw_response" in node for node in plan.splitlines()
    )


@pytest.mark.parametrize(
    "job",
    [bronze.bronze_validation, bronze.bronze_jsonl_export],
    ids=lambda job: job.__name__,
)
def test_partitioned_write_does_not_sort_response_bodies(
    spark, tmp_path, output_dir, job
):
    responses = [
        make_response(i, 1, ENDPOINTS[i % 3], "{}" if i % 4 else None)
        for i in range(24)
    ]
    job(
        spark,
        write_tables(tmp_path / "raw", bronze_raw_responses=responses),
        output_dir,
    )
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    plan = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )
    assert "WriteFiles" in plan and output_dir in plan and "Sort" not in plan
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


def test_reports_on_materialized_layers_do_not_read_bronze(spark, tiny_dir, output_dir):
    loads.medallion_full_refresh(spark, tiny_dir, output_dir)
    for job in (profile.price_by_section, reviews.review_monthly_trend):
        assert not any(
            BRONZE.name in file
            for file in job(spark, tiny_dir, output_dir).inputFiles()
        )


def test_hot_key_is_reduced_before_shuffle(skewed):
    latest_plan = get_final_plan(get_latest_per_key(skewed, ["key"], ["id"]))
    assert latest_plan.index("Exchange") < latest_plan.index("partial_max_by")
    top_n_plan = get_final_plan(
        get_top_n_per_group(skewed, ["key"], [F.desc("id")], 10)
    )
    assert re.search(r"Exchange.*WindowGroupLimit[^\n]*Partial", top_n_plan, re.DOTALL)


def test_join_with_own_aggregate_splits_skewed_partition(skewed):
    joined_df = lookup_join(skewed, skewed.groupBy("key").count(), ["key"], "inner")
    assert largest_share(joined_df, F.spark_partition_id()) < 0.1


def test_consecutive_runs_distributes_hot_key_across_tasks(skewed):
    runs_df = with_consecutive_runs(skewed, ["key"], ["id"], ["id"])
    task_output_df = skewed.sparkSession.read.parquet(*runs_df.inputFiles())
    assert largest_share(task_output_df, F.input_file_name()) < 0.3
