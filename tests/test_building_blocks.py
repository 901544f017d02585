"""Tests for the generic operators on data with skewed keys, checked against brute-force results."""

import random
from collections import defaultdict
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelflake.operators.joins import lookup_join, split_by_keys
from shelflake.operators.quantiles import summarize
from shelflake.operators.ranking import (
    get_latest_per_key,
    get_top_n,
    get_top_n_per_group,
)
from shelflake.operators.sequences import with_row_numbers, with_consecutive_runs
from tests.support import make_df, collect_sorted_rows

NUM_ROWS = 600
SKEWED_KEYS = ["hot"] * 12 + ["a", "z", "", None]


@pytest.fixture(scope="module")
def records() -> list[tuple]:
    """Generate (key, time, value) tuples with long runs of equal values."""
    rng = random.Random(1)
    return [
        (rng.choice(SKEWED_KEYS), time, rng.choice([1] * 20 + [2, None]))
        for time in range(NUM_ROWS)
    ]


@pytest.fixture(scope="module")
def table(cluster_like, records):
    key, time, value = map(list, zip(*records))
    return make_df(cluster_like, key=key, time=time, value=value).repartition(5)


@pytest.fixture(scope="module")
def groups(records) -> dict:
    by_key = defaultdict(list)
    for record in records:
        by_key[record[0]].append(record)
    return by_key


def test_returns_latest_row_per_key(table, groups):
    assert set(collect_sorted_rows(get_latest_per_key(table, ["key"], ["time"]))) == {
        group[-1] for group in groups.values()
    }


def test_returns_top_n_per_group_and_overall(table, groups, records):
    expected = {
        (*record, rank)
        for group in groups.values()
        for rank, record in enumerate(group[:3], start=1)
    }
    assert (
        set(
            collect_sorted_rows(get_top_n_per_group(table, ["key"], [F.asc("time")], 3))
        )
        == expected
    )
    assert set(collect_sorted_rows(get_top_n(table, [F.desc("time")], 2))) == {
        (*records[-1], 1),
        (*records[-2], 2),
    }


def test_row_numbers_are_contiguous_across_partitions(cluster_like):
    ids = [i * 7919 % 1009 for i in range(500)]
    numbered_df, count = with_row_numbers(
        make_df(cluster_like, id=ids).repartition(3), "id", "row_no"
    )
    assert count == len(ids)
    assert collect_sorted_rows(numbered_df) == [
        (row_id, row_no) for row_no, row_id in enumerate(sorted(ids), start=1)
    ]


def test_quantiles_are_weighted_by_frequency(cluster_like):
    counts_df = make_df(
        cluster_like, key=["a"] * 4, value=[1.0, 2.0, 10.0, 1.0], times=[1, 1, 4, 2]
    )
    actual_df = summarize(
        counts_df, ["key"], "value", {"low": 0.25, "middle": 0.5}, frequency="times"
    )
    assert collect_sorted_rows(actual_df) == [("a", 1.0, 6.0)]


def test_joins_are_null_safe(cluster_like, table, groups):
    labels_df = make_df(cluster_like, key=[None, "a"], label=["no key", "first"])
    counts = dict(
        collect_sorted_rows(
            lookup_join(table, labels_df, ["key"], "inner").groupBy("label").count()
        )
    )
    assert counts == {"no key": len(groups[None]), "first": len(groups["a"])}
    matched_df, unmatched_df = split_by_keys(table, labels_df.union(labels_df), ["key"])
    assert (matched_df.count(), unmatched_df.count()) == (
        sum(counts.values()),
        NUM_ROWS - sum(counts.values()),
    )


def test_consecutive_runs_continue_across_partitions(table, groups):
    expected = {}
    for group in groups.values():
        previous = None
        for run_no, (value, run) in enumerate(
            groupby(group, key=lambda record: record[2]), start=1
        ):
            for position, (_, time, _) in enumerate(run):
                expected[time] = (previous, position == 0, run_no)
                previous = {"value": value}
    actual_df = with_consecutive_runs(table, ["key"], ["time"], ["value"]).select(
        "time", "previous", "starts_run", "run_no"
    )
    assert {
        time: tuple(rest) for time, *rest in collect_sorted_rows(actual_df)
    } == expected


def test_single_run_can_span_all_partitions(table):
    runs_df = with_consecutive_runs(
        table.withColumn("value", F.lit(None).cast("int")), [], ["time"], ["value"]
    )
    assert collect_sorted_rows(
        runs_df.groupBy("run_no").agg(F.count("*"), F.count_if("starts_run"))
    ) == [(1, NUM_ROWS, 1)]


def test_quantiles_match_numpy(cluster_like):
    rng = random.Random(2)
    samples = {
        "long tail": [rng.lognormvariate(5, 3) for _ in range(500)],
        "within one band": [1000 + rng.random() for _ in range(200)],
        "mostly equal": [9.99] * 300 + [1.0, 20.0],
        "around zero": [-1e300, -2.0, -0.0, 0.0, 1e-300, 3.0],
        "single": [7.0],
        None: [1.0, 2.0],
    }
    quantiles = {
        "least": 0.0,
        "lower": 0.25,
        "median": 0.5,
        "high": 0.9,
        "greatest": 1.0,
    }
    name, value = zip(
        *(
            (name, value)
            for name, values in samples.items()
            for value in (*values, None)
        )
    )
    df = make_df(cluster_like, name=list(name), value=list(value))
    actual = {
        name: stats
        for name, *stats in collect_sorted_rows(
            summarize(df, ["name"], "value", quantiles, F.count("value"))
        )
    }
    assert actual == {
        name: pytest.approx(
            [len(values), *np.quantile(values, list(quantiles.values()))], rel=1e-12
        )
        for name, values in samples.items()
    }
