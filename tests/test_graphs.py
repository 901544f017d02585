"""Tests for connected components and product PageRank, checked against naive set merging and a direct linear solve."""

import random

import numpy as np
import pytest

from shelflake.operators.graphs import connected_components
from shelflake.plans import catalog
from tests.support import (
    detail,
    run_reference_query,
    make_df,
    make_response,
    collect_sorted_rows,
    write_tables,
)


def assert_is_page_rank(
    result_df, products: set[int], edges: set[tuple[int, int]]
) -> None:
    nodes = sorted(products | {target for _, target in edges})
    node_index = {node: index for index, node in enumerate(nodes)}
    adjacency = np.zeros((len(nodes), len(nodes)))
    for source, target in edges:
        adjacency[node_index[target], node_index[source]] = 1
    in_degrees = adjacency.sum(axis=1)
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    teleport = np.full(len(nodes), 0.15 / len(nodes))
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * adjacency / adjacency.sum(axis=0), teleport
    )

    actual = collect_sorted_rows(result_df)
    assert [row[:3] for row in actual] == [
        (node, node in products, in_degrees[node_index[node]]) for node in nodes
    ]
    assert [row[3] for row in actual] == pytest.approx(scores, rel=0.001)
    assert sum(row[3] for row in actual) == pytest.approx(1)


def test_connected_components_with_long_chain_star_and_random_edges(spark):
    rng = random.Random(3)
    edges = [(node, node + 1) for node in range(1000, 1500)]
    edges += [(2**62, leaf) for leaf in range(-300, 0)]
    edges += [(rng.randrange(200), rng.randrange(200)) for _ in range(110)] + [
        (900, 900)
    ]
    components = {}
    for source, target in edges:
        component = components.get(source, {source}) | components.get(target, {target})
        components.update(dict.fromkeys(component, component))

    source, target = map(list, zip(*edges))
    actual = dict(
        collect_sorted_rows(
            connected_components(make_df(spark, source=source, target=target))
        )
    )
    assert actual == {
        node: min(component)
        for node, component in components.items()
        if len(component) > 1
    }


def test_page_rank_with_hub_cycles_and_invalid_edges(spark, tmp_path):
    recommendations = {leaf: [1] for leaf in range(100, 160)}
    recommendations |= {
        1: [2],
        2: [1],
        10: [11],
        11: [12],
        12: [13],
        13: [14],
        14: [10],
        15: [10],
    }
    recommendations |= {20: [20, "21", 21, None, "n/a", 2**40], 21: [], 22: [20, 1]}
    bronze_rows = [
        make_response(
            product,
            product,
            "productDetail",
            detail(1, related_commodity=[{"id": target} for target in targets]),
        )
        for product, targets in recommendations.items()
    ]
    edges = {
        (product, target)
        for product, targets in recommendations.items()
        for target in targets
        if isinstance(target, int) and target != product
    }
    result_df = catalog.related_product_rank(
        spark, write_tables(tmp_path, bronze_raw_responses=bronze_rows)
    )
    assert_is_page_rank(result_df, set(recommendations), edges)


def test_page_rank_on_sample_data(spark, sample_dir):
    products = set(
        run_reference_query("silver_product", sample_dir)["product_id"].to_pylist()
    )
    edges = {
        row[:2]
        for row in collect_sorted_rows(
            run_reference_query("related_product_rows", sample_dir)
        )
    }
    assert_is_page_rank(
        catalog.related_product_rank(spark, sample_dir), products, edges
    )


def test_page_rank_handles_empty_input(spark, empty_dir):
    assert collect_sorted_rows(catalog.related_product_rank(spark, empty_dir)) == []
