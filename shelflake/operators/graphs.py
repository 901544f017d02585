"""Iterative graph algorithms implemented with joins and aggregations.

Each runs to convergence rather than for a fixed number of iterations and checkpoints its state to the shared
scratch directory, which truncates lineage and limits recomputation after an executor failure to one iteration.
"""

import math

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from shelflake.operators.joins import lookup_join
from shelflake.sources.scratch import IterationCheckpoint, materialize

# Hops between checkpoints. Rank in a cycle of 2, 3 or 6 nodes returns to its starting node after this many hops.
_HOPS_PER_PASS = 6


def shortest_path_depths(start_nodes: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Return every `node` reachable from `start_nodes` with its minimum `depth`, using breadth-first search.

    `adjacency` has one row per `node` with outgoing edges, with its `targets` as an array. It is read repeatedly.
    """
    visited = start_nodes.select("node", F.lit(0).alias("depth"))
    depth = 0
    checkpoint = IterationCheckpoint()
    while True:
        for _ in range(_HOPS_PER_PASS):
            visited = _expand_frontier(visited, adjacency, depth)
            depth += 1
        visited = checkpoint.replace(visited)
        if (
            visited.filter(F.col("depth") == depth)
            .join(adjacency, "node", "left_semi")
            .isEmpty()
        ):
            return visited


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` linked to another in `edges` (source, target) with the minimum node id of its `component`.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the neighbour with
    the minimum hash, shrinking the graph by a constant factor regardless of topology, until no edges remain.
    Labels are then propagated back through the merges. A chain of n nodes takes about log n iterations.
    """
    mappings = []
    # Retain each iteration's edges, since the mappings are derived from them. They shrink geometrically.
    remaining_edges = materialize(_to_undirected_edges(edges))
    while not remaining_edges.isEmpty():
        mapping = _select_representatives(remaining_edges, seed=len(mappings))
        mappings.append(mapping)
        for endpoint in ("source", "target"):
            mapped_edges = lookup_join(
                remaining_edges,
                mapping.withColumnRenamed("node", endpoint),
                [endpoint],
                "inner",
            )
            remaining_edges = mapped_edges.drop(endpoint).withColumnRenamed(
                "merged_into", endpoint
            )
        remaining_edges = materialize(_to_undirected_edges(remaining_edges))
    if not mappings:
        return remaining_edges.selectExpr("source AS node", "target AS component")

    labels = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = labels.selectExpr("node AS merged_into", "merged_into AS final")
        labels = lookup_join(mapping, final_labels, ["merged_into"]).selectExpr(
            "node", "coalesce(final, merged_into) AS merged_into"
        )
    labels = materialize(labels)
    component_ids = labels.groupBy("merged_into").agg(F.min("node").alias("component"))
    return lookup_join(labels, component_ids, ["merged_into"]).select(
        "node", "component"
    )


def page_rank(
    nodes: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute the PageRank `score` of each `node` to within a relative `tolerance` of the exact solution.

    `nodes` has one row for every node, with its distinct `targets` as an array. It is read repeatedly.

    Dangling nodes distribute their rank uniformly, just as teleportation does, so the scores are proportional
    to the solution x of x = 1 + A x, where A propagates damped rank along the edges. Every node starts with
    one unit of `pending` rank; each hop accumulates the pending rank and forwards it. The remaining pending
    rank is the residual of the equation, which gives an error bound for every node.

    Rank in a closed cycle decays slowest, but by a constant factor per pass. Once the rest of the residual
    is negligible, the tail of that geometric series is added in closed form.
    """
    adjacency = nodes.filter("size(targets) > 0").select("node", "targets")
    decay = damping**_HOPS_PER_PASS
    # Normalizing by the total rank can double the relative error.
    max_error = tolerance / (2 + tolerance)

    state = nodes.selectExpr("node", "0D AS rank", "1D AS pending")
    checkpoint = IterationCheckpoint()
    while True:
        state = checkpoint.replace(_propagate_rank(state, adjacency, damping))
        residual = state.selectExpr(
            "coalesce(max(pending), 0D) AS largest",
            "sum(pending) AS total",
            "max(pending / (rank + pending)) AS largest_share",
            f"max(abs(pending - {decay}D * pending_before)) / {1 - decay}D AS largest_beside_loops",
        ).first()
        if _has_converged(residual, damping, max_error):
            break
        if residual.largest_beside_loops <= max_error:
            state = state.withColumn(
                "rank", F.expr(f"rank + settled * {decay / (1 - decay)}D")
            )
            break
    return state.select(
        "node", (F.col("rank") / state.agg(F.sum("rank")).scalar()).alias("score")
    )


def _has_converged(residual: Row, damping: float, max_error: float) -> bool:
    """Return whether the residual guarantees a relative error of at most `max_error` for every node.

    The maximum pending rank is one error bound, but it grows with the largest hub. The second bound does
    not: each further hop adds at most `largest_share` to any node, and after enough hops the remainder
    of the `total` is negligible, however it is distributed.
    """
    if residual.largest <= max_error:
        return True
    significant_hops = math.ceil(
        math.log(max_error / 2 * (1 - damping) / residual.total, damping)
    )
    return significant_hops * residual.largest_share <= max_error / 2


def _send_messages(
    state: DataFrame, adjacency: DataFrame, sender_condition: str
) -> DataFrame:
    """Return each row of `state`, plus one message per target of the nodes matching `sender_condition`.

    A message copies the sender's row, with the target as `node`, `is_copy` set, and its out-degree as `fan_out`.
    """
    targets_expr = f"if({sender_condition} AND targets IS NOT NULL, targets, array())"
    return (
        state.join(adjacency, "node", "left")
        .withColumn("fan_out", F.size("targets"))
        .selectExpr(
            "*", f"posexplode(concat(array(node), {targets_expr})) AS (place, receiver)"
        )
        .selectExpr(
            "receiver AS node",
            "place > 0 AS is_copy",
            "* EXCEPT (node, targets, place, receiver)",
        )
    )


def _expand_frontier(visited: DataFrame, adjacency: DataFrame, depth: int) -> DataFrame:
    """Add the targets of the nodes first visited at `depth`."""
    return (
        _send_messages(visited, adjacency, f"depth = {depth}")
        .groupBy("node")
        .agg(F.expr("min(depth + int(is_copy)) AS depth"))
    )


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate edges regardless of direction."""
    endpoints = (
        "least(source, target) AS source",
        "greatest(source, target) AS target",
    )
    return edges.filter("source != target").selectExpr(*endpoints).distinct()


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the minimum hash among itself and its neighbours."""
    # Hashing a 64-bit integer is collision-free, so the result is deterministic when recomputed.
    min_hash_endpoint = (
        f"if(xxhash64({seed}, source) < xxhash64({seed}, target), source, target)"
    )
    return (
        edges.selectExpr(
            "explode(array(source, target)) AS node",
            f"{min_hash_endpoint} AS candidate",
        )
        .groupBy("node")
        .agg(F.expr(f"min_by(candidate, xxhash64({seed}, candidate)) AS merged_into"))
    )


def _propagate_rank(
    state: DataFrame, adjacency: DataFrame, damping: float
) -> DataFrame:
    """Run one pass, recording the rank it accumulates as `settled` and the prior residual as `pending_before`."""
    aggregations = (
        F.expr("sum(if(is_copy, 0D, settled + pending)) AS settled"),
        F.expr(f"sum(if(is_copy, {damping}D * pending / fan_out, 0D)) AS pending"),
    )
    active_nodes = state.filter("pending > 0").selectExpr(
        "node", "0D AS settled", "pending"
    )
    for _ in range(_HOPS_PER_PASS):
        active_nodes = (
            _send_messages(active_nodes, adjacency, "pending > 0")
            .groupBy("node")
            .agg(*aggregations)
        )
    previous_state = state.selectExpr("node", "rank", "pending AS pending_before")
    return (
        previous_state.join(active_nodes, "node", "left")
        .fillna(0.0)
        .withColumn("rank", F.expr("rank + settled"))
    )
