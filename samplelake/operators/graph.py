"""Iterative graph algorithms. Each runs to convergence and materializes its state after every pass.

Each pass costs a shuffle, so connected components contracts a bounded block of edges locally in each task before
exchanging results (Tian et al., "From 'think like a vertex' to 'think like a graph'", 2013). The other algorithms
use joins and aggregations. High-degree nodes are split across several tasks.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from samplelake.operators.skew import skew_join, materialize_for_size_stats
from samplelake.sources.scratch import (
    ObservedMetrics,
    materialize,
    materialize_with_metric,
)
from samplelake.sources.tasks import blocks

# Approximate maximum number of edges that a task holds in memory at once.
BLOCK_EDGES = 1_000_000

# History size and pass limit for rank extrapolation. After the limit, plain iteration guarantees convergence.
_HISTORY_PASSES = 6
_EXTRAPOLATED_PASSES = 100

# Two hops per pass halve the pass count for about the same number of joins. More hops would add joins overall.
_HOPS_PER_PASS = 2


def connected_components(edges: DataFrame, block_edges: int = BLOCK_EDGES) -> DataFrame:
    """Label each ``node`` of the edges ``a``, ``b`` with a representative node as its ``component``.

    Self-loops are ignored. Each pass contracts the nodes connected within a block, and the next pass runs on the
    contracted graph. Representatives are chosen by random priority, so even a long chain shrinks by a constant
    factor per pass (Łącki et al., "Connected components at scale via local contractions", 2018).
    """
    root_window = "OVER (PARTITION BY node ORDER BY is_home DESC, root)"
    contractions = []
    for seed in count():
        stars = (
            edges.filter("a <> b")
            .selectExpr("stack(2, a, b, b, a) AS (a, b)")
            .hint("rebalance", "a")
            .sortWithinPartitions("a", "b")
            .mapInArrow(
                partial(_contract_edge_blocks, seed, block_edges),
                "node BIGINT, root BIGINT, is_home BOOLEAN",
            )
            .selectExpr(
                "node",
                "root",
                f"first(root) {root_window} AS component",
                f"row_number() {root_window} = 1 AS is_chosen",
            )
        )
        stars, n_unmerged = materialize_with_metric(
            stars, "count_if(root <> component)"
        )
        contractions.append(stars.filter("is_chosen").select("node", "component"))
        if not n_unmerged:
            break
        edges = stars.selectExpr(
            "least(root, component) AS a", "greatest(root, component) AS b"
        ).distinct()

    labels = contractions.pop()
    for contraction in reversed(contractions):
        relabeled = skew_join(
            contraction, labels.toDF("component", "merged_into"), ["component"], "node"
        )
        labels = materialize(
            relabeled.selectExpr(
                "node", "coalesce(merged_into, component) AS component"
            )
        )
    return labels


def _contract_edge_blocks(
    seed: int, block_edges: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each edge block, yield each node's local ``root`` and whether the node has outgoing edges in the block."""
    for block in blocks(batches, block_edges):
        nodes, endpoints = np.unique(
            [block["a"].to_numpy(), block["b"].to_numpy()], return_inverse=True
        )
        by_priority = np.argsort(_splitmix64(nodes, seed))
        nodes, (a, b) = (
            nodes[by_priority],
            np.argsort(by_priority)[endpoints.reshape(2, -1)],
        )
        has_out_edges = np.bincount(a, minlength=len(nodes)) > 0
        yield pa.record_batch(
            {
                "node": nodes,
                "root": nodes[local_connected_components(len(nodes), a, b)],
                "is_home": has_out_edges,
            }
        )


def local_connected_components(
    n_nodes: int, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to ``n_nodes - 1`` with the lowest node in their component, given an in-memory edge block."""
    parents = np.arange(n_nodes)
    while len(a):
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        is_unmerged = parents[a] != parents[b]
        a = parents[a[is_unmerged]]
        b = parents[b[is_unmerged]]
    return parents


def _splitmix64(values: np.ndarray, seed: int) -> np.ndarray:
    """Apply a bijective hash to 64-bit integers, using the SplitMix64 multipliers."""
    mixed = values.view(np.uint64) + np.uint64(seed)
    for multiplier in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        mixed = (mixed ^ (mixed >> 31)) * np.uint64(multiplier)
    return mixed


def find_forest_roots(parents: DataFrame) -> DataFrame:
    """Return the ``root`` and ``depth`` of each ``node`` that has a ``parent`` in a forest.

    Uses pointer jumping with three jumps per pass, so the number of passes is logarithmic in the depth.
    """
    ancestors = parents.selectExpr("node", "parent AS root", "1 AS depth")
    n_active = True
    while n_active:
        jumps = ancestors.selectExpr(
            "node AS root", "root AS next_root", "depth AS more_depth"
        )
        for _ in range(3):
            ancestors = skew_join(ancestors, jumps, ["root"], "node").selectExpr(
                "node",
                "coalesce(next_root, root) AS root",
                "depth + coalesce(more_depth, 0) AS depth",
                "next_root IS NOT NULL AS moved",
            )
        ancestors, n_active = materialize_with_metric(ancestors, "count_if(moved)")
    return ancestors.drop("moved")


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    block_edges: int = BLOCK_EDGES,
) -> DataFrame:
    """Compute the ``rank`` of each ``node`` from distinct edges with ``source``, ``target`` and ``weight``.

    Each node has a base mass of 1 and propagates a ``damping`` fraction of its total mass; its rank is its
    normalized mass. This is equivalent to PageRank with dangling nodes linking to every node. Each pass takes two
    hops, and each hop is one join and one aggregation over pre-partitioned links. Iteration stops when every node's
    relative change in mass is below ``tolerance``. Anderson acceleration saves most passes by starting each from
    the combination of recent results that minimizes the residual (Anderson, "Iterative procedures for nonlinear
    integral equations", 1965).
    """
    edges, n_edges = materialize_with_metric(edges, "count(*)")
    source_stats = edges.groupBy("source").agg(
        expr("sum(weight) AS total"), expr(f"ceil(count(*) / {block_edges}) AS n_parts")
    )
    links = skew_join(edges, source_stats, ["source"], "target").selectExpr(
        "source AS node",
        "pmod(xxhash64(target), n_parts) AS part",
        "target",
        f"{damping}D * weight / total AS share",
    )
    # Each hop runs one task per link partition, so scale the partition count with the graph size.
    n_partitions = max(
        edges.sparkSession.sparkContext.defaultParallelism, ceil(n_edges / block_edges)
    )
    links = (
        materialize(links)
        .repartition(n_partitions, "node", "part")
        .sortWithinPartitions("node", "part")
        .persist()
    )
    state = materialize(
        nodes.join(
            source_stats.selectExpr("source AS node", "n_parts"), "node", "left"
        ).selectExpr(
            "*",
            f"array_repeat(1D, {_HISTORY_PASSES}) AS masses",
            f"array_repeat(0D, {_HISTORY_PASSES}) AS changes",
        )
    )
    index_pairs = zip(*np.triu_indices(_HISTORY_PASSES))
    weights = np.eye(_HISTORY_PASSES)[0]
    inner_products = ", ".join(
        f"sum(changes[{i}] * changes[{j}] / greatest(masses[0], 1))"
        for i, j in index_pairs
    )
    try:
        for n_passes in count(1):
            metrics = ObservedMetrics(
                _page_rank_step(state, links, weights),
                mass="sum(masses[0])",
                change="coalesce(max(abs(changes[0]) / greatest(masses[0], 1)), 0)",
                overlaps=f"array({inner_products})",
            )
            state = materialize(metrics.rows)
            if metrics.values["change"] < tolerance:
                return state.select(
                    "node",
                    (col("masses")[0] / lit(metrics.values["mass"])).alias("rank"),
                )
            weights = _extrapolation_weights(
                metrics.values["overlaps"],
                n_passes if n_passes < _EXTRAPOLATED_PASSES else 1,
            )
    finally:
        links.unpersist()


def _page_rank_step(
    state: DataFrame, links: DataFrame, weights: np.ndarray
) -> DataFrame:
    """Propagate a weighted sum of past ``masses`` along the links and prepend the result and residual to history."""
    # An array literal keeps the weights out of the generated code, so it is compiled once for all passes.
    terms = f"zip_with(masses, array({', '.join(f'{weight}D' for weight in weights)}), (mass, weight) -> mass * weight)"
    extrapolated = state.selectExpr(
        "*", f"reduce({terms}, 0D, (total, term) -> total + term) AS sent"
    )
    base = state.selectExpr("node", "n_parts", "1D AS mass")
    current = extrapolated.selectExpr("node", "n_parts", "sent AS mass")
    # Use sort-merge joins, since a broadcast would collect all links or masses in a single process on every pass.
    for _ in range(_HOPS_PER_PASS):
        outgoing = current.selectExpr(
            "node", "mass", "explode(sequence(0, n_parts - 1)) AS part"
        ).hint("merge")
        incoming = links.join(outgoing, ["node", "part"]).selectExpr(
            "target", "NULL", "mass * share"
        )
        current = (
            base.union(incoming)
            .groupBy("node")
            .agg(expr("max(n_parts) AS n_parts"), expr("sum(mass) AS mass"))
        )
    return extrapolated.join(
        current.select("node", "mass").hint("merge"), "node"
    ).selectExpr(
        "node",
        "n_parts",
        f"slice(array_prepend(masses, mass), 1, {len(weights)}) AS masses",
        f"slice(array_prepend(changes, mass - sent), 1, {len(weights)}) AS changes",
    )


def _extrapolation_weights(inner_products: list[float], n_passes: int) -> np.ndarray:
    """Solve for the weights, summing to 1, that minimize the combined residual of the last ``n_passes``."""
    gram, (i, j) = np.empty((_HISTORY_PASSES, _HISTORY_PASSES)), np.triu_indices(
        _HISTORY_PASSES
    )
    gram[i, j] = gram[j, i] = inner_products
    gram = gram[:n_passes, :n_passes]
    scale = 1 / np.sqrt(np.diag(gram))
    weights = scale * np.linalg.solve(
        gram * np.outer(scale, scale) + 1e-12 * np.eye(len(scale)), scale
    )
    return np.pad(weights / weights.sum(), (0, _HISTORY_PASSES - len(weights)))


def bfs_through_hubs(memberships: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Run a breadth-first search in which nodes are adjacent if they share a hub.

    The search moves between hubs via bridge nodes, which belong to several, so it never enumerates neighbor pairs.
    Each hop materializes the newly reached hubs once and keeps only the bridges to unvisited hubs for the next.

    Args:
        memberships: Distinct pairs of ``node`` and ``hub``. Scanned several times.
        start_nodes: Distinct values of ``node``.

    Returns:
        Each reachable ``node`` with its minimum ``hops`` and the lowest ``start`` at that distance.
    """

    def select_nearest(candidates: DataFrame, key: str) -> DataFrame:
        return (
            candidates.groupBy(key)
            .agg(expr("min(struct(hops, start)) AS best"))
            .select(key, "best.*")
        )

    start_nodes = materialize_for_size_stats(
        start_nodes.selectExpr("node", "0 AS hops", "node AS start")
    )
    bridge_nodes = (
        memberships.groupBy("node").count().filter("count > 1").select("node")
    )
    bridges = materialize(
        skew_join(memberships, bridge_nodes, ["node"], "hub", "left_semi")
    )

    frontier = skew_join(memberships, start_nodes, ["node"], "hub", "inner")
    visited = []
    while True:
        visited.append(materialize(select_nearest(frontier, "hub")))
        with_hops = skew_join(bridges, visited[-1], ["hub"], "node")
        discovered = select_nearest(
            with_hops.filter("hops IS NOT NULL"), "node"
        ).selectExpr("node", "hops + 1 AS hops", "start")
        remaining = skew_join(
            with_hops.filter("hops IS NULL").select("node", "hub"),
            materialize_for_size_stats(discovered),
            ["node"],
            "hub",
        )
        remaining, n_traversed = materialize_with_metric(remaining, "count(hops)")
        if not n_traversed:
            break
        frontier = remaining.filter("hops IS NOT NULL")
        bridges = remaining.filter("hops IS NULL").select("node", "hub")

    hubs = reduce(DataFrame.union, visited)
    reached = skew_join(memberships, hubs, ["hub"], "node", "inner").selectExpr(
        "node", "hops + 1", "start"
    )
    return select_nearest(start_nodes.union(reached), "node")
