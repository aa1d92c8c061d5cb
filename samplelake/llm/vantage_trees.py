"""Exact search for all pairs of 64-bit fingerprints within a Hamming distance, using vantage-point trees.

Each node partitions fingerprints into those inside and outside a radius around its vantage point (Yianilos, "Data
structures and algorithms for nearest neighbor search in general metric spaces", 1993). By the triangle inequality, a
pair can only span the split if both points are close to the radius. Each fingerprint is therefore *indexed* in one
leaf, and replicated as a *query* only to the other branches whose boundary is within its search distance.

Over all 64 bits, half of the fingerprints are within 3 of any median radius, so pruning is ineffective. Two trees
are used instead, each covering half of the bits: a pair within distance 3 is within distance 1 in one of the halves.
The cost per fingerprint then grows roughly with the cube root of the fingerprint count.

The top levels of each tree are built from a bounded sample and route fingerprints to shards. Tasks build the subtrees.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from samplelake.llm.arrays import chunks, spanning_forest_edges
from samplelake.llm.documents import bounded_sample
from samplelake.sources.tasks import blocks

# Approximate maximum number of indexed fingerprints per shard, for up to _MAX_SHARDS shards per tree.
SHARD_ROWS = 250_000
_MIN_SHARDS = 8
_MAX_SHARDS = 1 << 17
_SAMPLED_PER_SHARD = 32

_HALF_MASKS = (np.uint64(0xFFFFFFFF00000000), np.uint64(0x00000000FFFFFFFF))
_LEAF_ROWS = 128
_ROUTING_BATCH_ROWS = 1 << 18
_COMPARISONS_PER_BATCH = 1 << 20


class Metric(NamedTuple):
    """Hamming distance over the bits in ``mask``, where ``reach`` is the maximum distance of a matching pair."""

    mask: np.uint64
    reach: int

    def distances(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.bitwise_count((a ^ b) & self.mask)


class Split(NamedTuple):
    """A partition boundary defined by a vantage point and a radius."""

    metric: Metric
    vantage: np.uint64
    radius: int

    def sides(
        self, indexed: np.ndarray, queries: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the indexed and query points for the inner and outer branches.

        Indexed points are only replicated from outer to inner, so no pair is compared twice.
        """
        index_dist, query_dist = (
            self.metric.distances(points, self.vantage) for points in (indexed, queries)
        )
        is_inside = index_dist <= self.radius
        margin = self.metric.reach
        inner_queries = [
            queries[query_dist <= self.radius + margin],
            indexed[~is_inside & (index_dist <= self.radius + margin)],
        ]
        return [
            (indexed[is_inside], np.concatenate(inner_queries)),
            (indexed[~is_inside], queries[query_dist > self.radius - margin]),
        ]


class Node(NamedTuple):
    """A node in the top levels of a tree. Each of its two branches is a child node or a shard ID."""

    split: Split
    branches: list


def find_close_pairs(
    fingerprints: DataFrame,
    max_distance: int = 3,
    spanning: bool = False,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Return each unique pair ``a``, ``b`` of fingerprints that differ in at most ``max_distance`` bits.

    Args:
        fingerprints: Distinct, non-null values in the BIGINT column ``fingerprint``. Scanned three times.
        spanning: Return only enough pairs to preserve the connected components, so a dense cluster produces no
            more rows than it has members.
    """
    points = fingerprints.select("fingerprint")
    n_points = points.count()
    n_shards = min(max(ceil(n_points / shard_rows), _MIN_SHARDS), _MAX_SHARDS)
    sample = _unsigned_fingerprints(
        bounded_sample(points, n_points, n_shards * _SAMPLED_PER_SHARD, "fingerprint")
    )
    roots = [
        _build_tree(sample, _tree_metrics(tree, max_distance), count())
        for tree in range(len(_HALF_MASKS))
    ]

    def find_shard_pairs(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        values = _unsigned_fingerprints(shard)
        is_indexed = shard["resides"].to_numpy()
        pairs = _search_shard(
            values[is_indexed], values[~is_indexed], key[0].as_py(), max_distance
        )
        a, b = (
            spanning_forest_edges(pairs)
            if spanning
            else np.concatenate([np.empty((2, 0), np.int64), *pairs], axis=1)
        )
        return pa.table({"a": a, "b": b})

    sharded = points.mapInArrow(
        partial(_route_to_shards, roots),
        "tree BIGINT, shard BIGINT, fingerprint BIGINT, resides BOOLEAN",
    )
    return sharded.groupBy("tree", "shard").applyInArrow(
        find_shard_pairs, "a BIGINT, b BIGINT"
    )


def _unsigned_fingerprints(rows: pa.Table) -> np.ndarray:
    return rows["fingerprint"].to_numpy().view(np.uint64)


def _tree_metrics(tree: int, max_distance: int) -> tuple[Metric, Metric]:
    """Return the metric for a tree's half of the bits, and a 64-bit fallback for points that are equal in that half."""
    return Metric(_HALF_MASKS[tree], max_distance // 2), Metric(
        _HALF_MASKS[0] | _HALF_MASKS[1], max_distance
    )


def _choose_split(points: np.ndarray, metrics: tuple[Metric, Metric]) -> Split:
    """Choose a vantage point and the radius giving the most balanced split. Requires at least two distinct points."""
    vantage = points[len(points) // 2]
    metric = next(
        metric for metric in metrics if metric.distances(points, vantage).any()
    )
    n_inside = np.cumsum(np.bincount(metric.distances(points, vantage)))[:-1]
    return Split(metric, vantage, int(np.argmin(abs(2 * n_inside - len(points)))))


def _build_tree(
    sample: np.ndarray, metrics: tuple[Metric, Metric], shard_ids: Iterator[int]
) -> Node | int:
    if len(sample) <= _SAMPLED_PER_SHARD:
        return next(shard_ids)
    split = _choose_split(sample, metrics)
    return Node(
        split,
        [
            _build_tree(side, metrics, shard_ids)
            for side, _ in split.sides(sample, sample[:0])
        ],
    )


def _route_to_shards(
    tops: list[Node | int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Route each fingerprint to the shard that indexes it in each tree, and to other shards within search distance."""
    for points in map(_unsigned_fingerprints, blocks(batches, _ROUTING_BATCH_ROWS)):
        stack = [(tree, root, points, points[:0]) for tree, root in enumerate(tops)]
        while stack:
            tree, node, indexed, queries = stack.pop()
            n_points = len(indexed) + len(queries)
            if n_points and isinstance(node, int):
                yield pa.record_batch(
                    {
                        "tree": np.full(n_points, tree),
                        "shard": np.full(n_points, node),
                        "fingerprint": np.concatenate([indexed, queries]).view(
                            np.int64
                        ),
                        "resides": np.arange(n_points) < len(indexed),
                    }
                )
            elif n_points:
                sides = node.split.sides(indexed, queries)
                stack += [
                    (tree, branch, *side) for branch, side in zip(node.branches, sides)
                ]


def _search_shard(
    indexed: np.ndarray, queries: np.ndarray, tree: int, max_distance: int
) -> Iterator[np.ndarray]:
    """Build a shard's subtree and yield the matching pairs in each leaf.

    To avoid duplicates, a pair that both trees can find is emitted only by the first.
    """
    metrics, (first_half, full_metric) = _tree_metrics(
        tree, max_distance
    ), _tree_metrics(0, max_distance)
    stack = [(np.sort(indexed), queries)] if len(indexed) else []
    while stack:
        indexed, queries = stack.pop()
        if len(indexed) > _LEAF_ROWS:
            stack += _choose_split(indexed, metrics).sides(indexed, queries)
            continue
        for batch in (
            indexed,
            *chunks(queries, _COMPARISONS_PER_BATCH // len(indexed)),
        ):
            row, column = np.nonzero(
                full_metric.distances(batch[:, None], indexed) <= max_distance
            )
            a, b = batch[row], indexed[column]
            belongs_to_tree = (first_half.distances(a, b) <= first_half.reach) == (
                tree == 0
            )
            yield np.stack([a, b]).view(np.int64)[
                :, belongs_to_tree & (a < b) if batch is indexed else belongs_to_tree
            ]
