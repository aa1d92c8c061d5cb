"""Cluster API users by the distribution of their calls across endpoints.

Uses k-means, initialized by grouping users by their most-called endpoint. Iterations can only improve on that
grouping, so the result is deterministic and never worse than this baseline. Spark ML's ``KMeans`` does not support
custom initialization and needs a fixed list of endpoints. Here, profiles and centroids are tables keyed by endpoint.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, desc, expr, lit, when

from samplelake.operators.skew import skew_join
from samplelake.sources.scratch import (
    ObservedMetrics,
    materialize,
    materialize_with_metric,
)

# Stop iterating when at most this fraction of users would be reassigned.
_CONVERGENCE_THRESHOLD = 0.003


class Clustering(NamedTuple):
    """Each user's ``cluster`` and ``distance`` to its centroid, and each cluster's mean ``share`` per endpoint."""

    users: DataFrame
    means: DataFrame


def cluster_users(usage: DataFrame, k: int = 5, min_calls: int = 20) -> Clustering:
    """Cluster the users who have at least ``min_calls`` calls with a non-null endpoint."""
    counts = materialize(
        usage.filter("user_id IS NOT NULL AND endpoint IS NOT NULL")
        .groupBy("user_id", "endpoint")
        .agg(expr("sum(calls) AS calls"))
    )
    users = materialize(
        counts.groupBy("user_id")
        .agg(
            expr("sum(calls) AS n_calls"),
            expr("min(struct(-calls, endpoint)).endpoint AS favourite"),
        )
        .filter(f"n_calls >= {min_calls}")
    )
    assignments = users.select(
        "user_id", "n_calls", _initial_cluster(users, k).alias("cluster")
    )
    while True:
        shares = skew_join(
            counts, assignments, ["user_id"], "endpoint", "inner"
        ).selectExpr("*", "calls / n_calls AS own")
        centroids, distances = _kmeans_step(
            shares, dict(assignments.groupBy("cluster").count().collect())
        )
        metrics = ObservedMetrics(
            distances, moving="coalesce(avg(int(nearest <> cluster)), 0)"
        )
        distances = materialize(metrics.rows)
        if metrics.values["moving"] <= _CONVERGENCE_THRESHOLD:
            return Clustering(distances.drop("nearest"), centroids)
        assignments = distances.selectExpr("user_id", "n_calls", "nearest AS cluster")


def _initial_cluster(users: DataFrame, k: int) -> Column:
    """Assign initial clusters by each user's most-called endpoint.

    The ``k`` largest groups each get a cluster, and all remaining users join the last one. If there are fewer
    than ``k`` groups, the largest is split by user ID hash.
    """
    top_endpoints = (
        users.groupBy("favourite").count().orderBy(desc("count"), "favourite").take(k)
    )
    rank = array_position(
        lit([row.favourite for row in top_endpoints]).cast("array<string>"),
        col("favourite"),
    )
    n_unused = k - len(top_endpoints)
    hash_bucket = expr(f"pmod(xxhash64(user_id), {n_unused + 1})")
    return (
        when(rank == 1, hash_bucket)
        .when(rank == 0, k - 1)
        .otherwise(rank - 1 + n_unused)
        .cast("int")
    )


def _kmeans_step(
    shares: DataFrame, cluster_sizes: dict[int, int]
) -> tuple[DataFrame, DataFrame]:
    """Compute the centroids, then each user's ``distance`` to their assigned centroid and ``nearest`` cluster."""
    cluster_sizes = cluster_sizes or {0: 1}
    by_endpoint = shares.groupBy("endpoint").agg(
        *(
            expr(f"sum(if(cluster = {c}, own, 0)) / {n_users} AS mean_{c}")
            for c, n_users in cluster_sizes.items()
        )
    )
    squared_norms_sql = ", ".join(f"sum(pow(mean_{c}, 2))" for c in cluster_sizes)
    centroids, squared_norms = materialize_with_metric(
        by_endpoint, f"array({squared_norms_sql})"
    )
    # Endpoints the user never calls contribute their squared mean share. Their total is the centroid's
    # squared norm minus the squared means of the endpoints the user does call.
    squared_distance_exprs = (
        f"struct(sum(pow(own - mean_{c}, 2)) + greatest({sq_norm or 0}D - sum(pow(mean_{c}, 2)), 0) AS square, {c} AS to)"
        for c, sq_norm in zip(cluster_sizes, squared_norms)
    )
    distances = (
        skew_join(shares, centroids, ["endpoint"], "user_id", "inner")
        .groupBy("user_id", "n_calls", "cluster")
        .agg(expr(f"array({', '.join(squared_distance_exprs)}) AS gaps"))
        .selectExpr(
            "*",
            "array_min(gaps) AS best",
            "filter(gaps, gap -> gap.to = cluster)[0].square AS square",
        )
        .selectExpr(
            "user_id",
            "n_calls",
            "cluster",
            "sqrt(square) AS distance",
            "if(best.square < square - 1e-12, best.to, cluster) AS nearest",
        )
    )
    pairs = ", ".join(f"{c}, mean_{c}" for c in cluster_sizes)
    return (
        centroids.selectExpr(
            "endpoint", f"stack({len(cluster_sizes)}, {pairs}) AS (cluster, share)"
        ).filter("share > 0"),
        distances,
    )
