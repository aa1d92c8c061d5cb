"""Shared utilities for vector indexes: input cleaning, matrix conversion and routing queries to buckets.

Every *indexed* vector is assigned to numbered buckets, and every *query* vector probes some of them. Consecutive
buckets form a cell, which is the shuffle key, so a query is shuffled once per cell rather than once per bucket.
Skewed cells are split into a grid of tiles to bound the number of vectors per task.
"""

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, explode, expr, forall, when

from samplelake.llm.arrays import chunks, expand_counts, flatten_lists, run_starts
from samplelake.operators.skew import assign_tiles, plan_tiles, shuffle_partitions

# Approximate maximum number of vector components per side of a tile: 32,768 vectors of dimension 64.
TILE_COMPONENTS = 1 << 21

# Approximate maximum number of pairs scored per batch.
PAIRS_PER_BATCH = 1 << 19

_MIN_CELLS = 16


def vectors_by_id(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Deduplicate to one row per non-null ``id``, keeping its maximum valid ``vector``, or null if it has none.

    A vector is valid if it is non-zero and all its components are finite.
    """
    is_float = (
        df.select(vector_column).schema[0].dataType.simpleString() == "array<float>"
    )
    vector = col(vector_column).cast("array<float>" if is_float else "array<double>")
    is_valid = forall(vector, lambda x: F.abs(x) < float("inf")) & exists(
        vector, lambda x: x != 0
    )
    projected = df.select(
        col(id_column).cast("long").alias("id"), when(is_valid, vector).alias("vector")
    )
    return (
        projected.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert vectors to the rows of a float64 matrix, zero-padding those shorter than ``dimension``."""
    values = pc.list_flatten(vectors).to_numpy().astype(np.float64)
    if len(values) == len(vectors) * dimension:
        return values.reshape(-1, dimension)
    padded = np.zeros((len(vectors), dimension))
    padded[expand_counts(pc.list_value_length(vectors).to_numpy())] = values
    return padded


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, which is lossless, to prevent overflow or underflow when squaring."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row. Rows must be non-zero."""
    vectors = rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def cell_width(n_buckets: int, n_entries: int, tile_rows: int) -> int:
    """Return the number of buckets per cell at which an average cell fills half a tile."""
    return ceil(n_buckets / max(_MIN_CELLS, 2 * n_entries / tile_rows))


def group_probes_by_cell(
    n_queries: int, query_rows: np.ndarray, buckets: np.ndarray, width: int
) -> pa.ListArray:
    """Group each query's probed buckets into one list per cell. Probes must be sorted by query and bucket."""
    cell_starts = run_starts(query_rows, buckets // width)
    cells = pa.ListArray.from_arrays(np.append(cell_starts, len(buckets)), buckets)
    return pa.ListArray.from_arrays(
        np.searchsorted(query_rows[cell_starts], np.arange(n_queries + 1)), cells
    )


def compare_in_tiles(
    indexed: DataFrame,
    queries: DataFrame,
    width: int,
    tile_rows: int,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` per tile, pairing each query exactly once with each indexed row in the buckets it probes.

    Args:
        indexed: Rows with an ``id`` and a ``bucket``. Scanned twice.
        queries: Rows with an ``id`` and the ``visits`` returned by ``group_probes_by_cell``. Scanned twice.
    """
    indexed = indexed.withColumn("cell", expr(f"bucket div {width}"))
    queries = queries.withColumn("buckets", explode("visits")).drop("visits")
    queries = queries.withColumn("cell", expr(f"buckets[0] div {width}"))
    tiling = plan_tiles(
        indexed.select("cell"), queries.select("cell"), "cell", tile_rows
    )
    tiled = assign_tiles(indexed, "left", "cell", tiling, "id").unionByName(
        assign_tiles(queries, "right", "cell", tiling, "id"), allowMissingColumns=True
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        is_indexed = tile["bucket"].is_valid()
        return compare(
            tile.filter(is_indexed).combine_chunks(),
            tile.filter(pc.invert(is_indexed)).combine_chunks(),
        )

    # Tiles are compute-heavy relative to their size in bytes, so AQE must not coalesce these partitions.
    keys = ["cell", "left_tile", "right_tile"]
    return (
        tiled.repartition(shuffle_partitions(tiled), *keys)
        .groupBy(*keys)
        .applyInArrow(compare_tile, schema)
    )


def probed_buckets(
    indexed: pa.Table, queries: pa.Table
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each probed bucket in a tile with its indexed row positions and bounded batches of query row positions."""
    buckets, (query_rows, probes) = indexed["bucket"].to_numpy(), flatten_lists(
        queries["buckets"]
    )
    bucket_order = np.argsort(buckets)
    probe_order = np.argsort(probes)
    buckets = buckets[bucket_order]
    probes = probes[probe_order]
    query_rows = query_rows[probe_order]
    for bucket in np.intersect1d(buckets, probes).tolist():
        indexed_rows = bucket_order[
            slice(*np.searchsorted(buckets, [bucket, bucket + 1]))
        ]
        bucket_query_rows = query_rows[
            slice(*np.searchsorted(probes, [bucket, bucket + 1]))
        ]
        for query_batch in chunks(
            bucket_query_rows, min(1024, PAIRS_PER_BATCH // len(indexed_rows))
        ):
            yield bucket, indexed_rows, query_batch
