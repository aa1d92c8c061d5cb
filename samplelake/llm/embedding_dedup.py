"""Find near-duplicate embeddings by cosine similarity, using an IVF-PQ index and exact reranking.

On unit vectors, a cosine threshold is equivalent to a Euclidean radius. If two vectors within that radius are in
different inverted lists, one of them is within half the radius of the boundary between the lists. Probing every list
whose boundary is within that margin therefore finds all matches, regardless of the data distribution. Callers that
can accept lower recall may use a smaller margin, calibrated by brute force on a bounded sample against all rows.

Within a probed list, lookup tables give the distance to each product-quantised residual. A pair is pruned only if
that distance exceeds the radius by more than the quantisation error, so pruning has no false negatives. The remaining
candidates are verified by exact cosine similarity.

Exact duplicates are searched once. Tiles return counts and spanning forest edges, never all pairs of a dense cluster.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from samplelake.llm.arrays import chunks, flatten_lists, spanning_forest_edges
from samplelake.llm.documents import bounded_sample, assign_component_ids
from samplelake.llm.quantiser import SUBSPACE_SIZE, Quantiser
from samplelake.llm.vectors import (
    PAIRS_PER_BATCH,
    TILE_COMPONENTS,
    cell_width,
    compare_in_tiles,
    normalize_vectors,
    to_matrix,
    probed_buckets,
    rescale_vectors,
    vectors_by_id,
    group_probes_by_cell,
)
from samplelake.operators.skew import skew_join
from samplelake.sources.scratch import materialize, materialize_with_metric

# Maximum number of vectors used to train the quantiser, and the number required per inverted list.
MAX_TRAINING_ROWS = 32_768
_ROWS_PER_LIST = 8

# Minimum probe margin, in standard deviations of the margin needed by a randomly oriented pair.
_DEVIATIONS = 4

# Tolerance for rounding error in single-precision squared distances.
_ROUNDING_TOLERANCE = 1e-4

_LINKS_SCHEMA = "node BIGINT, root BIGINT, n_links BIGINT"


class _Search(NamedTuple):
    quantiser: Quantiser
    dimension: int
    threshold: float

    @property
    def radius(self) -> float:
        return sqrt(2 - 2 * self.threshold) + 1e-7

    def blocks(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        """Yield rows and their unit vectors in blocks small enough to compare against all centroids."""
        for batch in batches:
            for block in chunks(
                batch, min(1024, PAIRS_PER_BATCH // len(self.quantiser.centres))
            ):
                yield block, normalize_vectors(
                    to_matrix(block["vector"], self.dimension)
                )


def cluster_embeddings(
    df: DataFrame,
    threshold: float = 0.9,
    exhaustive: bool = True,
    max_training_rows: int = MAX_TRAINING_ROWS,
    calibration_rows: int = 1024,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    tile_components: int = TILE_COMPONENTS,
) -> DataFrame:
    """Cluster near-duplicate embeddings, returning ``n_links``, ``component_id`` and ``kept`` for each ``vec_id``.

    Two vectors are linked if the search finds a double-precision cosine similarity of at least ``threshold``. The
    lowest id in each connected component is its ``component_id`` and is marked ``kept``. Vectors that are null, zero
    or contain a null or non-finite element are never linked. Rows with a null id are dropped, and duplicate ids keep
    only their greatest vector. Shorter vectors are zero-padded. Other columns are ignored.

    Args:
        exhaustive: Use the margin that guarantees full recall, which probes many lists on unclustered data. Otherwise
            the margin is calibrated on a sample, and matches can be missed where they are rare and variance is uneven.
        max_training_rows: Maximum sample size for the quantiser. The number of lists is capped at an eighth of this.
        calibration_rows: Number of sampled rows compared with all rows to set the margin. Ignored if ``exhaustive``.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be from -1 to 1")
    hash_expr = "if(vector IS NULL, NULL, struct(xxhash64(vector) AS low, xxhash64(1, vector) AS high)) AS content"
    hashed = materialize(
        vectors_by_id(df, id_column, vector_column).selectExpr("*", hash_expr)
    )
    distinct = (
        hashed.dropna()
        .groupBy("content", "vector")
        .agg(expr("min(id) AS id"), expr("count(*) AS copies"))
    )
    distinct, (n_vectors, max_dimension) = materialize_with_metric(
        distinct, "array(count(*), max(size(vector)))"
    )

    if n_vectors:
        dimension = SUBSPACE_SIZE * ceil(max_dimension / SUBSPACE_SIZE)
        sample = bounded_sample(
            distinct.select("id", "vector"), n_vectors, max_training_rows, "id"
        )
        unit_vectors = normalize_vectors(to_matrix(sample["vector"], dimension))
        n_lists = ceil(min(sqrt(n_vectors), len(unit_vectors) / _ROWS_PER_LIST))
        search = _Search(Quantiser.fit(unit_vectors, n_lists), dimension, threshold)
        margin = (
            search.radius / 2
            if exhaustive
            else _calibrate_margin(distinct, search, unit_vectors[:calibration_rows])
        )
        links = materialize(
            _find_links(
                distinct,
                n_vectors,
                search,
                margin,
                max(1, tile_components // dimension),
            )
        )
    else:
        links = df.sparkSession.createDataFrame([], _LINKS_SCHEMA)

    counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    nodes = distinct.selectExpr(
        "id AS node", "id AS first_id", "content", "copies"
    ).join(counts, "node", "left")
    nodes = nodes.filter("copies > 1 OR n_links > 0").withColumn(
        "n_links", expr("copies - 1 + coalesce(n_links, 0)")
    )
    components = assign_component_ids(nodes, links.selectExpr("node AS a", "root AS b"))
    return skew_join(hashed.drop("vector"), components, ["content"], "id").selectExpr(
        "id AS vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, id) AS component_id",
        "coalesce(component_id, id) = id AS kept",
    )


def _calibrate_margin(vectors: DataFrame, search: _Search, sample: np.ndarray) -> float:
    """Estimate the probe margin (distance to a list boundary) needed to find every match of the sampled vectors."""

    def compute_margins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample_list_ids, sample_boundary_dists = search.quantiser.borders(sample)
        for _, unit_vectors in search.blocks(batches):
            list_ids, boundary_dists = search.quantiser.borders(unit_vectors)
            row, col = np.nonzero(unit_vectors @ sample.T >= search.threshold - 1e-9)
            margins = np.minimum(
                boundary_dists[row, sample_list_ids[col]],
                sample_boundary_dists[col, list_ids[row]],
            )
            yield pa.record_batch({"margin": [margins.max(initial=0.0)]})

    (max_margin,) = (
        vectors.select("vector")
        .mapInArrow(compute_margins, "margin DOUBLE")
        .agg(F.max("margin"))
        .first()
    )
    return min(
        max(
            1.25 * max_margin, search.radius / 2 * _DEVIATIONS / sqrt(search.dimension)
        ),
        search.radius / 2,
    )


def _find_links(
    vectors: DataFrame, n_vectors: int, search: _Search, margin: float, tile_rows: int
) -> DataFrame:
    """Return ``n_links`` (including exact duplicates) and a connected ``root`` for each tile and linked ``node``."""
    width = cell_width(len(search.quantiser.centres), n_vectors, tile_rows)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, unit_vectors in search.blocks(batches):
            list_ids, boundary_dists = search.quantiser.borders(unit_vectors)
            codes, errors = search.quantiser.encode(unit_vectors, list_ids)
            is_probed = boundary_dists <= margin
            cell_probes = group_probes_by_cell(
                len(block), *np.nonzero(is_probed), width
            )
            # Use one bit per list so that a tile's indexed rows stay small even if each probes every list.
            bitmaps = _to_list_array(
                np.packbits(is_probed, axis=1, bitorder="little").view(np.int8)
            )
            new_cols = {
                "home": list_ids,
                "code": _to_list_array(codes),
                "error": errors,
                "visits": cell_probes,
                "probes": bitmaps,
            }
            yield pa.record_batch(
                dict(zip(block.column_names, block.columns)) | new_cols
            )

    vectors = vectors.select("id", "copies", "vector")
    index_ddl = "home BIGINT, code ARRAY<TINYINT>, error DOUBLE, visits ARRAY<ARRAY<BIGINT>>, probes ARRAY<TINYINT>"
    index = materialize(
        vectors.mapInArrow(encode, f"{vectors.schema.toDDL()}, {index_ddl}")
    )
    indexed = index.selectExpr(
        *vectors.columns, "home AS bucket", "code", "error", "probes"
    )
    queries = index.select(*vectors.columns, "home", "visits")
    return compare_in_tiles(
        indexed,
        queries,
        width,
        tile_rows,
        partial(_find_tile_links, search),
        _LINKS_SCHEMA,
    )


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _find_tile_links(
    search: _Search, residents: pa.Table, visitors: pa.Table
) -> pa.Table:
    ids, copies = (
        np.append(residents[name].to_numpy(), visitors[name].to_numpy())
        for name in ("id", "copies")
    )
    n_links = np.zeros(len(ids), np.int64)

    def iter_and_count_links() -> Iterator[np.ndarray]:
        for indexed_rows, query_rows in _find_similar_pairs(
            search, residents, visitors
        ):
            endpoints = np.stack([indexed_rows, len(residents) + query_rows])
            np.add.at(n_links, endpoints.ravel(), copies[endpoints[::-1]].ravel())
            yield endpoints

    nodes, node_roots = spanning_forest_edges(iter_and_count_links())
    root_ids = ids.copy()
    root_ids[nodes] = ids[node_roots]
    return pa.table({"node": ids, "root": root_ids, "n_links": n_links}).filter(
        n_links > 0
    )


def _find_similar_pairs(
    search: _Search, residents: pa.Table, visitors: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of matching indexed vectors (``residents``) and query vectors (``visitors``).

    If two vectors probe each other's list, the pair is emitted only when the query has the lower id.
    """
    indexed, queries = (
        rescale_vectors(to_matrix(side["vector"], search.dimension))
        for side in (residents, visitors)
    )
    indexed_norms = np.linalg.norm(indexed, axis=1)
    query_norms = np.linalg.norm(queries, axis=1)
    codes = flatten_lists(residents["code"])[1].reshape(
        -1, search.dimension // SUBSPACE_SIZE
    )
    limits = (
        np.square(search.radius + residents["error"].to_numpy()) + _ROUNDING_TOLERANCE
    ).astype(np.float32)
    indexed_ids = residents["id"].to_numpy()
    query_ids = visitors["id"].to_numpy()
    probe_bitmaps = flatten_lists(residents["probes"])[1].reshape(
        -1, ceil(len(search.quantiser.centres) / 8)
    )
    byte_idx, bit_idx = np.divmod(visitors["home"].to_numpy(), 8)

    for list_id, indexed_rows, query_rows in probed_buckets(residents, visitors):
        unit_vectors = queries[query_rows] / query_norms[query_rows, None]
        is_candidate = (
            search.quantiser.squared_distances(
                unit_vectors, list_id, codes[indexed_rows]
            )
            <= limits[indexed_rows, None]
        )
        is_candidate &= indexed_ids[indexed_rows, None] != query_ids[query_rows]
        rows = np.flatnonzero(is_candidate.any(axis=1))
        cols = np.flatnonzero(is_candidate.any(axis=0))
        indexed_rows = indexed_rows[rows]
        query_rows = query_rows[cols]
        cosines = (
            indexed[indexed_rows]
            @ queries[query_rows].T
            / np.outer(indexed_norms[indexed_rows], query_norms[query_rows])
        )
        match_rows, match_cols = np.nonzero(
            is_candidate[np.ix_(rows, cols)] & (cosines >= search.threshold)
        )
        indexed_matches = indexed_rows[match_rows]
        query_matches = query_rows[match_cols]
        is_mutual = (
            probe_bitmaps[indexed_matches, byte_idx[query_matches]]
            >> bit_idx[query_matches]
            & 1
        ).astype(bool)
        should_emit = ~is_mutual | (
            query_ids[query_matches] < indexed_ids[indexed_matches]
        )
        yield indexed_matches[should_emit], query_matches[should_emit]
