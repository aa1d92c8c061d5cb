"""Approximate nearest neighbour search by inner product, using multiprobe cross-polytope LSH and exact reranking.

The number of buckets grows with the row count. The number of probes a query needs depends on the data, so it is
calibrated: exact neighbours for a bounded sample of queries are computed by brute force in one scan, and the probe
count is increased until the hash tables reach the target recall. Queries with too few results are retried with more
probes.
"""

from collections.abc import Iterator
from functools import partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit

from samplelake.llm.arrays import chunks
from samplelake.llm.cross_polytope import CrossPolytopeTables
from samplelake.llm.documents import bounded_sample
from samplelake.llm.vectors import (
    PAIRS_PER_BATCH,
    TILE_COMPONENTS,
    cell_width,
    compare_in_tiles,
    normalize_vectors,
    to_matrix,
    probed_buckets,
    vectors_by_id,
    group_probes_by_cell,
)
from samplelake.sources.scratch import materialize, materialize_with_metric

# Probe count multiplier for retrying queries that found fewer than k rows.
_WIDENING_FACTOR = 16

_SCORES_SCHEMA = "query_id BIGINT, vec_id BIGINT, score DOUBLE"


def nearest_neighbours(
    corpus: DataFrame,
    queries: DataFrame,
    k: int = 10,
    recall: float = 0.96,
    n_tables: int = 8,
    bucket_rows: int = 64,
    calibration_queries: int = 128,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    tile_components: int = TILE_COMPONENTS,
) -> DataFrame:
    """Find the approximate top ``k`` rows by inner product for each query.

    Scores are exact, in double precision, and ties are broken by the smaller id. A query never matches its own id,
    and returns all other rows if there are at most ``k``.

    Rows with a null id are skipped, as are vectors that are null, zero or contain a null or non-finite component.
    Ids are deduplicated by keeping the greatest vector. Short vectors are zero-padded. Other columns are ignored.

    Args:
        recall: Target recall on the calibration sample.
        bucket_rows: Approximate number of rows per bucket.
        calibration_queries: Maximum number of queries in the calibration sample.

    Returns:
        ``query_id``, ``rank``, ``vec_id``, ``score`` and ``sample_recall``, the recall measured on the sample.
    """
    if min(k, n_tables, calibration_queries) < 1 or not 0 <= recall <= 1:
        raise ValueError(
            "k, n_tables and calibration_queries must be positive, and recall from 0 to 1"
        )
    corpus, queries = (
        vectors_by_id(df, id_column, vector_column).dropna() for df in (corpus, queries)
    )
    # Duplicate vectors tie, so only the first k + 1 can appear in a result. Spark prunes them before the shuffle.
    corpus = corpus.selectExpr(
        "*", "row_number() OVER (PARTITION BY vector ORDER BY id) AS copy"
    ).filter(f"copy <= {k + 1}")
    shape_metric = "array(count(*), max(size(vector)))"
    corpus, (n_rows, corpus_dimension) = materialize_with_metric(
        corpus.drop("copy"), shape_metric
    )
    queries, (n_queries, query_dimension) = materialize_with_metric(
        queries, shape_metric
    )
    if not n_rows or not n_queries:
        return _rank_top_k(
            corpus.sparkSession.createDataFrame([], _SCORES_SCHEMA), k
        ).withColumn("sample_recall", lit(1.0))

    dimension = max(corpus_dimension, query_dimension)
    tables = CrossPolytopeTables(dimension, ceil(n_rows / bucket_rows), n_tables, seed)
    sample = bounded_sample(queries, n_queries, calibration_queries, "id")
    n_probes, sample_recall = _calibrate_probes(
        tables,
        sample,
        _exact_neighbours(corpus, sample, dimension, k),
        dimension,
        recall,
    )
    tile_rows = max(1, tile_components // dimension)
    width = cell_width(n_tables * tables.n_buckets, n_tables * n_rows, tile_rows)

    def hash_vectors(df: DataFrame, probe_count: int) -> DataFrame:
        schema = f"{df.schema.toDDL()}, visits ARRAY<ARRAY<BIGINT>>"
        return materialize(
            df.mapInArrow(
                partial(_with_probes, tables, probe_count, dimension, width), schema
            )
        )

    index = hash_vectors(corpus, 1).selectExpr(
        "id", "vector", "explode(flatten(visits)) AS bucket"
    )
    results = []
    rerank = partial(_rerank, dimension, k)
    while n_queries:
        top_k = _rank_top_k(
            compare_in_tiles(
                index,
                hash_vectors(queries, n_probes),
                width,
                tile_rows,
                rerank,
                _SCORES_SCHEMA,
            ),
            k,
        )
        if n_probes >= tables.n_buckets:
            results.append(top_k)
            break
        with_counts = top_k.selectExpr(
            "*", "max(rank) OVER (PARTITION BY query_id) AS n_found"
        )
        complete, n_complete = materialize_with_metric(
            with_counts.filter(f"n_found = {k}").drop("n_found"), "count_if(rank = 1)"
        )
        results.append(complete)
        queries = queries.join(
            complete.filter("rank = 1").selectExpr("query_id AS id"), "id", "left_anti"
        )
        n_queries = n_queries - n_complete
        n_probes = min(_WIDENING_FACTOR * n_probes, tables.n_buckets)
    return reduce(DataFrame.union, results).withColumn(
        "sample_recall", lit(sample_recall)
    )


class _TopKAccumulator:
    """Track the ``k`` highest-scoring candidates seen so far for each query."""

    def __init__(self, queries: pa.Table, dimension: int, k: int):
        self._query_ids = queries["id"].to_numpy()
        self._queries = to_matrix(queries["vector"], dimension)
        self._ids = np.zeros((len(queries), k), np.int64)
        self._scores = np.full((len(queries), k), -np.inf)

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        """Score candidates for the given queries and update their top k, deduplicating across hash tables."""
        # Unlike a matrix product, vecdot rounds a pair's score identically in every batch, so duplicates tie exactly.
        scores = np.vecdot(self._queries[query_indices, None], vectors)
        scores[self._query_ids[query_indices, None] == ids] = -np.inf
        ids = np.hstack([self._ids[query_indices], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self._scores[query_indices], scores])
        row_indices = np.arange(len(query_indices))[:, None]
        order = np.lexsort([ids, -scores])[:, : 2 * self._ids.shape[1]]
        ids = ids[row_indices, order]
        scores = scores[row_indices, order]
        scores[:, 1:][ids[:, 1:] == ids[:, :-1]] = -np.inf
        top_k = np.argsort(-scores, kind="stable")[:, : self._ids.shape[1]]
        self._ids[query_indices], self._scores[query_indices] = (
            ids[row_indices, top_k],
            scores[row_indices, top_k],
        )

    def table(self) -> pa.Table:
        valid = np.nonzero(self._scores > -np.inf)
        return pa.table(
            {
                "query_id": self._query_ids[valid[0]],
                "vec_id": self._ids[valid],
                "score": self._scores[valid],
            }
        )


def _rank_top_k(scores: DataFrame, k: int) -> DataFrame:
    rank = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    deduplicated = (
        scores.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    return deduplicated.selectExpr("query_id", rank, "vec_id", "score").filter(
        f"rank <= {k}"
    )


def _exact_neighbours(
    corpus: DataFrame, sample: pa.Table, dimension: int, k: int
) -> pa.Table:
    """Return ``query_id`` and ``vector`` for the exact ``k`` nearest neighbours of each sampled query."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k = _TopKAccumulator(sample, dimension, k)
        query_indices = np.arange(len(sample))
        for batch in batches:
            for block in chunks(batch, PAIRS_PER_BATCH // len(sample)):
                top_k.offer(
                    query_indices,
                    block["id"].to_numpy(),
                    to_matrix(block["vector"], dimension),
                )
        yield from top_k.table().to_batches()

    neighbours = _rank_top_k(
        corpus.mapInArrow(scan_partition, _SCORES_SCHEMA), k
    ).selectExpr("query_id", "vec_id AS id")
    return (
        corpus.join(broadcast(neighbours), "id").select("query_id", "vector").toArrow()
    )


def _calibrate_probes(
    tables: CrossPolytopeTables,
    sample: pa.Table,
    ground_truth: pa.Table,
    dimension: int,
    recall: float,
) -> tuple[int, float]:
    """Return the approximate minimum number of probes per table that reaches ``recall``, and the measured recall."""
    if not len(ground_truth):
        return tables.n_buckets, 1.0
    true_buckets = tables.probes(
        normalize_vectors(to_matrix(ground_truth["vector"], dimension)), 1
    )
    expected = [
        true_buckets[ground_truth["query_id"].to_numpy() == query_id]
        for query_id in sample["id"].to_numpy()
    ]
    unit_vectors, n_probes = (
        normalize_vectors(to_matrix(sample["vector"], dimension)),
        1,
    )
    while True:
        probes = (
            row
            for chunk in chunks(unit_vectors, tables.batch_rows(n_probes))
            for row in tables.probes(chunk, n_probes)
        )
        n_found = sum(
            np.isin(buckets, probed).any(axis=1).sum()
            for buckets, probed in zip(expected, probes)
        )
        if n_found >= recall * len(ground_truth):
            return n_probes, float(n_found / len(ground_truth))
        n_probes = ceil(1.2 * n_probes)


def _with_probes(
    tables: CrossPolytopeTables,
    n_probes: int,
    dimension: int,
    width: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in chunks(batch, 64 * tables.batch_rows(n_probes)):
            vector_chunks = chunks(
                normalize_vectors(to_matrix(block["vector"], dimension)),
                tables.batch_rows(n_probes),
            )
            probes = np.concatenate(
                [tables.probes(chunk, n_probes) for chunk in vector_chunks]
            )
            row_indices = np.arange(len(block)).repeat(probes.shape[1])
            yield block.append_column(
                "visits",
                group_probes_by_cell(len(block), row_indices, probes.ravel(), width),
            )


def _rerank(dimension: int, k: int, residents: pa.Table, queries: pa.Table) -> pa.Table:
    top_k = _TopKAccumulator(queries, dimension, k)
    ids = residents["id"].to_numpy()
    vectors = to_matrix(residents["vector"], dimension)
    for _, candidate_indices, query_indices in probed_buckets(residents, queries):
        top_k.offer(query_indices, ids[candidate_indices], vectors[candidate_indices])
    return top_k.table()
