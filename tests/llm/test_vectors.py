from collections import defaultdict

import numpy as np
import pytest

from samplelake.llm import cross_polytope, embedding_dedup, neighbours, queries
from samplelake.llm.documents import bounded_sample
from samplelake.llm.quantiser import Quantiser
from samplelake.llm.vectors import normalize_vectors
from tests.brute_force import connected_components
from tests.helpers import rows_of
from tests.llm.corpora import query_table

INVALID_VECTORS = list(
    enumerate(
        [None, [], [0.0, -0.0], [1.0, None], [1.0, float("nan")], [float("-inf"), 1.0]],
        -6,
    )
)


def round_to_float32(vectors):
    """Round vectors to float32 storage precision and return them as float64."""
    return np.asarray(vectors, np.float32).astype(float)


def validate_and_compute_recall(result_df, vectors, query_ids, k):
    """Validate neighbour ranks and scores, and return recall@k against an exact search."""
    neighbours_by_query, n_hits = defaultdict(list), 0
    for row in sorted(result_df.collect()):
        neighbours_by_query[row.query_id].append(row)
    assert list(neighbours_by_query) == list(query_ids)
    for query_id, rows in neighbours_by_query.items():
        scores = (vectors * vectors[query_id]).sum(axis=1)
        ranking = [
            n for n in np.argsort(-scores, kind="stable").tolist() if n != query_id
        ]
        ids = [row.vec_id for row in rows]
        assert [row.rank for row in rows] == list(range(1, min(k, len(ranking)) + 1))
        assert ids == [n for n in ranking if n in ids]
        assert [row.score for row in rows] == pytest.approx(scores[ids], rel=1e-12)
        n_hits += len({*ids} & {*ranking[:k]})
    return n_hits / sum(map(len, neighbours_by_query.values()))


def reference_duplicate_clusters(vectors, threshold):
    adjacency = (
        normalize_vectors(vectors) @ normalize_vectors(vectors).T >= threshold
    ) & ~np.eye(len(vectors), dtype=bool)
    min_ids = connected_components(range(len(vectors)), np.argwhere(adjacency).tolist())
    return [
        (n, int(degree), min_ids[n], min_ids[n] == n)
        for n, degree in enumerate(adjacency.sum(axis=1))
    ]


def test_fast_hadamard_transform_matches_matrix_multiplication():
    matrix = (
        np.array(
            [
                [(-1) ** (row & column).bit_count() for column in range(16)]
                for row in range(16)
            ]
        )
        / 4
    )
    values = np.random.default_rng(13).normal(size=(16, 3))
    assert cross_polytope.hadamard_transform(values) == pytest.approx(matrix @ values)


def test_recall_on_sample_embeddings(spark, sample_data):
    vectors = round_to_float32(
        [
            row[1]
            for row in query_table(
                sample_data, "embeddings", "FROM embeddings ORDER BY vec_id"
            )
        ]
    )
    assert (
        validate_and_compute_recall(
            queries.nearest_embeddings(spark, sample_data),
            vectors,
            range(0, len(vectors), 20),
            20,
        )
        >= 0.9
    )


def test_recall_beyond_calibration_sample_with_duplicates_and_varying_norms(
    like_a_cluster, make_table
):
    rng = np.random.default_rng(14)
    vectors = round_to_float32(
        rng.normal(size=(3_000, 12)) * rng.lognormal(0, 0.3, (3_000, 1))
    )
    vectors[::3], vectors[1:900:3] = vectors[0], round_to_float32(
        vectors[1] + 0.01 * vectors[1:900:3]
    )
    rows = list(enumerate(vectors.tolist()))
    df = make_table(
        "embeddings", [*rows, *rows[:50], *INVALID_VECTORS, (None, [9.0] * 12)]
    )
    query_df = df.filter("vec_id < 0 OR vec_id % 10 = 0")
    result_df = neighbours.nearest_neighbours(
        df, query_df, bucket_rows=16, calibration_queries=100, tile_components=2_400
    )
    assert (
        validate_and_compute_recall(result_df, vectors, range(0, 3_000, 10), 10) >= 0.9
    )


@pytest.mark.parametrize("n_rows", [4, 25])
def test_small_tables_return_complete_neighbour_lists(spark, make_corpus, n_rows):
    vectors = round_to_float32(np.random.default_rng(15).normal(size=(n_rows, 3)))
    vectors[1, 2] = 0
    rows = [
        (n, np.trim_zeros(vector, "b").tolist()) for n, vector in enumerate(vectors)
    ]
    result_df = queries.nearest_embeddings(spark, make_corpus(embeddings=rows))
    assert (
        validate_and_compute_recall(result_df, vectors, range(0, n_rows, 20), 20) >= 0.9
    )


def test_outlier_query_returns_k_neighbours(make_table):
    vectors = round_to_float32(
        1 + 0.01 * np.random.default_rng(16).normal(size=(300, 16))
    )
    vectors[7] *= -1
    df = make_table("embeddings", list(enumerate(vectors.tolist())))
    assert (
        validate_and_compute_recall(
            neighbours.nearest_neighbours(df, df, k=3), vectors, range(300), 3
        )
        >= 0.9
    )


def test_estimated_distances_are_within_quantisation_error():
    unit_vectors = normalize_vectors(np.random.default_rng(17).normal(size=(600, 32)))
    quantiser = Quantiser.fit(unit_vectors, 5)
    cell_ids, _ = quantiser.borders(unit_vectors)
    codes, errors = quantiser.encode(unit_vectors, cell_ids)
    estimates = np.sqrt(
        quantiser.squared_distances(unit_vectors, 2, codes[cell_ids == 2])
    )
    distances = np.linalg.norm(unit_vectors[cell_ids == 2, None] - unit_vectors, axis=2)
    assert (
        abs(estimates - distances) <= errors[cell_ids == 2, None] + 1e-4
    ).all() and errors.mean() < 0.45


def test_pairs_near_similarity_threshold_match_brute_force(spark, make_corpus):
    rng = np.random.default_rng(18)
    originals = rng.normal(size=(1_500, 64))
    vectors = round_to_float32(
        np.vstack([originals, 3 * originals + 1.45 * rng.normal(size=originals.shape)])
    )
    expected = reference_duplicate_clusters(vectors, 0.9)
    assert 1_000 < sum(degree for _, degree, _, _ in expected) < 2_000
    folder = make_corpus(embeddings=list(enumerate(vectors.tolist())))
    assert rows_of(queries.embedding_duplicates(spark, folder)) == expected


def test_finds_unsampled_duplicate_pairs_in_anisotropic_embeddings(spark, make_corpus):
    rng = np.random.default_rng(20)
    stddevs = np.arange(1, 257) ** -0.5
    vectors = normalize_vectors(stddevs * rng.normal(size=(3_000, 256)))
    last_sampled_ids = bounded_sample(spark.range(3_000), 3_000, 3_000, "id")[
        "id"
    ].to_numpy()[-1_600:]
    originals = vectors[last_sampled_ids[:800]]
    noise = stddevs * rng.normal(size=(800, 256))
    orthogonal_noise = normalize_vectors(
        noise - originals * np.vecdot(noise, originals)[:, None]
    )
    vectors[last_sampled_ids[800:]] = (
        0.905 * originals + np.sqrt(1 - 0.905**2) * orthogonal_noise
    )
    vectors = round_to_float32(vectors)
    actual = rows_of(
        queries.embedding_duplicates(
            spark, make_corpus(embeddings=list(enumerate(vectors.tolist())))
        )
    )
    assert sum(degree for _, degree, _, _ in actual) // 2 == 800
    assert actual == reference_duplicate_clusters(vectors, 0.9)


@pytest.mark.parametrize("exhaustive", [False, True])
def test_clusters_chains_dense_groups_duplicates_and_edge_cases_in_small_tiles(
    like_a_cluster, make_table, exhaustive
):
    rng = np.random.default_rng(19)
    angles = 0.4 * np.arange(14)
    chain = np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), [(0, 0), (0, 28)])
    cluster = rng.normal(size=30) + 0.3 * rng.normal(size=(150, 30))
    vectors = round_to_float32(
        rng.permutation(
            np.vstack(
                [chain, cluster, cluster[[0] * 200], 1e30 * rng.normal(size=(200, 30))]
            )
        )
    )
    rows = [
        (n, np.trim_zeros(vector, "b").tolist()) for n, vector in enumerate(vectors)
    ]
    df = make_table(
        "embeddings", [*rows, *rows[:9], *INVALID_VECTORS, (None, rows[0][1])]
    )
    result_df = embedding_dedup.cluster_embeddings(
        df, exhaustive=exhaustive, tile_components=32 * 40
    )
    assert rows_of(result_df) == [
        (n, 0, n, True) for n, _ in INVALID_VECTORS
    ] + reference_duplicate_clusters(vectors, 0.9)


@pytest.mark.parametrize("rows", [[], [(0, None)], [(0, [1.0])]])
def test_empty_or_single_row_input_has_no_neighbours_or_duplicates(
    spark, make_corpus, rows
):
    folder = make_corpus(embeddings=rows)
    assert queries.nearest_embeddings(spark, folder).collect() == []
    assert rows_of(queries.embedding_duplicates(spark, folder)) == [
        (0, 0, 0, True)
    ] * len(rows)
