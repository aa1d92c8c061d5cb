"""Inverted lists with product-quantised residuals (IVF-PQ) for unit vectors (Jégou et al., "Product quantization for
nearest neighbor search", 2011)."""

from typing import NamedTuple

import numpy as np

from samplelake.llm.arrays import chunks
from samplelake.llm.vectors import PAIRS_PER_BATCH

# Each byte of a code encodes SUBSPACE_SIZE vector components as one of _N_CODEWORDS codewords.
SUBSPACE_SIZE = 4
_N_CODEWORDS = 64

_KMEANS_ITERATIONS = 8
_CODEBOOK_ROWS = 8192


class Quantiser(NamedTuple):
    """An IVF-PQ quantiser: the inverted lists' centroids (``centres``) and per-subspace residual ``codebooks``."""

    centres: np.ndarray
    codebooks: np.ndarray

    @classmethod
    def fit(cls, unit_vectors: np.ndarray, n_lists: int) -> "Quantiser":
        """Fit the coarse centroids and residual codebooks by k-means. The input sample must be in random order."""
        centroids = _kmeans(unit_vectors, n_lists)
        sample = unit_vectors[:_CODEBOOK_ROWS]
        residuals = _split_subspaces(
            sample - centroids[_nearest_centroids(sample, centroids)]
        )
        return cls(
            centroids,
            np.stack([_kmeans(subspace, _N_CODEWORDS) for subspace in residuals]),
        )

    def borders(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's list id and its distance to the hyperplane between that list and each other list."""
        sq_distances = _squared_distances(unit_vectors, self.centres)
        list_ids = sq_distances.argmin(axis=1)
        centroid_distances = np.sqrt(
            _squared_distances(self.centres[list_ids], self.centres).clip(0)
        )
        return list_ids, (sq_distances - sq_distances.min(axis=1, keepdims=True)) / (
            2 * centroid_distances + 1e-6
        )

    def encode(
        self, unit_vectors: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's PQ code and Euclidean reconstruction error."""
        residuals = _split_subspaces(unit_vectors - self.centres[list_ids])
        codes = np.stack(
            [
                _nearest_centroids(subspace, codebook)
                for subspace, codebook in zip(residuals, self.codebooks)
            ]
        )
        errors = residuals - np.take_along_axis(
            self.codebooks, codes[..., None], axis=1
        )
        return codes.T.astype(np.int8), np.sqrt(np.square(errors).sum(axis=(0, 2)))

    def squared_distances(
        self, unit_vectors: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Compute asymmetric squared distances from each code in one list to each unquantised vector.

        Each distance takes one table lookup per subspace.
        """
        residuals = _split_subspaces(unit_vectors - self.centres[list_id]).astype(
            np.float32
        )
        lookup_tables = _squared_distances(self.codebooks.astype(np.float32), residuals)
        sq_distances = np.zeros((len(codes), len(unit_vectors)), np.float32)
        for table, subspace_codes in zip(lookup_tables, codes.T):
            sq_distances += table[subspace_codes]
        return sq_distances


def _split_subspaces(vectors: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(
        vectors.reshape(len(vectors), -1, SUBSPACE_SIZE).swapaxes(0, 1)
    )


def _squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances between the rows of ``a`` and ``b``, for single or batched matrices."""
    sq_distances = -2 * a @ b.mT
    sq_distances += np.vecdot(a, a)[..., :, None]
    sq_distances += np.vecdot(b, b)[..., None, :]
    return sq_distances


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    blocks = chunks(points, PAIRS_PER_BATCH // len(centroids))
    return np.concatenate(
        [_squared_distances(block, centroids).argmin(axis=1) for block in blocks]
    )


def _kmeans(points: np.ndarray, k: int) -> np.ndarray:
    """Run a few iterations of Lloyd's algorithm. Imprecise centroids slow the search but do not reduce recall."""
    centroids = points[:k].copy()
    for _ in range(_KMEANS_ITERATIONS):
        labels = _nearest_centroids(points, centroids)
        cluster_sizes = np.bincount(labels, minlength=len(centroids))[:, None]
        sums = np.stack(
            [np.bincount(labels, column, len(centroids)) for column in points.T], axis=1
        )
        np.divide(sums, cluster_sizes, out=centroids, where=cluster_sizes > 0)
    return centroids
