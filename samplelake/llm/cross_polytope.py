"""Cross-polytope LSH (Andoni et al., "Practical and optimal LSH for angular distance", 2015).

A unit vector is rotated by three rounds of random sign flips and a fast Hadamard transform, then hashed to the
nearest cross-polytope vertex (signed axis). Each table concatenates enough hashes to reach the required number of
buckets. A multi-probe query searches the buckets whose vertices are closest to it.
"""

from collections.abc import Iterator
from math import ceil, prod

import numpy as np

_ROUNDS = 3

# Shorter vectors are zero-padded, since low dimensions allow only a few distinct rotations.
_MIN_DIMENSION = 16


class CrossPolytopeTables:
    """Hash functions for ``n_tables`` LSH tables with at least ``min_buckets`` buckets each.

    Bucket ids are unique across tables.
    """

    def __init__(self, dimension: int, min_buckets: int, n_tables: int, seed: int):
        self.n_tables = n_tables
        self._size = max(_MIN_DIMENSION, 1 << (dimension - 1).bit_length())
        self._n_axes = [self._size]
        while self.n_buckets < min_buckets:
            self._n_axes.append(min(self._size, ceil(min_buckets / self.n_buckets / 2)))
        shape = len(self._n_axes), _ROUNDS, self._size, n_tables, 1
        self._signs = np.random.default_rng(seed).choice(np.float32([-1, 1]), shape)

    @property
    def n_buckets(self) -> int:
        """The number of buckets per table."""
        return prod(2 * n_axes for n_axes in self._n_axes)

    def batch_rows(self, n_probes: int) -> int:
        """Return a batch size for ``probes`` that keeps its intermediate arrays small."""
        return max(1, (1 << 18) // (self.n_tables * self._size * n_probes))

    def probes(self, unit_vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Return each vector's ``n_probes`` nearest buckets per table, sorted by id.

        With one probe, these are the buckets the vector hashes to.
        """
        scores = np.zeros((len(unit_vectors), self.n_tables, 1), np.float32)
        buckets = np.broadcast_to(np.arange(self.n_tables)[:, None], scores.shape)
        for vertex_scores in self._corners(unit_vectors):
            n_vertices = vertex_scores.shape[2]
            scores = (scores[..., None] + vertex_scores[:, :, None]).reshape(
                len(unit_vectors), self.n_tables, -1
            )
            top_k = min(n_probes, scores.shape[2])
            top_idx = np.argpartition(-scores, top_k - 1, axis=2)[..., :top_k]
            buckets = (
                np.take_along_axis(buckets, top_idx // n_vertices, axis=2) * n_vertices
                + top_idx % n_vertices
            )
            scores = np.take_along_axis(scores, top_idx, axis=2)
        return np.sort(buckets.reshape(len(unit_vectors), -1), axis=1)

    def _corners(self, unit_vectors: np.ndarray) -> Iterator[np.ndarray]:
        """For each hash, yield the inner products of the rotated vectors with every vertex in every table."""
        padded = np.zeros((self._size, 1, len(unit_vectors)), np.float32)
        padded[: unit_vectors.shape[1], 0] = unit_vectors.T
        for n_axes, signs_by_round in zip(self._n_axes, self._signs):
            rotated = padded
            for signs in signs_by_round:
                rotated = hadamard_transform(rotated * signs)
            yield np.concatenate([rotated[:n_axes], -rotated[:n_axes]]).T


def hadamard_transform(values: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform along the first axis, whose length must be a power of two."""
    result, n_groups = values / len(values) ** 0.5, 1
    while n_groups < len(values):
        low, high = result.reshape(n_groups, 2, -1).swapaxes(0, 1)
        result = np.stack([low + high, low - high], axis=1)
        n_groups = 2 * n_groups
    return result.reshape(values.shape)
