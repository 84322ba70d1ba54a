"""Multiprobe cross-polytope LSH with fast pseudo-random rotations (Andoni et al., 2015)."""

from dataclasses import dataclass

import numpy as np

_SIGN_FLIP_ROUNDS = 3
_SCORES_PER_CHUNK = 1 << 19


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column (of power-of-two length)."""
    length, count = columns.shape
    result, stride = columns * length**-0.5, 1
    while stride < length:
        upper, lower = result.reshape(-1, 2, stride * count).transpose(1, 0, 2)
        result = np.stack([upper + lower, upper - lower], axis=1)
        stride = 2 * stride
    return result.reshape(length, count)


def _top_k(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of the ``k`` highest scores in each row, unsorted."""
    k = min(k, scores.shape[1])
    if k == 1:
        indices = scores.argmax(axis=1, keepdims=True)
    else:
        indices = np.argpartition(scores, -k, axis=1)[:, -k:]
    return indices, np.take_along_axis(scores, indices, axis=1)


@dataclass(frozen=True)
class CrossPolytopeHash:
    """Independent LSH tables, each concatenating the hashes of one or more cross-polytopes.

    Each hash rotates a unit vector and returns the nearest signed axis. ``axes`` holds the number
    of axes per polytope; only the last may use fewer than ``dimension``.
    """

    dimension: int
    axes: tuple[int, ...]
    tables: int
    seed: int

    @classmethod
    def sized_for(
        cls, input_dim: int, buckets: int, tables: int, seed: int
    ) -> "CrossPolytopeHash":
        """Create a hash with about ``buckets`` buckets per table and at least one full polytope."""
        dimension = 1 << max(input_dim - 1, 1).bit_length()
        axes = [dimension]
        remaining_factor = buckets // (2 * dimension)
        while remaining_factor > 1:
            axes.append(min(remaining_factor // 2, dimension))
            remaining_factor //= 2 * axes[-1]
        return cls(dimension, tuple(axes), tables, seed)

    @property
    def buckets_per_table(self) -> int:
        """The number of buckets in each table. Using this many probes makes a search exhaustive."""
        return int(np.prod([2 * count for count in self.axes]))

    def rotate(self, vectors: np.ndarray, table: int, polytope: int) -> np.ndarray:
        """Rotate each row by alternating seeded sign flips and Hadamard transforms."""
        rng = np.random.default_rng([self.seed, table, polytope])
        columns = np.ascontiguousarray(vectors.T)
        for signs in rng.choice(
            np.float32([-1, 1]), (_SIGN_FLIP_ROUNDS, self.dimension, 1)
        ):
            columns = hadamard_transform(columns * signs)
        return columns.T

    def buckets(self, vectors: np.ndarray, probes: int = 1) -> np.ndarray:
        """Return each vector's ``probes`` nearest buckets per table. One probe gives its hash."""
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        unit_vectors = (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(
            np.float32
        )
        chunk_size = max(1, _SCORES_PER_CHUNK // (probes * 2 * self.dimension))
        chunks = (
            unit_vectors[i : i + chunk_size]
            for i in range(0, len(unit_vectors), chunk_size)
        )
        tables = range(self.tables)
        return np.block(
            [
                [self._probe(chunk, table, probes) for table in tables]
                for chunk in chunks
            ]
        )

    def _probe(self, unit_vectors: np.ndarray, table: int, probes: int) -> np.ndarray:
        """Find the ``probes`` nearest buckets in one table by beam search.

        Bucket scores are additive across polytopes, so only the top partial buckets need extending.
        """
        buckets = np.full((len(unit_vectors), 1), table)
        scores = np.zeros((len(unit_vectors), 1), np.float32)
        for polytope, n_axes in enumerate(self.axes):
            projections = self.rotate(unit_vectors, table, polytope)[:, :n_axes]
            vertices, vertex_scores = _top_k(
                np.hstack([projections, -projections]), probes
            )
            candidates = (2 * n_axes * buckets[:, :, None] + vertices[:, None]).reshape(
                len(unit_vectors), -1
            )
            candidate_scores = (scores[:, :, None] + vertex_scores[:, None]).reshape(
                len(unit_vectors), -1
            )
            top_indices, scores = _top_k(candidate_scores, probes)
            buckets = np.take_along_axis(candidates, top_indices, axis=1)
        return buckets
