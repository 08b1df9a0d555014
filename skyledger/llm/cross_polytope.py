"""Cross-polytope LSH with fast rotations and multiprobe (Andoni et al., NeurIPS 2015).

Three rounds of random sign flips and a fast Hadamard transform apply a pseudo-random rotation to a vector. Its
hash is the nearest cross-polytope vertex: the axis and sign of its largest absolute coordinate. Each table's
bucket key combines several such hashes. Multiprobe also checks the buckets of the next-nearest vertices.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

from skyledger.llm.word_arrays import mix64

# Hash on a fixed number of rotated axes so that hashes behave consistently across input dimensions.
NUM_AXES = 64
_TRIALS = 2000


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """LSH with ``tables`` hash tables, ``hashes`` hashes per bucket key and ``probes`` probes per table."""

    tables: int
    hashes: int
    probes: int
    seed: int = 0

    @classmethod
    def tuned(
        cls, vector_count: int, threshold: float, recall: float, probes: int = 6
    ) -> CrossPolytopeLSH:
        """Choose enough hashes to limit random collisions and enough tables to reach ``recall`` at ``threshold``.

        The per-table collision probability is estimated from random pairs whose similarity equals the threshold.
        """
        hashes = max(
            3, math.ceil(math.log(16 * probes * max(vector_count, 1), 2 * NUM_AXES))
        )
        lsh = cls(1, hashes, probes)
        base, orthogonal = np.random.default_rng(0).normal(size=(2, _TRIALS, NUM_AXES))
        base = normalize_vectors(base)
        orthogonal = normalize_vectors(
            orthogonal - base * (orthogonal * base).sum(axis=1, keepdims=True)
        )
        left = lsh.buckets(base)
        right = lsh.buckets(threshold * base + math.sqrt(1 - threshold**2) * orthogonal)
        collisions = (
            ((left == right[:, :, :1]) | (right == left[:, :, :1])).any(axis=2).sum()
        )
        return replace(
            lsh,
            tables=math.ceil(
                math.log1p(-recall) / math.log1p(-max(collisions, 1) / (_TRIALS + 1))
            ),
        )

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe for each vector and table, with the primary bucket first."""
        rotated = self._rotated(unit_vectors).reshape(
            len(unit_vectors), self.tables, self.hashes, NUM_AXES
        )
        vertices, magnitudes = _nearest_vertices(rotated, self.probes)
        penalties = (magnitudes[..., :1] - magnitudes) ** 2

        shape = (len(unit_vectors), self.tables, -1)
        keys = np.broadcast_to(
            mix64(np.arange(1, self.tables + 1, dtype=np.uint64))[:, None],
            (*shape[:2], 1),
        )
        costs = np.zeros(keys.shape)
        for index in range(self.hashes):
            keys = mix64(keys[..., None] + vertices[:, :, index, None]).reshape(shape)
            costs = (costs[..., None] + penalties[:, :, index, None]).reshape(shape)
            best = np.argsort(costs, axis=2, kind="stable")[..., : self.probes]
            keys = np.take_along_axis(keys, best, axis=2)
            costs = np.take_along_axis(costs, best, axis=2)
        return keys.view(np.int64)

    def _rotated(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the first ``NUM_AXES`` coordinates of each vector under each rotation, up to a common scale."""
        count, dimension = unit_vectors.shape
        width = max(NUM_AXES, 1 << (dimension - 1).bit_length())
        rotations = self.tables * self.hashes
        signs = np.where(
            np.random.default_rng(self.seed).random((rotations, 3, width)) < 0.5, -1, 1
        ).astype(np.float32)
        values = np.zeros((width, rotations, count), np.float32)
        values[:dimension] = unit_vectors.T[:, None]
        for flips in signs.transpose(1, 2, 0):
            values = hadamard_transform(values * flips[:, :, None])
        return values[:NUM_AXES].transpose(2, 1, 0)


def hadamard_transform(values: np.ndarray) -> np.ndarray:
    """Apply the O(n log n) Walsh-Hadamard transform along the first axis, whose length must be a power of two."""
    source = values.copy()
    target = np.empty(values.shape, values.dtype)
    for level in range(len(values).bit_length() - 1):
        halves = source.reshape(1 << level, 2, -1)
        results = target.reshape(1 << level, 2, -1)
        np.add(halves[:, 0], halves[:, 1], out=results[:, 0])
        np.subtract(halves[:, 0], halves[:, 1], out=results[:, 1])
        source, target = target, source
    return source


def _nearest_vertices(rotated: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the vertices and magnitudes of the ``count`` largest absolute coordinates along the last axis.

    Positive floats sort in the same order as their bit patterns, so packing the vertex into the low bits lets a
    single sort produce both.
    """
    vertex_mask = np.uint32(2 * NUM_AXES - 1)
    vertices = 2 * np.arange(NUM_AXES, dtype=np.uint32) + (rotated < 0)
    packed = np.ascontiguousarray(
        np.abs(rotated).view(np.uint32) & ~vertex_mask | vertices
    )
    largest = np.sort(packed)[..., : -count - 1 : -1]
    return (largest & vertex_mask).astype(np.uint64), (largest & ~vertex_mask).view(
        np.float32
    )


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision, scaling first to avoid overflow or underflow when squaring."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
