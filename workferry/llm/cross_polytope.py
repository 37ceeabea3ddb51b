"""Multiprobe cross-polytope locality-sensitive hashing (Andoni et al., 2015)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import prod

import numpy as np

# Three rounds of random sign flips and a Hadamard transform approximate a random rotation.
_NUM_ROTATIONS = 3


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column of power-of-two length."""
    size = len(columns)
    result = np.ascontiguousarray(columns / np.sqrt(size, dtype=columns.dtype))
    for level in range(size.bit_length() - 1):
        halves = result.reshape(1 << level, 2, -1)
        halves[:, 0], halves[:, 1] = (
            halves[:, 0] + halves[:, 1],
            halves[:, 0] - halves[:, 1],
        )
    return result


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """LSH tables whose bucket IDs combine several cross-polytope hashes. Each hash rotates a vector
    and selects the nearest signed axis among the first ``axes`` dimensions. The last hash may use
    fewer dimensions so that ``size`` can be any power of two.

    Bucket IDs are unique across tables: those of table ``t`` start at ``t * size``.
    """

    signs: np.ndarray
    axes: tuple[int, ...]

    @staticmethod
    def draw(dimensions: int, tables: int, bits: int, seed: int) -> CrossPolytopeLSH:
        """Generate random hash tables with ``2 ** bits`` buckets each."""
        padded_dim = 1 << (dimensions - 1).bit_length()
        num_full_hashes, remaining_bits = divmod(bits, padded_dim.bit_length())
        axes = (padded_dim,) * num_full_hashes + (
            (1 << remaining_bits - 1,) if remaining_bits else ()
        )
        shape = tables, len(axes), _NUM_ROTATIONS, padded_dim, 1
        return CrossPolytopeLSH(
            np.random.default_rng(seed).choice(np.float32([-1, 1]), shape), axes
        )

    @property
    def count(self) -> int:
        return len(self.signs)

    @property
    def size(self) -> int:
        return prod(2 * num_axes for num_axes in self.axes)

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the bucket ID of each unit vector in each table."""
        bucket_ids = np.tile(np.arange(self.count), (len(unit_vectors), 1))
        for table in range(self.count):
            for scores in self._nearness(unit_vectors, table):
                bucket_ids[:, table] = bucket_ids[:, table] * scores.shape[
                    1
                ] + scores.argmax(axis=1)
        return bucket_ids

    def probes(self, unit_vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the top ``num_probes`` buckets per vector and table, likeliest to hold neighbors first.

        The cost of an axis is the squared difference between its dot product and the largest one.
        The cost of a bucket is the sum of the costs of its axes.
        """
        table_probes = []
        for table in range(self.count):
            buckets = np.full((len(unit_vectors), 1), table)
            costs = np.zeros((len(unit_vectors), 1), np.float32)
            for scores in self._nearness(unit_vectors, table):
                axes = np.argsort(-scores, axis=1, kind="stable")
                sorted_scores = np.take_along_axis(scores, axes, axis=1)
                # Prune: the i-th best bucket with the j-th best axis ranks behind i * j - 1 others.
                ranks = np.outer(
                    np.arange(buckets.shape[1]) + 1, np.arange(axes.shape[1]) + 1
                )
                bucket_idx, axis_idx = np.nonzero(ranks <= num_probes)
                total_costs = (
                    costs[:, bucket_idx]
                    + ((sorted_scores[:, :1] - sorted_scores) ** 2)[:, axis_idx]
                )
                best = np.argsort(total_costs, axis=1, kind="stable")[:, :num_probes]
                costs = np.take_along_axis(total_costs, best, axis=1)
                buckets = (
                    np.take_along_axis(buckets, bucket_idx[best], axis=1)
                    * axes.shape[1]
                )
                buckets += np.take_along_axis(axes, axis_idx[best], axis=1)
            table_probes.append(buckets)
        return np.stack(table_probes, axis=1)

    def _nearness(self, unit_vectors: np.ndarray, table: int) -> Iterator[np.ndarray]:
        """Yield the dot products of the rotated vectors and signed axes for each hash of a table."""
        padded = np.zeros((self.signs.shape[3], len(unit_vectors)), np.float32)
        padded[: unit_vectors.shape[1]] = unit_vectors.T
        for rotation, num_axes in zip(self.signs[table], self.axes):
            rotated = padded
            for signs in rotation:
                rotated = hadamard_transform(rotated * signs)
            yield np.hstack([rotated[:num_axes].T, -rotated[:num_axes].T])
