"""Multiprobe cross-polytope locality-sensitive hashing (LSH) for unit vectors.

Each vector is randomly rotated and hashed to its nearest signed axis. Three rounds of random sign flips and a fast
Hadamard transform approximate the rotation. See Andoni et al., "Practical and Optimal LSH for Angular Distance" (2015).
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

import numpy as np

# Shorter vectors are padded to this width. Below it, sign flips and transforms yield too few distinct rotations.
MIN_WIDTH = 64
SIGN_FLIPS = 3
COMPONENTS_PER_PASS = 1 << 16


@dataclass(frozen=True)
class CrossPolytopeLsh:
    """LSH with ``n_tables`` independent tables, each keyed by ``n_hashes`` axes and probed in ``n_probes`` buckets.

    The defaults suit cosine similarities of 0.98 and above. More hashes make buckets smaller; more tables and probes
    improve recall.
    """

    n_tables: int = 10
    n_hashes: int = 4
    n_probes: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.n_tables, self.n_hashes, self.n_probes) < 1
            or self.n_probes > MIN_WIDTH
        ):
            raise ValueError(
                f"Hashing takes at least one table, hash and probe, and at most {MIN_WIDTH} probes"
            )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return bucket keys indexed by vector, table and probe: the primary bucket, then the next most likely ones."""
        n_vectors, dimension = vectors.shape
        width = max(MIN_WIDTH, 1 << (dimension - 1).bit_length())
        shape = (self.n_tables, SIGN_FLIPS, width, self.n_hashes, 1)
        signs = np.random.default_rng([self.seed, width]).choice(
            np.float32([-1, 1]), shape
        )
        keys = np.empty((n_vectors, self.n_tables, self.n_probes), np.uint64)
        batch_size = max(1, COMPONENTS_PER_PASS // (width * self.n_hashes))
        for start in range(0, n_vectors, batch_size):
            batch = vectors[start : start + batch_size]
            padded = np.zeros((width, 1, len(batch)), np.float32)
            padded[:dimension, 0] = batch.T
            for table in range(self.n_tables):
                rotated = padded
                for flip in signs[table]:
                    rotated = hadamard_transform(rotated * flip)
                keys[start : start + batch_size, table] = self._probe(
                    np.ascontiguousarray(rotated.T), table
                )
        return keys.view(np.int64)

    def _probe(self, rotated: np.ndarray, table: int) -> np.ndarray:
        """Return bucket keys for the axis combinations with the smallest total squared gap to the nearest axes."""
        order = np.argsort(-np.abs(rotated), axis=2)[:, :, : self.n_probes]
        top_components = np.take_along_axis(rotated, order, axis=2)
        axes = (2 * order + (top_components < 0)).astype(np.uint64)
        squared_gaps = (np.abs(top_components[:, :, :1]) - np.abs(top_components)) ** 2

        choices = self._choices()
        hash_indices = np.arange(self.n_hashes)
        costs = squared_gaps[:, hash_indices, choices].sum(axis=2)
        probe_ranks = choices[
            np.argsort(costs, axis=1, kind="stable")[:, : self.n_probes]
        ]
        # Encode the table and axes as digits to keep the key compact. An odd base loses no digit on overflow.
        keys = np.full(probe_ranks.shape[:2], table + 1, np.uint64)
        base = np.uint64(2 * rotated.shape[2] + 1)
        for i in hash_indices:
            keys = keys * base + np.take_along_axis(
                axes[:, i], probe_ranks[:, :, i], axis=1
            )
        return keys

    def _choices(self) -> np.ndarray:
        """Return the rank combinations (one rank per hash) that are dominated by fewer than ``n_probes`` others."""
        choices: list[tuple[int, ...]] = [()]
        for _ in range(self.n_hashes):
            extended = (
                (*ranks, rank)
                for ranks, rank in itertools.product(
                    choices, range(1, self.n_probes + 1)
                )
            )
            choices = [ranks for ranks in extended if math.prod(ranks) <= self.n_probes]
        return np.array(choices) - 1


def hadamard_transform(values: np.ndarray) -> np.ndarray:
    """Apply the unnormalised Walsh-Hadamard transform along the first axis, whose length must be a power of two."""
    shape = values.shape
    for level in range(len(values).bit_length() - 1):
        halves = values.reshape(1 << level, 2, -1)
        values = np.empty_like(halves)
        np.add(halves[:, 0], halves[:, 1], out=values[:, 0])
        np.subtract(halves[:, 0], halves[:, 1], out=values[:, 1])
    return values.reshape(shape)


def first_collision_bucket(
    buckets: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """For each pair, return the first bucket that is primary for one vector and probed by the other, or 0 if none.

    Every bucket can compute this locally, so each pair is emitted once without a shuffle to deduplicate pairs.
    """
    collisions = np.zeros(len(a), np.int64)
    pending = np.arange(len(a))
    for table in buckets.transpose(1, 0, 2):
        keys_a = table[a[pending]]
        keys_b = table[b[pending]]
        b_probes_a = (keys_b == keys_a[:, :1]).any(axis=1)
        a_probes_b = (keys_a == keys_b[:, :1]).any(axis=1)
        use_a = b_probes_a & (~a_probes_b | (keys_a[:, 0] < keys_b[:, 0]))
        collided = b_probes_a | a_probes_b
        collisions[pending[collided]] = np.where(use_a, keys_a[:, 0], keys_b[:, 0])[
            collided
        ]
        pending = pending[~collided]
    return collisions
