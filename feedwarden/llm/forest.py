"""Random projection forest with overlapping splits (spill trees).

Spilling follows Liu et al., "An Investigation of Practical Approximate Nearest Neighbor Algorithms" (2004). Splits pass
through the origin and are data-independent, so the probability that two vectors share a leaf depends only on the angle
between them, and the trees do not need to be stored or fitted.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np

from feedwarden.llm.arrays import mix64

# Size of the pool of random directions that nodes split on. One matrix product projects a batch onto all of them.
NUM_PROJECTIONS = 512


@dataclass(frozen=True)
class RandomProjectionForest:
    """Forest of `trees` trees of depth `depth`. Each split sends about a `spill` fraction of vectors to both sides."""

    trees: int
    depth: int
    spill: float
    seed: int

    @classmethod
    def sized_for(
        cls,
        num_vectors: int,
        leaf_size: int,
        cosine: float,
        recall: float,
        spill: float,
        seed: int,
    ) -> RandomProjectionForest:
        """Size a forest for `leaf_size` rows per leaf and the target `recall` on pairs with similarity `cosine`."""
        depth = max(
            1, math.ceil(math.log(max(num_vectors, 1) / leaf_size, 2 / (1 + spill)))
        )
        tree_miss_prob = (
            1 - (1 - _separation_probability(cosine, _spill_margin(spill))) ** depth
        )
        return cls(
            max(1, math.ceil(math.log(1 - recall, max(tree_miss_prob, 1e-9)))),
            depth,
            spill,
            seed,
        )

    def leaves(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and leaf IDs for every leaf each unit vector reaches. A node ID is a hash of its path."""
        directions = np.random.default_rng([self.seed, unit_vectors.shape[1]]).normal(
            size=(unit_vectors.shape[1], NUM_PROJECTIONS)
        )
        projections = unit_vectors @ directions
        margin = _spill_margin(self.spill)
        roots = mix64(unit_vectors.shape[1] << 32 | np.arange(self.trees))
        rows = np.repeat(np.arange(len(unit_vectors)), self.trees)
        nodes = np.tile(roots, len(unit_vectors))
        for _ in range(self.depth):
            node_projections = projections[rows, nodes % NUM_PROJECTIONS]
            left_mask = node_projections <= margin
            right_mask = node_projections > -margin
            rows = np.concatenate((rows[left_mask], rows[right_mask]))
            nodes = mix64(np.concatenate((nodes[left_mask], ~nodes[right_mask])))
        return rows, nodes.view(np.int64)


def _spill_margin(spill: float) -> float:
    """Return the margin such that P(|Z| <= margin) = `spill`, where Z is a unit vector's standard normal projection."""
    return NormalDist().inv_cdf((1 + spill) / 2)


def _separation_probability(cosine: float, margin: float) -> float:
    """Estimate the probability that two vectors fall outside the margin on opposite sides, using the midpoint rule."""
    normal = NormalDist()
    step = 0.005
    conditional_std = math.sqrt(max(1 - cosine**2, 1e-12))
    midpoints = np.arange(margin + step / 2, 6, step)
    return (
        2
        * step
        * sum(
            normal.pdf(x) * normal.cdf((-margin - cosine * x) / conditional_std)
            for x in midpoints
        )
    )
