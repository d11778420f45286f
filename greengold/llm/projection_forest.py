"""Random projection forest for indexing a single shard of vectors."""

import math
from collections.abc import Iterator, Sequence
from heapq import heappop, heappush
from itertools import islice
from typing import NamedTuple

import numpy as np

_MIN_SPREAD = 1e-5


class Splits(NamedTuple):
    """A forest's split hyperplanes, without leaf contents: ``directions[tree, level]`` and ``medians[tree][node]``.

    Nodes use binary heap indexing: the root is 1, and the children of ``n`` are ``2n`` and ``2n + 1``. Leaves
    are numbered consecutively across trees, starting at zero.
    """

    directions: np.ndarray
    medians: Sequence[list[float]]

    @property
    def leaves_per_tree(self) -> int:
        return 1 << self.directions.shape[1]

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf index in the first tree."""
        nodes = np.ones(len(vectors), np.int32)
        medians = np.array(self.medians[0])
        for direction in self.directions[0]:
            # Multiply and sum instead of using a matrix product, so rounding does not depend on the batch.
            nodes = 2 * nodes + ((vectors * direction).sum(1) > medians[nodes])
        return nodes - self.leaves_per_tree

    def nearest_leaves(self, query: np.ndarray) -> Iterator[int]:
        """Yield the leaves of all trees in best-first order, by the sum of squared margins of the splits crossed."""
        projections = (self.directions @ query).tolist()
        first_leaf = self.leaves_per_tree
        queue = [(0.0, tree, 1) for tree in range(len(projections))]
        while queue:
            cost, tree, node = heappop(queue)
            tree_projections = projections[tree]
            medians = self.medians[tree]
            while node < first_leaf:
                margin = tree_projections[node.bit_length() - 1] - medians[node]
                node = 2 * node + (margin > 0)
                heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield (tree - 1) * first_leaf + node


class Forest:
    """Balanced trees that split each node at the median projection, using one random direction per level."""

    def __init__(
        self,
        vectors: np.ndarray,
        num_trees: int,
        leaf_size: int,
        rng: np.random.Generator,
    ):
        self.vectors = vectors
        self._depth = max(math.ceil(math.log2(len(vectors) / leaf_size)), 0)
        directions = np.stack([self._draw_directions(rng) for _ in range(num_trees)])
        medians, leaves = zip(
            *(self._grow(tree_directions @ vectors.T) for tree_directions in directions)
        )
        self.splits = Splits(directions, medians)
        self._leaves = np.concatenate(leaves)

    def _draw_directions(self, rng: np.random.Generator) -> np.ndarray:
        """Sample directions that follow the data's variance by orthogonalizing differences of random vector pairs."""
        left, right = self.vectors[
            rng.integers(len(self.vectors), size=(2, max(self._depth, 1)))
        ]
        q, r = np.linalg.qr((left - right).T)
        # Drop directions beyond the rank of the data, which would only split on rounding error.
        spreads = np.abs(r.diagonal())
        directions = q.T[~(spreads < _MIN_SPREAD * spreads.max())]
        return np.resize(directions, (self._depth, self.vectors.shape[1]))

    def _grow(self, projections: np.ndarray) -> tuple[list[float], np.ndarray]:
        """Build one tree and return the median of each node and the vector indices in each leaf.

        A leaf that is one vector short is padded by repeating its last index.
        """
        num_vectors = len(self.vectors)
        order, medians = np.arange(num_vectors), [0.0]
        for level, projection in enumerate(projections):
            offsets = num_vectors * np.arange((2 << level) + 1) >> level + 1
            order = order[
                np.lexsort(
                    (
                        projection[order],
                        np.repeat(np.arange(1 << level), np.diff(offsets[::2])),
                    )
                )
            ]
            medians += (
                (
                    projection[order[offsets[1::2] - 1]]
                    + projection[order[offsets[1::2]]]
                )
                / 2
            ).tolist()
        offsets = num_vectors * np.arange((1 << self._depth) + 1) >> self._depth
        return (
            medians,
            order[
                np.minimum(
                    offsets[:-1, None] + np.arange(np.diff(offsets).max()),
                    offsets[1:, None] - 1,
                )
            ],
        )

    def candidates(self, query: np.ndarray, num_leaves: int) -> np.ndarray:
        """Return the distinct vector indices in the ``num_leaves`` leaves nearest to ``query``."""
        is_candidate = np.zeros(len(self.vectors), bool)
        is_candidate[
            self._leaves[list(islice(self.splits.nearest_leaves(query), num_leaves))]
        ] = True
        return np.flatnonzero(is_candidate)

    def leaves_needed(
        self, recall: float, k: int, num_probes: int, rng: np.random.Generator
    ) -> int:
        """Estimate how many leaves to visit to reach ``recall``, using brute-force results for sampled vectors."""
        visit_counts = [1]
        for probe in rng.permutation(len(self.vectors))[:num_probes]:
            query = self.vectors[probe]
            missing = set(
                np.argsort(euclidean_distances(self.vectors, query))[: k + 1].tolist()
            ) - {probe}
            for num_visited, leaf in enumerate(self.splits.nearest_leaves(query), 1):
                found = missing.intersection(self._leaves[leaf].tolist())
                visit_counts += [num_visited] * len(found)
                missing -= found
                if not missing:
                    break
        return int(np.quantile(visit_counts, recall, method="higher"))


def euclidean_distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from ``query`` to each row of ``vectors``."""
    differences = vectors - query
    return np.sqrt(np.square(differences, out=differences).sum(1))
