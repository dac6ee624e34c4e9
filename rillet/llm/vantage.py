"""Nearest centroid by a vantage-point tree, exact in integers.

Every node of the tree is a centroid. The other centroids below it are halved by their distance to it, and each half
keeps the smallest and largest of these distances, which bounds how near any of them can be to a vector.
"""

from __future__ import annotations

import numpy as np

#: Distances are roots of exact integers; bounds give way by this much, so that rounding never hides a centroid.
SLACK = 1e-9


class VantageTree:
    """The tree over the rows of an integer matrix; ``nearest`` searches it for many vectors at once."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids.astype(np.int64)
        n = len(centroids)
        self.children = np.full((n, 2), -1)
        #: For both halves below a node: the smallest and the largest distance of their centroids to the node.
        self.reach = np.zeros((n, 2, 2))
        self.root = self._grow(np.arange(n))

    def _grow(self, members: np.ndarray) -> int:
        node, rest = int(members[0]), members[1:]
        if len(rest):
            far = np.sqrt(self._squares(self.centroids[rest], node))
            order = np.argsort(far, kind="stable")
            for side, half in enumerate(np.array_split(order, 2)):
                if len(half):
                    self.reach[node, side] = far[half[0]], far[half[-1]]
                    self.children[node, side] = self._grow(rest[half])
        return node

    def _squares(self, vectors: np.ndarray, nodes: np.ndarray | int) -> np.ndarray:
        gaps = vectors - self.centroids[nodes]
        return np.einsum("ij,ij->i", gaps, gaps)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid of each vector, the smaller one on ties, and its squared distance.

        Each vector visits, of the nodes it has met, always the one that promises the nearest centroid, and stops when
        none can be as near as the best it has seen. Nodes that might tie with it are still visited.
        """
        n = len(vectors)
        best, found = np.full(n, np.iinfo(np.int64).max), np.full(n, len(self.centroids))
        at = np.arange(n)
        # The nodes each searching vector has met and not visited, with the least distance they allow.
        met, least = np.full((n, 1), self.root), np.zeros((n, 1))
        while len(at):
            pick = least.argmin(axis=1)
            rows = np.arange(len(at))
            open_ = least[rows, pick] * (1 - SLACK) <= np.sqrt(best[at])
            at, met, least, pick = at[open_], met[open_], least[open_], pick[open_]
            rows = rows[: len(at)]
            node, floor = met[rows, pick], least[rows, pick]
            square = self._squares(vectors[at], node)
            better = (square < best[at]) | ((square == best[at]) & (node < found[at]))
            best[at[better]], found[at[better]] = square[better], node[better]
            far = np.sqrt(square)[:, None]
            bounds = np.maximum(np.maximum(self.reach[node, :, 0] - far, far - self.reach[node, :, 1]), floor[:, None])
            bounds[self.children[node] < 0] = np.inf
            # The first child takes the visited node's place, the second one a new column.
            met[rows, pick], least[rows, pick] = self.children[node, 0], bounds[:, 0]
            met, least = np.column_stack((met, self.children[node, 1])), np.column_stack((least, bounds[:, 1]))
            alive = np.isfinite(least.min(axis=1)) if len(at) else np.zeros(0, bool)
            at, met, least = at[alive], met[alive], least[alive]
        return found, best
