"""A vantage-point tree (Yianilos, 1993) for batched nearest-neighbour search over one shard of vectors.

Maximum inner product search is reduced to metric search by adding a component that brings every vector to the shard's
largest norm (Bachrach et al., 2014). On that sphere, a query's nearest point has the largest inner product with it.
"""

from __future__ import annotations

import io
from dataclasses import dataclass

import numpy as np

from baytally.llm.batches import get_element_indices, lengths_to_offsets, concat_ranges

_VANTAGE_TRIALS = 8
# Rounding error in the distance between nearly equal unit vectors can reach about the square root of float64 epsilon.
_DISTANCE_ERROR = 1e-6
_NO_ID = np.iinfo(np.int64).max


def _cosines_to_distances(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _project_to_unit_sphere(points: np.ndarray) -> np.ndarray:
    squared_norms = np.einsum("ij,ij->i", points, points)
    return np.column_stack(
        [points, np.sqrt(squared_norms.max() - squared_norms)]
    ) / np.sqrt(squared_norms.max())


@dataclass(frozen=True)
class VantageTree:
    """A tree of deduplicated ``points`` in leaf order. Point ``i`` maps to ``ids[id_offsets[i]:id_offsets[i + 1]]``.

    Node 1 is the root. Node ``n`` has children ``2n``, holding the half of its points nearer to ``vantages[n]``, and
    ``2n + 1``. ``shells[n]`` holds the minimum and maximum distance from a node's points to its parent's vantage
    point. Nodes numbered ``len(vantages)`` and above are leaves, and ``leaf_offsets`` holds their start offsets.
    """

    points: np.ndarray
    ids: np.ndarray
    id_offsets: np.ndarray
    vantages: np.ndarray
    shells: np.ndarray
    leaf_offsets: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, leaf_size: int) -> VantageTree:
        """Build a tree, using the sampled candidate with the highest distance variance as each node's vantage point."""
        points, inverse_idx, id_counts = np.unique(
            vectors, axis=0, return_inverse=True, return_counts=True
        )
        unit_points = _project_to_unit_sphere(points)
        num_leaves = 1 << max((len(points) // leaf_size).bit_length() - 1, 0)
        vantages = np.zeros((num_leaves, unit_points.shape[1]))
        shells = np.zeros((2 * num_leaves, 2))
        members = {1: np.arange(len(points))}
        for node in range(1, num_leaves):
            point_idx = members.pop(node)
            candidates = unit_points[
                np.random.default_rng(node).choice(point_idx, _VANTAGE_TRIALS)
            ]
            distances = _cosines_to_distances(candidates @ unit_points[point_idx].T)
            best_idx = distances.std(axis=1).argmax()
            vantages[node] = candidates[best_idx]
            for child, half in enumerate(
                np.array_split(distances[best_idx].argsort(), 2), start=2 * node
            ):
                members[child], shells[child] = (
                    point_idx[half],
                    distances[best_idx, half[[0, -1]]],
                )

        order = np.concatenate(list(members.values()))
        grouped_ids = ids[np.lexsort((ids, inverse_idx))][
            get_element_indices(lengths_to_offsets(id_counts), order)
        ]
        leaf_offsets = lengths_to_offsets(
            np.array([len(point_idx) for point_idx in members.values()])
        )
        return cls(
            points[order],
            grouped_ids,
            lengths_to_offsets(id_counts[order]),
            vantages,
            shells,
            leaf_offsets,
        )

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self))
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> VantageTree:
        return cls(**np.load(io.BytesIO(content)))

    def _least_distances(
        self, node: np.ndarray | int, vantage_distances: np.ndarray
    ) -> np.ndarray:
        """Return triangle-inequality lower bounds for a node, given query distances to its parent's vantage point."""
        return np.maximum(
            self.shells[node, 0] - vantage_distances,
            vantage_distances - self.shells[node, 1],
        )

    def _nearest_points(
        self, queries: np.ndarray, k: int, relaxation: float
    ) -> np.ndarray:
        """Return the indices of each query's ``k`` nearest points, padded with -1."""
        num_leaves = len(self.vantages)
        norms = np.linalg.norm(queries, axis=1)
        unit_queries = queries / norms[:, None]
        scale = norms * np.linalg.norm(self.points, axis=1).max()
        first_ids = np.append(self.ids[self.id_offsets[:-1]], _NO_ID)
        nearest = np.full((len(queries), k), -1)
        scores = np.full((len(queries), k), -np.inf)

        def scan_leaf(leaf: int, active: np.ndarray) -> None:
            point_idx = np.arange(
                *self.leaf_offsets[leaf - num_leaves : leaf - num_leaves + 2]
            )
            products = queries[active] @ self.points[point_idx].T
            can_improve = products.max(axis=1) >= scores[active, -1]
            active = active[can_improve]
            products = products[can_improve]
            candidates = np.hstack(
                [nearest[active], np.broadcast_to(point_idx, products.shape)]
            )
            products = np.hstack([scores[active], products])
            top_k = np.lexsort((first_ids[candidates], -products))[:, :k]
            nearest[active], scores[active] = np.take_along_axis(
                candidates, top_k, 1
            ), np.take_along_axis(products, top_k, 1)

        def visit(node: int, active: np.ndarray, lower_bounds: np.ndarray) -> None:
            search_radius = _cosines_to_distances(scores[active, -1] / scale[active])
            within_radius = (
                lower_bounds - _DISTANCE_ERROR
            ) * relaxation <= search_radius
            active = active[within_radius]
            lower_bounds = lower_bounds[within_radius]
            if node >= num_leaves:
                scan_leaf(node, active[initial_leaf[active] != node])
            elif len(active):
                vantage_distances = _cosines_to_distances(
                    unit_queries[active] @ self.vantages[node, :-1]
                )
                for child in (2 * node, 2 * node + 1):
                    visit(
                        child,
                        active,
                        np.maximum(
                            lower_bounds,
                            self._least_distances(child, vantage_distances),
                        ),
                    )

        initial_leaf = np.ones(len(queries), np.int64)
        for _ in range(num_leaves.bit_length() - 1):
            vantage_distances = _cosines_to_distances(
                np.einsum("ij,ij->i", unit_queries, self.vantages[initial_leaf, :-1])
            )
            inner_bound, outer_bound = (
                self._least_distances(2 * initial_leaf + side, vantage_distances)
                for side in (0, 1)
            )
            initial_leaf = 2 * initial_leaf + (outer_bound < inner_bound)
        for leaf in np.unique(initial_leaf):
            scan_leaf(leaf, np.flatnonzero(initial_leaf == leaf))
        visit(1, np.arange(len(queries)), np.zeros(len(queries)))
        return nearest

    def search(
        self, queries: np.ndarray, k: int, relaxation: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return up to ``k`` neighbours per query as arrays of query indices, neighbour ids and inner products.

        A subtree is pruned if ``relaxation`` times its distance lower bound exceeds the current k-th best distance.
        Inner products are recomputed in left-to-right order so that identical vectors tie exactly across shards.
        """
        nearest = self._nearest_points(queries, k, relaxation)
        query_idx = np.nonzero(nearest >= 0)[0]
        point_idx = nearest[nearest >= 0]
        products = np.zeros(len(point_idx))
        for query_coords, point_coords in zip(queries.T, self.points.T):
            products += query_coords[query_idx] * point_coords[point_idx]

        id_counts = np.minimum(np.diff(self.id_offsets)[point_idx], k)
        query_idx = np.repeat(query_idx, id_counts)
        products = np.repeat(products, id_counts)
        ids = self.ids[concat_ranges(self.id_offsets[point_idx], id_counts)]
        order = np.lexsort((ids, -products, query_idx))
        top_k = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
        return query_idx[top_k], ids[top_k], products[top_k]
