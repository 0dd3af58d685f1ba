"""Random-projection trees: one to partition the space into cells, and a search forest per shard."""

import heapq
import io
from collections.abc import Iterator
from dataclasses import dataclass, fields, replace
from itertools import islice
from typing import NamedTuple

import numpy as np

from crawlprep.llm.arrays import offsets_of, segment_ids

_NUM_PROBES = 100
_NUM_CANDIDATE_DIRECTIONS = 16
_ROUNDING_TOLERANCE = 1e-9


class Split(NamedTuple):
    """A splitting hyperplane and its two children, each either another split or a cell id."""

    normal: np.ndarray
    cut: float
    below: "Split | int"
    above: "Split | int"


def build_partition_tree(
    sample: np.ndarray, cells: range, rng: np.random.Generator
) -> Split | int:
    """Build a tree that partitions the sample evenly across ``cells``.

    Each node splits along the highest-variance direction among several random candidates.
    """
    if len(cells) == 1:
        return cells[0]
    first, second = sample[
        rng.integers(len(sample), size=(2, _NUM_CANDIDATE_DIRECTIONS))
    ]
    norms = np.linalg.norm(first - second, axis=1, keepdims=True)
    normals = (first - second) / np.maximum(norms, np.finfo(float).tiny)
    normal = normals[(sample @ normals.T).var(axis=0).argmax()]
    sorted_sample = sample[np.argsort(sample @ normal)]
    mid = len(cells) // 2
    below, above = np.split(sorted_sample, [len(sample) * mid // len(cells)])
    children = build_partition_tree(below, cells[:mid], rng), build_partition_tree(
        above, cells[mid:], rng
    )
    return Split(normal, float((below[-1] + above[0]) @ normal / 2), *children)


def route_to_cells(
    tree: Split | int, points: np.ndarray, radii: np.ndarray | None = None
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each cell id with the indices of the points in that cell.

    If ``radii`` is given, a point is routed to every cell that may lie within its radius.
    """
    stack = [(tree, np.arange(len(points)))]
    if radii is not None:
        radii = radii + _ROUNDING_TOLERANCE * (radii + np.linalg.norm(points, axis=1))
    while stack:
        node, indices = stack.pop()
        if not isinstance(node, Split):
            yield node, indices
        elif len(indices):
            margins = points[indices] @ node.normal - node.cut
            slack = 0 if radii is None else radii[indices]
            stack.append((node.below, indices[~(margins > slack)]))
            stack.append((node.above, indices[margins > -slack]))


def _node_boundaries(size: int, level: int) -> np.ndarray:
    """Return the point offsets of the nodes at ``level``, given that every split halves a node."""
    return np.arange(2**level + 1) * size // 2**level


def _build_tree(points: np.ndarray, depth: int, rng: np.random.Generator) -> tuple:
    """Split each node at the median along the line through two random points, level by level."""
    order = np.arange(len(points))
    normals = [np.zeros((1, points.shape[1]))]
    thresholds = [np.zeros(1)]
    for level in range(depth):
        boundaries = _node_boundaries(len(points), level)
        sizes = np.diff(boundaries)
        node_ids = segment_ids(np.diff(boundaries))
        first = rng.integers(sizes)
        second = (first + rng.integers(1, sizes)) % sizes
        normal = (
            points[order[boundaries[:-1] + first]]
            - points[order[boundaries[:-1] + second]]
        )
        normal /= np.maximum(
            np.linalg.norm(normal, axis=1, keepdims=True), np.finfo(float).tiny
        )
        projections = np.einsum("ij,ij->i", points[order], normal[node_ids])
        sort_indices = np.lexsort((projections, node_ids))
        order = order[sort_indices]
        projections = projections[sort_indices]
        midpoints = _node_boundaries(len(points), level + 1)[1::2]
        normals.append(normal)
        thresholds.append((projections[midpoints - 1] + projections[midpoints]) / 2)
    return order, np.concatenate(normals), np.concatenate(thresholds)


@dataclass(frozen=True)
class Forest:
    """A random-projection forest over deduplicated ``points``.

    ``ids[id_offsets[p]:id_offsets[p + 1]]`` are the ids of the vectors equal to point ``p``.
    The nodes of a tree are numbered from 1 as in a binary heap, and its leaves are consecutive
    slices of its row in ``orders``. A search visits ``leaf_budget`` leaves.
    """

    points: np.ndarray
    ids: np.ndarray
    id_offsets: np.ndarray
    orders: np.ndarray
    normals: np.ndarray
    cuts: np.ndarray
    leaf_budget: int

    @classmethod
    def build(
        cls,
        ids: np.ndarray,
        vectors: np.ndarray,
        n_trees: int,
        leaf_size: int,
        seed: int,
    ) -> "Forest":
        points, point_indices = np.unique(vectors, axis=0, return_inverse=True)
        point_indices, ids = np.unique(np.column_stack([point_indices, ids]), axis=0).T
        depth = ((len(points) - 1) // max(leaf_size, 2)).bit_length()
        rng = np.random.default_rng(seed)
        trees = [
            _build_tree(points, depth, rng) for _ in range(n_trees if depth else 1)
        ]
        orders, normals, thresholds = map(np.stack, zip(*trees))
        offsets = offsets_of(np.bincount(point_indices))
        return cls(
            points,
            ids,
            offsets,
            orders.astype(np.int32),
            normals,
            thresholds,
            thresholds.size,
        )

    def calibrated(self, k: int, recall: float) -> "Forest":
        """Return a copy whose leaf budget achieves ``recall`` at ``k`` on a sample of points."""
        leaves_needed = [1]
        for probe in range(
            0, len(self.points), max(1, len(self.points) // _NUM_PROBES)
        ):
            is_missing = np.zeros(len(self.points), bool)
            is_missing[
                np.argsort(self._distances(self.points[probe], slice(None)))[1 : k + 1]
            ] = 1
            leaves = enumerate(self.leaves(self.points[probe]), 1)
            while is_missing.any():
                n_visited, leaf = next(leaves)
                leaves_needed += [n_visited] * np.count_nonzero(is_missing[leaf])
                is_missing[leaf] = False
        return replace(
            self, leaf_budget=int(np.quantile(leaves_needed, recall, method="higher"))
        )

    def leaves(self, query: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the point indices of each leaf across all trees, in best-first order.

        A single priority queue holds the unexplored branches of all trees. A branch's cost is the
        sum of the squared distances from the query to the hyperplanes crossed to reach it.
        """
        first_leaf = self.cuts.shape[1]
        boundaries = _node_boundaries(
            len(self.points), first_leaf.bit_length() - 1
        ).tolist()
        queue = [(0.0, tree, 1) for tree in range(len(self.orders))]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            while node < first_leaf:
                margin = float(self.normals[tree, node] @ query - self.cuts[tree, node])
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield self.orders[
                tree, boundaries[node - first_leaf] : boundaries[node - first_leaf + 1]
            ]

    def candidates(self, query: np.ndarray, min_candidates: int) -> np.ndarray:
        """Return point indices from ``leaf_budget`` leaves, or more to reach ``min_candidates``."""
        seen = np.zeros(len(self.points), bool)
        leaves = self.leaves(query)
        seen[np.concatenate(list(islice(leaves, self.leaf_budget)))] = True
        while np.count_nonzero(seen) < min(min_candidates, len(seen)):
            seen[next(leaves)] = True
        return np.flatnonzero(seen)

    def nearest(
        self, query_id: int, query: np.ndarray, k: int, exact: bool
    ) -> dict[int, float]:
        """Return up to ``k`` nearest ids, excluding ``query_id``, with their exact distances.

        If ``exact`` is set, run a brute-force search over all points.
        """
        candidates = (
            np.arange(len(self.points)) if exact else self.candidates(query, 2 * k + 1)
        )
        distances = self._distances(query, candidates)
        neighbours: dict[int, float] = {}
        radius = np.inf
        for index in np.argsort(distances):
            if distances[index] > radius:
                break
            start, end = self.id_offsets[candidates[index] : candidates[index] + 2]
            for neighbour_id in self.ids[start:end][: k + 1].tolist():
                if neighbour_id != query_id:
                    neighbours.setdefault(neighbour_id, float(distances[index]))
            if len(neighbours) >= k:
                radius = distances[index]
        return dict(sorted(neighbours.items(), key=lambda item: item[::-1])[:k])

    def _distances(self, query: np.ndarray, indices: np.ndarray | slice) -> np.ndarray:
        differences = self.points[indices] - query
        return np.sqrt(np.einsum("ij,ij->i", differences, differences))

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(
            buffer, **{field.name: getattr(self, field.name) for field in fields(self)}
        )
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> "Forest":
        arrays = dict(np.load(io.BytesIO(data)))
        return cls(**{**arrays, "leaf_budget": int(arrays["leaf_budget"])})
