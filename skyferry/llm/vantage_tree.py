"""A vantage-point tree for batched maximum inner product search over one shard of vectors.

The inner product is not a metric, so vectors are scaled into the unit ball and augmented with one extra coordinate
that puts them on the unit sphere (Bachrach et al., 2014). The nearest neighbours of a normalized query then have the
largest inner products.
"""

from collections import Counter
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from skyferry.llm.arrays import mark_run_starts

# Tolerances that keep rounding errors from pruning a branch or breaking a tie.
_DISTANCE_TOLERANCE = 1e-6
_COSINE_TOLERANCE = 1e-12
_MIN_SCALE = np.finfo(float).tiny / _COSINE_TOLERANCE


@dataclass(frozen=True)
class VantageTree:
    """An array-backed tree. Node ``n`` splits its range of ``vectors`` in half between ``2n + 1`` and ``2n + 2``.

    Each row of ``nodes`` is an augmented vantage point followed by a radius. The first half of the node's range lies
    within that radius of the point, and the second half at or beyond it. Nodes past the last row are leaves.
    """

    ids: np.ndarray
    vectors: np.ndarray
    nodes: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, leaf_size: int
    ) -> "VantageTree":
        scaled, _ = _scale_to_unit_ball(vectors)
        points = np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        )
        depth = ((len(ids) - 1) // leaf_size).bit_length()
        nodes = np.zeros((2**depth - 1, points.shape[1] + 1))
        order = np.argsort(ids, kind="stable")

        def split(node: int, start: int, stop: int) -> None:
            if node >= len(nodes):
                return
            node_points = points[order[start:stop]]
            middle = (start + stop) // 2
            # Choose an outlying vantage point to maximize the spread of distances.
            vantage_point = node_points[
                np.argmin(node_points @ node_points.mean(axis=0))
            ]
            distances = _chord(node_points @ vantage_point)
            distance_order = np.argsort(distances, kind="stable")
            order[start:stop] = order[start:stop][distance_order]
            nodes[node] = np.append(
                vantage_point, distances[distance_order[middle - start]]
            )
            split(2 * node + 1, start, middle)
            split(2 * node + 2, middle, stop)

        split(0, 0, len(ids))
        return cls(ids[order], vectors[order], nodes)

    @cached_property
    def earlier_copies(self) -> np.ndarray:
        """For each vector, the number of duplicates with a smaller id, which outrank it for every query."""
        duplicate_counts = np.zeros(len(self.ids), dtype=np.int64)
        seen = Counter()
        for row in np.argsort(self.ids):
            key = self.vectors[row].tobytes()
            duplicate_counts[row] = seen[key]
            seen[key] += 1
        return duplicate_counts

    def search(
        self,
        queries: np.ndarray,
        count: int,
        relaxation: float,
        bars: np.ndarray | float = -np.inf,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query indices, ids and inner products for the top ``count`` matches found per query.

        Ties go to the smaller id. ``bars`` holds per-query score thresholds: where one is finite, the search does not
        look for inner products below it.
        """
        query_indices, rows = _BatchSearch(
            self, queries, count, relaxation, bars
        ).contenders()
        # Sum in component order so that identical vectors get identical scores in every shard.
        scores = np.zeros(len(rows))
        for query_component, vector_component in zip(queries.T, self.vectors.T):
            scores += query_component[query_indices] * vector_component[rows]
        order = np.lexsort((self.ids[rows], -scores, query_indices))
        positions = np.arange(len(order))
        top_k = order[
            positions
            - np.maximum.accumulate(positions * mark_run_starts(query_indices[order]))
            < count
        ]
        return query_indices[top_k], self.ids[rows[top_k]], scores[top_k]


class _BatchSearch:
    """Tree traversal state for one batch of queries."""

    def __init__(
        self,
        tree: VantageTree,
        queries: np.ndarray,
        count: int,
        relaxation: float,
        bars: np.ndarray | float,
    ):
        self._nodes = tree.nodes
        self._relaxation = relaxation
        self._points, max_norm = _scale_to_unit_ball(tree.vectors)
        self._eligible = tree.earlier_copies < count
        max_abs = np.abs(queries).max(axis=1, keepdims=True)
        norms = np.linalg.norm(queries / max_abs, axis=1, keepdims=True)
        self._directions = queries / max_abs / norms
        with np.errstate(all="ignore"):
            scales = (max_abs * norms)[:, 0] * max_norm
            min_cosines = bars / scales
        # A score threshold gives no valid cosine bound when inner products overflow or underflow.
        has_valid_bound = (
            np.isfinite(min_cosines) & np.isfinite(scales) & (scales >= _MIN_SCALE)
        )
        # Running top-k cosine similarities per query, with the smallest in the first column.
        self._best = np.where(has_valid_bound, min_cosines, -np.inf)[:, None].repeat(
            count, axis=1
        )
        self._home = np.full(len(queries), -1)
        self._found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def contenders(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and row indices of the top-k candidates, including ties at the cutoff."""
        all_queries = np.arange(len(self._home))
        # Visit each query's own leaf first to get a search radius for pruning the other leaves.
        for first_pass in (True, False):
            self._visit(
                0,
                0,
                len(self._points),
                all_queries,
                np.zeros(len(all_queries)),
                first_pass,
            )
        query_indices, rows, cosines = map(np.concatenate, zip(*self._found))
        is_candidate = cosines >= self._best[query_indices, 0] - _COSINE_TOLERANCE
        return query_indices[is_candidate], rows[is_candidate]

    def _visit(
        self,
        node: int,
        start: int,
        stop: int,
        active: np.ndarray,
        bound: np.ndarray,
        first_pass: bool,
    ) -> None:
        """Search a subtree for the ``active`` queries.

        ``bound`` is the triangle-inequality lower bound on the distance from each query to this node.
        """
        should_visit = (bound - _DISTANCE_TOLERANCE) * self._relaxation <= _chord(
            self._best[active, 0]
        )
        should_visit &= self._home[active] != node
        active = active[should_visit]
        bound = bound[should_visit]
        if not len(active):
            return
        if node >= len(self._nodes):
            self._scan(start, stop, active)
            if first_pass:
                self._home[active] = node
            return
        margin = (
            _chord(self._directions[active] @ self._nodes[node, :-2])
            - self._nodes[node, -1]
        )
        inner, outer = (
            (margin < 0, margin >= 0) if first_pass else (slice(None), slice(None))
        )
        middle = (start + stop) // 2
        self._visit(
            2 * node + 1,
            start,
            middle,
            active[inner],
            np.maximum(bound, margin)[inner],
            first_pass,
        )
        self._visit(
            2 * node + 2,
            middle,
            stop,
            active[outer],
            np.maximum(bound, -margin)[outer],
            first_pass,
        )

    def _scan(self, start: int, stop: int, active: np.ndarray) -> None:
        count = self._best.shape[1]
        rows = start + np.flatnonzero(self._eligible[start:stop])
        cosines = self._directions[active] @ self._points[rows].T
        has_candidate = (cosines >= self._best[active, :1] - _COSINE_TOLERANCE).any(
            axis=1
        )
        active = active[has_candidate]
        cosines = cosines[has_candidate]
        self._best[active] = np.partition(
            np.hstack([self._best[active], cosines]), -count, axis=1
        )[:, -count:]
        query_positions, row_positions = np.nonzero(
            cosines >= self._best[active, :1] - _COSINE_TOLERANCE
        )
        self._found.append(
            (
                active[query_positions],
                rows[row_positions],
                cosines[query_positions, row_positions],
            )
        )


def _scale_to_unit_ball(vectors: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the vectors divided by their maximum L2 norm, along with that norm."""
    max_abs = float(np.abs(vectors).max())
    norm = float(np.linalg.norm(vectors / max_abs, axis=1).max())
    return vectors / max_abs / norm, max_abs * norm


def _chord(cosines: np.ndarray) -> np.ndarray:
    """Convert cosine similarities to Euclidean distances between points on the unit sphere."""
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))
