"""A flat proximity graph over the unit vectors of one shard.

Implements the Vamana graph of Subramanya et al., "DiskANN" (2019). A point is inserted by running
a greedy search from the medoids, pruning the candidates, and proposing reverse edges from its new
neighbours. Points are inserted in batches of doubling size, with each batch's searches vectorized.
"""

from __future__ import annotations

import numpy as np

from thumbscope.llm.arrays import counts_to_offsets, concat_ranges

MAX_DEGREE = 20
ALPHA = 1.2
NO_NODE = -1
_PAIRS_AT_ONCE, _NODES_AT_ONCE = 2_048, 512
# The first nodes a search expands are also neighbour candidates, which creates long-range edges.
_HISTORY_STEPS = 8
# Multiples of the threshold angle: the range search radius, and the radius around a query within
# which short edges are followed.
_RANGE_RADII, _CLOSE_RADII = 1.2, 3.0


def pair_cosines(points: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the cosine similarity of each ``(left, right)`` index pair of unit vectors."""
    cosines = np.empty(len(left), points.dtype)
    for start in range(0, len(left), _PAIRS_AT_ONCE):
        batch = slice(start, start + _PAIRS_AT_ONCE)
        left_vecs = points.take(left[batch], axis=0)
        right_vecs = points.take(right[batch], axis=0)
        cosines[batch] = np.einsum("ij,ij->i", left_vecs, right_vecs)
    return cosines


def robust_prune(
    points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Select up to ``MAX_DEGREE`` neighbours for each node from its row of candidates.

    Candidates are selected nearest first, skipping occluded ones: those closer to a selected
    neighbour than to the node. A second pass fills the remaining slots, skipping only candidates
    that are at least ``ALPHA`` times closer to a selected neighbour.
    """
    distances = 1 - np.einsum("ncd,nd->nc", points[candidates], points[nodes])
    distances[(candidates == NO_NODE) | (candidates == nodes[:, None])] = np.inf
    order = distances.argsort(axis=1, kind="stable")
    order = order[:, : max(np.isfinite(distances).sum(axis=1).max(), MAX_DEGREE)]
    candidates, distances = (
        np.take_along_axis(a, order, 1) for a in (candidates, distances)
    )
    candidate_vecs = points[candidates]
    pairwise_dist = 1 - candidate_vecs @ candidate_vecs.transpose(0, 2, 1)

    is_selected = np.zeros(candidates.shape, bool)
    degrees = np.zeros(len(nodes), int)
    dist_to_selected = np.full(distances.shape, np.inf, points.dtype)
    # Cosine distance is half the squared Euclidean distance, so ALPHA is squared too.
    for factor in (1.0, ALPHA**2):
        for column in range(candidates.shape[1]):
            is_unoccluded = factor * dist_to_selected[:, column] > distances[:, column]
            rows = np.flatnonzero(
                is_unoccluded & ~is_selected[:, column] & (degrees < MAX_DEGREE)
            )
            is_selected[rows, column] = True
            degrees[rows] += 1
            dist_to_selected[rows] = np.minimum(
                dist_to_selected[rows], pairwise_dist[rows, column]
            )
    return np.sort(np.where(is_selected, candidates, NO_NODE), axis=1)[:, -MAX_DEGREE:]


class FlatGraph:
    """A proximity graph with one row of ``edges`` per point and a cosine threshold for links."""

    def __init__(
        self, points: np.ndarray, edges: np.ndarray, threshold: float, beam: int
    ):
        self.points = points.astype(np.float32)
        self.edges = edges
        self._threshold = threshold
        self._beam = max(beam, MAX_DEGREE)
        self._is_short = np.zeros(edges.shape, bool)
        self._connect(np.arange(len(points)), edges)

    @classmethod
    def build(
        cls, points: np.ndarray, medoids: np.ndarray, threshold: float, beam: int
    ) -> FlatGraph:
        """Build a graph by inserting the medoids, then the other points in seeded random order."""
        graph = cls(
            points, np.full((len(points), MAX_DEGREE), NO_NODE), threshold, beam
        )
        others = np.random.default_rng(0).permutation(
            np.delete(np.arange(len(points)), medoids)
        )
        order, n_inserted = np.append(medoids, others), 1
        while n_inserted < len(order):
            batch = order[n_inserted : n_inserted + min(n_inserted, _NODES_AT_ONCE)]
            graph._insert(batch, medoids[:n_inserted])
            n_inserted += len(batch)
        return graph

    def _connect(self, nodes: np.ndarray, edges: np.ndarray) -> None:
        rows, columns = np.nonzero(edges != NO_NODE)
        cosines = pair_cosines(self.points, nodes[rows], edges[rows, columns])
        self.edges[nodes] = edges
        self._is_short[nodes[rows], columns] = cosines >= self._threshold

    def _insert(self, nodes: np.ndarray, entry_points: np.ndarray) -> None:
        nearest, _, history = self.greedy_search(nodes, entry_points)
        self._connect(
            nodes, robust_prune(self.points, nodes, np.hstack([nearest, history]))
        )

        rows, columns = np.nonzero(self.edges[nodes] != NO_NODE)
        sources = nodes[rows]
        targets = self.edges[nodes][rows, columns]
        sources = sources[
            np.lexsort((-pair_cosines(self.points, sources, targets), targets))
        ]
        targets, counts = np.unique(targets, return_counts=True)
        degrees = np.minimum(counts, MAX_DEGREE)
        reverse_edges = np.full((len(targets), MAX_DEGREE), NO_NODE)
        reverse_edges[np.arange(MAX_DEGREE) < degrees[:, None]] = sources[
            concat_ranges(counts_to_offsets(counts)[:-1], degrees)
        ]
        for start in range(0, len(targets), _NODES_AT_ONCE):
            batch = slice(start, start + _NODES_AT_ONCE)
            candidates = np.hstack([self.edges[targets[batch]], reverse_edges[batch]])
            self._connect(
                targets[batch], robust_prune(self.points, targets[batch], candidates)
            )

    def _cosine_at(self, factor: float) -> float:
        """Return the cosine of ``factor`` times the threshold angle, minus a rounding tolerance."""
        return np.cos(min(factor * np.arccos(self._threshold), np.pi)) - 1e-5

    def greedy_search(
        self, queries: np.ndarray, entry_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each query's beam of nearest nodes, their cosines, and the first nodes expanded.

        Each step expands the nearest unexpanded node in the beam. Edges between near-duplicates are
        followed only close to the query; elsewhere a single dense cluster would fill the beam.
        """
        shape = len(queries), self._beam
        nodes = np.full(shape, NO_NODE)
        cosines = np.full(shape, -np.inf, np.float32)
        is_open = np.zeros(shape, bool)
        is_seen = np.zeros((shape[0], len(self.points) + 1), bool)
        is_seen[:, NO_NODE] = True
        history = np.full((len(queries), _HISTORY_STEPS), NO_NODE)
        active = np.arange(len(queries))
        candidates = np.tile(entry_points, (len(queries), 1))
        step = 0
        while len(active):
            is_new = ~is_seen[active[:, None], candidates]
            query_rows = active[np.nonzero(is_new)[0]]
            new_nodes = candidates[is_new]
            is_seen[query_rows, new_nodes] = True
            new_cosines = np.full(candidates.shape, -np.inf, np.float32)
            new_cosines[is_new] = pair_cosines(
                self.points, queries[query_rows], new_nodes
            )
            order = np.argsort(-np.hstack([cosines[active], new_cosines]), axis=1)[
                :, : self._beam
            ]
            order += np.arange(len(active))[:, None] * (
                self._beam + candidates.shape[1]
            )
            for beam, new in (
                (nodes, candidates),
                (cosines, new_cosines),
                (is_open, is_new),
            ):
                beam[active] = np.hstack([beam[active], new]).take(order)

            active = active[is_open[active].any(axis=1)]
            slot = is_open[active].argmax(axis=1)
            is_open[active, slot], current = False, nodes[active, slot]
            history[active, step : step + 1] = current[:, None]
            is_far = cosines[active, slot, None] < self._cosine_at(_CLOSE_RADII)
            candidates = np.where(
                self._is_short[current] & is_far, NO_NODE, self.edges[current]
            )
            step += 1
        return np.where(cosines > -np.inf, nodes, NO_NODE), cosines, history

    def range_search(self, queries: np.ndarray, entry_points: np.ndarray) -> np.ndarray:
        """Return a per-query mask of the nodes found within slightly more than the threshold angle.

        A greedy search seeds the frontier, which then expands breadth-first through the neighbours
        of in-range nodes, with no result limit, until no new in-range node is found.
        """
        is_match = np.zeros((len(queries), len(self.points)), bool)
        min_cosine = self._cosine_at(_RANGE_RADII)
        for start in range(0, len(queries), _NODES_AT_ONCE):
            batch = queries[start : start + _NODES_AT_ONCE]
            nearest, cosines, _ = self.greedy_search(batch, entry_points)
            rows, slots = np.nonzero(cosines >= min_cosine)
            frontier = np.append(nearest[rows, slots], batch)
            rows = np.append(rows, np.arange(len(batch)))
            is_seen = np.zeros((len(batch), len(self.points) + 1), bool)
            is_seen[:, NO_NODE] = is_seen[rows, frontier] = True
            while len(rows):
                is_match[start + rows, frontier] = True
                is_reached = is_seen.copy()
                for neighbours in self.edges.T:
                    is_reached[rows, neighbours[frontier]] = True
                (rows, new_nodes), is_seen = (
                    np.nonzero(is_reached > is_seen),
                    is_reached,
                )
                in_range = (
                    pair_cosines(self.points, batch[rows], new_nodes) >= min_cosine
                )
                rows = rows[in_range]
                frontier = new_nodes[in_range]
        return is_match
