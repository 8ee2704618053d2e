"""Per-shard proximity graph with robust pruning and beam search (Subramanya et al., NeurIPS 2019).

Points are unit vectors, and distances are squared Euclidean. ``edges`` holds one adjacency list per
point, padded with the point count as a sentinel. Searches and pruning are vectorized, with one row
per query or node.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from faultcast.errors import InvalidInputError
from faultcast.llm.arrays import positions_in_runs

# Each beam slot packs the distance, point index and expanded flag into one sortable integer.
_EXPANDED = np.uint64(1)
_EMPTY_SLOT = ~np.uint64(0)
# Maximum number of vector components gathered per batch.
_STEP_VALUES = 1 << 21
_BATCHES_PER_PASS = 6


@dataclass(frozen=True)
class GraphSettings:
    """Graph construction parameters."""

    degree: int = 32
    # Beam width used when searching for candidate neighbours.
    beam: int = 48
    # A candidate is pruned only if it is this many times closer to a selected neighbour than to the node.
    relaxation: float = 1.2
    n_entries: int = 16
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.degree, self.beam, self.relaxation, self.n_entries) < 1:
            raise InvalidInputError(
                "Degree, beam, relaxation and entries must be at least 1."
            )


def build_graph(
    points: np.ndarray, settings: GraphSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Build the graph and return its edges and a set of entry points from which every point is reachable.

    A random graph is refined in two passes, first with strict and then with relaxed pruning. Each pass
    searches for every point's candidate neighbours, prunes them and tries to add the reverse edges.
    """
    n = len(points)
    rng = np.random.default_rng(settings.seed)
    offsets = 1 + rng.permutation(n - 1)[: settings.degree]
    shuffled = rng.permutation(n)
    edges = np.full((n, settings.degree), n)
    edges[shuffled, : len(offsets)] = shuffled[(np.arange(n)[:, None] + offsets) % n]
    entry_points = np.union1d(
        np.argmax(points @ points.mean(axis=0)),
        rng.permutation(n)[: settings.n_entries - 1],
    )
    for relaxation in (1.0, settings.relaxation):
        for batch in np.array_split(rng.permutation(n), min(n, _BATCHES_PER_PASS)):
            for nodes in _split_into_batches(batch, points, settings.degree):
                _, visited = _expand_beams(
                    points, edges, entry_points, points[nodes], settings.beam
                )
                edges[nodes] = prune_neighbours(
                    points,
                    nodes,
                    np.hstack([visited, edges[nodes]]),
                    settings.degree,
                    relaxation,
                )
            _add_reverse_edges(points, edges, batch, relaxation)
    return edges, _ensure_reachability(edges, entry_points)


def beam_search(
    points: np.ndarray,
    edges: np.ndarray,
    entry_points: np.ndarray,
    queries: np.ndarray,
    beam_width: int,
) -> np.ndarray:
    """Return the ``beam_width`` nearest points found for each query, padded like ``edges``."""
    batches = _split_into_batches(queries, points, edges.shape[1])
    return np.vstack(
        [
            _expand_beams(points, edges, entry_points, batch, beam_width)[0]
            for batch in batches
        ]
    )


def prune_neighbours(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    relaxation: float,
) -> np.ndarray:
    """Select each node's neighbours, nearest first, skipping candidates occluded by a selected neighbour.

    Candidates that pass strict pruning take priority, so a dense cluster cannot displace its outgoing edges.
    """
    n = len(points)
    candidates = np.sort(candidates, axis=1)
    is_invalid = (
        (candidates == n)
        | (candidates == nodes[:, None])
        | (np.diff(candidates, axis=1, prepend=-1) == 0)
    )
    offsets = points[np.minimum(candidates, n - 1)] - points[nodes, None]
    distances = np.einsum("bcd,bcd->bc", offsets, offsets)
    # Ratio of a candidate's distance from the node to its distance from the nearest selected neighbour.
    occlusion = np.where(is_invalid, np.float32(np.inf), np.float32(0))
    dot_products = offsets @ offsets.transpose(0, 2, 1)
    selected = np.full((len(nodes), degree), n)
    n_selected = np.zeros(len(nodes), int)
    for limit in sorted({1.0, relaxation**2}):
        rows = np.arange(len(nodes))
        while len(
            rows := rows[
                (n_selected[rows] < degree) & (occlusion[rows] < limit).any(axis=1)
            ]
        ):
            dist_to_node = distances[rows]
            nearest = np.where(occlusion[rows] < limit, dist_to_node, np.inf).argmin(
                axis=1
            )
            selected[rows, n_selected[rows]] = candidates[rows, nearest]
            n_selected[rows] += 1
            dist_to_nearest = (
                dist_to_node
                + distances[rows, nearest, None]
                - 2 * dot_products[rows, nearest]
            )
            occlusion[rows] = np.maximum(
                occlusion[rows], dist_to_node / np.maximum(dist_to_nearest, 1e-30)
            )
            occlusion[rows, nearest] = np.inf
    return selected


def _split_into_batches(
    rows: np.ndarray, points: np.ndarray, degree: int
) -> list[np.ndarray]:
    batch_size = max(
        1,
        _STEP_VALUES
        // max(degree * max(points.shape[1], 4 * degree), len(points) // 16),
    )
    return [
        rows[start : start + batch_size] for start in range(0, len(rows), batch_size)
    ]


def _expand_beams(
    points: np.ndarray,
    edges: np.ndarray,
    entry_points: np.ndarray,
    queries: np.ndarray,
    beam_width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Expand each beam's nearest unexpanded point until none remain, and return the beams and expanded points."""
    n, rows = len(points), np.arange(len(queries))
    beams = np.full((len(queries), beam_width), _EMPTY_SLOT)
    seen = np.zeros((len(queries), n + 1), bool)
    seen[:, n] = True

    def add_candidates(rows: np.ndarray, candidates: np.ndarray) -> None:
        row, column = np.nonzero(~seen[rows[:, None], candidates])
        unseen = candidates[row, column]
        seen[rows[row], unseen] = True
        offsets = points[unseen] - queries[rows[row]]
        distances = (
            np.einsum("ij,ij->i", offsets, offsets).view(np.uint32).astype(np.uint64)
        )
        slots = np.full(candidates.shape, _EMPTY_SLOT)
        slots[row, column] = (distances << np.uint64(32)) | (2 * unseen).astype(
            np.uint64
        )
        beams[rows] = np.sort(np.hstack([beams[rows], slots]), axis=1)[:, :beam_width]

    def unpack_point_ids(slots: np.ndarray) -> np.ndarray:
        return np.minimum((slots & np.uint64(0xFFFFFFFF)).astype(np.int64) >> 1, n)

    for start in range(0, len(entry_points), edges.shape[1]):
        add_candidates(
            rows, np.tile(entry_points[start : start + edges.shape[1]], (len(rows), 1))
        )
    visited = []
    while len(rows := rows[~(beams[rows] & _EXPANDED).all(axis=1)]):
        nearest = (beams[rows] & _EXPANDED).argmin(axis=1)
        beams[rows, nearest] |= _EXPANDED
        visited.append(np.full(len(queries), n))
        visited[-1][rows] = unpack_point_ids(beams[rows, nearest])
        add_candidates(rows, edges[visited[-1][rows]])
    return unpack_point_ids(beams), np.column_stack(visited)


def _add_reverse_edges(
    points: np.ndarray, edges: np.ndarray, sources: np.ndarray, relaxation: float
) -> None:
    """Add ``sources`` as candidates to their neighbours' adjacency lists, then prune those lists again."""
    n, degree = edges.shape
    row, column = np.nonzero(edges[sources] < n)
    targets = edges[sources[row], column]
    order = np.argsort(targets, kind="stable")
    sources = sources[row[order]]
    targets = targets[order]
    round_ids, columns = np.divmod(positions_in_runs(np.bincount(targets)), degree)
    for round_id in np.unique(round_ids):
        in_round = round_ids == round_id
        reverse_edges = np.full((n, degree), n)
        reverse_edges[targets[in_round], columns[in_round]] = sources[in_round]
        for nodes in _split_into_batches(np.unique(targets[in_round]), points, degree):
            candidates = reverse_edges[nodes][:, (reverse_edges[nodes] < n).any(axis=0)]
            edges[nodes] = prune_neighbours(
                points, nodes, np.hstack([edges[nodes], candidates]), degree, relaxation
            )


def _ensure_reachability(edges: np.ndarray, entry_points: np.ndarray) -> np.ndarray:
    """Add entry points until every point is reachable from at least one."""
    reached = np.arange(len(edges) + 1) == len(edges)
    frontier = entry_points
    while len(frontier):
        reached[frontier] = True
        frontier = np.unique(edges[frontier])
        frontier = frontier[~reached[frontier]]
        if not len(frontier):
            frontier = np.flatnonzero(~reached)[:1]
            entry_points = np.append(entry_points, frontier)
    return entry_points
