"""Per-shard Vamana nearest-neighbour graph (Subramanya et al., 2019) with batched construction and search.

Points are unit vectors. Distance is half the squared Euclidean distance, which equals 1 - cosine similarity.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_ENTRY_POINTS = 32
_BATCH_SIZE = 256
_EXPANSIONS_PER_STEP = 4
_PAIRS_AT_ONCE = 2048
_NO_NODE = -1
# Each beam entry packs a distance, a node id and an "expanded" flag into an int64 that sorts by distance.
_EMPTY_ENTRY = np.iinfo(np.int64).max


@dataclass(frozen=True)
class GraphSettings:
    """Graph construction parameters.

    Each node keeps up to ``degree`` edges, selected from a beam search of width
    ``build_beam``. A candidate is pruned if an already selected neighbour is closer
    to it than the node is by a factor of ``alpha``. Values above 1 prune less
    aggressively and retain some long-range edges.
    """

    degree: int = 32
    build_beam: int = 64
    alpha: float = 1.2


class PrunedGraph:
    """Directed graph for approximate nearest-neighbour search.

    ``edges[i]`` is the adjacency list of node ``i``, padded with -1. The first nodes are the search entry points.
    """

    def __init__(self, points: np.ndarray, edges: np.ndarray):
        self.points = points.astype(np.float32)
        self.edges = edges

    @classmethod
    def build(cls, points: np.ndarray, settings: GraphSettings) -> PrunedGraph:
        """Build the graph by inserting points in batches that grow with the graph size.

        Points should be in random order. A node can accumulate up to ``2 * degree`` edges before it is pruned again.
        """
        graph = cls(
            points, np.full((len(points), 2 * settings.degree), _NO_NODE, np.int32)
        )
        n_inserted = 1
        while n_inserted < len(points):
            new_nodes = np.arange(
                n_inserted,
                min(n_inserted + min(-(-n_inserted // 8), _BATCH_SIZE), len(points)),
            )
            graph._prune(
                new_nodes,
                graph._beam_search(
                    graph.points[new_nodes], settings.build_beam, n_inserted
                ),
                settings,
            )
            graph._link_back(new_nodes, settings)
            n_inserted += len(new_nodes)
        overfull_nodes = np.flatnonzero(graph.edges[:, settings.degree] != _NO_NODE)
        graph._prune(overfull_nodes, graph.edges[overfull_nodes], settings)
        return cls(points, graph.edges[:, : settings.degree].copy())

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return the ``beam`` nearest visited nodes for each query, sorted by distance and padded with -1."""
        batches = np.split(
            queries.astype(np.float32), range(_BATCH_SIZE, len(queries), _BATCH_SIZE)
        )
        return np.vstack(
            [self._beam_search(batch, beam, len(self.points)) for batch in batches]
        )

    def _beam_search(
        self, queries: np.ndarray, beam_width: int, n_nodes: int
    ) -> np.ndarray:
        beams = np.full((len(queries), beam_width), _EMPTY_ENTRY)
        # The -1 padding indexes the extra last column. Mark it as visited so that padding is skipped.
        visited = np.zeros((len(queries), n_nodes + 1), bool)
        visited[:, _NO_NODE] = True
        active = np.arange(len(queries))
        candidates = np.tile(np.arange(min(n_nodes, _ENTRY_POINTS)), (len(queries), 1))
        while len(active):
            candidates.sort(axis=1)
            is_new = ~visited[active[:, None], candidates]
            is_new[:, 1:] &= candidates[:, 1:] != candidates[:, :-1]
            query_ids = np.repeat(active, is_new.sum(axis=1))
            nodes = candidates[is_new].astype(np.int64)
            visited[query_ids, nodes] = True
            entries = np.full(candidates.shape, _EMPTY_ENTRY)
            entries[is_new] = (
                self._distances(queries, query_ids, nodes)
                .view(np.int32)
                .astype(np.int64)
                << 32
                | nodes << 1
            )

            merged = np.sort(np.hstack([beams[active], entries]), axis=1)[
                :, :beam_width
            ]
            unexpanded = merged & 1 == 0
            rank = np.cumsum(unexpanded, axis=1)
            rows, columns = np.nonzero(unexpanded & (rank <= _EXPANSIONS_PER_STEP))
            candidates = np.full(
                (len(active), _EXPANSIONS_PER_STEP, self.edges.shape[1]),
                _NO_NODE,
                np.int32,
            )
            candidates[rows, rank[rows, columns] - 1] = self.edges[
                _unpack_node_ids(merged[rows, columns])
            ]
            merged[rows, columns] |= 1
            beams[active] = merged
            candidates = candidates.reshape(len(active), -1)[rank[:, -1] > 0]
            active = active[rank[:, -1] > 0]
        return np.where(beams == _EMPTY_ENTRY, _NO_NODE, _unpack_node_ids(beams))

    def _distances(
        self, queries: np.ndarray, query_ids: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        cosines = np.empty(len(nodes), np.float32)
        for start in range(0, len(nodes), _PAIRS_AT_ONCE):
            chunk = slice(start, start + _PAIRS_AT_ONCE)
            cosines[chunk] = np.einsum(
                "ij,ij->i",
                queries.take(query_ids[chunk], 0),
                self.points.take(nodes[chunk], 0),
            )
        return np.abs(1 - cosines)

    def _prune(
        self, nodes: np.ndarray, candidates: np.ndarray, settings: GraphSettings
    ) -> None:
        """Apply RobustPrune: link each node to its nearest candidates not occluded by a closer selected neighbour."""
        for start in range(0, len(nodes), _BATCH_SIZE):
            batch = nodes[start : start + _BATCH_SIZE]
            neighbours = candidates[start : start + _BATCH_SIZE]
            distances = 1 - np.einsum(
                "ijk,ik->ij", self.points[neighbours], self.points[batch]
            )
            order = np.argsort(
                np.where(neighbours == _NO_NODE, np.inf, distances),
                axis=1,
                kind="stable",
            )
            neighbours = np.take_along_axis(neighbours, order, 1)
            distances = np.take_along_axis(distances, order, 1)
            vectors = self.points[neighbours]
            not_occluded = (
                settings.alpha**2 * (1 - vectors @ vectors.transpose(0, 2, 1))
                > distances[:, None, :]
            )

            eligible = neighbours != _NO_NODE
            rows = np.arange(len(batch))
            self.edges[batch] = _NO_NODE
            for slot in range(settings.degree):
                nearest = eligible.argmax(axis=1)
                self.edges[batch, slot] = np.where(
                    eligible[rows, nearest], neighbours[rows, nearest], _NO_NODE
                )
                eligible &= not_occluded[rows, nearest]
                eligible[rows, nearest] = False

    def _link_back(self, new_nodes: np.ndarray, settings: GraphSettings) -> None:
        """Add reverse edges for the new nodes, pruning any node whose adjacency list overflows."""
        rows, slots = np.nonzero(self.edges[new_nodes] != _NO_NODE)
        order = np.argsort(self.edges[new_nodes[rows], slots], kind="stable")
        targets = self.edges[new_nodes[rows], slots][order]
        sources = new_nodes[rows][order]
        while len(targets):
            rank_within_target = np.arange(len(targets)) - np.searchsorted(
                targets, targets
            )
            slots = (self.edges[targets] != _NO_NODE).sum(axis=1) + rank_within_target
            fits = slots < self.edges.shape[1]
            self.edges[targets[fits], slots[fits]] = sources[fits]
            targets, sources = targets[~fits], sources[~fits]
            full_nodes = np.unique(targets)
            self._prune(full_nodes, self.edges[full_nodes], settings)


def _unpack_node_ids(entries: np.ndarray) -> np.ndarray:
    return (entries & 0xFFFFFFFF) >> 1
