"""Hierarchical navigable small world (HNSW) index over unit vectors (Malkov and Yashunin, 2018).

The vectors arrive in random order, so each layer can simply hold a prefix of them, ``1 / degree``
the size of the layer below. Searches and insertions are batched and vectorized with NumPy.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from matchmart.llm.arrays import find_runs

NO_NODE = -1

# A beam entry packs the distance, node id and "expanded" flag into an int64 that sorts by distance.
_NO_ENTRY = np.iinfo(np.int64).max
_MAX_CELLS_PER_BATCH = 2**23


@dataclass
class SmallWorld:
    """An HNSW graph. ``layers`` holds the adjacency lists, from the base layer to the top."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(
        cls, vectors: np.ndarray, degree: int = 16, beam_width: int = 32
    ) -> "SmallWorld":
        """Build the graph. Each node links to ``degree`` others and may grow to twice as many."""
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] > degree:
            layer_sizes.append(layer_sizes[-1] // degree)
        graph = cls(vectors.astype(np.float32), [])
        layer = np.full((1, 2 * degree), NO_NODE, np.int32)
        for size in reversed(layer_sizes):
            n_inserted = len(layer)
            layer = np.pad(
                layer, [(0, size - n_inserted), (0, 0)], constant_values=NO_NODE
            )
            graph.layers.insert(0, layer)
            while n_inserted < size:
                batch_size = min(
                    n_inserted // 4 + 1, graph._batch_size(), size - n_inserted
                )
                graph._insert(
                    np.arange(n_inserted, n_inserted + batch_size), degree, beam_width
                )
                n_inserted += batch_size
        return graph

    def search(
        self, queries: np.ndarray, beam_width: int, threshold: float
    ) -> Iterator[np.ndarray]:
        """Yield batches of (query index, node) pairs with cosine similarity >= ``threshold``.

        Only nodes in a query's beam are considered. A beam at least as wide as the graph falls back
        to brute force, which also finds unreachable nodes.
        """
        for start in range(0, len(queries), batch_size := self._batch_size(beam_width)):
            batch = queries[start : start + batch_size].astype(np.float32)
            if beam_width >= len(self.vectors):
                rows, nodes = np.nonzero(batch @ self.vectors.T >= threshold)
            else:
                candidates, cosines = self._descend(batch, beam_width)
                rows, cols = np.nonzero(cosines >= threshold)
                nodes = candidates[rows, cols]
            yield np.column_stack([rows + start, nodes])

    def short_edges(self, threshold: float) -> np.ndarray:
        """Return the pairs of adjacent nodes whose cosine similarity is at least ``threshold``."""
        edges = []
        for dst in self.layers[0].T:
            similar = (dst != NO_NODE) & (
                np.vecdot(self.vectors, self.vectors[dst]) >= threshold
            )
            edges.append(np.column_stack([np.flatnonzero(similar), dst[similar]]))
        return np.concatenate(edges)

    def _batch_size(self, beam_width: int = 1) -> int:
        """Return a batch size that keeps visited flags, beams and gathered vectors near 10 MB."""
        gathered_bytes = 4 * self.layers[0].shape[1] * self.vectors.shape[1]
        return max(
            _MAX_CELLS_PER_BATCH
            // max(len(self.vectors), gathered_bytes, 8 * beam_width),
            1,
        )

    def _descend(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Descend greedily, then search the base layer. Return nodes and cosines, nearest first."""
        entry_points = np.zeros(len(queries), np.int32)
        for layer in self.layers[:0:-1]:
            entry_points = self._search_layer(layer, queries, entry_points, 1)[0][:, 0]
        return self._search_layer(self.layers[0], queries, entry_points, beam_width)

    def _search_layer(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a beam search, expanding each beam's nearest unexpanded node until none remain."""
        active = np.arange(len(queries))
        # Each query has one visited flag per node, preceded by a sentinel flag for ``NO_NODE``.
        offsets = (active * (len(layer) + 1) + 1)[:, None]
        visited = np.zeros(len(queries) * (len(layer) + 1), bool)
        visited[offsets + NO_NODE] = True
        beams = np.full((len(queries), beam_width), _NO_ENTRY)
        results = beams.copy()
        frontier = entry_points[:, None]
        while len(active):
            visited_idx = offsets + frontier
            distances = np.abs(1 - self._cosines(frontier, queries)).view(np.int32)
            new_entries = distances.astype(np.int64) << 32 | frontier << 1
            new_entries[visited.take(visited_idx)] = _NO_ENTRY
            visited[visited_idx] = True
            beams = np.sort(np.hstack([beams, new_entries]))[:, :beam_width]

            rows = np.arange(len(active))
            closest = (beams & 1).argmin(axis=1)
            selected = beams[rows, closest]
            beams[rows, closest] = selected | 1
            if (done := selected & 1 == 1).any():
                results[active[done]] = beams[done]
                state = active, beams, offsets, queries, selected
                active, beams, offsets, queries, selected = (
                    arr[~done] for arr in state
                )
            frontier = layer[selected.astype(np.int32) >> 1]
        nodes = results.astype(np.int32) >> 1
        cosines = 1 - (results >> 32).astype(np.int32).view(np.float32)
        return nodes, np.where(nodes == NO_NODE, -np.inf, cosines)

    def _cosines(self, nodes: np.ndarray, queries: np.ndarray) -> np.ndarray:
        return (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]

    def _insert(self, nodes: np.ndarray, degree: int, beam_width: int) -> None:
        """Insert a batch of nodes with bidirectional edges.

        The new nodes are not yet reachable by search, so each one's nearest neighbour within the
        batch is added to its candidates.
        """
        vectors = self.vectors[nodes]
        candidates = self._descend(vectors, beam_width)[0]
        if len(nodes) > 1:
            batch_cosines = vectors @ vectors.T
            np.fill_diagonal(batch_cosines, -np.inf)
            candidates = np.column_stack(
                [candidates, nodes[batch_cosines.argmax(axis=1)]]
            )
        neighbours = self._diverse(nodes, candidates, degree)
        self.layers[0][nodes, : neighbours.shape[1]] = neighbours
        rows, cols = np.nonzero(neighbours != NO_NODE)
        self._link_back(neighbours[rows, cols], nodes[rows], degree)

    def _link_back(self, nodes: np.ndarray, new_nodes: np.ndarray, degree: int) -> None:
        """Add up to ``degree`` reverse edges per node; prune overflowing lists to 3/4 capacity."""
        layer = self.layers[0]
        order = np.flatnonzero((layer[nodes] != new_nodes[:, None]).all(axis=1))
        order = order[np.argsort(nodes[order], kind="stable")]
        nodes, new_nodes = nodes[order], new_nodes[order]
        starts, counts = find_runs(nodes)
        rows = np.repeat(np.arange(len(starts)), counts)
        ranks = np.arange(len(rows)) - starts[rows]
        nodes = nodes[starts]

        adjacency = np.pad(layer[nodes], [(0, 0), (0, degree)], constant_values=NO_NODE)
        cols = (adjacency != NO_NODE).sum(axis=1)[rows] + ranks
        fits = ranks < degree
        adjacency[rows[fits], cols[fits]] = new_nodes[fits]
        overflow = adjacency[:, 2 * degree] != NO_NODE
        n_keep = 3 * degree // 2
        adjacency[overflow, :n_keep] = self._diverse(
            nodes[overflow], adjacency[overflow], n_keep
        )
        adjacency[overflow, n_keep:] = NO_NODE
        layer[nodes] = adjacency[:, : 2 * degree]

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, count: int
    ) -> np.ndarray:
        """Select up to ``count`` nearest candidates per node with the HNSW diversity heuristic.

        Candidates closer to the node than to any previously selected neighbour take priority. This
        preserves edges that lead out of a cluster of near-duplicates.
        """
        cosines = self._cosines(candidates, self.vectors[nodes])
        cosines[candidates == NO_NODE] = -np.inf
        order = np.argsort(-cosines, axis=1, kind="stable")
        candidates, cosines = (
            np.take_along_axis(arr, order, 1) for arr in (candidates, cosines)
        )
        vectors = self.vectors.take(candidates, axis=0)
        dominates = vectors @ vectors.transpose(0, 2, 1) >= cosines[:, None, :]
        pruned = candidates == NO_NODE
        for i in range(candidates.shape[1] - 1):
            pruned[:, i + 1 :] |= dominates[:, i, i + 1 :] & ~pruned[:, i, None]
        return np.take_along_axis(
            candidates, np.argsort(pruned, 1, kind="stable")[:, :count], 1
        )
