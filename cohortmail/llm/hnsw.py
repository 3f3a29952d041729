"""Per-shard hierarchical navigable small world (HNSW) index for maximum inner product search.

Follows Malkov and Yashunin, "Efficient and robust approximate nearest neighbor search using
hierarchical navigable small world graphs" (2018). Searches and insertions are batched so that they
can be vectorised.
"""

from dataclasses import dataclass

import numpy as np

from cohortmail.llm.arrays import concat_ranges, flag_run_starts

NO_NODE = -1

_BATCH = 256
_EXPANDED = np.uint64(1)
_EMPTY = np.uint64(2**64 - 1)


def _encode_beam_keys(scores: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Pack keys that sort by descending score, then node. The low bit is reserved for _EXPANDED."""
    bits = scores.view(np.uint32)
    score_keys = np.where(bits >> 31, bits, bits ^ 0x7FFFFFFF).astype(np.uint64)
    keys = score_keys << np.uint64(32) | nodes.astype(np.uint64) << np.uint64(1)
    return np.where(nodes == NO_NODE, _EMPTY, keys)


def _decode_beam_nodes(keys: np.ndarray) -> np.ndarray:
    return keys.astype(np.int32) >> 1


@dataclass
class Graph:
    """An HNSW graph with nodes numbered by descending level and node 0 as the entry point.

    `layers[0]` is the bottom layer. A layer of size n holds the first n nodes, with one row of
    neighbours per node, padded with NO_NODE.
    """

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, breadth: int) -> "Graph":
        """Build a graph from float32 vectors, which must be in random order.

        Each layer holds 1/`degree` of the nodes in the layer below. A node has at most `degree` (M)
        neighbours, or twice that in the bottom layer, selected from `breadth` (efConstruction)
        candidates.
        """
        graph = cls.from_flat(vectors, None, degree)
        sizes = [len(layer) for layer in graph.layers]
        for level, (end, start) in reversed(
            list(enumerate(zip(sizes, [*sizes[1:], 0])))
        ):
            while start < end:
                batch = np.arange(
                    start, min(end, start + min(_BATCH, max(start // 2, 1)))
                )
                graph._insert(batch, level, degree, breadth)
                start += len(batch)
        return graph

    @classmethod
    def from_flat(
        cls, vectors: np.ndarray, neighbours: np.ndarray | None, degree: int
    ) -> "Graph":
        """Restore a graph from `flat_neighbours` output, or create one with no edges if None."""
        shapes = [(len(vectors), 2 * degree)]
        while shapes[-1][0] >= degree:
            shapes.append((shapes[-1][0] // degree, degree))
        ends = np.cumsum([size * width for size, width in shapes])
        if neighbours is None:
            neighbours = np.full(ends[-1], NO_NODE, np.int32)
        return cls(
            vectors, list(map(np.reshape, np.split(neighbours, ends[:-1]), shapes))
        )

    def flat_neighbours(self) -> np.ndarray:
        return np.concatenate([layer.ravel() for layer in self.layers])

    def search(self, queries: np.ndarray, breadth: int) -> np.ndarray:
        """Return the top `breadth` nodes found for each query, best first, padded with NO_NODE."""
        entry_points = np.zeros((len(queries), 1), np.int32)
        for layer in self.layers[:0:-1]:
            entry_points = self._walk(layer, queries, entry_points, 1)
        return self._walk(self.layers[0], queries, entry_points, breadth)

    def _scores(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]

    def _best_first(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return _decode_beam_nodes(
            np.sort(_encode_beam_keys(self._scores(queries, nodes), nodes))
        )

    def _walk(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        breadth: int,
    ) -> np.ndarray:
        """Run beam search on one layer until each query's top `breadth` nodes are all expanded."""
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        beams = np.full((len(queries), breadth), _EMPTY)
        active = np.arange(len(queries))
        frontier = entry_points
        while len(active):
            unvisited = np.where(visited[active[:, None], frontier], NO_NODE, frontier)
            visited[active[:, None], frontier] = True
            keys = _encode_beam_keys(
                self._scores(queries[active], unvisited), unvisited
            )
            beams[active] = merged = np.sort(np.hstack([beams[active], keys]))[
                :, :breadth
            ]
            unexpanded = merged & _EXPANDED == 0
            still_active = unexpanded.any(axis=1)
            active = active[still_active]
            best = unexpanded.argmax(axis=1)[still_active]
            beams[active, best] |= _EXPANDED
            frontier = layer[_decode_beam_nodes(beams[active, best])]
        return _decode_beam_nodes(beams)

    def _select(
        self, nodes: np.ndarray, candidates: np.ndarray, max_neighbours: int
    ) -> np.ndarray:
        """Select each node's neighbours from candidates sorted by descending score.

        A candidate that is closer to an already selected neighbour than to the node is pruned and
        used only to fill remaining slots. This preserves edges between clusters.
        """
        vectors = self.vectors.take(candidates, axis=0)
        scores = self._scores(self.vectors[nodes], candidates)
        dominates = (
            vectors @ np.ascontiguousarray(vectors.transpose(0, 2, 1))
            > scores[:, None, :]
        )
        pruned = candidates == NO_NODE
        for i in range(candidates.shape[1] - 1):
            pruned[:, i + 1 :] |= dominates[:, i, i + 1 :] & ~pruned[:, i, None]
        order = np.argsort(pruned, axis=1, kind="stable")
        return np.take_along_axis(candidates, order[:, :max_neighbours], axis=1)

    def _insert(self, batch: np.ndarray, level: int, degree: int, breadth: int) -> None:
        queries = self.vectors[batch]
        batch_neighbours = np.where(np.eye(len(batch), dtype=bool), NO_NODE, batch)
        batch_neighbours = _decode_beam_nodes(
            np.sort(_encode_beam_keys(queries @ queries.T, batch_neighbours))
        )[:, :degree]
        nearest = np.full((len(batch), 1), 0 if batch[0] else NO_NODE, np.int32)
        for layer in self.layers[:level:-1]:
            nearest = self._walk(layer, queries, nearest, 1)
        for layer in self.layers[level::-1]:
            nearest = self._walk(layer, queries, nearest, breadth)
            candidates = self._best_first(
                queries, np.hstack([nearest, batch_neighbours])
            )[:, :breadth]
            layer[batch, :degree] = self._select(batch, candidates, degree)
            self._link_back(layer, batch, degree)

    def _link_back(self, layer: np.ndarray, batch: np.ndarray, degree: int) -> None:
        """Add reverse edges to the new nodes, pruning each affected neighbour list."""
        sources = np.repeat(batch, degree)
        targets = layer[batch, :degree].ravel()
        missing = (targets != NO_NODE) & (layer[targets] != sources[:, None]).all(
            axis=1
        )
        if not missing.any():
            return
        sources = sources[missing]
        targets = targets[missing]
        scores = np.einsum("ij,ij->i", self.vectors[sources], self.vectors[targets])
        order = np.lexsort((-scores, targets))
        is_run_start = flag_run_starts(targets[order])
        nodes = targets[order][is_run_start]
        rows = np.cumsum(is_run_start) - 1
        columns = concat_ranges(0, np.bincount(rows))
        incoming = np.full((len(nodes), columns.max() + 1), NO_NODE, np.int32)
        incoming[rows, columns] = sources[order]
        for start in range(0, len(nodes), _BATCH):
            chunk = nodes[start : start + _BATCH]
            chunk_incoming = incoming[start : start + _BATCH, :degree]
            candidates = self._best_first(
                self.vectors[chunk], np.hstack([layer[chunk], chunk_incoming])
            )
            layer[chunk] = self._select(chunk, candidates, layer.shape[1])
