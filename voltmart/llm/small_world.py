"""Hierarchical navigable small world (HNSW) index for a single shard (Malkov and Yashunin, 2018).

Queries are searched in batches so that every step is vectorized with NumPy. Inserts are batched for
the same reason, with each batch kept small relative to the existing graph.
"""

from typing import NamedTuple

import numpy as np

# Number of searches per batch. Each search uses one byte per node to track visited nodes.
BATCH_SIZE = 256

# Number of values gathered per chunk when computing distances. Small enough to fit in the CPU cache.
CACHED_VALUES = 1 << 16

# A beam entry is packed into one sortable integer: the distance's high bits, the node id, then an expanded flag.
_NODE_BITS = 23
_PAYLOAD_MASK = (2 << _NODE_BITS) - 1
_EMPTY_SLOT = np.iinfo(np.int64).max
MAX_NODES = (1 << _NODE_BITS) - 1


class Graph(NamedTuple):
    """HNSW graph. Layer i contains the first ``layer_sizes[i]`` nodes, so node 0 is the entry point.

    ``neighbours`` stores the adjacency lists in a flat array, ordered by layer and then node. Each node has
    2 * ``degree`` slots in layer 0 and ``degree`` slots in higher layers. Unused slots are -1.
    """

    vectors: np.ndarray
    layer_sizes: np.ndarray
    neighbours: np.ndarray
    degree: int

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> "Graph":
        """Build a graph from ``vectors``, which must be distinct and in random order."""
        heights = np.random.default_rng(0).geometric(1 - 1 / degree, len(vectors))
        sizes = np.cumsum(np.bincount(heights)[::-1])[::-1][1:]
        graph = cls(
            downcast_if_lossless(vectors),
            sizes,
            np.full((sizes[0] + sizes.sum()) * degree, -1, np.int32),
            degree,
        )
        inserted = 1
        while inserted < len(vectors):
            stop = min(inserted + min(1 + inserted // 4, BATCH_SIZE), len(vectors))
            graph._insert(np.arange(inserted, stop), beam)
            inserted = stop
        return graph

    def layer(self, level: int) -> np.ndarray:
        """Return a view of a layer's adjacency lists, with one row per node."""
        slot_counts = self.layer_sizes * self.degree
        slot_counts[0] *= 2
        start = slot_counts[:level].sum()
        return self.neighbours[start : start + slot_counts[level]].reshape(
            self.layer_sizes[level], -1
        )

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return ``beam`` approximate nearest neighbours for each of up to ``BATCH_SIZE`` queries, padded with -1."""
        queries, entry_points = downcast_if_lossless(queries), np.zeros(
            (len(queries), 1), np.intp
        )
        for level in reversed(range(len(self.layer_sizes))):
            entry_points = self._search_layer(
                level, queries, entry_points[:, 0], 1 if level else beam
            )
        return entry_points

    def _insert(self, nodes: np.ndarray, beam: int) -> None:
        entry_points = np.zeros(len(nodes), np.intp)
        for level in reversed(range(len(self.layer_sizes))):
            in_layer = nodes < self.layer_sizes[level]
            if not in_layer.all():
                entry_points[~in_layer] = self._search_layer(
                    level, self.vectors[nodes[~in_layer]], entry_points[~in_layer], 1
                )[:, 0]
            if in_layer.any():
                candidates = self._search_layer(
                    level, self.vectors[nodes[in_layer]], entry_points[in_layer], beam
                )
                entry_points[in_layer] = candidates[:, 0]
                self._connect(
                    self.layer(level),
                    nodes[in_layer],
                    self._diverse(nodes[in_layer], candidates, self.degree),
                )

    def _search_layer(
        self, level: int, queries: np.ndarray, entry_points: np.ndarray, beam_width: int
    ) -> np.ndarray:
        """Beam-search one layer, expanding the nearest unexpanded nodes (up to 1/16 of a beam) until none remain."""
        adjacency = self.layer(level)
        max_expansions = min(max(beam_width // 16, 1), 255)
        visited = np.zeros((len(queries), len(adjacency)), np.uint8)
        visited[np.arange(len(queries)), entry_points] = 1
        beams = np.full((len(queries), beam_width), _EMPTY_SLOT)
        beams[:, 0] = self._entries(queries, np.arange(len(queries)), entry_points)
        while len(unexpanded := np.flatnonzero(beams & 1 == 0)):
            ranks = _cumcount(unexpanded // beam_width)
            selected = unexpanded[ranks < max_expansions]
            ranks = ranks[ranks < max_expansions]
            beams.put(selected, beams.take(selected) | 1)
            neighbours = adjacency.take(
                (beams.take(selected) & _PAYLOAD_MASK) >> 1, axis=0
            )
            query_ids, nodes = _visit_new_nodes(
                visited, selected // beam_width, ranks, neighbours
            )
            _merge_into_beams(
                beams, query_ids, self._entries(queries, query_ids, nodes)
            )
        return np.where(beams == _EMPTY_SLOT, -1, (beams & _PAYLOAD_MASK) >> 1)

    def _entries(
        self, queries: np.ndarray, query_ids: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        squared_distances = np.empty(len(nodes))
        chunk_size = 1 + CACHED_VALUES // queries.shape[1]
        dtype = np.result_type(self.vectors, queries)
        for start in range(0, len(nodes), chunk_size):
            diffs = self.vectors.take(nodes[start : start + chunk_size], axis=0).astype(
                dtype, copy=False
            )
            diffs -= queries.take(query_ids[start : start + chunk_size], axis=0)
            squared_distances[start : start + chunk_size] = np.vecdot(diffs, diffs)
        return squared_distances.view(np.int64) & ~_PAYLOAD_MASK | nodes << 1

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, limit: int
    ) -> np.ndarray:
        """Select neighbours nearest first, pruning candidates closer to a selected neighbour than to the node."""
        rows = np.arange(len(nodes))
        diffs = self.vectors.take(candidates, axis=0)
        diffs -= self.vectors[nodes, None]
        dot_products = diffs @ np.ascontiguousarray(diffs.mT)
        squared_distances = np.diagonal(dot_products, axis1=1, axis2=2)
        compatible = dot_products <= squared_distances[:, :, None] / 2
        eligible = candidates >= 0
        order = np.argsort(squared_distances, axis=1, kind="stable")
        is_selected = np.empty(order.shape, bool)
        for rank, nearest in enumerate(order.T):
            is_selected[:, rank] = eligible[rows, nearest]
            eligible &= compatible[rows, nearest] | ~is_selected[:, rank, None]
        sorted_neighbours = np.where(is_selected, candidates[rows[:, None], order], -1)
        return sorted_neighbours[
            rows[:, None], np.argsort(~is_selected, axis=1, kind="stable")[:, :limit]
        ]

    def _connect(
        self, adjacency: np.ndarray, nodes: np.ndarray, neighbours: np.ndarray
    ) -> None:
        """Add bidirectional edges. If an adjacency list overflows, reselect from its existing and new edges."""
        adjacency[nodes, : neighbours.shape[1]] = neighbours
        rows, slots = np.nonzero(neighbours >= 0)
        order = np.argsort(neighbours[rows, slots], kind="stable")
        sources = nodes[rows[order]]
        targets, offsets, edge_counts = np.unique(
            neighbours[rows, slots][order], return_index=True, return_counts=True
        )
        for start in range(0, len(targets), BATCH_SIZE):
            batch = slice(start, start + BATCH_SIZE)
            ranks = np.arange(edge_counts[batch].max())
            added = np.where(
                ranks < edge_counts[batch, None],
                sources.take(offsets[batch, None] + ranks, mode="clip"),
                -1,
            )
            merged = np.sort(np.hstack([adjacency[targets[batch]], added]), axis=1)[
                :, ::-1
            ]
            adjacency[targets[batch]] = merged[:, : adjacency.shape[1]]
            if (overflows := merged[:, adjacency.shape[1]] >= 0).any():
                overflow_nodes = targets[batch][overflows]
                adjacency[overflow_nodes] = self._diverse(
                    overflow_nodes, merged[overflows], adjacency.shape[1]
                )


def downcast_if_lossless(vectors: np.ndarray) -> np.ndarray:
    """Downcast to float32 for speed if the cast is lossless and the squared magnitudes stay in range."""
    max_abs = np.abs(vectors).max(axis=1)
    if ((max_abs > 2.0**-30) & (max_abs < 2.0**30)).all() and (
        (downcast := vectors.astype(np.float32)) == vectors
    ).all():
        return downcast
    return vectors


def _cumcount(query_ids: np.ndarray) -> np.ndarray:
    """Return the number of earlier occurrences of each id. ``query_ids`` must be sorted in ascending order."""
    counts = np.bincount(query_ids)
    return np.arange(len(query_ids)) - np.repeat(np.cumsum(counts) - counts, counts)


def _visit_new_nodes(
    visited: np.ndarray,
    query_ids: np.ndarray,
    ranks: np.ndarray,
    neighbours: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Mark each query's ``neighbours`` as visited and return the newly visited (query id, node) pairs.

    Each marker encodes the rank of the last list to write it, which deduplicates nodes across a query's lists.
    """
    flat_indices = neighbours + query_ids[:, None] * visited.shape[1]
    unvisited = np.flatnonzero((neighbours >= 0) & (visited.take(flat_indices) == 0))
    flat_indices = flat_indices.take(unvisited)
    rows = unvisited // neighbours.shape[1]
    markers = (ranks + 1).astype(np.uint8).take(rows)
    visited.put(flat_indices, markers)
    dedup_mask = visited.take(flat_indices) == markers
    return query_ids.take(rows[dedup_mask]), neighbours.take(unvisited[dedup_mask])


def _merge_into_beams(
    beams: np.ndarray, query_ids: np.ndarray, entries: np.ndarray
) -> None:
    """Merge entries into the sorted beams, re-sorting only those that change. ``query_ids`` must be ascending."""
    accepted = np.flatnonzero(entries < beams[:, -1].take(query_ids))
    query_ids = query_ids.take(accepted)
    entries = entries.take(accepted)
    insert_counts = np.bincount(query_ids, minlength=1)
    changed = np.flatnonzero(insert_counts)
    merged = np.full((len(changed), beams.shape[1] + insert_counts.max()), _EMPTY_SLOT)
    merged[:, : beams.shape[1]] = beams[changed]
    merged[
        np.repeat(np.arange(len(changed)), insert_counts[changed]),
        beams.shape[1] + _cumcount(query_ids),
    ] = entries
    merged.sort(axis=1)
    beams[changed] = merged[:, : beams.shape[1]]
