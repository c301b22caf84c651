"""Task-local nearest-neighbour search with bounding-box pruning, excluding points that share the query's owner.

Splits and boxes are array-backed binary trees: node 0 is the root, and node n has children 2n + 1 and 2n + 2.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BOX_POINTS = 32
ASKERS_AT_ONCE = 8192

# Relative weight of each successively lower-variance axis in a split direction. Breaks ties on higher-variance axes.
_TILT = 1e-4


class Points(NamedTuple):
    ids: np.ndarray
    owners: np.ndarray
    coordinates: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch) -> "Points":
        return cls(
            rows["id"].to_numpy(),
            rows["owner"].to_numpy(),
            column_to_matrix(rows, "point"),
        )

    def take(self, rows: np.ndarray) -> "Points":
        return Points(*(values.take(rows, axis=0) for values in self))


class TreeSplits(NamedTuple):
    """Each node's split: a direction, a threshold position along it, and an id that breaks ties among duplicates."""

    directions: np.ndarray
    positions: np.ndarray
    ids: np.ndarray

    def leaves_of(self, points: Points) -> np.ndarray:
        nodes = np.zeros(len(points.ids), np.int32)
        for _ in range(len(self.ids).bit_length()):
            margins = (points.coordinates * self.directions[nodes]).sum(
                axis=-1
            ) - self.positions[nodes]
            nodes = (
                2 * nodes
                + 1
                + np.where(margins == 0, points.ids >= self.ids[nodes], margins > 0)
            )
        return nodes - len(self.ids)


class Boxes(NamedTuple):
    """A bounding-box tree holding the minimum and maximum coordinates and owner of each subtree."""

    low: np.ndarray
    high: np.ndarray
    least_owner: np.ndarray
    greatest_owner: np.ndarray

    @classmethod
    def above(cls, *leaf_bounds: np.ndarray) -> "Boxes":
        levels = [leaf_bounds]
        while len(levels[0][0]) > 1:
            reductions = zip((np.minimum, np.maximum) * 2, levels[0])
            levels.insert(
                0,
                [
                    reduce_fn(values[::2], values[1::2])
                    for reduce_fn, values in reductions
                ],
            )
        return cls(*map(np.concatenate, zip(*levels)))

    @property
    def first_leaf(self) -> int:
        return len(self.low) // 2

    def gaps(self, queries: Points, nodes: np.ndarray) -> np.ndarray:
        """Return each query's distance to its node's box, or infinity if the box has no point of another owner."""
        low, high, min_owner, max_owner = (
            values.take(nodes, axis=0) for values in self
        )
        distances = _lengths(
            np.maximum(low - queries.coordinates, queries.coordinates - high).clip(0)
        )
        return np.where(
            (min_owner == queries.owners) & (max_owner == queries.owners),
            np.inf,
            distances,
        )

    def within_reach(
        self, queries: Points, radii: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query indices, leaf indices), pairing each query with the next leaf within its radius.

        Each query traverses the tree depth-first with its own stack, visiting the nearer child first.
        The caller may shrink ``radii`` in place between batches.
        """
        for start in range(0, len(radii), ASKERS_AT_ONCE):
            stack_sizes = np.ones(min(ASKERS_AT_ONCE, len(radii) - start), int)
            stacks = np.zeros((len(stack_sizes), len(self.low).bit_length()), int)
            stack_distances = np.zeros(stacks.shape)
            while (rows := np.flatnonzero(stack_sizes)).size:
                stack_sizes[rows] -= 1
                rows = rows[
                    stack_distances[rows, stack_sizes[rows]] < radii[start + rows]
                ]
                nodes = stacks[rows, stack_sizes[rows]]
                if (is_leaf := nodes >= self.first_leaf).any():
                    yield start + rows[is_leaf], nodes[is_leaf] - self.first_leaf
                rows = rows[~is_leaf, None]
                children = 2 * nodes[~is_leaf, None] + (2, 1)
                distances = self.gaps(queries.take(start + rows), children)
                slots = rows, stack_sizes[rows] + np.where(
                    distances[:, :1] < distances[:, 1:], (1, 0), (0, 1)
                )
                stacks[slots], stack_distances[slots] = children, distances
                stack_sizes[rows] += 2


def column_to_matrix(rows: pa.Table | pa.RecordBatch, col_name: str) -> np.ndarray:
    return (
        pa.chunked_array(rows[col_name])
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(rows.num_rows, -1)
    )


def compute_tree_depth(num_points: int, leaf_size: int) -> int:
    """Return the minimum depth at which ``num_points`` fit into leaves of at most ``leaf_size`` points."""
    return (max(num_points - 1, 0) // leaf_size).bit_length()


def partition_points(points: Points, depth: int) -> tuple[TreeSplits, np.ndarray]:
    """Median-split ``depth`` times on each node's highest-variance axis. Return the splits and each leaf's rows.

    Duplicates keep their order. Leaves are padded to equal size with row indices that wrap around to the first rows.
    """
    num_points = len(points.ids)
    num_splits = 2**depth - 1
    splits = TreeSplits(
        np.empty((num_splits, points.coordinates.shape[1])),
        np.empty(num_splits),
        np.empty(num_splits, np.int64),
    )
    rows = np.arange(num_points + -num_points % 2**depth)[None]
    for _ in range(depth):
        coordinates = points.coordinates.take(rows % num_points, axis=0)
        directions = _TILT ** np.argsort(
            np.argsort(-coordinates.var(axis=1), kind="stable")
        )
        projections = (coordinates * directions[:, None]).sum(axis=-1)
        order = np.argsort(projections, kind="stable")
        rows, projections = (
            np.take_along_axis(values, order, 1) for values in (rows, projections)
        )
        level = slice(len(rows) - 1, 2 * len(rows) - 1)
        median_idx = rows.shape[1] // 2
        splits.directions[level], splits.positions[level] = (
            directions,
            projections[:, median_idx],
        )
        splits.ids[level] = points.ids[rows[:, median_idx] % num_points]
        rows = rows.reshape(-1, median_idx)
    return splits, rows


def nearest(
    queries: Points, candidates: Points, known: np.ndarray
) -> tuple[pa.ListArray, np.ndarray]:
    """Return the candidates of other owners that enter each query's top k, and the updated top-k distances.

    ``known`` holds each query's best distances so far, ascending and padded with infinity. New candidates win ties.
    """
    candidates = candidates.take(np.lexsort((candidates.ids, candidates.owners)))
    num_candidates = len(candidates.ids)
    _, leaf_rows = partition_points(
        candidates, compute_tree_depth(num_candidates, BOX_POINTS)
    )
    _, owners, coordinates = candidates.take(leaf_rows % num_candidates)
    boxes = Boxes.above(
        coordinates.min(axis=1),
        coordinates.max(axis=1),
        owners.min(axis=1),
        owners.max(axis=1),
    )
    coordinates[leaf_rows >= num_candidates] = np.inf

    best_idx = np.full(known.shape, -1)
    distances = np.nextafter(known, np.inf)
    for rows, leaves in boxes.within_reach(queries, radii=distances[:, -1]):
        leaf_distances = _lengths(queries.coordinates[rows, None] - coordinates[leaves])
        leaf_distances[queries.owners[rows, None] == owners[leaves]] = np.inf
        can_improve = leaf_distances.min(axis=1) <= distances[rows, -1]
        rows = rows[can_improve]
        leaves = leaves[can_improve]
        leaf_distances = leaf_distances[can_improve]
        merged = np.hstack([best_idx[rows], leaf_rows[leaves]]), np.hstack(
            [distances[rows], leaf_distances]
        )
        order = np.lexsort(merged)[:, : known.shape[1]]
        best_idx[rows], distances[rows] = (
            np.take_along_axis(values, order, 1) for values in merged
        )

    is_found = best_idx >= 0
    neighbours = candidates.take(best_idx[is_found])
    pairs = pa.StructArray.from_arrays(
        [*neighbours[:2], distances[is_found]], ["other_id", "other_owner", "distance"]
    )
    return _build_list_array(is_found.sum(axis=1), pairs), distances


def find_candidate_leaves(
    boxes: Boxes, local_leaf: int, queries: Points, distances: np.ndarray
) -> pa.ListArray:
    """For each query, return the other leaves that may contain closer points than those found in ``local_leaf``.

    Each such leaf contains a point of another owner no farther away than its farthest corner. This upper bound
    prunes the search even for a query that has no neighbours yet.
    """
    upper_bounds = distances.copy()
    query_leaf_pairs = [np.empty((2, 0), int)]
    for rows, leaves in boxes.within_reach(queries, radii=upper_bounds[:, -1]):
        rows = rows[leaves != local_leaf]
        leaves = leaves[leaves != local_leaf]
        coordinates = queries.coordinates[rows]
        nodes = boxes.first_leaf + leaves
        max_distances = _lengths(
            np.maximum(coordinates - boxes.low[nodes], boxes.high[nodes] - coordinates)
        )
        upper_bounds[rows] = np.sort(
            np.column_stack([upper_bounds[rows], max_distances])
        )[:, :-1]
        query_leaf_pairs.append(np.stack([rows, leaves]))
    rows, leaves = np.hstack(query_leaf_pairs)
    return _build_list_array(
        np.bincount(rows, minlength=len(upper_bounds)),
        pa.array(leaves[np.argsort(rows)], pa.int32()),
    )


def _build_list_array(lengths: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.append(0, lengths.cumsum()), values)


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("...i,...i", vectors, vectors))
