"""Find all pairs of 64-bit fingerprints within a given Hamming distance using a binary trie self-join.

The join starts at (root, root) and descends both sides together. Each node pair tracks the Hamming
distance between its prefixes, and is pruned along with its descendants once that distance exceeds
the threshold. Spark traverses the upper levels as a DataFrame of node pairs until both subtries of
a pair fit in a single task, which then finishes the traversal locally. Skewed branches are handled
by expanding them to a greater depth in Spark, without missing or duplicating any pairs.
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltmart.llm.workers import prepare_workers
from voltmart.settings import partition_count
from voltmart.sources.storage import materialize, materialize_with_counts

# Number of trie levels that Spark descends per iteration. Must divide 64.
STRIDE = 4

SUBTRIE_KEYS = 1 << 19

# Maximum node pairs a task expands at once. Depth-first traversal keeps only a few such chunks in memory per level.
FRONTIER_PAIRS = 1 << 15


def find_hamming_pairs(
    fingerprints: DataFrame, max_distance: int, subtrie_keys: int = SUBTRIE_KEYS
) -> DataFrame:
    """Return the fingerprint pairs (``a``, ``b``) whose Hamming ``distance`` is at most ``max_distance``.

    The ``fingerprint`` column must contain distinct bigints. Each pair is returned once. A task holds
    two subtries of at most ``subtrie_keys`` fingerprints each.
    """
    spark = fingerprints.sparkSession
    prepare_workers(spark)
    keys = fingerprints.select("fingerprint")
    pending_pairs = spark.range(1).select(
        F.col("id").alias("a"), F.col("id").alias("b"), F.lit(0).alias("errors")
    )
    fits_in_task = F.greatest("a_keys", "b_keys") <= subtrie_keys
    subtrie_pair_dfs = []
    for depth in range(STRIDE, 64 + 1, STRIDE):
        keys = keys.withColumn("node", F.shiftrightunsigned("fingerprint", 64 - depth))
        node_counts = materialize(keys.groupBy("node").count())
        pairs, counts = materialize_with_counts(
            _expand_node_pairs(pending_pairs, node_counts, max_distance),
            open=F.count_if(~fits_in_task),
        )
        if not counts["open"]:
            subtrie_pair_dfs.append(_with_subtries(pairs, keys))
            break
        if counts["open"] < counts["rows_written"]:
            small_subtrie_keys = keys.join(
                node_counts.filter(F.col("count") > subtrie_keys), "node", "left_anti"
            )
            subtrie_pair_dfs.append(
                _with_subtries(pairs.filter(fits_in_task), small_subtrie_keys)
            )
        pending_pairs = pairs.filter(~fits_in_task)
        keys = materialize(
            keys.join(
                pending_pairs.select(F.explode(F.array("a", "b")).alias("node")),
                "node",
                "semi",
            )
        )

    def join_subtrie_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for subtries in zip(batch["a_subtrie"], batch["b_subtrie"]):
                left_keys, right_keys = (
                    np.sort(subtrie.values.to_numpy().view(np.uint64))
                    for subtrie in subtries
                )
                for a, b in join_subtries(left_keys, right_keys, max_distance):
                    distance = np.bitwise_count(a ^ b).astype(np.int32)
                    yield pa.record_batch(
                        {
                            "a": a.view(np.int64),
                            "b": b.view(np.int64),
                            "distance": distance,
                        }
                    )

    return reduce(DataFrame.union, subtrie_pair_dfs).mapInArrow(
        join_subtrie_batches, "a bigint, b bigint, distance int"
    )


def _expand_node_pairs(
    pairs: DataFrame, node_counts: DataFrame, max_distance: int
) -> DataFrame:
    """Expand ``pairs`` into the child node pairs within ``max_distance``, along with their subtrie sizes."""
    pairs = pairs.select(
        F.col("a").alias("a_parent"), F.col("b").alias("b_parent"), "errors"
    )
    children = node_counts.select(F.shiftrightunsigned("node", STRIDE), "node", "count")
    for side in "ab":
        pairs = pairs.join(
            children.toDF(f"{side}_parent", side, f"{side}_keys"), f"{side}_parent"
        )
    prefix_distance = F.expr(f"errors + bit_count((a ^ b) & {(1 << STRIDE) - 1})")
    canonical_pairs = pairs.filter("a_parent != b_parent OR a <= b")
    return canonical_pairs.select(
        "a", "b", "a_keys", "b_keys", prefix_distance.alias("errors")
    ).filter(F.col("errors") <= max_distance)


def _with_subtries(pairs: DataFrame, keys: DataFrame) -> DataFrame:
    # An explicit partition count stops AQE from coalescing partitions that are small but expensive to traverse.
    keys_by_node = keys.repartition(partition_count(keys.sparkSession), "node")
    subtries = keys_by_node.groupBy("node").agg(F.collect_list("fingerprint"))
    for side in "ab":
        pairs = pairs.join(subtries.toDF(side, f"{side}_subtrie").hint("merge"), side)
    return pairs.select("a_subtrie", "b_subtrie")


class _Trie(NamedTuple):
    """A path-compressed binary trie. Node i < n is the leaf for key i; node n + i splits keys i and i + 1."""

    path: np.ndarray
    path_mask: np.ndarray
    children: np.ndarray
    root: int

    @classmethod
    def of(cls, keys: np.ndarray) -> "_Trie":
        """Build a trie from sorted, distinct, unsigned keys."""
        num_keys = len(keys)
        suffix_mask = _first_difference_mask(keys[:-1], keys[1:])
        path_mask = ~np.concatenate([np.zeros(num_keys, np.uint64), suffix_mask])

        def find_lowest_common_ancestor(
            first: np.ndarray, last: np.ndarray
        ) -> np.ndarray:
            right_prefix = keys[last] & ~(
                _first_difference_mask(keys[first], keys[last]) >> 1
            )
            return np.where(
                first == last, first, num_keys + np.searchsorted(keys, right_prefix) - 1
            )

        split_indices = np.arange(num_keys - 1)
        first = np.searchsorted(keys, keys[:-1] & ~suffix_mask)
        last = np.searchsorted(keys, keys[:-1] | suffix_mask, "right") - 1
        children = np.zeros((2, 2 * num_keys - 1), np.intp)
        children[:, num_keys:] = find_lowest_common_ancestor(
            first, split_indices
        ), find_lowest_common_ancestor(split_indices + 1, last)
        root = find_lowest_common_ancestor(np.array([0]), np.array([num_keys - 1]))[0]
        return cls(
            np.concatenate([keys, keys[:-1]]) & path_mask, path_mask, children, root
        )


def _first_difference_mask(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return a mask covering the most significant bit in which two keys differ and all lower bits."""
    mask = a ^ b
    for shift in (1, 2, 4, 8, 16, 32):
        mask |= mask >> shift
    return mask


def join_subtries(
    left_keys: np.ndarray, right_keys: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the key pairs from two subtries whose Hamming distance is at most ``max_distance``.

    Either the subtries must be identical, or every left key must sort before every right key.
    """
    left = _Trie.of(left_keys)
    right = _Trie.of(right_keys)
    stack = [(np.array([left.root]), np.array([right.root]))]
    while stack:
        a, b = stack.pop()
        a_path = left.path[a]
        a_mask = left.path_mask[a]
        b_path = right.path[b]
        b_mask = right.path_mask[b]
        prefix_distance = np.bitwise_count((a_path ^ b_path) & a_mask & b_mask)
        is_candidate = (prefix_distance <= max_distance) & (a_path < (b_path | ~b_mask))
        is_leaf_pair = (a < len(left_keys)) & (b < len(right_keys))
        if (is_match := is_candidate & is_leaf_pair).any():
            yield a_path[is_match], b_path[is_match]

        # Expand the node with the shorter prefix.
        is_candidate &= ~is_leaf_pair
        expand_a = np.flatnonzero(is_candidate & (a_mask <= b_mask))
        expand_b = np.flatnonzero(is_candidate & (a_mask > b_mask))
        next_a = np.concatenate(
            [*left.children[:, a[expand_a]], a[expand_b], a[expand_b]]
        )
        next_b = np.concatenate(
            [b[expand_a], b[expand_a], *right.children[:, b[expand_b]]]
        )
        for start in range(0, len(next_a), FRONTIER_PAIRS):
            stack.append(
                (
                    next_a[start : start + FRONTIER_PAIRS],
                    next_b[start : start + FRONTIER_PAIRS],
                )
            )
