"""Shared helpers for both vector searches: tile partitioning and merging of per-tile results.

Candidates are hash-partitioned into shards and queries into blocks, both of bounded size. A tile is one
(block, shard) pair, searched by a single task. Nothing is broadcast, so both sides can be arbitrarily large.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from voltmart.llm.workers import prepare_workers
from voltmart.operators.ranking import first_per_group
from voltmart.settings import partition_count


def filter_finite_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Return ``vec_id`` and ``vector`` for rows with a non-null id and a non-empty vector of finite values."""
    vectors_df = df.select(
        F.col(id_col).cast("bigint").alias("vec_id"), F.col(vector_col).alias("vector")
    )
    is_finite = F.forall("vector", lambda x: F.abs(x.cast("double")) < float("inf"))
    return vectors_df.where(
        F.col("vec_id").isNotNull() & (F.size("vector") > 0) & is_finite
    )


def hash_partition(
    vectors_df: DataFrame, partition_col: str, rows_per_partition: int
) -> tuple[DataFrame, int]:
    """Deduplicate rows and hash them into partitions of about ``rows_per_partition`` rows.

    Returns the DataFrame with ``partition_col`` and ``dimensions`` added, and the number of partitions.
    The hash includes the id to avoid skew when many rows share the same vector.
    """
    num_partitions = max(1, -(-vectors_df.count() // rows_per_partition))
    partition_id = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(num_partitions))
    return (
        vectors_df.distinct().withColumns(
            {partition_col: partition_id, "dimensions": F.size("vector")}
        ),
        num_partitions,
    )


def group_by_partition(df: DataFrame, partition_col: str, num_partitions: int):
    """Group by partition and vector dimension. Tasks are assigned round-robin, since hashing would be uneven."""
    num_tasks = min(num_partitions, 4 * partition_count(df.sparkSession))
    assigned_df = df.withColumn(
        "task", (F.col(partition_col) % num_tasks).cast("int")
    ).repartitionById(num_tasks, "task")
    return assigned_df.groupBy("task", partition_col, "dimensions")


def search_tiles(
    shards_df: DataFrame,
    num_shards: int,
    queries_df: DataFrame,
    rows_per_block: int,
    search_fn: Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table],
    score_type: pa.DataType,
) -> DataFrame:
    """Call ``search_fn(shard, query ids, query vectors)`` per tile. Only vectors of equal dimension are compared."""
    prepare_workers(shards_df.sparkSession)
    queries_df, num_blocks = hash_partition(queries_df, "block", rows_per_block)
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": score_type}
    )

    def replicate_to_tiles(df: DataFrame, replica_col: str, num_replicas: int):
        replicated_df = df.withColumn(
            replica_col,
            F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(num_replicas - 1))),
        )
        tiled_df = replicated_df.withColumn(
            "tile", F.col("shard") * num_blocks + F.col("block")
        )
        return group_by_partition(tiled_df, "tile", num_shards * num_blocks)

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not shard.num_rows or not block.num_rows:
            return schema.empty_table()
        return search_fn(
            shard, block["vec_id"].to_numpy(), to_matrix(block["vector"])
        ).cast(schema)

    tiles = replicate_to_tiles(shards_df, "block", num_blocks).cogroup(
        replicate_to_tiles(queries_df, "shard", num_shards)
    )
    return tiles.applyInArrow(search_tile, from_arrow_schema(schema))


def merge_tiles(results_df: DataFrame, order: Column, k: int) -> DataFrame:
    """Return each query's top ``k`` by ``order``, then id, as ``query_id``, ``rank``, ``vec_id`` and ``score``."""
    top_k_df = first_per_group(results_df, ["query_id"], [order, "vec_id"], k)
    return top_k_df.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


def to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)


class Points(NamedTuple):
    """A shard's deduplicated vectors. Point i maps to the sorted row ids ``ids[starts[i]:starts[i + 1]]``."""

    vectors: np.ndarray
    ids: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, shard: pa.Table) -> "Points":
        """Deduplicate a shard's vectors and permute them pseudorandomly, independent of the input row order."""
        ids = shard["vec_id"].to_numpy()
        vectors, row_to_point = np.unique(
            to_matrix(shard["vector"]), axis=0, return_inverse=True
        )
        permutation = np.random.default_rng(0).permutation(len(vectors))
        row_to_point = np.argsort(permutation)[row_to_point]
        offsets = np.cumulative_sum(np.bincount(row_to_point), include_initial=True)
        return cls(vectors[permutation], ids[np.lexsort((ids, row_to_point))], offsets)

    def needed_for(self, query_ids: np.ndarray, k: int) -> int:
        """Return how many points to retrieve so that ``k`` rows remain after excluding self-matches."""
        _, self_match_counts = np.unique(
            self.ids[np.isin(self.ids, query_ids)], return_counts=True
        )
        return k + int(self_match_counts.max(initial=0))

    def best_rows(
        self,
        query_ids: np.ndarray,
        point_idx: np.ndarray,
        scores: np.ndarray,
        costs: np.ndarray,
        k: int,
    ):
        """Expand scored (query, point) pairs to each query's top ``k`` rows by cost, then id, skipping self-matches."""
        row_counts = np.minimum(
            self.starts[point_idx + 1] - self.starts[point_idx], k + 1
        )
        pair_idx = np.repeat(np.arange(len(point_idx)), row_counts)
        ids = self.ids[self.starts[point_idx[pair_idx]] + cumcount(pair_idx)]
        is_not_self = ids != query_ids[pair_idx]
        pair_idx = pair_idx[is_not_self]
        ids = ids[is_not_self]
        order = np.lexsort((ids, costs[pair_idx], query_ids[pair_idx]))
        top_k = order[cumcount(query_ids[pair_idx[order]]) < k]
        return pa.table(
            {
                "query_id": query_ids[pair_idx[top_k]],
                "vec_id": ids[top_k],
                "score": scores[pair_idx[top_k]],
            }
        )


def cumcount(sorted_values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position among equal values. The input must be sorted ascending."""
    return np.arange(len(sorted_values)) - np.searchsorted(sorted_values, sorted_values)
