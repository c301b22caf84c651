"""Exact top-k search by integer inner product, with columnar branch and bound.

Each shard is stored in columnar layout, and partial scores are accumulated one block of dimensions at a
time. The contribution of the remaining dimensions is bounded by the product of the query and candidate
norms over those dimensions (Cauchy-Schwarz). Candidates whose upper bound is below the query's k-th best
score are pruned, and the rest are compacted so that later blocks are read only for them.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from voltmart.llm.vector_tiles import (
    Points,
    filter_finite_vectors,
    hash_partition,
    merge_tiles,
    cumcount,
    search_tiles,
)

QUERY_BATCH_SIZE = 128

# Candidates are scanned in chunks that double up to this size, each pruned using scores from earlier chunks.
MAX_CHUNK_SIZE = 2048

# While more than this fraction of pairs remains, a dense matrix product is cheaper than gathering them.
COMPACTION_THRESHOLD = 0.1

_INT64_INFO = np.iinfo(np.int64)


def quantize_vectors(
    df: DataFrame, scale: float, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Return the id and vector columns, with each component x quantized to the bigint floor(``scale`` * x).

    Drops rows with a null id, a null or empty vector, or a null or non-finite component.
    """
    quantized = F.transform("vector", lambda x: F.floor(x.cast("double") * scale))
    return filter_finite_vectors(df, id_col, vector_col).select(
        F.col("vec_id").alias(id_col), quantized.alias(vector_col)
    )


def top_inner_products(
    corpus_df: DataFrame,
    queries_df: DataFrame,
    k: int,
    shard_rows: int = 16_384,
    block_rows: int = 65_536,
    block_dimensions: int = 16,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's top ``k`` rows by inner product as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The query's own id is excluded, and ties go to the smaller id. Scores are clamped to the bigint range.
    Rows with a null id, a null or empty vector, or a null component are ignored. Identical rows are
    deduplicated, and queries with the same id share one result. Vectors of different dimensions are
    never compared.
    """

    def prepare_vectors(df: DataFrame) -> DataFrame:
        if not isinstance(df.schema[vector_col].dataType.elementType, IntegralType):
            raise TypeError(f"{vector_col} must hold whole numbers; see quantized().")
        return filter_finite_vectors(df, id_col, vector_col).withColumn(
            "vector", F.col("vector").cast("array<bigint>")
        )

    def search_shard(
        shard: pa.Table, query_ids: np.ndarray, vectors: np.ndarray
    ) -> pa.Table:
        points = Points.of(shard)
        vertical_shard = VerticalShard(points.vectors, block_dimensions)
        search_k = points.needed_for(query_ids, k)
        results = []
        for start in range(0, len(vectors), QUERY_BATCH_SIZE):
            query_idx, candidates = vertical_shard.contenders(
                vectors[start : start + QUERY_BATCH_SIZE], search_k
            )
            scores = _exact_products(
                vectors, start + query_idx, points.vectors, candidates
            )
            results.append(
                points.best_rows(
                    query_ids[start + query_idx], candidates, scores, ~scores, k
                )
            )
        return pa.concat_tables(results)

    sharded_df, shard_count = hash_partition(
        prepare_vectors(corpus_df), "shard", shard_rows
    )
    matches_df = search_tiles(
        sharded_df,
        shard_count,
        prepare_vectors(queries_df),
        block_rows,
        search_shard,
        pa.int64(),
    )
    return merge_tiles(matches_df, F.desc("score"), k)


class VerticalShard:
    """A columnar shard with dimensions sorted by descending sum of squares, so the bounds tighten early."""

    def __init__(self, vectors: np.ndarray, block_dimensions: int):
        self._order = np.argsort(
            -np.square(vectors, dtype=np.float64).sum(axis=0), kind="stable"
        )
        self._block_starts = np.arange(0, vectors.shape[1], block_dimensions)
        self._blocks, self._lengths_left = self._in_blocks(vectors)
        self.values_read = 0

    def _in_blocks(self, vectors: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the dimension blocks and each vector's norm from every block onward, with a trailing zero."""
        columns = np.ascontiguousarray(vectors.T[self._order], np.float64)
        squared_norms = np.add.reduceat(columns * columns, self._block_starts)
        suffix_norms = np.sqrt(
            np.cumulative_sum(squared_norms[::-1], axis=0, include_initial=True)[::-1]
        )
        return np.split(columns, self._block_starts[1:]), suffix_norms

    def contenders(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return (query, candidate) index pairs that cover each query's top ``k``, including ties."""
        query_blocks, suffix_norms = self._in_blocks(queries)
        # Bounds are floats. This tolerance prevents rounding errors from pruning a true top-k candidate.
        tolerance = (
            1e-15
            * (8 + len(self._order))
            * suffix_norms[0]
            * self._lengths_left[0].max()
        )
        thresholds = np.full(len(queries), -np.inf)
        query_idx = np.empty(0, np.intp)
        candidates = np.empty(0, np.intp)
        scores = np.empty(0)
        start = 0
        while start < self._lengths_left.shape[1]:
            chunk = slice(start, start + min(max(start, 8 * k), MAX_CHUNK_SIZE))
            chunk_results = self._survivors(
                query_blocks, suffix_norms, chunk, thresholds
            )
            query_idx, candidates, scores = map(
                np.concatenate, zip((query_idx, candidates, scores), chunk_results)
            )
            order = np.lexsort((-scores, query_idx))
            kth = order[cumcount(query_idx[order]) == k - 1]
            thresholds[query_idx[kth]] = scores[kth] - tolerance[query_idx[kth]]
            keep_mask = scores >= thresholds[query_idx]
            query_idx = query_idx[keep_mask]
            candidates = candidates[keep_mask]
            scores = scores[keep_mask]
            start = chunk.stop
        return query_idx, candidates

    def _survivors(
        self,
        query_blocks: list[np.ndarray],
        suffix_norms: np.ndarray,
        chunk: slice,
        thresholds: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        block_iter = zip(
            query_blocks, self._blocks, suffix_norms[1:], self._lengths_left[1:]
        )
        scores = 0.0
        for query_block, block, query_norms, candidate_norms in block_iter:
            scores = scores + query_block.T @ block[:, chunk]
            self.values_read += scores.size * len(block)
            keep_mask = (
                scores + query_norms[:, None] * candidate_norms[chunk]
                >= thresholds[:, None]
            )
            if np.count_nonzero(keep_mask) <= COMPACTION_THRESHOLD * keep_mask.size:
                break

        query_idx, candidates = np.nonzero(keep_mask)
        scores = scores[keep_mask]
        candidates = candidates + chunk.start
        for query_block, block, query_norms, candidate_norms in block_iter:
            scores += np.einsum(
                "ij,ij->j",
                query_block.take(query_idx, axis=1),
                block.take(candidates, axis=1),
            )
            self.values_read += scores.size * len(block)
            keep_mask = (
                scores + query_norms[query_idx] * candidate_norms[candidates]
                >= thresholds[query_idx]
            )
            query_idx = query_idx[keep_mask]
            candidates = candidates[keep_mask]
            scores = scores[keep_mask]
        return query_idx, candidates, scores


def _exact_products(
    queries: np.ndarray,
    query_idx: np.ndarray,
    vectors: np.ndarray,
    candidates: np.ndarray,
) -> np.ndarray:
    """The products of the pairs in whole numbers, a strip at a time, since a query may tie with a whole shard."""
    scores = np.empty(len(query_idx), np.int64)
    for start in range(0, len(query_idx), MAX_CHUNK_SIZE):
        left = queries[query_idx[start : start + MAX_CHUNK_SIZE]]
        right = vectors[candidates[start : start + MAX_CHUNK_SIZE]]
        scores[start : start + MAX_CHUNK_SIZE] = np.einsum("ij,ij->i", left, right)
        for i in np.flatnonzero(
            np.abs(left.astype(np.float64) * right).sum(axis=1) >= 2.0**62
        ):
            scores[start + i] = min(
                max(left[i].astype(object) @ right[i].astype(object), _INT64_INFO.min),
                _INT64_INFO.max,
            )
    return scores
