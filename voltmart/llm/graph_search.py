"""Approximate nearest neighbours by Euclidean distance, merging results from one small-world graph per shard."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from voltmart.llm.small_world import BATCH_SIZE, MAX_NODES, Graph, downcast_if_lossless
from voltmart.llm.vector_tiles import (
    Points,
    filter_finite_vectors,
    hash_partition,
    merge_tiles,
    group_by_partition,
    search_tiles,
)
from voltmart.llm.workers import prepare_workers
from voltmart.sources.storage import materialize

_GRAPH_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "dimensions": pa.int32(),
        "degree": pa.int32(),
        "vectors": pa.list_(pa.float64()),
        "ids": pa.list_(pa.int64()),
        "id_starts": pa.list_(pa.int64()),
        "layer_sizes": pa.list_(pa.int64()),
        "neighbours": pa.list_(pa.int32()),
    }
)


@dataclass(frozen=True)
class GraphIndex:
    """A sharded graph index for approximate nearest neighbour search.

    ``graphs`` has one row of flat arrays per shard and dimension count. Write it to Parquet to persist it.

    Rows with a null id, a null, empty or zero vector, or a null or non-finite component are ignored.
    Identical rows are deduplicated. Equal vectors with different ids share a node and are all
    retrieved. Vectors of different dimensions are never compared.
    """

    graphs: DataFrame
    shard_count: int

    @classmethod
    def build(
        cls,
        corpus_df: DataFrame,
        shard_rows: int = 10_000,
        degree: int = 16,
        beam: int = 64,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> "GraphIndex":
        """Index all valid rows. A task holds one shard; higher ``degree`` and ``beam`` trade speed for recall."""
        if degree < 2 or not 0 < shard_rows <= MAX_NODES // 2:
            raise ValueError(
                f"degree must be 2 or more, and shard_rows between 1 and {MAX_NODES // 2}."
            )
        prepare_workers(corpus_df.sparkSession)

        def build_graph(shard: pa.Table) -> pa.Table:
            points = Points.of(shard)
            graph = Graph.build(points.vectors, degree, beam)
            metadata = shard["shard"][0].as_py(), points.vectors.shape[1], degree
            arrays = (
                points.vectors.ravel(),
                points.ids,
                points.starts,
                graph.layer_sizes,
                graph.neighbours,
            )
            return pa.table([[value] for value in (*metadata, *arrays)], _GRAPH_SCHEMA)

        sharded_df, shard_count = hash_partition(
            _filter_valid_vectors(corpus_df, id_col, vector_col), "shard", shard_rows
        )
        graphs_df = group_by_partition(sharded_df, "shard", shard_count).applyInArrow(
            build_graph, from_arrow_schema(_GRAPH_SCHEMA)
        )
        return cls(materialize(graphs_df), shard_count)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "GraphIndex":
        graphs_df = spark.read.parquet(path)
        return cls(graphs_df, (graphs_df.agg(F.max("shard")).first()[0] or 0) + 1)

    def nearest(
        self,
        queries_df: DataFrame,
        k: int = 10,
        beam: int = 256,
        block_rows: int = 65_536,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> DataFrame:
        """Return each query's ``k`` approximate nearest neighbours as ``query_id``, ``rank``, ``vec_id``, ``score``.

        The query's own id is excluded. The score is the exact distance in double precision, and ties go to
        the smaller id. Queries with the same id share one result. Every shard is searched with beam width ``beam``.
        """

        def search_shard(
            shard: pa.Table, query_ids: np.ndarray, vectors: np.ndarray
        ) -> pa.Table:
            points, graph = _deserialize_shard(shard)
            beam_width = max(beam, points.needed_for(query_ids, k))
            results = []
            for start in range(0, len(vectors), BATCH_SIZE):
                neighbours = graph.search(
                    vectors[start : start + BATCH_SIZE], beam_width
                )
                query_idx = start + np.nonzero(neighbours >= 0)[0]
                nodes = neighbours[neighbours >= 0]
                distances = np.linalg.norm(
                    points.vectors[nodes] - vectors[query_idx], axis=1
                )
                results.append(
                    points.best_rows(
                        query_ids[query_idx], nodes, distances, distances, k
                    )
                )
            return pa.concat_tables(results)

        valid_queries_df = _filter_valid_vectors(queries_df, id_col, vector_col)
        matches_df = search_tiles(
            self.graphs,
            self.shard_count,
            valid_queries_df,
            block_rows,
            search_shard,
            pa.float64(),
        )
        return merge_tiles(matches_df, F.asc("score"), k)


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    nonzero_df = filter_finite_vectors(df, id_col, vector_col).where(
        F.exists("vector", lambda x: x != 0)
    )
    return nonzero_df.withColumn("vector", F.col("vector").cast("array<double>"))


def _deserialize_shard(shard: pa.Table) -> tuple[Points, Graph]:
    def read_array(name: str) -> np.ndarray:
        return shard[name][0].values.to_numpy()

    vectors = read_array("vectors").reshape(-1, shard["dimensions"][0].as_py())
    graph = Graph(
        downcast_if_lossless(vectors),
        read_array("layer_sizes"),
        read_array("neighbours"),
        shard["degree"][0].as_py(),
    )
    return Points(vectors, read_array("ids"), read_array("id_starts")), graph
