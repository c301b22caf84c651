"""Test approximate nearest-neighbor search and exact inner-product search against a brute-force reference."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import embeddings, with_conflicting_columns
from tests.support import (
    assert_matches_sql,
    get_final_plan,
    read_table_rows,
    collect_sorted_tuples,
)
from voltmart.llm.exact_search import (
    VerticalShard,
    quantize_vectors,
    top_inner_products,
)
from voltmart.llm.graph_search import GraphIndex
from voltmart.llm.jobs import best_matching_embeddings, nearest_embeddings
from voltmart.llm.plain_sql import BEST_MATCHING_EMBEDDINGS
from voltmart.llm.small_world import Graph

INVALID_VECTOR_ROWS = [
    (900, None),
    (901, []),
    (902, [1.0, None]),
    (903, [math.nan, 1.0]),
    (904, [-math.inf, 1.0]),
    (None, [1, 1]),
]


def brute_force_top_k(
    rows: list[tuple], query_ids, k: int, score_fn, sign: int = 1
) -> list[tuple]:
    results = []
    for query_id, query in sorted(row for row in rows if row[0] in query_ids):
        candidates = (
            (vec_id, vector)
            for vec_id, vector in rows
            if vec_id != query_id and len(vector) == len(query)
        )
        top_k = sorted(
            (sign * score_fn(query, vector), vec_id) for vec_id, vector in candidates
        )[:k]
        results += [
            (query_id, rank, vec_id, sign * cost)
            for rank, (cost, vec_id) in enumerate(top_k, 1)
        ]
    return results


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    """Return recall@k, asserting that all ranks are present and that hits have the exact distances."""
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    distances = {(query_id, vec_id): score for query_id, _, vec_id, score in expected}
    hits = [
        (score, distances[query_id, vec_id])
        for query_id, _, vec_id, score in actual
        if (query_id, vec_id) in distances
    ]
    assert all(math.isclose(*hit, rel_tol=1e-12) for hit in hits)
    return len(hits) / len(expected)


def test_sharded_index_recall_with_duplicate_vectors_and_tight_clusters(spark, out_dir):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 24))
    vectors[::3] = vectors[0]
    vectors[1::6] = vectors[rng.integers(1, 6, 500)] + rng.normal(0, 0.001, (500, 24))
    rows = list(enumerate(vectors.tolist()))
    embeddings_df = embeddings(spark, rows, pa.float64())
    GraphIndex.build(embeddings_df, shard_rows=1000).graphs.write.parquet(out_dir)

    index = GraphIndex.read(spark, out_dir)
    assert sorted(
        vec_id
        for (ids,) in collect_sorted_tuples(index.graphs, "ids")
        for vec_id in ids
    ) == list(range(3000))
    result_df = index.nearest(
        embeddings_df.filter("vec_id % 50 < 2"), beam=48, block_rows=50
    )
    query_ids = {vec_id for vec_id in range(3000) if vec_id % 50 < 2}
    assert (
        recall(
            collect_sorted_tuples(result_df),
            brute_force_top_k(rows, query_ids, 10, math.dist),
        )
        >= 0.97
    )
    assert "Broadcast" not in get_final_plan(result_df)


def test_recall_on_full_shard_of_random_vectors():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(10_000, 64))
    queries = rng.normal(size=(50, 64))
    graph = Graph.build(vectors, degree=16, beam=64)
    ground_truth = [
        np.argsort(np.linalg.norm(vectors - query, axis=1))[:10] for query in queries
    ]
    assert (
        np.mean(
            [
                np.isin(expected, actual[:10])
                for expected, actual in zip(ground_truth, graph.search(queries, 256))
            ]
        )
        >= 0.93
    )
    assert len(graph.layer_sizes) > 2
    assert all(
        graph.layer(level).max() < size for level, size in enumerate(graph.layer_sizes)
    )


@pytest.mark.parametrize(
    ("scale", "shift"), [(1, 0), (2.0**100, 0), (2.0**-100, 0), (2.0**-30, 1)]
)
def test_beam_search_returns_unique_nodes_at_any_magnitude_and_precision(scale, shift):
    samples = (
        np.random.default_rng(4)
        .normal(size=(1540, 12))
        .astype(np.float32)
        .astype(np.float64)
        * scale
        + shift
    )
    vectors, queries = samples[40:], samples[:40]
    beams = Graph.build(vectors, degree=8, beam=48).search(queries, 64)
    ground_truth = [
        np.argsort(np.linalg.norm(vectors - query, axis=1))[:10] for query in queries
    ]
    assert all(len(set(beam)) == 64 for beam in beams)
    assert (
        np.mean(
            [
                np.isin(expected, beam[:10])
                for expected, beam in zip(ground_truth, beams)
            ]
        )
        >= 0.98
    )


def test_nearest_neighbor_search_handles_edge_case_vectors(spark):
    rows = [
        (1, [1, 0]),
        (2, [0, 1]),
        (3, [0, -1]),
        (4, [1, 0]),
        (4, [9, 9]),
        (5, [2.0**100, 1]),
        (6, [1]),
        (7, [3]),
    ]
    rows += [(8, [1, 2, 3])]
    embeddings_df = with_conflicting_columns(
        embeddings(spark, [*rows, rows[1], (9, [0, -0.0]), *INVALID_VECTOR_ROWS])
    )
    result_df = GraphIndex.build(embeddings_df, shard_rows=4).nearest(
        embeddings_df.filter("vec_id IS DISTINCT FROM 4"), k=4
    )
    assert collect_sorted_tuples(result_df) == brute_force_top_k(
        rows, {1, 2, 3, 5, 6, 7, 8}, 4, math.dist
    )


def test_nearest_embeddings_recall_on_sample_data(spark, sample_dir):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_table_rows(sample_dir, "embeddings")
    ]
    expected = brute_force_top_k(rows, range(0, 10**9, 100), 10, math.dist)
    assert (
        recall(collect_sorted_tuples(nearest_embeddings(spark, sample_dir)), expected)
        >= 0.9
    )


def test_inner_product_search_is_exact_with_many_ties(spark):
    vectors = np.random.default_rng(2).integers(-2, 3, (1500, 7))
    vectors[::3], vectors[20] = 2, 0
    rows = list(enumerate(vectors.tolist()))
    embeddings_df = embeddings(spark, rows, pa.int32())
    result_df = top_inner_products(
        embeddings_df,
        embeddings_df.filter("vec_id % 10 = 0"),
        5,
        600,
        block_rows=80,
        block_dimensions=2,
    )
    assert collect_sorted_tuples(result_df) == brute_force_top_k(
        rows, range(0, 1500, 10), 5, math.sumprod, -1
    )


@pytest.mark.parametrize("scale", [1, 10**6])
def test_pruning_skips_most_values_without_dropping_top_k_candidates(scale):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(5050, 64)) * 300 * 0.85 ** rng.permutation(64)).astype(
        int
    ) * scale
    vectors += rng.integers(0, 2, vectors.shape)
    shard = VerticalShard(vectors[50:], block_dimensions=4)
    candidates = set(zip(*shard.contenders(vectors[:50], 5)))
    scores = vectors[:50] @ vectors[50:].T
    assert set(zip(*np.nonzero(scores >= np.sort(scores)[:, [-5]]))) <= candidates
    assert len(candidates) < 300 and shard.values_read < 0.25 * scores.size * 64


def test_inner_product_search_handles_edge_case_vectors(spark):
    rows = [
        (1, [0.5, -0.001]),
        (2, [0.0, 0.0]),
        (3, [-1.0, 1.0]),
        (4, [2.0**22, 1 / 256]),
        (5, [2.0**22, 3 / 256]),
    ]
    rows += [(6, [2.0**40]), (7, [2.0**40]), (8, [-(2.0**40)])]
    quantized_df = quantize_vectors(
        with_conflicting_columns(
            embeddings(spark, [*rows, rows[0], *INVALID_VECTOR_ROWS])
        ),
        256,
    )
    quantized_rows = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in rows
    ]
    expected = brute_force_top_k(
        quantized_rows,
        range(9),
        3,
        lambda a, b: min(max(math.sumprod(a, b), -(2**63)), 2**63 - 1),
        -1,
    )
    assert (
        collect_sorted_tuples(
            top_inner_products(with_conflicting_columns(quantized_df), quantized_df, 3)
        )
        == expected
    )
    with pytest.raises(TypeError, match="whole numbers"):
        top_inner_products(embeddings(spark, rows), quantized_df, 3)


def test_best_matching_embeddings_matches_sql_on_sample_data(spark, sample_dir):
    assert_matches_sql(
        best_matching_embeddings(spark, sample_dir),
        BEST_MATCHING_EMBEDDINGS,
        sample_dir,
    )
