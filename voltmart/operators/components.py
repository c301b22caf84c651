"""Connected components by randomized graph contraction, repeated until no edges remain.

Each iteration uses a new hash seed and maps every node to the minimum-hash node in its neighbourhood. This is
expected to remove at least a quarter of the nodes, so even a long chain converges in few iterations (Bögeholz,
Brand and Todor, "In-database connected component analysis", 2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltmart.sources.storage import materialize, materialize_with_counts

# Resolving component labels takes one join per iteration. Lineage is truncated after this many joins.
JOINS_PER_PLAN = 8


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component``, given edges between the bigint nodes ``a`` and ``b``.

    A component is labelled with one of its node ids. Nodes that have only self-loops are excluded.
    Every iteration is materialized, so losing an executor recomputes only part of one iteration. Every join
    is between two plain shuffles, which lets adaptive query execution split the skew from high-degree nodes.
    """
    mappings = []
    edges_df, counts = materialize_with_counts(_deduplicate_edges(edges_df))
    while counts["rows_written"]:
        mapping_df = materialize(
            _find_contraction_targets(edges_df, seed=len(mappings))
        )
        mappings.append(mapping_df)
        edges_df, counts = materialize_with_counts(
            _deduplicate_edges(
                _remap_endpoint(
                    _remap_endpoint(edges_df, "a", mapping_df), "b", mapping_df
                )
            )
        )

    components_df = edges_df.limit(0).toDF("node", "component")
    for iteration, mapping_df in reversed(list(enumerate(mappings))):
        joined_df = mapping_df.join(
            components_df.withColumnRenamed("node", "target"), "target", "left"
        )
        components_df = joined_df.select(
            "node", F.coalesce("component", "target").alias("component")
        )
        if iteration % JOINS_PER_PLAN == 0:
            components_df = materialize(components_df)
    return components_df


def _deduplicate_edges(edges_df: DataFrame) -> DataFrame:
    return (
        edges_df.filter("a != b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _find_contraction_targets(edges_df: DataFrame, seed: int) -> DataFrame:
    """Map each node to its ``target``, the node with the smallest hash among itself and its neighbours."""

    def hash_node(node_col: str):
        return F.xxhash64(F.lit(seed), node_col)

    min_hash_node = F.when(hash_node("a") < hash_node("b"), F.col("a")).otherwise(
        F.col("b")
    )
    candidates_df = edges_df.select(
        F.explode(F.array("a", "b")).alias("node"), min_hash_node.alias("target")
    )
    return candidates_df.groupBy("node").agg(
        F.min_by("target", hash_node("target")).alias("target")
    )


def _remap_endpoint(
    edges_df: DataFrame, node_col: str, mapping_df: DataFrame
) -> DataFrame:
    return (
        edges_df.join(mapping_df.withColumnRenamed("node", node_col), node_col)
        .drop(node_col)
        .withColumnRenamed("target", node_col)
    )
