"""Deterministic k-means, independent of row order and partitioning.

MLlib's result depends on both, because it samples per partition and sums floats in arrival order. This
implementation samples by hashing row ids and uses integer sums in every pass over the table.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltmart.operators.projection import with_pushdown_barrier

# Number of k-means|| initialization passes, and candidates sampled per cluster in each pass.
INIT_STEPS = 3
OVERSAMPLING_FACTOR = 2

# Local k-means reduces the candidates to k centroids: number of runs (the best is kept) and iterations per run.
LOCAL_KMEANS_RUNS = 8
LOCAL_KMEANS_ITERATIONS = 10

# Stop iterating once at most this fraction of rows would be reassigned to a closer centroid.
CONVERGENCE_TOLERANCE = 0.02

Point = tuple[float, ...]


def _double_literals(numbers: Iterable[float]) -> list[str]:
    return [f"{number!r}D" for number in numbers]


@dataclass(frozen=True)
class _FeatureSpace:
    """Integer feature columns and the factors that scale them to unit variance (0 for constant columns)."""

    features: Sequence[str]
    factors: Sequence[float]

    def _squared_distance(self, coordinates: Iterable[str]) -> str:
        axes = zip(self.features, coordinates, self.factors)
        return " + ".join(
            f"pow(({name} - {coordinate}) * {factor!r}D, 2)"
            for name, coordinate, factor in axes
        )

    def squared_distances(self, centroids: Sequence[Point]) -> Column:
        return F.expr(
            f"array({', '.join(self._squared_distance(_double_literals(centroid)) for centroid in centroids)})"
        )

    def distance_to_own(self, centroids: Sequence[Point]) -> Column:
        assigned_centroid = (
            f"array({', '.join(_double_literals(axis))})[cluster]"
            for axis in zip(*centroids)
        )
        return F.expr(f"sqrt({self._squared_distance(assigned_centroid)})")

    def with_nearest(
        self, df: DataFrame, centroids: Sequence[Point], output_col: str
    ) -> DataFrame:
        distances_df = df.withColumn(output_col, self.squared_distances(centroids))
        return distances_df.withColumn(
            output_col,
            F.expr(f"int(array_position({output_col}, array_min({output_col}))) - 1"),
        )


def k_means(df: DataFrame, id_col: str, features: Sequence[str], k: int) -> DataFrame:
    """Standardize and cluster non-null integer ``features``, returning each id's ``cluster`` and ``centre_distance``.

    Each centroid is the exact mean of its cluster. No cluster is empty if there are at least k distinct points.
    """
    space = _fit_feature_space(df, features)
    if space is None:
        return df.select(
            id_col, F.lit(0).alias("cluster"), F.lit(0.0).alias("centre_distance")
        )

    centroids = _init_centroids(df, id_col, space, k)
    means = _run_lloyd_iteration(df, space, centroids).means
    while True:
        next_centroids = (
            means
            if len(means) == k
            else [*means, *_find_farthest_point(df, space, means)]
        )
        next_means, _, reassigned_fraction = _run_lloyd_iteration(
            df, space, next_centroids, before=centroids
        )
        if (
            len(centroids) == len(means) == len(next_centroids)
            and reassigned_fraction <= CONVERGENCE_TOLERANCE
        ):
            break
        centroids, means = next_centroids, next_means

    distance = space.distance_to_own(means).alias("centre_distance")
    return space.with_nearest(df, centroids, "cluster").select(
        id_col, "cluster", distance
    )


def _fit_feature_space(df: DataFrame, features: Sequence[str]) -> _FeatureSpace | None:
    moments = (
        F.expr(
            f"struct(sum({name}), sum(cast(bigint({name}) * {name} AS decimal(28,0))))"
        )
        for name in features
    )
    count, *sums = df.agg(F.count("*"), *moments).first()
    scaled_stds = [
        math.sqrt(count * int(sum_squares) - total**2)
        for total, sum_squares in sums
        if count
    ]
    return (
        _FeatureSpace(features, [count / std if std else 0.0 for std in scaled_stds])
        if count
        else None
    )


class _IterationResult(NamedTuple):
    means: list[Point]
    sizes: list[int]
    moved_share: float


def _run_lloyd_iteration(
    df: DataFrame,
    space: _FeatureSpace,
    centroids: Sequence[Point],
    before: Sequence[Point] = (),
) -> _IterationResult:
    """Return the means and sizes of non-empty clusters, and the fraction of rows reassigned relative to ``before``."""
    assigned_df = space.with_nearest(df, centroids, "cluster")
    assigned_df = (
        space.with_nearest(assigned_df, before, "was")
        if before
        else assigned_df.withColumn("was", F.lit(-1))
    )
    stats_df = assigned_df.groupBy("cluster").agg(
        F.count("*").alias("size"),
        F.count_if(F.col("cluster") != F.col("was")).alias("moved"),
        F.array(*map(F.sum, space.features)).alias("sums"),
    )
    clusters = sorted(stats_df.collect())
    means = [
        tuple(total / cluster.size for total in cluster.sums) for cluster in clusters
    ]
    sizes = [cluster.size for cluster in clusters]
    return _IterationResult(
        means, sizes, sum(cluster.moved for cluster in clusters) / sum(sizes)
    )


def _find_farthest_point(
    df: DataFrame, space: _FeatureSpace, centroids: Sequence[Point]
) -> list[Point]:
    """Return the point farthest from its nearest centroid, to reseed an empty cluster.

    The result is empty if every point is already a centroid.
    """
    distances_df = df.select(
        *space.features, F.array_min(space.squared_distances(centroids)).alias("gap")
    ).filter("gap > 0")
    return [
        tuple(map(float, row[:-1]))
        for row in distances_df.orderBy(F.desc("gap"), *space.features).take(1)
    ]


def _init_centroids(
    df: DataFrame, id_col: str, space: _FeatureSpace, k: int
) -> list[Point]:
    """Initialize centroids with k-means|| (Bahmani et al., 2012) over the full dataset.

    Rows are sampled with probability proportional to their squared distance from earlier candidates, so even small
    outlying groups are found. Each candidate is then replaced by its cluster mean and weighted by cluster size.
    """
    candidates: list[Point] = []
    for step in range(INIT_STEPS):
        min_sq_distance = (
            F.array_min(space.squared_distances(candidates))
            if candidates
            else F.lit(1.0)
        )
        uniform = (
            F.shiftrightunsigned(F.xxhash64(id_col, F.lit(step)), 12) + 0.5
        ) / 2**52
        distances_df = with_pushdown_barrier(
            df.select(id_col, *space.features, min_sq_distance.alias("gap"))
        ).filter("gap > 0")
        sampled_rows = distances_df.orderBy(
            -F.log(uniform) / F.col("gap"), id_col
        ).take(OVERSAMPLING_FACTOR * k)
        candidates += sorted(
            {tuple(float(row[name]) for name in space.features) for row in sampled_rows}
        )
    means, sizes, _ = _run_lloyd_iteration(df, space, candidates)
    return _cluster_candidates(np.array(means), np.array(sizes), space, k)


def _cluster_candidates(
    candidates: np.ndarray, weights: np.ndarray, space: _FeatureSpace, k: int
) -> list[Point]:
    """Run weighted k-means++ locally on the small set of candidate centroids."""
    rng = np.random.default_rng(0)

    def compute_costs(centroids) -> np.ndarray:
        return weights[:, None] * (
            ((candidates[:, None] - np.array(centroids)) * space.factors) ** 2
        ).sum(axis=2)

    def run_trial() -> list[np.ndarray]:
        centroids = [rng.choice(candidates, p=weights / weights.sum())]
        while (
            len(centroids) < k
            and (min_costs := compute_costs(centroids).min(axis=1)).any()
        ):
            centroids.append(rng.choice(candidates, p=min_costs / min_costs.sum()))
        for _ in range(LOCAL_KMEANS_ITERATIONS):
            labels = compute_costs(centroids).argmin(axis=1)
            centroids = [
                np.average(candidates, 0, weights * (labels == cluster))
                for cluster in np.unique(labels)
            ]
        return centroids

    best = min(
        (run_trial() for _ in range(LOCAL_KMEANS_RUNS)),
        key=lambda centroids: compute_costs(centroids).min(axis=1).sum(),
    )
    return sorted(tuple(centroid.tolist()) for centroid in best)
