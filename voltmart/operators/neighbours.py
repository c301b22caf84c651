"""Exact k-nearest-neighbour search in low-dimensional space, excluding points with the same owner.

The space is recursively bisected into cells with similar point counts. A local search in each point's own cell
sets its search radius. The point then probes only the other cells whose bounding boxes intersect that radius.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltmart.operators import boxes
from voltmart.operators.ranking import first_per_group
from voltmart.sources.storage import materialize

# Serialize the module with the tasks so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(boxes)

CELL_POINTS = 50_000
LEAST_HALVINGS = 4
SAMPLED_PER_CELL = 64

_OTHERS = (
    "others array<struct<other_id: bigint, other_owner: bigint, distance: double>>"
)


def find_nearest_neighbours(points_df: DataFrame, dimensions: int, k: int) -> DataFrame:
    """Return each point's ``k`` nearest neighbours as ``id``, ``place``, ``other_id`` and ``distance``.

    Expects bigint ``id`` and ``owner`` columns and a standardized ``point``. The number of cells grows with
    the input while cell size stays bounded, and each task holds one cell at a time.
    """
    num_points = points_df.count()
    depth = max(boxes.compute_tree_depth(num_points, CELL_POINTS), LEAST_HALVINGS)
    cells_df = materialize(
        _with_cell(points_df.select("id", "owner", "point"), num_points, depth)
    )
    cell_boxes = _build_bounding_box_tree(cells_df, dimensions, depth)

    def search_local_cell(cell: pa.Table) -> pa.Table:
        points = boxes.Points.of(cell)
        neighbours, distances = boxes.nearest(
            points, points, np.full((cell.num_rows, k), np.inf)
        )
        candidate_cells = boxes.find_candidate_leaves(
            cell_boxes, cell["cell"][0].as_py(), points, distances
        )
        return cell.append_column("visits", candidate_cells).append_column(
            "others", neighbours
        )

    def search_remote_cell(queries: pa.Table, cell: pa.Table) -> pa.Table:
        if not queries.num_rows:
            return pa.table({})
        neighbours, _ = boxes.nearest(
            boxes.Points.of(queries),
            boxes.Points.of(cell),
            boxes.column_to_matrix(queries, "known"),
        )
        return pa.table({"id": queries["id"], "others": neighbours})

    local_schema = f"{cells_df.schema.toDDL()}, visits array<int>, {_OTHERS}"
    local_df = materialize(
        cells_df.groupBy("cell").applyInArrow(search_local_cell, local_schema)
    )
    local_distances = F.array(
        *(
            F.coalesce(F.get("others.distance", rank), F.lit(np.inf))
            for rank in range(k)
        )
    )
    probes_df = local_df.select(
        "id",
        "owner",
        "point",
        local_distances.alias("known"),
        F.explode("visits").alias("cell"),
    )
    remote_df = (
        probes_df.groupBy("cell")
        .cogroup(cells_df.groupBy("cell"))
        .applyInArrow(search_remote_cell, f"id bigint, {_OTHERS}")
    )
    candidates_df = (
        local_df.select("id", "others")
        .union(remote_df)
        .select("id", F.inline("others"))
    )
    # Break ties at rank k the same way as within a cell, so the result does not depend on cell boundaries.
    top_k_df = first_per_group(
        candidates_df, ["id"], ["distance", "other_owner", "other_id"], k
    )
    return first_per_group(
        top_k_df.select("id", "other_id", "distance"),
        ["id"],
        ["distance", "other_id"],
        k,
    )


def _with_cell(points_df: DataFrame, num_points: int, depth: int) -> DataFrame:
    """Add each point's ``cell``. Cell boundaries are estimated from a sample and affect only load balancing."""
    stride = max(num_points // (SAMPLED_PER_CELL * 2**depth), 1)
    sample = points_df.filter(F.xxhash64("id") % stride == 0).toArrow()
    if not sample.num_rows:
        return points_df.withColumn("cell", F.lit(0))
    splits, _ = boxes.partition_points(boxes.Points.of(sample.sort_by("id")), depth)

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("cell", splits.leaves_of(boxes.Points.of(batch)))

    return points_df.mapInArrow(assign_cells, f"{points_df.schema.toDDL()}, cell int")


def _build_bounding_box_tree(
    cells_df: DataFrame, dimensions: int, depth: int
) -> boxes.Boxes:
    """Build a tree over the cells' bounding boxes. Empty cells are infinitely far from every point."""
    corners = (
        F.array(*(agg_fn(F.col("point")[axis]) for axis in range(dimensions)))
        for agg_fn in (F.min, F.max)
    )
    extents = (
        cells_df.groupBy("cell").agg(*corners, F.min("owner"), F.max("owner")).collect()
    )
    bounds = {cell: extent for cell, *extent in extents}
    empty_bounds = (
        [np.inf] * dimensions,
        [-np.inf] * dimensions,
        np.iinfo(np.int64).max,
        np.iinfo(np.int64).min,
    )
    return boxes.Boxes.above(
        *map(
            np.array, zip(*(bounds.get(cell, empty_bounds) for cell in range(2**depth)))
        )
    )
