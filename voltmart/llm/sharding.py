"""Size-balanced sharding using longest-processing-time (LPT) scheduling, without splitting groups.

Groups are assigned in descending size order, each to the least-loaded shard. Equal-sized groups are
interchangeable, so the scheduler only needs a histogram of group sizes: at most sqrt(2 * total size)
rows, streamed through a single task. Each group then looks up its shard by its rank among groups of
the same size. The resulting loads are identical to scheduling the groups individually.
"""

import heapq
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from voltmart.llm.ordering import (
    BUCKET_BITS,
    assign_buckets,
    materialize_packed_rows,
    unpack_rows,
    with_exclusive_running_sum,
)
from voltmart.llm.workers import prepare_workers
from voltmart.operators.skew import lookup_join
from voltmart.sources.storage import materialize

# For each weight, groups with ends[i - 1] <= rank < ends[i] are assigned to shards[i].
_SCHEDULE_SCHEMA = pa.schema(
    {"weight": pa.int64(), "shards": pa.list_(pa.int32()), "ends": pa.list_(pa.int64())}
)


def assign_shards(
    df: DataFrame,
    num_shards: int,
    group_key: Column,
    size: Column,
    row_id: str = "doc_id",
) -> DataFrame:
    """Add or replace ``shard`` (zero-based) and ``slot`` (consecutive from 0 per shard, in pseudorandom order).

    Rows with the same ``group_key`` share a shard; pass a digest for long keys. Null keys form one group.
    A null or negative ``size`` counts as 0, and the minimum group weight is 1. Load ties go to the lowest
    shard id. Duplicate rows get separate slots, and ``row_id`` may be null. Some shards stay empty if there
    are fewer groups than shards. A group larger than the average shard load gets a dedicated shard.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    packed = materialize_packed_rows(
        df,
        lot=F.xxhash64(row_id, group_key),
        group=F.struct(group_key.alias("value")),
        size=F.greatest(size.cast("bigint"), F.lit(0)),
    )
    groups = materialize(
        packed.groupBy("group").agg(F.greatest(F.sum("size"), F.lit(1)).alias("weight"))
    )
    bucketed = groups.withColumn(
        "lane", F.shiftright(F.xxhash64("group"), 64 - BUCKET_BITS)
    )
    ranked = materialize(
        with_exclusive_running_sum(bucketed, "weight", ["group"], F.lit(1), "rank")
    )
    scheduled = lookup_join(
        ranked, _build_schedule(groups, num_shards), ["weight"], "rank"
    )
    group_shards = scheduled.select(
        "group", F.expr("shards[size(filter(ends, end -> end <= rank))]").alias("shard")
    )

    assigned = materialize(
        lookup_join(assign_buckets(packed), group_shards, ["group"], "row_key").drop(
            "group", "size"
        )
    )
    slots = with_exclusive_running_sum(
        assigned, "shard", ["lot", "row_key"], F.lit(1), "slot"
    )
    return unpack_rows(
        packed.select("row_key", "row").join(slots, "row_key"), "shard", "slot"
    )


def write_shards(assigned: DataFrame, output_dir: str) -> None:
    """Write ``assign_shards`` output to a new directory, partitioned by ``shard`` with consecutive slots per file."""
    sorted_df = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def _build_schedule(groups: DataFrame, num_shards: int) -> DataFrame:
    def schedule_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heap = [(0, shard) for shard in range(num_shards)]
        for batch in batches:
            assignments = [
                assign_to_least_loaded(heap, *row)
                for row in zip(batch["weight"].to_pylist(), batch["count"].to_pylist())
            ]
            ends = [list(accumulate(counts.values())) for counts in assignments]
            yield pa.record_batch(
                [batch["weight"], list(map(list, assignments)), ends], _SCHEDULE_SCHEMA
            )

    prepare_workers(groups.sparkSession)
    histogram = (
        groups.groupBy("weight")
        .count()
        .repartition(1)
        .sortWithinPartitions(F.desc("weight"))
    )
    return materialize(
        histogram.mapInArrow(schedule_groups, from_arrow_schema(_SCHEDULE_SCHEMA))
    )


def assign_to_least_loaded(
    heap: list[tuple[int, int]], weight: int, count: int
) -> Counter[int]:
    """Assign ``count`` groups of equal ``weight``, updating the (load, shard) heap. Return the count per shard."""
    shard_counts = (
        _bulk_assign(heap, weight, count) if count > 8 * len(heap) else Counter()
    )
    for _ in range(count - shard_counts.total()):
        load, shard = heap[0]
        heapq.heapreplace(heap, (load + weight, shard))
        shard_counts[shard] += 1
    return shard_counts


def _bulk_assign(heap: list[tuple[int, int]], weight: int, count: int) -> Counter[int]:
    """Fill shards to a load level found by binary search, leaving fewer unassigned groups than shards."""

    def count_assignments(level: int) -> Counter[int]:
        return Counter(
            {shard: -((load - level) // weight) for load, shard in heap if load < level}
        )

    levels = range(heap[0][0], heap[0][0] + weight * count + 1)
    shard_counts = count_assignments(
        levels[
            bisect_right(
                levels, count, key=lambda level: count_assignments(level).total()
            )
            - 1
        ]
    )
    heap[:] = sorted(
        (load + weight * shard_counts[shard], shard) for load, shard in heap
    )
    return shard_counts
