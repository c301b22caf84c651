"""Surrogate keys and running totals without a single-partition sort."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltmart.sources.storage import materialize

ID_BUCKETS = 16_384


def with_unique_id(df: DataFrame, key_col: str, output_col: str) -> DataFrame:
    """Assign unique positive ids, with gaps, to rows with distinct keys. The same set of keys yields the same ids.

    Keys are hashed into buckets, and each bucket numbers its rows from its own disjoint id sequence.
    """
    bucket = F.pmod(F.xxhash64(key_col), F.lit(ID_BUCKETS))
    index_in_bucket = (
        F.row_number().over(Window.partitionBy(bucket).orderBy(key_col)).cast("bigint")
        - 1
    )
    return df.withColumn(output_col, index_in_bucket * ID_BUCKETS + bucket + 1)


def partition_by_range(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition the rows evenly by ``order`` and add the ascending partition id as ``range_no``.

    Spark samples the range boundaries randomly, so the result is materialized to keep later reads consistent.
    """
    return materialize(
        df.repartitionByRange(*order).withColumn("range_no", F.spark_partition_id())
    )


def with_prefix_sum(
    df: DataFrame, key_col: str, weight: Column, output_col: str
) -> DataFrame:
    """Add the exclusive prefix sum of ``weight``, ordered by ``key_col``. Keys must be unique.

    Sums are computed within each range partition. Only one total per partition is collected, to derive the offsets.
    """
    partitioned_df = partition_by_range(df, [key_col])
    totals = dict(partitioned_df.groupBy("range_no").agg(F.sum(weight)).collect())
    offsets = accumulate(
        (totals.get(range_no, 0) for range_no in range(max(totals, default=0))),
        initial=0,
    )
    range_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[range_no]"
    )
    window = (
        Window.partitionBy("range_no")
        .orderBy(key_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return partitioned_df.withColumn(
        output_col, range_offset + F.sum(weight).over(window) - weight
    ).drop("range_no")
