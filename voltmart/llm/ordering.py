"""Unique row keys and running totals over arbitrarily large groups, using only DataFrame operations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltmart.settings import HOT_KEY_ROWS, partition_count
from voltmart.sources.storage import materialize

BUCKET_BITS = 12


def materialize_packed_rows(
    df: DataFrame, lot: Column, **derived_cols: Column
) -> DataFrame:
    """Materialize each row as a ``row`` struct with its hash (``lot``), ``derived_cols`` and a unique ``row_key``.

    The struct prevents name collisions between input and helper columns. Keys depend on input
    position, so they are materialized to keep them stable across task retries.
    """
    columns = {
        "row": F.struct("*"),
        "row_key": F.monotonically_increasing_id(),
        "lot": lot,
        **derived_cols,
    }
    return materialize(
        df.select(*(column.alias(name) for name, column in columns.items()))
    )


def unpack_rows(packed_rows: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``extra_cols``, which replace any fields of the same name."""
    retained_cols = (
        name
        for name in packed_rows.schema["row"].dataType.names
        if name.lower() not in extra_cols
    )
    return packed_rows.select(
        *(F.col("row")[name].alias(name) for name in retained_cols), *extra_cols
    )


def assign_buckets(packed_rows: DataFrame) -> DataFrame:
    """Drop the ``row`` struct and add a bucket id (``lane``) from the leading bits of the 64-bit ``lot`` hash.

    The hash is content-based, so buckets do not depend on file layout or row order. Only hot keys, which
    have enough duplicates to skew their bucket, are rehashed for each copy.
    """
    spark = packed_rows.sparkSession
    hot_key_counts = (
        packed_rows.groupBy("lot")
        .count()
        .filter(F.col("count") > HOT_KEY_ROWS.of(spark))
    )
    hot_keys = [
        row.lot
        for row in hot_key_counts.orderBy(F.desc("count")).take(partition_count(spark))
    ]
    row_hash = F.when(F.col("lot").isin(hot_keys), F.xxhash64("row_key")).otherwise(
        F.col("lot")
    )
    return (
        packed_rows.drop("row")
        .withColumn("lot", row_hash)
        .withColumn("lane", F.shiftright("lot", 64 - BUCKET_BITS))
    )


def with_exclusive_running_sum(
    df: DataFrame, group_col: str, order: Sequence[str], amount: Column, output_col: str
) -> DataFrame:
    """Add the sum of ``amount`` over preceding rows per non-null ``group_col``, ordered by ``lane`` and ``order``.

    No window holds an entire group: one runs within each bucket (``lane``), the other over the bucket totals.
    """
    df = df.withColumn("amount", amount.cast("bigint"))
    bucket_totals = df.groupBy(group_col, "lane").agg(F.sum("amount").alias("amount"))

    def sum_preceding(window) -> Column:
        return F.sum("amount").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col("amount")

    bucket_offsets = bucket_totals.select(
        group_col,
        "lane",
        sum_preceding(Window.partitionBy(group_col).orderBy("lane")).alias(
            "lane_start"
        ),
    )
    running_sum = F.col("lane_start") + sum_preceding(
        Window.partitionBy(group_col, "lane").orderBy(*order)
    )
    return (
        df.join(bucket_offsets, [group_col, "lane"])
        .withColumn(output_col, running_sum)
        .drop("lane_start", "amount")
    )
