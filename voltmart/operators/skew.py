"""Hot key detection and salted joins for skewed data.

Adaptive query execution (AQE) handles a skewed join between two plain tables automatically. It cannot
when one side comes directly from an aggregation, and it only considers input sizes, so it misses a
many-to-many join whose output explodes. These joins count the keys first and salt the hot ones.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltmart.settings import HOT_KEY_ROWS, HOT_PAIR_ROWS, Setting, partition_count

# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
_ROW_BITS = 33

# Hash buckets per task when counting keys; enough that few other keys share a bucket with a hot key.
_BUCKETS_PER_TASK = 16

# Fraction of the average rows per task above which a bucket is considered hot.
_HOT_LOAD_FRACTION = 1 / 4


def build_hot_key_filter(df: DataFrame, *keys: Column) -> Column | None:
    """Return a filter for rows that would overload a task if shuffled by ``keys``, or None if there are none.

    Counts eagerly, shuffling and collecting only hash bucket totals. The filter never evaluates to null
    and matches whole buckets, so it never splits the rows of a key.
    """
    spark = df.sparkSession
    num_partitions = partition_count(spark)
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_BUCKETS_PER_TASK * num_partitions))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    threshold = max(
        HOT_KEY_ROWS.of(spark),
        _HOT_LOAD_FRACTION * sum(bucket_sizes.values()) / num_partitions,
    )
    hot_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > threshold
    ]
    return bucket.isin(hot_buckets) if hot_buckets else None


def build_preaggregation_filter(df: DataFrame, *keys: Column) -> Column | None:
    """Return a filter for rows worth pre-aggregating before a shuffle by ``keys``, or None if there are none.

    Pre-aggregation shuffles every key at least twice, so it only pays off with more than two rows per key.
    This is checked eagerly, using one hash bucket per task. As in ``build_hot_key_filter``, the filter
    matches whole buckets.
    """
    spark = df.sparkSession
    num_partitions = partition_count(spark)
    key_hash = F.xxhash64(*keys)
    bucket = F.pmod(key_hash, F.lit(num_partitions))
    threshold = F.greatest(
        2 * F.approx_count_distinct(key_hash, rsd=0.1), F.lit(HOT_KEY_ROWS.of(spark))
    )
    buckets = df.groupBy(bucket.alias("bucket")).agg(
        (F.count("*") > threshold).alias("repetitive")
    )
    selected_buckets = [row.bucket for row in buckets.filter("repetitive").collect()]
    if len(selected_buckets) == num_partitions:
        # A literal lets Spark skip the scan for the negated filter.
        return F.lit(True)
    return bucket.isin(selected_buckets) if selected_buckets else None


@dataclass(frozen=True)
class HotKeys:
    """Hashes of a table's most frequent keys, their salt counts (``slices``), and the hottest key's row count.

    The number of keys is capped at the shuffle partition count, which bounds the broadcast size.
    This is sufficient because any remaining key has fewer rows than an average partition.
    """

    keys: Sequence[str]
    slices: DataFrame
    most_rows: int

    @classmethod
    def find(
        cls, df: DataFrame, keys: Sequence[str], threshold: Setting = HOT_KEY_ROWS
    ) -> "HotKeys | None":
        """Detect hot keys with an eager count that shuffles only key hashes. Return None if no key is hot."""
        spark = df.sparkSession
        num_partitions = partition_count(spark)
        rows_per_salt = threshold.of(spark)
        counts = df.groupBy(F.xxhash64(*keys).alias("key_hash")).count()
        top_keys = (
            counts.filter(F.col("count") > rows_per_salt)
            .orderBy(F.desc("count"))
            .limit(num_partitions)
        )
        num_salts = F.least(
            F.ceil(F.col("count") / rows_per_salt), F.lit(4 * num_partitions)
        ).cast("int")
        key_stats = top_keys.select(
            "key_hash", num_salts.alias("slices"), "count"
        ).toArrow()
        if not key_stats.num_rows:
            return None
        return cls(
            keys,
            spark.createDataFrame(key_stats.drop_columns("count")),
            max(key_stats["count"].to_pylist()),
        )

    def with_slices(self, df: DataFrame) -> DataFrame:
        """Add the salt count as ``slices``: greater than 1 for hot keys and 1 for all others."""
        hashed = df.withColumn("key_hash", F.xxhash64(*self.keys))
        return (
            hashed.join(F.broadcast(self.slices), "key_hash", "left")
            .fillna({"slices": 1})
            .drop("key_hash")
        )


def _hash_salt(id_col: str, num_salts: Column) -> Column:
    return F.pmod(F.xxhash64(id_col), num_salts).cast("int")


def _explode_salts(num_salts: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), num_salts - 1))


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    id_col: str,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join ``df`` to a ``lookup`` table that has one row per key.

    Rows with a hot key are salted by ``id_col``, and the matching lookup row is replicated for each salt.
    """
    hot_keys = HotKeys.find(df, keys)
    if hot_keys is None:
        return df.join(lookup, list(keys), how)
    salted = hot_keys.with_slices(df).withColumn(
        "slice", _hash_salt(id_col, F.col("slices"))
    )
    replicated = hot_keys.with_slices(lookup).withColumn(
        "slice", _explode_salts(F.col("slices"))
    )
    return salted.join(replicated, [*keys, "slice"], how).drop("slice", "slices")


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    join_key: str,
    left_id: str,
    right_id: str,
    match_id: str | None = None,
) -> DataFrame:
    """Inner join on a key that repeats on both sides, at least as often in ``right`` as in ``left``.

    Hot keys are salted on both sides, forming a grid with up to 16 cells per task. Each cell joins one
    salt bucket from each side, so no task receives a whole side or writes a disproportionate share of the output.

    ``match_id`` names an output column of unique, positive, non-consecutive ids that are stable across task
    retries. They are derived from each input row's position in its side, so the join output is never sorted.
    """
    spark = left.sparkSession
    left = left.dropna(subset=join_key)
    right = right.dropna(subset=join_key)
    hot_keys = HotKeys.find(right, [join_key], HOT_PAIR_ROWS)
    num_partitions = partition_count(spark)
    num_salts = F.least(F.col("slices"), F.lit(4 * math.isqrt(num_partitions)))
    join_cols = [join_key, "left_slice", "right_slice"] if hot_keys else [join_key]

    def salt_and_repartition(
        df: DataFrame, id_col: str, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        if hot_keys:
            salted = hot_keys.with_slices(df).withColumn(
                salt_col, _hash_salt(id_col, num_salts)
            )
            df = salted.withColumn(other_salt_col, _explode_salts(num_salts)).drop(
                "slices"
            )
        # An explicit partition count stops AQE from coalescing these partitions based on their small input size.
        return df.repartition(num_partitions, *join_cols)

    left_salted = salt_and_repartition(left, left_id, "left_slice", "right_slice")
    right_salted = salt_and_repartition(right, right_id, "right_slice", "left_slice")
    if match_id is None:
        return left_salted.join(right_salted, join_cols).drop(*join_cols[1:])

    left_no = (
        F.monotonically_increasing_id() % (1 << _ROW_BITS) * num_partitions
        + F.spark_partition_id()
    )
    left_salted = left_salted.sortWithinPartitions(*join_cols, left_id).withColumn(
        "left_no", left_no
    )
    right_salted = right_salted.withColumn(
        "right_no",
        F.row_number().over(Window.partitionBy(*join_cols).orderBy(right_id)),
    )
    max_fanout = hot_keys.most_rows if hot_keys else HOT_PAIR_ROWS.of(spark)
    joined = left_salted.join(right_salted.hint("merge"), join_cols)
    numbered = joined.withColumn(
        match_id, F.col("left_no") * max_fanout + F.col("right_no")
    )
    return numbered.drop(*join_cols[1:], "left_no", "right_no")
