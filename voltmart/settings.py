"""Tuning settings, read from the Spark session config and set with ``--conf``. They do not affect results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Skew threshold: a key with more rows than this is treated as a hot key and split across tasks.
HOT_KEY_ROWS = Setting("spark.voltmart.hotKeyRows", 10_000)

# Skew threshold for many-to-many joins, whose output is quadratic in a key's row count.
HOT_PAIR_ROWS = Setting("spark.voltmart.hotPairRows", 500)

# Maximum number of files per streaming micro-batch.
FILES_PER_BATCH = Setting("spark.voltmart.stream.filesPerBatch", 10_000)

# Polling interval for new files, in seconds. With 0, the stream processes the available files and stops.
POLL_SECONDS = Setting("spark.voltmart.stream.pollSeconds", 0)

# Number of buckets in a new merged table. With 0, there is one bucket per shuffle partition.
STATE_BUCKETS = Setting("spark.voltmart.stateBuckets", 0)

# Catalog namespace prefix. For example, "ev" gives ev_bronze, ev_silver and ev_gold.
WAREHOUSE_NAME = "spark.voltmart.warehouseName"


def partition_count(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
