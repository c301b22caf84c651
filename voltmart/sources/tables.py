"""Readers for the input tables: Parquet files or directories named ``<name>.parquet`` in one data directory.

A warehouse root can also serve as the data directory, so any check or analysis can run on a load's output.
"""

from pyspark.sql import DataFrame, SparkSession

from voltmart.schemas import (
    BRONZE,
    INPUT_TABLES,
    SILVER_MANUFACTURER,
    SILVER_SPECS,
    SILVER_VEHICLE,
    to_ddl,
)
from voltmart.settings import FILES_PER_BATCH
from voltmart.sources.storage import exists, is_file
from voltmart.sources.versions import get_current_version_dir

_WAREHOUSE_TABLES = {
    "bronze_listings": BRONZE,
    "manufacturers": SILVER_MANUFACTURER,
    "vehicles": SILVER_VEHICLE,
    "vehicle_specs": SILVER_SPECS,
}


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(to_ddl(INPUT_TABLES[table_name])).parquet(
        _resolve_table_path(spark, data_dir, table_name)
    )


def get_table_fingerprint(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Return the table path and a checksum of its file paths, sizes and modification times, for change detection."""
    path = _resolve_table_path(spark, data_dir, table_name)
    files_df = spark.read.format("binaryFile").load(path)
    return f"{path} #{files_df.selectExpr('hex(bit_xor(xxhash64(path, length, modificationTime)))').first()[0]}"


def _resolve_table_path(spark: SparkSession, data_dir: str, table_name: str) -> str:
    path = table_path(data_dir, table_name)
    warehouse_table = _WAREHOUSE_TABLES.get(table_name)
    if (
        warehouse_table
        and not exists(spark, path)
        and exists(spark, warehouse_table.folder(data_dir))
    ):
        return get_current_version_dir(spark, warehouse_table.folder(data_dir))
    return path


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the table as a stream of its existing and newly arriving files."""
    reader = spark.readStream.schema(to_ddl(INPUT_TABLES[table_name])).option(
        "maxFilesPerTrigger", FILES_PER_BATCH.of(spark)
    )
    path = table_path(data_dir, table_name)
    # The streaming file source accepts a single file only as a glob pattern.
    return reader.parquet(
        f"{data_dir}/{{{table_name}.parquet}}" if is_file(spark, path) else path
    )


def repartition_if_small(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row processing.

    A few small files produce only a few tasks. A large input already has enough partitions and is not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, partition_key)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )
