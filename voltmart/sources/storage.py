"""File system and materialization helpers for the cluster's shared storage."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

Counts = dict[str, int]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="voltmart-"))
    return sc.getCheckpointDir()


def new_temp_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/voltmart/{prefix}-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, out_dir: str | None, prefix: str) -> str:
    """Return a job's fully qualified output path: ``out_dir`` if given, otherwise a new temporary directory."""
    if set(out_dir or "") & set("*?[]{}\\"):
        raise ValueError(
            f"Spark would take {out_dir} for a pattern and not find the tables in it again."
        )
    file_system, path = hadoop_path(spark, out_dir or new_temp_dir(spark, prefix))
    return file_system.makeQualified(path).toString()


def write_with_counts(
    rows: DataFrame, write_fn: Callable[[DataFrame], None], **metrics: Column
) -> Counts:
    """Call ``write_fn`` on ``rows`` and return ``rows_written`` and the named ``metrics`` observed during the write."""
    observation = Observation()
    metrics = {"rows_written": F.count("*"), **metrics}
    write_fn(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return {name: value or 0 for name, value in observation.get.items()}


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, so they are computed once and survive executor loss.

    Spark knows the size of the staged files, so it can decide whether to use a broadcast join. The files
    are deleted when the application exits.
    """
    staging_dir = _new_staging_dir(rows.sparkSession)
    rows.write.parquet(staging_dir)
    return _read_back(rows, staging_dir)


def materialize_with_counts(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Counts]:
    """Like ``materialize``, but also return the counts from ``write_with_counts``."""
    staging_dir = _new_staging_dir(rows.sparkSession)
    counts = write_with_counts(
        rows, lambda df: df.write.parquet(staging_dir), **metrics
    )
    return _read_back(rows, staging_dir), counts


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the staged files when the block exits so streams do not accumulate them."""
    staging_dir = new_temp_dir(rows.sparkSession, "stage")
    try:
        rows.write.parquet(staging_dir)
        yield _read_back(rows, staging_dir)
    finally:
        file_system, path = hadoop_path(rows.sparkSession, staging_dir)
        file_system.delete(path, True)


def _new_staging_dir(spark: SparkSession) -> str:
    staging_dir = new_temp_dir(spark, "stage")
    file_system, path = hadoop_path(spark, staging_dir)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return f"{staging_dir}/rows"


def _read_back(rows: DataFrame, location: str) -> DataFrame:
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def overwrite_table(rows: DataFrame, root: str, table_name: str) -> DataFrame:
    """Overwrite the Parquet table ``table_name`` under ``root`` with ``rows`` and read it back."""
    table_dir = f"{root}/{table_name}"
    rows.write.mode("overwrite").parquet(table_dir)
    return _read_back(rows, table_dir)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    file_system, path = hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    )


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = hadoop_path(spark, location)
    return file_system.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    file_system, path = hadoop_path(spark, location)
    return file_system.exists(path) and file_system.getFileStatus(path).isFile()


def make_dirs(spark: SparkSession, location: str) -> None:
    file_system, path = hadoop_path(spark, location)
    file_system.mkdirs(path)


def write_text_file(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file without starting a Spark job."""
    file_system, path = hadoop_path(spark, location)
    stream = file_system.create(path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``.

    PySpark has no file system API, and Hadoop's supports every URI scheme that Spark does.
    """
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
