"""Shared streaming helpers for running micro-batches and deduplicating redelivered records.

Late records must never be dropped, which rules out watermarks, and without them Spark's state store
would grow unbounded on the executors. The jobs therefore persist their state in tables. Spark's checkpoint
records which files belong to each batch, and table writes are idempotent per batch ID.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltmart.functions.calendar import day_of
from voltmart.settings import POLL_SECONDS
from voltmart.sources.batch_table import BatchTable
from voltmart.sources.storage import exists, resolve_output_dir


def resolve_stream_dir(
    spark: SparkSession, out_dir: str | None, stream_name: str
) -> str:
    """Return the directory for a stream's checkpoint and tables. Each has its own, so streams can share ``out_dir``."""
    stream_dir = f"{resolve_output_dir(spark, out_dir, 'stream')}/{stream_name}"
    if exists(spark, stream_dir) and not exists(spark, f"{stream_dir}/checkpoint"):
        raise RuntimeError(
            f"The tables in {stream_dir} have lost their checkpoint, so batch numbers would repeat."
        )
    return stream_dir


def run_batches(
    stream_df: DataFrame,
    stream_dir: str,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call ``process_batch`` with each micro-batch and its ID, resuming from the checkpoint under ``stream_dir``."""
    spark = stream_df.sparkSession
    checkpoint_dir = f"{stream_dir}/checkpoint"
    poll_seconds = POLL_SECONDS.of(spark)
    trigger = (
        {"processingTime": f"{poll_seconds} seconds"}
        if poll_seconds
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_dir
    )
    query = writer.trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_unseen_records(
    target_table: BatchTable, batch_id: int, records_df: DataFrame
) -> DataFrame:
    """Deduplicate the batch, append records whose ID is not yet in ``target_table``, and read them back.

    Records with the same ID are assumed to be exact duplicates. Only existing rows within the batch's ID
    range are read (Parquet statistics skip the rest), and only those on the batch's scrape dates are compared.
    """
    new_df = records_df.distinct()
    if target_table.last_batch is not None and not target_table.has_batch(batch_id):
        scrape_date = day_of("scraped_at")
        min_id, max_id, batch_dates = records_df.agg(
            F.min("record_id"), F.max("record_id"), F.collect_set(scrape_date)
        ).first()
        existing_df = target_table.read().filter(
            F.col("record_id").between(min_id, max_id) & scrape_date.isin(batch_dates)
        )
        new_df = new_df.join(existing_df, "record_id", "left_anti")
    target_table.append(batch_id, new_df)
    return target_table.read_last_batch()
