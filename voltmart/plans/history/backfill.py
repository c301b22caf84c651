"""Bronze history table, partitioned by scrape date."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltmart.functions.calendar import day_of
from voltmart.schemas import INPUT_TABLES, to_ddl
from voltmart.settings import partition_count
from voltmart.sources.storage import exists, resolve_output_dir
from voltmart.sources.tables import read_table

HISTORY_TABLE = "bronze_history"
HISTORY = {**INPUT_TABLES["scraped_listings"], "scrape_date": "date"}


def is_late() -> Column:
    return F.expr("received_at > scraped_at + INTERVAL 24 HOURS")


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(to_ddl(HISTORY)).parquet(folder)


def append_to_history(records: DataFrame, folder: str) -> None:
    """Append records not yet in the history table to their date partitions.

    Existing files are never rewritten, and only the incoming dates are checked for duplicates. Records
    that are already stored are skipped, so the append is idempotent and safe to rerun after any interruption.
    """
    spark = records.sparkSession
    incoming = records.withColumn("scrape_date", day_of("scraped_at"))
    new_records = incoming.distinct()
    if exists(spark, folder):
        dates = incoming.select(F.collect_set("scrape_date")).scalar()
        existing = read_history(spark, folder).filter(
            F.array_contains(dates, F.col("scrape_date"))
        )
        new_records = new_records.join(existing, "record_id", "left_anti")
    # Range partitioning keeps the file count per date low while splitting a skewed date across tasks.
    partitioned = new_records.repartitionByRange(
        partition_count(spark), "scrape_date", "record_id"
    )
    partitioned.write.partitionBy("scrape_date").mode("append").parquet(folder)


def bronze_daily_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write on-time records by scrape date, backfill those arriving over a day late, and count both per date."""
    folder = f"{resolve_output_dir(spark, out_dir, 'history')}/{HISTORY_TABLE}"
    records = read_table(spark, data_dir, "scraped_listings")
    append_to_history(records.filter(~is_late()), folder)
    append_to_history(records.filter(is_late()), folder)
    return (
        read_history(spark, folder)
        .groupBy("scrape_date")
        .agg(
            F.count_if(~is_late()).alias("on_time_rows"),
            F.count_if(is_late()).alias("late_rows"),
            F.count("*").alias("total_rows"),
            F.max("received_at").alias("last_received_at"),
        )
    )
