"""Bronze layer: validate and clean the scraper's CSV files and assign row IDs, keeping source columns as strings."""

import logging
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltmart.functions.text import exceeds_max_length
from voltmart.operators.numbering import with_prefix_sum
from voltmart.plans.warehouse.load import Load, start_load
from voltmart.schemas import BRONZE, BRONZE_FILES, BRONZE_WIDTHS, LISTING
from voltmart.sources.csv_folder import read_csv, read_csv_in_order, write_csv
from voltmart.sources.csv_text import (
    extract_accepted_records,
    clean_cells,
    explode_records,
    parse_files,
)
from voltmart.sources.storage import materialize, resolve_output_dir, overwrite_table
from voltmart.sources.tables import repartition_if_small, read_table

logger = logging.getLogger(__name__)

RECORD_QUARANTINE = "quarantine/records"
RECORDS_CSV = "records_csv"


def load_bronze(load: Load, files_df: DataFrame) -> DataFrame:
    """Validate each file, write the report to ``bronze_files``, then overwrite bronze with the accepted files.

    Each file's raw text is parsed once, in the task that reads it, and is never shuffled.
    """
    get_parsed_files = cache(lambda: materialize(parse_files(files_df)))

    def build_records(offsets_df: DataFrame) -> DataFrame:
        return extract_accepted_records(
            repartition_if_small(get_parsed_files(), "file_id").join(
                offsets_df, "file_id"
            ),
            "file_id",
            "rows_before",
        )

    return _overwrite_bronze(load, get_parsed_files, build_records)


def load_bronze_from_export(load: Load, folder: str) -> DataFrame:
    """Load bronze and ``bronze_files`` from a scrape export, using Spark's CSV reader since the schema is known.

    A header mismatch or malformed record indicates a corrupt export and fails the load.
    """
    get_cleaned_records = cache(
        lambda: materialize(
            clean_cells(read_csv_in_order(load.warehouse.spark, folder, LISTING))
        )
    )

    def build_file_report() -> DataFrame:
        agg_exprs = (
            F.count("*").alias("record_count"),
            F.min("position").alias("first_position"),
        )
        valid_file_exprs = (
            "'ok' AS status",
            "'' AS missing_columns",
            "'' AS extra_columns",
            "0 AS short_records",
        )
        return (
            get_cleaned_records()
            .groupBy("file_id", "file_name")
            .agg(*agg_exprs)
            .selectExpr("*", *valid_file_exprs)
        )

    def build_records(offsets_df: DataFrame) -> DataFrame:
        joined_df = get_cleaned_records().join(
            offsets_df.join(
                build_file_report().select("file_id", "first_position"), "file_id"
            ),
            "file_id",
        )
        return joined_df.withColumn("row_no", F.expr("position - first_position + 1"))

    return _overwrite_bronze(load, build_file_report, build_records)


def _overwrite_bronze(
    load: Load,
    build_file_report: Callable[[], DataFrame],
    records: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Overwrite the file report and the bronze table, assigning consecutive IDs in file and record order.

    Only the report, which has one row per file, is sorted to compute the IDs.
    """
    report_df = load.replace(
        BRONZE_FILES,
        build_file_report,
        files_rejected=F.count_if(F.col("status") != "ok"),
        rows_read=F.sum("record_count"),
    )
    file_metrics = load.log.counts[BRONZE_FILES.name]
    if file_metrics["files_rejected"]:
        logger.warning(
            "%d files are rejected; see %s",
            file_metrics["files_rejected"],
            load.warehouse.create(BRONZE_FILES),
        )

    def assign_record_ids() -> DataFrame:
        accepted_files_df = report_df.filter("status = 'ok'").select(
            "file_id", "record_count"
        )
        offsets_df = with_prefix_sum(
            accepted_files_df, "file_id", F.col("record_count"), "rows_before"
        ).drop("record_count")
        return records(offsets_df).withColumn(
            "id", F.col("rows_before") + F.col("row_no")
        )

    return load.replace(
        BRONZE,
        assign_record_ids,
        file_metrics["rows_read"],
        rows_too_long=F.count_if(exceeds_max_length(BRONZE_WIDTHS)),
    )


def bronze_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite bronze with the cleaned records from all valid CSV files. Invalid files are rejected entirely."""
    with start_load(spark, "bronze_load", data_dir, out_dir) as load:
        return load_bronze(load, read_table(spark, data_dir, "scrape_files"))


def csv_conform_columns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Conform records from any file layout to the 16-column schema, recovering data that the strict load rejects.

    Text values are not cleaned. Only malformed records are quarantined, each with a rejection reason.
    """
    records = explode_records(
        parse_files(read_table(spark, data_dir, "scrape_files")), "file_id"
    )
    records = materialize(records.replace("", None, list(LISTING)))
    malformed_df = records.filter("problem IS NOT NULL").withColumnRenamed(
        "problem", "reason"
    )
    overwrite_table(
        malformed_df, resolve_output_dir(spark, out_dir, "conform"), RECORD_QUARANTINE
    )
    return records.filter("problem IS NULL").drop("problem")


def csv_export_roundtrip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the scraped records to CSV and read them back. Values are preserved, except empty strings become null."""
    columns = {"record_id": "bigint", **LISTING}
    output_root = resolve_output_dir(spark, out_dir, "export")
    write_csv(
        read_table(spark, data_dir, "scraped_listings").select(*columns),
        output_root,
        RECORDS_CSV,
    )
    return read_csv(spark, f"{output_root}/{RECORDS_CSV}", columns)
