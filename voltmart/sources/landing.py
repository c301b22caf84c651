"""Incrementally ingest saved pages and CSV files from directories into the input tables.

Directories are scanned recursively. Files and directories whose names start with a dot or an underscore
are skipped, so writers can use such names for in-progress output. A file is identified by its path and
modification time: ingestion is idempotent, and a rewritten file gets a new row.
"""

import logging

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltmart.schemas import INPUT_TABLES, conform_to_schema, to_ddl
from voltmart.sources.run_log import RunLog
from voltmart.sources.storage import (
    exists,
    hadoop_path,
    materialize_with_counts,
    write_with_counts,
)
from voltmart.sources.tables import table_path

logger = logging.getLogger(__name__)

CSV_GLOB = "*.[cC][sS][vV]"

# Source file metadata stored with each row: the path relative to the source directory, and the file size.
SOURCE_FILE_COLUMNS = {"file_path": "string", "size_bytes": "bigint"}


def land_csv_files(spark: SparkSession, folder: str, data_dir: str) -> int:
    """Append new CSV files in ``folder`` to ``scrape_files``, byte for byte, and return the number added.

    Empty, malformed and duplicate-content files are ingested too; validation happens in the bronze layer.
    """
    column_mapping = {
        "file_id": "file_id",
        "file_name": "uri",
        "written_at": "written_at",
        "csv_text": "text",
    }
    return _ingest_new_files(
        spark, folder, CSV_GLOB, data_dir, "scrape_files", column_mapping
    )


def land_pages(spark: SparkSession, folder: str, data_dir: str) -> int:
    """Append new files in ``folder`` to ``listing_pages`` as successful fetches, and return the number added."""
    column_mapping = {
        "page_id": "file_id",
        "url": "uri",
        "fetched_at": "written_at",
        "http_status": "200",
        "html": "text",
    }
    return _ingest_new_files(
        spark, folder, "*", data_dir, "listing_pages", column_mapping
    )


def read_landed(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its ``SOURCE_FILE_COLUMNS``, which are null for rows loaded by other means."""
    return spark.read.schema(
        to_ddl(INPUT_TABLES[table_name] | SOURCE_FILE_COLUMNS)
    ).parquet(table_path(data_dir, table_name))


def _ingest_new_files(
    spark: SparkSession,
    folder: str,
    file_glob: str,
    data_dir: str,
    table_name: str,
    column_mapping: dict[str, str],
) -> int:
    """Append new files. ``column_mapping`` maps target columns to SQL expressions and must list the ID column first."""
    path = table_path(data_dir, table_name)
    id_column = next(iter(column_mapping))
    with RunLog(spark, data_dir, "land", folder) as run_log, run_log.step(
        table_name
    ) as counts:
        files_df, counts["files_found"] = _read_files(spark, folder, file_glob)
        if exists(spark, path):
            files_df = _filter_new_files(
                files_df,
                read_landed(spark, data_dir, table_name).select(
                    F.col(id_column).alias("file_id")
                ),
            )
        mapped_df = files_df.withColumns(
            {name: F.expr(expression) for name, expression in column_mapping.items()}
        )
        counts |= write_with_counts(
            conform_to_schema(
                mapped_df, INPUT_TABLES[table_name] | SOURCE_FILE_COLUMNS
            ),
            lambda df: df.write.mode("append").parquet(path),
            files_empty=F.count_if(F.col("size_bytes") == 0),
        )
    return counts["rows_written"]


def _read_files(
    spark: SparkSession, folder: str, file_glob: str
) -> tuple[DataFrame, int]:
    """Return one row per matching file, and the file count. File contents are read only if ``text`` is used."""
    scan_df = (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup=True, pathGlobFilter=file_glob)
        .load(folder)
    )
    non_empty_df = scan_df.selectExpr(
        "_metadata.file_path AS uri",
        "modificationTime AS written",
        "length AS size_bytes",
        "string(content) AS text",
    )
    file_uris = scan_df.inputFiles()
    file_system, root = hadoop_path(spark, folder)
    relative_path = F.regexp_replace(
        _absolute_path(),
        f"^(/[^/]+){{0,{file_system.makeQualified(root).depth()}}}/",
        "",
    )
    metadata_columns = {
        "file_id": F.shiftrightunsigned(F.xxhash64("uri", "written"), 1),
        "file_path": relative_path,
        "written_at": F.expr(
            "timestampadd(MICROSECOND, unix_micros(written), TIMESTAMP_NTZ '1970')"
        ),
    }
    return non_empty_df.unionByName(
        _find_empty_files(folder, file_uris, non_empty_df)
    ).withColumns(metadata_columns), len(file_uris)


def _absolute_path() -> Column:
    """Strip the scheme and host from ``uri`` and URL-decode it, preserving plus signs, which are literal in paths."""
    encoded_path = F.regexp_replace("uri", "^[^/]*(//[^/]*)?", "")
    return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B"))).alias("path")


def _find_empty_files(
    folder: str, file_uris: list[str], non_empty_df: DataFrame
) -> DataFrame:
    """Find zero-byte files so empty downloads are reported. Spark lists them, but its readers silently skip them."""
    spark = non_empty_df.sparkSession
    uris_df = spark.createDataFrame(pa.table({"uri": pa.array(file_uris, pa.string())}))
    skipped_df = uris_df.select(_absolute_path()).join(
        non_empty_df.select(_absolute_path()), "path", "left_anti"
    )
    file_system = hadoop_path(spark, folder)[0]
    empty_files = []
    for (path,) in sorted(skipped_df.collect()):
        logger.warning("%s is empty", path)
        status = file_system.getFileStatus(hadoop_path(spark, path)[1])
        empty_files.append(
            {
                "uri": status.getPath().toUri().toString(),
                "millis": status.getModificationTime(),
            }
        )
    empty_files_df = spark.createDataFrame(
        pa.Table.from_pylist(
            empty_files, pa.schema({"uri": pa.string(), "millis": pa.int64()})
        )
    )
    return empty_files_df.selectExpr(
        "uri", "timestamp_millis(millis) AS written", "0L AS size_bytes", "'' AS text"
    )


def _filter_new_files(files_df: DataFrame, ingested_df: DataFrame) -> DataFrame:
    """Filter to files not yet ingested, using metadata only. Files older than the oldest new file are never opened."""
    unmatched_df = files_df.select("file_id", "written").join(
        ingested_df, "file_id", "left_anti"
    )
    new_files_df, counts = materialize_with_counts(
        unmatched_df, oldest=F.min(F.unix_micros("written"))
    )
    if not counts["rows_written"]:
        return files_df.limit(0)
    return files_df.filter(
        F.col("written") >= F.timestamp_micros(F.lit(counts["oldest"]))
    ).join(new_files_df, "file_id", "semi")
