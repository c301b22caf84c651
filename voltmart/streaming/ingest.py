"""Streaming ingestion of pages, CSV files and scraped records."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltmart.functions.metrics import metric
from voltmart.functions.parsing import figure
from voltmart.functions.text import stripped
from voltmart.operators.projection import with_pushdown_barrier
from voltmart.operators.ranking import latest_rows
from voltmart.plans.history.sightings import scraped_price
from voltmart.schemas import (
    BRONZE_FILES,
    LISTING_KEY_COLUMNS,
    LISTING,
    LISTING_KEY,
    VALUE_MEASURES,
)
from voltmart.sources.batch_table import BatchTable, MergedTable
from voltmart.sources.csv_text import extract_accepted_records, parse_files
from voltmart.sources.pages import fetch_succeeded, page_listings, parse_pages
from voltmart.sources.storage import materialized
from voltmart.sources.tables import repartition_if_small, read_table, stream_table
from voltmart.streaming.batches import (
    append_unseen_records,
    run_batches,
    resolve_stream_dir,
)

logger = logging.getLogger(__name__)

SHOWN_ORDER = {"fetched_at": "timestamp_ntz", "page_id": "bigint", "item_no": "int"}
SHOWN_PRICES = {
    **LISTING_KEY_COLUMNS,
    **SHOWN_ORDER,
    "price_raw": "string",
    "sightings": "bigint",
}
FAILED_FETCHES = {
    "page_id": "bigint",
    "url": "string",
    "fetched_at": "timestamp_ntz",
    "http_status": "int",
}
BRONZE_RECORDS = {"file_id": "bigint", "row_no": "int", **LISTING}
SILVER_LISTINGS = {
    "record_id": "bigint",
    "scraped_at": "timestamp_ntz",
    "manufacturer_id": "bigint",
    **LISTING_KEY_COLUMNS,
    **VALUE_MEASURES,
}


def _merge_latest_listings(rows: DataFrame) -> DataFrame:
    return latest_rows(
        rows, LISTING_KEY, list(SHOWN_ORDER), sightings=F.sum("sightings")
    )


def stream_page_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract listings from incoming pages and maintain each car's latest listed price and observation count."""
    stream_dir = resolve_stream_dir(spark, out_dir, "page_ingest")
    prices_table = MergedTable(
        spark,
        f"{stream_dir}/shown_prices",
        SHOWN_PRICES,
        _merge_latest_listings,
        LISTING_KEY,
    )
    failures_table = BatchTable(spark, f"{stream_dir}/failed_fetches", FAILED_FETCHES)

    def process_batch(pages_df: DataFrame, batch_id: int) -> None:
        if failed_count := failures_table.append(
            batch_id, pages_df.filter(~fetch_succeeded())
        ):
            logger.warning(
                "%d fetches of batch %d failed; see %s",
                failed_count,
                batch_id,
                failures_table.folder,
            )
        listings_df = page_listings(
            parse_pages(repartition_if_small(pages_df, "page_id"))
        ).dropna(subset=LISTING_KEY)
        prices_table.add(batch_id, listings_df.withColumn("sightings", F.lit(1)))

    run_batches(
        stream_table(spark, data_dir, "listing_pages"), stream_dir, process_batch
    )
    return prices_table.read().select(
        *LISTING_KEY, "sightings", "page_id", "fetched_at", "price_raw"
    )


def stream_csv_bronze_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append cleaned records from valid CSV files to the bronze table as they arrive, and quarantine invalid files."""
    stream_dir = resolve_stream_dir(spark, out_dir, "csv_ingest")
    bronze_table = BatchTable(spark, f"{stream_dir}/bronze_records", BRONZE_RECORDS)
    quarantine_table = BatchTable(
        spark, f"{stream_dir}/quarantine", BRONZE_FILES.columns
    )

    def process_batch(files_df: DataFrame, batch_id: int) -> None:
        with materialized(parse_files(files_df)) as parsed_df:
            if rejected_count := quarantine_table.append(
                batch_id, parsed_df.filter("status != 'ok'")
            ):
                logger.warning(
                    "%d files of batch %d are rejected; see %s",
                    rejected_count,
                    batch_id,
                    quarantine_table.folder,
                )
            bronze_table.append(
                batch_id, extract_accepted_records(parsed_df, "file_id")
            )

    run_batches(
        stream_table(spark, data_dir, "scrape_files"), stream_dir, process_batch
    )
    return bronze_table.read()


def stream_silver_listings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append typed, deduplicated records to the silver table, enriched with manufacturer ID and value score.

    The manufacturers table is reloaded for every batch, so a long-running stream picks up new manufacturers.
    """
    stream_dir = resolve_stream_dir(spark, out_dir, "record_ingest")
    silver_table = BatchTable(spark, f"{stream_dir}/silver_listings", SILVER_LISTINGS)

    def process_batch(records_df: DataFrame, batch_id: int) -> None:
        manufacturers_by_name = read_table(spark, data_dir, "manufacturers").groupBy(
            stripped("manufacturer_name").alias("company")
        )
        # Materialize the lookup so Spark can either broadcast it if small or split skewed partitions in the join.
        with materialized(
            manufacturers_by_name.agg(F.min("manufacturer_id").alias("manufacturer_id"))
        ) as manufacturers_df:
            enriched_df = records_df.join(manufacturers_df, "company", "left")
            append_unseen_records(
                silver_table, batch_id, enriched_df.select("*", metric("value_score"))
            )

    typed_df = stream_table(spark, data_dir, "scraped_listings").select(
        "record_id",
        "scraped_at",
        *(stripped(name).alias(name) for name in LISTING_KEY),
        scraped_price(),
        figure("range_raw").alias("range_miles"),
    )
    run_batches(
        with_pushdown_barrier(typed_df).filter("company IS NOT NULL"),
        stream_dir,
        process_batch,
    )
    return silver_table.read()
