"""Merge incremental loads into existing tables instead of rebuilding them.

Each merge writes a new table version alongside the previous one, which stays intact if the merge is interrupted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltmart.functions.text import stripped, trimmed
from voltmart.operators.numbering import with_prefix_sum
from voltmart.operators.ranking import latest_rows
from voltmart.plans.history.sightings import select_with_listing_key
from voltmart.schemas import (
    LISTING,
    LISTING_COLUMNS,
    LISTING_KEY,
    MANUFACTURER,
    RECENCY,
)
from voltmart.sources.batch_table import BatchTable
from voltmart.sources.storage import resolve_output_dir
from voltmart.sources.tables import repartition_if_small, read_table

LISTING_FIELDS = tuple(name for name in LISTING_COLUMNS if name not in LISTING_KEY)


def get_latest_listings(rows: DataFrame, order: list[str]) -> DataFrame:
    """Return the latest row per vehicle by ``order``, with the 16 listing columns stripped."""
    latest = latest_rows(
        select_with_listing_key(rows, *order, *LISTING_FIELDS), LISTING_KEY, order
    )
    return latest.select(
        *LISTING_KEY, *(stripped(name).alias(name) for name in LISTING_FIELDS)
    )


def upsert_listings(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` into ``existing``, recording each row's outcome in ``change_kind``.

    Both inputs must have one row per vehicle. An incoming row overwrites all fields.
    """
    old = existing.select(*LISTING_KEY, F.struct(*LISTING_FIELDS).alias("old"))
    new = incoming.select(*LISTING_KEY, F.struct(*LISTING_FIELDS).alias("new"))
    change_kind = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("new").isNull(), "untouched")
        .when(F.col("old") == F.col("new"), "unchanged")
        .otherwise("updated")
    )
    merged = old.join(new, list(LISTING_KEY), "full").withColumn(
        "fields", F.coalesce("new", "old")
    )
    return merged.select(*LISTING_KEY, "fields.*", change_kind.alias("change_kind"))


def add_new_manufacturers(known: DataFrame, bronze: DataFrame) -> DataFrame:
    """Append new companies to the known manufacturers, assigning ids in name order after the current maximum."""
    companies = bronze.select(trimmed("company").alias("company")).dropna().distinct()
    new_companies = companies.join(
        known, F.col("company") == F.trim("manufacturer_name"), "left_anti"
    )
    max_id = F.coalesce(known.select(F.max("manufacturer_id")).scalar(), F.lit(0))
    new_manufacturers = with_prefix_sum(
        new_companies, "company", F.lit(1), "names_before"
    ).select(
        (max_id + F.col("names_before") + 1).alias("manufacturer_id"),
        F.col("company").alias("manufacturer_name"),
        F.lit(True).alias("is_new"),
    )
    return known.withColumn("is_new", F.lit(False)).unionByName(new_manufacturers)


def listings_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each vehicle's latest scraped record into the listings table, seeding it from bronze on the first run."""
    folder = f"{resolve_output_dir(spark, out_dir, 'listings')}/listings"
    table = BatchTable(spark, folder, {**LISTING, "change_kind": "string"})
    if table.last_batch is None:
        table.replace(
            0,
            get_latest_listings(
                repartition_if_small(
                    read_table(spark, data_dir, "bronze_listings"), "id"
                ),
                ["id"],
            ),
        )
    records = repartition_if_small(
        read_table(spark, data_dir, "scraped_listings"), "record_id"
    )
    table.replace(
        table.next_batch,
        upsert_listings(table.read(), get_latest_listings(records, list(RECENCY))),
    )
    return table.read()


def manufacturer_dimension_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert a load's new companies into the manufacturer dimension, preserving existing surrogate keys."""
    folder = f"{resolve_output_dir(spark, out_dir, 'dimension')}/manufacturers"
    table = BatchTable(spark, folder, {**MANUFACTURER, "is_new": "boolean"})
    existing = (
        read_table(spark, data_dir, "manufacturers")
        if table.last_batch is None
        else table.read()
    )
    table.replace(
        table.next_batch,
        add_new_manufacturers(existing, read_table(spark, data_dir, "bronze_listings")),
    )
    return table.read()
