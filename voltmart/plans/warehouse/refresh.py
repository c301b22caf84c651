"""Multi-layer refresh pipelines. Each stage reads the persisted output of the previous stage."""

from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from voltmart.plans.warehouse.bronze import load_bronze, load_bronze_from_export
from voltmart.plans.warehouse.gold import load_gold
from voltmart.plans.warehouse.load import LoadStopped, row_counts, start_load
from voltmart.plans.warehouse.scrape import LISTINGS_CSV, scrape
from voltmart.plans.warehouse.silver import STANDARD, SilverRules, load_silver
from voltmart.plans.warehouse.views import BRANDS, EV_ANALYTICS, load_views
from voltmart.schemas import GOLD_BRAND_SUMMARY, LAYER_TABLES, Table
from voltmart.sources.catalog import Warehouse
from voltmart.sources.pages import read_pages
from voltmart.sources.tables import read_table, get_table_fingerprint


def warehouse_full_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    resume: bool = False,
    rules: SilverRules = STANDARD,
) -> DataFrame:
    """Rebuild the CSV export, bronze, silver, gold and views from the fetched pages. Return row counts per table."""
    fingerprint = get_table_fingerprint(spark, data_dir, "listing_pages")
    with start_load(
        spark, rules.job_name("warehouse_full_refresh"), fingerprint, out_dir, resume
    ) as load:
        if load.log.needs(LISTINGS_CSV):
            scrape(load, read_pages(spark, data_dir))
        bronze = load_bronze_from_export(load, f"{load.warehouse.root}/{LISTINGS_CSV}")
        load_gold(load, load_silver(load, bronze, rules))
        load_views(load)
    return row_counts(
        {table.name: load.warehouse.read(table) for table in LAYER_TABLES}, "table_name"
    )


def csv_to_analytics_rebuild(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    resume: bool = False,
    rules: SilverRules = STANDARD,
) -> DataFrame:
    """Rebuild bronze, silver, gold and views from the saved CSV files. Return the full analytics view."""
    fingerprint = get_table_fingerprint(spark, data_dir, "scrape_files")
    with start_load(
        spark, rules.job_name("csv_to_analytics_rebuild"), fingerprint, out_dir, resume
    ) as load:
        bronze = load_bronze(load, read_table(spark, data_dir, "scrape_files"))
        load_gold(load, load_silver(load, bronze, rules))
        load_views(load)
    return spark.table(EV_ANALYTICS.full_name(load.warehouse))


def warehouse_rebuild_by_row(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    resume: bool = False,
    rules: SilverRules = STANDARD,
) -> DataFrame:
    """Rebuild silver, gold and views with specs from each vehicle's own bronze row. Return the brand summary.

    Unlike the join on model name, this scales linearly regardless of duplicate names, and a brand's
    averages never include another manufacturer's vehicles.
    """
    fingerprint = get_table_fingerprint(spark, data_dir, "bronze_listings")
    with start_load(
        spark, rules.job_name("warehouse_rebuild_by_row"), fingerprint, out_dir, resume
    ) as load:
        bronze = read_table(spark, data_dir, "bronze_listings")
        load_gold(load, load_silver(load, bronze, replace(rules, own_row_only=True)))
        load_views(load)
    return spark.table(BRANDS.full_name(load.warehouse))


def warehouse_restart_after_stop(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stop_before: Table = GOLD_BRAND_SUMMARY,
) -> DataFrame:
    """Simulate failure recovery: interrupt a bronze-to-gold run, resume it, and return the persisted brand summary.

    The second attempt uses the run log to skip completed tables and writes the remaining ones.
    """
    warehouse = Warehouse.open(spark, out_dir)

    def run_attempt(**load_options) -> None:
        fingerprint = get_table_fingerprint(spark, data_dir, "bronze_listings")
        with start_load(
            spark,
            "warehouse_restart_after_stop",
            fingerprint,
            warehouse.root,
            **load_options,
        ) as load:
            load_gold(
                load, load_silver(load, read_table(spark, data_dir, "bronze_listings"))
            )

    with suppress(LoadStopped):
        run_attempt(stop_before=stop_before)
    run_attempt(resume=True)
    return warehouse.read(GOLD_BRAND_SUMMARY).select(
        "manufacturer_name",
        "model_count",
        "avg_price_gbp",
        "avg_range_miles",
        "min_price_gbp",
        "max_price_gbp",
    )
