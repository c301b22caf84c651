"""Price history, weekly listing changes and brand price indices."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltmart.functions.calendar import month_start, week_start
from voltmart.functions.metrics import in_search_range
from voltmart.operators.timelines import build_scd2_versions
from voltmart.plans.history.sightings import latest_sightings, extract_sightings
from voltmart.schemas import LISTING_KEY
from voltmart.sources.storage import resolve_output_dir, overwrite_table
from voltmart.sources.tables import read_table

VERSIONS_TABLE = "price_versions"


def price_history_versions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each vehicle's SCD Type 2 price history. Reverting to an earlier price starts a new version."""
    priced = extract_sightings(read_table(spark, data_dir, "scraped_listings")).filter(
        "price_gbp IS NOT NULL"
    )
    versions = build_scd2_versions(
        priced, LISTING_KEY, time="scraped_at", tie_break="record_id", value="price_gbp"
    )
    return overwrite_table(
        versions, resolve_output_dir(spark, out_dir, "price-history"), VERSIONS_TABLE
    )


def weekly_listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listed vehicles per brand and week, with week-over-week additions, removals and price changes.

    Sightings are first deduplicated to one per vehicle and week, so hot keys do not skew the window.
    """
    records = read_table(spark, data_dir, "scraped_listings")
    weekly_sightings = latest_sightings(
        extract_sightings(records, week_start("scraped_at").alias("week")), "week"
    )

    listing_window = Window.partitionBy(*LISTING_KEY).orderBy("week")
    in_previous_week = (
        F.lag("week").over(listing_window).eqNullSafe(F.date_sub("week", 7))
    )
    in_next_week = F.lead("week").over(listing_window).eqNullSafe(F.date_add("week", 7))
    flagged = weekly_sightings.select(
        "company",
        in_previous_week.alias("stayed"),
        (F.lag("price_gbp").over(listing_window) != F.col("price_gbp")).alias(
            "new_price"
        ),
        F.col("week").alias("present"),
        F.when(~in_next_week, F.date_add("week", 7)).alias("removed"),
    )
    events = flagged.unpivot(
        ["company", "stayed", "new_price"],
        ["present", "removed"],
        "event",
        "week_start",
    )

    latest_week = records.select(week_start(F.max("scraped_at"))).scalar()
    is_present = F.col("event") == "present"
    changes = events.groupBy("company", "week_start").agg(
        F.count_if(is_present).alias("present"),
        F.count_if(is_present & ~F.col("stayed")).alias("added"),
        F.count_if(~is_present).alias("removed"),
        F.count_if(is_present & F.col("stayed") & F.col("new_price")).alias("repriced"),
    )
    return changes.filter(F.col("week_start") <= latest_week)


def brand_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly chained price index (base 100) per brand from models listed in consecutive months.

    Each month's ratio is the geometric mean of the matched models' price ratios, so new or withdrawn
    models do not affect the index.
    """
    sightings = extract_sightings(
        read_table(spark, data_dir, "scraped_listings"),
        month_start("scraped_at").alias("month_start"),
    )
    monthly_sightings = latest_sightings(
        sightings.filter(in_search_range("price_gbp")), "month_start"
    )

    listing_window = Window.partitionBy(*LISTING_KEY).orderBy("month_start")
    in_previous_month = F.lag("month_start").over(listing_window) == F.add_months(
        "month_start", -1
    )
    log_change = F.when(
        in_previous_month,
        F.log(F.col("price_gbp") / F.lag("price_gbp").over(listing_window)),
    )
    changes = monthly_sightings.withColumn("log_change", log_change).filter(
        "log_change IS NOT NULL"
    )

    brand_ratios = changes.groupBy("company", "month_start").agg(
        F.count("*").alias("matched_models"), F.avg("log_change").alias("log_ratio")
    )
    cumulative_window = Window.partitionBy("company").orderBy("month_start")
    index_columns = {
        "price_ratio": F.exp("log_ratio"),
        "price_index": 100 * F.exp(F.sum("log_ratio").over(cumulative_window)),
    }
    return brand_ratios.withColumns(index_columns).drop("log_ratio")
