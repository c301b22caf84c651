"""Data quality checks on a loaded star schema. They replace the key and range constraints that Parquet lacks."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltmart.functions.arithmetic import positive_ratio
from voltmart.functions.categories import look_up
from voltmart.functions.metrics import SEARCH_RANGES, in_search_range
from voltmart.functions.text import folded
from voltmart.plans.warehouse.star import StarSchema, read_facts, read_star_schema
from voltmart.schemas import GOLD_MEASURES, VEHICLE_DETAILS
from voltmart.sources.tables import read_table

PREVIEW_ROWS = 5

# The measures that must be positive for a row to pass each check.
_MEASUREMENTS = (
    "range_miles",
    "battery_kwh",
    "efficiency_whpm",
    "zero_to_sixty_sec",
    "weight_kg",
)
REQUIRED_FIGURES = {
    "clean_numeric_fields": _MEASUREMENTS,
    "price_extracted": ("price_gbp",),
    "metrics_populated": (*_MEASUREMENTS, "price_gbp", "rapidcharge_kw"),
}


def run_load_checks(facts: DataFrame) -> DataFrame:
    """Run the four post-load checks in a single pass over fact rows or the gold fact table."""
    distinct_rows = facts.groupBy(
        "manufacturer_name", *VEHICLE_DETAILS, *GOLD_MEASURES
    ).count()

    def sum_or_zero(row_count: Column) -> Column:
        return F.coalesce(F.sum(row_count), F.lit(0))

    def count_failing_rows(required_columns: tuple[str, ...]) -> Column:
        all_positive = F.expr(" AND ".join(f"{name} > 0" for name in required_columns))
        return sum_or_zero(F.when(all_positive, 0).otherwise(F.col("count")))

    totals = distinct_rows.agg(
        sum_or_zero(F.col("count")).alias("checked_rows"),
        *(
            count_failing_rows(columns).alias(check_name)
            for check_name, columns in REQUIRED_FIGURES.items()
        ),
        sum_or_zero(F.col("count") - 1).alias("no_duplicates"),
    )
    checks = totals.unpivot("checked_rows", None, "check_name", "failing_rows")
    return checks.selectExpr(
        "check_name", "checked_rows", "failing_rows", "failing_rows = 0 AS passed"
    )


def find_orphans(star: StarSchema) -> DataFrame:
    """Return child rows with a missing parent and parent rows with no children."""

    def find_orphaned(
        check_name: str,
        children: DataFrame,
        id_column: str,
        parents: DataFrame,
        key: str,
    ) -> DataFrame:
        orphans = children.join(parents, key, "left_anti")
        return orphans.selectExpr(
            f"'{check_name}' AS check_name",
            f"{id_column} AS row_id",
            f"{key} AS missing_id",
        )

    def find_unreferenced(
        check_name: str, parents: DataFrame, children: DataFrame, key: str
    ) -> DataFrame:
        # Spark can only split a skewed key on the left side of an anti join, so deduplicate the right side.
        unreferenced = parents.join(children.select(key).distinct(), key, "left_anti")
        return unreferenced.selectExpr(
            f"'{check_name}' AS check_name",
            f"{key} AS row_id",
            "bigint(NULL) AS missing_id",
        )

    manufacturers, vehicles, specs = star
    violations = (
        find_orphaned(
            "vehicle_without_manufacturer",
            vehicles,
            "vehicle_id",
            manufacturers,
            "manufacturer_id",
        ),
        find_orphaned("spec_without_vehicle", specs, "spec_id", vehicles, "vehicle_id"),
        find_unreferenced("vehicle_without_specs", vehicles, specs, "vehicle_id"),
        find_unreferenced(
            "manufacturer_without_vehicles", manufacturers, vehicles, "manufacturer_id"
        ),
    )
    return reduce(DataFrame.union, violations)


def find_duplicate_manufacturers(star: StarSchema) -> DataFrame:
    """Return manufacturers with duplicate names, ignoring case, accents and padding, with their vehicle counts."""
    name_variants = star.manufacturers.groupBy("manufacturer_name").agg(
        F.min("manufacturer_id").alias("first_id"), F.count("*").alias("uses")
    )
    name_window = Window.partitionBy("folded_name")
    name_groups = name_variants.withColumn(
        "folded_name", folded(F.trim("manufacturer_name"))
    ).select(
        "manufacturer_name",
        F.min("first_id").over(name_window).alias("kept_id"),
        F.sum("uses").over(name_window).alias("group_size"),
        (F.col("uses") > 1).alias("exact_repeat"),
    )
    vehicle_counts = star.vehicles.groupBy("manufacturer_id").agg(
        F.count("*").alias("vehicle_count")
    )
    duplicates = star.manufacturers.join(
        name_groups.filter("group_size > 1"), "manufacturer_name"
    )
    return duplicates.join(vehicle_counts, "manufacturer_id", "left").fillna(
        {"vehicle_count": 0}
    )


def post_load_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check a load for clean numbers, extracted prices, populated metrics and duplicates. Reports all four."""
    return run_load_checks(read_facts(spark, data_dir))


def dq_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the foreign keys in both directions and list each row that the gold load would silently drop."""
    return find_orphans(read_star_schema(spark, data_dir))


def dq_unique_manufacturers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the manufacturers that share a name, the id to keep for each, and how many vehicles reference them."""
    return find_duplicate_manufacturers(read_star_schema(spark, data_dir))


def dq_price_per_mile_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find misparsed prices and ranges: specs whose computed and listed price per mile differ by over 1 GBP."""
    specs = read_table(spark, data_dir, "vehicle_specs").select(
        "spec_id",
        "vehicle_id",
        "price_gbp",
        "range_miles",
        F.col("price_per_mile").alias("listed_per_mile"),
        positive_ratio("price_gbp", "range_miles", scale=2, precision=12).alias(
            "computed_per_mile"
        ),
    )
    return specs.withColumn(
        "gap", F.col("listed_per_mile") - F.col("computed_per_mile")
    ).filter(F.abs("gap") > 1)


def dq_spec_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """List spec values outside the scraper's search ranges, which the site does not enforce."""
    specs = read_table(spark, data_dir, "vehicle_specs")
    out_of_range_specs = specs.filter(~in_search_range(*SEARCH_RANGES))
    outliers = out_of_range_specs.withColumns(
        {
            name: F.when(~in_search_range(name), F.col(name).cast("decimal(12,2)"))
            for name in SEARCH_RANGES
        }
    )
    violations = outliers.unpivot(
        ["spec_id", "vehicle_id"], list(SEARCH_RANGES), "column_name", "spec_value"
    )
    lower_bound = look_up(
        {name: low for name, (low, _) in SEARCH_RANGES.items()}, F.col("column_name")
    )
    side = (
        F.when(F.col("spec_value") < lower_bound, "low").otherwise("high").alias("side")
    )
    return violations.filter("spec_value IS NOT NULL").select(
        "spec_id", "column_name", "vehicle_id", "spec_value", side
    )


def layer_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of bronze, silver and gold in one table, to spot-check a load."""
    star = read_star_schema(spark, data_dir)
    preview_columns = ("manufacturer_name", "model_name", "price_text", "range_text")

    def build_preview(
        layer: str, df: DataFrame, id_column: str, *source_exprs: str
    ) -> DataFrame:
        casts = (
            f"string({source}) AS {name}"
            for source, name in zip(source_exprs, preview_columns)
        )
        return (
            df.orderBy(id_column)
            .limit(PREVIEW_ROWS)
            .selectExpr(f"'{layer}' AS layer", f"{id_column} AS row_id", *casts)
        )

    bronze = read_table(spark, data_dir, "bronze_listings")
    gold = star.facts()
    previews = (
        build_preview(
            "bronze", bronze, "id", "company", "model", "price_raw", "range_raw"
        ),
        build_preview(
            "silver", star.specs, "spec_id", "NULL", "NULL", "price_gbp", "range_miles"
        ),
        build_preview(
            "gold",
            gold,
            "spec_id",
            "manufacturer_name",
            "model_name",
            "price_gbp",
            "range_miles",
        ),
    )
    return reduce(DataFrame.union, previews)
